"""Clean the two manually maintained lists: in-scope plan segments and counties, and their letter materials."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lag, upper

from noticemill.functions.codes import (
    normalize_county_code,
    normalize_package_code,
    normalize_segment_code,
)
from noticemill.functions.text import trim_or_empty
from noticemill.plans.keys import PLAN_SEGMENT_KEY, SERVICE_AREA_KEY
from noticemill.sources.schemas import TABLE_SCHEMAS
from noticemill.sources.tables import Sources, to_string_dataframe

MATERIAL_KEY = [*PLAN_SEGMENT_KEY, "state_key"]
MATERIAL_VALUE_COLUMNS = [
    "state_name",
    "year_num",
    "record_type",
    "material_id",
    "replacement_id",
]

ListRows = DataFrame | Iterable[Sequence[str | None]]


def clean_inclusion_rows(inclusion: DataFrame) -> DataFrame:
    """Trim values, drop rows missing a plan or county, and zero-pad the codes. Duplicates are kept."""
    normalized_codes = {
        "pbp": normalize_package_code("pbp"),
        "segment_id": normalize_segment_code("segment_id"),
        "scc_code": normalize_county_code("scc_code"),
    }
    return (
        inclusion.withColumns(
            {column: trim_or_empty(column) for column in TABLE_SCHEMAS["inclusion"]}
        )
        .filter("contract_id <> '' AND pbp <> '' AND scc_code <> ''")
        .withColumns(normalized_codes)
    )


def build_service_areas(inclusion: DataFrame) -> DataFrame:
    """Aggregate the inclusion list to one row per plan segment and county, with the row count in ``listed_rows``."""
    return (
        clean_inclusion_rows(inclusion)
        .groupBy(*SERVICE_AREA_KEY)
        .agg(
            expr("max(state_code) AS state_code"),
            expr("max(county_name) AS county_name"),
            expr("count(*) AS listed_rows"),
        )
    )


def get_affected_plans(areas: DataFrame) -> DataFrame:
    """Select ``plan_id`` and ``pbp`` from cleaned inclusion rows for use in a semi join. Duplicates are kept."""
    return areas.selectExpr("contract_id AS plan_id", "pbp")


def with_material_key(materials: DataFrame) -> DataFrame:
    """Normalize the key of trimmed material rows: zero-pad the codes and add the uppercase state name as ``state_key``."""
    return materials.withColumns(
        {
            "pbp": normalize_package_code("pbp"),
            "segment_id": normalize_segment_code("segment_id"),
            "state_key": upper("state_name"),
        }
    )


def build_material_lookup(materials: DataFrame) -> DataFrame:
    """Deduplicate materials by plan segment and state, flagging each segment's first state as ``is_default``."""
    trimmed = materials.withColumns(
        {column: trim_or_empty(column) for column in TABLE_SCHEMAS["materials"]}
    )
    normalized = with_material_key(trimmed.filter("contract_id <> '' AND pbp <> ''"))
    tiebreakers = (
        "material_id",
        "replacement_id",
        "record_type",
        "state_name",
        "year_num",
    )
    segment_window = Window.partitionBy(*PLAN_SEGMENT_KEY).orderBy(
        "state_key", *tiebreakers
    )
    return (
        normalized.withColumn("state_before", lag("state_key").over(segment_window))
        .filter("state_before IS DISTINCT FROM state_key")
        .selectExpr(
            *MATERIAL_KEY, *MATERIAL_VALUE_COLUMNS, "state_before IS NULL AS is_default"
        )
    )


def inclusion_list(
    spark: SparkSession, source: str, *, rows: ListRows | None = None
) -> DataFrame:
    """Clean the list of in-scope plan segments and counties and register it as the temp view ``inclusion_list``.

    Pass ``rows`` (a DataFrame or literal rows) to preview a draft instead of reading the stored list.
    """
    inclusion = (
        Sources(spark, source)["inclusion"]
        if rows is None
        else to_string_dataframe(spark, "inclusion", rows)
    )
    build_service_areas(inclusion).createOrReplaceTempView("inclusion_list")
    return spark.table("inclusion_list")


def material_list(
    spark: SparkSession, source: str, *, rows: ListRows | None = None
) -> DataFrame:
    """Deduplicate materials by plan segment and state and register them as the temp view ``material_list``.

    Pass ``rows`` (a DataFrame or literal rows) to preview a draft instead of reading the stored list.
    """
    materials = (
        Sources(spark, source)["materials"]
        if rows is None
        else to_string_dataframe(spark, "materials", rows)
    )
    build_material_lookup(materials).createOrReplaceTempView("material_list")
    return spark.table("material_list")
