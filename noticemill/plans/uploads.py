"""Uploaded changes to the manually maintained lists and their impact on the mailing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from noticemill.operators.picks import latest_struct
from noticemill.plans.extract import get_members_in_scope, with_material
from noticemill.plans.keys import PLAN_SEGMENT_KEY, SERVICE_AREA_KEY
from noticemill.plans.lists import (
    MATERIAL_KEY,
    MATERIAL_VALUE_COLUMNS,
    clean_inclusion_rows,
    build_material_lookup,
    build_service_areas,
    with_material_key,
)
from noticemill.plans.members import with_member_count
from noticemill.settings import DEFAULTS, Settings
from noticemill.sources.inbox import (
    get_data_lines,
    parse_inclusion_uploads,
    parse_material_uploads,
)
from noticemill.sources.tables import Sources

IS_INCOMPLETE_MATERIAL = "'' IN (contract_id, pbp, state_name, material_id)"
UPLOAD_ORDER = ("received_at", "source_file", "line_no")


def extract_material_changes(inbox_lines: DataFrame) -> DataFrame:
    """Return the uploaded material rows that have a plan, state and material ID, with their upload order columns."""
    complete_rows = parse_material_uploads(
        get_data_lines(inbox_lines, "materials")
    ).filter(f"NOT {IS_INCOMPLETE_MATERIAL}")
    changes = with_material_key(complete_rows).withColumnRenamed(
        "file_name", "source_file"
    )
    return changes.selectExpr(
        *MATERIAL_KEY, *MATERIAL_VALUE_COLUMNS, *UPLOAD_ORDER, "false AS was_listed"
    )


def get_initial_materials(materials: DataFrame) -> DataFrame:
    """Return the materials list before any uploads are applied."""
    return build_material_lookup(materials).selectExpr(
        *MATERIAL_KEY, *MATERIAL_VALUE_COLUMNS, "true AS was_listed"
    )


def apply_material_changes(
    current_materials: DataFrame, changes: DataFrame
) -> DataFrame:
    """Upsert changes into the materials list. Rows retain their upload order so the latest upload takes precedence."""
    return (
        changes.unionByName(current_materials, allowMissingColumns=True)
        .groupBy(*MATERIAL_KEY)
        .agg(
            latest_struct(UPLOAD_ORDER, MATERIAL_VALUE_COLUMNS).alias("winner"),
            expr("bool_or(was_listed) AS was_listed"),
        )
        .select(*MATERIAL_KEY, "winner.*", "was_listed")
    )


def material_upload_impact(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the in-scope members whose letter or insert would change if the uploaded materials were applied.

    Returns one row per plan segment and combination of old and new IDs. A null ID means no material.
    """
    sources = Sources(spark, source)
    updated_materials = apply_material_changes(
        get_initial_materials(sources["materials"]),
        extract_material_changes(sources["inbox_lines"]),
    )
    lookup_columns = [
        *PLAN_SEGMENT_KEY,
        "phy_state",
        "county_state",
        "county_state_name",
    ]
    member_counts = (
        get_members_in_scope(sources, settings).groupBy(*lookup_columns).count()
    )
    compare_columns = []
    for prefix, materials in (
        ("old", sources["materials"]),
        ("new", updated_materials),
    ):
        rename_map = {
            column: f"{prefix}_{column}" for column in ("material_id", "replacement_id")
        }
        enriched_counts = with_material(member_counts, build_material_lookup(materials))
        member_counts = enriched_counts.selectExpr(
            *member_counts.columns, *rename_map
        ).withColumnsRenamed(rename_map)
        compare_columns += rename_map.values()
    return (
        member_counts.filter(
            "NOT (old_material_id <=> new_material_id AND old_replacement_id <=> new_replacement_id)"
        )
        .groupBy(*PLAN_SEGMENT_KEY, *compare_columns)
        .agg(expr("sum(count) AS member_count"))
    )


def inclusion_upload_impact(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the members that each proposed inclusion list entry would bring into scope if approved.

    Returns one row per uploaded plan segment and county that is not already on the list.
    """
    sources = Sources(spark, source)
    uploads = parse_inclusion_uploads(
        get_data_lines(sources["inbox_lines"], "inclusion")
    ).filter("accepted")
    proposed_areas = (
        clean_inclusion_rows(uploads)
        .groupBy(*SERVICE_AREA_KEY)
        .agg(
            expr("count(DISTINCT file_name) AS upload_count"),
            expr("date(min(received_at)) AS first_proposed"),
        )
        .join(build_service_areas(sources["inclusion"]), SERVICE_AREA_KEY, "left_anti")
    )
    return with_member_count(proposed_areas, sources, settings)
