"""Jobs that save the extract, classify the saved table, and build the extract in two stages."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from noticemill.errors import SchemaError
from noticemill.jobs.transfers import evaluate_query
from noticemill.plans.classification import classify, build_comment
from noticemill.plans.extract import (
    EXTRACT_COLUMNS,
    LIVES_IN_COUNTY_STATE,
    build_extract,
    filter_in_scope,
    with_letters,
)
from noticemill.plans.keys import SERVICE_AREA_KEY
from noticemill.plans.lists import clean_inclusion_rows, build_material_lookup
from noticemill.plans.members import BASE_COLUMNS
from noticemill.session import run_concurrently
from noticemill.settings import DEFAULTS, Settings
from noticemill.sinks.catalog import open_database, publish_table, save_table
from noticemill.sinks.workspace import Workspace
from noticemill.sources.tables import Sources


def mailing_extract(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the active members of the listed plan segments and counties to the ``mailing_extract`` table.

    Each row has all the fields a letter needs: addresses, county, materials and a record id.
    """
    extract_df = build_extract(Sources(spark, source), settings).selectExpr(
        *EXTRACT_COLUMNS
    )
    return Workspace(spark, settings.output_dir).save("mailing_extract", extract_df)


def classify_extract(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    *,
    rebuild: bool = True,
) -> DataFrame:
    """Label each row of the saved extract as valid, fallout, missing material or not to be reported.

    The extract is built and saved first. If ``rebuild`` is False, the existing extract in ``output_dir`` is reused.
    """
    if rebuild:
        return classify(mailing_extract(spark, source, settings), settings)
    return classify(
        Workspace(spark, settings.output_dir).load("mailing_extract"), settings
    )


def _build_warehouse_tables(
    sources: Sources, settings: Settings
) -> dict[str, DataFrame]:
    """Run the first-stage warehouse queries, which use neither of the manually maintained lists."""

    def run_query(
        query: str, required_columns: Sequence[str], partition_column: str | None = None
    ) -> DataFrame:
        df = evaluate_query(sources, settings, query, partition_column)
        # Many warehouses return uppercase column names.
        column_names = [name.lower() for name in df.columns]
        if missing := [
            column for column in required_columns if column not in column_names
        ]:
            raise SchemaError(f"the result of {query!r} lacks {', '.join(missing)}")
        return df.toDF(*column_names)

    stage = settings.first_stage
    base_columns = (
        BASE_COLUMNS
        if settings.status_whitelist is None
        else (*BASE_COLUMNS, "status_code")
    )
    return {
        "member_base": run_query(stage.member_base_query, base_columns, stage.split_by),
        "state_pairs": run_query(stage.state_pairs_query, ("state_code", "state_name")),
    }


def stage_tables(sources: Sources, settings: Settings, fetch: bool = True) -> str:
    """Save the cleaned lists and, if ``fetch``, the first-stage results to the catalog. Return the database name."""
    tables = {
        **(_build_warehouse_tables(sources, settings) if fetch else {}),
        "inclusion_list": clean_inclusion_rows(sources["inclusion"])
        .select(*SERVICE_AREA_KEY, "state_code")
        .distinct(),
        "material_list": build_material_lookup(sources["materials"]),
    }
    database = open_database(sources.spark, settings.database)
    run_concurrently(
        sources.spark,
        *(partial(save_table, df, f"{database}.{name}") for name, df in tables.items()),
    )
    return database


def complete_extract(
    spark: SparkSession, database: str, settings: Settings
) -> DataFrame:
    """Run the second stage: build the extract using only the four staged catalog tables."""
    members_df, states_df, areas_df, materials_df = (
        spark.table(f"{database}.{name}")
        for name in ("member_base", "state_pairs", "inclusion_list", "material_list")
    )
    return (
        with_letters(
            filter_in_scope(members_df, areas_df, settings),
            materials_df,
            states_df,
            settings,
        )
        .withColumn(
            "plan_state",
            expr(f"if({LIVES_IN_COUNTY_STATE}, county_state_name, plan_state)"),
        )
        .selectExpr(*EXTRACT_COLUMNS)
    )


def hybrid_extract(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    *,
    rebuild: bool = True,
) -> DataFrame:
    """Build the extract in two stages, so that list changes do not require rereading the source tables.

    ``settings.first_stage`` runs in the warehouse, or in Spark if none is configured. If ``rebuild`` is False, only
    the lists are reloaded, and ``member_base`` and ``state_pairs`` are reused from a previous call.

    The result differs from ``mailing_extract`` in one column: a member who lives in their county's state has
    that state's name as ``plan_state`` even if no material matches.
    """
    return complete_extract(
        spark, stage_tables(Sources(spark, source), settings, fetch=rebuild), settings
    )


def warehouse_extract_run(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fetch the member base from the warehouse, build and classify the extract, and publish it as a catalog table.

    The output is the ``hybrid_extract`` rows plus ``comments``. It replaces ``settings.extract_table``
    via a landing table, so readers see the complete previous version during a run and after a failed one.
    """
    database = stage_tables(Sources(spark, source), settings)
    classified_df = complete_extract(spark, database, settings).withColumn(
        "comments", build_comment(settings)
    )
    return publish_table(classified_df, f"{database}.{settings.extract_table}")
