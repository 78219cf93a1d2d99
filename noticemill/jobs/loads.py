"""Jobs that load manual uploads and vendor response files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct, when

from noticemill.plans.keys import PLAN_SEGMENT_KEY
from noticemill.session import run_concurrently
from noticemill.settings import DEFAULTS, Settings
from noticemill.sinks.workspace import Workspace
from noticemill.sources.inbox import (
    LINE_KEY,
    get_data_lines,
    parse_inclusion_uploads,
    parse_mail_dates,
    parse_material_uploads,
)
from noticemill.sources.schemas import TABLE_SCHEMAS
from noticemill.sources.tables import Sources


def load_inclusion_csv(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load uploaded inclusion files, restoring leading zeros and quarantining invalid lines.

    Saves ``inclusion_uploads`` and ``inclusion_upload_quarantine``, and returns the lines from both.
    """
    lines_df = parse_inclusion_uploads(
        get_data_lines(Sources(spark, source)["inbox_lines"], "inclusion").distinct()
    )
    valid_df = lines_df.filter("accepted").select(
        *LINE_KEY, "accepted", *TABLE_SCHEMAS["inclusion"]
    )
    invalid_df = lines_df.filter("NOT accepted").select(
        *LINE_KEY, "accepted", "line_text"
    )
    workspace = Workspace(spark, settings.output_dir)
    accepted_df, quarantined_df = run_concurrently(
        spark,
        partial(workspace.save, "inclusion_uploads", valid_df),
        partial(workspace.save, "inclusion_upload_quarantine", invalid_df),
    )
    return accepted_df.unionByName(
        quarantined_df.drop("line_text"), allowMissingColumns=True
    )


def load_materials_csv(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load uploaded materials files into the eight string columns of ``material_uploads``, tolerating ragged rows."""
    lines_df = parse_material_uploads(
        get_data_lines(Sources(spark, source)["inbox_lines"], "materials").distinct()
    )
    return Workspace(spark, settings.output_dir).save(
        "material_uploads", lines_df.select(*LINE_KEY, *TABLE_SCHEMAS["materials"])
    )


def materials_load_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each materials upload's rows, rows with a year, complete rows and plan segments, to validate the load.

    Returns one row per file. An uploaded row is complete if every field other than the year is populated.
    """
    inbox_df = Sources(spark, source)["inbox_lines"]
    # Keep header rows, without counting them, so that header-only files still appear in the result.
    lines_df = (
        inbox_df.filter("feed = 'materials'").select(*LINE_KEY, "line_text").distinct()
    )
    is_complete = " AND ".join(
        f"{column} <> ''"
        for column in TABLE_SCHEMAS["materials"]
        if column != "year_num"
    )
    return (
        parse_material_uploads(lines_df)
        .withColumn(
            "plan_segment",
            when(expr(f"line_no > 1 AND {is_complete}"), struct(*PLAN_SEGMENT_KEY)),
        )
        .groupBy("file_name")
        .agg(
            expr("count_if(line_no > 1) AS loaded_rows"),
            expr("count_if(line_no > 1 AND year_num <> '') AS rows_with_year"),
            expr("count(plan_segment) AS complete_rows"),
            expr("count(DISTINCT plan_segment) AS plan_segments"),
        )
    )


def load_mail_dates(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append vendor responses to the ``mail_dates`` table as typed rows, flagging invalid ones.

    Lines already in the table are skipped, so a file can safely be delivered twice.
    """
    lines_df = parse_mail_dates(
        get_data_lines(Sources(spark, source)["inbox_lines"], "maildates").distinct()
    ).selectExpr(
        *LINE_KEY,
        "date(received_at) AS received_day",
        "record_id",
        "mail_date",
        "line_status",
    )
    table = Workspace(spark, settings.output_dir).batch_table(
        "mail_dates", lines_df.schema
    )
    loaded_batches = table.batches()
    if loaded_batches:
        lines_df = lines_df.join(
            table.read(loaded_batches), list(LINE_KEY), "left_anti"
        )
    table.write(max(loaded_batches, default=-1) + 1, lines_df)
    return table.read()
