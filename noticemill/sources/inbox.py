"""Read inbound text files as numbered lines and parse the lines into typed rows.

The parsers only filter and project, so they work in both batch and streaming jobs.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, size, split

from noticemill.functions.codes import (
    normalize_county_code,
    normalize_package_code,
    normalize_segment_code,
)
from noticemill.functions.dates import parse_strict_date
from noticemill.functions.delimited import parse_delimited_line
from noticemill.functions.text import non_blank, percent_decode
from noticemill.sources.schemas import TABLE_SCHEMAS

FEEDS = ("maildates", "inclusion", "materials")
LINE_KEY = ("file_name", "line_no")


def read_delivered_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read the text files under ``path`` as ``inbox_lines`` rows for the given feed.

    Large files are read in splits. Lines are numbered within each split and then offset by the
    line count of the preceding splits, so no task has to hold an entire file.
    """
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_name AS file_name",
        "_metadata.file_block_start AS split_start",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS received_at",
        "value AS line_text",
        "monotonically_increasing_id() AS position",
    )
    split_key = ["file_name", "split_start"]
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    lines_before = F.sum("count").over(cumulative_window) - col("count")
    offsets_df = (
        lines_df.groupBy(*split_key)
        .count()
        .select(*split_key, lines_before.alias("lines_before"))
    )
    return (
        lines_df.withColumn(
            "line_in_split",
            row_number().over(Window.partitionBy(*split_key).orderBy("position")),
        )
        .join(offsets_df, split_key)
        .withColumn("line_no", expr("lines_before + line_in_split"))
        .withColumns({"file_name": percent_decode("file_name"), "feed": lit(feed)})
        .select(*TABLE_SCHEMAS["inbox_lines"])
    )


def get_data_lines(inbox_df: DataFrame, feed: str) -> DataFrame:
    """Return a feed's lines, excluding file headers. Lines are not deduplicated."""
    return inbox_df.filter((col("feed") == feed) & (col("line_no") > 1)).select(
        *LINE_KEY, "received_at", "line_text"
    )


def parse_mail_dates(lines_df: DataFrame) -> DataFrame:
    """Parse the vendor's unquoted, tab-separated lines, adding ``record_id``, ``mail_date`` and ``line_status``."""
    status_sql = """
        CASE WHEN record_id IS NULL THEN 'no_record_id'
             WHEN date_text IS NULL THEN 'no_date'
             WHEN mail_date IS NULL THEN 'bad_date'
             ELSE 'ok' END"""
    return (
        lines_df.withColumn("cells", split("line_text", "\t", 3))
        .withColumns(
            {
                "record_id": non_blank("get(cells, 0)"),
                "date_text": non_blank("get(cells, 1)"),
            }
        )
        .withColumn("mail_date", parse_strict_date("date_text"))
        .withColumn("line_status", expr(status_sql))
        .drop("cells", "date_text")
    )


def parse_inclusion_uploads(lines_df: DataFrame) -> DataFrame:
    """Parse lines into the inclusion columns, restoring leading zeros, and add an ``accepted`` flag.

    Lines with the wrong number of fields are not accepted, since their values may be misaligned.
    """
    columns = TABLE_SCHEMAS["inclusion"]
    return (
        _with_cells(lines_df, columns)
        .withColumns(
            {
                "accepted": size("cells") == len(columns),
                "pbp": normalize_package_code("pbp"),
                "segment_id": normalize_segment_code("segment_id"),
                "scc_code": normalize_county_code("scc_code"),
            }
        )
        .drop("cells")
    )


def parse_material_uploads(lines_df: DataFrame) -> DataFrame:
    """Parse lines into the materials columns. Missing fields become empty strings, and extra fields are ignored."""
    return _with_cells(lines_df, TABLE_SCHEMAS["materials"]).drop("cells")


def _with_cells(lines_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    field_exprs = {
        column: expr(f"coalesce(get(cells, {index}), '')")
        for index, column in enumerate(columns)
    }
    return lines_df.withColumn("cells", parse_delimited_line("line_text")).withColumns(
        field_exprs
    )
