"""Jobs that load the two source tables populated by the campaign itself: inbox lines and sent letters.

These are the only jobs that write to the source folder, and they are append-only.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from noticemill.jobs.ledger import Ledger
from noticemill.plans.keys import LETTER_KEY
from noticemill.settings import DEFAULTS, Settings
from noticemill.sinks.filesystem import FileSystem
from noticemill.sinks.workspace import Workspace
from noticemill.sources.inbox import FEEDS, LINE_KEY, read_delivered_files
from noticemill.sources.tables import Sources


def _append_new_rows(
    sources: Sources, table: str, df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Append the rows whose key is not yet in the table, so that retries and reruns are idempotent."""
    path = sources.path(table)
    fs = FileSystem(sources.spark, path)
    if fs.is_file(path):
        raise ValueError(f"{path} is a single file; rows can be added only to a folder")
    if fs.is_folder(path):
        df = df.join(
            sources[table].select(*key_columns).distinct(),
            list(key_columns),
            "left_anti",
        ).select(*df.columns)
    df.write.mode("append").parquet(path)


def receive_files(
    spark: SparkSession, source: str, *, inbox_dir: str, feed: str
) -> DataFrame:
    """Ingest the text files in ``inbox_dir`` into the ``inbox_lines`` source table for batch and streaming jobs.

    ``feed`` is 'maildates', 'inclusion' or 'materials'. Lines already in the table are skipped, so
    the folder need not be emptied, and a revised file needs a new name. Returns the line count per file.
    """
    if feed not in FEEDS:
        raise ValueError(f"feed must be one of {', '.join(FEEDS)}, not {feed!r}")
    lines_df = read_delivered_files(spark, inbox_dir, feed)
    _append_new_rows(Sources(spark, source), "inbox_lines", lines_df, LINE_KEY)
    return lines_df.groupBy("file_name").agg(expr("count(*) AS line_count"))


def export_ledger(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append the letters from the campaign's runs to the ``sent_letters`` source table for follow-up reports.

    Letters already in the table are skipped. Returns the letter count per run.
    """
    ledger = Ledger(Workspace(spark, settings.output_dir))
    letters_df = ledger.letters(sorted(ledger.run_dates()))
    _append_new_rows(
        Sources(spark, source), "sent_letters", letters_df, [*LETTER_KEY, "file_date"]
    )
    return letters_df.groupBy("file_date").agg(expr("count(*) AS letter_count"))
