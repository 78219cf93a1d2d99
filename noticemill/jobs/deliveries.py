"""Output files of a run: mailing files, error files, and the summary and missing mail date reports."""

from contextlib import ExitStack
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from noticemill.errors import JobError
from noticemill.plans.keys import MEMBER_KEY, PLAN_KEY, PLAN_SEGMENT_KEY
from noticemill.plans.vendor import VENDOR_FIELDS, build_routed_records
from noticemill.reports.mailing import count_mailed
from noticemill.reports.responses import get_unconfirmed_records
from noticemill.session import run_concurrently
from noticemill.settings import DEFAULTS, Settings
from noticemill.sinks.named_files import (
    FileSet,
    FileLayout,
    validate_files,
    staged,
    escape_file_name,
    write_files,
)
from noticemill.sinks.stored_tables import BatchTable
from noticemill.sinks.workspace import Workspace
from noticemill.sources.tables import Sources

ERROR_SUFFIX = "_error"
ERROR_FIELDS = {
    **VENDOR_FIELDS,
    "comments": "comments",
    "missing_fields": "missing_fields",
}
ROUTED_COLUMNS = (MEMBER_KEY, *ERROR_FIELDS, "route")
OUTBOX_SCHEMA = ", ".join(
    [
        f"{MEMBER_KEY} bigint",
        *(f"{name} string" for name in (*ERROR_FIELDS, "route", "record_kind")),
    ]
)
SUMMARY_LAYOUT = FileLayout(
    {column: column for column in (*PLAN_SEGMENT_KEY, "member_count")}
)
MISSING_DATE_LAYOUT = FileLayout(
    {column: column for column in ("member_id", "record_id")}
)
MANIFEST_SCHEMA = pa.schema(
    {"file_name": pa.string(), "file_kind": pa.string(), "record_count": pa.int64()}
)


def vendor_file_name(settings: Settings, suffix: str = "") -> Column:
    """Build the dated file name for a record's plan segment, or for its plan if files are not split by segment."""
    key_columns = PLAN_SEGMENT_KEY if settings.file_per_segment else PLAN_KEY
    dated_suffix = lit(f"{settings.run_date:%Y%m%d}{suffix}.csv")
    return escape_file_name(
        concat_ws("_", lit(settings.file_prefix), *key_columns, dated_suffix)
    )


def error_layout(settings: Settings) -> FileLayout:
    """Return the error file layout: the vendor fields followed by the error details."""
    return FileLayout(ERROR_FIELDS, settings.field_separator)


def date_to_batch_id(day: date) -> int:
    """Convert a run date to a batch id in yyyyMMdd format."""
    return int(f"{day:%Y%m%d}")


def open_outbox(workspace: Workspace) -> BatchTable:
    """Open the table where each daily run snapshots its records, batched by :func:`date_to_batch_id`."""
    return workspace.batch_table("outbox", OUTBOX_SCHEMA)


def open_full_scope_workspace(spark: SparkSession, settings: Settings) -> Workspace:
    """Open the workspace for full-scope output, raising if it would overwrite a daily run's files for that date."""
    workspace = Workspace(spark, settings.output_dir)
    if date_to_batch_id(settings.run_date) in open_outbox(workspace).batches():
        raise JobError(
            f"the files of {settings.run_date} belong to a daily run; take another date or output folder"
        )
    return workspace


class Delivery:
    """Builds and publishes the file sets for one run date, with one folder per file kind."""

    def __init__(self, workspace: Workspace, settings: Settings):
        self._workspace = workspace
        self._settings = settings
        self._stamp = f"{settings.run_date:%Y%m%d}"

    def mailing(self, routed_df: DataFrame) -> FileSet:
        """Build the mailing file set for the print vendor."""
        records_df = routed_df.filter("route = 'mail'").withColumn(
            "file_name", vendor_file_name(self._settings)
        )
        layout = FileLayout(VENDOR_FIELDS, self._settings.field_separator)
        return FileSet(self._folder("mailing"), layout, records_df, [MEMBER_KEY])

    def errors(self, routed_df: DataFrame) -> FileSet:
        """Build the error file set for manual correction."""
        file_name = vendor_file_name(self._settings, ERROR_SUFFIX)
        records_df = routed_df.filter("route = 'error'").withColumn(
            "file_name", file_name
        )
        return FileSet(
            self._folder("error"),
            error_layout(self._settings),
            records_df,
            [MEMBER_KEY],
        )

    def summary(self, counts_df: DataFrame) -> FileSet:
        """Build the report of mailing record counts per plan segment."""
        file_name = f"MAPD_SAR_Summary_{self._stamp}.csv"
        return FileSet(
            self._folder("summary"),
            SUMMARY_LAYOUT,
            counts_df,
            PLAN_SEGMENT_KEY,
            file_name,
        )

    def missing_mail_dates(self, unconfirmed_df: DataFrame) -> FileSet:
        """Build the report of previously sent records that the vendor has not confirmed."""
        file_name = f"SAR_MissingMailDate_{self._stamp}.csv"
        return FileSet(
            self._folder("missing_mail_date"),
            MISSING_DATE_LAYOUT,
            unconfirmed_df,
            unconfirmed_df.columns,
            file_name,
        )

    def send(self, routed_df: DataFrame, **extra_sets: FileSet) -> DataFrame:
        """Publish the mailing files, error files and summary for ``routed_df``, plus extra file sets keyed by kind.

        Nothing is published until all files are staged and the record counts read back match the summary.
        The manifest is saved last and returned. ``routed_df`` is read several times, so it should come
        from a saved table.
        """
        spark = self._workspace.spark
        counts_df = self._workspace.save(
            f"summaries/{self._stamp}", count_mailed(routed_df)
        )
        file_sets = {
            "mailing": self.mailing(routed_df),
            "error": self.errors(routed_df),
            "summary": self.summary(counts_df),
        }
        with ExitStack() as stack:
            staged_sets = {
                kind: stack.enter_context(staged(files))
                for kind, files in {**file_sets, **extra_sets}.items()
            }
            write_tasks = (files.write for files in staged_sets.values())
            expected_counts, *write_results = run_concurrently(
                spark, partial(self._due_per_file, counts_df), *write_tasks
            )
            written_counts = dict(zip(staged_sets, write_results))
            validate_files(expected_counts, written_counts["mailing"])
            for files in staged_sets.values():
                files.publish()

        entries = [
            {"file_name": file_name, "file_kind": kind, "record_count": count}
            for kind, counts_by_file in written_counts.items()
            for file_name, count in sorted(counts_by_file.items())
        ]
        manifest_df = spark.createDataFrame(
            pa.Table.from_pylist(entries, MANIFEST_SCHEMA)
        )
        return self._workspace.save(f"manifests/{self._stamp}", manifest_df)

    def _due_per_file(self, counts_df: DataFrame) -> dict[str, int]:
        return dict(
            counts_df.groupBy(vendor_file_name(self._settings))
            .sum("member_count")
            .collect()
        )

    def _folder(self, kind: str) -> str:
        return self._workspace.file_folder(kind, self._settings.run_date)


def mailing_files(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the print vendor's mailing files, one per plan segment, and return their records.

    The files are read back and validated against the ``mailing_records`` table before they are published.
    """
    sources = Sources(spark, source)
    workspace = open_full_scope_workspace(spark, settings)
    mailing_df = build_routed_records(sources, settings).filter("route = 'mail'")
    records_df = workspace.save(
        "mailing_records", mailing_df.selectExpr(MEMBER_KEY, *VENDOR_FIELDS, "route")
    )
    files = Delivery(workspace, settings).mailing(records_df)
    write_files(files)
    return files.records.selectExpr("file_name", *VENDOR_FIELDS)


def error_files(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the records that lack required data to error files for correction, and return them.

    The files are read back and validated against the ``error_records`` table before they are published.
    """
    sources = Sources(spark, source)
    workspace = open_full_scope_workspace(spark, settings)
    errors_df = build_routed_records(sources, settings).filter("route = 'error'")
    files = Delivery(workspace, settings).errors(
        workspace.save("error_records", errors_df.selectExpr(*ROUTED_COLUMNS))
    )
    write_files(files)
    return files.records.selectExpr("file_name", *ERROR_FIELDS)


def summary_report(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the mailing record count per plan segment, used to reconcile letters with membership.

    Writes one dated CSV file, even if it is empty. Error and withheld records are excluded.
    """
    workspace = open_full_scope_workspace(spark, settings)
    counts_df = workspace.save(
        "summary", count_mailed(build_routed_records(Sources(spark, source), settings))
    )
    write_files(Delivery(workspace, settings).summary(counts_df))
    return counts_df


def missing_mail_date_report(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a follow-up report of sent records for which the vendor has reported no mail date.

    Writes one dated CSV file with a line per card id and record id. A record is confirmed only by a response
    with an exactly matching record id and a valid date.
    """
    workspace = Workspace(spark, settings.output_dir)
    unconfirmed_df = workspace.save(
        "missing_mail_dates", get_unconfirmed_records(Sources(spark, source))
    )
    write_files(Delivery(workspace, settings).missing_mail_dates(unconfirmed_df))
    return unconfirmed_df
