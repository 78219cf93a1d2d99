"""Jobs that upsert incoming files into stored tables: the mail date tracker and the materials list."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from noticemill.plans.lists import MATERIAL_KEY, MATERIAL_VALUE_COLUMNS
from noticemill.plans.uploads import (
    IS_INCOMPLETE_MATERIAL,
    apply_material_changes,
    get_initial_materials,
    extract_material_changes,
)
from noticemill.session import run_concurrently
from noticemill.settings import DEFAULTS, Settings
from noticemill.sinks.workspace import Workspace
from noticemill.sources.inbox import (
    LINE_KEY,
    get_data_lines,
    parse_mail_dates,
    parse_material_uploads,
)
from noticemill.sources.tables import Sources

TRACKING_SCHEMA = "record_id string, file_date date, first_mail_date date, last_mail_date date, response_lines bigint"
MERGED_LINES_SCHEMA = (
    "file_name string, line_no bigint, record_id string, mail_date date"
)


class MailDateTracker:
    """Maintains the ``mail_tracking`` table: the sent date and aggregated vendor responses per record id.

    New lines first go to the write-ahead log ``mail_tracking_lines``, under the version that will
    apply them. The log prevents double counting and lets an interrupted merge resume.
    """

    def __init__(self, workspace: Workspace):
        self._tracking = workspace.keyed_table(
            "mail_tracking", TRACKING_SCHEMA, ["record_id"]
        )
        self._log = workspace.batch_table("mail_tracking_lines", MERGED_LINES_SCHEMA)

    def read(self) -> DataFrame:
        """Read the current version of the tracking table."""
        return self._tracking.read()

    def track(self, sent_letters_df: DataFrame) -> None:
        """Initialize the table from the sent letters, or upsert those that it does not reflect yet."""
        version = self._catch_up()
        sent_df = sent_letters_df.groupBy("record_id").agg(
            expr("min(file_date) AS file_date")
        )
        response_defaults = (
            "date(NULL) AS first_mail_date",
            "date(NULL) AS last_mail_date",
            "0L AS response_lines",
        )
        if version == 0:
            self._tracking.replace(version, sent_df.selectExpr("*", *response_defaults))
        else:
            self._add(
                version,
                sent_df.join(self.read(), sent_df.columns, "left_anti").selectExpr(
                    "*", *response_defaults
                ),
            )

    def merge(self, inbox_df: DataFrame) -> None:
        """Upsert a batch of ``inbox_lines`` rows into the tracking table by record id."""
        version = self._catch_up()
        lines_df = parse_mail_dates(
            get_data_lines(inbox_df, "maildates").distinct()
        ).filter("record_id IS NOT NULL")
        self._log.write(
            version, lines_df.join(self._log.read(), list(LINE_KEY), "left_anti")
        )
        self._catch_up()

    def _catch_up(self) -> int:
        """Apply any pending logged lines to the table and return the next available version."""
        version = self._tracking.next_version()
        if version not in self._log.batches():
            return version
        responses_df = self._log.read([version]).selectExpr(
            "record_id",
            "date(NULL) AS file_date",
            "mail_date AS first_mail_date",
            "mail_date AS last_mail_date",
            "1L AS response_lines",
        )
        self._add(version, responses_df)
        return version + 1

    def _add(self, version: int, updates_df: DataFrame) -> None:
        updated_ids_df = updates_df.select("record_id").distinct()
        existing_df = self._tracking.read(before=version).join(
            updated_ids_df, "record_id", "left_semi"
        )
        merged_df = (
            existing_df.unionByName(updates_df)
            .groupBy("record_id")
            .agg(
                expr("min(file_date) AS file_date"),
                expr("min(first_mail_date) AS first_mail_date"),
                expr("max(last_mail_date) AS last_mail_date"),
                expr("sum(response_lines) AS response_lines"),
            )
        )
        self._tracking.upsert(version, merged_df)


def ledger_mail_date_merge(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    *,
    deliveries: int = 2,
) -> DataFrame:
    """Merge the vendor's mail dates into the stored tracking table of sent records, and return that table.

    The backlog is split by received date into ``deliveries`` equal windows, each committed separately.
    Lines merged by an earlier call are not counted again.
    """
    if deliveries < 1:
        raise ValueError("deliveries must be at least 1")
    sources = Sources(spark, source)
    tracker = MailDateTracker(Workspace(spark, settings.output_dir))
    responses_df = (
        sources["inbox_lines"]
        .filter("feed = 'maildates'")
        .withColumn("day", expr("date(received_at)"))
    )
    _, (first_day, last_day) = run_concurrently(
        spark,
        partial(tracker.track, sources["sent_letters"]),
        responses_df.selectExpr("min(day)", "max(day)").first,
    )
    if first_day is not None:
        window_size = timedelta(days=(last_day - first_day).days // deliveries + 1)
        for start in (first_day + window_size * i for i in range(deliveries)):
            tracker.merge(
                responses_df.filter(
                    (col("day") >= start) & (col("day") < start + window_size)
                )
            )
    return tracker.read()


def materials_upsert(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert uploaded materials files into the stored ``materials`` table, keeping the latest upload per key.

    Each stored row tracks the upload line that set it, so files can be reapplied or applied out of
    order. Lines that lack a plan, state or material go to ``material_upload_quarantine``. The result
    has the columns of the ``materials`` source table, so that it can replace that table once approved.
    """
    sources = Sources(spark, source)
    workspace = Workspace(spark, settings.output_dir)
    changes_df = extract_material_changes(sources["inbox_lines"])
    table = workspace.keyed_table("materials", changes_df.schema, MATERIAL_KEY)
    version = table.next_version()
    merged_df = apply_material_changes(
        table.read() if version else get_initial_materials(sources["materials"]),
        changes_df,
    )

    lines_df = parse_material_uploads(
        get_data_lines(sources["inbox_lines"], "materials")
    )
    invalid_df = (
        lines_df.filter(IS_INCOMPLETE_MATERIAL)
        .select(*LINE_KEY, "line_text")
        .distinct()
    )
    run_concurrently(
        spark,
        partial(table.replace, version, merged_df),
        partial(workspace.save, "material_upload_quarantine", invalid_df),
    )
    origin_expr = "CASE WHEN source_file IS NULL THEN 'kept' WHEN was_listed THEN 'updated' ELSE 'inserted' END"
    return table.read().selectExpr(
        *MATERIAL_KEY,
        *MATERIAL_VALUE_COLUMNS,
        f"{origin_expr} AS row_origin",
        "source_file",
    )
