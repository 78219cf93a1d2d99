"""Campaign entry points: the initial mailing and the daily runs that follow it."""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, year

from noticemill.errors import JobError
from noticemill.jobs.corrections import (
    ReleaseQueue,
    release_corrections,
    saved_routed_records,
)
from noticemill.jobs.deliveries import (
    ERROR_SUFFIX,
    ROUTED_COLUMNS,
    Delivery,
    date_to_batch_id,
    open_outbox,
    vendor_file_name,
    open_full_scope_workspace,
)
from noticemill.jobs.ledger import Ledger, get_sent_letters
from noticemill.plans.classification import classify
from noticemill.plans.corrections import parse_correction_lines
from noticemill.plans.extract import EXTRACT_INPUTS, build_extract
from noticemill.plans.keys import MEMBER_KEY
from noticemill.plans.vendor import VENDOR_FIELDS, build_routed_records, route_records
from noticemill.reports.mailing import filter_records_without_letter
from noticemill.reports.responses import get_unconfirmed_records
from noticemill.session import run_concurrently
from noticemill.settings import DEFAULTS, Settings
from noticemill.sinks.named_files import FileSet
from noticemill.sinks.workspace import Workspace
from noticemill.sources.tables import Sources

log = logging.getLogger(__name__)

RECORD_KIND = "CASE WHEN is_corrected THEN 'corrected' WHEN route = 'mail' THEN 'new' ELSE route END AS record_kind"


def mailing_run(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the initial mailing: read the source tables and write vendor files, error files and both reports.

    All vendor output comes from one saved table, ``classified_extract``, so the files and the summary
    are always consistent. The ledger is written last. Every step overwrites its own previous output,
    so an interrupted run can simply be rerun for the same date. Members who were already sent a letter
    are not excluded. Returns one row per file written.
    """
    sources = Sources(spark, source)
    sources.check([*EXTRACT_INPUTS, "sent_letters", "inbox_lines"])
    workspace = open_full_scope_workspace(spark, settings)
    classified_df, unconfirmed_df = run_concurrently(
        spark,
        partial(
            workspace.save,
            "classified_extract",
            classify(build_extract(sources, settings), settings),
        ),
        partial(workspace.save, "missing_mail_dates", get_unconfirmed_records(sources)),
    )
    routed_df = route_records(classified_df)
    delivery = Delivery(workspace, settings)
    manifest_df = delivery.send(
        routed_df, missing_mail_date=delivery.missing_mail_dates(unconfirmed_df)
    )
    Ledger(workspace).record(routed_df, settings)
    return manifest_df


def _is_enrolled_this_year(settings: Settings) -> Column:
    return year("eff_day").eqNullSafe(settings.run_date.year)


def is_in_daily_scope(settings: Settings) -> Column:
    """Return the daily run's filter condition: the member enrolled this year or has a released correction."""
    return _is_enrolled_this_year(settings) | col("is_released")


def get_daily_candidates(
    sources: Sources, workspace: Workspace, settings: Settings
) -> DataFrame:
    """Build routed records for the daily run's candidate members, filtering before the segment and address joins."""
    released_df = ReleaseQueue(workspace).members()

    def filter_enrollment(enrollment_df: DataFrame) -> DataFrame:
        if released_df is None:
            return enrollment_df.filter(_is_enrolled_this_year(settings))
        flagged_df = enrollment_df.join(
            released_df.withColumn("is_released", lit(True)), MEMBER_KEY, "left"
        )
        return flagged_df.filter(is_in_daily_scope(settings)).drop("is_released")

    return build_routed_records(sources, settings, filter_enrollment)


def get_due_records(
    routed_df: DataFrame, sources: Sources, workspace: Workspace, settings: Settings
) -> DataFrame:
    """Return the unsent mailing and error records in the daily run's scope, with their ``record_kind``."""
    candidates_df = (
        ReleaseQueue(workspace).apply(routed_df, settings).filter("route <> 'withheld'")
    )
    due_df = filter_records_without_letter(
        candidates_df.filter(is_in_daily_scope(settings)),
        get_sent_letters(sources, workspace),
    )
    return due_df.selectExpr(*ROUTED_COLUMNS, RECORD_KIND)


def _run_day(
    sources: Sources,
    workspace: Workspace,
    settings: Settings,
    get_routed: Callable[[], DataFrame],
    **reports: FileSet,
) -> bool:
    """Resume interrupted runs, then send due records from ``get_routed()``. Return False if the date already ran."""
    outbox = open_outbox(workspace)
    ledger = Ledger(workspace)
    ledger.take_over(sources["sent_letters"])

    def send_batch(run_date: date) -> None:
        records_df = outbox.read([date_to_batch_id(run_date)])
        run_settings = replace(settings, run_date=run_date)
        Delivery(workspace, run_settings).send(
            records_df, **(reports if run_date == settings.run_date else {})
        )
        ledger.record(records_df, run_settings)

    completed_dates = ledger.run_dates()
    pending_dates = {
        date.fromisoformat(str(batch_id)) for batch_id in outbox.batches()
    } - completed_dates
    untracked_dates = workspace.file_days("mailing") - completed_dates - pending_dates
    if untracked_dates:
        raise JobError(
            f"the mailing files of {min(untracked_dates)} are not in the ledger; run mailing_run for that date"
        )
    for run_date in sorted(pending_dates):
        log.warning(
            "finishing the run of %s, which stopped before its letters were in the ledger",
            run_date,
        )
        send_batch(run_date)
    if settings.run_date in completed_dates:
        log.info("the run of %s is already complete", settings.run_date)
        return False
    if settings.run_date not in pending_dates:
        outbox.write(
            date_to_batch_id(settings.run_date),
            get_due_records(get_routed(), sources, workspace, settings),
        )
        send_batch(settings.run_date)
    return True


def daily_new_mailing(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Send letters to members who enrolled this year and have not been sent one for their plan segment.

    The day's records are snapshotted in the ``outbox`` table before any file is written, and added to the
    ledger after all files are written. A run interrupted in between is resumed from the outbox by the next
    run, regardless of its date, so each letter is sent exactly once even if the source data has changed.
    The job fails if it finds mailing files that neither table tracks, since it would send duplicate letters.
    Returns the rows added to the ledger for the run date, or no rows if that day was already complete.
    """
    sources = Sources(spark, source)
    workspace = Workspace(spark, settings.output_dir)
    sources.check([*EXTRACT_INPUTS, "sent_letters"])
    candidates_df = get_daily_candidates(sources, workspace, settings)
    has_run = _run_day(sources, workspace, settings, lambda: candidates_df)
    return Ledger(workspace).letters([settings.run_date] if has_run else [])


def daily_cycle_run(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the daily cycle: read corrections and vendor responses, then write letters, error files, ledger and reports.

    Combines ``corrected_error_release``, ``daily_new_mailing`` and ``missing_mail_date_report`` on a single read of
    the sources, with the same recovery as the daily run. Returns the day's records with their ``file_name`` and
    ``record_kind``, which is 'new', 'corrected' or 'error'. Rerunning a completed day only returns them again.
    """
    sources = Sources(spark, source)
    workspace = Workspace(spark, settings.output_dir)
    sources.check([*EXTRACT_INPUTS, "sent_letters", "inbox_lines", "correction_lines"])
    records_df, unconfirmed_df = run_concurrently(
        spark,
        partial(saved_routed_records, sources, settings),
        partial(
            Workspace(spark).save,
            "missing_mail_dates",
            get_unconfirmed_records(sources),
        ),
    )

    def release_and_get_records() -> DataFrame:
        release_corrections(
            parse_correction_lines(sources["correction_lines"]),
            records_df,
            sources,
            workspace,
            settings,
        )
        return records_df

    report = Delivery(workspace, settings).missing_mail_dates(unconfirmed_df)
    _run_day(
        sources, workspace, settings, release_and_get_records, missing_mail_date=report
    )

    outbox = open_outbox(workspace)
    written_df = outbox.read(
        [
            batch_id
            for batch_id in outbox.batches()
            if batch_id == date_to_batch_id(settings.run_date)
        ]
    )
    error_file_name = vendor_file_name(settings, ERROR_SUFFIX)
    file_name = when(col("route") == "mail", vendor_file_name(settings)).otherwise(
        error_file_name
    )
    return written_df.select(
        MEMBER_KEY, "record_kind", file_name.alias("file_name"), *VENDOR_FIELDS
    )
