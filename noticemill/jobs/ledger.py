"""Ledger of all letters sent to the vendor."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from noticemill.jobs.deliveries import date_to_batch_id, vendor_file_name
from noticemill.settings import Settings
from noticemill.sinks.workspace import Workspace
from noticemill.sources.schemas import get_schema_ddl
from noticemill.sources.tables import Sources

HISTORY_BATCH = 0


class Ledger:
    """The ``ledger`` table: a backfill of the letters sent before it was created, plus one batch per run."""

    def __init__(self, workspace: Workspace):
        self._table = workspace.batch_table("ledger", get_schema_ddl("sent_letters"))

    def take_over(self, sent_letters_df: DataFrame) -> None:
        """Backfill previously sent letters, unless the history batch already exists."""
        if HISTORY_BATCH not in self._table.batches():
            self._table.write(HISTORY_BATCH, sent_letters_df)

    def run_dates(self) -> set[date]:
        """Return the dates of completed runs."""
        return {
            date.fromisoformat(str(batch_id))
            for batch_id in self._table.batches()
            if batch_id != HISTORY_BATCH
        }

    def record(self, routed_df: DataFrame, settings: Settings) -> None:
        """Write a run's mailing records, overwriting any existing batch for the same date."""
        mailing_df = routed_df.filter("route = 'mail'")
        letters_df = mailing_df.withColumns(
            {
                "file_name": vendor_file_name(settings),
                "file_date": lit(settings.run_date),
            }
        )
        self._table.write(date_to_batch_id(settings.run_date), letters_df)

    def letters(self, run_dates: list[date] | None = None) -> DataFrame:
        """Return all letters, or only those recorded for the given run dates."""
        return self._table.read(
            None
            if run_dates is None
            else [date_to_batch_id(run_date) for run_date in run_dates]
        )


def get_sent_letters(sources: Sources, workspace: Workspace) -> DataFrame:
    """Union the source's letters with those from campaign runs. Contains duplicates once the ledger is exported.

    The ledger's history batch is not read, since the source table is append-only.
    """
    ledger = Ledger(workspace)
    run_dates = sorted(ledger.run_dates())
    return (
        sources["sent_letters"].unionByName(ledger.letters(run_dates))
        if run_dates
        else sources["sent_letters"]
    )
