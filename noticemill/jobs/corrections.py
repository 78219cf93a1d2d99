"""Error file reprocessing: validate manually corrected records and queue them for the next daily run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct, xxhash64

from noticemill.functions.codes import record_id
from noticemill.jobs.deliveries import ROUTED_COLUMNS, error_layout
from noticemill.jobs.ledger import get_sent_letters
from noticemill.plans.corrections import (
    ORIGIN_COLUMNS,
    validate_lines,
    evaluate_corrections,
    parse_correction_lines,
)
from noticemill.plans.extract import EXTRACT_INPUTS
from noticemill.plans.keys import LETTER_KEY, MEMBER_KEY
from noticemill.plans.vendor import VENDOR_FIELDS, build_routed_records
from noticemill.settings import DEFAULTS, Settings
from noticemill.sinks.named_files import read_files
from noticemill.sinks.workspace import Workspace
from noticemill.sources.tables import Sources


class ReleaseQueue:
    """Corrected records approved for mailing by the daily run, stored in the ``released_records`` table."""

    def __init__(self, workspace: Workspace):
        schema = ", ".join(
            [f"{MEMBER_KEY} bigint", *(f"{field} string" for field in VENDOR_FIELDS)]
        )
        self._table = workspace.keyed_table("released_records", schema, LETTER_KEY)

    def add(self, results: DataFrame) -> None:
        """Upsert the evaluated lines whose outcome is 'released' into the queue."""
        released = results.filter("outcome = 'released'").select(
            MEMBER_KEY, *VENDOR_FIELDS
        )
        self._table.upsert(self._table.next_version(), released)

    def members(self) -> DataFrame | None:
        """Return the distinct queued member keys, or None if the table has never been written."""
        return (
            self._table.read().select(MEMBER_KEY).distinct()
            if self._table.next_version()
            else None
        )

    def apply(self, routed: DataFrame, settings: Settings) -> DataFrame:
        """Add ``is_released`` to routed records, then correct released records still in error and route them to mail.

        Those records are flagged ``is_corrected``. Source data takes precedence: its values are used if it has
        since been fixed, and a release is ignored if the member's status is no longer eligible for a letter.
        """
        if self._table.next_version() == 0:
            return routed.withColumns(
                {"is_released": lit(False), "is_corrected": lit(False)}
            )
        released = self._table.read().withColumn(
            "record_id", record_id("member_id", settings.run_date)
        )
        fields = [field for field in VENDOR_FIELDS if field not in LETTER_KEY]
        corrections = released.select(
            *LETTER_KEY, struct(*fields, lit("mail").alias("route")).alias("correction")
        )
        return (
            routed.join(corrections, LETTER_KEY, "left")
            .withColumn(
                "is_released",
                expr("correction IS NOT NULL AND startswith(standing, 'Valid')"),
            )
            .withColumn("is_corrected", expr("is_released AND route = 'error'"))
            .withColumns(
                {
                    name: expr(f"if(is_corrected, correction.{name}, {name})")
                    for name in (*fields, "route")
                }
            )
        )


def saved_routed_records(sources: Sources, settings: Settings) -> DataFrame:
    """Materialize the current run's routed records in a scratch table, for jobs that read them more than once."""
    routed = build_routed_records(sources, settings).selectExpr(
        *ROUTED_COLUMNS, "standing", "eff_day"
    )
    return Workspace(sources.spark).save("routed_records", routed)


def release_corrections(
    lines: DataFrame,
    records: DataFrame,
    sources: Sources,
    workspace: Workspace,
    settings: Settings,
) -> DataFrame:
    """Evaluate corrected lines, write ``correction_verdicts``, queue the released lines and return all results."""
    evaluated = evaluate_corrections(
        lines, records, get_sent_letters(sources, workspace), sources, settings
    )
    results = workspace.save("correction_verdicts", evaluated)
    ReleaseQueue(workspace).add(results)
    return results


def _records_to_lines(records: DataFrame) -> DataFrame:
    """Deduplicate file records and convert them to correction lines, using a hash of the fields as ``line_id``."""
    return (
        records.groupBy(*VENDOR_FIELDS)
        .agg(expr("min(file_name) AS file_name"))
        .withColumn("line_id", xxhash64(*VENDOR_FIELDS))
        .selectExpr(
            "*", "bigint(NULL) AS line_no", "CAST(NULL AS timestamp_ntz) AS received_at"
        )
    )


def load_corrected_errors(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse manually corrected error lines into the 22 vendor fields and flag those that are still invalid.

    ``line_check`` is 'unreadable' (not 22 to 24 cells, or an unclosed quote), 'incomplete', 'bad_format'
    or 'ok'. Writes results to ``corrected_errors`` and raw unparseable lines to ``corrected_error_quarantine``.
    """
    lines = validate_lines(
        parse_correction_lines(Sources(spark, source)["correction_lines"])
    )
    workspace = Workspace(spark, settings.output_dir)
    unreadable_text = "if(line_check = 'unreadable', line_text, NULL) AS line_text"
    loaded = workspace.save(
        "corrected_errors",
        lines.selectExpr(
            *ORIGIN_COLUMNS, "line_check", *VENDOR_FIELDS, unreadable_text
        ),
    )
    workspace.save(
        "corrected_error_quarantine",
        loaded.filter("line_text IS NOT NULL").select(*ORIGIN_COLUMNS, "line_text"),
    )
    return loaded.drop("line_text")


def corrected_error_release(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    *,
    corrected_dir: str | None = None,
) -> DataFrame:
    """Revalidate manually corrected error lines and release the valid records for the next mailing.

    Reads lines from ``correction_lines``, or from the edited files in ``corrected_dir``, which are treated as
    a single batch. ``outcome`` is the first match among:

    - 'unreadable', or 'unknown_member' if no unique record in the line's plan segment matches its card ID or name;
    - 'identity_conflict': the name or card ID was changed, or the entered card ID belongs to another member;
    - 'withheld', 'already_sent' and 'not_in_error': the member needs no correction;
    - 'incomplete', 'malformed', 'unlisted_county' and 'unknown_material': the line needs further correction;
    - 'awaiting_span': the enrollment is still pending, which editing fields cannot fix;
    - 'conflicting' or 'superseded': the member's latest batch contains conflicting lines or a later line;
    - 'released'.
    """
    sources = Sources(spark, source)
    sources.check([*EXTRACT_INPUTS, "sent_letters"])
    if corrected_dir:
        lines = _records_to_lines(
            read_files(spark, corrected_dir, error_layout(settings))
        )
    else:
        lines = parse_correction_lines(sources["correction_lines"])
    workspace = Workspace(spark, settings.output_dir)
    return release_corrections(
        lines, saved_routed_records(sources, settings), sources, workspace, settings
    )
