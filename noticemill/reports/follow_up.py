"""Reports on members still due a letter. Set the campaign's ``output_dir`` to include results from previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from noticemill.functions.rules import Rule, first_match
from noticemill.jobs.corrections import ReleaseQueue, saved_routed_records
from noticemill.jobs.ledger import get_sent_letters
from noticemill.jobs.runs import is_in_daily_scope
from noticemill.operators.skew import HotKeys
from noticemill.plans.corrections import evaluate_corrections, parse_correction_lines
from noticemill.plans.keys import LETTER_KEY, MEMBER_KEY
from noticemill.plans.vendor import build_routed_records
from noticemill.reports.mailing import filter_records_without_letter
from noticemill.reports.responses import get_first_mail_dates
from noticemill.settings import DEFAULTS, Settings
from noticemill.sinks.workspace import Workspace
from noticemill.sources.tables import Sources

# Notice delivery statuses in priority order; the first matching rule applies.
NOTICE_STATUS_RULES = (
    Rule("first_mail_date IS NOT NULL", "mailed"),
    Rule("first_file_date IS NOT NULL", "at_vendor"),
    Rule("has_released_line OR (route = 'mail' AND concerns_daily_run)", "queued"),
    Rule("route = 'mail'", "missed"),
    Rule("NOT has_released_line", "correction_held"),
)


def missed_members(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the members who are due a letter for their plan segment but have not been sent one.

    The daily run only covers this year's enrollees and members whose correction was released, so
    rows where ``daily_run_sends`` is false need manual intervention.
    """
    sources = Sources(spark, source)
    workspace = Workspace(spark, settings.output_dir)
    due_records = (
        ReleaseQueue(workspace)
        .apply(build_routed_records(sources, settings), settings)
        .filter("route = 'mail'")
    )
    return filter_records_without_letter(
        due_records, get_sent_letters(sources, workspace)
    ).select(
        *LETTER_KEY,
        "member_id",
        "eff_day",
        is_in_daily_scope(settings).alias("daily_run_sends")
    )


def notice_delivery_status(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the delivery status for every member due a letter, to confirm that all of them receive one.

    ``notice_status`` is 'mailed' once the vendor reports a mail date, 'at_vendor' once the letter is in an
    outbound file, and 'queued' if the next ``daily_cycle_run`` will send it. The other statuses need manual
    action: 'missed' (complete, but no run will send it), 'correction_held' and 'awaiting_correction'.
    """
    sources = Sources(spark, source)
    workspace = Workspace(spark, settings.output_dir)
    correction_lines = parse_correction_lines(sources["correction_lines"])
    letters = get_sent_letters(sources, workspace)
    routed = saved_routed_records(sources, settings)
    correction_outcomes = evaluate_corrections(
        correction_lines, routed, letters, sources, settings
    )
    release_flags = correction_outcomes.groupBy(MEMBER_KEY).agg(
        expr("bool_or(outcome = 'released') AS has_released_line")
    )

    sent_records = letters.groupBy(*LETTER_KEY, "record_id").agg(
        expr("min(file_date) AS file_date")
    )
    letters_with_mail_dates = HotKeys(sent_records, ["record_id"]).left_join(
        sent_records, MEMBER_KEY, get_first_mail_dates(sources["inbox_lines"])
    )
    first_dates = letters_with_mail_dates.groupBy(*LETTER_KEY).agg(
        expr("min(file_date) AS first_file_date"),
        expr("min(mail_date) AS first_mail_date"),
    )
    due_records = routed.filter("route <> 'withheld'").selectExpr(
        "*", "route AS source_route"
    )
    return (
        ReleaseQueue(workspace)
        .apply(due_records, settings)
        .withColumn("concerns_daily_run", is_in_daily_scope(settings))
        .join(first_dates, LETTER_KEY, "left")
        .join(release_flags, MEMBER_KEY, "left")
        .withColumn(
            "notice_status", first_match(NOTICE_STATUS_RULES, "awaiting_correction")
        )
        .selectExpr(
            *LETTER_KEY,
            "source_route AS route",
            "first_file_date",
            "first_mail_date",
            "notice_status"
        )
    )
