"""Ordered rules that classify each extract row as valid, fallout, missing material or do-not-report."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import format_string

from noticemill.functions.rules import Rule, first_match
from noticemill.plans.extract import EXTRACT_COLUMNS, build_extract
from noticemill.plans.keys import MEMBER_KEY
from noticemill.settings import DEFAULTS, Settings
from noticemill.sources.tables import Sources

# Required columns and their comment labels, in evaluation order. A null value marks the row as fallout.
FALLOUT_COLUMNS = {
    "mail_address1": "mailing address",
    "member_id": "member ID",
    "first_name": "first name",
    "last_name": "last name",
    "mail_city": "mail address city",
    "mail_state": "mail address state",
    "mail_zip": "mail address zip",
    "plan_name": "plan name",
    "phy_state": "physical address state",
}
PENDING_WITHOUT_SPAN = (
    "Fallout, member status pending with effective date in future with no span"
)


def _build_status_rules(settings: Settings) -> list[Rule]:
    not_enrolled = "current_status = 'Not Enrolled'"
    if settings.withhold_only_voided_ids:
        not_enrolled += " AND endswith(member_id, 'XX')"
    pending = "current_status = 'Pending'"
    run_date = f"DATE '{settings.run_date.isoformat()}'"
    return [
        Rule(not_enrolled, "Do not report, not enrolled"),
        Rule(
            f"{pending} AND span_start IS NULL AND eff_day < {run_date}",
            "Do not report, member effective date is in the past, has no span and is considered canceled",
        ),
        Rule(
            f"{pending} AND span_start IS NULL AND eff_day >= {run_date}",
            PENDING_WITHOUT_SPAN,
        ),
        Rule(pending, "Valid, status pending and effectivedate in future with span"),
    ]


def build_comment(settings: Settings) -> Column:
    """Build the comment for an extract row. Users and routing logic depend on the exact wording."""
    rules = [
        Rule(
            "physical_state <> county_state",
            format_string(
                "Valid, Physical Address State %s, SCC State %s",
                "physical_state",
                "county_state",
            ),
        ),
        *(
            Rule(f"{column} IS NULL", f"Fallout, no {label}")
            for column, label in FALLOUT_COLUMNS.items()
        ),
        Rule("material_id IS NULL", "BOM, Missing Data"),
        *_build_status_rules(settings),
        Rule("scc_code IS NULL", "Fallout, no SCC"),
    ]
    return first_match(rules, otherwise="Valid")


def build_status_comment(settings: Settings) -> Column:
    """Build the comment from enrollment status alone. In :func:`build_comment`, earlier rules take precedence."""
    return first_match(_build_status_rules(settings), otherwise="Valid")


def classify(extract: DataFrame, settings: Settings) -> DataFrame:
    """Classify each row, returning ``comments`` followed by the extract columns."""
    return extract.withColumn("comments", build_comment(settings)).selectExpr(
        "comments", *EXTRACT_COLUMNS
    )


def classify_voided_ids(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag rows whose comment changes if not-enrolled members are withheld only when their card id is voided.

    A voided card id ends in XX. The ``withhold_only_voided_ids`` setting enables this rule for pipeline runs.
    """
    voided_only_comment = build_comment(
        replace(settings, withhold_only_voided_ids=True)
    )
    baseline_comment = build_comment(replace(settings, withhold_only_voided_ids=False))
    return (
        build_extract(Sources(spark, source), settings)
        .withColumns(
            {"comments": voided_only_comment, "broad_comments": baseline_comment}
        )
        .selectExpr(
            MEMBER_KEY,
            "member_id",
            "current_status",
            "comments",
            "comments <> broad_comments AS comment_changed",
        )
    )
