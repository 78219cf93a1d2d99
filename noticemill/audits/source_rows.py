"""Audits for invalid or ambiguous enrollment and demographic rows."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from noticemill.functions.dates import parse_date_prefix
from noticemill.functions.rules import Rule, first_match
from noticemill.operators.picks import latest_struct, get_latest_per_key
from noticemill.plans.enrollment import (
    ENROLLMENT_ORDER,
    OPEN_END_DATE,
    filter_active_rows,
    find_bad_dates,
    get_current_enrollment,
    raise_on_bad_dates,
)
from noticemill.plans.keys import MEMBER_KEY
from noticemill.plans.locations import IS_PHYSICAL, IS_PHYSICAL_OR_MAILING
from noticemill.plans.members import HAS_REQUIRED_ROWS, with_required_rows
from noticemill.settings import DEFAULTS, Settings
from noticemill.sinks.workspace import Workspace
from noticemill.sources.tables import Sources

# The source columns that feed required mailing fields.
PROFILED_COLUMNS = {
    "members": ("member_id", "plan_id", "pbp", "segment_id"),
    "member_info": ("first_name", "last_name", "language_code", "scc1"),
    "addresses": ("address1", "city", "state_code", "zip"),
}


def bad_date_quarantine(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write enrollment rows with unparseable dates to the ``bad_date_quarantine`` table.

    These rows are otherwise dropped silently. With ``strict_dates``, the job fails after writing them.

    ``problem`` is 'blank', 'impossible_date' or 'wrong_format'. Null dates count as missing, not invalid.
    """
    bad_dates = find_bad_dates(Sources(spark, source)["members"])
    quarantined = Workspace(spark, settings.output_dir).save(
        "bad_date_quarantine", bad_dates
    )
    if settings.strict_dates:
        raise_on_bad_dates(quarantined)
    return quarantined


def source_quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count null, blank and untrimmed values in the columns that feed required fields, with one scan per table.

    Returns one row per table and column. Counts include all source systems and duplicate rows.
    """
    sources = Sources(spark, source)

    def build_metrics_expr(table: str, column: str) -> str:
        return f"""struct(
            '{table}' AS table_name,
            '{column}' AS column_name,
            count(*) AS row_count,
            count_if({column} IS NULL) AS null_count,
            count_if(trim({column}) = '') AS blank_count,
            count_if(trim({column}) NOT IN ('', {column})) AS padded_count,
            max(length({column})) AS max_length)"""

    profiles = (
        sources[table].selectExpr(
            f"array({', '.join(build_metrics_expr(table, column) for column in columns)}) AS profile"
        )
        for table, columns in PROFILED_COLUMNS.items()
    )
    return reduce(DataFrame.union, profiles).selectExpr("inline(profile)")


def dropped_member_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List active members the extract silently drops because a demographic, status or plan row is missing."""
    sources = Sources(spark, source)
    members = with_required_rows(
        get_current_enrollment(sources["members"], settings), sources, settings
    )
    return members.filter(f"({HAS_REQUIRED_ROWS}) IS NULL").selectExpr(
        *(MEMBER_KEY, "member_id", "plan_id", "pbp", "status_code"),
        *(
            f"has_{row_type} IS NULL AS no_{row_type}"
            for row_type in ("demographics", "status", "plan")
        ),
    )


def disenrollment_review(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how active enrollments end and whether including open-ended rows would change the selected row.

    The business rule calls for members with no future disenrollment. By default, the extract keeps
    members who have one and drops those with no term date. This report shows both groups.

    ``term_kind`` is 'no_term', 'open' or 'future_disenrollment'. ``pick_change`` is 'added',
    'other_row' or 'same'.
    """
    value_columns = ["plan_id", "pbp", "term_date"]
    term_rules = (
        Rule("pick.term_date IS NULL", "no_term"),
        Rule(f"term_day >= {OPEN_END_DATE}", "open"),
    )
    change_rules = (
        Rule("dated IS NULL", "added"),
        Rule("dated.enrollment_id <> pick.enrollment_id", "other_row"),
    )
    return (
        filter_active_rows(
            Sources(spark, source)["members"], replace(settings, keep_open_ended=True)
        )
        .groupBy(MEMBER_KEY)
        .agg(
            latest_struct(ENROLLMENT_ORDER, value_columns).alias("pick"),
            latest_struct(ENROLLMENT_ORDER, where="term_date IS NOT NULL").alias(
                "dated"
            ),
        )
        .withColumn("term_day", parse_date_prefix("pick.term_date"))
        .select(
            *(MEMBER_KEY, "pick.enrollment_id", "pick.plan_id", "pick.pbp", "term_day"),
            first_match(term_rules, "future_disenrollment").alias("term_kind"),
            first_match(change_rules, "same").alias("pick_change"),
        )
    )


def latest_pick_ties(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find members whose latest enrollment, address or county has tied dates, making row ID the tiebreaker.

    Returns one row per member and ``pick_name``: 'enrollment', 'physical_address', 'mailing_address' or
    'county_span'. Duplicate rows do not count as ties.
    """
    sources = Sources(spark, source)
    enrollments = filter_active_rows(sources["members"], settings).selectExpr(
        "'enrollment' AS pick_name",
        MEMBER_KEY,
        "current_eff_date",
        "date(NULL) AS start_date",
        "enrollment_id AS row_id",
    )
    address_type = f"if({IS_PHYSICAL}, 'physical_address', 'mailing_address')"
    addresses = sources["addresses"].filter(IS_PHYSICAL_OR_MAILING)
    county_spans = sources["enrollment_spans"].filter("span_type = 'SCC'")
    candidates = enrollments.union(
        addresses.selectExpr(
            address_type, MEMBER_KEY, "NULL", "start_date", "address_id"
        )
    ).union(
        county_spans.selectExpr(
            "'county_span'", MEMBER_KEY, "NULL", "start_date", "span_id"
        )
    )

    group_keys = ["pick_name", MEMBER_KEY]
    order_columns = ["current_eff_date", "start_date"]
    tie_counts = candidates.groupBy(*group_keys, *order_columns).agg(
        expr("count(DISTINCT row_id) AS tied_rows"), expr("max(row_id) AS chosen_id")
    )
    return (
        get_latest_per_key(tie_counts, group_keys, order_columns)
        .filter("tied_rows > 1")
        .drop(*order_columns)
    )
