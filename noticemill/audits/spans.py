"""Consistency checks across spans, transactions and enrollment rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, expr, least

from noticemill.functions.rules import Rule, first_match
from noticemill.operators.intervals import (
    flag_covered_points,
    find_overlapping_intervals,
)
from noticemill.plans.keys import MEMBER_KEY, MEMBER_PLAN_KEY
from noticemill.plans.members import build_enrollment_with_segments
from noticemill.plans.segments import get_accepted_enrollments, get_package_spans
from noticemill.settings import DEFAULTS, Settings
from noticemill.sources.tables import Sources


def segment_conflicts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List active members whose enrollment segment differs from the one resolved from spans and transactions.

    The mailing uses ``resolved_segment``, even when it is only the default for a span with no
    segment data.
    """
    return (
        build_enrollment_with_segments(Sources(spark, source), settings)
        .filter("has_span AND own_segment <> segment_id")
        .selectExpr(
            *MEMBER_PLAN_KEY,
            "own_segment",
            "segment_id AS resolved_segment",
            "segment_source"
        )
    )


def transactions_without_span(spark: SparkSession, source: str) -> DataFrame:
    """Find accepted enrollments not covered by a package span, which can leave pending members without a span.

    ``gap_reason`` is 'no_date', 'no_plan_span' (the member has no span in that plan) or
    'outside_spans'.
    """
    sources = Sources(spark, source)
    txns = get_accepted_enrollments(sources["enrollment_txns"]).drop("segment_id")
    gap_rules = (
        Rule("day IS NULL", "no_date"),
        Rule("NOT has_interval", "no_plan_span"),
    )
    return (
        flag_covered_points(
            txns,
            get_package_spans(sources["enrollment_spans"]),
            MEMBER_PLAN_KEY,
            "txn_id",
        )
        .filter("NOT is_covered")
        .withColumn("gap_reason", first_match(gap_rules, "outside_spans"))
        .selectExpr(
            "txn_id",
            MEMBER_KEY,
            "plan_id",
            "pbp AS pbp_id",
            "day AS effective_date",
            "gap_reason",
        )
    )


def span_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Find package spans that overlap an earlier span for the same member, indicating double coverage.

    Spans are compared across all plans. ``covered_until`` is the latest end date of the earlier spans, and
    ``overlap_days`` is the number of days that overlap them.
    """
    spans = get_package_spans(Sources(spark, source)["enrollment_spans"]).drop(
        "plan_id", "pbp"
    )
    overlap_days = datediff(least("end_date", "covered_until"), "start_date") + 1
    return find_overlapping_intervals(spans, [MEMBER_KEY], "span_id").withColumn(
        "overlap_days", overlap_days
    )


def heavy_span_members(
    spark: SparkSession, source: str, *, min_percent: float = 1.0
) -> DataFrame:
    """Find placeholder member keys with a disproportionate share of spans, before they are mailed as real members.

    The counts are exact.
    """
    spans = Sources(spark, source)["enrollment_spans"]
    span_counts = spans.groupBy(MEMBER_KEY).agg(expr("count(*) AS span_estimate"))
    total_spans = spans.agg(count("*")).scalar()
    return span_counts.withColumn("total_spans", total_spans).filter(
        col("span_estimate") * 100 >= col("total_spans") * min_percent
    )
