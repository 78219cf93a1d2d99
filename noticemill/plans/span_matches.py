"""Match segment changes and enrollment transactions to the package spans that contain them."""

from pyspark.sql import DataFrame, SparkSession

from noticemill.operators.intervals import match_points
from noticemill.plans.keys import MEMBER_KEY, MEMBER_PLAN_KEY
from noticemill.plans.segments import (
    TIMELINE_KEY,
    get_accepted_enrollments,
    get_package_spans,
)
from noticemill.sources.tables import Sources


def span_segc_match(spark: SparkSession, source: str) -> DataFrame:
    """Count the SEGC spans that start within each package span and return the latest match.

    A count above one means that the member changed segment within the same plan.
    """
    spans = Sources(spark, source)["enrollment_spans"]
    segc_spans = spans.filter("span_type = 'SEGC'").selectExpr(
        *TIMELINE_KEY, "start_date AS day", "span_id", "span_value"
    )
    return match_points(
        get_package_spans(spans).drop("pbp"),
        segc_spans,
        TIMELINE_KEY,
        "span_id",
        "span_id",
    ).selectExpr(
        "span_id",
        *TIMELINE_KEY,
        "match_count AS segc_count",
        "last_match.span_id AS segc_span_id",
        "last_match.day AS segc_start",
        "last_match.span_value AS segc_value",
    )


def span_transaction_match(spark: SparkSession, source: str) -> DataFrame:
    """Count the accepted enrollment transactions within each package span and return the latest match.

    A span with no match has no supporting transaction.
    """
    sources = Sources(spark, source)
    spans = get_package_spans(sources["enrollment_spans"])
    txns = get_accepted_enrollments(sources["enrollment_txns"])
    return match_points(spans, txns, MEMBER_PLAN_KEY, "span_id", "txn_id").selectExpr(
        "span_id",
        MEMBER_KEY,
        "match_count AS txn_count",
        "last_match.txn_id",
        "last_match.day AS txn_date",
        "last_match.segment_id AS txn_segment",
    )
