"""Resolve each member's plan segment from dated spans and transactions.

A package (PBP) span identifies a member's plan but not the segment. The segment is the first
non-blank value from

1. the SEGC span with the latest start date within the package span,
2. the SEGD span with the same start date as that SEGC span, or as the package span if there is none,
3. the latest accepted enrollment transaction within the package span,

defaulting to '000'. Spans and transactions are normalized to a common schema, referred to as facts.
The latest package span per plan is joined to its candidate facts, with salting to handle skew from
catch-all member keys, and then aggregated to select the segment. To resolve all of a member's spans,
window functions over the date-ordered spans and facts are used instead of a join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, isnotnull, lit, max_by

from noticemill.functions.codes import coalesce_segment
from noticemill.functions.dates import date_pair_sort_key
from noticemill.functions.rules import Rule, first_match
from noticemill.operators.picks import latest_struct
from noticemill.operators.skew import HotKeys
from noticemill.plans.keys import MEMBER_KEY, MEMBER_PLAN_KEY
from noticemill.sources.tables import Sources

TIMELINE_KEY = [MEMBER_KEY, "plan_id"]

# Status 5 means accepted. Code 61 is an enrollment; code 80 with reply code 287 is a reinstatement.
IS_ACCEPTED_ENROLLMENT = "trans_status = 5 AND (trans_code = '61' OR (trans_code = '80' AND reply_codes = '287'))"

# Maps each kind of fact that can supply a segment to the column holding its value, in order of precedence.
SEGMENT_SOURCE_COLUMNS = {"SEGC": "segc", "SEGD": "segd", "TXN": "txn"}


def get_package_spans(spans: DataFrame) -> DataFrame:
    """Return the package spans, with ``span_value`` renamed to ``pbp``."""
    return spans.filter("span_type = 'PBP'").selectExpr(
        "span_id", *TIMELINE_KEY, "span_value AS pbp", "start_date", "end_date"
    )


def get_accepted_enrollments(txns: DataFrame) -> DataFrame:
    """Return the accepted enrollment transactions, with the package as ``pbp`` and the effective date as ``day``."""
    return txns.filter(IS_ACCEPTED_ENROLLMENT).selectExpr(
        "txn_id", *TIMELINE_KEY, "pbp_id AS pbp", "effective_date AS day", "segment_id"
    )


def build_span_facts(spans: DataFrame) -> DataFrame:
    """Convert package spans with a plan and segment spans with a start date to the fact schema."""
    is_valid = """
        plan_id IS NOT NULL AND (
            (span_type = 'PBP' AND span_value IS NOT NULL)
            OR (span_type IN ('SEGC', 'SEGD') AND start_date IS NOT NULL))"""
    return spans.filter(is_valid).selectExpr(
        *TIMELINE_KEY,
        "span_type AS kind",
        "if(span_type = 'PBP', span_value, NULL) AS pbp",
        "start_date",
        "if(span_type = 'PBP', end_date, start_date) AS end_date",
        "span_id AS row_id",
        "if(span_type = 'PBP', NULL, span_value) AS segment",
    )


def build_transaction_facts(txns: DataFrame) -> DataFrame:
    """Convert accepted enrollment transactions with a plan and an effective date to the fact schema."""
    is_valid = f"{IS_ACCEPTED_ENROLLMENT} AND plan_id IS NOT NULL AND pbp_id IS NOT NULL AND effective_date IS NOT NULL"
    return txns.filter(is_valid).selectExpr(
        *TIMELINE_KEY,
        "'TXN' AS kind",
        "pbp_id AS pbp",
        "effective_date AS start_date",
        "effective_date AS end_date",
        "txn_id AS row_id",
        "segment_id AS segment",
    )


def build_all_facts(sources: Sources) -> DataFrame:
    """Union the span facts and transaction facts."""
    return build_span_facts(sources["enrollment_spans"]).union(
        build_transaction_facts(sources["enrollment_txns"])
    )


def compact_facts(facts: DataFrame) -> DataFrame:
    """Keep the latest package span per plan and, for each other kind, the latest fact per day and segment.

    The dropped facts cannot affect a current segment, even after new facts arrive. All string columns are
    in the grouping key, which lets Spark use hash aggregation instead of sorting the whole history.
    """
    return (
        facts.selectExpr("*", "if(kind = 'PBP', NULL, start_date) AS day")
        .groupBy(*TIMELINE_KEY, "kind", "pbp", "day", "segment")
        .agg(
            expr("max(start_date) AS start_date"),
            max_by("end_date", date_pair_sort_key("start_date", "end_date")).alias(
                "end_date"
            ),
            expr("max(row_id) AS row_id"),
        )
        .selectExpr(*facts.columns)
    )


def _build_segment_columns() -> dict[str, Column]:
    """Build the ``segment_id`` and ``segment_source`` expressions from a span's ``SEGMENT_SOURCE_COLUMNS``."""
    source = first_match(
        [
            Rule(f"trim({column}) <> ''", kind)
            for kind, column in SEGMENT_SOURCE_COLUMNS.items()
        ],
        "DEFAULT",
    )
    return {
        "segment_id": coalesce_segment(*SEGMENT_SOURCE_COLUMNS.values()),
        "segment_source": source,
    }


def get_latest_package_spans(facts: DataFrame) -> DataFrame:
    """Return the ``span_start`` and ``span_end`` of the latest package span per member and plan."""
    return (
        facts.filter("kind = 'PBP'")
        .groupBy(*MEMBER_PLAN_KEY)
        .agg(
            expr("max(start_date) AS span_start"),
            max_by("end_date", date_pair_sort_key("start_date", "end_date")).alias(
                "span_end"
            ),
        )
    )


def join_candidate_facts(spans: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join rows with a plan, ``span_start`` and ``span_end`` to the facts that could supply their segment.

    Facts for hot keys are salted by row id. SEGD spans and blank SEGC spans are salted by ``day`` instead
    to co-locate them, because a SEGD span applies when a blank SEGC span is selected on the same day.
    """
    segment_facts = (
        facts.filter("kind <> 'PBP'")
        .drop("end_date")
        .withColumnRenamed("start_date", "day")
    )
    hot_keys = HotKeys(segment_facts, TIMELINE_KEY)
    salt = "if(kind = 'TXN' OR (kind = 'SEGC' AND trim(segment) <> ''), row_id, unix_date(day))"
    fact_aliases = {name: f"fact_{name}" for name in (*MEMBER_PLAN_KEY, "slice")}
    salted_facts = hot_keys.scatter(segment_facts, salt).withColumnsRenamed(
        fact_aliases
    )
    key_condition = " AND ".join(
        f"{name} = fact_{name}" for name in (*TIMELINE_KEY, "slice")
    )
    date_condition = "day >= span_start AND (day <= span_end OR (kind = 'SEGD' AND day = span_start))"
    join_condition = expr(
        f"{key_condition} AND (fact_pbp IS NULL OR fact_pbp = pbp) AND {date_condition}"
    )
    return hot_keys.replicate(spans).join(
        salted_facts.hint("merge"), join_condition, "left"
    )


def _with_resolved_segment(
    spans: DataFrame, facts: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``segment_id`` and ``segment_source`` to ``spans``, which must have one row per ``key``."""
    packed_spans = spans.selectExpr(
        *MEMBER_PLAN_KEY, "span_start", "span_end", "struct(*) AS span"
    )
    span_passthrough = expr("any_value(span) AS span")
    daily_aggs = (
        latest_struct(["day", "row_id"], ["segment"], f"kind = '{kind}'").alias(name)
        for kind, name in SEGMENT_SOURCE_COLUMNS.items()
    )
    daily_facts = (
        join_candidate_facts(packed_spans, facts)
        .groupBy(*TIMELINE_KEY, "slice", "pbp", "day")
        .agg(span_passthrough, *daily_aggs)
    )
    # The span's start date is a candidate even with a null SEGC, but is then selected only if no day has a SEGC span.
    anchor = latest_struct(
        ["segc"], ["segd"], "segc IS NOT NULL OR day = span.span_start"
    ).alias("anchor")
    selected_facts = daily_facts.groupBy(*key).agg(
        span_passthrough, anchor, expr("max(txn) AS txn")
    )
    flattened = selected_facts.selectExpr(
        *(column if column in key else f"span.{column}" for column in spans.columns),
        *(
            "anchor.segc.segment AS segc",
            "anchor.segd.segment AS segd",
            "txn.segment AS txn",
        ),
    )
    return flattened.withColumns(_build_segment_columns()).drop(
        *SEGMENT_SOURCE_COLUMNS.values()
    )


def with_plan_segment(members: DataFrame, facts: DataFrame) -> DataFrame:
    """Resolve the segment for one plan per member, identified by ``plan_id`` and ``pbp`` in ``members``.

    Adds ``has_span``, ``span_start``, ``span_end``, ``segment_id`` and ``segment_source``, and leaves
    the rows partitioned by member.
    """
    package_spans = (
        get_latest_package_spans(facts)
        .selectExpr("*", "true AS has_span")
        .hint("merge")
    )
    spans = members.join(package_spans, MEMBER_PLAN_KEY, "left").withColumn(
        "has_span", isnotnull("has_span")
    )
    return _with_resolved_segment(spans, facts, [MEMBER_KEY])


def resolve_latest_segments(facts: DataFrame) -> DataFrame:
    """Resolve the segment of the latest package span per member and plan."""
    return _with_resolved_segment(
        get_latest_package_spans(facts), facts, MEMBER_PLAN_KEY
    )


def _resolve_span_segments(facts: DataFrame, timeline_key: Sequence[str]) -> DataFrame:
    """Return the package spans in ``facts`` with their candidate segments, ``segment_id`` and ``segment_source``."""

    def get_latest_fact(
        kind: str, fields: str, partition_key: Sequence[str], order_column: str
    ) -> Column:
        latest_fact = expr(
            f"max(if(kind = '{kind}', struct(start_date AS day, row_id, {fields}), NULL))"
        )
        return latest_fact.over(
            Window.partitionBy(*partition_key).orderBy(order_column)
        )

    # Segment facts have equal start and end dates, so they can be ordered against either boundary of a span.
    windowed_spans = (
        facts.withColumn(
            "segd", get_latest_fact("SEGD", "segment", timeline_key, "start_date")
        )
        .withColumn("segd", expr("if(segd.day = start_date, segd, NULL)"))
        .filter("kind <> 'SEGD'")
        .withColumn(
            "segc", get_latest_fact("SEGC", "segment, segd", timeline_key, "end_date")
        )
        .filter("kind <> 'SEGC'")
        .withColumn(
            "txn", get_latest_fact("TXN", "segment", [*timeline_key, "pbp"], "end_date")
        )
        .filter("kind = 'PBP'")
    )
    anchored_segd = "if(segc.day >= start_date, segc.segd, segd)"
    candidate_columns = {
        "segc": expr("if(segc.day >= start_date, segc.segment, NULL)"),
        "segd": expr(f"{anchored_segd}.segment"),
        "txn": expr("if(txn.day >= start_date, txn.segment, NULL)"),
        "segd_span_id": expr(f"{anchored_segd}.row_id"),
    }
    return windowed_spans.withColumns(candidate_columns).withColumns(
        _build_segment_columns()
    )


def segment_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each member's current segment, and its source, for every plan they have been enrolled in.

    Returns one row per member and plan, for the latest package span. ``segment_source`` is 'SEGC' or 'SEGD'
    for a segment span, 'TXN' for an enrollment transaction, or 'DEFAULT' if none supplies a segment.
    """
    return resolve_latest_segments(build_all_facts(Sources(spark, source)))


def segment_history(spark: SparkSession, source: str) -> DataFrame:
    """Resolve the segment of every package span, not only the latest, to show a member's past segments."""
    sources = Sources(spark, source)
    package_spans = get_package_spans(sources["enrollment_spans"]).withColumn(
        "kind", lit("PBP")
    )
    segment_facts = compact_facts(build_all_facts(sources).filter("kind <> 'PBP'"))

    hot_keys = HotKeys(package_spans, TIMELINE_KEY)
    facts = hot_keys.scatter(package_spans.distinct(), "span_id").unionByName(
        hot_keys.replicate(segment_facts), allowMissingColumns=True
    )
    return _resolve_span_segments(facts, [*TIMELINE_KEY, "slice"]).selectExpr(
        "span_id",
        *MEMBER_PLAN_KEY,
        "start_date",
        "end_date",
        "segd_span_id",
        "segment_id",
        "segment_source",
    )
