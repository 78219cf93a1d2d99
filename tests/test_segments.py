"""Tests for member segment resolution. Every job that resolves segments must agree on each case."""

from datetime import date

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from noticemill.plans.members import member_base
from noticemill.plans.segments import (
    get_latest_package_spans,
    join_candidate_facts,
    segment_history,
    segment_resolution,
)
from tests.builder import CampaignBuilder
from tests.checks import collect_by_key, session_options

FIRST = date(2025, 1, 1)
MIDDLE = date(2025, 6, 1)
LAST = date(2025, 12, 31)
BEFORE = date(2024, 12, 31)
AFTER = date(2026, 1, 1)

# Each case: (end date of a PBP span starting on FIRST, facts in insertion order, expected segment and source).
CASES = {
    "nothing": (LAST, [], ("000", "DEFAULT")),
    "segc on the first day": (LAST, [("SEGC", FIRST, " 001 ")], ("001", "SEGC")),
    "segc on the last day": (LAST, [("SEGC", LAST, "001")], ("001", "SEGC")),
    "segc just outside": (
        LAST,
        [("SEGC", BEFORE, "001"), ("SEGC", AFTER, "002")],
        ("000", "DEFAULT"),
    ),
    "the later segc": (
        LAST,
        [("SEGC", MIDDLE, "002"), ("SEGC", FIRST, "001")],
        ("002", "SEGC"),
    ),
    "a corrected segc": (
        LAST,
        [("SEGC", MIDDLE, "002"), ("SEGC", MIDDLE, "001")],
        ("001", "SEGC"),
    ),
    "a blank segc hides older ones": (
        LAST,
        [("SEGC", FIRST, "001"), ("SEGC", MIDDLE, " ")],
        ("000", "DEFAULT"),
    ),
    "segd with the span": (LAST, [("SEGD", FIRST, "002")], ("002", "SEGD")),
    "segd on another day": (LAST, [("SEGD", MIDDLE, "002")], ("000", "DEFAULT")),
    "segd with a blank segc": (
        LAST,
        [("SEGC", MIDDLE, None), ("SEGD", MIDDLE, "002")],
        ("002", "SEGD"),
    ),
    "segd left behind by a segc": (
        LAST,
        [("SEGC", MIDDLE, ""), ("SEGD", FIRST, "002")],
        ("000", "DEFAULT"),
    ),
    "segd beats a transaction": (
        LAST,
        [("SEGD", FIRST, "002"), ("TXN", MIDDLE, "003")],
        ("002", "SEGD"),
    ),
    "the later transaction": (
        LAST,
        [("TXN", LAST, "003"), ("TXN", FIRST, "004")],
        ("003", "TXN"),
    ),
    "a transaction outside": (LAST, [("TXN", AFTER, "003")], ("000", "DEFAULT")),
    "no end contains nothing": (
        None,
        [("SEGC", FIRST, "001"), ("TXN", FIRST, "003")],
        ("000", "DEFAULT"),
    ),
    "no end still has a segd": (
        None,
        [("SEGC", FIRST, "001"), ("SEGD", FIRST, "002")],
        ("002", "SEGD"),
    ),
    "a reversed span still has a segd": (
        BEFORE,
        [("SEGD", FIRST, "002"), ("TXN", FIRST, "003")],
        ("002", "SEGD"),
    ),
}
EXPECTED_SEGMENTS = {name: expected for name, (_, _, expected) in CASES.items()}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    campaign = CampaignBuilder(tmp_path_factory.mktemp("segments"))
    for key, (end_date, facts, _) in enumerate(CASES.values()):
        campaign.member(key, segment_id="009")
        campaign.span(key, "PBP", "001", start_date=FIRST, end_date=end_date)
        campaign.span(key, "SEGC", "008", start_date=LAST, plan_id="X2000")
        campaign.add(
            "enrollment_txns",
            mem_cod_num=key,
            effective_date=LAST,
            segment_id="008",
            pbp_id="002",
        )
        for kind, effective_date, segment in facts:
            if kind == "TXN":
                campaign.add(
                    "enrollment_txns",
                    mem_cod_num=key,
                    effective_date=effective_date,
                    segment_id=segment,
                )
            else:
                campaign.span(key, kind, segment, start_date=effective_date)
    return campaign.source()


def collect_by_case(df, *columns):
    return {
        list(CASES)[key]: values
        for key, values in collect_by_key(df, "mem_cod_num", *columns).items()
    }


@pytest.mark.parametrize("job", [segment_resolution, segment_history])
def test_resolves_expected_segment_and_source(spark, source, job):
    assert (
        collect_by_case(job(spark, source), "segment_id", "segment_source")
        == EXPECTED_SEGMENTS
    )


def test_member_base_resolves_same_segments(spark, source):
    expected = {name: segment for name, (segment, _) in EXPECTED_SEGMENTS.items()}
    assert collect_by_case(member_base(spark, source), "segment_id") == expected


def test_falls_back_to_enrollment_segment_only_when_no_span_exists(spark, campaign):
    campaign.member(1, segment_id=" 002 ")
    campaign.member(2, segment_id=" ")
    campaign.member(3, segment_id="002")
    campaign.span(3, "PBP", "001", start_date=None, end_date=None)
    assert collect_by_key(
        member_base(spark, campaign.source()), "mem_cod_num", "segment_id"
    ) == {1: "002", 2: "000", 3: "000"}


def test_uses_only_accepted_enrollment_and_reinstatement_transactions(spark, campaign):
    qualifying_txns = [("61", None, 5), ("80", "287", 5)]
    ignored_txns = [
        ("80", "011,287", 5),
        ("80", None, 5),
        ("61", None, 4),
        ("51", "287", 5),
    ]
    for key, (code, reply_codes, status) in enumerate(qualifying_txns + ignored_txns):
        campaign.span(key, "PBP", "001")
        values = {
            "trans_code": code,
            "reply_codes": reply_codes,
            "trans_status": status,
        }
        campaign.add(
            "enrollment_txns",
            mem_cod_num=key,
            effective_date=MIDDLE,
            segment_id="003",
            **values,
        )
    segments = collect_by_key(
        segment_resolution(spark, campaign.source()), "mem_cod_num", "segment_id"
    )
    assert {key for key, segment in segments.items() if segment == "003"} == {0, 1}


def test_skewed_member_key_is_distributed_across_partitions(spark):
    facts_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id div 30) AS mem_cod_num",
        "'X1000' AS plan_id",
        "if(id % 30 = 1, 'PBP', 'TXN') AS kind",
        "'001' AS pbp",
        "date_add(DATE '2016-01-01', int(id)) AS start_date",
        "DATE '2199-12-31' AS end_date",
        "id AS row_id",
        "'001' AS segment",
    )
    options = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_options(spark, options):
        joined_df = join_candidate_facts(
            get_latest_package_spans(facts_df), facts_df
        ).withColumn("task", spark_partition_id())
        hot_row_counts = collect_by_key(
            joined_df.groupBy("task").agg(expr("count_if(mem_cod_num = 0) AS hot")),
            "task",
            "hot",
        ).values()
    assert (
        sum(hot_row_counts) > 10_000 and max(hot_row_counts) < sum(hot_row_counts) / 6
    )
