"""Physical plan tests that use small tables to catch performance problems at cluster scale."""

import re

import pytest

from noticemill.audits.identity import member_identity_groups
from noticemill.audits.spans import span_overlaps
from noticemill.jobs.runs import get_daily_candidates
from noticemill.plans.enrollment import current_enrollment
from noticemill.plans.members import member_base
from noticemill.plans.segments import segment_history, segment_resolution
from noticemill.plans.span_matches import span_segc_match
from noticemill.plans.vendor import row_routing
from noticemill.reports.responses import get_unconfirmed_records
from noticemill.reports.scope import excluded_members
from noticemill.settings import DEFAULTS
from noticemill.sinks.workspace import Workspace
from noticemill.sources.tables import Sources
from tests.checks import assert_matches_sql, get_physical_plan, session_options


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins to simulate large tables, and avoid truncating plan metadata."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    with session_options(spark, options):
        yield


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def get_final_plan(df):
    """Execute the DataFrame and return its final adaptive plan, where a reused exchange shows its scan only once."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, large_tables):
    [scan] = find_table_scans(
        get_physical_plan(current_enrollment(spark, sample)), "members"
    )
    assert "EqualTo(src_data_key,210)" in scan and "date_created" not in scan


def test_excluded_members_does_not_scan_addresses(spark, sample, large_tables):
    assert (
        find_table_scans(
            get_physical_plan(excluded_members(spark, sample)), "addresses"
        )
        == []
    )


def test_history_tables_are_aggregated_or_salted_before_first_shuffle(
    spark, sample, large_tables
):
    lines = get_physical_plan(member_base(spark, sample)).splitlines()
    salted_exchanges = []
    for table in (
        "members",
        "member_info",
        "addresses",
        "enrollment_spans",
        "enrollment_txns",
    ):
        scan_indices = [
            lines.index(scan) for scan in find_table_scans("\n".join(lines), table)
        ]
        assert scan_indices
        for scan_index in scan_indices:
            operator = re.findall(
                "Exchange hashpartitioning.*|partial_", "\n".join(lines[:scan_index])
            )[-1]
            if operator != "partial_":
                salted_exchanges.append(operator)
    assert len(salted_exchanges) == 2 and all(
        "fact_slice" in operator for operator in salted_exchanges
    )


def test_member_level_tables_are_not_broadcast(spark, sample):
    joins = re.findall(
        r"(\w+Join) \[(?:member|mem_cod_num)#",
        get_physical_plan(row_routing(spark, sample)),
    )
    assert joins == ["SortMergeJoin"] * 5


def test_extract_broadcasts_only_hot_key_buckets(spark, hostile, large_tables):
    routing_df = row_routing(spark, hostile)
    assert set(
        re.findall(r"Broadcast\w+Join \W*(\w+)", get_physical_plan(routing_df))
    ) == {"key_bucket"}
    assert_matches_sql(routing_df, "row_routing", hostile)


@pytest.mark.parametrize(
    "job", [span_overlaps, span_segc_match, segment_history, segment_resolution]
)
def test_spans_are_scanned_at_most_three_times(spark, hostile, large_tables, job):
    assert len(
        find_table_scans(get_final_plan(job(spark, hostile)), "enrollment_spans")
    ) in (1, 2, 3)


def test_unconfirmed_records_scan_sent_letters_once(spark, hostile, large_tables):
    assert (
        len(
            find_table_scans(
                get_final_plan(get_unconfirmed_records(Sources(spark, hostile))),
                "sent_letters",
            )
        )
        == 1
    )


def test_identity_groups_scan_each_source_once(
    spark, sample, large_tables, monkeypatch
):
    plans, original_save = [], Workspace.save
    monkeypatch.setattr(
        Workspace,
        "save",
        lambda self, name, df: plans.append(get_physical_plan(df))
        or original_save(self, name, df),
    )
    plans.append(get_physical_plan(member_identity_groups(spark, sample)))
    assert [
        len(find_table_scans("\n".join(plans), table))
        for table in ("members", "enrollment_spans")
    ] == [1, 1]


def test_daily_run_filters_out_earlier_enrollments_before_history_joins(spark, sample):
    plan = get_physical_plan(
        get_daily_candidates(Sources(spark, sample), Workspace(spark), DEFAULTS)
    )
    operators = re.findall(r"SortMergeJoin|Filter.*year\(|FileScan", plan)
    assert "year(" in operators[operators.index("FileScan") - 1]


def test_addresses_are_joined_only_to_members_of_listed_areas(
    spark, sample, large_tables
):
    plan = get_physical_plan(row_routing(spark, sample))
    joins = re.findall(r"Join \[mem_cod_num|scc_code#\d+\], LeftSemi", plan)
    assert "LeftSemi" in joins[1]
