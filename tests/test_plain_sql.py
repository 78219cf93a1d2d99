"""Tests that each job with a reference SQL query returns the same rows and uses a scalable physical plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from noticemill.plain_sql import has_plain_sql
from noticemill.registry import JOBS
from tests.builder import TablesBuilder
from tests.checks import assert_matches_sql, get_physical_plan

UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|collect_list|collect_set|GlobalLimit"


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return TablesBuilder().write(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", [name for name in JOBS if has_plain_sql(name)])
def test_job_matches_sql_on_sample_adversarial_and_empty_tables(
    spark, sample, hostile, empty, name
):
    def validate_job(source):
        result_df = JOBS[name](spark.newSession(), source)
        assert re.findall(UNSCALABLE_OPERATORS, get_physical_plan(result_df)) == []
        return assert_matches_sql(result_df, name, source)

    with ThreadPoolExecutor() as pool:
        _, adversarial_row_count, _ = pool.map(validate_job, [sample, hostile, empty])
    assert adversarial_row_count > 0, "the hostile tables should give every job work"
