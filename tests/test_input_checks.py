"""Input validation tests: jobs must not write output if a column is missing or, in strict mode, a date is unparseable."""

import inspect
import uuid
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from noticemill.errors import SchemaError
from noticemill.registry import JOB_GROUPS, JOBS
from tests.builder import CampaignBuilder
from tests.checks import read_file_contents

EXTRACT_JOBS = [
    *(
        job.__name__
        for job in (
            *JOB_GROUPS["The extract"],
            *JOB_GROUPS["The extract under other rules"],
        )
    ),
    *(
        "mailing_run",
        "daily_new_mailing",
        "daily_cycle_run",
        "mailing_files",
        "error_files",
        "summary_report",
    ),
    *("corrected_error_release", "warehouse_extract_run"),
]


def rename_parquet_column(path, column=None):
    table = pq.read_table(path)
    pq.write_table(
        table.rename_columns({column or table.column_names[-1]: "renamed"}), path
    )


@pytest.fixture(scope="module")
def damaged(tmp_path_factory):
    source = CampaignBuilder(tmp_path_factory.mktemp("damaged")).source()
    for path in Path(source).iterdir():
        rename_parquet_column(path)
    return source


def test_schema_error_leaves_existing_output_unchanged(spark, campaign, settings):
    campaign.member(1)
    source = campaign.source()
    JOBS["summary_report"](spark, source, settings)
    previous_output = read_file_contents(settings.output_dir)
    rename_parquet_column(f"{source}/members.parquet", "term_date")
    with pytest.raises(SchemaError, match="members.term_date"):
        JOBS["summary_report"](spark, source, settings)
    assert read_file_contents(settings.output_dir) == previous_output
