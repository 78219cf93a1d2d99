"""End-to-end tests that the initial and daily runs send each letter exactly once."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from noticemill.errors import BadDateError, JobError, MismatchError, SchemaError
from noticemill.jobs import deliveries
from noticemill.jobs.corrections import ReleaseQueue, corrected_error_release
from noticemill.jobs.deliveries import error_files, mailing_files, summary_report
from noticemill.jobs.feeds import export_ledger
from noticemill.jobs.ledger import Ledger
from noticemill.jobs.runs import daily_cycle_run, daily_new_mailing, mailing_run
from noticemill.reports.follow_up import missed_members, notice_delivery_status
from noticemill.sinks.named_files import StagedFiles
from noticemill.sinks.workspace import Workspace
from noticemill.sources.tables import Sources
from tests.builder import append_source_file
from tests.checks import (
    Stop,
    to_multiset,
    collect_by_key,
    read_file_contents,
    read_mailed_card_ids,
    read_csv_folder,
    inject_failure,
)

MAILING_FILE_NAME = "2026SAR_Mailing_Fulfillment_X1000_001_001_20251001.csv"
ERROR_FILE_NAME = "2026SAR_Mailing_Fulfillment_X1000_001_001_20251001_error.csv"
HEADER = (
    "Member ID\tFirstName\tLastName\tAddr1\tAddr2\tCity\tState\tZip\tCContract\tCPBP\tCSegment\tPlan Name\tSCC Code\t"
    "Language\tAlternate Format\tCounty\tPhysicalState\tPlan State\tRecord ID\tRecord Type\tMaterial ID\t"
    "Plan Replacement ID"
)
RECORD_TEMPLATE = (
    "{card}\t{name}\tQuill\t1 Elm St\t\tAlphaville\tAA\t01234\tX1000\t001\t001\tHarbor HMO\t01001\t"
    "ENGLISH\t\tAlder\tAA\tAlphastate\t{card}_SAR_20251001\tSAR_MAPD\tLETTER_A\tINSERT_A"
)
INITIAL_FILES = {
    f"mailing/20251001/{MAILING_FILE_NAME}": [
        HEADER,
        RECORD_TEMPLATE.format(card="M1", name="Ada"),
        RECORD_TEMPLATE.format(card="M2", name="Ada"),
    ],
    f"error/20251001/{ERROR_FILE_NAME}": [
        f"{HEADER}\tcomments\tmissing_fields",
        RECORD_TEMPLATE.format(card="M3", name="")
        + "\tFallout, no first name\tfirst_name",
    ],
    "summary/20251001/MAPD_SAR_Summary_20251001.csv": [
        "contract_id,pbp,segment_id,member_count",
        "X1000,001,001,2",
    ],
    "missing_mail_date/20251001/SAR_MissingMailDate_20251001.csv": [
        "member_id,record_id",
        "M2,M2_SAR_20250902",
    ],
}


@pytest.fixture
def members(campaign):
    """Add two mailable members (one already sent a letter), one with a data error and one withheld."""
    campaign.member(1)
    campaign.member(2)
    campaign.letter(2)
    campaign.member(3, info={"first_name": None})
    campaign.member(4, status_code="3")
    return campaign


def with_next_run_date(settings):
    return replace(settings, run_date=date(2025, 10, 2))


def assert_initial_output(spark, settings):
    all_files = read_file_contents(Path(settings.output_dir, "files"))
    current_files = {
        path: content.decode().splitlines()
        for path, content in all_files.items()
        if "_superseded" not in path
    }
    assert current_files == INITIAL_FILES
    letters_df = Ledger(Workspace(spark, settings.output_dir)).letters()
    assert collect_by_key(letters_df, "mem_cod_num", "file_name") == {
        1: MAILING_FILE_NAME,
        2: MAILING_FILE_NAME,
    }


def test_initial_run_is_idempotent(spark, members, settings):
    for _ in range(2):
        manifest_df = mailing_run(spark, members.source(), settings)
        counts = collect_by_key(manifest_df, "file_kind", "record_count")
        assert counts == {
            "mailing": 2,
            "error": 1,
            "summary": 1,
            "missing_mail_date": 1,
        }
        assert_initial_output(spark, settings)
    assert Workspace(spark, settings.output_dir).load("classified_extract").count() == 4


@pytest.mark.parametrize(
    "step",
    [(StagedFiles, "write", 2), (StagedFiles, "publish", 2), (Ledger, "record", 1)],
    ids=lambda step: step[1],
)
def test_failed_initial_run_succeeds_on_retry(
    spark, members, settings, monkeypatch, step
):
    inject_failure(monkeypatch, *step)
    with pytest.raises(Stop):
        mailing_run(spark, members.source(), settings)
    mailing_run(spark, members.source(), settings)
    assert_initial_output(spark, settings)


def test_summary_count_mismatch_prevents_publishing(
    spark, members, settings, monkeypatch
):
    original_count_mailed = deliveries.count_mailed
    monkeypatch.setattr(
        deliveries,
        "count_mailed",
        lambda routed_df: original_count_mailed(routed_df.union(routed_df)),
    )
    with pytest.raises(MismatchError, match="holds 2 instead of 4"):
        mailing_run(spark, members.source(), settings)
    assert read_file_contents(Path(settings.output_dir, "files")) == {}


@pytest.mark.parametrize("job", [mailing_run, daily_new_mailing, mailing_files])
def test_all_schema_errors_are_reported_before_any_write(spark, members, settings, job):
    source = members.source(without=["materials"])
    addresses_path = f"{source}/addresses.parquet"
    pq.write_table(pq.read_table(addresses_path).drop_columns("zip"), addresses_path)
    with pytest.raises(
        SchemaError,
        match="addresses.zip should be string but is missing; materials cannot be read",
    ):
        job(spark, source, settings)
    assert not Path(settings.output_dir).exists()


def test_strict_mode_rejects_unparseable_date(spark, members, settings):
    members.member(5, term_date="12/31/2199")
    with pytest.raises(BadDateError, match="12/31/2199"):
        mailing_run(spark, members.source(), replace(settings, strict_dates=True))
    assert not Path(settings.output_dir).exists()


def test_mailing_files_support_comma_delimiter_and_one_file_per_plan(
    spark, members, settings
):
    members.add("inclusion", segment_id="002")
    members.add("materials", segment_id="002")
    members.member(5, segment_id="002")
    per_plan_settings = replace(
        settings, file_per_segment=False, field_separator=",", file_prefix="Notice"
    )
    mailing_files(spark, members.source(), per_plan_settings)
    files = read_csv_folder(Path(settings.output_dir, "files/mailing/20251001"), ",")
    assert {name: [line[0] for line in lines[1:]] for name, lines in files.items()} == {
        "Notice_X1000_001_20251001.csv": ["M1", "M2", "M5"]
    }


def test_daily_runs_send_each_new_enrollee_one_letter(spark, members, settings):
    members.member(5, current_eff_date="2024-12-31")
    members.member(6)
    members.letter(6, segment_id="002")
    new_letters_df = daily_new_mailing(spark, members.source(), settings)
    assert collect_by_key(new_letters_df, "member_id", "file_name") == {
        "M1": MAILING_FILE_NAME,
        "M6": MAILING_FILE_NAME,
    }
    assert list(read_csv_folder(Path(settings.output_dir, "files/error/20251001"))) == [
        ERROR_FILE_NAME
    ]

    members.member(7)
    members.member(8)
    members.letter(8, file_name="sent by hand.csv")
    assert daily_new_mailing(spark, members.source(), settings).isEmpty()
    daily_new_mailing(spark, members.source(), with_next_run_date(settings))
    assert read_mailed_card_ids(settings) == {
        "20251001": ["M1", "M6"],
        "20251002": ["M7"],
    }


def test_next_daily_run_recovers_from_failure_between_publish_and_ledger_write(
    spark, members, settings, monkeypatch
):
    inject_failure(monkeypatch, Ledger, "record")
    with pytest.raises(Stop):
        daily_new_mailing(spark, members.source(), settings)
    members.member(7)
    daily_new_mailing(spark, members.source(), with_next_run_date(settings))
    assert read_mailed_card_ids(settings) == {"20251001": ["M1"], "20251002": ["M7"]}
    letters_df = Ledger(Workspace(spark, settings.output_dir)).letters()
    assert collect_by_key(letters_df, "member_id", "file_date") == {
        "M1": date(2025, 10, 1),
        "M2": date(2025, 9, 2),
        "M7": date(2025, 10, 2),
    }


def test_daily_run_fails_if_initial_run_is_missing_from_ledger(
    spark, members, settings
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        inject_failure(patch, Ledger, "record")
        mailing_run(spark, members.source(), settings)
    with pytest.raises(JobError, match="2025-10-01 are not in the ledger"):
        daily_new_mailing(spark, members.source(), with_next_run_date(settings))
    assert read_mailed_card_ids(settings) == {"20251001": ["M1", "M2"]}


def test_initial_run_letters_are_visible_to_daily_run_and_reports(
    spark, members, settings
):
    source = members.source(without=["sent_letters"])
    append_source_file(source, "sent_letters", [])
    mailing_run(spark, source, settings)
    assert daily_new_mailing(spark, source, with_next_run_date(settings)).isEmpty()
    for _ in range(2):
        assert to_multiset(
            export_ledger(spark, source, settings).collect()
        ) == to_multiset([(settings.run_date, 2)])
    assert Sources(spark, source)["sent_letters"].count() == 2
    assert missed_members(spark, source).isEmpty()


def test_missed_members_uses_ledger_and_predicts_next_daily_run(
    spark, members, settings
):
    mailing_run(spark, members.source(), settings)
    assert missed_members(spark, members.source(), settings).isEmpty()

    members.member(5)
    members.member(6, current_eff_date="2019-01-01")
    members.member(7, current_eff_date="2019-01-01", mail=None)
    members.correction("M7")
    source = members.source()
    next_day_settings = with_next_run_date(settings)
    corrected_error_release(spark, source, next_day_settings)
    missed_df = missed_members(spark, source, next_day_settings)
    assert collect_by_key(missed_df, "mem_cod_num", "daily_run_sends") == {
        5: True,
        6: False,
        7: True,
    }
    assert collect_by_key(
        daily_new_mailing(spark, source, next_day_settings), "mem_cod_num", "member_id"
    ) == {5: "M5", 7: "M7"}


def test_reported_file_names_with_special_characters_match_files_on_disk(
    spark, campaign, settings
):
    segments = {
        "0#1": "0#1",
        "0'1": "0'1",
        "0/1": "0%2F1",
        "0%2F1": "0%252F1",
        "a: *é": "a%3A *é",
    }
    for key, segment in enumerate(segments):
        campaign.add("inclusion", segment_id=segment)
        campaign.add("materials", segment_id=segment)
        campaign.member(key, segment_id=segment)
    expected_names = [
        MAILING_FILE_NAME.replace("001_2025", f"{escaped}_2025")
        for escaped in segments.values()
    ]

    manifest_df = mailing_run(spark, campaign.source(), settings).filter(
        "file_kind = 'mailing'"
    )
    assert collect_by_key(manifest_df, "file_name", "record_count") == dict.fromkeys(
        expected_names, 1
    )
    letters_df = Ledger(Workspace(spark, settings.output_dir)).letters()
    assert collect_by_key(letters_df, "mem_cod_num", "file_name") == dict(
        enumerate(expected_names)
    )
    records_df = mailing_files(spark, campaign.source(), settings)
    assert collect_by_key(records_df, "segment_id", "file_name") == dict(
        zip(segments, expected_names)
    )
    assert read_csv_folder(
        Path(settings.output_dir, "files/mailing/20251001")
    ).keys() == set(expected_names)


def test_full_scope_jobs_do_not_overwrite_daily_run_files(spark, members, settings):
    daily_new_mailing(spark, members.source(), settings)
    files_before = read_file_contents(settings.output_dir)
    for job in (mailing_files, error_files, summary_report, mailing_run):
        with pytest.raises(JobError, match="belong to a daily run"):
            job(spark, members.source(), settings)
    assert read_file_contents(settings.output_dir) == files_before


@pytest.fixture
def busy_day(members):
    """Return a source with four extra members: validly corrected, invalidly corrected, already mailed and missed."""
    members.member(5, current_eff_date="2019-01-01", mail=None)
    members.correction("M5", record_id="M5_SAR_20250902")
    members.member(6, mail=None)
    members.correction("M6", zip="123")
    members.member(7)
    members.letter(7)
    members.file("maildates", "a.txt", "M7_SAR_20250902\t2025-09-08")
    members.member(8, current_eff_date="2019-01-01")
    return members.source()


def test_every_eligible_member_has_delivery_status(spark, busy_day):
    assert collect_by_key(
        notice_delivery_status(spark, busy_day),
        "mem_cod_num",
        "notice_status",
        "first_mail_date",
    ) == {
        1: ("queued", None),
        2: ("at_vendor", None),
        3: ("awaiting_correction", None),
        5: ("queued", None),
        6: ("correction_held", None),
        7: ("mailed", date(2025, 9, 8)),
        8: ("missed", None),
    }


def test_daily_cycle_recovers_from_failures_and_is_idempotent(
    spark, busy_day, settings
):
    for step in ((ReleaseQueue, "apply"), (Ledger, "record")):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
            inject_failure(patch, *step)
            daily_cycle_run(spark, busy_day, settings)
    expected_records = {
        1: ("new", MAILING_FILE_NAME),
        3: ("error", ERROR_FILE_NAME),
        5: ("corrected", MAILING_FILE_NAME),
        6: ("error", ERROR_FILE_NAME),
    }
    assert (
        collect_by_key(
            daily_cycle_run(spark, busy_day, settings),
            "mem_cod_num",
            "record_kind",
            "file_name",
        )
        == expected_records
    )

    files = read_file_contents(settings.output_dir)
    mailing_lines = [
        RECORD_TEMPLATE.format(card=card_id, name="Ada") for card_id in ("M1", "M5")
    ]
    expected_files = INITIAL_FILES | {
        f"mailing/20251001/{MAILING_FILE_NAME}": [HEADER, *mailing_lines]
    }
    for path in expected_files.keys() - {f"error/20251001/{ERROR_FILE_NAME}"}:
        assert files[f"files/{path}"].decode().splitlines() == expected_files[path]
    workspace = Workspace(spark, settings.output_dir)
    assert collect_by_key(
        Ledger(workspace).letters(), "mem_cod_num", "member_id"
    ).keys() == {1, 2, 5, 7}
    assert collect_by_key(
        workspace.load("correction_verdicts"), "mem_cod_num", "outcome"
    ) == {5: "released", 6: "malformed"}

    assert (
        collect_by_key(
            daily_cycle_run(spark, busy_day, settings),
            "mem_cod_num",
            "record_kind",
            "file_name",
        )
        == expected_records
    )
    assert read_file_contents(settings.output_dir) == files
