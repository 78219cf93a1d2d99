"""Tests that ingesting, loading and merging inbound files is idempotent and order-independent."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from noticemill.audits.source_rows import bad_date_quarantine
from noticemill.errors import BadDateError
from noticemill.jobs.feeds import receive_files
from noticemill.jobs.loads import (
    load_inclusion_csv,
    load_mail_dates,
    load_materials_csv,
)
from noticemill.jobs.merges import (
    MailDateTracker,
    ledger_mail_date_merge,
    materials_upsert,
)
from noticemill.settings import Settings
from noticemill.sinks.stored_tables import KeyedTable
from noticemill.sinks.workspace import Workspace
from noticemill.sources.tables import Sources
from tests.checks import (
    Stop,
    assert_matches_sql,
    to_multiset,
    collect_by_key,
    session_options,
    inject_failure,
)


def test_ingestion_is_idempotent_and_preserves_line_numbers_across_splits(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    source = str(tmp_path / "source")
    inbox.mkdir()
    files = {
        "long.txt": [f"line {line_no % 7}" for line_no in range(900)],
        "short 1+1.txt": ["header", "", "é\tb"],
    }
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        for name, lines in files.items():
            (inbox / name).write_bytes("\r\n".join(lines).encode())
            receive_files(spark, source, inbox_dir=str(inbox), feed="maildates")
    received_df = Sources(spark, source)["inbox_lines"].select(
        "file_name", "line_no", "line_text"
    )
    expected = (
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    )
    assert to_multiset(received_df.collect()) == to_multiset(expected)


def test_ingestion_rejects_single_file_table_and_unknown_feed(
    spark, campaign, tmp_path
):
    with pytest.raises(ValueError, match="single file"):
        receive_files(
            spark, campaign.source(), inbox_dir=str(tmp_path), feed="materials"
        )
    with pytest.raises(ValueError, match="feed must be"):
        receive_files(spark, campaign.source(), inbox_dir=str(tmp_path), feed="other")


def test_inclusion_lines_are_padded_or_quarantined(spark, campaign, settings):
    campaign.file(
        "inclusion",
        "a.csv",
        'X1,3,,AA,"Alder, ""East""",\xa08000\t',
        "X1,3,1,AA,Alder, East,8000",
        "",
    )
    loaded_df = load_inclusion_csv(spark, campaign.source(), settings)
    assert collect_by_key(
        loaded_df, "line_no", "accepted", "pbp", "segment_id", "county_name", "scc_code"
    ) == {
        2: (True, "003", "000", 'Alder, "East"', "08000"),
        3: (False, None, None, None, None),
        4: (False, None, None, None, None),
    }
    quarantine_df = Workspace(spark, settings.output_dir).load(
        "inclusion_upload_quarantine"
    )
    assert collect_by_key(quarantine_df, "line_no", "line_text") == {
        3: "X1,3,1,AA,Alder, East,8000",
        4: "",
    }


def test_ragged_materials_lines_are_padded_or_truncated_to_eight_columns(
    spark, campaign
):
    campaign.file("materials", "a.csv", ",MAPD ,X1,3", "1,2,3,4,5,6,7,8,9", "")
    fields_by_line = {
        row.line_no: list(row[2:])
        for row in load_materials_csv(spark, campaign.source()).collect()
    }
    assert fields_by_line == {
        2: ["", "MAPD", "X1", "3", "", "", "", ""],
        3: list("12345678"),
        4: [""] * 8,
    }


def test_reloading_mail_date_file_adds_no_duplicates(spark, campaign, settings):
    campaign.file("maildates", "a.txt", "A\t2025-09-08", "B\t2025-9-8")
    load_mail_dates(spark, campaign.source(), settings)
    campaign.file("maildates", "b.txt", "C", "\t2025-09-08")
    statuses = collect_by_key(
        load_mail_dates(spark, campaign.source(), settings), "record_id", "line_status"
    )
    assert statuses == {
        "A": "ok",
        "B": "bad_date",
        "C": "no_date",
        None: "no_record_id",
    }


def test_merge_handles_overlapping_and_out_of_order_batches(spark, hostile):
    sources = Sources(spark, hostile)
    tracker = MailDateTracker(Workspace(spark))
    tracker.track(sources["sent_letters"].filter("file_name = 'b.csv'"))
    tracker.merge(sources["inbox_lines"].filter(col("line_no") > 30))
    tracker.track(sources["sent_letters"])
    tracker.merge(sources["inbox_lines"].filter(col("line_no") < 50))
    assert_matches_sql(tracker.read(), "ledger_mail_date_merge", hostile)


def test_retrying_failed_merge_does_not_double_count_lines(
    spark, campaign, settings, monkeypatch
):
    campaign.letter(1, record_id="A")
    campaign.file("maildates", "a.txt", "A\t2025-09-08", "B\t2025-09-09")
    campaign.file("maildates", "b.txt", "A\t", received_at=datetime(2025, 9, 30))
    inject_failure(monkeypatch, KeyedTable, "upsert", call=2)
    with pytest.raises(Stop):
        ledger_mail_date_merge(spark, campaign.source(), settings)
    tracking_df = ledger_mail_date_merge(spark, campaign.source(), settings)
    assert collect_by_key(
        tracking_df, "record_id", "file_date", "last_mail_date", "response_lines"
    ) == {
        "A": (date(2025, 9, 2), date(2025, 9, 8), 2),
        "B": (None, date(2025, 9, 9), 1),
    }


def test_late_arriving_upload_does_not_overwrite_newer_rows(spark, campaign, settings):
    campaign.file(
        "materials",
        "new.csv",
        "2026,MAPD,X1000,1,1,ALPHASTATE,NEWER,R",
        received_at=datetime(2025, 9, 20),
    )
    materials_upsert(spark, campaign.source(), settings)
    campaign.rows["inbox_lines"].clear()
    older_lines = (
        "2026,MAPD,X1000,1,1,Alphastate,OLDER,R",
        "2026,MAPD,X1000,1,1,Betastate,ADDED,R",
        "2026,MAPD,X1000",
    )
    campaign.file("materials", "old.csv", *older_lines)
    assert collect_by_key(
        materials_upsert(spark, campaign.source(), settings),
        "state_key",
        "material_id",
        "row_origin",
    ) == {
        "ALPHASTATE": ("NEWER", "updated"),
        "BETASTATE": ("ADDED", "inserted"),
    }
    quarantine_df = Workspace(spark, settings.output_dir).load(
        "material_upload_quarantine"
    )
    assert to_multiset(quarantine_df.collect()) == to_multiset(
        [("old.csv", 4, "2026,MAPD,X1000")]
    )


def test_strict_mode_quarantines_bad_dates_before_it_fails(spark, campaign, tmp_path):
    campaign.member(1, term_date="2026-02-30")
    with pytest.raises(BadDateError):
        bad_date_quarantine(
            spark,
            campaign.source(),
            Settings(strict_dates=True, output_dir=str(tmp_path)),
        )
    quarantine_df = Workspace(spark, str(tmp_path)).load("bad_date_quarantine")
    assert collect_by_key(quarantine_df, "field_name", "problem") == {
        "term_date": "impossible_date"
    }
