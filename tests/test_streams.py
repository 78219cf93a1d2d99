"""Streams end with the batch answer, however their rows are cut up, repeated or interrupted."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from noticemill.session import STATE_STORE_OPTIONS
from noticemill.sinks import stored_tables
from noticemill.sinks.stored_tables import BatchTable
from noticemill.sinks.workspace import Workspace
from noticemill.streaming import runner
from noticemill.streaming.enrollment import (
    stream_current_enrollment,
    stream_new_enrollees,
    stream_segment_resolution,
)
from noticemill.streaming.responses import (
    stream_mail_dates,
    stream_missing_mail_dates,
    stream_sent_summary,
)
from tests.builder import append_source_file
from tests.checks import Stop, assert_matches_sql, collect_by_key
from tests.hostile import generate_adversarial_tables

STREAMED_TABLES = {
    stream_current_enrollment: ["members"],
    stream_new_enrollees: ["members"],
    stream_segment_resolution: ["enrollment_spans"],
    stream_mail_dates: ["inbox_lines"],
    stream_missing_mail_dates: ["sent_letters", "inbox_lines"],
    stream_sent_summary: ["sent_letters"],
}


@pytest.mark.parametrize("stream", STREAMED_TABLES)
def test_a_stream_resumes_after_a_stop_between_its_write_and_its_checkpoint(
    spark, tmp_path, settings, stream
):
    tables = generate_adversarial_tables(seed=2)
    streamed = STREAMED_TABLES[stream]
    source = tables.write(tmp_path / "source", without=streamed)
    write = BatchTable.write

    def arrive(rows):
        for table in streamed:
            append_source_file(source, table, tables.rows[table][rows])

    def write_and_stop(*arguments):
        write(*arguments)
        raise Stop

    arrive(slice(0, None, 3))
    assert_matches_sql(stream(spark, source, settings), stream.__name__, source)

    arrive(slice(0, None, 2))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "write", write_and_stop)
        stream(spark, source, settings)

    arrive(slice(0, None, 5))
    assert (
        assert_matches_sql(stream(spark, source, settings), stream.__name__, source) > 0
    )


def test_a_later_run_date_does_not_inherit_an_earlier_ones_picks(
    spark, campaign, settings
):
    campaign.member(1)
    campaign.member(2, term_date="2025-10-15")
    source = campaign.source(without=["members"])
    append_source_file(source, "members", campaign.rows["members"])
    assert stream_current_enrollment(spark, source, settings).count() == 2
    later = stream_current_enrollment(
        spark, source, replace(settings, run_date=date(2025, 11, 1))
    )
    assert collect_by_key(later, "mem_cod_num", "member_id") == {1: "M1"}


def test_an_answer_confirms_a_letter_that_is_logged_much_later(
    spark, campaign, settings
):
    source = campaign.source(without=["sent_letters", "inbox_lines"])
    append_source_file(
        source,
        "inbox_lines",
        campaign.file("maildates", "a.txt", "EARLY\t2025-09-08", "OPEN\t2025-09-31"),
    )
    append_source_file(source, "sent_letters", [campaign.letter(1, record_id="OPEN")])
    stream_missing_mail_dates(spark, source, settings)
    append_source_file(source, "sent_letters", [campaign.letter(2, record_id="EARLY")])
    assert collect_by_key(
        stream_missing_mail_dates(spark, source, settings), "record_id", "days_open"
    ) == {"OPEN": 29}


def test_a_single_file_is_read_again_when_it_has_changed(
    spark, campaign, settings, monkeypatch
):
    monkeypatch.setattr(runner, "BACKLOG_BATCHES", 1)
    campaign.file("maildates", "a.txt", "A\t2025-09-08", "B\tsoon")
    stream_mail_dates(spark, campaign.source(), settings)
    campaign.file("maildates", "b.txt", "C\t2025-09-09")
    usable = stream_mail_dates(spark, campaign.source(), settings)
    assert collect_by_key(usable, "record_id", "file_name") == {
        "A": "a.txt",
        "C": "b.txt",
    }
    quarantine = spark.read.parquet(
        Workspace(spark, settings.output_dir).table_path("mail_date_quarantine")
    )
    assert collect_by_key(quarantine, "line_text", "line_status") == {
        "B\tsoon": "bad_date"
    }


def test_a_resumed_stream_sees_new_and_withdrawn_transactions(
    spark, campaign, settings, monkeypatch
):
    monkeypatch.setattr(stored_tables, "CHANGES_PER_SNAPSHOT", 1)

    def resume(*new_members):
        source = campaign.source(without=["enrollment_spans"])
        if new_members:
            append_source_file(
                source,
                "enrollment_spans",
                [campaign.span(key, "PBP", "001") for key in new_members],
            )
        segments = stream_segment_resolution(spark, source, settings)
        assert_matches_sql(segments, "segment_resolution", source)
        return collect_by_key(segments, "mem_cod_num", "segment_id")

    assert resume(1) == {1: "000"}
    for key in (1, 2):
        campaign.add(
            "enrollment_txns",
            mem_cod_num=key,
            effective_date=date(2025, 6, 1),
            segment_id="007",
        )
    assert resume(2) == {1: "007", 2: "007"}
    campaign.rows["enrollment_txns"].pop()
    assert resume() == {1: "007", 2: "000"}
    assert resume(3) == {1: "007", 2: "000", 3: "000"}


def test_a_batch_writes_only_the_records_it_opens_or_closes_and_keeps_its_state_on_disk(
    spark, campaign, settings
):
    source = campaign.source(without=["sent_letters", "inbox_lines"])
    append_source_file(source, "inbox_lines", [])
    append_source_file(
        source,
        "sent_letters",
        [campaign.letter(key, record_id=f"R{key}") for key in range(20)],
    )
    stream_missing_mail_dates(spark, source, settings)
    append_source_file(
        source, "inbox_lines", campaign.file("maildates", "a.txt", "R3\t2025-09-08")
    )
    append_source_file(source, "sent_letters", [campaign.letter(20, record_id="NEW")])
    assert stream_missing_mail_dates(spark, source, settings).count() == 20

    changes = spark.read.parquet(
        f"{settings.output_dir}/tables/open_records/changes/batch=1"
    )
    assert collect_by_key(changes, "record_id", "is_confirmed") == {
        "R3": True,
        "NEW": None,
    }
    assert (
        "RocksDB"
        in Path(
            settings.output_dir, "streams/missing_mail_dates/checkpoint/offsets/0"
        ).read_text()
    )
    assert not any(spark.conf.get(name, None) for name in STATE_STORE_OPTIONS)
