"""Tests for the corrections flow: error file, manual spreadsheet edits, and release into the next mailing."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

from noticemill.jobs.corrections import corrected_error_release, load_corrected_errors
from noticemill.jobs.deliveries import error_files
from noticemill.jobs.ledger import Ledger
from noticemill.jobs.runs import daily_new_mailing
from noticemill.sinks.workspace import Workspace
from tests.checks import (
    to_multiset,
    collect_by_key,
    read_mailed_card_ids,
    read_csv_folder,
)


def submit_corrections(settings, corrected_dir, edits):
    """Write edited copies of the error records, looked up by last name, in spreadsheet export format."""
    [(header, *lines)] = read_csv_folder(
        Path(settings.output_dir, "files/error/20251001")
    ).values()
    records = {
        line[header.index("LastName")]: dict(zip(header, line)) for line in lines
    }
    corrected_dir.mkdir()
    with (corrected_dir / "corrected.csv").open(
        "w", encoding="utf-8-sig", newline=""
    ) as csv_file:
        writer = csv.DictWriter(csv_file, header, delimiter="\t")
        writer.writeheader()
        writer.writerows(
            {**records[name], "CPBP": "1", "SCC Code": "1001", **edit}
            for name, edit in edits
        )
    return str(corrected_dir)


def test_corrections_are_classified_and_released_records_are_mailed_once(
    spark, campaign, settings, tmp_path
):
    def add_member(key, name, **overrides):
        defaults = {"current_eff_date": "2019-01-01", "mail": {"zip": None}}
        campaign.member(key, info={"last_name": name}, **{**defaults, **overrides})

    add_member(1, "Repaired")
    add_member(2, "Untouched")
    add_member(3, "Mistyped")
    add_member(4, "Twice")
    add_member(5, "Sent")
    campaign.letter(5)
    add_member(6, "Cardless", member_id=None, mail={})
    add_member(7, "Pending", status_code="2", current_eff_date="2025-12-01", mail={})
    add_member(8, "Unenrolled", status_code="3")
    add_member(9, "Pending without zip", status_code="2", current_eff_date="2025-12-01")
    source = campaign.source()
    error_files(spark, source, settings)

    cases = [
        ("Repaired", {"Zip": " 01234 "}, "released"),
        ("Untouched", {}, "incomplete"),
        ("Mistyped", {"Zip": "1234"}, "malformed"),
        ("Mistyped", {"Zip": "01234", "Record Type": "MAPD"}, "malformed"),
        ("Twice", {"Zip": "01234"}, "conflicting"),
        ("Twice", {"Zip": "56789"}, "conflicting"),
        ("Sent", {"Zip": "01234"}, "already_sent"),
        ("Cardless", {"Member ID": "NEW6"}, "released"),
        ("Pending", {}, "awaiting_span"),
        ("Unenrolled", {"Zip": "01234"}, "withheld"),
        ("Pending without zip", {"Zip": "01234"}, "awaiting_span"),
        ("Repaired", {"Zip": "01234", "Member ID": "STRANGER"}, "unknown_member"),
    ]
    edits = [(name, edit) for name, edit, _ in cases]
    corrected_dir = submit_corrections(settings, tmp_path / "desk", [*edits, edits[0]])
    outcomes_df = corrected_error_release(
        spark, source, settings, corrected_dir=corrected_dir
    )
    assert to_multiset(
        outcomes_df.select("last_name", "outcome").collect()
    ) == to_multiset((name, outcome) for name, _, outcome in cases)

    new_letters_df = daily_new_mailing(
        spark, source, replace(settings, run_date=date(2025, 10, 2))
    )
    assert {row.record_id for row in new_letters_df.collect()} == {
        "M1_SAR_20251002",
        "NEW6_SAR_20251002",
    }
    daily_new_mailing(spark, source, replace(settings, run_date=date(2025, 10, 3)))
    assert read_mailed_card_ids(settings) == {
        "20251002": ["M1", "NEW6"],
        "20251003": [],
    }


def test_later_source_updates_override_released_corrections(
    spark, campaign, settings, tmp_path
):
    campaign.member(1, info={"last_name": "Moved"}, mail={"zip": None})
    campaign.member(2, info={"last_name": "Left"}, mail={"zip": None})
    error_files(spark, campaign.source(), settings)
    corrected_dir = submit_corrections(
        settings,
        tmp_path / "desk",
        [("Moved", {"Zip": "11111"}), ("Left", {"Zip": "11111"})],
    )
    corrected_error_release(
        spark, campaign.source(), settings, corrected_dir=corrected_dir
    )

    campaign.add(
        "addresses",
        mem_cod_num=1,
        address_use="2",
        zip="22222",
        start_date=date(2025, 10, 1),
    )
    campaign.add(
        "members",
        mem_cod_num=2,
        member_id="M2",
        status_code="3",
        current_eff_date="2025-10-01",
    )
    daily_new_mailing(
        spark, campaign.source(), replace(settings, run_date=date(2025, 10, 2))
    )
    [(header, *lines)] = read_csv_folder(
        Path(settings.output_dir, "files/mailing/20251002")
    ).values()
    assert [(line[0], line[header.index("Zip")]) for line in lines] == [("M1", "22222")]


def test_invalid_card_ids_materials_and_counties_are_excluded_from_files_and_ledger(
    spark, campaign, settings
):
    campaign.member(1, member_id=None, info={"first_name": "Ann"})
    campaign.member(2, info={"first_name": "Bob"}, mail={"zip": None})
    campaign.member(3, info={"first_name": "Cy"}, mail={"zip": None})
    campaign.member(4, info={"first_name": "Di"})
    campaign.member(5, pbp="002")
    cases = {
        campaign.correction("M2", first_name="Ann"): (1, "identity_conflict"),
        campaign.correction("M5", first_name="Ann"): (1, "identity_conflict"),
        campaign.correction("M2", first_name="Cy"): (3, "identity_conflict"),
        campaign.correction("M2", first_name="Eve"): (2, "identity_conflict"),
        campaign.correction("M3", first_name="Cy", material_id="NO_SUCH"): (
            3,
            "unknown_material",
        ),
        campaign.correction("M3", first_name="Cy", replacement_id="NO_SUCH"): (
            3,
            "unknown_material",
        ),
        campaign.correction("M3", first_name="CY", scc_code="99999"): (
            3,
            "unlisted_county",
        ),
        campaign.correction("M4", first_name="Di", addr1="Elsewhere"): (
            4,
            "not_in_error",
        ),
    }
    source = campaign.source()
    assert (
        collect_by_key(
            corrected_error_release(spark, source, settings),
            "line_id",
            "mem_cod_num",
            "outcome",
        )
        == cases
    )

    daily_new_mailing(spark, source, settings)
    [(_, *lines)] = read_csv_folder(
        Path(settings.output_dir, "files/mailing/20251001")
    ).values()
    assert [line[:4] for line in lines] == [["M4", "Di", "Quill", "1 Elm St"]]
    assert collect_by_key(
        Ledger(Workspace(spark, settings.output_dir)).letters(),
        "mem_cod_num",
        "member_id",
    ) == {4: "M4"}


def test_latest_delivery_per_member_supersedes_earlier_corrections(
    spark, campaign, settings
):
    for key in (1, 2, 3):
        campaign.member(key, mail={"zip": None})
    cases = {
        campaign.correction("M1", day=5, zip="11111"): "superseded",
        campaign.correction("M1", day=6, zip="22222"): "released",
        campaign.correction("M2", day=5): "superseded",
        campaign.correction("M2", day=6, zip=""): "incomplete",
        campaign.correction("M3", day=5): "superseded",
        campaign.correction("M3", day=5, record_id="OLD"): "released",
    }
    assert (
        collect_by_key(
            corrected_error_release(spark, campaign.source(), settings),
            "line_id",
            "outcome",
        )
        == cases
    )


def test_load_unquotes_and_pads_fields_and_quarantines_unparseable_lines(
    spark, campaign, settings
):
    cases = {
        campaign.correction("M1", addr1='" a\t""b""\n"', pbp=" 1", segment_id=""): (
            "ok",
            'a\t"b"\n',
            "001",
            "000",
        ),
        campaign.correction("M1", addr1='5" pipe', replacement_id="I\tnote\t"): (
            "ok",
            '5" pipe',
            "001",
            "001",
        ),
        campaign.correction("M1", addr1=" ", zip="1"): ("incomplete", "", "001", "001"),
        campaign.correction("M1", pbp="0001"): (
            "bad_format",
            "1 Elm St",
            "0001",
            "001",
        ),
    }
    # Deliberately malformed: an unclosed quote, text after a closing quote, and 25 fields.
    malformed_line_ids = [
        campaign.correction("M1", addr1=text) for text in ('"open', '"a" b', "\t\t\t")
    ]
    loaded_df = load_corrected_errors(spark, campaign.source(), settings)
    cases |= dict.fromkeys(malformed_line_ids, ("unreadable", None, None, None))
    assert (
        collect_by_key(loaded_df, "line_id", "line_check", "addr1", "pbp", "segment_id")
        == cases
    )
    quarantine_df = Workspace(spark, settings.output_dir).load(
        "corrected_error_quarantine"
    )
    assert (
        sorted(collect_by_key(quarantine_df, "line_id", "line_text"))
        == malformed_line_ids
    )
