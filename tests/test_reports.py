"""Tests for reports and audits using small synthetic datasets and hand-computed expected values."""

from dataclasses import replace
from datetime import date, datetime

from noticemill.audits.identity import (
    member_identity_groups,
    people_with_several_letters,
)
from noticemill.audits.records import masked_status_audit
from noticemill.plans.extract import listed_state_extract
from noticemill.plans.keys import MEMBER_KEY
from noticemill.plans.outcomes import member_outcomes
from noticemill.plans.uploads import inclusion_upload_impact, material_upload_impact
from noticemill.plans.vendor import row_routing
from noticemill.reports.mailing import (
    count_reconciliation,
    duplicate_letters,
    extract_funnel,
    letters_no_longer_due,
)
from noticemill.reports.membership import daily_run_backfill
from noticemill.settings import DEFAULTS
from tests.checks import to_multiset, collect_by_key


def test_each_filter_flag_excludes_members_with_distinct_outcome(spark, campaign):
    campaign.add(
        "plan_catalog", plan_id="X1000", pbp_id="801", product_name="Employer plan"
    )
    campaign.add("inclusion", pbp="801")
    campaign.add("inclusion", scc_code="02001", state_code="AA")
    campaign.member(1)
    campaign.member(2, pbp="801")
    campaign.member(3, status_code="2")
    campaign.member(4, term_date="2025-12-31")
    campaign.member(5, home={"state_code": "BB"})
    campaign.member(6, info={"scc1": "02001"}, home={"state_code": "BB"})
    campaign.member(7, segment_id="009", status_code="2")
    campaign.letter(4)
    flags = (
        "exclude_employer_groups",
        "exclude_future_disenrollments",
        "require_address_in_state",
        "require_listed_state",
    )
    source = campaign.source()
    settings = replace(DEFAULTS, status_whitelist=("1",), **dict.fromkeys(flags, True))

    assert collect_by_key(
        member_outcomes(spark, source, settings), MEMBER_KEY, "outcome"
    ) == {
        1: "mail",
        2: "employer_group",
        3: "status_not_whitelisted",
        4: "future_disenrollment",
        5: "address_out_of_state",
        6: "state_not_listed",
        7: "not_listed",
    }
    assert collect_by_key(
        row_routing(spark, source, settings), MEMBER_KEY, "route"
    ) == {1: "mail"}
    funnel = collect_by_key(
        extract_funnel(spark, source, settings),
        "stage_name",
        "member_count",
        "lost_count",
    )
    assert funnel["included"] == (1, 6)
    assert collect_by_key(
        letters_no_longer_due(spark, source, settings), MEMBER_KEY, "lapse_reason"
    ) == {4: "not_listed"}


def test_home_state_must_be_listed_for_county(spark, campaign):
    campaign.add("inclusion", pbp="1", state_code="CC ")
    campaign.add("inclusion", state_code="")
    for key, state in enumerate(["AA", " CC ", "BB", "aa", " ", None]):
        campaign.member(key, home={"state_code": state})
    expected = dict(
        enumerate(["listed", "listed", "unlisted", "unlisted", "no_state", "no_state"])
    )
    assert (
        collect_by_key(
            listed_state_extract(spark, campaign.source(), apply_rule=False),
            MEMBER_KEY,
            "state_check",
        )
        == expected
    )
    assert collect_by_key(
        listed_state_extract(spark, campaign.source()), MEMBER_KEY, "state_check"
    ).keys() == {0, 1, 4, 5}


def test_reconciliation_detects_member_mismatch_when_counts_match(spark, campaign):
    campaign.member(1)
    campaign.member(2)
    campaign.member(3, mail=None)
    campaign.letter(1)
    campaign.letter(1, file_date=date(2025, 9, 9))
    campaign.letter(9)
    campaign.letter(9)
    campaign.letter(2, segment_id="002")
    assert to_multiset(
        count_reconciliation(spark, campaign.source()).collect()
    ) == to_multiset(
        [("X1000", "001", "001", 2, 2, 0, 1), ("X1000", "001", "002", 0, 1, -1, 0)]
    )
    assert collect_by_key(
        duplicate_letters(spark, campaign.source()), MEMBER_KEY, "letter_count"
    ) == {1: 2}


def test_letters_no_longer_due_reports_each_lapse_reason(spark, campaign):
    campaign.member(1, term_date="2025-10-01")
    campaign.member(2, info=None)
    campaign.member(3, segment_id="002")
    campaign.member(4, info={"scc1": "02001"})
    campaign.member(5, status_code="3")
    campaign.member(6, mail=None)
    campaign.member(7)
    for key in range(1, 8):
        campaign.letter(key)
    campaign.letter(1, file_date=date(2025, 9, 20))
    assert collect_by_key(
        letters_no_longer_due(spark, campaign.source()),
        MEMBER_KEY,
        "lapse_reason",
        "last_file_date",
    ) == {
        1: ("not_active", date(2025, 9, 20)),
        2: ("source_data_missing", date(2025, 9, 2)),
        3: ("other_plan", date(2025, 9, 2)),
        4: ("not_listed", date(2025, 9, 2)),
        5: ("withheld", date(2025, 9, 2)),
    }


def test_backfill_includes_rows_from_day_after_creation(spark, campaign):
    campaign.member(1)
    campaign.member(2, current_eff_date="2019-01-01")
    campaign.member(3, date_created=datetime(2025, 9, 28))
    campaign.member(4, term_date="2025-09-05")
    campaign.member(5)
    campaign.member(
        5,
        pbp="002",
        current_eff_date="2025-09-01",
        date_created=datetime(2025, 9, 11, 23, 59),
    )
    campaign.member(6, current_eff_date="2019-01-01", date_created=datetime(2025, 9, 2))
    assert collect_by_key(
        daily_run_backfill(spark, campaign.source()),
        MEMBER_KEY,
        "first_run_date",
        "qualifying_days",
    ) == {
        1: (date(2025, 9, 2), 30),
        2: (date(2025, 9, 2), 1),
        3: (date(2025, 9, 29), 3),
        4: (date(2025, 9, 2), 3),
        5: (date(2025, 9, 2), 10),
    }


def test_inclusion_upload_deduplicates_counties_by_normalized_key(spark, campaign):
    campaign.member(1)
    campaign.member(2, info={"scc1": "02001"})
    campaign.member(3, info={"scc1": "02001"})
    campaign.file(
        "inclusion",
        "a.csv",
        "X1000,1,1,BB,Birch,2001",
        "X1000,1,1,AA,Alder,1001",
        "X1000,1,1,CC,3001",
    )
    campaign.file(
        "inclusion",
        "b.csv",
        "X1000,001,001,BB,Birch,02001",
        "X1000,1,,BB,Birch,2001",
        received_at=datetime(2025, 9, 20),
    )
    assert to_multiset(
        inclusion_upload_impact(spark, campaign.source()).collect()
    ) == to_multiset(
        [
            ("X1000", "001", "001", "02001", 2, date(2025, 9, 10), 2),
            ("X1000", "001", "000", "02001", 1, date(2025, 9, 20), 0),
        ]
    )


def test_material_upload_impact_uses_latest_upload(spark, campaign):
    campaign.add("inclusion", scc_code="02001", state_code="BB")
    campaign.member(1)
    campaign.member(2)
    campaign.member(3, info={"scc1": "02001"}, home={"state_code": "BB"})
    campaign.file(
        "materials",
        "b.csv",
        "2026,MAPD,X1000,1,1,Alphastate,DRAFT,INSERT_A",
        "2026,MAPD,X1000,1,1,Betastate,B,IB",
    )
    campaign.file(
        "materials",
        "a.csv",
        "2026,MAPD,X1000,1,1,ALPHASTATE,FINAL,INSERT_A",
        received_at=datetime(2025, 9, 20),
    )
    assert to_multiset(
        row[3:] for row in material_upload_impact(spark, campaign.source()).collect()
    ) == to_multiset(
        [("LETTER_A", "INSERT_A", "FINAL", "INSERT_A", 2), (None, None, "B", "IB", 1)]
    )


def test_identity_groups_link_transitively_by_card_id_and_beneficiary_number(
    spark, campaign
):
    campaign.member(1)
    campaign.member(2, member_id=" M1", status_code="3")
    campaign.member(3)
    campaign.member(4)
    campaign.span(2, "LIS", "1", hic="H1")
    campaign.span(3, "LIS", "1", hic="H1")
    campaign.span(4, "LIS", "1", hic="M1")
    assert collect_by_key(
        member_identity_groups(spark, campaign.source()), MEMBER_KEY, "person_key"
    ) == {1: 1, 2: 1, 3: 1, 4: 4}
    assert to_multiset(
        people_with_several_letters(spark, campaign.source()).collect()
    ) == to_multiset([(1, 2, 1, 1, 3)])


def test_state_mismatch_and_missing_data_both_mask_status(spark, campaign):
    campaign.add("inclusion", scc_code="02001")
    campaign.member(1, status_code="3", info={"scc1": "02001"})
    campaign.member(2, status_code="3", mail=None)
    campaign.member(3, status_code="3")
    campaign.member(4, mail=None)
    assert collect_by_key(
        masked_status_audit(spark, campaign.source()),
        MEMBER_KEY,
        "comments",
        "route",
        "masked_comment",
    ) == {
        1: (
            "Valid, Physical Address State AA, SCC State BB",
            "mail",
            "Do not report, not enrolled",
        ),
        2: ("Fallout, no mailing address", "error", "Do not report, not enrolled"),
    }
