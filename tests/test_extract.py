"""Tests for the extract's business rules, using one synthetic member per case."""

from dataclasses import replace
from datetime import date

import pytest

from noticemill.errors import JobError
from noticemill.jobs.extracts import classify_extract, hybrid_extract, mailing_extract
from noticemill.plain_sql import plain_sql
from noticemill.plans.classification import classify
from noticemill.plans.enrollment import current_enrollment
from noticemill.plans.extract import extract_by_written_rules
from noticemill.plans.lists import inclusion_list, material_list
from noticemill.plans.outcomes import member_outcomes
from noticemill.plans.vendor import row_routing, vendor_records
from noticemill.settings import Settings
from tests.checks import assert_same_rows, to_multiset, collect_by_key, connect_duckdb

MEMBER_KEY = "mem_cod_num"


def test_current_enrollment_selects_latest_active_row(spark, campaign):
    def add_enrollment(key, member_id, **overrides):
        campaign.add("members", mem_cod_num=key, member_id=member_id, **overrides)

    add_enrollment(1, "active", current_eff_date="2020-01-01")
    add_enrollment(1, "newer but ended", term_date="2025-10-01 23:00:00.000")
    add_enrollment(1, "newer but of another source", src_data_key="340")
    add_enrollment(2, "tied")
    add_enrollment(2, "tied and stored later")
    add_enrollment(2, "undated", current_eff_date=None)
    add_enrollment(3, "open-ended", term_date=None)
    add_enrollment(4, "unreadable", term_date="12/31/2199")
    add_enrollment(5, "ends tomorrow", term_date="2025-10-02")
    current_member_ids = collect_by_key(
        current_enrollment(spark, campaign.source()), MEMBER_KEY, "member_id"
    )
    assert current_member_ids == {
        1: "active",
        2: "tied and stored later",
        5: "ends tomorrow",
    }


def test_run_date_and_source_system_are_configurable(spark, campaign):
    campaign.member(1)
    campaign.member(
        2, src_data_key="340", info={"src_data_key": "340"}, term_date="2024-06-30"
    )
    extract_df = mailing_extract(
        spark,
        campaign.source(),
        Settings(run_date=date(2024, 3, 1), source_system="340"),
    )
    assert collect_by_key(extract_df, MEMBER_KEY, "record_id") == {2: "M2_SAR_20240301"}


def test_material_lookup_uses_county_state_and_falls_back_to_default(spark, campaign):
    campaign.add("inclusion", scc_code="2001")
    campaign.add("materials", state_name="BETASTATE  ", material_id="LETTER_B")
    campaign.add("inclusion", segment_id="2", scc_code="02001")
    campaign.add("materials", segment_id="002", material_id="ONLY_A")
    betastate_overrides = {"info": {"scc1": "02001"}, "home": {"state_code": "BB"}}
    campaign.member(1)
    campaign.member(2, **betastate_overrides)
    campaign.member(3, info={"scc1": "02001"}, home={"state_code": "ZZ"})
    campaign.member(4, info={"scc1": "02001"}, home=None)
    campaign.member(5, segment_id="002", **betastate_overrides)
    source = campaign.source()
    assert collect_by_key(
        mailing_extract(spark, source),
        MEMBER_KEY,
        "material_id",
        "physical_state",
        "plan_state",
    ) == {
        1: ("LETTER_A", "AA", "Alphastate"),
        2: ("LETTER_B", "BB", "BETASTATE"),
        3: ("LETTER_A", "AA", "Alphastate"),
        4: ("LETTER_A", "AA", "Alphastate"),
        5: (None, "BB", None),
    }
    assert (
        collect_by_key(hybrid_extract(spark, source), MEMBER_KEY, "plan_state")[5]
        == "Betastate"
    )


def test_every_active_member_has_one_outcome(spark, campaign):
    campaign.add("inclusion")
    campaign.member(1)
    campaign.member(2, info=None)
    campaign.member(3, status_code="9")
    campaign.member(4, pbp="002")
    campaign.member(5)
    campaign.span(5, "SCC", "02001")
    campaign.member(6, status_code="3")
    campaign.member(7, mail=None)
    outcomes = [
        "mail",
        "no_demographics",
        "no_status",
        "no_plan",
        "not_listed",
        "withheld",
        "error",
    ]
    assert collect_by_key(
        member_outcomes(spark, campaign.source()), MEMBER_KEY, "outcome"
    ) == dict(enumerate(outcomes, start=1))


def test_classification_comments_follow_rule_precedence(spark, campaign):
    campaign.add("inclusion", scc_code="02001")
    campaign.add("inclusion", segment_id="002")
    campaign.add("inclusion", pbp="002")
    campaign.add("plan_catalog", plan_id="X1000", pbp_id="002", product_name=None)
    pending = {"status_code": "2"}
    cases = {
        "Valid, Physical Address State AA, SCC State BB": {
            "info": {"scc1": "02001"},
            "mail": None,
        },
        "Fallout, no mailing address": {"mail": None, "member_id": None},
        "Fallout, no member ID": {"member_id": None, "info": {"first_name": None}},
        "Fallout, no first name": {"info": {"first_name": None, "last_name": None}},
        "Fallout, no last name": {"info": {"last_name": None}, "mail": {"city": None}},
        "Fallout, no mail address city": {"mail": {"city": None, "state_code": None}},
        "Fallout, no mail address state": {"mail": {"state_code": None, "zip": None}},
        "Fallout, no mail address zip": {"mail": {"zip": None}, "pbp": "002"},
        "Fallout, no plan name": {"pbp": "002", "home": None},
        "Fallout, no physical address state": {"home": None, "segment_id": "002"},
        "BOM, Missing Data": {"segment_id": "002", "status_code": "3"},
        "Do not report, not enrolled": {"status_code": "3"},
        "Do not report, member effective date is in the past, has no span and is considered canceled": pending,
        "Fallout, member status pending with effective date in future with no span": {
            **pending,
            "current_eff_date": "2025-10-01",
        },
        "Valid, status pending and effectivedate in future with span": {
            **pending,
            "current_eff_date": None,
        },
        "Valid": {"info": {"first_name": " "}},
    }
    for key, overrides in enumerate(cases.values()):
        campaign.member(key, **overrides)
    assert collect_by_key(
        classify_extract(spark, campaign.source()), MEMBER_KEY, "comments"
    ) == dict(enumerate(cases))


def test_row_with_null_county_is_classified_as_fallout(spark, campaign):
    campaign.member(1)
    extract_df = mailing_extract(spark, campaign.source())
    null_county_df = extract_df.drop("scc_code").selectExpr(
        "*", "string(NULL) AS scc_code"
    )
    assert classify(null_county_df, Settings()).first().comments == "Fallout, no SCC"


def test_routing_lists_all_missing_fields_even_for_valid_rows(spark, campaign):
    campaign.member(1, info={"first_name": " "}, mail={"city": ""})
    campaign.member(2, info={"first_name": " "}, status_code="3")
    campaign.member(3, member_id=None)
    assert collect_by_key(
        row_routing(spark, campaign.source()), MEMBER_KEY, "missing_fields", "route"
    ) == {
        1: ("first_name;city", "error"),
        2: ("first_name", "withheld"),
        3: ("member_id;record_id", "error"),
    }


def test_fields_are_mapped_to_vendor_format(spark, campaign):
    mail = {"address2": " Apt 2 ", "address3": "rear door", "zip_four": "0001"}
    campaign.member(
        1, info={"language_code": " spa", "accessibility_format": 2}, mail=mail
    )
    campaign.member(2, info={"language_code": "CHI", "accessibility_format": 9})
    fields = ("addr2", "zip", "language_name", "alternate_format", "record_type")
    assert collect_by_key(
        vendor_records(spark, campaign.source()), MEMBER_KEY, *fields
    ) == {
        1: ("Apt 2 rear door", "01234-0001", "SPANISH", "Large Print", "SAR_MAPD"),
        2: ("", "01234", "ENGLISH", "", "SAR_MAPD"),
    }


@pytest.mark.parametrize(
    "switch, expected",
    [
        ({}, {1, 2, 3, 4, 5}),
        ({"exclude_employer_groups": True}, {1, 3, 4, 5}),
        ({"status_whitelist": ("1", "2")}, {1, 2, 4, 5}),
        ({"exclude_future_disenrollments": True}, {1, 2, 3, 5}),
        ({"require_address_in_state": True}, {1, 2, 3, 4}),
        ({"keep_open_ended": True}, {1, 2, 3, 4, 5, 6}),
    ],
    ids=str,
)
def test_each_filter_setting_affects_only_matching_member(
    spark, campaign, switch, expected
):
    campaign.add("plan_catalog", plan_id="X1000", pbp_id="801", product_name="Group")
    campaign.add("inclusion", pbp="801")
    campaign.member(1)
    campaign.member(2, pbp="801")
    campaign.add("members", mem_cod_num=2, current_eff_date="2019-01-01")
    campaign.member(3, status_code="3")
    campaign.member(4, term_date="2025-12-31")
    campaign.member(5, home={"state_code": "BB"})
    campaign.member(6, term_date=None)
    assert (
        collect_by_key(
            mailing_extract(spark, campaign.source(), Settings(**switch)),
            MEMBER_KEY,
            "pbp",
        ).keys()
        == expected
    )


def test_written_rules_match_default_rules_on_cleaned_tables(spark, hostile):
    cleaned_conn = connect_duckdb(
        hostile,
        members="SELECT * REPLACE (coalesce(term_date, '9998-01-01') AS term_date) FROM stored",
        addresses="FROM stored WHERE src_data_key = '210'",
    )
    expected_sql = f"""
        SELECT * REPLACE (nullif(term_day, DATE '9998-01-01') AS term_day)
        FROM ({plain_sql("mailing_extract")})
        WHERE term_day >= DATE '2199-12-31' AND phy_state = county_state"""
    assert (
        assert_same_rows(
            extract_by_written_rules(spark, hostile), cleaned_conn.sql(expected_sql)
        )
        > 0
    )


def test_saved_extract_is_overwritten_and_can_be_classified_later(
    spark, campaign, settings
):
    with pytest.raises(JobError, match="no complete table"):
        classify_extract(spark, "unused", settings, rebuild=False)
    campaign.member(1)
    mailing_extract(spark, campaign.source(), settings)
    campaign.member(2)
    mailing_extract(spark, campaign.source(), settings)
    classified_df = classify_extract(spark, "unused", settings, rebuild=False)
    assert collect_by_key(classified_df, MEMBER_KEY, "comments") == {
        1: "Valid",
        2: "Valid",
    }


def test_hybrid_extract_applies_new_lists_without_rereading_source_tables(
    spark, campaign, settings, tmp_path
):
    settings = replace(settings, database="two_stages")
    campaign.member(1)
    campaign.member(2, info={"scc1": "02001"})
    assert hybrid_extract(spark, campaign.source(), settings).count() == 1

    campaign.add("inclusion", scc_code="02001")
    lists_only_source = campaign.write(
        tmp_path / "lists", without=campaign.rows.keys() - {"inclusion", "materials"}
    )
    extract_df = hybrid_extract(spark, lists_only_source, settings, rebuild=False)
    assert extract_df.count() == 2
    assert all("two_stages" in path for path in extract_df.inputFiles())


def test_lists_accept_literal_rows_and_are_registered_as_views(spark):
    inclusion_rows = [
        ("X1", "3", None, "AA", "Alder ", "8000"),
        ("X1 ", "003", "0", "", None, "08000"),
        ("X1", "3", "", "", "", ""),
    ]
    inclusion_list(spark, "unused", rows=inclusion_rows)
    inclusion_df = spark.sql("SELECT * FROM inclusion_list")
    assert to_multiset(inclusion_df.collect()) == to_multiset(
        [("X1", "003", "000", "08000", "AA", "Alder", 2)]
    )

    material_ids = {"b": "2", "B": "1", "C": "0"}
    material_rows = [
        (None, "MAPD", "X1", "3", "", state, material_id, "R")
        for state, material_id in material_ids.items()
    ]
    material_list(spark, "unused", rows=material_rows)
    materials_df = spark.sql(
        "SELECT state_key, material_id, is_default FROM material_list"
    )
    assert to_multiset(materials_df.collect()) == to_multiset(
        [("B", "1", True), ("C", "0", False)]
    )
