"""Tests that compare approximate aggregates with exact results and evaluate the county model on held-out members."""

from collections import defaultdict

import pytest

from noticemill.audits.counties import members_lost_to_county_codes
from noticemill.plain_sql import plain_sql
from noticemill.plans.county_model import county_suggestion_model
from noticemill.reports.membership import approx_county_members
from noticemill.reports.responses import approx_mail_lag_quantiles
from tests.checks import collect_by_key, connect_duckdb


@pytest.fixture(params=["realistic", "hostile"])
def source(request, data_dir, hostile):
    return hostile if request.param == "hostile" else str(data_dir / "sf0.1")


def test_approx_county_member_counts_are_within_five_percent(spark, source):
    exact_result = connect_duckdb(source).sql(
        """SELECT plan_id, span_value, count(DISTINCT hic) FROM enrollment_spans
           WHERE span_type = 'SCC' AND plan_id <> '' AND span_value <> '' AND hic <> ''
           GROUP BY GROUPING SETS ((plan_id, span_value), (plan_id))"""
    )
    exact_counts = {
        (plan, county): count for plan, county, count in exact_result.fetchall()
    }
    estimates = approx_county_members(spark, source).collect()
    assert len(estimates) == len(exact_counts) > 0
    for plan, county, estimate in estimates:
        assert estimate >= 1 and estimate == pytest.approx(
            exact_counts[plan, county], rel=0.05, abs=2
        )


def test_approx_lag_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, source
):
    exact_result = connect_duckdb(source).sql(
        f"""SELECT contract_id, min(mail_date) - min(file_date) AS lag
            FROM sent_letters JOIN ({plain_sql("load_mail_dates")}) USING (record_id)
            WHERE mail_date IS NOT NULL GROUP BY contract_id, record_id ORDER BY lag"""
    )
    lags = defaultdict(list)
    for contract, lag in exact_result.fetchall():
        lags[contract].append(lag)
    rows = approx_mail_lag_quantiles(spark, source).collect()
    assert len(rows) == len(lags) > 0
    for contract, count, *quantiles in rows:
        assert count == len(lags[contract]) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranked_lags = enumerate(lags[contract], start=1)
            assert value in {
                lag
                for rank, lag in ranked_lags
                if abs(rank - probability * count) <= 0.01 * count + 1
            }


def test_county_model_accuracy_is_comparable_to_most_frequent_county_per_zip_baseline(
    spark, source
):
    conn = connect_duckdb(source)
    conn.register("suggestions", county_suggestion_model(spark, source).toArrow())
    conn.execute(f"""CREATE TABLE scored AS
            SELECT s.*, left(home.full_zip, 5) AS zip5, known.scc_code AS label
            FROM ({plain_sql("member_county")}) member
            JOIN (FROM ({plain_sql("current_addresses")}) WHERE address_use = '1' AND src_data_key = '210') home
                USING (mem_cod_num)
            LEFT JOIN county_codes known USING (scc_code)
            FULL JOIN suggestions s USING (mem_cod_num)""")
    invalid_rows = conn.sql(
        """FROM scored
           WHERE known_scc IS DISTINCT FROM label
              OR data_split IS DISTINCT FROM if(label IS NULL, 'unlabelled', if(mem_cod_num % 5 = 0, 'test', 'train'))
              OR (suggested_scc IN (SELECT label FROM scored WHERE data_split = 'train')) IS NOT TRUE"""
    )
    assert invalid_rows.fetchall() == []
    [(model_accuracy, baseline_accuracy)] = conn.sql(
        """WITH commonest AS (
               SELECT zip5, label AS guess FROM scored WHERE data_split = 'train' GROUP BY zip5, label
               QUALIFY row_number() OVER (PARTITION BY zip5 ORDER BY count(*) DESC, label) = 1)
           SELECT count_if(suggested_scc = label) / count(*), count_if(guess = label) / count(*)
           FROM scored LEFT JOIN commonest USING (zip5) WHERE data_split = 'test'"""
    ).fetchall()
    assert model_accuracy >= baseline_accuracy - 0.05


def test_county_model_excludes_held_out_members_from_training(spark, campaign):
    campaign.member(1)
    campaign.member(
        5,
        info={"scc1": "02001"},
        home={"zip": "99999", "city": "Elsewhere", "state_code": "BB"},
    )
    campaign.member(
        6, info={"scc1": None}, home={"zip": None, "city": None, "state_code": None}
    )
    suggestions_df = county_suggestion_model(spark, campaign.source())
    assert collect_by_key(
        suggestions_df, "data_split", "suggested_scc"
    ) == dict.fromkeys(("train", "test", "unlabelled"), "01001")


def test_members_with_invalid_county_code_are_reported_when_predicted_county_is_in_scope(
    spark, campaign
):
    out_of_scope_address = {"zip": "99999", "city": "Elsewhere", "state_code": "BB"}
    campaign.member(1)
    campaign.member(2, info={"scc1": "02001"}, home=out_of_scope_address)
    campaign.member(3, info={"scc1": None})
    campaign.member(4, info={"scc1": "1001"})
    campaign.member(5, info={"scc1": "02001"})
    campaign.member(6, info={"scc1": None}, home=out_of_scope_address)
    campaign.member(7, info={"scc1": None}, segment_id="002")
    missed_members_df = members_lost_to_county_codes(spark, campaign.source())
    assert collect_by_key(
        missed_members_df, "mem_cod_num", "stored_scc", "suggested_scc"
    ) == {3: (None, "01001"), 4: ("1001", "01001")}
