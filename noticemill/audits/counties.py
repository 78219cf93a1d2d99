"""Audit for members excluded from the mailing by an invalid county code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from noticemill.plans.county_model import county_suggestion_model
from noticemill.plans.extract import filter_in_scope
from noticemill.plans.keys import MEMBER_KEY, PLAN_SEGMENT_KEY, SERVICE_AREA_KEY
from noticemill.plans.lists import get_affected_plans, clean_inclusion_rows
from noticemill.plans.locations import build_county_lookup
from noticemill.plans.members import build_member_base
from noticemill.settings import DEFAULTS, Settings
from noticemill.sources.tables import Sources


def members_lost_to_county_codes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List members excluded by a missing or unknown county code whose address suggests an in-scope county.

    They are probably due a letter, but never reach the extract and so appear in no error file.
    """
    sources = Sources(spark, source)
    areas = clean_inclusion_rows(sources["inclusion"])
    county_lookup = build_county_lookup(sources["county_codes"])
    excluded = build_member_base(sources, settings, get_affected_plans(areas)).join(
        areas, SERVICE_AREA_KEY, "left_anti"
    )
    with_suggested_county = (
        excluded.join(
            county_suggestion_model(spark, source, settings).filter(
                "known_scc IS NULL"
            ),
            MEMBER_KEY,
        )
        .withColumnRenamed("scc_code", "stored_scc")
        .drop(*county_lookup.columns)
        .withColumn("scc_code", col("suggested_scc"))
        .join(county_lookup, "scc_code")
    )
    likely_in_scope = filter_in_scope(with_suggested_county, areas, settings)
    return likely_in_scope.select(
        MEMBER_KEY, "member_id", *PLAN_SEGMENT_KEY, "stored_scc", "suggested_scc"
    )
