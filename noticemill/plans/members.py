"""Denormalize the source tables into one row per active member.

Each history table is reduced to one row per join key before joining, which avoids fan-out and skew
from hot member keys. This leaves the tables partitioned by member, so they are sort-merge joined in one
stage and never broadcast, regardless of estimated size. Lookup tables have no join hints: Spark
broadcasts them when they are below the broadcast threshold and shuffles them otherwise.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from noticemill.functions.codes import coalesce_segment
from noticemill.functions.text import map_code_to_label
from noticemill.plans.enrollment import filter_mailing_source, get_current_enrollment
from noticemill.plans.keys import MEMBER_KEY, SERVICE_AREA_KEY
from noticemill.plans.locations import (
    pivot_latest_addresses,
    build_county_lookup,
    with_county_code,
)
from noticemill.plans.segments import build_all_facts, with_plan_segment
from noticemill.settings import DEFAULTS, Settings
from noticemill.sources.tables import Sources

# Accessibility codes that require the letter in an alternate format.
ALTERNATE_FORMATS = {1: "Braille", 2: "Large Print", 3: "Audio CD", 4: "Data CD"}

BASE_INPUTS = (
    *("members", "member_info", "member_status", "plan_catalog"),
    *("enrollment_spans", "enrollment_txns", "addresses", "county_codes"),
)
BASE_COLUMNS = (
    *(MEMBER_KEY, "member_id", "eff_day", "term_day", "current_status"),
    *("first_name", "last_name", "oec_county", "scc1", "scc2"),
    *("phy_address1", "phy_address2", "phy_city", "phy_state", "phy_zip"),
    *(
        "mail_address1",
        "mail_address2",
        "mail_address3",
        "mail_city",
        "mail_state",
        "mail_zip",
    ),
    *("contract_id", "pbp", "segment_id", "span_start", "span_end", "plan_name"),
    *("scc_code", "county_name", "county_state", "county_state_name"),
    *("language_text", "alternate_format"),
)

HAS_REQUIRED_ROWS = "has_demographics AND has_status AND has_plan"

DataFrameFilter = Callable[[DataFrame], DataFrame]


def with_required_rows(
    enrollment: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    """Left join the demographics, status and plan name that are required to mail a member.

    ``has_demographics``, ``has_status`` and ``has_plan`` are true if the join matched and null otherwise.
    """
    demographics = (
        filter_mailing_source(sources["member_info"], settings)
        .drop("src_data_key")
        .dropDuplicates([MEMBER_KEY])
    )
    statuses = sources["member_status"].selectExpr(
        "status_code", "status_description AS current_status", "true AS has_status"
    )
    plans = sources["plan_catalog"].selectExpr(
        "plan_id", "pbp_id AS pbp", "product_name AS plan_name", "true AS has_plan"
    )
    return (
        enrollment.join(statuses, "status_code", "left")
        .join(plans, ["plan_id", "pbp"], "left")
        .join(
            demographics.selectExpr("*", "true AS has_demographics").hint("merge"),
            MEMBER_KEY,
            "left",
        )
    )


def build_enrollment_with_segments(
    sources: Sources,
    settings: Settings,
    plans: DataFrame | None = None,
    enrollment_filter: DataFrameFilter | None = None,
) -> DataFrame:
    """Return current enrollments with their ``own_segment`` and the ``segment_id`` resolved from spans and transactions.

    ``plans`` (``plan_id`` and ``pbp`` rows) restricts the result to members of those plans. History for
    other plans is then filtered out on read, before any shuffle. ``enrollment_filter`` is applied
    immediately after the current enrollments are selected.
    """
    enrollment = get_current_enrollment(sources["members"], settings)
    facts = build_all_facts(sources)
    if enrollment_filter is not None:
        enrollment = enrollment_filter(enrollment)
    if plans is not None:
        enrollment = enrollment.join(plans, ["plan_id", "pbp"], "left_semi")
        # Segment spans have no package, so match them on contract only.
        plan_condition = expr(
            "plan_id = listed_plan AND (pbp IS NULL OR pbp = listed_pbp)"
        )
        facts = facts.join(
            plans.toDF("listed_plan", "listed_pbp"), plan_condition, "left_semi"
        )
    resolved = with_plan_segment(
        enrollment.withColumnRenamed("segment_id", "own_segment"), facts
    )
    return resolved.withColumn("own_segment", coalesce_segment("own_segment"))


def resolve_member_locations(
    sources: Sources,
    settings: Settings,
    plans: DataFrame | None = None,
    enrollment_filter: DataFrameFilter | None = None,
) -> DataFrame:
    """Enrich :func:`build_enrollment_with_segments` with the required rows, plan segment and county code."""
    sources.check(BASE_INPUTS)
    members = with_required_rows(
        build_enrollment_with_segments(sources, settings, plans, enrollment_filter),
        sources,
        settings,
    )
    plan_segment_columns = {
        "contract_id": col("plan_id"),
        "segment_id": expr("if(has_span, segment_id, own_segment)"),
    }
    return with_county_code(members, sources["enrollment_spans"]).withColumns(
        plan_segment_columns
    )


def with_member_details(
    member_locations: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    """Add the address, county and preference columns. Addresses are wide, so filter before calling this."""
    preferences = {
        "language_text": expr("coalesce(language_code, 'ENG')"),
        "alternate_format": map_code_to_label(
            "accessibility_format", ALTERNATE_FORMATS
        ),
    }
    return (
        member_locations.join(
            pivot_latest_addresses(sources["addresses"], settings).hint("merge"),
            MEMBER_KEY,
            "left",
        )
        .join(build_county_lookup(sources["county_codes"]), "scc_code", "left")
        .withColumns(preferences)
    )


def build_member_details(
    sources: Sources, settings: Settings, plans: DataFrame | None = None
) -> DataFrame:
    """Return all active members, optionally restricted to ``plans``, with the base and intermediate columns."""
    return with_member_details(
        resolve_member_locations(sources, settings, plans), sources, settings
    )


def build_member_base(
    sources: Sources, settings: Settings, plans: DataFrame | None = None
) -> DataFrame:
    """Return the rows of :func:`build_member_details` that have demographics, a known status and a known plan."""
    return build_member_details(sources, settings, plans).filter(HAS_REQUIRED_ROWS)


def with_member_count(
    areas: DataFrame,
    sources: Sources,
    settings: Settings,
    plans: DataFrame | None = None,
) -> DataFrame:
    """Add ``member_count`` from the member base per plan segment and county. ``plans`` must cover all ``areas``."""
    counts = (
        build_member_base(sources, settings, plans).groupBy(*SERVICE_AREA_KEY).count()
    )
    return areas.join(counts, SERVICE_AREA_KEY, "left").selectExpr(
        *areas.columns, "coalesce(count, 0) AS member_count"
    )


def member_base(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one row per active member with demographics, status, plan, segment, addresses and county.

    This part of the extract does not depend on either of the manually maintained lists.
    """
    return build_member_base(Sources(spark, source), settings).selectExpr(*BASE_COLUMNS)
