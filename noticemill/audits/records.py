"""Audits for extract rows that would produce an incorrect, ambiguous or unprintable letter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from noticemill.functions.codes import record_id
from noticemill.functions.rules import Rule, first_match
from noticemill.functions.text import map_code_to_label
from noticemill.plans.classification import build_status_comment
from noticemill.plans.extract import (
    LIVES_IN_COUNTY_STATE,
    build_extract,
    get_members_in_scope,
)
from noticemill.plans.keys import MEMBER_KEY, PLAN_SEGMENT_KEY, SERVICE_AREA_KEY
from noticemill.plans.lists import build_material_lookup, build_service_areas
from noticemill.plans.vendor import (
    FIELD_FORMATS,
    TEMPLATES,
    invalid_format_condition,
    build_routed_records,
    vendor_records,
)
from noticemill.settings import DEFAULTS, Settings
from noticemill.sources.tables import Sources


def field_format_violations(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List vendor field values that fail format validation. Empty values count as missing, not malformed.

    Returns one row per member and field, regardless of route. Checks the card ID, ZIP code, states, and
    plan and county codes.
    """
    malformed_values = {
        field: expr(f"if({invalid_format_condition(field)}, {field}, NULL)")
        for field in FIELD_FORMATS
    }
    return (
        vendor_records(spark, source, settings)
        .withColumns(malformed_values)
        .unpivot(MEMBER_KEY, list(malformed_values), "field_name", "field_value")
        .filter("field_value IS NOT NULL")
    )


def record_id_collisions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find record IDs shared by multiple members, where one mail date would mark all of them as mailed."""
    return (
        get_members_in_scope(Sources(spark, source), settings)
        .filter("member_id IS NOT NULL")
        .groupBy(record_id("member_id", settings.run_date).alias("record_id"))
        .agg(
            count("*").alias("member_count"),
            F.min(MEMBER_KEY).alias("first_member"),
            F.max(MEMBER_KEY).alias("last_member"),
            count_distinct(*PLAN_SEGMENT_KEY).alias("plan_segment_count"),
        )
        .filter("member_count > 1")
    )


def state_mismatch_report(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List in-scope members whose address state differs from the state of their county or inclusion row.

    A missing address state sets both mismatch flags. Members with a ``county_mismatch`` get their plan
    segment's default material.
    """
    sources = Sources(spark, source)
    areas = build_service_areas(sources["inclusion"]).selectExpr(
        *SERVICE_AREA_KEY, "state_code AS listed_state"
    )
    return (
        build_extract(sources, settings)
        .join(areas, SERVICE_AREA_KEY)
        .selectExpr(
            *(
                MEMBER_KEY,
                "phy_state",
                "county_state",
                "listed_state",
                "physical_state",
                "plan_state",
            ),
            f"NOT {LIVES_IN_COUNTY_STATE} AS county_mismatch",
            "(phy_state = listed_state) IS NOT TRUE AS list_mismatch",
        )
        .filter("county_mismatch OR list_mismatch")
    )


def masked_status_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List members whose ineligible status is masked by a comment from a higher-priority rule.

    If that rule is a state mismatch, they are still mailed. If it is missing data, clerks correct them needlessly.
    """
    return (
        build_routed_records(Sources(spark, source), settings)
        .withColumn("masked_comment", build_status_comment(settings))
        .filter(
            "NOT startswith(masked_comment, 'Valid') AND masked_comment <> comments"
        )
        .select(
            MEMBER_KEY,
            "member_id",
            "current_status",
            "comments",
            "route",
            "masked_comment",
        )
    )


def material_coverage_gaps(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count members with no usable letter material by plan segment and state, to show which materials need fixing.

    ``gap_kind`` is the first match among 'no_plan_material', 'no_state_material', 'empty_value' and
    'unknown_record_type'.
    """
    sources = Sources(spark, source)
    covered_segments = (
        build_material_lookup(sources["materials"])
        .filter("is_default")
        .selectExpr(*PLAN_SEGMENT_KEY, "true AS is_stocked")
    )
    gap_rules = (
        Rule("is_stocked IS NULL", "no_plan_material"),
        Rule("material_id IS NULL", "no_state_material"),
        Rule("'' IN (material_id, replacement_id, plan_state)", "empty_value"),
        Rule("template = ''", "unknown_record_type"),
    )
    return (
        build_extract(sources, settings)
        .join(covered_segments, PLAN_SEGMENT_KEY, "left")
        .withColumn("template", map_code_to_label("record_type", TEMPLATES))
        .withColumn("gap_kind", first_match(gap_rules))
        .filter("gap_kind IS NOT NULL")
        .groupBy(*PLAN_SEGMENT_KEY, "county_state", "gap_kind")
        .agg(expr("count(*) AS member_count"))
    )
