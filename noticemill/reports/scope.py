"""Reports on which members are in or out of the mailing scope, and how the scope changes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from noticemill.functions.rules import Rule, first_match
from noticemill.operators.compare import diff_by_key
from noticemill.plans.extract import (
    filter_in_scope,
    get_members_in_scope,
    apply_legacy_rules,
    with_letters,
)
from noticemill.plans.keys import (
    MEMBER_KEY,
    PLAN_KEY,
    PLAN_SEGMENT_KEY,
    SERVICE_AREA_KEY,
)
from noticemill.plans.lists import (
    get_affected_plans,
    clean_inclusion_rows,
    build_material_lookup,
    build_service_areas,
)
from noticemill.plans.members import build_member_base, with_member_count
from noticemill.settings import DEFAULTS, Settings
from noticemill.sinks.workspace import Workspace
from noticemill.sources.tables import Sources


def service_area_membership(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the members in each plan segment and county on the inclusion list.

    Members are counted regardless of status or missing data. An area with no members has a count of 0,
    which often indicates a mistyped code.
    """
    sources = Sources(spark, source)
    service_areas = build_service_areas(sources["inclusion"]).drop("listed_rows")
    return with_member_count(
        service_areas,
        sources,
        settings,
        get_affected_plans(clean_inclusion_rows(sources["inclusion"])),
    )


def excluded_members(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the active members with no inclusion list match, with the first unmatched part of the join key.

    ``exclusion_reason`` is 'plan', 'segment', 'no_county' for a member without a county code, or
    'county'.
    """
    sources = Sources(spark, source)
    service_areas = build_service_areas(sources["inclusion"])
    plans = (
        service_areas.select(*PLAN_KEY).distinct().withColumn("plan_listed", lit(True))
    )
    segments = (
        service_areas.select(*PLAN_SEGMENT_KEY)
        .distinct()
        .withColumn("segment_listed", lit(True))
    )
    exclusion_rules = (
        Rule("plan_listed IS NULL", "plan"),
        Rule("segment_listed IS NULL", "segment"),
        Rule("scc_code IS NULL", "no_county"),
    )
    return (
        build_member_base(sources, settings)
        .join(service_areas, SERVICE_AREA_KEY, "left_anti")
        .join(plans, PLAN_KEY, "left")
        .join(segments, PLAN_SEGMENT_KEY, "left")
        .select(
            MEMBER_KEY,
            "member_id",
            *SERVICE_AREA_KEY,
            first_match(exclusion_rules, "county").alias("exclusion_reason"),
        )
    )


def inclusion_row_matches(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join members to every matching inclusion row, to show where duplicate entries would cause join fan-out."""
    sources = Sources(spark, source)
    inclusion_rows = clean_inclusion_rows(sources["inclusion"])
    return (
        build_member_base(sources, settings, get_affected_plans(inclusion_rows))
        .select(MEMBER_KEY, *SERVICE_AREA_KEY)
        .join(inclusion_rows, SERVICE_AREA_KEY)
        .selectExpr(
            MEMBER_KEY,
            *SERVICE_AREA_KEY,
            "state_code AS listed_state",
            "county_name AS listed_county",
        )
    )


def extract_changes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the members who entered, left or moved within the scope between the initial mailing and the run date.

    The initial scope is rebuilt from the rows stored before the initial run date.

    ``change_kind`` is 'entered', 'left' or 'changed'.
    """
    sources = Sources(spark, source)
    initial_run_date = settings.initial_run_date
    initial_scope = get_members_in_scope(
        sources.stored_before(initial_run_date),
        replace(settings, run_date=initial_run_date),
    )
    current_scope = get_members_in_scope(sources, settings)
    return diff_by_key(
        initial_scope,
        current_scope,
        MEMBER_KEY,
        SERVICE_AREA_KEY,
        only_old="left",
        only_new="entered",
    ).select(
        MEMBER_KEY,
        "change_kind",
        *(
            f"{prefix}_{column}"
            for prefix in ("old", "new")
            for column in SERVICE_AREA_KEY
        ),
    )


def extract_variant_comparison(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the members whose letter is added, removed or changed between the legacy and current extract rules.

    Both rule sets use the same member base, so it is computed once and materialized.

    ``change_kind`` is 'added', 'removed' or 'changed'.
    """
    sources = Sources(spark, source)
    inclusion_rows = clean_inclusion_rows(sources["inclusion"])
    members = build_member_base(
        sources, settings, get_affected_plans(inclusion_rows)
    ).selectExpr(
        *(
            MEMBER_KEY,
            "member_id",
            "status_code",
            "term_day",
            "language_code",
            *SERVICE_AREA_KEY,
        ),
        *("scc1", "phy_state", "county_state", "county_state_name"),
    )
    member_base = Workspace(spark).save("member_base", members)
    legacy_extract = apply_legacy_rules(member_base, sources, settings)
    materials = build_material_lookup(sources["materials"])
    current_extract = with_letters(
        filter_in_scope(member_base, inclusion_rows, settings),
        materials,
        sources["county_codes"],
        settings,
    )
    compare_columns = ["scc_code", "physical_state", "material_id"]
    return diff_by_key(
        legacy_extract,
        current_extract,
        MEMBER_KEY,
        compare_columns,
        only_old="removed",
        only_new="added",
    )
