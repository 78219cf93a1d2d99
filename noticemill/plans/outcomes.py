"""Determine the mailing outcome for each active member."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct, when

from noticemill.functions.rules import Rule, first_match
from noticemill.plans.classification import build_comment
from noticemill.plans.extract import (
    build_optional_filters,
    with_letters,
    with_state_check,
)
from noticemill.plans.keys import (
    MEMBER_KEY,
    PLAN_KEY,
    PLAN_SEGMENT_KEY,
    SERVICE_AREA_KEY,
)
from noticemill.plans.lists import (
    clean_inclusion_rows,
    build_material_lookup,
    build_service_areas,
)
from noticemill.plans.members import build_member_details
from noticemill.plans.vendor import route_records
from noticemill.settings import DEFAULTS, Settings
from noticemill.sources.tables import Sources

# These rules take precedence over the optional filters. For members excluded by neither, the outcome is their route.
EXCLUSION_RULES = (
    Rule("has_demographics IS NULL", "no_demographics"),
    Rule("has_status IS NULL", "no_status"),
    Rule("has_plan IS NULL", "no_plan"),
    Rule("is_listed IS NULL", "not_listed"),
)


def build_member_outcomes(sources: Sources, settings: Settings) -> DataFrame:
    """Compute each active member's ``member_id``, plan segment and ``outcome`` in one pass, without dropping rows.

    Optional filters narrow the inclusion list, so a member excluded only by one of them counts as 'not_listed'.
    ``exact_outcome`` identifies the filter.
    """
    areas = build_service_areas(sources["inclusion"]).selectExpr(
        *SERVICE_AREA_KEY, "true AS is_listed"
    )
    members = build_member_details(sources, settings).join(
        areas, SERVICE_AREA_KEY, "left"
    )
    if settings.require_listed_state:
        members = with_state_check(members, clean_inclusion_rows(sources["inclusion"]))
    member_letters = with_letters(
        members,
        build_material_lookup(sources["materials"]),
        sources["county_codes"],
        settings,
    )
    filter_failures = (
        when(~condition.eqNullSafe(True), outcome)
        for outcome, condition in build_optional_filters(settings).items()
    )
    classified = member_letters.withColumns(
        {
            "hurdle": first_match(EXCLUSION_RULES),
            "switch": coalesce(*filter_failures, lit(None)),
            "comments": build_comment(settings),
            "as_stored": struct("member_id", *PLAN_SEGMENT_KEY),
        }
    )
    return route_records(classified).selectExpr(
        MEMBER_KEY,
        "as_stored.*",
        "coalesce(hurdle, if(switch IS NULL, route, 'not_listed')) AS outcome",
        "coalesce(hurdle, switch, route) AS exact_outcome",
    )


def member_outcomes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each active member gets a letter and, if not, why, to help answer enquiries.

    ``outcome`` is the first match among 'no_demographics', 'no_status', 'no_plan' and 'not_listed';
    then 'employer_group', 'status_not_whitelisted', 'future_disenrollment', 'address_out_of_state' and
    'state_not_listed', if those filters are enabled; then 'withheld', 'error' and 'mail'.
    """
    outcomes = build_member_outcomes(Sources(spark, source), settings)
    return outcomes.selectExpr(
        MEMBER_KEY, "member_id", *PLAN_KEY, "exact_outcome AS outcome"
    )
