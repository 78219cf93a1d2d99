"""Build the mailing extract: in-scope members joined to their letter materials."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from noticemill.functions.codes import record_id
from noticemill.functions.text import non_blank
from noticemill.plans.enrollment import OPEN_END_DATE
from noticemill.plans.keys import MEMBER_KEY, PLAN_SEGMENT_KEY, SERVICE_AREA_KEY
from noticemill.plans.lists import (
    get_affected_plans,
    clean_inclusion_rows,
    build_material_lookup,
)
from noticemill.plans.locations import build_county_lookup
from noticemill.plans.members import (
    BASE_COLUMNS,
    BASE_INPUTS,
    HAS_REQUIRED_ROWS,
    DataFrameFilter,
    build_member_base,
    resolve_member_locations,
    with_member_details,
)
from noticemill.settings import DEFAULTS, Settings
from noticemill.sources.tables import Sources

EXTRACT_INPUTS = (*BASE_INPUTS, "inclusion", "materials")
EXTRACT_COLUMNS = (
    *BASE_COLUMNS,
    *(
        "physical_state",
        "plan_state",
        "record_id",
        "record_type",
        "material_id",
        "replacement_id",
    ),
)

EMPLOYER_GROUP_PREFIX = "8"
ENROLLED_OR_PENDING = ("1", "2")

LIVES_IN_COUNTY_STATE = "coalesce(phy_state = county_state, false)"

# Join conditions that select a material within a plan segment. If a member's address is in their county's
# state, only that state's material can match. Otherwise the address is unreliable, so the default is used.
MATCHES_COUNTY_STATE = "state_key = upper(county_state_name)"
MATCHES_STATE_OR_DEFAULT = (
    f"if({LIVES_IN_COUNTY_STATE}, {MATCHES_COUNTY_STATE}, is_default)"
)


def build_optional_filters(settings: Settings) -> dict[str, Column]:
    """Return the predicate of each enabled optional filter, keyed by the outcome for members who fail it.

    The predicates apply only to the current enrollment, never to an older one.
    """
    conditions = {}
    if settings.exclude_employer_groups:
        conditions["employer_group"] = ~col("pbp").startswith(EMPLOYER_GROUP_PREFIX)
    if settings.status_whitelist is not None:
        conditions["status_not_whitelisted"] = col("status_code").isin(
            *settings.status_whitelist
        )
    if settings.exclude_future_disenrollments:
        conditions["future_disenrollment"] = expr(
            f"term_day IS NULL OR term_day >= {OPEN_END_DATE}"
        )
    if settings.require_address_in_state:
        conditions["address_out_of_state"] = expr(LIVES_IN_COUNTY_STATE)
    if settings.require_listed_state:
        conditions["state_not_listed"] = expr("state_check <> 'unlisted'")
    return conditions


def with_state_check(
    members: DataFrame, areas: DataFrame, join_key: Sequence[str] = SERVICE_AREA_KEY
) -> DataFrame:
    """Add ``state_check``: 'listed' if the cleaned inclusion rows contain the member's home state for their area.

    Otherwise it is 'unlisted', or 'no_state' if the physical address has no state.
    """
    listed_states = areas.selectExpr(
        *join_key, "state_code AS home_state", "'listed' AS state_check"
    ).distinct()
    joined = members.withColumn("home_state", non_blank("phy_state")).join(
        listed_states, [*join_key, "home_state"], "left"
    )
    state_check_expr = "coalesce(state_check, if(home_state IS NULL, 'no_state', 'unlisted')) AS state_check"
    return joined.selectExpr(*members.columns, state_check_expr)


def _apply_optional_filters(
    members: DataFrame,
    areas: DataFrame,
    settings: Settings,
    join_key: Sequence[str] = SERVICE_AREA_KEY,
) -> DataFrame:
    if settings.require_listed_state:
        members = with_state_check(members, areas, join_key)
    return reduce(DataFrame.where, build_optional_filters(settings).values(), members)


def filter_in_scope(
    base: DataFrame,
    areas: DataFrame,
    settings: Settings,
    join_key: Sequence[str] = SERVICE_AREA_KEY,
) -> DataFrame:
    """Keep members whose plan segment and county are in the cleaned inclusion rows and who pass the optional filters."""
    return _apply_optional_filters(
        base.join(areas, list(join_key), "left_semi"), areas, settings, join_key
    )


def get_members_in_scope(
    sources: Sources,
    settings: Settings,
    enrollment_filter: DataFrameFilter | None = None,
) -> DataFrame:
    """Return the members in the extract without joining their materials."""
    areas = clean_inclusion_rows(sources["inclusion"])
    member_locations = resolve_member_locations(
        sources, settings, get_affected_plans(areas), enrollment_filter
    ).filter(HAS_REQUIRED_ROWS)
    listed_members = with_member_details(
        member_locations.join(areas, SERVICE_AREA_KEY, "left_semi"), sources, settings
    )
    return _apply_optional_filters(listed_members, areas, settings)


def with_letters(
    members: DataFrame, materials: DataFrame, states: DataFrame, settings: Settings
) -> DataFrame:
    """Add each member's record id, letter material and the state that the letter applies to.

    ``states`` is a lookup with ``state_code`` and ``state_name`` columns.
    """
    state_codes = states.groupBy(expr("upper(state_name) AS state_key")).agg(
        expr("min(state_code) AS material_state")
    )
    return (
        with_material(members, materials)
        .join(state_codes, "state_key", "left")
        .withColumns(
            {
                "physical_state": expr(
                    f"if({LIVES_IN_COUNTY_STATE}, phy_state, material_state)"
                ),
                "record_id": record_id("member_id", settings.run_date),
            }
        )
    )


def with_material(
    members: DataFrame,
    materials: DataFrame,
    match_condition: str = MATCHES_STATE_OR_DEFAULT,
) -> DataFrame:
    """Left join the single material for each member's plan segment that satisfies the SQL ``match_condition``."""
    candidates = materials.selectExpr(
        *(f"{column} AS material_{column}" for column in PLAN_SEGMENT_KEY),
        *(
            "state_key",
            "is_default",
            "state_name AS plan_state",
            "record_type",
            "material_id",
            "replacement_id",
        ),
    )
    segment_condition = " AND ".join(
        f"{column} = material_{column}" for column in PLAN_SEGMENT_KEY
    )
    return members.join(
        candidates, expr(f"{segment_condition} AND {match_condition}"), "left"
    )


def build_extract(
    sources: Sources,
    settings: Settings,
    enrollment_filter: DataFrameFilter | None = None,
) -> DataFrame:
    """Build the extract, including intermediate columns. Rows with missing data are kept for later classification.

    ``enrollment_filter`` is applied to the current enrollments before any joins.
    """
    sources.check(EXTRACT_INPUTS)
    materials = build_material_lookup(sources["materials"])
    return with_letters(
        get_members_in_scope(sources, settings, enrollment_filter),
        materials,
        sources["county_codes"],
        settings,
    )


def listed_state_extract(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    *,
    apply_rule: bool = True,
) -> DataFrame:
    """Preview the extract under the full inclusion rule: both the member's home state and county must be listed.

    ``state_check`` is 'listed', or 'no_state' for members without a home state, who are kept like any with missing
    data. If ``apply_rule`` is false, 'unlisted' rows are kept too. Set ``require_listed_state`` to apply the rule to runs.
    """
    sources = Sources(spark, source)
    extract = build_extract(sources, replace(settings, require_listed_state=apply_rule))
    if not apply_rule:
        extract = with_state_check(extract, clean_inclusion_rows(sources["inclusion"]))
    return extract.selectExpr(*EXTRACT_COLUMNS, "state_check")


def extract_with_switches(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview the extract without employer-group plans and with whitelisted statuses only.

    If no whitelist is configured, it defaults to the enrolled and pending status codes.
    """
    whitelist = (
        ENROLLED_OR_PENDING
        if settings.status_whitelist is None
        else settings.status_whitelist
    )
    preview_settings = replace(
        settings, exclude_employer_groups=True, status_whitelist=whitelist
    )
    return build_extract(Sources(spark, source), preview_settings).selectExpr(
        MEMBER_KEY,
        "member_id",
        "status_code",
        "current_status",
        *SERVICE_AREA_KEY,
        "record_id",
        "material_id",
    )


def extract_by_written_rules(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the extract using the documented business rules where they differ from the defaults.

    Enrollments without a term date are included and future disenrollments are excluded. Members must
    live in their county's state, and other source systems are ignored when selecting the latest address.
    """
    rule_settings = replace(
        settings,
        keep_open_ended=True,
        exclude_future_disenrollments=True,
        require_address_in_state=True,
        own_source_addresses=True,
    )
    return build_extract(Sources(spark, source), rule_settings).selectExpr(
        *EXTRACT_COLUMNS
    )


def apply_legacy_rules(
    base: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    """Transform member base rows into the legacy extract: county from demographics only, and no default material."""
    county_lookup = build_county_lookup(sources["county_codes"])
    member_locations = base.drop(*county_lookup.columns).join(
        county_lookup, expr("scc1 = scc_code"), "left"
    )
    # Match the inclusion list on the raw county code, even if it is missing from the county lookup.
    areas = clean_inclusion_rows(sources["inclusion"]).withColumnRenamed(
        "scc_code", "scc1"
    )
    listed_members = filter_in_scope(
        member_locations, areas, settings, [*PLAN_SEGMENT_KEY, "scc1"]
    )
    extract = with_material(
        listed_members,
        build_material_lookup(sources["materials"]),
        MATCHES_COUNTY_STATE,
    )
    return extract.withColumns(
        {
            "language_text": col("language_code"),
            "physical_state": col("phy_state"),
            "record_id": record_id("member_id", settings.run_date),
        }
    )


def demographic_county_extract(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the extract using the legacy rules: county from demographics only, and no default material."""
    sources = Sources(spark, source)
    base = build_member_base(
        sources,
        settings,
        get_affected_plans(clean_inclusion_rows(sources["inclusion"])),
    )
    non_legacy_columns = ("span_start", "span_end", "county_state_name")
    columns = [column for column in EXTRACT_COLUMNS if column not in non_legacy_columns]
    return apply_legacy_rules(base, sources, settings).selectExpr(*columns)
