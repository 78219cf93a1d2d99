"""Select each member's current enrollment as of the run date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from noticemill.errors import BadDateError
from noticemill.functions.dates import date_parse_error, parse_date_prefix
from noticemill.operators.picks import get_latest_per_key
from noticemill.plans.keys import MEMBER_KEY
from noticemill.settings import DEFAULTS, Settings
from noticemill.sources.tables import Sources

# Effective dates are compared as strings to match the source system, so malformed values are ranked too.
ENROLLMENT_ORDER = ("current_eff_date", "enrollment_id")
ENROLLMENT_COLUMNS = (
    MEMBER_KEY,
    "enrollment_id",
    "member_id",
    "plan_id",
    "pbp",
    "segment_id",
    "status_code",
)
RAW_DATE_COLUMNS = ("current_eff_date", "term_date")

# The source system's sentinel date for an open-ended enrollment.
OPEN_END_DATE = "DATE '2199-12-31'"


def filter_mailing_source(df: DataFrame, settings: Settings) -> DataFrame:
    """Filter to rows from the source system configured for the mailing."""
    return df.filter(col("src_data_key") == settings.source_system)


def find_bad_dates(members: DataFrame) -> DataFrame:
    """Return one row per enrollment row and date column that cannot be parsed."""
    stack_args = ", ".join(f"'{column}', {column}" for column in RAW_DATE_COLUMNS)
    return (
        members.selectExpr(
            "enrollment_id",
            MEMBER_KEY,
            f"stack({len(RAW_DATE_COLUMNS)}, {stack_args}) AS (field_name, raw_text)",
        )
        .select(
            "enrollment_id",
            "field_name",
            MEMBER_KEY,
            "raw_text",
            date_parse_error("raw_text").alias("problem"),
        )
        .filter("problem IS NOT NULL")
        .distinct()
    )


def raise_on_bad_dates(bad_dates: DataFrame) -> None:
    """Raise ``BadDateError`` if ``bad_dates``, the output of :func:`find_bad_dates`, is not empty."""
    bad_row = bad_dates.first()
    if bad_row is not None:
        raise BadDateError(
            f"enrollment {bad_row.enrollment_id} has the unreadable {bad_row.field_name} {bad_row.raw_text!r}; "
            "bad_date_quarantine lists all such rows"
        )


def filter_active_rows(members: DataFrame, settings: Settings) -> DataFrame:
    """Filter to mailing source rows that end after the run date. An unparseable term date counts as inactive."""
    is_active = parse_date_prefix("term_date") > settings.run_date
    if settings.keep_open_ended:
        is_active |= isnull("term_date")
    return filter_mailing_source(members, settings).filter(is_active)


def get_latest_active_rows(members: DataFrame, settings: Settings) -> DataFrame:
    """Return each member's latest active row, filtering first so a terminated row never outranks an active one."""
    active_rows = filter_active_rows(members, settings).selectExpr(
        *ENROLLMENT_COLUMNS, *RAW_DATE_COLUMNS
    )
    return get_latest_per_key(active_rows, [MEMBER_KEY], ENROLLMENT_ORDER)


def get_current_enrollment(members: DataFrame, settings: Settings) -> DataFrame:
    """Return each member's latest active row, with its dates parsed into ``eff_day`` and ``term_day``.

    If ``strict_dates`` is set, fail fast on any unparseable date in the mailing source.
    """
    if settings.strict_dates:
        raise_on_bad_dates(find_bad_dates(filter_mailing_source(members, settings)))
    parsed_dates = {
        "eff_day": parse_date_prefix("current_eff_date"),
        "term_day": parse_date_prefix("term_date"),
    }
    return (
        get_latest_active_rows(members, settings)
        .withColumns(parsed_dates)
        .drop(*RAW_DATE_COLUMNS)
    )


def current_enrollment(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the current enrollment row for each active member, the first step of the mailing pipeline.

    A row is active if it belongs to the mailing source system and ends after the run date. The row with
    the latest effective date is kept, with ties broken by the highest row id.
    """
    return get_current_enrollment(Sources(spark, source)["members"], settings)
