"""Resolve each member's physical address, mailing address and county."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from noticemill.functions.codes import format_zip_plus_four
from noticemill.operators.picks import latest_struct, get_latest_per_key
from noticemill.plans.enrollment import filter_mailing_source
from noticemill.plans.keys import MEMBER_KEY
from noticemill.settings import DEFAULTS, Settings
from noticemill.sources.tables import Sources

IS_PHYSICAL = "address_use = '1'"
IS_MAILING = "address_use = '2'"
IS_PHYSICAL_OR_MAILING = f"{IS_PHYSICAL} OR {IS_MAILING}"
ADDRESS_ORDER = ("start_date", "address_id")
ADDRESS_FIELDS = ("address1", "address2", "address3", "city", "state_code", "full_zip")


def _get_candidate_addresses(addresses: DataFrame, settings: Settings) -> DataFrame:
    if settings.own_source_addresses:
        addresses = filter_mailing_source(addresses, settings)
    return (
        addresses.filter(IS_PHYSICAL_OR_MAILING)
        .withColumn("full_zip", format_zip_plus_four("zip", "zip_four"))
        .selectExpr(
            MEMBER_KEY,
            "address_use",
            "address_id",
            "src_data_key",
            *ADDRESS_FIELDS,
            "start_date",
        )
    )


def get_latest_addresses(addresses: DataFrame, settings: Settings) -> DataFrame:
    """Return the latest address per member and ``address_use``. Nulls are never filled from older rows."""
    return get_latest_per_key(
        _get_candidate_addresses(addresses, settings),
        [MEMBER_KEY, "address_use"],
        ADDRESS_ORDER,
    )


def pivot_latest_addresses(addresses: DataFrame, settings: Settings) -> DataFrame:
    """Pivot the latest addresses into ``phy_*`` and ``mail_*`` columns, nulling any from another source system."""
    fields = ["src_data_key", *ADDRESS_FIELDS]
    latest_addresses = (
        _get_candidate_addresses(addresses, settings)
        .groupBy(MEMBER_KEY)
        .agg(
            latest_struct(
                ADDRESS_ORDER,
                [field for field in fields if field != "address3"],
                IS_PHYSICAL,
            ).alias("phy"),
            latest_struct(ADDRESS_ORDER, fields, IS_MAILING).alias("mail"),
        )
    )
    own_source_columns = {
        address_type: when(
            col(f"{address_type}.src_data_key") == settings.source_system,
            col(address_type),
        )
        for address_type in ("phy", "mail")
    }
    return latest_addresses.withColumns(own_source_columns).selectExpr(
        MEMBER_KEY,
        "phy.address1 AS phy_address1",
        "phy.address2 AS phy_address2",
        "phy.city AS phy_city",
        "phy.state_code AS phy_state",
        "phy.full_zip AS phy_zip",
        "mail.address1 AS mail_address1",
        "mail.address2 AS mail_address2",
        "mail.address3 AS mail_address3",
        "mail.city AS mail_city",
        "mail.state_code AS mail_state",
        "mail.full_zip AS mail_zip",
    )


def with_county_code(members: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``span_scc``, from the member's latest county span, and ``scc_code``, which falls back to ``scc1``."""
    latest_county_spans = (
        spans.filter("span_type = 'SCC'")
        .groupBy(MEMBER_KEY)
        .agg(
            latest_struct(["start_date", "span_id"], ["span_value"])[
                "span_value"
            ].alias("span_scc")
        )
    )
    return members.join(
        latest_county_spans.hint("merge"), MEMBER_KEY, "left"
    ).withColumn("scc_code", coalesce("span_scc", "scc1"))


def build_county_lookup(county_codes: DataFrame) -> DataFrame:
    """Return the county lookup with its columns renamed to match the extract schema."""
    return county_codes.selectExpr(
        "scc_code",
        "county_name",
        "state_code AS county_state",
        "state_name AS county_state_name",
    )


def current_addresses(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select each member's latest physical and mailing addresses and format their ZIP+4 codes.

    Returns one row per member and ``address_use``: '1' is physical and '2' is mailing. The row with the
    latest start date is kept, even if future-dated, with ties broken by the highest row id.
    """
    return get_latest_addresses(Sources(spark, source)["addresses"], settings)


def member_county(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each member's county, which determines whether a service area reduction affects them.

    The code comes from the latest county span, falling back to the demographic ``scc1``. The
    names are null if the code is missing from the county lookup.
    """
    sources = Sources(spark, source)
    members = (
        filter_mailing_source(sources["member_info"], settings)
        .groupBy(MEMBER_KEY)
        .agg(expr("max(scc1) AS scc1"))
    )
    return (
        with_county_code(members, sources["enrollment_spans"])
        .join(build_county_lookup(sources["county_codes"]), "scc_code", "left")
        .select(
            MEMBER_KEY,
            "span_scc",
            "scc1",
            "scc_code",
            "county_name",
            "county_state",
            "county_state_name",
        )
    )
