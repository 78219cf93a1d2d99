"""Audits for addresses that should receive a letter but would be missed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, isnotnull, upper

from noticemill.functions.text import trim_or_empty
from noticemill.operators.picks import latest_struct
from noticemill.plans.keys import MEMBER_KEY
from noticemill.plans.locations import ADDRESS_ORDER, IS_MAILING, IS_PHYSICAL_OR_MAILING
from noticemill.settings import DEFAULTS, Settings
from noticemill.sources.tables import Sources

DELIVERY_FIELDS = ("address1", "city", "state_code", "zip")


def hidden_address_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find addresses the extract misses because a newer row from another source system takes precedence.

    Enable the ``own_source_addresses`` setting to use them in the extract.
    """
    return (
        Sources(spark, source)["addresses"]
        .filter(IS_PHYSICAL_OR_MAILING)
        .withColumn("is_own", col("src_data_key") == settings.source_system)
        .groupBy(MEMBER_KEY, "address_use")
        .agg(
            latest_struct(ADDRESS_ORDER, ["src_data_key"]).alias("newest"),
            latest_struct(ADDRESS_ORDER, DELIVERY_FIELDS, where="is_own").alias("own"),
        )
        .filter("newest.address_id <> own.address_id")
        .selectExpr(
            MEMBER_KEY,
            "address_use",
            "newest.address_id AS hiding_address_id",
            "newest.src_data_key AS hiding_source",
            *(
                f"own.{field}"
                for field in ("address_id", *DELIVERY_FIELDS, "start_date")
            ),
        )
    )


def remail_after_move(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find members who may have missed their last letter because their mailing address has since changed.

    Differences in case or leading/trailing spaces are ignored.
    """
    sources = Sources(spark, source)
    last_letters = (
        sources["sent_letters"]
        .groupBy(MEMBER_KEY)
        .agg(expr("max(file_date) AS last_file_date"))
    )
    # Pre-aggregate to one address per member and creation date, which is enough to select the old and new ones.
    daily_addresses = (
        sources["addresses"]
        .filter(IS_MAILING)
        .groupBy(MEMBER_KEY, expr("date(date_created) AS stored_on"))
        .agg(
            latest_struct(ADDRESS_ORDER, ["src_data_key", *DELIVERY_FIELDS]).alias(
                "address"
            )
        )
    )

    def normalize_address(address_column: str) -> Column:
        return array(
            *(
                upper(trim_or_empty(f"{address_column}.{field}"))
                for field in DELIVERY_FIELDS
            )
        )

    return (
        last_letters.join(daily_addresses, MEMBER_KEY)
        .groupBy(MEMBER_KEY, "last_file_date")
        .agg(
            expr("max(address) AS new"),
            expr(
                "max(address) FILTER (WHERE stored_on IS NULL OR stored_on < last_file_date) AS old"
            ),
        )
        .filter(isnotnull("old") & (col("new.src_data_key") == settings.source_system))
        .filter(normalize_address("old") != normalize_address("new"))
        .selectExpr(
            MEMBER_KEY,
            "last_file_date",
            "old.address_id AS old_address_id",
            "new.address_id AS new_address_id",
            *(f"new.{field}" for field in DELIVERY_FIELDS),
        )
    )
