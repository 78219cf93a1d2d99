"""Reports on the print vendor's responses to outbound records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, expr, lit, percentile_approx

from noticemill.functions.rules import Rule, first_match
from noticemill.operators.skew import HotKeys
from noticemill.sources.inbox import get_data_lines, parse_mail_dates
from noticemill.sources.tables import Sources

# Accuracy for percentile_approx; the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def get_first_mail_dates(inbox_lines: DataFrame) -> DataFrame:
    """Return the earliest valid ``mail_date`` for each ``record_id`` that has one."""
    valid_responses = parse_mail_dates(get_data_lines(inbox_lines, "maildates")).filter(
        "line_status = 'ok'"
    )
    return valid_responses.groupBy("record_id").agg(expr("min(mail_date) AS mail_date"))


def get_unconfirmed_records(sources: Sources) -> DataFrame:
    """Return the distinct ``member_id`` and ``record_id`` pairs of sent letters with no mail date."""
    letters = sources["sent_letters"].select("member_id", "record_id").distinct()
    mail_dates = get_first_mail_dates(sources["inbox_lines"])
    letters_with_mail_dates = HotKeys(letters, ["record_id"]).left_join(
        letters, "member_id", mail_dates
    )
    return letters_with_mail_dates.filter("mail_date IS NULL").select(
        "member_id", "record_id"
    )


def outbound_file_status(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of mailed records and the mailing lag for each file sent to the vendor.

    Lag is the number of days from the file date to a record's first mail date; ``early_count`` counts
    negative lags. ``file_status`` is 'complete', 'partial' or 'unanswered'.
    """
    sources = Sources(spark, source)
    status_rules = (
        Rule("missing_count = 0", "complete"),
        Rule("mailed_count = 0", "unanswered"),
    )
    return (
        sources["sent_letters"]
        .select("file_name", "file_date", "record_id")
        .distinct()
        .join(get_first_mail_dates(sources["inbox_lines"]), "record_id", "left")
        .withColumn("lag_days", datediff("mail_date", "file_date"))
        .groupBy("file_name", "file_date")
        .agg(
            expr("count(*) AS record_count"),
            expr("count(lag_days) AS mailed_count"),
            expr("count_if(lag_days IS NULL) AS missing_count"),
            expr("count_if(lag_days < 0) AS early_count"),
            expr("avg(lag_days) AS mean_lag_days"),
            expr("max(lag_days) AS max_lag_days"),
        )
        .withColumn("file_status", first_match(status_rules, "partial"))
    )


def approx_mail_lag_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the vendor's p50, p90 and p99 mailing lag in days for each contract.

    Records without a mail date are excluded. ``mailed_count`` is exact, and each quantile is an observed
    lag, not an interpolated value.
    """
    sources = Sources(spark, source)
    quantiles = percentile_approx(
        datediff("mail_date", "file_date"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        sources["sent_letters"]
        .groupBy("contract_id", "record_id")
        .agg(expr("min(file_date) AS file_date"))
        .join(get_first_mail_dates(sources["inbox_lines"]), "record_id")
        .groupBy("contract_id")
        .agg(expr("count(*) AS mailed_count"), quantiles.alias("days"))
        .selectExpr(
            "contract_id",
            "mailed_count",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )


def unknown_mail_responses(spark: SparkSession, source: str) -> DataFrame:
    """List record IDs in vendor responses that were never sent, with a case-insensitive match if one exists."""
    sources = Sources(spark, source)
    sent_ids = sources["sent_letters"].select("record_id")
    uppercase_id_lookup = sent_ids.groupBy(expr("upper(record_id) AS folded")).agg(
        expr("min(record_id) AS probable_record_id")
    )
    return (
        parse_mail_dates(get_data_lines(sources["inbox_lines"], "maildates").distinct())
        .filter("record_id IS NOT NULL")
        .groupBy("record_id")
        .agg(
            expr("count(*) AS response_lines"),
            expr("min(file_name) AS first_file"),
            expr("min(mail_date) AS first_mail_date"),
        )
        .join(
            sent_ids.distinct().withColumn("was_sent", lit(True)), "record_id", "left"
        )
        .filter("was_sent IS NULL")
        .join(uppercase_id_lookup, expr("upper(record_id) = folded"), "left")
        .drop("was_sent", "folded")
    )
