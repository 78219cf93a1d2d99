"""Mailing summaries and reconciliation against sent letters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
)

from noticemill.functions.rules import Rule, first_match
from noticemill.plans.keys import LETTER_KEY, MEMBER_KEY, PLAN_KEY, PLAN_SEGMENT_KEY
from noticemill.plans.outcomes import build_member_outcomes
from noticemill.plans.vendor import build_routed_records
from noticemill.settings import DEFAULTS, Settings
from noticemill.sources.tables import Sources

# Maps each extract stage, from 'active' onward, to the outcome of members for whom it is the last stage reached.
LAST_STAGE_OUTCOMES = {
    "active": "no_demographics",
    "demographics": "no_status",
    "status": "no_plan",
    "plan": "not_listed",
    "included": "withheld",
    "reported": "error",
    "mailed": "mail",
}


def count_mailed(routed: DataFrame) -> DataFrame:
    """Count the records routed to 'mail' per plan segment, as ``member_count``."""
    return (
        routed.filter("route = 'mail'")
        .groupBy(*PLAN_SEGMENT_KEY)
        .agg(expr("count(*) AS member_count"))
    )


def filter_records_without_letter(records: DataFrame, letters: DataFrame) -> DataFrame:
    """Return the records whose member has no letter for their plan segment."""
    return records.join(letters.select(*LETTER_KEY).distinct(), LETTER_KEY, "left_anti")


def print_orders(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the letters for the vendor to print per template, material, insert and language.

    ``alternate_format_count`` is how many of those are requested in Braille, in large print or on CD.
    The return address comes from the settings.
    """
    return (
        build_routed_records(Sources(spark, source), settings)
        .filter("route = 'mail'")
        .groupBy("record_type", "material_id", "replacement_id", "language_name")
        .agg(
            expr("count(*) AS letter_count"),
            expr("count_if(alternate_format <> '') AS alternate_format_count"),
        )
        .withColumn("return_address", lit(settings.return_address))
    )


def fallout_summary(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each plan's extract rows by route and comment, to show where corrections are needed.

    ``plan_share`` is the group's share of all the plan's rows, including withheld rows.
    """
    routed = build_routed_records(Sources(spark, source), settings)
    counts = routed.groupBy(*PLAN_KEY, "route", "comments").agg(
        expr("count(*) AS member_count")
    )
    plan_total = F.sum("member_count").over(Window.partitionBy(*PLAN_KEY))
    return counts.withColumn("plan_share", col("member_count") / plan_total)


def extract_funnel(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the members remaining after each extract stage, to explain the size of the mailing.

    The stages are 'all', 'source', 'active', 'demographics', 'status', 'plan', 'included', 'reported'
    (not withheld) and 'mailed'. ``lost_count`` is the number of members dropped since the previous stage.
    """
    sources = Sources(spark, source)
    in_source = bool_or(col("src_data_key") == settings.source_system).alias(
        "in_source"
    )
    all_members = (
        sources["members"].groupBy(MEMBER_KEY).agg(in_source).select("in_source")
    )
    funnel_rows = all_members.unionByName(
        build_member_outcomes(sources, settings).select("outcome"),
        allowMissingColumns=True,
    )

    outcomes = list(LAST_STAGE_OUTCOMES.values())
    stage_count_exprs = {
        "all": count("in_source"),
        "source": count_if("in_source"),
        **{
            stage: count_if(col("outcome").isin(outcomes[index:]))
            for index, stage in enumerate(LAST_STAGE_OUTCOMES)
        },
    }
    counts = funnel_rows.agg(array(*stage_count_exprs.values()).alias("counts"))
    return counts.select("counts", posexplode(lit(list(stage_count_exprs)))).selectExpr(
        "pos + 1 AS stage_no",
        "col AS stage_name",
        "counts[pos] AS member_count",
        "counts[greatest(pos - 1, 0)] - counts[pos] AS lost_count",
    )


def count_reconciliation(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile members due a letter against sent letters per plan segment, to detect missed members.

    Totals can match even when the members differ; ``due_not_sent`` exposes that case.
    """
    sources = Sources(spark, source)
    due_records = (
        build_routed_records(sources, settings)
        .filter("route = 'mail'")
        .selectExpr(*LETTER_KEY, "true AS is_due")
    )
    sent_records = sources["sent_letters"].selectExpr(*LETTER_KEY, "false AS is_due")
    return (
        due_records.union(sent_records)
        .groupBy(*LETTER_KEY)
        .agg(expr("bool_or(is_due) AS due"), expr("bool_or(NOT is_due) AS sent"))
        .groupBy(*PLAN_SEGMENT_KEY)
        .agg(
            expr("count_if(due) AS due_members"),
            expr("count_if(sent) AS sent_members"),
            expr("count_if(due) - count_if(sent) AS difference"),
            expr("count_if(due AND NOT sent) AS due_not_sent"),
        )
    )


def letters_no_longer_due(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List sent letters that the current extract would not send, since they may need a retraction.

    Returns one row per member and plan segment. ``lapse_reason`` is the first match among 'not_active',
    'source_data_missing', 'other_plan', 'not_listed' and 'withheld'.
    """
    sources = Sources(spark, source)
    letters = (
        sources["sent_letters"]
        .groupBy(*LETTER_KEY)
        .agg(expr("max(file_date) AS last_file_date"))
    )
    segment_expr = f"struct({', '.join(PLAN_SEGMENT_KEY)})"
    current_outcomes = build_member_outcomes(sources, settings).selectExpr(
        MEMBER_KEY, f"{segment_expr} AS todays_segment", "outcome"
    )
    lapse_rules = (
        Rule("outcome IS NULL", "not_active"),
        Rule(
            "outcome IN ('no_demographics', 'no_status', 'no_plan')",
            "source_data_missing",
        ),
        Rule(f"todays_segment <> {segment_expr}", "other_plan"),
        Rule("outcome IN ('not_listed', 'withheld')", col("outcome")),
    )
    return (
        letters.join(current_outcomes, MEMBER_KEY, "left")
        .select(
            *LETTER_KEY,
            "last_file_date",
            first_match(lapse_rules).alias("lapse_reason"),
        )
        .filter("lapse_reason IS NOT NULL")
    )


def duplicate_letters(spark: SparkSession, source: str) -> DataFrame:
    """Find members who were sent more than one letter for the same plan segment.

    Letters are counted by distinct record ID and file date, so duplicate ledger rows count once.
    """
    return (
        Sources(spark, source)["sent_letters"]
        .groupBy(*LETTER_KEY)
        .agg(
            expr("count(DISTINCT record_id, file_date) AS letter_count"),
            expr("min(file_date) AS first_file_date"),
            expr("max(file_date) AS last_file_date"),
        )
        .filter("letter_count > 1")
    )
