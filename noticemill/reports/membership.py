"""Enrollment history reports: new enrollments, continuous coverage and plan membership counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    bit_or,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc_nulls_last,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    least,
    lit,
    month,
    trunc,
    when,
    year,
)

from noticemill.functions.dates import parse_date_prefix
from noticemill.functions.rules import Rule, first_match
from noticemill.operators.intervals import merge_intervals
from noticemill.operators.picks import latest_struct, get_latest_per_key
from noticemill.operators.step_masks import (
    first_step,
    range_mask,
    encode_step_masks,
    explode_step_masks,
)
from noticemill.plans.enrollment import (
    ENROLLMENT_ORDER,
    filter_mailing_source,
    get_current_enrollment,
)
from noticemill.plans.keys import MEMBER_KEY, MEMBER_PLAN_KEY
from noticemill.plans.lists import get_affected_plans, clean_inclusion_rows
from noticemill.plans.segments import get_package_spans
from noticemill.settings import DEFAULTS, Settings
from noticemill.sources.tables import Sources

# 2**14 HyperLogLog registers give a standard error under 1%; low cardinalities are nearly exact.
SKETCH_BITS = 14


def new_enrollment_kinds(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify this year's enrollments as new members, plan changes or renewals.

    ``enrollment_kind`` is 'new_member' if there is no earlier enrollment, 'renewal' if the previous one was
    in the same plan, and 'new_enrollment' otherwise.
    """
    members = Sources(spark, source)["members"]
    current_enrollments = get_current_enrollment(members, settings).filter(
        year("eff_day") == settings.run_date.year
    )
    history = (
        filter_mailing_source(members, settings)
        .withColumn("day", parse_date_prefix("current_eff_date"))
        .groupBy(MEMBER_KEY, "day")
        .agg(latest_struct(["enrollment_id"], ["plan_id", "pbp"]).alias("enrollment"))
    )
    classification_rules = (
        Rule("previous IS NULL", "new_member"),
        Rule("previous.plan_id <=> plan_id AND previous.pbp <=> pbp", "renewal"),
    )
    return (
        current_enrollments.join(history, MEMBER_KEY)
        .groupBy(*MEMBER_PLAN_KEY, "eff_day")
        .agg(expr("max_by(enrollment, day) FILTER (WHERE day < eff_day) AS previous"))
        .withColumns(
            {
                "previous_plan_id": col("previous.plan_id"),
                "previous_pbp": col("previous.pbp"),
                "enrollment_kind": first_match(classification_rules, "new_enrollment"),
            }
        )
        .drop("previous")
    )


def daily_run_backfill(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay all runs from the initial run to the run date, to find when members first appeared in an affected plan.

    Each run uses only the rows created before its date. After the initial run, only enrollments effective
    in that run's year qualify. All days are processed in one pass: each row has a bitmask of the days on
    which it exists and is active, and is selected on the days not covered by a newer row for the same member.
    """
    if settings.run_date < settings.initial_run_date:
        raise ValueError("run_date lies before initial_run_date")
    sources = Sources(spark, source)
    last_run_index = lit((settings.run_date - settings.initial_run_date).days)

    def to_run_index(date_col: Column) -> Column:
        return datediff(date_col, lit(settings.initial_run_date))

    last_active_index = to_run_index(parse_date_prefix("term_date")) - 1
    if settings.keep_open_ended:
        last_active_index = when(isnull("term_date"), last_run_index).otherwise(
            last_active_index
        )
    enrollments = filter_mailing_source(sources["members"], settings).select(
        *MEMBER_PLAN_KEY,
        *ENROLLMENT_ORDER,
        greatest(to_run_index(col("date_created").cast("date")) + 1, lit(0)).alias(
            "first_run"
        ),
        least(coalesce(last_active_index, lit(-1)), last_run_index).alias("last_run"),
    )
    # Deduplicate to one row per day range to bound the window partition size, however many rows a member has.
    candidates = get_latest_per_key(
        encode_step_masks(enrollments, "first_run", "last_run"),
        [MEMBER_KEY, "word", "mask"],
        ENROLLMENT_ORDER,
    )
    recency_window = Window.partitionBy(MEMBER_KEY, "word").orderBy(
        *map(desc_nulls_last, ENROLLMENT_ORDER)
    )
    year_start_date = trunc(parse_date_prefix("current_eff_date"), "year")
    candidate_masks = candidates.withColumns(
        {
            "claimed": bit_or("mask").over(
                recency_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "year_start": to_run_index(year_start_date),
            "year_end": to_run_index(add_months(year_start_date, 12)) - 1,
        }
    ).withColumn(
        "in_year",
        when(isnull("year_start"), 0).otherwise(range_mask("year_start", "year_end")),
    )
    return (
        candidate_masks.withColumn(
            "days",
            expr("mask & ~coalesce(claimed, 0) & (in_year | if(word = 0, 1, 0))"),
        )
        .filter("days <> 0")
        .join(
            get_affected_plans(clean_inclusion_rows(sources["inclusion"])),
            ["plan_id", "pbp"],
            "left_semi",
        )
        .withColumn(
            "first_day", date_add(lit(settings.initial_run_date), first_step("days"))
        )
        .groupBy(*MEMBER_PLAN_KEY)
        .agg(
            expr("min(first_day) AS first_run_date"),
            expr("min_by(enrollment_id, first_day) AS enrollment_id"),
            expr("sum(bit_count(days)) AS qualifying_days"),
        )
    )


def monthly_membership(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each plan's members on the first of every month, as a baseline for mailing counts.

    Each member's covered months are merged into a bitmask. Members are aggregated by mask before
    exploding to one row per month, which keeps the intermediate row count small.
    """
    start_month = lit(settings.history_start.replace(day=1))

    def to_month_index(date_col: Column) -> Column:
        return (
            (year(date_col) - year(start_month)) * 12
            + month(date_col)
            - month(start_month)
        )

    spans = (
        get_package_spans(Sources(spark, source)["enrollment_spans"])
        .drop("span_id")
        .dropna()
    )
    month_ranges = spans.select(
        *MEMBER_PLAN_KEY,
        (
            to_month_index(
                date_sub(greatest("start_date", lit(settings.history_start)), 1)
            )
            + 1
        ).alias("first_month"),
        to_month_index(least("end_date", lit(settings.run_date))).alias("last_month"),
    )
    mask_counts = (
        encode_step_masks(month_ranges, "first_month", "last_month")
        .groupBy(*MEMBER_PLAN_KEY, "word")
        .agg(expr("bit_or(mask) AS mask"))
        .groupBy("plan_id", "pbp", "word", "mask")
        .count()
    )
    return (
        explode_step_masks(mask_counts)
        .groupBy("plan_id", "pbp", "step")
        .agg(expr("sum(count) AS member_count"))
        .select(
            "plan_id",
            "pbp",
            add_months(start_month, "step").alias("month_start"),
            "member_count",
        )
    )


def coverage_periods(spark: SparkSession, source: str) -> DataFrame:
    """Merge package spans into continuous coverage periods, to distinguish continuing from re-enrolled members.

    Returns one row per member, plan and period. Overlapping or adjacent spans are merged; a gap of
    at least one day starts a new period.
    """
    spans = get_package_spans(Sources(spark, source)["enrollment_spans"]).dropna()
    return merge_intervals(spans, MEMBER_PLAN_KEY, "span_id").withColumnRenamed(
        "interval_count", "span_count"
    )


def approx_county_members(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct people ever enrolled per contract and county, to size potential service area reductions.

    The row with a null county is the contract total. It is the union of the county HyperLogLog sketches,
    so a person who moved between counties counts once.
    """
    return (
        Sources(spark, source)["enrollment_spans"]
        .filter(
            "span_type = 'SCC' AND plan_id <> '' AND span_value <> '' AND hic <> ''"
        )
        .groupBy("plan_id", expr("span_value AS scc_code"))
        .agg(hll_sketch_agg("hic", SKETCH_BITS).alias("people"))
        .groupingSets([["plan_id", "scc_code"], ["plan_id"]], "plan_id", "scc_code")
        .agg(hll_sketch_estimate(hll_union_agg("people")).alias("people_estimate"))
    )
