"""Match date intervals to points and to other intervals without range joins.

Intervals have the columns ``start_date`` and ``end_date``, both inclusive; points have ``day``.
A range join would compare every interval with every point of the same key. Instead, one side is
pre-aggregated to one row per key and calendar day, then unioned with the other side, which gets
its result from a running window aggregate. Hot keys are salted. Null keys and null dates never
match, and duplicate rows count once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, expr, lit

from noticemill.operators.picks import latest_struct
from noticemill.operators.skew import HotKeys

# Intervals of a hot key with the same start date are sorted in blocks of 2**16 consecutive ids.
ID_BLOCK_BITS = 16


def match_points(
    intervals: DataFrame,
    points: DataFrame,
    key: Sequence[str],
    interval_id: str,
    point_id: str,
) -> DataFrame:
    """Match each distinct interval to the points with the same key that fall within it.

    Adds ``match_count``, the number of matching points, and ``last_match``, the latest one as a struct
    of its columns, or null if there is none. Ties are broken by the highest ``point_id``.
    """
    value_columns = [column for column in points.columns if column not in key]
    daily = (
        points.dropna(subset=[*key, "day"])
        .distinct()
        .groupBy(*key, "day")
        .agg(
            expr("count(*) AS day_count"),
            latest_struct(["day", point_id], value_columns).alias("day_last"),
        )
    )
    hot_keys = HotKeys(intervals, key)
    timeline = hot_keys.scatter(intervals.distinct(), interval_id).unionByName(
        hot_keys.replicate(daily), allowMissingColumns=True
    )

    salted_window = Window.partitionBy(*key, "slice")
    before_start = salted_window.orderBy(expr("coalesce(day, date_sub(start_date, 1))"))
    through_end = salted_window.orderBy(expr("coalesce(day, end_date)"))
    windowed = timeline.withColumns(
        {
            "count_before": F.sum("day_count").over(before_start),
            "count_through": F.sum("day_count").over(through_end),
            "last_seen": F.max("day_last").over(through_end),
        }
    )
    return windowed.filter("day IS NULL").selectExpr(
        *intervals.columns,
        "if(last_seen.day >= start_date, count_through - coalesce(count_before, 0), 0) AS match_count",
        "if(last_seen.day >= start_date, last_seen, NULL) AS last_match",
    )


def flag_covered_points(
    points: DataFrame, intervals: DataFrame, key: Sequence[str], point_id: str
) -> DataFrame:
    """Flag each distinct point with ``has_interval`` (its key has an interval) and ``is_covered`` (one contains it)."""
    daily = (
        intervals.dropna(subset=list(key))
        .groupBy(*key, expr("start_date AS day"))
        .agg(expr("max(end_date) FILTER (WHERE start_date IS NOT NULL) AS reach"))
        .withColumn("is_interval", lit(True))
    )
    hot_keys = HotKeys(points, key)
    timeline = hot_keys.scatter(points.distinct(), point_id).unionByName(
        hot_keys.replicate(daily), allowMissingColumns=True
    )

    running_window = Window.partitionBy(*key, "slice").orderBy("day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed = timeline.withColumns(
        {
            "reached": F.max("reach").over(running_window),
            "interval_days": count("is_interval").over(full_window),
        }
    )
    return windowed.filter("is_interval IS NULL").selectExpr(
        *points.columns,
        "interval_days > 0 AS has_interval",
        "coalesce(reached >= day, false) AS is_covered",
    )


def merge_intervals(
    intervals: DataFrame, key: Sequence[str], interval_id: str
) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals into periods.

    Returns the key, ``period_start``, ``period_end`` and ``interval_count``. Each window partition has
    one row per start date, regardless of how many intervals the key has.
    """
    daily = (
        intervals.filter("start_date <= end_date")
        .select(*key, interval_id, "start_date", "end_date")
        .distinct()
        .groupBy(*key, "start_date")
        .agg(expr("max(end_date) AS end_date"), expr("count(*) AS interval_count"))
    )
    running_window = Window.partitionBy(*key).orderBy("start_date")
    previous_max_end = F.max("end_date").over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily.withColumn("after_gap", datediff("start_date", previous_max_end) > 1)
        .withColumn("period_no", count_if("after_gap").over(running_window))
        .groupBy(*key, "period_no")
        .agg(
            expr("min(start_date) AS period_start"),
            expr("max(end_date) AS period_end"),
            expr("sum(interval_count) AS interval_count"),
        )
        .drop("period_no")
    )


def find_overlapping_intervals(
    intervals: DataFrame, key: Sequence[str], interval_id: str
) -> DataFrame:
    """Return the distinct intervals that overlap an earlier interval with the same key.

    Intervals are ordered by start date, then by the integer ``interval_id``. Adds ``covered_until``, the
    maximum end date of the earlier intervals. Non-skewed keys use a single window. For hot keys, the running
    maximum is propagated from days to id blocks to individual intervals, so each window partition is
    limited to the days of a key, the blocks of a day or the ids of a block.
    """
    valid_intervals = intervals.filter("start_date <= end_date")
    bucket_columns = {
        "hot_day": expr("if(slices > 1, start_date, NULL)"),
        "hot_block": expr(
            f"if(slices > 1, shiftright({interval_id}, {ID_BLOCK_BITS}), NULL)"
        ),
    }
    bucketed = (
        HotKeys(valid_intervals, key)
        .with_slice_count(valid_intervals)
        .withColumns(bucket_columns)
    )

    day_key = [*key, "hot_day"]
    block_key = [*key, "hot_day", "hot_block"]
    date_bounds = (
        expr("min(start_date) AS start_date"),
        expr("max(end_date) AS end_date"),
    )
    blocks = bucketed.filter("slices > 1").groupBy(*block_key).agg(*date_bounds)
    day_overlaps = _filter_overlapping_rows(
        blocks.groupBy(*day_key).agg(*date_bounds), key, ["hot_day"]
    )
    block_overlaps = _filter_overlapping_rows(
        blocks, day_key, ["hot_block"], day_overlaps
    )
    return _filter_overlapping_rows(
        bucketed.distinct(), block_key, ["start_date", interval_id], block_overlaps
    ).select(*intervals.columns, "covered_until")


def _filter_overlapping_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    parent_overlaps: DataFrame | None = None,
) -> DataFrame:
    """Keep rows that start on or before the latest preceding end date in their partition or ``parent_overlaps``."""
    if parent_overlaps is not None:
        # Seed each partition with the parent level's maximum, as a row whose null sort key orders it first.
        seed_rows = parent_overlaps.selectExpr(
            *partition_by, "covered_until AS end_date"
        )
        df = df.unionByName(seed_rows, allowMissingColumns=True)
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn(
        "covered_until", F.max("end_date").over(preceding_window)
    ).filter("start_date <= covered_until")
