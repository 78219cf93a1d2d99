"""Shared helpers for distributing work across tasks. All use only DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from noticemill.sinks.workspace import Workspace

MAX_BROADCAST_ROWS = 1_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` under ``spark.checkpoint.dir`` and return the table, which outlives any executor.

    Nothing will read the shuffle files behind the table again, so Spark is asked to free them at once.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return Workspace(rows.sparkSession).save("rows", rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    materialized = materialize(narrow_df)
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def with_global_position(
    rows: DataFrame, order_cols: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Add ``position`` and ``weight_before``: the count and total weight of the preceding rows in sort order.

    Each range partition is numbered independently. Only the totals, one row per shuffle partition,
    are moved to a single partition.
    """
    weight = lit(1) if weight is None else weight
    running_window = (
        Window.partitionBy("part")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = rows.repartitionByRange(*order_cols).withColumn(
        "part", spark_partition_id()
    )
    local_offsets = {
        "local_rows": count("*").over(running_window) - 1,
        "local_weight": F.sum(weight).over(running_window) - weight,
    }
    with_local_offsets = materialize(partitioned.withColumns(local_offsets))

    partition_totals = with_local_offsets.groupBy("part").agg(
        count("*").alias("part_rows"), F.sum(weight).alias("part_weight")
    )
    partition_offsets = partition_totals.selectExpr(
        "part",
        "sum(part_rows) OVER (ORDER BY part) - part_rows AS earlier_rows",
        "sum(part_weight) OVER (ORDER BY part) - part_weight AS earlier_weight",
    )
    return with_local_offsets.join(broadcast(partition_offsets), "part").selectExpr(
        *rows.columns,
        "earlier_rows + local_rows AS position",
        "earlier_weight + local_weight AS weight_before",
    )


def assign_join_tiles(
    rows: DataFrame, key: str, is_left_col: str, id_col: str, tile_rows: int
) -> DataFrame:
    """Add ``tile``, replicating rows so that each left-right pair with the same key shares exactly one tile.

    A tile holds at most about ``tile_rows`` rows from each side, regardless of key skew.
    """
    grid_sizes = rows.groupBy(key).agg(
        ceil(count_if(col(is_left_col)) / tile_rows).alias("height"),
        ceil(count_if(~col(is_left_col)) / tile_rows).alias("width"),
    )
    height = greatest("height", lit(1))
    width = greatest("width", lit(1))
    grid_row = pmod(xxhash64(id_col), height)
    grid_col = pmod(xxhash64(id_col), width)
    left_tiles = sequence(grid_row * width, (grid_row + 1) * width - 1)
    right_tiles = sequence(grid_col, (height - 1) * width + grid_col, width)
    with_grid_sizes = rows.join(
        broadcast_if_small(grid_sizes.filter("height > 1 OR width > 1")), key, "left"
    )
    return with_grid_sizes.select(
        *rows.columns,
        explode(when(col(is_left_col), left_tiles).otherwise(right_tiles)).alias(
            "tile"
        ),
    )
