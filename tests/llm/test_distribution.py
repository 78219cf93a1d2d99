"""Tests for the helpers that mitigate data skew by spreading large groups across tasks."""

from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from noticemill.llm import distribution
from noticemill.llm.distribution import (
    with_global_position,
    broadcast_if_small,
    assign_join_tiles,
)
from tests.checks import get_physical_plan, session_options


def test_positions_and_cumulative_weights_are_global_across_partitions(spark):
    df = spark.range(500).selectExpr(
        "if(id % 3 = 0, NULL, id % 7) AS key", "id", "id % 5 AS weight"
    )
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = (
            with_global_position(df, ["key", "id"], col("weight"))
            .orderBy("key", "id")
            .collect()
        )
    assert [row.position for row in numbered] == list(range(500))
    assert [row.weight_before for row in numbered] == [
        0,
        *accumulate(row.weight for row in numbered[:-1]),
    ]


def test_each_hot_key_pair_joins_in_exactly_one_small_tile(spark):
    df = spark.range(900).selectExpr(
        "id", "if(id < 300, -1, id div 4) AS key", "id % 2 = 0 AS is_left"
    )
    tiles = assign_join_tiles(df, "key", "is_left", "id", tile_rows=20)
    assert tiles.groupBy("key", "tile").count().agg(F.max("count")).first()[0] < 60
    pairs = (
        tiles.filter("is_left")
        .alias("a")
        .join(tiles.filter("NOT is_left").alias("b"), ["key", "tile"])
    )
    id_pairs = pairs.select("a.id", "b.id").collect()
    assert len(id_pairs) == len(set(id_pairs)) == 150 * 150 + 150 * 4


def test_lookup_above_row_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(distribution, "MAX_BROADCAST_ROWS", 10)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = [
            get_physical_plan(
                spark.range(99).join(broadcast_if_small(spark.range(size)), "id")
            )
            for size in (10, 11)
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]
