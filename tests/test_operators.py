"""Tests comparing the generic operators with brute-force results on skewed random data (one key has half the rows)."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from noticemill.operators import intervals as ops
from noticemill.operators.compare import diff_by_key
from noticemill.operators.components import connected_components
from noticemill.operators.picks import get_latest_per_key
from noticemill.operators.skew import HotKeys
from noticemill.operators.step_masks import (
    first_step,
    encode_step_masks,
    explode_step_masks,
)
from tests.checks import to_multiset, collect_by_key

INTERVALS_SCHEMA = "id long, key int, start_date date, end_date date"
POINTS_SCHEMA = "id long, key int, day date"


def generate_random_rows(seed, dates_per_row, count=400):
    """Generate ``(id, key, *dates)`` rows with nulls and duplicates. The IDs span several blocks."""
    rng = random.Random(seed)
    days = [None, *(date(2025, 1, 1) + timedelta(offset) for offset in range(25))]
    ids = rng.sample(range(-(2**17), 2**18), count)
    rows = [
        (
            row_id,
            rng.choice([0, rng.choice([None, *range(60)])]),
            *rng.choices(days, k=dates_per_row),
        )
        for row_id in ids
    ]
    return rows + rng.choices(rows, k=count // 4)


def is_in_interval(day, start, end):
    return None not in (day, start, end) and start <= day <= end


def group_valid_intervals_by_key(intervals):
    groups = defaultdict(list)
    for row_id, key, start, end in set(intervals):
        if is_in_interval(start, start, end):
            groups[key].append((start, row_id, end))
    return {key: sorted(group) for key, group in groups.items()}


@pytest.fixture(params=[1, 2])
def intervals(request):
    return generate_random_rows(request.param, 2)


def test_match_points(spark, intervals):
    points = generate_random_rows(9, 1)
    expected = {}
    for row_id, key, start, end in intervals:
        matches = {
            (day, point_id)
            for point_id, point_key, day in points
            if key is not None and point_key == key and is_in_interval(day, start, end)
        }
        expected[row_id] = (len(matches), max(matches)[1] if matches else None)

    input_dfs = spark.createDataFrame(
        intervals, INTERVALS_SCHEMA
    ), spark.createDataFrame(points, POINTS_SCHEMA)
    assert (
        collect_by_key(
            ops.match_points(*input_dfs, ["key"], "id", "id"),
            "id",
            "match_count",
            "last_match.id",
        )
        == expected
    )


def test_flag_covered_points(spark, intervals):
    points = generate_random_rows(9, 1)
    expected = {}
    for point_id, key, day in points:
        key_intervals = [
            (start, end)
            for _, interval_key, start, end in intervals
            if key is not None and interval_key == key
        ]
        expected[point_id] = (
            bool(key_intervals),
            any(is_in_interval(day, *interval) for interval in key_intervals),
        )

    input_dfs = spark.createDataFrame(points, POINTS_SCHEMA), spark.createDataFrame(
        intervals, INTERVALS_SCHEMA
    )
    assert (
        collect_by_key(
            ops.flag_covered_points(*input_dfs, ["key"], "id"),
            "id",
            "has_interval",
            "is_covered",
        )
        == expected
    )


def test_merge_intervals(spark, intervals):
    expected = []
    for key, group in group_valid_intervals_by_key(intervals).items():
        covered_days = {
            start + timedelta(offset)
            for start, _, end in group
            for offset in range((end - start).days + 1)
        }
        merged_starts = sorted(
            day for day in covered_days if day - timedelta(1) not in covered_days
        )
        merged_ends = sorted(
            day for day in covered_days if day + timedelta(1) not in covered_days
        )
        for merged_start, merged_end in zip(merged_starts, merged_ends):
            expected.append(
                (
                    key,
                    merged_start,
                    merged_end,
                    sum(merged_start <= start <= merged_end for start, _, _ in group),
                )
            )

    merged_df = ops.merge_intervals(
        spark.createDataFrame(intervals, INTERVALS_SCHEMA), ["key"], "id"
    )
    assert to_multiset(merged_df.collect()) == to_multiset(expected)


def test_find_overlapping_intervals(spark, intervals):
    expected = {}
    for group in group_valid_intervals_by_key(intervals).values():
        for position, (start, row_id, _) in enumerate(group[1:], start=1):
            covered_until = max(end for _, _, end in group[:position])
            if start <= covered_until:
                expected[row_id] = covered_until

    overlaps_df = ops.find_overlapping_intervals(
        spark.createDataFrame(intervals, INTERVALS_SCHEMA), ["key"], "id"
    )
    assert collect_by_key(overlaps_df, "id", "covered_until") == expected


def test_hot_key_is_salted_evenly_and_other_keys_are_rarely_salted(spark):
    df = spark.range(60_000).withColumn("key", expr("if(id % 3 = 0, -1, id)"))
    hot_keys = HotKeys(df, ["key"])
    bucket_sizes = collect_by_key(
        hot_keys.scatter(df, "id").filter("key = -1").groupBy("slice").count(),
        "slice",
        "count",
    )
    assert len(bucket_sizes) >= 5 and max(bucket_sizes.values()) < 60_000 / 12

    replica_counts_df = (
        hot_keys.replicate(df.select("key").distinct()).groupBy("key").count()
    )
    assert replica_counts_df.filter("key = -1").first()["count"] == len(bucket_sizes)
    assert replica_counts_df.filter("count > 1").count() < 40_000 / 100


def test_salted_join_matches_unsalted_join(spark):
    df = spark.createDataFrame(generate_random_rows(9, 1), POINTS_SCHEMA)
    lookup_df = spark.range(30).selectExpr("int(id) AS key", "'name ' || id AS name")
    salted_df = HotKeys(df, ["key"]).left_join(df, "id", lookup_df)
    assert to_multiset(salted_df.collect()) == to_multiset(
        df.join(lookup_df, "key", "left").collect()
    )


def test_get_latest_per_key_ranks_nulls_last_and_returns_full_row(spark):
    rows = [
        (1, None, 9, "undated"),
        (1, 5, 1, "older id"),
        (1, 5, 2, None),
        (2, None, 3, "only"),
        (2, None, 3, "only"),
    ]
    latest_df = get_latest_per_key(
        spark.createDataFrame(rows, "key int, day int, id int, note string"),
        ["key"],
        ["day", "id"],
    )
    assert to_multiset(latest_df.collect()) == to_multiset(
        [(1, 5, 2, None), (2, None, 3, "only")]
    )


def test_diff_by_key_uses_null_safe_comparison(spark):
    old_df = spark.createDataFrame(
        [(1, None), (2, None), (3, None)], "key int, v string"
    )
    new_df = spark.createDataFrame([(2, None), (3, ""), (4, None)], "key int, v string")
    changes_df = diff_by_key(
        old_df, new_df, "key", ["v"], only_old="gone", only_new="new"
    )
    assert to_multiset(changes_df.collect()) == to_multiset(
        [(1, "gone", None, None), (3, "changed", None, ""), (4, "new", None, None)]
    )


def test_step_masks_round_trip(spark):
    boundary_steps = (0, 1, 60, 61, 62, 63, 123, 124, 200)
    ranges = [(first, last) for first in boundary_steps for last in boundary_steps]
    df = spark.createDataFrame(
        [(*bounds, *bounds) for bounds in ranges], "a int, b int, first int, last int"
    )
    masks_df = encode_step_masks(df, "first", "last")
    assert to_multiset(explode_step_masks(masks_df).collect()) == to_multiset(
        (a, b, step) for a, b in ranges for step in range(a, b + 1)
    )
    assert (
        masks_df.groupBy("a", "b")
        .agg(F.min(first_step("mask")).alias("step"))
        .filter("step <> a")
        .isEmpty()
    )


def generate_random_edges():
    rng = random.Random(4)
    return [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(220)]


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(1, 1)],
        [(node, node + 1) for node in range(3000)],
        [(0, leaf) for leaf in range(2000)],
        generate_random_edges(),
    ],
    ids=["none", "loop", "chain", "star", "random"],
)
def test_connected_components(spark, edges):
    expected_components = {}
    for a, b in edges:
        larger, smaller = sorted(
            (
                expected_components.setdefault(a, {a}),
                expected_components.setdefault(b, {b}),
            ),
            key=len,
            reverse=True,
        )
        larger |= smaller
        expected_components.update(dict.fromkeys(smaller, larger))

    actual_components = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        actual_components[component].add(node)
    assert set(map(frozenset, actual_components.values())) == {
        frozenset(nodes) for nodes in expected_components.values() if len(nodes) > 1
    }
