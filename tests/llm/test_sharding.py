"""Tests that shards are balanced by byte size, have contiguous slots and co-locate similar documents."""

import math
import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from noticemill.llm.sharding import assign_shards, document_shards, write_shards
from tests.checks import get_physical_plan
from tests.llm.brute_force import encode_text
from tests.llm.texts import (
    make_edge_case_rows,
    to_sorted_tuples,
    with_conflicting_columns,
)

POINTS_SCHEMA = "doc_id long, text string, x double, y double"


def assert_balanced(assignment, rows, num_shards):
    expected = [
        (doc_id, len(encode_text(text)) + 8, zlib.crc32(encode_text(text)))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(row[:3] for row in assignment) == to_sorted_tuples(expected)
    sizes = [row.size for row in assignment]
    assert {row.shard for row in assignment} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in assignment if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(
            sum(row.size for row in shard_rows) - sum(sizes) / num_shards
        ) <= max(sizes)


def test_corpus_shards_are_balanced_without_python_udfs(spark, corpus, stored):
    result = document_shards(spark, corpus)
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(result))
    assignment = result.collect()
    assert_balanced(assignment, stored("documents", "doc_id", "text"), 24)
    assert {(row.law, row.grown_shard) for row in assignment} == {("bytes", None)}


def test_each_cell_is_split_along_its_widest_dimension(table):
    # The left half varies mostly in y and the right half mostly in x.
    rows = [(n, "", n % 2 / 100, n / 40) for n in range(40)] + [
        (40 + n, "", 1 + n / 40, n % 2 / 100) for n in range(40)
    ]
    doc_ids_by_shard = defaultdict(list)
    for row in assign_shards(
        table(rows, POINTS_SCHEMA), ["x", "y"], shards=4
    ).collect():
        doc_ids_by_shard[row.shard].append(row.doc_id)
    assert {shard: sorted(ids) for shard, ids in doc_ids_by_shard.items()} == {
        n: list(range(20 * n, 20 * n + 20)) for n in range(4)
    }


def test_medians_are_byte_weighted_and_split_duplicate_rows(table):
    rows = [(1, "a" * 92, 0.0, None)] * 10 + [(2, "bc", 1.0, math.nan)] * 200
    assignment = assign_shards(
        table(rows, POINTS_SCHEMA), ["x", "y"], target_bytes=1100
    ).collect()
    assert [sum(row.shard == shard for row in assignment) for shard in range(3)] == [
        10,
        100,
        100,
    ]


def test_handles_edge_case_rows(odd_docs):
    assert_balanced(
        assign_shards(odd_docs, ["size", "doc_id"], shards=3).collect(),
        make_edge_case_rows(),
        3,
    )


def test_written_shards_contain_every_row_in_slot_order(table, tmp_path):
    rows = [
        *((n, "text", float(-n), 0.0) for n in range(30)),
        *[(None, None, math.inf, None)] * 2,
    ]
    docs = with_conflicting_columns(table(rows, POINTS_SCHEMA))
    write_shards(docs, assign_shards(docs, ["x"], shards=2), str(tmp_path / "shards"))
    written = []
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        written += [
            (row["doc_id"], row["text"], row["x"], row["y"]) for row in shard_rows
        ]
    assert written == rows[::-1]


def test_handles_empty_input(table):
    assert assign_shards(table([], POINTS_SCHEMA), ["x"], target_bytes=100).isEmpty()


@pytest.mark.parametrize("size", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}])
def test_requires_exactly_one_of_shards_or_target_bytes(table, size):
    with pytest.raises(ValueError, match="either"):
        assign_shards(table([], POINTS_SCHEMA), ["x"], **size)


def test_rejects_shard_count_above_broadcast_limit(table):
    with pytest.raises(ValueError, match="too many"):
        assign_shards(
            table([(1, "a" * 2_000_000, 0.0, 0.0)], POINTS_SCHEMA),
            ["x"],
            target_bytes=1,
        )
