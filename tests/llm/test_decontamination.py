"""Tests for exact benchmark n-gram matching and the removal of contaminated spans or documents."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from noticemill.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    contamination_report,
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.checks import get_physical_plan
from tests.llm import brute_force
from tests.llm.texts import make_edge_case_rows, generate_text, to_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string"
SHARED_WORDS = generate_text("shared", 40).split()
EDGE_CASE_ITEMS = [
    *(
        (2, " ".join(SHARED_WORDS[:14])),
        (2, " ".join(SHARED_WORDS[:14])),
        (10, ", ".join(SHARED_WORDS[3:13])),
        (3, " ".join(SHARED_WORDS[14:24])),
    ),
    *(
        (4, None),
        (5, "?!"),
        (6, "X"),
        (7, "É 日本語"),
        (8, "é 日本語"),
        (None, " ".join(SHARED_WORDS[-3:])),
    ),
]


def test_report_matches_brute_force_on_corpus(spark, corpus, stored):
    matches = brute_force.contamination(
        stored("documents", "doc_id", "text"),
        stored("benchmark", "item_id", "text"),
        10,
    )
    expected = [
        (
            doc_id,
            num_words,
            sum(end - start for start, end in spans),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(spans),
        )
        for doc_id, num_words, spans, item_ids in matches
    ]
    report_df = contamination_report(spark, corpus)
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(report_df))
    assert to_sorted_tuples(report_df) == to_sorted_tuples(expected) and any(
        row[-1] for row in expected
    )


@pytest.mark.parametrize(
    "limit, join", [(MAX_BROADCAST_BYTES, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_edge_cases_match_brute_force_with_and_without_broadcast(
    table, odd_docs, limit, join
):
    matches_df = find_contamination(
        odd_docs, table(EDGE_CASE_ITEMS, BENCHMARK_SCHEMA), max_broadcast_bytes=limit
    )
    assert f"{join} [phrase_hash" in get_physical_plan(matches_df)
    assert to_sorted_tuples(matches_df) == to_sorted_tuples(
        brute_force.contamination(make_edge_case_rows(), EDGE_CASE_ITEMS, 10)
    )


def test_hash_collisions_do_not_cause_false_positives(table, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: F.hash(column).cast("long") % 2)
    rows = [(1, "a b c d"), (2, "ab c d e b a")]
    benchmark_items = [(1, "a b c")]
    matches_df = find_contamination(
        table(rows), table(benchmark_items, BENCHMARK_SCHEMA), window=2
    )
    assert to_sorted_tuples(matches_df) == [(1, 4, ((0, 3),), ("1",)), (2, 6, (), ())]


def test_removes_contaminated_spans_from_original_text(table):
    rows = [
        (1, "“ Keep: One, TWO three! Keep\nthis one two three"),
        (2, " one two three."),
        (3, "One two"),
        (4, None),
    ]
    result_df = cut_contaminated_spans(
        table(rows), table([(1, "one two three")], BENCHMARK_SCHEMA)
    )
    assert to_sorted_tuples(result_df) == [
        (1, "“ Keep: Keep\nthis "),
        (2, " "),
        (3, "One two"),
        (4, None),
    ]


def test_drops_only_contaminated_rows(table, odd_docs):
    expected = [
        row
        for row, match in zip(
            make_edge_case_rows(),
            brute_force.contamination(make_edge_case_rows(), EDGE_CASE_ITEMS, 10),
        )
        if not match[2]
    ]
    result_df = drop_contaminated(odd_docs, table(EDGE_CASE_ITEMS, BENCHMARK_SCHEMA))
    assert result_df.columns == odd_docs.columns and to_sorted_tuples(
        result_df.select("doc_id", "text")
    ) == to_sorted_tuples(expected)


def test_empty_tables(table):
    assert find_contamination(
        table([]), table(EDGE_CASE_ITEMS, BENCHMARK_SCHEMA)
    ).isEmpty()
    assert to_sorted_tuples(
        find_contamination(table([(1, "a b")]), table([], BENCHMARK_SCHEMA))
    ) == [(1, 2, (), ())]
