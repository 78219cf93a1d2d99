"""Tests that substring deduplication is byte-exact regardless of how suffixes are partitioned."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from noticemill.llm import suffix_dedup
from noticemill.llm.arrays import sizes_to_offsets
from noticemill.llm.suffix_dedup import (
    estimate_num_buckets,
    find_repeats,
    plan_fan_outs,
    remove_repeats,
    repeated_text_report,
)
from noticemill.llm.suffix_fragments import (
    NGRAM_BIN_BITS,
    NUM_LOCATION_COLUMNS,
    SIGNATURE,
    Fragmenter,
    group_equal_suffixes,
    batch_fragments,
    to_ngram_bins,
    hash_ngrams,
)
from tests.llm import brute_force
from tests.llm.texts import make_edge_case_rows, generate_text, to_sorted_tuples


def generate_overlapping_documents(seed, num_docs):
    """Build documents from random excerpts of a few passages, so that repeats vary in length and offset."""
    rng = random.Random(seed)
    passages = [generate_text(f"{seed} {index}", 60) for index in range(6)]

    def sample_excerpt():
        start = rng.randrange(250)
        return rng.choice(passages)[start : start + rng.randrange(120)] + generate_text(
            rng.random(), rng.randrange(3)
        )

    return [
        (doc_id, "".join(sample_excerpt() for _ in range(4)))
        for doc_id in rng.sample(range(-999, 999), num_docs)
    ]


def test_report_matches_brute_force_on_corpus(spark, corpus, stored):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force.find_repeated_spans(
            stored("documents", "doc_id", "text"), 50
        )
    ]
    assert to_sorted_tuples(repeated_text_report(spark, corpus)) == to_sorted_tuples(
        expected
    )
    assert any(row[2] for row in expected)


def test_handles_edge_case_rows(odd_docs):
    assert to_sorted_tuples(find_repeats(odd_docs)) == to_sorted_tuples(
        brute_force.find_repeated_spans(make_edge_case_rows(), 50)
    )


@pytest.mark.parametrize("window", [1, 7, 64])
def test_custom_window_sizes_match_brute_force(table, window):
    rows = generate_overlapping_documents(window, 40)
    assert to_sorted_tuples(find_repeats(table(rows), window)) == to_sorted_tuples(
        brute_force.find_repeated_spans(rows, window)
    )


def test_multiple_passes_and_hot_bucket_refinement_preserve_results(table, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_FAN_OUT", 32)
    monkeypatch.setattr(suffix_dedup, "STEERING_SAMPLE_BYTES", 0)
    materialize_calls = []
    original_materialize = suffix_dedup.materialize
    monkeypatch.setattr(
        suffix_dedup,
        "materialize",
        lambda df: materialize_calls.append(None) or original_materialize(df),
    )
    hot_rows = [
        (
            1000 + n,
            f"{generate_text(n, 8)} {generate_text('notice', 20)} {generate_text(-n, 8)}",
        )
        for n in range(60)
    ]
    rows = [
        *generate_overlapping_documents(1, 60),
        *hot_rows,
        (5000, "=" * 9000),
        (5001, "=" * 8000),
    ]
    assert to_sorted_tuples(
        find_repeats(table(rows), bucket_bytes=600)
    ) == to_sorted_tuples(brute_force.find_repeated_spans(rows, 50))
    assert (
        len(materialize_calls) > 2
    ), "each of the two sweeps saves one table, and a refinement another"


def test_ignores_repeats_shorter_than_window_or_spanning_document_boundaries(table):
    text = "".join(map(chr, range(33, 126)))
    rows = [
        (1, text[:60]),
        (2, text[60:]),
        (3, f" {text[:49]} "),
        (4, f"\n{text[:50]}\n"),
        (5, text[30:]),
    ]
    spans = dict(
        to_sorted_tuples(
            find_repeats(table(rows).coalesce(1)).select("doc_id", "spans")
        )
    )
    assert spans == {1: (), 2: (), 3: (), 4: ((1, 51),), 5: ()}


def test_removes_whole_characters_and_preserves_other_columns(table):
    shared_text = generate_text(1, 20)
    # The characters on either side of the shared text differ in only one of their two UTF-8 bytes.
    rows = [
        (1, f"é{shared_text}é", 0, "a"),
        (2, f"before ĩ{shared_text}è after", 0, "b"),
        (3, None, 0, "c"),
    ]
    deduplicated = remove_repeats(
        table(rows, "doc_id long, text string, n_chars int, found string")
    )
    assert deduplicated.dtypes == [
        ("doc_id", "bigint"),
        ("text", "string"),
        ("n_chars", "int"),
        ("found", "string"),
    ]
    assert to_sorted_tuples(deduplicated) == [
        (1, rows[0][1], len(shared_text) + 2, "a"),
        (2, "before  after", 13, "b"),
        (3, None, None, "c"),
    ]


def test_handles_empty_input(table):
    assert find_repeats(table([])).isEmpty()


def test_radix_sort_groups_equal_suffixes_in_lexicographic_order():
    data = bytes(random.Random(0).choices(b"\0a\xff", [1, 8, 1], k=3000))
    windows = [data[start : start + 21] for start in range(len(data) - 20)]
    suffixes, groups = group_equal_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), 21
    )
    duplicate_windows = sorted(
        window for window in windows if windows.count(window) > 1
    )
    assert [windows[suffix] for suffix in suffixes] == duplicate_windows
    assert groups.tolist() == list(
        map(sorted(set(duplicate_windows)).index, duplicate_windows)
    )


def test_marking_boilerplate_ngrams_as_common_reduces_bucket_skew():
    notice = generate_text("notice", 6).encode()
    texts = [
        b"%s %s %s"
        % (generate_text(n, 12).encode(), notice, generate_text(f"{n}b", 12).encode())
        for n in range(300)
    ]
    common_ngram_mask = np.zeros(1 << NGRAM_BIN_BITS, bool)

    def get_max_bucket_size():
        locations = np.zeros((len(texts), NUM_LOCATION_COLUMNS), np.int64)
        fragments = Fragmenter(50, 16, common_ngram_mask).cut(
            np.frombuffer(b"".join(texts), np.uint8),
            sizes_to_offsets(list(map(len, texts))),
            locations,
        )
        return np.unique(
            next(batch_fragments(fragments, np.inf)).places[:, SIGNATURE],
            return_counts=True,
        )[1].max()

    baseline_size = get_max_bucket_size()
    common_ngram_mask[
        to_ngram_bins(hash_ngrams(np.frombuffer(b" %s " % notice, np.uint8), 16))
    ] = True
    assert get_max_bucket_size() < baseline_size / 3


def test_pass_count_grows_logarithmically_with_corpus_size():
    assert [plan_fan_outs(num_buckets) for num_buckets in (0.1, 400, 10_000, 4e7)] == [
        [1],
        [400],
        [100, 100],
        [342] * 3,
    ]


@pytest.mark.parametrize(
    "doc_ids", [range(200), [7] * 200], ids=["copies", "repeated rows"]
)
def test_partitioning_pass_emits_duplicate_text_once(doc_ids):
    def count_emitted_bytes(ids):
        batch = pa.record_batch(
            {
                "doc_id": ids,
                "version": [0] * len(ids),
                "data": [generate_text(1, 60).encode()] * len(ids),
            }
        )
        fragmenter = Fragmenter(50, 16, np.zeros(1 << NGRAM_BIN_BITS, bool))
        blocks = pa.Table.from_batches(
            suffix_dedup._fragment_and_partition([batch], fragmenter, [4], 1 << 20)
        )["texts"]
        return sum(map(len, blocks.drop_null().to_pylist()))

    assert count_emitted_bytes(doc_ids) == count_emitted_bytes([7])


def test_higher_parallelism_adds_buckets_without_extra_passes():
    assert [
        plan_fan_outs(estimate_num_buckets(100, 10, num_tasks))
        for num_tasks in (2, 100, 10_000)
    ] == [[10], [200], [512]]
    assert estimate_num_buckets(10**7, 10, 10_000) == 10**6
