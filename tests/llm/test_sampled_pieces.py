"""Tests for sampled segmentations: exact lattice distribution, per-row determinism and lossless decoding."""

import math
from collections import Counter

import pytest
import sentencepiece

from noticemill.llm.corpus import get_tokenizer_path
from noticemill.llm.sampled_pieces import (
    MODEL_FILE,
    PieceTokenizer,
    sampled_segmentations,
)
from tests.llm.texts import make_edge_case_rows, generate_text, to_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(MODEL_FILE)
    )


def enumerate_segmentations(text, vocab):
    """Yield every segmentation of the text as (piece IDs, log-probability)."""
    if not text:
        yield (), 0.0
    for piece_id, (piece_text, log_prob) in vocab.items():
        if text.startswith(piece_text):
            for suffix_ids, suffix_log_prob in enumerate_segmentations(
                text[len(piece_text) :], vocab
            ):
                yield (piece_id, *suffix_ids), log_prob + suffix_log_prob


def test_corpus_round_trips_through_sentencepiece_decoder(
    spark, corpus, stored, library
):
    encoded = sampled_segmentations(spark, corpus).collect()
    assert all(row.lossless and row.n_pieces == len(row.piece_ids) for row in encoded)
    decoded = [(row.doc_id, library.decode(row.piece_ids)) for row in encoded]
    assert to_sorted_tuples(decoded) == to_sorted_tuples(
        stored("documents", "doc_id", "text")
    )


def test_edge_case_rows_round_trip(tokenizer, table, odd_docs):
    extra_rows = [
        (30, " lead"),
        (31, "trail  "),
        (32, " " * 500),
        (33, "<s>a</s><0x41>ﬁ①"),
        (34, "▁"),
    ]
    encoded = tokenizer.encode(
        odd_docs.unionByName(table(extra_rows), allowMissingColumns=True)
    )
    decoded = encoded.select("doc_id", tokenizer.decode("piece_ids"), "lossless")
    assert to_sorted_tuples(decoded) == to_sorted_tuples(
        (doc_id, text or "", True)
        for doc_id, text in [*make_edge_case_rows(), *extra_rows]
    )


@pytest.mark.parametrize(
    "text, alpha", [("there", 0.2), ("at  it", 0.1), ("nation", 1.0)]
)
def test_sampled_segmentations_follow_exact_distribution(spark, tokenizer, text, alpha):
    candidate_pieces = {
        piece_id: entry
        for piece_id, entry in tokenizer.pieces.items()
        if entry[0] in f" {text}"
    }
    weights = {
        piece_ids: math.exp(alpha * log_prob)
        for piece_ids, log_prob in enumerate_segmentations(f" {text}", candidate_pieces)
    }
    num_samples = 20_000
    docs = spark.range(num_samples, numPartitions=1).selectExpr(
        "id AS doc_id", f"'{text}' AS text"
    )
    observed_counts = Counter(
        map(tuple, tokenizer.encode(docs, alpha).toArrow()["piece_ids"].to_pylist())
    )
    assert observed_counts.keys() <= weights.keys()
    for piece_ids, weight in weights.items():
        expected_count = num_samples * weight / sum(weights.values())
        assert (
            abs(observed_counts[piece_ids] - expected_count)
            <= 4 * math.sqrt(expected_count) + 1
        )


def test_sampling_depends_on_seed_and_row_but_not_order_or_partitioning(
    tokenizer, table
):
    rows = [(n, generate_text(n % 5, 60) + " " * n) for n in range(20)]
    baseline = to_sorted_tuples(tokenizer.encode(table(rows).coalesce(1)))
    assert (
        to_sorted_tuples(tokenizer.encode(table(rows[::-1]).repartition(3))) == baseline
    )
    assert len({row[1][:40] for row in baseline}) == len(rows)
    assert not set(
        to_sorted_tuples(tokenizer.encode(table(rows).coalesce(1), seed=1))
    ) & set(baseline)


def test_repeated_words_are_sampled_independently(tokenizer, table, library):
    [row] = tokenizer.encode(table([(1, " ".join(["there"] * 200))])).collect()
    assert len(set("|".join(library.id_to_piece(row.piece_ids)).split("▁"))) > 10


def test_decodes_null_special_and_invalid_ids(tokenizer, table, library):
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (1, None),
        (2, []),
        (3, [1, *library.encode("a b"), 2]),
        (4, [0, -7, 10**6, None, lead_byte_id]),
    ]
    decoded = table(rows, "doc_id long, ids array<int>").select(
        "doc_id", tokenizer.decode("ids")
    )
    assert to_sorted_tuples(decoded) == [(1, None), (2, ""), (3, "a b"), (4, "�" * 5)]


def test_handles_invalid_utf8_and_empty_input(spark, tokenizer, table):
    encoded = tokenizer.encode(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    )
    assert to_sorted_tuples(encoded.select(tokenizer.decode("piece_ids"))) == [("a�b",)]
    assert tokenizer.encode(table([])).isEmpty()
