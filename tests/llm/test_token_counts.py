"""Tests that per-section token counts match a reference tokenizer's offsets and sum to the document total."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from noticemill.llm.corpus import get_tokenizer_path
from noticemill.llm.token_counts import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    concat_fields_with_sections,
    split_lead_and_paragraphs,
    section_token_counts,
    sum_tokens_by_section,
)
from tests.llm.texts import make_edge_case_rows, generate_text, to_sorted_tuples

SECTIONED_DOCUMENTS_SCHEMA = (
    "doc_id long, text string, parts array<struct<name string, length int>>"
)


@pytest.fixture(scope="module")
def spans():
    """Return a function mapping text to token character spans, using a reference tokenizer with the same vocabulary."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def allocate_tokens(token_spans, section_lengths, rule):
    bounds = [0, *accumulate(max(length or 0, 0) for length in section_lengths), 10**9]
    section_tokens = [0.0] * (len(bounds) - 1)
    n_crossing = 0
    for start, end in token_spans:
        overlaps = {
            n: min(end, section_end) - max(start, section_start)
            for n, (section_start, section_end) in enumerate(zip(bounds, bounds[1:]))
        }
        fractions = {
            section: overlap / (end - start)
            for section, overlap in overlaps.items()
            if overlap > 0
        }
        assigned_section = {
            "first": min(fractions),
            "last": max(fractions),
            "majority": max(fractions, key=fractions.get),
        }.get(rule)
        for section, fraction in fractions.items():
            section_tokens[section] += (
                fraction if assigned_section is None else section == assigned_section
            )
        n_crossing += len(fractions) > 1
    return [len(token_spans), n_crossing, *section_tokens]


def test_token_counts_match_reference_tokenizer_on_corpus(spark, corpus, stored, spans):
    counts = section_token_counts(spark, corpus).collect()
    assert to_sorted_tuples(row[:2] for row in counts) == to_sorted_tuples(
        (doc_id, len(spans(text)))
        for doc_id, text in stored("documents", "doc_id", "text")
    )
    assert all(sum(row.section_tokens) == row.n_tokens for row in counts) and any(
        row.n_crossing for row in counts
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_rules_match_brute_force(table, spans, rule):
    rng = random.Random(0)
    texts = [
        f"{generate_text(n, n % 9)} internationally 日本語𝒜 <|endoftext|>"[: n * 3]
        for n in range(40)
    ]
    section_lengths = [
        rng.choices([None, -1, 0, 1, 2, 3, 7, 30], k=rng.randrange(12)) for _ in texts
    ]
    docs = table(
        [
            (n, text, [("part", size) for size in section_lengths[n]])
            for n, text in enumerate(texts)
        ],
        SECTIONED_DOCUMENTS_SCHEMA,
    )
    counts = attribute_tokens(
        docs.coalesce(1), col("text"), col("parts"), rule
    ).collect()
    assert len(counts) == len(texts)
    for row in counts:
        actual = [
            row.n_tokens,
            row.n_crossing,
            *(section.tokens for section in row.sections),
            row.unattributed,
        ]
        assert actual == pytest.approx(
            allocate_tokens(spans(texts[row.doc_id]), section_lengths[row.doc_id], rule)
        )


def test_handles_edge_case_rows(odd_docs, spans):
    counts = attribute_tokens(
        odd_docs, col("text"), split_lead_and_paragraphs(col("text"))
    )
    assert to_sorted_tuples(
        counts.select("doc_id", "n_tokens", "unattributed")
    ) == to_sorted_tuples(
        (doc_id, len(spans(text)), 0.0) for doc_id, text in make_edge_case_rows()
    )


def test_fields_are_tokenized_together_and_aggregated_by_name(table):
    docs = table(
        [(1, "Hello", "big world"), (2, None, "one")],
        "doc_id long, title string, body string",
    )
    counts = attribute_tokens(
        docs,
        *concat_fields_with_sections(
            {"title": col("title"), "body": col("body")}, separator=" "
        ),
    )
    assert to_sorted_tuples(sum_tokens_by_section(counts)) == [
        ("body", 2, 3.0),
        ("title", 2, 1.0),
    ]


def test_handles_long_whitespace_run_null_sections_and_empty_input(table):
    docs = table([(1, " " * 1_100_000 + "a", None)], SECTIONED_DOCUMENTS_SCHEMA)
    assert to_sorted_tuples(attribute_tokens(docs, col("text"), col("parts"))) == [
        (1, 1_100_000, 0, (), 1_100_000.0)
    ]
    assert attribute_tokens(docs.limit(0), col("text"), col("parts")).isEmpty()
