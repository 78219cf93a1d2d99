"""Tests that license templates match every allowed variant and reject changes to required words."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from noticemill.llm.license_templates import MENTIONS
from noticemill.llm.licenses import (
    TEMPLATES,
    drop_licensed,
    license_inventory,
    license_report,
    scan_licenses,
)
from noticemill.llm.token_automata import TokenAutomaton, split_words
from tests.llm import brute_force
from tests.llm.texts import (
    make_edge_case_rows,
    to_sorted_tuples,
    with_conflicting_columns,
)

AUTOMATA = [(label, TokenAutomaton(markup)) for label, markup in TEMPLATES]

# The copyright holder is fictional.
ISC_LICENSE_TEXT = """Copyright (c) 2004-2010 by Example Widgets, Inc.
 * Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
 * granted, provided that the above copyright notice and this permission notice appear in all copies."""


def labels(text):
    return {
        label
        for label, automaton in AUTOMATA
        if any(automaton.matches(split_words(text.encode())))
    }


@pytest.mark.parametrize(
    "text, found",
    [
        (ISC_LICENSE_TEXT, {"isc"}),
        (ISC_LICENSE_TEXT.partition("\n")[2].replace("and/or", "AND"), {"isc"}),
        (ISC_LICENSE_TEXT.replace("any purpose", "any non-commercial purpose"), set()),
        (ISC_LICENSE_TEXT.replace("with or without", "without"), set()),
        ("I dislike the MIT license", {"mit"}),
        ("Released under the MIT License.", {"mit", "mit-notice"}),
        ("Submit licenses; commit license; MIT licensé", set()),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            {"gpl", "gpl-3.0"},
        ),
        (
            "available under the terms of the GNU Lesser General Public License v2.1 or later",
            {"gpl", "lgpl-2.1"},
        ),
        ("Licensed under CC BY-NC 4.0.", {"cc-by-nc-4.0"}),
        (
            "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
            {"cc-by-sa-4.0"},
        ),
        ("Licensed under the Apache License, Version 1.1", {"apache"}),
    ],
)
def test_labels_license_text_variants(text, found):
    assert labels(text) == found


# Generates (template, equivalent regex) pairs over single-letter words.
REGION_STRATEGY = st.recursive(
    st.sampled_from(
        [("a ", "a"), ("b c ", "bc"), ("<x 0-2>", ".{0,2}"), ("<x 1-3>", ".{1,3}")]
    ),
    lambda inner: st.tuples(
        st.sampled_from(
            [
                ("{}{}", "{}{}"),
                ("[{}]{}", "(?:{})?{}"),
                ("{}[{}]", "{}(?:{})?"),
                ("({}|{})", "(?:{}|{})"),
            ]
        ),
        inner,
        inner,
    ).map(lambda parts: tuple(fmt.format(a, b) for fmt, a, b in zip(*parts))),
    max_leaves=8,
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(REGION_STRATEGY, st.text("abc", max_size=12))
def test_automaton_agrees_with_equivalent_regex(template, text):
    expected = []
    for start in range(len(text)):
        ends = [
            end
            for end in range(len(text) + 1)
            if re.fullmatch(f"a{template[1]}", text[start:end])
        ]
        if ends and (not expected or ends[-1] > expected[-1][1]):
            expected.append((start, ends[-1]))
    assert (
        list(
            TokenAutomaton(f"a {template[0]}").matches(
                [letter.encode() for letter in text]
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "markup",
    ["a [b", "a b)", "(a]", "a|b", "a <x>", "a <x 3-1>", "[a]", "<x 1-2> a", ""],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup)


def test_report_counts_every_license_mention(spark, table, stored, tmp_path):
    rows = [
        *stored("documents", "doc_id", "text"),
        *make_edge_case_rows(),
        (-1, "MIT license, mit\nLICENSE apache_license general"),
    ]
    table(rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        words, phrases = brute_force.tokenize_words(text), [
            (label, brute_force.tokenize_words(name)) for label, name in MENTIONS
        ]
        label_by_position = {
            n: label
            for n in range(len(words))
            for label, phrase in phrases
            if words[n : n + len(phrase)] == phrase
        }
        position_range = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(label_by_position),
                *position_range,
                ",".join(sorted(set(label_by_position.values()))),
            )
        )
    report = license_report(spark, str(tmp_path)).collect()
    assert to_sorted_tuples(row[:6] for row in report) == to_sorted_tuples(expected)
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in report
    )
    assert [row.score for row in report if row.doc_id == -1] == [6 / 7]


def test_filtering_and_counting_by_label(table):
    rows = [
        (1, "Licensed under CC BY-NC 4.0", "a"),
        (2, "MIT License, MIT License", "a"),
        (3, None, None),
    ]
    docs = with_conflicting_columns(
        table(rows, "doc_id long, text string, source string")
    )
    assert to_sorted_tuples(drop_licensed(docs, ["cc-by-nc-4.0"])) == to_sorted_tuples(
        docs.filter("doc_id > 1")
    )
    assert to_sorted_tuples(license_inventory(docs)) == to_sorted_tuples(
        [("a", "cc-by-nc-4.0", 1, 7), ("a", "mit", 1, 4), (None, None, 1, 0)]
    )
    assert scan_licenses(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="no template"):
        drop_licensed(docs, ["cc-by-nc"])
