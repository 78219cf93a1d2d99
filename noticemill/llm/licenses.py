"""Detect license mentions and notices in documents using word-level template matching."""

from __future__ import annotations

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    col,
    count,
    explode_outer,
    greatest,
    lit,
    size,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_type

from noticemill.llm.corpus import read_table, encode_utf8
from noticemill.llm.license_templates import MENTIONS, NOTICES
from noticemill.llm.token_automata import TokenAutomaton, split_words

Templates = Sequence[tuple[str, str]]
TEMPLATES: Templates = (*MENTIONS, *NOTICES)

_MATCH = pa.struct({"start": pa.int64(), "end": pa.int64(), "label": pa.string()})
_SCAN = pa.struct(
    {"n_words": pa.int64(), "n_matched": pa.int64(), "matches": pa.list_(_MATCH)}
)


def match_license_templates(
    text: Column | str, templates: Templates = TEMPLATES
) -> Column:
    """Return a struct of the text's ``n_words``, sorted ``matches`` and ``n_matched`` (words covered by any match).

    A match is a half-open word range (``start``, ``end``) and its template's ``label``. Mandatory
    words must match exactly. Matches of different templates may overlap. Null text has no words.
    Invalid markup raises ``ValueError`` before any job runs.
    """
    automata = [(label, TokenAutomaton(markup)) for label, markup in templates]

    def scan_text(data: bytes) -> tuple[int, int, list[tuple[int, int, str]]]:
        words = split_words(data)
        vocabulary = set(words)
        candidates = [
            (label, automaton)
            for label, automaton in automata
            if automaton.mandatory <= vocabulary
        ]
        matches = sorted(
            {
                (*span, label)
                for label, automaton in candidates
                for span in automaton.matches(words)
            }
        )
        return (
            len(words),
            len(
                {
                    position
                    for start, end, _ in matches
                    for position in range(start, end)
                }
            ),
            matches,
        )

    @arrow_udf(from_arrow_type(_SCAN))
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(data.as_py()) for data in texts], _SCAN)

    return scan_batch(encode_utf8(text))


def scan_licenses(docs: DataFrame, templates: Templates = TEMPLATES) -> DataFrame:
    """Return the id and the :func:`match_license_templates` fields for each row of ``docs`` (``doc_id``, ``text``).

    Rows are processed independently, so ids may be null or duplicated. Other columns are ignored.
    """
    return docs.select(
        "doc_id", match_license_templates("text", templates).alias("scan")
    ).select("doc_id", "scan.*")


def drop_licensed(
    docs: DataFrame, labels: Collection[str], templates: Templates = TEMPLATES
) -> DataFrame:
    """Return the rows of ``docs`` that match no template with one of the given ``labels``, keeping all columns."""
    if unknown_labels := set(labels) - {label for label, _ in templates}:
        raise ValueError(
            f"no template has the label {', '.join(sorted(unknown_labels))}"
        )
    blocked_templates = [
        (label, markup) for label, markup in templates if label in labels
    ]
    return docs.where(
        match_license_templates("text", blocked_templates)["n_matched"] == 0
    )


def license_inventory(
    docs: DataFrame, by: str = "source", templates: Templates = TEMPLATES
) -> DataFrame:
    """Count ``documents`` and ``words`` per ``origin`` (the column ``by``) and ``label`` (null for no match)."""
    scanned = docs.select(
        col(by).alias("origin"),
        match_license_templates("text", templates).alias("scan"),
    )
    labelled = scanned.select(
        "origin",
        "scan.n_words",
        explode_outer(array_distinct("scan.matches.label")).alias("label"),
    )
    return labelled.groupBy("origin", "label").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's license mentions (``base``), all matched labels and the fraction of words matched."""

    def join_labels(labels_col: str) -> Column:
        return array_join(sort_array(array_distinct(labels_col)), ",")

    mentions = F.filter(
        "matches", lambda match: match["label"].isin([label for label, _ in MENTIONS])
    )
    return (
        scan_licenses(read_table(spark, source, "documents"))
        .withColumn("base", mentions)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.start").alias("first_word"),
            array_max("base.start").alias("last_word"),
            join_labels("base.label").alias("base_labels"),
            join_labels("matches.label").alias("labels"),
            (col("n_matched") / greatest("n_words", lit(1))).alias("score"),
        )
    )
