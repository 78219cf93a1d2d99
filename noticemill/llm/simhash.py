"""Near-duplicate document detection using SimHash fingerprints (Charikar, STOC 2002).

Texts are scanned once. All later stages operate on distinct fingerprints, so any number of exact
duplicates collapses to a single node for the search in :mod:`pigeonhole`.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from noticemill.llm.corpus import left_join_results, read_table, encode_utf8
from noticemill.llm.distribution import materialize
from noticemill.llm.pigeonhole import BITS, find_hamming_links
from noticemill.operators.components import connected_components
from noticemill.operators.skew import HotKeys

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLES_PER_BATCH = 65_535


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint. A bit is set if it is set in the XXH64 of over half the shingles.

    Text is split on ASCII whitespace and A-Z is lowercased. Shingles are joined with spaces and weighted by
    frequency. A text shorter than ``shingle_words`` forms one shingle. Null text or text with no words yields 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(encode_utf8(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) into connected components of near-duplicates.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``; the search is exact.
    Returns one row per input row, including duplicates: ``doc_id``, ``text_hash`` (distinguishes rows that
    share an id), ``fingerprint`` and ``component_id`` (the minimum id in the component). Null texts and
    texts with no words are linked like any other. A row with a null id gets its component's id, which is
    null only if all member ids are null. Other columns are ignored.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_docs = materialize(
        docs.select("doc_id", xxhash64("text").alias("text_hash"), fingerprint)
    )
    nodes = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest_id"))
    )
    components = connected_components(
        find_hamming_links(nodes.select("fingerprint"), max_distance)
    )

    linked_nodes = materialize(
        nodes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    min_ids = linked_nodes.groupBy("component").agg(
        F.min("lowest_id").alias("component_id")
    )
    labels = HotKeys(linked_nodes, ["component"]).left_join(
        linked_nodes.drop("lowest_id"), "fingerprint", min_ids
    )
    groups = nodes.join(labels, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(component_id, lowest_id) AS component_id"
    )
    return (
        HotKeys(hashed_docs, ["fingerprint"])
        .left_join(hashed_docs, "doc_id", groups)
        .select(*hashed_docs.columns, "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the rows with the minimum id in each :func:`find_near_duplicate_groups` group, preserving all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates = groups.filter("NOT doc_id <=> component_id").selectExpr(
        "doc_id", "text_hash", "true AS surplus"
    )
    join_keys = {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}
    return (
        left_join_results(docs, join_keys, materialize(duplicates.distinct()))
        .filter("surplus IS NULL")
        .select("row.*")
    )


def simhash_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's fingerprint and the minimum id in its component, linking at Hamming distance <= 3."""
    return find_near_duplicate_groups(
        read_table(spark, source, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start + i : start + i + _SHINGLES_PER_BATCH]
                    for i in range(shingle_size)
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )
