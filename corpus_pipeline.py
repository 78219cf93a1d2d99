"""Corpus pipeline from raw documents to token IDs: filter, deduplicate (two passes), decontaminate, tokenize.

Each stage takes a SparkSession, the previous stage's output, and the source table directory.
All stages but the last preserve the input columns. See each stage's operator for how it handles null,
blank and very long text, duplicate rows and extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from noticemill.llm.corpus import read_table
from noticemill.llm.decontamination import drop_contaminated
from noticemill.llm.distribution import materialize
from noticemill.llm.quality import co_train
from noticemill.llm.sampled_pieces import PieceTokenizer
from noticemill.llm.simhash import drop_near_duplicates
from noticemill.llm.suffix_dedup import remove_repeats


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop malformed, toxic or blank documents using a classifier co-trained on the documents and ``labels``."""
    return co_train(docs, read_table(spark, sf_dir, "labels")).filter(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (SimHash Hamming distance <= 3) and keep the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes that also occur in a lower-ID document, then drop empty documents."""
    return remove_repeats(docs).filter("text <> ''")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a ``benchmark`` item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with subword sampling and verify that the token IDs decode to the original text."""
    return PieceTokenizer().encode(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
