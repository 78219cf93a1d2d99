"""A document quality classifier, learned from few labels by co-training (Blum and Mitchell, COLT 1998).

One classifier uses a page's words and the other its metadata (see :mod:`page_features`). In each round
both score the whole corpus. Pages on which only one is confident become pseudo-labelled training
examples for the other. Finally, both views are calibrated and combined on held-out labels.
Each label column has its own model, and all models share the same corpus scans.

Only model fitting runs on the driver, using the features of a sample whose size is capped by the config.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    log1p,
    nullif,
    rint,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from noticemill.llm.arrays import byte_view, slice_by_size
from noticemill.llm.corpus import read_table, encode_utf8
from noticemill.llm.distribution import materialize
from noticemill.llm.page_features import VIEWS, Features
from noticemill.llm.two_view_model import TwoViewModel

_TEXT_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class CoTrainingConfig:
    """Configuration for co-training.

    Attributes:
        wanted: Label columns that must be 1 for a document to be kept.
        unwanted: Label columns that must be 0 for a document to be kept.
        metadata: Columns for the metadata view. Numeric columns are bucketed by magnitude; others are categorical.
        rounds: Number of pseudo-label exchanges between the views. Each round scans the corpus.
        confidence: Minimum calibrated probability for a view to count as confident.
        max_labelled: Maximum size of the random sample of labelled documents used for fitting.
        max_pseudo_labelled: Maximum size of the random sample of pseudo-labelled documents added per round.
        held_out_share: Fraction of the labelled sample held out for calibration.
    """

    wanted: Sequence[str] = ("quality",)
    unwanted: Sequence[str] = ("toxic",)
    metadata: Sequence[str] = ("source", "lang", "n_chars")
    rounds: int = 2
    confidence: float = 0.98
    max_labelled: int = 10_000
    max_pseudo_labelled: int = 1_000
    held_out_share: float = 0.2

    @property
    def targets(self) -> list[str]:
        """All label columns."""
        return [*self.wanted, *self.unwanted]


@dataclass(frozen=True)
class QualityClassifier:
    """Holds the trained model for each label column and the number of pseudo-labels exchanged in each round."""

    training: CoTrainingConfig
    models: Mapping[str, TwoViewModel]
    exchanged: Sequence[int] = ()

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, three probabilities per label column, and a ``keep`` flag for each row of ``docs``.

        The probabilities are ``<label>_by_content``, ``<label>_by_metadata`` and the combined ``<label>_score``.
        A document is kept unless a combined score is below 0.5 for a wanted label or above 0.5 for an unwanted
        one, or its text is null or blank. Null metadata is treated as a distinct value. Ids may be null or
        duplicated; other columns are ignored.
        """
        scored = docs.select(
            "doc_id", self._scores(docs).alias("scores"), _has_text().alias("has_text")
        )
        return scored.select(
            "doc_id",
            "scores.*",
            (col("has_text") & self._accepts(col("scores"))).alias("keep"),
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that :meth:`score` would keep, preserving all columns."""
        return docs.filter(_has_text() & self._accepts(self._scores(docs)))

    def _accepts(self, scores: Column) -> Column:
        is_accepted = lit(True)
        for target in self.training.targets:
            score = scores[f"{target}_score"]
            is_accepted &= (
                score >= 0.5 if target in self.training.wanted else score <= 0.5
            )
        return is_accepted

    def _scores(self, docs: DataFrame) -> Column:
        models = list(self.models.values())
        names = [
            f"{target}_{kind}"
            for target in self.models
            for kind in (*(f"by_{view}" for view in VIEWS), "score")
        ]

        @arrow_udf(", ".join(f"{name} double" for name in names))
        def predict_scores(data: pa.Array, tags: pa.Array) -> pa.Array:
            rows = [
                np.hstack([model.probabilities(views) for model in models])
                for views in _extract_views(data, tags)
            ]
            return pa.StructArray.from_arrays(list(np.vstack(rows).T), names)

        return predict_scores(
            encode_utf8("text"), _encode_metadata_tags(docs, self.training.metadata)
        )


def co_train(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityClassifier:
    """Train on ``docs`` (``doc_id``, ``text``, the metadata) and ``labels`` (``doc_id``, a 0 or 1 per label column).

    Null labels are ignored. Duplicate labels are resolved by majority vote, and ties are ignored. Documents
    are deduplicated by id, and those with a null id are excluded. If there are no usable labels, all
    scores are 0.5, so every document with text is kept. The result does not depend on partitioning.
    """
    pages = docs.filter("doc_id IS NOT NULL").select(
        "doc_id",
        encode_utf8("text").alias("data"),
        _encode_metadata_tags(docs, config.metadata).alias("tags"),
    )
    majority_votes = (
        F.round(nullif(avg(col(name).cast("double")), lit(0.5))).alias(name)
        for name in config.targets
    )
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(*majority_votes)
        .dropna(how="all", subset=config.targets)
    )
    labelled = _sample_by_hash(
        valid_labels.join(pages.select("doc_id").distinct(), "doc_id", "left_semi"),
        config.max_labelled,
    )
    examples = _collect_examples(pages, labelled)
    used_ids = labelled.select("doc_id")

    is_held_out = np.arange(len(examples)) < int(config.held_out_share * len(examples))
    train_labels, held_out_labels = {}, {}
    for target in config.targets:
        target_labels = examples[target].to_numpy()
        train_labels[target] = np.column_stack(
            [np.where(is_held_out, np.nan, target_labels)] * len(VIEWS)
        )
        held_out_labels[target] = np.where(is_held_out, target_labels, np.nan)
    examples = examples.select(list(VIEWS))
    models, pseudo_label_counts = (
        _fit_models(examples, train_labels, held_out_labels),
        [],
    )

    for _ in range(config.rounds):
        unused_pages = pages.join(broadcast(used_ids), "doc_id", "left_anti")
        candidates = unused_pages.select(
            "doc_id",
            _has_pseudo_label(list(models.values()), config.confidence).alias(
                "offered"
            ),
        )
        new_ids = _sample_by_hash(
            candidates.filter("offered").select("doc_id").distinct(),
            config.max_pseudo_labelled,
        )
        new_examples = _collect_examples(pages, new_ids).select(list(VIEWS))
        if not len(new_examples):
            break
        new_labels = {
            name: model.pseudo_labels(_to_features(new_examples), config.confidence)
            for name, model in models.items()
        }
        for target, pseudo_labels in new_labels.items():
            train_labels[target] = np.vstack([train_labels[target], pseudo_labels])
            held_out_labels[target] = np.append(
                held_out_labels[target], np.full(len(new_examples), np.nan)
            )
        examples = pa.concat_tables([examples, new_examples])
        used_ids = used_ids.union(new_ids)
        models = _fit_models(examples, train_labels, held_out_labels)
        pseudo_label_counts.append(int(np.isfinite(list(new_labels.values())).sum()))
    return QualityClassifier(config, models, pseudo_label_counts)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's co-trained quality and toxicity probabilities and its ``keep`` flag."""
    docs = read_table(spark, source, "documents")
    return co_train(docs, read_table(spark, source, "labels")).score(docs)


def _has_text() -> Column:
    return coalesce(col("text").rlike(r"\S"), lit(False))


def _encode_metadata_tags(docs: DataFrame, metadata_columns: Sequence[str]) -> Column:
    def encode_tag(name: str) -> Column:
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        return xxhash64(
            lit(name),
            rint(log1p(F.abs(col(name).cast("double")))) if is_numeric else name,
        )

    return array(*map(encode_tag, metadata_columns)).cast("array<long>")


def _extract_views(data: pa.Array, tags: pa.Array) -> Iterator[list[Features]]:
    pages = pa.record_batch({"data": data, "tags": tags})
    for batch in slice_by_size(np.diff(byte_view(data)[1]), _TEXT_BYTES_PER_BATCH):
        yield [extract(pages[batch]) for extract in VIEWS.values()]


def _has_pseudo_label(models: Sequence[TwoViewModel], confidence: float) -> Column:
    @arrow_udf("boolean")
    def has_pseudo_label(data: pa.Array, tags: pa.Array) -> pa.Array:
        labels = [
            np.hstack([model.pseudo_labels(views, confidence) for model in models])
            for views in _extract_views(data, tags)
        ]
        return pa.array(np.isfinite(np.vstack(labels)).any(axis=1))

    return has_pseudo_label("data", "tags")


def _sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest id hashes, prefiltering to about twice that to keep the sort small."""
    df = materialize(df)
    scaled_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = df.filter(scaled_hash <= (2 * size + 100) / max(df.count(), 1))
    return materialize(candidates.orderBy(xxhash64("doc_id")).limit(size))


def _collect_examples(pages: DataFrame, sample: DataFrame) -> pa.Table:
    """Collect the sampled rows in a deterministic pseudo-random order, with one feature column per view."""

    @arrow_udf(", ".join(f"{view} array<int>" for view in VIEWS))
    def extract_features(data: pa.Array, tags: pa.Array) -> pa.Array:
        batches = (
            [view.to_lists() for view in views] for views in _extract_views(data, tags)
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(batch, list(VIEWS)) for batch in batches]
        )

    sampled_pages = pages.join(broadcast(sample), "doc_id")
    deduplicated = sampled_pages.groupBy(*sample.columns).agg(
        F.max(struct("data", "tags")).alias("page")
    )
    examples = deduplicated.select(
        *sample.columns, extract_features("page.data", "page.tags").alias("features")
    )
    return (
        examples.select(xxhash64("doc_id").alias("rank"), *sample.columns, "features.*")
        .toArrow()
        .sort_by("rank")
    )


def _to_features(examples: pa.Table) -> list[Features]:
    return [Features.from_lists(examples[view].combine_chunks()) for view in VIEWS]


def _fit_models(
    examples: pa.Table,
    train_labels: Mapping[str, np.ndarray],
    held_out_labels: Mapping[str, np.ndarray],
) -> dict[str, TwoViewModel]:
    views = _to_features(examples)
    return {
        target: TwoViewModel.fit(views, train_labels[target], held_out_labels[target])
        for target in train_labels
    }
