"""Tests for the quality classifier: held-out accuracy and co-training of the content and metadata views."""

import numpy as np
import pytest

from noticemill.llm.corpus import read_table
from noticemill.llm.quality import CoTrainingConfig, co_train, quality_scores
from noticemill.llm.two_view_model import fit_logistic, sigmoid
from tests.llm.texts import (
    PAGE_DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_held_out_accuracy_and_calibration(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    scores = co_train(
        docs, labels.where("doc_id % 2 = 0"), CoTrainingConfig(rounds=1)
    ).score(docs)
    held_out = scores.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    keep_rate = held_out.groupby(["quality", "toxic"]).keep.mean()
    assert keep_rate[1, 0] > 0.99 and keep_rate[0, 0] < 0.02 and keep_rate[1, 1] < 0.1
    # Malformed documents can be labelled toxic without containing a toxic word, so no model could predict that label.
    for target, eval_set in (
        ("quality", held_out),
        ("toxic", held_out[held_out.quality == 1]),
    ):
        assert ((eval_set[f"{target}_score"] - eval_set[target]) ** 2).mean() < 0.01
        assert eval_set[f"{target}_score"].mean() == pytest.approx(
            eval_set[target].mean(), abs=0.01
        )


def test_co_training_propagates_labels_between_views(table):
    # Synthetic spam data. Only the first two groups are labelled; the third shares its source with the second,
    # and the fourth shares only its words with the third.
    groups = [
        ("honest plain words", "library"),
        ("cheap pills offer", "farm"),
        ("lucky casino", "farm"),
        ("lucky casino", "new"),
    ]
    rows = [
        (
            n,
            f"{groups[n // 150][0]} {generate_text(n, 200)}",
            "en",
            groups[n // 150][1],
            0,
        )
        for n in range(600)
    ]
    docs = table(rows, PAGE_DOCUMENTS_SCHEMA)
    labels = table([(n, int(n < 150), 0) for n in range(300)], LABELS_SCHEMA)

    def train_and_score_last_group(rounds):
        classifier = co_train(
            docs, labels, CoTrainingConfig(unwanted=(), rounds=rounds, confidence=0.95)
        )
        return (
            classifier.exchanged,
            classifier.score(docs).where("doc_id >= 450").toPandas(),
        )

    (_, baseline_scores), (pseudo_label_counts, co_trained_scores) = (
        train_and_score_last_group(0),
        train_and_score_last_group(2),
    )
    assert len(pseudo_label_counts) == 2 and min(pseudo_label_counts) >= 100
    for view in ("quality_by_content", "quality_by_metadata"):
        assert co_trained_scores[view].max() < 0.05 < baseline_scores[view].min()
    assert not co_trained_scores.keep.any()


def test_edge_case_scores_are_independent_of_partitioning(table):
    docs = with_conflicting_columns(
        table(
            [(*row, None, "a", row[0]) for row in make_edge_case_rows()],
            PAGE_DOCUMENTS_SCHEMA,
        )
    )
    labels = table(
        [
            (1, 0, 0),
            (5, 1, None),
            (5, 1, 0),
            (6, 1, 0),
            (7, 0, 1),
            (7, 1, 0),
            (None, 1, 0),
            (99, 0, 1),
        ],
        LABELS_SCHEMA,
    )
    config = CoTrainingConfig(rounds=1, max_labelled=2)
    scores = to_sorted_tuples(co_train(docs, labels, config).score(docs))
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 < value < 1 for row in scores for value in row[1:-1]
    )
    assert (
        to_sorted_tuples(
            co_train(docs.repartition(3), labels.repartition(2), config).score(
                docs.coalesce(1)
            )
        )
        == scores
    )


def test_drops_only_blank_documents_when_trained_without_labels(table):
    docs = with_conflicting_columns(
        table(
            [(*row, None, None, None) for row in make_edge_case_rows()],
            PAGE_DOCUMENTS_SCHEMA,
        )
    )
    classifier = co_train(docs.limit(0), table([], LABELS_SCHEMA))
    filtered = classifier.filter(docs)
    assert filtered.columns == docs.columns
    assert to_sorted_tuples(filtered.select("doc_id", "text")) == to_sorted_tuples(
        row for row in make_edge_case_rows() if (row[1] or "").strip()
    )
    assert classifier.score(docs.limit(0)).isEmpty()


def test_quality_scores_cover_corpus_and_agree_with_labels(spark, corpus, stored):
    keep_by_doc_id = dict(
        quality_scores(spark, corpus).select("doc_id", "keep").collect()
    )
    assert sorted(zip(keep_by_doc_id)) == sorted(stored("documents", "doc_id"))
    is_correct = [
        keep_by_doc_id[doc_id] == (quality and not toxic)
        for doc_id, quality, toxic in stored("labels", "doc_id", "quality", "toxic")
    ]
    assert np.mean(is_correct) > 0.85


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    labels = rng.random(len(features)) < sigmoid(features @ [2, -1, 0] + 0.5)
    assert fit_logistic(features, labels.astype(float)) == pytest.approx(
        [2, -1, 0, 0.5], abs=0.08
    )
