"""A binary classifier that combines two calibrated logistic regressions, one per feature view of a page."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from noticemill.llm.page_features import Features

MAX_FEATURES = 160
# Minimum G statistic for feature selection, corresponding to a significance level of 0.001.
MIN_G_STATISTIC = 10.8
SPARSITY = 0.5


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    inputs: np.ndarray,
    labels: np.ndarray,
    offset: np.ndarray | float = 0.0,
    sparse: bool = False,
) -> np.ndarray:
    """Fit a regularised logistic regression with a fixed ``offset`` using damped Newton steps.

    Returns the weights followed by the bias. With ``sparse``, the ridge penalty is reweighted at
    each step to approximate an L1 penalty.
    """
    inputs = np.column_stack([inputs, np.ones(len(labels))])
    weights, penalty = np.zeros(inputs.shape[1]), np.ones(inputs.shape[1])

    def loss(candidate_weights: np.ndarray) -> float:
        log_odds = inputs @ candidate_weights + offset
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalty @ candidate_weights**2 / 2

    for _ in range(15):
        probs = sigmoid(inputs @ weights + offset)
        scaled = inputs * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + np.diag(penalty),
            inputs.T @ (labels - probs) - penalty * weights,
        )
        current_loss = loss(weights)
        while np.abs(step).max() > 1e-6 and loss(weights + step) > current_loss:
            step /= 2
        weights += step
        if sparse:
            penalty = SPARSITY / (np.abs(weights) + 0.01)
    return weights


@dataclass(frozen=True)
class ViewClassifier:
    """A linear classifier over the most discriminative features of one view."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, view: Features, train_labels: np.ndarray, holdout_labels: np.ndarray
    ) -> ViewClassifier:
        """Train on ``train_labels`` and calibrate on ``holdout_labels``. NaN marks an unlabelled page.

        Calibration uses Platt scaling regularised towards the identity, to avoid overfitting a small holdout set.
        """
        features = _select_features(view, train_labels)
        inputs = view.matrix(features)
        train_mask = ~np.isnan(train_labels)
        holdout_mask = ~np.isnan(holdout_labels)
        coefs = fit_logistic(inputs[train_mask], train_labels[train_mask], sparse=True)
        raw_log_odds = inputs[holdout_mask] @ coefs[:-1] + coefs[-1]
        slope, intercept = fit_logistic(
            raw_log_odds, holdout_labels[holdout_mask], offset=raw_log_odds
        ) + [1, 0]
        return cls(features, slope * coefs[:-1], slope * coefs[-1] + intercept)

    def log_odds(self, view: Features) -> np.ndarray:
        """Return the calibrated log-odds for each page."""
        return (view.matrix(self.features) * self.weights).sum(axis=1) + self.bias


@dataclass(frozen=True)
class TwoViewModel:
    """An ensemble of two per-view classifiers, with the weights and bias that combine their log-odds."""

    views: Sequence[ViewClassifier]
    combination: np.ndarray

    @classmethod
    def fit(
        cls,
        views: Sequence[Features],
        train_labels: np.ndarray,
        holdout_labels: np.ndarray,
    ) -> TwoViewModel:
        """Fit each view on its column of ``train_labels``, then fit the ensemble weights on ``holdout_labels``.

        The ensemble is regularised towards the solution for independent views: summed log-odds minus the prior.
        """
        classifiers = [
            ViewClassifier.fit(view, labels, holdout_labels)
            for view, labels in zip(views, train_labels.T)
        ]
        holdout_mask = ~np.isnan(holdout_labels)
        view_log_odds = np.column_stack(
            [clf.log_odds(view)[holdout_mask] for clf, view in zip(classifiers, views)]
        )
        prior = np.log(
            ((holdout_labels == 1).sum() + 1) / ((holdout_labels == 0).sum() + 1)
        )
        correction = fit_logistic(
            view_log_odds,
            holdout_labels[holdout_mask],
            offset=view_log_odds.sum(axis=1) - prior,
        )
        return cls(classifiers, correction + [1, 1, -prior])

    def probabilities(self, views: Sequence[Features]) -> np.ndarray:
        """Return each page's positive-class probabilities: one column per view, then one for the ensemble."""
        view_log_odds = np.column_stack(
            [clf.log_odds(view) for clf, view in zip(self.views, views)]
        )
        combined = (view_log_odds * self.combination[:-1]).sum(
            axis=1
        ) + self.combination[-1]
        return sigmoid(np.column_stack([view_log_odds, combined]))

    def pseudo_labels(
        self, views: Sequence[Features], min_confidence: float
    ) -> np.ndarray:
        """Label each page and view with the other view's prediction if only that view is confident, else NaN."""
        probs = self.probabilities(views)[:, :-1]
        is_confident = np.maximum(probs, 1 - probs) >= min_confidence
        return np.where(
            is_confident[:, ::-1] & ~is_confident, probs[:, ::-1].round(), np.nan
        )


def _select_features(view: Features, labels: np.ndarray) -> np.ndarray:
    """Select the top features by G-test against the labels. The (row, id) pairs in ``view`` must be unique."""
    candidates = np.flatnonzero(np.bincount(view.ids) > 1)
    class_masks = [labels == 0, labels == 1]
    size = candidates.max(initial=0) + 1
    counts = np.array(
        [
            np.bincount(view.ids[mask[view.rows]], minlength=size)[candidates]
            for mask in class_masks
        ]
    )
    class_totals = np.sum(class_masks, axis=1, keepdims=True)
    observed = np.array([counts, class_totals - counts])
    expected = (
        observed.sum(axis=1, keepdims=True) * class_totals / max(class_totals.sum(), 1)
    )
    g_stats = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))
    top_indices = np.argsort(-g_stats, kind="stable")[:MAX_FEATURES]
    return candidates[top_indices[g_stats[top_indices] >= MIN_G_STATISTIC]]
