"""Fit a linear classifier to positive and unlabelled (PU) texts, using a risk corrected with the class prior.

Unlabelled text is a mixture of both classes. Subtracting the positive class's contribution from its loss gives an
estimate of the loss on negative text, which is constrained to be non-negative (Kiryo et al., "Positive-unlabeled
learning with non-negative risk estimator", 2017).

Every feature is a candidate, and the risk drives feature selection. It is first minimized under the logistic loss, with
an L1 penalty on each weight roughly equal to the sampling noise in its gradient, so most weights stay at zero. Only the
active set is updated, and between rounds all features are checked for ones to activate. The remaining non-zero weights
are then refitted without the L1 penalty under the sigmoid loss, which is robust to label noise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np

from carequeue.llm.learning import Adam, sigmoid
from carequeue.llm.tasks import lengths_to_offsets

_LEAST_ROUNDS = 5
_REFITTING_ROUNDS = 4
_STEPS_PER_ROUND = 30
_LEARNING_RATE = 0.1
# Maximum number of features activated in the first round. The limit doubles each round until all candidates fit.
_INITIAL_ACTIVE_FEATURES = 32
# L2 penalty that keeps refitted weights finite on separable data, in units of one confirmed text's weight in the risk.
_RIDGE = 0.02

_GradientFn = Callable[[np.ndarray], np.ndarray]


class FeatureHits(NamedTuple):
    """Sparse feature occurrences for a batch of texts, with ``features`` flattened in passage order.

    ``counts`` holds the number of hits per passage, and ``passages`` the number of passages per text (at least 1).
    """

    features: np.ndarray
    counts: np.ndarray
    passages: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of feature weights for each passage."""
        return np.add.reduceat(
            np.append(weights[self.features], 0), lengths_to_offsets(self.counts)[:-1]
        ) * (self.counts > 0)

    def heaviest(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Max-pool passage sums per text. Return the maxima and each passage's pooling weight, with ties split evenly."""
        sums = self.sums(weights)
        starts = lengths_to_offsets(self.passages)[:-1]
        max_sums = np.maximum.reduceat(sums, starts)
        is_max = sums == np.repeat(max_sums, self.passages)
        return max_sums, is_max / np.repeat(
            np.add.reduceat(is_max, starts), self.passages
        )

    def spread(self, passage_values: np.ndarray, num_features: int) -> np.ndarray:
        """Sum ``passage_values`` by feature, counting a passage's value once per hit."""
        return np.bincount(
            self.features, np.repeat(passage_values, self.counts), num_features
        )

    def renumbered(self, index_map: np.ndarray) -> FeatureHits:
        """Remap feature indices through ``index_map``, dropping hits that map to a negative index."""
        features = index_map[self.features]
        valid_indices = np.flatnonzero(features >= 0)
        return FeatureHits(
            features[valid_indices],
            np.diff(np.searchsorted(valid_indices, lengths_to_offsets(self.counts))),
            self.passages,
        )


def risk_slopes(
    logits: np.ndarray, confirmed: np.ndarray, prior: float, convex: bool = False
) -> np.ndarray:
    """Return the non-negative risk's gradient per logit, under the sigmoid loss or, if ``convex``, the logistic loss.

    An estimated negative-class loss below zero indicates overfitting. In that case the gradient only pushes that
    estimate back up.
    """
    scores = sigmoid(logits)
    positive_weights = prior * confirmed / confirmed.sum()
    negative_weights = ~confirmed / (~confirmed).sum() - positive_weights
    if convex:
        losses = np.logaddexp(0, logits)
        negative_grads = scores
        positive_grads = scores - 1
    else:
        losses = scores
        negative_grads = scores * (1 - scores)
        positive_grads = scores * (scores - 1)
    if negative_weights @ losses < 0:
        return -negative_weights * negative_grads
    return negative_weights * negative_grads + positive_weights * positive_grads


def minimize_risk(
    chunks: Sequence[FeatureHits],
    confirmed: np.ndarray,
    prior: float,
    num_features: int,
) -> tuple[np.ndarray, float]:
    """Fit and return non-negative feature weights and a bias. Each text is scored by its highest-scoring passage.

    ``confirmed`` is a mask over the texts in ``chunks``: true for known positives, false for unlabelled texts.
    """
    sigmoid_gradient = partial(risk_slopes, confirmed=confirmed, prior=prior)
    logistic_gradient = partial(sigmoid_gradient, convex=True)
    weights, bias = np.zeros(num_features), np.log(
        prior / max(1 - prior, 1 / len(confirmed))
    )
    active = np.flatnonzero(weights)
    hits = _select_features(chunks, active, num_features)

    # Each L1 penalty is roughly the standard error of the feature's gradient plus one confirmed text's sample weight.
    positive_weight = prior / confirmed.sum()
    sample_weights = np.where(confirmed, positive_weight, 1 / (~confirmed).sum())
    frequencies = _sum_by_feature(
        chunks, np.repeat(sample_weights / hits.passages, hits.passages), num_features
    )
    l1_penalties = np.sqrt(prior * positive_weight * frequencies) + positive_weight

    for round_index in count():
        max_sums, pooling_weights = hits.heaviest(weights[active])
        passage_gains = (
            np.repeat(gains, hits.passages) * pooling_weights
            for gains in _compute_logit_gains(
                max_sums + bias, confirmed, sample_weights
            )
        )
        gain_ratios = (
            np.minimum(
                *(
                    _sum_by_feature(chunks, gains, num_features)
                    for gains in passage_gains
                )
            )
            / l1_penalties
        )
        candidates = np.flatnonzero((gain_ratios > 1) & (weights == 0))
        activated = candidates[
            np.argsort(-gain_ratios[candidates], kind="stable")[
                : _INITIAL_ACTIVE_FEATURES << round_index
            ]
        ]
        active = np.union1d(np.flatnonzero(weights), activated)
        hits = _select_features(chunks, active, num_features)
        weights[active], bias = _run_gradient_descent(
            hits, weights[active], bias, logistic_gradient, l1_penalties[active]
        )
        if round_index + 1 >= _LEAST_ROUNDS and len(activated) == len(candidates):
            break

    selected = np.flatnonzero(weights)
    hits = _select_features([hits], np.flatnonzero(weights[active]), len(active))
    for _ in range(_REFITTING_ROUNDS if len(selected) else 0):
        weights[selected], bias = _run_gradient_descent(
            hits,
            weights[selected],
            bias,
            sigmoid_gradient,
            ridge=_RIDGE * positive_weight,
        )
    return weights, bias


def _compute_logit_gains(
    logits: np.ndarray, confirmed: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return how much raising each text's logit reduces the positive loss, and the total risk net of a bias update.

    No weight can reduce the true negative-class loss, so a feature's gain is the smaller of its two summed gains.
    """
    scores = sigmoid(logits)
    risk_gains = sample_weights * np.where(confirmed, 1, -scores)
    curvatures = scores * (1 - scores) * ~confirmed
    return sample_weights * (
        1 - scores
    ) * confirmed, risk_gains - risk_gains.sum() * curvatures / (curvatures.sum() or 1)


def _sum_by_feature(
    chunks: Sequence[FeatureHits], passage_values: np.ndarray, num_features: int
) -> np.ndarray:
    chunk_values = np.split(
        passage_values, lengths_to_offsets([len(hits.counts) for hits in chunks])[1:-1]
    )
    return sum(
        (
            hits.spread(values, num_features)
            for hits, values in zip(chunks, chunk_values)
            if values.any()
        ),
        np.zeros(num_features),
    )


def _select_features(
    chunks: Sequence[FeatureHits], features: np.ndarray, num_features: int
) -> FeatureHits:
    """Filter hits to ``features``, reindex them by position in that array and concatenate the chunks."""
    index_map = np.full(num_features, -1, np.int32)
    index_map[features] = np.arange(len(features))
    return FeatureHits(
        *map(np.concatenate, zip(*(hits.renumbered(index_map) for hits in chunks)))
    )


def _run_gradient_descent(
    hits: FeatureHits,
    weights: np.ndarray,
    bias: float,
    gradient_fn: _GradientFn,
    l1_penalties: np.ndarray | float = 0,
    ridge: float = 0,
) -> tuple[np.ndarray, float]:
    parameters = np.append(weights, bias)
    weights = parameters[:-1]
    optimizer = Adam(parameters, _LEARNING_RATE)
    for _ in range(_STEPS_PER_ROUND):
        max_sums, pooling_weights = hits.heaviest(weights)
        logit_grads = gradient_fn(max_sums + parameters[-1])
        weight_grads = hits.spread(
            np.repeat(logit_grads, hits.passages) * pooling_weights, len(weights)
        )
        optimizer.step(
            np.append(weight_grads + l1_penalties + ridge * weights, logit_grads.sum())
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])
