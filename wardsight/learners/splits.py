"""Split finding for boosted trees, using gradient and Hessian histograms."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from wardsight.learners.objective import Objective

# A categorical split stores the categories that go right as a bitmask in a single integer.
MAX_CATEGORIES = 62


class Splits(NamedTuple):
    """One split per node. ``left`` and ``total`` are the derivative sums of the left child and of the node.

    Bins above ``last_left`` go right. For a categorical feature, the bins set in ``right_categories`` go right instead.
    """

    gain: np.ndarray
    feature: np.ndarray
    last_left: np.ndarray
    right_categories: np.ndarray
    missing_right: np.ndarray
    left: np.ndarray
    total: np.ndarray


def find_best_splits(
    histograms: np.ndarray,
    objective: Objective,
    min_cover: float,
    cardinalities: Mapping[int, int],
) -> Splits:
    """Find each node's best split from (feature, node, bin) histograms. The gain is negative if no split is valid.

    The last bin holds nulls, and ``objective`` has one entry per node. ``cardinalities`` maps each categorical feature
    to its number of categories. Categories are sorted by mean gradient, as the best subset is a prefix of that order.
    """
    total = histograms[0].sum(axis=1)
    non_missing = histograms[..., :-1]
    missing = histograms[..., -1:]
    prefix_sums = non_missing.cumsum(axis=2)
    sort_orders = {}
    for feature, cardinality in cardinalities.items():
        sums = non_missing[feature, :, :cardinality]
        sort_orders[feature] = np.argsort(
            sums.real / np.maximum(sums.imag, 1e-12), axis=1, kind="stable"
        )
        prefix_sums[feature, :, :cardinality] = np.take_along_axis(
            sums, sort_orders[feature], axis=1
        ).cumsum(axis=1)

    # Skip empty numeric bins as split points. Try sending nulls right and, if the node has any, also left.
    is_split_point = (non_missing != 0) | np.isin(
        np.arange(len(non_missing)), list(cardinalities)
    )[:, None, None]
    is_candidate = (
        np.stack([is_split_point, is_split_point & (missing != 0)])
        .transpose(2, 0, 1, 3)
        .copy()
    )
    is_candidate[:, 0, 0, 0] = True
    node, missing_left, feature, last_left = np.nonzero(is_candidate)
    left = (
        prefix_sums[feature, node, last_left] + missing_left * missing[feature, node, 0]
    )
    right = total[node] - left
    split_objective = objective.of(node)
    scores = split_objective.merit(left.real, left.imag) + split_objective.merit(
        right.real, right.imag
    )
    scores[np.minimum(left.imag, right.imag) < min_cover] = -np.inf

    nodes = np.arange(len(total))
    max_indices = np.flatnonzero(
        scores == np.maximum.reduceat(scores, node.searchsorted(nodes))[node]
    )
    best = max_indices[node[max_indices].searchsorted(nodes)]
    right_categories = np.zeros(len(total), np.int64)
    for feature_index, order in sort_orders.items():
        goes_right = (order.argsort(axis=1) > last_left[best, None]) & (
            feature[best, None] == feature_index
        )
        right_categories |= goes_right @ (1 << np.arange(order.shape[1]))
    gain = scores[best] - objective.merit(total.real, total.imag)
    return Splits(
        gain,
        feature[best],
        last_left[best],
        right_categories,
        missing_left[best] == 0,
        left[best],
        total,
    )
