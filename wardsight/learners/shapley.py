"""Exact Shapley values for a tree ensemble's score (Lundberg, Erion and Lee, 2018).

A split on a feature outside the coalition evaluates to the cover-weighted mean of its children. A leaf's contribution
to the score is then a product with one factor per feature on its path: 1 or 0 if the feature is in the coalition,
otherwise its cover fraction. The Shapley value of such a product is the integral of a polynomial (Owen, 1972), which
Gauss-Legendre quadrature computes exactly with a few points.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wardsight import runtime
from wardsight.learners.ensemble import Ensemble
from wardsight.learners.task import as_matrix

# Number of (leaf, path step, sample) cells processed per batch.
_CELLS_PER_BATCH = 2**21


class Explainer:
    """Computes Shapley values from a model's root-to-leaf paths, stored as arrays indexed by leaf and step.

    Steps that split on the same feature share a *slot*, the index of the first such step.
    """

    def __init__(self, model: Ensemble, features: Sequence[str]):
        self.walker = model.walker
        self.features = tuple(features)
        leaves, paths = zip(*_iter_leaf_paths(model), strict=True)
        shape = (len(leaves), max(self.walker.depth, 1))
        node_features = model.nodes["feature"].to_pylist()
        self._splits, self._slots, self._slot_features = np.full((3, *shape), -1)
        self._goes_right = np.zeros(shape, bool)
        cover_fractions = np.ones(shape)
        for leaf, path in enumerate(paths):
            slot_by_feature = {}
            for step, (split, side, cover_fraction) in enumerate(path):
                slot = slot_by_feature.setdefault(node_features[split], step)
                (
                    self._splits[leaf, step],
                    self._slots[leaf, step],
                    self._goes_right[leaf, step],
                ) = (split, slot, side)
                self._slot_features[leaf, slot] = self.features.index(
                    node_features[split]
                )
                cover_fractions[leaf, slot] *= cover_fraction
        self._shares = np.maximum(cover_fractions, np.finfo(float).tiny)
        self._values = self.walker.values[list(leaves)] / (
            len(self.walker.roots) if self.walker.averages else 1
        )
        self.base_score = float(self._values @ cover_fractions.prod(axis=1))

    def contributions(self, spark: SparkSession) -> Column:
        """Return an array column with one Shapley value per feature, reading the feature columns by name."""
        runtime.ship_package(spark)

        def explain_batch(*columns: pa.Array) -> pa.Array:
            matrix = as_matrix(columns)
            stride = max(_CELLS_PER_BATCH // self._shares.size, 1)
            values = np.vstack(
                [
                    self._explain(matrix[:, i : i + stride])
                    for i in range(0, matrix.shape[1], stride)
                ]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(values) + 1) * len(self.features), values.ravel()
            )

        return F.arrow_udf(explain_batch, "array<double>")(*self.features)

    def _explain(self, matrix: np.ndarray) -> np.ndarray:
        """Return Shapley values with shape (sample, feature)."""
        follows = self._follows(matrix)
        points, weights = np.polynomial.legendre.leggauss(
            (self._shares.shape[1] + 1) // 2
        )
        points = (points + 1) / 2
        fractions = self._shares[..., None]
        # Expected factor of each slot for samples on and off the path, when each feature is in the coalition
        # with probability ``points``.
        on_path = fractions * (1 - points) + points
        off_path = fractions * (1 - points)
        log_products = (
            np.log(on_path / off_path).transpose(0, 2, 1) @ follows
            + np.log(off_path).sum(axis=1)[..., None]
        )
        products = (
            np.exp(log_products) * (self._values[:, None] * weights / 2)[..., None]
        )
        by_slot = np.where(
            follows,
            ((1 - fractions) / on_path) @ products,
            (-fractions / off_path) @ products,
        )
        feature_mask = self._slot_features.reshape(-1, 1) == np.arange(
            len(self.features)
        )
        return by_slot.reshape(len(feature_mask), -1).T @ feature_mask + 0.0

    def _follows(self, matrix: np.ndarray) -> np.ndarray:
        """Return a (leaf, slot, sample) mask: whether the sample follows the path at all of the slot's splits."""
        walker = self.walker
        follows = np.ones((*self._shares.shape, matrix.shape[1]), bool)
        views = np.array(
            [
                view.prepare(matrix[self.features.index(view.feature)])
                for view in walker.views
            ]
        )
        for step in range(walker.depth):
            leaves = np.flatnonzero(self._splits[:, step] >= 0)
            splits = self._splits[leaves, step]
            goes_right = (
                views[walker.view_of[splits]] >= walker.thresholds[splits, None]
            )
            follows[leaves, self._slots[leaves, step]] &= (
                goes_right == self._goes_right[leaves, step, None]
            )
        return follows


def _iter_leaf_paths(model: Ensemble) -> Iterator[tuple[int, tuple]]:
    """Yield each leaf with its path from the root, as (split node, side taken, cover fraction) tuples."""
    children = model.walker.children.tolist()
    covers = model.nodes["cover"].to_pylist()
    stack = [(root, ()) for root in model.walker.roots.tolist()]
    while stack:
        node, path = stack.pop()
        if children[node][0] == node:
            yield node, path
            continue
        child_covers = [covers[child] for child in children[node]]
        for side, child in enumerate(children[node]):
            cover_fraction = (
                child_covers[side] / sum(child_covers) if min(child_covers) > 0 else 0.5
            )
            stack.append((child, (*path, (node, side, cover_fraction))))
