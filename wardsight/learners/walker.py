"""Vectorized traversal of all trees in a model for a batch of rows.

As nested CASE expressions, a few hundred trees would far exceed what Spark can compile. Tasks traverse
them with numpy instead, one Arrow batch at a time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

# Number of (row, tree) pairs traversed per batch, chosen so that the arrays fit in the CPU cache.
_PAIRS_PER_BATCH = 32_768


class _FeatureView(NamedTuple):
    """The preprocessing a split applies to its feature. Splits with the same view share one copy of the values."""

    feature: str
    missing_left: bool
    right_categories: int | None

    def prepare(self, values: np.ndarray) -> np.ndarray:
        """Encode values for a threshold comparison: nulls become -inf or +inf, and categories become 0 or 1."""
        encoded = values
        if (mask := self.right_categories) is not None:
            encoded = np.isin(
                values, [code for code in range(mask.bit_length()) if mask >> code & 1]
            )
        return np.where(
            np.isnan(values), -np.inf if self.missing_left else np.inf, encoded
        )


class TreeWalker:
    """Traverses a node table, sorted by tree, using flat arrays indexed by each node's row position.

    Methods take a matrix with one row per entry in ``features`` and one column per sample.
    """

    def __init__(self, nodes: pa.Table, averages: bool):
        is_split = nodes["left_no"].to_numpy() != -1
        self.averages = averages
        self.boundary = 0.5 if averages else 0.0
        self.roots = np.flatnonzero(nodes["node_no"].to_numpy() == 0)
        self.children = _child_indices(nodes)
        if (self.children < 0).any() or len(self.roots) != len(
            nodes["tree_no"].unique()
        ):
            raise ValueError(
                "The model is incomplete: a tree lacks its root or the child of a split."
            )
        self.depth = self._measure_depth(is_split)
        self.values = nodes["leaf_value"].to_numpy()
        self.thresholds = np.where(
            nodes["right_categories"].is_null().to_numpy(),
            nodes["threshold"].to_numpy(),
            0.5,
        )

        splits = nodes.append_column(
            "place", pa.array(np.arange(nodes.num_rows))
        ).filter(is_split)
        by_view = splits.group_by(_FeatureView._fields, use_threads=False).aggregate(
            [("place", "list")]
        )
        self.views = [
            _FeatureView(**view)
            for view in by_view.select(_FeatureView._fields).to_pylist()
        ]
        self.view_of = np.zeros(nodes.num_rows, np.intp)
        for view_index, node_indices in enumerate(by_view["place_list"]):
            self.view_of[node_indices.values.to_numpy()] = view_index
        self.features = tuple(sorted({view.feature for view in self.views}))

    def leaves(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the indices of the leaves reached by each batch of samples, with shape (tree, sample)."""
        views = np.array(
            [
                view.prepare(matrix[self.features.index(view.feature)])
                for view in self.views
            ]
        )
        num_samples = matrix.shape[1]
        offsets = self.view_of * num_samples
        batch_size = max(_PAIRS_PER_BATCH // len(self.roots), 1)
        for start in range(0, max(num_samples, 1), batch_size):
            sample_indices = np.arange(start, min(start + batch_size, num_samples))
            node = np.repeat(self.roots[:, None], len(sample_indices), axis=1)
            for _ in range(self.depth):
                goes_right = views.take(
                    offsets.take(node) + sample_indices
                ) >= self.thresholds.take(node)
                node = self.children.take(2 * node + goes_right)
            yield node

    def running_scores(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative score after each tree, for each batch of samples."""
        for leaves in self.leaves(matrix):
            sums = self.values.take(leaves).cumsum(axis=0)
            yield sums / np.arange(1, len(sums) + 1)[:, None] if self.averages else sums

    def alerts_by_size(self, matrix: np.ndarray) -> np.ndarray:
        """Count the samples predicted positive after each tree."""
        return sum(
            (scores > self.boundary).sum(axis=1)
            for scores in self.running_scores(matrix)
        )

    def _measure_depth(self, is_split: np.ndarray) -> int:
        level = self.roots
        for depth in range(len(is_split)):
            level = np.unique(self.children[level[is_split[level]]])
            if not len(level):
                return depth
        raise ValueError("The model is malformed: a tree has a cycle.")


def _child_indices(nodes: pa.Table) -> np.ndarray:
    """Return each node's two child indices, -1 if missing. A leaf points to itself, so traversal stays there."""
    links = nodes.select(["tree_no", "node_no", "left_no", "right_no"]).to_pandas()
    index = pd.MultiIndex.from_frame(links[["tree_no", "node_no"]])
    by_side = [
        index.get_indexer(pd.MultiIndex.from_frame(links[["tree_no", side]]))
        for side in ("left_no", "right_no")
    ]
    return np.column_stack(
        [np.where(links.left_no == -1, links.index, children) for children in by_side]
    )
