"""A single random forest tree, grown level by level in `passes` from histograms of its bootstrap sample.

A row's bootstrap count is derived from its id, so no state is stored per row and tree, and task retries are
deterministic. The counts are integers, so they sum exactly and the tree does not depend on partitioning.
"""

import math
from collections.abc import Sequence

import numpy as np

from wardsight.learners.additive import Block, Learner, Sums
from wardsight.learners.binning import Binning
from wardsight.learners.ensemble import Node
from wardsight.learners.task import LearningTask

# Lookup table that maps 16 random bits to a Poisson(1)-distributed bootstrap count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_BOOTSTRAP_COUNTS = _POISSON_CDF.searchsorted(
    (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)

_NODE_DTYPE = np.dtype(
    [("feature", np.intp), ("last_left", np.intp), ("left_child", np.intp)]
)


class BaggedTree(Learner):
    """Training state for a decision tree that splits on Gini impurity.

    Each step lists the nodes it finalizes. Split nodes, like leaves, store their weighted fraction of positives.

    Nodes are numbered breadth-first, and those from ``first_open`` onward can still be split. A row is routed to a
    node's ``left_child``, or to ``left_child + 1`` if its bin code exceeds ``last_left``. Leaves point to themselves.
    """

    replay_grows = False

    def __init__(
        self,
        task: LearningTask,
        binning: Binning,
        class_weights: Sequence[float],
        max_depth: int,
        features_tried: int,
        seed: int,
        tree_no: int,
    ):
        self.task = task
        self.thresholds = binning.thresholds
        self.bins = binning.missing_code
        self.class_weights = np.array(class_weights, np.float64)
        self.max_depth = max_depth
        self.features_tried = features_tried
        self.tree_no = tree_no
        self.random = np.random.default_rng([seed % 2**64, tree_no])
        self.multipliers = self.random.integers(2**32, size=2, dtype=np.uint32) | 1
        self.nodes = np.zeros(0, _NODE_DTYPE)
        self.depth = 0
        self._open(1)

    def replay(self, block: Block) -> np.ndarray:
        """Return empty margins, since bagged trees are trained independently."""
        return np.zeros((1, 0))

    def forget(self) -> None:
        """Do nothing, since bagged trees have no stored margins to apply steps to."""

    def times_drawn(self, random_bits: np.ndarray) -> np.ndarray:
        """Return the number of times each row occurs in this tree's bootstrap sample."""
        hashed = random_bits * self.multipliers[0]
        return _BOOTSTRAP_COUNTS.take(
            ((hashed ^ (hashed >> 15)) * self.multipliers[1]) >> 16
        )

    def measure(self, block: Block, margins: np.ndarray) -> Sums:
        """Count sampled rows by candidate feature, open node, bin code and class."""
        sample_counts = self.times_drawn(block.draws)
        sampled_rows = np.flatnonzero(sample_counts > 0)
        weights = sample_counts.take(sampled_rows).astype(np.float64)
        codes = block.codes.ravel()

        # A row's offset is the start of its node in a flattened (node, bin) table; adding a bin code gives the index.
        def to_flat_indices(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            return offsets + codes.take(
                (features * len(sample_counts)).repeat(self.bins).take(offsets)
                + sampled_rows
            )

        goes_right = np.arange(self.bins) > self.nodes["last_left"][:, None]
        child_offsets = (self.nodes["left_child"][:, None] + goes_right) * self.bins
        offsets, table_size = np.zeros(1, np.intp), child_offsets.size
        for _ in range(self.depth):
            offsets = child_offsets.take(
                to_flat_indices(self.nodes["feature"], offsets)
            )
        offsets = offsets + block.labels.take(sampled_rows) * np.intp(table_size)
        # Count rows in finalized leaves too and discard those counts; this is cheaper than filtering the rows first.
        counts = np.stack(
            [
                np.bincount(
                    to_flat_indices(np.tile(features, 2), offsets),
                    weights,
                    2 * table_size,
                )
                for features in self.tried
            ]
        )
        return (
            counts.reshape(len(counts), 2, -1, self.bins)[
                :, :, self.first_open :
            ].transpose(0, 2, 3, 1),
        )

    def advance(self, sums: Sums) -> list[Node]:
        left = sums[0].swapaxes(0, 1).cumsum(axis=2)
        right = left[:, :, -1:] - left
        finalized = []
        children = []
        first_child = len(self.nodes)
        for i, gains in enumerate(self._gains(left, right)):
            node = self._leaf(self.first_open + i, left[i, 0, -1])
            candidate_index, split_bin = best = np.unravel_index(
                gains.argmax(), gains.shape
            )
            if gains[best] > 0 and self.depth < self.max_depth:
                feature = self.tried[candidate_index, node.node_no]
                node = self._split(
                    node,
                    feature,
                    split_bin,
                    first_child + len(children),
                    float(gains[best]),
                )
                children += [
                    self._leaf(node.left_no, left[i][best]),
                    self._leaf(node.right_no, right[i][best]),
                ]
            finalized.append(node)
        self.depth += 1
        self.finished = self.depth >= self.max_depth or not children
        if self.finished:
            return finalized + children
        self._open(len(children))
        return finalized

    def _open(self, num_nodes: int) -> None:
        """Append the next level's leaves and sample a random subset of candidate features for each."""
        self.first_open, leaves = len(self.nodes), np.zeros(num_nodes, _NODE_DTYPE)
        leaves["last_left"], leaves["left_child"] = (
            self.bins,
            self.first_open + np.arange(num_nodes),
        )
        self.nodes = np.concatenate([self.nodes, leaves])
        shuffled_features = self.random.random(
            (len(self.task.features), num_nodes)
        ).argsort(axis=0)
        self.tried = np.pad(
            shuffled_features[: self.features_tried], ((0, 0), (self.first_open, 0))
        )

    def _gains(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the weighted Gini impurity decrease in a form that is exactly 0 for equal class proportions."""
        contrast = (
            left[..., 1] * right[..., 0] - left[..., 0] * right[..., 1]
        ) * self.class_weights.prod()
        left_cover = left @ self.class_weights
        right_cover = right @ self.class_weights
        denominator = left_cover * right_cover * (left_cover + right_cover)
        return 2 * contrast**2 / np.where(denominator > 0, denominator, 1)

    def _leaf(self, node_no: int, class_counts: np.ndarray) -> Node:
        negatives, positives = (class_counts * self.class_weights).tolist()
        cover = negatives + positives
        return Node(
            self.tree_no, node_no, leaf_value=positives / (cover or 1), cover=cover
        )

    def _split(
        self, leaf: Node, feature: int, split_bin: int, left_no: int, gain: float
    ) -> Node:
        self.nodes[leaf.node_no] = feature, split_bin, left_no
        feature_name = self.task.features[feature]
        threshold = float(self.thresholds[feature][split_bin])
        return leaf._replace(
            feature=feature_name,
            threshold=threshold,
            left_no=left_no,
            right_no=left_no + 1,
            missing_left=self.task.fill(feature_name) < threshold,
            gain=gain,
        )
