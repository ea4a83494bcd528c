"""Gradient-boosted trees with clipped second-order leaf values.

Spark ML's boosted trees use first-order updates and cannot clip them. Here each pass aggregates gradient histograms
over all rows and grows the current tree by one level. A new tree starts only after the previous one is
complete, so all its splits, gains, covers and leaf values are computed from its own gradients.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame

from wardsight.learners import passes, validation
from wardsight.learners.additive import Block, Learner, Sums
from wardsight.learners.binning import Binning
from wardsight.learners.ensemble import Ensemble, Node
from wardsight.learners.objective import Objective
from wardsight.learners.splits import MAX_CATEGORIES, find_best_splits
from wardsight.learners.task import LearningTask
from wardsight.learners.validation import Trial

MIN_GAIN = 1e-6

# Derivatives are quantized to multiples of this step. Hundreds of millions of them can then be summed exactly as
# doubles, so the trees do not depend on how the rows are partitioned.
DERIVATIVE_STEP = 2.0**-26

# Number of (row, model) pairs processed per batch, chosen so that the arrays fit in the CPU cache.
PAIRS_PER_BATCH = 32_768

_SPLIT_FIELDS = {
    "feature": "u2",
    "last_left": "u2",
    "right_categories": "i8",
    "missing_right": "?",
    "gain": "f8",
}
_OTHER_FIELDS = {
    "tree_no": "i4",
    "model": "u2",
    "left_child": "i4",
    "value": "f8",
    "cover": "f8",
}
_NODE_DTYPE = np.dtype(
    [*(_SPLIT_FIELDS | _OTHER_FIELDS).items(), ("is_root", "?"), ("is_open", "?")]
)


class SharedTreeParams(NamedTuple):
    """Hyperparameters that must match for models to be trained together in the same arrays."""

    trees: int
    max_depth: int
    subsample: float
    min_leaf_cover: float
    bins: int
    seed: int


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters of a gradient-boosted model.

    ``leaf_cap`` clips a leaf's Newton step before the learning rate is applied; None disables clipping. Each feature
    is discretized into at most ``bins`` bins of roughly equal weight, whose edges are the candidate splits.
    """

    kind: ClassVar[str] = "boosting"

    trees: int = 200
    max_depth: int = 6
    learning_rate: float = 0.05
    positive_weight: float = 8
    leaf_cap: float | None = 2
    subsample: float = 1.0
    l2_penalty: float = 1.0
    min_leaf_cover: float = 1.0
    bins: int = 256
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                self.trees,
                self.max_depth,
                self.l2_penalty,
                self.min_leaf_cover,
                self.subsample,
            )
            <= 0
        ):
            raise ValueError(
                "trees, max_depth, l2_penalty, min_leaf_cover and subsample must be positive."
            )
        if not 2 <= self.bins < 2**16:
            raise ValueError("bins must be from 2 to 65,535.")

    @property
    def objective(self) -> Objective:
        """The training objective to minimize."""
        leaf_cap = math.inf if self.leaf_cap is None else self.leaf_cap
        return Objective(
            self.learning_rate, self.positive_weight, leaf_cap, self.l2_penalty
        )

    @property
    def shape(self) -> SharedTreeParams:
        """The hyperparameters that are not part of the objective."""
        return SharedTreeParams(
            self.trees,
            self.max_depth,
            self.subsample,
            self.min_leaf_cover,
            self.bins,
            self.seed,
        )

    def fit(self, df: DataFrame, task: LearningTask) -> Ensemble:
        """Train a model on ``df``. Each split learns a default direction for nulls."""
        binning = self._binning(df, task)
        [trees] = passes.train(
            df,
            task,
            binning.encode,
            [BoostingLearner(task, self.shape, [self.objective])],
        )
        return Ensemble.from_nodes(
            self.kind,
            (node for tree in trees for node in _export_tree(tree, task, binning)),
        )

    @staticmethod
    def cross_validate(
        candidates: Sequence[Self], df: DataFrame, task: LearningTask, num_folds: int
    ) -> DataFrame:
        """Return confusion counts per ``candidate`` and held-out ``fold``, using the first candidate's bins for all."""
        max_trees = max(candidate.trees for candidate in candidates)
        trials = [
            Trial(replace(c, trees=max_trees).shape, c.objective, c.trees)
            for c in candidates
        ]
        encode = candidates[0]._binning(df, task).encode
        return validation.cross_validate_additive(
            trials, partial(BoostingLearner, task), df, task, encode, num_folds
        )

    def _binning(self, df: DataFrame, task: LearningTask) -> Binning:
        if max(task.categories.values(), default=0) > (
            max_categories := min(self.bins, MAX_CATEGORIES)
        ):
            raise ValueError(
                f"A categorical feature may have at most {max_categories} codes."
            )
        weight_sql = f"IF(`{task.label}` = 1, {max(round(self.positive_weight), 1)}, 1)"
        return Binning.fit(df, task.features, self.bins, task.categories, weight_sql)


class BoostingLearner(Learner):
    """Trains one model per objective, storing the recently completed and in-progress trees in one node array.

    A split's children are adjacent in the array, and a leaf is its own left child. An open node is a leaf that the
    next pass may split. Each step returned by `advance` contains the nodes of the trees completed in that pass.
    """

    def __init__(
        self,
        task: LearningTask,
        tree_params: SharedTreeParams,
        objectives: Sequence[Objective],
    ):
        self.shape = tree_params
        self.model_count = len(objectives)
        self.objectives = Objective(*np.array(objectives, np.float64).T)
        self.unordered = {
            i: task.categories[name]
            for i, name in enumerate(task.features)
            if name in task.categories
        }
        self.nodes = np.zeros(0, _NODE_DTYPE)
        self.completed = 0
        self._plant()

    def measure(self, block: Block, margins: np.ndarray) -> Sums:
        """Compute gradient and hessian histograms, indexed by feature, open node and bin code."""
        codes, labels = block.codes, block.labels
        if self.shape.subsample < 1:
            sample_idx = np.flatnonzero(self._drawn(block.draws))
            codes, labels, margins = (
                array.take(sample_idx, axis=-1) for array in (codes, labels, margins)
            )
        is_open = self.nodes["is_open"]
        num_codes = self.shape.bins + 1
        # Rows in closed leaves are accumulated in a dummy node, which is cheaper than filtering them out.
        node_offsets = is_open * is_open.cumsum() * num_codes
        histograms = np.zeros((len(codes), 1 + is_open.sum(), num_codes), np.complex128)
        for model_ids, node_ids in self._descend(
            codes, self.nodes["tree_no"] == self.completed, self.depth
        ):
            grad_hess = (
                self.objectives.of(model_ids[:, None])
                .derivatives(labels, margins[model_ids])
                .view(np.float64)
            )
            derivatives = (
                (np.rint(grad_hess / DERIVATIVE_STEP) * DERIVATIVE_STEP)
                .view(np.complex128)
                .ravel()
            )
            row_offsets = node_offsets.take(node_ids)
            for histogram, feature_codes in zip(histograms, codes, strict=True):
                np.add.at(
                    histogram.reshape(-1),
                    (row_offsets + feature_codes).ravel(),
                    derivatives,
                )
        return (histograms[:, 1:],)

    def advance(self, sums: Sums) -> np.ndarray | None:
        self.depth += 1
        self._split(*sums)
        if self.nodes["is_open"].any():
            return None
        trees = _extract_trees(self.nodes, self.nodes["tree_no"] == self.completed)
        self.completed += 1
        self.finished = self.completed == self.shape.trees
        if not self.finished:
            self._plant()
        return trees

    def replay(self, block: Block) -> np.ndarray:
        margin_deltas = np.zeros((self.model_count, len(block.labels)))
        values = self.nodes["value"].copy()
        for models, leaves in self._descend(
            block.codes, self.nodes["tree_no"] < self.completed, self.shape.max_depth
        ):
            margin_deltas[models[0] : models[-1] + 1] += values.take(leaves)
        return margin_deltas

    def forget(self) -> None:
        self.nodes = _extract_trees(self.nodes, self.nodes["tree_no"] == self.completed)

    def _descend(
        self, codes: np.ndarray, mask: np.ndarray, levels: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse each tree selected by the node ``mask``, in batches of models.

        Yields the model indices of each batch and, per model and row, the node reached after ``levels`` levels.
        """
        row_idx = np.arange(codes.shape[1])
        features = self.nodes["feature"].astype(np.intp)
        left_child = self.nodes["left_child"].astype(np.intp)
        offsets = features * len(row_idx)
        goes_right = self._goes_right()
        batch_size = max(PAIRS_PER_BATCH // max(len(row_idx), 1), 1)
        model_batches = np.split(
            np.arange(self.model_count), range(batch_size, self.model_count, batch_size)
        )
        for roots in np.flatnonzero(self.nodes["is_root"] & mask).reshape(
            -1, self.model_count
        ):
            for model_ids in model_batches:
                node = roots[model_ids, None]
                for level in range(levels):
                    code = (
                        codes.take(offsets.take(node) + row_idx)
                        if level
                        else codes[features[roots[model_ids]]]
                    )
                    node = left_child.take(node) + goes_right.take(
                        node * goes_right.shape[1] + code
                    )
                yield model_ids, np.broadcast_to(node, (len(model_ids), len(row_idx)))

    def _goes_right(self) -> np.ndarray:
        """Build a lookup table, indexed by node and bin code, of whether a row goes to the right child."""
        lookup = (
            np.arange(self.shape.bins + 1, dtype=np.uint16)
            > self.nodes["last_left"][:, None]
        )
        for feature_idx, num_codes in self.unordered.items():
            mask = self.nodes["feature"] == feature_idx
            lookup[mask, :num_codes] = (
                self.nodes["right_categories"][mask, None] >> np.arange(num_codes) & 1
            )
        lookup[:, -1] = self.nodes["missing_right"]
        return lookup

    def _drawn(self, row_hashes: np.ndarray) -> np.ndarray:
        """Return the current tree's subsample mask. Multiplicative hashing keeps it stable across passes and retries."""
        [multiplier] = np.random.SeedSequence(
            [self.shape.seed, self.completed]
        ).generate_state(1)
        return row_hashes * (multiplier | 1) < np.uint32(self.shape.subsample * 2**32)

    def _append_leaves(self, model_ids: np.ndarray) -> np.ndarray:
        leaves = np.zeros(len(model_ids), _NODE_DTYPE)
        leaves["tree_no"], leaves["model"], leaves["last_left"] = (
            self.completed,
            model_ids,
            self.shape.bins,
        )
        leaves["left_child"] = len(self.nodes) + np.arange(len(leaves))
        self.nodes = np.concatenate([self.nodes, leaves])
        return leaves["left_child"]

    def _plant(self) -> None:
        roots, self.depth = self._append_leaves(np.arange(self.model_count)), 0
        self.nodes["is_root"][roots] = self.nodes["is_open"][roots] = True

    def _weigh(self, leaves: np.ndarray, sums: np.ndarray) -> None:
        self.nodes["value"][leaves] = self.objectives.of(
            self.nodes["model"][leaves]
        ).leaf_values(sums)
        self.nodes["cover"][leaves] = sums.imag

    def _split(self, histograms: np.ndarray) -> None:
        """Apply the best split, if any, to each open node and mark the children that can be split further as open."""
        parents = np.flatnonzero(self.nodes["is_open"])
        objective = self.objectives.of(self.nodes["model"][parents])
        splits = find_best_splits(
            histograms, objective, self.shape.min_leaf_cover, self.unordered
        )
        self._weigh(parents, splits.total)
        self.nodes["is_open"] = False

        should_split = splits.gain > MIN_GAIN
        parents = parents[should_split]
        children = self._append_leaves(self.nodes["model"][parents].repeat(2))
        self.nodes["left_child"][parents], self.nodes["value"][parents] = (
            children[::2],
            0,
        )
        for field in _SPLIT_FIELDS:
            self.nodes[field][parents] = getattr(splits, field)[should_split]
        child_sums = np.column_stack([splits.left, splits.total - splits.left])[
            should_split
        ].ravel()
        self._weigh(children, child_sums)
        if self.depth < self.shape.max_depth:
            self.nodes["is_open"][children] = (
                child_sums.imag >= 2 * self.shape.min_leaf_cover
            )


def _extract_trees(nodes: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the nodes selected by ``mask``, which must cover whole trees, with child pointers reindexed."""
    extracted = nodes.compress(mask)
    extracted["left_child"] = (mask.cumsum() - 1)[extracted["left_child"]]
    return extracted


def _export_tree(
    tree: np.ndarray, task: LearningTask, binning: Binning
) -> Iterator[Node]:
    """Yield the nodes of a completed tree, converting bin codes back to feature values."""
    for node_no, fields in enumerate(tree.tolist()):
        (
            feature_idx,
            last_left,
            right_categories,
            missing_right,
            gain,
            tree_no,
            _,
            left_no,
            value,
            cover,
            *_,
        ) = fields
        if left_no == node_no:
            yield Node(tree_no, node_no, leaf_value=value, cover=cover)
            continue
        feature = task.features[feature_idx]
        split = Node(
            tree_no,
            node_no,
            feature,
            0.0,
            left_no,
            left_no + 1,
            not missing_right,
            gain=gain,
            cover=cover,
        )
        if feature in task.categories:
            yield split._replace(right_categories=right_categories)
        else:
            # A split past the last threshold separates nulls from all non-null values.
            thresholds = binning.thresholds[feature_idx]
            yield split._replace(
                threshold=(
                    thresholds[last_left]
                    if last_left < len(thresholds)
                    else sys.float_info.max
                )
            )
