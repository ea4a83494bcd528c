"""Refit the leaf values of a boosted model on new data while keeping its splits."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from wardsight.learners import passes
from wardsight.learners.additive import Block, Learner, Sums
from wardsight.learners.ensemble import Ensemble
from wardsight.learners.objective import Objective
from wardsight.learners.task import LearningTask
from wardsight.learners.walker import TreeWalker


def refit_leaves(
    model: Ensemble, df: DataFrame, id_column: str, label: str, objective: Objective
) -> tuple[Ensemble, np.ndarray]:
    """Return the model with recomputed leaf values and covers, and the row count of each node.

    Rows are assigned to leaves once. Each tree then needs its own pass, because its gradients depend
    on the refitted values of the preceding trees.
    """
    walker = model.walker
    node_count = model.nodes.num_rows
    tree_starts = np.flatnonzero(np.diff(model.nodes["tree_no"].to_numpy(), prepend=-1))
    tree_sizes = np.diff(tree_starts, append=node_count)
    encode = partial(
        _leaf_codes, walker, tree_starts, np.min_scalar_type(tree_sizes.max())
    )
    task = LearningTask(id_column, label, walker.features)
    [steps] = passes.train(df, task, encode, [LeafRefitLearner(objective, tree_sizes)])

    row_counts = np.zeros(node_count, np.int64)
    sums = np.zeros(node_count, np.complex128)
    if steps:
        row_counts, sums = map(np.concatenate, zip(*steps, strict=True))
    leaf_values = objective.leaf_values(sums) + 0.0
    cover = sums.imag.copy()
    # Propagate row counts and covers from the leaves up to the split nodes.
    split_nodes = np.flatnonzero(model.nodes["left_no"].to_numpy() != -1)
    for _ in range(walker.depth):
        for totals in (row_counts, cover):
            totals[split_nodes] = totals[walker.children[split_nodes]].sum(axis=1)
    return model.with_columns(leaf_value=leaf_values, cover=cover), row_counts


def _leaf_codes(
    walker: TreeWalker, starts: np.ndarray, code_type: np.dtype, matrix: np.ndarray
) -> np.ndarray:
    return np.hstack(
        [
            (leaves - starts[:, None]).astype(code_type)
            for leaves in walker.leaves(matrix)
        ]
    )


class LeafRefitLearner(Learner):
    """Refits leaves from per-tree leaf indices. Each step returns one tree's row counts and derivative sums."""

    reads_codes_in_turn = True

    def __init__(self, objective: Objective, tree_sizes: np.ndarray):
        self.objective, self.sizes = objective, tree_sizes
        self.tree_no = 0
        self.recent_values: dict[int, np.ndarray] = {}

    def measure(self, block: Block, margins: np.ndarray) -> Sums:
        leaves = block.codes[self.tree_no - block.first_code]
        tree_size = self.sizes[self.tree_no]
        sums = np.zeros(tree_size, np.complex128)
        np.add.at(sums, leaves, self.objective.derivatives(block.labels, margins[0]))
        return np.bincount(leaves, minlength=tree_size), sums

    def advance(self, sums: Sums) -> Sums:
        self.recent_values[self.tree_no] = self.objective.leaf_values(sums[1])
        self.tree_no += 1
        self.finished = self.tree_no == len(self.sizes)
        return sums

    def replay(self, block: Block) -> np.ndarray:
        deltas = (
            values.take(block.codes[tree - block.first_code])
            for tree, values in self.recent_values.items()
        )
        return sum(deltas, np.zeros((1, len(block.labels))))

    def forget(self) -> None:
        self.recent_values = {}
