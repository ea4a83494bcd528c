"""Brute-force reference implementations for verifying the learners."""

import math

import numpy as np
import pandas as pd
import pytest

from wardsight.learners.boosting import Boosting
from wardsight.learners.ensemble import Ensemble, Node


def group_nodes_by_tree(model: Ensemble) -> list[dict[int, Node]]:
    trees = {}
    for record in model.nodes.to_pylist():
        trees.setdefault(record["tree_no"], {})[record["node_no"]] = Node(**record)
    return list(trees.values())


def predict_leaf_ids(tree: dict[int, Node], samples: pd.DataFrame) -> np.ndarray:
    def find_leaf_id(sample: dict) -> int:
        node = tree[0]
        while node.left_no != -1:
            value = sample[node.feature]
            if math.isnan(value):
                go_left = node.missing_left
            elif node.right_categories is not None:
                go_left = not node.right_categories >> int(value) & 1
            else:
                go_left = value < node.threshold
            node = tree[node.left_no if go_left else node.right_no]
        return node.node_no

    return np.array([find_leaf_id(sample) for sample in samples.to_dict("records")])


def assert_leaves_are_newton_steps(
    model: Ensemble, samples: pd.DataFrame, params: Boosting, tolerance: float
) -> None:
    labels = samples.label.to_numpy()
    margins = np.zeros(len(samples))
    weights = np.where(labels == 1, params.positive_weight, 1)
    max_step = params.leaf_cap or math.inf
    for tree in group_nodes_by_tree(model):
        probs = 1 / (1 + np.exp(-margins))
        leaf_ids = predict_leaf_ids(tree, samples)
        gradients = weights * (probs - labels)
        hessians = weights * probs * (1 - probs)
        for leaf in (node for node in tree.values() if node.left_no == -1):
            mask = leaf_ids == leaf.node_no
            expected_value = params.learning_rate * np.clip(
                -gradients[mask].sum() / (hessians[mask].sum() + 1), -max_step, max_step
            )
            assert (leaf.leaf_value, leaf.cover) == pytest.approx(
                (expected_value, hessians[mask].sum()), rel=tolerance, abs=tolerance
            )
            margins[mask] += expected_value


def assert_splits_are_optimal(
    model: Ensemble, samples: pd.DataFrame, params: Boosting, features: tuple
) -> None:
    """Assert that gains and covers are correct, splits maximize gain, and no leaf above max depth could gain."""
    labels = samples.label.to_numpy()
    margins = np.zeros(len(samples))
    weights = np.where(labels == 1, params.positive_weight, 1)
    candidate_splits = [
        ((samples[name] <= threshold) | (samples[name].isna() & nulls_left)).to_numpy()
        for name in features
        for threshold in samples[name].dropna().unique()
        for nulls_left in (False, True)
    ]

    def node_score(mask: np.ndarray) -> float:
        gradient = gradients[mask].sum()
        hessian = hessians[mask].sum() + 1
        step = np.clip(-gradient / hessian, -params.leaf_cap, params.leaf_cap)
        return -2 * gradient * step - hessian * step**2

    def split_gain(mask: np.ndarray, left: np.ndarray) -> float:
        children = mask & left, mask & ~left
        return (
            sum(map(node_score, children)) - node_score(mask)
            if min(hessians[child].sum() for child in children) >= 1
            else 0
        )

    def check_subtree(
        tree: dict[int, Node], node: Node, mask: np.ndarray, depth: int
    ) -> None:
        best_gain = (
            max(split_gain(mask, left) for left in candidate_splits)
            if depth < params.max_depth
            else 0
        )
        assert (node.gain, node.cover) == pytest.approx(
            (best_gain, hessians[mask].sum()), rel=1e-5, abs=1e-5
        )
        if node.left_no != -1:
            values = samples[node.feature].to_numpy()
            left = np.where(
                np.isnan(values), node.missing_left, values < node.threshold
            )
            assert split_gain(mask, left) == pytest.approx(
                best_gain, rel=1e-5, abs=1e-5
            )
            check_subtree(tree, tree[node.left_no], mask & left, depth + 1)
            check_subtree(tree, tree[node.right_no], mask & ~left, depth + 1)
        margins[mask] += node.leaf_value

    for tree in group_nodes_by_tree(model):
        probs = 1 / (1 + np.exp(-margins))
        gradients, hessians = weights * (probs - labels), weights * probs * (1 - probs)
        check_subtree(tree, tree[0], np.ones(len(samples), bool), 0)
