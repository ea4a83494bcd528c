"""Binary Real AdaBoost with decision stumps (Friedman, Hastie and Tibshirani, 2000), which Spark ML lacks.

Each stump is fitted in a single pass that aggregates sample weights by feature, bin and class.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import ClassVar, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame

from wardsight.learners import passes, validation
from wardsight.learners.additive import Block, Learner, Sums
from wardsight.learners.binning import Binning
from wardsight.learners.ensemble import Ensemble, Node
from wardsight.learners.task import LearningTask
from wardsight.learners.validation import Trial
from wardsight.operators.columns import assign

MAX_BINS = 255
MIN_WEIGHT_FRACTION = 2.0**-52


class Stump(NamedTuple):
    """A single-split tree.

    Each side has a value (half the log-odds) and a cover (its fraction of the total weight). ``log_loss`` is the
    logarithm of the exponential loss after adding this stump.
    """

    feature: str
    threshold: float
    left_value: float
    right_value: float
    left_cover: float
    right_cover: float
    gain: float
    log_loss: float


@dataclass(frozen=True)
class AdaBoost:
    """AdaBoost estimator and its hyperparameters. ``learning_rate`` scales the exponent of each weight update."""

    kind: ClassVar[str] = "adaboost"

    rounds: int = 170
    learning_rate: float = 1.0

    def __post_init__(self):
        if min(self.rounds, self.learning_rate) <= 0:
            raise ValueError("rounds and learning_rate must be positive.")

    def stumps(self, df: DataFrame, task: LearningTask) -> list[Stump]:
        """Train on ``df`` and return the stumps, stopping early only on a perfect stump or if no split exists."""
        imputed_df, binning = _fill_and_bin(df, task)
        learner = AdaBoostLearner(task, binning, self.rounds, [self.learning_rate])
        [steps] = passes.train(imputed_df, task, binning.encode, [learner])
        return [step[0] for step in steps]

    def fit(self, df: DataFrame, task: LearningTask) -> Ensemble:
        """Train on ``df`` and return the stumps as an `Ensemble`."""
        trees = [
            _export_stump(tree_no, stump, task)
            for tree_no, stump in enumerate(self.stumps(df, task))
        ]
        return Ensemble.from_nodes(self.kind, chain.from_iterable(trees))

    @staticmethod
    def cross_validate(
        candidates: Sequence[Self], df: DataFrame, task: LearningTask, num_folds: int
    ) -> DataFrame:
        """Return confusion matrix counts per ``candidate`` and held-out ``fold``."""
        imputed_df, binning = _fill_and_bin(df, task)
        max_rounds = max(candidate.rounds for candidate in candidates)
        trials = [
            Trial(max_rounds, candidate.learning_rate, candidate.rounds)
            for candidate in candidates
        ]
        learner_factory = partial(AdaBoostLearner, task, binning)
        return validation.cross_validate_additive(
            trials, learner_factory, imputed_df, task, binning.encode, num_folds
        )


def _fill_and_bin(df: DataFrame, task: LearningTask) -> tuple[DataFrame, Binning]:
    imputed_df = assign(df, task.filled_features())
    return imputed_df, Binning.fit(imputed_df, task.features, MAX_BINS, categories={})


def _export_stump(tree_no: int, stump: Stump, task: LearningTask) -> Iterator[Node]:
    missing_left = task.fill(stump.feature) < stump.threshold
    yield Node(
        tree_no,
        0,
        stump.feature,
        stump.threshold,
        1,
        2,
        missing_left,
        gain=stump.gain,
        cover=1.0,
    )
    yield Node(tree_no, 1, leaf_value=stump.left_value, cover=stump.left_cover)
    yield Node(tree_no, 2, leaf_value=stump.right_value, cover=stump.right_cover)


class AdaBoostLearner(Learner):
    """Accumulates stumps into a lookup table by feature and bin, so replay cost does not grow with each round.

    Trains one model per learning rate, with a single bin lookup per row shared by all models. Each step maps
    model indices to their new stumps; models that stopped early are left unchanged.
    """

    replay_grows = False

    def __init__(
        self,
        task: LearningTask,
        binning: Binning,
        rounds: int,
        learning_rates: Sequence[float],
    ):
        self.features = task.features
        self.thresholds = binning.thresholds
        self.rounds = rounds
        self.rates = learning_rates
        self.model_count = len(learning_rates)
        self.values = np.zeros((len(task.features), MAX_BINS, len(learning_rates)))
        self.log_losses = [0.0] * len(learning_rates)
        self.growing = list(range(len(learning_rates)))
        self.count = 0

    def replay(self, block: Block) -> np.ndarray:
        margins = np.zeros((len(block.labels), self.model_count))
        for feature in np.flatnonzero(self.values.any(axis=(1, 2))):
            margins += self.values[feature].take(block.codes[feature], axis=0)
        return margins.T.copy()

    def forget(self) -> None:
        self.values = np.zeros_like(self.values)

    def measure(self, block: Block, margins: np.ndarray) -> Sums:
        """Return a weight histogram by feature, class and bin for each active model.

        Weights are normalized by the model's loss to prevent overflow at any learning rate.
        """
        errors = margins * (1.0 - 2 * block.labels)
        weights = [
            np.exp(self.rates[model] * errors[model] - self.log_losses[model])
            for model in self.growing
        ]
        class_offsets = block.labels.astype(np.intp) * MAX_BINS
        histograms = np.empty((len(weights), len(block.codes), 2 * MAX_BINS))
        for feature, codes in enumerate(block.codes):
            flat_indices = class_offsets + codes
            histograms[:, feature] = [
                np.bincount(flat_indices, row_weights, 2 * MAX_BINS)
                for row_weights in weights
            ]
        return tuple(histograms.reshape(len(weights), -1, 2, MAX_BINS))

    def advance(self, sums: Sums) -> dict[int, Stump] | None:
        model_histograms = list(zip(self.growing, sums, strict=True))
        stumps = {
            model: stump
            for model, weights in model_histograms
            if (stump := self._add_stump(model, weights))
        }
        self.count += 1
        self.finished = self.count == self.rounds or not self.growing
        return stumps or None

    def _add_stump(self, model: int, weights: np.ndarray) -> Stump | None:
        """Add the best stump to a model. Stop the model early if no split exists or the stump is perfect."""
        learning_rate = self.rates[model]
        weights = weights / (weights[0].sum() or 1)
        # Sum each side separately: subtracting from the total would leave rounding error for an absent class.
        side_weights = np.stack(
            [
                weights.cumsum(axis=2)[..., :-1],
                weights[..., ::-1].cumsum(axis=2)[..., -2::-1],
            ]
        )
        covers = side_weights.sum(axis=2)
        valid_splits = (covers > 0).all(axis=0)
        if not valid_splits.any():
            self.growing.remove(model)
            return None
        impurity = (
            2
            * side_weights[:, :, 0]
            * side_weights[:, :, 1]
            / np.where(covers > 0, covers, 1)
        ).sum(axis=0)
        feature, split_bin = np.unravel_index(
            np.where(valid_splits, impurity, np.inf).argmin(), impurity.shape
        )

        split_weights = side_weights[:, feature, :, split_bin]
        cover = covers[:, feature, split_bin]
        class_probs = np.maximum(split_weights / cover[:, None], MIN_WEIGHT_FRACTION)
        leaf_values = np.log(class_probs[:, 1] / class_probs[:, 0]) / 2
        self.values[feature, :, model] += np.where(
            np.arange(MAX_BINS) <= split_bin, *leaf_values
        )
        log_loss_delta = math.log(
            (
                split_weights * np.exp(learning_rate * np.outer(leaf_values, (1, -1)))
            ).sum()
        )
        # A stump cannot increase the loss at learning rates up to 2, so any increase is rounding error.
        self.log_losses[model] += (
            min(log_loss_delta, 0.0) if learning_rate <= 2 else log_loss_delta
        )
        if not split_weights.min(axis=1).any():
            self.growing.remove(model)

        gain = max(
            2 * split_weights.sum(axis=0).prod() - impurity[feature, split_bin], 0.0
        )
        threshold = float(self.thresholds[feature][split_bin])
        log_loss = self.log_losses[model]
        return Stump(
            self.features[feature],
            threshold,
            *leaf_values.tolist(),
            *cover.tolist(),
            float(gain),
            log_loss,
        )
