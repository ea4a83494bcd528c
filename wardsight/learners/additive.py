"""The learner interface and row block format used by the `passes` training loop."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import Self

import numpy as np

type Sums = tuple[np.ndarray, ...]


@dataclass
class Block:
    """A batch of a few thousand training rows, stored one per column of ``codes``.

    ``draws`` holds random bits derived deterministically from each row's id. If the block contains only a slice
    of each row's codes, ``first_code`` is the offset of that slice.
    """

    codes: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    draws: np.ndarray
    first_code: int = 0
    _outside: dict[int, Self] = field(default_factory=dict, repr=False)

    def outside(self, fold: int) -> Self:
        """Return a cached block of the rows that are not in ``fold``."""
        if fold not in self._outside:
            train_mask = self.folds != fold
            codes = self.codes.compress(train_mask, axis=1)
            self._outside[fold] = Block(
                codes,
                self.labels[train_mask],
                self.folds[train_mask],
                self.draws[train_mask],
            )
        return self._outside[fold]


class Learner(ABC):
    """Training state for one or more additive models. A model's margin for a row is the sum of its steps.

    Margins are matrices indexed by model and row. They are stored with the blocks but only updated periodically.
    Between updates, the learner buffers its recent steps and tasks replay them. If replay cost does not grow with
    each step, ``replay_grows`` is false and margins are never stored. If the n-th pass needs only each row's n-th
    code, ``reads_codes_in_turn`` is true and passes skip reading most of the other codes.
    """

    finished = False
    model_count = 1
    replay_grows = True
    reads_codes_in_turn = False

    @abstractmethod
    def measure(self, block: Block, margins: np.ndarray) -> Sums:
        """Compute the statistics needed for the next step as partial aggregates that can be summed across blocks."""

    @abstractmethod
    def advance(self, sums: Sums) -> object | None:
        """Update the learner from the statistics aggregated over all rows and return the completed step, if any."""

    @abstractmethod
    def replay(self, block: Block) -> np.ndarray:
        """Return the contribution of the buffered steps to each row's margin."""

    @abstractmethod
    def forget(self) -> None:
        """Clear the buffered steps once they have been applied to the stored margins."""


class HoldoutLearner(Learner):
    """Trains a learner with one fold held out and evaluates it on that fold after every step.

    Each of its own steps is a pair of the model size and the confusion counts, indexed by model, true label and
    predicted label.
    """

    def __init__(self, learner: Learner, fold: int):
        self.learner = learner
        self.fold = fold
        self.size = 0
        self.model_count = learner.model_count
        self.replay_grows = learner.replay_grows

    def measure(self, block: Block, margins: np.ndarray) -> Sums:
        is_holdout = block.folds == self.fold
        flat_indices = (
            4 * np.arange(self.model_count)[:, None]
            + 2 * block.labels[is_holdout]
            + (margins[:, is_holdout] > 0)
        )
        confusion = np.bincount(
            flat_indices.ravel(), minlength=4 * self.model_count
        ).reshape(-1, 2, 2)
        if self.learner.finished:
            return (confusion,)
        return (
            confusion,
            *self.learner.measure(
                block.outside(self.fold), margins.compress(~is_holdout, axis=1)
            ),
        )

    def advance(self, sums: Sums) -> tuple[int, np.ndarray]:
        confusion, *statistics = sums
        evaluation = self.size, confusion
        # Run one extra pass after the wrapped learner finishes to evaluate the final model.
        self.finished = self.learner.finished
        if not self.finished and self.learner.advance(tuple(statistics)) is not None:
            self.size += 1
        return evaluation

    def replay(self, block: Block) -> np.ndarray:
        return self.learner.replay(block)

    def forget(self) -> None:
        self.learner.forget()
