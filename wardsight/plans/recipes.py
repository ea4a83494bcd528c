"""Standard sepsis model configurations and their hyperparameter search grids."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Self

from wardsight.learners.adaboost import AdaBoost
from wardsight.learners.boosting import Boosting
from wardsight.learners.forest import Forest
from wardsight.learners.task import LearningTask
from wardsight.learners.validation import Estimator, Grid
from wardsight.operators.rollup import Rollup
from wardsight.plans.preparation import RECENT_MEAN, RECENT_WEIGHTED_MEAN
from wardsight.schema import (
    AGE_GROUPS,
    COHORT_COLUMNS,
    FEATURES,
    LABEL_COL,
    MEASUREMENTS,
    PATIENT_COL,
    SIGNALS,
    filter_measurement_columns,
)

# For learners that cannot handle nulls, z-scores are filled with the training mean and cohort columns with a sentinel.
SEPSIS_TASK = LearningTask(
    PATIENT_COL,
    LABEL_COL,
    FEATURES,
    categories={"age_group": len(AGE_GROUPS)},
    fills=dict.fromkeys(COHORT_COLUMNS, -1.0),
)
SEPSIS_TASK_WITHOUT_STAY = replace(SEPSIS_TASK, features=(*SIGNALS, *COHORT_COLUMNS))


@dataclass(frozen=True)
class Recipe:
    """Configuration for training a model from charts: the estimator, rollup and feature set."""

    estimator: Estimator
    rollup: Rollup = RECENT_MEAN
    task: LearningTask = SEPSIS_TASK

    @property
    def signals(self) -> tuple[str, ...]:
        """The measurement columns in the feature set."""
        return filter_measurement_columns(self.task.features)

    def with_signals(self, signals: Iterable[str]) -> Self:
        """Return a copy that uses the given measurement columns. Names that are not measurements are ignored."""
        other_features = (
            name for name in self.task.features if name not in MEASUREMENTS
        )
        return replace(
            self,
            task=replace(
                self.task,
                features=(*filter_measurement_columns(signals), *other_features),
            ),
        )

    def with_last_lines(self, window_size: int) -> Self:
        """Return a copy that aggregates the last ``window_size`` lines of each chart, or all lines if it is 0."""
        return replace(self, rollup=replace(self.rollup, last_lines=window_size))


# Hyperparameters of the five standard models.
RECIPES = {
    "boosting": Recipe(
        Boosting(
            trees=200, max_depth=6, learning_rate=0.05, positive_weight=8, leaf_cap=2
        )
    ),
    "adaboost": Recipe(AdaBoost(rounds=170)),
    "forest": Recipe(Forest(trees=170, max_depth=7, class_weights="balanced")),
    "boosting_weighted": Recipe(
        Boosting(
            trees=150, max_depth=6, learning_rate=0.3, positive_weight=12, leaf_cap=None
        ),
        RECENT_WEIGHTED_MEAN,
    ),
    "adaboost_weighted": Recipe(
        AdaBoost(rounds=170), RECENT_WEIGHTED_MEAN, SEPSIS_TASK_WITHOUT_STAY
    ),
}

COMPARISON_RECIPES = (RECIPES["boosting"], RECIPES["adaboost"], RECIPES["forest"])

# Grid search values. Candidates are numbered in this order, with the last parameter varying fastest.
PARAM_GRIDS = {
    "boosting": Grid(
        # Each pass transfers the histograms of 486 models, so the search uses coarser bins than a single fit.
        replace(RECIPES["boosting"].estimator, bins=32),
        {
            "learning_rate": (0.1, 0.2, 0.3),
            "trees": (150, 170, 200),
            "leaf_cap": (1, 2),
            "positive_weight": (8, 10, 12),
            "max_depth": (3, 5, 7),
            "subsample": (0.5, 0.75, 1.0),
        },
    ),
    "adaboost": Grid(
        RECIPES["adaboost"].estimator,
        {"learning_rate": (0.5, 1.0, 2.0, 5.0), "rounds": (50, 100, 150, 170, 200)},
    ),
    "forest": Grid(
        RECIPES["forest"].estimator,
        {
            "trees": (100, 150, 170, 200),
            "max_depth": (3, 5, 7),
            "features_tried": ("sqrt", "log2"),
            "class_weights": ("balanced", "none"),
        },
    ),
}

# Unweighted and recency-weighted means, over the full stay and over its last ten lines.
ROLLUPS = (Rollup(0, "plain"), Rollup(0, "weighted"), RECENT_MEAN, RECENT_WEIGHTED_MEAN)
