"""Cross-validated grid search."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import ClassVar, NamedTuple, Protocol, Self

from pyspark.sql import DataFrame

from wardsight import runtime, schema
from wardsight.learners import passes
from wardsight.learners.additive import HoldoutLearner, Learner
from wardsight.learners.ensemble import Ensemble
from wardsight.learners.task import LearningTask
from wardsight.operators import metrics
from wardsight.operators.columns import aggregate, assign
from wardsight.operators.ranking import add_rank

FOLD_CONFUSION_SCHEMA = schema.build_schema(
    candidate=schema.INT,
    fold=schema.INT,
    **dict.fromkeys(metrics.CONFUSION_CELLS, schema.LONG),
)

_SETTING_TYPES = {int: schema.INT, float: schema.DOUBLE, str: schema.TEXT}


class Estimator(Protocol):
    """A learner's hyperparameters, implemented as a frozen dataclass."""

    kind: ClassVar[str]

    def fit(self, df: DataFrame, task: LearningTask) -> Ensemble:
        """Train a model on ``df``."""

    @staticmethod
    def cross_validate(
        candidates: Sequence[Self], df: DataFrame, task: LearningTask, num_folds: int
    ) -> DataFrame:
        """Return confusion counts per candidate and fold, with schema `FOLD_CONFUSION_SCHEMA`.

        ``df`` must have a ``fold`` column. The ``candidate`` column is an index into ``candidates``.
        """


@dataclass(frozen=True)
class Grid:
    """Hyperparameter grid: every combination of ``choices`` applied to ``base``, the last one varying fastest."""

    base: Estimator
    choices: Mapping[str, Sequence]

    def search(self, df: DataFrame, task: LearningTask, num_folds: int) -> DataFrame:
        """Return one row per ``candidate`` with its hyperparameters, per-fold F1, mean F1 and ``rank_no``."""
        combinations = list(product(*self.choices.values()))
        candidates = [
            replace(self.base, **dict(zip(self.choices, values, strict=True)))
            for values in combinations
        ]
        param_types = {
            name: _SETTING_TYPES[type(values[0])]
            for name, values in self.choices.items()
        }
        params_df = runtime.create_local_df(
            df.sparkSession,
            [(index, *values) for index, values in enumerate(combinations)],
            schema.build_schema(candidate=schema.INT, **param_types),
        )
        scores_df = fold_scores(
            self.base.cross_validate(candidates, df, task, num_folds),
            ["candidate"],
            num_folds,
        )
        return add_rank(
            params_df.join(scores_df, "candidate"), "mean_f1", ["candidate"]
        )


def fold_scores(
    confusion_df: DataFrame, keys: Sequence[str], num_folds: int
) -> DataFrame:
    """Aggregate confusion counts per key and ``fold`` into one row per key with ``f1_fold<k>`` and ``mean_f1``."""
    f1_exprs = {
        f"f1_fold{fold}": f"coalesce(max(IF(fold = {fold}, f1, NULL)), 0D)"
        for fold in range(num_folds)
    }
    scores_df = aggregate(metrics.add_metrics(confusion_df, ["f1"]), keys, f1_exprs)
    return assign(scores_df, {"mean_f1": f"({' + '.join(f1_exprs)}) / {num_folds}"})


class Trial(NamedTuple):
    """A candidate, defined as the first ``size`` steps of one ``model`` trained by the learner for its ``family``."""

    family: Hashable
    model: Hashable
    size: int


def cross_validate_additive(
    trials: Sequence[Trial],
    create_learner: Callable[[Hashable, list], Learner],
    df: DataFrame,
    task: LearningTask,
    encode: passes.Encoder,
    num_folds: int,
) -> DataFrame:
    """Return confusion counts per trial and fold, with schema `FOLD_CONFUSION_SCHEMA`.

    ``create_learner`` builds the learner for a family and its models. Candidates that differ only in size share a
    model, and all models are trained in the same passes over ``df``.
    """
    families = defaultdict(list)
    for family, model in dict.fromkeys((trial.family, trial.model) for trial in trials):
        families[family].append(model)
    runs = list(product(families, range(num_folds)))
    reports = passes.train(
        df,
        task,
        encode,
        [
            HoldoutLearner(create_learner(key, families[key]), fold)
            for key, fold in runs
        ],
    )
    confusion_by_size = {
        run: dict(report) for run, report in zip(runs, reports, strict=True)
    }

    def get_counts(trial: Trial, fold: int) -> list[int]:
        by_size = confusion_by_size[trial.family, fold]
        if not by_size:
            return [0] * len(metrics.CONFUSION_CELLS)
        confusion = by_size[min(trial.size, max(by_size))][
            families[trial.family].index(trial.model)
        ]
        return [int(confusion[cell]) for cell in metrics.CONFUSION_CELLS.values()]

    results = [
        (i, fold, *get_counts(trial, fold))
        for i, trial in enumerate(trials)
        for fold in range(num_folds)
    ]
    return runtime.create_local_df(df.sparkSession, results, FOLD_CONFUSION_SCHEMA)
