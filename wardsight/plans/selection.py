"""Feature selection jobs that choose a model's signals and lookback window from the training data."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight import runtime, schema
from wardsight.learners.validation import Grid
from wardsight.operators import profile
from wardsight.operators.columns import finite_only, select_existing_columns
from wardsight.operators.ranking import number_by_numeric_id
from wardsight.operators.rollup import Rollup
from wardsight.operators.weights import filter_labelled
from wardsight.plans import analysis, preparation, training, tuning
from wardsight.plans.bundle import Bundle
from wardsight.plans.exploration import COVERAGE_THRESHOLD_PERCENT
from wardsight.plans.preparation import (
    IS_TRAINING,
    RECENT_MEAN,
    Preprocessor,
    union_train_test,
    get_patient_keys,
)
from wardsight.plans.recipes import PARAM_GRIDS, Recipe
from wardsight.schema import LABEL_COL, LINE_COL, PATIENT_COL
from wardsight.sources import filesystem, tables

logger = logging.getLogger(__name__)

CANDIDATE_LINE_COUNTS = (0, 5, 10)


def select_signals(
    train_lines: DataFrame, requested_signals: Iterable[str] | None = None
) -> tuple[str, ...]:
    """Return the ``requested_signals`` present in the table or, by default, those most patients have before onset."""
    available_signals = schema.filter_measurement_columns(train_lines.columns)
    if requested_signals is None and available_signals:
        keys = get_patient_keys(train_lines)
        lines_df = finite_only(
            preparation.filter_lines_until_onset(
                select_existing_columns(
                    train_lines, [*keys, LINE_COL, LABEL_COL, *available_signals]
                )
            )
        )
        coverage_df = profile.compute_coverage(
            lines_df, keys, available_signals, COVERAGE_THRESHOLD_PERCENT
        )
        requested_signals = [
            row.column_name for row in coverage_df.filter("relevant").collect()
        ]
    signals = schema.filter_measurement_columns(
        set(available_signals).intersection(requested_signals or ())
    )
    logger.info("Modeled signals: %s", ", ".join(signals) or "none")
    return signals


def build_selected_features(
    train_lines: DataFrame,
    test_lines: DataFrame,
    last_lines: int,
    signals: Iterable[str] | None = None,
) -> DataFrame:
    """Return one row per train or test patient and ``feature``, using `select_signals` and training statistics only."""
    signals = select_signals(train_lines, signals)
    charts = preparation.build_truncated_charts(
        union_train_test(train_lines, test_lines)
    )
    _, features_df = preparation.fit_features(
        charts, Rollup(last_lines), IS_TRAINING, signals
    )
    return features_df.unpivot(
        [*charts.keys, LABEL_COL],
        list(schema.get_feature_columns(signals)),
        "feature",
        "amount",
    )


def tune_train_score(
    train_lines: DataFrame,
    test_lines: DataFrame,
    output_dir: str,
    grid: Grid = PARAM_GRIDS["adaboost"],
    signals: Iterable[str] | None = None,
    last_lines: Sequence[int] = CANDIDATE_LINE_COUNTS,
) -> DataFrame:
    """Run a grid search for each ``last_lines`` value, fit the best model and return the scored test patients.

    Writes to ``output_dir`` the search's ``candidates`` and ``best`` tables and the best model's ``bundle``,
    ``metrics`` and ``predictions`` (a single CSV file sorted by numeric id). A patient's label always comes
    from the last ten lines, regardless of ``last_lines``.
    """
    recipe = Recipe(grid.base).with_signals(select_signals(train_lines, signals))
    preaggregates_df = preparation.checkpoint_preaggregates(
        union_train_test(train_lines, test_lines), last_lines, recipe.signals
    )
    search_results = tuning.search(
        preaggregates_df.filter(IS_TRAINING), grid, recipe, last_lines
    )
    best_candidate = tuning.publish_search(search_results, output_dir, grid, recipe)
    keys = get_patient_keys(preaggregates_df)
    labels_df = RECENT_MEAN.apply(
        preaggregates_df, keys, statics=[LABEL_COL], signals=[]
    ).drop("line_count")

    def build_patient_features(preprocessor: Preprocessor) -> DataFrame:
        return (
            preprocessor.features(preaggregates_df)
            .drop(LABEL_COL)
            .join(labels_df, keys)
        )

    preprocessor = Preprocessor.fit(
        preaggregates_df.filter(IS_TRAINING), Rollup(best_candidate.last_lines)
    )
    best_estimator = replace(
        grid.base, **{name: best_candidate[name] for name in grid.choices}
    )
    model = best_estimator.fit(
        runtime.checkpoint(
            filter_labelled(
                build_patient_features(preprocessor).filter(IS_TRAINING), LABEL_COL
            )
        ),
        recipe.task,
    )
    bundle = training.save_and_reload_bundle(
        Bundle(preprocessor, recipe.task.features, {model.kind: model}), output_dir
    )
    scored_df = runtime.checkpoint(
        bundle.model().transform(build_patient_features(bundle.preparation))
    )

    scored_test_df = runtime.checkpoint(
        number_by_numeric_id(
            scored_df.filter(f"NOT {IS_TRAINING}"), ["data_set"], PATIENT_COL
        )
    )
    predictions_df = scored_test_df.selectExpr(
        f"{PATIENT_COL} AS id", "predicted AS prediction", "row_no"
    )
    metrics_path, predictions_path = (
        filesystem.join(output_dir, name) for name in ("metrics", "predictions")
    )
    write_tasks = [
        partial(
            tables.write_csv,
            analysis.compute_metrics(scored_df, ["data_set"]),
            metrics_path,
        ),
        partial(
            tables.write_csv,
            predictions_df,
            predictions_path,
            order_by="row_no",
            single_file=True,
        ),
    ]
    runtime.run_concurrently(scored_df.sparkSession, write_tasks)
    best_candidate_columns = (
        F.lit(best_candidate[name]).alias(name)
        for name in ("signals", "last_lines", *grid.choices, "mean_f1")
    )
    return scored_test_df.select(
        *keys[1:],
        "row_no",
        LABEL_COL,
        "probability",
        "predicted",
        *best_candidate_columns,
    )
