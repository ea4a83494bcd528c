"""Jobs that train models, evaluate them and save them for scoring."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame

from wardsight import runtime
from wardsight.learners import importance
from wardsight.learners.refit import refit_leaves
from wardsight.operators import metrics
from wardsight.operators.columns import finite_only
from wardsight.operators.ranking import add_rank
from wardsight.operators.series import Series
from wardsight.operators.weights import filter_labelled
from wardsight.plans import analysis, ingest
from wardsight.plans.bundle import Bundle
from wardsight.plans.preparation import (
    IS_TRAINING,
    union_train_test,
    build_truncated_charts,
    fit_features,
    filter_lines_until_onset,
    build_full_charts,
)
from wardsight.plans.recipes import COMPARISON_RECIPES, RECIPES, Recipe
from wardsight.plans.scoring import publish_folder_predictions, score_with_all_models
from wardsight.schema import DATA_SETS, LABEL_COL, PATIENT_COL
from wardsight.sources import filesystem, tables


def fit_bundle(
    charts: Series, recipes: Sequence[Recipe], training: str = "true"
) -> tuple[Bundle, DataFrame]:
    """Fit one model per recipe on the labelled charts that match the SQL predicate ``training``.

    Returns the bundle and the materialized features of all charts.
    """
    base_recipe = recipes[0]
    if any(
        replace(recipe, estimator=base_recipe.estimator) != base_recipe
        for recipe in recipes
    ):
        raise ValueError(
            "The models of one bundle must share their roll-up and features."
        )
    if len({recipe.estimator.kind for recipe in recipes}) < len(recipes):
        raise ValueError("A bundle holds at most one model of each kind.")
    preprocessor, features_df = fit_features(
        charts, base_recipe.rollup, training, base_recipe.signals
    )
    train_df = filter_labelled(features_df.filter(training), LABEL_COL)
    models = runtime.run_concurrently(
        features_df.sparkSession,
        [
            partial(recipe.estimator.fit, train_df, base_recipe.task)
            for recipe in recipes
        ],
    )
    return (
        Bundle(
            preprocessor,
            base_recipe.task.features,
            {model.kind: model for model in models},
        ),
        features_df,
    )


def save_and_reload_bundle(bundle: Bundle, output_dir: str) -> Bundle:
    """Save ``bundle`` and return the reloaded copy, so that later steps verify the saved artifact is usable."""
    path = filesystem.join(output_dir, "bundle")
    bundle.save(path)
    return Bundle.load(bundle.preparation.cohort_means.sparkSession, path)


def _materialize_truncated_charts(
    train_lines: DataFrame, test_lines: DataFrame, output_dir: str
) -> Series:
    """Truncate both data sets at onset and write them to ``output_dir``, so a restart on the same data reuses them."""
    spark = train_lines.sparkSession

    def materialize(name: str, lines_df: DataFrame) -> DataFrame:
        path = filesystem.join(output_dir, f"cut_{name}")
        return tables.materialize_once(
            lines_df, path, lambda df: finite_only(filter_lines_until_onset(df))
        )[0]

    truncated_dfs = runtime.run_concurrently(
        spark,
        [
            partial(materialize, "train", train_lines),
            partial(materialize, "test", test_lines),
        ],
    )
    return build_full_charts(union_train_test(*truncated_dfs))


def _train_and_publish(
    charts: Series, recipe: Recipe, output_dir: str, split_col: str
) -> tuple[Bundle, DataFrame]:
    """Fit and save a model, score all charts and write reports. ``split_col`` marks charts as 'train', 'test' or other."""
    fitted_bundle, features_df = fit_bundle(
        charts, [recipe], training=f"{split_col} = 'train'"
    )
    bundle = save_and_reload_bundle(fitted_bundle, output_dir)
    scored_df = runtime.checkpoint(bundle.model().transform(features_df))
    reports = {
        "metrics": analysis.compute_metrics(scored_df, [split_col]),
        "scored_test": scored_df.filter(f"{split_col} = 'test'"),
    }
    write_tasks = [
        partial(tables.write_csv, report_df, filesystem.join(output_dir, name))
        for name, report_df in reports.items()
    ]
    runtime.run_concurrently(scored_df.sparkSession, write_tasks)
    return bundle, scored_df


def train_and_evaluate(
    train_lines: DataFrame, test_lines: DataFrame, output_dir: str, recipe: Recipe
) -> DataFrame:
    """Train one model and return the scored patients of both data sets.

    Writes the truncated tables, ``bundle``, ``metrics`` and ``scored_test`` to ``output_dir``.
    """
    return _train_and_publish(
        _materialize_truncated_charts(train_lines, test_lines, output_dir),
        recipe,
        output_dir,
        "data_set",
    )[1]


def train_from_folders(
    files_df: DataFrame, output_dir: str, recipe: Recipe = RECIPES["boosting"]
) -> DataFrame:
    """Train on the chart files in the 'train' folder and return the scored patients of all other folders.

    Writes to ``output_dir`` the merged tables (reused on restart), the same reports and bundle as `train_and_evaluate`,
    the `analysis.analyze` reports for the 'test' folder, and the ``predictions`` of each held-out folder.
    """
    spark = files_df.sparkSession
    bundle, scored_df = _train_and_publish(
        build_full_charts(ingest.merge_charts_cached(files_df, output_dir).lines),
        recipe,
        output_dir,
        "folder",
    )
    held_out_df = scored_df.filter("folder != 'train'")
    feature_names = bundle.feature_names
    runtime.run_concurrently(
        spark,
        [
            partial(
                analysis.analyze,
                scored_df.filter("folder = 'test'"),
                bundle.nodes(spark),
                output_dir,
                (),
                feature_names,
            ),
            partial(publish_folder_predictions, held_out_df, output_dir),
        ],
    )
    return held_out_df


def compare_learners(
    train_lines: DataFrame,
    test_lines: DataFrame,
    output_dir: str,
    recipes: Sequence[Recipe] = COMPARISON_RECIPES,
) -> DataFrame:
    """Train different model types concurrently on the same features and rank them by F1 on each data set.

    Writes the ``comparison`` table and the ``bundle`` of the model with the best test F1 to ``output_dir``.
    """
    bundle, features_df = fit_bundle(
        build_truncated_charts(union_train_test(train_lines, test_lines)),
        recipes,
        IS_TRAINING,
    )
    keys = ["model_name", "data_set"]
    confusion_df = metrics.compute_confusion_counts(
        score_with_all_models(features_df, bundle), keys, LABEL_COL
    )
    confusion_df = metrics.sum_confusion_counts(
        confusion_df, keys, product(bundle.models, DATA_SETS)
    )
    with_totals_df = confusion_df.selectExpr(
        *keys,
        f"{metrics.TOTAL_COUNT_SQL} AS patients",
        "tp + fn AS positives",
        *metrics.CONFUSION_CELLS,
    )
    ranked_df = add_rank(
        metrics.add_metrics(with_totals_df), "f1", ["model_name"], within=["data_set"]
    )
    comparison_df = runtime.checkpoint(ranked_df)
    tables.write_csv(comparison_df, filesystem.join(output_dir, "comparison"))
    best_model_name = (
        comparison_df.filter("data_set = 'test' AND rank_no = 1").first().model_name
    )
    replace(bundle, models={best_model_name: bundle.models[best_model_name]}).save(
        filesystem.join(output_dir, "bundle")
    )
    return comparison_df


def rank_features(
    train_lines: DataFrame, output_dir: str, recipes: Sequence[Recipe]
) -> DataFrame:
    """Train models, save them as ``bundle`` and return the saved models' impurity-based feature importances."""
    bundle = save_and_reload_bundle(
        fit_bundle(build_truncated_charts(train_lines), recipes)[0], output_dir
    )
    return importance.impurity_importance(
        bundle.nodes(train_lines.sparkSession), bundle.feature_names
    )


def refresh_boosting(
    train_lines: DataFrame, bundle: Bundle, output_dir: str
) -> DataFrame:
    """Refit the leaf values of a bundle's boosting model on current data and save the result as a new ``bundle``.

    Returns one row per leaf, with the number of ``patients`` assigned to it.
    """
    train_df = runtime.checkpoint(
        filter_labelled(bundle.features(build_truncated_charts(train_lines)), LABEL_COL)
    )
    objective = RECIPES["boosting"].estimator.objective
    model, patient_counts = refit_leaves(
        bundle.model("boosting"), train_df, PATIENT_COL, LABEL_COL, objective
    )
    replace(bundle, models={**bundle.models, model.kind: model}).save(
        filesystem.join(output_dir, "bundle")
    )
    nodes_df = train_lines.sparkSession.createDataFrame(
        model.nodes.append_column("patients", pa.array(patient_counts))
    )
    return nodes_df.filter("left_no = -1").select(
        "tree_no", "node_no", "patients", "cover", "leaf_value"
    )
