"""Queries for scoring, evaluation and explainability with the saved models."""

from pyspark.sql import DataFrame, SparkSession

from wardsight.learners import importance
from wardsight.operators import metrics
from wardsight.operators.columns import assign, union_with_source_tag
from wardsight.operators.ranking import add_rank
from wardsight.operators.series import Series
from wardsight.operators.weights import filter_labelled
from wardsight.plans import analysis, scoring, training, updates
from wardsight.plans.bundle import Bundle
from wardsight.plans.preparation import build_truncated_charts, build_full_charts
from wardsight.runtime import checkpoint, new_scratch_path
from wardsight.schema import FEATURES, LABEL_COL, PATIENT_COL
from wardsight.sources import tables
from wardsight.sources.catalog import table, read_train_and_test_hours

SAVED_MODEL_KINDS = ("boosting", "adaboost", "forest")


def load_saved_bundle(spark: SparkSession, data_dir: str, *model_kinds: str) -> Bundle:
    """Load the saved cohort means, scaler and models of the given kinds from the data directory."""
    artifact_dfs = [
        table(spark, data_dir, name)
        for name in ("saved_cohorts", "saved_scaler", "saved_trees")
    ]
    return Bundle.from_tables(*artifact_dfs, model_kinds)


def _load_test_charts(spark: SparkSession, data_dir: str) -> Series:
    return build_truncated_charts(table(spark, data_dir, "test_hours"))


def score_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosting model's predictions for all chart files, and write them per folder in numeric ID order."""
    bundle = load_saved_bundle(spark, data_dir, "boosting")
    return scoring.score_folders(
        table(spark, data_dir, "chart_files"),
        bundle,
        new_scratch_path(spark, "scoring"),
    )


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test patients with each saved model, write the results to Parquet and return the stored rows."""
    bundle = load_saved_bundle(spark, data_dir, *SAVED_MODEL_KINDS)
    scored_df = scoring.score_with_all_models(
        bundle.features(_load_test_charts(spark, data_dir)), bundle
    )
    return tables.write_parquet(
        scored_df.select("model_name", PATIENT_COL, LABEL_COL, "score", "predicted"),
        new_scratch_path(spark, "scored"),
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's metrics on the training and test sets, overall and by length of stay."""
    bundle = load_saved_bundle(spark, data_dir, *SAVED_MODEL_KINDS)
    features_df = filter_labelled(
        bundle.features(
            build_truncated_charts(read_train_and_test_hours(spark, data_dir))
        ),
        LABEL_COL,
    )
    return analysis.compute_metrics_by_stay(
        scoring.score_with_all_models(features_df, bundle), SAVED_MODEL_KINDS
    )


def ensemble_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's test F1 using only its first n trees, for every ensemble size n."""
    bundle = load_saved_bundle(spark, data_dir, *SAVED_MODEL_KINDS)
    features_df = checkpoint(
        filter_labelled(bundle.features(_load_test_charts(spark, data_dir)), LABEL_COL)
    )
    confusion_by_model = {
        kind: model.confusion_by_size(features_df, LABEL_COL)
        for kind, model in bundle.models.items()
    }
    return metrics.add_metrics(
        union_with_source_tag(confusion_by_model, "model_name"), ["f1"]
    )


def f1_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosting model's test metrics at each probability threshold, flagging the highest F1 as ``best``."""
    scored_df = scoring.score_charts(
        _load_test_charts(spark, data_dir),
        load_saved_bundle(spark, data_dir, "boosting"),
    )
    metrics_df = metrics.add_metrics(
        metrics.compute_confusion_by_threshold(scored_df, LABEL_COL),
        ["precision", "recall", "f1"],
    )
    return assign(
        add_rank(metrics_df, "f1", ["cutoff_percent"]), {"best": "rank_no = 1"}
    ).drop("rank_no")


def hourly_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour of the truncated test charts with the boosting model, using only point-in-time data."""
    bundle = load_saved_bundle(spark, data_dir, "boosting")
    return scoring.hourly_risk(_load_test_charts(spark, data_dir), bundle).drop(
        "position"
    )


def alert_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time in rows from first alert to onset for each test patient with sepsis or an alert."""
    charts = build_full_charts(table(spark, data_dir, "test_hours"))
    return analysis.alert_lead_times(
        scoring.hourly_risk(charts, load_saved_bundle(spark, data_dir, "boosting")),
        [PATIENT_COL],
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test patient's boosting score into per-feature Shapley values."""
    return scoring.explain_scores(
        _load_test_charts(spark, data_dir),
        load_saved_bundle(spark, data_dir, "boosting"),
    )


def rescore_changed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new boosting scores of each patient whose chart was updated by the ward feed."""
    lines_df = table(spark, data_dir, "train_hours")
    feed_df = table(spark, data_dir, "hour_feed")
    bundle = load_saved_bundle(spark, data_dir, "boosting")
    return updates.rescore_changed(
        lines_df, feed_df, bundle, new_scratch_path(spark, "rescoring")
    )


def refit_boosting_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the boosting model's leaves on the training set, save a new bundle and return the updated leaves."""
    bundle = load_saved_bundle(spark, data_dir, "boosting")
    return training.refresh_boosting(
        table(spark, data_dir, "train_hours"), bundle, new_scratch_path(spark, "refit")
    )


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the boosting model's features by split count, mean gain and mean cover."""
    nodes_df = table(spark, data_dir, "saved_trees").filter("model_name = 'boosting'")
    return importance.split_importance(nodes_df, FEATURES).drop("model_name")


def impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of the random forest and AdaBoost models by normalized impurity decrease."""
    nodes_df = table(spark, data_dir, "saved_trees").filter(
        "model_name IN ('forest', 'adaboost')"
    )
    ranked_df = importance.impurity_importance(nodes_df, FEATURES)
    return ranked_df.selectExpr(
        "model_name",
        "feature",
        "importance",
        "bround(importance, 3) AS shown",
        "rank_no",
    )
