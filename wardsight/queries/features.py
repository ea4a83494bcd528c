"""Patient-level queries: rollups, scaled features, class weights and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight import runtime
from wardsight.learners.binning import quantile_edges
from wardsight.operators import weights
from wardsight.operators.columns import aggregate_to_rows, finite_only, union_tables
from wardsight.operators.rollup import Rollup, take_last_n_rows
from wardsight.operators.scaling import compute_scaling_statistics
from wardsight.plans import analysis, preparation, selection
from wardsight.plans.bundle import Bundle
from wardsight.plans.preparation import (
    RECENT_MEAN,
    RECENT_WEIGHTED_MEAN,
    Preprocessor,
    build_truncated_charts,
)
from wardsight.schema import (
    COHORT_COLUMNS,
    LABEL_COL,
    LINE_COL,
    PATIENT_COL,
    SCALED_FEATURES,
    SIGNALS,
)
from wardsight.sources.catalog import table, read_train_and_test_hours


def whole_stay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plain and last-line-weighted means per training patient and signal over the full, unimputed chart."""
    signal_aggs = [
        {
            "signal_name": f"'{signal}'",
            "line_count": "count(*)",
            "observed": f"count({signal})",
            "plain_mean": f"try_divide(sum({signal}), count({signal}))",
            "weighted_mean": f"(sum({signal}) + max_by({signal}, {LINE_COL})) / (count(*) + 1)",
        }
        for signal in SIGNALS
    ]
    return aggregate_to_rows(
        finite_only(table(spark, data_dir, "train_hours")), [PATIENT_COL], signal_aggs
    )


def _roll_up_training_patients(
    spark: SparkSession, data_dir: str, rollup: Rollup
) -> DataFrame:
    preaggregates_df = preparation.checkpoint_preaggregates(
        table(spark, data_dir, "train_hours")
    )
    return preparation.roll_up_patients(
        preaggregates_df,
        runtime.broadcast_if_small(preparation.cohort_means(preaggregates_df)),
        rollup,
    )


def patient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training patient's signal means over the last ten lines up to onset, plus stay length, cohort and label."""
    return _roll_up_training_patients(spark, data_dir, RECENT_MEAN).drop(
        "iculos_scaled"
    )


def patient_features_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `patient_features` with the latest line given double weight."""
    return _roll_up_training_patients(spark, data_dir, RECENT_WEIGHTED_MEAN).drop(
        "iculos_scaled"
    )


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scaled feature's mean and population standard deviation over the training patients."""
    statistics_df = compute_scaling_statistics(
        _roll_up_training_patients(spark, data_dir, RECENT_MEAN), SCALED_FEATURES
    )
    return statistics_df.withColumnRenamed("non_null", "patients")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the train and test feature matrix, standardized with training statistics."""
    train_df = table(spark, data_dir, "train_hours")
    test_df = table(spark, data_dir, "test_hours")
    _, matrix_df = preparation.publish_feature_matrix(
        train_df, test_df, runtime.new_scratch_path(spark, "features")
    )
    return matrix_df.drop("features")


def relevant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test features over the last five lines, using the measurements most training patients have."""
    train_df = table(spark, data_dir, "train_hours")
    test_df = table(spark, data_dir, "test_hours")
    return selection.build_selected_features(train_df, test_df, last_lines=5)


def saved_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test patients' features, computed with the saved imputation values and scaler."""
    preprocessor = Preprocessor.from_tables(
        table(spark, data_dir, "saved_cohorts"), table(spark, data_dir, "saved_scaler")
    )
    return preprocessor.features(
        preparation.preaggregate_charts(
            build_truncated_charts(table(spark, data_dir, "test_hours"))
        )
    )


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's drift from the training set to the test set, in training standard deviations."""
    charts = build_truncated_charts(read_train_and_test_hours(spark, data_dir))
    _, features_df = preparation.fit_features(charts, training=preparation.IS_TRAINING)
    return analysis.compute_feature_drift(features_df.filter("data_set = 'test'"))


def fitted_state_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fitted preprocessor statistics after saving them as a bundle and reloading it."""
    path = runtime.new_scratch_path(spark, "bundle")
    Bundle(
        Preprocessor.fit(
            preparation.checkpoint_preaggregates(table(spark, data_dir, "train_hours"))
        )
    ).save(path)
    preprocessor = Bundle.load(spark, path).preparation
    cohort_means_df = preprocessor.cohort_means.unpivot(
        list(COHORT_COLUMNS), list(SIGNALS), "feature", "amount"
    )
    scaler_df = preprocessor.scaler.to_table(spark).unpivot(
        "feature", ["center", "spread"], "statistic", "amount"
    )
    statistics_df = union_tables(
        [cohort_means_df.withColumn("statistic", F.lit("cohort_mean")), scaler_df]
    )
    return statistics_df.fillna(-1, list(COHORT_COLUMNS)).select(
        "statistic", "feature", *COHORT_COLUMNS, "amount"
    )


def _load_recent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels_df = preparation.filter_lines_until_onset(
        table(spark, data_dir, "train_hours").select(PATIENT_COL, LINE_COL, LABEL_COL)
    )
    return take_last_n_rows(labels_df, [PATIENT_COL], LINE_COL, RECENT_MEAN.last_lines)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled training patient's sample weights: class-balanced, and with positives weighted 8 or 12."""
    outcomes_df = preparation.get_patient_outcomes(_load_recent_labels(spark, data_dir))
    return outcomes_df.withColumns(
        {
            "balanced_weight": weights.build_balanced_weight_column(
                outcomes_df, LABEL_COL
            ),
            "weight_8": weights.positive_weight(LABEL_COL, 8),
            "weight_12": weights.positive_weight(LABEL_COL, 12),
        }
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled training patient's cross-validation fold."""
    return preparation.assign_patient_folds(
        _load_recent_labels(spark, data_dir)
    ).select(PATIENT_COL, LABEL_COL, "class_row", "fold")


def fold_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled training patient's features, imputed and scaled with statistics from the other folds."""
    features_by_fold = preparation.build_features_by_fold(
        table(spark, data_dir, "train_hours")
    )
    return union_tables(
        features_df.filter(f"fold = {fold}")
        for fold, features_df in enumerate(features_by_fold)
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 255 approximate weighted-quantile bin edges per scaled feature, with positives weighted 8."""
    _, features_df = preparation.fit_features(
        build_truncated_charts(table(spark, data_dir, "train_hours"))
    )
    edges_df = quantile_edges(
        weights.filter_labelled(features_df, LABEL_COL),
        SCALED_FEATURES,
        256,
        weight=f"IF({LABEL_COL} = 1, 8, 1)",
    )
    exploded_df = edges_df.selectExpr("*", "posexplode(edges) AS (place, edge)")
    return exploded_df.selectExpr(
        "feature", "place + 1 AS edge_no", "total_weight", "edge"
    )
