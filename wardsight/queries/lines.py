"""Queries that truncate, impute and filter hourly chart rows."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from wardsight import runtime, schema
from wardsight.operators import imputation, onset, rollup
from wardsight.operators.columns import finite_only
from wardsight.plans import preparation
from wardsight.plans.preparation import (
    build_truncated_charts,
    filter_lines_until_onset,
    build_full_charts,
)
from wardsight.schema import (
    CHART_COLUMNS,
    DATA_SETS,
    LABEL_COL,
    LINE_COL,
    MEASUREMENTS,
    PATIENT_COL,
    SIGNALS,
)
from wardsight.sources.catalog import table, read_train_and_test_hours


def onset_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows, truncated at each patient's label onset."""
    return finite_only(filter_lines_until_onset(table(spark, data_dir, "train_hours")))


def label_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each training patient's runs of consecutive equal labels, showing onsets, recoveries and relapses."""
    return onset.summarize_label_runs(
        build_full_charts(
            table(spark, data_dir, "train_hours").select(
                PATIENT_COL, LINE_COL, LABEL_COL
            )
        ),
        LABEL_COL,
    )


def _load_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "train_hours").selectExpr(
        PATIENT_COL, LINE_COL, *MEASUREMENTS
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing training measurements with the patient's previous non-null value."""
    return imputation.forward_fill(
        build_full_charts(_load_measurements(spark, data_dir)), MEASUREMENTS
    ).rows


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing training measurements with the patient's next non-null value."""
    return imputation.backward_fill(
        build_full_charts(_load_measurements(spark, data_dir)), MEASUREMENTS
    ).rows


def last_ten_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent rows for each training patient."""
    recent_df = rollup.take_last_n_rows(
        table(spark, data_dir, "train_hours"), [PATIENT_COL], LINE_COL, 10
    )
    return finite_only(recent_df).selectExpr(
        PATIENT_COL, LINE_COL, "CAST(from_end AS INT) AS from_end", *CHART_COLUMNS
    )


def cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal means by age group and gender for imputation, from the truncated and filled training rows."""
    return preparation.cohort_means(
        preparation.preaggregate_charts(
            build_truncated_charts(table(spark, data_dir, "train_hours"))
        )
    )


def prepare_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model columns of the truncated training rows, imputed per patient and then with cohort means."""
    charts = build_truncated_charts(table(spark, data_dir, "train_hours"))
    return preparation.prepare_training_lines(
        charts, runtime.new_scratch_path(spark, "prepare")
    )


def prepare_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the test rows like the training rows, using the cohort means of the training set."""
    return preparation.prepare_lines(
        build_truncated_charts(table(spark, data_dir, "test_hours")),
        cohort_means(spark, data_dir),
    )


def fill_from_saved_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the test rows using the cohort means saved by a previous training run."""
    charts = build_truncated_charts(table(spark, data_dir, "test_hours"))
    return preparation.prepare_lines(charts, table(spark, data_dir, "saved_cohorts"))


def imputation_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed, forward-filled, backward-filled, cohort-imputed and unfilled values per dataset and signal."""
    counts_df = preparation.count_imputation_sources(
        read_train_and_test_hours(spark, data_dir)
    )
    key_schema = schema.build_schema(data_set=schema.TEXT, signal_name=schema.TEXT)
    return (
        runtime.create_local_df(spark, product(DATA_SETS, SIGNALS), key_schema)
        .join(counts_df, key_schema.names, "left")
        .fillna(0)
    )
