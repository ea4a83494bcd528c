"""Preprocessing that turns chart lines into one row of features per patient.

The order of the steps matters. Charts are truncated before imputation, so that measurements after onset cannot
leak into earlier lines, and imputed before their last lines are selected, so that older readings carry forward.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from wardsight import runtime, schema
from wardsight.functions.bands import bin_right_closed
from wardsight.functions.numbers import not_null_bitmask
from wardsight.operators import columns, imputation
from wardsight.operators.columns import aggregate, assign
from wardsight.operators.onset import filter_rows_until_onset, truncate_at_onset
from wardsight.operators.ranking import assign_stratified_folds
from wardsight.operators.rollup import Rollup, preaggregate_series
from wardsight.operators.scaling import Scaler
from wardsight.operators.series import (
    Series,
    latest_or_first,
    rows_from_end,
    running_total,
)
from wardsight.operators.weights import filter_labelled
from wardsight.schema import (
    AGE_BIN_EDGES,
    COHORT_COLUMNS,
    FEATURES,
    LABEL_COL,
    LINE_COL,
    PATIENT_COL,
    SIGNALS,
    STATIC_COLUMNS,
)
from wardsight.sources import filesystem, tables

RECENT_MEAN = Rollup(last_lines=10, mean_kind="plain")
RECENT_WEIGHTED_MEAN = Rollup(last_lines=10, mean_kind="weighted")
NUM_FOLDS = 3
IS_TRAINING = "data_set = 'train'"


def get_patient_keys(df: DataFrame) -> list[str]:
    """Return the key columns that identify a patient. Patient IDs are unique only within a data set and folder."""
    return [
        *(name for name in ("data_set", "folder") if name in df.columns),
        PATIENT_COL,
    ]


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the training and test rows, tagged by ``data_set``, so that one query plan preprocesses both."""
    combined_df = columns.union_with_source_tag(
        {"train": train_df, "test": test_df}, "data_set"
    )
    # Keys must not be null, and folder would be if only one of the inputs has that column.
    return (
        combined_df.fillna({"folder": ""})
        if "folder" in combined_df.columns
        else combined_df
    )


def build_full_charts(lines_df: DataFrame) -> Series:
    """Build an ordered series of lines for each patient, replacing non-finite values with null."""
    return Series.of(lines_df, get_patient_keys(lines_df), LINE_COL).transform(
        columns.finite_only
    )


def build_truncated_charts(lines_df: DataFrame) -> Series:
    """Like `build_full_charts`, but truncate each chart at label onset if there is a label column."""
    if LABEL_COL not in lines_df.columns:
        return build_full_charts(lines_df)
    return truncate_at_onset(
        Series.of(lines_df, get_patient_keys(lines_df), LINE_COL), LABEL_COL
    ).transform(columns.finite_only)


def filter_lines_until_onset(lines_df: DataFrame) -> DataFrame:
    """Return the lines `build_truncated_charts` keeps, unmodified, for jobs that need no partitioning by patient."""
    return (
        filter_rows_until_onset(
            lines_df, get_patient_keys(lines_df), LINE_COL, LABEL_COL
        )
        if LABEL_COL in lines_df.columns
        else lines_df
    )


def add_age_group(charts: Series, signals: Sequence[str] = SIGNALS) -> Series:
    """Select the model input columns present in the charts and add ``age_group`` to each line."""
    selected_cols = [*charts.segment_keys, LINE_COL, *signals, "age", *STATIC_COLUMNS]
    age_group_expr = {"age_group": bin_right_closed("age", AGE_BIN_EDGES)}
    return charts.transform(
        lambda df: assign(
            columns.select_existing_columns(df, selected_cols), age_group_expr
        )
    )


def _fill_within_patients(
    charts: Series, signals: Sequence[str] = SIGNALS
) -> DataFrame:
    projected_charts = add_age_group(charts, signals)
    existing_cols = [
        name
        for name in (*signals, "age", *STATIC_COLUMNS)
        if name in projected_charts.segmented.columns
    ]
    filled_charts = imputation.two_way_fill(
        projected_charts,
        [name for name in existing_cols if name not in ("iculos", LABEL_COL)],
    )
    return filled_charts.rows.selectExpr(*charts.keys, LINE_COL, *existing_cols)


def _get_signal_columns(df: DataFrame) -> tuple[str, ...]:
    return schema.filter_measurement_columns(df.columns)


def _fit_scaler(patients_df: DataFrame) -> Scaler:
    return Scaler.fit(patients_df, (*_get_signal_columns(patients_df), "iculos_scaled"))


def prepare_training_lines(charts: Series, output_dir: str) -> DataFrame:
    """Fill nulls within each patient, then impute the rest from cohort means fitted on the same charts.

    The means are written to ``cohort_means``.
    """
    filled_df = runtime.stage(_fill_within_patients(charts))
    signals = _get_signal_columns(filled_df)
    means_df = runtime.broadcast_if_small(
        imputation.fit_cohort_means(filled_df, COHORT_COLUMNS, signals)
    )
    tables.write_parquet(means_df, filesystem.join(output_dir, "cohort_means"))
    return imputation.impute_cohort_means(filled_df, means_df, COHORT_COLUMNS, signals)


def prepare_lines(charts: Series, cohort_means_df: DataFrame) -> DataFrame:
    """Fill nulls within each patient, then impute the rest from previously fitted cohort means."""
    filled_df = _fill_within_patients(charts, _get_signal_columns(cohort_means_df))
    means_df = runtime.broadcast_if_small(columns.finite_only(cohort_means_df))
    return imputation.impute_cohort_means(
        filled_df, means_df, COHORT_COLUMNS, _get_signal_columns(filled_df)
    )


def preaggregate_charts(
    charts: Series,
    window_sizes: Sequence[int] = (RECENT_MEAN.last_lines,),
    signals: Sequence[str] = SIGNALS,
) -> DataFrame:
    """Fill nulls within each patient and pre-aggregate each chart to a few rows, in one sorted pass.

    The pre-aggregates can be rolled up over all lines, or over the last N lines for any N in ``window_sizes``.
    Downstream steps infer the ``signals`` from their columns.
    """
    window_ops = {
        name: latest_or_first(name) for name in (*signals, *COHORT_COLUMNS)
    } | {"from_end": rows_from_end()}
    return preaggregate_series(
        add_age_group(charts, signals).sweep(window_ops),
        window_sizes,
        COHORT_COLUMNS,
        STATIC_COLUMNS,
        signals,
    )


def checkpoint_preaggregates(
    lines_df: DataFrame,
    window_sizes: Sequence[int] = (),
    signals: Sequence[str] = SIGNALS,
) -> DataFrame:
    """Truncate and pre-aggregate the lines, and checkpoint the result because fitting takes several passes.

    The default rollup window is always included alongside ``window_sizes``, as `get_patient_outcomes` depends on it.
    """
    return runtime.checkpoint(
        preaggregate_charts(
            build_truncated_charts(lines_df),
            (RECENT_MEAN.last_lines, *window_sizes),
            signals,
        )
    )


def cohort_means(preagg_df: DataFrame) -> DataFrame:
    """Compute each signal's mean by age group and gender. The mean is over lines, so long stays have more weight."""
    return imputation.fit_cohort_means(
        preagg_df, COHORT_COLUMNS, _get_signal_columns(preagg_df), weight="line_count"
    )


def _compute_imputation_means(preagg_df: DataFrame) -> DataFrame:
    return runtime.broadcast_if_small(cohort_means(preagg_df).drop("line_count"))


def roll_up_patients(
    preagg_df: DataFrame, means_df: DataFrame, rollup: Rollup = RECENT_MEAN
) -> DataFrame:
    """One unscaled row per patient, with signals that were never measured taken from the cohort ``means``."""
    imputed_df = imputation.impute_cohort_means(
        preagg_df, means_df, COHORT_COLUMNS, _get_signal_columns(preagg_df)
    )
    patients_df = rollup.apply(
        imputed_df,
        get_patient_keys(preagg_df),
        STATIC_COLUMNS,
        _get_signal_columns(preagg_df),
        weight="line_count",
    )
    # Copy the length of stay for scaling, because reports slice by its raw value.
    return assign(patients_df, {"iculos_scaled": "CAST(iculos AS DOUBLE)"})


@dataclass(frozen=True)
class Preprocessor:
    """Transforms pre-aggregates into features, using statistics fitted on the training patients."""

    cohort_means: DataFrame
    scaler: Scaler
    rollup: Rollup = RECENT_MEAN

    @classmethod
    def fit(cls, preagg_df: DataFrame, rollup: Rollup = RECENT_MEAN) -> Self:
        """Fit the cohort means and then the scaler. ``preagg_df`` is read twice, so it should be materialized."""
        means_df = _compute_imputation_means(preagg_df)
        return cls(
            means_df, _fit_scaler(roll_up_patients(preagg_df, means_df, rollup)), rollup
        )

    @classmethod
    def from_tables(
        cls, means_df: DataFrame, scaler_df: DataFrame, rollup: Rollup = RECENT_MEAN
    ) -> Self:
        """Build a preprocessor from previously fitted statistics."""
        lookup_df, scaler = runtime.run_concurrently(
            means_df.sparkSession,
            [
                partial(runtime.broadcast_if_small, columns.finite_only(means_df)),
                partial(
                    Scaler.from_table,
                    scaler_df,
                    (*_get_signal_columns(means_df), "iculos_scaled"),
                ),
            ],
        )
        return cls(lookup_df, scaler, rollup)

    @property
    def signals(self) -> tuple[str, ...]:
        """The measurement columns used to build features."""
        return _get_signal_columns(self.cohort_means)

    def features(self, preagg_df: DataFrame) -> DataFrame:
        """Return one row per patient: keys, cohort, raw length of stay and label, followed by the scaled features."""
        return self.scaler.apply(
            roll_up_patients(preagg_df, self.cohort_means, self.rollup)
        ).drop("line_count")


def fit_features(
    charts: Series,
    rollup: Rollup = RECENT_MEAN,
    training: str = "true",
    signals: Sequence[str] = SIGNALS,
) -> tuple[Preprocessor, DataFrame]:
    """Fit a preprocessor on the charts matching the SQL predicate ``training``, and apply it to all charts.

    The features are read from a checkpoint with one row per patient, so they are cheap to reuse.
    """
    preagg_df = runtime.checkpoint(
        preaggregate_charts(charts, [rollup.last_lines], signals)
    )
    return fit_features_from_preaggregates(preagg_df, rollup, training)


def fit_features_from_preaggregates(
    preagg_df: DataFrame, rollup: Rollup, training: str = "true"
) -> tuple[Preprocessor, DataFrame]:
    """Like `fit_features`, but from materialized pre-aggregates. The scaler and the features share a single rollup."""
    means_df = _compute_imputation_means(preagg_df.filter(training))
    patients_df = runtime.checkpoint(
        roll_up_patients(preagg_df, means_df, rollup).drop("line_count")
    )
    scaler = _fit_scaler(patients_df.filter(training))
    return Preprocessor(means_df, scaler, rollup), scaler.apply(patients_df)


def assemble_features(
    features_df: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a ``features`` array for external learners: ``feature_names`` in order, without ID, label or raw stay."""
    return assign(
        features_df, {"features": columns.build_double_array_sql(feature_names)}
    )


def publish_feature_matrix(
    train_df: DataFrame, test_df: DataFrame, output_dir: str
) -> tuple[Preprocessor, DataFrame]:
    """Fit on the training set and write both sets' features to ``feature_matrix``, as columns and as an array."""
    preprocessor, features_df = fit_features(
        build_truncated_charts(union_train_test(train_df, test_df)),
        training=IS_TRAINING,
    )
    return preprocessor, tables.write_parquet(
        assemble_features(features_df), filesystem.join(output_dir, "feature_matrix")
    )


def get_patient_outcomes(df: DataFrame) -> DataFrame:
    """Return the checkpointed labels of patients whose last lines roll up to a label of 0 or 1.

    Accepts lines or pre-aggregates with a ``from_end`` column.
    """
    labels_df = RECENT_MEAN.apply(
        df, get_patient_keys(df), statics=[LABEL_COL], signals=[]
    ).drop("line_count")
    return runtime.checkpoint(filter_labelled(labels_df, LABEL_COL))


def assign_patient_folds(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Assign the labelled patients of a single data set (see `get_patient_outcomes`) to stratified folds."""
    return assign_stratified_folds(
        get_patient_outcomes(df), PATIENT_COL, LABEL_COL, num_folds
    )


def build_features_by_fold(
    lines_df: DataFrame, num_folds: int = NUM_FOLDS
) -> list[DataFrame]:
    """For each fold, return all labelled patients with their ``fold``, imputed and scaled using the other folds."""
    preagg_df = checkpoint_preaggregates(lines_df)
    keys = get_patient_keys(preagg_df)
    folds_df = runtime.checkpoint(
        assign_patient_folds(preagg_df, num_folds).select(*keys, "fold")
    )

    def build_fold_features(fold: int) -> DataFrame:
        preprocessor = Preprocessor.fit(
            preagg_df.join(folds_df.filter(f"fold != {fold}"), keys, "semi")
        )
        return folds_df.join(preprocessor.features(preagg_df), keys)

    return runtime.run_concurrently(
        lines_df.sparkSession,
        [partial(build_fold_features, fold) for fold in range(num_folds)],
    )


def count_imputation_sources(lines_df: DataFrame) -> DataFrame:
    """Count observed, forward-filled, backfilled, cohort-imputed and unfilled values by ``data_set`` and signal.

    Only lines up to onset are counted. The signals do not need to be filled for this: nulls before a patient's
    first reading count as backfilled, and later nulls as forward-filled.
    """
    keys = get_patient_keys(lines_df)
    derived_exprs = {
        "age_group": bin_right_closed("age", AGE_BIN_EDGES),
        "present": not_null_bitmask(SIGNALS),
    }
    flagged_df = assign(columns.finite_only(lines_df), derived_exprs).select(
        *keys, LINE_COL, LABEL_COL, *COHORT_COLUMNS, "present"
    )
    window_ops = {name: latest_or_first(name) for name in COHORT_COLUMNS} | {
        "position": running_total()
    }
    patient_aggs = {"cells": "count(*)"}
    first_reading_exprs = {}
    for bit_index, signal in enumerate(SIGNALS):
        patient_aggs[f"{signal}_own"] = f"sum(getbit(present, {bit_index}))"
        patient_aggs[f"{signal}_first"] = (
            f"min(IF(getbit(present, {bit_index}) = 1, position, NULL))"
        )
        first_reading_exprs[f"{signal}_opening"] = (
            f"min({signal}_first) OVER (PARTITION BY {', '.join(keys)})"
        )
    by_patient_cohort_df = aggregate(
        build_truncated_charts(flagged_df).sweep(window_ops).rows,
        [*keys, *COHORT_COLUMNS],
        patient_aggs,
    )
    signal_aggs = [
        {
            "signal_name": f"'{signal}'",
            "cells": "sum(cells)",
            "own": f"sum({signal}_own)",
            "back": f"sum(IF({signal}_first = {signal}_opening, {signal}_first - 1, 0))",
            "either": f"sum(nvl2({signal}_opening, cells, 0))",
        }
        for signal in SIGNALS
    ]
    by_cohort_df = columns.aggregate_to_rows(
        assign(by_patient_cohort_df, first_reading_exprs),
        ["data_set", *COHORT_COLUMNS],
        signal_aggs,
    )
    has_mean_expr = """bool_or(data_set = 'train' AND either > 0 AND age_group IS NOT NULL AND gender IS NOT NULL)
        OVER (PARTITION BY age_group, gender, signal_name)"""
    return aggregate(
        assign(by_cohort_df, {"has_mean": has_mean_expr}),
        ["data_set", "signal_name"],
        {
            "observed": "sum(own)",
            "carried_forward": "sum(either - own - back)",
            "carried_back": "sum(back)",
            "from_cohort": "sum(IF(has_mean, cells - either, 0))",
            "unfilled": "sum(IF(has_mean, 0, cells - either))",
        },
    )
