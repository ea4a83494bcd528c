"""Model evaluation: overall metrics, subgroup metrics and feature importance."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame

from wardsight import runtime
from wardsight.functions.bands import bin_left_closed
from wardsight.learners import importance
from wardsight.operators import metrics
from wardsight.operators.columns import aggregate, aggregate_by_column, assign
from wardsight.operators.metrics import Slice
from wardsight.schema import (
    AGE_GROUPS,
    DATA_SETS,
    FEATURES,
    GENDERS,
    LABEL_COL,
    LINE_COL,
    SCALED_FEATURES,
    STAY_BANDS,
    STAY_BIN_EDGES,
    Z_SCORE_BIN_EDGES,
)
from wardsight.sources import filesystem, tables

IS_EVALUABLE = f"{LABEL_COL} IN (0, 1) AND predicted IN (0, 1)"
STAY_BAND_EXPR = f"coalesce(get(array{STAY_BANDS!r}, {bin_left_closed('iculos', STAY_BIN_EDGES)}), 'other')"

_BAND_EDGES = {
    "iculos": STAY_BIN_EDGES,
    "hr": Z_SCORE_BIN_EDGES,
    "temp_c": Z_SCORE_BIN_EDGES,
}
_BAND_INDICES = {column: range(len(edges) - 1) for column, edges in _BAND_EDGES.items()}
_BAND_INDICES |= {"gender": GENDERS, "age_group": AGE_GROUPS}


def compute_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts and classification metrics for each key."""
    return metrics.add_metrics(
        metrics.compute_confusion_counts(scored, keys, LABEL_COL)
    )


def compute_metrics_by_subgroup(
    scored: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics by stay, heart rate and temperature band, gender and age group, including empty subgroups."""
    band_exprs = {
        column: bin_left_closed(column, edges)
        for column, edges in _BAND_EDGES.items()
        if column in scored.columns
    }
    binned_df = assign(scored.filter(IS_EVALUABLE), band_exprs)
    slices = [
        Slice({"slice_by": column, "slice_no": index}, f"{column} = {index}")
        for column, indices in _BAND_INDICES.items()
        for index in indices
        if column in scored.columns
    ]
    return metrics.add_metrics(
        metrics.compute_confusion_by_slice(binned_df, keys, LABEL_COL, slices)
    )


def compute_metrics_by_stay(scored: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Compute metrics by ``model_name``, ``data_set`` and ``stay_band``. The 'all' band includes every patient."""
    keys = ["model_name", "data_set", "stay_band"]
    counts_df = metrics.compute_confusion_counts(
        assign(scored, {"stay_band": STAY_BAND_EXPR}), keys, LABEL_COL
    )
    with_totals_df = assign(
        counts_df, {"stay_band": "explode(array(stay_band, 'all'))"}
    ).filter("stay_band != 'other'")
    key_combinations = product(model_names, DATA_SETS, (*STAY_BANDS, "all"))
    return metrics.add_metrics(
        metrics.sum_confusion_counts(with_totals_df, keys, key_combinations)
    )


def alert_lead_times(hourly_scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first onset line, first alert line and lead time for each patient with an onset or an alert.

    Expects the scored lines of untruncated charts. ``outcome`` is 'early', 'at_onset' or 'late' if both events
    occur, otherwise 'missed' or 'false_alarm'. ``lead_lines`` is based on each line's ``position`` in the chart,
    because line numbers may have gaps.
    """
    first_event_aggs = {
        f"{event}_{suffix}": f"min(IF({flag_col} = 1, {order_col}, NULL))"
        for suffix, order_col in (("line", LINE_COL), ("position", "position"))
        for event, flag_col in (("onset", LABEL_COL), ("alert", "predicted"))
    }
    patients_df = aggregate(
        hourly_scores_df.filter(f"{LABEL_COL} = 1 OR predicted = 1"),
        keys,
        first_event_aggs,
    )
    outcome_expr = """CASE WHEN alert_line IS NULL THEN 'missed' WHEN onset_line IS NULL THEN 'false_alarm'
        WHEN alert_line < onset_line THEN 'early' WHEN alert_line = onset_line THEN 'at_onset' ELSE 'late' END"""
    lead_time_expr = "onset_position - alert_position AS lead_lines"
    return patients_df.selectExpr(
        *keys, "onset_line", "alert_line", lead_time_expr, f"{outcome_expr} AS outcome"
    )


def analyze(
    scored: DataFrame,
    nodes: DataFrame,
    reports: str,
    keys: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Write the subgroup metrics and the feature importances of the models in ``nodes``; return the metrics."""

    def write_subgroup_metrics() -> DataFrame:
        report_df = runtime.checkpoint(compute_metrics_by_subgroup(scored, keys))
        tables.write_csv(report_df, filesystem.join(reports, "subgroups"))
        return report_df

    importances = {
        "split_importance": importance.split_importance(nodes, features),
        "impurity_importance": importance.impurity_importance(nodes, features),
    }
    write_tasks = [
        partial(tables.write_csv, report_df, filesystem.join(reports, name))
        for name, report_df in importances.items()
    ]
    return runtime.run_concurrently(
        scored.sparkSession, [write_subgroup_metrics, *write_tasks]
    )[0]


def compute_feature_drift(features: DataFrame) -> DataFrame:
    """Summarize the z-scores of each scaled feature. Without drift, the mean is 0 and the standard deviation is 1."""
    return aggregate_by_column(
        features,
        SCALED_FEATURES,
        {
            "patients": "count(value)",
            "null_patients": "sum(weight) - count(value)",
            "mean_z": "avg(value)",
            "deviation_z": "stddev_pop(value)",
            "outside_bands": f"count_if(value < {Z_SCORE_BIN_EDGES[0]} OR value >= {Z_SCORE_BIN_EDGES[-1]})",
        },
    )
