"""Detect runs of consecutive equal labels and truncate series at outcome onset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardsight.operators.columns import aggregate, assign
from wardsight.operators.series import (
    Series,
    join_per_key,
    lag_non_null,
    running_total,
    total,
)


def find_truncation_points(
    df: DataFrame, keys: Sequence[str], order_column: str, label_column: str
) -> DataFrame:
    """Return the order values of each series' last retained row (``last_kept``) and final row (``last_seen``).

    A series with exactly two label runs is truncated after the first row of the second run. Otherwise, a series
    that starts with label 1 keeps only its first row, and any other is not truncated. Each null label is its own run.

    No sort is needed: there are exactly two runs when there are two distinct labels, their ranges do not overlap,
    and a null label, if present, occurs only once.
    """
    label_ranges_df = aggregate(
        df,
        [*keys, label_column],
        {"opens": f"min(`{order_column}`)", "closes": f"max(`{order_column}`)"},
    )
    has_two_runs = f"count(*) = 2 AND min(closes) < max(opens) AND NOT bool_or(`{label_column}` IS NULL AND opens < closes)"
    starts_positive = f"min_by(`{label_column}`, opens) = 1"
    cutoff_expr = f"CASE WHEN {has_two_runs} THEN max(opens) WHEN {starts_positive} THEN min(opens) ELSE max(closes) END"
    return aggregate(
        label_ranges_df, keys, {"last_kept": cutoff_expr, "last_seen": "max(closes)"}
    )


def truncate_at_onset(series: Series, label_column: str) -> Series:
    """Drop rows after each series' truncation point to prevent leakage of post-outcome data."""
    series_with_cutoff = series.attach(
        _find_truncated_series(series.rows, series.keys, series.order, label_column)
    )
    return series_with_cutoff.transform(
        lambda df: _drop_rows_after_cutoff(df, series.order)
    )


def filter_rows_until_onset(
    df: DataFrame, keys: Sequence[str], order_column: str, label_column: str
) -> DataFrame:
    """Like `truncate_at_onset` when no ordering is needed downstream. Shuffles only if the cutoffs are too large to broadcast."""
    return _drop_rows_after_cutoff(
        join_per_key(
            df,
            _find_truncated_series(df, keys, order_column, label_column),
            keys,
            order_column,
        ),
        order_column,
    )


def _find_truncated_series(
    df: DataFrame, keys: Sequence[str], order_column: str, label_column: str
) -> DataFrame:
    return (
        find_truncation_points(df, keys, order_column, label_column)
        .filter("last_kept < last_seen")
        .drop("last_seen")
    )


def _drop_rows_after_cutoff(df: DataFrame, order_column: str) -> DataFrame:
    return df.filter(f"last_kept IS NULL OR `{order_column}` <= last_kept").drop(
        "last_kept"
    )


def flag_label_changes(series: Series, label_column: str) -> Series:
    """Add ``starts_run``, which is true on the first row, on a label change, and on or directly after a null label."""
    lag_windows = {
        "_last_label": lag_non_null(f"`{label_column}`"),
        "_follows_label": lag_non_null(f"`{label_column}` IS NOT NULL"),
    }
    continues_run = (
        f"coalesce(_follows_label AND `{label_column}` = _last_label, false)"
    )
    return series.sweep(lag_windows).transform(
        lambda df: assign(df, {"starts_run": f"NOT {continues_run}"}).drop(*lag_windows)
    )


def summarize_label_runs(series: Series, label_column: str) -> DataFrame:
    """Return one row per label run, with its 1-based number, label, range and length, and the series' run count."""
    run_start_flag = "CAST(starts_run AS INT)"
    numbered_series = flag_label_changes(series, label_column).sweep(
        {"run_no": running_total(run_start_flag), "runs": total(run_start_flag)}
    )
    return aggregate(
        numbered_series.rows,
        [*series.keys, "run_no", label_column],
        {
            "first_line": f"min(`{series.order}`)",
            "last_line": f"max(`{series.order}`)",
            "line_count": "count(*)",
            "runs": "max(runs)",
        },
    )
