"""Impute missing values using forward fill, backward fill and cohort means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardsight.operators.columns import aggregate, assign
from wardsight.operators.rollup import plain_mean
from wardsight.operators.series import Series, ffill, latest_or_first, bfill


def forward_fill(series: Series, columns: Sequence[str]) -> Series:
    """Fill nulls with each column's previous non-null value, with no limit on gap length."""
    return series.sweep({column: ffill(f"`{column}`") for column in columns})


def backward_fill(series: Series, columns: Sequence[str]) -> Series:
    """Fill nulls with each column's next non-null value."""
    return series.sweep({column: bfill(f"`{column}`") for column in columns})


def two_way_fill(series: Series, columns: Sequence[str]) -> Series:
    """Forward-fill nulls, then backward-fill leading nulls, using a single sort."""
    return series.sweep({column: latest_or_first(f"`{column}`") for column in columns})


def fit_cohort_means(
    df: DataFrame, cohort_keys: Sequence[str], columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute ``line_count`` and the mean of each column per cohort, excluding rows with a null cohort key.

    ``weight`` is a SQL expression for the number of source lines each row represents.
    """
    mean_exprs = {column: plain_mean(column, weight) for column in columns}
    return aggregate(
        df.dropna(subset=list(cohort_keys)),
        cohort_keys,
        {"line_count": f"sum({weight})", **mean_exprs},
    )


def impute_cohort_means(
    df: DataFrame,
    means_df: DataFrame,
    cohort_keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Fill nulls with the mean of the row's cohort. Nulls remain if the cohort is unknown or has no mean.

    Cohort keys have low cardinality and many rows each, so pass ``means_df`` through `runtime.broadcast_if_small`.
    """
    aliases = {column: f"_cohort_{index}" for index, column in enumerate(columns)}
    lookup_df = means_df.selectExpr(
        *cohort_keys, *[f"`{column}` AS {alias}" for column, alias in aliases.items()]
    )
    fill_exprs = {
        column: f"coalesce(`{column}`, {alias})" for column, alias in aliases.items()
    }
    return assign(df.join(lookup_df, list(cohort_keys), "left"), fill_exprs).selectExpr(
        *[f"`{name}`" for name in df.columns]
    )
