"""Standardize columns using the mean and population standard deviation of the training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight import runtime, schema
from wardsight.functions.numbers import double
from wardsight.operators.columns import aggregate_by_column, assign

# Means of identical readings can differ by floating-point error, so treat a relative range this small as constant.
CONSTANT_TOLERANCE = 1e-13


def compute_scaling_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``non_null`` count, mean (``center``) and stddev (``spread``) per ``feature``. Constant columns get spread 1."""
    is_constant = (
        f"max(value) - min(value) <= {double(CONSTANT_TOLERANCE)} * abs(max(value))"
    )
    stddev_expr = f"IF({is_constant}, 1D, stddev_pop(value))"
    return aggregate_by_column(
        df,
        columns,
        {"non_null": "count(value)", "center": "avg(value)", "spread": stddev_expr},
    )


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding each column's mean and standard deviation. Both are None for a column with no values."""

    statistics: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit a scaler on ``columns`` in a single pass over ``df``."""
        return cls.from_table(compute_scaling_statistics(df, columns), columns)

    @classmethod
    def from_table(cls, stats_df: DataFrame, columns: Sequence[str]) -> Self:
        """Load a scaler for ``columns`` from a DataFrame with one row of ``center`` and ``spread`` per ``feature``."""
        rows = stats_df.filter(F.col("feature").isin(list(columns))).collect()
        stats_by_feature = {row.feature: (row.center, row.spread) for row in rows}
        if missing_columns := [
            column for column in columns if column not in stats_by_feature
        ]:
            raise ValueError(
                f"The scaler has no statistics for {', '.join(missing_columns)}."
            )
        return cls({column: stats_by_feature[column] for column in columns})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame that `from_table` can load."""
        return runtime.create_local_df(
            spark,
            [(name, *stats) for name, stats in self.statistics.items()],
            schema.SCALER_SCHEMA,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its z-score."""
        z_score_exprs = {
            column: f"(`{column}` - {double(mean)}) / {double(stddev)}"
            for column, (mean, stddev) in self.statistics.items()
        }
        return assign(df, z_score_exprs)
