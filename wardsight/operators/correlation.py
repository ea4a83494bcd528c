"""Pearson correlation of every pair of columns, using pairwise-complete observations."""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight import runtime, schema
from wardsight.operators.columns import aggregate

# If centering leaves less than this fraction of a sum of squares, catastrophic cancellation makes it unreliable.
MIN_CENTERED_RATIO = 1e-3

_MOMENTS_SCHEMA = schema.build_schema(
    a=schema.LONG,
    b=schema.LONG,
    n=schema.LONG,
    products=schema.DOUBLE,
    **{
        f"{moment}_{side}": schema.DOUBLE
        for side in "ab"
        for moment in ("mean", "squares")
    },
)


def correlation_pairs(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column pair, with its ``correlation`` and number of complete rows (``line_count``).

    ``column_a`` is the later of the two in ``columns``. The correlation is null if either column is constant on the
    pair's complete rows. Hundreds of SQL aggregates would exceed codegen limits, so each task reduces its partition
    to centered moments, which Spark then merges.
    """
    return _compute_lower_triangle(rows, columns).filter("column_a != column_b")


def _compute_lower_triangle(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the rows of `correlation_pairs` plus the diagonal, where each column is paired with itself."""
    spark = rows.sparkSession
    runtime.ship_package(spark)
    values = rows.selectExpr(*[f"CAST(`{column}` AS DOUBLE)" for column in columns])
    moments = runtime.checkpoint(
        values.mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
    )

    global_means = aggregate(
        moments,
        ["a", "b"],
        {f"center_{side}": f"sum(n * mean_{side}) / sum(n)" for side in "ab"},
    )
    norm_a, norm_b = (
        f"sqrt(sum(squares_{side} + n * pow(mean_{side} - center_{side}, 2)))"
        for side in "ab"
    )
    comoment = "sum(products + n * (mean_a - center_a) * (mean_b - center_b))"
    both_vary = " AND ".join(
        f"(max(squares_{side}) > 0 OR min(mean_{side}) < max(mean_{side}))"
        for side in "ab"
    )
    correlation = f"IF({both_vary}, try_divide({comoment}, {norm_a} * {norm_b}), NULL)"
    # Safe to broadcast: there is one row of means per column pair, regardless of the input row count.
    moments_with_means = moments.join(F.broadcast(global_means), ["a", "b"])
    merged = aggregate(
        moments_with_means,
        ["a", "b"],
        {"line_count": "sum(n)", "correlation": correlation},
    )
    pairs = runtime.create_local_df(
        spark,
        [
            (a, b, columns[a], columns[b])
            for a in range(len(columns))
            for b in range(a + 1)
        ],
        schema.build_schema(
            a=schema.LONG, b=schema.LONG, column_a=schema.TEXT, column_b=schema.TEXT
        ),
    )
    return (
        pairs.join(merged, ["a", "b"], "left").drop("a", "b").fillna({"line_count": 0})
    )


def compute_correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `correlation_pairs` as a square, symmetric matrix with one row per ``column_name``.

    The diagonal is 1, or null for a column that is constant or has no values.
    """
    symmetric_pairs = _compute_lower_triangle(rows, columns).selectExpr(
        "stack(2, column_a, column_b, column_b, column_a) AS (column_name, other)",
        "IF(column_a = column_b, rint(correlation), correlation) AS correlation",
    )
    pivot_expressions = {
        column: f"max(IF(other = '{column}', correlation, NULL))" for column in columns
    }
    return aggregate(symmetric_pairs, ["column_name"], pivot_expressions)


class _PairwiseMoments(NamedTuple):
    """Square matrices whose entry (a, b) describes column a over the rows where both a and b have a value.

    Where the column is constant, ``mean`` is exactly that value and ``squares`` is exactly 0.
    """

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        """Compute all pairs' moments with matrix products, then recompute near-constant pairs individually."""
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        indicators = is_finite.astype(np.float64)
        n = indicators @ indicators.T
        column_means = (
            values.sum(axis=1, where=is_finite) / np.maximum(n.diagonal(), 1)
        )[:, None]
        deviations = np.where(is_finite, values - column_means, 0)
        sums = deviations @ indicators.T
        raw_squares = deviations**2 @ indicators.T
        mean_shift = sums / np.maximum(n, 1)
        moments = cls(
            n,
            column_means + mean_shift,
            raw_squares - sums * mean_shift,
            deviations @ deviations.T - sums * mean_shift.T,
        )

        is_unstable = (n > 0) & (moments.squares <= MIN_CENTERED_RATIO * raw_squares)
        for a, b in np.argwhere(np.tril(is_unstable | is_unstable.T)):
            pair_values = values[[a, b]].compress(is_finite[a] & is_finite[b], axis=1)
            means = pair_values[:, 0] + (pair_values - pair_values[:, :1]).mean(axis=1)
            centered = pair_values - means[:, None]
            indices = ([a, b], [b, a])
            moments.mean[indices], moments.squares[indices] = means, (
                centered**2
            ).sum(axis=1)
            moments.products[indices] = centered[0] @ centered[1]
        return moments

    def merge(self, other: Self) -> Self:
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        mean_shift = delta * (other.n / np.maximum(n, 1))
        squares = self.squares + other.squares + self.n * mean_shift * delta
        return type(self)(
            n,
            self.mean + mean_shift,
            squares,
            self.products + other.products + self.n * mean_shift * delta.T,
        )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_moments = map(_PairwiseMoments.of, batches)
    if (first := next(batch_moments, None)) is None:
        return
    n, mean, squares, products = reduce(_PairwiseMoments.merge, batch_moments, first)
    a, b = np.nonzero(np.tril(n))
    moment_columns = [
        n[a, b].astype(np.int64),
        products[a, b],
        mean[a, b],
        squares[a, b],
        mean[b, a],
        squares[b, a],
    ]
    yield pa.record_batch([a, b, *moment_columns], names=_MOMENTS_SCHEMA.names)
