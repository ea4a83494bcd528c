"""Discretize feature values into small integer bin codes, computed once and reused by every training pass."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardsight import runtime, schema
from wardsight.learners.task import ROUNDING_TOLERANCE, as_matrix
from wardsight.operators.columns import aggregate, aggregate_by_column

# The rank error of a bin edge is at most 1 / QUANTILE_ACCURACY of the total weight.
QUANTILE_ACCURACY = 2_000

# Oversample the quantile edges by this factor so that rare values of low-cardinality features can get their own bins.
EDGE_OVERSAMPLING = 4

_BIN_RANGES_SCHEMA = schema.build_schema(
    feature=schema.LONG, bin=schema.LONG, low=schema.DOUBLE, high=schema.DOUBLE
)


def quantile_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int, weight: str = "1"
) -> DataFrame:
    """Return the ``total_weight`` and equal-weight bin ``edges`` of each column (``feature``) with non-null values.

    ``weight`` is a SQL expression for a small integer. Edges are computed in one pass with mergeable sketches.
    """
    quantiles = ", ".join(f"{i / num_bins!r}D" for i in range(1, num_bins))
    agg_exprs = {
        "total_weight": "count(value)",
        "edges": f"percentile_approx(value, array({quantiles}), {QUANTILE_ACCURACY})",
    }
    replicated_df = df.selectExpr("*", f"explode(sequence(1, {weight})) AS _copy")
    return aggregate_by_column(replicated_df, columns, agg_exprs).filter(
        "total_weight > 0"
    )


@dataclass(frozen=True)
class Binning:
    """Ascending bin thresholds for each feature. A value's bin code is the number of thresholds at or below it.

    Nulls are encoded as ``missing_code``, which is greater than every other code.
    """

    thresholds: Sequence[np.ndarray]
    missing_code: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        max_bins: int,
        categories: Mapping[str, int],
        weight: str = "1",
    ) -> Self:
        """Fit up to ``max_bins`` bins of roughly equal weight per feature, or one per category if it is categorical.

        Each threshold is the midpoint of two adjacent values, so rounding error cannot move a row to another bin.
        """
        edges_df = quantile_edges(df, features, max_bins * EDGE_OVERSAMPLING, weight)
        edges = {row.feature: row.edges for row in edges_df.collect()}
        initial_binning = cls(
            [
                _downsample_edges(edges.get(feature, []), max_bins) + ROUNDING_TOLERANCE
                for feature in features
            ],
            max_bins,
        )
        runtime.ship_package(df.sparkSession)
        bin_ranges_df = aggregate(
            df.select(*features).mapInArrow(
                initial_binning._extents, _BIN_RANGES_SCHEMA
            ),
            ["feature", "bin"],
            {"low": "min(low)", "high": "max(high)"},
        )
        midpoints = [[] for _ in features]
        for lower_bin, upper_bin in pairwise(sorted(bin_ranges_df.collect())):
            if lower_bin.feature == upper_bin.feature:
                midpoints[lower_bin.feature].append(
                    (lower_bin.high + upper_bin.low) / 2
                )
        thresholds = [
            (
                np.arange(1, categories[feature]) - 0.5
                if feature in categories
                else np.array(cut_points)
            )
            for feature, cut_points in zip(features, midpoints, strict=True)
        ]
        return cls(thresholds, max_bins)

    def encode(self, matrix: np.ndarray) -> np.ndarray:
        """Convert a matrix with one row per feature to bin codes."""
        codes = [
            cut_points.searchsorted(values, "right")
            for cut_points, values in zip(self.thresholds, matrix, strict=True)
        ]
        return np.where(np.isnan(matrix), self.missing_code, codes).astype(
            np.min_scalar_type(self.missing_code)
        )

    def _extents(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.full((len(self.thresholds), self.missing_code + 1), np.inf)
        high = -low
        for batch in batches:
            matrix = as_matrix(batch.columns)
            for feature, codes in enumerate(self.encode(matrix)):
                np.fmin.at(low[feature], codes, matrix[feature])
                np.fmax.at(high[feature], codes, matrix[feature])
        non_empty = low <= high
        yield pa.record_batch(
            [*np.nonzero(non_empty), low[non_empty], high[non_empty]],
            names=_BIN_RANGES_SCHEMA.names,
        )


def _downsample_edges(edges: Sequence[float], max_bins: int) -> np.ndarray:
    """Take every n-th edge and deduplicate, using the smallest stride n that yields at most ``max_bins`` bins."""
    candidates = (
        np.unique(edges[stride - 1 :: stride])
        for stride in range(1, EDGE_OVERSAMPLING + 1)
    )
    return next(cut_points for cut_points in candidates if len(cut_points) < max_bins)
