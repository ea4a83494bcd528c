"""Compute histograms and Gaussian kernel density estimates (KDE) as DataFrames for plotting."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from wardsight import runtime
from wardsight.operators.columns import aggregate, assign

# Measured in bandwidths. Beyond this distance, the Gaussian kernel is below 1e-31 of its peak.
KERNEL_TRUNCATION_RADIUS = 12

_GROUP_KEYS = ["chart", "group_value"]


@dataclass(frozen=True)
class Distributions:
    """Value distributions for multiple charts, each comparing groups over a shared range.

    ``counts`` has the ``frequency`` of each ``value`` per ``chart`` and ``group_value``. ``groups`` has
    one row per group: its ``size``, its ``mean``, whether it ``varies``, and its chart's ``lo`` and ``hi``.
    """

    counts: DataFrame
    groups: DataFrame

    @classmethod
    def of(cls, counts_df: DataFrame) -> Self:
        """Checkpoint the value counts and compute per-group statistics, dropping rows with a null group."""
        counts_df = runtime.checkpoint(counts_df.filter("group_value IS NOT NULL"))
        groups_df = aggregate(
            counts_df,
            _GROUP_KEYS,
            {
                "size": "sum(frequency)",
                "mean": "sum(value * frequency) / sum(frequency)",
                "varies": "min(value) < max(value)",
                "lo": "min(min(value)) OVER (PARTITION BY chart)",
                "hi": "max(max(value)) OVER (PARTITION BY chart)",
            },
        )
        return cls(counts_df, runtime.broadcast_if_small(groups_df))

    def histograms(self, num_bins: int) -> DataFrame:
        """Return the edges, ``frequency`` and ``density`` of each group's equal-width bins, including empty bins.

        The last bin includes its upper edge, and each group's density integrates to 1. If a chart has only
        one distinct value, its range is extended by 0.5 on each side.
        """
        groups_df = assign(
            self.groups,
            {"lo": "IF(lo = hi, lo - 0.5D, lo)", "hi": "IF(lo = hi, hi + 0.5D, hi)"},
        )
        bin_no = f"CAST(least(floor(try_divide((value - lo) * {num_bins}, hi - lo)), {num_bins - 1}) AS INT) AS bin_no"
        group_columns = [*_GROUP_KEYS, "size", "lo", "hi"]
        binned_df = self.counts.join(groups_df, _GROUP_KEYS).selectExpr(
            *group_columns, bin_no, "frequency"
        )
        zeros_df = groups_df.selectExpr(
            *group_columns,
            f"explode(sequence(0, {num_bins - 1})) AS bin_no",
            "0L AS frequency",
        )
        bin_width = f"((hi - lo) / {num_bins})"
        return aggregate(
            binned_df.union(zeros_df),
            [*group_columns, "bin_no"],
            {"frequency": "sum(frequency)"},
        ).selectExpr(
            *_GROUP_KEYS,
            "bin_no",
            f"lo + bin_no * {bin_width} AS bin_lo",
            f"lo + (bin_no + 1) * {bin_width} AS bin_hi",
            "frequency",
            f"try_divide(frequency, size * {bin_width}) AS density",
        )

    def curves(
        self, num_points: int, cells_per_bandwidth: int | None = None
    ) -> DataFrame:
        """Estimate each non-constant group's ``density`` at evenly spaced ``x``, using Scott's rule for ``bandwidth``.

        The output also includes the group's ``size`` and the chart's ``span``. If ``cells_per_bandwidth`` is set,
        values are first binned at that resolution and replaced by the bin mean, which bounds the cost regardless
        of cardinality. At 128 cells, the relative error stays near 0.1%, even far into the tails.
        """
        group_columns = [*_GROUP_KEYS, "size", "lo", "span", "bandwidth"]
        stddev = "sqrt(sum(frequency * pow(value - mean, 2)) / (size - 1))"
        non_constant_df = assign(
            self.counts.join(self.groups.filter("varies"), _GROUP_KEYS),
            {"span": "hi - lo"},
        )
        kernels_df = aggregate(
            non_constant_df,
            group_columns[:-1],
            {"bandwidth": f"{stddev} * pow(size, -0.2D)"},
        )
        kernels_df = runtime.broadcast_if_small(kernels_df.filter("bandwidth > 0"))

        values_df = self.counts.join(kernels_df, _GROUP_KEYS)
        if cells_per_bandwidth:
            values_df = aggregate(
                assign(
                    values_df,
                    {"cell": f"rint((value - lo) / bandwidth * {cells_per_bandwidth})"},
                ),
                [*group_columns, "cell"],
                {
                    "value": "sum(value * frequency) / sum(frequency)",
                    "frequency": "sum(frequency)",
                },
            )
        max_index = num_points - 1
        x = f"lo + point_no * span / {max_index}"
        start_index = f"greatest(floor((value - {KERNEL_TRUNCATION_RADIUS} * bandwidth - lo) * {max_index} / span), 0)"
        end_index = f"least(ceil((value + {KERNEL_TRUNCATION_RADIUS} * bandwidth - lo) * {max_index} / span), {max_index})"
        terms_df = values_df.selectExpr(
            "*",
            f"explode(sequence(CAST({start_index} AS INT), CAST({end_index} AS INT))) AS point_no",
        ).selectExpr(
            *group_columns,
            "point_no",
            f"frequency * exp(-0.5D * pow(({x} - value) / bandwidth, 2)) AS mass",
        )
        zeros_df = kernels_df.selectExpr(
            *group_columns,
            f"explode(sequence(0, {max_index})) AS point_no",
            "0D AS mass",
        )
        return aggregate(
            terms_df.union(zeros_df),
            [*group_columns, "point_no"],
            {"mass": "sum(mass)"},
        ).selectExpr(
            *_GROUP_KEYS,
            "point_no",
            f"{x} AS x",
            "bandwidth",
            "mass / (size * bandwidth * sqrt(2 * pi())) AS density",
            "size",
            "span",
        )
