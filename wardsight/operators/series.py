"""Ordered per-key window operations that stay parallel under data skew.

A window over ``PARTITION BY key`` sends each key to a single task. `Series` instead splits each skewed key
into contiguous segments and evaluates the window per segment. Cross-segment state, such as the last value
before a segment, comes from a carry table with one row per segment. Segment boundaries are quantiles of
the order column, so gaps in that column do not matter. Boundaries affect only load balancing, never results.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wardsight import runtime
from wardsight.operators.columns import aggregate, assign

# A key is considered skewed if its row count exceeds both the average rows per task and this minimum.
MIN_SPLIT_ROWS = 50_000
MIN_SPLIT_ROWS_CONFIG_KEY = "spark.wardsight.minSplitRows"
SEGMENTS_PER_PARTITION = 4
SAMPLES_PER_SEGMENT = 32

_SEGMENT_COLUMNS = ("_is_split", "_segment")


@dataclass(frozen=True)
class SegmentedWindow:
    """A window function over a segmented series, defined by three SQL templates.

    ``summary`` aggregates one segment. ``carry`` is a window expression over the ``{summary}`` values of a
    series' segments. ``result`` is a window expression over a segment's rows, where ``{carried}`` is that
    segment's carry, or null if the series is not split. ``{on_first_row}`` and ``{on_last_row}`` hold the carry
    only on the segment's first or last row; merging them into a window's input avoids widening every sorted row.
    Templates can reference ``{order}`` and the frames ``{before}``, ``{so_far}``, ``{from_here}``, ``{after}``
    and ``{whole}``. The forward-looking frames, ``{from_here}`` and ``{after}``, use descending order.
    """

    summary: str
    carry: str
    result: str


def _build_first_non_null_sql(expr: str) -> str:
    return f"min_by({expr}, nvl2({expr}, {{order}}, NULL))"


def _build_last_non_null_sql(expr: str) -> str:
    return f"max_by({expr}, nvl2({expr}, {{order}}, NULL))"


def ffill(expr: str) -> SegmentedWindow:
    """Build a window that fills nulls with the previous non-null value."""
    return SegmentedWindow(
        _build_last_non_null_sql(expr),
        "last({summary}, true) OVER {before}",
        f"last(coalesce({expr}, {{on_first_row}}), true) OVER {{so_far}}",
    )


def lag_non_null(expr: str) -> SegmentedWindow:
    """Build a window that returns the last non-null value before the current row."""
    return replace(
        ffill(expr), result=f"coalesce(last({expr}, true) OVER {{before}}, {{carried}})"
    )


def bfill(expr: str) -> SegmentedWindow:
    """Build a window that fills nulls with the next non-null value."""
    return SegmentedWindow(
        _build_first_non_null_sql(expr),
        "last({summary}, true) OVER {after}",
        f"last(coalesce({expr}, {{on_last_row}}), true) OVER {{from_here}}",
    )


def latest_or_first(expr: str) -> SegmentedWindow:
    """Like `ffill`, but also fill leading nulls with the series' first non-null value."""
    seeded_expr = f"coalesce({expr}, {{on_first_row}})"
    return SegmentedWindow(
        f"named_struct('opening', {_build_first_non_null_sql(expr)}, 'closing', {_build_last_non_null_sql(expr)})",
        "coalesce(last({summary}.closing, true) OVER {before}, first({summary}.opening, true) OVER {whole})",
        # Spark short-circuits `nth_value` once it finds a match, whereas `first` scans all rows.
        f"coalesce(last({seeded_expr}, true) OVER {{so_far}}, nth_value({seeded_expr}, 1) IGNORE NULLS OVER {{whole}})",
    )


def running_total(expr: str = "1") -> SegmentedWindow:
    """Build an inclusive running sum of a non-null expression. The default gives the 1-based row number."""
    return SegmentedWindow(
        f"sum({expr})",
        "sum({summary}) OVER {before}",
        f"sum({expr}) OVER {{so_far}} + coalesce({{carried}}, 0)",
    )


def running_bits(expr: str) -> SegmentedWindow:
    """Build an inclusive running bitwise OR of a non-null integer expression."""
    return SegmentedWindow(
        f"bit_or({expr})",
        "bit_or({summary}) OVER {before}",
        f"bit_or({expr}) OVER {{so_far}} | coalesce({{carried}}, 0)",
    )


def total(expr: str = "1") -> SegmentedWindow:
    """Build a sum of a non-null expression over the entire series. The default gives the row count."""
    return SegmentedWindow(
        f"sum({expr})",
        "sum({summary}) OVER {whole}",
        f"coalesce({{carried}}, sum({expr}) OVER {{whole}})",
    )


def rows_from_end() -> SegmentedWindow:
    """Build a 1-based row number counted from the end of the series. Reuses the ascending sort of other windows."""
    return SegmentedWindow(
        "count(*)",
        "sum({summary}) OVER {whole} - sum({summary}) OVER {so_far}",
        "count(*) OVER {whole} - count(*) OVER {so_far} + 1 + coalesce({carried}, 0)",
    )


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``keys`` and ordered by ``order``. Neither may be null, and ``order`` must be unique per key."""

    segmented: DataFrame
    keys: tuple[str, ...]
    order: str
    segment_starts: DataFrame | None
    split_keys: tuple[tuple, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_column: str,
        min_split_rows: int | None = None,
    ) -> Self:
        """Detect skewed keys and split them into segments. ``df`` is scanned repeatedly, so it should be materialized.

        ``min_split_rows`` overrides the session config for the row count below which a key is never split.
        """
        keys = tuple(keys)
        min_rows = min_split_rows or int(
            df.sparkSession.conf.get(MIN_SPLIT_ROWS_CONFIG_KEY, str(MIN_SPLIT_ROWS))
        )
        boundaries_by_key = _sample_segment_boundaries(df, keys, order_column, min_rows)
        if not boundaries_by_key:
            return cls(df, keys, order_column, None)
        boundary_schema = StructType([df.schema[key] for key in keys]).add(
            "_starts", ArrayType(df.schema[order_column].dataType)
        )
        boundary_rows = [
            (*key, boundaries) for key, boundaries in boundaries_by_key.items()
        ]
        boundaries_df = F.broadcast(
            runtime.create_local_df(df.sparkSession, boundary_rows, boundary_schema)
        )
        segmented_df = assign(
            df.join(boundaries_df, list(keys), "left"),
            {"_is_split": "_starts IS NOT NULL", "_segment": "0"},
        )
        # Binary search over the segment boundaries, unrolled to stay within whole-stage codegen.
        for bit in reversed(
            range(max(map(len, boundaries_by_key.values())).bit_length())
        ):
            is_at_or_after_boundary = (
                f"get(_starts, _segment + {2**bit - 1}) <= `{order_column}`"
            )
            segmented_df = assign(
                segmented_df,
                {"_segment": f"_segment + IF({is_at_or_after_boundary}, {2**bit}, 0)"},
            )
        return cls(
            segmented_df.drop("_starts"),
            keys,
            order_column,
            boundaries_df,
            tuple(boundaries_by_key),
        )

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame without the internal segment columns."""
        return self.segmented.drop(*_SEGMENT_COLUMNS)

    @property
    def segment_keys(self) -> list[str]:
        """The columns that identify a segment. After `sweep`, grouping by them requires no additional shuffle."""
        return [*self.keys, *(() if self.segment_starts is None else _SEGMENT_COLUMNS)]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``func`` to filter rows or modify columns other than the key, order and segment columns."""
        return replace(self, segmented=func(self.segmented))

    def attach(self, lookup_df: DataFrame) -> Self:
        """Left-join a DataFrame with at most one row per key, replicating that row for each segment of a split key."""
        if self.segment_starts is not None:
            lookup_df = (
                lookup_df.join(self.segment_starts, list(self.keys), "left")
                .selectExpr(
                    "*",
                    "_starts IS NOT NULL AS _is_split",
                    "explode(sequence(0, coalesce(array_size(_starts), 0))) AS _segment",
                )
                .drop("_starts")
            )
        # The lookup side is much smaller per task, so use a shuffle hash join to avoid sorting the large side.
        lookup_df = lookup_df.hint("shuffle_hash")
        return self.transform(
            lambda df: df.repartition(*self.segment_keys).join(
                lookup_df, self.segment_keys, "left"
            )
        )

    def sweep(self, windows: Mapping[str, SegmentedWindow]) -> Self:
        """Add or replace columns by evaluating ``windows`` in one sorted pass. Every window reads the original input columns."""
        df, carry_columns = self.segmented, {}
        if self.segment_starts is not None:
            carry_columns = {
                name: f"_carried_{index}" for index, name in enumerate(windows)
            }
            carries_df = self._carries(
                {carry_columns[name]: window for name, window in windows.items()}
            )
            df = df.repartition(*self.segment_keys).join(
                F.broadcast(carries_df), self.segment_keys, "left"
            )
        frames = _build_window_frames(self.segment_keys, self.order)
        result_exprs = {
            name: window.result.format(
                **_build_carry_expressions(carry_columns.get(name), self.order),
                **frames,
            )
            for name, window in windows.items()
        }
        return replace(
            self,
            segmented=assign(df, result_exprs).drop(
                "_opens", "_closes", *carry_columns.values()
            ),
        )

    def _split_rows(self) -> DataFrame:
        """Return the rows of split keys. Filtering on literal key values enables predicate pushdown."""
        df = self.segmented.filter("_is_split")
        for key, values in zip(
            self.keys, zip(*self.split_keys, strict=True), strict=True
        ):
            if all(isinstance(value, str | int) for value in values):
                df = df.filter(F.col(f"`{key}`").isin(*values))
        return df

    def _carries(self, windows: Mapping[str, SegmentedWindow]) -> DataFrame:
        """Compute the carry table: one row per segment of a split key, so at most two rows per segment boundary."""
        order_expr = f"`{self.order}`"
        range_exprs = {"_opens": f"min({order_expr})", "_closes": f"max({order_expr})"}
        summaries_df = aggregate(
            self._split_rows(),
            self.segment_keys,
            range_exprs
            | {
                column: window.summary.format(order=order_expr)
                for column, window in windows.items()
            },
        )
        frames = _build_window_frames(self.keys, "_segment")
        return assign(
            summaries_df,
            {
                column: window.carry.format(summary=column, **frames)
                for column, window in windows.items()
            },
        )


def join_per_key(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], order_column: str | None
) -> DataFrame:
    """Left-join a DataFrame with at most one row per key. Use when no subsequent `Series.sweep` would shuffle ``df`` anyway.

    If ``lookup_df`` is small enough, it is broadcast to avoid shuffling ``df``. Otherwise a shuffle join is used,
    with skewed keys split by ``order_column``. Pass None for ``order_column`` if every key has only a few rows.
    """
    lookup_df = runtime.checkpoint(lookup_df)
    if runtime.can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    if order_column is None:
        return df.join(lookup_df, list(keys), "left")
    return Series.of(df, keys, order_column).attach(lookup_df).rows


def _build_carry_expressions(
    carry_column: str | None, order_column: str
) -> dict[str, str]:
    carry_exprs = {
        "carried": carry_column,
        "on_first_row": f"IF(`{order_column}` = _opens, {carry_column}, NULL)",
        "on_last_row": f"IF(`{order_column}` = _closes, {carry_column}, NULL)",
    }
    return carry_exprs if carry_column else dict.fromkeys(carry_exprs, "NULL")


def _build_window_frames(keys: Sequence[str], order_column: str) -> dict[str, str]:
    window = f"PARTITION BY {', '.join(f'`{key}`' for key in keys)} ORDER BY `{order_column}`"
    return {
        "before": f"({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "so_far": f"({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)",
        "from_here": f"({window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)",
        "after": f"({window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "whole": f"({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    }


def _sample_segment_boundaries(
    df: DataFrame, keys: tuple[str, ...], order_column: str, min_rows: int
) -> dict[tuple, list]:
    """Return, for each skewed key, the order values at which its second and subsequent segments start.

    Boundaries are estimated from a random sample of keys and order values. Segment size is a fixed fraction
    of the rows per task, so the sample size and the number of boundaries depend only on the number of tasks,
    not on the row count. Only the boundaries are collected to the driver.
    """
    spark = df.sparkSession
    row_count = df.count()
    rows_per_task = max(row_count // runtime.get_shuffle_parallelism(spark), min_rows)
    if row_count <= rows_per_task:
        return {}
    rows_per_segment = math.ceil(rows_per_task / SEGMENTS_PER_PARTITION)
    stride = min(SAMPLES_PER_SEGMENT, rows_per_segment)
    sample_df = (
        df.select(*keys, order_column)
        .dropna()
        .sample(stride / rows_per_segment, seed=0)
    )
    samples_by_key_df = aggregate(
        sample_df, keys, {"_drawn": f"sort_array(collect_list(`{order_column}`))"}
    )
    skewed_keys_df = samples_by_key_df.filter(
        f"size(_drawn) > {stride * SEGMENTS_PER_PARTITION}"
    )
    boundaries_df = assign(
        skewed_keys_df,
        {
            "_drawn": f"filter(_drawn, (at, place) -> place > 0 AND place % {stride} = 0)"
        },
    )
    return {row[:-1]: row[-1] for row in boundaries_df.collect()}
