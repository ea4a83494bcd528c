"""Per-series aggregations and rolling window aggregations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardsight.operators.columns import aggregate, assign
from wardsight.operators.series import Series, rows_from_end

TRAILING_BLOCK_ROWS = 2048


def plain_mean(column: str, weight: str = "1") -> str:
    """Build SQL for the mean of a column's non-null values, where each row represents ``weight`` source lines."""
    return f"sum(`{column}` * {weight}) / sum(nvl2(`{column}`, {weight}, NULL))"


def last_weighted_mean(column: str, weight: str = "1") -> str:
    """Build SQL for a mean that gives the last line double weight. Requires a ``from_end`` column.

    Earlier nulls count toward the denominator only. A null on the last line makes the result null.
    """
    return f"(sum(`{column}` * {weight}) + max(IF(from_end = 1, `{column}`, NULL))) / (sum({weight}) + 1)"


MEAN_FUNCTIONS = {"plain": plain_mean, "weighted": last_weighted_mean}


@dataclass(frozen=True)
class Rollup:
    """Averages the last ``last_lines`` lines of each series (0 for all) using one of the `MEAN_FUNCTIONS`."""

    last_lines: int = 10
    mean_kind: str = "plain"

    def __post_init__(self):
        if self.last_lines < 0:
            raise ValueError("last_lines must be positive, or 0 for all lines.")
        if self.mean_kind not in MEAN_FUNCTIONS:
            raise ValueError(
                f"Unknown kind of mean {self.mean_kind!r}; choose from {', '.join(MEAN_FUNCTIONS)}."
            )

    def apply(
        self,
        df: DataFrame,
        keys: Sequence[str],
        statics: Sequence[str],
        signals: Sequence[str],
        weight: str = "1",
    ) -> DataFrame:
        """Compute ``line_count``, the max of each static column and the mean of each signal per key. Requires ``from_end``."""
        recent_df = (
            df.filter(f"from_end <= {self.last_lines}") if self.last_lines > 0 else df
        )
        mean_exprs = {
            signal: MEAN_FUNCTIONS[self.mean_kind](signal, weight) for signal in signals
        }
        return aggregate(
            recent_df,
            keys,
            {
                "line_count": f"sum({weight})",
                **_build_max_aggregates(statics),
                **mean_exprs,
            },
        )


def _build_max_aggregates(columns: Sequence[str]) -> dict[str, str]:
    return {column: f"max(`{column}`)" for column in columns}


def aggregate_max_by_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with the maximum of each column."""
    return aggregate(df, keys, _build_max_aggregates(columns))


def take_last_n_rows(
    df: DataFrame, keys: Sequence[str], order_column: str, n: int
) -> DataFrame:
    """Return the last ``n`` rows of each series (0 for all), with a reverse row number in ``from_end``.

    Spark applies small window group limits to each input partition before the shuffle, so skewed keys shuffle few rows.
    """
    if (
        0
        < n
        <= int(
            df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
        )
    ):
        descending_window = Window.partitionBy(*keys).orderBy(F.desc(order_column))
        numbered_df = df.withColumn("from_end", F.row_number().over(descending_window))
    else:
        numbered_df = (
            Series.of(df, keys, order_column).sweep({"from_end": rows_from_end()}).rows
        )
    return numbered_df.filter(f"from_end <= {n}") if n > 0 else numbered_df


def preaggregate_series(
    series: Series,
    window_sizes: Sequence[int],
    cohort_keys: Sequence[str],
    statics: Sequence[str],
    signals: Sequence[str],
) -> DataFrame:
    """Pre-aggregate rows into buckets that preserve cohort means and `Rollup` results.

    ``series`` must have ``from_end`` and be forward- and backward-filled, so a signal is null on either all or
    none of a series' rows. Each series is reduced to a few buckets per cohort: the last line, the additional lines
    covered by each of the ``window_sizes``, and all older lines. Each bucket has its ``line_count`` and signal means.
    Fitting, per-fold refitting and rollups can then process a few rows per series instead of every line.
    """
    boundaries = sorted({1, *window_sizes} - {0}, reverse=True)
    bucket_expr = f"CASE {' '.join(f'WHEN from_end > {boundary} THEN {boundary + 1}' for boundary in boundaries)} ELSE 1 END"
    max_exprs = _build_max_aggregates(
        [column for column in statics if column not in cohort_keys]
    )
    mean_exprs = {signal: f"sum(`{signal}`) / count(*)" for signal in signals}
    return series.transform(
        lambda df: aggregate(
            assign(df, {"from_end": bucket_expr}),
            [*series.segment_keys, *cohort_keys, "from_end"],
            {"line_count": "count(*)", **max_exprs, **mean_exprs},
        )
    ).rows


def add_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_column: str,
    window_size: int,
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Add or replace columns with SQL aggregates over the current row and the preceding ``window_size - 1`` rows.

    ``position_column`` must be a 1-based row number per key with no gaps. Long series are partitioned into
    blocks, and the trailing rows of each block are replicated into the next to complete its windows.
    """
    block_size = max(TRAILING_BLOCK_ROWS, window_size)
    primary_block = f"`{position_column}` DIV {block_size}"
    last_block = f"(`{position_column}` + {window_size - 1}) DIV {block_size}"
    replicated_df = assign(
        df, {"_block": f"explode(sequence({primary_block}, {last_block}))"}
    )
    window = f"PARTITION BY {', '.join(keys)}, _block ORDER BY `{position_column}` ROWS {window_size - 1} PRECEDING"
    windowed_df = assign(
        replicated_df,
        {name: f"{expr} OVER ({window})" for name, expr in aggregates.items()},
    )
    return windowed_df.filter(f"_block = {primary_block}").drop("_block")
