"""Compute summary statistics and missingness for many columns at once. Apply `finite_only` to the input first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, FractionalType, IntegralType

from wardsight import runtime, schema
from wardsight.functions.numbers import safe_divide
from wardsight.operators.columns import (
    aggregate,
    aggregate_to_rows,
    build_double_array_sql,
    build_literal_array_sql,
    assign,
)
from wardsight.operators.series import Series, running_total

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# A KLL sketch of this size has about 0.03% rank error; an HLL sketch with 2^14 buckets has about 0.8% relative error.
QUANTILE_SKETCH_SIZE = 12_000
DISTINCT_SKETCH_BITS = 14

# Per-partition sketches are merged into this many buckets before the final merge in a single task.
SKETCH_BUCKETS = 512

_SQL_TYPE_BY_KIND = {"integer": "BIGINT", "decimal": "DOUBLE", "text": "STRING"}


def _unpivot_non_null(
    rows: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null ``value``, with its index in ``columns`` (``place``) and the ``id_columns``."""
    return rows.selectExpr(
        *id_columns, f"posexplode({build_double_array_sql(columns)}) AS (place, value)"
    ).filter("value IS NOT NULL")


def compute_value_counts(
    rows: DataFrame, columns: Sequence[str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``frequency`` of each non-null ``value`` per ``column_name`` and group.

    Readings repeat often, so the result is much smaller than the input while still describing the full distribution.
    """
    counts_df = aggregate(
        _unpivot_non_null(rows, columns, group_keys),
        ["place", *group_keys, "value"],
        {"frequency": "count(*)"},
    )
    return counts_df.selectExpr(
        f"{build_literal_array_sql(columns)}[place] AS column_name",
        *group_keys,
        "value",
        "frequency",
    )


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column.

    Quartiles are linearly interpolated from cumulative counts of the sorted distinct values, so no task holds a whole column.
    """
    counts_df = runtime.checkpoint(compute_value_counts(rows, columns))
    totals_df = aggregate(
        counts_df,
        ["column_name"],
        {
            "non_null": "sum(frequency)",
            "mean": "sum(value * frequency) / sum(frequency)",
        },
    )
    cumulative_df = (
        Series.of(counts_df, ["column_name"], "value")
        .sweep({"reached": running_total("frequency")})
        .rows
    )

    def build_quantile_sql(probability: float) -> str:
        position = f"{probability}D * (non_null - 1)"
        lower, upper = (
            f"min(IF(reached > {round_func}({position}), value, NULL))"
            for round_func in ("floor", "ceil")
        )
        return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"

    sum_of_squares = (
        "IF(min(value) = max(value), 0, sum(frequency * pow(value - mean, 2)))"
    )
    summary_df = aggregate(
        cumulative_df.join(runtime.broadcast_if_small(totals_df), "column_name"),
        ["column_name", "non_null", "mean"],
        {
            "deviation": f"sqrt(try_divide({sum_of_squares}, non_null - 1))",
            "minimum": "min(value)",
            **{
                name: build_quantile_sql(probability)
                for name, probability in QUARTILES.items()
            },
            "maximum": "max(value)",
        },
    )
    return _add_missing_column_rows(summary_df, columns, counts=["non_null"])


def _add_missing_column_rows(
    report_df: DataFrame, columns: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Ensure the report has a row for each column. Columns with no values get 0 for ``counts`` and null elsewhere."""
    column_names_df = runtime.create_local_df(
        report_df.sparkSession,
        zip(columns),
        schema.build_schema(column_name=schema.TEXT),
    )
    return column_names_df.join(report_df, "column_name", "left").fillna(
        0, list(counts)
    )


def describe_text(rows: DataFrame, column: str) -> DataFrame:
    """Return one row with a text column's non-null count, distinct count and most frequent value.

    Ties are broken by ascending code-point order.
    """
    counts_df = aggregate(
        rows.dropna(subset=[column]), [column], {"frequency": "count(*)"}
    )
    return aggregate(
        counts_df,
        [],
        {
            "non_null": "coalesce(sum(frequency), 0)",
            "distinct_values": "count(*)",
            "top_value": f"min(named_struct('rarity', -frequency, 'value', `{column}`)).value",
            "top_frequency": "coalesce(max(frequency), 0)",
        },
    )


def _build_partial_sketches(
    rows: DataFrame,
    columns: Sequence[str],
    sketch_expr: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Return up to `SKETCH_BUCKETS` rows per ``column_name``, each with a ``non_null`` count and a partial ``sketch``.

    ``sketch_expr`` is a SQL aggregate over the output of `_unpivot_non_null`.
    """
    values_df = assign(
        _unpivot_non_null(rows, columns, id_columns),
        {"lane": f"spark_partition_id() % {SKETCH_BUCKETS}"},
    )
    sketches_df = aggregate(
        values_df, ["place", "lane"], {"non_null": "count(*)", "sketch": sketch_expr}
    )
    return sketches_df.selectExpr(
        f"{build_literal_array_sql(columns)}[place] AS column_name",
        "non_null",
        "sketch",
    )


def estimate_quartiles(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return an ``estimate`` per column and ``quartile`` (1 to 3), computed in a single pass with KLL sketches."""
    sketches_df = _build_partial_sketches(
        rows, columns, f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE})"
    )
    probabilities = ", ".join(f"{probability}D" for probability in QUARTILES.values())
    quantiles_expr = f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch), array({probabilities}))"
    merged_df = aggregate(
        sketches_df,
        ["column_name"],
        {"non_null": "sum(non_null)", "estimates": quantiles_expr},
    )
    return (
        _add_missing_column_rows(merged_df, columns, counts=["non_null"])
        .selectExpr("*", "explode(sequence(1, 3)) AS quartile")
        .selectExpr(
            "column_name",
            "quartile",
            "non_null",
            "get(estimates, quartile - 1) AS estimate",
        )
    )


def count_observations(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each key's row count (``line_count``) and non-null count per column (``n_<column>``)."""
    count_exprs = {f"n_{column}": f"count(`{column}`)" for column in columns}
    return aggregate(rows, keys, {"line_count": "count(*)", **count_exprs})


def build_coverage_aggregates(column: str, threshold_percent: float) -> dict[str, str]:
    """Build SQL aggregates over `count_observations` output for a column's null rate and key coverage."""
    null_count = f"coalesce(sum(line_count - `n_{column}`), 0)"
    covered_key_count = f"count_if(`n_{column}` > 0)"
    return {
        "null_lines": null_count,
        "null_share": safe_divide(null_count, "sum(line_count)"),
        "patients_with_value": covered_key_count,
        "coverage": safe_divide(covered_key_count, "count(*)"),
        "relevant": f"{covered_key_count} * 100 > count(*) * {threshold_percent}",
    }


def compute_coverage(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    threshold_percent: float,
) -> DataFrame:
    """Compute coverage per column. A column is ``relevant`` if strictly more than ``threshold_percent`` of keys have a value."""
    row_exprs = [
        {
            "column_name": f"'{column}'",
            **build_coverage_aggregates(column, threshold_percent),
        }
        for column in columns
    ]
    return aggregate_to_rows(count_observations(rows, keys, columns), [], row_exprs)


def estimate_coverage(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    threshold_percent: float,
) -> DataFrame:
    """Approximate `compute_coverage` with one HyperLogLog sketch per column to avoid shuffling by key."""
    hashed_df = assign(rows, {"_key": f"xxhash64({', '.join(keys)})"})
    sketches_df = _build_partial_sketches(
        hashed_df,
        ["_key", *columns],
        f"hll_sketch_agg(_key, {DISTINCT_SKETCH_BITS})",
        ["_key"],
    )
    merged_df = aggregate(
        sketches_df,
        ["column_name"],
        {
            "non_null": "sum(non_null)",
            "patients_with_value": "hll_sketch_estimate(hll_union_agg(sketch))",
        },
    )
    estimates_df = _add_missing_column_rows(
        merged_df, ["_key", *columns], counts=["non_null", "patients_with_value"]
    )
    estimates_df = assign(
        estimates_df,
        {"patients": "max(IF(column_name = '_key', patients_with_value, 0)) OVER ()"},
    )
    is_relevant = f"patients_with_value * 100 > patients * {threshold_percent}"
    return assign(
        estimates_df.filter("column_name != '_key'"), {"likely_relevant": is_relevant}
    )


def profile_columns(rows: DataFrame, length_columns: Sequence[str] = ()) -> DataFrame:
    """Return each column's position, type category, exact non-null and distinct counts, and numeric min and max.

    Text columns listed in ``length_columns`` also get the total length of their values. Two tables with the same
    profile very likely contain the same data, so it can serve as a reconciliation check after a data transfer.
    """
    column_kinds = {
        field.name: _classify_data_type(field.dataType) for field in rows.schema
    }
    structs_sql = ", ".join(
        _build_tagged_value_sql(name, kind) for name, kind in column_kinds.items()
    )
    values_df = rows.selectExpr(f"inline(array({structs_sql}))").dropna(
        "all", subset=list(_SQL_TYPE_BY_KIND)
    )
    stats_df = aggregate(
        aggregate(values_df, values_df.columns, {"frequency": "count(*)"}),
        ["column_name"],
        {
            "non_null": "sum(frequency)",
            "distinct_values": "count(*)",
            "minimum": "min(coalesce(`decimal`, `integer`))",
            "maximum": "max(coalesce(`decimal`, `integer`))",
            "total_length": "sum(frequency * length(text))",
        },
    )
    return _add_missing_column_rows(
        stats_df, rows.columns, counts=["non_null", "distinct_values", "total_length"]
    ).selectExpr(
        "column_name",
        f"CAST(array_position({build_literal_array_sql(column_kinds)}, column_name) AS INT) AS column_no",
        f"element_at({build_literal_array_sql(column_kinds.values())}, column_no) AS kind",
        "non_null",
        "distinct_values",
        "minimum",
        "maximum",
        f"IF(array_contains({build_literal_array_sql(length_columns)}, column_name), total_length, NULL) AS total_length",
    )


def _classify_data_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "integer"
    return "decimal" if isinstance(data_type, FractionalType) else "text"


def _build_tagged_value_sql(column: str, kind: str) -> str:
    """Build a SQL struct with the column name and one field per kind, setting only the matching field to preserve precision."""
    field_exprs = dict.fromkeys(_SQL_TYPE_BY_KIND, "NULL") | {kind: f"`{column}`"}
    fields_sql = ", ".join(
        f"'{field}', CAST({expr} AS {_SQL_TYPE_BY_KIND[field]})"
        for field, expr in field_exprs.items()
    )
    return f"named_struct('column_name', {column!r}, {fields_sql})"
