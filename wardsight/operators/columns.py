"""Projections, unions and aggregates over many columns at once."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from wardsight.functions.numbers import finite_or_null


def select_existing_columns(frame: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the listed columns in schema order, ignoring any that do not exist."""
    requested_names = set(names)
    return frame.selectExpr(
        *[f"`{name}`" for name in frame.columns if name in requested_names]
    )


def get_remaining_columns(frame: DataFrame, exclude: Iterable[str]) -> list[str]:
    """Return the column names in schema order, omitting those in ``exclude``, such as keys."""
    excluded_names = set(exclude)
    return [name for name in frame.columns if name not in excluded_names]


def assign(frame: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    return frame.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def aggregate(
    frame: DataFrame, keys: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates. With no keys, return exactly one row."""
    return frame.groupBy(*keys).agg(
        *[F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]
    )


def aggregate_to_rows(
    frame: DataFrame, keys: Sequence[str], row_specs: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Compute several output rows per key in one pass, each specified as named SQL aggregates and literals."""
    struct_fields = [
        ", ".join(f"'{name}', {sql}" for name, sql in spec.items())
        for spec in row_specs
    ]
    aggregated = aggregate(
        frame,
        keys,
        {
            "_rows": f"array({', '.join(f'named_struct({fields})' for fields in struct_fields)})"
        },
    )
    return aggregated.select(*keys, F.inline("_rows"))


def aggregate_by_column(
    frame: DataFrame, columns: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Unpivot the numeric ``columns`` and return one row per ``feature``, with SQL aggregates of its ``value``.

    Each value has ``weight`` 1. A null placeholder of weight 0 is added for every column, so that empty input still
    gives one row per column.
    """
    unpivoted = frame.selectExpr(
        f"posexplode({build_double_array_sql(columns)}) AS (place, value)",
        "1 AS weight",
    )
    placeholders = frame.sparkSession.sql(
        f"SELECT explode(sequence(0, {len(columns) - 1})), CAST(NULL AS DOUBLE), 0"
    )
    aggregated = aggregate(unpivoted.union(placeholders), ["place"], expressions)
    return aggregated.selectExpr(
        f"{build_literal_array_sql(columns)}[place] AS feature", *expressions
    )


def build_double_array_sql(columns: Sequence[str]) -> str:
    """Build a SQL array expression of the columns cast to double."""
    return f"array({', '.join(f'CAST(`{column}` AS DOUBLE)' for column in columns)})"


def build_literal_array_sql(names: Iterable[str]) -> str:
    """Build a SQL array expression of the names as string literals."""
    return f"array({', '.join(map(repr, names))})"


def finite_only(frame: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, so that fills and aggregates treat them as missing."""
    float_columns = [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return assign(frame, {name: finite_or_null(f"`{name}`") for name in float_columns})


def union_tables(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_with_source_tag(
    frames: Mapping[object, DataFrame], tag_column: str
) -> DataFrame:
    """Union DataFrames, adding a leading ``tag_column`` that holds the key of each row's source DataFrame."""
    return union_tables(
        frame.select(F.lit(key).alias(tag_column), "*") for key, frame in frames.items()
    )
