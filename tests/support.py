"""Helpers for comparing Spark results with SQL and with expected rows."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardsight.sources import filesystem
from wardsight.sources.catalog import TABLE_SCHEMAS
from wardsight.sources.tables import COMPLETE_MARKER


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(statement))


def run_concurrently[Case, Result](
    func: Callable[[Case], Result], cases: Iterable[Case]
) -> dict[Case, Future[Result]]:
    """Run cases in a thread pool, as small Spark jobs leave most cores idle. Errors surface in each case's future."""
    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(func, case) for case in cases}


def run_queries(
    spark: SparkSession, data_dir: str, queries: Iterable[Callable]
) -> dict[Callable, Future[pa.Table]]:
    """Run the queries concurrently against ``data_dir`` and return a future for each result."""
    return run_concurrently(lambda query: query(spark, data_dir).toArrow(), queries)


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to integers and sort by all columns, with floating-point columns last."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    sort_keys = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_keys])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats are compared with a tolerance; null never equals NaN."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_array_equal(
                actual[name].is_null(), expected[name].is_null(), err_msg=name
            )
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                (left, right) for left, right in row_pairs if left[name] != right[name]
            )
            raise AssertionError(
                f"Column {name} differs: got {actual_row}, expected {expected_row}"
            )


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the result of the DuckDB SQL statement."""
    assert_same_table(df.toArrow(), run_sql(statement, data_dir))


def collect_column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by the ``order_by`` columns or, by default, the column itself."""
    return [row[name] for row in df.orderBy(*order_by or (name,)).collect()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def write_files(root: Path, contents: Mapping[str, str]) -> str:
    """Write each text to its relative path under ``root``, without newline translation."""
    root.mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


@contextmanager
def stop_before_completing(*versions: Path) -> Iterator[None]:
    """Inject one failure per table version, after its data is written but before its completion marker is created."""
    original_create = filesystem.create
    pending_versions = set(versions)

    def create_or_fail(spark: SparkSession, path: str, content: bytes = b"") -> None:
        if Path(path).name == COMPLETE_MARKER and Path(path).parent in pending_versions:
            pending_versions.remove(Path(path).parent)
            raise InterruptedError("stopped on purpose")
        original_create(spark, path, content)

    with patch.object(filesystem, "create", create_or_fail):
        yield
