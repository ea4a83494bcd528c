"""Read and inspect tables at user-supplied paths, detecting the storage format automatically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight import runtime, schema
from wardsight.operators.columns import assign
from wardsight.sources import filesystem, keyed_table, tables

_STRING_COLUMNS = ("data_set", "folder", "run_name", schema.PATIENT_COL)
_COLUMN_ALIASES = {
    header: column for column, header in schema.COLUMN_TO_HEADER.items()
} | {"ICULOS_scaled": "iculos_scaled"}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by a job, or a plain Parquet or CSV table.

    Columns that use chart file header names are renamed to their canonical names.
    """
    table_path = tables.resolve_table_path(spark, path)
    if filesystem.find(spark, table_path, keyed_table.MANIFEST_FILE):
        df = keyed_table.KeyedTable.open(spark, path).read()
    elif _is_parquet_table(spark, table_path):
        df = tables.read_parquet(spark, table_path)
    else:
        partition_col = (
            "folder" if filesystem.find(spark, table_path, "folder=*") else None
        )
        df = tables.read_csv(
            spark, table_path, split_by=partition_col, text_columns=_STRING_COLUMNS
        )
    return df.toDF(*[_COLUMN_ALIASES.get(name, name) for name in df.columns])


def _is_parquet_table(spark: SparkSession, table_path: str) -> bool:
    has_parquet_suffix = table_path.rstrip("/").endswith(".parquet")
    return has_parquet_suffix or bool(
        filesystem.find(spark, table_path, "{*.parquet,*=*/*.parquet}")
    )


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """List the older version directories, committed or not, that the table at ``path`` no longer references.

    The library never deletes them. A retention job may do so once no reader is using them.
    """
    active_versions = set()
    if filesystem.find(
        spark, tables.resolve_table_path(spark, path), keyed_table.MANIFEST_FILE
    ):
        active_versions = keyed_table.KeyedTable.open(spark, path).versions_in_use()
    return [
        version_dir
        for version_dir in tables.list_older_versions(spark, path)
        if version_dir.rpartition("/")[2] not in active_versions
    ]


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with `read_table` and cast it to the chart lines schema, filling missing columns with null.

    If ``line_no`` is missing, each patient's lines are assumed to be in order within a single file. Jobs scan
    the lines several times, so any table that is not plain Parquet is staged as Parquet once.
    """
    df = read_table(spark, path)
    if schema.PATIENT_COL not in df.columns:
        raise ValueError(f"The table at {path} has no column {schema.PATIENT_COL}.")
    is_parquet = _is_parquet_table(spark, tables.resolve_table_path(spark, path))
    if schema.LINE_COL not in df.columns:
        row_index = (
            F.col("_metadata.row_index")
            if is_parquet
            else F.monotonically_increasing_id()
        )
        df = df.withColumn(schema.LINE_COL, row_index)
    cast_exprs = {
        field.name: f"CAST({field.name if field.name in df.columns else 'NULL'} AS {field.dataType.simpleString()})"
        for field in schema.CHART_LINES_SCHEMA
    }
    lines_df = assign(df, cast_exprs).select(
        *(["folder"] if "folder" in df.columns else []), *cast_exprs
    )
    return lines_df if is_parquet else runtime.stage(lines_df)
