"""Catalog of the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardsight import schema
from wardsight.operators.columns import union_with_source_tag
from wardsight.sources import filesystem

TABLE_SCHEMAS = {
    "train_hours": schema.CHART_LINES_SCHEMA,
    "test_hours": schema.CHART_LINES_SCHEMA,
    "chart_files": schema.CHART_FILES_SCHEMA,
    "chart_uploads": schema.CHART_UPLOADS_SCHEMA,
    "hour_feed": schema.FEED_MESSAGES_SCHEMA,
    "past_predictions": schema.SCORED_PATIENTS_SCHEMA,
    "saved_cohorts": schema.COHORT_MEANS_SCHEMA,
    "saved_scaler": schema.SCALER_SCHEMA,
    "saved_trees": schema.TREE_NODES_SCHEMA,
}


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        filesystem.join(data_dir, f"{table_name}.parquet")
    )


def read_train_and_test_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the train and test chart lines, tagged with a ``data_set`` column."""
    return union_with_source_tag(
        {name: table(spark, data_dir, f"{name}_hours") for name in schema.DATA_SETS},
        "data_set",
    )


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table listed in `TABLE_SCHEMAS` as a stream."""
    # The streaming file source only accepts a single file if it is given as a glob pattern.
    return read_parquet_stream(
        spark,
        filesystem.join(data_dir, f"{{{table_name}.parquet}}"),
        TABLE_SCHEMAS[table_name],
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table_schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive at ``path``, regardless of their modification time."""
    reader = spark.readStream.schema(table_schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))
