"""Queries that read, validate, merge and upsert charts."""

from pyspark.sql import DataFrame, SparkSession

from wardsight.plans import ingest, updates
from wardsight.runtime import new_scratch_path, spread
from wardsight.sources import chart_files
from wardsight.sources.catalog import table


def read_chart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of all chart files as one typed table and quarantine the invalid lines."""
    return ingest.read_valid_lines(
        table(spark, data_dir, "chart_files"), new_scratch_path(spark, "lines")
    )


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines rejected during parsing, with the path, line number and text needed to fix them."""
    return chart_files.select_rejected_lines(
        chart_files.parse_lines(spread(table(spark, data_dir, "chart_files")))
    )


def chart_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input file is valid, damaged or empty, and how its header differs from the expected schema."""
    return chart_files.audit_files(table(spark, data_dir, "chart_files"))


def chart_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inconsistencies in hours, age, gender and labels for each training chart."""
    return ingest.audit_consistency(table(spark, data_dir, "train_hours"))


def merge_chart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the chart files at onset, write one CSV table per folder and read the result back."""
    return ingest.merge_charts(
        table(spark, data_dir, "chart_files"), new_scratch_path(spark, "merge")
    )


def upsert_chart_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored charts after applying file inserts, updates and deletes."""
    snapshot_df = table(spark, data_dir, "chart_files")
    uploads_df = table(spark, data_dir, "chart_uploads")
    return updates.apply_uploads(
        snapshot_df, uploads_df, new_scratch_path(spark, "uploads")
    )


def upsert_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored training lines after upserting the ward messages."""
    lines_df = table(spark, data_dir, "train_hours")
    messages_df = table(spark, data_dir, "hour_feed")
    return updates.upsert_feed(lines_df, messages_df, new_scratch_path(spark, "feed"))
