"""Queries that stream an input table, run a streaming job on all available data, and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from wardsight.queries.saved_models import load_saved_bundle
from wardsight.runtime import new_scratch_path
from wardsight.sources.catalog import read_table_stream
from wardsight.streaming import feed, files, monitors


def stream_merge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of every ingested chart file after truncation, each exactly once."""
    return files.merge_files(
        read_table_stream(spark, data_dir, "chart_files"),
        new_scratch_path(spark, "stream"),
    ).drain()


def stream_score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current prediction for each uploaded file, after applying corrections and deletions."""
    uploads_df = read_table_stream(spark, data_dir, "chart_uploads")
    bundle = load_saved_bundle(spark, data_dir, "boosting")
    return files.score_uploads(
        uploads_df, new_scratch_path(spark, "stream"), bundle
    ).drain()


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each chart line in the ward feed."""
    return feed.current_lines(
        read_table_stream(spark, data_dir, "hour_feed"),
        new_scratch_path(spark, "stream"),
    ).drain()


def stream_latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last non-null value of each signal for each patient in the ward feed."""
    return feed.latest_signals(
        read_table_stream(spark, data_dir, "hour_feed"),
        new_scratch_path(spark, "stream"),
    ).drain()


def stream_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sepsis label onsets in the ward feed, after applying late-arriving lines and corrections."""
    return feed.onsets(
        read_table_stream(spark, data_dir, "hour_feed"),
        new_scratch_path(spark, "stream"),
    ).drain()


def stream_patient_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current sepsis prediction for each patient in the ward feed."""
    messages_df = read_table_stream(spark, data_dir, "hour_feed")
    bundle = load_saved_bundle(spark, data_dir, "boosting")
    return feed.patient_risk(
        messages_df, new_scratch_path(spark, "stream"), bundle
    ).drain()


def stream_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, mean and range of each signal per charted day of the ward feed."""
    return monitors.daily_coverage(
        read_table_stream(spark, data_dir, "hour_feed"),
        new_scratch_path(spark, "stream"),
    ).drain()


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evaluation metrics by model run and length of stay for the scored patients ingested so far."""
    predictions_df = read_table_stream(spark, data_dir, "past_predictions")
    return monitors.run_quality(
        predictions_df, new_scratch_path(spark, "stream")
    ).drain()
