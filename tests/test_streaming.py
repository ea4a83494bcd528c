"""Streaming jobs end with the right table whatever the batches, and across stops in the middle of one."""

import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_concurrently,
    stop_before_completing,
    write_files,
)
from wardsight.queries import ingest_sql, runs_sql, saved_models, streams_sql
from wardsight.sources import chart_files
from wardsight.sources.catalog import TABLE_SCHEMAS, read_parquet_stream
from wardsight.sources.keyed_table import KeyedTable
from wardsight.streaming import feed, files, monitors

# Each job with its input, the table it writes last in a batch, and the SQL for its result.
JOBS = {
    files.merge_files: (
        "chart_files",
        "quarantine",
        streams_sql.DATED_MERGED_LINES_SQL,
    ),
    files.score_uploads: (
        "chart_uploads",
        "file_versions",
        streams_sql.UPLOAD_PREDICTIONS_SQL,
    ),
    feed.current_lines: ("hour_feed", "lines", ingest_sql.CURRENT_MESSAGES_SQL),
    feed.latest_signals: (
        "hour_feed",
        "latest_signals",
        streams_sql.LATEST_SIGNALS_SQL,
    ),
    feed.onsets: ("hour_feed", "onsets", streams_sql.ONSETS_SQL),
    feed.patient_risk: ("hour_feed", "risks", streams_sql.PATIENT_RISK_SQL),
    monitors.daily_coverage: (
        "hour_feed",
        "daily_profile",
        streams_sql.DAILY_COVERAGE_SQL,
    ),
    monitors.run_quality: (
        "past_predictions",
        "run_quality",
        runs_sql.RUN_QUALITY_BY_STAY_SQL,
    ),
}


def run_with_a_stop(spark, bundle, root, build):
    """Deliver the job's odd rows in three files. Its run fails within the second, and the next run catches up."""
    name, home = JOBS[build][0], root / build.__name__
    rows = odd_tables.build_tables(odd_tables.SEED)[name]
    source = home / "source"
    source.mkdir(parents=True)

    def deliver_and_drain(part: int):
        odd_tables.write_rows(rows[part::3], name, source / f"{part}.parquet")
        extras = [bundle] if build in (files.score_uploads, feed.patient_risk) else []
        return build(
            read_parquet_stream(spark, source, TABLE_SCHEMAS[name], files_per_batch=1),
            home,
            *extras,
        ).drain()

    deliver_and_drain(0)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        deliver_and_drain(1)
    return deliver_and_drain(2)


@pytest.fixture(scope="module")
def final_tables(spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    bundle = saved_models.load_saved_bundle(spark, odd_dir, "boosting")
    second_batches = [
        root / build.__name__ / last / "v00000002"
        for build, (_, last, _) in JOBS.items()
    ]
    with stop_before_completing(*second_batches):
        return run_concurrently(partial(run_with_a_stop, spark, bundle, root), JOBS)


@pytest.mark.parametrize("build", JOBS, ids=lambda build: build.__name__)
def test_batches_and_stops_do_not_change_the_result(final_tables, odd_dir, build):
    assert_matches_sql(final_tables[build].result(), JOBS[build][2], odd_dir)


def test_a_watched_folder_takes_files_with_old_timestamps_and_quarantines_bad_lines(
    spark, tmp_path
):
    # The chart text is made up for the test.
    root = write_files(
        tmp_path / "charts",
        {"train/p_1.psv": "HR\n80", "train/empty.psv": "", "train/p.bak": "HR\n1"},
    )

    def job():
        return files.merge_files(
            chart_files.read_chart_folder_stream(spark, root), tmp_path / "output"
        )

    job().drain()
    write_files(tmp_path / "charts", {"test/p 2.psv": "HR\nerr\n90"})
    os.utime(tmp_path / "charts/test/p 2.psv", (1e6, 1e6))
    query = job().start("1 second")
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(job().table.read(), "folder", "patient_id", "hr") == [
        ("test", "p 2", 90.0),
        ("train", "p_1", 80.0),
    ]
    assert collect_sorted_rows(
        KeyedTable.open(spark, tmp_path / "output/quarantine").read()
    ) == [("test/p 2.psv", 1, "err")]
