"""Tests for physical plan structure and the safeguards that keep data on the executors."""

import io
import re
from contextlib import redirect_stdout
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_physical_plan, collect_sorted_rows
from wardsight import runtime, schema
from wardsight.operators import imputation
from wardsight.operators.series import MIN_SPLIT_ROWS_CONFIG_KEY
from wardsight.plans import ingest, preparation, updates
from wardsight.queries import features, lines, profiles, runs
from wardsight.sources import chart_files, filesystem
from wardsight.sources.catalog import table


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session with automatic broadcast joins disabled, to get the plans used for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture(scope="module")
def lopsided_lines(spark):
    """Return skewed, staged data: one chart long enough to be split (onset at line 350) and one short chart."""
    session = spark.newSession()
    session.conf.set(MIN_SPLIT_ROWS_CONFIG_KEY, "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    rows = [
        ("long", line_no, {120: 60.0, 300: 90.0}.get(line_no), int(line_no >= 350))
        for line_no in range(400)
    ]
    ddl_schema = "patient_id string, line_no long, hr double, sepsis_label int"
    return runtime.stage(
        session.createDataFrame(
            [*rows, ("short", 0, None, 0), ("short", 1, 70.0, 0)], ddl_schema
        )
    )


def test_truncation_imputation_and_rollup_shuffle_lines_once(large_spark, sample_dir):
    plan = get_physical_plan(features.saved_feature_matrix(large_spark, sample_dir))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n[ :+-]*(\w+)", plan)
    assert sorted(shuffle_inputs) == ["FileScan", "HashAggregate", "HashAggregate"]
    assert len(re.findall(r"- Window ", plan)) == 1


def test_onset_truncation_shuffles_only_with_too_many_cut_points(
    large_spark, splitting_spark, odd_dir
):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        lines.onset_cut(large_spark, odd_dir)
    )
    assert re.search(
        r"ShuffledHashJoin \[patient_id.*_segment",
        get_physical_plan(lines.onset_cut(splitting_spark, odd_dir)),
    )


def test_last_lines_limit_is_applied_before_shuffle(large_spark, sample_dir):
    plan = get_physical_plan(lines.last_ten_lines(large_spark, sample_dir))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_parser_codegen_is_within_jit_method_size_limit(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    parsed_df = chart_files.parse_lines(table(session, sample_dir, "chart_files"))
    with redirect_stdout(io.StringIO()) as codegen_output:
        parsed_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output.getvalue())))
        < 8000
    )


def test_only_large_files_are_shuffled_for_parsing(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    file_rows = [
        ("short.psv", None, "HR" + "\n80" * 900),
        ("long.psv", None, "HR" + "\n80" * 50_000),
    ]
    parsed_df = chart_files.parse_lines(
        runtime.stage(
            runtime.create_local_df(session, file_rows, schema.CHART_FILES_SCHEMA)
        )
    )
    small_file_plan, large_file_plan = get_physical_plan(parsed_df).split("Exchange")
    assert (
        f"<= {chart_files.LARGE_FILE_BYTES}" in small_file_plan
        and "FileScan" in small_file_plan
    )
    assert (
        large_file_plan.count("FileScan") == 1
        and f"> {chart_files.LARGE_FILE_BYTES}" in large_file_plan
    )
    partition_counts_df = (
        parsed_df.selectExpr("file_path", "spark_partition_id()")
        .distinct()
        .groupBy("file_path")
        .count()
    )
    assert dict(partition_counts_df.collect()) == {"short.psv": 1, "long.psv": 8}


def test_oversized_chart_windows_are_partitioned_by_segment(splitting_spark, odd_dir):
    plan = get_physical_plan(
        preparation.preaggregate_charts(
            preparation.build_truncated_charts(
                table(splitting_spark, odd_dir, "train_hours")
            )
        )
    )
    window_partition_keys = re.findall(r"windowspecdefinition\(([^()]*)line_no", plan)
    assert window_partition_keys
    assert all("_segment" in keys for keys in window_partition_keys)


def test_carry_over_scan_is_filtered_to_split_charts(lopsided_lines):
    filled_df = imputation.two_way_fill(
        preparation.build_full_charts(lopsided_lines), ["hr"]
    ).rows
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(patient_id,long\).*hr:double",
        get_physical_plan(filled_df),
    )
    assert [row.hr for row in sorted(filled_df.collect())] == [60.0] * 300 + [
        90.0
    ] * 100 + [70.0] * 2


def test_onset_truncation_preserves_carry_over_filter_pushdown(lopsided_lines):
    filled_df = imputation.two_way_fill(
        preparation.build_truncated_charts(lopsided_lines), ["hr"]
    ).rows
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(patient_id,long\).*hr:double",
        get_physical_plan(filled_df),
    )
    assert [row.hr for row in sorted(filled_df.collect())] == [60.0] * 300 + [
        90.0
    ] * 51 + [70.0] * 2


def test_leading_nulls_are_filled_without_aggregating_whole_chart(spark):
    readings = {
        "a": [None, 2.0, None, 3.0],
        "b": [None, None],
        "c": [None, None, 7.0],
        "d": [None],
    }
    rows = [
        (key, line_no, value)
        for key, values in readings.items()
        for line_no, value in enumerate(values)
    ]
    charts = preparation.build_full_charts(
        spark.createDataFrame(rows, "patient_id string, line_no long, hr double")
    )
    filled_df = imputation.two_way_fill(charts, ["hr"]).rows
    assert not re.search(r"\bfirst\(", get_physical_plan(filled_df))
    assert [row.hr for row in sorted(filled_df.collect())] == [
        2.0,
        2.0,
        2.0,
        3.0,
        None,
        None,
        7.0,
        7.0,
        7.0,
        None,
    ]


def test_audit_counts_distinct_hours_exactly_without_shuffling_by_hour(large_spark):
    hours = [-(2**63), -65, -64, -1, 0, 63, 64, 127, 63, -1, None, 2**63 - 1, 0]
    rows = [
        ("a", line_no, hour, float(line_no % 3), line_no % 2, 0)
        for line_no, hour in enumerate(hours)
    ]
    ddl_schema = "patient_id string, line_no long, iculos long, age double, gender int, sepsis_label int"
    audit_df = ingest.audit_consistency(
        large_spark.createDataFrame(
            [*rows, ("b", 0, None, None, None, None)], ddl_schema
        )
    )
    assert not re.search(
        r"Exchange hashpartitioning.*iculos", get_physical_plan(audit_df)
    )
    actual = collect_sorted_rows(
        audit_df,
        "patient_id",
        "line_count",
        "null_hours",
        "repeated_hours",
        "ages",
        "genders",
    )
    assert actual == [("a", 13, 1, 3, 3, 2), ("b", 1, 1, 0, 0, 0)]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (lines.label_runs, {"patient_id", "line_no", "sepsis_label"}),
        (
            profiles.cohort_prevalence,
            {"patient_id", "line_no", "age", "gender", "sepsis_label"},
        ),
        (profiles.describe_patient_ids, {"patient_id"}),
        (runs.run_metrics, {"run_name", "patient_id", "sepsis_label", "predicted"}),
    ],
)
def test_scans_prune_unused_columns(large_spark, sample_dir, query, columns):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(query(large_spark, sample_dir))
    )
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == columns


def test_parsing_and_preparation_avoid_python_udfs_and_cross_joins(
    large_spark, sample_dir
):
    dfs = [
        chart_files.parse_lines(table(large_spark, sample_dir, "chart_files")),
        *(
            query(large_spark, sample_dir)
            for query in (
                lines.cohort_means,
                lines.imputation_sources,
                runs.run_disagreement,
            )
        ),
    ]
    for df in dfs:
        assert not re.search(
            "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(df)
        )


@pytest.mark.parametrize(("max_rows", "broadcast"), [(10, True), (9, False)])
def test_lookup_is_broadcast_only_within_row_limit(large_spark, max_rows, broadcast):
    joined_df = large_spark.range(100).join(
        runtime.broadcast_if_small(large_spark.range(10), max_rows), "id"
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == broadcast
    assert joined_df.count() == 10


def test_feed_upsert_writes_base_lines_once(spark, odd_dir, tmp_path, monkeypatch):
    written_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        written_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    base_df = table(spark, odd_dir, "train_hours")
    empty_feed_df = table(spark, odd_dir, "hour_feed").limit(0)
    assert (
        updates.upsert_feed(base_df, empty_feed_df, str(tmp_path)).count()
        == sum(written_counts)
        == base_df.count()
    )


def test_scratch_path_is_under_shared_dir(spark):
    assert runtime.new_scratch_path(spark, "example").startswith(
        runtime.get_shared_dir(spark)
    )


def test_cluster_without_shared_dir_raises():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)


def test_scratch_scope_deletes_only_data_staged_inside_it(spark):
    unscoped_df = runtime.stage(spark.range(3))
    with runtime.scratch_scope(spark):
        [scoped_file] = runtime.run_concurrently(
            spark, [lambda: runtime.stage(spark.range(3)).inputFiles()[0]]
        )
        assert filesystem.exists(spark, scoped_file)
    assert not filesystem.exists(spark, scoped_file)
    assert unscoped_df.count() == 3
