"""Ingestion jobs that merge folders of chart files into tables.

``files_df`` has the columns ``file_path`` and ``file_text``, as returned by `chart_files.read_chart_folder`.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsight import runtime, schema
from wardsight.functions.names import parent_folder
from wardsight.operators.columns import aggregate, assign
from wardsight.operators.series import Series, lag_non_null
from wardsight.plans.preparation import filter_lines_until_onset, build_full_charts
from wardsight.sources import chart_files, filesystem, tables

_FOLDER_FINGERPRINT_SCHEMA = schema.build_schema(
    folder=schema.TEXT, fingerprint=schema.TEXT
)


class MergeResult(NamedTuple):
    """The stored ``lines`` of the truncated charts, and for each ``folder`` whether this run ``built`` its table."""

    lines: DataFrame
    folders: DataFrame


def split_valid_invalid_lines(
    files_df: DataFrame, carry: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Parse the files once and return the valid and rejected lines. Both keep the files' ``carry`` columns."""
    parsed_df = runtime.stage(chart_files.parse_lines(runtime.spread(files_df), carry))
    return chart_files.select_valid_lines(
        parsed_df, carry
    ), chart_files.select_rejected_lines(parsed_df, carry)


def read_valid_lines(files_df: DataFrame, output: str) -> DataFrame:
    """Return the valid lines and write the rejected ones to ``quarantine``."""
    valid_df, rejected_df = split_valid_invalid_lines(files_df)
    tables.write_parquet(rejected_df, filesystem.join(output, "quarantine"))
    return valid_df


def merge_charts(files_df: DataFrame, output: str) -> DataFrame:
    """Write the truncated charts to ``merged`` as one CSV table per folder, overwriting any previous output.

    A folder with no valid lines gets a header-only table. Returns the lines read back from storage.
    """
    path = filesystem.join(output, "merged")
    folders = files_df.filter(chart_files.IS_CHART_FILE_EXPR).select(
        parent_folder("file_path")
    )
    tables.write_csv(
        filter_lines_until_onset(read_valid_lines(files_df, output)),
        path,
        split_by="folder",
        groups=folders,
    )
    return tables.read_csv(
        files_df.sparkSession, path, schema.MERGED_LINES_SCHEMA, split_by="folder"
    )


def merge_charts_cached(
    files_df: DataFrame, output: str, folders: Iterable[str] | None = None
) -> MergeResult:
    """Write one Parquet table of truncated charts per folder, by default for every folder with a chart file.

    A complete table is reused without parsing its source files; if their paths or modification times have changed,
    a ValueError is raised. All missing tables are built together as one version of ``merged_folders``, so the
    number of Spark jobs does not depend on the number of folders. A failed run deletes its version, and a killed
    run leaves it uncommitted, so it is never read.
    """
    spark = files_df.sparkSession
    path = filesystem.join(output, "merged_folders")
    charts = files_df.filter(chart_files.IS_CHART_FILE_EXPR).withColumn(
        "folder", parent_folder("file_path")
    )
    if folders is not None:
        charts = charts.filter(F.col("folder").isin(list(folders)))

    def read_stored_table(table_name: str, table_schema: StructType) -> DataFrame:
        table_paths = [
            filesystem.join(version, table_name)
            for version in tables.list_complete_versions(spark, path)
        ]
        reader = spark.read.schema(table_schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*table_paths)
            if table_paths
            else runtime.create_local_df(spark, [], table_schema)
        )

    fingerprints_df = charts.groupBy("folder").agg(
        tables.fingerprint("file_path", "modified_at")
    )
    status_df = fingerprints_df.join(
        read_stored_table("folders", _FOLDER_FINGERPRINT_SCHEMA).toDF(
            "folder", "earlier"
        ),
        "folder",
        "left",
    )
    status_df = runtime.checkpoint(
        status_df.withColumn("built", F.col("earlier").isNull())
    )
    [(changed_folder, has_new_folders)] = status_df.selectExpr(
        "min(IF(earlier != fingerprint, folder, NULL))", "any(built)"
    ).collect()
    if changed_folder is not None:
        raise ValueError(
            f"Folder {changed_folder!r} was merged from other input. Give new data a new output folder."
        )
    if has_new_folders:
        with tables.new_version(spark, path) as version:
            _merge_folders(
                charts,
                status_df.filter("built").select(*_FOLDER_FINGERPRINT_SCHEMA.names),
                version,
            )
    requested_folders_df = runtime.broadcast_if_small(status_df.select("folder"))
    lines = read_stored_table("lines", schema.MERGED_LINES_SCHEMA).join(
        requested_folders_df, "folder", "semi"
    )
    return MergeResult(lines, status_df.select("folder", "built"))


def _merge_folders(charts: DataFrame, folders: DataFrame, version: str) -> None:
    valid_df, rejected_df = split_valid_invalid_lines(
        charts.join(runtime.broadcast_if_small(folders), "folder", "semi")
    )
    lines = filter_lines_until_onset(valid_df).withColumn(
        "table", tables.encode_partition_name("folder")
    )
    writers = {
        "lines": lines.write.partitionBy("table"),
        "quarantine": rejected_df.write,
        "folders": folders.write,
    }
    write_tasks = [
        partial(writer.parquet, filesystem.join(version, table_name))
        for table_name, writer in writers.items()
    ]
    runtime.run_concurrently(charts.sparkSession, write_tasks)


def audit_consistency(lines: DataFrame) -> DataFrame:
    """Count each patient's violations of the data quality assumptions that preprocessing relies on.

    Hours should increase by one, age and gender should be constant, and the label should never revert to 0.
    """
    charts = build_full_charts(lines)
    lagged_charts = charts.sweep(
        {
            "last_hour": lag_non_null("iculos"),
            "last_label": lag_non_null(schema.LABEL_COL),
        }
    )
    count_aggs = {
        "line_count": "count(*)",
        "null_hours": "count_if(iculos IS NULL)",
        "backward_steps": "count_if(iculos < last_hour)",
        "forward_jumps": "count_if(try_subtract(iculos, 1) > last_hour)",
        "null_labels": f"count_if({schema.LABEL_COL} IS NULL)",
        "label_drops": f"count_if({schema.LABEL_COL} = 0 AND last_label = 1)",
    }
    counts_df = _aggregate_with_distinct_counts(lagged_charts, count_aggs).selectExpr(
        *charts.keys,
        *(
            "line_count",
            "null_hours",
            "line_count - null_hours - hours AS repeated_hours",
        ),
        *(
            "backward_steps",
            "forward_jumps",
            "ages",
            "genders",
            "null_labels",
            "label_drops",
        ),
    )
    violations_expr = "null_hours + repeated_hours + backward_steps + forward_jumps + null_labels + label_drops"
    return assign(
        counts_df, {"consistent": f"ages = 1 AND genders = 1 AND {violations_expr} = 0"}
    )


def _aggregate_with_distinct_counts(
    charts: Series, count_aggs: Mapping[str, str]
) -> DataFrame:
    """Compute ``count_aggs`` and the exact distinct counts ``hours``, ``ages`` and ``genders`` for each chart.

    COUNT(DISTINCT) would keep an entry for nearly every line, so hours are packed into 64-bit bitmaps instead.
    """
    distinct_cols = ("hour_block", "age", "gender")
    bitmaps_df = aggregate(
        assign(charts.segmented, {"hour_block": "shiftright(iculos, 6)"}),
        [*charts.segment_keys, *distinct_cols],
        {**count_aggs, "hour_bits": "bit_or(shiftleft(1L, int(iculos & 63)))"},
    )
    by_value_df = bitmaps_df.groupingSets(
        [[*charts.keys, column] for column in distinct_cols],
        *charts.keys,
        *distinct_cols,
    ).agg(
        F.expr("grouping(hour_block) = 0 AS is_by_hour"),
        F.expr("zeroifnull(bit_count(bit_or(hour_bits))) AS hours"),
        *(F.sum(name).alias(name) for name in count_aggs),
    )
    total_aggs = {
        name: f"sum(IF(is_by_hour, {name}, 0))" for name in (*count_aggs, "hours")
    }
    return aggregate(
        by_value_df,
        charts.keys,
        total_aggs | {"ages": "count(age)", "genders": "count(gender)"},
    )
