"""Streaming jobs that ingest complete chart files."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardsight import runtime, schema
from wardsight.operators.columns import aggregate
from wardsight.plans import ingest
from wardsight.plans.bundle import Bundle
from wardsight.plans.preparation import build_truncated_charts, filter_lines_until_onset
from wardsight.plans.scoring import score_charts
from wardsight.plans.updates import (
    BAD_UPLOAD_LINES_SCHEMA,
    CHART_KEYS,
    FILE_VERSIONS_SCHEMA,
    get_unprocessed_uploads,
)
from wardsight.schema import DOUBLE, INSTANT, INT, LINE_COL, LONG, TEXT
from wardsight.sources import filesystem
from wardsight.sources.keyed_table import KeyedTable
from wardsight.streaming.job import StreamJob

_TIMESTAMPED_LINES_SCHEMA = StructType(
    [*schema.MERGED_LINES_SCHEMA, *schema.build_schema(modified_at=INSTANT)]
)
_REJECTED_LINES_SCHEMA = schema.build_schema(
    file_path=TEXT, line_no=LONG, line_text=TEXT
)
_PREDICTIONS_SCHEMA = schema.build_schema(
    file_path=TEXT, upload_id=LONG, line_count=LONG, score=DOUBLE, prediction=INT
)


def merge_files(files: DataFrame, output: str) -> StreamJob:
    """Upsert each file's valid lines, truncated at onset, into ``merged`` and its invalid lines into ``quarantine``."""
    spark = files.sparkSession
    merged = KeyedTable(
        spark,
        filesystem.join(output, "merged"),
        _TIMESTAMPED_LINES_SCHEMA,
        CHART_KEYS,
        LINE_COL,
    )
    quarantine = KeyedTable(
        spark,
        filesystem.join(output, "quarantine"),
        _REJECTED_LINES_SCHEMA,
        ["file_path"],
        LINE_COL,
    )

    def process_batch(batch: DataFrame) -> None:
        valid_df, invalid_df = ingest.split_valid_invalid_lines(
            batch, carry=["modified_at"]
        )
        runtime.run_concurrently(
            spark,
            [
                lambda: merged.upsert(filter_lines_until_onset(valid_df)),
                lambda: quarantine.upsert(invalid_df),
            ],
        )

    return StreamJob(files, process_batch, merged, output)


def score_uploads(uploads: DataFrame, output: str, bundle: Bundle) -> StreamJob:
    """Maintain one row in ``predictions`` for each file whose latest upload has a valid line.

    The latest version of a withdrawn file is also tracked, so a late-arriving older upload cannot restore it.
    """
    spark = uploads.sparkSession
    predictions = KeyedTable(
        spark,
        filesystem.join(output, "predictions"),
        _PREDICTIONS_SCHEMA,
        ["file_path"],
    )
    quarantine = KeyedTable(
        spark,
        filesystem.join(output, "quarantine"),
        BAD_UPLOAD_LINES_SCHEMA,
        ["file_path"],
        LINE_COL,
    )
    versions = KeyedTable(
        spark,
        filesystem.join(output, "file_versions"),
        FILE_VERSIONS_SCHEMA,
        ["file_path"],
    )

    def process_batch(batch: DataFrame) -> None:
        files = get_unprocessed_uploads(batch, versions)
        valid_df, invalid_df = ingest.split_valid_invalid_lines(
            files, carry=["upload_id"]
        )
        runtime.run_concurrently(
            spark,
            [
                lambda: predictions.upsert(
                    _predict(files, valid_df, bundle), delete=files
                ),
                lambda: quarantine.upsert(invalid_df, delete=files),
            ],
        )
        # Commit versions last, so a batch retried after a failure still treats these uploads as new and rescores them.
        versions.upsert(files)

    return StreamJob(uploads, process_batch, predictions, output)


def _predict(files: DataFrame, lines: DataFrame, bundle: Bundle) -> DataFrame:
    charts = build_truncated_charts(lines)
    keys = list(CHART_KEYS)
    line_counts = aggregate(
        charts.rows, [*keys, "upload_id"], {"line_count": "count(*)"}
    )
    scored = score_charts(charts, bundle).selectExpr(
        *keys, "score", "predicted AS prediction"
    )
    return scored.join(line_counts, keys).join(
        files.select("upload_id", "file_path"), "upload_id"
    )
