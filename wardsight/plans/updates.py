"""Incremental jobs that apply inserts, updates and deletes to stored tables.

Each stored row tracks its source version, so the jobs are idempotent: delivery order does not matter,
duplicate deliveries have no effect, and an interrupted job can safely be rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardsight import runtime, schema
from wardsight.operators.columns import assign, finite_only, select_existing_columns
from wardsight.operators.versions import filter_newer_versions
from wardsight.plans import ingest
from wardsight.plans.bundle import Bundle
from wardsight.plans.preparation import build_truncated_charts, filter_lines_until_onset
from wardsight.plans.scoring import score_charts
from wardsight.schema import INSTANT, LINE_COL, LONG, PATIENT_COL, TEXT
from wardsight.sources import chart_files, filesystem
from wardsight.sources.keyed_table import KeyedTable

UPLOAD_VERSION_COLUMNS = ("uploaded_at", "upload_id")
MESSAGE_VERSION_COLUMNS = ("sent_at", "message_id")
CHART_KEYS = (PATIENT_COL, "folder")
LINE_KEYS = (PATIENT_COL, LINE_COL)

BAD_UPLOAD_LINES_SCHEMA = schema.build_schema(
    file_path=TEXT, line_no=LONG, line_text=TEXT, upload_id=LONG
)

FILE_VERSIONS_SCHEMA = schema.build_schema(
    file_path=TEXT, uploaded_at=INSTANT, upload_id=LONG
)
_UPLOADED_LINES_SCHEMA = StructType(
    [*schema.MERGED_LINES_SCHEMA, *schema.build_schema(upload_id=LONG)]
)
_CORRECTED_LINES_SCHEMA = StructType(
    [
        *schema.CHART_LINES_SCHEMA,
        *schema.build_schema(origin=TEXT, message_id=LONG, sent_at=INSTANT),
    ]
)
_SCORES_SCHEMA = schema.build_schema(patient_id=TEXT, score=schema.DOUBLE)

# Max BIGINT, so a snapshot file takes precedence over any upload with the same timestamp.
_SNAPSHOT_UPLOAD_ID = 2**63 - 1

# Approximate size of one chart line in Parquet.
_LINE_BYTES = 8


def apply_uploads(
    snapshot_df: DataFrame, uploads_df: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert and delete whole charts in the stored ``charts`` table and return the full table.

    If the table does not exist, it is initialized from the chart files in ``snapshot_df``. After that, only
    uploads newer than the stored version of their file are parsed.
    """
    spark = uploads_df.sparkSession
    charts_table = KeyedTable(
        spark,
        filesystem.join(output_dir, "charts"),
        _UPLOADED_LINES_SCHEMA,
        CHART_KEYS,
        LINE_COL,
    )
    quarantine_table = KeyedTable(
        spark,
        filesystem.join(output_dir, "quarantine"),
        BAD_UPLOAD_LINES_SCHEMA,
        ["file_path"],
        LINE_COL,
    )
    versions_table = KeyedTable(
        spark,
        filesystem.join(output_dir, "file_versions"),
        FILE_VERSIONS_SCHEMA,
        ["file_path"],
    )

    def upsert_files(files_df: DataFrame) -> None:
        valid_df, invalid_df = ingest.split_valid_invalid_lines(
            files_df, carry=["upload_id"]
        )
        replaced_files_df = chart_files.with_chart_keys(
            files_df.filter(chart_files.IS_CHART_FILE_EXPR)
        )
        runtime.run_concurrently(
            spark,
            [
                lambda: charts_table.upsert(
                    filter_lines_until_onset(valid_df), delete=replaced_files_df
                ),
                lambda: quarantine_table.upsert(invalid_df, delete=replaced_files_df),
            ],
        )
        # Commit versions last, so a restart before this point treats these files as new and reprocesses them.
        versions_table.upsert(files_df.fillna({"upload_id": _SNAPSHOT_UPLOAD_ID}))

    if not versions_table.exists():
        upsert_files(
            assign(
                snapshot_df,
                {"uploaded_at": "modified_at", "upload_id": "CAST(NULL AS BIGINT)"},
            )
        )
    upsert_files(get_unprocessed_uploads(uploads_df, versions_table))
    return charts_table.read()


def get_unprocessed_uploads(
    uploads_df: DataFrame, versions_table: KeyedTable
) -> DataFrame:
    """Stage and return each file's latest upload if newer than its entry in ``versions_table`` (`FILE_VERSIONS_SCHEMA`)."""
    stored_versions_df = versions_table.lookup(
        runtime.broadcast_if_small(uploads_df.select("file_path").distinct())
    )
    return runtime.stage(
        filter_newer_versions(
            uploads_df, stored_versions_df, ["file_path"], UPLOAD_VERSION_COLUMNS
        )
    )


def upsert_feed(
    lines_df: DataFrame, messages_df: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert ward messages into the stored ``lines`` table, initialized from ``lines_df``, and return the full table.

    ``origin`` indicates whether a line was 'kept' from the initial load, 'updated' or 'inserted'.
    """
    return (
        _upsert_corrected_lines(lines_df, messages_df, output_dir)
        .read()
        .drop("sent_at")
    )


def _upsert_corrected_lines(
    lines_df: DataFrame, messages_df: DataFrame, output_dir: str
) -> KeyedTable:
    lines_table = KeyedTable(
        lines_df.sparkSession,
        filesystem.join(output_dir, "lines"),
        _CORRECTED_LINES_SCHEMA,
        LINE_KEYS,
    )
    if not lines_table.exists():
        initial_metadata = {
            "origin": "'kept'",
            "message_id": "CAST(NULL AS BIGINT)",
            "sent_at": "CAST(NULL AS TIMESTAMP)",
        }
        lines_table.upsert(
            assign(finite_only(lines_df), initial_metadata),
            size=lines_df.count() * _LINE_BYTES,
        )
    existing_df = lines_table.lookup(
        runtime.broadcast_if_small(messages_df.select(PATIENT_COL).distinct())
    )
    changes_df = filter_newer_versions(
        finite_only(messages_df),
        existing_df,
        LINE_KEYS,
        MESSAGE_VERSION_COLUMNS,
        carry=["origin"],
    )
    lines_table.upsert(
        assign(
            changes_df,
            {"origin": "IF(origin IN ('kept', 'updated'), 'updated', 'inserted')"},
        )
    )
    return lines_table


def rescore_changed(
    lines_df: DataFrame, messages_df: DataFrame, bundle: Bundle, output_dir: str
) -> DataFrame:
    """Upsert messages as in `upsert_feed`, then refresh the stored ``scores`` for the affected patients only.

    Returns their old and new scores, and whether the prediction is 'new', 'raised', 'cleared' or the 'same'.
    """
    spark = lines_df.sparkSession
    scores_table = KeyedTable(
        spark, filesystem.join(output_dir, "scores"), _SCORES_SCHEMA, [PATIENT_COL]
    )

    def load_or_initialize_scores() -> DataFrame:
        if not scores_table.exists():
            scores_table.upsert(score_charts(build_truncated_charts(lines_df), bundle))
        return scores_table.read()

    def upsert_and_rescore() -> DataFrame:
        changed_patients_df = runtime.broadcast_if_small(
            messages_df.select(PATIENT_COL).distinct()
        )
        input_columns = [
            *LINE_KEYS,
            *bundle.preparation.signals,
            "age",
            *schema.STATIC_COLUMNS,
        ]
        current_lines_df = runtime.stage(
            select_existing_columns(
                _upsert_corrected_lines(lines_df, messages_df, output_dir).lookup(
                    changed_patients_df
                ),
                input_columns,
            )
        )
        return runtime.checkpoint(
            score_charts(build_truncated_charts(current_lines_df), bundle).select(
                *_SCORES_SCHEMA.names
            )
        )

    old_scores_df, new_scores_df = runtime.run_concurrently(
        spark, [load_or_initialize_scores, upsert_and_rescore]
    )
    scores_table.upsert(new_scores_df)
    old_prediction = bundle.model().predicted("old_score")
    new_prediction = bundle.model().predicted("score")
    return new_scores_df.join(
        old_scores_df.withColumnRenamed("score", "old_score"), PATIENT_COL, "left"
    ).selectExpr(
        PATIENT_COL,
        "old_score",
        "score AS new_score",
        f"""CASE WHEN old_score IS NULL THEN 'new' WHEN {new_prediction} > {old_prediction} THEN 'raised'
            WHEN {new_prediction} < {old_prediction} THEN 'cleared' ELSE 'same' END AS outcome""",
    )
