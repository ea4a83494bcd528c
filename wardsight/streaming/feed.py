"""Streaming jobs over the ward feed, where each message is a complete version of one chart line.

A correction can null out an earlier value or shift an onset, so a patient's result can depend on any earlier line.
Lines are therefore persisted in a table rather than in per-patient streaming state, where a long chart would
have to fit in a single task. Each micro-batch recomputes results for the affected patients from that table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardsight import runtime, schema
from wardsight.operators.columns import aggregate, finite_only
from wardsight.operators.onset import find_truncation_points, flag_label_changes
from wardsight.operators.versions import get_latest_versions, filter_newer_versions
from wardsight.plans.bundle import Bundle
from wardsight.plans.preparation import build_full_charts
from wardsight.plans.scoring import score_charts
from wardsight.plans.updates import LINE_KEYS, MESSAGE_VERSION_COLUMNS
from wardsight.schema import (
    DOUBLE,
    INSTANT,
    INT,
    LABEL_COL,
    LINE_COL,
    LONG,
    PATIENT_COL,
    SIGNALS,
    TEXT,
)
from wardsight.sources import filesystem
from wardsight.sources.keyed_table import KeyedTable
from wardsight.streaming.job import StreamJob

_LINES_SCHEMA = schema.build_schema(
    patient_id=TEXT,
    line_no=LONG,
    message_id=LONG,
    sent_at=INSTANT,
    charted_at=INSTANT,
    **schema.CHART_COLUMN_TYPES,
)
_LATEST_SIGNALS_SCHEMA = schema.build_schema(
    patient_id=TEXT, line_count=LONG, last_line=LONG, **dict.fromkeys(SIGNALS, DOUBLE)
)
_ONSETS_SCHEMA = schema.build_schema(
    patient_id=TEXT,
    onset_line=LONG,
    onset_iculos=LONG,
    onset_at=INSTANT,
    runs=LONG,
    last_kept_line=LONG,
)
_RISK_SCORES_SCHEMA = schema.build_schema(
    patient_id=TEXT, last_line=LONG, score=DOUBLE, probability=DOUBLE, predicted=INT
)


def current_lines(messages: DataFrame, output: str) -> StreamJob:
    """Maintain the latest version of each chart line in the ``lines`` table."""
    lines_table = _open_line_table(messages, output)
    return StreamJob(
        messages, partial(_upsert_messages, lines_table), lines_table, output
    )


def latest_signals(messages: DataFrame, output: str) -> StreamJob:
    """Maintain each patient's latest non-null value of every signal in the ``latest_signals`` table."""
    return _build_per_patient_job(
        messages, output, "latest_signals", _LATEST_SIGNALS_SCHEMA, _get_latest_signals
    )


def onsets(messages: DataFrame, output: str) -> StreamJob:
    """Maintain each patient's first positive line, if any, in the ``onsets`` table."""
    return _build_per_patient_job(
        messages, output, "onsets", _ONSETS_SCHEMA, _detect_onsets
    )


def patient_risk(messages: DataFrame, output: str, bundle: Bundle) -> StreamJob:
    """Maintain a prediction for each patient, based on their full current chart, in the ``risks`` table."""
    return _build_per_patient_job(
        messages,
        output,
        "risks",
        _RISK_SCORES_SCHEMA,
        partial(_compute_risk_scores, bundle=bundle),
    )


def _open_line_table(messages: DataFrame, output: str) -> KeyedTable:
    return KeyedTable(
        messages.sparkSession,
        filesystem.join(output, "lines"),
        _LINES_SCHEMA,
        LINE_KEYS,
    )


def _upsert_messages(
    lines: KeyedTable, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert a micro-batch using a single lookup, and return the affected patients and all their current lines."""
    patients = runtime.broadcast_if_small(batch.select(PATIENT_COL).distinct())
    if not lines.exists():
        return patients, lines.upsert(
            get_latest_versions(finite_only(batch), LINE_KEYS, MESSAGE_VERSION_COLUMNS)
        )
    existing_df = runtime.stage(lines.lookup(patients))
    upserted_df = lines.upsert(
        filter_newer_versions(
            finite_only(batch), existing_df, LINE_KEYS, MESSAGE_VERSION_COLUMNS
        )
    )
    return patients, existing_df.join(upserted_df, list(LINE_KEYS), "anti").unionByName(
        upserted_df
    )


def _build_per_patient_job(
    messages: DataFrame,
    output: str,
    table_name: str,
    table_schema: StructType,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    lines_table = _open_line_table(messages, output)
    target_table = KeyedTable(
        messages.sparkSession,
        filesystem.join(output, table_name),
        table_schema,
        [PATIENT_COL],
    )

    def process_batch(batch: DataFrame) -> None:
        patients, patient_lines = _upsert_messages(lines_table, batch)
        target_table.upsert(transform(patient_lines), delete=patients)

    return StreamJob(messages, process_batch, target_table, output)


def _get_latest_signals(lines: DataFrame) -> DataFrame:
    latest_exprs = {
        signal: f"max_by({signal}, nvl2({signal}, {LINE_COL}, NULL))"
        for signal in SIGNALS
    }
    return aggregate(
        lines,
        [PATIENT_COL],
        {"line_count": "count(*)", "last_line": f"max({LINE_COL})", **latest_exprs},
    )


def _detect_onsets(lines: DataFrame) -> DataFrame:
    lines = runtime.stage(
        lines.select(PATIENT_COL, LINE_COL, LABEL_COL, "iculos", "charted_at")
    )
    positive_line = f"IF({LABEL_COL} = 1, {LINE_COL}, NULL)"
    patients = aggregate(
        flag_label_changes(build_full_charts(lines), LABEL_COL).rows,
        [PATIENT_COL],
        {
            "onset_line": f"min({positive_line})",
            "onset_iculos": f"min_by(iculos, {positive_line})",
            "onset_at": f"min_by(charted_at, {positive_line})",
            "runs": "count_if(starts_run)",
        },
    )
    truncation_points = find_truncation_points(
        lines, [PATIENT_COL], LINE_COL, LABEL_COL
    ).withColumnRenamed("last_kept", "last_kept_line")
    return patients.filter("onset_line IS NOT NULL").join(
        truncation_points, PATIENT_COL
    )


def _compute_risk_scores(lines: DataFrame, bundle: Bundle) -> DataFrame:
    lines = runtime.stage(lines)
    last_lines = aggregate(lines, [PATIENT_COL], {"last_line": f"max({LINE_COL})"})
    return score_charts(build_full_charts(lines), bundle).join(last_lines, PATIENT_COL)
