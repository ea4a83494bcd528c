"""Stateful streaming aggregations, backed by Spark's state store.

Duplicates can arrive arbitrarily late, so deduplication state is retained indefinitely. That state is evenly
distributed across tasks; for large streams, use the RocksDB state store to keep it off-heap.
"""

from pyspark.sql import DataFrame

from wardsight import schema
from wardsight.operators import metrics
from wardsight.operators.columns import aggregate_to_rows, assign, finite_only
from wardsight.plans import analysis
from wardsight.schema import DATE, DOUBLE, LABEL_COL, LONG, PATIENT_COL, SIGNALS, TEXT
from wardsight.sources import filesystem
from wardsight.sources.keyed_table import KeyedTable
from wardsight.streaming.job import StreamJob

_MICROSECONDS_PER_DAY = 86_400_000_000

_DAILY_PROFILE_SCHEMA = schema.build_schema(
    charted_day=DATE,
    signal_name=TEXT,
    messages=LONG,
    null_messages=LONG,
    mean=DOUBLE,
    minimum=DOUBLE,
    maximum=DOUBLE,
)
_RUN_QUALITY_SCHEMA = schema.build_schema(
    run_name=TEXT,
    stay_band=TEXT,
    **dict.fromkeys(metrics.CONFUSION_CELLS, LONG),
    **dict.fromkeys(metrics.METRIC_EXPRESSIONS, DOUBLE),
)


def daily_coverage(messages: DataFrame, output: str) -> StreamJob:
    """Maintain each signal's null count, mean and range per charted UTC day in the ``daily_profile`` table."""
    # Derive the date from epoch microseconds so that it is independent of the session time zone.
    micros_since_midnight = f"pmod(unix_micros(charted_at), {_MICROSECONDS_PER_DAY})"
    day_expr = f"date_from_unix_date(CAST((unix_micros(charted_at) - {micros_since_midnight}) DIV {_MICROSECONDS_PER_DAY} AS INT))"
    charted = messages.filter("charted_at IS NOT NULL").selectExpr(
        "message_id", f"{day_expr} AS charted_day", *SIGNALS
    )
    agg_exprs = [
        {
            "signal_name": f"'{signal}'",
            "messages": "count(*)",
            "null_messages": f"count(*) - count({signal})",
            "mean": f"try_divide(sum({signal}), count({signal}))",
            "minimum": f"min({signal})",
            "maximum": f"max({signal})",
        }
        for signal in SIGNALS
    ]
    profile = aggregate_to_rows(
        finite_only(charted).dropDuplicates(["message_id"]), ["charted_day"], agg_exprs
    )
    path = filesystem.join(output, "daily_profile")
    table = KeyedTable(
        messages.sparkSession,
        path,
        _DAILY_PROFILE_SCHEMA,
        ["charted_day", "signal_name"],
    )
    return StreamJob(profile, table.upsert, table, output)


def run_quality(scored: DataFrame, output: str) -> StreamJob:
    """Maintain confusion counts and metrics per model run and length-of-stay band in the ``run_quality`` table."""
    banded = assign(
        scored.filter(analysis.IS_EVALUABLE), {"stay_band": analysis.STAY_BAND_EXPR}
    )
    keys = ["run_name", "stay_band"]
    outcomes = banded.select(*keys, PATIENT_COL, LABEL_COL, "predicted").dropDuplicates(
        ["run_name", PATIENT_COL]
    )
    table = KeyedTable(
        scored.sparkSession,
        filesystem.join(output, "run_quality"),
        _RUN_QUALITY_SCHEMA,
        keys,
    )
    return StreamJob(
        analysis.compute_metrics(outcomes, keys), table.upsert, table, output
    )
