"""DuckDB SQL for the expected output tables of the streaming jobs once all input has been processed."""

from wardsight.queries.features_sql import build_saved_features_sql
from wardsight.queries.ingest_sql import (
    CURRENT_MESSAGES_SQL,
    CURRENT_UPLOADS_SQL,
    FILE_KEYS_SQL,
    MERGED_LINES_SQL,
    build_merged_lines_sql,
)
from wardsight.queries.lines_sql import (
    FINITE_COLUMNS_SQL,
    build_truncation_sql,
    render_per_column,
    build_run_numbers_sql,
)
from wardsight.queries.saved_models_sql import scores
from wardsight.schema import SIGNALS

_CHART_KEYS_SQL = "folder, patient_id"

DATED_MERGED_LINES_SQL = f"""
SELECT * FROM ({MERGED_LINES_SQL})
JOIN (SELECT {FILE_KEYS_SQL}, modified_at FROM chart_files WHERE ends_with(file_path, '.psv')) USING ({_CHART_KEYS_SQL})"""

UPLOAD_PREDICTIONS_SQL = f"""
WITH lines AS MATERIALIZED ({build_merged_lines_sql(CURRENT_UPLOADS_SQL)})
SELECT file_path, upload_id, line_count, score, predicted AS prediction
FROM (SELECT *, {FILE_KEYS_SQL} FROM ({CURRENT_UPLOADS_SQL}) WHERE ends_with(file_path, '.psv'))
JOIN (SELECT {_CHART_KEYS_SQL}, count(*) AS line_count FROM lines GROUP BY {_CHART_KEYS_SQL}) USING ({_CHART_KEYS_SQL})
JOIN ({scores(build_saved_features_sql("FROM lines", _CHART_KEYS_SQL), _CHART_KEYS_SQL)}) USING ({_CHART_KEYS_SQL})"""

LATEST_SIGNALS_SQL = f"""
SELECT patient_id, count(*) AS line_count, max(line_no) AS last_line,
       {render_per_column("last({0} ORDER BY line_no) FILTER ({0} IS NOT NULL) AS {0}", SIGNALS)}
FROM ({CURRENT_MESSAGES_SQL}) GROUP BY patient_id"""

ONSETS_SQL = f"""
SELECT patient_id, line_no AS onset_line, iculos AS onset_iculos, charted_at AS onset_at, runs, last_kept_line
FROM ({CURRENT_MESSAGES_SQL})
JOIN (SELECT patient_id, max(run_no) AS runs FROM ({build_run_numbers_sql(CURRENT_MESSAGES_SQL)}) GROUP BY patient_id)
      USING (patient_id)
JOIN (SELECT patient_id, max(line_no) AS last_kept_line FROM ({build_truncation_sql(CURRENT_MESSAGES_SQL)}) GROUP BY patient_id)
      USING (patient_id)
WHERE sepsis_label = 1 QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY line_no) = 1"""

PATIENT_RISK_SQL = f"""
SELECT patient_id, last_line, score, 1 / (1 + exp(-score)) AS probability, predicted
FROM ({scores(build_saved_features_sql(CURRENT_MESSAGES_SQL), "patient_id")})
JOIN (SELECT patient_id, max(line_no) AS last_line FROM hour_feed GROUP BY patient_id) USING (patient_id)"""

DAILY_COVERAGE_SQL = f"""
SELECT charted_day, signal_name, count(*) AS messages, count(*) - count(value) AS null_messages, avg(value) AS mean,
       min(value) AS minimum, max(value) AS maximum
FROM (SELECT make_timestamp(epoch_us(charted_at))::DATE AS charted_day, unnest({list(SIGNALS)}) AS signal_name,
             unnest([{", ".join(SIGNALS)}]) AS value
      FROM (SELECT DISTINCT message_id, charted_at, {FINITE_COLUMNS_SQL} FROM hour_feed WHERE charted_at IS NOT NULL))
GROUP BY charted_day, signal_name"""
