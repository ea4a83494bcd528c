"""DuckDB reference SQL for the ingest queries."""

from wardsight.queries.lines_sql import (
    FINITE_COLUMNS_SQL,
    TRAIN_LINES_SQL,
    build_truncation_sql,
    render_per_column,
)
from wardsight.schema import CHART_COLUMNS, CHART_COLUMN_TYPES, DOUBLE, COLUMN_TO_HEADER

FILE_KEYS_SQL = r"""regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
    regexp_extract(file_path, '([^/]*)\.psv$', 1) AS patient_id"""

_CHART_COLUMNS_SQL = ", ".join(CHART_COLUMNS)
_HEADER_FIELD_NAMES = list(COLUMN_TO_HEADER.values())


def _build_header_sql(files_sql: str) -> str:
    return rf"""SELECT *, [trim(name, ' ') FOR name IN string_split(text_lines[1], '|')] AS header FROM (
        SELECT file_path, [line FOR line IN regexp_split_to_array(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n')
                           IF line != ''] AS text_lines
        FROM ({files_sql}) WHERE ends_with(file_path, '.psv'))"""


def _build_type_check_sql(column: str) -> str:
    double_expr = f"TRY_CAST({column} AS DOUBLE)"
    is_valid_expr = rf"regexp_full_match({column}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite({double_expr})"
    if CHART_COLUMN_TYPES[column] != DOUBLE:
        is_valid_expr += f" AND {double_expr} = floor({double_expr})"
        is_valid_expr += f" AND TRY_CAST({column} AS {CHART_COLUMN_TYPES[column].simpleString()}) IS NOT NULL"
    return f"({column} IS NULL OR coalesce({is_valid_expr}, false))"


def build_parsed_lines_sql(files_sql: str) -> str:
    """Build SQL that parses each line after the header into typed columns and a ``good`` validity flag."""
    field_exprs = [
        f"nullif(nullif(trim(fields[list_position(header, '{header_name}')], ' '), ''), 'NaN') AS {column}"
        for column, header_name in COLUMN_TO_HEADER.items()
    ]
    cast_exprs = [
        f"TRY_CAST({column} AS {data_type.simpleString()}) AS {column}"
        for column, data_type in CHART_COLUMN_TYPES.items()
    ]
    return f"""SELECT file_path, line_no, fields, complete AND {" AND ".join(map(_build_type_check_sql, CHART_COLUMNS))} AS good,
        {", ".join(cast_exprs)}
        FROM (SELECT file_path, line_no, fields, len(fields) = len(header) AS complete, {", ".join(field_exprs)}
              FROM (SELECT file_path, header, generate_subscripts(text_lines, 1) - 1 AS line_no,
                           string_split(unnest(text_lines), '|') AS fields
                    FROM ({_build_header_sql(files_sql)}))
              WHERE line_no > 0)"""


def build_valid_lines_sql(files_sql: str) -> str:
    """Build SQL that selects the valid lines, keyed by folder and patient."""
    return f"SELECT {FILE_KEYS_SQL}, line_no, {_CHART_COLUMNS_SQL} FROM ({build_parsed_lines_sql(files_sql)}) WHERE good"


def build_merged_lines_sql(files_sql: str) -> str:
    """Build SQL that selects the valid lines, truncated at each chart's onset."""
    return build_truncation_sql(build_valid_lines_sql(files_sql), "folder, patient_id")


CHART_LINES_SQL = build_valid_lines_sql("FROM chart_files")
MERGED_LINES_SQL = build_merged_lines_sql("FROM chart_files")

QUARANTINED_LINES_SQL = f"""
SELECT file_path, line_no, array_to_string(fields, '|') AS line_text
FROM ({build_parsed_lines_sql("FROM chart_files")}) WHERE NOT good"""

CHART_FILE_AUDIT_SQL = f"""
SELECT file_path,
       CASE WHEN NOT ends_with(file_path, '.psv') THEN 'skipped' WHEN header IS NULL THEN 'empty'
            WHEN len(text_lines) = 1 THEN 'header_only' WHEN bad > 0 THEN 'damaged' ELSE 'ok' END AS status,
       coalesce(usable, 0) AS good_lines, coalesce(bad, 0) AS bad_lines, first_bad_line,
       IF(header IS NULL, NULL,
          len([name FOR name IN {_HEADER_FIELD_NAMES} IF NOT list_contains(header, name)]))::INT AS absent_columns,
       len([name FOR name IN header IF NOT list_contains({_HEADER_FIELD_NAMES}, name)])::INT AS unknown_columns,
       list_contains(header, 'SepsisLabel') AS has_label
FROM chart_files LEFT JOIN ({_build_header_sql("FROM chart_files")}) USING (file_path)
LEFT JOIN (SELECT file_path, count(*) FILTER (good) AS usable, count(*) FILTER (NOT good) AS bad,
                  min(line_no) FILTER (NOT good) AS first_bad_line
           FROM ({build_parsed_lines_sql("FROM chart_files")}) GROUP BY file_path) USING (file_path)"""

CHART_CONSISTENCY_AUDIT_SQL = f"""
SELECT *, ages = 1 AND genders = 1
          AND greatest(null_hours, repeated_hours, backward_steps, forward_jumps, null_labels, label_drops) = 0
          AS consistent
FROM (SELECT patient_id, count(*) AS line_count, count(*) - count(iculos) AS null_hours,
             count(iculos) - count(DISTINCT iculos) AS repeated_hours,
             count(*) FILTER (iculos < last_hour) AS backward_steps,
             count(*) FILTER (iculos > last_hour + 1) AS forward_jumps,
             count(DISTINCT age) AS ages, count(DISTINCT gender) AS genders,
             count(*) - count(sepsis_label) AS null_labels,
             count(*) FILTER (sepsis_label = 0 AND last_label = 1) AS label_drops
      FROM (SELECT *, lag(iculos IGNORE NULLS) OVER chart AS last_hour,
                   lag(sepsis_label IGNORE NULLS) OVER chart AS last_label
            FROM ({TRAIN_LINES_SQL}) WINDOW chart AS (PARTITION BY patient_id ORDER BY line_no))
      GROUP BY patient_id)"""

CURRENT_UPLOADS_SQL = """
FROM chart_uploads QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY uploaded_at DESC, upload_id DESC) = 1"""

CHARTS_AFTER_UPLOADS_SQL = f"""
WITH applied AS (
    SELECT upload.* FROM ({CURRENT_UPLOADS_SQL}) upload LEFT JOIN chart_files USING (file_path)
    WHERE modified_at IS NULL OR uploaded_at > modified_at
), files AS (
    SELECT file_path, file_text, upload_id FROM applied
    UNION ALL SELECT file_path, file_text, NULL FROM chart_files ANTI JOIN applied USING (file_path)
)
SELECT * FROM ({build_merged_lines_sql("FROM files")})
JOIN (SELECT {FILE_KEYS_SQL}, upload_id FROM files WHERE ends_with(file_path, '.psv')) USING (folder, patient_id)"""

CURRENT_MESSAGES_SQL = f"""
SELECT patient_id, line_no, message_id, sent_at, charted_at, {FINITE_COLUMNS_SQL} FROM hour_feed
QUALIFY row_number() OVER (PARTITION BY patient_id, line_no ORDER BY sent_at DESC, message_id DESC) = 1"""

LINES_AFTER_FEED_SQL = f"""
SELECT patient_id, line_no, {render_per_column("IF(message_id IS NULL, kept.{0}, message.{0}) AS {0}", CHART_COLUMNS)},
       CASE WHEN message_id IS NULL THEN 'kept' WHEN kept.line_no IS NULL THEN 'inserted' ELSE 'updated' END AS origin,
       message_id
FROM ({TRAIN_LINES_SQL}) kept FULL JOIN ({CURRENT_MESSAGES_SQL}) message USING (patient_id, line_no)"""
