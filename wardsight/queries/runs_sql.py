"""DuckDB reference SQL for the queries on previous model runs."""

from wardsight.schema import DOUBLE, SCORED_PATIENTS_SCHEMA, TEXT

CONFUSION_COUNTS_SQL = """count(*) FILTER (sepsis_label = 1 AND predicted = 1) AS tp,
    count(*) FILTER (sepsis_label = 0 AND predicted = 1) AS fp,
    count(*) FILTER (sepsis_label = 1 AND predicted = 0) AS fn,
    count(*) FILTER (sepsis_label = 0 AND predicted = 0) AS tn"""
F1_SQL = "2 * tp / greatest(2 * tp + fp + fn, 1) AS f1"
PRECISION_RECALL_F1_SQL = f'tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall, {F1_SQL}'
METRICS_SQL = f"""(tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy, {PRECISION_RECALL_F1_SQL},
    sqrt((fp + fn) / greatest(tp + fp + fn + tn, 1)) AS rmse"""
STAY_BAND_SQL = """CASE WHEN iculos BETWEEN 0 AND 29 THEN 'short' WHEN iculos BETWEEN 30 AND 54 THEN 'medium'
    WHEN iculos BETWEEN 55 AND 399 THEN 'long' ELSE 'other' END"""

_DISTINCT_PREDICTIONS_SQL = "SELECT DISTINCT * FROM past_predictions"
_EVALUABLE_PREDICTIONS_SQL = (
    f"{_DISTINCT_PREDICTIONS_SQL} WHERE sepsis_label IN (0, 1) AND predicted IN (0, 1)"
)

RUN_METRICS_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY f1 DESC, run_name))::INT AS rank_no
FROM (SELECT run_name, tp + fp + fn + tn AS patients, size - patients AS skipped, tp, fp, fn, tn, {METRICS_SQL}
      FROM (SELECT run_name, count(*) AS size, {CONFUSION_COUNTS_SQL} FROM ({_DISTINCT_PREDICTIONS_SQL}) GROUP BY run_name))"""

RUN_QUALITY_BY_STAY_SQL = f"""
SELECT *, {METRICS_SQL}
FROM (SELECT run_name, {STAY_BAND_SQL} AS stay_band, {CONFUSION_COUNTS_SQL} FROM ({_EVALUABLE_PREDICTIONS_SQL}) GROUP BY run_name, stay_band)"""

CONFUSION_MATRIX_SQL = f"""
SELECT run_name, truth AS sepsis_label, guess AS predicted,
       count(*) FILTER (scored.sepsis_label = truth AND scored.predicted = guess) AS patients
FROM ({_DISTINCT_PREDICTIONS_SQL}) scored, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(truth, guess) GROUP BY run_name, truth, guess"""


def _build_f1_sql(alias: str) -> str:
    numerator_sql = f"2 * count(*) FILTER ({alias}.correct AND {alias}.predicted = 1)"
    return f"{numerator_sql} / greatest({numerator_sql} + count(*) FILTER (NOT {alias}.correct), 1) AS f1_{alias}"


RUN_DISAGREEMENT_SQL = f"""
WITH judged AS (SELECT *, sepsis_label = predicted AS correct FROM ({_EVALUABLE_PREDICTIONS_SQL}))
SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) AS patients,
       count(*) FILTER (a.correct AND b.correct) AS both_right,
       count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
       count(*) FILTER (b.correct AND NOT a.correct) AS only_b_right,
       count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong, {_build_f1_sql("a")}, {_build_f1_sql("b")}
FROM judged a JOIN judged b ON a.patient_id = b.patient_id AND a.run_name < b.run_name GROUP BY run_a, run_b"""

QUALITY_BY_SUBGROUP_SQL = f"""
WITH edges(slice_by, edges) AS (
    VALUES ('iculos', [0, 30, 55, 400]), ('hr', [-4, -1, -0.1, 0.1, 1, 4]), ('temp_c', [-4, -1, -0.1, 0.1, 1, 4]),
           ('gender', [0, 1, 2]), ('age_group', [0, 1, 2, 3, 4, 5, 6])
), slices AS (
    SELECT slice_by, unnest(range(len(edges) - 1))::INT AS slice_no, unnest(edges[:-2])::DOUBLE AS low,
           unnest(edges[2:])::DOUBLE AS high
    FROM edges
), members AS (
    SELECT run_name, slice_by, slice_no, predicted,
           CASE slice_by WHEN 'iculos' THEN iculos WHEN 'hr' THEN hr WHEN 'temp_c' THEN temp_c
                         WHEN 'gender' THEN gender ELSE age_group END AS value,
           IF(value >= low AND value < high, judged.sepsis_label, NULL) AS sepsis_label
    FROM ({_EVALUABLE_PREDICTIONS_SQL}) judged, slices
)
SELECT *, {METRICS_SQL} FROM (SELECT run_name, slice_by, slice_no, {CONFUSION_COUNTS_SQL} FROM members GROUP BY ALL)"""

EXPORTED_PREDICTIONS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY length(id_number) NULLS LAST, id_number, id) AS row_no
FROM (SELECT run_name, patient_id AS id, predicted AS prediction,
             IF(ltrim(digits, '0') = '', '0', ltrim(digits, '0')) AS id_number
      FROM (SELECT *, regexp_extract_all(patient_id, '[0-9]+')[-1] AS digits FROM ({_DISTINCT_PREDICTIONS_SQL}))
      WHERE predicted IS NOT NULL)"""


def _build_column_profile_sql(column_no: int, column_name: str) -> str:
    if SCORED_PATIENTS_SCHEMA[column_name].dataType == TEXT:
        value_sql = column_name
        type_name = "text"
        numeric_sql = "NULL"
        length_sql = f"coalesce(sum(length({column_name})), 0)"
    else:
        value_sql = numeric_sql = f"IF(isfinite({column_name}), {column_name}, NULL)"
        type_name = (
            "decimal"
            if SCORED_PATIENTS_SCHEMA[column_name].dataType == DOUBLE
            else "integer"
        )
        length_sql = "NULL"
    return f"""SELECT '{column_name}' AS column_name, {column_no} AS column_no,
        IF(count({value_sql}) = 0, 'text', '{type_name}') AS kind,
        count({value_sql}) AS non_null, count(DISTINCT {value_sql}) AS distinct_values, min({numeric_sql}::DOUBLE) AS minimum,
        max({numeric_sql}::DOUBLE) AS maximum, {length_sql}::BIGINT AS total_length FROM past_predictions"""


SCORED_TABLE_INVENTORY_SQL = " UNION ALL ".join(
    _build_column_profile_sql(*column)
    for column in enumerate(SCORED_PATIENTS_SCHEMA.names, start=1)
)
