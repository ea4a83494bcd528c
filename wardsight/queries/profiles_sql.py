"""DuckDB reference SQL for the profiling queries."""

from collections.abc import Sequence

from wardsight.queries.lines_sql import (
    AGE_GROUP_SQL,
    ONSET_CUT_SQL,
    TRAIN_LINES_SQL,
    render_per_column,
)
from wardsight.schema import CHART_COLUMNS, PROFILED_SIGNALS


def _build_column_stats_sql(
    stats_template: str, lines_sql: str = TRAIN_LINES_SQL
) -> str:
    structs_sql = render_per_column(
        "{{column_name: '{0}', " + stats_template + "}}", CHART_COLUMNS
    )
    return f"SELECT unnest([{structs_sql}], recursive := true) FROM ({lines_sql})"


def _build_unpivot_by_label_sql(source_sql: str, columns: Sequence[str]) -> str:
    return f"""SELECT unnest({list(columns)}) AS chart, sepsis_label AS group_value,
        unnest([{render_per_column("{0}::DOUBLE", columns)}]) AS value FROM ({source_sql})"""


def _build_value_range_sql(values_sql: str) -> str:
    return f"""SELECT *, min(value) OVER (PARTITION BY chart) AS lo, max(value) OVER (PARTITION BY chart) AS hi
        FROM ({values_sql}) WHERE value IS NOT NULL AND group_value IS NOT NULL"""


def _build_histograms_sql(values_sql: str) -> str:
    return f"""
    WITH binned AS (
        SELECT *, least(floor((value - lo) * 60 / (hi - lo)), 59) AS own_bin, (hi - lo) / 60 AS width
        FROM (SELECT * REPLACE (IF(lo = hi, lo - 0.5, lo) AS lo, IF(lo = hi, hi + 0.5, hi) AS hi)
              FROM ({_build_value_range_sql(values_sql)}))
    )
    SELECT chart, group_value, bin_no::INT AS bin_no, lo + bin_no * width AS bin_lo,
           lo + (bin_no + 1) * width AS bin_hi,
           count(*) FILTER (own_bin = bin_no) AS frequency, frequency / (count(*) * width) AS density
    FROM binned, range(60) bins(bin_no) GROUP BY chart, group_value, bin_no, lo, width"""


def _build_density_curves_sql(values_sql: str) -> str:
    return f"""
    WITH kernels AS (
        SELECT *, stddev_samp(value) OVER own * pow(count(*) OVER own, -0.2) AS bandwidth FROM ({_build_value_range_sql(values_sql)})
        WINDOW own AS (PARTITION BY chart, group_value) QUALIFY min(value) OVER own < max(value) OVER own
    )
    SELECT chart, group_value, point_no::INT AS point_no, x, bandwidth,
           avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density,
           count(*) * (hi - lo) / 60 AS count_scale
    FROM (SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM kernels, range(200) points(point_no))
    GROUP BY chart, group_value, point_no, x, bandwidth, lo, hi"""


DESCRIBE_COLUMNS_SQL = _build_column_stats_sql(
    """non_null: count({0}), mean: avg({0}), deviation: stddev_samp({0}), minimum: min({0})::DOUBLE,
    q25: quantile_cont({0}::DOUBLE, 0.25), q50: quantile_cont({0}::DOUBLE, 0.5), q75: quantile_cont({0}::DOUBLE, 0.75),
    maximum: max({0})::DOUBLE"""
)

_ID_SUMMARY_TEMPLATE = """SELECT '{0}' AS data_set, coalesce(sum(size), 0)::BIGINT AS line_count, count(*) AS patients,
    first(patient_id ORDER BY size DESC, patient_id) AS top_id, coalesce(max(size), 0) AS top_lines
    FROM (SELECT patient_id, count(*) AS size FROM {0}_hours GROUP BY patient_id)"""
DESCRIBE_PATIENT_IDS_SQL = render_per_column(
    _ID_SUMMARY_TEMPLATE, ("train", "test"), " UNION ALL "
)

CORRELATION_PAIRS_SQL = f"""
WITH names AS (SELECT unnest({list(CHART_COLUMNS)}) AS name, unnest(range(1, {len(CHART_COLUMNS) + 1})) AS place)
SELECT column_a, column_b, count(x + y) AS line_count,
       IF(min(x + 0 * y) < max(x + 0 * y) AND min(y + 0 * x) < max(y + 0 * x), corr(x, y), NULL) AS correlation
FROM (SELECT a.name AS column_a, b.name AS column_b, cells[a.place] AS x, cells[b.place] AS y
      FROM names a JOIN names b ON a.place > b.place
      LEFT JOIN (SELECT [{render_per_column("{0}::DOUBLE", CHART_COLUMNS)}] AS cells FROM ({TRAIN_LINES_SQL})) ON true)
GROUP BY column_a, column_b"""

_DIAGONAL_TEMPLATE = "{{column_name: '{0}', other: '{0}', correlation: IF(min({0}) < max({0}), 1, NULL)}}"
CORRELATION_MATRIX_SQL = f"""
SELECT column_name, {render_per_column("max(correlation) FILTER (other = '{0}') AS {0}", CHART_COLUMNS)}
FROM (SELECT unnest([column_a, column_b]) AS column_name, unnest([column_b, column_a]) AS other, correlation
      FROM ({CORRELATION_PAIRS_SQL})
      UNION ALL SELECT unnest([{render_per_column(_DIAGONAL_TEMPLATE, CHART_COLUMNS)}], recursive := true) FROM ({TRAIN_LINES_SQL}))
GROUP BY column_name"""

PATIENT_OBSERVATION_COUNTS_SQL = f"""
SELECT patient_id, count(*) AS line_count, {render_per_column("count({0}) AS n_{0}", CHART_COLUMNS)}
FROM ({TRAIN_LINES_SQL}) GROUP BY patient_id"""

_COVERED_PATIENTS_TEMPLATE = "count(DISTINCT patient_id) FILTER ({0} IS NOT NULL)"
_COVERAGE_TEMPLATE = f"""null_lines: count(*) - count({{0}}), null_share: (count(*) - count({{0}})) / greatest(count(*), 1),
    patients_with_value: {_COVERED_PATIENTS_TEMPLATE}, coverage: {_COVERED_PATIENTS_TEMPLATE} / greatest(count(DISTINCT patient_id), 1),
    relevant: {_COVERED_PATIENTS_TEMPLATE} * 100 > count(DISTINCT patient_id) * 85"""
COLUMN_COVERAGE_SQL = _build_column_stats_sql(_COVERAGE_TEMPLATE)

PATIENT_SNAPSHOT_SQL = f"""
SELECT patient_id, {render_per_column("max({0}) AS {0}", CHART_COLUMNS)} FROM ({ONSET_CUT_SQL}) GROUP BY patient_id"""

_AGE_RANGE_SQL = """min(age) AS min_age, max(age) AS max_age, min(age) FILTER (sepsis_label = 1) AS min_age_positive,
    max(age) FILTER (sepsis_label = 1) AS max_age_positive"""

COHORT_PREVALENCE_SQL = f"""
SELECT coalesce(age_code, 'all') AS age_band, coalesce(gender_code, 'all') AS gender_band, count(*) AS patients,
       count(*) FILTER (sepsis_label = 1) AS positives, positives / patients AS prevalence, {_AGE_RANGE_SQL}
FROM (SELECT *, coalesce(({AGE_GROUP_SQL})::TEXT, 'unknown') AS age_code,
             coalesce(gender::TEXT, 'unknown') AS gender_code
      FROM ({PATIENT_SNAPSHOT_SQL}))
GROUP BY CUBE (age_code, gender_code) HAVING count(*) > 0"""

HEADLINE_FIGURES_SQL = f"""
WITH lines AS MATERIALIZED ({ONSET_CUT_SQL})
SELECT unnest(['lines', 'patients', 'positive_lines']) AS figure, 'all' AS subject,
       unnest([count(*), count(DISTINCT patient_id), count(*) FILTER (sepsis_label = 1)])::DOUBLE AS amount
FROM lines
UNION ALL
SELECT unnest(['min_age', 'max_age', 'min_age_positive', 'max_age_positive']), 'all',
       unnest([min_age, max_age, min_age_positive, max_age_positive])
FROM (SELECT {_AGE_RANGE_SQL} FROM ({PATIENT_SNAPSHOT_SQL}))
UNION ALL
SELECT unnest(['null_lines', 'patients_with_value', 'relevant']), column_name,
       unnest([null_lines, patients_with_value, relevant::BIGINT])
FROM ({_build_column_stats_sql(_COVERAGE_TEMPLATE, "FROM lines")})
UNION ALL
SELECT unnest(['gender_patients', 'gender_positive_patients']), gender::TEXT,
       unnest([count(DISTINCT patient_id), count(DISTINCT patient_id) FILTER (sepsis_label = 1)])
FROM lines WHERE gender IS NOT NULL GROUP BY gender"""

_AGE_VALUES_SQL = f"""SELECT unnest(IF(sepsis_label = 1, ['age_all', 'age_positive'], ['age_all'])) AS chart,
    gender AS group_value, age AS value FROM ({PATIENT_SNAPSHOT_SQL})"""
_STAY_VALUES_SQL = _build_unpivot_by_label_sql(
    PATIENT_SNAPSHOT_SQL, ("iculos", "hosp_adm_time")
)
_SIGNAL_VALUES_SQL = _build_unpivot_by_label_sql(ONSET_CUT_SQL, PROFILED_SIGNALS)

AGE_HISTOGRAM_SQL = f"""
SELECT chart[5:] AS population, group_value AS gender, bin_no, bin_lo, bin_hi, frequency AS patients
FROM ({_build_histograms_sql(_AGE_VALUES_SQL)})"""

STAY_HISTOGRAMS_SQL = f"""
SELECT * RENAME (chart AS column_name, group_value AS sepsis_label, frequency AS patients)
FROM ({_build_histograms_sql(_STAY_VALUES_SQL)})"""

SIGNAL_HISTOGRAMS_SQL = f"""
SELECT * RENAME (chart AS column_name, group_value AS sepsis_label, frequency AS line_count)
FROM ({_build_histograms_sql(_SIGNAL_VALUES_SQL)})"""

PATIENT_DENSITY_CURVES_SQL = f"""
SELECT chart, group_value, point_no, x, bandwidth, IF(drawn < 1e-12, 0, drawn) AS height
FROM (SELECT *, density * IF(chart LIKE 'age%', count_scale, 1) AS drawn
      FROM ({_build_density_curves_sql(f"{_AGE_VALUES_SQL} UNION ALL {_STAY_VALUES_SQL}")}))"""

# Exact kernel density estimates, which the approximate signal curves must match within a tolerance.
EXACT_SIGNAL_CURVES_SQL = f"""
SELECT chart AS column_name, group_value AS sepsis_label, point_no, x, bandwidth, density FROM ({_build_density_curves_sql(_SIGNAL_VALUES_SQL)})"""
