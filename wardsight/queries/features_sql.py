"""DuckDB reference SQL for the feature queries."""

from wardsight.queries import lines_sql
from wardsight.queries.lines_sql import render_per_column, build_last_ten_lines_sql
from wardsight.schema import SCALED_FEATURES, SIGNALS

_STATIC_COLUMNS_SQL = "age_group, gender, iculos, sepsis_label"
_PLAIN_MEAN_TEMPLATE = "avg({0}) AS {0}"
_WEIGHTED_MEAN_TEMPLATE = (
    "(sum({0}) + arg_max_null({0}, line_no)) / (count(*) + 1) AS {0}"
)


def build_rollup_sql(
    prepared_sql: str,
    mean_template: str = _PLAIN_MEAN_TEMPLATE,
    keys: str = "patient_id",
) -> str:
    """Build SQL that aggregates each chart's last ten preprocessed lines into one row."""
    return f"""SELECT {keys}, count(*) AS line_count, {render_per_column("max({0}) AS {0}", _STATIC_COLUMNS_SQL.split(", "))},
        {render_per_column(mean_template, SIGNALS)}
        FROM ({build_last_ten_lines_sql(prepared_sql, keys)}) GROUP BY {keys}"""


def build_scaler_fit_sql(patients_sql: str) -> str:
    """Build SQL for each scaled feature's count, mean (``center``) and standard deviation (``spread``)."""
    statistics_template = """{{feature: '{0}', patients: count({0}), center: avg({0}),
        spread: IF(min({0}) = max({0}), 1, stddev_pop({0}))}}"""
    return f"""SELECT unnest([{render_per_column(statistics_template, SCALED_FEATURES)}], recursive := true)
        FROM (SELECT *, iculos::DOUBLE AS iculos_scaled FROM ({patients_sql}))"""


def build_scaled_features_sql(
    patients_sql: str, scaler_sql: str, keys: str = "patient_id"
) -> str:
    """Build SQL that replaces each patient's signals with z-scores."""
    pivot_template = "max(center) FILTER (feature = '{0}') AS {0}_center, max(spread) FILTER (feature = '{0}') AS {0}_spread"
    return f"""SELECT {keys}, {_STATIC_COLUMNS_SQL}, {render_per_column("({0} - {0}_center) / {0}_spread AS {0}", SCALED_FEATURES)}
        FROM (SELECT *, iculos AS iculos_scaled FROM ({patients_sql})),
             (SELECT {render_per_column(pivot_template, SCALED_FEATURES)} FROM ({scaler_sql}))"""


def build_saved_features_sql(source_sql: str, keys: str = "patient_id") -> str:
    """Build SQL that computes chart features with the saved imputation values and scaler."""
    prepared_sql = lines_sql.build_cohort_imputation_sql(
        lines_sql.build_patient_fill_sql(source_sql, keys), lines_sql.SAVED_COHORTS_SQL
    )
    return build_scaled_features_sql(
        build_rollup_sql(prepared_sql, keys=keys), "FROM saved_scaler", keys
    )


_WHOLE_STAY_TEMPLATE = """SELECT patient_id, '{0}' AS signal_name, count(*) AS line_count, count({0}) AS observed,
    avg({0}) AS plain_mean, (sum({0}) + arg_max_null({0}, line_no)) / (count(*) + 1) AS weighted_mean
    FROM lines GROUP BY patient_id"""
WHOLE_STAY_ROLLUP_SQL = f"WITH lines AS ({lines_sql.TRAIN_LINES_SQL}) {render_per_column(_WHOLE_STAY_TEMPLATE, SIGNALS, ' UNION ALL ')}"

PATIENT_FEATURES_SQL = build_rollup_sql(lines_sql.PREPARE_TRAIN_SQL)
PATIENT_FEATURES_WEIGHTED_SQL = build_rollup_sql(
    lines_sql.PREPARE_TRAIN_SQL, _WEIGHTED_MEAN_TEMPLATE
)
SCALER_FIT_SQL = build_scaler_fit_sql(PATIENT_FEATURES_SQL)
TEST_FEATURES_SQL = build_scaled_features_sql(
    build_rollup_sql(lines_sql.PREPARE_TEST_SQL), SCALER_FIT_SQL
)
SAVED_FEATURE_MATRIX_SQL = build_saved_features_sql(lines_sql.CUT_TEST_LINES_SQL)

FEATURE_MATRIX_SQL = f"""
SELECT 'train' AS data_set, * FROM ({build_scaled_features_sql(PATIENT_FEATURES_SQL, SCALER_FIT_SQL)})
UNION ALL SELECT 'test', * FROM ({TEST_FEATURES_SQL})"""

_DRIFT_TEMPLATE = """{{feature: '{0}', patients: count({0}), null_patients: count(*) - count({0}), mean_z: avg({0}),
    deviation_z: stddev_pop({0}), outside_bands: count(*) FILTER ({0} < -4 OR {0} >= 4)}}"""
TRAIN_TEST_SHIFT_SQL = f"SELECT unnest([{render_per_column(_DRIFT_TEMPLATE, SCALED_FEATURES)}], recursive := true) FROM ({TEST_FEATURES_SQL})"

FITTED_STATE_SQL = f"""
SELECT 'cohort_mean' AS statistic, unnest({list(SIGNALS)}) AS feature, age_group, gender,
       unnest([{", ".join(SIGNALS)}]) AS amount
FROM ({lines_sql.COHORT_MEANS_SQL})
UNION ALL SELECT unnest(['center', 'spread']), feature, -1, -1, unnest([center, spread]) FROM ({SCALER_FIT_SQL})"""

_OUTCOMES_SQL = f"""SELECT patient_id, max(sepsis_label) AS sepsis_label FROM ({build_last_ten_lines_sql(lines_sql.ONSET_CUT_SQL)})
    GROUP BY patient_id HAVING max(sepsis_label) IN (0, 1)"""

CLASS_WEIGHTS_SQL = f"""
SELECT *, count(*) OVER () / (2 * count(*) OVER (PARTITION BY sepsis_label)) AS balanced_weight,
       IF(sepsis_label = 1, 8, 1)::DOUBLE AS weight_8, IF(sepsis_label = 1, 12, 1)::DOUBLE AS weight_12
FROM ({_OUTCOMES_SQL})"""

STRATIFIED_FOLDS_SQL = f"""
SELECT *, (3 * class_row // count(*) OVER (PARTITION BY sepsis_label))::INT AS fold
FROM (SELECT *, row_number() OVER (PARTITION BY sepsis_label ORDER BY patient_id) - 1 AS class_row
      FROM ({_OUTCOMES_SQL}))"""


def _build_held_out_fold_sql(fold: int) -> str:
    cohort_means_sql = lines_sql.build_cohort_means_sql(
        f"FROM filled WHERE fold != {fold}"
    )
    train_sql, held_out_sql = (
        build_rollup_sql(
            lines_sql.build_cohort_imputation_sql(
                f"FROM filled WHERE fold {operator} {fold}", cohort_means_sql
            )
        )
        for operator in ("!=", "=")
    )
    return f"SELECT patient_id, {fold} AS fold, * EXCLUDE (patient_id) FROM ({build_scaled_features_sql(held_out_sql, build_scaler_fit_sql(train_sql))})"


FOLD_FEATURE_MATRIX_SQL = f"""
WITH filled AS MATERIALIZED (
    FROM ({lines_sql.build_patient_fill_sql(lines_sql.ONSET_CUT_SQL)})
    JOIN (SELECT patient_id, fold FROM ({STRATIFIED_FOLDS_SQL})) USING (patient_id)
)
{" UNION ALL ".join(map(_build_held_out_fold_sql, range(3)))}"""
