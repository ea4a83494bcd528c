"""DuckDB reference SQL for the saved model queries."""

from wardsight.queries import lines_sql
from wardsight.queries.features_sql import (
    SAVED_FEATURE_MATRIX_SQL,
    build_saved_features_sql,
    build_scaled_features_sql,
)
from wardsight.queries.ingest_sql import LINES_AFTER_FEED_SQL, MERGED_LINES_SQL
from wardsight.queries.lines_sql import AGE_GROUP_SQL, render_per_column
from wardsight.queries.runs_sql import (
    CONFUSION_COUNTS_SQL,
    F1_SQL,
    PRECISION_RECALL_F1_SQL,
    METRICS_SQL,
    STAY_BAND_SQL,
)
from wardsight.schema import FEATURES, SIGNALS

_ALL_MODELS_SQL = "'boosting', 'adaboost', 'forest'"
_PREDICTED_SQL = "(score > IF(model_name = 'forest', 0.5, 0))::INT AS predicted"


def build_leaf_values_sql(
    features_sql: str, passthrough_columns: str, model_names_sql: str = "'boosting'"
) -> str:
    """Build SQL that traverses each tree for each feature row, returning ``passthrough_columns`` and the leaf value."""
    feature_value_sql = (
        f"CASE feature {render_per_column("WHEN '{0}' THEN {0}", FEATURES, ' ')} END"
    )
    return f"""
    WITH RECURSIVE cases AS MATERIALIZED (SELECT *, row_number() OVER () AS case_no FROM ({features_sql})),
    walk AS (
        SELECT case_no, model_name, tree_no, node_no FROM cases, saved_trees
        WHERE node_no = 0 AND model_name IN ({model_names_sql})
        UNION ALL
        SELECT case_no, model_name, tree_no, IF(coalesce({feature_value_sql} < threshold, missing_left), left_no, right_no)
        FROM walk JOIN saved_trees USING (model_name, tree_no, node_no) JOIN cases USING (case_no) WHERE left_no != -1
    )
    SELECT model_name, {passthrough_columns}, tree_no, leaf_value
    FROM walk JOIN saved_trees USING (model_name, tree_no, node_no) JOIN cases USING (case_no) WHERE left_no = -1"""


def scores(
    features_sql: str, key_columns: str, model_names_sql: str = "'boosting'"
) -> str:
    """Build SQL for each model's score and prediction per feature row. ``key_columns`` must uniquely identify a row."""
    return f"""SELECT model_name, {key_columns}, IF(model_name = 'forest', avg(leaf_value), sum(leaf_value)) AS score,
        {_PREDICTED_SQL}
        FROM ({build_leaf_values_sql(features_sql, key_columns, model_names_sql)}) GROUP BY model_name, {key_columns}"""


SAVED_MODEL_SCORES_SQL = scores(
    SAVED_FEATURE_MATRIX_SQL, "patient_id, sepsis_label", _ALL_MODELS_SQL
)

FOLDER_PREDICTIONS_SQL = f"""
SELECT folder, patient_id AS id, predicted AS prediction,
       row_number() OVER (PARTITION BY folder ORDER BY length(number) NULLS LAST, number, patient_id) AS row_no
FROM (SELECT *, ltrim(regexp_extract_all(patient_id, '[0-9]+')[-1], '0') AS number
      FROM ({scores(build_saved_features_sql(MERGED_LINES_SQL, "folder, patient_id"), "folder, patient_id")}))"""

_TRAIN_TEST_FEATURES_SQL = f"""SELECT 'train' AS data_set, * FROM ({build_saved_features_sql(lines_sql.ONSET_CUT_SQL)})
    UNION ALL SELECT 'test', * FROM ({SAVED_FEATURE_MATRIX_SQL})"""

SAVED_MODEL_QUALITY_SQL = f"""
SELECT *, {METRICS_SQL} FROM (
    SELECT model.name AS model_name, data.name AS data_set, band.name AS stay_band, {CONFUSION_COUNTS_SQL}
    FROM unnest([{_ALL_MODELS_SQL}]) model(name) CROSS JOIN unnest(['train', 'test']) data(name)
    CROSS JOIN unnest(['short', 'medium', 'long', 'all']) band(name)
    LEFT JOIN ({scores(_TRAIN_TEST_FEATURES_SQL, "data_set, patient_id, iculos, sepsis_label", _ALL_MODELS_SQL)})
           ON model_name = model.name AND data_set = data.name AND band.name IN ('all', {STAY_BAND_SQL})
    GROUP BY model.name, data.name, band.name)"""

ENSEMBLE_SIZE_CURVE_SQL = f"""
WITH running AS (
    SELECT *, IF(model_name = 'forest', avg(leaf_value) OVER so_far, sum(leaf_value) OVER so_far) AS score
    FROM ({build_leaf_values_sql(SAVED_FEATURE_MATRIX_SQL, "patient_id, sepsis_label", _ALL_MODELS_SQL)})
    WINDOW so_far AS (PARTITION BY model_name, patient_id ORDER BY tree_no)
)
SELECT *, {F1_SQL} FROM (
    SELECT model_name, (tree_no + 1)::INT AS trees, {CONFUSION_COUNTS_SQL}
    FROM (SELECT DISTINCT model_name, tree_no FROM saved_trees)
    LEFT JOIN (SELECT *, {_PREDICTED_SQL} FROM running) USING (model_name, tree_no) GROUP BY model_name, tree_no)"""

F1_BY_CUTOFF_SQL = f"""
SELECT *, row_number() OVER (ORDER BY f1 DESC, cutoff_percent) = 1 AS best FROM (
    SELECT *, {PRECISION_RECALL_F1_SQL} FROM (
        SELECT cutoff::INT AS cutoff_percent, {CONFUSION_COUNTS_SQL}
        FROM (SELECT cutoff, sepsis_label, (1 / (1 + exp(-score)) > cutoff / 100)::INT AS predicted
              FROM range(1, 100) cutoffs(cutoff)
              LEFT JOIN ({scores(SAVED_FEATURE_MATRIX_SQL, "patient_id, sepsis_label")}) ON true)
        GROUP BY cutoff))"""

_IMPUTED_COLUMNS = (*SIGNALS, "age_group", "gender")
_NEAREST_VALUES_TEMPLATE = """last_value({0} IGNORE NULLS) OVER so_far AS {0}_earlier,
    last_value({0} IGNORE NULLS) OVER from_here AS {0}_later,
    min(IF({0} IS NULL, NULL, line_no)) OVER from_here AS {0}_later_line"""
_POINT_IN_TIME_TEMPLATE = "coalesce(past.{0}_earlier, IF(past.{0}_later_line <= present.line_no, past.{0}_later, NULL)) AS {0}"


def _build_hourly_scores_sql(charts_sql: str) -> str:
    """Build SQL for each row's point-in-time boosting score, using only the chart up to that row."""
    lookback_sql = f"""
    WITH lines AS MATERIALIZED (
        SELECT patient_id, line_no, iculos, sepsis_label, row_number() OVER chart AS place, {render_per_column(_NEAREST_VALUES_TEMPLATE, _IMPUTED_COLUMNS)}
        FROM (SELECT *, {AGE_GROUP_SQL} AS age_group FROM ({charts_sql})) {lines_sql.build_windows_sql()}
    )
    SELECT patient_id, present.line_no, present.sepsis_label, past.iculos, {render_per_column(_POINT_IN_TIME_TEMPLATE, _IMPUTED_COLUMNS)}
    FROM (SELECT patient_id, line_no, sepsis_label, place - unnest(range(10)) AS place FROM lines) present
    JOIN lines past USING (patient_id, place)"""
    rolling_means_sql = f"""
    SELECT patient_id, line_no, sepsis_label, {render_per_column("max({0}) AS {0}", ("age_group", "gender", "iculos"))},
           {render_per_column("avg({0}) AS {0}", SIGNALS)}
    FROM ({lines_sql.build_cohort_imputation_sql(lookback_sql, lines_sql.SAVED_COHORTS_SQL)})
    GROUP BY patient_id, line_no, sepsis_label"""
    return scores(
        build_scaled_features_sql(
            rolling_means_sql, "FROM saved_scaler", "patient_id, line_no"
        ),
        "patient_id, line_no, sepsis_label",
    )


HOURLY_RISK_SQL = f"""
SELECT * EXCLUDE (model_name), predicted = 1 AND sum(predicted) OVER so_far = 1 AS first_alert
FROM ({_build_hourly_scores_sql(lines_sql.CUT_TEST_LINES_SQL)}) {lines_sql.build_windows_sql()}"""

ALERT_LEAD_TIMES_SQL = f"""
SELECT *, coalesce(['late', 'at_onset', 'early'][sign(lead_lines) + 2],
                   IF(alert_line IS NULL, 'missed', 'false_alarm')) AS outcome
FROM (SELECT patient_id, min(line_no) FILTER (sepsis_label = 1) AS onset_line,
             min(line_no) FILTER (predicted = 1) AS alert_line,
             min(place) FILTER (sepsis_label = 1) - min(place) FILTER (predicted = 1) AS lead_lines
      FROM (SELECT *, row_number() OVER chart AS place
            FROM ({_build_hourly_scores_sql(lines_sql.TEST_LINES_SQL)}) {lines_sql.build_windows_sql()})
      GROUP BY patient_id)
WHERE coalesce(onset_line, alert_line) IS NOT NULL"""

RESCORED_PATIENTS_SQL = f"""
SELECT patient_id, earlier.score AS old_score, later.score AS new_score,
       CASE WHEN earlier.score IS NULL THEN 'new' WHEN later.predicted = earlier.predicted THEN 'same'
            WHEN later.predicted = 1 THEN 'raised' ELSE 'cleared' END AS outcome
FROM ({scores(build_saved_features_sql(lines_sql.build_truncation_sql(LINES_AFTER_FEED_SQL)), "patient_id")}) later
LEFT JOIN ({scores(build_saved_features_sql(lines_sql.ONSET_CUT_SQL), "patient_id")}) earlier USING (patient_id)
WHERE patient_id IN (SELECT patient_id FROM hour_feed)"""

SPLIT_IMPORTANCE_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY importance_type ORDER BY importance DESC, feature))::INT AS rank_no FROM (
    SELECT unnest(['weight', 'gain', 'cover']) AS importance_type, feature,
           unnest([count(gain), coalesce(avg(gain), 0), coalesce(avg(cover), 0)]) AS importance
    FROM unnest({list(FEATURES)}) features(feature)
    LEFT JOIN (FROM saved_trees WHERE model_name = 'boosting' AND left_no != -1) USING (feature) GROUP BY feature)"""

IMPURITY_IMPORTANCE_SQL = f"""
SELECT *, round_even(importance, 3) AS shown,
       (row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, feature))::INT AS rank_no
FROM (SELECT model_name, feature, coalesce(sum(share), 0) AS importance
      FROM unnest(['forest', 'adaboost']) models(model_name) CROSS JOIN unnest({list(FEATURES)}) features(feature)
      LEFT JOIN (SELECT *, gain / sum(gain) OVER (PARTITION BY model_name, tree_no)
                               / count(DISTINCT tree_no) OVER (PARTITION BY model_name) AS share
                 FROM saved_trees WHERE left_no != -1) USING (model_name, feature)
      GROUP BY model_name, feature)"""
