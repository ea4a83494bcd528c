"""Check that every exact query returns the same rows, column names and types as its reference SQL."""

import pytest

from tests.support import assert_same_table, run_queries, run_sql
from wardsight.queries import (
    features,
    features_sql,
    ingest,
    ingest_sql,
    lines,
    lines_sql,
    profiles,
    profiles_sql,
    runs,
    runs_sql,
    saved_models,
    saved_models_sql,
    streams,
    streams_sql,
)

SQL_BY_QUERY = {
    ingest.read_chart_lines: ingest_sql.CHART_LINES_SQL,
    ingest.quarantined_lines: ingest_sql.QUARANTINED_LINES_SQL,
    ingest.chart_file_audit: ingest_sql.CHART_FILE_AUDIT_SQL,
    ingest.chart_consistency_audit: ingest_sql.CHART_CONSISTENCY_AUDIT_SQL,
    ingest.merge_chart_files: ingest_sql.MERGED_LINES_SQL,
    ingest.upsert_chart_uploads: ingest_sql.CHARTS_AFTER_UPLOADS_SQL,
    ingest.upsert_feed_lines: ingest_sql.LINES_AFTER_FEED_SQL,
    lines.onset_cut: lines_sql.ONSET_CUT_SQL,
    lines.label_runs: lines_sql.LABEL_RUNS_SQL,
    lines.forward_fill: lines_sql.FORWARD_FILL_SQL,
    lines.backward_fill: lines_sql.BACKWARD_FILL_SQL,
    lines.last_ten_lines: lines_sql.LAST_TEN_LINES_SQL,
    lines.cohort_means: lines_sql.COHORT_MEANS_SQL,
    lines.prepare_train: lines_sql.PREPARE_TRAIN_SQL,
    lines.prepare_test: lines_sql.PREPARE_TEST_SQL,
    lines.fill_from_saved_cohorts: lines_sql.FILL_FROM_SAVED_COHORTS_SQL,
    lines.imputation_sources: lines_sql.IMPUTATION_SOURCES_SQL,
    features.whole_stay_rollup: features_sql.WHOLE_STAY_ROLLUP_SQL,
    features.patient_features: features_sql.PATIENT_FEATURES_SQL,
    features.patient_features_weighted: features_sql.PATIENT_FEATURES_WEIGHTED_SQL,
    features.scaler_fit: features_sql.SCALER_FIT_SQL,
    features.feature_matrix: features_sql.FEATURE_MATRIX_SQL,
    features.saved_feature_matrix: features_sql.SAVED_FEATURE_MATRIX_SQL,
    features.train_test_shift: features_sql.TRAIN_TEST_SHIFT_SQL,
    features.class_weights: features_sql.CLASS_WEIGHTS_SQL,
    features.stratified_folds: features_sql.STRATIFIED_FOLDS_SQL,
    features.fold_feature_matrix: features_sql.FOLD_FEATURE_MATRIX_SQL,
    features.fitted_state_round_trip: features_sql.FITTED_STATE_SQL,
    profiles.explore_report: profiles_sql.HEADLINE_FIGURES_SQL,
    profiles.describe_columns: profiles_sql.DESCRIBE_COLUMNS_SQL,
    profiles.describe_patient_ids: profiles_sql.DESCRIBE_PATIENT_IDS_SQL,
    profiles.correlation_pairs: profiles_sql.CORRELATION_PAIRS_SQL,
    profiles.correlation_matrix: profiles_sql.CORRELATION_MATRIX_SQL,
    profiles.patient_observation_counts: profiles_sql.PATIENT_OBSERVATION_COUNTS_SQL,
    profiles.column_coverage: profiles_sql.COLUMN_COVERAGE_SQL,
    profiles.patient_snapshot: profiles_sql.PATIENT_SNAPSHOT_SQL,
    profiles.cohort_prevalence: profiles_sql.COHORT_PREVALENCE_SQL,
    profiles.age_histogram: profiles_sql.AGE_HISTOGRAM_SQL,
    profiles.stay_histograms: profiles_sql.STAY_HISTOGRAMS_SQL,
    profiles.signal_histograms: profiles_sql.SIGNAL_HISTOGRAMS_SQL,
    profiles.patient_density_curves: profiles_sql.PATIENT_DENSITY_CURVES_SQL,
    runs.run_metrics: runs_sql.RUN_METRICS_SQL,
    runs.confusion_matrix: runs_sql.CONFUSION_MATRIX_SQL,
    runs.run_disagreement: runs_sql.RUN_DISAGREEMENT_SQL,
    runs.post_analysis: runs_sql.QUALITY_BY_SUBGROUP_SQL,
    runs.export_predictions: runs_sql.EXPORTED_PREDICTIONS_SQL,
    runs.scored_csv_round_trip: runs_sql.SCORED_TABLE_INVENTORY_SQL,
    saved_models.score_folders: saved_models_sql.FOLDER_PREDICTIONS_SQL,
    saved_models.score_saved_models: saved_models_sql.SAVED_MODEL_SCORES_SQL,
    saved_models.evaluate_saved_models: saved_models_sql.SAVED_MODEL_QUALITY_SQL,
    saved_models.ensemble_size_curve: saved_models_sql.ENSEMBLE_SIZE_CURVE_SQL,
    saved_models.f1_by_cutoff: saved_models_sql.F1_BY_CUTOFF_SQL,
    saved_models.hourly_risk_backtest: saved_models_sql.HOURLY_RISK_SQL,
    saved_models.alert_lead_times: saved_models_sql.ALERT_LEAD_TIMES_SQL,
    saved_models.rescore_changed_patients: saved_models_sql.RESCORED_PATIENTS_SQL,
    saved_models.split_importance: saved_models_sql.SPLIT_IMPORTANCE_SQL,
    saved_models.impurity_importance: saved_models_sql.IMPURITY_IMPORTANCE_SQL,
    streams.stream_merge_files: streams_sql.DATED_MERGED_LINES_SQL,
    streams.stream_score_uploads: streams_sql.UPLOAD_PREDICTIONS_SQL,
    streams.stream_feed_upsert: ingest_sql.CURRENT_MESSAGES_SQL,
    streams.stream_latest_signals: streams_sql.LATEST_SIGNALS_SQL,
    streams.stream_onsets: streams_sql.ONSETS_SQL,
    streams.stream_patient_risk: streams_sql.PATIENT_RISK_SQL,
    streams.stream_daily_coverage: streams_sql.DAILY_COVERAGE_SQL,
    streams.stream_run_metrics: runs_sql.RUN_QUALITY_BY_STAY_SQL,
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def results(request, spark, splitting_spark):
    """Return a data directory and each query's result on it. Edge-case data uses the plans for oversized charts."""
    data_dir = request.getfixturevalue(request.param)
    return data_dir, run_queries(
        splitting_spark if request.param == "odd_dir" else spark, data_dir, SQL_BY_QUERY
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, query):
    data_dir, futures_by_query = results
    assert_same_table(
        futures_by_query[query].result(), run_sql(SQL_BY_QUERY[query], data_dir)
    )
