"""Queries that evaluate and export predictions from previous model runs."""

from pyspark.sql import DataFrame, SparkSession

from wardsight.functions.names import extract_last_number
from wardsight.operators import metrics, profile
from wardsight.operators.columns import aggregate
from wardsight.operators.ranking import add_rank
from wardsight.plans import analysis, scoring
from wardsight.runtime import new_scratch_path
from wardsight.schema import COHORT_COLUMNS, LABEL_COL, PATIENT_COL
from wardsight.sources import tables
from wardsight.sources.catalog import table


def _load_distinct_predictions(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Deduplicate predictions by run and patient. Duplicates are exact copies, so only the selected columns are compared."""
    return (
        table(spark, data_dir, "past_predictions")
        .select("run_name", PATIENT_COL, "predicted", *extra_columns)
        .distinct()
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and RMSE for each run, ranked by F1."""
    count_exprs = {
        "patients": f"count_if({analysis.IS_EVALUABLE})",
        "skipped": f"count(*) - count_if({analysis.IS_EVALUABLE})",
    }
    counts_df = aggregate(
        _load_distinct_predictions(spark, data_dir, LABEL_COL),
        ["run_name"],
        count_exprs | metrics.build_confusion_aggregates(LABEL_COL),
    )
    return add_rank(metrics.add_metrics(counts_df), "f1", ["run_name"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by true and predicted label for each run."""
    return metrics.compute_confusion_matrix(
        _load_distinct_predictions(spark, data_dir, LABEL_COL), ["run_name"], LABEL_COL
    )


def run_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement counts and F1 scores for each pair of runs, over the patients scored by both."""
    evaluable_df = table(spark, data_dir, "past_predictions").filter(
        analysis.IS_EVALUABLE
    )
    return metrics.compute_pairwise_agreement(
        evaluable_df, "run_name", PATIENT_COL, LABEL_COL
    )


def post_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's metrics by subgroup, and write them along with the saved models' feature importances."""
    predictions_df = _load_distinct_predictions(
        spark, data_dir, LABEL_COL, *COHORT_COLUMNS, "iculos", "hr", "temp_c"
    )
    nodes_df = table(spark, data_dir, "saved_trees")
    return analysis.analyze(
        predictions_df, nodes_df, new_scratch_path(spark, "analysis"), ["run_name"]
    )


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's predictions to CSV in numeric ID order and return them with their row numbers."""
    predictions_df = (
        _load_distinct_predictions(spark, data_dir)
        .dropna(subset=["predicted"])
        .toDF("run_name", "id", "prediction")
    )
    exported_df = scoring.export_predictions(
        predictions_df, "run_name", new_scratch_path(spark, "predictions")
    )
    return exported_df.select(
        *predictions_df.columns, extract_last_number("id").alias("id_number"), "row_no"
    )


def scored_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the predictions table to CSV, read it back without an explicit schema and profile each column."""
    path = new_scratch_path(spark, "scored")
    tables.write_csv(table(spark, data_dir, "past_predictions"), path)
    text_columns = ("run_name", PATIENT_COL)
    return profile.profile_columns(
        tables.read_csv(spark, path, text_columns=text_columns), text_columns
    )
