"""Queries that profile the training data."""

from pyspark.sql import DataFrame, SparkSession

from wardsight import runtime
from wardsight.operators import correlation, profile
from wardsight.operators.columns import assign, finite_only, union_with_source_tag
from wardsight.operators.distribution import Distributions
from wardsight.plans import exploration
from wardsight.plans.exploration import HISTOGRAM_BINS, COVERAGE_THRESHOLD_PERCENT
from wardsight.plans.preparation import filter_lines_until_onset
from wardsight.schema import CHART_COLUMNS, DATA_SETS, LABEL_COL, PATIENT_COL
from wardsight.sources import tables
from wardsight.sources.catalog import table

_BY_LABEL_COLUMN_MAPPING = {"chart": "column_name", "group_value": LABEL_COL}


def _load_train_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return finite_only(table(spark, data_dir, "train_hours"))


def _load_truncated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_lines_until_onset(_load_train_lines(spark, data_dir))


def explore_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiles of the truncated training rows and return their summary statistics."""
    return exploration.publish_profiles(
        table(spark, data_dir, "train_hours"),
        runtime.new_scratch_path(spark, "exploration"),
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart column's count, mean, stddev, min, max and exact quartiles, and write them to CSV."""
    summary_df = runtime.checkpoint(
        profile.describe(_load_train_lines(spark, data_dir), CHART_COLUMNS)
    )
    tables.write_csv(summary_df, runtime.new_scratch_path(spark, "summary"))
    return summary_df


def describe_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, patient count and patient with the most rows for each dataset."""
    summaries = {
        name: profile.describe_text(
            table(spark, data_dir, f"{name}_hours"), PATIENT_COL
        )
        for name in DATA_SETS
    }
    return union_with_source_tag(summaries, "data_set").toDF(
        "data_set", "line_count", "patients", "top_id", "top_lines"
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each chart column, for inputs too large to profile exactly."""
    return profile.estimate_quartiles(_load_train_lines(spark, data_dir), CHART_COLUMNS)


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of chart columns over the rows where both are present."""
    return correlation.correlation_pairs(
        table(spark, data_dir, "train_hours"), CHART_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `correlation_pairs` as a square matrix for plotting as a heatmap."""
    return correlation.compute_correlation_matrix(
        table(spark, data_dir, "train_hours"), CHART_COLUMNS
    )


def patient_observation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values of each chart column per patient."""
    return profile.count_observations(
        _load_train_lines(spark, data_dir), [PATIENT_COL], CHART_COLUMNS
    )


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the high-coverage columns and return each chart column's missingness by row and by patient."""
    return exploration.publish_high_coverage_columns(
        _load_train_lines(spark, data_dir), runtime.new_scratch_path(spark, "coverage")
    )


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost estimate of the number of patients with a value in each chart column."""
    return profile.estimate_coverage(
        _load_train_lines(spark, data_dir),
        [PATIENT_COL],
        CHART_COLUMNS,
        COVERAGE_THRESHOLD_PERCENT,
    )


def patient_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum of each column per patient, over the truncated training rows."""
    return exploration.build_patient_snapshot(_load_truncated_lines(spark, data_dir))


def cohort_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient count, sepsis prevalence and age range by age group and gender, with subtotals."""
    return exploration.cohort_prevalence(patient_snapshot(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by age bin and gender, for all patients and for sepsis patients."""
    bins_df = Distributions.of(
        exploration.count_age_values(patient_snapshot(spark, data_dir))
    ).histograms(HISTOGRAM_BINS)
    population_bins_df = assign(
        bins_df.drop("density"), {"chart": "replace(chart, 'age_')"}
    )
    return population_bins_df.withColumnsRenamed(
        {"chart": "population", "group_value": "gender", "frequency": "patients"}
    )


def stay_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of length of stay and admission time by sepsis label."""
    bins_df = Distributions.of(
        exploration.count_stay_values(patient_snapshot(spark, data_dir))
    ).histograms(HISTOGRAM_BINS)
    return bins_df.withColumnsRenamed(
        _BY_LABEL_COLUMN_MAPPING | {"frequency": "patients"}
    )


def patient_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates for the age, length of stay and admission time histograms."""
    patients_df = patient_snapshot(spark, data_dir).select(
        "age", "gender", "iculos", "hosp_adm_time", LABEL_COL
    )
    return exploration.patient_curves(
        exploration.build_patient_distributions(runtime.checkpoint(patients_df))
    )


def signal_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of hourly vitals and lab values by each row's sepsis label."""
    bins_df = Distributions.of(
        exploration.count_signal_values(_load_truncated_lines(spark, data_dir))
    ).histograms(HISTOGRAM_BINS)
    return bins_df.withColumnsRenamed(
        _BY_LABEL_COLUMN_MAPPING | {"frequency": "line_count"}
    )


def signal_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates for `signal_histograms`."""
    distributions = Distributions.of(
        exploration.count_signal_values(_load_truncated_lines(spark, data_dir))
    )
    return exploration.signal_curves(distributions).withColumnsRenamed(
        _BY_LABEL_COLUMN_MAPPING
    )
