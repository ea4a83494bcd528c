"""Exploratory data analysis of chart lines: column profiles, correlations, distributions and summary statistics."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight import runtime
from wardsight.functions.bands import bin_right_closed
from wardsight.operators import profile
from wardsight.operators.columns import (
    aggregate,
    aggregate_to_rows,
    assign,
    finite_only,
    select_existing_columns,
    union_tables,
)
from wardsight.operators.correlation import correlation_pairs
from wardsight.operators.distribution import Distributions
from wardsight.operators.rollup import aggregate_max_by_key
from wardsight.plans.preparation import filter_lines_until_onset, get_patient_keys
from wardsight.schema import (
    AGE_BIN_EDGES,
    CHART_COLUMNS,
    LABEL_COL,
    LINE_COL,
    PATIENT_COL,
    PROFILED_SIGNALS,
)
from wardsight.sources import filesystem, tables

# Resolution of the histograms and density curves.
HISTOGRAM_BINS = 60
CURVE_POINTS = 200
CURVE_CELLS_PER_BANDWIDTH = 128

# A column is relevant for modeling if more than this percentage of patients have a value for it.
COVERAGE_THRESHOLD_PERCENT = 85


def build_patient_snapshot(truncated_df: DataFrame) -> DataFrame:
    """Return the per-patient maximum of each chart column, including total stay and whether the label was ever 1."""
    return aggregate_max_by_key(
        truncated_df, get_patient_keys(truncated_df), CHART_COLUMNS
    )


def count_age_values(patients: DataFrame) -> DataFrame:
    """Compute value counts for the 'age_all' and 'age_positive' plots, grouped by gender."""
    plot_expr = f"explode(IF({LABEL_COL} = 1, array('age_all', 'age_positive'), array('age_all'))) AS chart"
    ages_df = patients.selectExpr(plot_expr, "gender AS group_value", "age")
    return profile.compute_value_counts(
        ages_df, ["age"], ["chart", "group_value"]
    ).drop("column_name")


def count_stay_values(patients: DataFrame) -> DataFrame:
    """Compute value counts for the length of stay and admission time plots, grouped by label."""
    return _count_values_by_label(patients, ("iculos", "hosp_adm_time"))


def count_signal_values(truncated_df: DataFrame) -> DataFrame:
    """Compute value counts for each vital sign and lab plot, grouped by the line-level label."""
    return _count_values_by_label(truncated_df, PROFILED_SIGNALS)


def _count_values_by_label(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    counts_df = profile.compute_value_counts(df, columns, [LABEL_COL])
    return counts_df.withColumnsRenamed(
        {"column_name": "chart", LABEL_COL: "group_value"}
    )


def build_patient_distributions(patients: DataFrame) -> Distributions:
    """Build the four patient-level distributions from the materialized output of `build_patient_snapshot`."""
    return Distributions.of(
        count_age_values(patients).unionByName(count_stay_values(patients))
    )


def patient_curves(distributions: Distributions) -> DataFrame:
    """Compute exact density curves for `build_patient_distributions`.

    Age histograms show counts, so their curves are scaled to match.
    """
    height_expr = (
        f"density * IF(startswith(chart, 'age_'), size * span / {HISTOGRAM_BINS}, 1)"
    )
    return distributions.curves(CURVE_POINTS).selectExpr(
        "chart",
        "group_value",
        "point_no",
        "x",
        "bandwidth",
        f"IF({height_expr} < 1e-12D, 0D, {height_expr}) AS height",
    )


def signal_curves(distributions: Distributions) -> DataFrame:
    """Closely approximate the density curves for `count_signal_values`, at a cost independent of cardinality."""
    return distributions.curves(CURVE_POINTS, CURVE_CELLS_PER_BANDWIDTH).drop(
        "size", "span"
    )


def _build_age_range_aggregates() -> dict[str, str]:
    positive_age_expr = f"IF({LABEL_COL} = 1, age, NULL)"
    return {
        "min_age": "min(age)",
        "max_age": "max(age)",
        "min_age_positive": f"min({positive_age_expr})",
        "max_age_positive": f"max({positive_age_expr})",
    }


def cohort_prevalence(patients: DataFrame) -> DataFrame:
    """Compute patient counts, sepsis prevalence and age range by age band and gender. Subtotals are marked 'all'."""
    band_exprs = {
        "age_band": bin_right_closed("age", AGE_BIN_EDGES),
        "gender_band": "gender",
    }
    binned_df = assign(
        patients,
        {
            name: f"coalesce(CAST({sql} AS STRING), 'unknown')"
            for name, sql in band_exprs.items()
        },
    )
    positives_expr = f"count_if({LABEL_COL} = 1)"
    aggs = {
        "patients": "count(*)",
        "positives": positives_expr,
        "prevalence": f"{positives_expr} / count(*)",
        **_build_age_range_aggregates(),
    }
    report_df = binned_df.cube(*band_exprs).agg(
        *[F.expr(f"{sql} AS {name}") for name, sql in aggs.items()]
    )
    return report_df.fillna("all", list(band_exprs))


def publish_high_coverage_columns(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the keys and the columns above the coverage threshold to ``relevant_lines``; return the coverage report."""
    keys = get_patient_keys(lines_df)
    coverage_df = runtime.checkpoint(
        profile.compute_coverage(
            lines_df, keys, CHART_COLUMNS, COVERAGE_THRESHOLD_PERCENT
        )
    )
    relevant_cols = [
        row.column_name for row in coverage_df.filter("relevant").collect()
    ]
    tables.write_parquet(
        select_existing_columns(lines_df, [*keys, LINE_COL, *relevant_cols]),
        filesystem.join(output_dir, "relevant_lines"),
    )
    return coverage_df


def headline_figures(truncated_df: DataFrame) -> DataFrame:
    """Compute row counts, age ranges, missingness and gender counts, as one ``amount`` per ``figure`` and ``subject``."""
    keys = get_patient_keys(truncated_df)

    def build_stat(name: str, subject_expr: str, value_expr: str) -> dict[str, str]:
        return {
            "figure": f"'{name}'",
            "subject": subject_expr,
            "amount": f"CAST({value_expr} AS DOUBLE)",
        }

    count_aggs = {
        "line_count": "count(*)",
        "positive_lines": f"count_if({LABEL_COL} = 1)",
    }
    count_aggs |= {f"n_{column}": f"count({column})" for column in CHART_COLUMNS}
    max_aggs = {"age": "max(age)", LABEL_COL: f"max({LABEL_COL})"}
    by_gender_df = runtime.checkpoint(
        aggregate(truncated_df, [*keys, "gender"], count_aggs | max_aggs)
    )
    by_patient_df = aggregate(
        by_gender_df, keys, {name: f"sum({name})" for name in count_aggs} | max_aggs
    )

    overall_aggs = {
        "lines": "coalesce(sum(line_count), 0)",
        "patients": "count(*)",
        "positive_lines": "coalesce(sum(positive_lines), 0)",
        **_build_age_range_aggregates(),
    }
    stats = [
        build_stat(name, "'all'", value_expr)
        for name, value_expr in overall_aggs.items()
    ]
    for column in CHART_COLUMNS:
        coverage_aggs = profile.build_coverage_aggregates(
            column, COVERAGE_THRESHOLD_PERCENT
        )
        for name in ("null_lines", "patients_with_value", "relevant"):
            stats.append(build_stat(name, repr(column), coverage_aggs[name]))
    gender_stats = [
        build_stat("gender_patients", "CAST(gender AS STRING)", "count(*)"),
        build_stat(
            "gender_positive_patients",
            "CAST(gender AS STRING)",
            "count_if(positive_lines > 0)",
        ),
    ]
    return union_tables(
        [
            aggregate_to_rows(by_patient_df, [], stats),
            aggregate_to_rows(
                by_gender_df.filter("gender IS NOT NULL"), ["gender"], gender_stats
            ).drop("gender"),
        ]
    )


def publish_profiles(lines_df: DataFrame, reports_dir: str) -> DataFrame:
    """Profile the lines up to onset, write each report to ``reports_dir`` as CSV, and return the summary statistics."""
    truncated_df = runtime.stage(finite_only(filter_lines_until_onset(lines_df)))

    def write_report(name: str, build_report: Callable[[], DataFrame]) -> DataFrame:
        report_df = build_report()
        tables.write_csv(report_df, filesystem.join(reports_dir, name))
        return report_df

    def write_patient_reports() -> None:
        patients = runtime.checkpoint(build_patient_snapshot(truncated_df))
        distributions = build_patient_distributions(patients)
        write_report(
            "patient_histograms", partial(distributions.histograms, HISTOGRAM_BINS)
        )
        write_report("patient_curves", partial(patient_curves, distributions))
        write_report("cohort_prevalence", partial(cohort_prevalence, patients))

    def write_signal_reports() -> None:
        distributions = Distributions.of(count_signal_values(truncated_df))
        write_report(
            "signal_histograms", partial(distributions.histograms, HISTOGRAM_BINS)
        )
        write_report("signal_curves", partial(signal_curves, distributions))

    summary_df, *_ = runtime.run_concurrently(
        lines_df.sparkSession,
        [
            partial(
                write_report,
                "headline_figures",
                lambda: runtime.checkpoint(headline_figures(truncated_df)),
            ),
            write_patient_reports,
            write_signal_reports,
            partial(
                write_report,
                "column_summary",
                partial(profile.describe, truncated_df, CHART_COLUMNS),
            ),
            partial(
                write_report,
                "correlations",
                partial(correlation_pairs, truncated_df, CHART_COLUMNS),
            ),
            partial(
                write_report,
                "patient_id_summary",
                partial(profile.describe_text, truncated_df, PATIENT_COL),
            ),
        ],
    )
    return summary_df
