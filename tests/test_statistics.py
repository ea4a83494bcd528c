"""Test profiles and classification metrics on hand-computed cases, and the error bounds of approximate profiles."""

import numpy as np
import pytest

from tests.support import collect_column, collect_sorted_rows, run_queries, run_sql
from wardsight.operators import metrics, profile
from wardsight.operators.correlation import correlation_pairs
from wardsight.operators.distribution import Distributions
from wardsight.queries import features, features_sql, lines_sql, profiles, profiles_sql
from wardsight.schema import CHART_COLUMNS, SCALED_FEATURES


def make_distributions(spark, groups: dict[int, list[float]]) -> Distributions:
    df = spark.createDataFrame(
        [(group, x) for group, xs in groups.items() for x in xs],
        "group_value int, x double",
    )
    return Distributions.of(
        profile.compute_value_counts(df, ["x"], ["group_value"]).withColumnRenamed(
            "column_name", "chart"
        )
    )


def test_quartiles_are_interpolated(spark):
    df = spark.createDataFrame(
        [(1, 9, None), (2, None, None), (3, None, None), (4, None, None)],
        "a int, b int, c int",
    )
    assert collect_sorted_rows(profile.describe(df, ["a", "b", "c"])) == [
        ("a", 4, 2.5, pytest.approx(1.290994), 1.0, 1.75, 2.5, 3.25, 4.0),
        ("b", 1, 9.0, None, 9.0, 9.0, 9.0, 9.0, 9.0),
        ("c", 0, *[None] * 7),
    ]


def test_quartiles_are_exact_across_partitions(splitting_spark):
    values = np.random.default_rng(0).lognormal(size=5000)
    summary = profile.describe(
        splitting_spark.createDataFrame(zip(values.tolist()), "x double"), ["x"]
    ).first()
    assert [summary.q25, summary.q50, summary.q75] == pytest.approx(
        np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-12
    )


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [
        (1.0, 1.0, 0.1),
        (2.0, 3.0, 0.1),
        (4.0, 4.0, 0.1),
        (None, 9.0, 0.1),
        (7.0, None, None),
        (None, None, 8.0),
    ]
    pairs_df = correlation_pairs(
        spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]
    )
    assert collect_sorted_rows(pairs_df) == [
        ("b", "a", 3, pytest.approx(13 / 14)),
        ("c", "a", 3, None),
        ("c", "b", 4, None),
    ]


def test_correlation_is_numerically_stable_with_large_offset(spark):
    x, noise = np.random.default_rng(0).normal(size=(2, 3000))
    a, b = x + 1e7, x + noise - 1e7
    pairs_df = correlation_pairs(
        spark.createDataFrame(
            zip(a.tolist(), b.tolist(), strict=True), "a double, b double"
        ),
        ["a", "b"],
    )
    assert pairs_df.first().correlation == pytest.approx(
        np.corrcoef(a, b)[0, 1], abs=1e-9
    )


def test_correlation_ignores_unpaired_outliers_and_captures_between_batch_variance(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    a, noise = np.random.default_rng(0).normal(size=(2, 1000))
    is_paired = np.arange(1000) % 10 > 0
    steps = np.arange(1000) // 50 * 0.1
    columns = [
        np.where(is_paired, a, 1e12),
        np.where(is_paired, a + noise, np.nan),
        steps,
        np.where(is_paired, 0.1, 7.0),
    ]
    df = session.createDataFrame(
        np.transpose(columns).tolist(), "a double, b double, steps double, flat double"
    )
    pairs_df = correlation_pairs(df.coalesce(2), df.columns).where(
        "'b' IN (column_a, column_b)"
    )
    assert dict(collect_sorted_rows(pairs_df, "column_a", "correlation")) == {
        "b": pytest.approx(
            np.corrcoef(a[is_paired], (a + noise)[is_paired])[0, 1], abs=1e-12
        ),
        "steps": pytest.approx(
            np.corrcoef(steps[is_paired], (a + noise)[is_paired])[0, 1], abs=1e-12
        ),
        "flat": None,
    }


def test_column_is_relevant_only_strictly_above_coverage_threshold(spark):
    df = spark.range(20).selectExpr(
        "id", "IF(id < 17, 1, NULL) AS a", "IF(id < 18, 1, NULL) AS b"
    )
    coverage_df = profile.compute_coverage(df, ["id"], ["a", "b"], 85)
    assert collect_sorted_rows(coverage_df, "column_name", "relevant") == [
        ("a", False),
        ("b", True),
    ]


def test_histograms_share_bins_and_are_normalized_per_group(spark):
    bins_df = make_distributions(
        spark, {0: [0.0, 1.0, 2.0, 4.0], 1: [3.0, 4.0]}
    ).histograms(2)
    expected = [(0, 0, 2, 0.25), (0, 1, 2, 0.25), (1, 0, 0, 0.0), (1, 1, 2, 0.5)]
    assert (
        collect_sorted_rows(bins_df, "group_value", "bin_no", "frequency", "density")
        == expected
    )


def test_kde_uses_scotts_bandwidth_and_requires_two_distinct_values(spark):
    curves_df = make_distributions(
        spark, {0: [0.0, 1.0, 2.0, 4.0], 1: [3.0, 3.0]}
    ).curves(3)
    assert collect_column(curves_df, "density", "point_no") == pytest.approx(
        [0.158233, 0.180934, 0.106310], abs=1e-6
    )
    assert curves_df.first().bandwidth == pytest.approx(1.294289)


def test_binned_kde_stays_accurate_when_outlier_stretches_grid(spark):
    inliers = np.random.default_rng(0).normal(27.5, 0.5, 4000).tolist()
    distributions = make_distributions(spark, {0: inliers, 1: [0.0, 995.0]})
    exact, binned = (
        collect_column(
            distributions.curves(200, cells), "density", "group_value", "point_no"
        )
        for cells in (None, 128)
    )
    assert binned == pytest.approx(exact, rel=0.01, abs=1e-12)


@pytest.mark.parametrize(
    ("labels", "predictions", "expected"),
    [
        (
            [1, 1, 1, 0, 0, 0, 0, 0],
            [1, 1, 0, 1, 1, 0, 0, 0],
            (2, 2, 1, 3, 0.625, 0.5, 2 / 3, 4 / 7, 0.375**0.5),
        ),
        ([0, 0], [0, 0], (0, 0, 0, 2, 1, 0, 0, 0, 0)),
        ([None, 1, 2], [1, None, 1], (0,) * 9),
    ],
)
def test_classification_metrics(spark, labels, predictions, expected):
    scored_df = spark.createDataFrame(
        zip(labels, predictions, strict=True), "label int, predicted int"
    )
    assert tuple(
        metrics.add_metrics(
            metrics.compute_confusion_counts(scored_df, [], "label")
        ).first()
    ) == pytest.approx(expected)


def test_probability_equal_to_threshold_is_predicted_negative(spark):
    probabilities = [
        float(p)
        for percent in range(101)
        for p in np.nextafter(percent / 100, [0, percent / 100, 1])
    ]
    scored_df = spark.createDataFrame(
        [(1, p) for p in probabilities], "label int, probability double"
    )
    expected = [
        sum(p > percent / 100 for p in probabilities) for percent in range(1, 100)
    ]
    assert (
        collect_column(
            metrics.compute_confusion_by_threshold(scored_df, "label"),
            "tp",
            "cutoff_percent",
        )
        == expected
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def approximations(request, spark):
    data_dir = request.getfixturevalue(request.param)
    queries = [
        profiles.approx_quartiles,
        profiles.approx_coverage,
        profiles.signal_density_curves,
        features.approx_feature_bins,
    ]
    return data_dir, run_queries(spark, data_dir, queries)


def test_approx_quartiles_are_within_rank_error_bound(approximations):
    data_dir, results = approximations
    train_lines = run_sql(lines_sql.TRAIN_LINES_SQL, data_dir)
    estimates = results[profiles.approx_quartiles].result().to_pylist()
    assert len(estimates) == 3 * len(CHART_COLUMNS)
    for row in estimates:
        values = train_lines[row["column_name"]].drop_null().to_numpy()
        quantile = row["quartile"] / 4
        assert row["non_null"] == len(values)
        assert (row["estimate"] is None) == (len(values) == 0)
        if len(values):
            assert (values < row["estimate"]).sum() <= (quantile + 0.001) * len(
                values
            ) + 1
            assert (values <= row["estimate"]).sum() >= (quantile - 0.001) * len(
                values
            ) - 1


def test_approx_coverage_is_within_five_percent(approximations):
    data_dir, results = approximations
    exact = {
        row["column_name"]: row
        for row in run_sql(profiles_sql.COLUMN_COVERAGE_SQL, data_dir).to_pylist()
    }
    num_patients = run_sql(
        profiles_sql.PATIENT_OBSERVATION_COUNTS_SQL, data_dir
    ).num_rows
    estimates = results[profiles.approx_coverage].result().to_pylist()
    assert sorted(row["column_name"] for row in estimates) == sorted(CHART_COLUMNS)
    for row in estimates:
        assert row["patients"] == pytest.approx(num_patients, rel=0.05)
        assert row["patients_with_value"] == pytest.approx(
            exact[row["column_name"]]["patients_with_value"], rel=0.05
        )
        assert row["likely_relevant"] == (
            row["patients_with_value"] * 100 > row["patients"] * 85
        )


def test_signal_density_error_is_within_one_percent_of_peak(approximations):
    data_dir, results = approximations
    keys = ["column_name", "sepsis_label", "point_no"]
    exact_pdf = (
        run_sql(profiles_sql.EXACT_SIGNAL_CURVES_SQL, data_dir)
        .to_pandas()
        .set_index(keys)
        .sort_index()
    )
    approx_pdf = (
        results[profiles.signal_density_curves]
        .result()
        .to_pandas()
        .set_index(keys)
        .sort_index()
    )
    assert list(approx_pdf.index) == list(exact_pdf.index)
    np.testing.assert_allclose(
        approx_pdf[["x", "bandwidth"]],
        exact_pdf[["x", "bandwidth"]],
        rtol=1e-9,
        atol=1e-12,
    )
    peaks = exact_pdf.density.groupby(keys[:2]).transform("max")
    assert (
        (approx_pdf.density - exact_pdf.density).abs() <= 0.01 * peaks + 1e-12
    ).all()


def test_feature_bins_have_approximately_equal_weight(approximations):
    data_dir, results = approximations
    patients_pdf = run_sql(features_sql.FEATURE_MATRIX_SQL, data_dir).to_pandas()
    patients_pdf = patients_pdf[
        (patients_pdf.data_set == "train") & patients_pdf.sepsis_label.isin([0, 1])
    ]
    weights = np.where(patients_pdf.sepsis_label == 1, 8, 1)
    edges_pdf = (
        results[features.approx_feature_bins]
        .result()
        .to_pandas()
        .sort_values("edge_no")
    )
    assert set(edges_pdf.feature) == {
        feature for feature in SCALED_FEATURES if patients_pdf[feature].notna().any()
    }
    for feature, group_pdf in edges_pdf.groupby("feature"):
        values = patients_pdf[feature].to_numpy()
        edges = group_pdf.edge.to_numpy()[:, None]
        quantiles = group_pdf.edge_no / 256
        total_weight = weights[~np.isnan(values)].sum()
        assert list(group_pdf.edge_no) == list(range(1, 256))
        assert (group_pdf.total_weight == total_weight).all()
        assert group_pdf.edge.is_monotonic_increasing
        assert (
            (values < edges - 1e-9) @ weights <= (quantiles + 0.002) * total_weight + 8
        ).all()
        assert (
            (values <= edges + 1e-9) @ weights >= (quantiles - 0.002) * total_weight - 8
        ).all()


def test_merged_sketches_stay_accurate_at_high_cardinality(spark):
    num_rows = 3_000_000
    df = spark.range(0, num_rows, 1, 24)
    quartiles = collect_column(
        profile.estimate_quartiles(df, ["id"]), "estimate", "quartile"
    )
    assert quartiles == pytest.approx(
        [num_rows / 4, num_rows / 2, 3 * num_rows / 4], abs=num_rows / 2000
    )
    assert profile.estimate_coverage(
        df, ["id"], ["id"], 85
    ).first().patients == pytest.approx(num_rows, rel=0.03)
