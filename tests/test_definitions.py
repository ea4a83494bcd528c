"""Test queries against hand-computed cases and pandas reference implementations, using the edge-case tables."""

import math
from collections import Counter
from functools import cache
from itertools import combinations, pairwise, product

import numpy as np
import pandas as pd
import pytest

from tests import plain_charts as plain
from tests.brute_force import predict_leaf_ids, group_nodes_by_tree
from tests.support import collect_sorted_rows, run_queries
from wardsight.learners.ensemble import Ensemble, Node
from wardsight.learners.shapley import Explainer
from wardsight.operators.correlation import compute_correlation_matrix
from wardsight.plans import analysis, exploration
from wardsight.queries import features, ingest, lines, profiles, runs, saved_models
from wardsight.schema import (
    CHART_COLUMNS,
    COHORT_COLUMNS,
    MEASUREMENTS,
    SCALED_FEATURES,
    SIGNALS,
)
from wardsight.sources import tables
from wardsight.sources.catalog import table

QUERIES = [
    features.fold_feature_matrix,
    features.relevant_features,
    features.train_test_shift,
    ingest.chart_consistency_audit,
    lines.imputation_sources,
    profiles.cohort_prevalence,
    runs.post_analysis,
    runs.run_disagreement,
    saved_models.explain_predictions,
    saved_models.hourly_risk_backtest,
]


@pytest.fixture(scope="module")
def result_of(spark, odd_dir):
    results = run_queries(spark, odd_dir, QUERIES)
    return (
        lambda query, *keys: results[query].result().to_pandas().set_index(list(keys))
    )


@pytest.fixture(scope="module")
def train(odd_dir):
    return plain.cut(plain.read_charts(odd_dir, "train_hours"))


@pytest.fixture(scope="module")
def held_out(odd_dir):
    return plain.cut(plain.read_charts(odd_dir, "test_hours"))


@pytest.fixture(scope="module")
def judged(odd_dir):
    predictions = plain.read(odd_dir, "past_predictions").drop_duplicates(
        ["run_name", "patient_id"]
    )
    return predictions[
        predictions.sepsis_label.isin([0, 1]) & predictions.predicted.isin([0, 1])
    ]


@pytest.fixture(scope="module")
def saved_scores(spark, odd_dir):
    """Return a function that scores each patient's chart with the saved boosting model."""
    means = (
        plain.read(odd_dir, "saved_cohorts")
        .astype(float)
        .set_index(list(COHORT_COLUMNS))
    )
    scaler = plain.read(odd_dir, "saved_scaler").set_index("feature")
    trees = group_nodes_by_tree(
        saved_models.load_saved_bundle(spark, odd_dir, "boosting").model()
    )

    def score_charts(charts: pd.DataFrame) -> pd.Series:
        patients = plain.aggregate_by_patient(charts, means)
        patients[scaler.index] = (
            patients[scaler.index] - scaler.center
        ) / scaler.spread
        leaf_values = [
            [tree[leaf].leaf_value for leaf in predict_leaf_ids(tree, patients)]
            for tree in trees
        ]
        return pd.Series(np.sum(leaf_values, axis=0), patients.index)

    return score_charts


def assert_close(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert len(actual) == len(expected) > 0
    aligned = actual.loc[expected.index, expected.columns]
    np.testing.assert_allclose(
        aligned.to_numpy(float), expected.to_numpy(float), rtol=1e-7, atol=1e-7
    )


def test_alert_outcomes_and_lead_times_with_line_number_gaps(spark):
    charts = {
        "early": ("0001", "0110"),
        "at_onset": ("0011", "0010"),
        "late": ("0111", "0001"),
    }
    charts |= {
        "missed": ("0011", "0000"),
        "false_alarm": ("0000", "1000"),
        "quiet": ("0000", "0000"),
    }
    rows = [
        (name, line_no, i + 1, int(labels[i]), int(alerts[i]))
        for name, (labels, alerts) in charts.items()
        for i, line_no in enumerate([3, 10, 5000, 5001])
    ]
    hourly_df = spark.createDataFrame(
        rows, "id string, line_no long, position long, sepsis_label int, predicted int"
    )
    assert collect_sorted_rows(analysis.alert_lead_times(hourly_df, ["id"])) == [
        ("at_onset", 5000, 5000, 0, "at_onset"),
        ("early", 5001, 10, 2, "early"),
        ("false_alarm", None, 3, None, "false_alarm"),
        ("late", 10, 5001, -2, "late"),
        ("missed", 5000, None, None, "missed"),
    ]


def test_correlation_diagonal_is_null_for_constant_and_all_null_columns(spark):
    rows = [(1, 1, 0.1, None), (2, 3, 0.1, None), (3, 2, 0.1, None)]
    df = spark.createDataFrame(rows, "a int, b int, c double, d int")
    assert collect_sorted_rows(compute_correlation_matrix(df, df.columns)) == [
        ("a", 1.0, pytest.approx(0.5), None, None),
        ("b", pytest.approx(0.5), 1.0, None, None),
        ("c", None, None, None, None),
        ("d", None, None, None, None),
    ]


def test_fold_features_use_out_of_fold_statistics(result_of, train):
    actual = result_of(features.fold_feature_matrix, "patient_id")
    folds = train.patient_id.map(actual.fold)
    expected = [
        plain.features(train[folds == fold], train[folds.notna() & (folds != fold)])
        for fold in range(3)
    ]
    assert_close(actual, pd.concat(expected))


def test_relevant_features(result_of, train, held_out):
    coverage = train.groupby("patient_id")[list(MEASUREMENTS)].count().gt(0).mean()
    signals = list(coverage.index[coverage > 0.85])
    actual = result_of(
        features.relevant_features, "data_set", "patient_id", "feature"
    ).amount.unstack()
    for name, charts in (("train", train), ("test", held_out)):
        expected = plain.features(charts, train, signals, last_lines=5).drop(
            columns=["iculos", "sepsis_label"]
        )
        assert set(actual.columns) == set(expected.columns)
        assert_close(actual.loc[name], expected)


def test_train_test_shift(result_of, train, held_out):
    z = plain.features(held_out, train)[list(SCALED_FEATURES)]
    expected = {
        "patients": z.count(),
        "null_patients": z.isna().sum(),
        "outside_bands": ((z < -4) | (z >= 4)).sum(),
    }
    expected |= {"mean_z": z.mean(), "deviation_z": z.std(ddof=0)}
    assert_close(
        result_of(features.train_test_shift, "feature"), pd.DataFrame(expected)
    )


def test_imputation_sources(result_of, train, held_out):
    actual = result_of(lines.imputation_sources, "data_set", "signal_name")
    for name, charts in (("train", train), ("test", held_out)):
        steps = [
            charts,
            charts.groupby("patient_id").ffill(),
            plain.fill_within_patients(charts),
        ]
        steps += [
            plain.impute_lines(charts, plain.cohort_means(train)),
            charts.fillna(0),
        ]
        non_null_counts = [0, *(step[list(SIGNALS)].count() for step in steps)]
        source_counts = [after - before for before, after in pairwise(non_null_counts)]
        assert_close(
            actual.loc[name],
            pd.DataFrame(dict(zip(actual.columns, source_counts, strict=True))),
        )


def test_chart_consistency_audit(result_of, odd_dir):
    expected = {}
    for patient_id, chart in plain.read_charts(odd_dir, "train_hours").groupby(
        "patient_id"
    ):
        hours = chart.iculos.dropna()
        labels = chart.sepsis_label.dropna()
        violations = {
            "null_hours": len(chart) - len(hours),
            "repeated_hours": hours.duplicated().sum(),
        }
        violations |= {
            "backward_steps": (hours.diff() < 0).sum(),
            "forward_jumps": (hours.diff() > 1).sum(),
        }
        violations |= {
            "null_labels": len(chart) - len(labels),
            "label_drops": list(pairwise(labels)).count((1, 0)),
        }
        distinct_counts = {
            "ages": chart.age.nunique(),
            "genders": chart.gender.nunique(),
        }
        expected[patient_id] = (
            violations
            | distinct_counts
            | {
                "consistent": set(distinct_counts.values()) == {1}
                and not any(violations.values())
            }
        )
    assert_close(
        result_of(ingest.chart_consistency_audit, "patient_id"),
        pd.DataFrame(expected).T,
    )


def test_cohort_prevalence(result_of, odd_dir):
    patients = (
        plain.read_charts(odd_dir, "train_hours")
        .pipe(plain.cut)
        .groupby("patient_id")
        .max()
    )
    bands = [
        values.map(lambda code: "unknown" if math.isnan(code) else str(int(code)))
        for values in (plain.age_group(patients.age), patients.gender)
    ]
    expected = {
        key: {
            "patients": len(group),
            "prevalence": (group.sepsis_label == 1).mean(),
            "min_age": group.age.min(),
            "max_age_positive": group.age[group.sepsis_label == 1].max(),
        }
        for grouping_set in product(
            *([band, band.map(lambda _: "all")] for band in bands)
        )
        for key, group in patients.groupby(list(grouping_set))
    }
    assert_close(
        result_of(profiles.cohort_prevalence, "age_band", "gender_band"),
        pd.DataFrame(expected).T,
    )


def test_run_disagreement(result_of, judged):
    expected = {}
    for (run_a, df_a), (run_b, df_b) in combinations(judged.groupby("run_name"), 2):
        joined = df_a.merge(df_b, on="patient_id")
        is_correct = (
            joined.predicted_x == joined.sepsis_label_x,
            joined.predicted_y == joined.sepsis_label_y,
        )
        contingency = Counter(zip(*is_correct, strict=True))
        f1 = (
            2
            * (joined.predicted_x @ joined.sepsis_label_x)
            / max((joined.predicted_x + joined.sepsis_label_x).sum(), 1)
        )
        if len(joined):
            expected[run_a, run_b] = {
                "patients": len(joined),
                "only_a_right": contingency[1, 0],
                "both_wrong": contingency[0, 0],
                "f1_a": f1,
            }
    assert_close(
        result_of(runs.run_disagreement, "run_a", "run_b"), pd.DataFrame(expected).T
    )


def test_post_analysis(result_of, judged):
    actual = result_of(runs.post_analysis, "run_name", "slice_by", "slice_no")
    z_edges = [-4, -1, -0.1, 0.1, 1, 4]
    edges = {
        "iculos": [0, 30, 55, 400],
        "hr": z_edges,
        "temp_c": z_edges,
        "gender": range(3),
        "age_group": range(7),
    }
    assert len(actual) == 21 * judged.run_name.nunique()
    for (run_name, column, slice_no), row in actual.iterrows():
        subgroup = judged[
            (judged.run_name == run_name)
            & judged[column].between(*edges[column][slice_no : slice_no + 2], "left")
        ]
        confusion = Counter(zip(subgroup.sepsis_label, subgroup.predicted, strict=True))
        assert (row.tp, row.fp, row.fn, row.tn) == (
            confusion[1, 1],
            confusion[0, 1],
            confusion[1, 0],
            confusion[0, 0],
        )


def test_hourly_score_matches_score_of_chart_prefix(result_of, held_out, saved_scores):
    actual = result_of(saved_models.hourly_risk_backtest, "patient_id", "line_no").score
    for hours in (1, 2, 5, 11, 30):
        prefixes = held_out.groupby("patient_id").head(hours)
        last_line_keys = list(prefixes.groupby("patient_id").line_no.max().items())
        np.testing.assert_allclose(
            actual.loc[last_line_keys], saved_scores(prefixes), atol=1e-9
        )


def test_contributions_and_base_score_sum_to_score(result_of, held_out, saved_scores):
    by_patient = result_of(saved_models.explain_predictions, "patient_id").groupby(
        "patient_id"
    )
    assert set(by_patient.feature.nunique()) == {17}
    np.testing.assert_allclose(
        by_patient.contribution.sum() + by_patient.base_score.max(),
        saved_scores(held_out),
        atol=1e-10,
    )


def test_contributions_match_brute_force_shapley_values(spark):
    rng = np.random.default_rng(0)
    feature_names = ("a", "b", "c", "d", "unused")
    nodes = [Node(3, 0, leaf_value=0.5)]
    for tree_no, node_no in product(range(3), range(45)):
        node = Node(
            tree_no,
            node_no,
            cover=rng.choice([0.0, 1.0, 7.0, 300.0]),
            leaf_value=rng.normal(),
        )
        split = (
            str(rng.choice(feature_names[:4])),
            rng.normal(),
            2 * node_no + 1,
            2 * node_no + 2,
            bool(node_no % 2),
            0.0,
        )
        nodes.append(
            Node(tree_no, node_no, *split, cover=node.cover) if node_no < 22 else node
        )
    model = Ensemble.from_nodes("boosting", nodes)
    trees = group_nodes_by_tree(model)
    explainer = Explainer(model, feature_names)

    def compute_expectation(tree, node, coalition):
        if node.left_no == -1:
            return node.leaf_value
        children = tree[node.left_no], tree[node.right_no]
        if node.feature in coalition:
            go_left = (
                node.missing_left
                if coalition[node.feature] is None
                else coalition[node.feature] < node.threshold
            )
            return compute_expectation(tree, children[not go_left], coalition)
        weights = (
            [child.cover for child in children]
            if all(child.cover > 0 for child in children)
            else None
        )
        return np.average(
            [compute_expectation(tree, child, coalition) for child in children],
            weights=weights,
        )

    @cache
    def score_coalition(coalition):
        return sum(
            compute_expectation(tree, tree[0], dict(coalition)) for tree in trees
        )

    samples = [
        [None if rng.random() < 0.2 else rng.normal() for _ in feature_names]
        for _ in range(8)
    ]
    explained_df = spark.createDataFrame(samples, feature_names).withColumn(
        "shares", explainer.contributions(spark)
    )
    assert explainer.base_score == pytest.approx(score_coalition(frozenset()))
    for *sample, contributions in explained_df.collect():
        feature_items = list(zip(feature_names, sample, strict=True))
        for item, contribution in zip(feature_items, contributions, strict=True):
            coalitions = [
                frozenset(subset)
                for size in range(5)
                for subset in combinations(set(feature_items) - {item}, size)
            ]
            weighted_marginals = [
                (score_coalition(subset | {item}) - score_coalition(subset))
                / (5 * math.comb(4, len(subset)))
                for subset in coalitions
            ]
            assert contribution == pytest.approx(sum(weighted_marginals), abs=1e-12)


def test_published_profiles_use_truncated_charts(spark, odd_dir, train, tmp_path):
    exploration.publish_profiles(table(spark, odd_dir, "train_hours"), tmp_path)
    assert len(train) < len(plain.read(odd_dir, "train_hours"))

    def read_report(name, *keys):
        return (
            tables.read_csv(spark, tmp_path / name)
            .toPandas()
            .set_index(list(keys))
            .sort_index()
        )

    summary_stats = read_report("headline_figures", "figure", "subject").amount
    assert (summary_stats["lines", "all"], summary_stats["null_lines", "hr"]) == (
        len(train),
        train.hr.isna().sum(),
    )
    values = train[list(CHART_COLUMNS)]
    expected_summary = pd.DataFrame(
        {"non_null": values.count(), "mean": values.mean(), "maximum": values.max()}
    )
    assert_close(read_report("column_summary", "column_name"), expected_summary)
    correlations = read_report("correlations", "column_a", "column_b").correlation
    assert correlations["sbp", "hr"] == pytest.approx(train.sbp.corr(train.hr))
    frequencies = read_report("signal_histograms", "chart", "group_value").frequency
    assert frequencies["hr", 0].sum() == train.hr[train.sepsis_label == 0].count()
    assert frequencies["hr", 1].sum() == train.hr[train.sepsis_label == 1].count()
