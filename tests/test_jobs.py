"""Tests for batch job outputs, caching and failure recovery. All chart text is synthetic."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_table,
    collect_sorted_rows,
    stop_before_completing,
    write_files,
)
from wardsight import cli, runtime, schema
from wardsight.learners.adaboost import AdaBoost
from wardsight.learners.boosting import Boosting
from wardsight.learners.ensemble import Ensemble, Node
from wardsight.learners.forest import Forest
from wardsight.learners.validation import Grid
from wardsight.plans import ingest, preparation, selection, training, updates
from wardsight.plans.bundle import Bundle, BundleError
from wardsight.plans.recipes import RECIPES, Recipe
from wardsight.plans.scoring import score_charts
from wardsight.queries import ingest_sql, saved_models
from wardsight.sources import chart_files, tables
from wardsight.sources.catalog import table
from wardsight.sources.keyed_table import KeyedTable

FAST_RECIPES = [
    Recipe(Boosting(trees=3, max_depth=2)),
    Recipe(AdaBoost(rounds=3)),
    Recipe(Forest(trees=3, max_depth=2)),
]
FAST_GRIDS = [
    Grid(Boosting(max_depth=2), {"trees": (1, 2)}),
    Grid(AdaBoost(), {"rounds": (1, 2)}),
    Grid(Forest(max_depth=2), {"trees": (1, 2)}),
]


@pytest.fixture(scope="module")
def bundle(spark, odd_dir):
    return saved_models.load_saved_bundle(spark, odd_dir, "boosting", "forest")


def create_chart_files_df(spark, text_by_path: dict[str, str]):
    return runtime.create_local_df(
        spark,
        [(path, None, text) for path, text in text_by_path.items()],
        schema.CHART_FILES_SCHEMA,
    )


def test_merge_overwrites_existing_tables(spark, tmp_path):
    ingest.merge_charts(
        create_chart_files_df(spark, {"a/p_1.psv": "HR\n1", "b/p_2.psv": "HR\n2"}),
        tmp_path,
    )
    merged_df = ingest.merge_charts(
        create_chart_files_df(
            spark, {"a/p_3.psv": "HR|SepsisLabel\n3|0\nerr|0\n4|1\n5|1"}
        ),
        tmp_path,
    )
    assert collect_sorted_rows(merged_df, "folder", "patient_id", "line_no", "hr") == [
        ("a", "p_3", 1, 3.0),
        ("a", "p_3", 3, 4.0),
    ]
    assert collect_sorted_rows(tables.read_parquet(spark, tmp_path / "quarantine")) == [
        ("a/p_3.psv", 2, "err|0")
    ]


def test_merge_of_empty_folder_returns_empty_table(spark, tmp_path):
    merged_df = ingest.merge_charts(
        chart_files.read_chart_folder(spark, write_files(tmp_path / "in", {})),
        tmp_path / "out",
    )
    assert (merged_df.columns, merged_df.count()) == (
        schema.MERGED_LINES_SCHEMA.names,
        0,
    )


def test_cached_merge_builds_only_missing_and_incomplete_tables(spark, tmp_path):
    ingest.merge_charts_cached(
        create_chart_files_df(spark, {"train/p.psv": "HR\n1"}), tmp_path
    )
    spark.range(5).write.parquet(f"{tmp_path}/merged_folders/v00000002/lines")

    text_by_path = {
        "train/p.psv": "HR\n9",
        "train/inner/p.psv": "HR\n2",
        "test/p.psv": "HR\n3",
        "p.psv": "HR",
        "stray/p.bak": "HR\n4",
    }
    result = ingest.merge_charts_cached(
        create_chart_files_df(spark, text_by_path), tmp_path
    )
    assert collect_sorted_rows(result.folders) == [
        ("", True),
        ("test", True),
        ("train", False),
        ("train/inner", True),
    ]
    assert collect_sorted_rows(result.lines, "folder", "hr") == [
        ("test", 3.0),
        ("train", 1.0),
        ("train/inner", 2.0),
    ]
    staged_df = runtime.stage(create_chart_files_df(spark, text_by_path))
    unreadable_df = staged_df.withColumn(
        "file_text", F.raise_error("parsed again").cast("string")
    )
    assert (
        ingest.merge_charts_cached(unreadable_df, tmp_path)
        .folders.filter("built")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="'test' was merged from other input"):
        ingest.merge_charts_cached(
            create_chart_files_df(spark, text_by_path | {"test/q.psv": "HR\n5"}),
            tmp_path,
        )


def test_failed_merge_leaves_no_partial_output(spark, tmp_path, monkeypatch):
    original_merge_folders = ingest._merge_folders

    def merge_and_fail(*args):
        original_merge_folders(*args)
        raise InterruptedError

    monkeypatch.setattr(ingest, "_merge_folders", merge_and_fail)
    with pytest.raises(InterruptedError):
        ingest.merge_charts_cached(
            create_chart_files_df(spark, {"test/p.psv": "HR\n1"}), tmp_path
        )
    assert not list(tmp_path.glob("*/*"))


def test_merge_job_count_does_not_scale_with_folder_count(spark, tmp_path):
    sc, job_counts = spark.sparkContext, []
    for num_folders in (2, 40):
        files_df = create_chart_files_df(
            spark, {f"ward{n % num_folders}/p{n}.psv": "HR\n1" for n in range(40)}
        )
        sc.setLocalProperty("spark.jobGroup.id", f"merging {num_folders}")
        assert (
            ingest.merge_charts_cached(
                files_df, tmp_path / str(num_folders)
            ).lines.count()
            == 40
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"merging {num_folders}"))
        )
    # Spark runs one extra file-listing job when there are more than 32 folders.
    assert 0 < job_counts[0] <= job_counts[1] <= job_counts[0] + 1


def test_explore_handles_empty_merge_output(spark, tmp_path):
    cli.merge(spark, write_files(tmp_path / "in", {}), tmp_path)
    cli.explore(spark, tmp_path / "merged", tmp_path)
    assert collect_sorted_rows(
        tables.read_csv(spark, tmp_path / "headline_figures").filter(
            "figure = 'lines'"
        ),
        "amount",
    ) == [(0,)]


def test_preparation_ignores_missing_columns_and_saves_cohort_means(spark, tmp_path):
    rows = [
        ("a", 1, 10.0),
        ("a", 2, None),
        ("a", 3, None),
        ("b", 1, 50.0),
        ("c", 1, None),
    ]
    lines_df = spark.createDataFrame(rows, "patient_id string, line_no long, hr double")
    charts_df = preparation.build_truncated_charts(
        lines_df.selectExpr("*", "64D AS age", "1 AS gender", "'x' AS note")
    )
    prepared_df = preparation.prepare_training_lines(charts_df, tmp_path)
    assert prepared_df.columns == [
        "patient_id",
        "line_no",
        "hr",
        "age",
        "age_group",
        "gender",
    ]
    assert collect_sorted_rows(prepared_df.filter("patient_id = 'c'"), "hr") == [
        (20.0,)
    ]
    assert collect_sorted_rows(
        tables.read_parquet(spark, tmp_path / "cohort_means")
    ) == [(3, 1, 5, 20.0)]


def test_bundle_save_load_round_trip(spark, bundle, tmp_path):
    original = replace(
        bundle,
        preparation=replace(
            bundle.preparation, rollup=preparation.RECENT_WEIGHTED_MEAN
        ),
    )
    original.save(tmp_path)
    loaded = Bundle.load(spark, tmp_path)
    assert collect_sorted_rows(loaded.preparation.cohort_means) == collect_sorted_rows(
        original.preparation.cohort_means
    )
    assert (loaded.preparation.scaler, loaded.preparation.rollup) == (
        original.preparation.scaler,
        original.preparation.rollup,
    )
    assert loaded.feature_names == original.feature_names
    assert collect_sorted_rows(loaded.nodes(spark)) == collect_sorted_rows(
        original.nodes(spark)
    )


@pytest.mark.parametrize(
    "lost",
    [tables.COMPLETE_MARKER, "manifest.json", "cohorts/*.parquet", "trees/*.parquet"],
)
def test_load_rejects_incomplete_bundle(spark, bundle, tmp_path, lost):
    bundle.save(tmp_path)
    next((tmp_path / "v00000001").glob(lost)).unlink()
    with pytest.raises(BundleError, match="complete"):
        Bundle.load(spark, tmp_path)


def test_bundle_raises_on_unknown_feature_or_missing_model(bundle):
    model = Ensemble.from_nodes(
        "boosting", [Node(0, 0, "shoe_size", 1.0, 1, 2), Node(0, 1), Node(0, 2)]
    )
    with pytest.raises(BundleError, match="shoe_size"):
        replace(bundle, models={"boosting": model})
    with pytest.raises(BundleError, match="adaboost"):
        bundle.model("adaboost")


@pytest.mark.parametrize(
    "recipe", FAST_RECIPES, ids=lambda recipe: recipe.estimator.kind
)
def test_training_does_not_leak_test_data(spark, odd_dir, tmp_path, recipe):
    train_df = table(spark, odd_dir, "train_hours")
    test_df = table(spark, odd_dir, "test_hours")
    baseline_df = training.train_and_evaluate(
        train_df, test_df, tmp_path / "first", recipe
    )
    perturbed_df = training.train_and_evaluate(
        train_df,
        test_df.withColumn("hr", test_df.hr * 100).limit(300),
        tmp_path / "second",
        recipe,
    )
    assert_same_table(
        *(
            df.filter("data_set = 'train'").toArrow()
            for df in (baseline_df, perturbed_df)
        )
    )


def test_restarted_training_reuses_truncated_tables(spark, odd_dir, tmp_path):
    train_df = table(spark, odd_dir, "train_hours")
    test_df = table(spark, odd_dir, "test_hours")
    scored_df = training.train_and_evaluate(
        train_df, test_df, tmp_path, FAST_RECIPES[0]
    )
    rerun_df = training.train_and_evaluate(
        train_df.repartition(3), test_df, tmp_path, FAST_RECIPES[0]
    )
    assert len(list(tmp_path.glob("cut_*/v*"))) == 2
    with pytest.raises(ValueError, match="other input"):
        training.train_and_evaluate(
            train_df.withColumn("hr", train_df.hr + 1),
            test_df,
            tmp_path,
            FAST_RECIPES[0],
        )
    assert_same_table(scored_df.toArrow(), rerun_df.toArrow())
    saved_df = tables.read_csv(spark, tmp_path / "scored_test", scored_df.schema)
    assert_same_table(
        saved_df.toArrow(), scored_df.filter("data_set = 'test'").toArrow()
    )
    assert collect_sorted_rows(
        tables.read_csv(spark, tmp_path / "metrics"), "data_set"
    ) == [("test",), ("train",)]


def test_weighted_adaboost_ignores_icu_length_of_stay(spark, odd_dir, tmp_path):
    recipe = replace(RECIPES["adaboost_weighted"], estimator=AdaBoost(rounds=3))
    lines_df = table(spark, odd_dir, "train_hours")
    leaked_label_df = lines_df.withColumn("iculos", lines_df.sepsis_label.cast("long"))
    results = [
        training.train_and_evaluate(df, df, tmp_path / str(id(df)), recipe)
        for df in (lines_df, leaked_label_df)
    ]
    assert_same_table(
        *(
            result.select("data_set", "patient_id", "probability").toArrow()
            for result in results
        )
    )


@pytest.mark.parametrize(
    ("other", "problem"), [("adaboost_weighted", "share"), ("boosting", "each kind")]
)
def test_fit_bundle_rejects_incompatible_recipes(other, problem):
    with pytest.raises(ValueError, match=problem):
        training.fit_bundle(None, [RECIPES["boosting"], RECIPES[other]])


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_compare_learners_saves_best_model(request, spark, tmp_path, folder):
    input_dfs = [
        table(spark, request.getfixturevalue(folder), name)
        for name in ("train_hours", "test_hours")
    ]
    comparison_df = training.compare_learners(*input_dfs, tmp_path, FAST_RECIPES)
    assert tables.read_csv(spark, tmp_path / "comparison").count() == 6
    [(best_model_name,)] = collect_sorted_rows(
        comparison_df.filter("data_set = 'test' AND rank_no = 1"), "model_name"
    )
    assert list(Bundle.load(spark, tmp_path / "bundle").models) == [best_model_name]


@pytest.mark.parametrize(
    ("folder", "signals"),
    [("odd_dir", ["lactate", "hr", "shoe_size"]), ("empty_dir", None)],
)
def test_tune_train_score_writes_single_ordered_csv(
    request, spark, tmp_path, folder, signals
):
    lines = [
        table(spark, request.getfixturevalue(folder), name)
        for name in ("train_hours", "test_hours")
    ]
    scored_rows = (
        selection.tune_train_score(*lines, tmp_path, FAST_GRIDS[1], signals, [0, 3])
        .orderBy("row_no")
        .collect()
    )
    assert {row.signals for row in scored_rows} == (
        {"hr,lactate"} if signals else set()
    )
    assert tables.read_csv(spark, tmp_path / "candidates").count() == 4
    [csv_path] = tmp_path.glob("predictions/*/*.csv")
    with csv_path.open(newline="") as csv_file:
        header, *lines = csv.reader(csv_file)
    assert (header, lines) == (
        ["id", "prediction"],
        [[row.patient_id, str(row.predicted)] for row in scored_rows],
    )


def test_published_feature_vectors_match_feature_columns_in_order(
    spark, odd_dir, tmp_path
):
    input_dfs = [table(spark, odd_dir, name) for name in ("train_hours", "test_hours")]
    preparation.publish_feature_matrix(*input_dfs, tmp_path)
    rows = tables.read_parquet(spark, tmp_path / "feature_matrix").collect()
    assert {row.data_set for row in rows} == {"train", "test"}
    assert all(row.features == [row[name] for name in schema.FEATURES] for row in rows)


def test_refit_saves_new_bundle_without_modifying_original(
    spark, odd_dir, bundle, tmp_path
):
    bundle.save(tmp_path / "old")
    leaves_df = training.refresh_boosting(
        table(spark, odd_dir, "train_hours"),
        Bundle.load(spark, tmp_path / "old"),
        tmp_path,
    )
    assert (
        Bundle.load(spark, tmp_path / "old").model().nodes.equals(bundle.model().nodes)
    )
    saved_df = (
        Bundle.load(spark, tmp_path / "bundle")
        .model("boosting")
        .to_table(spark)
        .filter("left_no = -1")
    )
    assert collect_sorted_rows(
        saved_df, "tree_no", "node_no", "leaf_value"
    ) == collect_sorted_rows(leaves_df, "tree_no", "node_no", "leaf_value")


def test_apply_uploads_is_order_independent_and_recovers_from_interruption(
    spark, odd_dir, tmp_path
):
    snapshot_df = table(spark, odd_dir, "chart_files")
    uploads_df = table(spark, odd_dir, "chart_uploads")
    updates.apply_uploads(snapshot_df, uploads_df.filter("upload_id % 2 = 0"), tmp_path)
    with stop_before_completing(tmp_path / "file_versions/v00000003"), pytest.raises(
        InterruptedError
    ):
        updates.apply_uploads(
            snapshot_df, uploads_df.filter("upload_id % 2 = 1"), tmp_path
        )
    for batch_df in (uploads_df.filter("upload_id % 2 = 1"), uploads_df):
        charts_df = updates.apply_uploads(snapshot_df.limit(0), batch_df, tmp_path)
        assert_matches_sql(charts_df, ingest_sql.CHARTS_AFTER_UPLOADS_SQL, odd_dir)


def test_upsert_feed_is_order_independent_and_recovers_from_interruption(
    spark, odd_dir, tmp_path
):
    lines_df = table(spark, odd_dir, "train_hours")
    messages_df = table(spark, odd_dir, "hour_feed")
    updates.upsert_feed(lines_df, messages_df.filter("message_id % 2 = 0"), tmp_path)
    with stop_before_completing(tmp_path / "lines/v00000003"), pytest.raises(
        InterruptedError
    ):
        updates.upsert_feed(
            lines_df, messages_df.filter("message_id % 2 = 1"), tmp_path
        )
    for batch_df in (messages_df.filter("message_id % 2 = 1"), messages_df):
        assert_matches_sql(
            updates.upsert_feed(lines_df, batch_df, tmp_path),
            ingest_sql.LINES_AFTER_FEED_SQL,
            odd_dir,
        )


def test_incremental_rescoring_updates_only_changed_patients_and_matches_full_scoring(
    spark, odd_dir, bundle, tmp_path
):
    lines_df = table(spark, odd_dir, "train_hours")
    messages_df = table(spark, odd_dir, "hour_feed").filter(
        "patient_id IN ('long_stay', 'new p_0')"
    )
    updates.rescore_changed(lines_df, messages_df, bundle, tmp_path)
    latest_changes_path = Path(
        tables.get_current_version(spark, tmp_path / "scores").removeprefix("file:"),
        "changes",
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(latest_changes_path)), "patient_id"
    ) == [("long_stay",), ("new p_0",)]

    full_scores_df = score_charts(
        preparation.build_truncated_charts(
            updates.upsert_feed(lines_df, messages_df, tmp_path)
        ),
        bundle,
    )
    saved_df = KeyedTable.open(spark, tmp_path / "scores").read()
    assert_same_table(
        saved_df.toArrow(), full_scores_df.select(*saved_df.columns).toArrow()
    )
