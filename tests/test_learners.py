"""Test the learners against brute-force references and synthetic signals under different partitionings."""

import gc
import math
import pickle
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor

from tests.brute_force import (
    assert_leaves_are_newton_steps,
    assert_splits_are_optimal,
    predict_leaf_ids,
    group_nodes_by_tree,
)
from tests.support import collect_column, collect_sorted_rows
from wardsight import runtime
from wardsight.learners import forest, importance, passes
from wardsight.learners.adaboost import AdaBoost, AdaBoostLearner
from wardsight.learners.additive import Block
from wardsight.learners.bagging import BaggedTree
from wardsight.learners.binning import Binning
from wardsight.learners.boosting import Boosting, BoostingLearner
from wardsight.learners.ensemble import Ensemble, Node
from wardsight.learners.forest import Forest
from wardsight.learners.refit import refit_leaves
from wardsight.learners.task import LearningTask
from wardsight.learners.validation import Grid
from wardsight.operators import metrics

TASK = LearningTask(
    "id",
    "label",
    ("strong", "gappy", "noise", "ward"),
    categories={"ward": 6},
    fills={"ward": -1.0},
)
SMALL_LEARNERS = [
    Boosting(trees=6, max_depth=3, learning_rate=0.5, positive_weight=2),
    AdaBoost(rounds=8),
    Forest(trees=12),
]

parametrize_learners = pytest.mark.parametrize(
    "estimator", SMALL_LEARNERS, ids=lambda estimator: estimator.kind
)


def make_synthetic_data(size: int, seed: int) -> pd.DataFrame:
    """Generate discrete features and a label correlated with high ``strong``, null ``gappy`` and wards 1 and 4."""
    rng = np.random.default_rng(seed)
    cases = pd.DataFrame(
        {name: rng.integers(-8, 9, size) / 4 for name in ("strong", "gappy", "noise")}
    )
    cases["gappy"] = cases.gappy.where(rng.random(size) > 0.15)
    cases["ward"] = pd.Series(rng.integers(0, 6, size)).where(rng.random(size) > 0.05)
    risk = (
        3 * cases.strong
        + 3 * cases.gappy.isna()
        + 3 * cases.ward.isin([1, 4])
        - 5
        + rng.logistic(size=size)
    )
    return cases.assign(
        id=range(size), label=(risk > 0).astype("int32"), fold=np.arange(size) % 3
    )


@pytest.fixture(scope="module")
def cases():
    return make_synthetic_data(900, seed=0)


@pytest.fixture(scope="module")
def rows(spark, cases):
    return spark.createDataFrame(pa.table(cases))


@pytest.fixture(params=["collected sums", "merged sums"])
def sharding(request, monkeypatch):
    """Run the test with per-shard sums aggregated on the driver, then on the executors."""
    if request.param == "merged sums":
        monkeypatch.setattr(passes, "MIN_SHARD_ROWS", 180)
        monkeypatch.setattr(passes, "FAN_IN", 3)


@pytest.fixture
def finely_shuffled_rows(spark, cases, monkeypatch):
    """Return the data with no minimum shard size, in a session with far more shuffle partitions than cores."""
    monkeypatch.setattr(passes, "MIN_SHARD_ROWS", 1)
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", 5 * spark.sparkContext.defaultParallelism
    )
    return session.createDataFrame(pa.table(cases))


@pytest.fixture
def tasks_per_core(monkeypatch):
    """Record the distinct tasks-per-core ratios across training passes."""
    ratios = set()
    original_sums = passes._ShardedDataset.sums

    def spy_sums(shards, states):
        ratios.add(shards.blocks.getNumPartitions() / shards.cores)
        return original_sums(shards, states)

    monkeypatch.setattr(passes._ShardedDataset, "sums", spy_sums)
    return ratios


def compute_f1(model: Ensemble, df) -> float:
    return (
        metrics.add_metrics(
            metrics.compute_confusion_counts(model.transform(df), [], "label")
        )
        .first()
        .f1
    )


@pytest.mark.parametrize(
    "estimator",
    [Boosting(), AdaBoost(), Forest()],
    ids=lambda estimator: estimator.kind,
)
def test_learns_synthetic_signal_and_generalizes_to_holdout(spark, rows, estimator):
    model = estimator.fit(rows, TASK)
    holdout = make_synthetic_data(600, seed=1)
    scored_df = model.transform(spark.createDataFrame(pa.table(holdout)))
    assert (
        metrics.add_metrics(metrics.compute_confusion_counts(scored_df, [], "label"))
        .first()
        .f1
        > 0.7
    )

    leaf_values = [
        [tree[leaf].leaf_value for leaf in predict_leaf_ids(tree, holdout)]
        for tree in group_nodes_by_tree(model)
    ]
    combine = np.mean if model.kind == "forest" else np.sum
    assert collect_column(scored_df, "score", "id") == pytest.approx(
        combine(leaf_values, axis=0)
    )

    nodes_df = model.to_table(spark)
    gain_df = importance.split_importance(nodes_df, TASK.features).where(
        "importance_type = 'gain'"
    )
    assert collect_column(gain_df, "feature", "rank_no")[::3] == ["strong", "noise"]
    assert sum(
        collect_column(
            importance.impurity_importance(nodes_df, TASK.features), "importance"
        )
    ) == pytest.approx(1)


@parametrize_learners
def test_model_is_independent_of_input_partitioning(rows, estimator):
    assert estimator.fit(rows, TASK).nodes.equals(
        estimator.fit(rows.repartition(5, "noise"), TASK).nodes
    )


@parametrize_learners
@pytest.mark.parametrize(
    ("condition", "prediction"), [("false", 0), ("label = 0", 0), ("label = 1", 1)]
)
def test_fit_handles_missing_class(rows, estimator, condition, prediction):
    scored_df = estimator.fit(rows.where(condition), TASK).transform(rows)
    assert collect_column(scored_df.select("predicted").distinct(), "predicted") == [
        prediction
    ]


@parametrize_learners
def test_fit_handles_single_row_with_null_features(spark, rows, estimator):
    null_df = spark.createDataFrame(
        [(1, 0, None, None, None, None)],
        "id int, label int, strong double, gappy double, noise double, ward int",
    )
    assert (
        estimator.fit(null_df, TASK)
        .transform(rows)
        .where("probability BETWEEN 0 AND 0.5")
        .count()
        == 900
    )


@pytest.mark.parametrize("leaf_cap", [1, None])
def test_boosted_leaves_are_exact_clipped_newton_steps(rows, cases, sharding, leaf_cap):
    estimator = Boosting(trees=5, max_depth=3, learning_rate=0.3, leaf_cap=leaf_cap)
    model = estimator.fit(rows, TASK)
    assert (len(group_nodes_by_tree(model)), model.walker.depth) == (5, 3)
    assert_leaves_are_newton_steps(model, cases, estimator, tolerance=1e-5)


def test_checkpointing_margins_does_not_change_leaves(rows, cases, monkeypatch):
    monkeypatch.setattr(passes, "PASSES_PER_CHECKPOINT", 4)
    estimator = Boosting(trees=7, max_depth=3, learning_rate=0.3)
    assert_leaves_are_newton_steps(
        estimator.fit(rows, TASK), cases, estimator, tolerance=1e-5
    )


def test_cache_eviction_does_not_change_model(spark, rows, monkeypatch):
    estimator = Boosting(trees=4, max_depth=2, subsample=0.5)
    expected = estimator.fit(rows, TASK)
    original_run_pass = passes._ShardedDataset.run_pass

    def evict_and_run_pass(shards, states):
        shards.blocks.unpersist(blocking=True)
        return original_run_pass(shards, states)

    monkeypatch.setattr(passes._ShardedDataset, "run_pass", evict_and_run_pass)
    monkeypatch.setattr(passes, "PASSES_PER_CHECKPOINT", 3)
    assert estimator.fit(rows, TASK).nodes.equals(expected.nodes)


@pytest.mark.parametrize("loses_blocks", [False, True])
def test_large_grid_search_replays_few_trees_with_identical_scores(
    rows, monkeypatch, loses_blocks
):
    grid = Grid(
        Boosting(trees=7, max_depth=2, subsample=0.75), {"learning_rate": (0.3, 0.9)}
    )
    expected = sorted(grid.search(rows, TASK, 3).collect())
    original_run_pass = passes._ShardedDataset.run_pass
    replay_counts = []
    block_rdds = set()

    def spy_run_pass(shards, states):
        replay_counts.extend(
            len(set(pickle.loads(state).learner.nodes["tree_no"])) - 1
            for state in states.values()
        )
        block_rdds.add(shards.blocks)
        if loses_blocks:
            shards.blocks.unpersist(blocking=True)
        return original_run_pass(shards, states)

    monkeypatch.setattr(passes._ShardedDataset, "run_pass", spy_run_pass)
    monkeypatch.setattr(passes, "MIN_CACHED_MARGINS", 5_000)
    assert sorted(grid.search(rows, TASK, 3).collect()) == expected
    assert max(replay_counts) == 2
    assert not any(rdd.is_cached for rdd in block_rdds)


@pytest.mark.parametrize("feature", TASK.features)
def test_boosted_split_is_optimal_over_thresholds_null_directions_and_category_subsets(
    rows, cases, feature
):
    weights = np.where(cases.label == 1, 8, 1)
    gradients = weights * (0.5 - cases.label)
    hessians = weights / 4
    values = cases[feature]
    if feature in TASK.categories:
        splits = [
            values.isin([code for code in range(6) if bitmask >> code & 1])
            for bitmask in range(64)
        ]
    else:
        splits = [values <= threshold for threshold in values.dropna().unique()]

    def node_score(mask) -> float:
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

    best_score = max(
        node_score(left) + node_score(~left)
        for split in splits
        for left in (split, split | values.isna())
    )
    model = Boosting(trees=1, max_depth=1, leaf_cap=None).fit(
        rows, replace(TASK, features=(feature,))
    )
    [tree] = group_nodes_by_tree(model)
    left = predict_leaf_ids(tree, cases) == tree[0].left_no
    assert node_score(left) + node_score(~left) == pytest.approx(best_score)
    assert tree[0].gain == pytest.approx(
        best_score - node_score(values.index), rel=1e-3
    )


def test_all_splits_are_optimal_for_per_tree_gradients(rows, cases):
    estimator = Boosting(trees=8, max_depth=3, learning_rate=0.3)
    model = estimator.fit(rows, replace(TASK, categories={}))
    assert len(group_nodes_by_tree(model)) == 8
    assert_splits_are_optimal(model, cases, estimator, TASK.features)


def test_bin_count_is_configurable(spark):
    df = spark.range(1000).selectExpr(
        "id", "double(id) AS x", "int(id >= 370) AS label"
    )
    task = LearningTask("id", "label", ("x",))
    models = [
        Boosting(trees=1, max_depth=1, positive_weight=1, bins=bins).fit(df, task)
        for bins in (2, 500)
    ]
    assert [
        group_nodes_by_tree(model)[0][0].threshold for model in models
    ] == pytest.approx([500, 370], abs=2)


def test_boosted_model_is_independent_of_shard_count(rows, monkeypatch):
    two_shard_model = SMALL_LEARNERS[0].fit(rows, TASK)
    monkeypatch.setattr(passes, "MIN_SHARD_ROWS", 180)
    assert SMALL_LEARNERS[0].fit(rows, TASK).nodes.equals(two_shard_model.nodes)


def test_serialized_sums_scale_with_task_count_not_row_count(spark):
    task = LearningTask("id", "label", ("x",))
    estimator = Boosting(bins=8)
    payload_sizes = []
    learner = BoostingLearner(task, estimator.shape, [estimator.objective])
    binning = Binning([np.arange(1, 8)], 8)
    num_tasks = spark.sparkContext.defaultParallelism
    for num_rows in (
        num_tasks * passes.MIN_SHARD_ROWS,
        10 * num_tasks * passes.MIN_SHARD_ROWS,
    ):
        df = spark.range(num_rows).selectExpr(
            "id", "double(id % 8) AS x", "int(id % 3 = 0) AS label"
        )
        with passes._ShardedDataset(
            df, num_rows, task, binning.encode, [learner]
        ) as shards:
            payload_sizes.append(
                [
                    len(payload)
                    for _, payload in shards.sums({0: pickle.dumps(learner)}).collect()
                ]
            )
    assert payload_sizes[0] == payload_sizes[1] and len(payload_sizes[0]) == num_tasks


def test_pass_runs_one_task_per_core_regardless_of_shuffle_partitions(
    finely_shuffled_rows, tasks_per_core
):
    Boosting(trees=1, max_depth=2).fit(finely_shuffled_rows, TASK)
    assert tasks_per_core == {1}


def test_small_batches_are_coalesced_into_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(passes, "MIN_SHARD_ROWS", 45_000)
    task = LearningTask("id", "label", ("x",))
    estimator = Boosting(bins=8)
    learner = BoostingLearner(task, estimator.shape, [estimator.objective])
    binning = Binning([np.arange(1, 8)], 8)
    df = spark.range(90_000).selectExpr(
        "id", "double(id % 8) AS x", "int(id % 3 = 0) AS label"
    )
    with passes._ShardedDataset(df, 90_000, task, binning.encode, [learner]) as shards:
        block_sizes = [
            len(pickle.loads(payload)[0].labels)
            for _, payload in shards.blocks.collect()
        ]
    assert (len(block_sizes), max(block_sizes), sum(block_sizes)) == (4, 30_000, 90_000)


def test_workers_exclude_modules_from_gc_between_passes(rows):
    estimator = Boosting(bins=8)
    binning = Binning([np.arange(1, 6)] * 4, 8)
    learner = BoostingLearner(TASK, estimator.shape, [estimator.objective])
    with passes._ShardedDataset(rows, 900, TASK, binning.encode, [learner]) as shards:
        sums_rdd = shards.sums({0: pickle.dumps(learner)})
        scanned_by_gc = sums_rdd.map(
            lambda _: any(obj is vars(np) for obj in gc.get_objects())
        ).collect()
    assert scanned_by_gc == [False, False]


def test_shard_count_bounds_shard_size_and_rounds_to_multiple_of_cores():
    row_counts = (10, 20_000, 6_000_000, 12_000_001, 1_200_000_000)
    assert [passes._shard_count(num_rows, cores=12) for num_rows in row_counts] == [
        2,
        5,
        12,
        24,
        1200,
    ]


def test_each_tree_subsamples_rows_independently(rows):
    model = Boosting(
        trees=8, max_depth=1, learning_rate=1e-9, positive_weight=1, subsample=0.5
    ).fit(rows, TASK)
    sample_sizes = [round(4 * tree[0].cover) for tree in group_nodes_by_tree(model)]
    assert sample_sizes == pytest.approx([450] * 8, abs=60)
    assert len(set(sample_sizes)) > 4


def test_refitted_leaves_are_newton_steps_on_original_splits(
    spark, rows, cases, sharding
):
    base_model = Forest(trees=4, max_depth=6).fit(
        spark.createDataFrame(pa.table(make_synthetic_data(3000, seed=2))), TASK
    )
    estimator = Boosting(learning_rate=0.5)
    model, node_row_counts = refit_leaves(
        Ensemble("boosting", base_model.nodes), rows, "id", "label", estimator.objective
    )
    assert model.nodes.drop_columns(["leaf_value", "cover"]).equals(
        base_model.nodes.drop_columns(["leaf_value", "cover"])
    )
    assert_leaves_are_newton_steps(model, cases, estimator, tolerance=1e-10)
    assert node_row_counts[model.walker.roots].tolist() == [900] * 4


def test_refit_runs_one_task_per_core_for_each_tree(
    finely_shuffled_rows, cases, tasks_per_core
):
    base_model = Ensemble.from_nodes(
        "boosting", [Node(0, 0, "strong", 0.1, 1, 2), Node(0, 1), Node(0, 2)]
    )
    _, node_row_counts = refit_leaves(
        base_model, finely_shuffled_rows, "id", "label", Boosting().objective
    )
    assert node_row_counts.tolist() == [
        900,
        (cases.strong < 0.1).sum(),
        (cases.strong > 0.1).sum(),
    ]
    assert tasks_per_core == {1}


def test_refit_pass_reads_leaves_for_bounded_number_of_trees(rows, cases, monkeypatch):
    stumps = [
        [Node(tree, 0, "strong", tree / 4 - 0.9, 1, 2), Node(tree, 1), Node(tree, 2)]
        for tree in range(8)
    ]
    base_model = Ensemble.from_nodes("boosting", sum(stumps, []))
    estimator = Boosting(learning_rate=0.5)
    original_sums = passes._ShardedDataset.sums
    trees_per_pass = []

    def spy_sums(shards, states):
        trees_per_pass.append(
            max(
                len(pickle.loads(payload)[0].codes)
                for _, payload in shards.blocks.collect()
            )
        )
        return original_sums(shards, states)

    monkeypatch.setattr(passes._ShardedDataset, "sums", spy_sums)
    monkeypatch.setattr(passes, "PASSES_PER_CHECKPOINT", 3)
    model, _ = refit_leaves(base_model, rows, "id", "label", estimator.objective)
    assert_leaves_are_newton_steps(model, cases, estimator, tolerance=1e-10)
    assert trees_per_pass == [3] * 6 + [2] * 2


def test_adaboost_stump_matches_hand_computed_values(spark):
    samples = [(0.0, 0)] * 3 + [(0.0, 1)] + [(1.0, 1)] * 3 + [(1.0, 0)]
    df = spark.createDataFrame(
        [(row_id, *row) for row_id, row in enumerate(samples)],
        "id int, x double, label int",
    )
    [stump] = AdaBoost(rounds=1).stumps(df, LearningTask("id", "label", ("x",)))
    assert stump[:4] == ("x", 0.5, pytest.approx(-0.549306), pytest.approx(0.549306))
    assert math.exp(stump.log_loss) == pytest.approx(math.sqrt(3) / 2)


@pytest.mark.parametrize("rate", [0.5, 1.0])
def test_adaboost_matches_brute_force(rows, cases, sharding, rate):
    imputed = cases.fillna({"gappy": 0, "ward": -1})
    signs, margins = 2 * cases.label.to_numpy() - 1, np.zeros(len(cases))
    stumps = AdaBoost(rounds=6, learning_rate=rate).stumps(rows, TASK)
    assert len(stumps) == 6

    def class_weights(mask) -> tuple[float, float]:
        weights = np.exp(-rate * signs * margins)
        return weights[mask & (signs > 0)].sum(), weights[mask & (signs < 0)].sum()

    def impurity(left) -> float:
        return sum(
            math.prod(class_weights(side)) / sum(class_weights(side))
            for side in (left, ~left)
        )

    for stump in stumps:
        left = imputed[stump.feature] < stump.threshold
        splits = [
            imputed[name] < threshold
            for name in TASK.features
            for threshold in np.unique(imputed[name])[1:]
        ]
        assert impurity(left) == pytest.approx(min(map(impurity, splits)))
        class_probs = [
            np.maximum(np.divide(side, sum(side)), 2.0**-52)
            for side in map(class_weights, (left, ~left))
        ]
        leaf_values = [
            math.log(positive / negative) / 2 for positive, negative in class_probs
        ]
        assert [stump.left_value, stump.right_value] == pytest.approx(leaf_values)
        margins += np.where(left, *leaf_values)
        assert math.exp(stump.log_loss) == pytest.approx(
            np.exp(-rate * signs * margins).mean()
        )


def test_adaboost_runs_one_task_per_core_for_each_stump(
    finely_shuffled_rows, tasks_per_core
):
    assert len(AdaBoost(rounds=2).stumps(finely_shuffled_rows, TASK)) == 2
    assert tasks_per_core == {1}


def test_adaboost_stops_early_on_perfect_stump(rows):
    stumps = AdaBoost().stumps(
        rows.withColumn("label", (rows.strong > 1).cast("int")), TASK
    )
    bound = 26 * math.log(2)
    assert [stump[:4] for stump in stumps] == [
        ("strong", 1.125, pytest.approx(-bound), pytest.approx(bound))
    ]


def test_adaboost_stays_finite_with_extreme_learning_rate(rows):
    stumps = AdaBoost(rounds=25, learning_rate=5).stumps(rows, TASK)
    assert np.isfinite([stump[1:] for stump in stumps]).all()


@pytest.mark.parametrize("size", [6, 900])
def test_jointly_trained_learning_rates_match_separate_fits(cases, size):
    binning = Binning([np.arange(-8, 24) / 4] * 4, 255)
    subset = cases.fillna(0).groupby("label").head(size)
    labels = subset.label.to_numpy(np.int8)
    block = Block(
        binning.encode(subset[list(TASK.features)].to_numpy().T), labels, labels, labels
    )

    def train_stumps(rates: list[float]) -> list[list]:
        learner = AdaBoostLearner(TASK, binning, 30, rates)
        steps = []
        while not learner.finished:
            steps.append(
                learner.advance(learner.measure(block, learner.replay(block))) or {}
            )
        return [
            [step[model_idx] for step in steps if model_idx in step]
            for model_idx in range(len(rates))
        ]

    rates = [5.0, 0.5, 20.0, 1.0]
    assert train_stumps(rates) == [train_stumps([rate])[0] for rate in rates]


def test_values_differing_by_floating_point_error_share_a_bin(spark):
    df = spark.createDataFrame(zip([0.3, 0.1 + 0.2, 1.3, None] * 5), "x double")
    binning = Binning.fit(df, ["x"], 8, categories={})
    assert binning.thresholds[0] == pytest.approx([0.8])
    assert binning.encode(np.array([[0.3, 0.1 + 0.2, 1.3, np.nan]])).tolist() == [
        [0, 0, 1, 8]
    ]


@pytest.mark.parametrize("class_weights", ["balanced", "none"])
def test_forest_leaf_values_equal_weighted_positive_rate(rows, cases, class_weights):
    model = Forest(trees=40, max_depth=0, class_weights=class_weights).fit(rows, TASK)
    expected = 0.5 if class_weights == "balanced" else cases.label.mean()
    assert model.transform(rows).first().probability == pytest.approx(
        expected, abs=0.02
    )


def test_large_forest_disables_node_id_cache_without_changing_model(rows, monkeypatch):
    cache_flags = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(regressor, dataset):
        cache_flags.append(regressor.getCacheNodeIds())
        return original_fit(regressor, dataset)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    expected = Forest(trees=3).fit(rows, TASK)
    monkeypatch.setattr(forest, "MAX_CACHED_NODE_IDS", 1000)
    assert Forest(trees=3).fit(rows, TASK).nodes.equals(expected.nodes)
    assert cache_flags == [True, False]


def test_forests_that_saturate_cores_are_trained_sequentially(spark, rows, monkeypatch):
    active_fits = []
    concurrency = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(regressor, dataset):
        active_fits.append(regressor)
        concurrency.append(len(active_fits))
        model = original_fit(regressor, dataset)
        active_fits.remove(regressor)
        return model

    candidates = [Forest(trees=3, max_depth=2)]
    expected = collect_sorted_rows(Forest.cross_validate(candidates, rows, TASK, 3))
    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    monkeypatch.setattr(
        runtime, "BUSY_TASKS_PER_CORE", 1 / spark.sparkContext.defaultParallelism
    )
    assert (
        collect_sorted_rows(Forest.cross_validate(candidates, rows, TASK, 3))
        == expected
    )
    assert concurrency == [1, 1, 1]


@pytest.fixture
def forests_in_passes(monkeypatch):
    monkeypatch.setattr(forest, "MIN_ROWS_IN_PASSES", 1)


def test_forest_on_large_input_trains_all_trees_in_one_pass_per_level(
    spark, monkeypatch
):
    original_run_pass = passes._ShardedDataset.run_pass
    trees_per_pass = []

    def spy_run_pass(shards, states):
        trees_per_pass.append(len(states))
        return original_run_pass(shards, states)

    monkeypatch.setattr(passes._ShardedDataset, "run_pass", spy_run_pass)
    df = spark.range(60_000).selectExpr(
        "id", "double(id % 20) AS x", "int(id % 20 > id % 23) AS label"
    )
    model = Forest(trees=5, max_depth=3).fit(df, LearningTask("id", "label", ("x",)))
    assert trees_per_pass == [5, 5, 5]
    assert [tree[0].cover for tree in group_nodes_by_tree(model)] == pytest.approx(
        [60_000] * 5, rel=0.02
    )


@pytest.mark.parametrize("class_weights", ["balanced", "none"])
@pytest.mark.parametrize("depth", [0, 6])
def test_pass_based_forest_matches_brute_force(
    rows, cases, forests_in_passes, monkeypatch, class_weights, depth
):
    original_run_pass = passes._ShardedDataset.run_pass
    candidate_features = {}
    bootstrap_counts = {}
    row_hashes = np.array(
        collect_column(rows.selectExpr("id", "xxhash64(id) AS bits"), "bits", "id")
    ).astype(np.uint32)

    def spy_run_pass(shards, states):
        for tree in map(pickle.loads, states.values()):
            bootstrap_counts[tree.tree_no] = tree.times_drawn(row_hashes)
            for node_no in range(tree.first_open, len(tree.nodes)):
                candidate_features[tree.tree_no, node_no] = {
                    TASK.features[feature] for feature in tree.tried[:, node_no]
                }
        return original_run_pass(shards, states)

    monkeypatch.setattr(passes._ShardedDataset, "run_pass", spy_run_pass)
    model = Forest(trees=3, max_depth=depth, class_weights=class_weights).fit(
        rows, TASK
    )
    values = {
        name: cases[name].fillna(TASK.fill(name)).to_numpy() for name in TASK.features
    }
    labels = cases.label.to_numpy()

    def impurity(weights) -> float:
        return 2 * (weights @ labels) * (weights @ (1 - labels)) / (weights.sum() or 1)

    def gain(weights, left) -> float:
        return impurity(weights) - impurity(weights * left) - impurity(weights * ~left)

    def check_subtree(tree: dict[int, Node], node: Node, weights, level: int) -> None:
        names = candidate_features[node.tree_no, node.node_no] if level < depth else ()
        gains = [
            gain(weights, values[name] < threshold)
            for name in names
            for threshold in np.unique(values[name])
        ]
        assert (node.cover, node.gain) == pytest.approx(
            (weights.sum(), max(gains, default=0)), abs=1e-9
        )
        if node.left_no == -1:
            assert node.leaf_value == pytest.approx(weights @ labels / weights.sum())
            return
        left = values[node.feature] < node.threshold
        assert node.feature in names and node.gain == pytest.approx(gain(weights, left))
        assert node.missing_left == (TASK.fill(node.feature) < node.threshold)
        check_subtree(tree, tree[node.left_no], weights * left, level + 1)
        check_subtree(tree, tree[node.right_no], weights * ~left, level + 1)

    weight_by_class = (
        450 / np.bincount(labels) if class_weights == "balanced" else np.ones(2)
    )
    for tree_no, tree in enumerate(group_nodes_by_tree(model)):
        check_subtree(
            tree, tree[0], bootstrap_counts[tree_no] * weight_by_class[labels], 0
        )
    assert (len(group_nodes_by_tree(model)), model.walker.depth) == (3, depth)
    assert {len(names) for names in candidate_features.values()} == {2}
    assert depth == 0 or len(set(map(frozenset, candidate_features.values()))) == 6


def test_trees_draw_independent_bootstrap_samples():
    row_hashes = np.random.default_rng(0).integers(2**32, size=200_000, dtype=np.uint32)
    trees = [
        BaggedTree(TASK, Binning([], 8), (1, 1), 3, 2, seed, tree_no)
        for seed in (0, -1)
        for tree_no in range(20)
    ]
    samples = np.array([tree.times_drawn(row_hashes) for tree in trees])
    poisson_pmf = [math.exp(-1) / math.factorial(k) for k in range(5)]
    for sample in samples:
        assert np.bincount(sample)[:5] / len(row_hashes) == pytest.approx(
            poisson_pmf, abs=0.005
        )
    assert np.corrcoef(samples) == pytest.approx(np.eye(len(trees)), abs=0.015)


def test_pass_based_forest_is_independent_of_sharding(
    rows, forests_in_passes, monkeypatch
):
    expected = Forest(trees=4, max_depth=3).fit(rows, TASK)
    monkeypatch.setattr(passes, "MODELS_PER_TASK", 3)
    monkeypatch.setattr(passes, "MIN_SHARD_ROWS", 180)
    monkeypatch.setattr(passes, "FAN_IN", 3)
    assert (
        Forest(trees=4, max_depth=3)
        .fit(rows.repartition(5, "noise"), TASK)
        .nodes.equals(expected.nodes)
    )


@pytest.mark.parametrize("label", [0, 1])
def test_pass_based_forest_does_not_split_single_class_input(
    rows, forests_in_passes, label
):
    model = Forest(trees=3).fit(rows.where(f"label = {label}"), TASK)
    assert model.nodes["leaf_value"].to_pylist() == [label] * 3


@pytest.mark.parametrize(
    "grid",
    [
        Grid(
            Boosting(learning_rate=0.3, subsample=0.75),
            {"trees": (2, 4), "max_depth": (1, 2)},
        ),
        Grid(
            Boosting(trees=4, max_depth=3),
            {"learning_rate": (0.1, 0.9), "leaf_cap": (0.3, 2.0)},
        ),
        Grid(AdaBoost(), {"learning_rate": (0.5, 1.0), "rounds": (1, 4)}),
        Grid(
            Forest(max_depth=3),
            {"trees": (3, 6), "class_weights": ("balanced", "none")},
        ),
    ],
    ids=lambda grid: grid.base.kind,
)
def test_grid_search_scores_match_separate_fits(rows, grid, monkeypatch):
    with monkeypatch.context() as sharding_patch:
        sharding_patch.setattr(passes, "MODELS_PER_TASK", 3)
        sharding_patch.setattr(passes, "MIN_SHARD_ROWS", 200)
        sharding_patch.setattr(passes, "FAN_IN", 4)
        results = grid.search(rows, TASK, 3).orderBy("candidate").collect()
    assert [
        row.rank_no
        for row in sorted(results, key=lambda row: (-row.mean_f1, row.candidate))
    ] == [1, 2, 3, 4]
    for row in results[2:] if grid.base.kind == "forest" else results:
        fold = row.candidate % 3
        candidate = replace(grid.base, **{name: row[name] for name in grid.choices})
        model = candidate.fit(rows.where(f"fold != {fold}"), TASK)
        assert row[f"f1_fold{fold}"] == pytest.approx(
            compute_f1(model, rows.where(f"fold = {fold}"))
        )
        assert row.mean_f1 == pytest.approx(
            (row.f1_fold0 + row.f1_fold1 + row.f1_fold2) / 3
        )


def test_grid_search_runs_one_task_per_core_across_all_rates_and_folds(
    finely_shuffled_rows, tasks_per_core
):
    grid = Grid(AdaBoost(rounds=2), {"learning_rate": (0.5, 1.0)})
    assert grid.search(finely_shuffled_rows, TASK, 3).count() == 2
    assert tasks_per_core == {1}


def test_sums_for_many_models_are_merged_on_executors(rows, monkeypatch):
    # Workers import their own copy of the module, so this disables merging only on the driver.
    monkeypatch.setattr(passes, "_total", None)
    grid = Grid(
        Boosting(trees=1, max_depth=1), {"positive_weight": range(1, passes.FAN_IN)}
    )
    assert grid.search(rows, TASK, 3).count() == passes.FAN_IN - 1


def test_training_stops_collecting_sums_past_byte_limit_without_changing_model(
    rows, monkeypatch
):
    estimator = Boosting(trees=2, max_depth=2)
    driver_totals = []
    original_total = passes._total
    expected = estimator.fit(rows, TASK)

    def spy_total(partial_sums):
        driver_totals.append(original_total(partial_sums))
        return driver_totals[-1]

    monkeypatch.setattr(passes, "_total", spy_total)
    monkeypatch.setattr(passes, "MIN_SHARD_ROWS", 180)
    monkeypatch.setattr(passes, "MAX_COLLECTED_BYTES", 100)
    assert estimator.fit(rows, TASK).nodes.equals(expected.nodes)
    assert len(driver_totals) == 1


def test_threshold_value_goes_right_and_null_follows_default_direction(spark):
    def make_stump(tree_no: int, missing_left: bool, value: float) -> list[Node]:
        return [
            Node(tree_no, 0, "x", 2.0, 7, 3, missing_left),
            Node(tree_no, 7),
            Node(tree_no, 3, leaf_value=value),
        ]

    model = Ensemble.from_nodes(
        "boosting", [*make_stump(0, True, 1.0), *make_stump(1, False, 10.0)]
    )
    scored_df = model.transform(spark.createDataFrame([(None,), (1,), (2,)], "x int"))
    assert collect_sorted_rows(scored_df, "x", "score", "predicted") == [
        (None, 10.0, 1),
        (1, 0.0, 0),
        (2, 11.0, 1),
    ]


@pytest.mark.parametrize(
    "nodes",
    [
        [Node(0, 0, "x", 0.0, 1, 2), Node(0, 1)],
        [Node(0, 1)],
        [Node(0, 0, "x", 0.0, 0, 1), Node(0, 1)],
    ],
    ids=["lost child", "lost root", "cycle"],
)
def test_rejects_malformed_tree(nodes):
    with pytest.raises(ValueError, match="The model is"):
        Ensemble.from_nodes("boosting", nodes)
