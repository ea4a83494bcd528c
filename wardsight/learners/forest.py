"""Random forests, trained with Spark ML or, on large tables, with `passes`.

Spark ML runs each row through every tree in turn and stores its bootstrap counts per tree, which makes deep levels
slow on large tables. `passes` runs a block of rows through one tree at a time and stores one byte per feature.

With Spark ML, the trees are trained as regression trees on the 0/1 label. For a binary label the variance is half
the Gini impurity and a node's mean is its weighted positive rate, so the splits and leaves match those of a
classification forest. Spark's classifier would also merge sibling leaves that predict the same class, which
discards their distinct positive rates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, product
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight import runtime
from wardsight.functions.numbers import double
from wardsight.learners import passes, validation
from wardsight.learners.bagging import BaggedTree
from wardsight.learners.binning import Binning
from wardsight.learners.ensemble import Ensemble, Node
from wardsight.learners.task import ROUNDING_TOLERANCE, LearningTask
from wardsight.operators import metrics
from wardsight.operators.columns import build_literal_array_sql, assign
from wardsight.operators.weights import (
    compute_balanced_class_weights,
    build_balanced_weight_column,
)
from wardsight.sources import filesystem

FEATURE_SUBSET_STRATEGIES = {"sqrt": math.sqrt, "log2": math.log2}
CLASS_WEIGHTS = ("balanced", "none")

# Maximum number of bins per feature. The bin edges are the candidate split thresholds.
MAX_BINS = 32

# Tables with at least this many rows are trained with `passes`. A pass holds the histograms of an entire level, so
# forests beyond this depth fall back to Spark ML, which processes each level in batches.
MIN_ROWS_IN_PASSES = 50_000
MAX_DEPTH_IN_PASSES = 10

MIN_PARTITION_ROWS = 2_000
MAX_PARTITION_ROWS = 500_000

# Caching each row's node ID per tree avoids traversing the trees, but nearly triples a task's storage and reads.
# It is enabled up to this many (row, tree) pairs per partition and does not affect the trained forest.
MAX_CACHED_NODE_IDS = 2**24


@dataclass(frozen=True)
class Forest:
    """Hyperparameters of a random forest. ``features_tried`` is the feature subset strategy used at each split."""

    kind: ClassVar[str] = "forest"

    trees: int = 170
    max_depth: int = 7
    features_tried: str = "sqrt"
    class_weights: str = "balanced"
    seed: int = 0

    def __post_init__(self):
        if self.features_tried not in FEATURE_SUBSET_STRATEGIES:
            raise ValueError(
                f"features_tried must be one of {', '.join(FEATURE_SUBSET_STRATEGIES)}."
            )
        if self.class_weights not in CLASS_WEIGHTS:
            raise ValueError(
                f"class_weights must be one of {', '.join(CLASS_WEIGHTS)}."
            )

    def fit(self, rows: DataFrame, task: LearningTask) -> Ensemble:
        """Train on bootstrap samples of ``rows``."""
        return _prune_to_depth(self._grow(rows, task), self.max_depth)

    @staticmethod
    def cross_validate(
        candidates: Sequence[Self], rows: DataFrame, task: LearningTask, num_folds: int
    ) -> DataFrame:
        """Return confusion counts per ``candidate`` and held-out ``fold``.

        Candidates that differ only in tree count and depth form a family. Only the largest forest of each family
        is trained; the others are derived from it by taking its first trees and pruning them to the required depth.
        """
        families: dict[tuple, dict[int, Forest]] = {}
        for candidate_id, candidate in enumerate(candidates):
            family_key = (
                candidate._feature_count(task),
                candidate.class_weights,
                candidate.seed,
            )
            families.setdefault(family_key, {})[candidate_id] = candidate
        jobs = [
            partial(_validate_family, rows, task, *args)
            for args in product(families.values(), range(num_folds))
        ]
        results = runtime.run_concurrently(rows.sparkSession, jobs)
        return runtime.create_local_df(
            rows.sparkSession,
            chain.from_iterable(results),
            validation.FOLD_CONFUSION_SCHEMA,
        )

    def _feature_count(self, task: LearningTask) -> int:
        return max(
            int(FEATURE_SUBSET_STRATEGIES[self.features_tried](len(task.features))), 1
        )

    def _grow(self, rows: DataFrame, task: LearningTask) -> Ensemble:
        """Train an unpruned forest whose internal nodes also store their positive rate in ``leaf_value``."""
        row_count = rows.count()
        if row_count == 0:
            return Ensemble.from_nodes(
                self.kind, [Node(tree_no, 0) for tree_no in range(self.trees)]
            )
        if (
            row_count >= MIN_ROWS_IN_PASSES
            and self.trees > 0
            and 0 <= self.max_depth <= MAX_DEPTH_IN_PASSES
        ):
            return self._grow_in_passes(rows, task)
        return self._grow_by_spark_ml(rows, row_count, task)

    def _grow_in_passes(self, rows: DataFrame, task: LearningTask) -> Ensemble:
        weights = (
            compute_balanced_class_weights(rows, task.label)
            if self.class_weights == "balanced"
            else (1.0, 1.0)
        )
        imputed_df = assign(rows, task.filled_features())
        binning = Binning.fit(imputed_df, task.features, MAX_BINS, categories={})
        make_tree = partial(
            BaggedTree,
            task,
            binning,
            weights,
            self.max_depth,
            self._feature_count(task),
            self.seed,
        )
        with runtime.taking_turns(
            rows.sparkSession, rows.sparkSession.sparkContext.defaultParallelism
        ):
            trees = passes.train(
                imputed_df,
                task,
                binning.encode,
                [make_tree(i) for i in range(self.trees)],
            )
        return Ensemble.from_nodes(
            self.kind, (node for levels in trees for level in levels for node in level)
        )

    def _grow_by_spark_ml(
        self, rows: DataFrame, row_count: int, task: LearningTask
    ) -> Ensemble:
        spark = rows.sparkSession
        # Bootstrap samples depend on partitioning, so derive the partition count from the row count, not the cluster.
        num_partitions = max(
            2,
            min(row_count // MIN_PARTITION_ROWS, 8),
            math.ceil(row_count / MAX_PARTITION_ROWS),
        )
        weight = (
            build_balanced_weight_column(rows, task.label)
            if self.class_weights == "balanced"
            else F.lit(1.0)
        )
        # Bootstrap samples also depend on row order, so sort to ensure a retried task draws the same sample.
        sorted_df = rows.repartition(
            num_partitions, task.id_column
        ).sortWithinPartitions(task.id_column)
        assembler = VectorAssembler(
            inputCols=list(task.features), outputCol="_features"
        )
        regressor = RandomForestRegressor(
            featuresCol="_features",
            labelCol=task.label,
            weightCol="_weight",
            numTrees=self.trees,
            maxDepth=self.max_depth,
            maxBins=MAX_BINS,
            featureSubsetStrategy=str(self._feature_count(task)),
            cacheNodeIds=row_count * self.trees <= num_partitions * MAX_CACHED_NODE_IDS,
            seed=self.seed,
        )
        step = double(ROUNDING_TOLERANCE)
        rounded_sql = {
            name: f"rint({expr} / {step}) * {step} + 0D"
            for name, expr in task.filled_features().items()
        }
        with runtime.taking_turns(spark, num_partitions):
            model = regressor.fit(
                assembler.transform(assign(sorted_df, rounded_sql)).withColumn(
                    "_weight", weight
                )
            )
        path = runtime.new_scratch_path(spark, "forest")
        model.save(path)
        return _from_spark_ml_nodes(
            spark.read.parquet(filesystem.join(path, "data")), task
        )


def _from_spark_ml_nodes(saved_nodes_df: DataFrame, task: LearningTask) -> Ensemble:
    """Convert Spark ML's saved node table, where a value equal to the threshold goes left, to an `Ensemble`."""
    fill_values_sql = ", ".join(double(task.fill(feature)) for feature in task.features)
    nodes_df = saved_nodes_df.selectExpr("treeID", "nodeData.*").selectExpr(
        f"'{Forest.kind}' AS model_name",
        "CAST(treeID AS BIGINT) AS tree_no",
        "CAST(id AS BIGINT) AS node_no",
        f"coalesce(get({build_literal_array_sql(task.features)}, split.featureIndex), 'leaf') AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "CAST(leftChild AS BIGINT) AS left_no",
        "CAST(rightChild AS BIGINT) AS right_no",
        f"coalesce(get(array({fill_values_sql}), split.featureIndex) <= threshold, false) AS missing_left",
        "least(greatest(prediction, 0D), 1D) AS leaf_value",
        "IF(leftChild = -1, 0D, 2 * gain * impurityStats[0]) AS gain",
        "impurityStats[0] AS cover",
        "CAST(NULL AS BIGINT) AS right_categories",
    )
    model = Ensemble.from_table(nodes_df, Forest.kind)
    return model.with_columns(
        threshold=np.nextafter(model.nodes["threshold"].to_numpy(), np.inf)
    )


def _prune_to_depth(unpruned: Ensemble, depth: int) -> Ensemble:
    """Prune every tree of a forest returned by `Forest._grow`, converting the nodes at ``depth`` to leaves."""
    walker, nodes = unpruned.walker, unpruned.nodes
    is_split = np.zeros(nodes.num_rows, bool)
    frontier = walker.roots
    for _ in range(depth):
        is_split[frontier] = walker.children[frontier, 0] != frontier
        frontier = np.unique(walker.children[frontier])
    columns = {name: nodes[name] for name in nodes.column_names}
    for name in ("feature", "threshold", "left_no", "right_no", "missing_left", "gain"):
        columns[name] = pc.if_else(is_split, nodes[name], Node._field_defaults[name])
    columns["leaf_value"] = pc.if_else(is_split, 0.0, nodes["leaf_value"])
    return Ensemble(
        unpruned.kind,
        pa.table(columns).take(np.union1d(np.flatnonzero(is_split), frontier)),
    )


def _validate_family(
    rows: DataFrame, task: LearningTask, family: dict[int, Forest], fold: int
) -> list[tuple]:
    """Return one fold's confusion counts for forests, keyed by candidate ID, differing only in tree count and depth."""
    forests = list(family.values())
    depths = {forest.max_depth for forest in forests}
    largest = replace(
        forests[0], trees=max(forest.trees for forest in forests), max_depth=max(depths)
    )
    unpruned = largest._grow(rows.filter(f"fold != {fold}"), task)
    counts = {}
    for depth in depths:
        counts_df = _prune_to_depth(unpruned, depth).confusion_by_size(
            rows.filter(f"fold = {fold}"), task.label
        )
        counts |= {
            (depth, row.trees): [row[cell] for cell in metrics.CONFUSION_CELLS]
            for row in counts_df.collect()
        }
    return [
        (candidate_id, fold, *counts[forest.max_depth, forest.trees])
        for candidate_id, forest in family.items()
    ]
