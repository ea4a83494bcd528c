"""A common node table format for all tree ensembles, and batch scoring based on it."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardsight import runtime, schema
from wardsight.learners.task import as_matrix
from wardsight.learners.walker import TreeWalker
from wardsight.operators import metrics
from wardsight.operators.columns import assign

# The model is serialized with every scoring task, at about 40 bytes per node.
MAX_NODES = 2_000_000

# SQL that converts a score to a probability, per model kind. A tiny positive margin must not round to a
# probability of exactly 0.5, which would contradict the prediction.
_SIGMOID_SQL = (
    "greatest(1 / (1 + exp(-{} * score)), IF(score > 0, 0.5000000000000001D, 0D))"
)
PROBABILITY_SQL = {
    "boosting": _SIGMOID_SQL.format(1),
    "adaboost": _SIGMOID_SQL.format(2),
    "forest": "score",
}

_NODE_SCHEMA = StructType(
    [field for field in schema.TREE_NODES_SCHEMA if field.name != "model_name"]
)
_CONFUSION_BY_SIZE_SCHEMA = schema.build_schema(
    trees=schema.INT, **dict.fromkeys(metrics.CONFUSION_CELLS, schema.LONG)
)


class Node(NamedTuple):
    """A tree node. The default field values describe a leaf.

    A row goes left if its feature value is below the threshold, or is null and ``missing_left`` is true. A
    categorical split uses the ``right_categories`` bitmask instead, where bit k is set if code k goes right.
    """

    tree_no: int
    node_no: int
    feature: str = "leaf"
    threshold: float = 0.0
    left_no: int = -1
    right_no: int = -1
    missing_left: bool = False
    leaf_value: float = 0.0
    gain: float = 0.0
    cover: float = 0.0
    right_categories: int | None = None


class Ensemble:
    """A tree ensemble of a kind listed in `PROBABILITY_SQL`. Forests average leaf values; other kinds sum them."""

    def __init__(self, kind: str, nodes: pa.Table):
        if kind not in PROBABILITY_SQL:
            raise ValueError(
                f"Unknown kind of model {kind!r}; expected one of {', '.join(PROBABILITY_SQL)}."
            )
        if not 0 < nodes.num_rows <= MAX_NODES:
            raise ValueError(
                f"Model {kind!r} must have between 1 and {MAX_NODES:,} tree nodes."
            )
        self.kind = kind
        self.nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        self.walker = TreeWalker(self.nodes, averages=kind == "forest")

    @classmethod
    def from_nodes(cls, kind: str, nodes: Iterable[Node]) -> Self:
        """Build a model from ``nodes``. Empty input produces a single leaf that scores 0."""
        records = [node._asdict() for node in nodes] or [Node(0, 0)._asdict()]
        return cls(kind, pa.Table.from_pylist(records, to_arrow_schema(_NODE_SCHEMA)))

    @classmethod
    def from_table(cls, trees_df: DataFrame, kind: str) -> Self:
        """Load the model whose ``model_name`` equals ``kind`` from a table of tree nodes."""
        nodes_df = trees_df.where(F.col("model_name") == kind).selectExpr(
            *_NODE_SCHEMA.names
        )
        return cls(kind, nodes_df.limit(MAX_NODES + 1).toArrow())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a DataFrame in the format that `from_table` reads."""
        nodes_df = spark.createDataFrame(self.nodes, _NODE_SCHEMA).coalesce(1)
        return nodes_df.selectExpr(f"'{self.kind}' AS model_name", "*")

    def with_columns(self, **columns: np.ndarray) -> Self:
        """Return a copy with node columns such as ``leaf_value`` replaced. Values must follow ``nodes`` order."""
        updated_columns = {
            name: columns.get(name, self.nodes[name]) for name in _NODE_SCHEMA.names
        }
        return type(self)(self.kind, pa.table(updated_columns))

    def score(self, spark: SparkSession) -> Column:
        """Return a column that computes the model's score from the feature columns, resolved by name."""
        runtime.ship_package(spark)
        walker = self.walker

        def score_batch(*columns: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [scores[-1] for scores in walker.running_scores(as_matrix(columns))]
                )
            )

        return F.arrow_udf(score_batch, schema.DOUBLE)(*map(F.expr, self._inputs()))

    def predicted(self, score_sql: str = "score") -> str:
        """Return SQL that thresholds a score into a 0/1 prediction."""
        return f"CAST({score_sql} > {self.walker.boundary}D AS INT)"

    def transform(self, df: DataFrame) -> DataFrame:
        """Append the ``score``, ``probability`` and ``predicted`` columns."""
        scored_df = df.withColumn("score", self.score(df.sparkSession))
        return assign(
            scored_df,
            {"probability": PROBABILITY_SQL[self.kind], "predicted": self.predicted()},
        )

    def confusion_by_size(self, df: DataFrame, label_col: str) -> DataFrame:
        """Return confusion counts on labelled ``df`` using only the first 1, 2, ... ``trees``, in one traversal."""
        runtime.ship_package(df.sparkSession)
        walker = self.walker
        tree_counts = np.arange(1, len(walker.roots) + 1, dtype=np.int32)

        def count_confusion(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = as_matrix(batch.columns)
                positives, negatives = (
                    values[1:, values[0] == label] for label in (1, 0)
                )
                tp = walker.alerts_by_size(positives)
                fp = walker.alerts_by_size(negatives)
                fn = positives.shape[1] - tp
                tn = negatives.shape[1] - fp
                yield pa.record_batch(
                    {"trees": tree_counts, "tp": tp, "fp": fp, "fn": fn, "tn": tn}
                )

        counts = df.selectExpr(f"`{label_col}`", *self._inputs()).mapInArrow(
            count_confusion, _CONFUSION_BY_SIZE_SCHEMA
        )
        return metrics.sum_confusion_counts(
            counts, ["trees"], zip(tree_counts.tolist())
        )

    def _inputs(self) -> list[str]:
        """Return SQL for the input features. A model with no splits needs a dummy column to get the row count."""
        return [f"`{feature}`" for feature in self.walker.features] or ["0D AS _unused"]
