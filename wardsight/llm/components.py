"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight.llm.frames import lookup, materialize

# The algorithm runs many steps over narrow rows, so derive the partition count from the number of edges
# rather than from the shuffle partition setting, which is sized for text.
LINKS_PER_TASK = 500_000


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component, given edges as two id columns.

    Roots have no row of their own. Every step aggregates before joining, so no task collects a node's adjacency list.
    """
    edges_df = materialize(_canonicalize_edges(pairs_df))
    num_tasks = max(
        pairs_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(edges_df.count() / LINKS_PER_TASK),
    )
    while not _is_star_forest(edges_df, num_tasks):
        large_star_df = materialize(
            _large_star(edges_df, num_tasks).coalesce(num_tasks)
        )
        edges_df = materialize(
            _small_star(large_star_df, num_tasks).coalesce(num_tasks)
        )
    return edges_df


def _canonicalize_edges(pairs_df: DataFrame) -> DataFrame:
    edges_df = pairs_df.toDF("one", "other").filter("one <> other")
    return edges_df.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    ).distinct()


def _min_neighbours(edges_df: DataFrame, join_key: str, num_tasks: int) -> DataFrame:
    return lookup(
        materialize(
            edges_df.groupBy(F.col("node").alias(join_key))
            .agg(F.min("root").alias("least"))
            .coalesce(num_tasks)
        )
    )


def _large_star(edges_df: DataFrame, num_tasks: int) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = edges_df.join(
        _min_neighbours(edges_df, "root", num_tasks), "root", "left"
    )
    return joined_df.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges_df: DataFrame, num_tasks: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined_df = edges_df.join(_min_neighbours(edges_df, "node", num_tasks), "node")
    return _canonicalize_edges(
        joined_df.selectExpr("IF(root = least, node, root)", "least")
    )


def _is_star_forest(edges_df: DataFrame, num_tasks: int) -> bool:
    """Check for convergence: no node has multiple roots, and no root has a root of its own."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (id, is_upper)")
    role_counts_df = endpoints_df.groupBy("id").agg(
        F.expr("sum(is_upper) + 1 - min(is_upper) AS roles")
    )
    return role_counts_df.filter("roles > 1").coalesce(num_tasks).count() == 0
