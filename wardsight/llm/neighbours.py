"""Approximate nearest neighbour search over an IVF index, scanned in blocks of dimensions (Gao and Long, 2023).

After a random rotation, the first d of D dimensions account for about d/D of any squared distance. So after each
column block, a hypothesis test prunes the candidates that are almost surely farther than a query's current k-th
neighbour. Exact distances are computed on the original vectors for the candidates that pass every block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsight import runtime
from wardsight.llm.batches import map_batches, sizes_to_offsets
from wardsight.llm.frames import materialize

BLOCK_DIMENSIONS = 16
SHARD_VECTORS = 1024
GROUP_QUERIES = 512
INITIAL_STRIDE = 32
KMEANS_ITERATIONS = 8
CALIBRATION_QUERIES = 200
RANKING_BATCH_ROWS = 1024

# A single test prunes a true neighbour with probability about exp(-PRUNING_CONFIDENCE ** 2) or less.
PRUNING_CONFIDENCE = 2.1


@dataclass(frozen=True)
class Quantizer:
    """Coarse quantizer: the list ``centroids``, the ``rotation`` matrix, and the number of ``probes`` per query."""

    centroids: np.ndarray
    rotation: np.ndarray
    probes: int

    def column_blocks(self, vectors: np.ndarray, list_id: int) -> np.ndarray:
        """Return the rotated residuals from a list's centroid, with shape (blocks, vectors, dimensions per block)."""
        rotated = (vectors - self.centroids[list_id]) @ self.rotation
        return (
            rotated.reshape(len(vectors), -1, BLOCK_DIMENSIONS)
            .transpose(1, 0, 2)
            .copy()
        )


@dataclass(frozen=True)
class IvfIndex:
    """Inverted file index: materialized ``shards`` hold all valid vectors, and ``sizes`` the vector count per list."""

    quantizer: Quantizer
    sizes: np.ndarray
    shards: DataFrame


def build_index(
    vectors: DataFrame,
    sample_size: int = 20_000,
    recall: float = 0.98,
    n_neighbours: int = 10,
) -> IvfIndex:
    """Build an IVF index from the ``vec_id`` and ``embedding`` columns.

    Centroids are fitted on a hash-based sample of at most ``sample_size`` rows. The number of probed lists is
    calibrated so that held-out sample rows reach the target ``recall`` on their ``n_neighbours`` nearest neighbours.

    A row is skipped if its id is null, or its vector is null, all zeros, has a null or non-finite component, or
    differs from the most common length. Duplicate rows count once. Every list is split into shards of bounded size.
    """
    length_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
    )
    dimensions = next((row.length for row in length_counts.take(1)), 1)
    valid_vectors = _filter_valid_vectors(vectors).filter(
        F.size("vector") == dimensions
    )
    sample = (
        valid_vectors.orderBy(F.xxhash64("vec_id", "vector"))
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    quantizer = _fit_quantizer(_to_matrix(sample, dimensions), recall, n_neighbours)

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch, distances in _iter_centroid_distances(quantizer, batches):
            yield {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "list_id": distances.argmin(axis=1),
            }

    def add_column_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            shards = zip(batch["members"], batch["list_id"].to_pylist(), strict=True)
            blocks = (
                quantizer.column_blocks(_member_vectors(members), list_id)
                for members, list_id in shards
            )
            columns = [block.astype(np.float32).tobytes() for block in blocks]
            yield {name: batch[name] for name in batch.schema.names} | {
                "columns": columns
            }

    assigned = materialize(
        map_batches(
            valid_vectors,
            assign_lists,
            "vec_id long, vector array<double>, list_id long",
        )
    )
    sizes = np.zeros(len(quantizer.centroids), np.int64)
    for list_id, size in (
        assigned.groupBy("list_id").agg(F.count_distinct("vec_id")).collect()
    ):
        sizes[list_id] = size
    with_shard_counts = assigned.join(_shard_counts(vectors, sizes), "list_id")
    sharded = with_shard_counts.groupBy(
        "list_id", F.pmod(F.xxhash64("vec_id"), "n_shards").alias("shard")
    ).agg(F.sort_array(F.collect_set(F.struct("vec_id", "vector"))).alias("members"))
    schema = "list_id long, shard long, members array<struct<vec_id: long, vector: array<double>>>, columns binary"
    return IvfIndex(
        quantizer, sizes, materialize(map_batches(sharded, add_column_blocks, schema))
    )


def search(index: IvfIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and Euclidean ``score``.

    Queries have the same columns and validity rules as in `build_index`. A query never matches its own id, and gets
    all other vectors if there are fewer than ``k``. Ties are broken by the smaller id. Where rows share an id, the
    minimum distance is used. The result is empty if there are no queries or no vectors.
    """
    quantizer, sizes = index.quantizer, index.sizes

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch, distances in _iter_centroid_distances(quantizer, batches):
            order = distances.argsort(axis=1)
            # The first pass probes just enough lists to cover k other vectors, which sets the query's search radius.
            is_first_pass = sizes[order].cumsum(axis=1) - sizes[order] <= k
            is_second_pass = ~is_first_pass & (
                np.arange(order.shape[1]) < quantizer.probes
            )
            first_pass_lists, second_pass_lists = (
                pa.ListArray.from_arrays(
                    sizes_to_offsets(mask.sum(axis=1)), order[mask]
                )
                for mask in (is_first_pass, is_second_pass)
            )
            yield {
                "query_id": batch["vec_id"],
                "vector": batch["vector"],
                "first": first_pass_lists,
                "later": second_pass_lists,
            }

    valid_queries = (
        _filter_valid_vectors(queries)
        .filter(F.size("vector") == quantizer.centroids.shape[1])
        .distinct()
    )
    schema = "query_id long, vector array<double>, first array<long>, later array<long>"
    routed = materialize(map_batches(valid_queries, route_queries, schema))
    first_pass = materialize(
        _top_k_neighbours(
            _scan_index(
                index, routed.withColumn("radius", F.lit(math.inf)), "first", k
            ),
            k,
        )
    )
    radii = first_pass.filter(F.col("rank") == k).select(
        "query_id", F.col("score").alias("radius")
    )
    second_pass = _scan_index(
        index,
        routed.join(radii, "query_id", "left").fillna({"radius": math.inf}),
        "later",
        k,
    )
    return _top_k_neighbours(first_pass.drop("rank").unionByName(second_pass), k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return df.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimensions)


def _member_vectors(members: pa.ListScalar) -> np.ndarray:
    return _to_matrix(members.values.field("vector"), -1)


def _ranking_distances(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return, for each vector, scores that rank the targets in the same order as Euclidean distance."""
    return (targets**2).sum(axis=1) / 2 - vectors @ targets.T


def _iter_centroid_distances(
    quantizer: Quantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, RANKING_BATCH_ROWS):
            rows = batch.slice(start, RANKING_BATCH_ROWS)
            yield rows, _ranking_distances(
                _to_matrix(rows["vector"], -1), quantizer.centroids
            )


def _fit_quantizer(sample: np.ndarray, recall: float, n_neighbours: int) -> Quantizer:
    dimensions = sample.shape[1]
    padded_dimensions = math.ceil(dimensions / BLOCK_DIMENSIONS) * BLOCK_DIMENSIONS
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(padded_dimensions, padded_dimensions))
    )[0][:dimensions]
    unique_vectors = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    held_out, train = np.split(
        unique_vectors, [min(len(unique_vectors) // 5, CALIBRATION_QUERIES)]
    )
    if not len(held_out):
        return Quantizer(np.zeros((1, dimensions)), rotation, 1)

    centroids = train[: math.isqrt(len(train))]
    for _ in range(KMEANS_ITERATIONS):
        _, list_ids, sizes = np.unique(
            _ranking_distances(train, centroids).argmin(axis=1), False, True, True
        )
        centroids = (
            np.add.reduceat(train[list_ids.argsort()], sizes_to_offsets(sizes)[:-1])
            / sizes[:, None]
        )
    list_ids = _ranking_distances(train, centroids).argmin(axis=1)
    neighbour_lists = list_ids[
        _ranking_distances(held_out, train).argsort(axis=1)[:, :n_neighbours]
    ]
    probe_ranks = np.take_along_axis(
        _ranking_distances(held_out, centroids).argsort(axis=1).argsort(axis=1),
        neighbour_lists,
        1,
    )
    return Quantizer(
        centroids, rotation, int(np.quantile(probe_ranks, recall, method="higher")) + 1
    )


def _shard_counts(df: DataFrame, sizes: np.ndarray) -> DataFrame:
    """Return the shard count of each non-empty list. Safe to broadcast, as there are fewer lists than sample rows."""
    rows = [
        (list_id, math.ceil(size / SHARD_VECTORS))
        for list_id, size in enumerate(sizes.tolist())
        if size
    ]
    return F.broadcast(
        runtime.create_local_df(
            df.sparkSession, rows, StructType.fromDDL("list_id long, n_shards long")
        )
    )


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _scan_index(
    index: IvfIndex, queries: DataFrame, lists_col: str, k: int
) -> DataFrame:
    """Join query groups of bounded size to every shard of the lists in ``lists_col``, and scan those shards."""
    probes = queries.select(
        F.struct("query_id", "vector", "radius").alias("query"),
        F.explode(lists_col).alias("list_id"),
    )
    query_counts = (
        queries.select(F.explode(lists_col).alias("list_id")).groupBy("list_id").count()
    )
    salt = F.pmod(F.xxhash64("query.query_id"), F.ceil(F.col("count") / GROUP_QUERIES))
    query_groups = probes.join(F.broadcast(query_counts), "list_id").groupBy(
        "list_id", salt
    )
    query_groups = query_groups.agg(F.collect_list("query").alias("queries")).join(
        _shard_counts(queries, index.sizes), "list_id"
    )
    tiles = query_groups.selectExpr(
        "list_id", "queries", "explode(sequence(0, n_shards - 1)) AS shard"
    )
    scan = partial(_scan_tiles, index.quantizer, k)
    return map_batches(
        tiles.join(index.shards, ["list_id", "shard"]),
        scan,
        "query_id long, vec_id long, score double",
    )


def _scan_tiles(
    quantizer: Quantizer, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Scan each shard in growing strides, tightening each query's radius to its k-th best distance after each one."""
    column_names = ("list_id", "queries", "members", "columns")
    tiles = (
        tile
        for batch in batches
        for tile in zip(*batch.select(column_names).columns, strict=True)
    )
    for list_id, query_group, members, serialized_blocks in tiles:
        query_ids = query_group.values.field("query_id").to_numpy()
        queries = _member_vectors(query_group)
        vec_ids = members.values.field("vec_id").to_numpy()
        vectors = _member_vectors(members)
        radii = query_group.values.field("radius").to_numpy().copy()
        query_blocks = quantizer.column_blocks(queries, list_id.as_py())
        shard_blocks = np.frombuffer(serialized_blocks.as_buffer(), np.float32).reshape(
            -1, len(vectors), BLOCK_DIMENSIONS
        )
        best_scores = np.full((len(queries), k), np.inf)
        best_ids = np.zeros((len(queries), k), np.int64)
        start, stop = 0, INITIAL_STRIDE
        while start < len(vectors):
            stride_ids = np.broadcast_to(
                vec_ids[start:stop], (len(queries), min(stop, len(vectors)) - start)
            )
            query_idx, candidate_idx = prune_candidates(
                query_blocks, shard_blocks[:, start:stop].astype(np.float64), radii
            )
            scores = np.full(stride_ids.shape, np.inf)
            scores[query_idx, candidate_idx] = np.linalg.norm(
                queries[query_idx] - vectors[start + candidate_idx], axis=1
            )
            scores[(stride_ids == query_ids[:, None]) | (scores > radii[:, None])] = (
                np.inf
            )
            scores = np.hstack([best_scores, scores])
            ids = np.hstack([best_ids, stride_ids])
            # Members are sorted by id, so a stable sort breaks ties by the smaller id.
            order = scores.argsort(axis=1, kind="stable")[:, :k]
            best_scores = np.take_along_axis(scores, order, 1)
            best_ids = np.take_along_axis(ids, order, 1)
            radii = np.minimum(radii, best_scores[:, -1])
            start = stop
            stop = stop + min(2 * stop, 8 * INITIAL_STRIDE)
        is_found = best_scores < np.inf
        yield {
            "query_id": query_ids[is_found.nonzero()[0]],
            "vec_id": best_ids[is_found],
            "score": best_scores[is_found],
        }


def prune_candidates(
    queries: np.ndarray, candidates: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs whose partial distances pass the radius test after every block."""
    block_counts = np.arange(1, len(queries) + 1)
    fractions = np.minimum(
        block_counts
        / len(queries)
        * (1 + PRUNING_CONFIDENCE / np.sqrt(block_counts * BLOCK_DIMENSIONS)) ** 2,
        1,
    )
    # Blocks are stored as float32, so add a tolerance to keep rounding error from pruning ties or exact duplicates.
    thresholds = (
        fractions[:, None]
        * (radii * (1 + 1e-6) + 1e-6 * np.sqrt((queries**2).sum(axis=(0, 2)))) ** 2
    )
    distances = (queries[0] ** 2).sum(axis=1)[:, None] + 2 * _ranking_distances(
        queries[0], candidates[0]
    )
    query_idx, candidate_idx = np.nonzero(distances <= thresholds[0][:, None])
    distances = distances[query_idx, candidate_idx]
    for block in range(1, len(queries)):
        diffs = queries[block][query_idx] - candidates[block][candidate_idx]
        distances += np.einsum("ij,ij->i", diffs, diffs)
        keep = distances <= thresholds[block][query_idx]
        query_idx = query_idx[keep]
        candidate_idx = candidate_idx[keep]
        distances = distances[keep]
    return query_idx, candidate_idx
