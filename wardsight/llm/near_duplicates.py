"""Near-duplicate clustering: MinHash LSH candidates, filtered by odd sketches and verified by exact Jaccard similarity.

Only connectivity matters, so a cluster of duplicates is never expanded into all of its pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each member of an LSH bucket is compared with the bucket's smallest id. Buckets with the same smallest id are
   merged, so that near duplicates, which share most bands, are not compared again for each band.
3. Buckets that still span several components are split into tiles of bounded size, in which the sketches of
   members of different components are compared. Each member is verified against its top candidates in the tile.
4. Where unverified candidates remain between separate components, the tiles are rebuilt with their texts, and all
   remaining candidates are verified inside the task, which emits only edges that merge components.
"""

from collections.abc import Iterator
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight.llm.batches import map_batches
from wardsight.llm.components import connected_components
from wardsight.llm.frames import lookup, materialize, select_texts, filter_by_ids
from wardsight.llm.odd_sketch import SIGNATURE_SCHEMA, Sketcher

BLOCK_MEMBERS = 128
MAX_CANDIDATES_PER_NODE = 3
_EDGE_SCHEMA = "node long, partner long"


def find_duplicate_groups(
    docs: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    A text that is null or has no words matches nothing. A row with a null id also matches nothing, and is kept with
    a null component. Duplicate rows each get the same result, and rows that share an id are treated as connected.
    Empty input returns an empty DataFrame.
    """

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {"doc_id": batch["doc_id"], **sketcher.signatures(batch["text"])}

    signatures = materialize(
        map_batches(
            select_texts(docs), compute_signatures, f"doc_id long, {SIGNATURE_SCHEMA}"
        )
    )
    valid_signatures = signatures.dropna(subset=["doc_id", "digest"])
    unique_signatures = materialize(
        valid_signatures.groupBy("digest", "n_shingles", "bands", "sketch").agg(
            F.min("doc_id").alias("node")
        )
    )
    representatives = unique_signatures.select("digest", F.col("node").alias("root"))
    exact_edges = valid_signatures.join(representatives, "digest").select(
        F.col("doc_id").alias("node"), "root"
    )
    groups = _cluster_duplicates(
        docs, unique_signatures, exact_edges, sketcher
    ).withColumnRenamed("node", "doc_id")
    component_id = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("root")), "doc_id")
    return signatures.join(lookup(groups), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Return the rows that `find_duplicate_groups` keeps, with all their columns, deduplicated by id and text."""
    results_by_id = (
        find_duplicate_groups(docs, sketcher).dropna(subset="doc_id").groupBy("doc_id")
    )
    flagged_ids = materialize(
        results_by_id.agg(
            F.bool_and("kept").alias("kept"), F.count("*").alias("n")
        ).filter("NOT kept OR n > 1")
    )
    unique_docs = filter_by_ids(docs, flagged_ids.select("doc_id"), "left_anti")
    repeated_ids = flagged_ids.filter("kept").select("doc_id")
    return (
        unique_docs
        if repeated_ids.isEmpty()
        else unique_docs.union(
            filter_by_ids(docs, repeated_ids).dropDuplicates(["doc_id", "text"])
        )
    )


def _cluster_duplicates(
    docs: DataFrame, signatures: DataFrame, exact_edges: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return the `connected_components` of the near-duplicate edges among ``signatures`` plus ``exact_edges``."""
    members = _bucket_members(signatures)
    sketches = signatures.select("node", "n_shingles", "sketch")

    initial_pairs = materialize(
        _filter_by_sketch(
            members.filter("node <> bucket").toDF("node", "partner"), sketches, sketcher
        )
    )
    groups = connected_components(
        exact_edges.union(_filter_by_jaccard(docs, initial_pairs, sketcher))
    )

    tiles = _build_tiles(members, groups, sketches)
    candidates = materialize(
        map_batches(
            tiles,
            partial(_select_top_candidates, sketcher),
            f"{_EDGE_SCHEMA}, bucket long, has_more boolean",
        )
    )
    new_pairs = materialize(
        candidates.select("node", "partner")
        .distinct()
        .join(initial_pairs, ["node", "partner"], "left_anti")
    )
    if not new_pairs.isEmpty():
        groups = _extend_components(
            groups, _filter_by_jaccard(docs, new_pairs, sketcher)
        )

    pending_buckets = candidates.filter("has_more").select("bucket")
    if pending_buckets.isEmpty():
        return groups
    members = materialize(
        members.join(lookup(materialize(pending_buckets.distinct())), "bucket")
    )
    tiles = _build_tiles(
        members,
        groups,
        sketches.join(_load_texts(docs, members.select("node")), "node"),
    )
    return _extend_components(
        groups,
        map_batches(tiles, partial(_find_edges_in_tiles, sketcher), _EDGE_SCHEMA),
    )


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return distinct (``node``, ``bucket``) rows. Nodes that share a band share a bucket, keyed by its smallest id."""
    node_bands = signatures.select("node", F.explode("bands").alias("band"))
    bands = node_bands.groupBy("band").agg(
        F.min("node").alias("bucket"), F.count("*").alias("n")
    )
    shared_bands = lookup(materialize(bands.filter("n > 1").drop("n")))
    return materialize(
        node_bands.join(shared_bands, "band").select("node", "bucket").distinct()
    )


def _extend_components(groups: DataFrame, edges: DataFrame) -> DataFrame:
    edges = materialize(edges)
    return groups if edges.isEmpty() else connected_components(groups.union(edges))


def _load_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return materialize(
        filter_by_ids(docs, ids)
        .selectExpr("bigint(doc_id) AS node", "binary(text) AS text")
        .dropna()
        .distinct()
    )


def _filter_by_sketch(
    pairs: DataFrame, sketches: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Keep the pairs whose sketches are within the maximum Hamming distance."""
    joined = pairs.join(sketches, "node").join(
        sketches.selectExpr("node AS partner", "sketch AS other"), "partner"
    )
    bit_counts = F.zip_with(
        "sketch", "other", lambda left, right: F.bit_count(left.bitwiseXOR(right))
    )
    hamming_distance = F.aggregate(bit_counts, F.lit(0), lambda acc, x: acc + x)
    return joined.filter(hamming_distance <= sketcher.most_differing_bits).select(
        "node", "partner"
    )


def _filter_by_jaccard(
    docs: DataFrame, pairs: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold. Only the texts of ``pairs`` are shuffled."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        get_shingles = lru_cache(8)(sketcher.shingles)
        for batch in batches:
            text_pairs = zip(
                batch["text"].to_pylist(), batch["other"].to_pylist(), strict=True
            )
            is_match = [
                sketcher.are_linked(get_shingles(left), get_shingles(right))
                for left, right in text_pairs
            ]
            yield {name: batch[name].filter(is_match) for name in ("node", "partner")}

    texts = _load_texts(docs, pairs.select(F.explode(F.array("node", "partner"))))
    return map_batches(
        pairs.join(texts, "node").join(texts.toDF("partner", "other"), "partner"),
        verify_pairs,
        _EDGE_SCHEMA,
    )


def _build_tiles(
    members: DataFrame, groups: DataFrame, node_attributes: DataFrame
) -> DataFrame:
    """Return one row per pair of blocks in a bucket that may span components, with its members' attributes."""
    members_with_root = members.join(lookup(groups), "node", "left").selectExpr(
        "bucket", "node", "coalesce(root, node) AS root"
    )
    block_counts = (
        members_with_root.groupBy("bucket", "root")
        .agg(F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            F.max_by("root", "n").alias("largest"),
            F.ceil(F.max("n") / BLOCK_MEMBERS).alias("n_inner"),
            F.ceil((F.sum("n") - F.max("n")) / BLOCK_MEMBERS).alias("n_outer"),
        )
    )
    # The largest component fills the inner blocks, which are numbered after the outer blocks and paired only with them.
    block_assignments = (
        members_with_root.join(
            lookup(materialize(block_counts.filter("n_outer > 0"))), "bucket"
        )
        .join(node_attributes, "node")
        .selectExpr(
            "*",
            "IF(root = largest, n_outer + pmod(hash(node), n_inner), pmod(hash(node), n_outer)) AS block",
            "explode(sequence(0, n_outer + IF(root = largest, 0, n_inner) - 1)) AS meets",
        )
    )
    member = F.struct(
        *node_attributes.columns,
        "root",
        (F.col("block") - F.col("meets")).alias("side"),
    )
    tiles = block_assignments.groupBy(
        "bucket", F.least("block", "meets"), F.greatest("block", "meets")
    )
    return tiles.agg(F.collect_list(member).alias("members")).select(
        "bucket", "members"
    )


def _iter_candidate_pairs(
    sketcher: Sketcher, batch: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each tile's bucket and its cross-component pairs that pass the set size and sketch filters.

    Pairs are two arrays of indices into the batch's flattened members, sorted by left index, then Hamming distance.
    """
    members = batch["members"].flatten()
    roots, sizes, side = (
        members.field(name).to_numpy() for name in ("root", "n_shingles", "side")
    )
    sketches = (
        members.field("sketch")
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(members), -1)
    )
    offsets = batch["members"].offsets.to_numpy()
    tiles = np.split(np.arange(len(members)), offsets[1:-1] - offsets[0])
    for bucket, tile in zip(batch["bucket"].to_pylist(), tiles, strict=True):
        rows = tile[side[tile] <= 0, None]
        columns = tile[side[tile] >= 0]
        hamming_distances = np.bitwise_count(sketches[rows] ^ sketches[columns]).sum(
            axis=2, dtype=np.int32
        )
        is_candidate = (hamming_distances <= sketcher.most_differing_bits) & (
            roots[rows] != roots[columns]
        )
        if is_candidate.any():
            min_sizes = np.minimum(sizes[rows], sizes[columns])
            max_sizes = np.maximum(sizes[rows], sizes[columns])
            row_idx, column_idx = np.nonzero(
                is_candidate & (100 * min_sizes >= sketcher.percent * max_sizes)
            )
            order = np.lexsort((hamming_distances[row_idx, column_idx], row_idx))
            yield bucket, rows[row_idx[order], 0], columns[column_idx[order]]


def _select_top_candidates(
    sketcher: Sketcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield each member's closest candidates per tile, and whether the tile has further candidates."""
    for batch in batches:
        nodes = batch["members"].flatten().field("node").to_numpy()
        results = []
        for bucket, left_idx, right_idx in _iter_candidate_pairs(sketcher, batch):
            is_top = (
                np.arange(len(left_idx)) - left_idx.searchsorted(left_idx)
                < MAX_CANDIDATES_PER_NODE
            )
            endpoints = nodes[left_idx[is_top]], nodes[right_idx[is_top]]
            results.append(
                np.stack(
                    np.broadcast_arrays(
                        np.maximum(*endpoints),
                        np.minimum(*endpoints),
                        bucket,
                        ~is_top.all(),
                    )
                )
            )
        if results:
            node, partner, bucket, has_more = np.hstack(results)
            yield {
                "node": node,
                "partner": partner,
                "bucket": bucket,
                "has_more": has_more == 1,
            }


def _find_edges_in_tiles(
    sketcher: Sketcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Verify all candidates in tiles that include texts, using union-find to skip pairs already connected in the tile."""
    for batch in batches:
        members, edges = batch["members"].flatten(), {"node": [], "partner": []}
        nodes, roots, texts = (
            members.field(name).to_pylist() for name in ("node", "root", "text")
        )
        for _, left_idx, right_idx in _iter_candidate_pairs(sketcher, batch):
            get_shingles = cache(sketcher.shingles)
            parents = {}
            for left, right in zip(left_idx.tolist(), right_idx.tolist(), strict=True):
                left_root = _find_root(parents, roots[left])
                right_root = _find_root(parents, roots[right])
                if left_root != right_root and sketcher.are_linked(
                    get_shingles(texts[left]), get_shingles(texts[right])
                ):
                    parents[left_root] = right_root
                    edges["node"].append(nodes[left])
                    edges["partner"].append(nodes[right])
        yield edges


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        node = parents[node]
    return node
