"""Distributed training of additive models through repeated Spark aggregations over a partitioned table.

The training table is shuffled once into one shard per core and stored as compact numpy blocks, checkpointed and
cached. In each pass, every task aggregates its blocks into one set of partial sums per learner; these are merged,
and the learner computes its next step from the total. Rows never leave their shard, so network traffic scales with
model size and task count rather than data size. Any number of learners can share the same passes, so a grid search
takes as many Spark jobs as a single fit. If there are too many learners for one task, they are split into groups
(``teams``), each with its own replica of the shards.

Like Spark ML's own optimizers, the passes run on an RDD: a fit takes over a thousand passes, and query planning
would cost more than executing most of them.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import cache, partial, reduce
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight import runtime
from wardsight.learners.additive import Block, Learner, Sums
from wardsight.learners.task import LearningTask, as_matrix

MODELS_PER_TASK = 128

# Below this many rows, a shard's partial sums cost more to transfer than to compute.
MIN_SHARD_ROWS = 4_000
MIN_SHARDS = 2

# Launching a task costs as much as processing many thousands of rows, so a core gets extra shards only above this.
MAX_SHARD_ROWS = 1_000_000

# Each block allocates its own histograms in every pass, so Arrow batches are coalesced to at least this many rows.
BLOCK_ROWS = 30_000

# Maximum number of partial sums merged per model in one task, or collected to the driver across all models.
FAN_IN = 128

# Collecting partial sums to the driver saves a shuffle stage per pass. Once a training run has collected this many
# bytes, executors merge them and return only the learners. Tables too small for more than `MIN_SHARDS` are exempt.
MAX_COLLECTED_BYTES = 128 * 2**20

# Checkpoint interval for margins. Between checkpoints, tasks replay the steps taken since margins were last stored.
PASSES_PER_CHECKPOINT = 24

# From this many (row, model) pairs, replaying steps costs more than caching updated margins every few passes.
MIN_CACHED_MARGINS = 500_000
CACHE_INTERVAL = 6

type Encoder = Callable[[np.ndarray], np.ndarray]

# Pickled learners keyed by learner ID. A task deserializes only the ones it needs.
type States = dict[int, bytes]

# A serialized block with its margins, keyed by (group ID, shard), or serialized sums, keyed by (learner ID, shard).
type Parcel = tuple[tuple[int, int], bytes]


class _PassResult(NamedTuple):
    """A learner's state and output after one pass."""

    number: int
    state: bytes
    finished: bool
    step: object


def train(
    rows: DataFrame, task: LearningTask, encode: Encoder, learners: Sequence[Learner]
) -> list[list]:
    """Run passes over ``rows`` until all learners have finished, and return each learner's steps.

    ``encode`` converts a matrix of feature values to the codes of a `Block`. The ``fold`` column is optional.
    """
    steps = [[] for _ in learners]
    row_count = rows.count()
    if row_count == 0:
        return steps
    states = {
        learner_id: pickle.dumps(learner) for learner_id, learner in enumerate(learners)
    }
    replay_cost_grows = any(learner.replay_grows for learner in learners)
    reads_sequentially = all(learner.reads_codes_in_turn for learner in learners)
    with _ShardedDataset(rows, row_count, task, encode, learners) as dataset:
        use_cache = (
            replay_cost_grows
            and not reads_sequentially
            and row_count * dataset.models >= MIN_CACHED_MARGINS
        )
        for pass_no in count(1):
            if reads_sequentially and (pass_no - 1) % PASSES_PER_CHECKPOINT == 0:
                dataset.narrow(pass_no - 1, PASSES_PER_CHECKPOINT)
            results = dataset.run_pass(states)
            dataset.release_superseded()
            for result in results:
                if result.step is not None:
                    steps[result.number].append(result.step)
            states = {
                result.number: result.state for result in results if not result.finished
            }
            if not states:
                return steps
            if replay_cost_grows and pass_no % PASSES_PER_CHECKPOINT == 0:
                states = dataset.store_margins(states, _stored)
            elif use_cache and pass_no % CACHE_INTERVAL == 0:
                states = dataset.store_margins(states, _cache_blocks)


class _ShardedDataset:
    """The cached blocks of one training run, and the Spark jobs that process them.

    Passes read ``blocks``, which is the same RDD as ``whole`` unless `narrow` has selected a subset of the codes.
    """

    def __init__(
        self,
        rows: DataFrame,
        row_count: int,
        task: LearningTask,
        encode: Encoder,
        learners: Sequence[Learner],
    ):
        spark = rows.sparkSession
        runtime.get_shared_dir(spark)
        runtime.ship_package(spark)
        self.cores = spark.sparkContext.defaultParallelism
        self.models = sum(learner.model_count for learner in learners)
        self.teams = min(math.ceil(self.models / MODELS_PER_TASK), len(learners))
        self.count = _shard_count(row_count, max(self.cores // self.teams, 1))
        self.collectable_bytes = (
            MAX_COLLECTED_BYTES
            if row_count // MIN_SHARD_ROWS > MIN_SHARDS
            else math.inf
        )
        sharded_df = (
            rows.selectExpr(
                f"explode(sequence(0, {self.teams - 1})) AS _team",
                f"xxhash64(`{task.id_column}`) AS _hash",
                f"CAST(pmod(shiftright(_hash, 32), {self.count}) AS INT) AS _shard",
                f"`{task.label}`",
                "fold" if "fold" in rows.columns else "-1 AS fold",
                *[f"`{feature}`" for feature in task.features],
            )
            .repartitionById(
                self.teams * self.count, F.expr(f"_team * {self.count} + _shard")
            )
            .sortWithinPartitions("_hash")
        )
        blocks_df = sharded_df.mapInArrow(
            partial(_make_blocks, encode), "team int, shard int, block binary"
        )
        self.blocks = self.whole = _stored(
            blocks_df.rdd.map(lambda row: ((row.team, row.shard), bytes(row.block)))
        )
        self.superseded: list[RDD] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.superseded.extend({self.blocks, self.whole})
        self.release_superseded()

    def release_superseded(self) -> None:
        """Unpersist superseded blocks. Call this after a pass has materialized the current blocks from them."""
        while self.superseded:
            self.superseded.pop().unpersist()

    def sums(self, states: States) -> RDD:
        """Compute one partial sum per learner and shard, regardless of how many blocks the shard has."""
        return self.blocks.mapPartitions(
            partial(_compute_partial_sums, states, self.teams)
        )

    def run_pass(self, states: States) -> list[_PassResult]:
        """Aggregate all shards and advance each learner once. Sums are added in shard order for reproducibility."""
        sums, num_partials = self.sums(states), self.count
        while num_partials > FAN_IN:
            num_partials = math.ceil(num_partials / FAN_IN)
            shuffled = sums.partitionBy(
                self.cores, lambda key, fan_in=FAN_IN: key[0] + key[1] // fan_in
            )
            sums = shuffled.mapPartitions(partial(_merge_partial_sums, FAN_IN))
        if num_partials * self.models <= FAN_IN and self.collectable_bytes > 0:
            partial_sums = sums.collect()
            self.collectable_bytes -= sum(len(payload) for _, payload in partial_sums)
            return list(_advance_learners(states, partial_sums))
        partition_by_learner = {
            learner_id: i for i, learner_id in enumerate(sorted(states))
        }
        shuffled = sums.partitionBy(
            min(self.cores, len(states)), lambda key: partition_by_learner[key[0]]
        )
        return shuffled.mapPartitions(partial(_advance_learners, states)).collect()

    def narrow(self, first: int, codes: int) -> None:
        """Restrict passes to ``codes`` codes per row, starting at index ``first``, until margins are next stored."""
        self.blocks = _cache_blocks(
            self.whole.mapValues(partial(_slice_block_codes, first, codes))
        )

    def store_margins(self, states: States, persist_fn: Callable[[RDD], RDD]) -> States:
        """Persist up-to-date margins with ``persist_fn`` and return the compacted states to use with them."""
        updated = persist_fn(
            self.whole.mapPartitions(partial(_update, states, self.teams))
        )
        self.superseded.extend({self.blocks, self.whole})
        self.blocks = self.whole = updated
        return {
            learner_id: _compact_state(state) for learner_id, state in states.items()
        }


def _shard_count(row_count: int, cores: int) -> int:
    """Return the number of shards that keeps all ``cores`` busy in the fewest task waves."""
    waves = math.ceil(row_count / (cores * MAX_SHARD_ROWS))
    return max(MIN_SHARDS, min(row_count // MIN_SHARD_ROWS, waves * cores))


def _cache_blocks(blocks: RDD) -> RDD:
    """Persist the blocks lazily; the next job that reads them populates the cache."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def _stored(blocks: RDD) -> RDD:
    """Cache and checkpoint the blocks to the shared directory, so executor loss does not recompute earlier passes."""
    _cache_blocks(blocks).checkpoint()
    blocks.count()
    return blocks


def _compact_state(state: bytes) -> bytes:
    learner = pickle.loads(state)
    learner.forget()
    return pickle.dumps(learner)


def _serialize_sums(sums: Sums) -> bytes:
    """Serialize sums in a sparse format, since the histograms of deep nodes are mostly zeros."""
    return pickle.dumps(
        [(nonzero := array != 0, array[nonzero]) for array in sums],
        pickle.HIGHEST_PROTOCOL,
    )


def _deserialize_sums(packed: bytes) -> Iterator[np.ndarray]:
    for nonzero, values in pickle.loads(packed):
        array = np.zeros(nonzero.shape, values.dtype)
        array[nonzero] = values
        yield array


def _add_sums(left: Sums, right: Sums) -> Sums:
    return tuple(map(np.add, left, right))


def _total(parcels: Iterable[Parcel]) -> Sums:
    return reduce(
        _add_sums, (tuple(_deserialize_sums(payload)) for _, payload in parcels)
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _make_blocks(
    encode: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches, BLOCK_ROWS):
        group_ids, hashes, shards, labels, folds = (
            column.to_numpy() for column in batch.columns[:5]
        )
        features = as_matrix(batch.columns[5:]).reshape(-1, batch.num_rows)
        block = Block(
            encode(features),
            labels.astype(np.int8),
            folds.astype(np.int8),
            hashes.astype(np.uint32),
        )
        yield pa.record_batch(
            {
                "team": group_ids[:1],
                "shard": shards[:1],
                "block": [pickle.dumps((block, {}))],
            }
        )


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded modules from the garbage collection that a Python worker runs after every task."""
    gc.collect()
    gc.freeze()


def _with_margins(
    states: States, teams: int, parcels: Iterable[Parcel]
) -> Iterator[tuple[int, int, Block, list]]:
    """Yield each block with a (learner ID, learner, up-to-date margins) tuple for every learner in its group."""
    for (group_id, shard), records in groupby(parcels, itemgetter(0)):
        learners = [
            (i, pickle.loads(state))
            for i, state in states.items()
            if i % teams == group_id
        ]
        for _, payload in records:
            block, stored_margins = pickle.loads(payload)
            learner_margins = [
                (i, learner, stored_margins.get(i, 0) + learner.replay(block))
                for i, learner in learners
            ]
            yield group_id, shard, block, learner_margins


def _update(states: States, teams: int, parcels: Iterable[Parcel]) -> Iterator[Parcel]:
    for group_id, shard, block, learner_margins in _with_margins(
        states, teams, parcels
    ):
        yield (group_id, shard), pickle.dumps(
            (block, {i: margins for i, _, margins in learner_margins})
        )


def _slice_block_codes(first: int, codes: int, packed: bytes) -> bytes:
    block, margins = pickle.loads(packed)
    return pickle.dumps(
        (
            replace(block, codes=block.codes[first : first + codes], first_code=first),
            margins,
        )
    )


def _compute_partial_sums(
    states: States, teams: int, parcels: Iterable[Parcel]
) -> list[Parcel]:
    _freeze_worker_gc()
    totals = {}
    for _, shard, block, learner_margins in _with_margins(states, teams, parcels):
        for learner_id, learner, margins in learner_margins:
            key, sums = (learner_id, shard), learner.measure(block, margins)
            totals[key] = _add_sums(totals[key], sums) if key in totals else sums
    return [(key, _serialize_sums(sums)) for key, sums in totals.items()]


def _merge_partial_sums(fan_in: int, sums: Iterable[Parcel]) -> Iterator[Parcel]:
    for key, partial_sums in groupby(
        sorted(sums), lambda record: (record[0][0], record[0][1] // fan_in)
    ):
        yield key, _serialize_sums(_total(partial_sums))


def _advance_learners(states: States, sums: Iterable[Parcel]) -> Iterator[_PassResult]:
    for learner_id, partial_sums in groupby(sorted(sums), lambda record: record[0][0]):
        learner = pickle.loads(states[learner_id])
        step = learner.advance(_total(partial_sums))
        yield _PassResult(learner_id, pickle.dumps(learner), learner.finished, step)
