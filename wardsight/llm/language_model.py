"""Score documents with a GRU language model trained on the corpus itself.

A text is tokenized into lower-cased words followed by an end token. The most frequent words get their own ids. All
others map to `UNKNOWN_ID`, whose probability is split among them in proportion to their add-one smoothed counts.
The network therefore covers the same event space as the add-one unigram baseline, which is reported alongside it.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.llm.batches import (
    Words,
    to_binary_array,
    map_batches,
    sizes_to_offsets,
    to_utf8_buffers,
)
from wardsight.llm.frames import top_k_by_count, materialize, select_texts
from wardsight.llm.gru import END, Network, Trainer

UNKNOWN_ID = 1
FIRST_WORD_ID = 2
BROADCAST_WORD_BYTES = 48
MIN_UPDATES = 150
MAX_BATCH_SIZE = 256
MAX_SHARDS = 2**14
AVERAGING_FAN_IN = 64
_ENCODED_SCHEMA = "doc_id long, is_training boolean, ids binary, n_tokens long, own double, others double, rare array<string>"
_REPLICA_SCHEMA = "tokens long, network binary"


@dataclass(frozen=True)
class Settings:
    """Hyperparameters: ``units`` hidden units, ``classes`` squared token ids, and ``window`` tokens per BPTT window.

    Training documents are hash-partitioned into shards of about ``shard_tokens`` tokens. Counts for the
    ``broadcast_words`` most frequent words are looked up map-side; all other words need a shuffle join.
    """

    units: int = 16
    classes: int = 48
    window: int = 16
    learning_rate: float = 0.04
    shard_tokens: int = 600_000
    broadcast_words: int = 200_000

    def __post_init__(self):
        if not 2 <= self.classes <= 256:
            raise ValueError(
                "Token ids have 16 bits, so classes must be from 2 to 256."
            )


@dataclass(frozen=True)
class _Vocabulary:
    """The most frequent training ``words`` in rank order, their ``counts``, and totals over all training tokens."""

    words: pa.Array
    counts: np.ndarray
    ends: int
    tokens: int
    distinct: int
    size: int

    @property
    def id_counts(self) -> np.ndarray:
        """The add-one smoothed count of each token id. `UNKNOWN_ID` includes the pseudocount for an unseen word."""
        counts = np.zeros(self.size)
        word_counts = self.counts[: self.size - FIRST_WORD_ID]
        counts[END], counts[FIRST_WORD_ID : FIRST_WORD_ID + len(word_counts)] = (
            self.ends + 1,
            word_counts + 1,
        )
        counts[UNKNOWN_ID] = max(self.tokens + self.distinct + 1 - counts.sum(), 1)
        return counts


def score(
    docs: DataFrame, is_training: Column, settings: Settings = Settings()
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the log10
    probabilities ``base_score`` (unigram) and ``score`` (network) for each row. A null or empty text consists of
    just the end token. Duplicate rows and rows with null ids are each counted and scored. With no training rows,
    the network stays untrained and ``base_score`` is 0. Word frequency ties are broken lexicographically. Empty
    input gives empty output.
    """
    texts_df = select_texts(
        docs, F.coalesce(is_training, F.lit(False)).alias("is_training")
    )
    partial_counts_df = map_batches(
        texts_df.filter("is_training").select("text"),
        _count_tokens,
        "word string, n long",
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    )
    vocabulary = _build_vocabulary(counts_df, settings)
    encoded_df = map_batches(texts_df, partial(_encode, vocabulary), _ENCODED_SCHEMA)
    encoded_df = materialize(
        encoded_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    network = _train(encoded_df.filter("is_training"), vocabulary, settings)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            log_likelihoods = network.log_likelihoods(
                _get_token_ids(batch), batch["n_tokens"].to_numpy()
            )
            yield {"row_id": batch["row_id"], "of_ids": log_likelihoods / math.log(10)}

    scores_df = map_batches(
        encoded_df.select("row_id", "ids", "n_tokens"),
        score_batches,
        "row_id long, of_ids double",
    )
    rare_stats = (
        encoded_df.select("row_id", F.explode("rare").alias("word"))
        .join(counts_df, "word", "left")
        .groupBy("row_id")
    )
    rare_stats = rare_stats.agg(
        F.expr("count_if(n IS NULL) AS unseen"), F.expr("sum(log10(n + 1)) AS of_rare")
    )
    joined_df = (
        encoded_df.join(rare_stats, "row_id", "left")
        .join(scores_df, "row_id")
        .fillna(0, ["unseen", "of_rare"])
    )
    denominator = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    return joined_df.selectExpr(
        "doc_id",
        "n_tokens",
        f"n_tokens - unseen - {int(vocabulary.ends == 0)} AS n_known",
        f"{vocabulary.tokens}L AS train_tokens",
        f"own + of_rare - n_tokens * {denominator!r}D AS base_score",
        "of_ids + others + of_rare AS score",
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield token counts for each batch, representing the end token as the empty string."""
    for batch in batches:
        words = Words.of(batch["text"])
        yield {"word": words.distinct, "n": np.bincount(words.codes)}
        yield {"word": [""], "n": [batch.num_rows]}


def _build_vocabulary(counts_df: DataFrame, settings: Settings) -> _Vocabulary:
    [totals] = counts_df.selectExpr(
        "zeroifnull(sum(IF(word = '', n, 0)))", "zeroifnull(sum(n))", "count(*)"
    ).collect()
    short_words_df = counts_df.filter(
        F.octet_length("word").between(1, BROADCAST_WORD_BYTES)
    )
    top_words = top_k_by_count(
        short_words_df, "word", "n", settings.broadcast_words
    ).toArrow()
    return _Vocabulary(
        top_words["word"].combine_chunks(),
        top_words["n"].to_numpy(),
        *totals,
        settings.classes**2,
    )


def _encode(
    vocabulary: _Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Encode each text as token ``ids`` and list its ``rare`` words, which are missing from the broadcast vocabulary.

    ``own`` sums log10(count + 1) over the text's tokens, and ``others`` sums log10 P(word | `UNKNOWN_ID`) over the
    words mapped to that id. Both exclude the counts of rare words, which are joined in later.
    """
    log_counts = np.log10(np.append(vocabulary.counts, 0) + 1)
    ids_by_rank = np.append(
        np.arange(len(vocabulary.words)) + FIRST_WORD_ID, UNKNOWN_ID
    )
    ids_by_rank = np.where(
        ids_by_rank < vocabulary.size, ids_by_rank, UNKNOWN_ID
    ).astype(np.uint16)
    unknown_log_probs = np.where(
        ids_by_rank == UNKNOWN_ID,
        log_counts - math.log10(vocabulary.id_counts[UNKNOWN_ID]),
        0,
    )
    for batch in batches:
        words = Words.of(batch["text"])
        ranks = (
            pc.index_in(words.distinct, vocabulary.words)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        row_indices, is_rare = words.owners, ranks < 0
        ids = np.insert(ids_by_rank[ranks], sizes_to_offsets(words.sizes)[1:], END)
        rare_offsets = sizes_to_offsets(
            np.bincount(row_indices[is_rare], minlength=batch.num_rows)
        )
        yield {
            "doc_id": batch["doc_id"],
            "is_training": batch["is_training"],
            "ids": to_binary_array(ids, sizes_to_offsets(words.sizes + 1)),
            "n_tokens": words.sizes + 1,
            "own": np.bincount(row_indices, log_counts[ranks], batch.num_rows)
            + math.log10(vocabulary.ends + 1),
            "others": np.bincount(
                row_indices, unknown_log_probs[ranks], batch.num_rows
            ),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, words.distinct.take(words.codes[is_rare])
            ),
        }


def _get_token_ids(batch: pa.RecordBatch) -> np.ndarray:
    return to_utf8_buffers(batch["ids"])[0].view(np.uint16)


def _train(
    training_df: DataFrame, vocabulary: _Vocabulary, settings: Settings
) -> Network:
    """Train for one epoch, in rounds of parameter averaging: each shard trains a replica, then they are averaged.

    The first round uses a single shard so that the hidden units of later replicas are aligned. Shard assignment and
    ordering depend only on the documents, not on the cluster.
    """
    network = Network.initial(
        vocabulary.id_counts.reshape(settings.classes, -1), settings.units
    )
    num_shards = min(math.ceil(vocabulary.tokens / settings.shard_tokens), MAX_SHARDS)
    hashed_df = training_df.select("ids", F.xxhash64("doc_id", "ids").alias("draw"))
    start = 0
    for stop in sorted(
        {min(num_shards, 1), math.ceil(num_shards / 4), num_shards} - {0}
    ):
        partition_id = (F.pmod("draw", F.lit(num_shards)) - start).cast("int")
        round_df = hashed_df.filter(
            partition_id.between(0, stop - start - 1)
        ).repartitionById(stop - start, partition_id)
        train_fn = partial(
            _train_shard, network, settings, vocabulary.tokens // num_shards
        )
        replicas_df = map_batches(
            round_df.sortWithinPartitions("draw"), train_fn, _REPLICA_SCHEMA
        )
        merged_df = map_batches(
            replicas_df.repartition(math.ceil((stop - start) / AVERAGING_FAN_IN) + 1),
            _merge_replicas,
            _REPLICA_SCHEMA,
        )
        _, network = _average_replicas(merged_df.toLocalIterator(), network)
        start = stop
    return network


def _train_shard(
    network: Network, settings: Settings, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Train a replica on a shard of about ``size`` tokens, with linear learning rate decay."""
    batch_size = min(max(size // (settings.window * MIN_UPDATES), 1), MAX_BATCH_SIZE)
    trainer, tokens_seen = Trainer(network, settings.window, batch_size), 0
    for ids in map(_get_token_ids, batches):
        trainer.learn(
            ids,
            *(
                settings.learning_rate * max(1 - offset / size, 0.05)
                for offset in (tokens_seen, tokens_seen + len(ids))
            ),
        )
        tokens_seen += len(ids)
    if tokens_seen:
        yield {"tokens": [tokens_seen], "network": [pickle.dumps(trainer.network)]}


def _merge_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    total_tokens, network = _average_replicas(
        (row for batch in batches for row in batch.to_pylist()), None
    )
    if total_tokens:
        yield {"tokens": [total_tokens], "network": [pickle.dumps(network)]}


def _average_replicas(
    replicas: Iterable, default: Network | None
) -> tuple[int, Network | None]:
    """Return the replicas' total token count and their token-weighted average network, or ``default`` if empty."""
    total_tokens, weighted_sums = 0, [0.0] * len(Network._fields)
    for replica in replicas:
        total_tokens += replica["tokens"]
        for i, weights in enumerate(pickle.loads(replica["network"])):
            weighted_sums[i] += replica["tokens"] * weights.astype(np.float64)
    return total_tokens, (
        Network(*((total / total_tokens).astype(np.float32) for total in weighted_sums))
        if total_tokens
        else default
    )
