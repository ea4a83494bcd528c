"""Bin packing of tokenized documents into fixed-size training sequences, minimizing their count with a configuration LP.

The planner receives only the histogram of piece lengths. Each piece's position is then derived from its rank among
pieces of the same length. This needs no global sort, because each task counts its pieces while tokenizing.
"""

import os
from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsight import runtime
from wardsight.llm import configurations
from wardsight.llm.batches import (
    to_binary_array,
    map_batches,
    sizes_to_offsets,
    segment_positions,
)
from wardsight.llm.byte_pairs import BytePairEncoder, require_byte_level
from wardsight.llm.frames import lookup, materialize, select_texts

# Tokenizing takes over ten times a text's size in working memory.
TOKENIZE_BATCH_BYTES = 2**20

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids")
_RANKED_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, rank_in_task long"
)
_SLOTS_SCHEMA = "length long, from_rank long, to_rank long, first_sequence long, per_sequence long, first_offset long"


def pack(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.

    Each document is tokenized and terminated with ``end_id``. It is split only if longer than ``capacity``, in which
    case every piece but the first is full length. ``ids`` holds little-endian uint32 values. Sequences have no gaps.

    A null or empty text produces one piece containing only the end id. Duplicate rows and rows with a null id are
    all packed. Pieces of equal length are assigned slots in input order. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    require_byte_level(definition)
    tokenize_and_split = partial(_split_into_pieces, definition, end_id, capacity)
    tokenized = map_batches(
        select_texts(docs),
        tokenize_and_split,
        _RANKED_PIECES_SCHEMA,
        TOKENIZE_BATCH_BYTES,
    )
    pieces = materialize(tokenized.withColumn("task", F.spark_partition_id()))
    counts = materialize(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))

    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").sum("n").collect():
        histogram[length] = n
    slots = _slots(spark, configurations.plan_packing(histogram))

    rank_offset = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col(
        "n"
    )
    with_offsets = pieces.join(
        lookup(materialize(counts.withColumn("n", rank_offset))), ["length", "task"]
    )
    with_slots = with_offsets.withColumn(
        "rank", F.col("n") + F.col("rank_in_task")
    ).join(F.broadcast(slots), "length")
    return with_slots.filter("rank >= from_rank AND rank < to_rank").selectExpr(
        *PIECE_COLUMNS,
        "first_sequence + (rank - from_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - from_rank) % per_sequence * length AS offset",
    )


def _split_into_pieces(
    definition: str, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = BytePairEncoder(definition)
    running_counts = np.zeros(capacity + 1, np.int64)
    for batch in batches:
        encoded = encoder.encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype("<u4")
        sizes = np.diff(offsets) + 1
        n_pieces = -(-sizes // capacity)
        doc_idx = np.repeat(np.arange(len(sizes)), n_pieces)
        piece_idx = segment_positions(n_pieces)
        stop = sizes[doc_idx] - capacity * (n_pieces[doc_idx] - 1 - piece_idx)
        length = np.minimum(stop, capacity)

        batch_counts = np.bincount(length, minlength=capacity + 1)
        rank = np.empty_like(length)
        rank[length.argsort(kind="stable")] = segment_positions(batch_counts)
        columns = (
            batch["doc_id"].take(doc_idx),
            piece_idx,
            stop - length,
            length,
            to_binary_array(ids, sizes_to_offsets(length)),
        )
        yield dict(
            zip(PIECE_COLUMNS, columns, strict=True),
            rank_in_task=running_counts[length] + rank,
        )
        running_counts += batch_counts


def _slots(spark: SparkSession, plan: configurations.Plan) -> DataFrame:
    """Map rank ranges to sequences. There is one row per configuration and length, so the plan bounds the size."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n_sequences * per_sequence,
                    first_sequence,
                    per_sequence,
                    offset,
                )
            )
            next_rank[length] += n_sequences * per_sequence
            offset += length * per_sequence
        first_sequence += n_sequences
    return runtime.create_local_df(spark, rows, StructType.fromDDL(_SLOTS_SCHEMA))
