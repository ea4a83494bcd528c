"""SentencePiece encoding with a cache of tokenized chunks, and decoding.

SentencePiece replaces every space with a word boundary marker and prepends one to the text. A *chunk* is a run of
markers plus everything up to the next marker. As long as no piece has a marker after another character, a chunk is
tokenized the same way in any context.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardsight.llm.batches import map_batches, split_into_spans
from wardsight.llm.chunks import ID_LIST_TYPE, ChunkCache, split_before_spaces
from wardsight.llm.frames import top_k_by_count, materialize, select_texts

WORD_BOUNDARY_MARKER = "▁"
MAX_CACHED_CHUNKS = 500_000
MAX_CACHED_CHUNK_BYTES = 32
DECODE_BATCH_IDS = 2**19


def encode(
    docs: DataFrame,
    model_path: str,
    add_eos: bool = True,
    shared_chunks: int = MAX_CACHED_CHUNKS,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching SentencePiece's output for the whole text.

    The cache from `build_chunk_cache` is broadcast and looked up map-side, so no text is shuffled. On a cache miss,
    the task tokenizes the chunk and adds it to its local copy of the cache.

    A null or empty text gives only the EOS id. Duplicate rows and null ids are preserved, and empty input gives
    empty output. A model whose pieces or normalization cross word boundaries is rejected.
    """
    model_proto = Path(model_path).read_bytes()
    _validate_word_boundaries(SentencePieceProcessor(model_proto=model_proto))
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        build_chunk_cache(docs, model_path, shared_chunks).toArrow()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        cache = ChunkCache(
            partial(_segment, SentencePieceProcessor(model_proto=model_proto)),
            broadcast_cache.value,
        )
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "ids": cache.encode(_split_marked_words(batch["text"])),
            }

    encoded = map_batches(
        select_texts(docs), encode_batches, "doc_id long, ids array<int>"
    )
    eos = F.array(F.lit(SentencePieceProcessor(model_proto=model_proto).eos_id()))
    return encoded.withColumn("ids", F.concat("ids", eos)) if add_eos else encoded


def build_chunk_cache(
    docs: DataFrame, model_path: str, max_chunks: int = MAX_CACHED_CHUNKS
) -> DataFrame:
    """Tokenize the most frequently repeated chunks in the corpus once each, returning ``chunk`` and ``ids``.

    The cache is bounded to ``max_chunks`` chunks of at most `MAX_CACHED_CHUNK_BYTES` bytes, regardless of corpus size.
    """
    model_proto = Path(model_path).read_bytes()

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            chunks, counts = pc.value_counts(
                _split_marked_words(batch["text"]).flatten()
            ).flatten()
            is_cacheable = (counts.to_numpy() > 1) & (
                pc.binary_length(chunks).to_numpy() <= MAX_CACHED_CHUNK_BYTES
            )
            yield {
                "chunk": chunks.filter(is_cacheable),
                "repeats": counts.to_numpy()[is_cacheable] - 1,
            }

    def tokenize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        processor = SentencePieceProcessor(model_proto=model_proto)
        for batch in batches:
            yield {"chunk": batch["chunk"], "ids": _segment(processor, batch["chunk"])}

    partial_counts = map_batches(
        select_texts(docs).select("text"), count_repeats, "chunk string, repeats long"
    )
    total_counts = materialize(
        partial_counts.groupBy("chunk").agg(F.sum("repeats").alias("repeats"))
    )
    top_chunks = top_k_by_count(
        total_counts, "chunk", "repeats", max_chunks
    ).repartition(docs.sparkSession.sparkContext.defaultParallelism)
    return map_batches(top_chunks, tokenize_chunks, "chunk string, ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and decoded ``text``. Null ``ids`` decode to an empty string."""
    model_proto = Path(model_path).read_bytes()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        processor = SentencePieceProcessor(model_proto=model_proto)
        for batch in batches:
            for start, stop in split_into_spans(
                pc.list_value_length(batch["ids"]).fill_null(0).to_numpy(),
                DECODE_BATCH_IDS,
            ):
                ids = batch["ids"][start:stop]
                rows = ids.to_numpy(zero_copy_only=False)
                texts = [
                    (
                        ""
                        if row is None or not len(row)
                        else processor.decode(row.tolist())
                    )
                    for row in rows
                ]
                yield {"doc_id": batch["doc_id"][start:stop], "ids": ids, "text": texts}

    input_df = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return map_batches(
        input_df, decode_batches, "doc_id long, ids array<int>, text string"
    )


def _split_marked_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into chunks, representing each word boundary marker as a space."""
    texts = pc.replace_substring(
        texts.cast(pa.string()).fill_null(""), WORD_BOUNDARY_MARKER, " "
    )
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )
    return split_before_spaces(prefixed, never_after=b" ")


def _segment(processor: SentencePieceProcessor, chunks: pa.Array) -> pa.ListArray:
    """Tokenize each chunk without its first marker, which SentencePiece adds back unless the remainder is empty."""
    marker_only_ids = [processor.piece_to_id(WORD_BOUNDARY_MARKER)]
    chunk_ids = processor.encode(
        [chunk[1:] for chunk in chunks.to_pylist()], num_threads=1
    )
    return pa.array([ids or marker_only_ids for ids in chunk_ids], ID_LIST_TYPE)


def _validate_word_boundaries(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if cross_word_pieces := [
        piece
        for piece in pieces
        if WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
    ]:
        raise ValueError(
            f"Pieces such as {cross_word_pieces[0]!r} cross words, so words cannot be encoded alone."
        )
    probe = " A  \t\n ﬁ "
    if processor.normalize(probe) != f" {probe}".replace(" ", WORD_BOUNDARY_MARKER):
        raise ValueError(
            "The model must put a marker before each text and leave its characters and spaces alone."
        )
