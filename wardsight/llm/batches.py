"""Executor-side helpers for Arrow batches of text: size-limited slicing and dictionary encoding of words."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardsight import runtime

BATCH_BYTES = 4 * 2**20

type Work = Callable[[Iterator[pa.RecordBatch]], Iterable[dict]]


def map_batches(
    df: DataFrame, func: Work, schema_ddl: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``func`` to each partition.

    ``func`` receives batches from `split_batches` and yields dicts of columns that match ``schema_ddl``.
    """
    runtime.ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(split_batches(batches, batch_bytes)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def split_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of at most ``batch_bytes`` of text plus one row, so memory scales with the longest row."""
    use_system_memory_pool()
    for batch in batches:
        row_sizes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, stop in split_into_spans(row_sizes, batch_bytes):
            yield batch.slice(start, stop - start)
            release_memory()


def use_system_memory_pool() -> None:
    """Make Arrow use the same allocator as numpy in this worker, so each can reuse memory the other frees."""
    pa.set_memory_pool(pa.system_memory_pool())


def release_memory() -> None:
    """Return unused memory to the OS. Workers outlive their tasks and count toward executor memory while idle."""
    pa.default_memory_pool().release_unused()


def split_into_spans(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split consecutive items into non-empty (start, stop) spans with a total size of at most ``limit`` plus one item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return list(zip(starts, [*starts[1:], len(sizes)], strict=False))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, i.e. the concatenation of ``range(size)`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. The texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``values`` as a zero-copy binary array with one row per pair of consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order: ``codes`` index into ``distinct``; ``sizes`` counts words per text."""

    distinct: pa.Array
    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and split on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        encoded = tokens.flatten().dictionary_encode()
        is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
        codes = encoded.indices.to_numpy()
        word_mask = is_word[codes]
        sizes = np.diff(sizes_to_offsets(word_mask)[tokens.offsets.to_numpy()])
        return cls(
            encoded.dictionary.filter(is_word),
            (is_word.cumsum(dtype=np.int32) - 1)[codes[word_mask]],
            sizes,
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
