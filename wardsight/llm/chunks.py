"""Chunked tokenization: split texts at token boundaries, encode each distinct chunk once, and reassemble in order."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardsight.llm.batches import to_binary_array, to_utf8_buffers

ID_LIST_TYPE = pa.list_(pa.int32())
CHUNK_CACHE_BYTES = 32 * 2**20
SPACE = ord(" ")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def split_before_spaces(texts: pa.Array, never_after: bytes) -> pa.ListArray:
    """Split each non-null text into chunks before every space, unless the preceding byte is in ``never_after``."""
    data, offsets = to_utf8_buffers(texts)
    can_split_after = np.ones(256, bool)
    can_split_after[list(never_after)] = False
    spaces = np.flatnonzero(data == SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[can_split_after[data[spaces - 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, boundaries).view(pa.large_string()).cast(pa.string())
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), chunks)


class ChunkCache:
    """Caches token ids by chunk. Cache misses are encoded with ``tokenize`` and added if they fit the size limit."""

    def __init__(
        self,
        tokenize: Callable[[pa.Array], pa.ListArray],
        entries: pa.Table | None = None,
    ):
        self._segment = tokenize
        self._chunks = (
            entries["chunk"].combine_chunks().cast(pa.string())
            if entries
            else pa.array([], pa.string())
        )
        self._ids = (
            entries["ids"].combine_chunks().cast(ID_LIST_TYPE)
            if entries
            else pa.array([], ID_LIST_TYPE)
        )

    def encode(self, chunk_lists: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of chunks."""
        occurrences = chunk_lists.flatten().dictionary_encode()
        # Hashing the batch's few distinct chunks uses less memory than hashing the whole cache.
        codes = (
            pc.index_in(self._chunks, occurrences.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(occurrences.dictionary), -1, np.int32)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        is_miss = cache_indices < 0
        new_chunks = occurrences.dictionary.filter(is_miss)
        cache_indices[is_miss] = len(self._chunks) + np.arange(len(new_chunks))
        ids = (
            pa.concat_arrays([self._ids, self._segment(new_chunks)])
            if len(new_chunks)
            else self._ids
        )
        if self._chunks.nbytes + new_chunks.nbytes + ids.nbytes <= CHUNK_CACHE_BYTES:
            self._chunks, self._ids = pa.concat_arrays([self._chunks, new_chunks]), ids
        ordered_ids = ids.take(cache_indices[occurrences.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(chunk_lists.offsets), ordered_ids.values
        )
