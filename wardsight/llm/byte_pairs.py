"""Byte-level BPE with a cache of distinct chunks, several times faster than tokenizing every occurrence."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wardsight.llm.batches import sizes_to_offsets, to_utf8_buffers
from wardsight.llm.chunks import SPACE, ChunkCache, split_before_spaces

CHUNKS_PER_CALL = 64

# The last UTF-8 byte of every whitespace character. A space after any other byte starts a new token.
_WHITESPACE_LAST_BYTES = bytes(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)


class BytePairEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, given a JSON ``definition``."""

    def __init__(self, definition: str):
        self._tokenizer, self._token_bytes = _load_tokenizer(definition)
        self._table = ChunkCache(self._segment)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        return self._table.encode(
            split_before_spaces(texts.fill_null(""), never_after=_WHITESPACE_LAST_BYTES)
        )

    def _segment(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk.

        Chunks are concatenated wherever the tokenizer would split them again, so one call can encode many of them.
        """
        data, offsets = to_utf8_buffers(chunks)
        starts = offsets[:-1]
        can_concat = (data[starts] == SPACE) & ~np.isin(
            data[starts - 1], list(_WHITESPACE_LAST_BYTES)
        )
        can_concat[::CHUNKS_PER_CALL] = False
        texts = (
            text_bytes.tobytes().decode()
            for text_bytes in np.split(data, starts[~can_concat][1:])
        )
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.concatenate(
            [np.array(encoding.ids, np.int32) for encoding in encodings]
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(self._token_bytes[ids]).searchsorted(offsets), ids
        )


@lru_cache(1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray]:
    """Load the tokenizer and its token byte lengths once per process, as reloading per task fragments the heap."""
    tokenizer = Tokenizer.from_str(definition)
    vocabulary = tokenizer.get_vocab()
    # A byte-level vocabulary represents each byte as one character.
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return tokenizer, token_lengths


def require_byte_level(definition: str) -> None:
    """Raise ``ValueError`` if the tokenizer could encode a chunk differently in context than in isolation."""
    config = json.loads(definition)
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    added_tokens_safe = all(
        token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    alters_texts = any(
        config.get(step) for step in ("normalizer", "truncation", "padding")
    )
    if (
        alters_texts
        or not added_tokens_safe
        or not expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
    ):
        raise ValueError(
            "Only a byte-level BPE tokenizer that leaves texts as they are can encode chunk by chunk."
        )
