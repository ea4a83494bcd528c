"""MinHash signatures of a text's shingles, as LSH band keys and an odd sketch (Mitzenmacher, Pagh and Pham, 2014).

Each MinHash sample flips one bit of the sketch. Samples shared by two texts cancel in the XOR of their sketches, so
its population count measures only the few that differ, and is most precise for the most similar texts.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from wardsight.llm.batches import Words, sizes_to_offsets

SIGNATURE_SCHEMA = (
    "n_shingles long, digest binary, bands array<long>, sketch array<long>"
)
SHINGLES_PER_BATCH = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Sketcher:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    With the defaults, a pair exactly at that threshold shares no band with probability 5e-6, and the sketch filter
    rejects it only if the estimation error exceeds ``deviations`` standard deviations.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 512
    sketch_bits: int = 1024
    bands: int = 40
    band_rows: int = 6
    deviations: float = 4.5
    seed: int = 0

    def __post_init__(self):
        if (
            self.bands * self.band_rows > self.samples
            or self.sketch_bits % 64
            or self.shingle_words < 1
        ):
            raise ValueError(
                "Bands must fit in the samples, sketches fill 64-bit words, and shingles have a word."
            )

    @cached_property
    def most_differing_bits(self) -> int:
        """The maximum Hamming distance between sketches at which two texts may still match."""
        n_bits = self.sketch_bits
        similarity = self.percent / 100
        expected_flips = 2 * self.samples * (1 - similarity)
        parity_bias = math.exp(-2 * expected_flips / n_bits)
        collision_variance = (
            n_bits / 4 * (1 - parity_bias**2) - expected_flips * parity_bias**2
        )
        sampling_variance = (
            4 * self.samples * similarity * (1 - similarity) * parity_bias**2
        )
        return math.ceil(
            n_bits / 2 * (1 - parity_bias)
            + self.deviations * math.sqrt(collision_variance + sampling_variance)
        )

    def signatures(self, texts: pa.Array) -> dict[str, tuple]:
        """Compute the `SIGNATURE_SCHEMA` columns. Equal shingle sets share a digest; an empty set has only a size."""
        words = Words.of(texts)
        vocabulary = words.distinct.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.codes]
        rows = [
            self._signature(word_hashes)
            for word_hashes in np.split(hashes, sizes_to_offsets(words.sizes)[1:-1])
        ]
        return dict(
            zip(
                ("n_shingles", "digest", "bands", "sketch"),
                zip(*rows, strict=True),
                strict=True,
            )
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingle set of a UTF-8 text. A text shorter than a shingle forms a single shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ),
                strict=False
            )
        )

    def are_linked(self, left: set, right: set) -> bool:
        """Return whether the Jaccard similarity of two shingle sets meets the threshold."""
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(left) + len(right) - n_shared
        )

    @cached_property
    def _multipliers(self) -> tuple[np.ndarray, np.ndarray]:
        """Two odd multipliers per sample: one permutes the shingle hashes, the other rehashes their minimum."""
        rng = np.random.default_rng(self.seed)
        return tuple(
            rng.integers(np.iinfo(dtype).max, size=self.samples, dtype=dtype) | 1
            for dtype in ("u4", "u8")
        )

    def _signature(self, word_hashes: np.ndarray) -> tuple:
        if not len(word_hashes):
            return 0, None, None, None
        shingles = self._shingle_hashes(word_hashes)
        permutation_multipliers, hash_multipliers = self._multipliers
        hashes32 = (shingles >> 32).astype(np.uint32)[:, None] | 1
        min_hashes = np.full(self.samples, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes32), SHINGLES_PER_BATCH):
            np.minimum(
                min_hashes,
                (
                    hashes32[start : start + SHINGLES_PER_BATCH]
                    * permutation_multipliers
                ).min(axis=0),
                out=min_hashes,
            )
        samples = _mix_hashes(min_hashes * hash_multipliers)
        bands = (
            samples[: self.bands * self.band_rows].reshape(self.bands, -1).sum(axis=1)
        )
        flip_counts = np.bincount(
            (samples >> 32).astype(np.intp) % self.sketch_bits,
            minlength=self.sketch_bits,
        )
        sketch = np.packbits(flip_counts % 2 == 1)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            bands.view(np.int64),
            sketch.view(np.int64),
        )

    def _shingle_hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
        hashes = np.sort(_mix_hashes(hashes))
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 29) * _HASH_MULTIPLIER
