"""A gap-weighted subsequence kernel (Lodhi et al., 2002), and a support vector machine on Nyström landmarks.

Two strings are similar if they share subsequences, whose weights decay with every skipped character. Strings are
wrapped in start and end markers, and normalized by length so that one without repeated subsequences has norm 1.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from wardsight.llm.batches import sizes_to_offsets, segment_positions, split_into_spans

SUBSEQUENCE_LENGTHS = (3, 4)
MAX_SKIPPED_CHARS = 2
DECAY = 0.6
HASH_BITS = 20
CODE_POINTS_PER_BATCH = 2**15
NEWTON_STEPS = 30

# Maps each pattern (the offsets of a subsequence's characters from its first) to its weight.
PATTERN_WEIGHTS = {
    (0, *offsets): DECAY ** (offsets[-1] + 1 - length)
    for length in SUBSEQUENCE_LENGTHS
    for offsets in combinations(range(1, length + MAX_SKIPPED_CHARS), length - 1)
}
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PADDING = 8


class StringBatch:
    """A batch of strings packed into one code point array, for feature hashing of their subsequences."""

    def __init__(self, strings: Sequence[str]):
        self.count = len(strings)
        self.sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 2
        delimited = "\x02" + "\x03\x02".join(strings) + "\x03" + "\0" * _PADDING
        self._points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
        self.owners = np.repeat(np.arange(self.count, dtype=np.int32), self.sizes)
        self.room = self.sizes.cumsum(dtype=np.int32).repeat(self.sizes) - np.arange(
            len(self.owners), dtype=np.int32
        )
        squared_norms = sum(
            weight**2 * np.maximum(self.sizes - pattern[-1], 0)
            for pattern, weight in PATTERN_WEIGHTS.items()
        )
        self.scales = 1 / np.sqrt(np.maximum(squared_norms, 1))
        self._hashes = {(): np.uint32(0)}

    def slots(self, pattern: tuple[int, ...]) -> np.ndarray:
        """Return the hash bucket of the subsequence at each position.

        A subsequence stays within a single string only where ``room > pattern[-1]``.
        """
        return self.hashes(pattern) >> (32 - HASH_BITS)

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO form: string indices, hash buckets and summed, normalized weights."""
        key_prefixes = self.owners.astype(np.int64) << HASH_BITS
        keys = [
            (key_prefixes | self.slots(pattern))[self.room > pattern[-1]]
            for pattern in PATTERN_WEIGHTS
        ]
        weights = np.repeat(list(PATTERN_WEIGHTS.values()), list(map(len, keys)))
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        string_indices, buckets = np.divmod(unique_keys, 2**HASH_BITS)
        return (
            string_indices,
            buckets,
            np.bincount(inverse, weights) * self.scales[string_indices],
        )

    def hashes(self, pattern: tuple[int, ...]) -> np.ndarray:
        """Return the memoized 32-bit subsequence hashes from which `slots` derives its buckets."""
        if pattern not in self._hashes:
            code_points = self._points[pattern[-1] :][: len(self.owners)]
            self._hashes[pattern] = (
                self.hashes(pattern[:-1]) ^ code_points
            ) * _HASH_MULTIPLIER
        return self._hashes[pattern]


def iter_string_batches(
    strings: Sequence[str], max_code_points: int = CODE_POINTS_PER_BATCH
) -> Iterator[tuple[slice, StringBatch]]:
    """Yield the strings in batches that fit in the CPU cache, each with its slice of the input."""
    for start, stop in split_into_spans(
        np.fromiter(map(len, strings), np.int64, len(strings)) + 2, max_code_points
    ):
        yield slice(start, stop), StringBatch(strings[start:stop])


def compute_kernel_matrix(
    strings: Sequence[str], landmarks: Sequence[str]
) -> np.ndarray:
    """Compute the kernel between each string and each landmark by joining their features on hash bucket."""
    landmark_indices, landmark_buckets, landmark_values = StringBatch(
        landmarks
    ).features()
    sort_order = landmark_buckets.argsort()
    bucket_offsets = sizes_to_offsets(
        np.bincount(landmark_buckets, minlength=2**HASH_BITS)
    )
    kernel = np.zeros((len(strings), len(landmarks)))
    for rows, batch in iter_string_batches(strings, CODE_POINTS_PER_BATCH // 8):
        string_indices, buckets, values = batch.features()
        match_counts = bucket_offsets[buckets + 1] - bucket_offsets[buckets]
        match_indices = sort_order[
            bucket_offsets[buckets].repeat(match_counts)
            + segment_positions(match_counts)
        ]
        flat_indices = (
            string_indices.repeat(match_counts) * len(landmarks)
            + landmark_indices[match_indices]
        )
        kernel[rows].flat = np.bincount(
            flat_indices,
            values.repeat(match_counts) * landmark_values[match_indices],
            kernel[rows].size,
        )
    return kernel


class Machine:
    """A fitted SVM whose landmark coefficients are collapsed into one weight per hashed subsequence."""

    def __init__(self, landmarks: Sequence[str], coefficients: np.ndarray, bias: float):
        landmark_indices, buckets, values = StringBatch(landmarks).features()
        self.weights = np.bincount(
            buckets, values * coefficients[landmark_indices], 2**HASH_BITS
        ).astype(np.float32)
        self.bias = bias

    @classmethod
    def fit(
        cls,
        strings: Sequence[str],
        labels: np.ndarray,
        costs: np.ndarray,
        landmarks: Sequence[str],
    ) -> "Machine":
        """Minimize the squared hinge loss in the landmarks' span (Williams and Seeger, 2001) using Newton's method."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            compute_kernel_matrix(landmarks, landmarks)
        )
        whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
        features = np.ones((len(strings), whitening.shape[1] + 1))
        np.matmul(
            compute_kernel_matrix(strings, landmarks), whitening, out=features[:, :-1]
        )
        features *= labels[:, None]

        def loss(weights: np.ndarray) -> float:
            return (
                weights @ weights + costs @ np.maximum(1 - features @ weights, 0) ** 2
            )

        weights = np.zeros(features.shape[1])
        for _ in range(NEWTON_STEPS):
            is_support = features @ weights < 1
            scaled_support = features[is_support]
            scaled_support *= np.sqrt(costs[is_support, None])
            newton_weights = np.linalg.solve(
                scaled_support.T @ scaled_support + np.eye(len(weights)),
                (costs * is_support) @ features,
            )
            prev_weights, weights = weights, min(
                (
                    weights + (newton_weights - weights) / 2**halvings
                    for halvings in range(5)
                ),
                key=loss,
            )
            if loss(weights) > 0.995 * loss(prev_weights):
                break
        return cls(landmarks, whitening @ weights[:-1], float(weights[-1]))

    def margins(self, strings: Sequence[str]) -> np.ndarray:
        """Return each string's signed margin relative to the separating hyperplane."""
        margins = np.empty(len(strings))
        for rows, batch in iter_string_batches(strings):
            scores_by_offset = {}
            for pattern, weight in PATTERN_WEIGHTS.items():
                scores_by_offset[pattern[-1]] = scores_by_offset.get(
                    pattern[-1], 0
                ) + weight * self.weights.take(batch.slots(pattern))
            position_scores = sum(
                scores * (batch.room > last_offset)
                for last_offset, scores in scores_by_offset.items()
            )
            margins[rows] = (
                np.bincount(batch.owners, position_scores) * batch.scales + self.bias
            )
        return margins
