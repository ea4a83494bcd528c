"""Toxicity classification with a subsequence-kernel SVM that is robust to spaced-out and padded spellings.

Each labelled sentence or longer text is a bag of *spans*: its words with non-letters removed, the word parts between
those non-letters, and its runs of spaced-out letters. As in multiple-instance learning, a clean text has no offensive
span and a toxic one has at least one, so a text is classified by its highest-scoring spans (Andrews, Tsochantaridis
and Hofmann, 2002).
"""

import pickle
import random
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardsight import runtime
from wardsight.llm.batches import (
    Words,
    split_batches,
    map_batches,
    segment_positions,
    release_memory,
    use_system_memory_pool,
)
from wardsight.llm.frames import select_texts
from wardsight.llm.string_kernel import Machine, StringBatch

MIN_SPACED_LETTERS = 3
TRAINING_ROUNDS = 3
WITNESSES_PER_TEXT = 3
COMPETING_SPAN_FACTOR = 4
MAX_WITNESSES = 1000
LANDMARKS_PER_CLASS = 400
NEGATIVES_PER_ROUND = 1500
OBFUSCATIONS_PER_SPAN = 3
SVM_COST = 10.0

# Witness (positive span) selection: initially by the purity and log-likelihood ratio of the span or its substrings
# of these lengths, and in later rounds by SVM margin.
SUBSTRING_LENGTHS = (4, 5, 6)
MIN_PURITY = 0.85
STRONG_EVIDENCE_THRESHOLD = 12.0
WITNESS_MARGIN = -0.5

# The prior is max pooling: the second-highest margin only gets weight if the labels support it.
PRIOR_POOLING_WEIGHTS = np.array([4.0, 0.0, 0.0])
PRIOR_STRENGTH = 5.0


@dataclass(frozen=True)
class _Bags:
    """The distinct ``spans`` of ``count`` texts, with each occurrence's text (``owners``) and span (``codes``) index."""

    count: int
    spans: list[str]
    owners: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Bags":
        words = Words.of(texts.cast(pa.string()))
        text_indices = words.owners
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.distinct), r"\PL+", " "
        )
        parts = pc.split_pattern(pc.ascii_trim_whitespace(normalized), " ")
        stripped_words = pc.binary_join(parts, "")

        multipart_indices = np.flatnonzero(
            (pc.list_value_length(parts).to_numpy() > 1)[words.codes]
        )
        subwords = parts.take(words.codes[multipart_indices])
        single_letter_indices = np.flatnonzero(
            (pc.utf8_length(stripped_words).to_numpy() == 1)[words.codes]
        )
        run_offsets = np.flatnonzero(
            np.diff(
                single_letter_indices + text_indices[single_letter_indices],
                prepend=-2,
                append=-2,
            )
            != 1
        )[: len(single_letter_indices) + 1]
        is_run = np.diff(run_offsets) >= MIN_SPACED_LETTERS
        runs = pc.binary_join(
            pa.ListArray.from_arrays(
                run_offsets, stripped_words.take(words.codes[single_letter_indices])
            ).filter(is_run),
            "",
        )

        encoded = pa.concat_arrays(
            [stripped_words, subwords.flatten(), runs]
        ).dictionary_encode()
        word_codes, extra_codes = np.split(
            encoded.indices.to_numpy(), [len(stripped_words)]
        )
        extra_text_indices = (
            text_indices[multipart_indices].repeat(pc.list_value_length(subwords)),
            text_indices[single_letter_indices[run_offsets[:-1][is_run]]],
        )
        occurrences = np.concatenate(
            [text_indices, *extra_text_indices]
        ), np.concatenate([word_codes[words.codes], extra_codes])
        return cls(
            len(texts),
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            *occurrences
        )

    def memberships(self) -> tuple[np.ndarray, np.ndarray]:
        """Return ``owners`` and ``codes`` with duplicate (text, span) pairs removed."""
        keys = self.owners.astype(np.int64) << 32 | self.codes
        keys.sort()
        keys = keys[np.diff(keys, prepend=-1) != 0]
        return (keys >> 32).astype(np.int32), keys.astype(np.int32)

    def worst_two(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's top two margins over its span occurrences, clipped to [-1, 1], and an intercept of 1."""
        above_floor = np.flatnonzero((margins > -1)[self.codes])
        text_indices = self.owners[above_floor]
        clipped_margins = np.minimum(margins[self.codes[above_floor]], 1)
        first, second = np.full((2, self.count), -1.0)
        np.maximum.at(first, text_indices, clipped_margins)
        is_max = clipped_margins == first[text_indices]
        np.maximum.at(second, text_indices[~is_max], clipped_margins[~is_max])
        is_tied = np.bincount(text_indices[is_max], minlength=self.count) > 1
        return np.column_stack(
            [first, np.where(is_tied, first, second), np.ones(self.count)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A span-level SVM, and the logistic regression weights that map a text's top two margins to a probability."""

    machine: Machine
    pooling: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        bags = _Bags.of(texts)
        return _sigmoid(bags.worst_two(self.machine.margins(bags.spans)) @ self.pooling)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 3000,
    sample_bytes: int = 2**23,
) -> ToxicityModel:
    """Train a model on the texts labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``); other labels are ignored.

    Sampling is hash-based, and limited per class to ``sample_rows`` whole texts and ``sample_bytes`` plus one text.
    Texts are deduplicated, and an id with conflicting labels is treated as toxic. If either class is missing, the
    model classifies every text as clean.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    clean_labels, toxic_labels = (
        valid_labels.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"))
        for label in (0, 1)
    )
    sampled_labels = F.broadcast(
        clean_labels.limit(sample_rows).union(toxic_labels.limit(sample_rows))
    )
    examples = (
        docs.select("doc_id", "text")
        .dropna()
        .join(sampled_labels, "doc_id")
        .groupBy("text")
    )
    examples = examples.agg(F.max("toxic").alias("toxic"))
    preceding_rows = (
        Window.partitionBy("toxic")
        .orderBy(F.xxhash64("text"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_limits = (F.count("*").over(preceding_rows) < sample_rows) & (
        F.sum(F.octet_length("text")).over(preceding_rows) < sample_bytes
    )
    sample = examples.withColumn("fits", within_limits).filter("fits IS NOT FALSE")

    def train_on_executor(table: pa.Table) -> pa.Table:
        use_system_memory_pool()
        table = table.sort_by("text")
        model = train(table["text"].combine_chunks(), table["toxic"].to_numpy() == 1)
        release_memory()
        return pa.table({"model": [pickle.dumps(model)]})

    model_rows = (
        sample.groupBy().applyInArrow(train_on_executor, "model binary").collect()
    )
    return pickle.loads(model_rows[0].model) if model_rows else _build_default_model()


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and a ``toxic`` flag for scores of at least 0.5.

    A text that is null or has no letters gets the same score as a fully clean one. Duplicate rows and null ids are
    preserved, and empty input gives empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}

    return map_batches(
        select_texts(docs), score_batches, "doc_id long, score double"
    ).withColumn("toxic", F.col("score") >= 0.5)


def filter_non_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that `score` does not flag as toxic, keeping all columns."""
    runtime.ship_package(docs.sparkSession)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.filter(model.scores(batch["text"]) < 0.5)

    return docs.mapInArrow(filter_batches, docs.schema)


def train(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    """Train a model by alternating between fitting the SVM and selecting its training spans.

    The positive spans, or *witnesses*, are seeded by log-likelihood ratio, extended each round with every toxic
    text's highest-margin candidate, and augmented with obfuscated copies. The negative spans are seeded with the
    most frequent spans in clean texts and extended by hard negative mining.
    """
    if is_toxic.all() or not is_toxic.any():
        return _build_default_model()
    bags, rng = _Bags.of(texts), random.Random(0)
    spans = np.array(bags.spans, object)
    release_memory()
    text_indices, codes = bags.memberships()
    toxic_counts, clean_counts = (
        np.bincount(codes[is_toxic[text_indices] == label], minlength=len(spans))
        for label in (True, False)
    )
    llr_scores = _compute_log_likelihood_ratios(bags.spans, toxic_counts, clean_counts)
    is_candidate_span = (toxic_counts > 2 * clean_counts) & (spans != "")
    candidate_mask = is_toxic[text_indices] & is_candidate_span[codes]
    negative_pool = np.flatnonzero(~is_candidate_span & (clean_counts > 0))

    def select_witnesses(
        scores: np.ndarray, max_per_text: int, threshold: float
    ) -> np.ndarray:
        """Select each toxic text's top-scoring candidate spans, dropping any that score far below its best."""
        ranked = codes[candidate_mask][
            np.lexsort((-scores[codes[candidate_mask]], text_indices[candidate_mask]))
        ]
        ranks = segment_positions(np.bincount(text_indices[candidate_mask]))
        is_near_best = (
            COMPETING_SPAN_FACTOR * scores[ranked]
            >= scores[ranked[np.arange(len(ranked)) - ranks]]
        )
        selected = ranked[
            ((ranks == 0) | is_near_best & (ranks < max_per_text))
            & (scores[ranked] > threshold)
        ]
        return _select_top_k(np.unique(selected), toxic_counts, MAX_WITNESSES)

    witnesses = select_witnesses(
        llr_scores,
        WITNESSES_PER_TEXT,
        min(STRONG_EVIDENCE_THRESHOLD, llr_scores.max(initial=0) / 2),
    )
    negatives, margins = (
        _select_top_k(negative_pool, clean_counts, NEGATIVES_PER_ROUND),
        clean_counts,
    )
    if not (len(witnesses) and len(negatives)):
        return _build_default_model()
    for _ in range(TRAINING_ROUNDS):
        obfuscated = [
            _obfuscate_span(span, rng)
            for span in spans[witnesses]
            for _ in range(OBFUSCATIONS_PER_SPAN)
        ]
        training_spans = [*spans[witnesses], *obfuscated, *spans[negatives]]
        labels = np.repeat(
            [1, -1], [len(training_spans) - len(negatives), len(negatives)]
        )
        witness_weights = np.sqrt(toxic_counts[witnesses])
        sample_weights = np.concatenate(
            [
                witness_weights,
                witness_weights.repeat(OBFUSCATIONS_PER_SPAN) / OBFUSCATIONS_PER_SPAN,
                np.sqrt(clean_counts[negatives]),
            ]
        )
        landmarks = [
            _select_top_k(*codes_and_scores, LANDMARKS_PER_CLASS)
            for codes_and_scores in ((witnesses, toxic_counts), (negatives, margins))
        ]
        svm = Machine.fit(
            training_spans,
            labels,
            SVM_COST * sample_weights,
            spans[np.concatenate(landmarks)].tolist(),
        )
        margins = svm.margins(bags.spans)
        witnesses = np.union1d(witnesses, select_witnesses(margins, 1, WITNESS_MARGIN))
        negatives = np.union1d(
            negatives, _select_top_k(negative_pool, margins, NEGATIVES_PER_ROUND)
        )
    return ToxicityModel(svm, _calibrate(bags.worst_two(margins), is_toxic))


def _build_default_model() -> ToxicityModel:
    return ToxicityModel(Machine([""], np.zeros(1), bias=-1.0), PRIOR_POOLING_WEIGHTS)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior centered on `PRIOR_POOLING_WEIGHTS`.

    Updates use a fixed upper bound on the Hessian, so they cannot overshoot.
    """
    weights = PRIOR_POOLING_WEIGHTS
    inverse_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + PRIOR_STRENGTH * np.eye(3)
    )
    for _ in range(300):
        errors = _sigmoid(features @ weights) - is_toxic
        weights = weights - inverse_hessian_bound @ (
            errors @ features + PRIOR_STRENGTH * (weights - PRIOR_POOLING_WEIGHTS)
        )
    return weights


def _select_top_k(codes: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return codes[np.argsort(-scores[codes], kind="stable")[:k]]


def _obfuscate_span(span: str, rng: random.Random) -> str:
    """Return the span with one letter doubled or a random letter inserted."""
    index = rng.randrange(len(span))
    return (
        span[: index + 1]
        + rng.choice([span[index], rng.choice(string.ascii_lowercase)])
        + span[index + 1 :]
    )


def _compute_log_likelihood_ratios(
    spans: list[str], toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Score each span's association with toxic texts as the highest log-likelihood ratio of it or its substrings."""
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)

    def compute_llr(n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
        purity = ((n_toxic + 1e-9) / (n_toxic + n_clean + 2e-9)).clip(1e-9, 1 - 1e-9)
        ratios = n_toxic * np.log(purity / base_rate) + n_clean * np.log(
            (1 - purity) / (1 - base_rate)
        )
        return np.where(purity >= MIN_PURITY, ratios, 0)

    llr_scores = compute_llr(toxic_counts, clean_counts)
    batch = StringBatch(spans)
    for length in SUBSTRING_LENGTHS:
        in_bounds = batch.room >= length
        span_indices = batch.owners[in_bounds]
        substring_codes = (
            pa.array(batch.hashes(tuple(range(length)))[in_bounds])
            .dictionary_encode()
            .indices.to_numpy()
        )
        n_toxic, n_clean = (
            np.bincount(substring_codes, counts[span_indices])
            for counts in (toxic_counts, clean_counts)
        )
        # Exclude each substring's top contributing span: counts from a single span are no evidence about the others.
        max_span_counts = np.zeros(len(n_toxic), toxic_counts.dtype)
        np.maximum.at(max_span_counts, substring_codes, toxic_counts[span_indices])
        np.maximum.at(
            llr_scores,
            span_indices,
            compute_llr(n_toxic - max_span_counts, n_clean)[substring_codes],
        )
        release_memory()
    return llr_scores
