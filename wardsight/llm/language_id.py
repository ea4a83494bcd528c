"""Nearest-centroid language identification over TF-IDF character n-grams, with several centroids per language."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardsight.llm.batches import map_batches
from wardsight.llm.frames import lookup, materialize, select_texts

UNDETERMINED = "und"
FEATURE_BITS = 14
NUM_FEATURES = 2**FEATURE_BITS
MAX_NGRAM_LENGTH = 3
KMEANS_ITERATIONS = 8
_LETTER_PATTERN = regex.compile(r"\p{L}")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length ``centroids`` (feature, centroid), each with its language and maximum accepted cosine distance."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: list[float]

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, its cosine similarity, and whether the text is outside its radius."""
        if not (self.languages and text and _LETTER_PATTERN.search(text)):
            return UNDETERMINED, 0.0, True
        features, weights = _tfidf_vector(text, self.idf)
        similarities = weights @ self.centroids.take(features, axis=0)
        best_index = int(similarities.argmax())
        similarity = min(float(similarities[best_index]), 1.0)
        return (
            self.languages[best_index],
            similarity,
            1 - similarity > self.radii[best_index],
        )


def fit(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    tolerance: float = 0.5,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters.

    Document frequencies are computed over all remaining rows. Centroids come from spherical k-means on a hash-based
    sample of at most ``sample_per_language`` full texts per language. A centroid rejects texts whose cosine
    similarity is below ``tolerance`` times the 5th percentile similarity of its language's sample.
    """
    valid_df = select_texts(labelled_df, "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = _inverse_document_frequencies(valid_df)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        texts = sorted(set(sample["text"].to_pylist()))
        vectors = np.zeros((len(texts), NUM_FEATURES), np.float32)
        for vector, text in zip(vectors, texts, strict=True):
            features, weights = _tfidf_vector(text, idf)
            vector[features] = weights
        centroids = _spherical_kmeans(vectors, centroids_per_language)
        radius = 1 - tolerance * float(
            np.quantile((vectors @ centroids.T).max(axis=1), 0.05)
        )
        rows = [
            {"lang": sample["lang"][0].as_py(), "radius": radius, "centroid": row}
            for row in centroids
        ]
        return pa.Table.from_pylist(rows)

    sample_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "text"))
    )
    sample_df = (
        _downsample_by_language(valid_df, sample_per_language)
        .withColumn("draw", sample_rank)
        .filter(F.col("draw") <= sample_per_language)
    )
    centroids_df = sample_df.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, radius double, centroid array<float>"
    )
    rows = sorted(centroids_df.collect())
    centroids = np.array([row.centroid for row in rows], np.float32).reshape(
        -1, NUM_FEATURES
    )
    return LanguageModel(
        idf,
        centroids.T.copy(),
        [row.lang for row in rows],
        [row.radius for row in rows],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the ``nearest`` language, its ``cosine`` similarity, ``rejected`` and ``lang`` for each row.

    ``lang`` is the nearest language, or 'und' if the text is rejected as too distant. If the text is null or has no
    letters, or the model has no centroids, both language columns are 'und' and the cosine is 0. Ties are broken by
    language name. Duplicate rows and rows with null ids each get a result. Empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            nearest, cosine, rejected = zip(
                *map(broadcast_model.value.nearest, batch["text"].to_pylist()),
                strict=True,
            )
            yield {
                "doc_id": batch["doc_id"],
                "nearest": nearest,
                "cosine": cosine,
                "rejected": rejected,
            }

    predictions_df = map_batches(
        select_texts(docs),
        classify,
        "doc_id long, nearest string, cosine double, rejected boolean",
    )
    return predictions_df.withColumn(
        "lang", F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("nearest"))
    )


def _downsample_by_language(df: DataFrame, sample_size: int) -> DataFrame:
    """Keep about twice ``sample_size`` rows per language, to bound the shuffle needed for the final sample."""
    counts_df = df.groupBy("lang").count()
    hash_bucket = F.pmod(F.xxhash64("text", "doc_id"), F.col("count"))
    return (
        df.join(lookup(materialize(counts_df)), "lang")
        .filter(hash_bucket < 2 * sample_size)
        .drop("count")
    )


def _ngram_counts(text: str) -> np.ndarray:
    """Count the hashed character n-grams of the lower-cased text."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ code_points[length:]) * _HASH_MULTIPLIER)
    return np.bincount(
        np.concatenate(hashes) >> (32 - FEATURE_BITS), minlength=NUM_FEATURES
    )


def _tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's nonzero feature indices and L2-normalized TF-IDF weights, using sublinear term frequency."""
    counts = _ngram_counts(text)
    features = np.flatnonzero(counts > 0)
    weights = (1 + np.log(counts[features], dtype=np.float32)) * idf[features]
    return features, weights / np.sqrt(weights @ weights)


def _inverse_document_frequencies(df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF. Each task emits one count per feature, plus its document count as an extra feature."""

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        doc_counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_counts[-1] += batch.num_rows
            for text in batch["text"].to_pylist():
                doc_counts[np.flatnonzero(_ngram_counts(text) > 0)] += 1
        yield {
            "feature": np.flatnonzero(doc_counts),
            "texts": doc_counts[doc_counts > 0],
        }

    totals = np.zeros(NUM_FEATURES + 1)
    partial_counts_df = map_batches(
        df.select("text"), count_doc_frequencies, "feature long, texts long"
    )
    for feature, doc_count in (
        partial_counts_df.groupBy("feature").sum("texts").collect()
    ):
        totals[feature] = doc_count
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _spherical_kmeans(vectors: np.ndarray, k: int) -> np.ndarray:
    """Cluster unit vectors and return at most ``k`` unit-length centroids. Empty clusters are dropped."""
    centroids = vectors[np.random.default_rng(0).permutation(len(vectors))[:k]]
    for _ in range(KMEANS_ITERATIONS):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        sums = (np.unique(assignments)[:, None] == assignments).astype(
            np.float32
        ) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids
