"""Predefined queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight.llm import (
    language_id,
    language_model,
    line_dedup,
    near_duplicates,
    neighbours,
    packing,
    quality,
    sentence_pieces,
    toxicity,
)
from wardsight.llm.chunks import get_tokenizer_path
from wardsight.llm.odd_sketch import Sketcher
from wardsight.sources import filesystem

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"
EOS_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to the held-out fold. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and cosine similarity, training on three quarters of the documents."""
    docs = table(spark, data_dir, "documents")
    is_held_out = held_out(4, 2)
    predictions = language_id.identify_languages(
        docs, language_id.fit(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out,
        F.col("nearest").alias("lang_pred"),
        F.col("cosine").alias("score"),
        "rejected",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    base_rule_names = F.lit([rule.name for rule in quality.BASE_RULES])
    return quality.assess_quality(table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        *("kept", "failed_rules"),
    )


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with SHA-256 digests of the token ids and the decoded text."""
    model_path = get_tokenizer_path(SENTENCEPIECE_MODEL)
    decoded = sentence_pieces.decode(
        sentence_pieces.encode(table(spark, data_dir, "documents"), model_path),
        model_path,
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using word bigrams and a Jaccard threshold of 0.8."""
    return near_duplicates.find_duplicate_groups(
        table(spark, data_dir, "documents"), Sketcher(shingle_words=2)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under neural and unigram models trained on six sevenths of the corpus."""
    is_held_out = held_out(7, 2)
    scored = language_model.score(table(spark, data_dir, "documents"), ~is_held_out)
    return scored.select("doc_id", is_held_out, *scored.columns[1:])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 1,024-token sequences, with a checksum of its token ids."""
    packed = packing.pack(
        table(spark, data_dir, "documents"), get_tokenizer_path(BYTE_PAIR_MODEL), EOS_ID
    )
    return packed.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score from a model trained on four fifths of the labels."""
    docs = table(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    scored = toxicity.score(
        docs, toxicity.fit(docs, table(spark, data_dir, "labels").filter(~is_held_out))
    )
    return scored.select(
        "doc_id", is_held_out, "score", F.col("toxic").cast("int").alias("predicted")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near duplicates of earlier lines removed, and the number of lines removed."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_similar_lines(docs, count_as="n_removed_lines")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours among all embeddings for each embedding whose id is divisible by 100."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0")
    )
