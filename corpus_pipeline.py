"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``documents`` and ``labels``
tables. All but the last preserve the columns of ``docs``. See the operators' docstrings for edge-case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight.llm import line_dedup, near_duplicates, packing, quality, toxicity
from wardsight.llm.chunks import get_tokenizer_path
from wardsight.llm.frames import WORD_CHARACTER
from wardsight.llm.queries import BYTE_PAIR_MODEL, EOS_ID, table
from wardsight.runtime import new_scratch_path, scratch_scope, spread


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``. Null and empty texts are kept."""
    model = toxicity.fit(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return toxicity.filter_non_toxic(spread(docs), model)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines similar to an earlier line, drop documents left with no words, and recompute ``n_chars``."""
    deduped_df = line_dedup.remove_similar_lines(docs).filter(
        F.col("text").rlike(WORD_CHARACTER)
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group (5-word shingles, similarity threshold 0.8)."""
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each document piece with its token ids and position."""
    return packing.pack(docs, get_tokenizer_path(BYTE_PAIR_MODEL), EOS_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the `STAGES` on ``documents``, materializing each result in the shared scratch directory for the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
