"""DataFrame helpers and column expressions shared by the corpus operators."""

import operator
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight import runtime
from wardsight.llm.batches import BATCH_BYTES
from wardsight.sources.filesystem import ManagedDirectory

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_MATERIALIZE_CONF = {
    # Delete each query's shuffle files when it finishes instead of waiting for garbage collection.
    SHUFFLE_CLEANUP_SETTING: "true",
    # Limit the batch size, because each batch sent to Python is held in several off-heap copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}

_conf_lock = threading.Lock()
_active_writers: Counter[SparkSession] = Counter()
_saved_conf: dict[SparkSession, dict[str, str]] = {}


def select_texts(docs_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, partitioned for expensive per-row processing."""
    return runtime.spread(docs_df).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_columns
    )


def split_words(text: Column, lower_case: bool = False) -> Column:
    """Split a text column into an array of words."""
    return F.array_remove(split_on_whitespace(text, lower_case), "")


def split_on_whitespace(text: Column, lower_case: bool = False) -> Column:
    """Split a text column on whitespace, keeping empty strings. Only texts with rare whitespace use the slow regex."""
    needs_regex = reduce(operator.or_, (text.contains(char) for char in "\t\v\f\r"))
    normalized = F.when(needs_regex, F.regexp_replace(text, r"[\x09-\x0D]", " "))
    normalized = normalized.when(
        text.contains("\n"), F.replace(text, F.lit("\n"), F.lit(" "))
    ).otherwise(text)
    return F.split(F.lower(normalized) if lower_case else normalized, " ")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row regardless of where the optimizer moves it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


@contextmanager
def _materialize_conf(spark: SparkSession) -> Iterator[None]:
    """Apply settings that reduce disk and memory use, restoring the originals when the session's last writer exits."""
    with _conf_lock:
        if not _active_writers[spark]:
            _saved_conf[spark] = {
                name: spark.conf.get(name) for name in _MATERIALIZE_CONF
            }
            for name, value in _MATERIALIZE_CONF.items():
                spark.conf.set(name, value)
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                for name, value in _saved_conf.pop(spark).items():
                    spark.conf.set(name, value)
                del _active_writers[spark]


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``frame`` to shared storage so that it survives executor loss, and clean up its shuffle files."""
    with _materialize_conf(frame.sparkSession):
        return runtime.stage(frame, partition_by)


@contextmanager
def stored_briefly(frame: DataFrame, options: dict[str, str]) -> Iterator[DataFrame]:
    """Like `materialize`, but write a large temporary table with Parquet ``options`` and delete it on exit."""
    spark = frame.sparkSession
    temp_dir = ManagedDirectory(spark, runtime.new_scratch_path(spark, "brief"))
    try:
        with _materialize_conf(spark):
            frame.write.options(**options).parquet(temp_dir.path, mode="append")
        yield spark.read.schema(frame.schema).parquet(temp_dir.path)
    finally:
        temp_dir.remove()


def lookup(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of numeric and string columns if its measured size allows."""
    return F.broadcast(df) if runtime.can_broadcast(df) else df


def filter_by_ids(
    docs_df: DataFrame, ids_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows of ``docs_df`` whose ``doc_id`` is in the single-column ``ids_df``; 'left_anti' drops them."""
    lookup_df = lookup(materialize(ids_df.toDF("doc_id").distinct()))
    return docs_df.join(lookup_df, docs_df["doc_id"] == lookup_df["doc_id"], how)


def top_k_by_count(df: DataFrame, key_col: str, count_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows of a materialized table by descending count, breaking ties by ascending key.

    A histogram of the counts gives the minimum qualifying count, so most other rows are filtered out before the sort.
    """
    min_count, remaining = 0, k
    for min_count, num_rows in (
        df.groupBy(count_col)
        .agg(F.count("*"))
        .orderBy(F.desc(count_col))
        .limit(k)
        .collect()
    ):
        if (remaining := remaining - num_rows) <= 0:
            break
    return (
        df.filter(F.col(count_col) >= min_count)
        .orderBy(F.desc(count_col), key_col)
        .limit(k)
    )
