"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsight import runtime

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = (
    *(
        "count",
        "draw",
        "ids",
        "is_training",
        "kept",
        "length",
        "line",
        "line_nos",
        "n",
        "node",
        "place",
        "root",
    ),
    *("row_id", "score", "task", "toxic", "vector", "verdict", "version", "word"),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  words   ",
    "Ünïcode ÄÖ straße 日本語 😀 no\u00a0break\u2003em \u0085 end\u3000 x",
    "tabs\tand\r\nline\n\nbreaks \n here\n",
    "a marker ▁ in▁the ▁▁text ▁",
    "<s> </s> <|endoftext|> a  <|endoftext|>b \x00 \ufffd it's 'll 1234567",
    "x" * 5000,
)


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text with a long-tailed word distribution: a few words are common and most are rare."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace up to ``num_edits`` randomly chosen words with new ones."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows for `EDGE_CASE_TEXTS`, plus a very long text, a duplicate row and a row with a null id."""
    rng = random.Random(first_id)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, random_text(rng, 30_000), random_text(rng, 40)], first_id
        )
    )
    return [*rows, rows[-1], (None, random_text(rng, 40))]


def create_test_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions, adding any `CONFLICTING_COLUMNS` missing from the schema."""
    df = runtime.create_local_df(spark, rows, StructType.fromDDL(schema)).repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet")).select(columns)
    return [tuple(row.values()) for row in table.to_pylist()]


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return [word.decode() for word in (text or "").encode().lower().split()]
