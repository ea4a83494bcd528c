"""Remove near-duplicate lines with an exact set-similarity join written in built-in Spark expressions.

Each line is treated as the set of its lower-cased words. When words are ordered globally, rarest first, two similar
lines must share a word near the start of both (Xiao, Wang, Lin and Yu, 2008), so only those *prefixes* are joined.
Length, position and bitmap filters run inside the join and produce no false negatives. The remaining candidate
pairs are verified against the actual words.

Texts are tokenized once, and exact duplicates are removed before the join. To limit skew from hot keys (prefix
words shared by very many lines), each line with such a key is first compared with its predecessor under that key.
A line that matches an earlier one is marked ``settled`` (a confirmed duplicate), and settled lines are not joined
with each other.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsight import runtime
from wardsight.llm.frames import (
    bind_once,
    lookup,
    split_on_whitespace,
    materialize,
    stored_briefly,
    select_texts,
    split_words,
)

# Number of hash slots for word counts. Collisions inflate frequencies, which costs time but never loses a match.
FREQUENCY_SLOTS = 2**20
PAGE_BITS = 16
FREQUENCY_PAGES = FREQUENCY_SLOTS >> PAGE_BITS
LEVELS_PER_DOUBLING = 3

# A word's sort key packs its frequency level (0 to 127) above this many bits of its hash.
HASH_BITS = 56

# A prefix word is a hot key once this many lines share it, which requires a sort key of at least the threshold.
HOT_KEY_MIN_LINES = 2**7
HOT_KEY_THRESHOLD = (7 * LEVELS_PER_DOUBLING) << HASH_BITS

# Words at or above this sort key can have so many settled lines that those lines get a separate join key.
VERY_HOT_KEY_THRESHOLD = (11 * LEVELS_PER_DOUBLING) << HASH_BITS

# Lines with this many words would saturate a 64-bit bitmap, so they get three more, each for a quarter of the words.
LONG_LINE_WORDS = 72
EXTRA_BITMAP_COLUMNS = ("bits_1", "bits_2", "bits_3")

# Prefix words are split across this many sequential join rounds, so only one round is shuffled at a time.
JOIN_ROUNDS = 2

# Word hashes have too high a cardinality for Parquet dictionary encoding and statistics to be worth their cost.
_PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
_DIGEST_COLUMNS = ["digest", "check_digest"]
_FILTER_COLUMNS = ["n", "bits", *EXTRA_BITMAP_COLUMNS]


@dataclass(frozen=True)
class _JaccardThreshold:
    """Filters for a Jaccard threshold of ``percent``. ``rest`` is a line's suffix length, including the given word."""

    percent: int

    def probes(self, n: Column, suffix_length: Column) -> Column:
        """Check whether a word is in the probing prefix, i.e. can be the first word shared with a matching line."""
        return 100 * suffix_length >= self.percent * n

    def suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two lines that share ``overlap`` words meet the threshold."""
        return (100 + self.percent) * overlap >= self.percent * total_size

    def may_match(
        self, left: Column | dict[str, Column], right: Column | dict[str, Column]
    ) -> Column:
        """Apply the length, position and bitmap filters to two postings, assumed to be the first shared word."""
        total_size = left["n"] + right["n"]
        full_xor, *quarter_xors = (
            left[name].bitwiseXOR(right[name])
            for name in ("bits", *EXTRA_BITMAP_COLUMNS)
        )
        # Each differing bit implies a word in only one line. The fourth quarter is derived by XORing the other bitmaps.
        hamming_distance = sum(
            map(F.bit_count, quarter_xors),
            F.bit_count(reduce(lambda a, b: a.bitwiseXOR(b), quarter_xors, full_xor)),
        )
        return (
            self.probes(
                F.greatest(left["n"], right["n"]), F.least(left["n"], right["n"])
            )
            & self.suffices(F.least(left["rest"], right["rest"]), total_size)
            & self.suffices(total_size - F.bit_count(full_xor), 2 * total_size)
            & self.suffices(
                total_size - F.coalesce(hamming_distance, F.lit(0)), 2 * total_size
            )
        )


def find_similar_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Return the ``place`` of each line with at least ``percent`` Jaccard similarity to an earlier line.

    The earlier line may itself be a duplicate. Lines are ordered by ``place``, a struct of ``doc_id``, ``version``
    (a hash of the id and text) and the zero-based ``line_no``.
    """
    if not 50 <= percent <= 100:
        raise ValueError(
            "percent must be from 50 to 100, so that matches lie in neighbouring size classes."
        )
    threshold = _JaccardThreshold(percent)
    with stored_briefly(
        _hash_lines(_explode_lines(select_texts(docs))), _PLAIN_PARQUET_OPTIONS
    ) as hashed_lines:
        lines = hashed_lines.filter("n > 0")
        exact_duplicates = materialize(_find_exact_duplicates(lines))
        signature_fn = partial(
            _compute_signatures, levels=_frequency_levels(lines), threshold=threshold
        )
        signatures = materialize(
            _signatures_excluding(
                lines,
                exact_duplicates.selectExpr("set_id", "true AS skipped"),
                signature_fn,
            )
        )
    later_duplicates = exact_duplicates.filter("is_later").select("set_id", "place")

    hot_key_matches = _verify_pairs(
        docs, signatures, _hot_key_candidate_pairs(signatures, threshold), threshold
    )
    flagged_signatures = _left_join_lookup(
        signatures, hot_key_matches.selectExpr("set_id", "true AS settled"), ["set_id"]
    )
    pairs_by_round = [
        materialize(_prefix_join(flagged_signatures, round_index, threshold))
        for round_index in range(JOIN_ROUNDS)
    ]
    return (
        later_duplicates.union(hot_key_matches)
        .union(
            _verify_pairs(
                docs, signatures, reduce(DataFrame.union, pairs_by_round), threshold
            )
        )
        .select("place")
    )


def remove_similar_lines(
    docs: DataFrame, percent: int = 80, count_as: str | None = None
) -> DataFrame:
    """Remove the lines found by `find_similar_lines` from ``text``, optionally counting them in column ``count_as``.

    All rows and other columns are preserved. Lines are split on line feeds. Lines with no words are always kept, and
    null texts are left unchanged. Null ids sort first. Rows with the same id and text are treated as one document
    and get the same result. Empty input gives empty output.
    """
    duplicate_locations = find_similar_lines(docs, percent).select("place.*")
    line_numbers = F.concat_ws(",", F.collect_set("line_no")).alias("line_nos")
    removals = lookup(
        materialize(duplicate_locations.groupBy("doc_id", "version").agg(line_numbers))
    )
    join_condition = docs["doc_id"].eqNullSafe(removals["doc_id"]) & (
        _version_hash(docs) == removals["version"]
    )

    removed_indices = F.split(removals["line_nos"], ",").cast("array<int>")
    updated_columns = {
        "text": F.when(removed_indices.isNull(), docs["text"]).otherwise(
            _drop_lines(docs["text"], removed_indices)
        )
    }
    if count_as:
        updated_columns[count_as] = F.coalesce(
            F.array_size(removed_indices), F.lit(0)
        ).cast("long")
    columns = {name: docs[f"`{name}`"] for name in docs.columns} | updated_columns
    return docs.join(removals, join_condition, "left").select(
        *(value.alias(name) for name, value in columns.items())
    )


def _left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left join for repeated reads: broadcast the materialized ``lookup_df`` if it fits, else materialize the join."""
    if runtime.can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, "left")
    return materialize(df.join(lookup_df, join_keys, "left"))


def _signatures_excluding(
    lines: DataFrame,
    excluded: DataFrame,
    signature_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute signatures for lines not in ``excluded``. If a shuffle is needed, shuffle signatures instead of words."""
    if runtime.can_broadcast(excluded):
        return signature_fn(lines.join(F.broadcast(excluded), "set_id", "left_anti"))
    # Use a left join and filter, since the optimizer would push an anti join below the signature projection.
    return (
        signature_fn(lines)
        .join(excluded, "set_id", "left")
        .filter("skipped IS NULL")
        .drop("skipped")
    )


def _drop_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return bind_once(F.split(text, "\n"), join_remaining_lines)


def _version_hash(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"])


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Explode documents into one row per non-empty ``line``, with its location in ``place``."""
    return (
        docs.select(
            docs["doc_id"].cast("long"), _version_hash(docs).alias("version"), "text"
        )
        .select(
            "doc_id",
            "version",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter(F.col("line") != "")
        .select(F.struct("doc_id", "version", "line_no").alias("place"), "line")
    )


def _hash_lines(lines: DataFrame) -> DataFrame:
    """Give each line a ``set_id``, the ``hashes`` of its ``n`` distinct words, and a 96-bit digest of those hashes."""
    words = split_on_whitespace(F.col("line"), lower_case=True)
    hashes = F.array_remove(
        F.transform(words, lambda word: F.xxhash64(word)), F.xxhash64(F.lit(""))
    )
    return lines.select("place", F.array_distinct(hashes).alias("hashes")).select(
        *("place", "hashes"),
        F.monotonically_increasing_id().alias("set_id"),
        F.size("hashes").cast("long").alias("n"),
        F.xxhash64("hashes").alias("digest"),
        F.hash("hashes").alias("check_digest"),
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return all but the first line per digest. ``is_later`` is false for that same line in a duplicate input row."""
    duplicate_digests = materialize(
        lines.groupBy(*_DIGEST_COLUMNS)
        .count()
        .filter("count > 1")
        .select(*_DIGEST_COLUMNS)
    )
    occurrences = materialize(
        lines.select("set_id", "place", *_DIGEST_COLUMNS).join(
            lookup(duplicate_digests), _DIGEST_COLUMNS, "left_semi"
        )
    )
    earliest = F.min(F.struct("place.*", F.col("set_id").alias("first_id"))).alias(
        "earliest"
    )
    first_occurrences = materialize(
        occurrences.groupBy(*_DIGEST_COLUMNS)
        .agg(earliest)
        .select(*_DIGEST_COLUMNS, "earliest.*")
    )
    duplicates = occurrences.join(lookup(first_occurrences), _DIGEST_COLUMNS).filter(
        "set_id != first_id"
    )
    return duplicates.selectExpr(
        "set_id", "place", "place != struct(doc_id, version, line_no) AS is_later"
    )


def _hash_slot(word_hash: Column) -> tuple[Column, Column]:
    """Return the page index and offset of a word's hash slot."""
    return word_hash.bitwiseAND(FREQUENCY_PAGES - 1), F.shiftrightunsigned(
        word_hash, 64 - PAGE_BITS
    ).cast("int")


def _frequency_levels(lines: DataFrame) -> Column:
    """Build a 1 MB lookup table of the log-scaled number of lines containing each hash slot's words.

    The table is split into an array of pages because Spark would print a single binary literal in full in every
    query plan description.
    """
    page, offset = _hash_slot(F.col("word"))
    words = lines.select(F.explode("hashes").alias("word"))
    slot_counts = words.groupBy((offset * FREQUENCY_PAGES + page).alias("slot")).count()
    level = F.least(F.floor(LEVELS_PER_DOUBLING * F.log2("count")), F.lit(127))
    levels = bytearray(FREQUENCY_SLOTS)
    for level_value, _, slots in (
        slot_counts.groupBy(level, F.col("slot") % 256)
        .agg(F.collect_list("slot"))
        .collect()
    ):
        for slot in slots:
            levels[slot] = level_value
    return F.array(
        *(
            F.lit(bytes(levels[page_index::FREQUENCY_PAGES]))
            for page_index in range(FREQUENCY_PAGES)
        )
    )


def _compute_signatures(
    lines: DataFrame, levels: Column, threshold: _JaccardThreshold
) -> DataFrame:
    """Replace the word hashes from `_hash_lines` with parity bitmaps and the sort keys of each line's ``prefix``."""

    def sort_key(word_hash: Column) -> Column:
        page, offset = _hash_slot(word_hash)
        level = F.ascii(F.substring(levels[page], offset + 1, 1).cast("string")).cast(
            "long"
        )
        return F.shiftleft(level, HASH_BITS).bitwiseOR(
            F.shiftrightunsigned(word_hash, 64 - HASH_BITS)
        )

    def parity_bitmap(hashes_sql: str) -> Column:
        return F.expr(
            f"aggregate({hashes_sql}, 0L, (bits, hash) -> bits ^ shiftleft(1L, int(hash & 63)))"
        )

    quarter_bitmaps = [
        F.when(
            F.size("hashes") >= LONG_LINE_WORDS,
            parity_bitmap(f"filter(hashes, hash -> hash & 192 = {quarter_bits})"),
        ).alias(name)
        for quarter_bits, name in zip((64, 128, 192), EXTRA_BITMAP_COLUMNS, strict=True)
    ]
    # Coalesce makes the keys non-nullable, so Spark sorts them as primitives.
    sorted_keys = F.sort_array(
        F.transform("hashes", lambda word: F.coalesce(sort_key(word), F.lit(0)))
    )
    n = F.col("n")
    prefix = F.slice(
        sorted_keys, 1, (n - F.ceil(n * threshold.percent / 100) + 1).cast("int")
    )
    return lines.select(
        "set_id",
        "place",
        "n",
        parity_bitmap("hashes").alias("bits"),
        *quarter_bitmaps,
        prefix.alias("prefix"),
    )


def _build_postings(signatures: DataFrame) -> DataFrame:
    """Explode signatures into one posting per line and prefix ``word``."""
    postings = signatures.select("*", F.posexplode("prefix").alias("position", "word"))
    return postings.withColumn("rest", F.col("n") - F.col("position"))


def _filter_index_prefix(
    postings: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Keep only the shorter indexing prefix, which is sufficient for the smaller line of a pair."""
    return postings.filter(threshold.suffices(F.col("rest"), 2 * F.col("n")))


def _size_bucket(n: Column) -> Column:
    return F.floor(F.log2(n + 0.5))


def _hot_key_candidate_pairs(
    signatures: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Pair each line with its predecessor in a salted partition of a hot key, keeping pairs that pass the filters."""
    frequent_postings = _filter_index_prefix(
        _build_postings(signatures), threshold
    ).filter(F.col("word") >= HOT_KEY_THRESHOLD)
    frequent_postings = frequent_postings.withColumn(
        "crowd", F.xxhash64("word", _size_bucket(F.col("n")))
    )
    hot_keys = lookup(
        materialize(
            frequent_postings.groupBy("crowd")
            .count()
            .filter(F.col("count") >= HOT_KEY_MIN_LINES)
        )
    )
    salt = F.pmod(
        F.xxhash64("crowd", "set_id"), F.ceil(F.col("count") / HOT_KEY_MIN_LINES)
    )
    posting = F.struct("set_id", "rest", *_FILTER_COLUMNS)
    previous_posting = F.lag(posting).over(
        Window.partitionBy("crowd", salt).orderBy("place")
    )
    pairs = frequent_postings.join(hot_keys, "crowd").select(
        posting.alias("one"), previous_posting.alias("other")
    )
    return pairs.filter(threshold.may_match(F.col("one"), F.col("other"))).select(
        "one.set_id", "other.set_id"
    )


def _prefix_join(
    signatures: DataFrame, round_index: int, threshold: _JaccardThreshold
) -> DataFrame:
    """Return pairs that share a prefix word in this round, pass the filters, and could remove a line not yet settled."""
    n = F.col("n")
    is_settled = F.col("settled").isNotNull()
    is_very_hot = F.col("word") >= VERY_HOT_KEY_THRESHOLD

    def build_join_side(
        postings: DataFrame, join_keys: Column, alias: str
    ) -> DataFrame:
        doc_id = F.coalesce("place.doc_id", F.lit(-(2**63))).alias("doc_id")
        columns = [
            "set_id",
            doc_id,
            is_settled.alias("settled"),
            "rest",
            *_FILTER_COLUMNS,
        ]
        return postings.select(F.explode(join_keys).alias("key"), *columns).alias(alias)

    def build_join_keys(
        first: tuple[Column, Column], second: tuple[Column, Column]
    ) -> Column:
        """Return the word's distinct join keys for two (size bucket, settled) combinations."""
        first_key, second_key = (
            F.xxhash64("word", *key_parts) for key_parts in (first, second)
        )
        return F.when(first_key == second_key, F.array(first_key)).otherwise(
            F.array(first_key, second_key)
        )

    postings = _build_postings(signatures).filter(
        F.pmod("word", F.lit(JOIN_ROUNDS)) == round_index
    )
    size_bucket = _size_bucket(n)
    max_size_bucket = _size_bucket(F.floor(100 * n / threshold.percent))
    use_settled_key = is_very_hot & is_settled
    larger = build_join_side(
        postings,
        build_join_keys(
            (size_bucket, F.lit(False)), (size_bucket, is_very_hot & ~is_settled)
        ),
        "larger",
    )
    smaller = build_join_side(
        _filter_index_prefix(postings, threshold),
        build_join_keys(
            (size_bucket, use_settled_key), (max_size_bucket, use_settled_key)
        ),
        "smaller",
    )
    left, right = (
        {name: F.col(f"{alias}.{name}") for name in larger.columns}
        for alias in ("larger", "smaller")
    )
    is_ordered = (right["n"] < left["n"]) | (
        (right["n"] == left["n"]) & (right["set_id"] < left["set_id"])
    )
    may_remove = [
        ~later["settled"] & (later["doc_id"] >= earlier["doc_id"])
        for later, earlier in permutations((left, right))
    ]
    join_condition = (
        (left["key"] == right["key"])
        & is_ordered
        & threshold.may_match(left, right)
        & (may_remove[0] | may_remove[1])
    )
    return larger.join(smaller.hint("merge"), join_condition).select(
        left["set_id"].alias("one"), right["set_id"].alias("other")
    )


def _verify_pairs(
    docs: DataFrame,
    signatures: DataFrame,
    pairs: DataFrame,
    threshold: _JaccardThreshold,
) -> DataFrame:
    """Return the later ``set_id`` and ``place`` of each pair whose words match, re-reading only candidate lines."""
    pairs = materialize(pairs.toDF("one", "other").distinct())
    if pairs.isEmpty():
        return signatures.select("set_id", "place").limit(0)
    candidate_ids = lookup(
        pairs.select(F.explode(F.array("one", "other")).alias("set_id"))
    )
    locations = materialize(
        signatures.select("set_id", "place.*").join(
            candidate_ids, "set_id", "left_semi"
        )
    )
    versions = lookup(locations.select("version"))
    lines = _explode_lines(
        docs.join(versions, _version_hash(docs) == versions["version"], "left_semi")
    )
    candidate_lines = lines.join(
        lookup(locations), F.col("place") == F.struct("doc_id", "version", "line_no")
    )
    candidate_lines = candidate_lines.withColumn(
        "words", F.array_distinct(split_words(F.col("line"), lower_case=True))
    )
    candidate_lines = materialize(
        candidate_lines.select(
            "set_id", "place", F.size("words").cast("long"), F.concat_ws(" ", "words")
        ).distinct()
    )

    line_pairs = pairs.join(candidate_lines.toDF("one", "place", "n", "words"), "one")
    line_pairs = line_pairs.join(
        candidate_lines.toDF("other", "other_place", "other_n", "other_words"), "other"
    )
    overlap = F.size(
        F.array_intersect(F.split("words", " "), F.split("other_words", " "))
    ).cast("long")
    matches = line_pairs.filter(
        threshold.suffices(overlap, F.col("n") + F.col("other_n"))
    )
    later_line_exprs = (
        "IF(place > other_place, one, other) AS set_id",
        "greatest(place, other_place) AS place",
    )
    return materialize(matches.selectExpr(*later_line_exprs).distinct())
