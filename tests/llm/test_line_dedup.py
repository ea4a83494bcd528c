"""Tests for line deduplication against a brute-force comparison of each line with every earlier line."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    replace_random_words,
    create_test_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
    words,
)
from wardsight.llm import line_dedup, queries


def brute_force_line_dedup(rows, percent=80):
    """Deduplicate lines by Jaccard similarity to all earlier lines, counting shared words with an inverted index."""
    inverted_index = defaultdict(list)
    set_sizes = np.zeros(0, int)
    results = {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            word_set = set(words(line.lower()))
            overlaps = np.zeros_like(set_sizes)
            for word in word_set:
                overlaps[inverted_index[word]] += 1
                inverted_index[word].append(len(set_sizes))
            if not (
                word_set
                and (
                    100 * overlaps >= percent * (set_sizes + len(word_set) - overlaps)
                ).any()
            ):
                kept_lines.append(line)
            set_sizes = np.append(set_sizes, len(word_set))
        results[doc_id] = text and "\n".join(kept_lines), len(lines) - len(kept_lines)
    return Counter((doc_id, *results[doc_id]) for doc_id, _ in rows)


@pytest.mark.parametrize("percent", [80, 55])
def test_removed_lines_match_brute_force(spark, percent):
    rng = random.Random(percent)
    originals = [
        random_text(rng, size) for size in (*range(1, 40), 64, 90, 110, 130, 200, 400)
    ]
    lines = [
        replace_random_words(rng, line, rng.randrange(2 + line.count(" ") // 6))
        for line in originals
        for _ in range(8)
    ]
    lines += [
        " ".join(line.split()[: len(line.split()) * 5 // 6]) for line in originals
    ]
    lines += [
        replace_random_words(
            rng, "all rights are reserved by the owner of this very site", 1 + n % 2
        )
        for n in range(3000)
    ]
    lines += [
        f"page footer shown to every visitor of ours at time t{n}" for n in range(2500)
    ]
    lines += ["a b c d", "E d\tc b a", "p q r", "p q r s", "", "  ", *["Home"] * 50]
    rng.shuffle(lines)
    rows = [*((n, "\n".join(lines[n::300])) for n in range(300)), *edge_case_rows(1000)]
    docs = create_test_df(spark, rows)
    deduped_df = line_dedup.remove_similar_lines(docs, percent, count_as="removed")
    assert deduped_df.columns == [*docs.columns, "removed"]
    actual = Counter(
        map(tuple, deduped_df.select("doc_id", "text", "removed").collect())
    )
    assert actual == brute_force_line_dedup(rows, percent)


def test_removed_lines_match_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_line_dedup(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert (
        Counter(map(tuple, queries.deduplicated_lines(spark, sample_dir).collect()))
        == expected
    )


def test_removes_duplicate_and_reordered_lines_with_broadcast_disabled(splitting_spark):
    rows = [
        (3, "a b c\n \nc b a a"),
        (1, "x y\n \nA b c"),
        (1, "x y\n \nA b c"),
        (2, "x y\nx y z"),
        (4, None),
    ]
    deduped_df = line_dedup.remove_similar_lines(
        create_test_df(splitting_spark, rows), count_as="removed"
    )
    assert Counter(
        map(tuple, deduped_df.select("doc_id", "text", "removed").collect())
    ) == brute_force_line_dedup(rows)


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.remove_similar_lines(create_test_df(spark, [])).collect() == []


def test_rejects_similarity_threshold_below_50_percent(spark):
    with pytest.raises(ValueError, match="from 50 to 100"):
        line_dedup.find_similar_lines(create_test_df(spark, []), 49)
