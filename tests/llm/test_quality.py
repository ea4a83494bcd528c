"""Tests for quality counts against a plain Python reference, and for quality rules on synthetic low-quality text."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    create_test_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.support import get_physical_plan
from wardsight.llm import quality, queries

GOOD_TEXT = "The ferry left at dawn, and the gulls followed it across the bay to the northern islands."


def expected_base_counts(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    texts = [
        random_text(rng, size, 4).replace("w3 ", rng.choice(["\n", "#\n \n", "<😀> "]))
        for size in range(80)
    ]
    rows = [
        *enumerate([*texts, "a a a a a", "a a a a a a", "a b c d e x A b c d e"]),
        *edge_case_rows(100),
    ]
    result_df = quality.assess_quality(create_test_df(spark, rows))
    result_df = result_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (doc_id, *expected_base_counts(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_its_violating_text(spark):
    words = [
        f"{a}{b}ish"
        for a in "bcdfghjk"
        for b in ("a", "e", "i", "o", "u", "oo", "ee", "ai")
    ]
    violations = {
        "too_short": "The end.",
        "repeated_words": f"{GOOD_TEXT} {GOOD_TEXT}",
        "word_length": " ".join(word * 4 for word in words[:20]),
        "symbols": GOOD_TEXT.replace(" ", " | "),
        "shouting": GOOD_TEXT.upper().replace("E", "É"),
        "digits": " ".join(str(10**5 + n) for n in range(20)),
        "few_stop_words": " ".join(words),
        "duplicate_lines": "".join(f"{word}\nLike\nShare\n" for word in words[:12]),
        "bullet_lines": "\n".join(f"- the {word}" for word in words[:8]),
        "ellipsis_lines": "\n".join(f"the {word}..." for word in words[:8]),
    }
    assert list(violations) == [rule.name for rule in quality.RULES]
    docs = create_test_df(spark, enumerate([*violations.values(), None, GOOD_TEXT]))
    results = quality.assess_quality(docs).orderBy("doc_id").collect()
    assert [row.failed_rules for row in results] == [
        *([name] for name in violations),
        ["too_short"],
        [],
    ]
    assert [row.kept for row in results] == [False] * (len(violations) + 1) + [True]
    assert (
        quality.filter_by_quality(docs).collect()
        == docs.filter(docs.text == GOOD_TEXT).collect()
    )


def test_thresholds_are_inclusive(spark):
    rules = [quality.Rule("symbols", "symbols_per_word", least=0.2, most=0.2)]
    filtered_df = quality.filter_by_quality(
        create_test_df(spark, enumerate(["a b c d #", "a b c #", "a b c d e #", ""])),
        rules,
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 3]


def test_rule_rejects_unknown_metric():
    with pytest.raises(ValueError, match="measures are"):
        quality.Rule("typo", "wrods", least=1)


def test_results_match_sample_labels_without_udfs_or_aggregation(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Generate", "HashAggregate", "Join")
    )
    predictions = {
        row.doc_id: row.kept for row in result_df.collect() if not row.base_failed
    }
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    is_correct = [
        predictions[doc_id] == label
        for doc_id, label in labels
        if doc_id in predictions
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_empty_input_returns_no_rows(spark):
    assert quality.assess_quality(create_test_df(spark, [])).collect() == []
