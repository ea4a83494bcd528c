"""Test the subsequence kernel against its definition, and toxicity scoring on held-out and obfuscated texts."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import create_test_df, edge_case_rows, read_sample_rows
from wardsight.llm import queries, string_kernel, toxicity

# Vocabulary for the synthetic test sentences.
INSULTS = ["blockhead", "nincompoop", "scoundrel", "dimwit"]
NON_TOXIC_WORDS = "you are a the block head round dim with company income friend kind garden walk today and we like".split()
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    sentences = [
        rng.choices(NON_TOXIC_WORDS, k=8) + [rng.choice(INSULTS)] * (n % 4 == 0)
        for n in range(400)
    ]
    docs = [
        *(
            (n, " ".join(rng.sample(words, len(words))) + ".")
            for n, words in enumerate(sentences)
        ),
        (500, None),
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(400)),
        (0, 0),
        (500, 1),
        (501, 1),
        (1, None),
        (None, 1),
    ]
    return toxicity.fit(
        create_test_df(spark, docs), create_test_df(spark, labels, LABELS_SCHEMA)
    )


def subsequence_weights(word):
    padded_word, weights = f"^{word}$", []
    for length in string_kernel.SUBSEQUENCE_LENGTHS:
        for indices in combinations(range(len(padded_word)), length):
            if (
                skipped_chars := indices[-1] - indices[0] + 1 - length
            ) <= string_kernel.MAX_SKIPPED_CHARS:
                weights.append(
                    (
                        "".join(padded_word[i] for i in indices),
                        string_kernel.DECAY**skipped_chars,
                    )
                )
    scale = sum(weight**2 for _, weight in weights) ** -0.5
    totals = Counter()
    for subsequence, weight in weights:
        totals[subsequence] += scale * weight
    return totals


def test_kernel_matrix_and_svm_margins_match_definition():
    words = ["dimwit", "dimxwit", "diimwit", "banana", "a", "größe"]
    vectors = [subsequence_weights(word) for word in words]
    expected = np.array(
        [
            [sum(left[key] * right[key] for key in left) for right in vectors]
            for left in vectors
        ]
    )
    np.testing.assert_allclose(
        string_kernel.compute_kernel_matrix(words, words), expected, atol=1e-12
    )
    svm = string_kernel.Machine(words, np.arange(6.0), bias=-1)
    np.testing.assert_allclose(
        svm.margins(words), expected @ np.arange(6.0) - 1, atol=1e-5
    )


def test_flags_obfuscated_insults_but_not_benign_substrings(model):
    obfuscated = [
        "SCOUNDREL!!",
        "b.l.o.c.k.h.e.a.d",
        "d i m w i t",
        "nincxompoop",
        "scouundrel",
        "you-dimwit",
    ]
    obfuscated += ["dim\u200bwit", "sc*undrel", "we walk " * 20_000 + "dimwit"]
    assert (
        model.scores(
            pa.array([f"you are the {insult} today" for insult in obfuscated])
        ).min()
        >= 0.5
    )
    benign = ["we walk round the block", "a dim head", "entirely unseen words", "a b c"]
    assert model.scores(pa.array(benign)).max() < 0.5


def test_spaced_letters_are_not_joined_across_texts(model):
    assert model.scores(pa.array(["we d i m", "w i t we"])).max() < 0.5


def test_edge_case_rows_are_non_toxic_and_keep_their_columns(spark, model):
    docs_df = create_test_df(spark, [*edge_case_rows(0), (99, "you dimwit")])
    scored_rows = toxicity.score(docs_df, model).collect()
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.toxic] == [99]
    assert Counter(toxicity.filter_non_toxic(docs_df, model).collect()) == Counter(
        docs_df.filter("NOT doc_id <=> 99").collect()
    )


def test_held_out_f1_meets_threshold(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, sample_dir).collect()
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.75
    )


def test_predicts_non_toxic_without_usable_training_data(spark):
    empty_model = toxicity.fit(
        create_test_df(spark, []), create_test_df(spark, [], LABELS_SCHEMA)
    )
    assert toxicity.score(create_test_df(spark, []), empty_model).collect() == []
    for untrained_model in (
        empty_model,
        toxicity.train(pa.array(["", " "]), np.array([True, False])),
    ):
        assert untrained_model.scores(pa.array(["you dimwit", None])).max() < 0.5
