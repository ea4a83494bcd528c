"""Tests for corpus scoring, and for the GRU against finite differences and a token-by-token reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_test_df, edge_case_rows, words
from wardsight.llm import gru, language_model, queries


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    return gru.Network(
        *(
            rng.normal(0, 0.7, weights.shape)
            for weights in gru.Network.initial(np.ones((3, 3)), 4)
        )
    )


def reference_log_probability(network, token_ids):
    state, prev_token, log_prob = np.zeros(4), gru.END, 0.0
    for token in token_ids:
        state = state * (prev_token != gru.END)
        update, reset = (
            1
            / (
                1
                + np.exp(-network.inputs[n, prev_token] - state @ network.recurrent[n])
            )
            for n in (0, 1)
        )
        candidate = np.tanh(
            network.inputs[2, prev_token] + reset * (state @ network.recurrent[2])
        )
        state, prev_token = update * state + (1 - update) * candidate, token
        for head, target in ((3, token // 3), (token // 3, token % 3)):
            exp_logits = np.exp(network.heads[head] @ np.append(state, 1))
            log_prob += np.log(exp_logits[target] / exp_logits.sum())
    return log_prob


def test_hidden_state_carries_across_scoring_windows(network, monkeypatch):
    monkeypatch.setattr(gru, "SCORING_WINDOW_TOKENS", 7)
    docs = [
        np.append(np.random.default_rng(size).integers(1, 9, size), gru.END)
        for size in (5, 0, 60, 5, 23)
    ]
    actual = network.log_likelihoods(
        np.concatenate(docs), np.array([len(doc) for doc in docs])
    )
    np.testing.assert_allclose(
        actual, [reference_log_probability(network, doc) for doc in docs]
    )


def test_gradients_match_finite_differences(network):
    sequences = np.array([[3, 8, gru.END, 1, 3, 3], [7, 2, 5, 4, 6, gru.END]])
    prev_tokens = np.column_stack([[gru.END] * 2, sequences[:, :-1]])
    gradients, _ = network.gradients(
        prev_tokens.T, sequences.T, network.blank_states(2)
    )
    for weights, gradient in zip(network, gradients, strict=True):
        for index in np.ndindex(weights.shape):
            losses = []
            for step in (1e-5, -2e-5):
                weights[index] += step
                losses.append(
                    -sum(
                        reference_log_probability(network, sequence)
                        for sequence in sequences
                    )
                )
            weights[index] += 1e-5
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-5, abs=1e-6
            )


def test_counts_are_exact_and_word_order_is_learned(spark):
    rng = random.Random(0)
    cycle = [f"w{n}" for n in range(12)] * 5
    train_rows = [
        (n, " ".join(cycle[n % 12 :][:30]) + f" Rare{n % 150}") for n in range(100, 900)
    ] + [(901, None)]
    ordered = " ".join(cycle[:30])
    shuffled = " ".join(rng.sample(cycle[:30], 30))
    rows = [
        *train_rows,
        (50, ordered),
        (51, shuffled),
        (52, "rare7 RARE8 unseen"),
        *edge_case_rows(0),
    ]
    settings = language_model.Settings(classes=4, shard_tokens=5000, broadcast_words=30)
    actual = language_model.score(
        create_test_df(spark, rows), F.col("doc_id") >= 100, settings
    ).collect()

    counts = Counter(token for _, text in train_rows for token in [*words(text), None])
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    texts = dict(rows)
    scores = {row.doc_id: row for row in actual}
    for row in actual:
        tokens = [*words(texts[row.doc_id]), None]
        assert row[1:4] == (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        unigram_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-9)
        assert -math.inf < row.score < 0
    assert scores[51].score < scores[50].base_score < 3 * scores[50].score


def test_untrained_network_matches_unigram_model(spark):
    docs = create_test_df(spark, enumerate(["a b b c d e f", "b c g g", "h a z", ""]))
    settings = language_model.Settings(classes=2, learning_rate=0, broadcast_words=4)
    for row in language_model.score(docs, F.col("doc_id") < 2, settings).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


def test_network_outperforms_unigram_model_on_held_out_documents(spark, sample_dir):
    held_out = (
        queries.language_model_scores(spark, sample_dir).filter("held_out").collect()
    )
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )


@pytest.mark.parametrize("rows", [[], [(1, "nothing is learned")]])
def test_scores_input_without_training_rows(spark, rows):
    actual = language_model.score(create_test_df(spark, rows), F.lit(False)).collect()
    assert [row[:5] for row in actual] == [(1, 4, 0, 0, 0.0)] * len(rows)
