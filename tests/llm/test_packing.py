"""Tests for sequence packing: pieces are checked against whole-text tokenization and plans against known optima."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement
from pathlib import Path
from unittest.mock import Mock
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import create_test_df, edge_case_rows, read_sample_rows
from wardsight.llm import byte_pairs, configurations, packing, queries
from wardsight.llm.batches import BATCH_BYTES
from wardsight.llm.chunks import get_tokenizer_path
from wardsight.llm.frames import materialize


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.BYTE_PAIR_MODEL)


def expected_pieces(tokenizer_path, rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece_idx, (start, stop) in enumerate(
            zip([0, *stops], stops, strict=False)
        ):
            yield doc_id, piece_idx, start, stop - start, ids[start:stop].tobytes()


def count_gapless_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert list(offsets) == list(accumulate(lengths, initial=0))[:-1]
        assert sum(lengths) <= capacity
    return len(sequences)


def test_pieces_match_tokenizer_ids_and_fill_sequences_without_gaps(spark, path):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\u00a0",
        "\u2003",
        "\x1c",
        "à",
        "the",
        "'s",
        "'",
        "😀",
        "12",
        ".",
        "<|endoftext|>",
    ]
    texts = [
        *("".join(rng.choices(fragments, k=n % 70)) for n in range(900)),
        " a" * 63,
        " a" * 64,
        " a" * 127,
    ]
    rows = [*enumerate(texts), *edge_case_rows(1000)]
    pieces = packing.pack(
        create_test_df(spark, rows), path, end_id=2, capacity=64
    ).collect()
    assert Counter((*piece[:4], bytes(piece.ids)) for piece in pieces) == Counter(
        expected_pieces(path, rows, 64)
    )
    assert (
        count_gapless_sequences(pieces, 64)
        <= 1.005 * sum(piece.length for piece in pieces) / 64
    )


def test_packing_is_near_optimal_on_sample_data(spark, sample_dir, path):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    expected = expected_pieces(
        path, read_sample_rows(sample_dir, "documents", "doc_id", "text"), 1024
    )
    assert sorted(piece[:5] for piece in pieces) == sorted(
        (*metadata, crc32(ids)) for *metadata, ids in expected
    )
    assert (
        count_gapless_sequences(pieces, 1024)
        <= 1.01 * sum(piece.length for piece in pieces) / 1024
    )


def test_tokenizer_is_cached_per_worker(path, monkeypatch):
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    texts = pa.array(["one short text"])
    expected = byte_pairs.BytePairEncoder(tokenizer_json).encode(texts)
    monkeypatch.setattr(byte_pairs, "Tokenizer", Mock(wraps=Tokenizer))
    assert byte_pairs.BytePairEncoder(tokenizer_json).encode(texts) == expected
    byte_pairs.Tokenizer.from_str.assert_not_called()


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "size": [batch.nbytes]})

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, ' a') AS text"
    )
    row_counts, byte_sizes = zip(
        *materialize(
            texts_df.mapInArrow(measure_batches, "rows long, size long")
        ).collect(),
        strict=True,
    )
    assert sum(row_counts) == 2000
    assert max(byte_sizes) < BATCH_BYTES + 20_000
    assert spark.conf.get(config_key) == original_value


def test_empty_input_returns_no_pieces(spark, path):
    assert packing.pack(create_test_df(spark, []), path, end_id=2).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        packing.pack(
            create_test_df(spark, []), get_tokenizer_path("word_bpe_49k.json"), end_id=2
        )


@pytest.mark.parametrize("scale", [100, 10**10])
def test_linear_program_finds_optimum_missed_by_best_fit_decreasing(scale):
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * scale
    assert configurations.best_fit_decreasing(histogram).total() == 11 * scale
    assert configurations.plan_packing(histogram).total() == pytest.approx(
        9 * scale, rel=2e-3
    )


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**9]), min_size=1, max_size=24))
def test_plan_covers_histogram_exactly(counts):
    packed_counts = np.zeros(len(counts) + 1, np.int64)
    for configuration, num_sequences in configurations.plan_packing(
        np.array([0, *counts])
    ).items():
        assert num_sequences > 0 and 0 < sum(configuration) <= len(counts)
        np.add.at(packed_counts, list(configuration), num_sequences)
    assert packed_counts.tolist() == [0, *counts]


def test_pricing_problem_finds_highest_value_configurations():
    lengths = [3, 4, 7, 11, 16]
    prices = np.random.default_rng(0).random(21) * np.arange(21)
    feasible = [
        list(c)
        for n in range(1, 7)
        for c in combinations_with_replacement(lengths, n)
        if sum(c) <= 20
    ]
    best_value, candidates = configurations.solve_pricing_problem(
        prices, np.array(lengths)
    )
    assert best_value == pytest.approx(max(prices[c].sum() for c in feasible))
    for length, candidate in zip(lengths, candidates, strict=True):
        assert prices[list(candidate)].sum() == pytest.approx(
            max(prices[c].sum() for c in feasible if length in c)
        )
