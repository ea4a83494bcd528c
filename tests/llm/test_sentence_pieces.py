"""Test distinct-word SentencePiece encoding against the library's encoding of full texts."""

import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import create_test_df, edge_case_rows, read_sample_rows
from wardsight.llm import queries, sentence_pieces
from wardsight.llm.chunks import get_tokenizer_path


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path(queries.SENTENCEPIECE_MODEL)


def encode_with_sentencepiece(model, rows):
    processor = SentencePieceProcessor(model_file=model)
    encoded = [
        (doc_id, processor.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    return [(doc_id, tuple(ids), processor.decode(ids)) for doc_id, ids in encoded]


@pytest.mark.parametrize("shared_chunks", [0, 20, sentence_pieces.MAX_CACHED_CHUNKS])
def test_encode_and_decode_match_sentencepiece_for_any_cache_size(
    spark, model, shared_chunks
):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\u00a0",
        "a",
        "the",
        "ing",
        "é",
        "😀",
        "12",
        ".",
        ");",
    ]
    rows = [
        *((n, "".join(rng.choices(fragments, k=n % 40))) for n in range(600)),
        *edge_case_rows(1000),
    ]
    encoded_df = sentence_pieces.encode(
        create_test_df(spark, rows), model, shared_chunks=shared_chunks
    )
    actual = Counter(
        (row.doc_id, tuple(row.ids), row.text)
        for row in sentence_pieces.decode(encoded_df, model).collect()
    )
    assert actual == Counter(encode_with_sentencepiece(model, rows))


def test_sample_digests_match_sentencepiece(spark, sample_dir, model):
    expected = {
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(part.encode()).hexdigest()
                for part in (" ".join(map(str, ids)), text)
            ),
        )
        for doc_id, ids, text in encode_with_sentencepiece(
            model, read_sample_rows(sample_dir, "documents", "doc_id", "text")
        )
    }
    assert (
        set(map(tuple, queries.sentence_piece_digests(spark, sample_dir).collect()))
        == expected
    )


def test_rejects_model_with_piece_crossing_word_boundary(spark, model, tmp_path):
    # Build a synthetic model by moving the word-boundary marker to the end of one piece of the real model.
    (tmp_path / "crossing.model").write_bytes(
        Path(model).read_bytes().replace("▁which".encode(), "which▁".encode())
    )
    with pytest.raises(ValueError, match="cross words"):
        sentence_pieces.encode(
            create_test_df(spark, []), str(tmp_path / "crossing.model")
        )


def test_handles_empty_input_and_null_or_empty_ids(spark, model):
    assert sentence_pieces.encode(create_test_df(spark, []), model).collect() == []
    decoded_df = sentence_pieces.decode(
        create_test_df(spark, [(1, None), (2, [])], "doc_id long, ids array<int>"),
        model,
    )
    assert [row.text for row in decoded_df.collect()] == ["", ""]
