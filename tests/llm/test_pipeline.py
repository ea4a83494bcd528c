"""End-to-end pipeline tests on a synthetic corpus with a targeted case for each stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import create_test_df
from wardsight.llm.frames import materialize

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def random_sentence(rng, num_words=30):
    words = (
        "".join(rng.choices(["ba", "ce", "fo", "gu", "la", "ne", "ro", "su"], k=4))
        for _ in range(num_words)
    )
    return " ".join(
        f"the {word}" if n % 4 == 0 else word for n, word in enumerate(words)
    )


def write_tables(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    create_test_df(spark, rows, DOCS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_test_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    rng = random.Random(0)
    clean = {
        n: f"{random_sentence(rng)}\n{random_sentence(rng, 5000 if n == 9 else 30)}"
        for n in range(40)
    }
    toxic = {
        n: f"{random_sentence(rng)} dimwit {random_sentence(rng)}"
        for n in range(40, 50)
    }
    low_quality = {50: None, 51: "", 52: random_sentence(rng).replace(" ", " | ")}
    unique_line = random_sentence(rng)
    duplicates = {
        60: clean[0],
        61: clean[1].split("\n")[0] + " too\n" + unique_line,
        62: clean[2].replace("\n", " "),
    }
    texts = [*(clean | toxic | low_quality | duplicates).items(), (5, clean[5])]
    data_dir = write_tables(
        spark, tmp_path, texts, [(n, int(n in toxic)) for n in range(48)]
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs.columns
    stage_ids = [{row.doc_id for row in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == columns
        stage_ids.append({row.doc_id for row in docs.collect()})
    assert [
        before - after for before, after in zip(stage_ids, stage_ids[1:], strict=False)
    ] == [set(toxic), set(low_quality), {60}, {62}]
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in (clean | {61: unique_line}).items()
    ]
    assert sorted(docs.select("doc_id", "text", "n_chars").collect()) == expected
    packed_df = corpus_pipeline.pack_sequences(spark, docs, data_dir).filter(
        "piece = 0"
    )
    assert sorted(row.doc_id for row in packed_df.collect()) == sorted(stage_ids[-1])


@pytest.mark.parametrize("texts", [[], [(None, random_sentence(random.Random(0)))]])
def test_pipeline_runs_without_labels_or_documents(spark, tmp_path, texts):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, texts, [])
    ).count() == len(texts)
