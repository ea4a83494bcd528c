"""Tests for near-duplicate grouping against a brute-force pairwise comparison in plain Python."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    replace_random_words,
    create_test_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
    words,
)
from wardsight.llm import near_duplicates, queries
from wardsight.llm.components import connected_components
from wardsight.llm.odd_sketch import Sketcher


def shingles(text, size):
    tokens = words(text)
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, min(len(tokens), 1)))
    }


def brute_force_groups(rows, shingle_size):
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if (
            2 * min(len(a), len(b)) > max(len(a), len(b))
            and (overlap := len(a & b)) / (len(a) + len(b) - overlap) >= 0.8
        ):
            merged = groups[id_a] | groups[id_b]
            groups |= dict.fromkeys(merged, merged)
    return Counter(
        (doc_id, len(shingle_set), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingle_set in shingle_sets
    )


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 16)
    rng = random.Random(1)
    original = random_text(rng, 120)
    shared_prefix = random_text(rng, 100)
    edit_chain = [random_text(rng, 150)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 5))
    texts = [
        *(
            replace_random_words(rng, original, rng.randrange(1, 10))
            for _ in range(250)
        ),
        *(
            f"{shared_prefix} {random_text(rng, rng.randrange(8, 30))}"
            for _ in range(80)
        ),
        *[original.upper()] * 40,
        *edit_chain,
        *("a b c d e", "a b c d e f", "p q r s", "p q r s t", "ONE", "", "É", "é"),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -5), *edge_case_rows(2**40)]
    groups_df = near_duplicates.find_duplicate_groups(
        create_test_df(spark, rows), Sketcher(shingle_words=2)
    )
    assert Counter(map(tuple, groups_df.collect())) == brute_force_groups(rows, 2)


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_groups(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 2
    )
    assert (
        Counter(map(tuple, queries.near_duplicate_groups(spark, sample_dir).collect()))
        == expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(2)
    text = random_text(rng, 200)
    docs = create_test_df(
        spark,
        [
            (3, text),
            (1, replace_random_words(rng, text, 1)),
            (7, "own"),
            (7, "own"),
            (8, None),
            (None, text),
        ],
    )
    deduped_df = near_duplicates.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 7, 8, None]
    )


def test_sets_sharing_many_bands_collapse_into_one_bucket(spark):
    similar_rows = [
        (node, [band for band in range(40) if band != node]) for node in range(-1, 30)
    ]
    other_rows = [(50, [100, 101]), (51, [101, 102]), (52, [102]), (53, [103])]
    members_df = near_duplicates._bucket_members(
        spark.createDataFrame(similar_rows + other_rows, "node long, bands array<long>")
    )
    expected = [
        *((node, -1) for node, _ in similar_rows),
        (50, 50),
        (51, 50),
        (51, 51),
        (52, 51),
    ]
    assert sorted(map(tuple, members_df.collect())) == expected


def test_small_graph_uses_few_tasks_regardless_of_shuffle_partitions(spark):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    components_df = connected_components(
        session.range(300).filter("id % 3 > 0").selectExpr("id", "id - 1")
    )
    assert dict(components_df.collect()) == {
        node: node - node % 3 for node in range(300) if node % 3
    }
    assert len(components_df.inputFiles()) <= cores


def test_empty_input_returns_no_groups(spark):
    assert (
        near_duplicates.find_duplicate_groups(create_test_df(spark, [])).collect() == []
    )


def test_connected_components_handles_long_paths_and_hubs(spark):
    path = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, spoke) for spoke in range(200, 300)),
        (5000, 5000),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 999], 200
    )


@pytest.mark.parametrize(
    ("shared", "own", "error"), [(980, 10, 0.01), (800, 100, 0.025)]
)
def test_sketches_estimate_high_similarities_accurately(shared, own, error):
    sketcher = Sketcher(shingle_words=1)
    similarity = shared / (shared + 2 * own)
    texts = [
        " ".join(f"{pair}-{offset + n}" for n in range(shared + own))
        for pair in range(100)
        for offset in (0, own)
    ]
    sketches = np.array(sketcher.signatures(pa.array(texts))["sketch"]).view(np.uint64)
    hamming_distances = np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)
    estimates = 1 + sketcher.sketch_bits / (4 * sketcher.samples) * np.log(
        1 - 2 * hamming_distances / sketcher.sketch_bits
    )
    assert np.sqrt(np.mean((estimates - similarity) ** 2)) < error
    assert hamming_distances.max() <= sketcher.most_differing_bits
