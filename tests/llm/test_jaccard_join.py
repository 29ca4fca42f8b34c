"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hailstat.llm import jaccard_join as joining
from hailstat.llm.components import connected_components
from hailstat.llm.jaccard_join import drop_near_duplicates, jaccard_join
from hailstat.llm.minhash import Banding, ngram_hashes
from hailstat.session import create_literal_df
from tests.compare import assert_rows
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    collect_and_check_passthrough,
    generate_unique_text,
    rank,
    with_conflicting_columns,
)


def make_corpus() -> list:
    """Build near-duplicates on both sides of the threshold, a chain and many exact duplicates."""
    rng = random.Random(0)
    base_words = generate_unique_text("base", 120).split()
    chain_words = generate_unique_text("chain", 200).split()
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    for i in range(60):
        edited = list(base_words)
        for position in rng.sample(range(120), rng.randint(1, 3)):
            edited[position] = f"edit{i}"
        texts.append(" ".join(edited))
    texts += [texts[20]] * 30 + [texts[20].replace(" ", "\n").replace("a", "A")]
    # Similarity exactly at the threshold, and just below it.
    boundary_words = generate_unique_text("edge", 15).split()
    texts += [
        " ".join(boundary_words[:14]),
        " ".join(boundary_words[:12]),
        " ".join(boundary_words[3:14]),
    ]
    texts += [generate_unique_text(i, 30) for i in range(20)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


def make_skewed_corpus() -> list:
    """Build texts sharing one passage, some with a near-duplicate, and many variants of one text."""
    passage = generate_unique_text("quoted", 75)
    base_words = generate_unique_text("variant", 150).split()
    texts = [f"{generate_unique_text(f'own{i}', 25)} {passage}" for i in range(300)]
    texts += [f"{text} more" for text in texts[:40]]
    texts += [" ".join([*base_words, f"close{i}"]) for i in range(150)]
    texts += [texts[-1]] * 3 + [
        " ".join(base_words[start:]) for start in (16, 24, 29, 30, 45)
    ]
    return list(enumerate(texts))


def brute_force(rows: list) -> list[tuple]:
    doc_words = [(text or "").lower().encode().split() for _, text in rows]
    ngrams = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in doc_words
    ]
    adjacency = np.array(
        [[len(a & b) / len(a | b) >= 0.8 for b in ngrams] for a in ngrams]
    )
    cluster_ids = np.array([rank(doc_id) for doc_id, _ in rows])
    for _ in rows:
        cluster_ids = np.array(
            [cluster_ids[neighbors].min() for neighbors in adjacency]
        )
    return [
        (
            *row,
            cluster_ids[i],
            adjacency[i].sum() - 1,
            doc_words.count(doc_words[i]) - 1,
        )
        for i, row in enumerate(rows)
    ]


@pytest.fixture(params=["whole groups", "tiles and salted joins"])
def any_size(request):
    if request.param != "whole groups":
        request.getfixturevalue("as_if_huge")
        request.getfixturevalue("small_blocks")


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(joining, "BLOCK_NGRAMS", 5000)


def test_clusters_and_link_counts_match_brute_force(spark, any_size):
    actual = collect_and_check_passthrough(
        jaccard_join(with_conflicting_columns(documents(spark, make_corpus())))
    )
    assert Counter(tuple(row.values()) for row in actual) == Counter(
        brute_force(make_corpus())
    )


def test_keeps_one_document_per_cluster(spark, any_size):
    actual = collect_and_check_passthrough(
        drop_near_duplicates(with_conflicting_columns(documents(spark, make_corpus())))
    )
    expected = {row[:2] for row in brute_force(make_corpus()) if rank(row[0]) == row[2]}
    assert Counter(tuple(row.values()) for row in actual) == Counter(expected)


def test_skewed_buckets_match_brute_force_with_bounded_block_comparisons(
    spark, small_blocks, monkeypatch
):
    original_tiles = joining._tiles
    comparison_counts = []

    def spy_on_tiles(members, settled):
        tiles_df = original_tiles(members, settled)
        comparison_counts.append(tiles_df.selectExpr("sum(size(partners))").first()[0])
        return tiles_df

    monkeypatch.setattr(joining, "_tiles", spy_on_tiles)
    actual = jaccard_join(documents(spark, make_skewed_corpus())).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force(make_skewed_corpus()))
    assert sum(comparison_counts) < 3 * len(make_skewed_corpus())


@pytest.mark.parametrize("operator", [jaccard_join, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_lsh_banding_achieves_expected_recall():
    assert Banding.for_recall(0.8, 0.9999, 256) == Banding(bands=31, rows=6)
    banding = Banding.for_recall(0.8, 0.9, 64)
    doc_words = [generate_unique_text(i, 49).split() for i in range(2000)]
    texts = pa.array(
        [" ".join(variant) for words in doc_words for variant in (words, words[:40])]
    )
    bands = banding.band_hashes(*ngram_hashes(texts, 5))
    observed_recall = (bands[::2] == bands[1::2]).any(axis=1).mean()
    assert observed_recall == pytest.approx(banding.recall(0.8), abs=0.02)


def test_rejects_unachievable_recall():
    with pytest.raises(ValueError, match="can't give"):
        Banding.for_recall(0.1, 0.9999, 16)


def test_connected_components_maps_long_path_to_single_root(spark):
    path = random.Random(0).sample(range(1, 25), 24)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (101, 100),
        (7, 7),
    ]
    components_df = connected_components(
        create_literal_df(spark, {"node": "bigint", "root": "bigint"}, edges)
    )
    assert_rows(components_df, [(node, 1) for node in range(2, 25)] + [(101, 100)])
