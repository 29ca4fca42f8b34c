"""Tests for line-level deduplication against a brute-force count."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hailstat.llm.bloom import build_duplicate_filter
from hailstat.llm.line_dedup import drop_repeated_lines
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    collect_and_check_passthrough,
    generate_unique_text,
    rank,
    with_conflicting_columns,
)


def make_corpus() -> list:
    rng = random.Random(0)
    rows = make_edge_case_documents()
    for doc_id in range(40):
        lines = [
            generate_unique_text(doc_id, 5),
            "",
            " ",
            rng.choice(["Home", " HOME\r", "\x0bhome\t"]),
            "ok",
        ]
        lines += ["in nine", "in nine"] * (doc_id < 9) + ["in ten"] * (doc_id < 10)
        lines += ["É"] * (doc_id < 5) + ["é"] * (5 <= doc_id < 10)
        rng.shuffle(lines)
        rows.append((doc_id, "\n".join(lines)))
    return rows + [rows[-40], (50, "home\nHome")]


def brute_force(rows: list, min_docs=10, min_chars=1, keep_first=False) -> list[tuple]:
    def split_keyed_lines(text):
        return [
            (line, line.encode().strip().lower().decode())
            for line in (text or "").split("\n")
        ]

    occurrences = defaultdict(set)
    for doc_id, text in rows:
        for i, (_, key) in enumerate(split_keyed_lines(text)):
            occurrences[key].add((rank(doc_id), i))

    def should_keep(key: str, position: tuple) -> bool:
        is_rare = len({doc for doc, _ in occurrences[key]}) < min_docs
        return (
            is_rare
            or len(key) < min_chars
            or (keep_first and position == min(occurrences[key]))
        )

    results = []
    for doc_id, text in rows:
        lines = split_keyed_lines(text)
        retained_lines = [
            line
            for i, (line, key) in enumerate(lines)
            if should_keep(key, (rank(doc_id), i))
        ]
        results.append(
            (
                doc_id,
                text,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


def run_line_dedup(spark, **options) -> Counter:
    docs_df = with_conflicting_columns(documents(spark, make_corpus()))
    rows = collect_and_check_passthrough(drop_repeated_lines(docs_df, **options))
    return Counter(tuple(row.values()) for row in rows)


@pytest.mark.parametrize(
    "options", [{}, {"min_docs": 2, "min_chars": 3, "keep_first": True}]
)
def test_drops_only_repeated_lines(spark, options):
    assert run_line_dedup(spark, **options) == Counter(
        brute_force(make_corpus(), **options)
    )


def test_saturated_bloom_filter_and_salted_joins_preserve_results(spark, as_if_huge):
    assert run_line_dedup(spark, max_filter_bytes=8) == Counter(
        brute_force(make_corpus())
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    actual = drop_repeated_lines(documents(spark, rows)).collect()
    assert list(map(tuple, actual)) == brute_force(rows)


def test_bloom_filter_contains_all_duplicates_with_few_false_positives(spark):
    hashes_df = spark.range(100_000, numPartitions=3).selectExpr("xxhash64(id) AS hash")
    duplicates_df = spark.range(5_000, numPartitions=2).selectExpr(
        "xxhash64(id) AS hash"
    )
    bloom_filter = build_duplicate_filter(
        hashes_df.union(duplicates_df), 105_000, max_bytes=1 << 20
    )
    in_filter = bloom_filter.may_hold(
        hashes_df.toArrow()["hash"].to_numpy().view(np.uint64)
    )
    assert in_filter[:5_000].all() and in_filter[5_000:].mean() < 0.01
