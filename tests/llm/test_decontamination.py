"""Tests for the FM-index and benchmark contamination detection against a brute-force scan."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailstat.llm.decontamination import find_contamination
from hailstat.llm.fm_index import FMIndex, suffix_array
from hailstat.session import create_literal_df
from tests.llm.samples import (
    generate_repetitive_text,
    documents,
    make_edge_case_documents,
    collect_and_check_passthrough,
    generate_unique_text,
    with_conflicting_columns,
    without,
)

SYMBOLS = st.lists(st.sampled_from([1, 2, 2, 3, 70]), max_size=150)
ITEMS = [
    (
        2,
        generate_unique_text("passage", 60)
        .replace(" ", ", ")
        .replace("a", "A")[40:300],
    ),
    (10, generate_unique_text("passage", 12)),
    (10, generate_unique_text("passage", 12)),
    (3, "ONE!"),
    (4, "x x"),
    (5, None),
    (6, "?!"),
    (None, generate_unique_text("tie", 10)),
    (7, generate_repetitive_text("item", 300)),
    (8, "last first"),
]


def benchmark(spark, items):
    return create_literal_df(spark, {"item_id": "bigint", "text": "string"}, items)


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_scan(text: str | None) -> tuple[set[int], list[str]]:
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in ITEMS
    ):
        size = min(len(item_words), 10)
        ngrams = {
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        }
        for start in (i for i in range(len(words)) if words[i : i + size] in ngrams):
            hit_positions.update(range(start, start + size))
            item_ids.add(item_id)
    return hit_positions, sorted(map(str, item_ids - {None}))


@settings(deadline=None)
@given(SYMBOLS)
def test_suffixes_are_sorted(symbols):
    terminated = [*symbols, 0]
    expected = sorted(range(len(terminated)), key=lambda i: terminated[i:])
    assert suffix_array(np.array(terminated)).tolist() == expected


@settings(deadline=None)
@given(SYMBOLS, st.lists(st.sampled_from([1, 2, 3, 70]), min_size=1, max_size=4))
def test_fm_index_locates_all_occurrences(symbols, pattern):
    index = FMIndex(np.array(symbols), sample_every=5)
    query = np.array([symbol if symbol in symbols else -1 for symbol in pattern])
    (row,), (count,) = index.search(query, np.array([0]), np.array([len(pattern)]))
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_hits_item_ids_and_spans_match_reference_scan(spark, block_bytes):
    rows = make_edge_case_documents() + [
        (n, f"first {generate_repetitive_text(n, 40 * n)} last") for n in range(20)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual = collect_and_check_passthrough(
        find_contamination(docs_df, benchmark(spark, ITEMS), 10, block_bytes)
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert {row["contaminated"] for row in actual} == {True, False}
    for row in actual:
        words, (hit_positions, item_ids) = split_words(row["text"]), reference_scan(
            row["text"]
        )
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert len(row["spans"]) == sum(
            i - 1 not in hit_positions for i in hit_positions
        )
        assert row["clean_text"] == without(row["text"], row["spans"])
        clean_words = [word for i, word in enumerate(words) if i not in hit_positions]
        assert list(split_words(row["clean_text"])) == clean_words


def test_empty_inputs_produce_no_matches(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, ITEMS)).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, [(1, "one"), (2, None)]), benchmark(spark, [])
    )
    assert [row.n_hit for row in result_df.collect()] == [0, 0]
