"""Test substring deduplication against a brute-force index of all word windows."""

from collections import Counter

import pytest

from hailstat.llm import occurrences
from hailstat.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.llm.samples import (
    generate_repetitive_text,
    documents,
    make_edge_case_documents,
    collect_and_check_passthrough,
    generate_unique_text,
    rank,
    with_conflicting_columns,
    without,
)


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode().split())


def assert_exact(spark, rows: list, window: int, period: int) -> None:
    docs = with_conflicting_columns(documents(spark, rows))
    results = collect_and_check_passthrough(
        remove_repeated_passages(docs, window, period)
    )
    assert Counter((row["doc_id"], row["text"]) for row in results) == Counter(rows)
    min_rank_by_window = {}
    for row in sorted(results, key=lambda row: rank(row["doc_id"])):
        words, doc_rank, removed_positions = (
            split_words(row["text"]),
            rank(row["doc_id"]),
            set(),
        )
        for start in range(len(words) - window + 1):
            if (
                min_rank_by_window.setdefault(words[start : start + window], doc_rank)
                < doc_rank
            ):
                removed_positions.update(range(start, start + window))
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert row["clean_text"] == without(row["text"], row["spans"])
        expected_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert list(split_words(row["clean_text"])) == expected_words


@pytest.mark.parametrize("period", [1, 2, 7, 13, 21, 22, 50, 100])
def test_difference_cover_is_small_and_covers_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 2


def test_finds_full_windows_at_every_alignment_and_ignores_shorter_matches(spark):
    rows = make_edge_case_documents()
    for case in range(2 * 49):
        shared_text = generate_unique_text(("shared", case), 12 + case // 49)
        for side, prefix_length in enumerate(divmod(case % 49, 7)):
            rows.append(
                (
                    2 * case + side,
                    f"{generate_unique_text((case, side), prefix_length)} {shared_text}",
                )
            )
    assert_exact(spark, rows, window=13, period=7)


@pytest.mark.parametrize(
    "window, period, fan_out", [(13, 7, 4096), (8, 4, 2), (9, 9, 3)]
)
def test_deduplicates_repetitive_text_across_small_batches(
    spark, setting, monkeypatch, window, period, fan_out
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    monkeypatch.setattr(occurrences, "FAN_OUT", fan_out)
    rows = [(n % 50, generate_repetitive_text(n, 4 * n, "aaab")) for n in range(60)]
    rows += [(100 + n, "x " * 40) for n in range(30)] + [
        (100, "x " * 40),
        (100, "x " * 41),
    ]
    assert_exact(spark, rows, window, period)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_input_without_full_windows(spark, rows):
    assert_exact(spark, rows, window=13, period=7)
