"""Test winnowing fingerprints against a pure-Python rolling hash and sliding window."""

import pytest
import regex
import xxhash
from pyspark.sql.functions import lit

from hailstat.llm.winnowing import (
    format_fingerprint,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.samples import (
    generate_repetitive_text,
    documents,
    make_edge_case_documents,
    collect_and_check_passthrough,
    generate_unique_text,
    with_conflicting_columns,
)

SPARK_HASH_SEED = 42


def rotate_left(value: int, bits: int) -> int:
    return (value << bits | value >> (64 - bits)) % 2**64


def reference_winnow(text: str | None, k: int, window: int) -> list[dict]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    hashes = [xxhash.xxh64_intdigest(word.encode(), SPARK_HASH_SEED) for word in words]
    hashes += [0] * (k - len(hashes)) * bool(hashes)
    kgram_hashes, rolling_hash = [], 0
    for i, word_hash in enumerate(hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ word_hash
            ^ (rotate_left(hashes[i - k], k) if i >= k else 0)
        )
        kgram_hashes += [rolling_hash >> 32] * (i >= k - 1)
    selected_positions = {
        min(
            range(start, min(start + window, len(kgram_hashes))),
            key=lambda i: (kgram_hashes[i], -i),
        )
        for start in range(max(len(kgram_hashes) - window + 1, bool(kgram_hashes)))
    }
    return [
        {"hash": kgram_hashes[i], "position": i} for i in sorted(selected_positions)
    ]


@pytest.mark.parametrize("k, window", [(5, 8), (1, 1), (2, 5)])
def test_fingerprint_selects_rightmost_minimum_per_window(spark, k, window):
    rows = make_edge_case_documents() + [
        (n, generate_repetitive_text(n, n)) for n in range(40)
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "fingerprint", lit("old")
    )
    results = collect_and_check_passthrough(fingerprint_documents(docs, k, window))
    assert len(results) == len(rows)
    assert all(
        row["fingerprint"] == reference_winnow(row["text"], k, window)
        for row in results
    )


def test_twelve_word_overlap_shares_hash_at_same_relative_position(spark):
    rows = [
        (
            n,
            f"{generate_unique_text(n, n)} {generate_unique_text('shared', 12)} {generate_unique_text(-n, 30)}",
        )
        for n in range(1, 40)
    ]
    results = fingerprint_documents(documents(spark, rows)).collect()
    aligned_fingerprints = [
        {(entry.hash, entry.position - row.doc_id) for entry in row.fingerprint}
        for row in results
    ]
    assert set.intersection(*aligned_fingerprints)


def test_similarity_reflects_text_overlap(spark):
    prefix, text_a, text_b = (
        generate_unique_text(seed, 1000) for seed in ("start", "one", "other")
    )
    pairs = [
        (text_a, text_a.replace(" ", ",\n").replace("a", "A"), 1.0),
        (f"{prefix} {text_a}", f"{prefix} {text_b}", 1 / 3),
        (text_a, text_b, 0.0),
        (None, "?", 1.0),
        ("", text_a, 0.0),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string, expected double")
    similarity = fingerprint_similarity(fingerprint("one"), fingerprint("other"))
    for actual, expected in pairs_df.select(similarity, "expected").collect():
        assert actual == pytest.approx(expected, abs=0.04)


def test_fingerprints_unspaced_cjk_text_and_formats_result(spark):
    cjk_fingerprint = fingerprint(lit("".join(chr(0x4E00 + n) for n in range(100))))
    entries, formatted = (
        spark.range(1)
        .select(cjk_fingerprint, format_fingerprint(cjk_fingerprint))
        .first()
    )
    assert len(entries) > 10 and formatted == ",".join(
        f"{entry.hash:X}@{entry.position}" for entry in entries
    )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
