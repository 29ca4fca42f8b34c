"""Tests that sequence packing preserves document tokens exactly and wastes little capacity."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from hailstat.llm import tokens
from hailstat.llm.packing import (
    TOKENIZER_FILE,
    tokenize_into_pieces,
    pack_pieces,
    build_sequences,
)
from hailstat.llm.packing_plan import (
    best_fit_decreasing,
    fit_repeats,
    full_patterns,
    plan_layouts,
)
from hailstat.llm.tokens import CachingEncoder, vocabulary_path
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    collect_and_check_passthrough,
    generate_unique_text,
    with_conflicting_columns,
)


def n_sequences(layouts) -> int:
    return sum(layout.repeats for layout in layouts)


def assert_gapless(rows: list[dict], capacity: int) -> int:
    seq_lengths = Counter()
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == seq_lengths[row["sequence_id"]]
        seq_lengths[row["sequence_id"]] += row["length"]
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    return len(seq_lengths)


def assert_same_ids(
    encoder: CachingEncoder, reference: Tokenizer, texts: list[str]
) -> None:
    offsets, ids = encoder.encode(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert (
            ids[start:end].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        ), text


@pytest.mark.parametrize(
    ("file_name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_word_caching_and_eviction_preserve_token_ids(monkeypatch, file_name, by_word):
    monkeypatch.setattr(tokens, "WORD_MEMORY_BYTES", 5000)
    path = vocabulary_path(file_name)
    encoder = CachingEncoder(path)
    reference = Tokenizer.from_file(path)
    assert encoder.goes_by_word == by_word
    for _, text in make_edge_case_documents():
        offsets, ids = encoder.encode(pa.array([text, "The END."], pa.string()))
        assert (
            ids[: offsets[1]].tolist()
            == reference.encode(text or "", add_special_tokens=False).ids
        )


def test_tokenizes_each_word_once_regardless_of_case_and_trailing_punctuation(
    monkeypatch,
):
    path = vocabulary_path(TOKENIZER_FILE)
    encoder = CachingEncoder(path)
    encode_batch = Tokenizer.encode_batch_fast
    recorded_texts = []

    def spy_on_encode_batch(tokenizer, texts, **options):
        recorded_texts.extend(texts)
        return encode_batch(tokenizer, texts, **options)

    monkeypatch.setattr(Tokenizer, "encode_batch_fast", spy_on_encode_batch)
    reference = Tokenizer.from_file(path)
    words = [f"a{word}" for word in generate_unique_text("once", 2000).split()]
    for convert_case in (str.lower, str.capitalize):
        texts = [
            f"{suffix} ".join(map(convert_case, words))
            for suffix in ("", ",", ".", '?"')
        ]
        assert_same_ids(encoder, reference, texts)
    assert sorted(" ".join(recorded_texts).split()) == sorted({*words, ",", ".", '?"'})
    assert len(recorded_texts) < len(words) / 20


def test_token_ids_match_reference_for_word_boundary_characters():
    # Synthetic words with combining marks, letters with special casing rules, and special tokens.
    parts = [
        *"aJÉßİΣςЯ中7'.=<|\x00\x1c\x85\xa0\u0301\u030c\u0338\u1100\u1161😀",
        "",
        "'S",
        "'ll",
    ]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>", "endoftext|>"]
    texts = [a + b + c for a in parts for b in parts for c in parts]
    texts += [
        f"{char} {char}, A{char} {char}z. {char}{char}"
        for char in map(chr, range(0x3100))
    ]
    path = vocabulary_path(TOKENIZER_FILE)
    assert_same_ids(CachingEncoder(path), Tokenizer.from_file(path), texts)


def test_hash_collisions_do_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr("xxhash.xxh32_intdigest", len)
    path = vocabulary_path(TOKENIZER_FILE)
    encoder = CachingEncoder(path)
    reference = Tokenizer.from_file(path)
    for seed in (1, 2, 1):
        assert_same_ids(encoder, reference, [generate_unique_text(seed, 300)])


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: tokenizer.add_tokens(["etc."]),
    ],
    ids=["keeps_case", "keeps_marks", "added_word"],
)
def test_respects_custom_tokenizer_config(tmp_path, change):
    reference = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    path = str(tmp_path / "own.json")
    change(reference)
    reference.save(path)
    assert_same_ids(CachingEncoder(path), reference, ["Apples, PEARS etc. café!"])


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=30)
)
def test_plan_allocates_one_slot_per_piece(counts):
    slot_counts = Counter()
    for layout in plan_layouts(np.array([0, *counts])):
        assert 0 < sum(length * count for length, count in layout.runs) <= len(counts)
        for length, count in layout.runs:
            slot_counts[length] += count * layout.repeats
    assert [slot_counts[length + 1] for length in range(len(counts))] == counts


def test_fit_repeats_reproduces_feasible_histogram():
    patterns = full_patterns(np.array([0] + [1] * 64))
    assert len(patterns) == round(67**2 / 12) and (patterns.sum(axis=1) == 64).all()
    repeats = np.random.default_rng(0).integers(0, 50, len(patterns))
    histogram = np.bincount(patterns.ravel(), np.repeat(repeats, 3))
    fitted_repeats = fit_repeats(patterns, histogram)
    fitted_histogram = np.bincount(patterns.ravel(), np.repeat(fitted_repeats, 3))
    assert fitted_repeats.min() >= 0 and np.allclose(
        fitted_histogram[1:], histogram[1:], atol=1
    )


def test_pattern_packing_beats_best_fit_for_three_piece_sequences():
    lengths = np.random.default_rng(0).integers(450, 920, 200_000)
    histogram = np.bincount(lengths, minlength=2049)
    lower_bound = lengths.sum() / 2048
    n_planned = n_sequences(plan_layouts(histogram))
    n_greedy = n_sequences(best_fit_decreasing(histogram))
    assert n_planned < 1.01 * lower_bound < 0.95 * n_greedy


def test_packed_sequences_preserve_all_document_tokens(spark):
    rows = make_edge_case_documents() + [
        (n, generate_unique_text(n, 3 * n)) for n in range(80)
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            with_conflicting_columns(documents(spark, rows)), capacity=256
        ),
        256,
    )
    pieces = packed_df.toArrow().to_pylist()
    sequences = {
        row.sequence_id: bytes(row.token_ids)
        for row in build_sequences(packed_df).collect()
    }

    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 256):
            expected[
                doc_id, start // 256, start, ids[start : start + 256].tobytes()
            ] += 1
    actual = Counter()
    for piece in pieces:
        ids = sequences[piece["sequence_id"]][
            4 * piece["offset"] : 4 * (piece["offset"] + piece["length"])
        ]
        actual[piece["doc_id"], piece["piece"], piece["start"], ids] += 1
    assert actual == expected
    assert (
        assert_gapless(pieces, 256)
        <= sum(piece["length"] for piece in pieces) / 256 + 4
    )


def test_assigns_distinct_slots_with_duplicate_rows_and_skewed_lengths(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id % 50 AS doc_id", "if(id % 3 = 0, 4, 3) AS length"
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df).withColumn("offset", lit("old")),
        capacity=10,
    )
    assert assert_gapless(collect_and_check_passthrough(packed_df), 10) == 1000


def test_balances_skewed_lengths_with_one_wide_stage_and_one_sort(
    spark, setting, capsys
):
    n_pieces, n_tasks = 200_000, 11
    setting("spark.sql.shuffle.partitions", n_tasks)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    pieces_df = spark.range(0, n_pieces, 1, 3).selectExpr(
        "id", "if(id % 5 > 0, 8, id % 7 + 1) length"
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "packing")
    try:
        packed_df = pack_pieces(pieces_df, capacity=8)
        rows = packed_df.withColumn("task", spark_partition_id()).toArrow().to_pylist()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(row["id"] for row in rows) == list(range(n_pieces))
    assert_gapless(rows, 8)
    assert max(Counter(row["task"] for row in rows).values()) < 2 * n_pieces / n_tasks

    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("packing"))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    assert (
        sum(
            stage.numTasks == n_tasks
            for stage in stages
            if stage and stage.numCompletedTasks
        )
        == 1
    )
    packed_df.explain()
    assert capsys.readouterr().out.count("Sort [") == 1


def test_small_input_uses_few_shuffle_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", 31)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    packed_df = pack_pieces(
        spark.range(3000).selectExpr("id", "id % 8 + 1 AS length"), capacity=8
    )
    rows = packed_df.withColumn("task", spark_partition_id()).toArrow().to_pylist()
    n_planned = n_sequences(plan_layouts(np.array([0] + [375] * 8)))
    assert len(rows) == 3000 and assert_gapless(rows, 8) == n_planned
    assert len({row["task"] for row in rows}) <= 3


def test_empty_input_returns_no_sequences(spark):
    assert (
        build_sequences(
            pack_pieces(tokenize_into_pieces(documents(spark, [])))
        ).collect()
        == []
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.sql("VALUES (0), (5), (11), (NULL) AS pieces(length)"), capacity=10
        )
