"""Test vectorized text and word operations against pure-Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hailstat.llm.arrays import chunk_slices
from hailstat.llm.words import LOWERCASE_PUNCTUATION_SPLIT_TABLE, Words
from tests.llm.samples import without

TEXTS = st.lists(st.none() | st.text("aB1 ,\n\x0bé😀\x00 ", max_size=12), max_size=6)


def to_word_lists(words: Words) -> list[list[str]]:
    flat_words = words.vocabulary.take(words.ids).to_pylist()
    return [
        flat_words[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_reference_regexes(texts):
    sliced = pa.array(["cut off", *texts], pa.string())[1:]
    assert to_word_lists(Words(sliced)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts
    ]
    assert to_word_lists(Words(sliced, LOWERCASE_PUNCTUATION_SPLIT_TABLE)) == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        for text in texts
    ]


@settings(deadline=None)
@given(TEXTS, st.randoms())
def test_spans_cover_exactly_the_flagged_words(texts, rng):
    words = Words(pa.array(texts, pa.string()))
    mask = np.array([rng.random() < 0.5 for _ in range(len(words))], bool)
    spans = words.spans(mask).to_pylist()
    clean_texts = words.without(mask).to_pylist()
    assert clean_texts == [
        without(text, text_spans) if text_spans else None
        for text, text_spans in zip(texts, spans)
    ]
    remaining_words = Words(pa.array(map(without, texts, spans), pa.string()))
    expected = [
        word
        for word, is_flagged in zip(sum(to_word_lists(words), []), mask)
        if not is_flagged
    ]
    assert sum(to_word_lists(remaining_words), []) == expected


def test_chunks_respect_size_limit_and_isolate_oversized_text():
    texts = pa.array(["abc", None, "abc", "x" * 50, "abc", "abc", "abc"])
    assert [(chunk.start, chunk.stop) for chunk in chunk_slices(texts, 10)] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]
