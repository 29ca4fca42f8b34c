"""Batch encoding of texts to token ids, using a tokenizer file from the `tokenizers` library."""

import os
import string
from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from hailstat.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    chunk_slices,
    from_binary_array,
)
from hailstat.llm.words import Words

TOKEN_ID = np.dtype("<u4")
WORD_MEMORY_BYTES = 24 << 20
_BYTES_PER_CALL = 64 << 10
_STEMS_PER_TEXT = 64
_PROBE = "The 1st  line,\nand\tone more. "
_WORD_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin, Greek and Cyrillic letters that are unchanged by NFC and lowercase to a single letter.
_STEM = "^[A-Za-zÀ-ÖØ-öø-įı-žΆΈ-ΊΌΎ-ΡΣ-ώЀ-џ]+$"


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


class CachingEncoder:
    """A tokenizer that caches token ids per word, within a budget of `WORD_MEMORY_BYTES`.

    Caching is only valid for tokenizers that discard whitespace; others encode whole texts. If the
    tokenizer's config allows, a word is cached once regardless of case and trailing punctuation.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _WordCache()
        self._stems = (
            _StemTokenizer(self._tokenizer)
            if _supports_stem_splitting(self._tokenizer)
            else None
        )
        full_text_ids, per_word_ids = (
            from_binary_array(self._tokenized(pa.array(parts)))[1]
            for parts in ([_PROBE], _PROBE.split())
        )
        self.goes_by_word = np.array_equal(full_text_ids, per_word_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return `len(texts) + 1` offsets and the flat token ids. Null texts have no tokens."""
        if not self.goes_by_word:
            return from_binary_array(self._tokenized(texts.fill_null("")), TOKEN_ID)
        words = Words(texts)
        offsets, ids = from_binary_array(
            self._recalled(words.vocabulary).take(words.ids), TOKEN_ID
        )
        return offsets[words.bounds], ids

    def _recalled(self, words: pa.Array) -> pa.Array:
        if self._stems is None:
            return self._memory.ids_of(words, self._tokenized)
        parts = pa.concat_arrays(_split_stems(words)).dictionary_encode()
        ids = self._memory.ids_of(parts.dictionary, self._tokenized_parts).take(
            parts.indices
        )
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _tokenized(self, texts: pa.Array) -> pa.Array:
        return _token_ids(self._tokenizer, texts)

    def _tokenized_parts(self, parts: pa.Array) -> pa.Array:
        is_stem = pc.match_substring_regex(parts, _STEM).to_numpy(zero_copy_only=False)
        other_ids = self._tokenized(parts.filter(~is_stem))
        stem_ids = self._stems.ids_of(parts.filter(is_stem))
        indices = (
            np.where(is_stem, len(other_ids) + np.cumsum(is_stem), np.cumsum(~is_stem))
            - 1
        )
        return pa.concat_arrays([other_ids, stem_ids]).take(indices)


@cache
def encoder(path: str) -> CachingEncoder:
    """Return the encoder for a tokenizer file, loading it once per Python worker."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(path)


class _WordCache:
    """A cache of token ids per word, looked up by hash and verified by string comparison."""

    def __init__(self):
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        # Sorted. Each entry packs a word's hash in the high 32 bits and its row in the low 32.
        self._index = np.empty(0, np.uint64)

    def ids_of(
        self, words: pa.Array, tokenize: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return token ids for distinct words. Cache misses go through `tokenize` and are stored."""
        self._make_room()
        words = words.cast(pa.string())
        word_bytes = words.view(pa.binary()).to_numpy(zero_copy_only=False)
        keys = np.fromiter(map(xxhash.xxh32_intdigest, word_bytes), np.uint64) << 32
        rows = self._rows(words, keys)
        misses = np.flatnonzero(rows < 0)
        new_words = words.take(misses)
        new_ids = tokenize(new_words)
        rows[misses] = len(self._words) + np.arange(len(new_words))
        entries = np.sort(keys[misses] | rows[misses].astype(np.uint64))
        self._words, self._ids, self._index = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, new_ids]),
            np.insert(self._index, np.searchsorted(self._index, entries), entries),
        )
        return self._ids.take(rows)

    def _rows(self, words: pa.Array, keys: np.ndarray) -> np.ndarray:
        """Return each word's row in the cache, or -1 on a miss."""
        rows = np.full(len(words), -1)
        if len(self._index):
            # Search in key order for CPU cache locality.
            order = np.argsort(keys)
            entries = self._index.take(
                np.searchsorted(self._index, keys[order]), mode="clip"
            )
            rows[order] = entries.astype(np.uint32)
            rows[
                pc.not_equal(self._words.take(rows), words).to_numpy(
                    zero_copy_only=False
                )
            ] = -1
        return rows

    def _make_room(self) -> None:
        if (
            self._words.nbytes + self._ids.nbytes + self._index.nbytes
            > WORD_MEMORY_BYTES
        ):
            # Evict the newest entries, since frequent words tend to be cached first.
            n_retained = len(self._words) * 7 // 8
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
            self._index = self._index[self._index.astype(np.uint32) < n_retained]


class _StemTokenizer:
    """A tokenizer for lowercase stems, which need neither the normalizer nor the regex split."""

    def __init__(self, base: Tokenizer):
        self._tokenizer = Tokenizer(base.model)
        self._tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), _byte_level_pre_tokenizer()]
        )
        tokens = (
            base.id_to_token(token_id) or ""
            for token_id in range(base.get_vocab_size())
        )
        suffix = base.model.end_of_word_suffix
        self._ends_word = np.fromiter(
            (token.endswith(suffix) for token in tokens), bool
        )

    def ids_of(self, stems: pa.Array) -> pa.Array:
        """Return each stem's token ids, joining stems into batches to amortize per-text cost."""
        batch_offsets = np.append(np.arange(0, len(stems), _STEMS_PER_TEXT), len(stems))
        texts = pc.binary_join(to_list_array(batch_offsets, stems), " ")
        ids = from_binary_array(_token_ids(self._tokenizer, texts), TOKEN_ID)[1]
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return to_binary_array(offsets, ids).cast(pa.binary())


def _supports_stem_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer's config guarantees that "Word," encodes as "word" then ","."""
    normalizer = normalizers.Sequence(
        [
            normalizers.NFC(),
            normalizers.Replace(Regex(r"\s+"), " "),
            normalizers.Lowercase(),
        ]
    )
    pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(_WORD_RULE), "removed", invert=True),
            _byte_level_pre_tokenizer(),
        ]
    )
    steps = (
        (tokenizer.normalizer, normalizer),
        (tokenizer.pre_tokenizer, pre_tokenizer),
    )
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    alphabet = pre_tokenizers.ByteLevel.alphabet()
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        all(
            actual is not None and actual.__getstate__() == expected.__getstate__()
            for actual, expected in steps
        )
        and suffix == "</w>"
        and all(tokenizer.token_to_id(byte + suffix) is not None for byte in alphabet)
        and all(
            token.content[0] in string.punctuation and not token.single_word
            for token in added
        )
    )


def _byte_level_pre_tokenizer() -> pre_tokenizers.ByteLevel:
    return pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)


def _split_stems(words: pa.Array) -> list[pa.Array]:
    """Split words like "Word," into stem "word" and remainder ",". Others get an empty stem."""
    trimmed = pc.ascii_rtrim(words, string.punctuation)
    stems = pc.if_else(pc.match_substring_regex(trimmed, _STEM), trimmed, "")
    offsets, word_bytes = from_binary_array(words)
    split_offsets = np.repeat(offsets, 2)[:-1]
    split_offsets[1::2] += pc.binary_length(stems).to_numpy()
    remainders = to_binary_array(split_offsets, word_bytes).take(
        2 * np.arange(len(words)) + 1
    )
    return [pc.utf8_lower(stems), remainders.view(pa.large_string())]


def _token_ids(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    parts = [pa.array([], pa.large_binary())]
    for chunk in chunk_slices(texts, _BYTES_PER_CALL):
        batch = texts[chunk].to_numpy(zero_copy_only=False).tolist()
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_ID)
        parts.append(
            to_binary_array(
                lengths_to_offsets(np.fromiter(map(len, ids), np.int64)), flat_ids
            )
        )
    return pa.concat_arrays(parts).cast(pa.binary())
