"""Winnowing document fingerprints (Schleimer, Wilkerson and Aiken, 2003) as column expressions.

A rolling hash is computed for each word k-gram, and the minimum of every `window` consecutive
hashes is kept with its position. Two texts that share `window + k - 1` consecutive words are
guaranteed to share a selected hash there, while only about 2 / (window + 1) of hashes are stored.

The computation takes a few passes over each row's arrays and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    concat_ws,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from hailstat.functions.numbers import ColumnOrName, column
from hailstat.llm.expressions import let

# A word is a run of letters, marks and digits, or one Kana or Han character (these use no spaces).
WORD = r"[\p{L}\p{M}\p{N}&&[^\x{3040}-\x{9FFF}]]+|[\x{3040}-\x{9FFF}]"
_POSITION_BITS = 31
_LAST_POSITION = (1 << _POSITION_BITS) - 1


def fingerprint_documents(docs: DataFrame, k: int = 5, window: int = 8) -> DataFrame:
    """Add a `fingerprint` column computed from the full `text`; null text gives an empty array.

    Only `text` is read, so equal texts have equal fingerprints. Empty input produces empty output.
    """
    return docs.withColumn("fingerprint", fingerprint("text", k, window))


def fingerprint(text: ColumnOrName, k: int = 5, window: int = 8) -> Column:
    """Return the selected k-grams in order, as structs of 32-bit `hash` and first-word `position`.

    Case, punctuation and whitespace are ignored. Ties within a window go to the rightmost hash.
    A text shorter than a k-gram or a window produces one entry; a null text or one without words
    produces an empty array.
    """
    if k < 1 or window < 1:
        raise ValueError("k and the window must be positive")
    words = regexp_extract_all(lower(coalesce(column(text), lit(""))), lit(WORD), 0)
    kgram_hashes = let(
        transform(words, lambda word: xxhash64(word)),
        lambda hashes: _rolling_hashes(hashes, k),
    )
    # Pack the inverted position into the low bits so the minimum key is the rightmost minimum hash.
    keys = transform(
        kgram_hashes,
        lambda kgram_hash, pos: shiftleft(
            shiftrightunsigned(kgram_hash, 32), _POSITION_BITS
        ).bitwiseOR(pos.bitwiseXOR(_LAST_POSITION)),
    )
    return transform(
        array_distinct(_window_minima(keys, window)),
        lambda key: struct(
            shiftright(key, _POSITION_BITS).alias("hash"),
            (_LAST_POSITION - key.bitwiseAND(_LAST_POSITION))
            .cast("int")
            .alias("position"),
        ),
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    hashes = column(left)["hash"], column(right)["hash"]
    intersection_size = size(array_intersect(*hashes))
    union_size = size(array_union(*hashes))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(entries: ColumnOrName) -> Column:
    """Format a fingerprint as comma-separated `hash@position` pairs with hexadecimal hashes."""
    pairs = transform(
        column(entries), lambda x: concat_ws("@", F.hex(x.hash), x.position)
    )
    return concat_ws(",", pairs)


def _rolling_hashes(word_hashes: Column, k: int) -> Column:
    """Compute the cyclic polynomial hash of every k-gram, adding one word to each per pass."""

    def update_hash(kgram_hash: Column, word_hash: Column) -> Column:
        rotated = shiftleft(kgram_hash, 1).bitwiseOR(shiftrightunsigned(kgram_hash, 63))
        return rotated.bitwiseXOR(coalesce(word_hash, lit(0)))

    kgram_hashes = word_hashes
    for offset in range(1, k):
        kgram_hashes = zip_with(
            kgram_hashes, _slice_from(word_hashes, offset), update_hash
        )
    return F.slice(kgram_hashes, 1, _n_windows(word_hashes, k))


def _window_minima(keys: Column, window: int) -> Column:
    """Return the minimum key of each sliding window, at most doubling the covered width per pass."""

    def widen_window(minima: Column, offset: int) -> Column:
        return let(
            minima,
            lambda arr: zip_with(
                arr, _slice_from(arr, offset), lambda a, b: least(a, b)
            ),
        )

    width = 1
    while width < window:
        step = min(width, window - width)
        keys = widen_window(keys, step)
        width = width + step
    return let(keys, lambda minima: F.slice(minima, 1, _n_windows(minima, window)))


def _slice_from(values: Column, offset: int) -> Column:
    return F.slice(values, offset + 1, size(values))


def _n_windows(values: Column, width: int) -> Column:
    return greatest(size(values) - width + 1, lit(1))
