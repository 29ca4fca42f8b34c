"""Statistical tests of token randomness, implemented with built-in column functions only."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    cbrt,
    coalesce,
    concat,
    exp,
    greatest,
    length,
    lit,
    position,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    try_divide,
    when,
)

from hailstat.llm.expressions import let, total

_BASE62 = ascii_uppercase + ascii_lowercase + digits
# Common key encodings as (detection regex, alphabet), smallest alphabet first. The single-case
# base32 and base36 patterns require a digit; otherwise they would match every long word.
ENCODINGS = {
    "decimal": ("[0-9]+", digits),
    "hex": ("[0-9a-f]+", digits + "abcdef"),
    "upper_hex": ("[0-9A-F]+", digits + "ABCDEF"),
    "base32": ("[A-Z]*[2-7][A-Z2-7]*", ascii_uppercase + "234567"),
    "base36": ("[a-z]*[0-9][a-z0-9]*", digits + ascii_lowercase),
    "upper_base36": ("[A-Z]*[0-9][A-Z0-9]*", digits + ascii_uppercase),
    "base62": ("[A-Za-z0-9]+", _BASE62),
    "base64": ("[A-Za-z0-9+/]+", _BASE62 + "+/"),
    "base64url": ("[A-Za-z0-9_-]+", _BASE62 + "-_"),
}


def detect_alphabet(token: Column) -> Column:
    """Return the alphabet of the first entry in `ENCODINGS` that matches the token, or null."""
    cases = (
        when(token.rlike(f"^{regex}$"), symbols)
        for regex, symbols in ENCODINGS.values()
    )
    return coalesce(*cases)


def randomness(token: Column, alphabet: Column) -> Column:
    """Combine the `battery` p-values using Simes' method. The token needs at least two symbols."""

    def simes(sorted_p: Column) -> Column:
        return array_min(transform(sorted_p, lambda p, i: p * size(sorted_p) / (i + 1)))

    return let(sort_array(battery(token, alphabet)), simes)


def battery(token: Column, alphabet: Column) -> Column:
    """Return four p-values for the null hypothesis of i.i.d. uniform draws from `alphabet`.

    The tests are chi-squared on symbol counts, chi-squared on character classes (uppercase,
    lowercase and other, which has power even for short tokens), a runs test around the alphabet's
    midpoint, and a lag-1 serial correlation test.
    """
    n = length(token).cast("double")
    k = length(alphabet).cast("double")

    def run_sequence_tests(centred: Column) -> Column:
        indices = sequence(lit(1), size(centred) - 1)
        return let(
            transform(indices, lambda i: centred[i - 1] * centred[i]), compute_p_values
        )

    def compute_p_values(lag_products: Column) -> Column:
        sign_changes = size(F.filter(lag_products, lambda product: product < 0))
        runs_z = (2 * sign_changes - (n - 1)) / sqrt(n - 1)
        serial_z = total(lag_products) / ((k * k - 1) / 12) / sqrt(n - 1)
        return transform(array(runs_z, serial_z), lambda z: 2 * _normal_tail(F.abs(z)))

    values = transform(
        split(token, ""), lambda char: position(char, alphabet) - (k + 1) / 2
    )
    uniformity_p_values = array(
        _symbol_test(token, alphabet), _class_test(token, alphabet)
    )
    return concat(uniformity_p_values, let(values, run_sequence_tests))


def _symbol_test(token: Column, alphabet: Column) -> Column:
    n, k = length(token), length(alphabet)
    symbols = split(alphabet, "")
    squared_counts = transform(
        symbols, lambda char: (n - length(replace(token, char))) ** 2
    )
    return _chi_squared_tail(total(squared_counts) * k / n - n, k - 1)


def _class_test(token: Column, alphabet: Column) -> Column:
    def term(exclude: str) -> Column:
        observed, n_chars = (
            length(regexp_replace(s, exclude, "")) for s in (token, alphabet)
        )
        expected = n_chars / length(alphabet) * length(token)
        return let(expected, lambda e: try_divide((observed - e) ** 2, e))

    terms = array_compact(array(term("[^A-Z]+"), term("[^a-z]+"), term("[A-Za-z]+")))
    return let(
        terms, lambda xs: _chi_squared_tail(total(xs), greatest(size(xs) - 1, lit(1)))
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return let((cbrt(statistic / dof) - 1 + variance) / sqrt(variance), _normal_tail)


def _normal_tail(z: Column) -> Column:
    """Approximate the standard normal upper tail.

    Uses the logistic approximation of Bowling et al. (2009), since Spark has no error function.
    """
    return 1 / (1 + exp(1.5976 * z + 0.07056 * z**3))
