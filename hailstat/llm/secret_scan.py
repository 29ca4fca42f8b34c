"""Credential detection using known patterns and randomness tests, built on column functions.

A key with no known pattern is a long token that is indistinguishable from random symbols. Every
long token is tested against the null hypothesis that it is random, so the *discoveries* are the
non-random tokens: words, names and paths. A false discovery is therefore a missed key. The
Benjamini-Hochberg procedure controls the false discovery rate. It is applied corpus-wide to each
stratum (alphabet and length bucket) separately, because the tests have more power on longer tokens
and fewer of those are real words.

The corpus is scanned twice and never shuffled; only its long tokens are, to deduplicate them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    explode_outer,
    floor,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    log10,
    log2,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from hailstat.functions.numbers import ColumnOrName, column
from hailstat.llm.expressions import let, prefix_scan
from hailstat.llm.randomness import detect_alphabet, randomness

# Finding kinds, in tie-break order for findings with the same start offset.
KINDS = ("assign", "access", "hex", "random")
# Known patterns: a value assigned to a sensitive name, a cloud access key id, a long hex string.
ASSIGNMENT = """(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 12
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_STRING = "[0-9a-f]{16,}"
# Candidate tokens for the randomness tests.
CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

# P-values are binned on a log scale, with 20 levels per decade down to 1e-10.
_LEVELS_PER_DECADE = 20
_DEEPEST_LEVEL = 200


def scan_secrets(
    docs: DataFrame,
    miss_rate: float = 0.01,
    min_bits: int = 80,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add `secrets`, the findings (`kind`, `start`, `end`) in each full text, sorted by start.

    Offsets are zero-based code points with an exclusive end. An assignment's span covers its value,
    or its name, operator and value if `whole_assignments` is set. Findings of different kinds may
    overlap. Tokens long enough to encode `min_bits` are tested for randomness, and `miss_rate`
    bounds the expected fraction of random tokens among those classified as ordinary text.

    Null and empty texts have no findings. Only the `text` column is read. Duplicate tokens and rows
    are counted once, and empty input produces empty output.
    """
    text = coalesce("text", lit(""))
    thresholds = _rejection_thresholds(
        docs.select(text.alias("text")), miss_rate, min_bits
    )

    def looks_random(match: Column) -> Column:
        return let(
            _score_randomness(match.value, min_bits),
            lambda s: s.level < coalesce(thresholds[s.stratum], lit(_DEEPEST_LEVEL)),
        )

    def extract_value(match: Column) -> Column:
        return regexp_extract(match.value, ASSIGNMENT, 2)

    assignments = F.filter(
        _find_matches(text, ASSIGNMENT),
        lambda m: length(extract_value(m)) >= MIN_ASSIGNED_CHARS,
    )
    if not whole_assignments:
        assignments = transform(
            assignments, lambda m: m.withField("value", extract_value(m))
        )
    matches = {
        "assign": assignments,
        "access": _find_matches(text, ACCESS_KEY),
        "hex": _find_matches(text, HEX_STRING),
        "random": F.filter(_find_matches(text, CANDIDATE), looks_random),
    }
    findings = sort_array(
        concat(*(_to_findings(kind, matches[kind]) for kind in KINDS))
    )
    fields = ("kind", "start", "end")
    secrets = transform(
        findings, lambda x: struct(*(x[name].alias(name) for name in fields))
    )
    return docs.withColumn("secrets", secrets)


def redact_secrets(
    text: ColumnOrName, secrets: ColumnOrName, mask: str = "[SECRET]"
) -> Column:
    """Replace each span in `secrets` with `mask`, merging overlaps. Null text stays null."""
    text, secrets = column(text), column(secrets)
    gap_starts = array_prepend(prefix_scan(secrets["end"], greatest), 0)
    gap_ends = array_append(secrets["start"], length(text))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda lo, hi: when(lo <= hi, substring(text, lo + 1, hi - lo)),
    )
    return when(text.isNotNull(), array_join(gaps, mask))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's `value` and `end` offset, a cumulative sum of match and gap lengths."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = let(lengths, lambda xs: prefix_scan(xs, lambda acc, x: acc + x))
        matches = zip_with(
            values, ends, lambda v, e: struct(v.alias("value"), e.alias("end"))
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _to_findings(kind: str, matches: Column) -> Column:
    return transform(
        matches,
        lambda m: struct(
            (m.end - length(m.value)).alias("start"),
            lit(KINDS.index(kind)).alias("rank"),
            m.end.alias("end"),
            lit(kind).alias("kind"),
        ),
    )


def _score_randomness(token: Column, min_bits: int) -> Column:
    """Return the token's `stratum` and p-value `level`, or null if it cannot be a key."""

    def score_token(alphabet: Column) -> Column:
        p_value = greatest(randomness(token, alphabet), lit(1e-300))
        level = least(floor(-log10(p_value) * _LEVELS_PER_DECADE), lit(_DEEPEST_LEVEL))
        stratum = concat_ws(":", length(alphabet), floor(log2(length(token))))
        has_min_bits = length(token) * log2(length(alphabet)) >= min_bits
        return when(
            has_min_bits, struct(stratum.alias("stratum"), level.alias("level"))
        )

    return let(detect_alphabet(token), score_token)


def _rejection_thresholds(texts: DataFrame, miss_rate: float, min_bits: int) -> Column:
    """Return a map from each stratum to the lowest level that Benjamini-Hochberg rejects.

    Safe to collect: there are under 200 strata (six alphabet sizes times the log2 length buckets).
    """
    candidates = explode_outer(regexp_extract_all("text", lit(CANDIDATE), 0))
    tokens = texts.select(candidates.alias("token")).distinct()
    scores = tokens.select(
        inline_outer(array(_score_randomness(col("token"), min_bits)))
    )
    histogram = scores.filter("stratum IS NOT NULL").groupBy("stratum", "level").count()

    window = Window.partitionBy("stratum")
    share = F.sum("count").over(window.orderBy(desc("level"))) / F.sum("count").over(
        window
    )
    max_p = F.pow(10.0, -col("level") / _LEVELS_PER_DECADE)
    rejected = histogram.withColumn("share", share).filter(
        max_p <= miss_rate * col("share")
    )
    min_levels = rejected.groupBy("stratum").agg(F.min("level")).collect()
    return create_map(*(lit(x) for row in min_levels for x in row)).cast(
        "map<string, bigint>"
    )
