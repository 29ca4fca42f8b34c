"""Test secret scanning. All keys and passwords here are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from hailstat.llm.queries import secret_findings
from hailstat.llm.randomness import ENCODINGS, detect_alphabet, battery, randomness
from hailstat.llm.secret_scan import KINDS, redact_secrets, scan_secrets
from hailstat.sources.dataset import table_path
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    collect_and_check_passthrough,
    with_conflicting_columns,
)

# Secret kind -> (regex, capture group holding the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
FRAGMENTS = [
    *(
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "secret",
        "ſecret",
        "toKen",
        "=",
        ": ",
        " = '",
        '"',
    ),
    *(
        "AKIA",
        "ABCDEF1",
        "01234567",
        "abcdef0",
        "a/b+c.",
        " ",
        "\n",
        "😀",
        "é",
        "token=",
        "secret:",
    ),
]
NON_SECRET_TOKENS = [
    "counterrevolutionaries",
    "AbstractSingletonProxyFactoryBean",
    "MAXIMUM_NUMBER_OF_CONNECTIONS",
    "usr/local/share/applications/editor",
    "123e4567-e89b-12d3-a456-426614174000",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "A0F1" * 10,
    "-" * 80,
]


def keys(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(f"{encoding} {length}")
    return [
        "".join(rng.choices(ENCODINGS[encoding][1], k=length)) for _ in range(count)
    ]


def find_secrets_by_regex(text: str) -> list[dict]:
    findings = [
        {"kind": kind, "start": match.start(group), "end": match.end(group)}
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(
        findings, key=lambda finding: (finding["start"], KINDS.index(finding["kind"]))
    )


def get_flagged_random_tokens(spark, tokens: list[str]) -> set[str]:
    docs = documents(
        spark, [(n, f"é😀 {token}, and more") for n, token in enumerate(tokens)]
    )
    spans = scan_secrets(docs).select("text", inline("secrets")).collect()
    return {span.text[span.start : span.end] for span in spans if span.kind == "random"}


def evaluate_on_tokens(spark, tokens: list[str], score_fn) -> dict:
    token = col("text")
    docs = documents(spark, list(enumerate(tokens))).withColumn(
        "alphabet", detect_alphabet(token)
    )
    return dict(docs.select(token, score_fn(token, col("alphabet"))).collect())


def test_known_secret_formats_match_reference_regexes(spark):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=300))) for n in range(150)
    ] + make_edge_case_documents()
    rows += [(1, "token: secret :abcdefghijklmnop"), (2, "0123456789abcdef " * 20_000)]
    rows += [
        (
            3,
            f"AKIA{'A' * 13} AKIA{'A' * 14} token={'x' * 11} token={'x' * 12} {'a' * 15}",
        )
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "secrets", lit("old")
    )
    results = collect_and_check_passthrough(scan_secrets(docs))
    assert len(results) == len(rows)
    for row in results:
        pattern_findings = [
            finding for finding in row["secrets"] if finding["kind"] != "random"
        ]
        assert pattern_findings == find_secrets_by_regex(row["text"] or "")


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = [
        ("😀 Token = 'abcdefghijkl'", (1, 0, 0), "assign:2:23"),
        ("password = abcdefghijk", (0, 0, 0), ""),
        ("api_key:0123456789abcdef", (1, 0, 1), "assign:0:24,hex:8:24"),
        (f"my secret: AKIA{'Z' * 14}", (1, 1, 0), "assign:3:29,access:11:29"),
        (None, (0, 0, 0), ""),
    ]
    docs = documents(spark, [(n, text) for n, (text, _, _) in enumerate(cases)])
    metadata_columns = {
        "lang": lit("en"),
        "source": lit("web"),
        "n_chars": F.length("text"),
    }
    docs.withColumns(metadata_columns).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    assert sorted(secret_findings(spark, str(tmp_path)).collect()) == [
        (n, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for n, (_, counts, spans) in enumerate(cases)
    ]


def test_detects_random_keys_in_every_encoding_without_false_positives(spark):
    random_keys = {
        key
        for encoding in ENCODINGS
        for length in (26, 40, 100)
        for key in keys(encoding, length, 20)
    }
    flagged = get_flagged_random_tokens(spark, [*random_keys, *NON_SECRET_TOKENS])
    assert flagged <= random_keys and len(flagged) >= 0.98 * len(random_keys)


def test_rejections_follow_benjamini_hochberg_per_length_bucket(spark):
    biased_keys = [key[:12] + key[12:].lower() for key in keys("base62", 40, 200)]
    tokens = [key for key in biased_keys + keys("base62", 41, 200) if not key.islower()]
    p_values = evaluate_on_tokens(spark, tokens, randomness)

    def get_retained_tokens(fdr: float) -> set[str]:
        sorted_p_values = sorted(p_values.values())
        cutoff = max(
            p
            for rank, p in enumerate(sorted_p_values, 1)
            if p <= fdr * rank / len(sorted_p_values)
        )
        return {token for token, p in p_values.items() if p > cutoff}

    long_keys = keys("base62", 200, 600)
    flagged = get_flagged_random_tokens(
        spark, tokens + tokens[:5] * 50 + long_keys
    ) - set(long_keys)
    assert (
        get_retained_tokens(0.01)
        <= flagged
        <= get_retained_tokens(0.01 / 10**0.05)
        < set(tokens)
    )


def test_randomness_p_values_match_reference_formulas(spark):
    def normal_tail(z: float) -> float:
        return math.erfc(z / math.sqrt(2)) / 2

    for token, p_values in evaluate_on_tokens(
        spark, keys("hex", 200, 30), battery
    ).items():
        centred = [int(symbol, 16) - 7.5 for symbol in token]
        products = [a * b for a, b in zip(centred, centred[1:])]
        chi2 = sum(count**2 for count in Counter(token).values()) * 16 / 200 - 200
        series = sum(
            chi2 ** (j - 0.5) / math.prod(range(1, 2 * j, 2)) for j in range(1, 8)
        )
        expected = [
            2 * normal_tail(chi2**0.5)
            + math.sqrt(2 / math.pi) * math.exp(-chi2 / 2) * series,
            2
            * normal_tail(
                abs(sum(map(str.isdigit, token)) - 125) / math.sqrt(200 * 60 / 256)
            ),
            2
            * normal_tail(
                abs(2 * sum(product < 0 for product in products) - 199) / math.sqrt(199)
            ),
            2 * normal_tail(abs(sum(products)) / 21.25 / math.sqrt(199)),
        ]
        assert p_values == pytest.approx(expected, rel=0.08, abs=0.004)


def test_redaction_masks_overlapping_findings_once(spark):
    rows = [
        (1, "😀 token=xyz0123456789abcdef! 0123456789abcdef"),
        (2, "plain"),
        (3, None),
        (4, ""),
    ]
    redacted_df = scan_secrets(documents(spark, rows)).select(
        "doc_id", redact_secrets("text", "secrets", "*")
    )
    assert dict(redacted_df.collect()) == {
        1: "😀 token=*! *",
        2: "plain",
        3: None,
        4: "",
    }


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
