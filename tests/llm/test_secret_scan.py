"""Tests for secret scanning against Python regexes and generated keys. All credentials are fake."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise
from math import cbrt, erfc, floor, log2, sqrt

import pytest
from pyspark.sql.functions import col, lit

from haulometer.llm.queries import secret_spans
from haulometer.llm.randomness import (
    ALPHABETS,
    detect_alphabet,
    run_randomness_tests,
    combined_p_value,
)
from haulometer.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.support import (
    make_documents_df,
    prose,
    uses_python_workers,
    sort_rows_null_safe,
)

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    re.I | re.A,
)
FRAGMENTS = "token Secret API_KEY apikey paſſword = : \" ' abc 0123456789abcdef AKIA ABCDEFGH 😀 é .".split()
FRAGMENTS += [" ", "\n"]


def reference_spans(text):
    spans = [
        (m.start(), 0, m.end())
        for m in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, kind, end in sorted(spans)
    ]


def reference_p_values(token):
    """Compute the p-values of the four randomness tests using the exact normal survival function."""
    alphabet = next(
        symbols for symbols in ALPHABETS.values() if set(token) <= set(symbols)
    )
    n, k = len(token), len(alphabet)

    def normal_sf(z):
        return erfc(z / sqrt(2)) / 2

    def chi_squared_sf(statistic, dof):
        return normal_sf(
            (cbrt(statistic / dof) - 1 + 2 / (9 * dof)) / sqrt(2 / (9 * dof))
        )

    def compute_pearson_statistic(categorize):
        observed = Counter(map(categorize, token))
        sizes = Counter(map(categorize, alphabet))
        return (
            sum(
                (observed[category] - n * size / k) ** 2 / (n * size / k)
                for category, size in sizes.items()
            ),
            len(sizes) - 1,
        )

    (statistic, mean), variance = (
        compute_pearson_statistic(str),
        2 * (k - 1) * (n - 1) / n,
    )
    dof = 2 * variance * (n / (k + 2 * n - 6)) ** 2
    products = [
        a * b
        for a, b in pairwise(alphabet.index(symbol) - (k - 1) / 2 for symbol in token)
    ]
    crossings = sum(product < 0 for product in products)
    return (
        chi_squared_sf(dof + (statistic - mean) * sqrt(2 * dof / variance), dof),
        chi_squared_sf(
            *compute_pearson_statistic(
                lambda symbol: (symbol.isupper(), symbol.islower())
            )
        ),
        2 * normal_sf(abs(n - 1 - 2 * crossings) / sqrt(n - 1)),
        2 * normal_sf(abs(sum(products)) / ((k * k - 1) / 12) / sqrt(n - 1)),
    )


def reference_benjamini_hochberg(p_values, fdr):
    """Return the tokens rejected by the Benjamini-Hochberg procedure, applied per length bucket."""
    length_buckets = defaultdict(list)
    rejected = set()
    for token in sorted(p_values, key=p_values.get):
        length_buckets[floor(2 * log2(len(token)))].append(token)
    for tokens in length_buckets.values():
        significant_ranks = [
            rank
            for rank, token in enumerate(tokens, 1)
            if p_values[token] <= fdr * rank / len(tokens)
        ]
        rejected.update(tokens[: max(significant_ranks, default=0)])
    return rejected


def generate_fake_keys(encoding, length, count):
    rng = random.Random(f"{encoding}{length}")
    return ["".join(rng.choices(ALPHABETS[encoding], k=length)) for _ in range(count)]


def get_flagged_tokens(spark, tokens):
    rows = (
        find_secrets(make_documents_df(spark, tokens))
        .where("exists(secrets, span -> span.kind = 'random')")
        .collect()
    )
    return {row.text for row in rows}


def test_pattern_spans_match_python_regexes(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)]
    texts += [
        None,
        "",
        "token:token :abcdefg",
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        "a" * 23,
        "a" * 24,
    ]
    texts += [
        "é token=abcdef " * 1024,
        f"{prose(0, 300_000)} token=abcdef",
        "0f" * 100_000,
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = secret_spans(spark, str(tmp_path))
    assert not uses_python_workers(result_df)
    for text, row in zip(texts, sorted(result_df.collect()), strict=True):
        expected = reference_spans(text or "")
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected


def test_infers_encoding_from_characters(spark):
    expected = {
        "09af": "hex",
        "09AF": "upper hex",
        "AZ27": "base32",
        "az09": "base36",
        "aZ0": "base62",
        "a+/": "base64",
    }
    result_df = make_documents_df(spark, list(expected)).select(
        "text", detect_alphabet(col("text"))
    )
    assert dict(result_df.collect()) == {
        token: ALPHABETS[name] for token, name in expected.items()
    }


def test_each_randomness_test_detects_its_target_pattern(spark):
    test_by_token = {
        "00aa0a0aa00a0aaa000a0aa0a00aa0a0": "symbols",
        "Qmfzaxkbwhtcyjdvgnrepslui7oaqzmb": "classes",
        "08192a3b4c5d6e7f08192a3b4c5d6e7f": "runs",
        "0123456789abcdeffedcba9876543210": "serial",
    }
    for token, p_values in (
        make_documents_df(spark, list(test_by_token))
        .select("text", run_randomness_tests(col("text")))
        .collect()
    ):
        assert p_values[test_by_token[token]] < 1e-5
        assert test_by_token[token] == "symbols" or p_values.symbols > 0.3


def test_p_values_and_rejections_match_python_reference(spark):
    keys = [
        key
        for name in ("hex", "base32", "base62")
        for size in (24, 60)
        for key in generate_fake_keys(name, size, 80)
    ]
    # Sort increasingly long key prefixes to cover the full range of p-values.
    tokens = [
        f"{''.join(sorted(key[: n % 40]))}{key[n % 40 :]}2"
        for n, key in enumerate(keys)
    ]
    expected = {token: reference_p_values(token) for token in tokens}
    for token, p_values in (
        make_documents_df(spark, tokens)
        .select("text", run_randomness_tests(col("text")))
        .collect()
    ):
        assert tuple(p_values) == pytest.approx(expected[token], rel=0.004)

    # P-values are binned in 9% steps. The rounding error can only cause extra tokens to be flagged.
    combined = {
        token: min(4 * min(p_values), 1) for token, p_values in expected.items()
    }
    must_reject, may_reject = (
        reference_benjamini_hochberg(combined, 0.01 * factor)
        for factor in (0.91, 1.004)
    )
    assert (
        len(must_reject) > 50
        and must_reject <= set(tokens) - get_flagged_tokens(spark, tokens) <= may_reject
    )


def test_p_values_are_calibrated_for_random_keys(spark):
    keys = [
        key
        for name in ("hex", "base32", "base64")
        for length in (20, 64)
        for key in generate_fake_keys(name, length, 500)
    ]
    p_values = [
        p
        for (p,) in make_documents_df(spark, keys)
        .select(combined_p_value(col("text")))
        .collect()
    ]
    for alpha in (0.01, 0.05):
        assert alpha / 4 < sum(p <= alpha for p in p_values) / len(keys) < 1.5 * alpha


def test_distinguishes_keys_from_identifiers_paths_and_patterns(spark):
    keys = [
        key
        for name in ("upper hex", "base62", "base64url")
        for key in generate_fake_keys(name, 40, 100)
    ]
    non_secrets = [
        "internationalisations",
        "state-of-the-art-tokenizer",
        "AbstractSingletonProxyFactoryBean",
        "src/main/java/com/example/Main",
        "MAXIMUM_NUMBER_OF_RETRIES",
        "12345678901234567890123",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
        "Xx1Xx1Xx1Xx1Xx1Xx1Xx1Xx1",
    ]
    flagged = get_flagged_tokens(spark, keys + non_secrets)
    assert flagged <= set(keys) and len(flagged) >= 0.98 * len(keys)


@pytest.mark.parametrize("key_length, is_reported", [(24, True), (200, False)])
def test_borderline_token_is_evaluated_within_its_length_bucket(
    spark, key_length, is_reported
):
    # This token's p-value is significant in isolation, but expected by chance among hundreds of random keys.
    borderline_token = "getUser4ccountByName2Key"
    assert (
        1e-3
        < spark.range(1).select(combined_p_value(lit(borderline_token))).first()[0]
        < 0.2
    )
    tokens_df = make_documents_df(
        spark, [borderline_token, *generate_fake_keys("base62", key_length, 600)]
    )
    (row,) = (
        find_secrets(tokens_df, false_discovery_rate=0.25).where("doc_id = 0").collect()
    )
    assert bool(row.secrets) == is_reported


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, tmp_path):
    (key,) = generate_fake_keys("hex", 40, 1)
    expected_by_input = {
        f'é token = "{key}" and 😀 {key}': 'é [SECRET]" and 😀 [SECRET]',
        "passwd:abcdef\n" * 600: "[SECRET]\n" * 600,
        "token = short": "token = short",
        "": "",
        None: None,
    }
    make_documents_df(spark, [*expected_by_input] * 2, [None] * 10).write.parquet(
        str(tmp_path / "given")
    )
    input_df = spark.read.parquet(str(tmp_path / "given"))
    redacted_df = redact_secrets(input_df)
    assert redacted_df.columns == input_df.columns and not uses_python_workers(
        redacted_df
    )
    assert sort_rows_null_safe(redacted_df.select("text")) == sort_rows_null_safe(
        zip([*expected_by_input.values()] * 2)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []
