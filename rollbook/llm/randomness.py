"""Distinguish random strings from words and identifiers, using only Spark SQL expressions.

A token's encoding is inferred from its characters. Three tests then compare it with uniform samples
from that alphabet, each producing a z-score:

- ``uniformity``: chi-squared test over the alphabet. Natural language favours a few letters.
- ``runs``: runs test on transitions between digits, uppercase, lowercase and punctuation.
- ``serial``: serial correlation between the alphabet indices of adjacent characters.

For a random token, the z-scores stay near 0 at any length. For a non-random token, they grow with
the square root of its length. This gives a p-value: the probability that a non-random token of the
same length looks this random. The Benjamini-Hochberg procedure then controls the false discovery
rate across a text's tokens.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    cbrt,
    coalesce,
    exp,
    greatest,
    instr,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from rollbook.llm.arrays import bind, total

# Character classes per encoding. A token gets the first encoding that covers all its characters.
ENCODINGS = (
    ("hex", (digits, "abcdef")),
    ("hex", (digits, "ABCDEF")),
    ("base32", ("234567", ascii_uppercase)),
    ("base36", (digits, ascii_lowercase)),
    ("base36", (digits, ascii_uppercase)),
    ("base62", (digits, ascii_uppercase, ascii_lowercase)),
    ("base64url", ("-_", digits, ascii_uppercase, ascii_lowercase)),
    ("base64", ("+/", digits, ascii_uppercase, ascii_lowercase)),
)

# A token is considered non-random if any test's absolute z-score exceeds this threshold.
_Z_SCORE_THRESHOLD = 4.0
# Assumed minimum growth of a non-random token's combined z-score per unit of sqrt(length).
_NON_RANDOM_DRIFT = 0.8
# Chunks overlap by one character, so each adjacent pair appears in exactly one chunk.
_CHUNK_PATTERN = "(?=(.{2,4097})).{1,4096}"


def _build_encoding_struct(name: str, char_classes: tuple[str, ...]) -> Column:
    alphabet = "".join(char_classes)
    class_probs = [len(symbols) / len(alphabet) for symbols in char_classes]
    return struct(
        lit(name).alias("encoding"),
        lit(alphabet).alias("alphabet"),
        lit(sum(p**2 for p in class_probs)).alias("two_alike"),
        lit(sum(p**3 for p in class_probs)).alias("three_alike"),
    )


def _detect_encoding(token: Column) -> Column:
    """Return the encoding, or null if none matches or the token is a word (single-case letters)."""
    candidates = (
        when(
            token.rlike(f"^[{re.escape(''.join(char_classes))}]*+$"),
            _build_encoding_struct(name, char_classes),
        )
        for name, char_classes in ENCODINGS
    )
    return when(~token.rlike("^([a-z]*+|[A-Z]*+)$"), coalesce(*candidates))


def _uniformity_z_score(token: Column, n: Column, code: Column) -> Column:
    """Return the chi-squared statistic as a z-score, using the Wilson-Hilferty transformation."""
    size = F.length(code.alphabet)
    sum_squares = total(
        split(code.alphabet, ""), lambda s: (n - F.length(replace(token, s))) ** 2
    )
    variance = 2 / (9 * (size - 1))
    return (cbrt((sum_squares * size / n - n) / (size - 1)) - 1 + variance) / sqrt(
        variance
    )


def _sum_over_chunks(token: Column, chunk_fn: Callable[[Column], Column]) -> Column:
    """Sum a statistic of adjacent characters by chunk, as a token may be a whole encoded file."""
    return total(regexp_extract_all(token, lit(_CHUNK_PATTERN)), chunk_fn)


def _runs_z_score(token: Column, n: Column, code: Column) -> Column:
    run_pattern = lit("[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+")
    transitions = _sum_over_chunks(
        token, lambda chunk: regexp_count(chunk, run_pattern) - 1
    )
    p_same = code.two_alike
    variance = (n - 1) * p_same * (1 - p_same) + 2 * (n - 2) * (
        code.three_alike - p_same**2
    )
    return ((n - 1) * (1 - p_same) - transitions) / sqrt(variance)


def _serial_correlation_z_score(token: Column, n: Column, code: Column) -> Column:
    size = F.length(code.alphabet)

    def to_centred_index(symbol: Column) -> Column:
        return instr(code.alphabet, symbol) - (size + 1) / 2

    def multiply_adjacent(indices: Column) -> Column:
        num_pairs = F.size(indices) - 1
        return zip_with(
            F.slice(indices, 1, num_pairs),
            F.slice(indices, 2, num_pairs),
            lambda a, b: a * b,
        )

    def sum_products(chunk: Column) -> Column:
        return total(
            bind(transform(split(chunk, ""), to_centred_index), multiply_adjacent)
        )

    return _sum_over_chunks(token, sum_products) / ((size**2 - 1) / 12 * sqrt(n - 1))


def run_randomness_tests(token: Column) -> Column:
    """Return a token's ``encoding`` and three z-scores, or null if no encoding is detected.

    The token must have at least two characters.
    """

    def run_tests(token_info: Column) -> Column:
        tests = {
            "uniformity": _uniformity_z_score,
            "runs": _runs_z_score,
            "serial": _serial_correlation_z_score,
        }
        z_scores = (
            test(token, token_info.n, token_info.code).alias(name)
            for name, test in tests.items()
        )
        results = struct(token_info.code.encoding.alias("encoding"), *z_scores)
        return when(token_info.code.isNotNull(), results)

    n = F.length(token).cast("double")
    return bind(struct(n.alias("n"), _detect_encoding(token).alias("code")), run_tests)


def non_random_p_value(test_results: Column, length: Column) -> Column:
    """Return the probability that a non-random token of this length looks at least this random.

    The result is 1 if the token failed a test or was not tested.
    """
    z_scores = [test_results.uniformity, test_results.runs, test_results.serial]
    z = sum(z_scores) / math.sqrt(len(z_scores)) - _NON_RANDOM_DRIFT * sqrt(length)
    # Page's logistic approximation of the normal CDF (1977).
    cdf = 1 / (1 + exp(-1.5976 * z - 0.070566 * z**3))
    return when(greatest(*map(F.abs, z_scores)) <= _Z_SCORE_THRESHOLD, cdf).otherwise(
        1.0
    )


def filter_by_fdr(candidates: Column, false_discovery_rate: float) -> Column:
    """Filter an array of structs by ``p_value``, using the Benjamini-Hochberg procedure."""

    def filter_significant(items: Column) -> Column:
        step = false_discovery_rate / F.size(items)
        significant = F.filter(
            sort_array(items.p_value), lambda p, rank: p <= step * (rank + 1)
        )
        return bind(
            array_max(significant),
            lambda cutoff: F.filter(items, lambda x: x.p_value <= cutoff),
        )

    return bind(candidates, filter_significant)
