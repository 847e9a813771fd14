"""Detect and redact secrets using only Spark SQL expressions, with no shuffles or Python UDFs.

Three regex patterns match common secret formats. Randomness tests detect keys in other formats.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from rollbook.functions.columns import named
from rollbook.llm.arrays import bind, cumulative_sum
from rollbook.llm.randomness import (
    run_randomness_tests,
    filter_by_fdr,
    non_random_p_value,
)


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one secret format. ``group`` captures the secret and must end the match."""

    kind: str
    regex: str
    least_length: int
    group: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        least_length=12,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", least_length=18),
    SecretPattern("hex", "[0-9a-f]{16,}", least_length=16),
)
RANDOM_KIND = "random"

# Big-endian, with four bytes for every code point. Decoding drops one leading byte order mark.
_FIXED_WIDTH = "UTF-32"
_ORDER_MARK = codecs.BOM_UTF32_BE


def _find_matches(text: Column, regex: str) -> Column:
    """Return the ``token``, ``start`` and ``end`` of each leftmost, non-overlapping match.

    Spark does not return match offsets, so they are derived from cumulative match and gap lengths.
    """

    def build_match(token: Column, end: Column) -> Column:
        start = end - F.length(token)
        return struct(token.alias("token"), start.alias("start"), end.alias("end"))

    def add_offsets(tokens: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(tokens))
        lengths = zip_with(
            gaps, tokens, lambda gap, token: F.length(gap) + F.length(token)
        )
        matches = zip_with(tokens, cumulative_sum(lengths), build_match)
        return when(size(tokens) > 0, matches).otherwise(array())

    return bind(regexp_extract_all(text, lit(regex), 0), add_offsets)


def _build_span(match: Column, order: int, kind: str, **overrides: Column) -> Column:
    """Build a span struct. Spans sort by their first two fields, ``start`` and ``order``."""
    fields = {
        "start": match.start,
        "order": lit(order),
        "end": match.end,
        "kind": lit(kind),
        "secret_start": match.start,
        "encoding": lit(None).cast("string"),
        "p_value": lit(None).cast("double"),
    }
    return struct(*(value.alias(name) for name, value in (fields | overrides).items()))


def _find_pattern_spans(text: Column, order: int, pattern: SecretPattern) -> Column:
    def to_span(match: Column) -> Column:
        length = F.length(regexp_extract(match.token, pattern.regex, pattern.group))
        return _build_span(match, order, pattern.kind, secret_start=match.end - length)

    spans = transform(_find_matches(text, pattern.regex), to_span)
    return F.filter(
        spans, lambda span: span.end - span.secret_start >= pattern.least_length
    )


def _find_random_spans(
    text: Column, least_length: int, false_discovery_rate: float
) -> Column:
    def to_span(match: Column) -> Column:
        def build_scored_span(token: Column, test_results: Column) -> Column:
            p_value = non_random_p_value(test_results, F.length(token))
            return _build_span(
                match,
                len(SECRET_PATTERNS),
                RANDOM_KIND,
                encoding=test_results.encoding,
                p_value=p_value,
            )

        unpadded = rtrim(match.token, lit("="))
        return bind(
            unpadded,
            lambda token: bind(
                run_randomness_tests(token), lambda t: build_scored_span(token, t)
            ),
        )

    char_class = "[A-Za-z0-9+/_-]"
    token_regex = f"(?<!{char_class}){char_class}{{{least_length},}}(?:={{1,2}}+(?!{char_class}))?"
    return filter_by_fdr(
        transform(_find_matches(text, token_regex), to_span), false_discovery_rate
    )


def find_secret_spans(
    text: Column, least_length: int = 20, false_discovery_rate: float = 0.05
) -> Column:
    """Return a text's secret spans, sorted by ``start``, then by kind in ``SECRET_PATTERNS`` order.

    ``start`` and ``end`` are code point offsets, end exclusive. ``secret_start`` is the offset of
    the value in an assignment, and equals ``start`` otherwise. Tokens of at least ``least_length``
    characters that pass the randomness tests have ``kind`` set to ``random``, plus an ``encoding``
    and a ``p_value``. Spans of different kinds may overlap. Null or empty text has no spans.
    """
    if least_length < 2 or not 0 <= false_discovery_rate < 1:
        raise ValueError(
            "least_length must be 2 or more, and false_discovery_rate under 1"
        )

    def find_spans(full_text: Column) -> Column:
        pattern_spans = (
            _find_pattern_spans(full_text, *indexed)
            for indexed in enumerate(SECRET_PATTERNS)
        )
        spans = concat(
            *pattern_spans,
            _find_random_spans(full_text, least_length, false_discovery_rate),
        )
        return transform(sort_array(spans), lambda span: span.dropFields("order"))

    return bind(coalesce(text, lit("")), find_spans)


def redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace the secret in each span with ``placeholder``, merging overlapping secrets.

    Spark resolves a string offset by scanning from the start, so the text between secrets is
    sliced from fixed-width bytes instead.
    """

    def join_gaps(context: Column) -> Column:
        # With starts and ends sorted separately, unredacted text spans an end to the next start.
        gap_starts = concat(array(lit(0)), sort_array(context.spans.end))
        length = (F.length(context.points) / 4).cast("int")
        gap_ends = concat(sort_array(context.spans.secret_start), array(length))

        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = substring(context.points, 4 * start + 1, 4 * (end - start))
            with_bom = concat(lit(_ORDER_MARK), gap_bytes)
            return when(start <= end, decode(with_bom, _FIXED_WIDTH))

        return array_join(zip_with(gap_starts, gap_ends, extract_gap), placeholder)

    def redact(bound_spans: Column) -> Column:
        code_points = encode(make_valid_utf8(text), _FIXED_WIDTH)
        context = struct(bound_spans.alias("spans"), code_points.alias("points"))
        return when(size(bound_spans) > 0, bind(context, join_gaps)).otherwise(text)

    return bind(spans, redact)


def scan_secrets(
    docs: DataFrame,
    least_length: int = 20,
    false_discovery_rate: float = 0.05,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the ``secrets`` column with the result of :func:`find_secret_spans`.

    Each row is scanned independently and in full, so duplicate rows get the same result and empty
    input gives empty output.
    """
    spans = find_secret_spans(named(text_column), least_length, false_discovery_rate)
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "<SECRET>",
    least_length: int = 20,
    false_discovery_rate: float = 0.05,
    text_column: str = "text",
) -> DataFrame:
    """Replace every secret with ``placeholder``. In an assignment, only the value is replaced.

    All rows and other columns are preserved, and null text stays null.
    """
    text = named(text_column)
    spans = find_secret_spans(text, least_length, false_discovery_rate)
    return docs.withColumn(text_column, redact_spans(text, spans, placeholder))
