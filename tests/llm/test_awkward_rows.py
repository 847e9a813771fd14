"""Test text operators on nulls, empty and huge texts, duplicates, name clashes and empty input."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, struct

from rollbook.functions.columns import named
from rollbook.llm.language import LanguageIdentifier
from rollbook.llm.licenses import LicenseScanner
from rollbook.llm.mixing import plan_mix
from rollbook.llm.quality import QualityModel
from rollbook.llm.recipe import MIXTURE, load_standard_codec
from rollbook.llm.secret_scan import scan_secrets
from rollbook.llm.toxicity import ToxicityModel
from tests.llm.corpus import make_edge_case_documents
from tests.support import assert_same_table


def labelled(docs):
    return docs.withColumn("label", col("doc_id") % 2)


# Each operator and its expected output values for a null or empty text.
OPERATORS = {
    "language": (
        lambda docs: LanguageIdentifier.fit(docs).identify(docs),
        {"lang_pred": "und", "score": 0.0, "rejected": True},
    ),
    "toxicity": (
        lambda docs: ToxicityModel.fit(labelled(docs)).score(docs),
        {"score": 3.5 / 8, "passages": []},
    ),
    "quality": (
        lambda docs: QualityModel.fit(labelled(docs)).score(docs, at_least=1),
        {"expected_grade": 0.0, "tail_probability": 0.0, "selected": False},
    ),
    "licenses": (
        lambda docs: LicenseScanner().scan(docs),
        {"licenses": [], "strictest_terms": None},
    ),
    "tokens": (lambda docs: load_standard_codec().encode(docs), {"ids": []}),
    "secrets": (scan_secrets, {"secrets": []}),
    "mix": (
        lambda docs: plan_mix(docs, MIXTURE).drop("source_size", "target"),
        {"size": 0, "copies": 0},
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_handles_edge_cases(spark, name):
    operator, defaults = OPERATORS[name]
    docs = make_edge_case_documents(spark).withColumns(
        {column.upper(): lit("old") for column in defaults}
    )
    passthrough = [
        named(column) for column in docs.columns if column.lower() not in defaults
    ]
    result = operator(docs)
    assert len(result.columns) == len(docs.columns)
    assert_same_table(result.select(passthrough), docs.select(passthrough))
    output_rows = result.select("doc_id", struct(*defaults).alias("added")).collect()
    assert [row.added.asDict() for row in output_rows if row.doc_id in (0, 1)] == [
        defaults
    ] * 2
    first, *duplicates = [row.added for row in output_rows if row.doc_id == 6]
    assert duplicates == [first]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    operator, defaults = OPERATORS[name]
    result = operator(make_edge_case_documents(spark).limit(0))
    assert result.collect() == [] and set(defaults) <= set(result.columns)
