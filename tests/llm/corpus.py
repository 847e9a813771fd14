"""Synthetic test documents and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import create_df

SYLLABLES = {
    "north": ("sk", "ov", "ald", "ur", "ing", "hv", "ett", "jo", "rm", "ek"),
    "south": ("la", "mi", "zo", "que", "ra", "ci", "po", "ne", "ba", "lli"),
    "east": ("ка", "ри", "ст", "ов", "ны", "же", "пр", "ум", "ля", "до"),
    "west": ("wy", "fh", "xw", "gy", "dw", "yf", "cw", "fy", "wg", "yx"),
}
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def generate_text(num_words: int, seed: int, language: str = "north") -> str:
    rng = random.Random(f"{language}{seed}")
    syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with unique placeholders."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), "doc_id bigint, text string")


def in_order(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, empty and huge texts, duplicates and conflicting column names."""
    extra_columns = (
        "key",
        "plan",
        "id",
        "label",
        "score",
        "size",
        "node",
        "a.b",
        "KEY_",
    )
    texts = [
        None,
        "",
        " \n",
        "\x00\U0001f600",
        generate_text(300_000, 1),
        generate_text(30, 2),
        generate_text(30, 2),
    ]
    rows = [(doc_id, text, "north", "web", 0) for doc_id, text in enumerate(texts)]
    rows += [rows[-1], (None, generate_text(30, 3), None, None, None), (None,) * 5]
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in extra_columns)]
    )
    return create_df(spark, [(*row, *extra_columns) for row in rows], schema)
