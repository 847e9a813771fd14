"""Prepare labelled text datasets for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    lit,
    row_number,
    xxhash64,
)

from rollbook.functions.columns import named

MAX_LABELS = 256
_BROADCAST_LABEL_ROWS = 1_000_000


def join_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``text`` and ``label`` of each labelled document. Null ids never match.

    The label table is usually small relative to the corpus. Up to a million rows are broadcast to
    avoid shuffling the text; larger tables use a shuffle join.
    """
    labels_df = labels.select(
        named(id_column).alias("id"), named(label_column).alias("label")
    ).dropna()
    if labels_df.count() <= _BROADCAST_LABEL_ROWS:
        labels_df = broadcast(labels_df)
    texts_df = docs.select(
        named(id_column).alias("id"), named(text_column).alias("text")
    )
    return texts_df.join(labels_df, "id").select("text", "label")


def select_labelled_examples(
    examples: DataFrame, text_column: str, label_column: str
) -> DataFrame:
    """Select ``text`` and ``label`` from labelled rows. Null text becomes an empty string."""
    text = coalesce(named(text_column), lit(""))
    return examples.select(
        text.alias("text"), named(label_column).alias("label")
    ).dropna()


def _aggregate_by_label(df: DataFrame, agg_expr: Column) -> dict:
    rows = df.groupBy("label").agg(agg_expr).orderBy("label").take(MAX_LABELS + 1)
    if len(rows) > MAX_LABELS:
        raise ValueError(f"A model can tell at most {MAX_LABELS} labels apart")
    return dict(rows)


def label_counts(examples: DataFrame) -> dict:
    """Count examples per label, in label order. Raise if there are over ``MAX_LABELS`` labels."""
    return _aggregate_by_label(examples, count("*"))


def sample_per_label(examples: DataFrame, size: int, column: str = "text") -> DataFrame:
    """Sample up to ``size`` distinct values of ``column`` per label, taking the smallest hashes.

    Each label's approximate distinct count sets a hash cutoff that keeps slightly more than
    ``size`` values. Only those are shuffled, and the sample does not depend on row order.
    """
    value_hash = xxhash64(column)
    distinct_counts = _aggregate_by_label(
        examples, approx_count_distinct(value_hash, 0.02)
    )
    if not distinct_counts:
        return examples
    count_map = create_map(
        *(lit(value) for item in distinct_counts.items() for value in item)
    )
    within_cutoff = (value_hash / 2.0**64 + 0.5) * count_map[
        col("label")
    ] <= 1.25 * size + 50
    rank = row_number().over(Window.partitionBy("label").orderBy(value_hash, column))
    ranked_df = examples.where(within_cutoff).distinct().withColumn("place", rank)
    return ranked_df.where(col("place") <= size).drop("place")
