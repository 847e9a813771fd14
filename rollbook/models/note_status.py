"""Classify note text to suggest a status for marks that are missing one."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, when

from rollbook.functions.text import has_text
from rollbook.operators.joins import lookup_join
from rollbook.sources.folders import stage

# Tokens are sequences of Unicode letters. Times and room numbers carry no predictive signal.
_WORD = r"[\p{L}\p{M}]+"
# Number of hashed features, which keeps the model size fixed regardless of vocabulary size.
_FEATURES = 1 << 15


def count_marks_by_note(marks: DataFrame) -> DataFrame:
    """Count ``marks`` per non-blank note and status, including null statuses."""
    marks_with_notes = marks.where(has_text(col("note")))
    return stage(
        marks_with_notes.groupBy("note", "status").agg(count("*").alias("marks"))
    )


def _add_sample_weights(examples: DataFrame) -> DataFrame:
    """Weight notes by the square root of their count, rescaled to preserve each status's total.

    With raw counts, one boilerplate note would dominate the term frequencies for its status.
    """
    scale_factors = examples.groupBy("status").agg(
        (F.sum("marks") / F.sum(sqrt("marks"))).alias("scale")
    )
    joined_df = lookup_join(examples, scale_factors, ["status"])
    return joined_df.withColumn("weight", sqrt("marks") * col("scale"))


def train_note_model(counts: DataFrame) -> PipelineModel | None:
    """Fit naive Bayes on tokenized notes, or return ``None`` if no note has a status."""
    examples = counts.dropna(subset="status")
    if examples.isEmpty():
        return None
    indexer = StringIndexer(
        inputCol="status", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(examples)
    stages = [
        RegexTokenizer(inputCol="note", outputCol="words", pattern=_WORD, gaps=False),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=_FEATURES, binary=True
        ),
        NaiveBayes(weightCol="weight", smoothing=0.1),
        IndexToString(
            inputCol="prediction",
            outputCol="suggested_status",
            labels=indexer_model.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(
        indexer_model.transform(_add_sample_weights(examples))
    )


def predict_statuses(model: PipelineModel | None, notes: DataFrame) -> DataFrame:
    """Add a ``suggested_status`` predicted from each ``note``, or null if ``model`` is ``None``."""
    if model is None:
        return notes.withColumn("suggested_status", lit(None).cast("string"))
    return model.transform(notes).select(*notes.columns, "suggested_status")


def evaluate_predictions(model: PipelineModel | None, counts: DataFrame) -> DataFrame:
    """Return each note's predicted status and its labelled, unlabelled and matching mark counts."""

    def sum_marks_where(condition: Column, alias: str) -> Column:
        return F.sum(when(condition, col("marks")).otherwise(0)).alias(alias)

    status = col("status")
    predictions = predict_statuses(model, counts.select("note").distinct())
    note_metrics = (
        counts.join(predictions, "note")
        .groupBy("note", "suggested_status")
        .agg(
            sum_marks_where(status.isNotNull(), "labelled"),
            sum_marks_where(status.isNull(), "unlabelled"),
            sum_marks_where(status == col("suggested_status"), "matches"),
        )
    )
    return note_metrics.select(
        "note", "labelled", "unlabelled", "suggested_status", "matches"
    )
