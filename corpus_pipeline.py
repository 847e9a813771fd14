"""Pipeline that turns raw documents into a tokenised training mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from rollbook.llm.language import LanguageIdentifier
from rollbook.llm.mixing import mix_sources
from rollbook.llm.near_duplicates import drop_near_duplicates
from rollbook.llm.recipe import MIXTURE, load_standard_codec
from rollbook.llm.secret_scan import redact_secrets
from rollbook.sources.folders import scratch_space, stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``.

    Documents with a null ``lang`` are filtered the same way. Duplicate rows get the same result.
    """
    return LanguageIdentifier.fit(docs).keep_recognised(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster.

    Identical rows count as duplicates, as do all null and empty texts.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. Null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, dropping documents with no words.

    Upsampled rows keep their ``doc_id``. A null source is treated as a separate source.
    """
    return mix_sources(docs, MIXTURE)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded = load_standard_codec().encode(docs)
    return encoded.withColumn("n_tokens", size("ids").cast("long")).drop("text")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("secret_scan", remove_secrets),
    ("source_mix", mix),
    ("bpe_encode", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives an empty result.

    Each stage's output is checkpointed as Parquet in shared storage, so losing an executor only
    recomputes part of one stage. Extra columns pass through unless named ``ids`` or ``n_tokens``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *upstream_transforms, final_transform = (
        transform for _, transform in PIPELINE_STAGES
    )
    with scratch_space(spark) as persist_result:
        for transform in upstream_transforms:
            docs = stage(transform(spark, docs, sf_dir))
        return persist_result(final_transform(spark, docs, sf_dir))
