"""Predefined queries over a directory of ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    floor,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from rollbook.llm.language import LanguageIdentifier
from rollbook.llm.licenses import LicenseScanner
from rollbook.llm.mixing import plan_mix
from rollbook.llm.near_duplicates import cluster_near_duplicates
from rollbook.llm.permutation_index import PermutationIndex
from rollbook.llm.quality import QualityModel
from rollbook.llm.recipe import MIXTURE, load_standard_codec
from rollbook.llm.secret_scan import SECRET_PATTERNS, RANDOM_KIND, scan_secrets
from rollbook.llm.top_k import exact_top_k
from rollbook.llm.toxicity import ToxicityModel
from rollbook.llm.training import join_labels
from rollbook.llm.vectors import select_finite_vectors

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _format_spans(spans: Column | str, *fields: str) -> Column:
    """Format an array of structs as ``a:b,a:b``."""
    entries = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(entries, ",")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding.

    Vector components are first quantised to steps of 1/64.
    """
    finite_df = select_finite_vectors(
        _table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    quantised = transform("vector", lambda x: floor(64 * x.cast("double")))
    vectors = finite_df.select(col("id").alias("vec_id"), quantised.alias("embedding"))
    return exact_top_k(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a permutation index for the top five cosine neighbours of every fiftieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.where(col("vec_id") % 50 == 0), k=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a fifth of the documents held out from training."""
    docs = _table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    predictions = LanguageIdentifier.fit(docs.where(~col("held_out"))).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicates."""
    return cluster_near_duplicates(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and toxic passages, with a quarter of the labels held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    labels = _table(spark, data_dir, "labels").where(~held_out)
    scored = ToxicityModel.fit(join_labels(docs, labels, "toxic")).score(docs)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
        _format_spans("passages", "start", "end").alias("passages"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and the strictest terms among them."""
    scanned = LicenseScanner().scan(_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        array_join(sort_array(array_distinct("licenses.license")), ",").alias(
            "licenses"
        ),
        "strictest_terms",
        array_max("licenses.containment").alias("containment"),
        _format_spans("licenses", "license", "start", "end").alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""

    def hash_token_ids(rows):
        packed = (row.values.to_numpy().astype("<u4") for row in rows)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    codec = load_standard_codec()
    return codec.decode(codec.encode(_table(spark, data_dir, "documents"))).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        arrow_udf(hash_token_ids, "string")("ids").alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of copies and words each document contributes to the standard mixture."""
    mix_plan = plan_mix(_table(spark, data_dir, "documents"), MIXTURE)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex matches."""

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda span: span.kind == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    fields = ("kind", "start", "end")
    pattern_spans = F.filter("secrets", lambda span: span.kind != RANDOM_KIND)
    return scan_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        sha2(_format_spans(pattern_spans, *fields), 256).alias("base_sha256"),
        _format_spans("secrets", *fields).alias("spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is likely to be well written.

    A document is graded 0 if it is low quality, 1 if it is well written but toxic, and 2 if it is
    well written and non-toxic. A fifth of the labels are held out.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    ratings = (
        _table(spark, data_dir, "labels").where(~held_out).withColumn("grade", grade)
    )
    scored = QualityModel.fit(join_labels(docs, ratings, "grade")).score(
        docs, at_least=1
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "expected_grade",
        "tail_probability",
        "selected",
    )
