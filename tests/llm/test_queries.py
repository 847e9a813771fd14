"""Tests for the built-in queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm import queries
from rollbook.llm.recipe import load_standard_codec
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    replace_words,
    generate_text,
)
from tests.support import assert_same_table, create_df


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def join_with_documents(spark, data_dir, query):
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    rows = (
        query(spark, data_dir)
        .join(docs, "doc_id")
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert len({row.doc_id for row in rows}) == len(rows) == docs.count()
    return rows


def test_top_inner_products_match_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(queries.TOP_INNER_PRODUCTS_SQL).to_arrow_table()
    assert_same_table(queries.top_inner_products(spark, data_dir), expected)


def test_nearest_neighbours_meet_recall_target(spark, data_root):
    embeddings_df = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").orderBy(
        "vec_id"
    )
    vectors = np.array([row.embedding for row in embeddings_df.collect()])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:6]
    actual = queries.nearest_neighbours(spark, f"{data_root}/sf0.1").collect()
    assert len(actual) == nearest[::50].size
    assert np.mean([row.vec_id in nearest[row.query_id] for row in actual]) >= 0.95


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    rows = join_with_documents(spark, data_dir, queries.document_languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99
    assert not any(row.rejected for row in rows if row.quality)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    rows = join_with_documents(spark, f"{data_root}/sf0.1", queries.toxicity_scores)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.predicted for row in rows if row.held_out and row.toxic == 1])
        >= 0.85
    )
    assert (
        np.mean([row.predicted for row in rows if row.held_out and row.toxic == 0])
        <= 0.02
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, out_dir):
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    id_hash = crc32(col("doc_id").cast("string"))
    flipped_toxic = when(id_hash % 4 == 2, 1 - col("toxic")).otherwise(col("toxic"))
    masked_lang = when(id_hash % 5 == 0, "xx").otherwise(col("lang"))
    labels.withColumn("toxic", flipped_toxic).write.parquet(f"{out_dir}/labels.parquet")
    docs.withColumn("lang", masked_lang).repartition(3).write.parquet(
        f"{out_dir}/documents.parquet"
    )
    for query in (queries.toxicity_scores, queries.document_languages):
        assert_same_table(query(spark, out_dir), query(spark, data_dir))


def test_quality_accuracy_on_held_out_documents(spark, data_dir):
    rows = join_with_documents(spark, data_dir, queries.quality_grades)
    labelled_rows = [row for row in rows if row.held_out and row.quality is not None]
    assert np.mean([row.selected == row.quality for row in labelled_rows]) >= 0.95


def test_documents_with_a_notice_have_a_license(spark, data_dir):
    for row in join_with_documents(spark, data_dir, queries.document_licenses):
        assert bool(row.licenses) == bool(re.search("(?i)license|reserved", row.text))


def test_exact_duplicates_share_a_cluster(spark, data_dir):
    rows = join_with_documents(spark, data_dir, queries.near_duplicates)
    texts = {row.text for row in rows}
    assert len({(row.text, row.class_id) for row in rows}) == len(texts)
    assert 0.95 * len(texts) < len({row.class_id for row in rows}) < len(texts)


def test_token_digests_match_reference_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    for row in join_with_documents(spark, data_dir, queries.token_round_trip):
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        assert row[1:4] == (len(ids), sha256(np.array(ids, "<u4")), sha256(row.text))


def test_source_mix_upsamples_by_50_percent(spark, data_dir):
    rows = join_with_documents(spark, data_dir, queries.source_mix)
    assert all(
        row.size == len(row.text.split()) and row.taken <= 2 * row.size for row in rows
    )
    target_size = 1.5 * sum(row.size for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        target_size
    )
    assert sum(row.taken for row in rows) == pytest.approx(target_size, rel=0.02)


def test_pipeline_applies_every_stage(spark, out_dir):
    texts = [generate_text(150, seed) for seed in range(40)]
    # Fake password used only as test data.
    texts += [
        f"{generate_text(150, 40)} password=hunter2hunter2",
        texts[0],
        replace_words(texts[1], 1, 0),
        "123",
    ]
    rows = [(n, text, "north", "ab"[n % 2], len(text)) for n, text in enumerate(texts)]
    rows.append((99, generate_text(150, 0, "east"), None, "a", 0))
    create_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{out_dir}/documents.parquet"
    )
    result = load_standard_codec().decode(corpus_pipeline.run(spark, out_dir)).collect()
    expected = [text.replace("hunter2hunter2", "<SECRET>") for text in texts[:41]]
    assert all(
        row.text == expected[row.doc_id] and row.n_chars == len(row.text)
        for row in result
    )
    copies = Counter(row.doc_id for row in result)
    assert {copies[n] for n in range(0, 41, 2)} == {2} and len(result) in (61, 62)


def test_each_stage_handles_edge_case_rows_and_empty_input(spark, out_dir):
    docs = make_edge_case_documents(spark)
    *stage_dfs, last_stage_df = (
        stage(spark, docs, out_dir) for _, stage in corpus_pipeline.PIPELINE_STAGES
    )
    assert all(df.columns == docs.columns for df in stage_dfs)
    assert [len(df.collect()) for df in (*stage_dfs[:3], last_stage_df)] == [
        5,
        6,
        10,
        10,
    ]
    assert {row.doc_id for row in stage_dfs[3].collect()} == {3, 4, 5, 6, None}
    docs.limit(0).write.parquet(f"{out_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, out_dir).collect() == []
