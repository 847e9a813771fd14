"""Near-duplicate document clustering using weighted MinHash over TF-IDF word shingles.

1. Each text is sketched before any shuffle, and identical texts are deduplicated into one *node*.
2. Nodes whose sketches match in an LSH band share a *bucket*.
3. A bucket's texts are grouped into a *tile*, which verifies their exact weighted Jaccard
   similarity and emits at most one edge per text. An oversized bucket is split into many tiles.
4. The edges define connected components. Each band splits an oversized bucket differently, so a
   group of nearly identical texts is already connected at this point.
5. Any remaining edges in oversized buckets are found exactly by :mod:`rollbook.llm.crowds`, so no
   edge is lost to bucket skew and no task holds more than one tile in memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from rollbook.functions.columns import named
from rollbook.llm.batches import (
    Batches,
    make_text_udf,
    iter_text_chunks,
    unique_column_name,
)
from rollbook.llm.crowds import (
    assign_block,
    required_block_count,
    assign_remaining_tiles,
)
from rollbook.llm.tokens import band_keys, bands_needed
from rollbook.llm.weighted_minhash import (
    ShingleWeights,
    compute_minhash_signatures,
    merge_similar,
)
from rollbook.operators.graphs import find_component_representatives
from rollbook.operators.joins import lookup_join
from rollbook.sources.folders import scratch_space, stage

# Shorter texts still count as this much load, which bounds the number of texts per tile.
_MIN_NODE_LOAD = 2_000
# A tile can hold at least this many texts, regardless of their length.
_MIN_TEXTS_PER_TILE = 4
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Words are split on whitespace and compared case-insensitively. A pair exactly at ``threshold``
    shares no band with probability at most ``miss_rate``; more similar pairs are missed far less
    often. ``tile_characters`` is roughly how much text from one bucket a task compares at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rows_per_band: int = 5
    miss_rate: float = 1e-4
    tile_characters: int = 2_000_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")


def _digest(text: Column) -> Column:
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def _row_key(doc_id: Column, digest: Column) -> Column:
    """Build a non-null join key that spreads duplicate texts across partitions to avoid skew."""
    return concat(digest, coalesce(doc_id.cast("string"), lit("")).cast("binary"))


def _compute_sketches(
    texts_df: DataFrame, weights: ShingleWeights, config: SimilarityConfig
) -> DataFrame:
    rows_per_band = config.rows_per_band
    num_hashes = rows_per_band * bands_needed(
        config.threshold, rows_per_band, config.miss_rate
    )

    def compute_band_keys(texts: list[str]) -> list[np.ndarray]:
        vectors = weights.vectors(texts)
        keys = band_keys(
            compute_minhash_signatures(vectors, num_hashes), rows_per_band
        ).view(np.int64)
        return [
            text_keys if size else text_keys[:0]
            for text_keys, size in zip(keys, vectors.sizes())
        ]

    load = greatest(octet_length("text"), lit(_MIN_NODE_LOAD))
    return texts_df.select(
        "id",
        _digest(col("text")).alias("digest"),
        least(load, lit(config.tile_characters // _MIN_TEXTS_PER_TILE)).alias("load"),
        make_text_udf(compute_band_keys, "array<long>")("text").alias("bands"),
    )


def _get_bucket_members(nodes_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per node per multi-node bucket, with the bucket's number of ``blocks``."""
    members_df = nodes_df.select("node", "load", explode("bands").alias("bucket"))
    buckets_df = members_df.groupBy("bucket").agg(
        count("*").alias("nodes"),
        F.min("node").alias("least"),
        bit_xor(xxhash64("node")).alias("membership"),
        required_block_count(col("load"), config.tile_characters).alias("blocks"),
    )
    # Near duplicates collide in many bands, so deduplicate small buckets with the same nodes.
    distinct_buckets_df = (
        buckets_df.where(col("nodes") > 1)
        .withColumn("crowd", when(col("blocks") > 1, col("bucket")))
        .groupBy("least", "membership", "blocks", "crowd")
        .agg(F.min("bucket").alias("bucket"))
    )
    return lookup_join(
        members_df, distinct_buckets_df.select("bucket", "blocks"), ["bucket"]
    )


def _get_node_texts(
    members_df: DataFrame, nodes_df: DataFrame, texts_df: DataFrame
) -> DataFrame:
    candidates_df = nodes_df.join(members_df, "node", "left_semi")
    keys_df = candidates_df.select(
        "node", _row_key(col("id"), col("digest")).alias("key")
    )
    keyed_df = texts_df.select(
        _row_key(col("id"), _digest(col("text"))).alias("key"), "text"
    )
    return keyed_df.dropDuplicates(["key"]).join(keys_df, "key").select("node", "text")


def _verified_links(
    tiles: DataFrame, weights: ShingleWeights, threshold: float
) -> DataFrame:
    """Return edges between ``component`` ids merged by ``text`` similarity within each ``tile``."""

    def verify_tiles(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["tile"].tolist(),
                batch["component"].tolist(),
                (
                    vector
                    for chunk in iter_text_chunks(batch["text"])
                    for vector in weights.vectors(chunk)
                ),
            )
        )
        edges: set[tuple[int, int]] = set()
        for _, tile_rows in groupby(rows, lambda row: row[0]):
            _, old_components, vectors = zip(*tile_rows)
            new_components = merge_similar(
                vectors, np.array(old_components), threshold
            ).tolist()
            edges.update(
                (new, old)
                for old, new in zip(old_components, new_components)
                if new != old
            )
            if len(edges) >= _EDGES_PER_BATCH:
                yield pa.record_batch(list(map(list, zip(*edges))), ["a", "b"])
                edges = set()
        if edges:
            yield pa.record_batch(list(map(list, zip(*edges))), ["a", "b"])

    partitioned_df = tiles.select("tile", "component", "text").repartition("tile")
    return partitioned_df.sortWithinPartitions("tile").mapInArrow(
        verify_tiles, "a long, b long"
    )


def _relabel_components(rows: DataFrame, representatives_df: DataFrame) -> DataFrame:
    """Replace each merged ``component`` id with the id of its representative."""
    joined_df = lookup_join(
        rows,
        representatives_df.withColumnRenamed("node", "component"),
        ["component"],
        "left",
    )
    return joined_df.withColumn("component", coalesce("leader", "component")).drop(
        "leader"
    )


def _find_connected_components(
    nodes_df: DataFrame,
    texts_df: DataFrame,
    weights: ShingleWeights,
    config: SimilarityConfig,
) -> DataFrame:
    """Return each node's ``digest``, minimum ``id``, number of ``copies`` and ``component``."""
    members_df = stage(_get_bucket_members(nodes_df, config)).withColumn(
        "component", col("node")
    )
    candidates_df = stage(_get_node_texts(members_df, nodes_df, texts_df))

    def merge_components(tiles: DataFrame) -> DataFrame:
        edges_df = _verified_links(
            tiles.join(candidates_df, "node"), weights, config.threshold
        )
        return find_component_representatives(edges_df)

    representatives_df = merge_components(
        members_df.withColumn("tile", xxhash64("bucket", assign_block("blocks")))
    )
    labelled_df = nodes_df.select(
        "digest", "id", "copies", col("node").alias("component")
    )
    labelled_df = _relabel_components(labelled_df, representatives_df)
    oversized_df = members_df.where(col("blocks") > 1)
    if oversized_df.isEmpty():
        return labelled_df
    remaining_df = _relabel_components(
        oversized_df.select("node", "component", "load").distinct(), representatives_df
    )
    tiles = assign_remaining_tiles(
        remaining_df.join(candidates_df, "node"),
        weights,
        config.threshold,
        config.tile_characters,
    )
    return _relabel_components(labelled_df, merge_components(tiles))


def _cluster_texts(
    texts_df: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the ``id`` and ``digest`` of every row, and the component of each distinct digest."""
    weights = ShingleWeights.fit(texts_df.select("text"), config.shingle_words)
    sketches_df = stage(_compute_sketches(texts_df, weights, config))
    distinct_df = sketches_df.groupBy("digest").agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        first("load").alias("load"),
        first("bands").alias("bands"),
    )
    # Staging keeps the generated ids stable. Results do not depend on which node gets which id.
    nodes_df = stage(distinct_df.withColumn("node", monotonically_increasing_id()))
    return sketches_df.select("id", "digest"), _find_connected_components(
        nodes_df, texts_df, weights, config
    )


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, with its cluster's ``class_id`` and ``class_size``.

    A cluster contains documents linked as near duplicates, directly or transitively, and
    ``class_id`` is its minimum id. A text shorter than a shingle is treated as one shingle. A text
    without words is clustered only with identical texts, and null is treated as empty. Duplicate
    rows are preserved and share a cluster. ``class_id`` is null only if every id in the cluster is
    null. Other columns are not read, and empty input gives empty output.
    """
    texts_df = docs.select(
        named(id_column).alias("id"), named(text_column).alias("text")
    )
    with scratch_space(docs.sparkSession) as persist_result:
        digests_df, components_df = _cluster_texts(texts_df, config)
        components_df = stage(components_df)
        clusters_df = components_df.groupBy("component").agg(
            F.min("id").alias("class_id"), F.sum("copies").alias("class_size")
        )
        cluster_lookup_df = lookup_join(
            components_df.select("digest", "component"), clusters_df, ["component"]
        )
        clustered_df = lookup_join(digests_df, cluster_lookup_df, ["digest"])
        return persist_result(
            clustered_df.select(col("id").alias("doc_id"), "class_id", "class_size")
        )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the minimum id, per cluster from :func:`cluster_near_duplicates`.

    All input columns are preserved, regardless of their names.
    """
    doc_id = named(id_column)
    text = named(text_column)
    key_column = unique_column_name(docs, "key")
    with scratch_space(docs.sparkSession) as persist_result:
        _, components_df = _cluster_texts(
            docs.select(doc_id.alias("id"), text.alias("text")), config
        )
        canonical = F.min(struct(col("id").isNull(), "id", "digest"))
        canonical_df = components_df.groupBy("component").agg(
            _row_key(canonical.id, canonical.digest).alias(key_column)
        )
        canonical_df = persist_result(canonical_df.select(key_column))
    keyed_df = docs.withColumn(
        key_column, _row_key(doc_id, _digest(text))
    ).dropDuplicates([key_column])
    return keyed_df.join(canonical_df, key_column, "left_semi").drop(key_column)
