"""Exact fallback for hot buckets of near-duplicate candidates that are too large for one task.

A prefix filter selects the texts that could still link two components, and regroups them into
buckets with no possible links between them. A bucket's *outliers* (``is_stray``) are the texts
outside its largest component. Each block of outliers is paired with every block in its bucket,
and each pair of blocks forms one *tile*.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrays_zip,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.batches import annotate
from rollbook.llm.weighted_minhash import ROUNDING_FACTOR, ShingleWeights
from rollbook.operators.graphs import find_component_representatives
from rollbook.operators.joins import lookup_join
from rollbook.sources.folders import stage

_HOT_NODE_COLUMNS = ("node", "component", "load", "weight")


def required_block_count(load: Column, tile_characters: int) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold the total ``load``."""
    return ceil(F.sum(load) / tile_characters)


def assign_block(block_count_column: str) -> Column:
    """Hash each ``node`` to a block index, salted by ``bucket`` so assignments vary across buckets."""
    return pmod(xxhash64("bucket", "node"), col(block_count_column))


def _select_prefix_shingles(
    hot_nodes: DataFrame, weights: ShingleWeights, threshold: float
) -> DataFrame:
    """Select each ``shingle`` that could be the rarest one a node shares with a new match.

    The pair's overlap is at most the total weight of that shingle and all more frequent ones, which
    gives an upper bound (``heaviest``) on the match's weight (Xiao et al., "Efficient similarity
    joins for near duplicate detection", 2008). Shingles confined to one component are dropped
    because they cannot create new links.
    """

    def vectorize(texts: list[str]) -> list[tuple]:
        return [
            (keys.view(np.int64), values, values.sum())
            for keys, values in weights.vectors(texts)
        ]

    schema = "shingle array<long>, part array<double>, weight double"
    vectors = stage(annotate(hot_nodes, "text", vectorize, schema).drop("text"))
    node_shingles = vectors.select(
        *_HOT_NODE_COLUMNS, inline(arrays_zip("shingle", "part"))
    )
    shingle_stats = node_shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("node").alias("first_holder"),
        (F.min("component") != F.max("component")).alias("crosses"),
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    overlap = col("overlap")
    min_similarity = threshold * ROUNDING_FACTOR**2
    return (
        lookup_join(node_shingles, shingle_stats.where("crosses"), ["shingle"])
        .withColumn("overlap", F.sum("part").over(frequency_window))
        .where(overlap >= min_similarity * col("weight"))
        .withColumn(
            "heaviest", overlap * (1 + min_similarity) / min_similarity - col("weight")
        )
    )


def _bucket_by_shared_prefix(prefixes: DataFrame) -> DataFrame:
    """Assign each node to one ``bucket``, grouping together nodes that share a prefix shingle."""
    nodes = prefixes.groupBy(*_HOT_NODE_COLUMNS).agg(
        F.max("heaviest").alias("heaviest"),
        collect_set("first_holder").alias("anchors"),
    )
    nodes = stage(nodes)
    representatives = find_component_representatives(
        nodes.select(explode("anchors"), "node")
    )
    return nodes.drop("anchors").join(
        representatives.withColumnRenamed("leader", "bucket"), "node"
    )


def _build_outlier_tiles(bucketed_nodes: DataFrame, tile_characters: int) -> DataFrame:
    """Build tiles that pair each block of a bucket's outliers with every block in that bucket."""
    component_stats = bucketed_nodes.groupBy("bucket", "component").agg(
        count("*").alias("nodes"), F.min("weight").alias("weight")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(struct("nodes", "component"))["component"].alias("largest"),
        F.min("weight").alias("lightest"),
    )
    is_outlier = (col("component") != col("largest")) & (
        col("heaviest") >= col("lightest")
    )
    flagged_nodes = stage(
        lookup_join(bucketed_nodes, bucket_stats, ["bucket"]).withColumn(
            "is_stray", is_outlier
        )
    )
    block_counts = flagged_nodes.groupBy("bucket").agg(
        required_block_count(when(col("is_stray"), col("load")), tile_characters).alias(
            "rows"
        ),
        required_block_count(col("load"), tile_characters).alias("columns"),
    )
    unresolved_nodes = lookup_join(
        flagged_nodes, block_counts.where(col("rows") > 0), ["bucket"]
    )

    def list_blocks(block_count_column: str) -> Column:
        return sequence(lit(0).cast("long"), col(block_count_column) - 1)

    row_block = assign_block("rows")
    column_block = assign_block("columns")
    member_tiles = transform(
        list_blocks("rows"), lambda block: xxhash64("bucket", block, column_block)
    )
    outlier_tiles = transform(
        list_blocks("columns"), lambda block: xxhash64("bucket", row_block, block)
    )
    tiles = when(col("is_stray"), array_union(member_tiles, outlier_tiles)).otherwise(
        member_tiles
    )
    return unresolved_nodes.select("node", "component", explode(tiles).alias("tile"))


def assign_remaining_tiles(
    hot_nodes: DataFrame,
    weights: ShingleWeights,
    threshold: float,
    tile_characters: int,
) -> DataFrame:
    """Assign nodes to comparison tiles, returning one row per ``node`` and ``tile``.

    ``hot_nodes`` must have ``node``, ``component``, ``load`` and ``text`` columns. Any two nodes in
    different components whose similarity meets the threshold share at least one tile.
    """
    return _build_outlier_tiles(
        _bucket_by_shared_prefix(
            _select_prefix_shingles(hot_nodes, weights, threshold)
        ),
        tile_characters,
    )
