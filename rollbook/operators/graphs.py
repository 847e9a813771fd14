"""Graph algorithms as iterative joins. Each step is staged, so executor loss reruns only one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from rollbook.operators.joins import lookup_join, union_all
from rollbook.sources.folders import scratch_space, stage


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, by hash on odd iterations."""
    a, b = col("a"), col("b")
    sort_key_a, sort_key_b = (
        xxhash64(lit(iteration), node) if iteration % 2 else node for node in (a, b)
    )
    candidates = edges.select(
        explode(array(a, b)).alias("node"),
        when(sort_key_a <= sort_key_b, a).otherwise(b).alias("leader"),
        least(sort_key_a, sort_key_b).alias("place"),
    )
    return candidates.groupBy("node").agg(min_by("leader", "place").alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each node with its representative, dropping self-loops and duplicate edges."""
    relabelled = edges.join(representatives.toDF("a", "x"), "a").join(
        representatives.toDF("b", "y"), "b"
    )
    remaining_edges = relabelled.where(col("x") != col("y"))
    return remaining_edges.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()


def find_component_representatives(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its component's representative, ``leader``.

    Odd iterations contract each node into a pseudo-random neighbour. This shrinks the graph by a
    constant factor, so even a long chain converges in O(log n) iterations (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). Even iterations use the minimum
    neighbour, which collapses a clique, or a star centred on its minimum node, in one iteration.
    """
    with scratch_space(edge_list.sparkSession) as stage_result:
        edges = stage(edge_list.toDF("a", "b"))
        mappings = []
        while not mappings or not edges.isEmpty():
            mappings.append(stage(_choose_representatives(edges, len(mappings))))
            edges = stage(_contract_edges(edges, mappings[-1]))
        labels = mappings.pop()
        for mapping in reversed(mappings):
            joined = mapping.join(labels.toDF("leader", "last"), "leader", "left")
            labels = joined.select("node", coalesce("last", "leader").alias("leader"))
        return stage_result(labels)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum node (``least``) and ``size``."""
    labels = find_component_representatives(edge_list)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    return lookup_join(labels, components, ["leader"]).select("node", "least", "size")


def hops_from_sources(
    sources: DataFrame, visits: DataFrame, meeting_keys: Sequence[str]
) -> DataFrame:
    """Run a breadth-first search from the single-column ``sources`` over meetings in ``visits``.

    Returns each reachable node, its minimum ``hops``, and the smallest ``nearest_source`` at that
    distance. Traversing the bipartite node-meeting graph avoids generating node pairs. The visits
    are staged once, and each iteration stages only the new frontier.
    """
    (node_column,) = sources.columns
    nearest_source = F.min("nearest_source").alias("nearest_source")
    with scratch_space(visits.sparkSession) as stage_result:
        visits = stage(visits)
        frontiers = [
            stage_result(
                sources.distinct().withColumn("nearest_source", col(node_column))
            )
        ]
        while not frontiers[-1].isEmpty():
            meetings = (
                visits.join(frontiers[-1], node_column)
                .groupBy(*meeting_keys)
                .agg(nearest_source)
            )
            neighbours = (
                lookup_join(visits, meetings, meeting_keys)
                .groupBy(node_column)
                .agg(nearest_source)
            )
            # The graph is undirected, so any visited neighbour is in one of the last two frontiers.
            frontiers.append(
                stage_result(
                    neighbours.join(union_all(frontiers[-2:]), node_column, "left_anti")
                )
            )
    return union_all(
        frontier.select(node_column, lit(hops).alias("hops"), "nearest_source")
        for hops, frontier in enumerate(frontiers)
    )
