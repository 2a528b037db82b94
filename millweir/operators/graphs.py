"""Connected components and reachability over ``(source, target)`` edges.

On long chains, both need a number of iterations logarithmic in the chain length. Each iteration is checkpointed
to shared storage, which truncates the lineage and limits recomputation after an executor loss to one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millweir.operators.joins import lookup_join
from millweir.session import ship_package
from millweir.sources.scratch import IterationCheckpoint, materialize

MAX_EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, max_edges_in_one_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for each integer node that has an edge to another node.

    The component ID is the ID of one of its nodes. Large graphs are reduced by randomised contraction: each
    node merges into its first neighbour in a pseudo-random order, which shrinks any graph by a constant factor
    (Bögeholz, Brand and Todor, ICDE 2020). Once the edge count is at most ``max_edges_in_one_task``, the
    remaining graph is labelled in memory.
    """
    mappings: list[DataFrame] = []
    checkpoint = IterationCheckpoint()
    edges = checkpoint.replace(edges.where(F.col("source") != F.col("target")))
    while edges.count() > max_edges_in_one_task:
        mappings.append(_merge_into_neighbours(edges, seed=len(mappings)))
        edges = checkpoint.replace(_contract_edges(edges, mappings[-1]))

    ship_package(edges.sparkSession)
    labels = checkpoint.replace(
        edges.coalesce(1).mapInArrow(
            _label_small_graph, "node bigint, component bigint"
        )
    )
    for mapping_df in reversed(mappings):
        joined_df = lookup_join(
            mapping_df, labels.withColumnRenamed("node", "into"), ["into"]
        )
        labels = checkpoint.replace(
            joined_df.select("node", F.coalesce("component", "into").alias("component"))
        )
    return labels


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("order"),
            F.col(node_col).alias("node"),
        )

    min_endpoint = F.least(sort_key("source"), sort_key("target"))
    endpoints = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        min_endpoint.alias("first"),
    )
    return materialize(
        endpoints.groupBy("node").agg(
            F.min_by("first.node", "first.order").alias("into")
        )
    )


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for key in ("source", "target"):
        edges = (
            lookup_join(edges, mapping_df.toDF(key, "into"), [key])
            .drop(key)
            .withColumnRenamed("into", key)
        )
    non_loop_edges = edges.where(F.col("source") != F.col("target"))
    undirected_edges = non_loop_edges.select(
        F.least("source", "target"), F.greatest("source", "target")
    )
    return undirected_edges.toDF("source", "target").distinct()


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label components in memory with a vectorised union-find.

    Attach each root to its smallest neighbouring root and compress paths until no edge connects two trees.
    """
    edge_arrays = [
        np.stack([batch["source"].to_numpy(), batch["target"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch(
        {"node": nodes.astype("int64"), "component": nodes[parent].astype("int64")}
    )


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return ``(source, target, hops)`` for the shortest path from each node to every other reachable node.

    Once all paths of up to n hops are known, a longer shortest path is a path of exactly n hops (the *frontier*)
    followed by a known path. Extending by all known paths doubles the search depth, which suits chains. Around a
    high-degree node it would produce many duplicate pairs, so each iteration first caps its step by the join size.
    """
    not_self_loop = F.col("source") != F.col("target")
    checkpoint = IterationCheckpoint()
    paths = checkpoint.replace(
        edges.select("source", "target")
        .where(not_self_loop)
        .distinct()
        .withColumn("hops", F.lit(1))
    )
    depth = 1
    while True:
        frontier = paths.where(F.col("hops") == depth).select(
            "source", F.col("target").alias("via")
        )
        extensions = paths.withColumnRenamed("source", "via")
        if (step := _max_hops_within_join_budget(frontier, extensions)) == 0:
            return paths
        new_paths = lookup_join(
            frontier, extensions.where(F.col("hops") <= step), ["via"], "inner"
        ).where(not_self_loop)
        new_paths = new_paths.select(
            "source", "target", (F.col("hops") + depth).alias("hops")
        )
        paths = checkpoint.replace(
            paths.unionByName(new_paths)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        depth += step


def _max_hops_within_join_budget(frontier: DataFrame, extensions: DataFrame) -> int:
    """Return the largest step, in hops, that keeps the join output within four rows per known pair.

    The result is 0 if the frontier has no outgoing paths, and at least 1 otherwise.
    """
    incoming = frontier.groupBy("via").agg(
        F.count("*").cast("double").alias("arriving")
    )
    outgoing = extensions.groupBy("via", "hops").count().join(incoming, "via", "left")
    hop_stats = (
        outgoing.groupBy("hops")
        .agg(F.sum("count"), F.sum(F.col("count") * F.col("arriving")))
        .collect()
    )
    total_pairs = sum(num_pairs for _, num_pairs, _ in hop_stats)
    join_sizes = list(
        accumulate(num_rows for _, _, num_rows in sorted(hop_stats) if num_rows)
    )
    return (
        max(1, sum(size <= 4 * total_pairs for size in join_sizes)) if join_sizes else 0
    )
