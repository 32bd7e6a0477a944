"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from shelfcast.llm.batches import configure_workers
from shelfcast.operators.keys import prepare_for_skew_join
from shelfcast.sources.folders import Location, materialize


def connected_components(
    input_edges: DataFrame, work_dir: Location, edges_per_task: int = 500_000
) -> DataFrame:
    """Return ``node`` and ``component`` (its smallest reachable node) for each non-root node of ``input_edges(a, b)``.

    Each task first contracts its own edges into stars. Each node then takes its smallest neighbour as its parent. An
    iteration redirects the parent edge to the grandparent and moves every other edge to the parents of its endpoints
    (the connect, shortcut and alter steps of Liu and Tarjan), until only stars remain. Path lengths halve with each
    iteration and the edge count never grows. Adjacency lists are never collected: parents are computed by partial
    aggregation, and Spark can split skewed joins. Each iteration is materialized under ``work_dir``.
    """
    stars = _contract_edges(
        materialize(input_edges.select("a", "b"), work_dir), edges_per_task
    )
    edges = materialize(
        _canonicalize_edges(stars.withColumn("moved", lit(True))), work_dir
    )
    while not edges.where("moved").isEmpty():
        parents = prepare_for_skew_join(edges.groupBy("high").agg(F.min("low")))
        edges_with_parents = edges.join(
            parents.toDF("high", "above_high"), "high"
        ).join(parents.toDF("low", "above_low"), "low", "left")
        is_parent_edge = col("low") == col("above_high")
        updated_edges = edges_with_parents.select(
            when(is_parent_edge, col("high")).otherwise(col("above_high")).alias("a"),
            coalesce("above_low", "low").alias("b"),
            (~is_parent_edge | col("above_low").isNotNull()).alias("moved"),
        )
        edges = materialize(_canonicalize_edges(updated_edges), work_dir)
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def with_component_id(
    df: DataFrame, node_col: str, components_df: DataFrame
) -> DataFrame:
    """Add the ``component_id`` for ``node_col``. Root and isolated nodes use their own ID."""
    joined_df = df.join(components_df.toDF(node_col, "component_id"), node_col, "left")
    return joined_df.withColumn("component_id", coalesce("component_id", node_col))


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Compute in memory the smallest node reachable from each zero-indexed node over the ``src``-``dst`` edges."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def build_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[col_name].to_numpy() for col_name in "ab" for batch in buffer]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        return pa.record_batch(
            {
                "a": nodes,
                "b": nodes[
                    local_connected_components(len(nodes), *indices.reshape(2, -1))
                ],
            }
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield build_stars(buffer)
                buffer = []
        if buffer:
            yield build_stars(buffer)

    configure_workers(edges.sparkSession)
    return edges.coalesce(edges.count() // edges_per_task + 1).mapInArrow(
        contract_partition, "a long, b long"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
    return (
        edges.where(col("a") != col("b"))
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
