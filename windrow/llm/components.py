"""Distributed connected components, for graphs that may not fit on one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.operators.skew import salted_join
from windrow.storage import Stage


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges so each node points to its local component's minimum node."""
    batches = list(batches)
    if not batches:
        return
    endpoints = np.stack(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    nodes, edges = np.unique(endpoints, return_inverse=True)
    edges = edges.reshape(endpoints.shape)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes[parent] != nodes
    yield pa.record_batch(
        [nodes[is_non_root], nodes[parent][is_non_root]], ["node", "component"]
    )


def connected_components(
    edges_df: DataFrame, stage: Stage, edges_per_task: int
) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the minimum node reachable from it.

    ``edges_df`` is a materialized table of two long columns. Each task contracts its partition.
    Until the labels converge, each iteration applies pointer jumping, repartitions by node and
    contracts again. No task holds much more than ``edges_per_task`` edges, regardless of component
    size, and ``stage`` materializes each iteration to avoid recomputation after a failure.
    """
    num_partitions = max(math.ceil(edges_df.count() / edges_per_task), 1)

    def contract_partitions(partitioned_df: DataFrame) -> DataFrame:
        return stage(
            partitioned_df.mapInArrow(_contract_edges, "node bigint, component bigint")
        )

    pointers_df = contract_partitions(edges_df.repartition(num_partitions))
    while num_partitions > 1:
        parents_df = pointers_df.groupBy("node").agg(F.min("component"), F.count("*"))
        parents_df = stage(parents_df.toDF("component", "least", "pointers"))
        counts_df = stage(pointers_df.groupBy("component").count())
        conflicts_df = parents_df.filter(F.col("pointers") > 1)
        if conflicts_df.isEmpty() and parents_df.join(counts_df, "component").isEmpty():
            break
        joined_df = salted_join(
            pointers_df, parents_df, ["component"], "node", "left", counts_df
        )
        updated_df = joined_df.select(
            "node", F.coalesce("least", "component").alias("component")
        )
        pointers_df = contract_partitions(
            updated_df.repartition(num_partitions, "node")
        )
    return pointers_df
