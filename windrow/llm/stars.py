"""Verification of star-shaped candidate edges against full shingle sets.

A group contains hubs and non-hub members, and each hub is compared with the rest of its group.
Large groups are split into blocks, and each tile pairs a block of hubs with one other block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from windrow.llm.frames import broadcast_if_small
from windrow.operators.skew import salted_join
from windrow.storage import Stage


def is_similar(threshold_pct: int, overlap, size, other_size):
    """Return whether Jaccard similarity is at least ``threshold_pct``%, for columns or arrays."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


def _find_tile_edges(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Return a spanning forest of the components connected by similar pairs that include a hub."""
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    shingles = shingle_sets.flatten().to_numpy()
    offsets = lengths_to_offsets(sizes)
    # Build an inverted index. The sets are already sorted, so a stable sort just merges them.
    order = shingles.view(np.uint64).argsort(kind="stable")
    sorted_shingles = shingles[order]
    postings = lengths_to_parent_indices(sizes)[order]
    is_new = np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
    posting_offsets = np.flatnonzero(np.append(is_new, True))
    frequency = np.diff(posting_offsets)
    codes = np.empty_like(order)
    codes[order] = np.cumsum(is_new) - 1

    component = tile["component"].to_numpy().copy()
    in_hub = np.zeros(len(frequency), bool)
    edges = [np.zeros((2, 0), np.int64)]
    for hub in np.flatnonzero(tile["is_hub"]):
        hub_codes = codes[offsets[hub] : offsets[hub + 1]]
        # Prefix filter: a similar set must contain at least one of any max_missing + 1 hub shingles.
        max_missing = len(hub_codes) * (100 - threshold_pct) // 100
        rarest = hub_codes[
            frequency[hub_codes].argpartition(max_missing)[: max_missing + 1]
        ]
        candidates = np.flatnonzero(
            np.bincount(
                postings[concat_ranges(posting_offsets[rarest], frequency[rarest])]
            )
        )
        candidates = candidates[component[candidates] != component[hub]]
        in_hub[hub_codes] = True
        is_shared = in_hub[codes[concat_ranges(offsets[candidates], sizes[candidates])]]
        in_hub[hub_codes] = False
        overlap = list_sums(is_shared, lengths_to_offsets(sizes[candidates]))
        to_merge = np.unique(
            component[
                candidates[
                    is_similar(
                        threshold_pct, overlap, len(hub_codes), sizes[candidates]
                    )
                ]
            ]
        )
        if len(to_merge):
            edges.append(np.stack([to_merge, np.full(len(to_merge), component[hub])]))
            component[np.isin(component, to_merge)] = component[hub]
    return pa.table(list(np.concatenate(edges, axis=1)), ["node", "component"])


def verify_star_candidates(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold_pct: int,
    shingles_per_block: int,
    stage: Stage,
) -> DataFrame:
    """Return verified edges between components. Each tile emits fewer edges than it has members.

    ``members`` has ``group``, ``node``, ``size``, ``component`` and ``is_hub``; ``shingle_sets``
    has each ``node``'s sorted ``shingles``. Members already in the same component are not compared.
    """

    def count_blocks(condition: Column) -> Column:
        num_blocks = F.ceil(
            F.sum(F.when(condition, F.col("size"))) / shingles_per_block
        )
        return F.greatest(F.least(num_blocks, F.count_if(condition)), F.lit(1))

    members = stage(members.distinct())
    is_hub = F.col("is_hub")
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("count"),
        count_blocks(is_hub).alias("hubs"),
        count_blocks(~is_hub).alias("others"),
    )
    # Hub blocks are numbered first and pair with all blocks; the rest pair only with hub blocks.
    hub_blocks = F.col("hubs")
    other_blocks = F.col("others")
    node_hash = F.xxhash64("node")
    block_id = F.when(is_hub, F.pmod(node_hash, hub_blocks)).otherwise(
        hub_blocks + F.pmod(node_hash, other_blocks)
    )
    paired_block_ids = F.sequence(
        F.lit(0), F.when(is_hub, hub_blocks + other_blocks).otherwise(hub_blocks) - 1
    )
    tile_id = F.least(block_id, "met") * (hub_blocks + other_blocks) + F.greatest(
        block_id, "met"
    )
    tile_assignments = stage(
        salted_join(members, stage(group_stats), ["group"], "node")
        .withColumn("met", F.explode(F.array_remove(paired_block_ids, block_id)))
        .select("group", tile_id.alias("tile"), "node", "component", "is_hub")
    )
    return (
        shingle_sets.join(broadcast_if_small(tile_assignments), "node")
        .groupBy("group", "tile")
        .applyInArrow(
            lambda tile: _find_tile_edges(tile, threshold_pct),
            "node bigint, component bigint",
        )
    )
