"""Near-duplicate detection by Jaccard similarity of word shingles, using MinHash LSH.

1. Compute a densified one-permutation MinHash signature per text and hash each band to a bucket.
   Texts with identical shingle sets collapse into one node, so exact duplicates add no more work.
2. Materialise full shingle sets only for nodes that share a bucket. Prune nodes with too many
   shingles unique to them to reach the threshold, which empties the buckets caused by boilerplate.
3. Build a star graph per bucket with its most representative member as the hub, so n members yield
   n - 1 candidate pairs. Verify these against the full sets and compute connected components.
4. Two members may be similar to each other but not to their hub. If a bucket still spans several
   components, members outside the largest become hubs in a second pass. This connects every
   similar pair that shares a bucket, without capping bucket sizes.

Every step is staged to shared storage, so losing an executor only reruns its in-flight tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.columns import null_safe_join
from windrow.llm.arrays import (
    combine_hashes,
    list_sums,
    mix64,
    lengths_to_offsets,
    rows_to_lists,
    to_lists,
    to_struct,
)
from windrow.llm.components import connected_components
from windrow.llm.frames import broadcast_if_small, map_texts
from windrow.llm.minhash import SHINGLE_WORDS, OnePermutationHasher, build_shingle_sets
from windrow.llm.stars import verify_star_candidates, is_similar
from windrow.operators.skew import salted_join
from windrow.storage import Stage, stage, staging

# Two checksums over a shingle set's hashes, which together identify the set.
_SET_KEY = ["set_sum", "set_check"]


@dataclass(frozen=True)
class NearDuplicateRule:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    With the defaults, the LSH false negative rate is 1 in 50,000 for pairs at the threshold and
    1 in 8 million at 80 percent. ``block_shingles`` and ``links_per_task`` limit memory per task
    and do not affect results.
    """

    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    bands: int = 40
    band_size: int = 5
    block_shingles: int = 500_000
    links_per_task: int = 500_000

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")


def _compute_sketches(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    hasher = OnePermutationHasher(rule.bands * rule.band_size)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        hashes, sizes = build_shingle_sets(texts, rule.shingle_words)
        signatures = hasher.signatures(hashes, sizes)
        offsets = lengths_to_offsets(sizes)
        return to_struct(
            size=sizes,
            set_sum=list_sums(hashes, offsets).view(np.int64),
            set_check=list_sums(mix64(hashes), offsets).view(np.int64),
            buckets=rows_to_lists(
                combine_hashes(np.hsplit(signatures, rule.band_size))
            ),
        )

    schema = "size bigint, set_sum bigint, set_check bigint, buckets array<bigint>"
    sketches = docs.withColumn("sketch", map_texts("text", sketch_batch, schema))
    return sketches.select("doc_id", "text_hash", "sketch.*")


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct shingle set, with its minimum document id and an example row."""
    return (
        sketches.groupBy(*_SET_KEY, "size")
        .agg(
            F.count("*").alias("count"),
            F.min("doc_id").alias("least_id"),
            F.any_value(F.struct("doc_id", "text_hash", "buckets")).alias("example"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_shared_buckets(nodes: DataFrame, checkpoint: Stage) -> DataFrame:
    bucket = F.explode("example.buckets").alias("bucket")
    members = nodes.filter(F.col("size") > 0).select("node", bucket)
    shared_buckets = checkpoint(
        members.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    return salted_join(members, shared_buckets, ["bucket"], "node").drop("count")


def _compute_full_sets(
    docs: DataFrame, examples: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    def shingle_batch(texts: pa.Array) -> pa.Array:
        hashes, sizes = build_shingle_sets(texts, rule.shingle_words)
        return to_lists(hashes.view(np.int64), sizes)

    example_docs = null_safe_join(
        docs, broadcast_if_small(examples), ["doc_id", "text_hash"]
    )
    shingles = map_texts("text", shingle_batch, "array<bigint>").alias("shingles")
    shingle_sets = example_docs.dropDuplicates(["node"]).select("node", shingles)
    return shingle_sets.withColumn("size", F.size("shingles").cast("bigint"))


def _assign_hubs(
    members: DataFrame, shingle_sets: DataFrame, threshold_pct: int, checkpoint: Stage
) -> DataFrame:
    """Prune members that cannot reach the threshold in their bucket and pick a ``hub`` per bucket."""
    unshared_counts = (
        shingle_sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    size = F.col("size")
    max_overlap = F.col("size") - F.col("private")
    node_stats = (
        shingle_sets.select("node", "size")
        .join(unshared_counts, "node", "left")
        .fillna(0, "private")
    )
    members = checkpoint(
        members.join(
            node_stats.filter(100 * max_overlap >= threshold_pct * size), "node"
        )
    )
    # Use the same tie-breaker in every bucket so that many buckets produce the same star.
    hub_rank = F.shiftleft("private", 32) + F.pmod(F.xxhash64("node"), F.lit(2**32))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("count"),
        F.min("size").alias("least_size"),
        F.min_by("node", hub_rank).alias("hub"),
        F.min_by("size", hub_rank).alias("hub_size"),
    )
    return (
        salted_join(
            members, checkpoint(buckets.filter(F.col("count") > 1)), ["bucket"], "node"
        )
        .filter(is_similar(threshold_pct, max_overlap, size, F.col("least_size")))
        .select("bucket", "node", "size", "hub", "hub_size")
    )


def _build_initial_stars(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Group members by hub across buckets, skipping pairs whose set sizes rule out a match."""
    node = F.col("node")
    hub = F.col("hub")
    sizes = (F.col("size"), F.col("hub_size"))
    edges = members.filter(
        (node != hub) & is_similar(threshold_pct, F.least(*sizes), *sizes)
    )
    hub_endpoint = F.struct(hub.alias("node"), F.col("hub_size").alias("size"))
    endpoints = edges.select(
        hub.alias("group"), F.inline(F.array(F.struct("node", "size"), hub_endpoint))
    )
    return endpoints.withColumns({"component": node, "is_hub": node == F.col("group")})


def _build_cross_component_stars(
    members: DataFrame, components: DataFrame, checkpoint: Stage
) -> DataFrame:
    """Group multi-component buckets by their largest component and mark members outside it as hubs."""
    component_sizes = checkpoint(components.groupBy("component").count())
    sized_components = salted_join(components, component_sizes, ["component"], "node")
    members = checkpoint(
        members.join(sized_components, "node", "left").select(
            "bucket",
            "node",
            "size",
            F.coalesce("component", "node").alias("component"),
            F.zeroifnull("count").alias("weight"),
        )
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("count"),
        (F.min("component") != F.max("component")).alias("mixed"),
        F.max(F.struct("weight", "component"))["component"].alias("group"),
    )
    mixed_members = salted_join(
        members, checkpoint(buckets.filter("mixed")), ["bucket"], "node"
    )
    is_hub = F.col("component") != F.col("group")
    return mixed_members.select(
        "group", "node", "size", "component", is_hub.alias("is_hub")
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, rule: NearDuplicateRule, checkpoint: Stage
) -> DataFrame:
    members = checkpoint(_find_shared_buckets(nodes, checkpoint))
    examples = nodes.select("node", "example.doc_id", "example.text_hash")
    shingle_sets = checkpoint(
        _compute_full_sets(
            docs, checkpoint(examples.join(members, "node", "left_semi")), rule
        )
    )
    members = checkpoint(_assign_hubs(members, shingle_sets, rule.percent, checkpoint))

    def verify_candidates(stars: DataFrame) -> DataFrame:
        return verify_star_candidates(
            stars,
            shingle_sets.drop("size"),
            rule.percent,
            rule.block_shingles,
            checkpoint,
        )

    edges = verify_candidates(_build_initial_stars(members, rule.percent))
    components = connected_components(
        checkpoint(edges), checkpoint, rule.links_per_task
    )
    edges = components.union(
        verify_candidates(_build_cross_component_stars(members, components, checkpoint))
    )
    return connected_components(checkpoint(edges), checkpoint, rule.links_per_task)


def _group_rows(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketches = stage(_compute_sketches(docs, rule))
    with staging(docs.sparkSession) as checkpoint:
        nodes = checkpoint(_deduplicate_sets(sketches))
        node_components = nodes.drop("example").join(
            _find_components(docs, nodes, rule, checkpoint), "node", "left"
        )
        node_components = checkpoint(
            node_components.withColumn("component", F.coalesce("component", "node"))
        )
        labels = node_components.groupBy("component").agg(
            F.min("least_id"), F.count("*")
        )
        labels = checkpoint(labels.toDF("component", "component_id", "count"))
        labelled_nodes = salted_join(
            node_components, labels.drop("count"), ["component"], "node", counts=labels
        )
        labelled_nodes = stage(
            labelled_nodes.select(*_SET_KEY, "count", "component_id")
        )
    labelled_docs = salted_join(sketches, labelled_nodes, _SET_KEY, "doc_id")
    component_id = F.when(F.col("size") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return labelled_docs.select(
        "doc_id",
        "text_hash",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def group_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the minimum id in the connected component, and the row with that id is kept.
    Words are split on whitespace and ASCII case is ignored. A text shorter than the shingle width
    counts as one shingle; null texts and texts without words match nothing. Duplicate rows get
    identical results. A row with a null id is kept only if all ids in its component are null.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input returns no rows.
    """
    return _group_rows(docs, rule).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Drop near-duplicates, preserving all columns. Also deduplicate rows by id and text."""
    join_keys = ["doc_id", "text_hash"]
    key_counts = _group_rows(docs, rule).groupBy(*join_keys, "kept").count()
    duplicate_keys = stage(key_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    keyed_docs = docs.select("doc_id", F.xxhash64("text"), F.struct("*")).toDF(
        *join_keys, "row"
    )
    deduplicated = null_safe_join(
        keyed_docs,
        broadcast_if_small(duplicate_keys.select(join_keys)),
        join_keys,
        "left_anti",
    )
    exact_duplicate_keys = duplicate_keys.filter("kept").select(join_keys)
    if not exact_duplicate_keys.isEmpty():
        exact_duplicates = null_safe_join(
            keyed_docs, broadcast_if_small(exact_duplicate_keys), join_keys, "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(join_keys))
    return deduplicated.select("row.*")
