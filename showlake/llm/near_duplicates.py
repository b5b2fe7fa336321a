"""Cluster near-duplicate documents by the weighted Jaccard similarity of their TF-IDF word shingles.

1. Deduplicate exact copies and compute shingle weights over all distinct texts. A text with too little weight in shared
   shingles can't reach the threshold and is pruned here.
2. Sketch the remaining texts with consistent weighted sampling and assign each to one LSH bucket per band. Sketches
   cover only shared shingles, which raises the collision probability of similar pairs.
3. Verify each bucket's pivot, the text with the lowest share of private (unshared) weight, against the other members,
   its candidates. This resolves a group of near duplicates of any size in linear time. A member with too much private
   weight to match the pivot can't match any other member and is pruned, so pages that merely share a template are
   never compared.
4. If a pivot's candidates still span several clusters, verify the cross-cluster pairs that share a bucket. No edge
   between clusters is lost, and these candidate pairs are never materialized. This is the only step that can be
   superlinear in the corpus size, if very many texts combine the same passages in different ways.

Verification is exact. It runs on tiles of bounded size, so that a skewed bucket is spread over many tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from showlake.llm.arrays import (
    to_list_array,
    expand_ranges,
    flatten_list_array,
    lengths_to_offsets,
)
from showlake.llm.frames import get_unused_column_names
from showlake.llm.shingles import compute_shared_shingle_weights, text_digest
from showlake.llm.weighted_minhash import WeightedMinHasher
from showlake.operators.components import connected_components
from showlake.operators.skew import skew_join
from showlake.scratch import materialize

# Lets a similarity exactly at the threshold pass despite floating-point error.
_TOLERANCE = 1e-9

_EDGE_SCHEMA = "challenger bigint, private double, node bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH settings for near-duplicate detection.

    With the defaults, LSH misses about 1 in 13,000 pairs at the threshold. A task holds ``block_bytes`` of text or
    twice ``slice_shingles`` shingles at a time; these two settings don't affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_rows: int = 5
    block_bytes: int = 3 << 20
    slice_shingles: int = 200_000


def find_near_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest document id in its connected component.

    Identical texts always match, and null is treated as empty text. Texts without words match only exact duplicates.
    A text shorter than a shingle counts as one shingle. Duplicate rows are preserved, and ``class_id`` is null only if
    every id in the cluster is null. Texts are never truncated, other columns are ignored, and empty input returns no
    rows.
    """
    members = _assign_clusters(docs, similarity)
    cluster_ids = materialize(
        members.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    )
    return skew_join(members, cluster_ids, ["class"]).select("doc_id", "class_id")


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per near-duplicate cluster, the one with the smallest id, even if rows are duplicated."""
    (key_col,) = get_unused_column_names(docs, "key")

    def build_row_key(digest: Column) -> Column:
        return struct(isnull("doc_id").alias("last"), "doc_id", digest.alias("digest"))

    canonical_keys = (
        _assign_clusters(docs, similarity)
        .groupBy("class")
        .agg(F.min(build_row_key(col("digest"))).alias(key_col))
    )
    canonical_docs = docs.withColumn(key_col, build_row_key(text_digest())).join(
        canonical_keys.select(key_col), key_col, "semi"
    )
    return canonical_docs.dropDuplicates([key_col]).drop(key_col)


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, text ``digest`` and cluster key (``class``)."""
    doc_digests = materialize(
        docs.select(
            "doc_id", text_digest().alias("digest"), octet_length("text").alias("bytes")
        )
    )
    sketches = _build_sketches(docs, doc_digests, similarity)
    components = connected_components(_find_verified_edges(sketches, similarity))
    clusters = materialize(
        sketches.select("node", "digest").join(components, "node").drop("node")
    )
    cluster_key = coalesce(col("component").cast("string"), "digest").alias("class")
    return materialize(
        skew_join(doc_digests, clusters, ["digest"], "left").select(
            "doc_id", "digest", cluster_key
        )
    )


def _build_sketches(
    docs: DataFrame, doc_digests: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the weighted texts that may have a near duplicate, with their ``node`` id, LSH ``buckets`` and ``size``.

    ``private`` is the fraction of a text's weight in shingles that occur in no other text.
    """
    text_sizes = doc_digests.groupBy("digest").agg(F.max("bytes").alias("bytes"))
    num_texts, total_bytes = text_sizes.agg(
        count("*"), F.sum(zeroifnull("bytes") + 64)
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / similarity.block_bytes)
    weighted_texts = compute_shared_shingle_weights(
        docs,
        similarity.shingle_words,
        similarity.threshold - _TOLERANCE,
        num_texts,
        num_blocks,
    )
    hasher = WeightedMinHasher(similarity.bands, similarity.band_rows)

    def compute_buckets(shingles: pa.Array, weights: pa.Array) -> pa.Array:
        hashes = [
            hasher.band_hashes(*(cell.values.to_numpy() for cell in row))
            for row in zip(shingles, weights)
        ]
        return to_list_array(
            np.full(len(hashes), similarity.bands), np.concatenate(hashes)
        )

    sketch_columns = {
        "buckets": arrow_udf(compute_buckets, "array<bigint>")("shingles", "weights"),
        "private": 1
        - aggregate("weights", lit(0.0), lambda acc, weight: acc + weight)
        / col("total"),
        "size": size("shingles") + similarity.bands,
        # The ids are nondeterministic, but stable once materialized.
        "node": monotonically_increasing_id(),
    }
    return materialize(weighted_texts.withColumns(sketch_columns), drop_shuffles=True)


def _find_verified_edges(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges that give the same connected components as verifying every pair that shares a bucket."""
    members = sketches.select(
        "node", "size", "private", explode("buckets").alias("bucket")
    )
    pivot = F.min(struct("private", "node", "size")).alias("pivot")
    pivots = materialize(
        members.groupBy("bucket")
        .agg(pivot, count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    pivot_pairs = skew_join(members, pivots, ["bucket"]).filter("node != pivot.node")
    # No member has less private weight than the pivot, so this bound holds for all pairs in the bucket.
    can_match = _can_reach_threshold(
        col("private"), col("pivot.private"), similarity.threshold - _TOLERANCE
    )
    # Near duplicates collide in most bands under the same pivot. Deduplicate per pivot to verify them only once.
    candidates = materialize(
        pivot_pairs.filter(can_match).select("pivot", "node", "size").distinct()
    )

    pivot_edges = materialize(
        _verify(_build_pivot_comparisons(candidates), sketches, similarity)
    )
    cross_label_edges = _verify(
        _build_cross_label_comparisons(candidates, _label_by_pivot(pivot_edges)),
        sketches,
        similarity,
    )
    return pivot_edges.unionByName(cross_label_edges).select("challenger", "node")


def _can_reach_threshold(
    private: Column, other_private: Column, threshold: float
) -> Column:
    """Check whether two texts with these fractions of private weight can reach the similarity ``threshold``.

    If their shared fractions are a and b, an overlap of 1 requires total weights of at least 1/a and 1/b, so the
    similarity is at most 1 / (1/a + 1/b - 1).
    """
    return (1 - private) * (1 - other_private) >= threshold * (
        1 - private * other_private
    )


def _build_pivot_comparisons(candidates: DataFrame) -> DataFrame:
    """Build one comparison group per pivot, with the pivot as the probe and its candidates as the targets."""

    def build_entry(prefix: str, is_probe: bool) -> Column:
        return struct(
            f"{prefix}node", f"{prefix}size", lit(is_probe).alias("challenges")
        )

    pair_entries = inline(array(build_entry("pivot.", True), build_entry("", False)))
    return (
        candidates.select(col("pivot.node").alias("contest"), pair_entries)
        .distinct()
        .withColumn("label", col("node"))
    )


def _label_by_pivot(edges: DataFrame) -> DataFrame:
    """Return a ``label`` for each matched ``node``: its known connected pivot with the lowest private weight."""
    best_pivot = F.min(struct("private", "challenger"))["challenger"]
    direct_labels = materialize(edges.groupBy("node").agg(best_pivot.alias("label")))
    two_hop_labels = skew_join(
        direct_labels, direct_labels.toDF("label", "next"), ["label"], "left"
    )
    return two_hop_labels.select("node", coalesce("next", "label").alias("label"))


def _build_cross_label_comparisons(
    candidates: DataFrame, node_labels: DataFrame
) -> DataFrame:
    """Build a group per pivot with mixed labels, where candidates outside the most common label probe all others."""
    labelled = candidates.select(
        col("pivot.node").alias("contest"), "node", "size"
    ).join(node_labels, "node", "left")
    labelled = materialize(labelled.withColumn("label", coalesce("label", "node")))
    label_counts = labelled.groupBy("contest", "label").count().groupBy("contest")
    groups = label_counts.agg(
        max_by("label", "count").alias("commonest"), count("*").alias("labels")
    )
    groups = materialize(groups.filter("labels > 1").drop("labels"))
    probe_flags = when(col("label") == col("commonest"), lit([False])).otherwise(
        lit([False, True])
    )
    return (
        skew_join(labelled, groups, ["contest"])
        .withColumn("challenges", explode(probe_flags))
        .drop("commonest")
    )


def _verify(
    entries: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the probes (``challenges`` is true) in each group (``contest``) with its other entries, the targets.

    Both sides are hash-partitioned into slices, and every pair of a probe slice and a target slice forms one tile.
    """
    entries = materialize(entries)
    is_probe = col("challenges")

    def count_slices(is_on_side: Column, name: str) -> Column:
        return ceil(
            F.sum(when(is_on_side, col("size"))) / similarity.slice_shingles
        ).alias(name)

    def explode_slice_ids(is_on_side: Column, count_col: str) -> Column:
        hashed_slice = array(pmod(xxhash64("node"), count_col))
        return explode(
            when(is_on_side, hashed_slice).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    slice_counts = materialize(
        entries.groupBy("contest").agg(
            count_slices(is_probe, "rows"), count_slices(~is_probe, "columns")
        )
    )
    tiled = skew_join(entries, slice_counts, ["contest"]).join(
        sketches.drop("digest", "size"), "node"
    )
    tiled = tiled.withColumn("row", explode_slice_ids(is_probe, "rows")).withColumn(
        "column", explode_slice_ids(~is_probe, "columns")
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, similarity.threshold - _TOLERANCE)

    return tiled.groupBy("contest", "row", "column").applyInArrow(verify, _EDGE_SCHEMA)


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return one edge from each probe to each other label that has a similar text in a shared bucket."""
    (sizes, shingles), (_, weights) = flatten_list_array(
        tile["shingles"]
    ), flatten_list_array(tile["weights"])
    total_weights, is_probe, labels = (
        tile[name].to_numpy().copy() for name in ("total", "challenges", "label")
    )
    buckets = flatten_list_array(tile["buckets"])[1].reshape(len(tile), -1)
    offsets = lengths_to_offsets(sizes)
    shared_weights = np.add.reduceat(weights, offsets)
    unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    dense_weights = np.zeros(len(unique_shingles))
    edges = [np.empty((0, 2), dtype=np.int64)]
    for probe in np.flatnonzero(is_probe):
        # The overlap at which weighted Jaccard similarity (sum of minima / sum of maxima) equals the threshold.
        min_overlaps = (
            threshold / (1 + threshold) * (total_weights[probe] + total_weights)
        )
        candidates = np.flatnonzero(
            ~is_probe
            & (labels != labels[probe])
            & (np.minimum(shared_weights[probe], shared_weights) >= min_overlaps)
        )
        candidates = candidates[(buckets[candidates] == buckets[probe]).any(axis=1)]
        probe_range = slice(offsets[probe], offsets[probe] + sizes[probe])
        dense_weights[shingle_ids[probe_range]] = weights[probe_range]
        candidate_indices, flat_indices = expand_ranges(
            offsets[candidates], sizes[candidates]
        )
        overlaps = np.bincount(
            candidate_indices,
            np.minimum(dense_weights[shingle_ids[flat_indices]], weights[flat_indices]),
            len(candidates),
        )
        dense_weights[shingle_ids[probe_range]] = 0
        matches = candidates[overlaps >= min_overlaps[candidates]]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        edges.append(
            np.column_stack(
                [np.full(len(first_indices), probe), matches[first_indices]]
            )
        )
        labels[np.isin(labels, matched_labels)] = labels[probe]
    probes, targets = (
        tile.select(["node", "private"]).take(rows) for rows in np.concatenate(edges).T
    )
    return pa.table(
        {
            "challenger": probes["node"],
            "private": probes["private"],
            "node": targets["node"],
        }
    )
