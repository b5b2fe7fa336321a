"""Compute exact TF-IDF weights for the word shingles of a corpus.

Nearly all shingles occur in only one text, so each is shuffled just once, as a hash and without its document. Distinct
texts are hash-partitioned into blocks. Each block counts its distinct shingles and sends them to hash buckets, one
array per bucket. Each bucket sums the counts and returns only the shingles shared by multiple texts. This avoids skew:
a shingle found in a third of all documents takes one entry per block, like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, md5, pmod, struct, xxhash64

from showlake.llm.arrays import (
    to_list_array,
    changes,
    expand_ranges,
    flatten_list_array,
    mix_bits64,
    lengths_to_offsets,
)
from showlake.llm.frames import sanitize_text
from showlake.llm.words import encode_words

_SHINGLE_COUNTS_SCHEMA = (
    "block bigint, bucket bigint, shingles array<bigint>, texts array<bigint>"
)
_SHINGLE_WEIGHTS_SCHEMA = (
    "digest string, total double, shingles array<bigint>, weights array<double>"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleCounts:
    """Parallel arrays with one entry per distinct (text, shingle) pair: row index, shingle hash and count."""

    rows: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def text_digest() -> Column:
    """Return the MD5 digest of the ``text`` column, treating null as an empty string."""
    return md5(sanitize_text())


def count_shingles(texts: pa.Array, width: int) -> ShingleCounts:
    """Count the ``width``-word shingles in each text. A shorter text yields one shingle, or none if it has no words."""
    words = encode_words(texts)
    word_hashes = pd.util.hash_array(
        words.spellings.to_numpy(zero_copy_only=False), categorize=False
    )
    padded = np.zeros(len(words.codes) + len(texts) * width, dtype=np.uint64)
    padded[np.arange(len(words.codes)) + words.rows * width] = word_hashes[words.codes]
    rolling_hashes = np.zeros(len(padded) - width, dtype=np.uint64)
    for offset in range(width):
        rolling_hashes = (
            rolling_hashes * _HASH_MULTIPLIER
            + padded[offset : offset + len(rolling_hashes)]
        )

    sizes = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    rows, starts = expand_ranges(lengths_to_offsets(words.counts + width), sizes)
    hashes = mix_bits64(rolling_hashes[starts]).view(np.int64)
    for row_hashes in np.split(hashes, np.cumsum(sizes)):
        row_hashes.sort()
    run_starts = np.flatnonzero(changes(hashes) | changes(rows))
    return ShingleCounts(
        rows[run_starts], hashes[run_starts], np.diff(run_starts, append=len(hashes))
    )


def compute_shared_shingle_weights(
    docs: DataFrame,
    width: int,
    min_shared_fraction: float,
    num_texts: int,
    num_blocks: int,
) -> DataFrame:
    """Return the distinct texts with at least ``min_shared_fraction`` of their weight in shingles found in other texts.

    Each row has the text's ``digest``, the shared ``shingles`` and their ``weights``, and the ``total`` weight of all
    its shingles. A weight is the shingle's count times its ``_relative_idf``, where the IDF is
    1 + log(``num_texts`` / distinct texts containing the shingle).
    """
    texts_df = docs.select(
        struct(text_digest().alias("digest"), sanitize_text().alias("text")).alias(
            "member"
        )
    )
    block_id = pmod(xxhash64("member.digest"), lit(num_blocks)).alias("block")
    blocks_df = texts_df.groupBy(block_id).agg(collect_set("member").alias("members"))

    def count_block(block: pa.Table) -> pa.Table:
        return _count_block_shingles(
            block["block"][0].as_py(),
            count_shingles(_flatten_members(block).field("text"), width),
            num_blocks,
        )

    def compute_weights(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        return _compute_block_weights(
            _flatten_members(block),
            shared_counts,
            width,
            min_shared_fraction,
            num_texts,
        )

    shared_counts_df = (
        blocks_df.groupBy("block")
        .applyInArrow(count_block, _SHINGLE_COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket_counts, _SHINGLE_COUNTS_SCHEMA)
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(shared_counts_df.groupBy("block"))
        .applyInArrow(compute_weights, _SHINGLE_WEIGHTS_SCHEMA)
    )


def _flatten_members(block: pa.Table) -> pa.StructArray:
    return block["members"].combine_chunks().flatten()


def _build_counts_table(
    block_ids: np.ndarray,
    bucket_ids: np.ndarray,
    sizes: np.ndarray,
    shingles: np.ndarray,
    doc_freqs: np.ndarray,
):
    list_columns = {
        "shingles": to_list_array(sizes, shingles),
        "texts": to_list_array(sizes, doc_freqs.astype(np.int64)),
    }
    return pa.table({"block": block_ids, "bucket": bucket_ids, **list_columns}).filter(
        sizes > 0
    )


def _count_block_shingles(
    block_id: int, shingle_counts: ShingleCounts, num_buckets: int
) -> pa.Table:
    shingles, doc_freqs = np.unique(
        shingle_counts.hashes.view(np.uint64), return_counts=True
    )
    # Buckets are hash ranges, so the sorted shingles are already in bucket order.
    bucket_ids = ((shingles >> np.uint64(32)) * np.uint64(num_buckets)) >> np.uint64(32)
    used_buckets, sizes = np.unique(bucket_ids.astype(np.int64), return_counts=True)
    return _build_counts_table(
        np.full(len(used_buckets), block_id),
        used_buckets,
        sizes,
        shingles.view(np.int64),
        doc_freqs,
    )


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    (sizes, shingles), (_, partial_counts) = flatten_list_array(
        bucket["shingles"]
    ), flatten_list_array(bucket["texts"])
    _, shingle_ids = np.unique(shingles, return_inverse=True)
    doc_freqs = np.bincount(shingle_ids, partial_counts)[shingle_ids]
    is_shared = doc_freqs > 1
    sizes = np.add.reduceat(is_shared, lengths_to_offsets(sizes), dtype=np.int64)
    return _build_counts_table(
        bucket["block"].to_numpy(),
        bucket["bucket"].to_numpy(),
        sizes,
        shingles[is_shared],
        doc_freqs[is_shared],
    )


def _relative_idf(
    rows: np.ndarray, doc_freqs: np.ndarray, num_texts: int, baseline_fraction: float
) -> np.ndarray:
    """Return each shingle's IDF divided by the baseline IDF of its text, capped at 1.

    The baseline is the mean IDF of the most common ``baseline_fraction`` of a text's shingles. Near-duplicates lower
    the IDF of their shared shingles, so plain IDF would give their edits more weight as the cluster grows. Normalizing
    keeps edits at the baseline weight for any cluster size, while still down-weighting common content like boilerplate.
    """
    baseline_sizes = np.maximum(np.ceil(baseline_fraction * np.bincount(rows)), 1)
    shared_idx = np.flatnonzero(doc_freqs > 1)
    shared_idx = shared_idx[np.lexsort((-doc_freqs[shared_idx], rows[shared_idx]))]
    ranks = (
        np.arange(len(shared_idx))
        - lengths_to_offsets(np.bincount(rows[shared_idx]))[rows[shared_idx]]
    )
    baseline_idx = shared_idx[ranks < baseline_sizes[rows[shared_idx]]]
    max_idf = 1 + np.log(num_texts)
    log_freqs = np.log(doc_freqs)
    baseline_idf = (
        max_idf
        - np.bincount(rows[baseline_idx], log_freqs[baseline_idx], len(baseline_sizes))
        / baseline_sizes
    )
    return np.minimum((max_idf - log_freqs) / baseline_idf[rows], 1)


def _compute_block_weights(
    members: pa.StructArray,
    shared_counts: pa.Table,
    width: int,
    min_shared_fraction: float,
    num_texts: int,
) -> pa.Table:
    shingles = count_shingles(members.field("text"), width)
    doc_freqs = np.ones(len(shingles.hashes))
    if len(shared_counts):
        (_, shared_hashes), (_, shared_freqs) = flatten_list_array(
            shared_counts["shingles"]
        ), flatten_list_array(shared_counts["texts"])
        doc_freqs = np.append(shared_freqs, 1)[
            pd.Index(shared_hashes).get_indexer(shingles.hashes)
        ]
    weights = shingles.counts * _relative_idf(
        shingles.rows, doc_freqs, num_texts, min_shared_fraction
    )
    is_shared = doc_freqs > 1
    total_weight, shared_weight = (
        np.bincount(shingles.rows, values, len(members))
        for values in (weights, weights * is_shared)
    )
    is_candidate = (total_weight > 0) & (
        shared_weight >= min_shared_fraction * total_weight
    )
    output_mask = is_shared & is_candidate[shingles.rows]
    sizes = np.bincount(shingles.rows[output_mask], minlength=len(members))
    list_columns = {
        "shingles": to_list_array(sizes, shingles.hashes[output_mask]),
        "weights": to_list_array(sizes, weights[output_mask]),
    }
    return pa.table(
        {
            "digest": members.field("digest"),
            "total": total_weight.astype(float),
            **list_columns,
        }
    ).filter(is_candidate)
