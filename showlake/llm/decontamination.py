"""Detect verbatim benchmark passages in training documents and remove the contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for
every benchmark suffix. Matching compares words rather than hashes, and the documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from showlake.llm.arrays import to_list_array, to_struct_array, lengths_to_offsets
from showlake.llm.frames import get_unused_column_names, sanitize_text
from showlake.llm.suffix_arrays import NO_MATCH, SuffixArray
from showlake.llm.words import BLOCK_BYTES, map_text_blocks, encode_words
from showlake.scratch import materialize

MIN_WORDS = 10
BENCHMARK_CHUNK_BYTES = 16 << 20


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    shard_bytes: int = BLOCK_BYTES,
    benchmark_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Add ``n_words`` and ``matches``, the spans of ``text`` that occur in ``benchmark`` (``item_id``, ``text``).

    Each match (``doc_start``, ``length``, ``item_id``, ``item_start``) is maximal and spans at least ``min_words``
    words, or all of a shorter item. Lengths and 0-based offsets are in words. Matches are sorted by those fields.

    The benchmark is sent to the tasks in chunks of about ``benchmark_bytes``, with one pass over the documents per
    chunk. Null and empty texts on either side have no words and never match. Each document row is searched
    independently and in full, regardless of id or length, and duplicate items count once. An empty benchmark yields
    no matches, empty input yields empty output, and existing columns with the output names are overwritten.
    """
    (result_col,) = get_unused_column_names(docs, "found")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    for chunk_idx, items in enumerate(
        _iter_benchmark_chunks(benchmark, benchmark_bytes)
    ):
        prev_matches = [col("matches")] if chunk_idx else []
        docs = materialize(docs) if chunk_idx else docs
        matches = sort_array(concat(*prev_matches, col(result_col)["matches"]))
        docs = docs.withColumn(
            result_col, _match_benchmark_items(items, id_type, min_words, shard_bytes)
        )
        docs = docs.withColumns(
            {"n_words": col(result_col)["n_words"], "matches": matches}
        ).drop(result_col)
    return docs


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    benchmark_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_benchmark_matches`` finds no match."""
    packed_df = docs.select(struct("*").alias("row"), "text")
    matches_df = find_benchmark_matches(
        packed_df, benchmark, min_words=min_words, benchmark_bytes=benchmark_bytes
    )
    return matches_df.filter(size("matches") == 0).select("row.*")


def count_matched_words(matches: Column) -> Column:
    """Count the words in a document covered by at least one of its ``matches``."""

    def make_accumulator(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reached")
        )

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["reached"], match["doc_start"] + match["length"])
        return make_accumulator(
            acc["covered"] + end - greatest(acc["reached"], match["doc_start"]), end
        )

    return aggregate(matches, make_accumulator(lit(0), lit(0)), merge_match)["covered"]


def _iter_benchmark_chunks(
    benchmark: DataFrame, chunk_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items, collecting one chunk at a time. An empty benchmark yields one empty chunk."""
    items = benchmark.select("item_id", sanitize_text().alias("text"))
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_chunks = math.ceil(total_bytes / chunk_bytes)
    for chunk_idx in range(num_chunks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_chunks)) == chunk_idx
        ).distinct().toArrow()


def _match_benchmark_items(
    items: pa.Table, id_type: str, min_words: int, shard_bytes: int
) -> Column:
    item_ids = items["item_id"].combine_chunks()
    item_words = encode_words(items["text"].combine_chunks())

    def search_shard(texts: pa.Array) -> pa.Array:
        doc_words = encode_words(texts)
        # Terminate each text with a unique sentinel token so matches cannot cross document boundaries.
        shard = np.insert(
            doc_words.codes,
            np.cumsum(doc_words.counts),
            len(doc_words.spellings) + np.arange(len(texts)),
        )
        shard_codes = (
            pc.index_in(item_words.spellings, doc_words.spellings)
            .fill_null(NO_MATCH)
            .to_numpy()
        )
        query = np.insert(
            shard_codes[item_words.codes], np.cumsum(item_words.counts), NO_MATCH
        )
        min_lengths = np.repeat(
            np.minimum(item_words.counts, min_words), item_words.counts + 1
        )

        hits = SuffixArray(shard).longest_matches(query, min_lengths)
        query_offsets, shard_offsets, lengths = hits[np.argsort(hits[:, 1])].T
        (item_idx, item_start), (doc_idx, doc_start) = _resolve_token_offsets(
            query_offsets, item_words.counts
        ), _resolve_token_offsets(shard_offsets, doc_words.counts)
        matches = to_struct_array(
            doc_start=doc_start,
            length=lengths,
            item_id=item_ids.take(item_idx),
            item_start=item_start,
        )
        return to_struct_array(
            n_words=doc_words.counts,
            matches=to_list_array(np.bincount(doc_idx, minlength=len(texts)), matches),
        )

    match_type = (
        f"struct<doc_start:bigint,length:bigint,item_id:{id_type},item_start:bigint>"
    )
    return map_text_blocks(
        search_shard, f"struct<n_words:bigint,matches:array<{match_type}>>", shard_bytes
    )


def _resolve_token_offsets(
    offsets: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map offsets in concatenated texts, separated by one token each, to text indices and word offsets."""
    starts = lengths_to_offsets(word_counts + 1)
    text_indices = np.searchsorted(starts, offsets, side="right") - 1
    return text_indices, offsets - starts[text_indices]
