"""Exact top-k cosine similarity search using a block-max inverted index.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011). Indexed rows are split into
blocks, and each term stores its maximum weight per block. This gives an upper bound on every score in a block, so a
query scans blocks in descending order of bound and stops at the first that can't exceed its k-th best score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from showlake.llm.arrays import TopKAccumulator, expand_ranges, lengths_to_offsets

_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors with positive weights, stored as row ``sizes`` and flattened ``terms`` and ``weights``."""

    sizes: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, row_ids: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        _, entries = expand_ranges(
            lengths_to_offsets(self.sizes)[row_ids], self.sizes[row_ids]
        )
        return SparseRows(
            self.sizes[row_ids], self.terms[entries], self.weights[entries]
        )


class BlockMaxIndex:
    """Inverted index with postings grouped by term and block. Pruning works best when similar rows are adjacent."""

    def __init__(self, vectors: SparseRows, terms: int, block_rows: int = 128) -> None:
        self._block_rows = block_rows
        self._blocks = -(-len(vectors) // block_rows)
        term_block_ids = vectors.terms * self._blocks + vectors.rows // block_rows
        order = np.argsort(term_block_ids, kind="stable")
        self._offsets = vectors.rows[order] % block_rows
        self._weights = vectors.weights[order]
        self._lengths = np.bincount(term_block_ids, minlength=terms * self._blocks)
        self._starts = lengths_to_offsets(self._lengths)
        max_weights = np.zeros(terms * self._blocks)
        np.maximum.at(max_weights, term_block_ids, vectors.weights)
        self._maxima = max_weights.reshape(terms, self._blocks)

    def search(self, queries: SparseRows, k: int) -> TopKAccumulator:
        """Find each query's top ``k`` rows by positive inner product. Tie-breaking is independent of other queries."""
        top_k = TopKAccumulator(len(queries), k)
        non_empty_ids = np.flatnonzero(queries.sizes)
        for batch_start in range(0, len(non_empty_ids), _QUERY_BATCH_SIZE):
            query_ids = non_empty_ids[batch_start : batch_start + _QUERY_BATCH_SIZE]
            upper_bounds = self._bounds(queries.take(query_ids))
            for blocks in np.argsort(-upper_bounds, axis=1, kind="stable").T:
                can_improve = upper_bounds[
                    np.arange(len(query_ids)), blocks
                ] > np.maximum(top_k.bar(query_ids), 0)
                if not can_improve.any():
                    break
                active_ids = query_ids[can_improve]
                blocks = blocks[can_improve]
                scores = self._scores(queries.take(active_ids), blocks)
                idx, offset = np.nonzero(
                    scores > np.maximum(top_k.bar(active_ids), 0)[:, None]
                )
                top_k.offer(
                    active_ids[idx],
                    blocks[idx] * self._block_rows + offset,
                    scores[idx, offset],
                )
        return top_k

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        return np.add.reduceat(
            queries.weights[:, None] * self._maxima[queries.terms],
            lengths_to_offsets(queries.sizes),
        )

    def _scores(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute the inner products of each query with all rows of its corresponding block in ``blocks``."""
        query_ids = queries.rows
        term_block_ids = queries.terms * self._blocks + blocks[query_ids]
        entries, postings = expand_ranges(
            self._starts[term_block_ids], self._lengths[term_block_ids]
        )
        score_idx = query_ids[entries] * self._block_rows + self._offsets[postings]
        products = queries.weights[entries] * self._weights[postings]
        return np.bincount(
            score_idx, products, len(queries) * self._block_rows
        ).reshape(len(queries), -1)
