"""Maximum inner product search with one vantage-point tree per shard.

The tree follows Yianilos, "Data structures and algorithms for nearest neighbor search in general metric spaces"
(1993). It requires a metric, so each vector is augmented with a coordinate that gives all vectors in a shard the same
norm; the nearest neighbour is then the one with the largest inner product (Bachrach et al., 2014).

Vectors are hash-partitioned into shards and queries into blocks. Each task holds one shard and one block and emits only
the top candidates per query, which Spark merges.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from showlake.llm.arrays import TopKAccumulator, flatten_list_array
from showlake.llm.frames import sample_by_id

SHARD_ROWS = 16_384
LEAF_ROWS = 256
RELAXATIONS = (1.0, 1.2, 1.5, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0)

# Floating-point tolerances for distances on the unit sphere and for scores relative to the vector norms.
_DISTANCE_SLACK = 1e-6
_SCORE_SLACK = 1e-11


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    relaxation: float = 1.0,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = 2_048,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return the ``k`` nearest vectors per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``. The score is the inner product, summed sequentially in
    double precision, and ties go to the smaller id. A branch is pruned when ``relaxation`` times its distance lower
    bound exceeds the current k-th best distance: 1 is exact, and larger values are faster but may miss neighbours.

    A query never matches its own id or a vector of a different dimension, and gets fewer than ``k`` rows if there are
    too few candidates. Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. A duplicate id is returned once, with its best score. Other columns are ignored, and empty
    input returns no rows.
    """
    if relaxation < 1:
        raise ValueError("The relaxation must be at least 1")
    num_shards = math.ceil(vectors.count() / shard_rows) or 1
    num_blocks = math.ceil(queries.count() / block_rows) or 1

    def group_by_tile(df: DataFrame, shard_id: Column, block_id: Column) -> GroupedData:
        tiled = _select_valid_vectors(df).select(
            "*", shard_id.alias("shard"), block_id.alias("block")
        )
        return tiled.groupBy("dimensions", "shard", "block")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard, block, k, relaxation, leaf_rows)

    tiles = group_by_tile(
        vectors, _hash_partition_id(num_shards), _explode_partition_ids(num_blocks)
    ).cogroup(
        group_by_tile(
            queries, _explode_partition_ids(num_shards), _hash_partition_id(num_blocks)
        )
    )
    candidates = tiles.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def tune_relaxation(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    target_recall: float = 0.97,
    sample_queries: int = 200,
) -> float:
    """Return the largest value in ``RELAXATIONS`` that still achieves ``target_recall`` on a sample.

    The safe value depends on the distribution of the vectors. The sample has up to one shard of vectors and at most
    ``sample_queries`` queries. The estimate is conservative, since the global top results across many shards are the
    easiest to find within each shard.
    """
    shard, block = (
        sample_by_id(_select_valid_vectors(df), "id", max_rows)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .toArrow()
        for df, max_rows in ((vectors, SHARD_ROWS), (queries, sample_queries))
    )
    dimensions = np.concatenate(
        [flatten_list_array(table["vector"])[0] for table in (shard, block)]
    )
    if not len(shard) or not len(block) or dimensions.min() < dimensions.max():
        return RELAXATIONS[0]

    def find_pairs(relaxation: float) -> set[tuple[int, int]]:
        neighbours = _search_tile(shard, block, k, relaxation, LEAF_ROWS)
        return set(
            zip(neighbours["query_id"].to_pylist(), neighbours["vec_id"].to_pylist())
        )

    exact_pairs = find_pairs(RELAXATIONS[0])
    safe_relaxations = takewhile(
        lambda relaxation: len(find_pairs(relaxation) & exact_pairs)
        >= target_recall * len(exact_pairs),
        RELAXATIONS[1:],
    )
    return max(safe_relaxations, default=RELAXATIONS[0])


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours present in ``retrieved``, or 1 if there are none to find."""
    hits = ground_truth.join(
        retrieved.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


@dataclass(frozen=True)
class _VantagePointNode:
    """Internal node that splits points at ``radius`` from the vantage point. A leaf is an array of row indices."""

    vantage: np.ndarray
    radius: float
    inside: _VantagePointNode | np.ndarray
    outside: _VantagePointNode | np.ndarray


class VantagePointTree:
    """Search index over one shard. Queries traverse it as a batch, so each step is a matrix product."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int) -> None:
        self.vectors = vectors
        self.comparisons = 0
        norms = _lengths(vectors)
        self._longest = norms.max()
        augmented = np.column_stack(
            [vectors / self._longest, np.sqrt(1 - (norms / self._longest) ** 2)]
        )

        def build(rows: np.ndarray) -> _VantagePointNode | np.ndarray:
            if len(rows) <= leaf_rows:
                return rows
            # The last row is the farthest from the parent's vantage point, and boundary points give the best splits.
            vantage = augmented[rows[-1]]
            distances = _cosine_to_euclidean(augmented[rows] @ vantage)
            order = np.argsort(distances, kind="stable")
            mid = len(rows) // 2
            return _VantagePointNode(
                vantage[:-1],
                distances[order[mid]],
                build(rows[order[:mid]]),
                build(rows[order[mid:]]),
            )

        self._root = build(np.arange(len(vectors)))

    def search(self, queries: np.ndarray, k: int, relaxation: float) -> TopKAccumulator:
        """Return the top ``k`` rows per query by scanning its own leaf, then backtracking into unpruned branches."""
        top_k = TopKAccumulator(len(queries), k)
        norms = _lengths(queries)
        unit_queries = queries / norms[:, None]
        max_scores = norms * self._longest

        def visit(
            node: _VantagePointNode | np.ndarray,
            query_indices: np.ndarray,
            on_primary_path: np.ndarray,
            backtracking: bool,
        ) -> None:
            if isinstance(node, np.ndarray):
                self._scan(
                    node,
                    queries,
                    query_indices[on_primary_path != backtracking],
                    max_scores,
                    top_k,
                )
            elif len(query_indices):
                margins = (
                    _cosine_to_euclidean(unit_queries[query_indices] @ node.vantage)
                    - node.radius
                )
                for child, is_near_side in (
                    (node.inside, margins < 0),
                    (node.outside, margins >= 0),
                ):
                    search_radii = _cosine_to_euclidean(
                        top_k.bar(query_indices) / max_scores[query_indices]
                    )
                    should_visit = is_near_side | (
                        backtracking
                        & (
                            relaxation * (np.abs(margins) - _DISTANCE_SLACK)
                            <= search_radii
                        )
                    )
                    visit(
                        child,
                        query_indices[should_visit],
                        (on_primary_path & is_near_side)[should_visit],
                        backtracking,
                    )

        for backtracking in (False, True):
            visit(
                self._root,
                np.arange(len(queries)),
                np.ones(len(queries), dtype=bool),
                backtracking,
            )
        return top_k

    def _scan(
        self,
        leaf: np.ndarray,
        queries: np.ndarray,
        query_indices: np.ndarray,
        max_scores: np.ndarray,
        top_k: TopKAccumulator,
    ) -> None:
        """Score a leaf against the selected queries and update ``top_k``.

        A matrix product may round differently for identical vectors, so it is only used to select candidate pairs,
        which are then rescored with a fixed summation order.
        """
        self.comparisons += len(leaf) * len(query_indices)
        approx_scores = queries[query_indices] @ self.vectors[leaf].T
        cutoffs = top_k.bar(query_indices)
        k = top_k.scores.shape[1]
        is_unfilled = np.isinf(cutoffs)
        if len(leaf) > k:
            cutoffs[is_unfilled] = np.partition(approx_scores[is_unfilled], -k, axis=1)[
                :, -k
            ]
        query_positions, leaf_positions = np.nonzero(
            approx_scores
            >= (cutoffs - _SCORE_SLACK * max_scores[query_indices])[:, None]
        )
        scores = np.zeros(len(query_positions))
        for query_values, leaf_values in zip(
            queries[query_indices].T, self.vectors[leaf].T
        ):
            scores += query_values[query_positions] * leaf_values[leaf_positions]
        top_k.offer(query_indices[query_positions], leaf[leaf_positions], scores)


def _search_tile(
    shard: pa.Table, block: pa.Table, k: int, relaxation: float, leaf_rows: int
) -> pa.Table:
    if not len(shard) or not len(block):
        return pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    (ids, vectors), (query_ids, queries) = _to_sorted_matrix(shard), _to_sorted_matrix(
        block
    )
    # Over-fetch to allow for the query's self-match and for duplicate ids.
    fetch_k = k + 1 + len(ids) - len(np.unique(ids))
    top_k = VantagePointTree(vectors, leaf_rows).search(queries, fetch_k, relaxation)
    query_indices, slots = np.nonzero(
        (top_k.scores > -np.inf) & (ids[top_k.candidates] != query_ids[:, None])
    )
    neighbours = {
        "query_id": query_ids[query_indices],
        "vec_id": ids[top_k.candidates[query_indices, slots]],
        "score": top_k.scores[query_indices, slots],
    }
    grouped_by_pair = pa.table(neighbours).group_by(
        ["query_id", "vec_id"], use_threads=False
    )
    return grouped_by_pair.aggregate([("score", "max")]).rename_columns(
        {"score_max": "score"}
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_rows = df.filter(
        isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_rows.select(col("vec_id").cast("long"), vector, size(vector)).toDF(
        "id", "vector", "dimensions"
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_sorted_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors sorted by id, so that a retried task builds the same tree."""
    table = table.sort_by("id")
    return table["id"].to_numpy(), flatten_list_array(table["vector"])[1].astype(
        float
    ).reshape(len(table), -1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
