"""Tests for maximum inner product search, using a brute-force scan as the reference."""

import math

import numpy as np
import pytest

from showlake.llm.neighbours import (
    VantagePointTree,
    tune_relaxation,
    find_nearest_neighbours,
    compute_recall,
)
from showlake.llm.queries import embedding_neighbours
from tests.llm.corpora import run_reference_sql, table, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_rows

COLUMNS = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(seed, num_rows, dimensions):
    """Generate vectors with widely varying norms around 30 cluster centres."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, dimensions))[rng.integers(30, size=num_rows)]
    return (centres + rng.normal(0, 0.3, (num_rows, dimensions))) * rng.uniform(
        0.5, 2, (num_rows, 1)
    )


def test_search_without_relaxation_is_bit_exact_including_ties(spark):
    points = make_clustered_vectors(1, 900, 6)
    points[::3] = points[0]
    vectors = table(spark, enumerate(points.tolist()), COLUMNS)
    queries = vectors.filter("vec_id % 20 = 0")
    actual = find_nearest_neighbours(
        vectors, queries, 10, shard_rows=250, block_rows=20, leaf_rows=16
    )
    expected = []
    for query_id in range(0, 900, 20):
        scores = np.cumsum(points * points[query_id], axis=1)[:, -1]
        nearest_ids = sorted(
            set(range(900)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:10]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, start=1)
        ]
    assert sorted(collect_rows(actual)) == expected


@pytest.mark.parametrize("dimensions", [4, 16, 64])
def test_tuned_relaxation_reduces_comparisons_with_at_least_90_percent_recall(
    spark, dimensions
):
    points = make_clustered_vectors(dimensions, 16_000, dimensions)
    scan_fractions = []
    recalls = []
    ground_truth = np.argsort(-(points[:200] @ points.T), axis=1)[:, :20]
    vectors = table(spark, enumerate(points.tolist()), COLUMNS)
    for relaxation in (
        1,
        tune_relaxation(vectors, vectors.filter("vec_id >= 200"), 20),
    ):
        tree = VantagePointTree(points, leaf_rows=256)
        candidates = tree.search(points[:200], 20, relaxation).candidates
        recalls.append(
            np.mean(
                [
                    len(set(actual) & set(expected))
                    for actual, expected in zip(candidates, ground_truth)
                ]
            )
            / 20
        )
        scan_fractions.append(tree.comparisons / (200 * len(points)))
    assert recalls[0] == 1 and recalls[1] >= 0.9
    assert scan_fractions[1] < 0.9 * scan_fractions[0] <= 0.9


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-3.0, 1.0]),
        (2, [-2.0, 1.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors = with_clashing_columns(
        table(
            spark,
            [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, start=4)],
            COLUMNS,
        )
    )
    assert_same_rows(
        find_nearest_neighbours(vectors, vectors, 5), [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]
    )
    assert find_nearest_neighbours(vectors.limit(0), vectors, 5).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        find_nearest_neighbours(vectors, vectors, 5, relaxation=0.5)


def test_sample_embedding_search_has_high_recall(spark, medium_data):
    actual = embedding_neighbours(spark, medium_data)
    ground_truth = spark.createDataFrame(
        run_reference_sql(medium_data, "exact_neighbours"), actual.schema
    )
    assert (
        actual.count() == ground_truth.count()
        and compute_recall(actual, ground_truth) >= 0.95
    )
    assert compute_recall(actual.filter("rank <= 5"), ground_truth) == pytest.approx(
        0.25, abs=0.02
    )
