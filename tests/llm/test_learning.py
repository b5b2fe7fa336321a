"""Tests for fitting boosted trees and sparse logistic regression."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from showlake.llm.frames import sample_by_hash, sample_labelled_docs
from showlake.llm.learning import fit_boosted_trees, fit_isotonic, fit_logistic, expit
from tests.llm.corpora import table
from tests.support.compare import assert_same_rows


def test_compiled_trees_generalize_feature_interaction_to_unseen_rows(spark):
    features = np.random.default_rng(1).random((1_500, 3))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > 0.6)).astype(float)
    model = fit_boosted_trees(features[:1_000], labels[:1_000], trees=20, depth=2)
    held_out_df = spark.createDataFrame(
        features[1_000:].tolist(), "a double, b double, c double"
    )
    predicted = [
        row[0] > 0
        for row in held_out_df.select(model.log_odds(list(map(col, "abc")))).collect()
    ]
    assert np.mean(predicted == labels[1_000:]) > 0.98


def test_lasso_weights_are_optimal_and_zero_for_noise_features():
    rng, l1_penalty = np.random.default_rng(2), 0.02
    features = (rng.random((4_000, 30)) < 0.4).astype(float)
    labels = (
        rng.random(4_000) < expit(3 * features[:, 0] - 2 * features[:, 1] - 1)
    ).astype(float)
    intercept, weights = fit_logistic(features, labels, l1_penalty)

    residuals = labels - expit(intercept + features @ weights)
    gradient = residuals @ features / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [residuals.mean(), *gradient[:2]] == pytest.approx(
        [0, l1_penalty, -l1_penalty], abs=1e-3
    )
    assert np.abs(gradient[2:]).max() <= l1_penalty


def test_isotonic_regression_pools_adjacent_violators():
    values, rates = fit_isotonic(
        np.array([4.0, 0, 0, 1, 2, 3, 5]), np.array([1, 0, 0, 1, 0, 0, 1])
    )
    assert (values.tolist(), rates.tolist()) == ([0, 2, 4.5], [0, 1 / 3, 1])


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        sample_by_hash(spark.range(5_000, numPartitions=num_partitions), 50).collect()
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 50 and max(first).id > 4_000
    assert sample_by_hash(spark.range(30), 50).count() == 30


def test_samples_only_existing_documents_with_valid_labels(spark):
    docs = table(
        spark,
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")],
        "doc_id bigint, text string",
    )
    labels = table(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)],
        "doc_id bigint, label int",
    )
    assert_same_rows(sample_labelled_docs(docs, labels, 2), [(1, 1, "a"), (2, 0, "")])
