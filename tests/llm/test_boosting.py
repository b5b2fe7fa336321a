"""Tests for distributed boosting, using in-memory boosting as the reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from showlake.llm.boosting import fit_distributed_boosted_trees
from showlake.llm.learning import fit_boosted_trees
from tests.llm.corpora import table


def test_histogram_boosting_matches_exact_boosting_regardless_of_partitioning(spark):
    rng = np.random.default_rng(1)
    features = rng.integers(-40, 40, (2_000, 3)).astype(float)
    labels = (
        features[:, 0] * features[:, 1] + 10 * features[:, 2]
        > rng.normal(0, 200, len(features))
    ).astype(float)
    train_df = table(
        spark,
        np.column_stack([labels, features]).tolist(),
        "label double, x double, y double, z double",
    )

    actual = fit_distributed_boosted_trees(train_df, 12, 2, 0.7)
    expected = fit_boosted_trees(features, labels, 12, 2, 0.7)
    scores = np.array(
        train_df.select(
            *(model.log_odds(list(map(col, "xyz"))) for model in (actual, expected))
        ).collect()
    )
    assert scores[:, 0] == pytest.approx(scores[:, 1], abs=1e-5)
    assert (
        fit_distributed_boosted_trees(train_df.repartition(7), 2, 2, 0.7).trees
        == actual.trees[:2]
    )
