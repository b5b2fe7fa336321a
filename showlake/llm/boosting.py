"""Distributed gradient-boosted trees trained on all rows of a DataFrame.

Trees grow level-wise, one level per pass. Spark aggregates residuals by node, feature and bin, and only these
histograms are collected to the driver. Bins form a fixed grid, so the bin count does not grow with the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    count_if,
    floor,
    lit,
    posexplode,
    rint,
)

from showlake.llm.frames import sigmoid
from showlake.llm.learning import (
    LEAF_L2_PENALTY,
    LEARNING_RATE,
    MIN_SPLIT_GAIN,
    BoostedTrees,
    SplitNode,
    sample_features,
    predict_tree,
)
from showlake.scratch import materialize
from showlake.session import with_settings

# Bin width is 1/128 near zero and about 1/128 of the value at large magnitudes.
_BINS_PER_UNIT = 128

# Multiples of this step sum without rounding error, so the model is independent of row order.
_QUANTIZATION_STEP = 2.0**-24

# Materialize the accumulated log-odds at this interval to keep each pass's expression small.
_TREES_PER_CHECKPOINT = 10

_TRAINING_SPARK_CONF = {
    # Only histograms are shuffled.
    "spark.sql.shuffle.partitions": "4",
    # Thresholds change on every pass, so whole-stage codegen would recompile and warm up each time.
    "spark.sql.codegen.wholeStage": "false",
}


def fit_distributed_boosted_trees(
    examples: DataFrame, num_trees: int, max_depth: int, feature_share: float = 1.0
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss.

    The first column must be the label (0 or 1) and the rest finite features. Each tree uses all rows and a seeded
    random fraction (``feature_share``) of the features.
    """
    feature_names = [f"feature_{i}" for i in range(len(examples.columns) - 1)]
    train_df = with_settings(
        materialize(examples.toDF("label", *feature_names)), _TRAINING_SPARK_CONF
    )
    features = list(map(col, feature_names))
    num_positive, num_negative = train_df.select(
        *(count_if(col("label") == label) for label in (1, 0))
    ).first()
    bias = math.log((num_positive + 1) / (num_negative + 1))
    fitted_trees = []
    rng = np.random.default_rng(0)
    log_odds = lit(bias)
    for tree_idx in range(num_trees if num_positive + num_negative else 0):
        if tree_idx and tree_idx % _TREES_PER_CHECKPOINT == 0:
            train_df = materialize(train_df.withColumn("log_odds", log_odds))
            log_odds = col("log_odds")
        feature_indices = sample_features(rng, len(feature_names), feature_share)
        fitted_trees.append(
            _grow_tree(
                _with_residuals(train_df, log_odds),
                features,
                feature_indices,
                max_depth,
            )
        )
        log_odds += predict_tree(fitted_trees[-1], features)
    return BoostedTrees(bias, tuple(fitted_trees))


def _with_residuals(df: DataFrame, log_odds: Column) -> DataFrame:
    predicted = col("predicted")
    derivatives = {
        "residual": col("label") - predicted,
        "curvature": predicted * (1 - predicted),
    }
    quantized = {
        name: rint(derivative / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
        for name, derivative in derivatives.items()
    }
    return df.withColumn("predicted", sigmoid(log_odds)).withColumns(quantized)


def _grow_tree(
    df: DataFrame,
    features: Sequence[Column],
    feature_indices: np.ndarray,
    max_depth: int,
) -> SplitNode | float:
    """Grow one tree level by level. The root is node 1, and the children of node n are 2n and 2n + 1."""
    splits: dict[int, tuple[int, float]] = {}
    node_sums: dict[int, np.ndarray] = {}

    def build_tree(
        leaf_value: Callable[[int], float], node_id: int = 1
    ) -> SplitNode | float:
        if node_id not in splits:
            return leaf_value(node_id)
        return SplitNode(
            *splits[node_id],
            build_tree(leaf_value, 2 * node_id),
            build_tree(leaf_value, 2 * node_id + 1),
        )

    for level in range(max(max_depth, 1)):
        bins = _compute_histograms(
            df,
            predict_tree(build_tree(float), features),
            [features[i] for i in feature_indices],
        )
        prev_num_splits = len(splits)
        for node_id in map(int, np.unique(bins[bins[:, 0] >= 2**level, 0])):
            node_bins = bins[bins[:, 0] == node_id]
            histograms = [
                node_bins[node_bins[:, 1] == i, 2:] for i in range(len(feature_indices))
            ]
            node_sums[node_id] = histograms[0][:, 2:].sum(axis=0)
            feature, (gain, threshold, left_sums) = max(
                zip(feature_indices, map(_find_best_split, histograms)),
                key=lambda candidate: candidate[1][0],
            )
            if level < max_depth and gain >= MIN_SPLIT_GAIN:
                splits[node_id] = int(feature), threshold
                node_sums |= {
                    2 * node_id: left_sums,
                    2 * node_id + 1: node_sums[node_id] - left_sums,
                }
        if len(splits) == prev_num_splits:
            break
    return build_tree(
        lambda node_id: float(
            LEARNING_RATE
            * node_sums[node_id][0]
            / (node_sums[node_id][1] + LEAF_L2_PENALTY)
        )
    )


def _compute_histograms(
    df: DataFrame, node_id: Column, features: Sequence[Column]
) -> np.ndarray:
    """Collect the non-empty bins as sorted rows of (node, feature position, min, max, residual sum, curvature sum)."""
    exploded_df = df.withColumn("node", node_id).select(
        "*", posexplode(array(*features)).alias("place", "value")
    )
    bins = exploded_df.groupBy(
        "node", "place", floor(asinh("value") * _BINS_PER_UNIT).alias("bin")
    )
    histogram_df = bins.agg(
        F.min("value"), F.max("value"), F.sum("residual"), F.sum("curvature")
    ).drop("bin")
    return np.array(sorted(map(tuple, histogram_df.collect())))


def _find_best_split(histogram: np.ndarray) -> tuple[float, float, np.ndarray]:
    """Return the gain, threshold and left-side residual and curvature sums of the best split between two bins."""
    cumulative = histogram[:, 2:].cumsum(axis=0)
    if len(cumulative) == 1:
        return 0.0, 0.0, cumulative[0]
    (left_residual, left_hessian), total_residual, total_hessian = (
        cumulative[:-1].T,
        cumulative[-1, 0],
        cumulative[-1, 1] + LEAF_L2_PENALTY,
    )
    scores = left_residual**2 / (left_hessian + LEAF_L2_PENALTY) + (
        total_residual - left_residual
    ) ** 2 / (total_hessian - left_hessian)
    split_idx = scores.argmax()
    return (
        scores[split_idx] - total_residual**2 / total_hessian,
        float(histogram[split_idx, 1] + histogram[split_idx + 1, 0]) / 2,
        cumulative[split_idx],
    )
