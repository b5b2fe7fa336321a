"""The train/test split and score table shared by the models."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, now, when

from showlake.scratch import materialize
from showlake.tables.catalog import Table
from showlake.tables.lakehouse import Lakehouse

log = logging.getLogger(__name__)

# One in this many examples is held out from training. Splitting by id keeps the holdout stable across runs.
HOLDOUT_MODULUS = 7


def is_held_out(key: Column) -> Column:
    """Return whether the example with this key belongs to the holdout set."""
    return key % HOLDOUT_MODULUS == 0


def assign_split(key: str, is_labelled: Column, unlabelled_split: str) -> Column:
    """Assign labelled examples to 'train' or 'test', and unlabelled examples to ``unlabelled_split``."""
    return (
        when(~is_labelled, unlabelled_split)
        .when(is_held_out(col(key)), "test")
        .otherwise("train")
    )


def get_score_table(house: Lakehouse) -> Table:
    """Return the score table: one row per model run, with the holdout scores of the model and a naive baseline."""
    return house.gold.table("model_scores")


def report_score(
    house: Lakehouse,
    model: str,
    metric: str,
    test_df: DataFrame,
    score: Column,
    baseline: Column,
) -> None:
    """Compute the model and baseline scores on ``test_df``, log them and append them to the score table."""
    scores = test_df.select(
        lit(model).alias("model"),
        lit(metric).alias("metric"),
        count("*").alias("test_rows"),
        score.cast("double").alias("score"),
        baseline.cast("double").alias("baseline"),
        now().alias("scored_at"),
    )
    scores = materialize(scores)
    log.info(
        "%(model)s: %(metric)s %(score)s (baseline %(baseline)s) on %(test_rows)s rows",
        scores.first().asDict(),
    )
    get_score_table(house).append(scores)
