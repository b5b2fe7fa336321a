"""Tests for the quality-scoring rule ensemble. The clean and corrupted texts are synthetic."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from showlake.llm.quality import fit_quality_rules, score_quality, text_statistics
from showlake.llm.queries import is_held_out, quality_scores, training_labels
from tests.llm.corpora import (
    assert_preserves_other_columns,
    make_documents,
    held_out_precision_and_recall,
    make_edge_case_documents,
    generate_text,
)
from tests.support.plans import explain_plan

CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " $$ "),
    lambda text: "spam " * len(text.split()),
)


def make_corrupted_corpus(spark, seed):
    """Return documents and labels, with every other document corrupted in one of three ways."""
    rng = random.Random(seed)
    texts = (generate_text(rng, rng.randint(30, 90)) for _ in range(300))
    docs = make_documents(
        spark,
        (
            text if doc_id % 2 else CORRUPTIONS[doc_id % 3](text)
            for doc_id, text in enumerate(texts)
        ),
    )
    return docs, docs.select("doc_id", (col("doc_id") % 2).alias("label"))


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_rules(*make_corrupted_corpus(spark, seed=1))


def test_computes_text_statistics(spark):
    stats = (
        spark.range(1)
        .select(text_statistics(lit("Go go 42!\ngo 42!\n\ngo 42!\n#wörds")))
        .first()[0]
    )
    assert list(stats) == pytest.approx(
        [8, 23 / 8, 2, 4 / 8, 3 / 4, 7 / 8, 1 / 31, 6 / 31, 3 / 31, 1 / 31]
    )


def test_small_rule_set_separates_unseen_corrupted_and_clean_texts(spark, model):
    docs, _ = make_corrupted_corpus(spark, seed=2)
    rows = (
        score_quality(docs, model)
        .withColumn("statistics", text_statistics(col("text")))
        .collect()
    )
    assert 0 < len(model.weights) <= 8 and "capital_share <=" in str(model)
    assert all((row.score > 0.5) == row.doc_id % 2 for row in rows)
    for row in rows:
        log_odds = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if rule.holds(row.statistics)
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_scoring_runs_in_the_jvm_without_a_shuffle(spark, model):
    plan = explain_plan(score_quality(make_documents(spark, ["a"]), model))
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "Arrow"))


def test_scores_every_edge_case_row(spark, model):
    docs = make_edge_case_documents(spark)
    scored = score_quality(docs, model)
    assert_preserves_other_columns(scored, docs, ["score"])
    scores = {row.doc_id: row.score for row in scored.collect()}
    assert scored.count() == docs.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] == scores[None]


@pytest.mark.parametrize(("label", "score"), [("NULL", 0.5), ("1", 0.9)])
def test_scores_are_constant_with_null_or_single_class_labels(spark, label, score):
    docs = make_edge_case_documents(spark)
    model = fit_quality_rules(docs, docs.selectExpr("doc_id", f"int({label}) AS label"))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 10
    )


def test_sample_corpus_has_high_held_out_precision_and_recall(spark, medium_data):
    assert (
        training_labels(spark, medium_data, "quality").filter(is_held_out()).isEmpty()
    )
    assert (
        min(
            held_out_precision_and_recall(
                quality_scores(spark, medium_data), medium_data, "quality", 0
            )
        )
        > 0.97
    )
