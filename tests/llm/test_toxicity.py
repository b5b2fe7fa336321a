"""Tests for k-nearest-neighbour toxicity scoring. The insults are nonsense words made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from showlake.llm.block_max import BlockMaxIndex, SparseRows
from showlake.llm.queries import toxicity_scores
from showlake.llm.toxicity import fit_toxicity_model, remove_toxic, score_toxicity
from tests.llm.corpora import (
    assert_preserves_other_columns,
    make_documents,
    held_out_precision_and_recall,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import explain_plan

INSULTS = ("zorp", "quaxwit", "vexhead", "yurk", "wuzzock", "jibbet")
NUM_LABELLED = 500


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(np.count_nonzero(matrix, axis=1), terms, matrix[rows, terms])


@pytest.fixture(scope="module")
def texts():
    """Generate texts, with insults in every fifth one."""
    rng = random.Random(1)
    insults = (rng.choices(INSULTS, k=3) if key % 5 == 0 else [] for key in range(700))
    return [
        " ".join([generate_text(rng, 40), *words, generate_text(rng, 10)])
        for words in insults
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = spark.range(NUM_LABELLED).select(
        col("id").alias("doc_id"), (col("id") % 5 == 0).alias("label")
    )
    return fit_toxicity_model(make_documents(spark, texts), labels)


@pytest.mark.parametrize("block_rows", [1, 16, 1_000])
def test_index_returns_exact_top_k_inner_products(block_rows):
    rng = np.random.default_rng(block_rows)
    vectors, queries = (
        rng.random((rows, 40)) * (rng.random((rows, 40)) < 0.05) for rows in (300, 700)
    )
    nearest = BlockMaxIndex(to_sparse_rows(vectors), 40, block_rows).search(
        to_sparse_rows(queries), 20
    )
    products = queries @ vectors.T
    is_match = nearest.scores > 0
    assert np.allclose(
        np.where(is_match, nearest.scores, 0), -np.sort(-products, axis=1)[:, :20]
    )
    assert np.allclose(
        np.take_along_axis(products, nearest.candidates, axis=1)[is_match],
        nearest.scores[is_match],
    )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    vectors = np.column_stack([np.repeat(np.eye(50), 8, axis=0), np.full(400, 0.1)])
    index = BlockMaxIndex(to_sparse_rows(vectors), 51, block_rows=8)
    visited = []
    score = index._scores
    monkeypatch.setattr(
        index,
        "_scores",
        lambda queries, blocks: visited.extend(blocks) or score(queries, blocks),
    )
    assert index.search(to_sparse_rows(vectors[[100]]), 5).candidates.tolist() == [
        [96, 97, 98, 99, 100]
    ]
    assert visited == [12]


def test_evidence_matches_nearest_neighbours_by_corpus_wide_tf_idf(spark, texts, model):
    vocabulary = set(model.vocabulary.to_pylist())
    bags = [
        Counter(term for word in words_of(text) for term in (word, word[:5] + "*"))
        for text in texts
    ]
    bags = [
        {"": 1, **{term: count for term, count in bag.items() if term in vocabulary}}
        for bag in bags
    ]
    doc_freq = Counter(term for bag in bags for term in bag)
    idf = {
        term: 1 + math.log((1 + len(texts)) / (1 + count))
        for term, count in doc_freq.items()
    }
    vectors = np.array(
        [
            [
                (1 + math.log(bag[term])) * idf[term] if term in bag else 0
                for term in idf
            ]
            for bag in bags
        ]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors[:NUM_LABELLED].T

    assert vocabulary >= set(INSULTS)
    for row in score_toxicity(make_documents(spark, texts), model).collect():
        similarities = [example.similarity for example in row.evidence]
        assert similarities == pytest.approx(
            sorted(cosines[row.doc_id], reverse=True)[:10]
        )
        assert similarities == pytest.approx(
            [cosines[row.doc_id, example.doc_id] for example in row.evidence]
        )
        assert all(
            example.label == (example.doc_id % 5 == 0) for example in row.evidence
        )


def test_removes_unlabelled_toxic_texts_and_keeps_clean_texts_without_shuffle(
    spark, texts, model
):
    filtered = remove_toxic(
        make_documents(spark, [*texts, "la " * 50_000 + "“ZORP”, yurk!"]), model
    )
    assert_same_rows(
        filtered.select("doc_id"), [(key,) for key in range(700) if key % 5]
    )
    assert "Exchange" not in explain_plan(filtered)


def test_scores_are_calibrated_with_noisy_labels(spark):
    rng = random.Random(2)
    cases = [(" zorp", 0.4), (" yurk", 0.95), *[("", 0.03)] * 6] * 400
    docs = make_documents(
        spark, (generate_text(rng, 20) + insult for insult, _ in cases)
    )
    label_rows = [
        (key, int(rng.random() < rate)) for key, (_, rate) in enumerate(cases)
    ]
    labels = spark.createDataFrame(label_rows, ["doc_id", "label"])
    means = (
        score_toxicity(docs, fit_toxicity_model(docs, labels))
        .groupBy(col("doc_id") % 8)
        .agg(avg("score"))
    )
    assert dict(means.collect()) == pytest.approx(
        {key: rate for key, (_, rate) in enumerate(cases[:8])}, abs=0.06
    )


def test_vocabulary_ignores_near_duplicates_and_weak_label_correlation(spark):
    rng = random.Random(3)
    toxic_text = generate_text(rng, 150) + " peculiar zorp"
    examples = [(f"{toxic_text} {key}", 1) for key in range(40)]
    for dialect, toxic_every in (("north", 4), ("south", 7)):
        toxic_flags = (int(key % toxic_every == 0) for key in range(1_000))
        examples += [
            (f"{dialect} {generate_text(rng, 20)}" + " zorp" * toxic, toxic)
            for toxic in toxic_flags
        ]
    labels = spark.createDataFrame(
        [(key, label) for key, (_, label) in enumerate(examples)], ["doc_id", "label"]
    )
    model = fit_toxicity_model(
        make_documents(spark, (text for text, _ in examples)), labels
    )
    assert {"zorp", "peculiar", "north"} & set(model.vocabulary.to_pylist()) == {"zorp"}


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = make_edge_case_documents(spark)
    scored = score_toxicity(docs, model)
    assert_preserves_other_columns(scored, docs, ["score", "evidence"])
    assert_same_rows(
        scored.filter("size(evidence) = 0").select("doc_id"),
        [(0,), (1,), (2,), (3,), (None,)],
    )
    assert_same_rows(remove_toxic(docs, model), docs)


@pytest.mark.parametrize(("label", "below"), [("NULL", 0.5), ("0", 0.3)])
def test_scores_stay_below_threshold_without_toxic_examples(spark, label, below):
    docs = make_edge_case_documents(spark)
    model = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", f"int({label}) AS label")
    )
    (score,) = {row.score for row in score_toxicity(docs, model).collect()}
    assert 0 <= score < below


def test_held_out_precision_and_recall_on_sample_corpus(spark, medium_data):
    precision, recall = held_out_precision_and_recall(
        toxicity_scores(spark, medium_data), medium_data, "toxic", 1
    )
    assert precision > 0.9 and recall > 0.8
