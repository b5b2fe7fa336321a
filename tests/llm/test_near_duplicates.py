"""Tests for near-duplicate clustering, using brute-force pairwise comparison as the reference."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from showlake.llm import near_duplicates
from showlake.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicate_clusters,
    remove_near_duplicates,
)
from showlake.llm.queries import duplicate_classes
from showlake.llm.weighted_minhash import WeightedMinHasher
from showlake.sources.delivered import table_path
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
    words_of,
)
from tests.support.compare import assert_same_rows


def brute_force_duplicate_clusters(texts_by_id, threshold=0.8):
    """Pair each document ID with the smallest ID in its connected component of similar or identical texts."""
    bags = {}
    for text in set(texts_by_id.values()):
        words = words_of(text)
        bags[text] = Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        )
    doc_frequencies = Counter(shingle for bag in bags.values() for shingle in bag)
    idf = {
        shingle: 1 + math.log(len(bags) / count)
        for shingle, count in doc_frequencies.items()
    }

    def apply_idf_weights(bag):
        lowest_idfs = sorted(map(idf.get, bag))[
            : math.ceil(round(threshold * len(bag), 6))
        ]
        baseline_idf = sum(lowest_idfs) / max(len(lowest_idfs), 1)
        return Counter(
            {
                shingle: count * min(idf[shingle] / baseline_idf, 1)
                for shingle, count in bag.items()
            }
        )

    def weighted_jaccard(a, b):
        return round((a & b).total() / (a | b).total(), 9)

    bags = {text: apply_idf_weights(bag) for text, bag in bags.items()}
    clusters = {text: {text} for text in bags}
    for a, b in combinations(bags, 2):
        if (
            bags[a].keys() & bags[b].keys()
            and weighted_jaccard(bags[a], bags[b]) >= threshold
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [
        (
            doc_id,
            min(
                other_id
                for other_id in texts_by_id
                if texts_by_id[other_id] in clusters[text]
            ),
        )
        for doc_id, text in texts_by_id.items()
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [5, 1_000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    hasher = WeightedMinHasher(bands=1_000, band_rows=4)
    elements = rng.integers(-(2**63), 2**63, size)
    weights = rng.exponential(size=(2, size)) + 0.01
    weights[1, 0] = 0
    collisions = hasher.samples(elements, weights[0]) == hasher.samples(
        elements[:0:-1].copy(), weights[1, :0:-1]
    )
    assert collisions.mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.025
    )


def test_clusters_match_brute_force_with_small_blocks_and_slices(spark, as_if_large):
    rng = random.Random(1)
    boilerplate = generate_text(rng, 60)
    common_text = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *edit_chain,
        *(apply_random_edits(rng, common_text, rng.randrange(4)) for _ in range(60)),
        *[generate_text(rng, 30)] * 70,
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(1, 20))}" for _ in range(30)
    ]
    texts += ["la " * 100, "la " * 110, "la " * 300, "One two.", "one, TWO", "two one"]
    texts += [generate_text(rng, 50) for _ in range(40)]
    rng.shuffle(texts)

    expected = brute_force_duplicate_clusters(dict(enumerate(texts)))
    assert (
        len(
            {
                cluster_id
                for doc_id, cluster_id in expected
                if texts[doc_id] in edit_chain
            }
        )
        == 1
    )
    actual = find_near_duplicate_clusters(
        make_documents(spark, texts),
        SimilarityConfig(block_bytes=5_000, slice_shingles=1_500),
    )
    assert_same_rows(actual, expected)


def test_finds_near_duplicates_regardless_of_cluster_size(spark):
    rng = random.Random(4)
    rare_text = generate_text(rng, 200)
    common_text = generate_text(rng, 200)
    texts = [
        rare_text,
        apply_random_edits(rng, rare_text, 4),
        common_text,
        *(apply_random_edits(rng, common_text, 4) for _ in range(300)),
    ]
    texts += [generate_text(rng, 20) for _ in range(700)]
    expected = [0] * 2 + [2] * 301 + list(range(303, len(texts)))
    assert_same_rows(
        find_near_duplicate_clusters(make_documents(spark, texts)),
        list(enumerate(expected)),
    )


def test_common_footer_is_downweighted_relative_to_body(spark):
    rng = random.Random(5)
    article = generate_text(rng, 100)
    footer = generate_text(rng, 40)
    texts = [
        article,
        f"{article} {footer}",
        *(f"{generate_text(rng, 100)} {footer}" for _ in range(100)),
    ]
    assert_same_rows(
        find_near_duplicate_clusters(make_documents(spark, texts)).filter(
            "doc_id != class_id"
        ),
        [(1, 0)],
    )


def test_finds_edges_between_non_pivot_nodes_in_a_bucket(spark):
    shingles_by_node = {
        0: [1, 2, 3, 4],
        1: [1, 5, 6, 7],
        2: [1, 5, 6, 7],
        3: [1, 8, 9, 10],
        4: [1, 2, 3, 4],
    }
    rows = [
        (node, str(node), 4.0, shingles, [1.0] * 4, [77], node / 100, 4)
        for node, shingles in shingles_by_node.items()
    ]
    schema = "node long, digest string, total double, shingles array<long>, weights array<double>, buckets array<long>"
    edges = near_duplicates._find_verified_edges(
        table(spark, rows, f"{schema}, private double, size int"), SimilarityConfig()
    )
    assert {frozenset(edge) for edge in edges.collect()} == {
        frozenset({0, 4}),
        frozenset({1, 2}),
    }


def test_skips_verification_of_pages_that_only_share_a_template(spark, monkeypatch):
    rng = random.Random(2)
    original_verify = near_duplicates._verify
    candidate_counts = []
    template = generate_text(rng, 400)
    article = generate_text(rng, 200)
    texts = [
        article,
        apply_random_edits(rng, article, 1),
        *(f"{template} {generate_text(rng, 13)}" for _ in range(120)),
    ]

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    assert_same_rows(
        find_near_duplicate_clusters(make_documents(spark, texts)),
        brute_force_duplicate_clusters(dict(enumerate(texts))),
    )
    # With only 13 non-template words, the pages are near duplicates, verified against pivots rather than pairwise.
    assert candidate_counts == [253, 0]

    candidate_counts.clear()
    texts[2:] = (f"{template} {generate_text(rng, 60)}" for _ in range(120))
    assert_same_rows(
        find_near_duplicate_clusters(make_documents(spark, texts)),
        brute_force_duplicate_clusters(dict(enumerate(texts))),
    )
    assert sum(candidate_counts) == 2


def test_templated_page_clusters_match_brute_force_around_similarity_threshold(spark):
    rng = random.Random(3)
    template = generate_text(rng, 300)
    texts = [
        f"{template} {generate_text(rng, num_words)}"
        for num_words in range(4, 18)
        for _ in range(4)
    ]
    expected = brute_force_duplicate_clusters(dict(enumerate(texts)))
    assert len({cluster_id for _, cluster_id in expected}) == 1
    assert_same_rows(
        find_near_duplicate_clusters(make_documents(spark, texts)), expected
    )

    texts = [
        f"{template} {generate_text(rng, num_words)}"
        for num_words in range(28, 70, 3)
        for _ in range(4)
    ]
    expected = brute_force_duplicate_clusters(dict(enumerate(texts)))
    assert 10 < len({cluster_id for _, cluster_id in expected}) < 45
    assert_same_rows(
        find_near_duplicate_clusters(make_documents(spark, texts)), expected
    )


def test_keeps_one_unchanged_edge_case_row_per_cluster(spark):
    docs = make_edge_case_documents(spark)
    expected = docs.filter("doc_id != 1").distinct()
    deduplicated = remove_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated, expected)
    duplicates = find_near_duplicate_clusters(docs).filter(
        ~col("doc_id").eqNullSafe(col("class_id"))
    )
    assert_same_rows(duplicates, [(1, 0), (None, 0)])


def test_sample_corpus_clusters_match_brute_force(spark, tiny_data):
    texts_by_id = dict(
        spark.read.parquet(table_path(tiny_data, "documents"))
        .select("doc_id", "text")
        .collect()
    )
    expected = brute_force_duplicate_clusters(texts_by_id)
    assert len({cluster_id for _, cluster_id in expected}) < len(
        set(texts_by_id.values())
    )
    assert_same_rows(duplicate_classes(spark, tiny_data), expected)
