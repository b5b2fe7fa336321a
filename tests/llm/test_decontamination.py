"""Tests for detecting verbatim matches between documents and a benchmark."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from showlake.llm.decontamination import (
    count_matched_words,
    find_benchmark_matches,
    remove_contaminated,
)
from showlake.llm.queries import benchmark_contamination
from showlake.llm.suffix_arrays import NO_MATCH, SuffixArray
from tests.llm.corpora import (
    assert_preserves_other_columns,
    make_documents,
    make_edge_case_documents,
    run_reference_sql,
    table,
    words_of,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import explain_plan

ITEM_COLUMNS = "item_id bigint, text string"


def brute_force_maximal_matches(item, text, min_length):
    """Yield (item offset, text offset, length) for each maximal match by checking every pair of offsets."""
    for i in range(len(item)):
        for j in range(len(text)):
            length = 0
            while (
                i + length < len(item)
                and j + length < len(text)
                and item[i + length] == text[j + length]
            ):
                length += 1
            if length >= min_length and not (i and j and item[i - 1] == text[j - 1]):
                yield i, j, length


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=60),
    st.lists(st.integers(0, 3), max_size=20),
    st.integers(1, 4),
)
def test_suffix_array_is_sorted_and_finds_maximal_matches(
    tokens, query_tokens, min_length
):
    suffix_array = SuffixArray(np.array([*tokens, 9]))
    assert suffix_array.order.tolist() == sorted(
        range(len(tokens) + 1), key=lambda start: [*tokens, 9][start:]
    )
    matches = suffix_array.longest_matches(
        np.array([*query_tokens, NO_MATCH]), np.full(len(query_tokens) + 1, min_length)
    )
    assert sorted(map(tuple, matches)) == sorted(
        brute_force_maximal_matches(query_tokens, tokens, min_length)
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 150, "benchmark_bytes": 120}],
    ids=["whole", "in pieces"],
)
def test_matches_and_matched_word_counts_equal_brute_force(spark, sizes):
    rng = random.Random(3)

    def make_text(length):
        return "".join(
            rng.choice("aAbÉé") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(length)
        )

    texts = [make_text(rng.randrange(40)) for _ in range(60)]
    items = [make_text(length) for length in (0, 2, 3, 4, 9, 20, 30)]
    benchmark = table(
        spark, [*enumerate(items), (6, items[6]), (7, None)], ITEM_COLUMNS
    )
    matches_df = find_benchmark_matches(
        make_documents(spark, texts), benchmark, min_words=4, **sizes
    )
    rows = matches_df.withColumn(
        "covered", count_matched_words(col("matches"))
    ).collect()
    assert len(rows) == 60
    for row in rows:
        expected = sorted(
            (j, length, item_id, i)
            for item_id, item in enumerate(map(words_of, items))
            for i, j, length in brute_force_maximal_matches(
                item, words_of(row.text), min(4, len(item))
            )
        )
        assert (row.n_words, list(map(tuple, row.matches))) == (
            len(words_of(row.text)),
            expected,
        )
        assert row.covered == len(
            {
                index
                for start, length, *_ in expected
                for index in range(start, start + length)
            }
        )


def test_matches_do_not_cross_document_boundaries(spark):
    docs = spark.createDataFrame(
        [(1, "one two"), (2, "three four"), (3, "Two, THREE!")],
        "doc_id int, text string",
    )
    clean_docs = remove_contaminated(
        docs.coalesce(1),
        table(spark, [("a", "two three")], "item_id string, text string"),
    )
    assert_same_rows(clean_docs.select("doc_id"), [(1,), (2,)])
    assert "Exchange" not in explain_plan(clean_docs)


def test_edge_case_rows_are_matched_independently(spark):
    docs = make_edge_case_documents(spark)
    benchmark = table(spark, [(1, "la " * 50), (None, "WORD"), (3, "")], ITEM_COLUMNS)
    matches_df = find_benchmark_matches(docs, benchmark)
    assert_preserves_other_columns(matches_df, docs, ["n_words", "matches"])
    counts = matches_df.select(
        "doc_id", "n_words", count_matched_words(col("matches"))
    ).filter("n_words > 0")
    assert_same_rows(
        counts, [(4, 1, 1), (4, 1, 1), (5, 4, 0), (6, 40_000, 40_000), (7, 1, 0)]
    )
    assert_same_rows(
        remove_contaminated(docs, benchmark),
        docs.filter("doc_id IS NULL OR doc_id NOT IN (4, 6)"),
    )
    assert_same_rows(remove_contaminated(docs, benchmark.limit(0)), docs)


def test_sample_corpus_contamination_matches_reference_sql(spark, small_data):
    expected = run_reference_sql(small_data, "benchmark_contamination")
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_contamination(spark, small_data), expected)
