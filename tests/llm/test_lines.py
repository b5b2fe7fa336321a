"""Tests for deduplicating repeated spans of lines."""

import random

import pytest
from pyspark.sql.functions import size

from showlake.llm.lines import deduplicate_lines
from showlake.llm.queries import texts_without_repeats
from tests.llm.corpora import (
    assert_preserves_other_columns,
    make_documents,
    make_edge_case_documents,
    run_reference_sql,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import explain_plan


def brute_force_deduplicate_lines(texts, min_lines, min_chars):
    """Track every span of non-blank lines and remove duplicates that reach ``min_lines`` or ``min_chars``."""
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (index, line.strip(" \t\r"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                indices, span = zip(*non_blank[start:end])
                if span in seen and (
                    len(span) >= min_lines or sum(map(len, span)) >= min_chars
                ):
                    removed.update(indices)
                seen.add(span)
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        ), sorted(removed)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 99), (3, 99), (5, 12)])
def test_removes_only_duplicate_spans_that_meet_length_threshold(
    spark, as_if_large, min_lines, min_chars
):
    rng = random.Random(min_lines)
    lines = ["a", "a", " a\r", "b", "cé", "", " ", "middling", "a line long enough"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(80)]
    deduplicated = deduplicate_lines(
        make_documents(spark, texts), min_lines=min_lines, min_chars=min_chars
    )
    assert_same_rows(
        deduplicated, brute_force_deduplicate_lines(texts, min_lines, min_chars)
    )
    assert not any(
        keyword in explain_plan(deduplicated) for keyword in ("Python", "Arrow", "RDD")
    )


def test_removes_only_duplicate_half_of_very_long_document(spark):
    half = "\n".join(map(str, range(50_000)))
    deduplicated = deduplicate_lines(
        make_documents(spark, [f"{half}\nbetween\n{half}", "7\n8\nnew\n7\n8\n9"])
    )
    assert_same_rows(
        deduplicated.select("text", size("removed_lines")),
        [(f"{half}\nbetween", 50_000), ("7\n8\nnew", 3)],
    )


def test_edge_case_rows_are_unchanged(spark):
    docs = make_edge_case_documents(spark)
    deduplicated = deduplicate_lines(docs, min_lines=1)
    assert_preserves_other_columns(deduplicated, docs, ["removed_lines"])
    expected = [(row.doc_id, row.text, []) for row in docs.collect()]
    assert_same_rows(deduplicated.select("doc_id", "text", "removed_lines"), expected)


def test_sample_corpus_line_deduplication_matches_reference_sql(spark, small_data):
    expected = run_reference_sql(small_data, "texts_without_repeats")
    assert any(text and num_removed for _, text, num_removed in expected)
    assert_same_rows(texts_without_repeats(spark, small_data), expected)
