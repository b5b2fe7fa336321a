"""Helpers for building small test corpora. All words, labels and edge-case texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from showlake.scratch import materialize
from showlake.sources.delivered import table_path
from showlake.specifications import load_specification

CORPUS_TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")

# Names that operators use for output or intermediate columns, plus some that need quoting.
CLASHING_COLUMNS = (
    "_place",
    "__rank",
    "_found",
    "_key",
    "_document",
    "a.b",
    "b`c",
    "block",
    "count",
    "digest",
    "label",
    "row",
    "Score",
    "size",
    "shard",
    "matches",
    "secrets",
    "position",
    "host",
    "verdict",
    "removed_lines",
    "rank",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t ",
    "?!",
    "word",
    "Ünï 😀 ſtraße x\x00y",
    "la " * 40_000,
    "x" * 200_000,
)


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 3_000) -> str:
    """Generate text of pronounceable words with a heavily skewed frequency distribution."""

    def generate_word() -> str:
        word_id = int(vocab_size ** rng.random())
        return "".join(
            "bdfgklmnrs"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
        )

    return " ".join(generate_word() for _ in range(num_words))


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame backed by a few Parquet files."""
    return materialize(spark.createDataFrame(list(rows), schema).coalesce(3))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_TEXTS`` (IDs from 0), a duplicate of row 4 and an all-null row, with ``CLASHING_COLUMNS``."""
    rows = [
        *((doc_id, text, "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (4, EDGE_CASE_TEXTS[4], "web"),
        (None, None, None),
    ]
    return with_clashing_columns(
        table(spark, rows, "doc_id bigint, text string, source string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CLASHING_COLUMNS))


def assert_preserves_other_columns(
    result_df: DataFrame, input_df: DataFrame, added_columns: Iterable[str]
) -> None:
    """Assert the result has exactly the input and added columns, each once, with other clashing columns unchanged."""
    added_columns = set(added_columns)
    assert sorted(map(str.lower, result_df.columns)) == sorted(
        {*map(str.lower, input_df.columns), *added_columns}
    )
    row = result_df.first()
    assert all(
        row[name] == "theirs"
        for name in CLASHING_COLUMNS
        if name.lower() not in added_columns
    )


def run_reference_sql(data_dir: str, spec_name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for corpus_table in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {corpus_table} AS FROM '{table_path(data_dir, corpus_table)}'"
            )
        return connection.sql(load_specification(spec_name)).fetchall()


def held_out_precision_and_recall(
    scores: DataFrame, data_dir: str, label_col: str, label: int
) -> tuple[float, float]:
    labels = scores.sparkSession.read.parquet(table_path(data_dir, "labels"))
    pairs = (
        scores.filter("held_out")
        .join(labels, "doc_id")
        .select("predicted", label_col)
        .collect()
    )
    true_positives = pairs.count((label, label))
    return true_positives / sum(
        pair[0] == label for pair in pairs
    ), true_positives / sum(pair[1] == label for pair in pairs)
