"""Allow or block URLs using explicit rules, falling back to gradient-boosted trees on lexical features.

Parsing, rules, features and trees are all built-in column expressions, so classification is one pass with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    inline,
    isnotnull,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from showlake.functions.binding import let
from showlake.llm.boosting import fit_distributed_boosted_trees
from showlake.llm.frames import (
    safe_ratio,
    sigmoid,
    get_unused_column_names,
    sanitize_text,
)
from showlake.llm.learning import BoostedTrees
from showlake.scratch import materialize
from showlake.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

# Keywords that flag a host as adult, advertising, gambling, pharmacy, piracy or spam.
BLOCKED_HOST_KEYWORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "lottery",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_SUFFIX_MIN_URLS = 20

# Examples cost far more to process than their byte size suggests, so partition them by row count.
_EXAMPLES_PER_TASK = 12_000


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class SuffixStatistics:
    """The relative frequency and block rate of each top-level domain that is common in the training examples."""

    frequency: Mapping[str, float]
    block_rate: Mapping[str, float]
    overall_block_rate: float


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees over ``url_features``, with the suffix statistics needed to compute those features."""

    suffixes: SuffixStatistics
    trees: BoostedTrees


def with_url_parts(df: DataFrame) -> DataFrame:
    """Add the ``host`` after the first ``://`` of ``url``, with A-Z lower-cased, and the ``path`` up to ``?`` or ``#``.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(sanitize_text("url"), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return df.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def label_by_host_keywords(
    pages: DataFrame, keywords: Sequence[str] = BLOCKED_HOST_KEYWORDS
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: each ``url`` gets ``label`` 1 if its host contains a keyword."""
    has_keyword = arrays_overlap(split("host", "[^a-z]+"), lit(list(keywords)))
    return with_url_parts(pages.select("url")).select(
        "url", has_keyword.cast("int").alias("label")
    )


def url_features(suffix_stats: SuffixStatistics) -> Column:
    """Build a struct of numeric lexical features from the ``url``, ``host`` and ``path`` columns."""
    url = sanitize_text("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, _URL_PARTS_PATTERN, 3)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def lookup_by_suffix(values: Mapping[str, float], default: float) -> Column:
        lookup_map = create_map(
            *(lit(item) for entry in values.items() for item in entry)
        ).cast("map<string,double>")
        return coalesce(lookup_map[_host_suffix()], lit(default))

    features = {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": safe_ratio(count_matches(url, "[0-9]"), length(url)),
        "host_digit_ratio": safe_ratio(count_matches(host, "[0-9]"), length(host)),
        "entropy": character_entropy(url),
        "host_entropy": character_entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "query_length": length(query),
        "suffix_length": length(_host_suffix()),
        "suffix_frequency": lookup_by_suffix(suffix_stats.frequency, 0.0),
        "suffix_block_rate": lookup_by_suffix(
            suffix_stats.block_rate, suffix_stats.overall_block_rate
        ),
    }
    return struct(
        *(value.cast("double").alias(name) for name, value in features.items())
    )


def character_entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text's characters in bits, or 0 for an empty string."""

    def compute_entropy(text: Column) -> Column:
        characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
        probabilities = transform(
            characters,
            lambda character: 1 - length(replace(text, character)) / length(text),
        )
        return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

    return let(text, compute_entropy)


def fit_url_model(examples: DataFrame, *, trees: int = 40, depth: int = 3) -> UrlModel:
    """Fit a model on all distinct ``examples`` (``url``, ``label``: 1 to block, 0 to allow).

    Examples with a null URL or label are ignored. With no valid examples, every URL scores 0.5 and is allowed.
    """
    train_df = examples.select("url", col("label").cast("int")).filter(
        col("label").isin(0, 1) & isnotnull("url")
    )
    train_df = with_url_parts(materialize(train_df.distinct()))
    count_exprs = count("*").alias("urls"), count_if(col("label") == 1)
    num_examples, num_blocked = train_df.select(*count_exprs).first()
    suffix_counts_df = (
        train_df.groupBy(_host_suffix().alias("suffix"))
        .agg(*count_exprs)
        .filter(col("urls") >= _SUFFIX_MIN_URLS)
    )
    # Spark map lookups are linear scans, so put the most frequent suffixes first.
    common_suffixes = sorted(
        suffix_counts_df.collect(), key=lambda row: (-row.urls, row.suffix)
    )
    suffix_stats = SuffixStatistics(
        frequency={
            suffix: url_count / num_examples for suffix, url_count, _ in common_suffixes
        },
        block_rate={
            suffix: blocked_count / url_count
            for suffix, url_count, blocked_count in common_suffixes
        },
        overall_block_rate=num_blocked / max(num_examples, 1),
    )
    num_partitions = min(
        num_examples // _EXAMPLES_PER_TASK + 1,
        get_shuffle_partitions(train_df.sparkSession),
    )
    features_df = train_df.repartition(num_partitions, "url").select(
        "label", inline(array(url_features(suffix_stats)))
    )
    return UrlModel(
        suffix_stats,
        fit_distributed_boosted_trees(features_df, trees, depth, feature_share=0.7),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` (or null), the model's ``score`` and the ``verdict``.

    Rules override the model, and ties go to the blocking rule. If no rule matches, a score above ``threshold`` blocks
    the URL. Each row is classified only by its ``url``, of any length, with null treated as an empty string. Empty
    input yields empty output, and existing columns with the output names are overwritten.
    """
    features_col, matched_rule_col = get_unused_column_names(
        pages, "features", "fitting"
    )
    features_df = with_url_parts(pages).withColumns(
        {
            features_col: url_features(model.suffixes),
            matched_rule_col: _match_rule(rules),
        }
    )
    feature_values = [
        col(features_col)[name]
        for name in features_df.schema[features_col].dataType.names
    ]
    scored_df = features_df.withColumns(
        {
            "rule": col(matched_rule_col)[0],
            "score": sigmoid(model.trees.log_odds(feature_values)),
        }
    )
    prediction = when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    return scored_df.withColumn(
        "verdict", coalesce(col(matched_rule_col)[1], prediction)
    ).drop(features_col, matched_rule_col)


def _host_suffix() -> Column:
    return substring_index("host", ".", -1)


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the highest-priority matching rule as a [name, verdict] array, or null if none matches."""
    host = concat(lit("."), "host")
    path = col("path")
    rule_exprs = (
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            lit([str(rule), rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
        )
    )
    return coalesce(*rule_exprs, lit(None).cast("array<string>"))
