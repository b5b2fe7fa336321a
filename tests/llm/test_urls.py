"""Tests for URL rules and the fallback tree classifier. All hosts are made up for the tests."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, format_string, when

from showlake.llm.queries import URL_RULES, url_verdicts
from showlake.llm.urls import (
    character_entropy,
    fit_url_model,
    classify_urls,
    label_by_host_keywords,
)
from showlake.sources.delivered import table_path
from tests.llm.corpora import (
    assert_preserves_other_columns,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import explain_plan


def make_labelled_urls(spark, seed):
    """Generate labelled URLs. Positives have a random host, a suspicious suffix or a deep path with many parameters."""
    rng = random.Random(seed)

    def make_example(anomaly):
        host = (
            f"{rng.getrandbits(48):x}"
            if anomaly == "host"
            else generate_text(rng, 2).replace(" ", "")
        )
        suffix = "invalid" if anomaly == "suffix" else rng.choice(["example", "test"])
        depth, num_params = (
            (6, 5)
            if anomaly == "trap"
            else rng.choice([(1, 0), (2, 1), (6, 0), (1, 5)])
        )
        query = "&".join(f"{word}=1" for word in generate_text(rng, num_params).split())
        return (
            f"https://{host}.{suffix}/{generate_text(rng, depth).replace(' ', '/')}?{query}",
            int(anomaly is not None),
        )

    anomalies = rng.choices([None, None, None, "host", "suffix", "trap"], k=900)
    return table(spark, map(make_example, anomalies), "url string, label int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(make_labelled_urls(spark, seed=1))


def test_classifies_unseen_urls_in_jvm_without_shuffle(spark, model):
    classified = classify_urls(make_labelled_urls(spark, seed=2), model)
    assert classified.filter("(verdict = 'block') != (label = 1)").count() <= 9
    assert not any(
        operator in explain_plan(classified)
        for operator in ("Exchange", "Python", "Arrow", "RDD")
    )


def test_suffix_statistics_and_trees_use_all_training_examples(spark):
    is_rare = col("id") < 25
    url = format_string(
        "http://host.%s/%05d", when(is_rare, "invalid").otherwise("test"), "id"
    )
    examples = spark.range(50_000).select(
        url.alias("url"), is_rare.cast("int").alias("label")
    )
    model = fit_url_model(examples, trees=1, depth=1)
    assert model.suffixes.frequency == {"invalid": 25 / 50_000, "test": 49_975 / 50_000}
    assert model.suffixes.block_rate == {"invalid": 1, "test": 0}

    prior, (tree,) = 26 / 50_002, model.trees.trees
    leaves = [
        0.3 * n * (label - prior) / (n * prior * (1 - prior) + 1)
        for label, n in [(0, 49_975), (1, 25)]
    ]
    assert sorted([tree.low, tree.high]) == pytest.approx(leaves, rel=1e-3)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "HTTP://WWW.Example.NET/en/A?x=/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?next=/en/": ("example.net", "", None, "allow"),
        "http://a.botnet/x#://net/": ("a.botnet", "/x", None, "allow"),
        "://net/\n": ("net", "/\n", "net/", "block"),
        "ftp://É.example.com/de/://x": (
            "É.example.com",
            "/de/://x",
            "example.com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://a.org/fr/"
        + "é" * 100_000: ("a.org", "/fr/" + "é" * 100_000, "org/fr/", "allow"),
        **dict.fromkeys(["example.net/en/", "", None], ("", "", None, "allow")),
    }
    pages = with_clashing_columns(
        table(spark, zip([*expected, *expected]), "url string")
    )
    classified = classify_urls(
        pages, fit_url_model(label_by_host_keywords(pages).limit(0)), URL_RULES
    )
    assert_preserves_other_columns(
        classified, pages, ["host", "path", "rule", "score", "verdict"]
    )
    rows = [(url, *rest) for url, rest in expected.items()]
    assert_same_rows(
        classified.select("url", "host", "path", "rule", "verdict"), rows * 2
    )


def test_character_entropy_matches_shannon_formula(spark):
    texts = table(spark, zip(["", "aaaa", "abcd", "a😀😀.\n%_\\"]), "text string")
    for text, bits in texts.select("text", character_entropy(col("text"))).collect():
        assert bits == pytest.approx(
            -sum(
                n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
            )
        )


def test_blocks_unseen_host_based_on_url_features(spark, medium_data):
    pages = spark.read.parquet(table_path(medium_data, "pages"))
    is_unseen = col("url").contains("casino")
    classified = classify_urls(
        pages, fit_url_model(label_by_host_keywords(pages.filter(~is_unseen)))
    )
    block_rate = avg((col("verdict") == "block").cast("int"))
    assert (
        classified.filter(is_unseen).select(block_rate).first()[0] > 0.9
        and classified.select(block_rate).first()[0] < 0.1
    )


def test_classifies_every_page_in_sample_corpus(spark, small_data):
    rows = url_verdicts(spark, small_data).collect()
    verdicts = {str(rule): rule.verdict for rule in URL_RULES}
    assert len(rows) == 250 and {row.rule for row in rows} == {None, *verdicts}
    assert all(
        row.verdict == verdicts.get(row.rule, "block" if row.score > 0.5 else "allow")
        for row in rows
    )
