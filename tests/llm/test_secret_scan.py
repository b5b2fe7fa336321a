"""Tests for secret scanning. All keys, tokens and passwords here are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import concat, lit

from showlake.llm.queries import secret_findings
from showlake.llm.secret_scan import (
    KEY_ALPHABETS,
    RANDOM_KIND,
    find_secrets,
    fit_randomness_model,
    generate_training_samples,
)
from showlake.sources.delivered import table_path
from tests.llm.corpora import (
    assert_preserves_other_columns,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
)


def match_known_secret_patterns(text):
    """Return (kind, start, end) spans for known secret patterns, using permissive regexes and a length filter."""
    keyword_pattern = "".join(
        f"[{c}{c.upper()}]" if c.isalpha() else c
        for c in "(password|passwd|secret|token|api_?key)"
    )
    rules = (
        (
            "assign",
            keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return fit_randomness_model(
        generate_training_samples(
            make_documents(spark, (generate_text(rng, 200) for _ in range(200)))
        )
    )


def test_known_patterns_are_reported_with_code_point_offsets(spark, model):
    rng = random.Random(2)
    fragments = [
        "ToKen",
        "api_key",
        "apikey",
        "paſsword",
        "toKen",
        '"',
        "'",
        " ",
        " = ",
        ":",
        "😀é",
        "\n",
        "abc",
    ]
    fragments += ["hunter2.x", "AKIA", "TEST0000", "0123456789ab", "secret=token=", "G"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    rows = find_secrets(make_documents(spark, texts), model).collect()
    assert {span.kind for row in rows for span in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }
    for row in rows:
        assert [
            tuple(span) for span in row.secrets if span.kind != RANDOM_KIND
        ] == match_known_secret_patterns(row.text)


def test_flags_bare_random_keys_but_not_long_identifiers(spark, model):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in KEY_ALPHABETS
        for length in [22, 32, 40] * 10
    ]
    phrases = [generate_text(rng, 7) for _ in range(60)]
    identifiers = [
        case_fn(text).replace(" ", sep)
        for text in phrases
        for case_fn in (str.title, str.upper)
        for sep in "_-"
    ]
    identifiers += [phrase.title().replace(" ", "") for phrase in phrases] + [
        "1234567890123456",
        "_" * 60,
    ]
    rows = find_secrets(
        make_documents(spark, (f"é ({token})" for token in keys + identifiers)), model
    ).collect()
    flagged = {row.text[span.start : span.end] for row in rows for span in row.secrets}
    assert flagged <= set(keys) and len(flagged) >= 0.97 * len(keys)
    assert max(len(row.secrets) for row in rows) == 1


def test_randomness_model_learns_from_labelled_samples(spark):
    samples = table(
        spark,
        [("abababab", 1), ("aabbaabb", 0), (None, 1), ("zzz", None)] * 50,
        "value string, label int",
    )
    ratios = fit_randomness_model(samples).log_likelihood_ratios(
        ["ababab", "aabbaa", ""]
    )
    assert ratios[0] > 0 == ratios[2] > ratios[1]
    assert not fit_randomness_model(samples.limit(0)).log_ratios.any()


def test_edge_case_rows_have_no_secrets_and_long_texts_are_fully_scanned(spark, model):
    docs = make_edge_case_documents(spark)
    assert not generate_training_samples(docs).isEmpty()
    assert_preserves_other_columns(find_secrets(docs, model), docs, ["secrets"])
    assert [row.secrets for row in find_secrets(docs, model).collect()] == [[]] * 10
    long_doc = docs.filter("doc_id = 6").withColumn(
        "text", concat("text", lit("passwd: hunter2"))
    )
    assert find_secrets(long_doc, model).first().secrets == [
        ("assign", 120_000, 120_015)
    ]


def test_sample_corpus_findings_have_expected_counts_digests_and_spans(
    spark, small_data
):
    texts_by_id = dict(
        spark.read.parquet(table_path(small_data, "documents"))
        .select("doc_id", "text")
        .collect()
    )
    rows = secret_findings(spark, small_data).collect()
    assert len(rows) == len(texts_by_id) and any(row.n_assign for row in rows)
    for row in rows:
        spans = match_known_secret_patterns(texts_by_id[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert list(row[1:]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ]
