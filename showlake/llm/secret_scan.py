"""Detect secrets in text using regex patterns and a statistical randomness model.

Two second-order character Markov models are fitted on labelled samples: one on random strings and one on ordinary words
and identifiers. A long run of token characters is flagged as a secret if its log-likelihood ratio is high, which finds
keys of unknown format even without a nearby keyword. Scanning is a single pass with no shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    count_if,
    elt,
    explode,
    initcap,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    shiftrightunsigned,
    split,
    substr,
    transform,
    upper,
    xxhash64,
)

from showlake.functions.binding import let
from showlake.llm.arrays import expand_ranges, lengths_to_offsets
from showlake.llm.frames import sample_by_hash, sample_by_id, sanitize_text
from showlake.llm.words import map_text_blocks
from showlake.scratch import materialize
from showlake.session import get_shuffle_partitions

# Known formats: a value assigned to a credential keyword, a cloud access key id, and a long hexadecimal string.
SECRET_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
MIN_VALUE_CHARS = 6
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

# Common key encodings: hexadecimal, base32, base36, base62, and standard and URL-safe base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)

_TOKEN_CHAR_CLASS = "A-Za-z0-9+/_-"
_START_PADDING = "  "
_SYMBOLS = " " + string.ascii_letters + string.digits + "+/_-"
_BYTE_TO_SYMBOL_ID = bytes(max(0, _SYMBOLS.find(chr(byte))) for byte in range(256))
_TRIGRAM_SHAPE = (len(_SYMBOLS),) * 3
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios, random versus ordinary, for each character given the previous two."""

    log_ratios: np.ndarray

    def log_likelihood_ratios(self, tokens: Sequence[str]) -> np.ndarray:
        """Return each token's log-likelihood ratio in nats. Higher values mean the token is more likely random."""
        lengths = np.array([len(token) for token in tokens], dtype=np.int64)
        symbols = _encode_symbols("".join(_START_PADDING + token for token in tokens))
        token_indices, positions = expand_ranges(
            lengths_to_offsets(lengths + len(_START_PADDING)), lengths
        )
        return np.bincount(
            token_indices,
            self.log_ratios[
                symbols[positions], symbols[positions + 1], symbols[positions + 2]
            ],
            len(tokens),
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit the model from trigram counts over all ``samples`` (``value``, ``label``: 1 for random, 0 for ordinary).

    Samples containing a null are ignored, and non-token characters are dropped. The alphabet bounds the size of the
    count table. A model fitted on no samples detects nothing.
    """
    padded = concat(
        lit(_START_PADDING), regexp_replace("value", f"[^{_TOKEN_CHAR_CLASS}]", "")
    )
    trigrams = samples.select(
        "label", explode(regexp_extract_all(padded, lit("(?=(...))"))).alias("gram")
    )
    count_exprs = (
        count_if(col("label").cast("int") == label).alias(str(label))
        for label in (0, 1)
    )
    trigram_counts = trigrams.groupBy("gram").agg(*count_exprs).toArrow()
    trigram_indices = tuple(
        _encode_symbols("".join(trigram_counts["gram"].to_pylist())).reshape(-1, 3).T
    )

    def estimate_log_probabilities(label: int) -> np.ndarray:
        counts = np.zeros(_TRIGRAM_SHAPE)
        counts[trigram_indices] = trigram_counts[str(label)].to_numpy()
        # Dirichlet smoothing: each n-gram order uses the next lower one as a prior, with the alphabet size as weight.
        probabilities = 1 / len(_SYMBOLS)
        for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
            probabilities = (ngram_counts + len(_SYMBOLS) * probabilities) / (
                ngram_counts.sum(axis=-1, keepdims=True) + len(_SYMBOLS)
            )
        return np.log(probabilities)

    return RandomnessModel(
        (estimate_log_probabilities(1) - estimate_log_probabilities(0)).astype(
            np.float32
        )
    )


def generate_training_samples(
    docs: DataFrame, *, sample_docs: int = 2_000, sample_rows: int = 40_000
) -> DataFrame:
    """Generate up to ``sample_rows`` synthetic samples per label from ``sample_docs`` unlabelled documents.

    Ordinary samples are identifiers built from three consecutive words outside any known secret pattern. Random samples
    are drawn from ``KEY_ALPHABETS``, seeded by the same words.
    """
    sampled_docs = sample_by_id(docs, "doc_id", sample_docs)
    redacted_text = regexp_replace(
        sanitize_text(), "|".join(SECRET_PATTERNS.values()), " "
    )
    phrase_pattern = lit(
        f"[^{_TOKEN_CHAR_CLASS}]++".join(
            [f"(?<![{_TOKEN_CHAR_CLASS}])[{_TOKEN_CHAR_CLASS}]++"] * 3
        )
    )
    phrases = materialize(
        sampled_docs.select(
            explode(regexp_extract_all(redacted_text, phrase_pattern, 0)).alias(
                "phrase"
            )
        )
    )
    sampled_phrases = sample_by_hash(phrases, sample_rows).repartition(
        get_shuffle_partitions(docs.sparkSession), "phrase"
    )
    seed = xxhash64("phrase")
    identifier = let(
        split("phrase", f"[^{_TOKEN_CHAR_CLASS}]+"),
        lambda words: _generate_identifier(words, seed),
    )
    return sampled_phrases.select(
        posexplode(array(identifier, let(seed, _generate_random_key))).alias(
            "label", "value"
        )
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_chars: int = 16,
    min_ratio: float = 15.0,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end``, in code points, of each finding in ``text``.

    Each regex in ``SECRET_PATTERNS`` reports the full span of its leftmost non-overlapping matches whose value has at
    least six characters. A run of at least ``min_chars`` token characters whose log-likelihood ratio reaches
    ``min_ratio`` is reported as ``random``, unless a single regex match covers it. Findings are sorted by start, then
    in ``SECRET_KINDS`` order.

    Each row is scanned independently and in full, regardless of id or length. Null or empty text gives an empty array.
    Empty input returns no rows, and an existing ``secrets`` column is replaced.
    """

    def scan(texts: pa.Array) -> pa.Array:
        findings: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        for kind, pattern in SECRET_PATTERNS.items():
            for row, match in _iter_matches(texts, pattern):
                if len(match[1]) >= MIN_VALUE_CHARS:
                    findings[row].append((kind, *match.span()))
        tokens = list(_iter_matches(texts, f"[{_TOKEN_CHAR_CLASS}]{{{min_chars},}}"))
        for token_index in np.flatnonzero(
            model.log_likelihood_ratios([match[0] for _, match in tokens]) >= min_ratio
        ):
            row, match = tokens[token_index]
            findings[row].append((RANDOM_KIND, *match.span()))
        return pa.array(
            [list(_sort_and_filter_spans(spans)) for spans in findings], _SPANS_TYPE
        )

    return docs.withColumn(
        "secrets",
        map_text_blocks(scan, "array<struct<kind:string,start:bigint,end:bigint>>"),
    )


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering texts with Arrow before locating the matches with ``re``."""
    regex = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield from ((row, match) for match in regex.finditer(texts[row].as_py()))


def _sort_and_filter_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    max_end = 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]))
    ):
        if kind != RANDOM_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _encode_symbols(characters: str) -> np.ndarray:
    return np.frombuffer(
        characters.encode("ascii").translate(_BYTE_TO_SYMBOL_ID), dtype=np.uint8
    )


def _choose_by_hash(options: Sequence[Column], *seed: Column) -> Column:
    return elt(pmod(xxhash64(*seed), lit(len(options))).cast("int") + 1, *options)


def _generate_identifier(words: Column, seed: Column) -> Column:
    """Generate a non-secret token: a name, path or numbered id from three words, a number, or a repeated character."""
    camel_case = array_join(transform(words, lambda word: initcap(word)), "")
    snake_case = array_join(words, "_")
    number = shiftrightunsigned(seed, 1).cast("string")
    joined = (array_join(words, separator) for separator in ("", "-", "/"))
    numbered = (
        concat(camel_case, right(number, lit(2))),
        concat_ws("-", words[0], right(number, lit(8))),
    )
    placeholder = _choose_by_hash(
        [lit(symbol * 16) for symbol in _SYMBOLS.strip()], seed, lit("filler")
    )
    return _choose_by_hash(
        [
            camel_case,
            snake_case,
            upper(snake_case),
            *joined,
            *numbered,
            number,
            placeholder,
        ],
        seed,
        lit("style"),
    )


def _generate_random_key(seed: Column, length: int = 24) -> Column:
    def build_key(alphabet: Column) -> Column:
        def choose_character(position: Column) -> Column:
            return substr(
                alphabet,
                pmod(xxhash64(seed, position), F.length(alphabet)).cast("int") + 1,
                lit(1),
            )

        return array_join(
            transform(sequence(lit(1), lit(length)), choose_character), ""
        )

    return let(
        _choose_by_hash(
            [lit(alphabet) for alphabet in KEY_ALPHABETS], seed, lit("alphabet")
        ),
        build_key,
    )
