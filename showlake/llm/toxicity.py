"""Score toxicity with a k-nearest-neighbour classifier over labelled examples.

Texts are TF-IDF vectors over words and their five-letter stems. Using every word as a feature would match examples by
topic. So, as is usual for kNN text classifiers (Yang and Pedersen, 1997), only terms associated with the label are
selected as features, and all others share one out-of-vocabulary dimension. The search in that space is exact.

The examples are a bounded sample whose index is shipped to every task. Document frequencies cover the whole corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log,
    struct,
    xxhash64,
)

from showlake.llm.arrays import (
    to_list_array,
    to_struct_array,
    changes,
    flatten_list_array,
    mix_bits64,
    lengths_to_offsets,
)
from showlake.llm.block_max import BlockMaxIndex, SparseRows
from showlake.llm.frames import sample_labelled_docs, get_unused_column_names
from showlake.llm.learning import fit_isotonic
from showlake.llm.shingles import count_shingles
from showlake.llm.words import map_text_blocks, encode_words
from showlake.scratch import materialize

STEM_LENGTH = 5
OOV_TERM_ID = 0

_MIN_DISTANCE = 0.1
_LSH_BANDS = 8
_PREDICTION_SCHEMA = "struct<score:double,evidence:array<struct<doc_id:bigint,similarity:double,label:int>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed training examples and the ``calibration`` curve that maps their weighted vote to a probability.

    Term id ``n`` is ``vocabulary[n - 1]``. ``ballots`` holds soft labels: examples with identical vectors all vote
    with their mean label, so the score does not depend on which of them a search returns.
    """

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    ballots: np.ndarray
    neighbours: int
    calibration: tuple[Sequence[float], Sequence[float]] = ((0.0, 1.0), (0.0, 1.0))

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score and nearest-neighbour evidence for each text in a block."""
        nearest = self.index.search(
            compute_tfidf_vectors(count_terms(texts, self.vocabulary), self.idf),
            self.neighbours,
        )
        is_match = nearest.scores > 0
        neighbour_idx = nearest.candidates[is_match]
        soft_labels = np.zeros(is_match.shape)
        soft_labels[is_match] = self.ballots[neighbour_idx]
        evidence = to_struct_array(
            doc_id=self.doc_ids[neighbour_idx],
            similarity=nearest.scores[is_match],
            label=self.labels[neighbour_idx],
        )
        scores = np.interp(
            _distance_weighted_vote(nearest.scores, soft_labels), *self.calibration
        )
        return to_struct_array(
            score=scores, evidence=to_list_array(is_match.sum(axis=1), evidence)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 20_000,
    max_terms: int = 2_048,
    min_odds_ratio: float = 3.0,
    min_g_statistic: float = 15.0,
    neighbours: int = 10,
) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` documents, using ``labels`` (``doc_id``, ``label``: 1 if toxic, else 0).

    The vocabulary is the top ``max_terms`` terms by G statistic, among those whose toxicity odds ratio is at least
    ``min_odds_ratio`` and whose G statistic is at least ``min_g_statistic``. Scores are calibrated on leave-one-out
    predictions.

    Null labels are ignored, and exact or near-duplicates with the same label count once. If only one label occurs,
    every text gets it as its score; with no labels, every text scores 0.
    """
    sample_df = _deduplicate_sample(sample_labelled_docs(docs, labels, sample_rows))
    vocabulary = _select_vocabulary(
        sample_df, max_terms, min_odds_ratio, min_g_statistic
    )
    term_counts = map_text_blocks(
        lambda texts: count_terms(texts, vocabulary),
        "struct<terms:array<bigint>,counts:array<bigint>>",
    )
    idf = _compute_idf(
        docs.select(term_counts["terms"].alias("terms")), len(vocabulary) + 1
    )

    examples = sample_df.select(
        col("doc_id").cast("long"), "label", xxhash64("text"), term_counts
    )
    examples = examples.toDF("doc_id", "label", "hash", "bag").toArrow().sort_by("hash")
    vectors = compute_tfidf_vectors(examples["bag"].combine_chunks(), idf)
    group_ids, top_terms = _group_identical_vectors(vectors)
    order = np.lexsort((group_ids, top_terms))
    vectors = vectors.take(order)
    group_ids = group_ids[order]
    example_labels = examples["label"].to_numpy()[order]
    soft_labels = (
        np.bincount(group_ids, example_labels)[group_ids]
        / np.bincount(group_ids)[group_ids]
    )
    index = BlockMaxIndex(vectors, len(idf))
    model = ToxicityModel(
        vocabulary,
        idf,
        index,
        examples["doc_id"].to_numpy()[order],
        example_labels,
        soft_labels,
        neighbours,
    )
    return _calibrate_model(model, vectors, group_ids)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and its nearest examples as ``evidence``.

    The evidence lists ``doc_id``, ``similarity`` and ``label``, nearest first. Scores depend only on the text, so
    duplicate rows get the same score. Null and empty texts have no evidence and get the calibrated score for a 0 vote.
    Ties between examples are broken by index order. Long texts are not truncated, empty input yields empty output, and
    existing columns with the output names are overwritten.
    """
    (prediction_col,) = get_unused_column_names(docs, "verdict")
    scored_df = docs.withColumn(
        prediction_col, map_text_blocks(model.judge, _PREDICTION_SCHEMA)
    )
    return scored_df.withColumns(
        {name: col(prediction_col)[name] for name in ("score", "evidence")}
    ).drop(prediction_col)


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose toxicity score is below ``threshold``, with their columns unchanged."""
    scored_df = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored_df.filter(col("score") < threshold).select("row.*")


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.StructArray:
    """Return each text's term ids and counts. Out-of-vocabulary terms collapse to one ``OOV_TERM_ID`` with count 1."""
    rows, codes, dictionary = _extract_terms(texts)
    term_ids = (
        pc.index_in(dictionary, vocabulary).fill_null(OOV_TERM_ID - 1).to_numpy() + 1
    )[codes]
    stride = len(vocabulary) + 1
    flat_idx, counts = np.unique(rows * stride + term_ids, return_counts=True)
    sizes = np.bincount(flat_idx // stride, minlength=len(texts))
    term_ids = flat_idx % stride
    return to_struct_array(
        terms=to_list_array(sizes, term_ids),
        counts=to_list_array(sizes, np.where(term_ids == OOV_TERM_ID, 1, counts)),
    )


def compute_tfidf_vectors(term_counts: pa.StructArray, idf: np.ndarray) -> SparseRows:
    """Convert ``count_terms`` output to L2-normalized vectors with weights (1 + log count) x idf."""
    (sizes, term_ids), (_, counts) = flatten_list_array(
        term_counts.field("terms")
    ), flatten_list_array(term_counts.field("counts"))
    raw = SparseRows(sizes, term_ids, (1 + np.log(counts)) * idf[term_ids])
    return replace(
        raw,
        weights=raw.weights / np.sqrt(np.bincount(raw.rows, raw.weights**2))[raw.rows],
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and code of each word and stem, and the dictionary that maps codes to terms."""
    words = encode_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.spellings), r"[\pP\pZ]", ""
    )
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(normalized, 0, STEM_LENGTH), "*", ""
    )
    terms = pa.concat_arrays([normalized, stems]).dictionary_encode()
    codes = terms.indices.to_numpy().reshape(2, len(normalized))[:, words.codes]
    return np.tile(words.rows, 2), codes.ravel(), terms.dictionary


def _distinct_terms(texts: pa.Array) -> pa.Array:
    rows, codes, dictionary = _extract_terms(texts)
    stride = len(dictionary) + 1
    flat_idx, _ = np.unique(rows * stride + codes, return_counts=True)
    return to_list_array(
        np.bincount(flat_idx // stride, minlength=len(texts)),
        dictionary.take(flat_idx % stride),
    )


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Drop near-duplicates per label, so copies of one toxic text don't make its ordinary words look predictive."""
    sample_df = materialize(
        sample_df.withColumn(
            "families", map_text_blocks(_compute_lsh_bands, "array<bigint>")
        )
    )
    bands_df = sample_df.withColumn("hash", xxhash64("text")).withColumn(
        "family", explode("families")
    )
    representatives_df = bands_df.groupBy("family", "label").agg(
        F.min(struct("hash", "doc_id"))["doc_id"].alias("doc_id")
    )
    canonical_ids_df = (
        representatives_df.groupBy("doc_id").count().filter(col("count") == _LSH_BANDS)
    )
    return sample_df.drop("families").join(
        broadcast(materialize(canonical_ids_df)), "doc_id", "semi"
    )


def _compute_lsh_bands(texts: pa.Array) -> pa.Array:
    """Return each text's LSH band hashes, with two MinHashes per band. Near-duplicates almost always share a band."""
    shingles = count_shingles(texts, width=5)
    seeds = mix_bits64(np.arange(1, 2 * _LSH_BANDS + 1, dtype=np.uint64))
    row_starts = np.flatnonzero(changes(shingles.rows))
    signatures = np.tile(seeds, (len(texts), 1))
    for column, seed in enumerate(seeds):
        permuted = mix_bits64(shingles.hashes.view(np.uint64) ^ seed)
        signatures[shingles.rows[row_starts], column] = np.minimum.reduceat(
            permuted, row_starts
        )
    return to_list_array(
        np.full(len(texts), _LSH_BANDS),
        signatures.reshape(-1, 2).sum(axis=1, dtype=np.uint64).view(np.int64),
    )


def _select_vocabulary(
    sample_df: DataFrame, max_terms: int, min_odds_ratio: float, min_g_statistic: float
) -> pa.Array:
    num_examples, num_toxic = sample_df.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    terms_df = sample_df.select(
        "label",
        explode(map_text_blocks(_distinct_terms, "array<string>")).alias("term"),
    )
    counts_df = terms_df.groupBy("term").agg(
        F.count("*").alias("holding"), F.sum("label").alias("toxic")
    )
    doc_freq = col("holding")
    toxic_freq = col("toxic")

    def log_likelihood(successes: Column, trials: Column) -> Column:
        success_term, failure_term, total_term = (
            count * log(greatest(count, lit(1)))
            for count in (successes, trials - successes, trials)
        )
        return success_term + failure_term - total_term

    alt_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        num_toxic - toxic_freq, num_examples - doc_freq
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(lit(num_toxic), lit(num_examples))
    )
    clean_freq = doc_freq - toxic_freq
    meets_odds_ratio = toxic_freq * (
        num_examples - num_toxic - clean_freq
    ) >= min_odds_ratio * clean_freq * (num_toxic - toxic_freq)
    selected_df = (
        counts_df.filter(meets_odds_ratio & (g_statistic >= min_g_statistic))
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in selected_df.collect()], pa.string())


def _compute_idf(doc_terms_df: DataFrame, num_terms: int) -> np.ndarray:
    """Compute the smoothed IDF: 1 + log((1 + documents) / (1 + documents containing the term))."""
    # Append a sentinel term to every document to get the total document count in the same pass.
    counts_df = (
        doc_terms_df.select(explode(array_append("terms", lit(num_terms).cast("long"))))
        .groupBy("col")
        .count()
    )
    doc_freqs = np.zeros(num_terms + 1)
    for term_id, doc_count in counts_df.collect():
        doc_freqs[term_id] = doc_count
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _group_identical_vectors(vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's group id, shared by identical vectors, and its highest-weighted term."""
    digests = np.zeros(len(vectors), dtype=np.uint64)
    top_terms = np.zeros(len(vectors), dtype=np.int64)
    entry_hashes = mix_bits64(vectors.weights.view(np.uint64)) + vectors.terms.view(
        np.uint64
    )
    np.add.at(digests, vectors.rows, mix_bits64(entry_hashes))
    weight_order = np.lexsort((-vectors.weights, vectors.rows))
    is_nonempty = vectors.sizes > 0
    top_terms[is_nonempty] = vectors.terms[
        weight_order[lengths_to_offsets(vectors.sizes)[is_nonempty]]
    ]
    return np.unique(digests, return_inverse=True)[1], top_terms


def _distance_weighted_vote(
    similarities: np.ndarray, soft_labels: np.ndarray
) -> np.ndarray:
    """Return each row's mean neighbour label, weighted by inverse cosine distance, or 0 if it has no neighbours."""
    weights = np.where(similarities > 0, 1 / (_MIN_DISTANCE + 1 - similarities), 0)
    return (weights * soft_labels).sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-9)


def _calibrate_model(
    model: ToxicityModel, vectors: SparseRows, group_ids: np.ndarray
) -> ToxicityModel:
    """Calibrate the model by isotonic regression of the examples' labels on their leave-one-out votes."""
    nearest = model.index.search(vectors, model.neighbours + 1)
    query_idx = np.arange(len(vectors))[:, None]
    is_neighbour = (nearest.candidates != query_idx) & (nearest.scores > 0)
    similarities = np.where(
        is_neighbour & (is_neighbour.cumsum(axis=1) <= model.neighbours),
        nearest.scores,
        0,
    )
    # Avoid label leakage: also exclude an example's own label from the soft labels of identical vectors.
    group_sizes = np.bincount(group_ids)[group_ids]
    leave_one_out_labels = (model.ballots * group_sizes - model.labels) / np.maximum(
        group_sizes - 1, 1
    )
    soft_labels = np.where(
        group_ids[nearest.candidates] == group_ids[query_idx],
        leave_one_out_labels[query_idx],
        model.ballots[nearest.candidates],
    )
    return replace(
        model,
        calibration=fit_isotonic(
            _distance_weighted_vote(similarities, soft_labels), model.labels
        ),
    )
