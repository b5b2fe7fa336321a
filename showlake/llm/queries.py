"""Queries that run each operator with its production settings on the full tables of a corpus directory.

The directory contains ``<name>.parquet`` for ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from showlake.llm.decontamination import count_matched_words, find_benchmark_matches
from showlake.llm.lines import deduplicate_lines
from showlake.llm.mixing import (
    plan_curriculum,
    assign_schedules_round_robin,
    assign_training_steps,
)
from showlake.llm.near_duplicates import find_near_duplicate_clusters
from showlake.llm.neighbours import tune_relaxation, find_nearest_neighbours
from showlake.llm.quality import fit_quality_rules, score_quality
from showlake.llm.secret_scan import (
    SECRET_PATTERNS,
    find_secrets,
    fit_randomness_model,
    generate_training_samples,
)
from showlake.llm.sharding import ShardTree, assign_shards
from showlake.llm.toxicity import fit_toxicity_model, score_toxicity
from showlake.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_host_keywords,
)
from showlake.scratch import materialize
from showlake.sources.delivered import table_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SHARD_TREE = ShardTree.regular(regions=2, racks=3, shards=4)

# Mean weights are 1, 2 and 3. Over training, the mix shifts from the low-weight sources to the high-weight ones.
SOURCE_SCHEDULES = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (2.5, 3.0, 3.5))

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

NEIGHBOURS = 20
QUERY_STRIDE = 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one Parquet table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% holdout split, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col``, aliased as ``label``, for the training split."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a sparse rule ensemble."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_rules(docs, training_labels(spark, data_dir, "quality"))
    return score_quality(docs, model).select(*_prediction_columns(QUALITY_THRESHOLD))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, with a count and digest of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(
        array_distinct(col("matches")["item_id"].cast("array<string>"))
    )
    return find_benchmark_matches(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        count_matched_words(col("matches")).alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("matches") > 0).alias("contaminated"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and a slot, and report the shard it would get if one more shard were added."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumns(
        _fingerprint_columns()
    )
    return assign_shards(docs, SHARD_TREE).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        SHARD_TREE.grown().shard_of(col("doc_id")).alias("grown_shard"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in every document, with counts and a digest of the regex matches."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(
        docs, fit_randomness_model(generate_training_samples(docs))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document from its nearest labelled examples, and list their ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, training_labels(spark, data_dir, "toxic"))
    neighbour_ids = array_join(
        col("evidence")["doc_id"].cast("array<string>"), ","
    ).alias("nearest_examples")
    return score_toxicity(docs, model).select(
        *_prediction_columns(TOXICITY_THRESHOLD), neighbour_ids
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix and report each document's contributed word count and first position in it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    report_columns = ["doc_id", "size", "source_size", "target"]
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs, SOURCE_SCHEDULES))
    # Document ids may not be unique, so materialize a surrogate key to join on.
    plan = materialize(
        plan.select(
            *report_columns,
            "source",
            "positions",
            monotonically_increasing_id().alias("key"),
        )
    )
    mix = assign_training_steps(plan.drop("source_size", "target"))
    usage = mix.groupBy("key").agg(
        F.sum("size").alias("taken"), min_by("position", "step").alias("first_position")
    )
    words_used = zeroifnull("taken").alias("taken")
    return plan.join(usage, "key", "left").select(
        *report_columns, words_used, "first_position"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using ``URL_RULES``, falling back to a tree model trained on host keyword labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    classified = classify_urls(
        pages, fit_url_model(label_by_host_keywords(pages)), URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a cluster of exact and near duplicates."""
    return find_near_duplicate_clusters(read_corpus_table(spark, data_dir, "documents"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen sequences of lines removed."""
    deduplicated = deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed_lines")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run maximum inner product search over all embeddings, using every twentieth id as a query."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(
        vectors,
        queries,
        NEIGHBOURS,
        relaxation=tune_relaxation(vectors, queries, NEIGHBOURS),
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), is_held_out().alias("held_out"), col("score"), predicted]


def _fingerprint_columns() -> dict[str, Column]:
    """Return columns for a document's byte ``size``, including its id, and text checksum. Null text counts as empty."""
    text = coalesce("text", lit(""))
    return {"size": octet_length(text).cast("long") + 8, "text_crc32": crc32(text)}
