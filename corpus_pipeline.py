"""Build training shards from raw documents: filter toxic text, deduplicate, decontaminate, then mix and shard.

Each stage takes the Spark session, the previous stage's output, and the corpus directory with the auxiliary tables.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from showlake.llm.decontamination import remove_contaminated
from showlake.llm.mixing import build_curriculum, assign_schedules_round_robin
from showlake.llm.near_duplicates import remove_near_duplicates
from showlake.llm.queries import (
    SHARD_TREE,
    SOURCE_SCHEDULES,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    training_labels,
)
from showlake.llm.sharding import assign_shards, get_storage_order, write_shards
from showlake.llm.toxicity import fit_toxicity_model, remove_toxic
from showlake.scratch import materialize, scratch_scope
from showlake.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours. Null text is treated as empty."""
    return remove_toxic(
        docs,
        fit_toxicity_model(docs, training_labels(spark, sf_dir, "toxic")),
        TOXICITY_THRESHOLD,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Null and empty texts form a single cluster."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item. Null and empty texts are always kept."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight and return them in training order. Texts with no words are dropped."""
    return build_curriculum(
        docs, assign_schedules_round_robin(docs, SOURCE_SCHEDULES), position=None
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Slots preserve the storage order of the mixed corpus."""
    return assign_shards(docs, SHARD_TREE, get_storage_order(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="folder that holds documents, labels and benchmark, each as <name>.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    arguments = parser.parse_args()
    with scratch_scope():
        write_shards(run(build_session(), arguments.corpus), arguments.output)
