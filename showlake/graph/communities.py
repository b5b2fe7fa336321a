"""Community detection for shows, using label propagation through shared cast members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from showlake.functions.numbers import fixed_point_reciprocal
from showlake.graph.links import iterate, link_follower, get_multi_show_credits
from showlake.operators.dedupe import get_weighted_mode
from showlake.operators.skew import skew_join
from showlake.plans.cleaning import distinct_credits
from showlake.scratch import materialize
from showlake.sources.delivered import read_table

ITERATIONS = 10


def propagate_labels(
    credits: DataFrame, iterations: int = ITERATIONS, weight: Column | int = 1
) -> DataFrame:
    """Assign a ``community_id`` to each show in ``credits``. The input is scanned multiple times.

    Each show's label is initialized to its id. In each iteration, people with multiple shows adopt the most frequent
    label of their shows, and shows then adopt the most frequent label of those people. Ties go to the smallest label,
    so the result is deterministic. A person's ``weight`` is an integer that may depend on their ``show_count``.
    """
    edges = get_multi_show_credits(credits).select(
        "show_id", "person_id", lit(weight).alias("weight")
    )
    shows = credits.select("show_id").distinct()
    with link_follower(edges, ["show_id"]) as to_people, link_follower(
        edges, ["person_id"]
    ) as to_shows:

        def update_labels(labels: DataFrame) -> DataFrame:
            person_labels = get_weighted_mode(to_people(labels), ["person_id"], "label")
            return get_weighted_mode(
                to_shows(person_labels), ["show_id"], "label", col("weight")
            )

        labels = iterate(
            shows.withColumn("label", col("show_id")),
            update_labels,
            iterations,
            store_every=2,
        )
    labelled_shows = shows.join(labels, "show_id", "left")
    return materialize(
        labelled_shows.select(
            "show_id", coalesce("label", "show_id").alias("community_id")
        )
    )


def find_show_clusters(credits: DataFrame, iterations: int) -> DataFrame:
    """Assign each show a ``family``, weighting people by inverse show count so only related shows cluster."""
    return propagate_labels(
        credits, iterations, weight=fixed_point_reciprocal("show_count")
    ).toDF("show_id", "family")


def find_communities(credits: DataFrame) -> DataFrame:
    """Run ``propagate_labels`` and add the number of shows in each community."""
    labels = propagate_labels(materialize(credits))
    sizes = labels.groupBy("community_id").agg(count("*").alias("community_size"))
    return skew_join(labels, sizes, ["community_id"]).select(
        "show_id", "community_id", "community_size"
    )


def show_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shows into communities based on shared cast members."""
    return find_communities(distinct_credits(read_table(spark, data_dir, "raw_cast")))
