"""Connected components and degrees of separation for people linked by shared shows."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, isnull, lit, when

from showlake.graph.links import link_follower, get_multi_show_credits
from showlake.operators.components import connected_components, relabel
from showlake.operators.dedupe import get_weighted_mode
from showlake.operators.skew import skew_join
from showlake.plans.cleaning import distinct_credits
from showlake.scratch import materialize, new_scratch_path
from showlake.sources.delivered import read_table


def find_components(credits: DataFrame) -> DataFrame:
    """Return each person's connected component, identified by its minimum person id, with person and show counts.

    Components are computed over shows, as there are fewer: each person's shows are linked to their minimum show id.
    """
    credits = materialize(credits)
    min_show_ids = materialize(
        credits.groupBy("person_id").agg(F.min("show_id").alias("group"))
    )
    labels = connected_components(
        skew_join(credits, min_show_ids, ["person_id"]).select("show_id", "group")
    )

    people = materialize(relabel(min_show_ids, "group", labels))
    shows = relabel(
        credits.select(col("show_id").alias("group")).distinct(), "group", labels
    )
    sizes = (
        people.unionByName(shows, allowMissingColumns=True)
        .groupBy("group")
        .agg(
            F.min("person_id").alias("component_id"),
            F.count("person_id").alias("person_count"),
            count_if(isnull("person_id")).alias("show_count"),
        )
    )
    return skew_join(people, materialize(sizes), ["group"]).drop("group")


def compute_show_distances(credits: DataFrame, source_shows: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` through shared cast members from ``source_shows`` to each reachable show.

    Uses breadth-first search with no depth limit. Edges are undirected, so a revisited show must be in one of
    the last two levels, which avoids joining against the growing set of all visited shows.
    """
    spark = credits.sparkSession
    edges = get_multi_show_credits(credits).select("show_id", "person_id")
    levels_path = new_scratch_path(spark, "levels")
    with link_follower(edges, ["show_id"]) as to_people, link_follower(
        edges, ["person_id"]
    ) as to_shows:
        next_frontier, prev_frontier = source_shows, source_shows.limit(0)
        for hops in count():
            next_frontier.write.parquet(f"{levels_path}/hops={hops}")
            frontier = spark.read.schema(source_shows.schema).parquet(
                f"{levels_path}/hops={hops}"
            )
            if frontier.isEmpty():
                return spark.read.schema("show_id bigint, hops int").parquet(
                    levels_path
                )
            neighbours = to_shows(to_people(frontier).select("person_id").distinct())
            next_frontier, prev_frontier = (
                _filter_unvisited(neighbours, frontier.union(prev_frontier)),
                frontier,
            )


def _filter_unvisited(shows: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the distinct ``shows`` not in ``visited``, using one shuffle instead of a distinct and an anti join."""
    flagged = shows.select("show_id", lit(True).alias("new")).union(
        visited.select("show_id", lit(False))
    )
    return (
        flagged.groupBy("show_id")
        .agg(bool_and("new").alias("new"))
        .filter("new")
        .drop("new")
    )


def compute_degrees_of_separation(credits: DataFrame) -> DataFrame:
    """Compute each person's ``distance`` in hops from the person with the most shows, or null if unreachable."""
    credits = materialize(credits)
    source_id = lit(get_weighted_mode(credits, [], "person_id").first().person_id).cast(
        "bigint"
    )
    is_source = col("person_id") == source_id
    shows = compute_show_distances(credits, credits.filter(is_source).select("show_id"))
    min_hops = (
        skew_join(credits, shows, ["show_id"], "left")
        .groupBy("person_id")
        .agg(F.min("hops").alias("hops"))
    )
    distance = when(is_source, 0).otherwise(col("hops") + 1)
    return min_hops.select(
        "person_id", source_id.alias("source_id"), distance.alias("distance")
    )


def cast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cast members into connected components based on shared shows."""
    return find_components(distinct_credits(read_table(spark, data_dir, "raw_cast")))


def cast_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every person's degrees of separation from the most frequently cast person."""
    return compute_degrees_of_separation(
        distinct_credits(read_table(spark, data_dir, "raw_cast"))
    )
