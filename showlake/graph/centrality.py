"""PageRank on the bipartite graph of people and shows.

Most people have a single credit, and all such leaf nodes of a show have the same score, so they are excluded from the
iterations. Instead, each show tracks their ``leaf_score`` and receives their contributions through a self-loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from showlake.graph.links import iterate, link_follower
from showlake.operators.skew import skew_join
from showlake.plans.cleaning import distinct_credits
from showlake.scratch import materialize
from showlake.sources.delivered import read_table

DAMPING = 0.85
ITERATIONS = 20

_NODE_KEY = ["is_show", "node_id"]


def _build_core_edges(credits: DataFrame) -> DataFrame:
    """Build edges in both directions for non-leaf credits, plus a self-loop per show with its ``leaves`` count."""
    non_leaf_credits = credits.filter(~col("is_leaf"))
    null_leaf_count = lit(None).cast("bigint")
    leaf_counts = credits.groupBy("show_id").agg(count_if("is_leaf").alias("leaves"))
    return (
        leaf_counts.select(lit(True), "show_id", lit(True), "show_id", "leaves")
        .union(
            non_leaf_credits.select(
                lit(True), "show_id", lit(False), "person_id", null_leaf_count
            )
        )
        .union(
            non_leaf_credits.select(
                lit(False), "person_id", lit(True), "show_id", null_leaf_count
            )
        )
        .toDF(*_NODE_KEY, "to_show", "to_id", "leaves")
    )


def page_rank(
    credits: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute the degree and PageRank of every person and show, with credits as undirected edges. Scores sum to 1."""
    credits = materialize(credits)
    people = credits.groupBy("person_id").agg((count("*") == 1).alias("is_leaf"))
    credits = materialize(skew_join(credits, people, ["person_id"]))
    edges = materialize(_build_core_edges(credits))

    # In-degree equals out-degree, so each iteration can recompute a node's degree without a join.
    degree = F.sum(coalesce("leaves", lit(1))).alias("degree")
    core_nodes = edges.groupBy(*_NODE_KEY).agg(degree, F.sum("leaves").alias("leaves"))
    uniform_score = 1 / (
        core_nodes.select(count("*") + F.sum("leaves")).first()[0] or 1
    )

    def compute_score(contribution: Column) -> Column:
        return (1 - damping) * uniform_score + damping * F.sum(contribution)

    with link_follower(edges, _NODE_KEY) as join_edges:

        def propagate_scores(scores: DataFrame) -> DataFrame:
            messages = join_edges(
                scores.select(
                    *_NODE_KEY,
                    (col("score") / col("degree")).alias("share"),
                    "leaf_score",
                )
            )
            return messages.groupBy(
                col("to_show").alias("is_show"), col("to_id").alias("node_id")
            ).agg(
                degree,
                compute_score(
                    coalesce(col("leaves") * col("leaf_score"), "share")
                ).alias("score"),
                compute_score(when(col("leaves").isNotNull(), col("share"))).alias(
                    "leaf_score"
                ),
            )

        initial_scores = core_nodes.withColumns(
            {"score": lit(uniform_score), "leaf_score": lit(uniform_score)}
        )
        scores = iterate(initial_scores, propagate_scores, iterations, store_every=5)

    shows = scores.filter("is_show").select(
        col("node_id").alias("show_id"), "leaf_score"
    )
    leaf_scores = skew_join(credits.filter("is_leaf"), shows, ["show_id"])
    node_kind = when(col("is_show"), "show").otherwise("person")
    return scores.select(
        node_kind.alias("node_kind"), "node_id", "degree", "score"
    ).union(leaf_scores.select(lit("person"), "person_id", lit(1), "leaf_score"))


def cast_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of each person and show in the credit graph."""
    return page_rank(distinct_credits(read_table(spark, data_dir, "raw_cast")))
