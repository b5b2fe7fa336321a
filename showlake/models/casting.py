"""Recommend cast members: the top people in a show's cluster (``family``), then the most credited overall.

Scoring every person for every show is quadratic. Instead, all shows in a cluster share one ranked list, and for a show
with a cast of n, the top ten people outside its cast are among the first n + 10 entries. The cost is therefore linear
in the number of credits, and the top ten are exact for this model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
)

from showlake.functions.numbers import fixed_point_reciprocal
from showlake.graph.communities import find_show_clusters
from showlake.models.evaluation import is_held_out, report_score
from showlake.operators.sequences import RANGE_ID, with_range_id, with_running_totals
from showlake.operators.skew import skew_join
from showlake.plans.cleaning import distinct_credits
from showlake.scratch import materialize
from showlake.sources.delivered import read_table
from showlake.tables.lakehouse import Lakehouse

NUM_RECOMMENDATIONS = 10

# A low iteration count limits each cluster to closely related shows.
CLUSTER_ITERATIONS = 2

# People per page of a ranked list. One page covers most shows, and pagination prevents oversized rows.
_PAGE_SIZE = 32


def _page_number(rank: Column) -> Column:
    return ceil(rank / _PAGE_SIZE)


def build_ranked_lists(credits: DataFrame, shows: DataFrame) -> DataFrame:
    """Rank people per ``family`` and overall (null ``family``), as pages of ``entries`` with the rank in ``place``.

    Within a cluster, each credit is weighted by inverse cast size, so roles in small casts count for more.
    """
    weight = fixed_point_reciprocal("cast_size").alias("weight")
    cluster_weights_df = skew_join(credits, shows, ["show_id"]).select(
        "family", "person_id", weight
    )
    overall_weights_df = credits.select(lit(None), "person_id", lit(1))
    sort_key = struct((-F.sum("weight")).alias("cost"), "person_id")
    scores_df = (
        cluster_weights_df.union(overall_weights_df)
        .groupBy("family", "person_id")
        .agg(sort_key.alias("order"))
    )
    bucketed_df = with_range_id(scores_df, "family", "order")
    ranked_df = with_running_totals(
        bucketed_df, ["family"], "order", col(RANGE_ID), {"place": lit(1)}
    )
    page_groups = ranked_df.groupBy("family", _page_number(col("place")).alias("page"))
    return materialize(
        page_groups.agg(collect_list(struct("place", "person_id")).alias("entries"))
    )


def generate_candidates(
    credits: DataFrame, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each show's top candidates from its cluster ranking and the ``overall`` ranking, excluding its cast."""
    clusters_df = find_show_clusters(credits, CLUSTER_ITERATIONS)
    shows = materialize(
        credits.groupBy("show_id")
        .agg(count("*").alias("cast_size"))
        .join(clusters_df, "show_id")
    )

    max_rank = col("cast_size") + top_k
    show_lists_df = shows.withColumn("family", explode(array("family", lit(None))))
    required_pages_df = show_lists_df.withColumn(
        "page", explode(sequence(lit(1), _page_number(max_rank)))
    )
    pages_df = skew_join(
        required_pages_df,
        build_ranked_lists(credits, shows),
        ["family", "page"],
        null_safe=True,
    )
    top_ranked_df = pages_df.select("*", inline("entries")).filter(
        col("place") <= max_rank
    )
    candidates_df = top_ranked_df.join(credits, ["show_id", "person_id"], "anti")
    return materialize(
        candidates_df.select(
            "show_id", "person_id", isnull("family").alias("overall"), "place"
        )
    )


def select_top_candidates(
    candidates_df: DataFrame, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the ``top_k`` distinct candidates for each show, ranked by ``position``.

    Spark applies the limit in every task before the shuffle, so no window processes a show's full candidate list.
    """
    deduplicated_df = candidates_df.groupBy("show_id", "person_id").agg(
        F.min(struct("overall", "place")).alias("merit")
    )
    position = row_number().over(Window.partitionBy("show_id").orderBy("merit"))
    return deduplicated_df.select(
        "show_id", position.alias("position"), "person_id"
    ).filter(col("position") <= top_k)


def casting_recommendations(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Recommend ten people for each show and report how many held-out credits are recovered."""
    house = house or Lakehouse.scratch(spark)
    credits = materialize(distinct_credits(read_table(spark, data_dir, "raw_cast")))
    is_test = is_held_out(col("show_id").cast("decimal(20,0)") + col("person_id"))
    candidates_df = generate_candidates(materialize(credits.filter(~is_test)))
    recommendations_df = (
        house.gold.table("casting_suggestions")
        .overwrite(select_top_candidates(candidates_df))
        .read()
    )

    baseline_df = select_top_candidates(
        candidates_df.filter("overall")
    ).withColumnRenamed("position", "baseline")
    join_keys = ["show_id", "person_id"]
    test_df = (
        credits.filter(is_test)
        .join(recommendations_df, join_keys, "left")
        .join(baseline_df, join_keys, "left")
    )
    report_score(
        house,
        "casting",
        "withheld credits recovered",
        test_df,
        count("position"),
        count("baseline"),
    )
    return recommendations_df
