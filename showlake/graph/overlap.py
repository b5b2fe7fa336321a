"""Exact set-overlap joins: people with shared shows, and shows with shared cast members.

A naive self-join on show or person is quadratic in the size of the largest group. Both joins use prefix
filtering instead (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection",
WWW 2008): a pair with enough overlap must match on one of its rarer shared items, so the most frequent
items are only used to verify existing candidates. There are no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from showlake.operators.ranking import with_rank
from showlake.operators.skew import many_to_many_join, skew_join
from showlake.plans.cleaning import distinct_credits
from showlake.scratch import materialize
from showlake.sources.delivered import read_table

MIN_SIMILARITY = Fraction(1, 2)


def find_costar_candidates(credits: DataFrame) -> DataFrame:
    """Return one row per pair of people and shared show, excluding each person's largest show by cast size.

    Two people who share two shows still match on the smaller one, which avoids a full self-join of a huge cast.
    """
    cast_sizes = credits.groupBy("show_id").agg(count("*").alias("cast_size"))
    largest_shows = (
        skew_join(credits, cast_sizes, ["show_id"])
        .groupBy("person_id")
        .agg(
            F.max(struct("cast_size", "show_id")).alias("largest"),
            count("*").alias("shows"),
        )
        .filter(col("shows") > 1)
    )
    enriched = skew_join(credits, materialize(largest_shows), ["person_id"]).select(
        "show_id", "person_id", "largest"
    )
    prefixes = materialize(enriched.filter(col("show_id") != col("largest.show_id")))
    left, right = (
        prefixes.toDF("show_id", f"person_{side}", f"largest_{side}") for side in "ab"
    )
    return many_to_many_join(left, right, ["show_id"]).filter(
        col("person_a") < col("person_b")
    )


def find_costars(credits: DataFrame) -> DataFrame:
    """Return pairs of people who share at least two shows, dense-ranked by shared show count."""
    credits = materialize(credits)
    # Only the smaller of a pair's two largest shows can be shared but uncounted, so check it for the other person.
    lookup_show = least("largest_a", "largest_b")["show_id"]
    other_person = when(col("largest_a") < col("largest_b"), col("person_b")).otherwise(
        col("person_a")
    )
    candidates = find_costar_candidates(credits).withColumns(
        {"show_id": lookup_show, "person_id": other_person}
    )
    pairs = materialize(
        candidates.groupBy("person_a", "person_b", "show_id", "person_id").count()
    )
    verified = skew_join(
        pairs,
        credits.withColumn("also_shared", lit(1)),
        ["show_id", "person_id"],
        "left",
    )
    overlap = col("count") + zeroifnull("also_shared")
    costars = verified.filter(overlap > 1).select(
        "person_a", "person_b", overlap.alias("shared_shows")
    )
    return with_rank(materialize(costars), "shared_shows", "pair_rank", dense=True)


def _meets_ratio(value: Column, min_ratio: Fraction, total: Column) -> Column:
    return value * min_ratio.denominator >= total * min_ratio.numerator


def find_similar_show_candidates(
    credits: DataFrame, threshold: Fraction, min_cast: int
) -> DataFrame:
    """Return candidate show pairs (``small`` and ``large`` by cast size) that could meet the threshold.

    A credit's ``room`` counts the cast members with at least as many shows as the credited person. It is an upper
    bound on the overlap when that person is the rarest shared member, so frequently cast people are pruned.
    """
    show_counts = credits.groupBy("person_id").agg(count("*").alias("shows"))
    enriched = materialize(skew_join(credits, show_counts, ["person_id"]))
    # Each window partition has one row per distinct show count in the cast, not one per person.
    show_window = Window.partitionBy("show_id")
    freq_groups = (
        enriched.groupBy("show_id", "shows")
        .count()
        .select(
            "show_id",
            "shows",
            F.sum("count").over(show_window).alias("size"),
            F.sum("count").over(show_window.orderBy(desc("shows"))).alias("room"),
        )
    )
    max_overlap, size = col("room"), col("size")
    eligible = freq_groups.filter(
        (col("shows") > 1)
        & (size >= min_cast)
        & _meets_ratio(max_overlap, threshold, size)
    )
    prefixes = skew_join(enriched, eligible, ["show_id", "shows"]).select(
        "person_id", "show_id", "size", "room"
    )
    prefixes = materialize(prefixes)

    # To meet the threshold, the overlap must be at least this fraction of the sum of the two cast sizes.
    min_ratio = threshold / (1 + threshold)
    small = prefixes.filter(_meets_ratio(max_overlap, 2 * min_ratio, size)).toDF(
        "person_id", "small", "small_size", "small_room"
    )
    pairs = many_to_many_join(
        prefixes.toDF("person_id", "large", "large_size", "large_room"),
        small,
        ["person_id"],
    )
    is_ordered = struct("small_size", "small") < struct("large_size", "large")
    can_match = _meets_ratio(
        least("small_room", "large_room"),
        min_ratio,
        col("small_size") + col("large_size"),
    )
    return (
        pairs.filter(is_ordered & can_match)
        .select("small", "large", "small_size", "large_size")
        .distinct()
    )


def find_similar_shows(
    credits: DataFrame, threshold: Fraction = MIN_SIMILARITY, min_cast: int = 3
) -> DataFrame:
    """Return show pairs with at least ``min_cast`` people each and a Jaccard similarity of at least ``threshold``."""
    credits = materialize(credits.select("show_id", "person_id"))
    candidates = materialize(find_similar_show_candidates(credits, threshold, min_cast))
    candidate_credits = many_to_many_join(
        credits.toDF("small", "person_id"), candidates, ["small"]
    )
    shared_cast = candidate_credits.join(
        credits.toDF("large", "person_id"), ["large", "person_id"], "semi"
    )
    overlap = col("count")
    union_size = col("small_size") + col("large_size") - col("count")
    return (
        shared_cast.groupBy(*candidates.columns)
        .count()
        .filter(_meets_ratio(overlap, threshold, union_size))
        .select(
            least("small", "large").alias("show_a"),
            greatest("small", "large").alias("show_b"),
            overlap.alias("shared_people"),
            (overlap / union_size).alias("similarity"),
        )
    )


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of people who were cast together in more than one show."""
    return find_costars(distinct_credits(read_table(spark, data_dir, "raw_cast")))


def similar_shows_by_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of shows with largely the same cast, such as spin-offs and duplicate listings."""
    return find_similar_shows(distinct_credits(read_table(spark, data_dir, "raw_cast")))
