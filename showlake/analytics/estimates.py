"""Approximate aggregations: each task shuffles a fixed-size sketch instead of its distinct values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    substring,
)

from showlake.operators.skew import null_safe_join, skew_join
from showlake.plans.cleaning import (
    clean_episodes,
    distinct_credits,
    get_latest_shows,
    get_show_genres,
    with_air_date,
)
from showlake.sources.delivered import read_table, read_tables
from showlake.tables.lakehouse import Lakehouse

# HyperLogLog with 2^14 registers: 16 kB per sketch and a standard error of 0.8%, so 5% is six standard errors.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (10, 25, 50, 75, 90, 99)

# A frequent-items sketch of this size has a count error below 0.09% of all rows. A 0.375% threshold therefore
# reports every key with at least 0.5% of the rows, and no key with less than 0.25%.
MAX_TRACKED_KEYS = 3_000
HEAVY_HITTER_FRACTION = 0.00375

# Per-task frequent-items sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def _approx_count_distinct(column: str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, HLL_PRECISION))


def estimate_genre_reach(genres: DataFrame, credits: DataFrame) -> DataFrame:
    """Estimate the number of distinct shows and cast members per genre."""
    show_counts = genres.groupBy("genre").agg(
        _approx_count_distinct("show_id").alias("show_estimate")
    )
    genre_credits = skew_join(credits, genres, ["show_id"])
    person_counts = genre_credits.groupBy("genre").agg(
        _approx_count_distinct("person_id").alias("person_estimate")
    )
    return null_safe_join(show_counts, person_counts, ["genre"], "left").fillna(
        {"person_estimate": 0}
    )


def build_monthly_sketches(episodes: DataFrame) -> DataFrame:
    """Return the episode count and a mergeable HyperLogLog sketch of show ids for each air month."""
    aired = with_air_date(episodes).dropna(subset=["show_id", "airdate_date"])
    show_months = aired.groupBy(
        date_format("airdate_date", "yyyy-MM").alias("month"), "show_id"
    ).count()
    return show_months.groupBy("month").agg(
        F.sum("count").alias("episode_count"),
        hll_sketch_agg("show_id", HLL_PRECISION).alias("shows"),
    )


def roll_up_monthly_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into episode counts and approximate distinct shows by month, by year and overall."""
    periods = {
        "month": col("month"),
        "year": substring("month", 1, 4),
        "all": lit("all"),
    }
    exploded_periods = explode(
        map_from_arrays(lit(list(periods)), array(*periods.values()))
    )
    return (
        monthly_sketches.select(
            exploded_periods.alias("grain", "period"), "episode_count", "shows"
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("episode_count").alias("episode_count"),
            hll_sketch_estimate(hll_union_agg("shows")).alias("show_estimate"),
        )
    )


def estimate_runtime_quantiles(shows: DataFrame, episodes: DataFrame) -> DataFrame:
    """Estimate the runtime at each of ``PERCENTILES`` per show type, including the null type."""
    runtimes = episodes.select("show_id", "episode_id", "runtime").dropna(
        subset="runtime"
    )
    joined = skew_join(
        runtimes,
        shows.select("show_id", col("type").alias("show_type")),
        ["show_id"],
        "left",
    )
    quantiles = percentile_approx(
        "runtime", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    type_stats = joined.groupBy("show_type").agg(
        count("*").alias("episode_count"), quantiles.alias("quantiles")
    )
    exploded = explode(map_from_arrays(lit(list(PERCENTILES)), "quantiles")).alias(
        "percent", "runtime_estimate"
    )
    return type_stats.select("*", exploded).select(
        "show_type", "percent", "episode_count", "runtime_estimate"
    )


def estimate_heavy_hitters(df: DataFrame, key_column: str) -> DataFrame:
    """Find non-null bigint keys with an estimated row share of at least ``HEAVY_HITTER_FRACTION``, in one scan."""
    keys = df.select(col(key_column).alias("key")).dropna()
    partial_sketches = keys.groupBy(
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    ).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(key, {MAX_TRACKED_KEYS})").alias("sketch"),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_KEYS}), {MAX_TRACKED_KEYS})"
    )
    # Group by a constant so that empty input produces no rows, because Spark can't combine zero sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        top_k.alias("top"), F.sum("rows").alias("total_rows")
    )
    candidates = merged.select(
        inline("top").alias("key_id", "row_estimate"), "total_rows"
    )
    return candidates.filter(
        col("row_estimate") >= HEAVY_HITTER_FRACTION * col("total_rows")
    )


def approx_cast_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct shows and people per genre."""
    shows, cast = read_tables(spark, data_dir, "raw_shows", "raw_cast")
    return estimate_genre_reach(get_show_genres(shows), distinct_credits(cast))


def approx_active_shows_rollup(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Write monthly sketches to gold and roll them up to estimate how many shows aired in each period."""
    table = (house or Lakehouse.scratch(spark)).gold.table("monthly_show_sketches")
    table.overwrite(
        build_monthly_sketches(
            clean_episodes(read_table(spark, data_dir, "raw_episodes"))
        )
    )
    return roll_up_monthly_sketches(table.read())


def approx_runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate episode runtime percentiles per show type."""
    shows, episodes = read_tables(spark, data_dir, "raw_shows", "raw_episodes")
    return estimate_runtime_quantiles(get_latest_shows(shows), clean_episodes(episodes))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter show and person ids in the raw episode and cast tables."""
    episodes, cast = read_tables(spark, data_dir, "raw_episodes", "raw_cast")
    hot_keys = {
        "show": estimate_heavy_hitters(episodes, "show_id"),
        "person": estimate_heavy_hitters(cast, "person.id"),
    }
    labelled = (
        keys.select(lit(kind).alias("key_kind"), "*") for kind, keys in hot_keys.items()
    )
    return reduce(DataFrame.unionByName, labelled)
