"""The gold stage: four ranked aggregates, each validated against its schema contract and clustered by its keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    lit,
)

from showlake.functions.numbers import rounded_mean, decimal_sum
from showlake.operators.layout import cluster_by, z_order_by
from showlake.operators.ranking import with_rank
from showlake.operators.schema_rules import (
    SchemaViolation,
    check_schema,
    enforce_schema,
)
from showlake.plans.cleaning import clean_cast, clean_episodes, clean_shows
from showlake.plans.silver import silver_table, write_entities
from showlake.scratch import materialize
from showlake.session import run_concurrently
from showlake.sources.delivered import read_table, read_tables
from showlake.sources.schemas import ENTITIES
from showlake.tables.catalog import Table
from showlake.tables.lakehouse import Lakehouse


@dataclass(frozen=True)
class GoldTable:
    """A gold table's contract: its name, schema, rank column and clustering keys."""

    name: str
    columns: Mapping[str, str]
    rank: str
    cluster_keys: Sequence[str]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def table(self, house: Lakehouse) -> Table:
        return house.gold.table(self.name)

    def store(self, df: DataFrame, house: Lakehouse) -> Table:
        """Cluster the rows and overwrite the table's data and schema. Raise if the schema violates the contract."""
        df = enforce_schema(df, self.columns, self.name).select(*self.columns)
        cluster_fn = z_order_by if len(self.cluster_keys) > 1 else cluster_by
        return self.table(house).overwrite(cluster_fn(df, self.cluster_keys))


SEASONS = GoldTable(
    "episodes_per_season",
    {
        "show_id": "bigint",
        "season": "bigint",
        "episode_count": "bigint",
        "season_rank": "int",
    },
    rank="season_rank",
    cluster_keys=("show_id", "season"),
)
RUNTIMES = GoldTable(
    "avg_runtime_per_show",
    {
        "show_id": "bigint",
        "avg_runtime": "double",
        "show_name": "string",
        "runtime_rank": "int",
    },
    rank="runtime_rank",
    cluster_keys=("show_id",),
)
CAST_MEMBERS = GoldTable(
    "top_cast_members",
    {
        "person_id": "bigint",
        "person_name": "string",
        "show_count": "bigint",
        "cast_rank": "int",
    },
    rank="cast_rank",
    cluster_keys=("person_id",),
)
GENRES = GoldTable(
    "most_common_genres",
    {"genre": "string", "show_count": "bigint", "genre_rank": "int"},
    rank="genre_rank",
    cluster_keys=("genre",),
)
GOLD_TABLES = (SEASONS, RUNTIMES, CAST_MEMBERS, GENRES)


def aggregate_seasons(episodes: DataFrame) -> DataFrame:
    """Aggregate silver episodes by show and season, as input to the season and runtime tables."""
    return episodes.groupBy("show_id", "season").agg(
        count("*").alias("episode_count"),
        count("runtime").alias("timed_episodes"),
        decimal_sum("runtime").alias("minutes"),
    )


def rank_seasons(seasons: DataFrame) -> DataFrame:
    """Dense-rank each show's seasons by ``episode_count``. The window runs over seasons, not episodes."""
    window = Window.partitionBy("show_id").orderBy(desc("episode_count"))
    return seasons.select(
        "show_id",
        "season",
        "episode_count",
        dense_rank().over(window).alias("season_rank"),
    )


def compute_mean_runtimes(seasons: DataFrame) -> DataFrame:
    """Compute each show's mean episode runtime, to two decimals, from the output of ``aggregate_seasons``."""
    return seasons.groupBy("show_id").agg(
        rounded_mean(F.sum("minutes"), F.sum("timed_episodes")).alias("avg_runtime")
    )


def get_distinct_show_names(shows: DataFrame) -> DataFrame:
    """Return each silver show's names. A renamed show has several if a genre row remains from an older version."""
    return shows.select("show_id", "show_name").distinct()


def compute_runtimes_with_names(seasons: DataFrame, shows: DataFrame) -> DataFrame:
    """Join mean runtimes to each distinct show name. Shows missing from ``shows`` are dropped."""
    return compute_mean_runtimes(seasons).join(
        get_distinct_show_names(shows), "show_id"
    )


def rank_runtimes_with_names(runtimes: DataFrame) -> DataFrame:
    """Rank the materialized output of ``compute_runtimes_with_names`` by mean runtime, nulls last."""
    return with_rank(runtimes, "avg_runtime", "runtime_rank")


def rank_runtimes(seasons: DataFrame, shows: DataFrame) -> DataFrame:
    """Compute mean runtimes with show names and rank them across all shows."""
    return rank_runtimes_with_names(
        materialize(compute_runtimes_with_names(seasons, shows))
    )


def count_shows(df: DataFrame, *keys: str) -> DataFrame:
    """Count distinct shows per key as ``show_count`` and materialize the result for ranking."""
    return materialize(
        df.groupBy(*keys).agg(count_distinct("show_id").alias("show_count"))
    )


def rank_cast(show_counts: DataFrame) -> DataFrame:
    """Dense-rank all cast members by ``show_count``."""
    return with_rank(show_counts, "show_count", "cast_rank", dense=True)


def rank_genres(shows: DataFrame) -> DataFrame:
    """Dense-rank the genres of the silver shows by show count, including the null genre."""
    return with_rank(
        count_shows(shows, "genre"), "show_count", "genre_rank", dense=True
    )


def run_gold(house: Lakehouse) -> None:
    """Overwrite the four gold tables from the stored silver tables."""
    shows, episodes, cast = (silver_table(house, entity).read() for entity in ENTITIES)
    seasons = aggregate_seasons(episodes)
    run_concurrently(
        house.spark,
        lambda: SEASONS.store(rank_seasons(seasons), house),
        lambda: RUNTIMES.store(rank_runtimes(seasons, shows), house),
        lambda: CAST_MEMBERS.store(
            rank_cast(count_shows(cast, "person_id", "person_name")), house
        ),
        lambda: GENRES.store(rank_genres(shows), house),
    )


def summarize_gold(house: Lakehouse) -> DataFrame:
    """Return each gold table's row count, number of rows ranked first, and maximum rank."""

    def summarize_table(spec: GoldTable) -> DataFrame:
        df = spec.table(house).read()
        return df.select(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(col(spec.rank) == 1).alias("leader_rows"),
            F.max(spec.rank).alias("last_rank"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, GOLD_TABLES))


def validate_gold(house: Lakehouse) -> DataFrame:
    """Validate the gold schemas and return a summary, or raise one error listing every invalid column."""
    violations = [
        replace(check, column=f"{spec.name}.{check.column}")
        for spec in GOLD_TABLES
        for check in check_schema(spec.table(house).read(), spec.columns)
        if check.verdict != "ok"
    ]
    if violations:
        raise SchemaViolation(house.gold.name, violations)
    return summarize_gold(house)


def episodes_per_season(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Write and return the number of episodes per show and season, ranked within the show."""
    seasons = aggregate_seasons(
        clean_episodes(read_table(spark, data_dir, "raw_episodes"))
    )
    return SEASONS.store(
        rank_seasons(seasons), house or Lakehouse.scratch(spark)
    ).read()


def avg_runtime_per_show(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Write and return each show's mean episode runtime, ranked across all shows."""
    shows, episodes = read_tables(spark, data_dir, "raw_shows", "raw_episodes")
    ranked = rank_runtimes(
        aggregate_seasons(clean_episodes(episodes)), clean_shows(shows)
    )
    return RUNTIMES.store(ranked, house or Lakehouse.scratch(spark)).read()


def top_cast_members(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Write and return all cast members, ranked by distinct show count."""
    counts = count_shows(
        clean_cast(read_table(spark, data_dir, "raw_cast")), "person_id", "person_name"
    )
    return CAST_MEMBERS.store(
        rank_cast(counts), house or Lakehouse.scratch(spark)
    ).read()


def most_common_genres(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Write and return all genres, ranked by distinct show count."""
    ranked = rank_genres(clean_shows(read_table(spark, data_dir, "raw_shows")))
    return GENRES.store(ranked, house or Lakehouse.scratch(spark)).read()


def gold_layer_job(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Load the raw tables into silver, run the gold stage and return a summary of each gold table."""
    house = house or Lakehouse.scratch(spark)
    write_entities(
        *read_tables(spark, data_dir, "raw_shows", "raw_episodes", "raw_cast"), house
    )
    run_gold(house)
    return summarize_gold(house)
