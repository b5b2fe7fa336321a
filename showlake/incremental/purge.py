"""Purge orphaned episodes and credits whose show is missing from the source."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from showlake.incremental.derived import correct_people, correct_shows
from showlake.plans.bronze import bronze_table
from showlake.plans.cleaning import (
    EPISODE_KEYS,
    flatten_episodes,
    get_latest_versions,
    get_show_ids,
)
from showlake.plans.fact import fact_table
from showlake.plans.inventory import compare_layers, current_copies, layer_tables
from showlake.plans.refresh import build_from_records
from showlake.plans.silver import silver_table
from showlake.scratch import materialize
from showlake.session import run_concurrently
from showlake.sources.delivered import read_records
from showlake.sources.schemas import ENTITIES, PER_SHOW_ENTITIES
from showlake.tables.catalog import require_tables
from showlake.tables.keyed import semi_join_keys, anti_join_keys
from showlake.tables.lakehouse import Lakehouse
from showlake.tables.maintenance import drop_empty_partitions


def find_orphaned_show_ids(house: Lakehouse) -> DataFrame:
    """Return the non-null ``show_id``s that have episodes or credits in bronze but no show record."""
    episodes, cast = (
        bronze_table(house, entity).read().select("show_id")
        for entity in PER_SHOW_ENTITIES
    )
    valid_ids = get_show_ids(bronze_table(house, "shows").read())
    return materialize(episodes.union(cast).dropna().distinct()).join(
        valid_ids, "show_id", "anti"
    )


def purge_orphaned_rows(house: Lakehouse) -> DataFrame:
    """Delete rows matching ``find_orphaned_show_ids`` from every layer, and return the affected ``show_id``s.

    An episode whose latest version is orphaned falls back to its latest non-orphaned version. Bronze determines what
    to purge and is written last, so a rerun completes an interrupted purge.
    """
    require_tables(table for _, table in layer_tables(house))
    orphan_ids = materialize(find_orphaned_show_ids(house))
    if orphan_ids.isEmpty():
        return orphan_ids
    shows, episodes, cast = (silver_table(house, entity) for entity in ENTITIES)
    episode_keys = materialize(
        semi_join_keys(
            episodes.read().select("show_id", *EPISODE_KEYS), orphan_ids
        ).drop("show_id")
    )
    episode_versions = semi_join_keys(
        flatten_episodes(bronze_table(house, "episodes").read()), episode_keys
    )
    fallbacks = materialize(
        get_latest_versions(anti_join_keys(episode_versions, orphan_ids), EPISODE_KEYS)
    )

    affected_show_ids = materialize(
        orphan_ids.union(fallbacks.select("show_id")).distinct()
    )
    silver = {
        "shows": shows.read(),
        "episodes": anti_join_keys(episodes.read(), orphan_ids).unionByName(fallbacks),
        "cast": anti_join_keys(cast.read(), orphan_ids),
    }
    run_concurrently(
        house.spark,
        lambda: correct_shows(house, silver, affected_show_ids),
        lambda: correct_people(
            house, silver["cast"], semi_join_keys(cast.read(), orphan_ids)
        ),
    )
    run_concurrently(
        house.spark,
        lambda: drop_empty_partitions(fact_table(house)),
        lambda: episodes.replace(orphan_ids, fallbacks),
        lambda: cast.delete(orphan_ids),
    )
    run_concurrently(
        house.spark,
        *(
            partial(bronze_table(house, entity).delete, orphan_ids)
            for entity in PER_SHOW_ENTITIES
        ),
    )
    return affected_show_ids


def purge_unlisted_shows(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Build all tables from the raw data, purge orphaned rows, and report row count changes per table."""
    house = house or Lakehouse.scratch(spark)
    build_from_records(read_records(spark, data_dir), house)
    before = current_copies(house)
    changes = compare_layers(before, house, purge_orphaned_rows(house))
    return changes.select(
        "table_name", "rows_before", "rows_after", "rows_removed", "rows_added"
    )
