"""Incremental jobs update the stage tables, are idempotent, recover from failures, and write only changed data."""

import json
from functools import partial

import pytest
from showlake.incremental import fact_years
from showlake.incremental.seasons import SeasonCountUpdater
from showlake.plans.fact import FACT_COLUMNS, fact_table
from showlake.plans.gold import GENRES, SEASONS
from showlake.plans.reports import run_report
from showlake.plans.silver import run_silver, silver_table
from showlake.sources.delivered import read_tables, split_by_ingest_time
from showlake.specifications import load_specification
from showlake.streaming.landing import build_lakehouse_refresh_job
from showlake.tables.catalog import BatchId, MissingTable, Table
from showlake.tables.keyed import Upsert
from tests.support.catalogues import (
    arrow_table,
    make_credit,
    day,
    make_episode,
    show,
    write_catalogue,
)
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.failures import InjectedFailure, inject_failure


def test_fact_refresh_after_silver_overwrites_only_affected_year_partitions(
    spark, house, tmp_path
):
    other_tables = {
        "raw_shows": [show(1, genres=["Drama", "Comedy"])],
        "raw_cast": [make_credit(1, 5, name="Bo")],
    }
    initial_rows = [
        make_episode(episode_id, 1, airdate=f"{2000 + episode_id}-01-01")
        for episode_id in (1, 2, 3)
    ]
    batch_rows = [
        make_episode(2, 1, 180, airdate="2003-05-05"),
        make_episode(4, 1, 180, airdate="TBA"),
    ]
    data_dir = write_catalogue(
        tmp_path, raw_episodes=initial_rows + batch_rows, **other_tables
    )
    shows_df, episodes_df, cast_df = read_tables(
        spark, data_dir, "raw_shows", "raw_episodes", "raw_cast"
    )
    initial_df, batch_df = split_by_ingest_time(episodes_df, day(180))
    with pytest.raises(MissingTable, match="silver_episodes"):
        fact_years.refresh_fact(house, batch_df)

    run_silver(shows_df, initial_df, cast_df, house)
    (unchanged_file,) = (
        path for path in fact_table(house).read().inputFiles() if "=2001" in path
    )
    with inject_failure(Upsert, "commit"), pytest.raises(InjectedFailure):
        fact_years.refresh_fact(house, batch_df)
    assert_same_rows(
        fact_years.refresh_fact(house, batch_df),
        [(2002, 0, 2), (2003, 2, 0), (9999, 2, 0)],
    )
    assert fact_years.refresh_fact(house, batch_df).isEmpty()

    assert_matches_sql(
        fact_table(house).read().select(*FACT_COLUMNS),
        data_dir,
        load_specification("fact_show_data"),
    )
    assert fact_table(house).partitions() == {2001, 2003, 9999}
    assert unchanged_file in fact_table(house).read().inputFiles()


@pytest.mark.parametrize("failing_write", [(Table, "replace"), (Upsert, "commit")])
def test_load_retried_after_partial_failure_is_counted_once(
    spark, house, failing_write
):
    def make_batch(*rows):
        episodes = [
            make_episode(episode_id, show_id, ingest_day, season=season)
            for episode_id, show_id, season, ingest_day in rows
        ]
        return spark.createDataFrame(arrow_table("raw_episodes", episodes))

    updater = SeasonCountUpdater(house)
    make_batch_id = partial(BatchId, "loads")
    initial_df = make_batch((1, 7, 1, 1), (2, 7, 2, 1))
    updates_df = make_batch((1, None, None, 5), (2, 7, 9, 0), (3, 7, 2, 5))
    updater.apply(initial_df, make_batch_id(10))
    with inject_failure(*failing_write), pytest.raises(InjectedFailure):
        updater.apply(updates_df, make_batch_id(20))
    updater.apply(updates_df, make_batch_id(20))
    updater.apply(initial_df, make_batch_id(10))
    with pytest.raises(ValueError, match="a later load"):
        updater.apply(make_batch((4, 7, 1, 1)), make_batch_id(15))

    assert_same_rows(SEASONS.table(house).read(), [(None, None, 1, 1), (7, 2, 2, 1)])
    log_df = updater.log.read().filter("load_id = 20").drop("load_id")
    assert_same_rows(log_df, [(7, 1, 1, 0), (7, 2, 1, 2), (None, None, 0, 1)])
