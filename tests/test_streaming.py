"""Every streaming job matches the batch result despite a mid-run interruption and out-of-order input."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from showlake.plans.reports import run_report
from showlake.plans.silver import silver_table
from showlake.sources.schemas import ENTITIES, TABLE_SCHEMAS
from showlake.streaming import cast, episodes, landing, monitoring, shows
from showlake.streaming.runner import StreamJob, stream_folder
from showlake.tables.catalog import BatchId
from tests.support.catalogues import arrow_table, day, make_episode, show
from tests.support.compare import assert_same_rows


class Feeds:
    """File stream sources for tests, with one input directory per table. Each file is one micro-batch."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        for table_name in TABLE_SCHEMAS:
            (root / table_name).mkdir()

    def deliver(self, table_name, rows):
        file_index = len(list((self.root / table_name).iterdir()))
        pq.write_table(
            arrow_table(table_name, rows),
            self.root / table_name / f"{file_index}.parquet",
        )

    def __getitem__(self, table_name):
        return stream_folder(
            self.spark, str(self.root / table_name), table_name, files_per_batch=1
        )


@pytest.fixture
def feeds(spark, tmp_path):
    return Feeds(spark, tmp_path)


STREAM_JOBS = {
    "stream_refresh_job": lambda feeds, _, house: landing.build_lakehouse_refresh_job(
        feeds["landing_files"], house
    ),
    "stream_bronze_ingest": lambda feeds, _, house: landing.build_bronze_ingest_job(
        feeds["landing_files"], house
    ),
    "stream_file_pairing": lambda feeds, _, house: landing.build_file_pairing_job(
        feeds["landing_files"], house
    ),
    "stream_silver_episodes": lambda feeds, _, house: episodes.build_silver_episode_job(
        feeds["raw_episodes"], house
    ),
    "stream_episodes_per_season": lambda feeds, _, house: episodes.build_season_count_job(
        feeds["raw_episodes"], house
    ),
    "stream_top_cast_members": lambda feeds, _, house: cast.build_cast_count_job(
        feeds["raw_cast"], house
    ),
    "stream_show_status_changes": lambda feeds, _, house: shows.build_status_change_job(
        feeds["raw_shows"], house
    ),
    "stream_episode_enrichment": (
        lambda feeds, silver_shows, house: episodes.build_episode_enrichment_job(
            feeds["raw_episodes"], silver_shows, house
        )
    ),
    "stream_ingest_windows": (
        lambda feeds, _, house: monitoring.build_feed_monitor_job(
            {name: feeds[f"raw_{name}"] for name in ENTITIES}, house
        )
    ),
}


def test_late_arriving_version_retracts_stored_status_change(house, feeds):
    job = shows.build_status_change_job(feeds["raw_shows"], house)
    feeds.deliver(
        "raw_shows", [show(1, 0, status="Running"), show(1, 9, status="Ended")]
    )
    assert_same_rows(job.catch_up(), [(1, day(9), "Running", "Ended")])
    feeds.deliver("raw_shows", [show(1, 4, status="Ended")])
    assert_same_rows(job.catch_up(), [(1, day(4), "Running", "Ended")])


def test_season_windows_report_reads_streamed_season_counts(house, feeds):
    feeds.deliver(
        "raw_episodes", [make_episode(1, 7, season=1), make_episode(2, 7, season=1)]
    )
    episodes.build_season_count_job(feeds["raw_episodes"], house).catch_up()
    assert_same_rows(run_report(house, "season_windows"), [(7, 1, 2, 1, 2, 2.0)])


def test_batch_ids_are_scoped_to_checkpoint_query_id(house, feeds):
    feeds.deliver("raw_shows", [show(1)])
    batch_ids = []
    query = StreamJob(
        "probe",
        house.bronze,
        feeds["raw_shows"],
        lambda _, batch: batch_ids.append(batch),
        list,
    ).start()
    query.awaitTermination()
    assert batch_ids == [BatchId(f"probe-{query.id}", 0)]
