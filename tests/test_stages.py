"""Tests for the stored output of pipeline stages: file layout, reruns, restarts, and the CLI."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, size

from showlake.cli import main
from showlake.jobs import JOBS
from showlake.operators.schema_rules import SchemaViolation
from showlake.plans import fact, gold, reports, silver
from showlake.plans.evolution import cast_schema_evolution
from showlake.plans.layouts import seasons_zorder_layout
from showlake.quality.values import episode_quality_gate
from showlake.specifications import expand_references, load_specification
from showlake.tables.lakehouse import Lakehouse
from showlake.tables.maintenance import with_file_path
from tests.support.catalogues import make_credit, make_episode, write_catalogue
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.plans import assert_clustered, nulls_first_key, explain_plan
from tests.support.settings import overridden


@pytest.fixture(scope="module")
def refreshed(spark, awkward_data, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    main(
        ["refresh", "--data", awkward_data, "--lakehouse", "refreshed", "--root", root],
        spark,
    )
    return Lakehouse.named(spark, "refreshed")


def test_stored_report_matches_sql_on_gold_tables(spark, refreshed, tmp_path):
    main(
        [
            "report",
            "show_totals",
            "--lakehouse",
            "refreshed",
            "--output",
            str(tmp_path / "totals"),
        ],
        spark,
    )
    expected_df = spark.sql(
        "SELECT show_id, show_name, sum(episode_count), max(avg_runtime) FROM refreshed_gold.episodes_per_season "
        "LEFT JOIN refreshed_gold.avg_runtime_per_show USING (show_id) GROUP BY ALL"
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "totals")), expected_df)


def test_top_shows_use_predicate_pushdown_and_respect_broadcast_threshold(
    spark, refreshed
):
    runtimes_df = gold.RUNTIMES.table(refreshed).read()
    assert "LessThanOrEqual(runtime_rank,20)" in explain_plan(
        reports.get_top_shows_by_runtime(runtimes_df)
    )
    assert "Broadcast" in explain_plan(
        reports.run_report(refreshed, "top_runtime_show_seasons")
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in explain_plan(
            reports.run_report(refreshed, "top_runtime_show_seasons")
        )


def test_gold_validation_reports_schema_violations_for_all_tables(
    spark, house, refreshed
):
    main(["check", "--lakehouse", "refreshed"], spark)
    for table_spec in gold.GOLD_TABLES:
        table_spec.table(house).overwrite(
            table_spec.table(refreshed).read().drop("show_count")
        )
    with pytest.raises(
        SchemaViolation,
        match="(?s)top_cast_members.show_count.*most_common_genres.show_count",
    ):
        gold.validate_gold(house)
    with pytest.raises(SchemaViolation, match="show_count"):
        gold.GENRES.store(gold.GENRES.table(house).read(), house)


def test_cli_lists_jobs_and_writes_job_output_to_target(
    spark, tiny_data, tmp_path, capsys
):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    main(
        [
            "run",
            "silver_cast",
            "--data",
            tiny_data,
            "--lakehouse",
            "single",
            "--root",
            str(tmp_path),
        ],
        spark,
    )
    assert_matches_sql(
        spark.table("single_silver.silver_cast"),
        tiny_data,
        load_specification("silver_cast"),
    )
    with pytest.raises(SystemExit, match="no such target"):
        main(
            ["run", "season_windows", "--data", tiny_data, "--lakehouse", "single"],
            spark,
        )
    with pytest.raises(SystemExit, match="no table single_gold"):
        main(["check", "--lakehouse", "single"], spark)


def test_fact_table_is_complete_and_clustered_when_arrays_are_chunked(
    spark, awkward_data, house, as_if_large, monkeypatch
):
    monkeypatch.setattr(fact, "GENRES_PER_BUNDLE", 2)
    monkeypatch.setattr(fact, "CREDITS_PER_BUNDLE", 1)
    assert_matches_sql(
        fact.fact_show_data(spark, awkward_data, house),
        awkward_data,
        load_specification("fact_show_data"),
    )
    assert_clustered(fact.fact_table(house), "show_id")
    assert (
        fact.fact_table(house).read().select(count_distinct("_created_at")).first()[0]
        == 1
    )


def test_fact_table_is_clustered_when_arrays_are_broadcast(spark, tiny_data, house):
    fact.fact_show_data(spark, tiny_data, house)
    assert_clustered(fact.fact_table(house), "show_id")


def test_duplicate_credits_do_not_replicate_airings(spark, as_if_large):
    shows_df = spark.sql(
        "SELECT 1L AS show_id, 'Tide' AS show_name, 'Kiremi' AS language, 'Drama' AS genre"
    )
    select_exprs = (
        "1L AS show_id",
        "id AS season",
        "'' AS episode_name",
        "'' AS airdate",
        "id AS runtime",
    )
    airings_df = fact.get_distinct_airings(spark.range(2_000).selectExpr(*select_exprs))
    cast_df = spark.range(50_000).selectExpr(
        "1L AS show_id", "string(id % 7) AS person_name", "'Host' AS character_name"
    )
    matched_df = fact.ShowArrays.of(shows_df, cast_df).match(airings_df)
    airing_count, credit_array_count = matched_df.select(
        F.sum(size("airings")), count("credits")
    ).first()
    assert (
        airing_count == 2_000 and credit_array_count <= 2_000 / fact.AIRINGS_PER_ARRAY
    )


def test_fact_files_are_clustered_and_respect_max_records_per_file(
    spark, tiny_data, house, as_if_large, monkeypatch
):
    monkeypatch.setitem(
        fact.FACT_WRITE_SETTINGS, "spark.sql.files.maxRecordsPerFile", "200"
    )
    fact.fact_show_data(spark, tiny_data, house)
    assert (
        with_file_path(fact.fact_table(house))
        .groupBy("file_path")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 200
    )
    assert_clustered(fact.fact_table(house), "show_id")


def test_episode_with_large_cast_is_written_by_multiple_tasks(
    spark, house, as_if_large, tmp_path
):
    cast = [
        make_credit(1, person_id, name=f"Person {person_id}")
        for person_id in range(5_000)
    ]
    fact_df = fact.fact_show_data(
        spark,
        write_catalogue(tmp_path, raw_episodes=[make_episode(1, 1)], raw_cast=cast),
        house,
    )
    assert fact_df.count() == 5_000 and len(fact_df.inputFiles()) > 2


@pytest.mark.parametrize(
    "declared",
    [gold.RUNTIMES, gold.CAST_MEMBERS, gold.GENRES],
    ids=lambda table: table.name,
)
def test_gold_tables_are_stored_clustered_by_their_key(
    spark, awkward_data, house, as_if_large, declared
):
    JOBS[declared.name](spark, awkward_data, house)
    assert len(declared.table(house).read().inputFiles()) > 1
    assert_clustered(declared.table(house), *declared.cluster_keys)


@pytest.mark.parametrize("catalogue", ["small_data", "awkward_data"])
def test_seasons_are_zordered_across_files(spark, request, catalogue):
    data_dir = request.getfixturevalue(catalogue)
    layout_df = seasons_zorder_layout(spark, data_dir)
    assert_matches_sql(
        layout_df.drop("file_no"), data_dir, load_specification("season_z_keys")
    )
    file_numbers = [
        row.file_no for row in layout_df.orderBy("z_key", "file_no").collect()
    ]
    assert file_numbers == sorted(file_numbers) and set(file_numbers) == {0, 1, 2, 3}


def test_reports_are_sorted(spark, awkward_data):
    totals = [
        row.total_episodes for row in reports.show_totals(spark, awkward_data).collect()
    ]
    assert totals == sorted(totals, reverse=True)
    for report in (reports.season_windows, reports.top_runtime_show_seasons):
        sort_keys = [
            (nulls_first_key(row.show_id), nulls_first_key(row.season))
            for row in report(spark, awkward_data).collect()
        ]
        assert sort_keys == sorted(sort_keys)


def test_report_prunes_unused_columns(spark, tiny_data):
    plan = explain_plan(reports.season_windows(spark, tiny_data))
    assert (
        "ReadSchema: struct<show_id:bigint,id:bigint,season:bigint,ingest_time:timestamp>"
        in plan
    )
    assert "SinglePartition" not in plan


def test_new_cast_column_is_rejected_before_schema_merge(
    spark, tiny_data, house, caplog
):
    with caplog.at_level("INFO", "showlake"):
        cast_schema_evolution(spark, tiny_data, house)
    assert "person_uid: unexpected" in caplog.text
    assert silver.silver_table(house, "cast").read().dtypes[-1] == (
        "person_uid",
        "string",
    )


def test_quality_gate_routes_each_full_episode_row_to_exactly_one_table(
    spark, awkward_data, house
):
    episode_quality_gate(spark, awkward_data, house)
    for table_name, predicate in (
        ("valid_episodes", "passed"),
        ("quarantined_episodes", "NOT passed"),
    ):
        query_prefix = "FROM {{silver_episodes}} WHERE episode_id IN (SELECT episode_id FROM {{episode_quality_gate}} WHERE "
        assert_matches_sql(
            house.silver.table(table_name).read().drop("reasons"),
            awkward_data,
            expand_references(f"{query_prefix}{predicate})"),
        )
