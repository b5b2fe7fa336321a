"""Tests for table storage: schema enforcement on write, failure safety, merges by key and compaction."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    array,
    col,
    current_timezone,
    expr,
    floor,
    least,
    lit,
    struct,
    timestamp_micros,
    when,
)

from showlake.filesystem import ManagedDirectory
from showlake.operators import packed_sort
from showlake.operators.schema_rules import SchemaViolation, enforce_schema
from showlake.scratch import materialize, scratch_scope, get_scratch_root
from showlake.session import with_settings
from showlake.tables import sql_names
from showlake.tables.catalog import BatchId, Schema, Table
from showlake.tables.copies import Snapshot
from showlake.tables.maintenance import compact, with_file_path, z_order
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import InjectedFailure, inject_failure
from tests.support.lakes import to_local_path
from tests.support.plans import assert_clustered, explain_plan
from tests.support.settings import overridden


@pytest.fixture
def table(spark, house):
    return house.silver.table("people").overwrite(
        spark.sql("SELECT 1L AS id, named_struct('name', 'Bo') AS person")
    )


@pytest.fixture
def by_year(spark, house):
    return house.silver.table("by_year", partition_by="year").overwrite(
        make_year_rows(spark, 0, 6)
    )


def make_year_rows(spark, start, end):
    return spark.range(start, end, numPartitions=1).withColumn(
        "year", (2000 + col("id") % 3).cast("int")
    )


def list_table_folders(table):
    return sorted(path.name for path in to_local_path(table.home).iterdir())


def test_enforce_schema_reports_all_violations_in_one_error(spark):
    expected_schema = {"id": "bigint", "name": "string", "rank": "int"}
    enforce_schema(
        spark.sql("SELECT 1 AS rank, 'x' AS name, 1L AS id"), expected_schema
    )
    with pytest.raises(
        SchemaViolation,
        match="(?s)name: missing.*rank: type_mismatch.*Name: unexpected",
    ):
        enforce_schema(
            spark.sql("SELECT 1L AS id, 1L AS rank, 'x' AS Name"), expected_schema
        )


@pytest.mark.parametrize("write", [Table.overwrite, Table.append])
def test_strict_write_rejects_schema_change_and_leaves_table_unchanged(table, write):
    df = table.read()
    files = table.read().inputFiles()
    changed_dfs = {
        "uid": df.withColumn("uid", lit("")),
        "id": df.withColumn("id", lit("1")),
    }
    for column, changed_df in {**changed_dfs, "person": df.drop("person")}.items():
        with pytest.raises(SchemaViolation) as exc_info:
            write(table, changed_df, "strict")
        assert [problem.column for problem in exc_info.value.problems] == [column]
    assert (
        table.read().schema,
        table.read().inputFiles(),
        len(list_table_folders(table)),
    ) == (df.schema, files, 1)


def test_strict_append_matches_columns_by_name(spark, table):
    table.append(spark.sql("SELECT named_struct('name', 'Ana') AS person, 2L AS id"))
    assert_same_rows(table.read().select("id", "person.name"), [(1, "Bo"), (2, "Ana")])


def test_append_with_schema_merge_adds_nested_fields_without_rewriting_files(
    spark, table
):
    original_files = set(table.read().inputFiles())
    table.append(
        spark.sql(
            "SELECT named_struct('age', 7, 'name', 'Ana') AS person, true AS voice"
        ),
        "merge",
    )
    assert_same_rows(
        table.read().select("id", "person.*", "voice"),
        [(1, "Bo", None, None), (None, "Ana", 7, True)],
    )
    assert original_files < set(table.read().inputFiles())


def test_overwrite_preserves_existing_columns_only_with_schema_merge(spark, table):
    assert_same_rows(
        table.overwrite(spark.sql("SELECT 'x' AS uid, 2L AS id"), "merge").read(),
        [(2, None, "x")],
    )
    assert table.overwrite(spark.sql("SELECT 'x' AS id"), "replace").read().dtypes == [
        ("id", "string")
    ]


@pytest.mark.parametrize("write", [Table.overwrite, Table.append])
def test_schema_merge_rejects_type_mismatch(spark, table, write):
    with pytest.raises(SchemaViolation, match="person.name: type_mismatch"):
        write(table, spark.sql("SELECT named_struct('name', 7) AS person"), "merge")


def test_self_overwrite_is_visible_to_sql(spark, table):
    table.overwrite(table.read().withColumn("id", col("id") + 1))
    assert_same_rows(spark.sql(f"SELECT id FROM {table.full_name}"), [(2,)])


def test_failed_write_preserves_existing_rows(spark, by_year):
    with pytest.raises(PySparkException):
        by_year.overwrite(
            make_year_rows(spark, 0, 9).withColumn("id", expr("1L div (id - 8)"))
        )
    assert_same_rows(by_year.read(), make_year_rows(spark, 0, 6))


def test_uncommitted_write_is_never_visible(spark, by_year):
    with inject_failure(Snapshot, "publish"), pytest.raises(InjectedFailure):
        by_year.overwrite(make_year_rows(spark, 10, 12))
    assert_same_rows(by_year.read(), make_year_rows(spark, 0, 6))
    assert_same_rows(
        by_year.append(make_year_rows(spark, 6, 8)).read(), make_year_rows(spark, 0, 8)
    )


def test_failed_catalog_update_loses_no_rows(spark, by_year):
    with inject_failure(sql_names, "_create"), pytest.raises(InjectedFailure):
        by_year.overwrite(make_year_rows(spark, 10, 12))
    assert_same_rows(by_year.read(), make_year_rows(spark, 10, 12))
    by_year.append(make_year_rows(spark, 12, 14))
    assert_same_rows(spark.table(by_year.full_name), make_year_rows(spark, 10, 14))


def test_snapshot_read_is_isolated_from_later_writes(spark, by_year):
    snapshot_df = by_year.read()
    by_year.overwrite(make_year_rows(spark, 10, 12))
    assert_same_rows(snapshot_df, make_year_rows(spark, 0, 6))


def test_read_prunes_partitions_and_overwrite_drops_old_partitions(spark, by_year):
    assert "PartitionFilters: [isnotnull(year" in explain_plan(
        by_year.read().filter("year = 2001")
    )
    assert by_year.overwrite(make_year_rows(spark, 1, 2)).partitions() == {2001}
    assert_same_rows(by_year.read(), [(1, 2001)])


def test_replace_partitions_adds_overwrites_and_drops_only_listed_partitions(
    spark, by_year
):
    untouched_files = [
        path for path in by_year.read().inputFiles() if "year=2002" in path
    ]
    replacement_df = spark.sql(
        "SELECT * FROM VALUES (30L, 2000), (40L, 2005) AS rows(id, year)"
    )
    with pytest.raises(ValueError, match="2005"):
        by_year.replace_partitions(replacement_df, [2000])
    with inject_failure(Snapshot, "publish"), pytest.raises(InjectedFailure):
        by_year.replace_partitions(replacement_df, [2000, 2001, 2005])
    assert_same_rows(by_year.read(), make_year_rows(spark, 0, 6))

    by_year.replace_partitions(replacement_df, [2000, 2001, 2005])
    assert_same_rows(by_year.read(), [(30, 2000), (2, 2002), (5, 2002), (40, 2005)])
    assert by_year.partitions() == {2000, 2002, 2005} and set(untouched_files) < set(
        by_year.read().inputFiles()
    )


def test_batch_append_is_idempotent_across_compaction(spark, house):
    log = house.silver.table("log")
    for number, size in [(0, 1), (0, 5), (1, 0), (1, 5), (2, 2)]:
        log.append(
            spark.range(size, numPartitions=1).withColumn("batch", lit(number)),
            batch=BatchId("feed", number),
        )
    compact(log, ["id"]).append(log.read(), batch=BatchId("feed", 2))
    assert_same_rows(log.read(), [(0, 0), (0, 2), (1, 2)])
    assert not log.has(BatchId("other feed", 0)) and not log.overwrite(log.read()).has(
        BatchId("feed", 0)
    )


def test_small_batches_are_auto_compacted_without_rewriting_base_files(spark, house):
    log = house.silver.table("log").overwrite(spark.range(100_000, numPartitions=1))
    base_files = set(log.read().inputFiles())
    with overridden(spark, {"spark.showlake.maxParts": "4"}):
        for number in range(12):
            log.append(
                spark.range(-number - 1, -number, numPartitions=1),
                batch=BatchId("feed", number),
            )
    assert (
        base_files < set(log.read().inputFiles())
        and len(log.read().inputFiles()) <= 4
        and len(list_table_folders(log)) < 10
    )
    assert_same_rows(log.read().filter("id < 3"), spark.range(-12, 3))


def test_expire_deletes_only_data_unreferenced_by_retained_snapshots(spark, by_year):
    (to_local_path(by_year.home) / "notes.txt").write_text("kept")
    (replaced_file,) = (
        to_local_path(path)
        for path in by_year.read().inputFiles()
        if "year=2000" in path
    )
    for start in (30, 60):
        by_year.replace_partitions(make_year_rows(spark, start, start + 1), [2000])
    with inject_failure(Snapshot, "publish"), pytest.raises(InjectedFailure):
        by_year.overwrite(make_year_rows(spark, 0, 1))
    snapshot_rows = [collect_rows(snapshot.read()) for snapshot in by_year.copies()]
    folders = list_table_folders(by_year)

    assert (
        by_year.expire(keep=2) == []
        and list_table_folders(by_year) == folders
        and not replaced_file.exists()
    )
    assert [
        collect_rows(snapshot.read()) for snapshot in by_year.copies()
    ] == snapshot_rows[:2]
    by_year.expire(keep=1)
    assert (
        list_table_folders(by_year) == [folders[0], *folders[2:]]
        and collect_rows(by_year.read()) == snapshot_rows[0]
    )
    with pytest.raises(ValueError, match="must be kept"):
        by_year.expire(keep=0)


def test_expire_reports_folders_from_previous_run_without_deleting_them(
    spark, table, monkeypatch
):
    (old_folder,) = list_table_folders(table)
    monkeypatch.setattr(ManagedDirectory, "_by_name", {})
    table.overwrite(spark.range(1)).overwrite(spark.range(2))
    assert table.expire() == [f"{table.home}/{old_folder}"]
    assert (
        list_table_folders(table) == [old_folder, table.current().folder]
        and table.read().count() == 2
    )


def test_overwrite_rejects_managed_table(spark, house):
    house.silver.create()
    spark.range(3).write.saveAsTable(f"{house.silver.name}.managed")
    with pytest.raises(ValueError, match="not an external table"):
        house.silver.table("managed").overwrite(spark.range(1))


def test_table_paths_support_spaces_and_quotes(spark, tmp_path):
    table = Schema(spark, "odd_place", str(tmp_path / "it's a lake")).table(
        "by_year", partition_by="year"
    )
    table.overwrite(make_year_rows(spark, 0, 3)).append(
        make_year_rows(spark, 3, 4).withColumn("extra", lit(1)), "merge"
    )
    table.replace_partitions(table.read().filter("year = 2001"), [2001]).delete(
        spark.range(9, 10)
    ).expire()
    assert_same_rows(table.read().drop("extra"), make_year_rows(spark, 0, 4))
    assert_same_rows(spark.table(table.full_name), table.read())


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    with scratch_scope():
        folder = to_local_path(materialize(spark.range(1)).inputFiles()[0]).parent
        assert (
            folder.parent
            == to_local_path(get_scratch_root(spark))
            == to_local_path(spark.conf.get("spark.checkpoint.dir"))
        )
    assert folder.parent.exists() and not folder.exists()


def test_with_settings_inherits_session_config_without_modifying_it(spark):
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        df = with_settings(spark.range(3), {"spark.sql.shuffle.partitions": "3"})
    assert df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert_same_rows(df.select(current_timezone()), [("Asia/Tokyo",)] * 3)


def test_replace_by_key_does_not_rewrite_existing_files(spark, house):
    table = house.silver.table("keyed").overwrite(
        spark.range(40).selectExpr("nullifzero(id) AS id", "'old' AS text")
    )
    original_files = set(table.read().inputFiles())
    table.replace(
        spark.sql("SELECT explode(array(5, 6, NULL)) AS id"),
        spark.sql("SELECT 5L AS id, 'new' AS text"),
    )
    assert_same_rows(
        table.read(),
        [(key, "new" if key == 5 else "old") for key in range(1, 40) if key != 6],
    )
    assert original_files < set(table.read().inputFiles())


@pytest.mark.parametrize("bulk", [10, 20_000])
def test_random_write_sequence_matches_reference_model_in_python_and_sql(
    spark, house, as_if_large, bulk
):
    rng = random.Random(bulk)
    table_schema = "id bigint, group bigint, year int"
    expected = [(key, None, 2000) for key in range(bulk)]
    table = house.silver.table("mixed", partition_by="year").overwrite(
        spark.createDataFrame(expected, table_schema)
    )

    def make_df(rows, schema):
        return spark.createDataFrame(rows, schema).coalesce(1)

    for action in rng.sample(["append", "id", "group", "year"] * 3, 12):
        year = rng.choice([2000, 2001]) if action != "year" else 2001
        rows = [
            (rng.randrange(8), rng.choice([1, 2, 3]), year)
            for _ in range(rng.randrange(4))
        ]
        if action == "append":
            table.append(make_df(rows, table_schema))
        elif action == "year":
            table.replace_partitions(make_df(rows, table_schema), [year])
            expected = [row for row in expected if row[2] != year]
        else:
            keys = rng.sample(range(5), 2)
            table.replace(
                make_df(zip(keys), f"{action} bigint"), make_df(rows, table_schema)
            )
            expected = [row for row in expected if row[action == "group"] not in keys]
        expected += rows
        assert_same_rows(table.read(), expected)
    assert_same_rows(spark.table(table.full_name), expected)
    assert_same_rows(
        compact(table, ["id"]).current().stored_rows().select(*table.read().columns),
        expected,
    )


def make_fragmented_table(spark, house, partition_by):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 11 > 0, col("id") % 50)
    df = spark.range(3_000, numPartitions=6).select(
        "id", key.alias("key"), least(col("id") % 20, lit(1))
    )
    return house.silver.table("fragments", partition_by).overwrite(
        df.toDF("id", "key", "part")
    )


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_compaction_preserves_rows_and_writes_fewer_clustered_files(
    spark, house, partition_by
):
    table = make_fragmented_table(spark, house, partition_by)
    expected = collect_rows(table.read())
    original_file_count = len(table.read().inputFiles())
    compact(table, ["key"], target_file_bytes=7_000)
    assert_same_rows(table.read(), expected)
    assert_clustered(table, "key")
    assert 2 < len(table.read().inputFiles()) < original_file_count


def test_compaction_shuffles_and_sorts_packed_ranges_instead_of_rows(
    spark, house, monkeypatch
):
    table = make_fragmented_table(spark, house, "part")
    extra_columns = {
        "nested": struct(array("key").alias("keys")),
        "at": timestamp_micros("id"),
        "text": lit("é😀"),
    }
    table.overwrite(table.read().withColumns(extra_columns)).append(
        table.read().filter("id < 100")
    ).delete(spark.range(5))
    expected = collect_rows(table.read())
    plans = []
    replace_partitions = Table.replace_partitions

    def spy_replace_partitions(self, clustered_df, partition_values):
        plans.append(explain_plan(clustered_df))
        return replace_partitions(self, clustered_df, partition_values)

    monkeypatch.setattr(packed_sort, "RANGE_ROWS", 40)
    monkeypatch.setattr(Table, "replace_partitions", spy_replace_partitions)
    compact(table, ["key"], target_file_bytes=20_000)
    assert_same_rows(table.read(), expected)
    assert_clustered(table, "key")
    shuffle_sort_nodes = [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if ") Exchange" in node or ") Sort\n" in node
    ]
    assert shuffle_sort_nodes and all(
        "packet" in node and "text" not in node for node in shuffle_sort_nodes
    )


def test_failed_compaction_loses_no_rows(spark, house):
    table = make_fragmented_table(spark, house, "part")
    expected = collect_rows(table.read())
    with inject_failure(Snapshot, "publish", call=2), pytest.raises(InjectedFailure):
        compact(table, ["key"], target_file_bytes=7_000)
    assert_same_rows(table.read(), expected)


def test_z_order_enables_file_skipping_on_either_column(spark, house):
    grid_df = spark.range(1_024).select(
        floor(col("id") / 32).alias("x"), (col("id") % 32).alias("y")
    )
    table = house.gold.table("grid").overwrite(grid_df.repartition(4))
    z_order(table, ["x", "y"])
    assert_same_rows(table.read(), grid_df)
    for predicate in ("x = 0", "y = 0"):
        assert with_file_path(table).filter(predicate).select(
            "file_path"
        ).distinct().count() < len(table.read().inputFiles())
