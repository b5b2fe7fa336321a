"""Tests for reading and writing landing zone JSON. All file contents, including the corrupt ones, are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, inline, length

from showlake.filesystem import publishing
from showlake.plans import exports
from showlake.plans.bronze import bronze_episodes, bronze_shows, parse_entity
from showlake.plans.cleaning import get_show_ids
from showlake.quality.files import (
    classify_files,
    landing_contract_check,
    landing_quarantine,
    landing_schema_inference,
)
from showlake.sources.delivered import read_table, read_tables
from showlake.sources.landing import read_landing_folder
from showlake.sources.schemas import PER_SHOW_ENTITIES, RECORD_SCHEMAS
from showlake.sources.text_files import write_text_files
from showlake.specifications import load_specification
from tests.support.catalogues import (
    make_episode,
    make_landing_file,
    show,
    write_catalogue,
)
from tests.support.compare import assert_same_rows, sql_rows
from tests.support.failures import InjectedFailure
from tests.support.lakes import to_local_path
from tests.support.plans import explain_plan
from tests.support.settings import overridden

EPISODE_FILE = "raw/episodes/show_4_episodes.json"


def landing(tmp_path, bodies):
    return write_catalogue(
        tmp_path,
        landing_files=[make_landing_file(path, body) for path, body in bodies.items()],
    )


def test_invalid_field_becomes_null_and_other_fields_are_preserved(spark, tmp_path):
    body = """[
        {"id": 1, "name": 5, "season": "2", "runtime": 30.0, "rating": {"average": 8}},
        {"id": 2, "name": "first", "name": "last", "season": 1, "season": null, "rating": 7.5, "RUNTIME": 3},
        {"id": 9223372036854775808, "name": {"text": "x"}, "season": 1e1, "runtime": -1, "rating": {"average": "8"}}
    ]"""
    episodes_df = bronze_episodes(spark, landing(tmp_path, {EPISODE_FILE: body}))
    assert_same_rows(
        episodes_df.select(
            "show_id", "id", "name", "season", "runtime", "rating_average"
        ),
        [
            (4, 1, None, None, None, 8.0),
            (4, 2, "last", None, None, None),
            (4, None, None, None, -1, None),
        ],
    )


def test_column_types_are_preserved_for_all_null_struct(spark, tmp_path):
    shows = [
        {"id": 1, "webChannel": None, "genres": ["Drama", 3, None, ["x"]]},
        {"id": 2, "genres": "Drama"},
    ]
    shows_df = bronze_shows(
        spark, landing(tmp_path, {"raw/shows/shows_0.json": shows})
    ).select("genres", "webchannel_id")
    assert shows_df.dtypes == [("genres", "array<string>"), ("webchannel_id", "bigint")]
    assert_same_rows(shows_df, [(["Drama", None, None, None], None), (None, None)])


def test_contract_check_and_schema_inference_use_last_duplicate_field(spark, tmp_path):
    fields = json.dumps(dict.fromkeys(RECORD_SCHEMAS["episodes"].names))[1:-1]
    body = f'[{{"id": "one", {fields}, "season": 1, "season": 1.0, "a": {{"b": {{"c": 1, "c": true}}}}}}]'
    data_dir = landing(tmp_path, {EPISODE_FILE: body})
    assert_same_rows(
        landing_contract_check(spark, data_dir).drop("file_path"),
        [("season", "type_mismatch", 1), ("a", "unexpected", 1)],
    )
    inferred_types = {
        row.field_path: row.inferred_type
        for row in landing_schema_inference(spark, data_dir).collect()
    }
    assert (
        inferred_types.items()
        >= {
            "id": "string",
            "season": "double",
            "a.b": "struct",
            "a.b.c": "boolean",
        }.items()
    )


def test_invalid_files_are_quarantined_with_full_contents(spark, house, tmp_path):
    verdicts = {
        " \n": "blank",
        "[{},]": "malformed",
        "[{}] []": "malformed",
        "[{}, null]": "not_records",
        "[]": "ok",
    }
    verdicts |= dict.fromkeys(
        ['[], "a": 1', "[], []", "[{'id': 1}]", '[{"id": NaN}]', "[{}]]"], "malformed"
    )
    verdicts |= dict.fromkeys(["null", '""', '{"id": 1}', "[[{}]]"], "not_records")
    files = {
        f"raw/cast/show_{show_id}_cast.json": body
        for show_id, body in enumerate(verdicts)
    }
    landing_quarantine(
        spark, landing(tmp_path, {**files, "raw/logs/run.txt": "done"}), house
    )
    quarantined_df = (
        house.bronze.table("landing_quarantine")
        .read()
        .select("file_path", "body", "verdict")
    )
    assert_same_rows(
        quarantined_df,
        [(path, body, verdicts[body]) for path, body in files.items() if body != "[]"],
    )


def test_entity_filter_is_pushed_down_and_json_is_parsed_once(spark, tiny_data):
    plan = explain_plan(
        parse_entity(read_table(spark, tiny_data, "landing_files"), "cast")
    )
    assert "StringStartsWith(file_path,raw/cast/)" in plan
    assert (
        sum("from_json" in line for line in plan.splitlines()) == 1
        and "Exchange" not in plan
    )


def test_parses_very_large_and_deeply_nested_valid_files(spark, tmp_path):
    nested_array = "[" * 30_000 + '"]"' + "]" * 30_000
    edge_cases = {
        1: f'"summary": "{"x" * 21_000_000}"',
        2: f'"extra": {nested_array}, "summary": "after"',
        3: '"summary": ' + '{"a":' * 1_100 + "1" + "}" * 1_100,
        4: f'"runtime": {"9" * 2_000}',
        5: '"extra": ' + nested_array.replace('"]"', "1 2"),
    }
    bodies = {
        show_id: '[{"id": 1, ' + fields + '}, {"id": 2}]'
        for show_id, fields in edge_cases.items()
    }
    data_dir = landing(
        tmp_path,
        {
            f"raw/episodes/show_{show_id}_episodes.json": body
            for show_id, body in bodies.items()
        },
    )
    episodes_by_show = bronze_episodes(spark, data_dir).groupBy("show_id")
    stats_df = episodes_by_show.agg(
        F.sum("id"), F.max(length("summary")), F.max("runtime")
    )
    assert_same_rows(
        stats_df,
        [
            (1, 3, 21_000_000, None),
            (2, 3, 5, None),
            (3, 3, None, None),
            (4, 3, None, None),
        ],
    )
    quarantined_df = landing_quarantine(spark, data_dir).filter("verdict != 'ok'")
    assert_same_rows(quarantined_df.select("show_id", "verdict"), [(5, "malformed")])


def test_oversized_numbers_are_typed_by_literal_syntax(spark, tmp_path):
    field_name = "x:" + "1" * 30
    body = f'[{{"id": {"7" * 40}, "season": 100000000000000000001.0, "{field_name}": -1e400}}]'
    data_dir = landing(tmp_path, {EPISODE_FILE: body})
    mismatches_df = landing_contract_check(spark, data_dir).filter(
        "problem = 'type_mismatch'"
    )
    assert_same_rows(mismatches_df.select("field_name"), [("season",)])
    inferred_df = landing_schema_inference(spark, data_dir).select(
        "field_path", "inferred_type"
    )
    assert_same_rows(
        inferred_df, [("id", "bigint"), ("season", "double"), (field_name, "double")]
    )


def test_dotted_and_nested_fields_with_same_path_count_once_per_record(spark, tmp_path):
    data_dir = landing(
        tmp_path, {EPISODE_FILE: [{"c.d": 1, "c": {"d": 2.5}}, {"c": {"d": None}}]}
    )
    inferred_df = landing_schema_inference(spark, data_dir).drop("entity")
    assert_same_rows(inferred_df, [("c", "struct", 2, 0), ("c.d", "double", 2, 1)])


def test_folder_read_includes_empty_and_underscore_prefixed_files(spark, tmp_path):
    bodies = {
        "show_1_cast.json": "",
        "_show_2_cast.json": "[{}]",
        "late/show_3_cast.json": "[]",
        ".upload": "[",
    }
    (tmp_path / "raw/cast/late").mkdir(parents=True)
    for name, body in bodies.items():
        (tmp_path / "raw/cast" / name).write_text(body)
    verdicts_df = classify_files(read_landing_folder(spark, str(tmp_path))).select(
        "show_id", "verdict", "record_count"
    )
    assert_same_rows(verdicts_df, [(1, "blank", None), (2, "ok", 1), (3, "ok", 0)])


def test_loading_one_entity_skips_files_of_other_entities(spark, tmp_path):
    paths = {
        entity: tmp_path / f"raw/{entity}/show_1_{entity}.json"
        for entity in PER_SHOW_ENTITIES
    }
    for path in paths.values():
        path.parent.mkdir(parents=True)
        path.write_text("[{}]")
    files_df = read_landing_folder(spark, str(tmp_path))
    paths["episodes"].unlink()
    assert parse_entity(files_df, "cast").count() == 1


def test_folder_read_pairs_large_files_with_correct_contents(spark, tmp_path):
    (tmp_path / "raw/cast").mkdir(parents=True)
    for show_id in range(40):
        (tmp_path / f"raw/cast/show_{show_id}_cast.json").write_text(
            json.dumps([{"person": {"id": show_id}}]) + " " * 400_000
        )
    cast_df = parse_entity(read_landing_folder(spark, str(tmp_path)), "cast")
    assert_same_rows(
        cast_df.select("show_id", "person.id"),
        [(show_id, show_id) for show_id in range(40)],
    )


def test_write_task_leaves_no_partial_files_even_on_failure(spark, tmp_path):
    (tmp_path / "cast/taken.json").mkdir(parents=True)
    write_text_files(
        spark.sql("SELECT 'cast/free.json' AS file_path, '[]' AS body"), str(tmp_path)
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}), pytest.raises(
        PySparkException
    ):
        write_text_files(
            spark.sql("SELECT 'cast/taken.json' AS file_path, '[]' AS body"),
            str(tmp_path),
        )
    assert sorted(path.name for path in tmp_path.rglob("*")) == [
        "cast",
        "free.json",
        "taken.json",
    ]


def test_rows_round_trip_through_landing_files(spark, awkward_data, tmp_path):
    root = str(tmp_path / "landing zone")
    exports.land_show_files(spark, awkward_data, root)
    show_ids_df = get_show_ids(read_table(spark, awkward_data, "raw_shows"))
    for entity in PER_SHOW_ENTITIES:
        expected_df = read_table(spark, awkward_data, f"raw_{entity}").join(
            show_ids_df, "show_id", "semi"
        )
        actual_df = exports.read_landed_entity(spark, root, entity).select(
            "show_id", inline("records")
        )
        assert_same_rows(actual_df, expected_df.drop("ingest_file_name", "ingest_time"))


def test_bronze_stage_parses_exported_landing_folder(spark, tiny_data, tmp_path):
    root = str(tmp_path / "landing zone")
    exports.land_show_files(spark, tiny_data, root)
    actual_df = parse_entity(read_landing_folder(spark, root), "cast")
    shows_df, cast_df = read_tables(spark, tiny_data, "raw_shows", "raw_cast")
    matched_df = cast_df.join(get_show_ids(shows_df), "show_id", "semi").drop(
        "ingest_time"
    )
    expected_df = matched_df.withColumn(
        "ingest_file_name", format_string("raw/cast/show_%d_cast.json", "show_id")
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_large_show_is_split_across_files_even_with_duplicate_rows(spark, tmp_path):
    data_dir = write_catalogue(
        tmp_path,
        raw_shows=[show(1), show(2)],
        raw_episodes=[make_episode(7, 1)] * 200 + [make_episode(8, 3)],
    )
    shows_df, episodes_df = read_tables(spark, data_dir, "raw_shows", "raw_episodes")
    files_df = exports.build_show_files(
        get_show_ids(shows_df), episodes_df, "episodes", records_per_file=20
    )
    record_counts = {path: len(json.loads(body)) for path, body in files_df.collect()}
    assert record_counts.pop("raw/episodes/show_2_episodes.json") == 0
    assert record_counts.keys() == {
        f"raw/episodes/show_1_episodes_{part}.json" for part in range(1, 11)
    }
    assert sum(record_counts.values()) == 200 and max(record_counts.values()) < 40


@pytest.mark.parametrize(
    ("export", "folder"),
    [
        (exports.land_show_files, "raw/episodes"),
        (exports.show_documents_export, "documents"),
    ],
)
def test_rerun_overwrites_export_and_preserves_unrelated_files(
    spark, tmp_path, export, folder
):
    root = tmp_path / "export"
    root.mkdir()
    (root / "notes.txt").write_text("kept")
    for show_id in (1, 2):
        data_dir = write_catalogue(
            tmp_path / f"delivery_{show_id}",
            raw_shows=[show(show_id)],
            raw_episodes=[make_episode(show_id, show_id)],
        )
        assert {
            row.show_id for row in export(spark, data_dir, str(root)).collect()
        } == {show_id}
    recursive_df = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.json"
    ).json(str(root))
    for df in (spark.read.json(str(root / folder)), recursive_df):
        assert_same_rows(df.select("id"), [(2,)])
    assert (root / "notes.txt").read_text() == "kept"


def test_failed_export_is_not_published(spark, tmp_path):
    def run_export(name):
        with publishing(spark, str(tmp_path), ["out"]) as staging_dir:
            (to_local_path(staging_dir) / "out" / name).mkdir(parents=True)
            if name == "failed":
                raise InjectedFailure

    run_export("complete")
    with pytest.raises(InjectedFailure):
        run_export("failed")
    assert [path.name for path in tmp_path.rglob("[a-z]*") if path.is_dir()] == [
        "out",
        "complete",
    ]


def test_export_does_not_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "documents").mkdir()
    with pytest.raises(FileExistsError):
        exports.show_documents_export(
            spark, write_catalogue(tmp_path / "delivery"), str(tmp_path)
        )


@pytest.mark.parametrize("catalogue", ["tiny_data", "awkward_data"])
def test_show_documents_contain_genres_seasons_and_cast(spark, request, catalogue):
    data_dir = request.getfixturevalue(catalogue)
    actual_rows = []
    for show_id, document_json, *counts in exports.show_documents_export(
        spark, data_dir
    ).collect():
        document = json.loads(document_json)
        arrays = [document[name] for name in ("genres", "seasons", "cast")]
        assert counts == [
            *map(len, arrays),
            sum(season["episodes"] for season in arrays[1]),
        ]
        assert show_id == document["id"]
        seasons = [{"season": None, **item} for item in document["seasons"]]
        actual_rows.append(
            (
                show_id,
                document.get("name"),
                document["genres"],
                seasons,
                document["cast"],
            )
        )
    assert_same_rows(
        actual_rows, sql_rows(data_dir, load_specification("show_documents"))
    )
