"""Tests for shard assignment with a weighted hash tree and for slot numbering."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc

from showlake.llm.queries import shard_assignments
from showlake.llm.sharding import (
    Shard,
    ShardTree,
    assign_shards,
    get_storage_order,
    write_shards,
)
from showlake.scratch import materialize
from showlake.sources.delivered import table_path
from tests.llm.corpora import (
    assert_preserves_other_columns,
    make_edge_case_documents,
    table,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import largest_task_share

TREE = ShardTree.regular(regions=2, racks=3, shards=4)
NUM_KEYS = 100_000


def make_numbered_documents(spark, count):
    return spark.range(count).selectExpr("id AS doc_id", "string(id) AS text")


def count_shard_moves(spark, old, new):
    """Count the keys for each pair of (shard in the old tree, shard in the new tree)."""
    counts = (
        spark.range(NUM_KEYS)
        .groupBy(old.shard_of(col("id")), new.shard_of(col("id")))
        .count()
        .collect()
    )
    return {(source, target): count for source, target, count in counts}


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shards = [
        (7, "east", "a", 1),
        (3, "east", "b", 2),
        (5, "west", "a", 5),
        (9, "west", "a", 0),
    ]
    tree = ShardTree(tuple(Shard(*shard) for shard in shards))
    shares = {
        shard: count / NUM_KEYS
        for (shard, _), count in count_shard_moves(spark, tree, tree).items()
    }
    assert shares == pytest.approx({7: 1 / 8, 3: 2 / 8, 5: 5 / 8}, abs=0.005)


@pytest.mark.parametrize(
    "tree", [TREE, TREE.grown(), ShardTree.regular(1, 1, 1)], ids=["24", "25", "1"]
)
def test_adding_shard_moves_only_its_share_of_keys(spark, tree):
    moved = {
        pair: count
        for pair, count in count_shard_moves(spark, tree, tree.grown()).items()
        if pair[0] != pair[1]
    }
    assert {target for _, target in moved} == {len(tree.shards)}
    assert sum(moved.values()) / NUM_KEYS == pytest.approx(
        1 / (len(tree.shards) + 1), rel=0.05
    )


def test_increasing_weight_moves_keys_only_into_reweighted_subtrees(spark):
    paths = {
        shard.number: (shard.region, shard.rack, shard.number) for shard in TREE.shards
    }
    moved = [
        pair
        for pair in count_shard_moves(spark, TREE, TREE.reweighted(5, 3.0))
        if pair[0] != pair[1]
    ]
    assert moved
    for source, target in moved:
        divergence_level = next(
            level for level in range(3) if paths[source][level] != paths[target][level]
        )
        assert paths[target][: divergence_level + 1] == paths[5][: divergence_level + 1]


@pytest.mark.parametrize("weights", [[], [0], [1, -1]])
def test_tree_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        ShardTree(
            tuple(
                Shard(number, "east", "a", weight)
                for number, weight in enumerate(weights)
            )
        )


def test_slots_are_contiguous_and_assigned_across_tasks(spark, as_if_large):
    docs = make_numbered_documents(spark, 5_000)
    single_shard_tree = ShardTree.regular(1, 1, 1)
    sharded = assign_shards(docs, single_shard_tree)
    assert_contiguous_slots(sharded.collect())
    assert largest_task_share(sharded) < 0.3
    assert_same_rows(assign_shards(docs.repartition(3), single_shard_tree), sharded)


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_does_not_skew_slot_assignment(spark, as_if_large, hot_id):
    rows = [
        *((key, str(key)) for key in range(500)),
        *((hot_id, str(key)) for key in range(500)),
    ]
    docs = with_clashing_columns(
        table(spark, rows + [(hot_id, "again")] * 1_000, "doc_id bigint, text string")
    )
    sharded = assign_shards(docs, TREE)
    assert_preserves_other_columns(sharded, docs, ["shard", "slot"])
    assert_contiguous_slots(sharded.collect())
    assert largest_task_share(sharded) < 0.3
    assert_same_rows(sharded.select("doc_id", "text"), docs.select("doc_id", "text"))
    assert_same_rows(assign_shards(docs.repartition(5), TREE), sharded)


def test_slots_follow_storage_order_and_files_follow_slot_order(spark, tmp_path):
    assert get_storage_order(make_numbered_documents(spark, 1)) == []
    id_desc = desc("doc_id")
    docs = materialize(
        make_numbered_documents(spark, 600)
        .repartitionByRange(5, id_desc)
        .sortWithinPartitions(id_desc)
    )
    write_shards(
        assign_shards(docs, ShardTree.regular(1, 2, 1), get_storage_order(docs)),
        str(tmp_path / "out"),
        100,
    )

    written = spark.read.parquet(str(tmp_path / "out"))
    rows = written.select("*", "_metadata.row_index").orderBy("shard", "slot").collect()
    assert len(rows) == 600 and all(row.row_index == row.slot % 100 for row in rows)
    assert rows == sorted(rows, key=lambda row: (row.shard, -row.doc_id))


def test_assigns_slot_to_every_edge_case_row(spark):
    docs = make_edge_case_documents(spark)
    sharded = assign_shards(docs, TREE)
    assert_preserves_other_columns(sharded, docs, ["shard", "slot"])
    rows = sharded.collect()
    assert_contiguous_slots(rows)
    assert len(rows) == 10 and len({row.shard for row in rows if row.doc_id == 4}) == 1


def test_shards_every_document_in_sample_corpus(spark, small_data):
    texts = dict(
        spark.read.parquet(table_path(small_data, "documents"))
        .select("doc_id", "text")
        .collect()
    )
    rows = shard_assignments(spark, small_data).collect()
    expected = [
        (key, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for key, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_contiguous_slots(rows)
    assert Counter(row.shard for row in rows).keys() == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
