"""Scalable operators match their built-in Spark equivalents and keep tasks balanced."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    dense_rank,
    desc,
    floor,
    grouping,
    inline,
    lag,
    nullifzero,
    rank,
    signum,
    size,
    sort_array,
    struct,
    timestamp_micros,
)

from showlake.operators import skew
from showlake.operators.components import connected_components
from showlake.operators.dedupe import get_latest_per_key, get_weighted_mode
from showlake.operators.layout import ZOrderCurve, cluster_by
from showlake.operators.profile import profile_columns
from showlake.operators.ranking import top_n_with_ties, with_rank
from showlake.operators.rollups import rollup_distinct_counts
from showlake.operators.sequences import with_previous_row, with_running_totals
from showlake.operators.skew import (
    collect_salted_arrays,
    many_to_many_join,
    null_safe_join,
    skew_join,
)
from showlake.operators.versions import validity_periods, value_changes
from showlake.scratch import materialize
from tests.support.compare import assert_same_rows
from tests.support.plans import largest_task_share, explain_plan
from tests.support.settings import overridden

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a hot key (a third of rows), many null keys, and tied, null, negative and NaN values."""
    rng = random.Random(3)
    rows = [
        (
            row_id,
            rng.choice([1, 1, None, *(rng.randint(2, 60) for _ in range(3))]),
            rng.choice(
                [
                    None,
                    0.0,
                    -0.0,
                    float("nan"),
                    *(rng.randint(-20, 20) / 4 for _ in range(8)),
                ]
            ),
            rng.choice([0, 1, 1, 2, 4095, 4096, rng.randint(0, 50_000)]),
        )
        for row_id in range(600)
    ]
    return materialize(
        spark.createDataFrame(rows, "id bigint, key bigint, value double, size bigint")
    )


@pytest.fixture
def lookup(spark):
    rows = [
        (None, "none"),
        (1, "first"),
        (1, "second"),
        (99, "unused"),
        *((key, "plain") for key in range(2, 40)),
    ]
    return materialize(spark.createDataFrame(rows, "key bigint, label string"))


@pytest.fixture
def many_tasks(spark, as_if_large):
    with overridden(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield


def test_deduplication_keeps_entire_latest_row_and_groups_null_keys(spark):
    rows = [
        (1, 1, 9, "old"),
        (1, 2, 0, "earlier"),
        *[(1, 2, 1, None)] * 2,
        (None, 1, 0, "a"),
        (None, 3, 0, "b"),
    ]
    versions_df = spark.createDataFrame(
        rows, "key int, day int, place int, text string"
    )
    assert_same_rows(
        get_latest_per_key(versions_df, ["key"], ["day", "place"]),
        [(1, 2, 1, None), (None, 3, 0, "b")],
    )


def test_deduplication_reduces_rows_before_shuffle_and_prunes_columns(skewed):
    plan = explain_plan(get_latest_per_key(skewed, ["key"], ["id"]).select("size"))
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning")
    assert "ReadSchema: struct<id:bigint,key:bigint,size:bigint>" in plan


def test_mode_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame(
        [(1, value) for value in "cbbcad"] + [(2, "z")], "key int, value string"
    )
    assert_same_rows(get_weighted_mode(df, ["key"], "value"), [(1, "b"), (2, "z")])


@pytest.mark.parametrize("within", [[], ["key"]])
@pytest.mark.parametrize("dense", [False, True])
def test_ranks_match_builtin_window_functions(skewed, within, dense):
    for column in ("value", "size"):
        expected_rank = (dense_rank() if dense else rank()).over(
            Window.partitionBy(*within).orderBy(desc(column))
        )
        assert_same_rows(
            with_rank(skewed, column, "rank", dense=dense, within=within),
            skewed.select("*", expected_rank),
        )


def test_ranking_low_cardinality_column_avoids_shuffle(spark, skewed):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = explain_plan(
            with_rank(
                materialize(spark.range(100_000).withColumn("size", col("id") % 5)),
                "size",
                "rank",
            )
        )
    assert (
        "BroadcastHashJoin" in plan
        and "partitioning" not in plan
        and "SinglePartition" not in plan
    )


def test_bigint_boundary_values_get_distinct_ranks(spark):
    numbers = [2**63 - 1, 2**63 - 2, 1, 0, -1, 1 - 2**63, -(2**63), None]
    ranked_df = with_rank(
        spark.createDataFrame(zip(numbers), "number bigint"), "number", "rank"
    )
    assert_same_rows(ranked_df, zip(numbers, range(1, 9)))


@pytest.mark.parametrize("top", [1, 100, 590, 1_000])
def test_top_n_includes_all_ties(skewed, top):
    ranked_df = skewed.withColumn("rank", rank().over(Window.orderBy(desc("value"))))
    assert_same_rows(
        top_n_with_ties(skewed, "value", top),
        ranked_df.filter(col("rank") <= top).drop("rank"),
    )


@pytest.mark.parametrize("descending", [False, True])
def test_blockwise_lag_and_running_totals_match_builtin_window_functions(
    skewed, descending
):
    sequence_args = ["key"], "id", floor(col("id") / 25)
    window = Window.partitionBy("key").orderBy(desc("id") if descending else "id")
    assert_same_rows(
        with_previous_row(skewed, *sequence_args, ["value"], descending=descending),
        skewed.withColumn("previous", lag(struct("value")).over(window)),
    )
    assert_same_rows(
        with_running_totals(
            skewed, *sequence_args, {"total": col("size")}, descending=descending
        ),
        skewed.withColumn("total", F.sum("size").over(window)),
    )


@pytest.mark.parametrize("operator", [value_changes, validity_periods])
def test_splitting_hot_keys_preserves_version_history(spark, skewed, operator):
    versions_df = skewed.select(
        "key",
        timestamp_micros("id").alias("ingest_time"),
        signum("value").alias("sign"),
    )
    with_duplicates_df = versions_df.union(versions_df.filter("sign > 0"))
    with overridden(spark, {"spark.showlake.sliceRows": "10000"}):
        expected_df = operator(versions_df, "key", ["sign"])
    assert_same_rows(operator(with_duplicates_df, "key", ["sign"]), expected_df)


def test_distinct_counts_match_builtin_rollup(skewed):
    levels = ["key", "value"]
    measures = {"sizes": col("size"), "odd": nullifzero(col("id") % 2)}
    depth = sum(1 - grouping(level) for level in levels).alias("depth")
    expected_df = skewed.rollup(*levels).agg(
        depth, *(count_distinct(measures[name]).alias(name) for name in measures)
    )
    assert_same_rows(
        rollup_distinct_counts(skewed, levels, measures),
        expected_df.select("depth", *levels, *measures),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_joins_match_unsalted_joins(skewed, lookup, how):
    assert_same_rows(
        skew_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )
    assert_same_rows(
        skew_join(skewed, lookup, ["key"], how, null_safe=True),
        null_safe_join(skewed, lookup, ["key"], how),
    )


def test_inaccurate_size_estimates_do_not_affect_join_result(skewed, lookup):
    wrong_distribution_df = skewed.withColumn("key", col("id") % 3 + 5)
    joined_df = skew_join(
        skewed, lookup, ["key"], "left", sized_by=wrong_distribution_df
    )
    assert_same_rows(joined_df, skewed.join(lookup, "key", "left"))


def test_many_to_many_join_matches_builtin_join(skewed):
    left_df = skewed.select("key", "id")
    right_df = skewed.select("key", "size")
    assert_same_rows(
        many_to_many_join(left_df, right_df, ["key"], slice_rows=7),
        left_df.join(right_df, "key"),
    )


def test_hot_key_is_distributed_across_tasks(skewed, lookup, many_tasks):
    assert largest_task_share(skewed.join(lookup, "key", "left")) > 0.4
    assert largest_task_share(skew_join(skewed, lookup, ["key"], "left")) < 0.2
    assert (
        largest_task_share(
            many_to_many_join(skewed, skewed.select("key"), ["key"], slice_rows=2)
        )
        < 0.2
    )
    assert largest_task_share(cluster_by(skewed, ["key"])) < 0.2


def test_all_hot_keys_are_salted_even_above_broadcast_limit(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_HOT_KEYS", 3)
    df = spark.range(4_000).withColumn("key", col("id") % 40)
    salted_df = skew.Salting.measure(df, ["key"], slice_rows=25).scatter(df)
    assert "Broadcast" not in explain_plan(salted_df)
    key_stats_df = salted_df.groupBy("key").agg(count_distinct(skew.SALT), count("*"))
    assert_same_rows(key_stats_df, [(key, 4, 100) for key in range(40)])


def test_small_lookup_is_broadcast_without_shuffle(spark, skewed, lookup):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        plan = explain_plan(skew_join(skewed, lookup, ["key"], "left"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_salted_arrays_stay_small_and_preserve_all_rows(skewed):
    arrays_df = collect_salted_arrays(skewed, ["key"], "items", size=20)
    assert arrays_df.select(F.max(size("items"))).first()[0] < 40
    assert_same_rows(
        arrays_df.select("key", inline("items")).select(*skewed.columns), skewed
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    components = [
        list(range(-150, 150)),
        list(range(1_000, 1_200)),
        [2**63 - 1, -(2**63)],
    ]
    edges = [
        *zip(components[0], components[0][1:]),
        *((1_100, leaf) for leaf in components[1]),
        tuple(components[2]),
        (7_000, 7_000),
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert labels_df.columns == ["node", "component"]
    actual_df = labels_df.groupBy("component").agg(sort_array(collect_list("node")))
    assert sorted(nodes for _, nodes in actual_df.collect()) == sorted(
        map(sorted, components)
    )


def test_estimated_zorder_buckets_approximate_exact_buckets(skewed):
    exact_buckets, estimated_buckets = (
        {
            row.id: row.id_bucket
            for row in build_curve(skewed, ["id", "size"]).locate(skewed).collect()
        }
        for build_curve in (ZOrderCurve.exact, ZOrderCurve.estimated)
    )
    assert exact_buckets == {row_id: 1024 * row_id // 600 for row_id in range(600)}
    assert all(
        abs(exact_buckets[row_id] - estimated_buckets[row_id]) <= 2
        for row_id in exact_buckets
    )


def test_profiling_preserves_bigint_precision_and_rejects_unsupported_types(spark):
    df = spark.createDataFrame(
        [(2**63 - 1, True), (2**63 - 2, True)], "id bigint, flag boolean"
    )
    assert profile_columns(df, ["id"]).first().distinct_count == 2
    with pytest.raises(ValueError, match="flag"):
        profile_columns(df, ["id", "flag"])
