"""Tests for curriculum mixing: source targets, upsampling and training positions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from showlake.llm.mixing import (
    build_curriculum,
    plan_curriculum,
    assign_schedules_round_robin,
    assign_training_steps,
)
from showlake.llm.queries import SOURCE_SCHEDULES, source_mix
from showlake.sources.delivered import table_path
from tests.llm.corpora import (
    assert_preserves_other_columns,
    make_edge_case_documents,
    table,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import largest_task_share, explain_plan
from tests.support.settings import LARGE_DATA_SETTINGS, overridden

DOC_COLUMNS = "doc_id bigint, text string, source string"
SCHEDULE_COLUMNS = "source string, weights array<double>"


def make_sized_documents(spark, counts_by_source):
    rng = random.Random(1)
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    rows = (
        (doc_id, "w\t" * rng.randint(1, 9), source)
        for doc_id, source in enumerate(sources)
    )
    return table(spark, rows, DOC_COLUMNS)


def compute_expected_targets(sizes, weights):
    """Compute weighted targets, capping each source at 3x its size and iteratively redistributing the excess."""
    capped = {}
    while True:
        remaining_budget, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(rows, weights):
    """Assert each source meets its target. ``rows`` are (source, size, source size, target, sampled words)."""
    sizes, sampled_totals = Counter(), Counter()
    for source, size, _, _, sampled_words in rows:
        sizes.update({source: size})
        sampled_totals.update({source: sampled_words})
    targets = compute_expected_targets(sizes, weights)
    for source, size, source_size, target, sampled_words in rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert (
            sampled_words <= 3 * size
            and abs(sampled_words - size * target / source_size) < size + 1e-9
        )
    for source, target in targets.items():
        assert (
            abs(sampled_totals[source] - target)
            <= max(row[1] for row in rows if row[0] == source) / 2
        )


def test_schedules_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = make_sized_documents(
        spark, dict.fromkeys(["b", None, "Ｚ", "𝒵", "B", "", "a10", "a2"], 2)
    )
    expected_order = ["", "B", "a10", "a2", "b", "Ｚ", "𝒵", None]
    assert_same_rows(
        assign_schedules_round_robin(docs, [[1], [2], [3]]),
        [(s, [i % 3 + 1.0]) for i, s in enumerate(expected_order)],
    )


def test_excess_budget_of_small_sources_is_redistributed_iteratively(spark):
    weights = {"tiny": 5.0, "small": 2.0, "fair": 2.0, None: 1.0, "huge": 1.0}
    docs = make_sized_documents(
        spark, {"tiny": 3, "small": 90, "fair": 150, None: 200, "huge": 800}
    )
    schedules = table(
        spark,
        [(source, [weight]) for source, weight in weights.items()],
        SCHEDULE_COLUMNS,
    )
    plan = plan_curriculum(docs, schedules)
    metrics = plan.selectExpr(
        "source", "size", "source_size", "target", "size * size(positions)"
    )
    assert_meets_targets(collect_rows(metrics), weights)

    expected = collect_rows(plan)
    with overridden(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "13"}
    ):
        repartitioned_plan = plan_curriculum(docs.repartition(5), schedules)
        assert sorted(collect_rows(repartitioned_plan)) == sorted(expected)
        assert largest_task_share(repartitioned_plan) < 0.2


def test_heavily_duplicated_row_is_distributed_across_tasks_and_training_positions(
    spark, as_if_large
):
    docs = make_sized_documents(spark, {"web": 1_000}).union(
        table(spark, [(7, "once more", "web")] * 1_000, DOC_COLUMNS)
    )
    schedules = table(spark, [("web", [1.0])], SCHEDULE_COLUMNS)
    plan = plan_curriculum(docs, schedules)
    positions = [
        position
        for row in plan.collect()
        if row.text == "once more"
        for position in row.positions
    ]
    assert len(set(positions)) == 1_000
    assert np.quantile(positions, [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.07
    )
    assert largest_task_share(plan) < 0.3
    assert sorted(
        collect_rows(plan_curriculum(docs.repartition(5), schedules))
    ) == sorted(collect_rows(plan))


def test_cumulative_source_shares_match_schedule_integrals(spark):
    weights = {
        "early": [3.0, 1.0, 0.0, 0.0],
        "late": [0.0, 2.0, 3.0, 3.0],
        "steady": [1.0],
    }
    docs = make_sized_documents(
        spark, {"early": 1_000, "late": 1_000, "steady": 1_000, "unwanted": 50}
    )
    curriculum = build_curriculum(docs, table(spark, weights.items(), SCHEDULE_COLUMNS))
    assert "rangepartitioning" in explain_plan(curriculum)
    rows = curriculum.collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)

    total_words = sum(len(row.text) for row in rows) / 2
    for position in (0.1, 0.4, 0.75, 1.0):
        grid = np.linspace(0, position, 2_001)
        for source, schedule in weights.items():
            expected_share = (
                np.interp(grid, np.linspace(0, 1, len(schedule)), schedule).mean()
                * position
                / 4
            )
            source_words = sum(
                len(row.text) / 2
                for row in rows
                if row.source == source and row.position <= position
            )
            assert source_words / total_words == pytest.approx(
                expected_share, abs=0.002
            )


def test_source_mix_report_matches_sorted_curriculum(spark, tmp_path, as_if_large):
    docs = make_sized_documents(spark, {"books": 200, "news": 60, None: 20})
    docs = docs.union(docs.filter("doc_id % 50 = 0"))
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    curriculum = build_curriculum(
        docs, assign_schedules_round_robin(docs, SOURCE_SCHEDULES)
    ).collect()
    report = source_mix(spark, str(tmp_path)).collect()

    assert len(report) == 286 and {row.taken // row.size for row in report} == {
        0,
        1,
        2,
        3,
    }
    assert all((row.first_position is None) == (row.taken == 0) for row in report)
    steps = assign_training_steps(
        plan_curriculum(docs, assign_schedules_round_robin(docs, SOURCE_SCHEDULES))
    )
    assert_same_rows(
        steps.select("step", "doc_id", "position"),
        [(i, r.doc_id, r.position) for i, r in enumerate(curriculum)],
    )
    assert {(r.doc_id, r.first_position) for r in report if r.taken} <= {
        (r.doc_id, r.position) for r in curriculum
    }
    sampled_ids = (row.doc_id for row in report for _ in range(row.taken // row.size))
    assert sorted(sampled_ids) == sorted(row.doc_id for row in curriculum)


def test_edge_case_rows_are_planned_but_only_non_blank_texts_are_sampled(spark):
    docs = make_edge_case_documents(spark)
    schedules = assign_schedules_round_robin(docs, [[1, 2]])
    plan = plan_curriculum(docs, schedules, budget=2.0)
    assert_preserves_other_columns(
        plan, docs, ["size", "source_size", "target", "positions"]
    )
    sizes = [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
        (4, 1),
        (5, 3),
        (6, 40_000),
        (7, 1),
        (None, 0),
    ]
    assert_same_rows(
        plan.select("doc_id", "size", F.size("positions")),
        [(*row, 2 * (row[1] > 0)) for row in sizes],
    )
    assert_same_rows(
        build_curriculum(docs, schedules, position=None), docs.filter("doc_id > 2")
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(PySparkException, match="not negative"):
        plan_curriculum(
            make_sized_documents(spark, {"web": 1}),
            table(spark, [("web", [1.0, -1.0])], SCHEDULE_COLUMNS),
        )


def test_sample_corpus_mix_meets_weighted_targets(spark, small_data):
    docs = spark.read.parquet(table_path(small_data, "documents"))
    rows = source_mix(spark, small_data).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(
        row.size == len(row.text.encode().split()) for row in rows
    )
    weights = {
        source: index % 3 + 1
        for index, source in enumerate(sorted({row.source for row in rows}))
    }
    assert_meets_targets(
        [
            (row.source, row.size, row.source_size, row.target, row.taken)
            for row in rows
        ],
        weights,
    )
