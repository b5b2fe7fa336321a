"""Mix data sources using weights that vary over the course of training.

A source's schedule is a list of evenly spaced weights from the start of training (0) to the end (1), linearly
interpolated. Its full integral determines the source's total word count, and the integral up to a position the words
consumed by then. Each source's documents are randomly ordered, concatenated and repeated per epoch. Inverting the
integral at a document's midpoint gives its training position, and a range sort by position produces the mix.

Sources and documents are never collected, so there can be millions of sources and one may hold most of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    count_if,
    element_at,
    exists,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from showlake.functions.binding import let
from showlake.llm.frames import (
    assign_block,
    get_unused_column_names,
    exclusive_running_sum,
    uniform,
    with_hot_key_salt,
)
from showlake.operators.sequences import RANGE_ID, with_range_id, with_running_totals
from showlake.scratch import materialize

MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Return ``source`` and ``weights``, assigning ``schedules`` round-robin in code point order with nulls last."""
    sources = docs.select(
        struct(isnull("source").alias("last"), "source").alias("name")
    ).distinct()
    ranked_sources = with_running_totals(
        with_range_id(sources, "name"), [], "name", col(RANGE_ID), {"rank": lit(1)}
    )
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    return ranked_sources.select(
        "name.source",
        schedule_array[((col("rank") - 1) % len(schedules)).cast("int")].alias(
            "weights"
        ),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Add each row's training ``positions`` and the word counts ``size``, ``source_size`` and ``target`` (per source).

    ``schedules`` has ``source`` and ``weights`` columns. A total of ``budget`` times the corpus size is allocated to
    sources by mean weight. Each is capped at ``max_epochs`` times its size, with the excess redistributed by weight.
    Documents are never split, so a source misses its target by at most half a document.

    A null source is treated like any other, and a source without a schedule contributes nothing. Null and empty texts
    have size 0 and no positions. Duplicate rows are separate documents, and rows with a hot id are spread across the
    whole training run. The result is independent of partitioning. Empty input yields empty output, and existing
    columns with the output names are overwritten.
    """
    salt_col, size_col, block_key_col, rank_col, plan_col = get_unused_column_names(
        docs, "salt", "size", "place", "rank", "plan"
    )
    docs = with_hot_key_salt(docs, salt_col)
    sort_key = uniform("curriculum", "doc_id", "text", salt_col)
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").alias("name")).alias("source")
    keyed_docs = docs.withColumns(
        {
            size_col: word_count(col("text")),
            rank_col: struct(sort_key.alias("draw"), "doc_id"),
        }
    )
    keyed_docs = keyed_docs.withColumn(
        block_key_col,
        struct(
            source_key,
            assign_block(docs.sparkSession, col(rank_col)["draw"]).alias("block"),
        ),
    )

    blocks = materialize(
        keyed_docs.groupBy(block_key_col)
        .agg(F.sum(size_col).alias("size"))
        .select(block_key_col, f"{block_key_col}.*", "size")
    )
    sources = blocks.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(
        schedules.groupBy(source_key).agg(F.max("weights").alias("weights")),
        "source",
        "left",
    )
    targets = _with_word_targets(
        sources.withColumn("weights", _validate_schedule(col("weights"))),
        budget,
        max_epochs,
    )
    plans = blocks.withColumn(
        "before", exclusive_running_sum("size", ["source"], ["block"])
    ).join(targets, "source")
    plans = plans.select(
        block_key_col,
        struct("before", "source_size", "target", "weights", "demand").alias(plan_col),
    )

    midpoint = (
        col(plan_col)["before"]
        + exclusive_running_sum(size_col, [block_key_col], [rank_col])
        + col(size_col) / 2
    )
    ranked_docs = keyed_docs.join(plans, block_key_col, "left").withColumn(
        rank_col, midpoint
    )
    output_cols = {
        "size": col(size_col),
        "source_size": col(plan_col)["source_size"],
        "target": col(plan_col)["target"],
        "positions": _compute_positions(
            col(rank_col), col(size_col), col(plan_col), max_epochs
        ),
    }
    return ranked_docs.withColumns(output_cols).drop(
        salt_col, size_col, block_key_col, rank_col, plan_col
    )


def build_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    position: str | None = "position",
) -> DataFrame:
    """Return each row once per training position assigned by ``plan_curriculum``, range-sorted by position.

    ``position`` names the output position column; pass None to omit it. Ties are broken by source, then id.
    """
    packed_df = docs.select(struct("*").alias("row"), "doc_id", "text", "source")
    planned_df = plan_curriculum(
        packed_df, schedules, budget=budget, max_epochs=max_epochs
    )
    (tmp_position_col,) = get_unused_column_names(docs, "due")
    mixed_df = _explode_in_training_order(planned_df, ["row.*"], tmp_position_col)
    return (
        mixed_df.withColumn(position, col(tmp_position_col)) if position else mixed_df
    ).drop(tmp_position_col)


def assign_training_steps(planned_df: DataFrame) -> DataFrame:
    """Explode the output of ``plan_curriculum`` and number the rows in ``build_curriculum`` order.

    Each row appears once per scheduled ``position``. ``step`` is its consecutive 0-based index in the range-sorted
    mix. Existing columns with either name are overwritten.
    """
    packed_df = planned_df.select(
        struct("*").alias("row"), "source", "doc_id", "positions"
    )
    mixed_df = _explode_in_training_order(packed_df, ["row", "source", "doc_id"], "due")
    order_cols = spark_partition_id().alias(
        "part"
    ), monotonically_increasing_id().alias("serial")
    materialized_df = materialize(mixed_df.select("row", "due", *order_cols))
    tmp_position_col, row_number_col = get_unused_column_names(
        planned_df, "due", "reached"
    )
    numbered_df = with_running_totals(
        materialized_df, [], "serial", col("part"), {row_number_col: lit(1)}
    )
    unpacked_df = numbered_df.select(
        "row.*", col("due").alias(tmp_position_col), row_number_col
    )
    return unpacked_df.withColumns(
        {"position": col(tmp_position_col), "step": col(row_number_col) - 1}
    ).drop("positions", tmp_position_col, row_number_col)


def _explode_in_training_order(
    planned_df: DataFrame, columns: Sequence[str], position_col: str
) -> DataFrame:
    """Explode ``positions`` into ``position_col`` and range-sort by it. ``columns`` must include the source and id."""
    return planned_df.select(
        *columns, explode("positions").alias(position_col)
    ).orderBy(position_col, "source", "doc_id")


def _validate_schedule(weights: Column) -> Column:
    """Validate a schedule and pad it to at least two weights. No weights means all zero, and one means constant."""
    weights = weights.cast("array<double>")
    is_invalid = exists(
        weights,
        lambda weight: weight.isNull() | ~((weight >= 0) & (weight < float("inf"))),
    )
    return (
        when(
            is_invalid,
            raise_error("Weights must be finite numbers that are not negative"),
        )
        .when(F.size(weights) > 1, weights)
        .otherwise(array_repeat(coalesce(get(weights, 0), lit(0.0)), 2))
    )


def _integrate_schedule(weights: Column) -> Column:
    """Return the cumulative integral at each point of a schedule, using the trapezoidal rule."""
    num_segments = F.size(weights) - 1

    def add_segment(areas: Column, segment: Column) -> Column:
        return array_append(
            areas,
            areas[segment]
            + (weights[segment] + weights[segment + 1]) / 2 / num_segments,
        )

    return aggregate(sequence(lit(0), num_segments - 1), array(lit(0.0)), add_segment)


def _with_word_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until the budget is met or all sources are capped."""
    sources = materialize(
        sources.withColumn("demand", _integrate_schedule(col("weights")))
    )
    weight = element_at("demand", -1)
    max_words = (col("source_size") * max_epochs).cast("double")
    rate, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * rate > max_words
        remaining_words = F.sum("source_size") * budget - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        # Decimal sums are exact, so the rate does not depend on the order of the sources.
        uncapped_weight = F.sum(when(~is_capped, weight.cast("decimal(38,18)"))).cast(
            "double"
        )
        num_capped, next_rate = sources.agg(
            count_if(is_capped), try_divide(remaining_words, uncapped_weight)
        ).first()
        if num_capped <= prev_num_capped or next_rate is None:
            return sources.withColumn("target", least(weight * rate, max_words))
        rate, prev_num_capped = next_rate, num_capped


def _compute_positions(
    midpoint: Column, size: Column, plan: Column, max_epochs: int
) -> Column:
    """Return the training position of a document's midpoint in each epoch where it falls within the source's target."""
    epochs = sequence(lit(0), lit(max_epochs - 1))
    total_area = element_at(plan["demand"], -1)
    offsets = transform(epochs, lambda epoch: epoch * plan["source_size"] + midpoint)
    selected_offsets = F.filter(
        offsets, lambda offset: (size > 0) & (offset < plan["target"])
    )
    areas = transform(
        selected_offsets, lambda offset: offset / plan["target"] * total_area
    )
    return transform(
        areas,
        lambda area: _invert_schedule_integral(area, plan["weights"], plan["demand"]),
    )


def _invert_schedule_integral(
    area: Column, weights: Column, cumulative_areas: Column
) -> Column:
    """Invert a schedule's integral by finding the segment that contains ``area`` and solving its quadratic."""
    num_segments = F.size(weights) - 1

    def solve_segment(segment: Column) -> Column:
        remaining_area = (area - cumulative_areas[segment]) * num_segments
        slope = weights[segment + 1] - weights[segment]
        weight_at_position = sqrt(
            greatest(weights[segment] ** 2 + 2 * slope * remaining_area, lit(0.0))
        )
        return (
            segment + 2 * remaining_area / (weights[segment] + weight_at_position)
        ) / num_segments

    return let(
        F.size(F.filter(cumulative_areas, lambda x: x < area)) - 1, solve_segment
    )
