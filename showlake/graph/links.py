"""Helpers for iterative message passing over a fixed set of edges."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from showlake.operators.skew import SALT, Salting, can_broadcast, skew_join
from showlake.scratch import cached, materialize

Step = Callable[[DataFrame], DataFrame]


def get_multi_show_credits(credits: DataFrame) -> DataFrame:
    """Return the credits of people in multiple shows, with their ``show_count``. Only these can link two shows."""
    show_counts = credits.groupBy("person_id").agg(count("*").alias("show_count"))
    return materialize(
        skew_join(credits, show_counts.filter(col("show_count") > 1), ["person_id"])
    )


@contextmanager
def link_follower(links: DataFrame, source: Sequence[str]) -> Iterator[Step]:
    """Yield a function that joins source nodes (one row each) to their outgoing edges.

    An edge table too large to broadcast is salted, partitioned, sorted and cached once, so each call shuffles only
    the node rows. ``links`` should be materialized, because lost partitions are recomputed from it.
    """
    if can_broadcast(links):
        yield lambda nodes: nodes.join(links, list(source))
        return
    salting = Salting.measure(links, source)
    join_keys = salting.slice_keys
    with cached(
        salting.scatter(links).repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as salted_edges:
        yield lambda nodes: salted_edges.join(salting.replicate(nodes), join_keys).drop(
            SALT
        )


def iterate(
    state: DataFrame, step: Step, iterations: int, store_every: int
) -> DataFrame:
    """Apply ``step`` repeatedly, materializing the state periodically to truncate lineage and limit recovery cost."""
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % store_every == 0 or iteration == iterations:
            state = materialize(state)
    return state
