"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each pass merges
every node into the neighbour with the minimum hash, which removes a constant fraction of the nodes. The number
of passes is therefore logarithmic even for one long chain, and every pass works on a smaller graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from showlake.operators.skew import skew_join
from showlake.scratch import materialize

# After one pass a hub has its neighbourhood's minimum hash, so reusing the seed lets the next pass contract the whole star.
_PASSES_PER_SEED = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` and its ``component``, given undirected edges as two id columns.

    A component is labelled with one of its node ids, not necessarily the minimum. Self-loops are ignored.
    """
    edges = _normalize_edges(edges.toDF("low", "high"))
    leaders_by_pass: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = _choose_leaders(edges, seed=len(leaders_by_pass) // _PASSES_PER_SEED)
        # Keep the original endpoint: otherwise a hub's edges become identical rows, which salting can't distribute.
        low_relabelled = relabel(
            edges.withColumn("old_low", col("low")), "low", leaders
        )
        edges = _normalize_edges(relabel(low_relabelled, "high", leaders))
        leaders_by_pass.append(leaders)

    labels = (
        leaders_by_pass.pop() if leaders_by_pass else edges.toDF("node", "component")
    )
    for leaders in reversed(leaders_by_pass):
        labels = materialize(relabel(leaders, "component", labels))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their ``component`` in ``labels``. Unmatched ids are unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    labelled = skew_join(df, lookup, [column], "left")
    return labelled.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("low", "high").alias("low"), greatest("low", "high").alias("high")
    )
    return materialize(ordered.filter(col("low") < col("high")).distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's leader: the node with the minimum seeded hash among itself and its neighbours."""
    low_hash, high_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("low", "high")
    )
    min_hash_endpoint = when(low_hash <= high_hash, col("low")).otherwise(col("high"))
    endpoints = edges.withColumn("node", explode(array("low", "high")))
    return materialize(
        endpoints.groupBy("node").agg(
            min_by(min_hash_endpoint, least(low_hash, high_hash)).alias("component")
        )
    )
