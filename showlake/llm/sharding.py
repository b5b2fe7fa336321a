"""Assign documents to shards by traversing a weighted tree of regions, racks and shards.

At each level, every child is scored with a hash of the document id scaled by the child's weight, and the highest score
is selected, as in the straw buckets of Weil et al., "CRUSH" (2006). A child's score is independent of its siblings, so
when weights change, a document only moves into a subtree that gained weight or out of one that lost weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count, product

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    elt,
    floor,
    length,
    lit,
    log,
    struct,
    xxhash64,
)

from showlake.llm.frames import (
    assign_block,
    get_unused_column_names,
    exclusive_running_sum,
    uniform,
    with_hot_key_salt,
)

LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. It receives documents in proportion to its weight; weight 0 drains it."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A hierarchy of regions, racks and shards. The weight of a rack or region is the sum of its shard weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if (
            len({shard.number for shard in self.shards}) < len(weights)
            or not any(weights)
            or min(weights) < 0
        ):
            raise ValueError(
                "Shards need distinct numbers and weights that are not negative and not all 0"
            )

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> ShardTree:
        """Build a tree of equal-weight shards numbered from 0, with ``racks`` per region and ``shards`` per rack."""
        locations = enumerate(product(range(regions), range(racks), range(shards)))
        return cls(
            tuple(
                Shard(number, f"region-{region}", f"rack-{rack}")
                for number, (region, rack, _) in locations
            )
        )

    def grown(self, weight: float = 1.0) -> ShardTree:
        """Return a copy with one more shard, placed in a new region so that documents only move into that shard."""
        regions = {shard.region for shard in self.shards}
        region = next(
            name for name in map("region-{}".format, count()) if name not in regions
        )
        number = max(shard.number for shard in self.shards) + 1
        return ShardTree((*self.shards, Shard(number, region, "rack-0", weight)))

    def reweighted(self, number: int, weight: float) -> ShardTree:
        """Return a copy with the weight of one shard updated."""
        return ShardTree(
            tuple(
                replace(s, weight=weight) if s.number == number else s
                for s in self.shards
            )
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key. Only the scores along the key's path through the tree are evaluated."""
        return _select_shard(key, [shard for shard in self.shards if shard.weight], ())


def assign_shards(
    docs: DataFrame, tree: ShardTree, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Add ``shard``, determined only by ``doc_id`` and the tree, and ``slot``, a contiguous 0-based index per shard.

    Slots follow ``order_by``, whose first column must split the rows into task-sized blocks, such as files or hours.
    The default order is a hash of the id, which randomizes the documents. Each block is numbered independently and
    offset by the row count of the preceding blocks, so no task has to process a whole shard.

    Rows with a duplicate id, including null, share a shard and get distinct slots, ordered by text hash.
    By default, hot ids are salted across all blocks of their shard. Texts may be null, empty or of any
    length. Empty input yields empty output, and existing ``shard`` or ``slot`` columns are overwritten.
    """
    salt_col, block_key_col, sort_key_col, offset_col = get_unused_column_names(
        docs, "salt", "place", "rank", "before"
    )
    if not order_by:
        docs = with_hot_key_salt(docs, salt_col)
        slot_hash = uniform("slot", "doc_id", salt_col)
        order_by = [assign_block(docs.sparkSession, slot_hash), slot_hash]
    block, *within_block_order = order_by
    keyed_df = docs.withColumns(
        {
            block_key_col: struct(
                tree.shard_of(col("doc_id")).alias("shard"), block.alias("block")
            ),
            sort_key_col: struct(*within_block_order, "doc_id", xxhash64("text")),
        }
    )
    offsets_df = keyed_df.groupBy(block_key_col).count()
    offsets_df = offsets_df.select(
        block_key_col,
        exclusive_running_sum(
            "count", [f"{block_key_col}.shard"], [f"{block_key_col}.block"]
        ).alias(offset_col),
    )
    output_cols = {
        "shard": col(block_key_col)["shard"],
        "slot": col(offset_col)
        + exclusive_running_sum(lit(1), [block_key_col], [sort_key_col]),
    }
    return (
        keyed_df.join(offsets_df, block_key_col, "left")
        .withColumns(output_cols)
        .drop(salt_col, block_key_col, sort_key_col, offset_col)
    )


def get_storage_order(docs: DataFrame) -> list[Column]:
    """Return the table's write order as sort columns for ``assign_shards``, or [] if it is not read from Parquet."""
    try:
        metadata = docs.metadataColumn("_metadata")
        order_by = [
            struct(length(metadata["file_path"]), metadata["file_path"]),
            metadata["row_index"],
        ]
        docs.select(*order_by)
    except AnalysisException:
        return []
    return order_by


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new ``output_dir``, as ``shard=<n>/`` with one slot range per file."""
    repartitioned_df = sharded_df.repartition(
        "shard", floor(col("slot") / rows_per_file)
    )
    writer = repartitioned_df.sortWithinPartitions("shard", "slot").write
    writer.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(
        output_dir
    )


def _select_shard(key: Column, shards: list[Shard], path: tuple) -> Column:
    if len(path) == len(LEVELS):
        return lit(path[-1])
    children: dict[tuple, list[Shard]] = {}
    for shard in shards:
        children.setdefault((*path, getattr(shard, LEVELS[len(path)])), []).append(
            shard
        )
    # Taking the maximum of log(uniform) / weight selects each child with probability proportional to its weight.
    scores = (
        log(uniform(repr(child), key)) / sum(s.weight for s in leaves)
        for child, leaves in children.items()
    )
    indexed_scores = [
        struct(score.alias("draw"), lit(index).alias("child"))
        for index, score in enumerate(scores, start=1)
    ]
    branches = (
        _select_shard(key, leaves, child).cast("string")
        for child, leaves in children.items()
    )
    return elt(array_max(array(*indexed_scores))["child"], *branches).cast("int")
