"""Reports on what changed in stored tables."""

from pyspark.sql.functions import col, floor, nullifzero
from showlake.tables.keyed import diff_snapshots
from tests.support.compare import assert_same_rows


def test_snapshot_diff_returns_only_replaced_and_added_rows(spark, house):
    df = spark.range(1_000).withColumn("group", nullifzero(floor(col("id") / 2)))
    table = (
        house.silver.table("items")
        .overwrite(df.union(df.filter("id = 1")))
        .delete(spark.range(5, 6))
    )
    base_snapshot = table.current()
    assert all(
        diff_df.isEmpty() for diff_df in diff_snapshots(base_snapshot, table.current())
    )

    table.append(df.filter("id in (4, 8)"))
    table.delete(df.filter("id in (0, 4)").select("group"))
    table.replace(spark.range(1, 3), df.filter("id = 2"))
    replaced_df, added_df = diff_snapshots(base_snapshot, table.current())
    assert_same_rows(replaced_df, [(0, None), (1, None), (1, None), (2, 1), (4, 2)])
    assert_same_rows(added_df, [(2, 1), (8, 4)])

    table.overwrite(df.filter("id < 10"))
    assert [
        diff_df.count() for diff_df in diff_snapshots(base_snapshot, table.current())
    ] == [1_000, 10]
