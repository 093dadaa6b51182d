"""Dense row numbers within groups, without sorting a whole group in one task.

``row_number()`` over ``partitionBy(group)`` sorts each group inside a single
task, so a branch with a third of the form lines is one huge task. Here the
rows are range-partitioned on (group, order) and sorted within partitions, so
a large group spreads over many tasks in order. Each row gets its partition
index and an increasing id within the partition; the table is checkpointed so
those values are fixed. A small table of rows per (partition, group) gives,
by a prefix sum over partitions, how many rows of the group come before each
partition, and the number is that offset plus the row's place in its
partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within_groups(
    df: DataFrame,
    group_col: str,
    order: Sequence[Column],
    out_col: str,
    partitions: int | None = None,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Adds ``out_col`` = 1, 2, 3 ... within each ``group_col`` in ``order``.

    ``order`` must be a total order within a group (no ties). ``stage``
    materialises the partitioned rows (default: a reliable checkpoint in the
    session's checkpoint folder).
    """
    key = [F.col(group_col), *order]
    stage = stage or (lambda d: d.checkpoint())
    staged = stage(
        (df.repartitionByRange(partitions, *key) if partitions else df.repartitionByRange(*key))
        .sortWithinPartitions(*key)
        .withColumns({"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
    )
    counts = staged.groupBy("_part", group_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")
    )
    before = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_part").alias("_o_part"),
        F.col(group_col).alias("_o_group"),
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    # Null-safe on the group so a null group is numbered like any other.
    cond = (staged["_part"] == offsets["_o_part"]) & staged[group_col].eqNullSafe(offsets["_o_group"])
    numbered = staged.join(offsets, cond, "inner")
    return numbered.withColumn(
        out_col, (F.col("_before") + (F.col("_id") - F.col("_first")) + F.lit(1)).cast("int")
    ).drop("_part", "_id", "_first", "_before", "_o_part", "_o_group")
