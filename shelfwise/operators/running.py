"""Running totals within groups, without one task having to see a whole group.

A window over a group adds it up in a single task, which a popular product or
the whole product range would fill. Here rows are range-partitioned on (group,
order), so a large group lies over many tasks in order. Each task adds up its
own part, and a small table with one row per task and group carries the totals
of the parts before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_total_before(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    value: str,
    name: str,
    stage: Callable[[DataFrame], DataFrame],
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of the group that come before in ``order``.

    ``order`` must be total within a group. Without ``groups`` all rows are one
    group. Null values count as 0. ``stage`` writes a table and returns it,
    which fixes what part a row belongs to.
    """
    key = [*map(F.col, groups), *order]
    value_type = dict(rows.dtypes)[value]
    parts = stage(
        (rows.repartitionByRange(partitions, *key) if partitions else rows.repartitionByRange(*key))
        .withColumn("_part", F.spark_partition_id())
    )
    before = (Window.unboundedPreceding, -1)
    amount = F.coalesce(F.sum(value), F.lit(0).cast(value_type))
    carried = parts.groupBy("_part", *groups).agg(amount.alias("_sum")).select(
        F.col("_part").alias("_c_part"), *[F.col(g).alias(f"_c_{g}") for g in groups],
        F.sum("_sum").over(Window.partitionBy(*groups).orderBy("_part").rowsBetween(*before)).alias("_carried"),
    )
    own = F.sum(value).over(Window.partitionBy("_part", *groups).orderBy(*order).rowsBetween(*before))
    same = F.col("_part") == F.col("_c_part")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_c_{g}"))
    joined = parts.withColumn("_own", own).join(carried, same)
    zero = F.lit(0).cast(value_type)
    return joined.withColumn(name, F.coalesce("_own", zero) + F.coalesce("_carried", zero)).select(*rows.columns, name)
