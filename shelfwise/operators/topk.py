"""Distributed top-k per group.

A plain ``row_number`` window over the group key sorts each whole group in one
task, so a group holding a third of the rows becomes one huge task. Here each
group is first cut into ``salt`` slices by a hash of the row key, the top k of
each slice is kept, and the final ranking runs over at most ``k * salt``
candidates per group. The result is the exact top k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_cols: Sequence[str],
    salt: int = 16,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order).

    ``salt_cols`` identify a row within its group; ``order`` must break all
    ties so the ranking is deterministic.
    """
    slice_col = "_topk_slice"
    sliced = df.withColumn(slice_col, F.pmod(F.xxhash64(*salt_cols), F.lit(salt)))
    w_slice = Window.partitionBy(*group_cols, slice_col).orderBy(*order)
    candidates = (
        sliced.withColumn(rank_col, F.row_number().over(w_slice))
        .where(F.col(rank_col) <= k)
        .drop(rank_col, slice_col)
    )
    w_group = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(w_group)).where(
        F.col(rank_col) <= k
    )
