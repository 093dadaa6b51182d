"""Find the links among rows that meet in lists, without comparing all pairs of a list.

Wave one compares every row with one pivot and groups what links. Wave two
compares, in lists where several groups meet, the rows of different groups.
Links inside a group cannot change it, so none that matters is lost, and a list
of copies costs one comparison a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.plans.storage import Stager as Stage

BLOCK = 256


def link_groups(
    lists: DataFrame,
    compare: Callable[[DataFrame], DataFrame],
    confirm: Callable[[DataFrame], DataFrame],
    stage: Stage,
) -> DataFrame:
    """``node, component`` of every linked row.

    ``lists`` has ``id, key, weight``, with at least two ids per key; the row of
    most weight is a list's pivot. ``confirm`` takes pairs ``a, b`` and returns
    those that link. ``compare`` takes the lists where several groups meet, as
    ``key, id, part`` (the row's group) with the list's largest group ``main``,
    its rows ``most`` and all rows ``total``, and returns enough links between
    groups to connect all that are linked.
    """
    pivots = lists.groupBy("key").agg(F.max(F.struct("weight", "id")).alias("pivot"))
    first = lists.join(pivots, "key").where("id <> pivot.id").groupBy("id").agg(F.max("pivot").alias("pivot"))
    stars = stage(confirm(first.select(F.col("pivot.id").alias("a"), F.col("id").alias("b"))))
    groups = connected_components(stars, stage)
    placed = stage(
        lists.join(groups, F.col("id") == F.col("node"), "left").select("key", "id", F.coalesce("component", "id").alias("part"))
    )
    several = (
        placed.groupBy("key", "part").count().groupBy("key")
        .agg(F.max(F.struct("count", "part")).alias("m"), F.sum("count").alias("total"), F.count("*").alias("parts"))
        .where("parts > 1").select("key", F.col("m.part").alias("main"), F.col("m.count").alias("most"), "total")
    )
    return connected_components(stage(stars.unionByName(compare(placed.join(several, "key")))), stage)


def meet_in_blocks(
    rows: DataFrame, columns: list[str], find: Callable[[pa.Table], pa.RecordBatch], at_once: int = BLOCK
) -> DataFrame:
    """The links ``a, b`` that ``find`` gives for the rows of each list, of which no task gets all if it is long.

    A long list is cut into blocks of about ``BLOCK`` rows, and each two blocks meet in a group of
    their own. Blocks of the list's main part do not meet each other. ``find`` gets whole groups, at
    least ``at_once`` rows together, with ``key, low, high`` (the group), ``own`` (the row's block), ``id``,
    ``part`` and ``columns``; rows of one block are to be compared only where ``low`` equals ``high``.
    """
    short = F.col("total") <= BLOCK
    blocks = lambda n: F.greatest(F.ceil(n / BLOCK), F.lit(1))
    outer = F.when(short, 1).otherwise(blocks(F.col("total") - F.col("most")))
    hashed = F.xxhash64("id")
    placed = (
        rows.withColumn("outer", outer).withColumn("inner", blocks(F.col("most")))
        .withColumn("outside", short | (F.col("part") != F.col("main")))
        .withColumn("own", F.when(F.col("outside"), F.pmod(hashed, "outer")).otherwise(F.col("outer") + F.pmod(hashed, "inner")))
        .withColumn("met", F.when(short, 1).when(F.col("outside"), F.col("outer") + F.col("inner")).otherwise(F.col("outer")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("met") - 1)))
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
        .select("key", "low", "high", "own", "id", "part", *columns)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = (pa.concat_tables([held, new]) if held else new).combine_chunks()
            start = 0
            for end in group_ends(held)[:-1]:
                if end - start >= at_once:
                    yield find(held.slice(start, end - start))
                    start = end
            held = held.slice(start)
        if held:
            yield find(held)

    grouped = placed.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return grouped.mapInArrow(run, "a long, b long")


def group_ends(rows: pa.Table) -> list[int]:
    """Where each group of sorted rows ends."""
    group = np.stack([rows.column(c).to_numpy() for c in ("key", "low", "high")])
    return [*(np.nonzero((group[:, 1:] != group[:, :-1]).any(axis=0))[0] + 1).tolist(), len(rows)]
