"""Connected components of a graph given as a table of links.

Each pass moves every node to its neighbour of lowest priority (or leaves it,
if its own is lower) and rewrites the links between the nodes that remain.
Priorities are hashes that change from pass to pass, so a constant share of the
nodes goes in each pass whatever the shape of the graph: a chain of n nodes
takes about log(n) passes, a star or a clique one or two. The link table
shrinks accordingly and no component is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node, component`` for every node of ``links`` (its first two columns).

    The component is the smallest node in it. Links with a null end are
    ignored; repeats, both directions and self-links are fine. ``stage`` writes
    a frame and returns the written table, which cuts the lineage per pass.
    """
    a, b = links.columns[:2]
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    lone = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("parent"))
    edges = stage(links.where("a <> b").distinct())
    moves: list[DataFrame] = []
    while edges.limit(1).count():
        key = lambda c, n=len(moves): F.struct(F.xxhash64(F.lit(n), c).alias("p"), F.col(c).alias("v"))
        best = (
            edges.union(edges.select("b", "a"))
            .groupBy("a")
            .agg(F.min(key("b")).alias("m"))
            .select(F.col("a").alias("node"), F.least(key("a"), "m")["v"].alias("parent"))
        )
        moves.append(stage(best))
        left = moves[-1].select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        right = moves[-1].select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        edges = stage(
            edges.join(left, "a").join(right, "b").where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct()
        )
    if not moves:
        return lone.distinct().select("node", F.col("parent").alias("component"))
    roots = moves[-1]
    for earlier in reversed(moves[:-1]):
        later = roots.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        roots = earlier.join(later, "parent", "left").select("node", F.coalesce("root", "parent").alias("parent"))
    roots = stage(roots)
    names = roots.groupBy("parent").agg(F.min("node").alias("component"))
    named = roots.join(names, "parent").select("node", "component")
    alone = lone.distinct().join(named, "node", "left_anti").select("node", F.col("parent").alias("component"))
    return named.unionByName(alone)
