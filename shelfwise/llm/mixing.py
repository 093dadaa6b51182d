"""Mix sources to target weights with capped repetition.

The mix has a total size and every source a weight. A source may be repeated at
most ``max_epochs`` times; what a clamped source cannot take goes to the others
by weight, which may clamp more of them, until no target is above its limit
(water-filling). Since sources clamp in the order of limit over weight, running
sums in that order show where the redistribution ends.

A target of e.g. 1.4 epochs takes every document once and 40% of the source's
size again: the documents that come first in a seeded order, up to the one that
brings the sum nearest to the target. The order is cut into buckets whose sums
are added up first, so a source of any size is spread over many tasks.

Null texts have size 0. A null source is a source of its own. Empty tables give
empty results. Columns of the input named like an added column are replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.text import word_count

ROWS_PER_BUCKET = 5_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source``, ``source_size``.

    Weights are dealt in turn to the sources in code point order, null last.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fills = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, after = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    level = (F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    return (
        sizes.withColumn("_weight", F.element_at(F.lit([float(w) for w in weights]), turn.cast("int") + 1))
        .withColumn("_limit", F.col("source_size") * float(max_epochs))
        .withColumn("_total", F.sum("source_size").over(everything) * float(total_share))
        .withColumn("_level", level)
        # Sources clamp up to the first one that the level does not fill; from there on the level holds.
        .withColumn("_held", F.max(F.when(F.col("_level") * F.col("_weight") < F.col("_limit"), F.col("_level"))).over(everything))
        .withColumn("target", F.least("_limit", F.coalesce(F.col("_held") * F.col("_weight"), F.col("_limit"))))
        .drop("_weight", "_limit", "_total", "_level", "_held")
    )


def seeded_order(seed: int) -> Column:
    """A fixed pseudo-random number from 0 to 1 for each document."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / float(2**53)


def mix_sources(
    docs: DataFrame,
    stage: Callable[[DataFrame], DataFrame],
    weights: tuple[float, ...] = (5, 2, 1),
    total_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``size`` (words), the source's ``source_size`` and ``target``, and ``copies``:
    how many times the mix takes the document.
    """
    sized = docs.withColumns({"size": word_count("text"), "_order": seeded_order(seed)})
    sizes = stage(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows")))
    plan = stage(source_targets(sizes, weights, total_share, max_epochs))
    rows = (
        sized.withColumn("_source", F.col("source"))
        .join(plan.withColumnRenamed("source", "_name"), F.col("_source").eqNullSafe(F.col("_name")))
        .withColumn("_bucket", F.floor(F.col("_order") * F.ceil(F.col("_rows") / ROWS_PER_BUCKET)))
    )
    buckets = Window.partitionBy("_name").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(
        rows.groupBy("_name", "_bucket").agg(F.sum("size").alias("_sum"))
        .select("_name", "_bucket", F.coalesce(F.sum("_sum").over(buckets), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("_name", "_bucket").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    placed = rows.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    again = F.col("target") - epochs * F.col("source_size")
    middle = F.col("_start") + F.col("_before") + F.col("size") / 2
    s = starts.select(F.col("_name").alias("_n"), F.col("_bucket").alias("_b"), "_start")
    return (
        placed.join(s, F.col("_name").eqNullSafe(F.col("_n")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("copies", (epochs + (middle <= again).cast("int")).cast("int"))
        .select(*[c for c in docs.columns if c not in ("size", "source_size", "target", "copies")],
                "size", "source_size", "target", "copies")
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Each document as often as its ``copies`` say."""
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("copies")))).where("_copy < copies").drop("_copy")
