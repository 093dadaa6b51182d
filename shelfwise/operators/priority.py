"""A-D priority of products from their ABC-XYZ class, days of sales, days on hand and margin.

The decision table (first matching rule wins, a comparison with a missing
value is false):

========== ========================= ==============================
class      fast and high margin      slow and low margin
========== ========================= ==============================
AX AY BX   A                         B if doh <= limit, C if above
AZ BY CX   B                         C
BZ CY CZ   B if doh <= limit, C if   D
           above
========== ========================= ==============================

"Fast" is ``dsi <= dsi_limit`` and "slow" ``dsi > dsi_limit``; "high" is
``margin > margin_limit`` and "low" ``margin <= margin_limit``. They are four
separate comparisons, never the negation of each other, so a missing value
matches neither side. Everything else falls back: B for AX, AY, BX when fast
or high margin, otherwise C -- also for unknown classes and unscored codes.
The whole table is one CASE expression evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import settings
from shelfwise.settings import PriorityLimits

TOP = ("AX", "AY", "BX")
MIDDLE = ("AZ", "BY", "CX")
BOTTOM = ("BZ", "CY", "CZ")


def abc_xyz(abc: Column, xyz: Column) -> Column:
    """Two-letter class; null when either letter is missing."""
    return F.concat(abc, xyz)


def classify(
    cls: Column,
    dsi: Column,
    doh: Column,
    margin: Column,
    limits: PriorityLimits = PriorityLimits(),
    dsi_limit: Column | None = None,
    doh_limit: Column | None = None,
    margin_limit: Column | None = None,
) -> Column:
    """``struct(priority, is_fallback)`` for one product."""
    dl = dsi_limit if dsi_limit is not None else F.lit(limits.dsi)
    hl = doh_limit if doh_limit is not None else F.lit(limits.doh)
    ml = margin_limit if margin_limit is not None else F.lit(limits.margin)
    fast, slow = dsi <= dl, dsi > dl
    high, low = margin > ml, margin <= ml
    top, middle, bottom = cls.isin(*TOP), cls.isin(*MIDDLE), cls.isin(*BOTTOM)
    fast_high, slow_low = fast & high, slow & low
    doh_ok, doh_over = doh <= hl, doh > hl

    def r(p: str, fallback: bool = False) -> Column:
        return F.struct(F.lit(p).alias("priority"), F.lit(fallback).alias("is_fallback"))

    return (
        F.when(top & fast_high, r("A"))
        .when(top & slow_low & doh_ok, r("B"))
        .when(top & slow_low & doh_over, r("C"))
        .when(middle & fast_high, r("B"))
        .when(middle & slow_low, r("C"))
        .when(bottom & fast_high & doh_ok, r("B"))
        .when(bottom & fast_high & doh_over, r("C"))
        .when(bottom & slow_low, r("D"))
        .when(top & (fast | high), r("B", True))
        .otherwise(r("C", True))
    )


def fallback_reason(
    cls: Column, abc: Column, xyz: Column, dsi: Column, doh: Column, margin: Column,
    limits: PriorityLimits = PriorityLimits(),
) -> Column:
    """Why a scored product fell back: a missing value the rule needed, or a mixed profile."""
    fast, slow = dsi <= limits.dsi, dsi > limits.dsi
    high, low = margin > limits.margin, margin <= limits.margin
    needs_doh = (cls.isin(*TOP) & slow & low) | (cls.isin(*BOTTOM) & fast & high)
    missing = (
        abc.isNull() | xyz.isNull() | dsi.isNull() | margin.isNull() | (needs_doh & doh.isNull())
    )
    return F.when(missing, F.lit("missing_value")).otherwise(F.lit("mixed"))


def priority_classification(scores: DataFrame, limits: PriorityLimits = PriorityLimits()) -> DataFrame:
    """``code, abc_xyz, priority, is_fallback`` for every scored code."""
    cls = abc_xyz(F.col("abc"), F.col("xyz"))
    p = classify(cls, F.col("dsi"), F.col("doh"), F.col("margin"), limits)
    return scores.select(
        "code", cls.alias("abc_xyz"), p["priority"].alias("priority"),
        p["is_fallback"].alias("is_fallback"),
    )


def priority_threshold_sweep(
    scores: DataFrame,
    dsi_limits=(60.0, 90.0, 120.0),
    doh_limits=(120.0, 180.0, 240.0),
    margin_limits=(50.0, settings.MARGIN_LIMIT, 60.0),
) -> DataFrame:
    """Products per priority under every combination of alternative limits.

    Each scored code is classified once per setting (an explode of the fixed
    settings list, so the work is linear in codes), then counted.
    """
    settings_list = [(d, h, m) for d in dsi_limits for h in doh_limits for m in margin_limits]
    arr = F.array(
        *[
            F.struct(F.lit(float(d)).alias("d"), F.lit(float(h)).alias("h"), F.lit(float(m)).alias("m"))
            for d, h, m in settings_list
        ]
    )
    rows = scores.select("abc", "xyz", "dsi", "doh", "margin", F.explode(arr).alias("_s"))
    cls = abc_xyz(F.col("abc"), F.col("xyz"))
    p = classify(
        cls, F.col("dsi"), F.col("doh"), F.col("margin"),
        dsi_limit=F.col("_s.d"), doh_limit=F.col("_s.h"), margin_limit=F.col("_s.m"),
    )
    rows = rows.select(
        F.col("_s.d").alias("dsi_limit"), F.col("_s.h").alias("doh_limit"),
        F.col("_s.m").alias("margin_limit"), p["priority"].alias("priority"),
        p["is_fallback"].alias("is_fallback"),
    )
    counts = rows.groupBy("dsi_limit", "doh_limit", "margin_limit", "priority").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(F.col("is_fallback"), F.lit(1))).alias("fallback"),
    )
    grid = (
        scores.sparkSession.range(1)
        .select(F.explode(arr).alias("_s"))
        .select(
            F.col("_s.d").alias("dsi_limit"), F.col("_s.h").alias("doh_limit"),
            F.col("_s.m").alias("margin_limit"),
        )
        .withColumn("priority", F.explode(F.array(*[F.lit(c) for c in "ABCD"])))
    )
    return grid.join(counts, ["dsi_limit", "doh_limit", "margin_limit", "priority"], "left").select(
        "dsi_limit", "doh_limit", "margin_limit", "priority",
        F.coalesce("products", F.lit(0)).cast("long").alias("products"),
        F.coalesce("fallback", F.lit(0)).cast("long").alias("fallback"),
    )
