"""Sales shares and the allocation of central stock to branches.

Each branch is offered its share of every central product, where the share is
the branch's part of non-central sales cost. Shares and per-branch tables are
small (one row per warehouse label or per branch); the totals they need are
one-row aggregates joined back, not windows over a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import settings
from shelfwise.functions import decimal_half_even_ratio, half_even
from shelfwise.operators import locations as loc


def warehouse_sales_share(totals: DataFrame, locations: DataFrame) -> DataFrame:
    """Each non-central label's share of non-central sales cost, to 2 places.

    The total includes labels outside the locations table. The share is the
    exact decimal ratio rounded half to even; null when the total is 0.
    """
    rows = totals.join(loc.central_labels(locations), "warehouse", "left_anti")
    # The total is a scalar subquery over the same rows, planned with the main
    # query so the exchange behind ``rows`` is reused rather than recomputed.
    total = rows.select(F.sum("cogs")).scalar()
    share = decimal_half_even_ratio(F.col("cogs"), total, places=2)
    return rows.select("warehouse", "cogs", share.cast("double").alias("share"))


def branch_share(shares: DataFrame, locations: DataFrame) -> DataFrame:
    """Each branch's share: that of its smallest member label that has sales.

    Not the members' sum. A branch with no such member gets share 0 and a
    null ``share_warehouse``.
    """
    members = loc.branch_members(locations).select("warehouse", "branch_id")
    with_share = members.join(shares.select("warehouse", "share"), "warehouse", "inner")
    first = with_share.groupBy("branch_id").agg(
        F.min(F.struct("warehouse", "share")).alias("_m")
    )
    return F.broadcast(
        loc.branches(locations)
        .join(first, "branch_id", "left")
        .select(
            "branch_id",
            F.col("_m.warehouse").alias("share_warehouse"),
            F.coalesce(F.col("_m.share"), F.lit(0.0)).alias("share"),
        )
    )


def central_quantities(audit: DataFrame) -> DataFrame:
    """Adjusted central quantity per code."""
    return audit.groupBy("code").agg(F.sum("quantity").alias("central_qty"))


def offered(central_qty, share, whole_lot) -> F.Column:
    """Units offered to a branch: whole small lots, else the rounded share.

    ``central_qty * share`` is computed on decimals and rounded half to even.
    """
    exact = central_qty.cast("decimal(24,6)") * share.cast("decimal(6,2)")
    return F.when(central_qty <= whole_lot, central_qty).otherwise(
        F.bround(exact, 0).cast("double")
    )


def central_allocation(
    audit: DataFrame, bshare: DataFrame, whole_lot: int = settings.WHOLE_LOT
) -> DataFrame:
    """Offer of every central code to every branch.

    The branch side is one row per branch (broadcast). Offers to all branches
    may together exceed the central stock; negative stock passes through.
    """
    central = central_quantities(audit)
    return central.crossJoin(bshare.select("branch_id", "share")).select(
        "branch_id",
        "code",
        "central_qty",
        offered(F.col("central_qty"), F.col("share"), F.lit(whole_lot)).alias("allocated"),
    )


def allocation_oversubscription(allocation: DataFrame) -> DataFrame:
    """Central codes whose offers to all branches exceed the central stock."""
    per_code = allocation.groupBy("code").agg(
        F.first("central_qty").alias("central_qty"),
        F.sum("allocated").alias("offered"),
        F.count(F.when(F.col("allocated") > 0, F.lit(1))).cast("int").alias("branches"),
    )
    return per_code.where(F.col("offered") > F.col("central_qty")).select(
        "code", "central_qty", "offered",
        (F.col("offered") - F.col("central_qty")).alias("over"), "branches",
    )


def share_sum_check(shares: DataFrame, bshare: DataFrame, locations: DataFrame) -> DataFrame:
    """How far the rounded warehouse and branch shares are from summing to 1."""
    members = loc.branch_members(locations).select("warehouse").distinct().withColumn("_m", F.lit(True))
    s = shares.join(members, "warehouse", "left")
    share = F.coalesce("share", F.lit(0.0))
    per = s.agg(
        F.count(F.lit(1)).alias("warehouses"),
        half_even(F.sum(share), 2).alias("warehouse_total"),
        half_even(F.coalesce(F.sum(F.when(F.col("_m"), share)), F.lit(0.0)), 2).alias("listed_total"),
    )
    btotal = bshare.select(half_even(F.coalesce(F.sum("share"), F.lit(0.0)), 2)).scalar()
    return per.select("*", btotal.alias("branch_total"))


def share_scenario_sweep(
    audit: DataFrame,
    bshare: DataFrame,
    thresholds: Sequence[int] = (0, 6, 12, 24, 48),
) -> DataFrame:
    """Offers per branch under several whole-lot thresholds.

    Each central (code, branch) row is evaluated for every threshold in one
    pass (an array explode of the fixed threshold list), then summed per
    branch and threshold. Branches without central codes get zero rows.
    """
    central = central_quantities(audit)
    t_arr = F.array(*[F.lit(int(t)) for t in thresholds])
    rows = central.crossJoin(bshare.select("branch_id", "share")).withColumn(
        "threshold", F.explode(t_arr)
    )
    rows = rows.withColumn(
        "_alloc", offered(F.col("central_qty"), F.col("share"), F.col("threshold"))
    )
    agg = rows.groupBy("branch_id", "threshold").agg(
        F.sum("_alloc").alias("offered"),
        F.count(F.when(F.col("_alloc") > 0, F.lit(1))).alias("codes"),
    )
    grid = bshare.select("branch_id").withColumn("threshold", F.explode(t_arr))
    return grid.join(agg, ["branch_id", "threshold"], "left").select(
        "branch_id",
        F.col("threshold").cast("int").alias("threshold"),
        F.coalesce("offered", F.lit(0.0)).alias("offered"),
        F.coalesce("codes", F.lit(0)).cast("long").alias("codes"),
    )


def capped_allocation(needs: DataFrame, central: DataFrame) -> DataFrame:
    """Split each central code among branches by share, capped by need and stock.

    ``needs``: ``branch_id, code, need, weight`` with need > 0. ``central``:
    ``code, central_qty``. For a code with stock q > 0 a branch gets
    ``min(need, L * weight)`` for the largest level L at which the total stays
    within q (water filling); when all needs fit, each gets its need. Branches
    of weight 0 get 0.

    The level is found per code with windows ordered by each branch's
    saturation level ``need / weight``; a code has at most one row per
    branch, so every window partition is small.
    """
    rows = needs.join(central.where(F.col("central_qty") > 0), "code", "inner")
    w_pos = F.col("weight") > 0
    rows = rows.withColumn("_t", F.when(w_pos, F.col("need") / F.col("weight")))
    by_code = Window.partitionBy("code")
    upto = by_code.orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    weighted = rows.where(w_pos)
    weighted = weighted.withColumns(
        {
            "_cum_need": F.sum("need").over(upto),
            "_cum_w": F.sum("weight").over(upto),
            "_tot_w": F.sum("weight").over(by_code),
            "_tot_need": F.sum("need").over(by_code),
        }
    )
    # Total allocated when the level equals this row's saturation level.
    weighted = weighted.withColumn(
        "_f", F.col("_cum_need") + F.col("_t") * (F.col("_tot_w") - F.col("_cum_w"))
    )
    level = weighted.groupBy("code").agg(
        F.max(F.when(F.col("_f") <= F.col("central_qty"), F.struct("_t", "_cum_need", "_cum_w"))).alias("_k"),
        F.first("central_qty").alias("_q"),
        F.first("_tot_w").alias("_tw"),
        F.first("_tot_need").alias("_tn"),
    )
    sat_need = F.coalesce(F.col("_k._cum_need"), F.lit(0.0))
    rest_w = F.col("_tw") - F.coalesce(F.col("_k._cum_w"), F.lit(0.0))
    level = level.select(
        "code",
        F.when(F.col("_tn") <= F.col("_q"), F.lit(None))
        .otherwise((F.col("_q") - sat_need) / rest_w)
        .alias("_level"),
        (F.col("_tn") <= F.col("_q")).alias("_all_fit"),
    )
    out = rows.join(level, "code", "left").select(
        "branch_id",
        "code",
        "need",
        F.when(~w_pos, F.lit(0.0))
        .when(F.col("_all_fit"), F.col("need"))
        .otherwise(F.least(F.col("need"), F.col("_level") * F.col("weight")))
        .alias("qty"),
    )
    return out
