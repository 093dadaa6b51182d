"""What central ships, what the chain must buy, and orders that fill branches to capacity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise import settings
from shelfwise.functions import money, safe_divide
from shelfwise.operators.running import with_total_before

Stage = Callable[[DataFrame], DataFrame]


def shipping_list(validated: DataFrame, central: DataFrame, stage: Stage) -> DataFrame:
    """What central ships for each accepted request: first come, first served, never beyond its stock.

    ``validated`` are the checked current requests, ``central`` has ``code,
    central_qty``. A request may be shipped in part. Requests for one popular
    product are added up over several tasks.
    """
    accepted = validated.where((F.col("status") == "ok") & (F.col("requested_qty") > 0)).select(
        "branch_id", "code", "request_id", "requested_qty", "entered_at"
    )
    queued = with_total_before(accepted, ["code"], [F.col("entered_at"), F.col("request_id")], "requested_qty", "_before", stage)
    stock = F.coalesce("central_qty", F.lit(0.0))
    shipped = F.least("requested_qty", F.greatest(stock - F.col("_before"), F.lit(0.0)))
    return queued.join(central, "code", "left").select(
        "branch_id", "code", "request_id", "requested_qty", stock.alias("central_qty"),
        shipped.alias("shipped_qty"), (F.col("requested_qty") - shipped).alias("short_qty"),
    )


def purchase_plan(listed: DataFrame, avg_sales: DataFrame, central: DataFrame, boxes: DataFrame) -> DataFrame:
    """Codes on the forms whose stock everywhere doesn't cover an average month of sales.

    ``listed`` are the branch stock identities with a form line. ``buy_qty`` is
    the shortage in whole boxes, or as it is without a usable box size.
    """
    stock = listed.groupBy("code").agg(F.sum("stock_qty").alias("branch_qty"))
    demand = avg_sales.groupBy("code").agg(F.sum("avg_sales").alias("_demand"))
    none = F.lit(0.0)
    short = F.col("demand") - F.col("branch_qty") - F.col("central_qty")
    box = F.col("box_qty")
    return (
        stock.join(demand, "code", "left").join(central.withColumnRenamed("central_qty", "_central"), "code", "left")
        .join(boxes.select("code", "box_qty"), "code", "left")
        .select("code", F.coalesce("_demand", none).alias("demand"), "branch_qty", F.coalesce("_central", none).alias("central_qty"), "box_qty")
        .withColumn("short_qty", short).where(F.col("short_qty") > 0)
        .select(
            "code", "demand", "branch_qty", "central_qty", "short_qty", "box_qty",
            F.when(box > 0, F.ceil(F.col("short_qty") / box) * box).otherwise(F.col("short_qty")).alias("buy_qty"),
        )
    )


def top_up_orders(numbered: DataFrame, rule: DataFrame, stage: Stage, factor: str = settings.CAPACITY_FACTOR) -> DataFrame:
    """Orders that raise each branch's stock value to its capacity, most important lines first.

    ``numbered`` are the form lines with ``line_no``, ``rule`` has each branch's
    ``min_value``. Every code is ordered once, at its first line, for all that
    is available; the first line that doesn't fit gets the whole boxes that do,
    and the branch's later lines get nothing. ``stock_value`` is the branch's
    value at one average unit cost, with the orders up to and including the line.
    """
    branch = numbered.groupBy("branch_id").agg(
        safe_divide(F.sum("stock_cost").cast("double"), F.sum("stock_qty")).alias("_unit"), F.sum("stock_qty").alias("_stock")
    )
    limit = money(F.round(F.col("min_value") * F.lit(factor).cast("decimal(6,2)"), 2)).cast("double")
    branch = F.broadcast(branch.join(rule.select("branch_id", limit.alias("_limit")), "branch_id", "left"))
    first = numbered.groupBy("branch_id", "code").agg(F.min("line_no").alias("_first"))
    lines = numbered.select("branch_id", "line_no", "code", "priority", "available_qty", "box_qty").join(first, ["branch_id", "code"])
    can_order = (F.col("available_qty") > 0) & (F.col("line_no") == F.col("_first"))
    lines = with_total_before(
        lines.withColumn("_wanted", F.when(can_order, F.col("available_qty")).otherwise(0.0)),
        ["branch_id"], [F.col("line_no")], "_wanted", "_before", stage,
    ).join(branch, "branch_id")

    value = lambda ordered: F.col("_unit") * (F.col("_stock") + ordered)
    stops = (F.col("_wanted") > 0) & ~F.coalesce((F.col("_unit") > 0) & (value(F.col("_before") + F.col("_wanted")) <= F.col("_limit")), F.lit(False))
    room = F.floor((F.col("_limit") / F.col("_unit") - F.col("_stock") - F.col("_before")) / F.col("box_qty"))
    # The division may be off by one box; the value itself decides.
    fitting = [F.when(value(F.col("_before") + (room + step) * F.col("box_qty")) <= F.col("_limit"), room + step) for step in (1, 0, -1)]
    boxes = F.when(F.col("_unit") > 0, F.greatest(F.coalesce(*fitting, F.lit(0)), F.lit(0))).otherwise(0)
    # Each branch's first line that doesn't fit; what stands after it is not ordered.
    end = F.broadcast(
        lines.where(stops).groupBy("branch_id").agg(
            F.min(F.struct("line_no", "_before", F.coalesce(boxes * F.col("box_qty"), F.lit(0.0)).alias("part"))).alias("_end")
        )
    )
    at = F.col("line_no") - F.col("_end.line_no")
    order = F.when(at > 0, 0.0).when(at == 0, F.col("_end.part")).otherwise(F.col("_wanted"))
    ordered = F.when(at >= 0, F.col("_end._before") + F.col("_end.part")).otherwise(F.col("_before") + F.col("_wanted"))
    return lines.join(end, "branch_id", "left").select(
        "branch_id", "line_no", "code", "priority", "available_qty", order.alias("order_qty"), value(ordered).alias("stock_value")
    )
