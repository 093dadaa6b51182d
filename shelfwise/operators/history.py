"""What month-end stock values and sales imply about deliveries and empty shelves.

Both jobs first reduce history and sales to one row per place, product and
month, and then keep a product's months together as one array: its length is
the number of months in the history, however many lines a product has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import money
from shelfwise.operators import locations as loc
from shelfwise.operators.sales import normalized_sales

# Losses below this many units are rounding noise.
LEAST_LOSS = 0.001


def month_number(date: Column | str) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), F.pmod(number, F.lit(12)).cast("int") + 1, F.lit(1))


def _span(history: DataFrame) -> tuple[Column, Column]:
    """The first and the last month of the history."""
    span = history.select(*[f(month_number("month_start")) for f in (F.min, F.max)]).first()
    return tuple(F.lit(m).cast("int") for m in span)


def _once(value: Column | str) -> Column:
    """A value that later steps read instead of working it out again, for each month and wherever they name it."""
    return F.explode(F.array(value))


def _series(monthly: DataFrame, values: list[str], first: Column, last: Column) -> DataFrame:
    """``_m`` per place and product: all months from first to last, each with the values of its row (0 for none).

    ``first`` may use ``_earliest``, the product's first month.
    """
    keys = monthly.columns[:2]
    months = monthly.groupBy(*keys).agg(F.collect_list(F.struct("_month", F.struct(*values))).alias("_rows"), F.min("_month").alias("_earliest"))
    months = months.select(*keys, "_earliest", _once(F.map_from_entries("_rows")).alias("_rows"))
    none = F.struct(*[F.lit(0).cast("decimal(28,2)" if v == "_stock" or v == "_sold" else "double").alias(v) for v in values])
    return months.select(*keys, _once(F.transform(F.sequence(first, last), lambda m: F.coalesce(F.try_element_at("_rows", m), none))).alias("_m"))


def stock_age(history: DataFrame, sale_records: DataFrame) -> DataFrame:
    """How long each warehouse's stock of a barcode has been there.

    ``history`` are the ingested month-end values. A month's deliveries are what
    its stock grew by plus what was sold, at least 0. Older goods sell first, so
    today's stock is made up of the latest deliveries; the first month takes
    what they don't cover.
    """
    first, last = _span(history)
    stock = history.where("sku is not null").select(
        "warehouse", "sku", month_number("month_start").alias("_month"), F.col("cogs").alias("_stock"), F.lit(None).cast("decimal(18,2)").alias("_sold")
    )
    sold = normalized_sales(sale_records, ("sale_date", "warehouse", "sku", "cogs")).where("sku is not null").select(
        "warehouse", "sku", month_number("sale_date").alias("_month"), F.lit(None).cast("decimal(18,2)").alias("_stock"), F.col("cogs").alias("_sold")
    ).where(F.col("_month").between(first, last))
    zero = F.lit(0).cast("decimal(28,2)")
    monthly = stock.unionByName(sold).groupBy("warehouse", "sku", "_month").agg(
        *[F.coalesce(F.sum(c), zero).cast("decimal(28,2)").alias(c) for c in ("_stock", "_sold")]
    )
    # Only what is in stock in the last month can have an age.
    months = _series(monthly, ["_stock", "_sold"], first, last).withColumn("_now", F.element_at("_m", -1)["_stock"]).where(F.col("_now") > 0)
    before = lambda i: F.when(i > 0, F.get("_m", i - 1)["_stock"]).otherwise(zero)
    delivered = F.transform("_m", lambda m, i: F.greatest(m["_stock"] - before(i) + m["_sold"], zero).cast("decimal(38,2)"))
    rest = F.col("_now").cast("decimal(38,2)")
    # Latest month first: each takes what is still uncovered, up to what it delivered; the first month takes the rest.
    taken = F.aggregate(
        F.reverse(F.transform(delivered, lambda d, i: F.struct(d.alias("of"), i.alias("at")))),
        F.struct(rest.alias("left"), F.lit(0).cast("decimal(38,2)").alias("days"), F.lit(0).alias("oldest")),
        lambda s, d: _take(s, d, first, last),
    )
    aged = months.select("warehouse", "sku", "_now", taken.alias("_t"))
    return aged.select(
        "warehouse", "sku", money("_now").alias("stock_value"), F.col("_t.oldest").cast("int").alias("oldest_days"),
        (F.col("_t.days").cast("double") / F.col("_now").cast("double")).alias("avg_days"),
    )


def _take(state: Column, delivery: Column, first: Column, last: Column) -> Column:
    part = F.when(delivery["at"] == 0, state["left"]).otherwise(F.least(state["left"], delivery["of"])).cast("decimal(38,2)")
    age = F.date_diff(month_start(last), month_start(first + delivery["at"]))
    return F.struct(
        (state["left"] - part).cast("decimal(38,2)").alias("left"),
        (state["days"] + part * age).cast("decimal(38,2)").alias("days"),
        F.when(part > 0, F.greatest(state["oldest"], age)).otherwise(state["oldest"]).alias("oldest"),
    )


def lost_sales(history: DataFrame, sale_records: DataFrame, locations: DataFrame) -> DataFrame:
    """Units each branch failed to sell in the months in which it had run out of a barcode.

    A month is empty when neither its end nor the month before's shows any stock
    value; the others say what the product usually sells.
    """
    first, last = _span(history)
    members = loc.branch_members(locations).select("warehouse", "branch_id")
    held = history.where("sku is not null").join(members, "warehouse").select(
        "branch_id", "sku", month_number("month_start").alias("_month"), F.col("cogs").cast("double").alias("_value"), F.lit(None).cast("double").alias("_units")
    )
    sold = normalized_sales(sale_records, ("sale_date", "warehouse", "sku", "quantity")).where("sku is not null").join(members, "warehouse").select(
        "branch_id", "sku", month_number("sale_date").alias("_month"), F.lit(None).cast("double").alias("_value"), F.col("quantity").alias("_units")
    ).where(F.col("_month").between(first, last))
    monthly = held.unionByName(sold).groupBy("branch_id", "sku", "_month").agg(
        *[F.coalesce(F.round(F.sum(c), 6), F.lit(0.0)).alias(c) for c in ("_value", "_units")]
    )
    months = _series(monthly, ["_value", "_units"], F.col("_earliest"), last)
    empty = F.transform("_m", lambda m, i: (i > 0) & (m["_value"] <= 0) & (F.get("_m", i - 1)["_value"] <= 0))
    marks = F.transform(F.arrays_zip(F.col("_m").alias("m"), empty.alias("e")), lambda z: F.struct(z["m"]["_units"].alias("units"), z["e"].alias("empty")))
    marked = months.select("branch_id", "sku", _once(marks).alias("_m"))
    full = F.filter("_m", lambda m: ~m["empty"])
    add = lambda items, of: F.aggregate(items, F.lit(0.0), lambda s, m: s + of(m))
    usual = marked.select("*", _once(add(full, lambda m: m["units"]) / F.size(full)).alias("usual_qty"))
    loss = lambda m: F.when(m["empty"] & (F.col("usual_qty") - m["units"] >= LEAST_LOSS), F.col("usual_qty") - m["units"]).otherwise(0.0)
    return (
        usual.select("*", _once(add(F.col("_m"), loss)).alias("lost_qty")).where(F.col("lost_qty") > 0)
        .select("branch_id", "sku", F.size(F.filter("_m", lambda m: m["empty"])).alias("empty_months"), "usual_qty", "lost_qty")
    )
