"""Product scores from the chain's own sales and stock.

``abc`` ranks products by the cost value they sold: A for those that make up
the first 80% of it, B up to 95%, C for the rest. ``xyz`` says how steady a
product sells from month to month, and ``dsi`` how many days its stock lasts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import money, sum_or_zero
from shelfwise.operators.running import with_total_before

ABC_PERCENT = (("A", 80), ("B", 95))
XYZ_VARIATION = (("X", 0.5), ("Y", 1.0))
DAYS_PER_MONTH = 30.0


def code_sales(sales: DataFrame) -> DataFrame:
    """Per code: value sold, and the sum and the sum of squares of its monthly units.

    ``sales`` are ingested sales lines. ``months`` counts from the code's first
    month with lines to the latest month of all sales, so months without sales
    count too.
    """
    month = (F.col("year") * 12 + F.col("month")).alias("_month")
    monthly = sales.groupBy("code", month).agg(
        sum_or_zero("quantity").cast("double").alias("_units"), sum_or_zero("cogs").alias("_value")
    )
    latest = sales.select(F.max(F.col("year") * 12 + F.col("month"))).scalar()
    return monthly.groupBy("code").agg(
        money(F.sum("_value")).alias("value"),
        (latest - F.min("_month") + 1).alias("months"),
        F.sum("_units").alias("units"),
        F.sum(F.col("_units") * F.col("_units")).alias("squares"),
    )


def abc_by_value(codes: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``code, abc`` of every code with a positive ``value``, ranked by value and then by code."""
    sold = codes.where(F.col("value") > 0).select("code", "value")
    ranked = with_total_before(sold, [], [F.desc("value"), F.asc("code")], "value", "_before", stage)
    total = sold.select(F.sum("value")).scalar()
    label = F.lit("C")
    for name, percent in reversed(ABC_PERCENT):
        label = F.when(F.col("_before") * 100 < total * percent, name).otherwise(label)
    return ranked.select("code", label.alias("abc"))


def product_scores(sales: DataFrame, report: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row of scores per sold code; ``report`` are the ingested stock lines, ``stage`` writes a table."""
    codes = stage(code_sales(sales))
    stock = report.groupBy("code").agg(sum_or_zero("quantity").cast("double").alias("_stock"))
    sells = F.col("units") > 0
    average = F.col("units") / F.col("months")
    # n * sum(x^2) - sum(x)^2 is exact for whole units, so values on a limit fall on its right side.
    spread = F.sqrt(F.greatest(F.col("months") * F.col("squares") - F.col("units") * F.col("units"), F.lit(0.0)))
    xyz = F.lit("Z")
    for name, most in reversed(XYZ_VARIATION):
        xyz = F.when(F.col("cv") <= most, name).otherwise(xyz)
    return (
        codes.join(abc_by_value(codes, stage), "code", "left").join(stock, "code", "left")
        .withColumn("cv", F.when(sells, spread / F.col("units")))
        .select(
            "code", "value", F.coalesce("abc", F.lit("C")).alias("abc"), average.alias("avg_units"), "cv", xyz.alias("xyz"),
            F.when(sells, F.coalesce("_stock", F.lit(0.0)) / average * DAYS_PER_MONTH).alias("dsi"),
        )
    )
