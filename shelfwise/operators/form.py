"""The replenishment form: one line per branch and product identity.

A line says what the branch holds, what it sells per month, what central may
give it, what it should order and how important the product is. The rules
follow the sheet branch managers have always used, including its odd parts,
which are kept on purpose:

* the recommendation gives the full need when that is **at least** the offer,
  and at most one box otherwise -- even for an overstocked branch;
* availability is rounded to the **nearest** number of boxes, so 18 units in
  boxes of 12 show as 24, and a line can recommend an order while showing
  nothing available (the recommendation sees the offer before rounding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise import settings
from shelfwise.functions import half_even, safe_divide, strict_min
from shelfwise.operators.priority import abc_xyz, classify, fallback_reason
from shelfwise.operators.stock import IDENTITY
from shelfwise.settings import PriorityLimits

FORM_COLUMNS = [
    "branch_id", "code", "sku", "product_name", "category", "type", "priority",
    "avg_sales", "stock_cost", "stock_qty", "recommended_qty", "box_qty", "available_qty",
]

PRIORITY_ORDER = ["A", "B", "C", "D"]


def recommended_quantity(allocated, avg_sales, stock_qty, box_qty, single_unit=settings.SINGLE_UNIT_DEFAULT):
    """Suggested order; first matching case wins, null comparisons are false."""
    need = half_even(safe_divide(avg_sales - stock_qty, box_qty), 0) * box_qty
    return (
        F.when(allocated == 0, F.lit(0.0))
        .when((avg_sales > 0) & (need >= allocated), need)
        .when(avg_sales > 0, strict_min(allocated, box_qty))
        .when(box_qty == 1, F.lit(single_unit))
        .otherwise(box_qty)
    )


def available_quantity(allocated, box_qty):
    """Offer in whole boxes, rounded half to even; 0 below one box."""
    return (
        F.when(box_qty.isNull() | (box_qty == 0), F.lit(None).cast("double"))
        .when(allocated < box_qty, F.lit(0.0))
        .otherwise(half_even(allocated / box_qty, 0) * box_qty)
    )


def listed_stock(stock: DataFrame, delisted: DataFrame) -> DataFrame:
    """The branch stock identities that get a form line: all but delisted codes."""
    return stock.join(delisted, "code", "left_anti")


def code_availability(listed: DataFrame, allocation: DataFrame, boxes: DataFrame) -> DataFrame:
    """``branch_id, code, available_qty`` of the codes on each form, without building the form."""
    return (
        listed.select("branch_id", "code").distinct()
        .join(allocation.select("branch_id", "code", "allocated"), ["branch_id", "code"], "left")
        .join(boxes.select("code", "box_qty"), "code", "left")
        .select(
            "branch_id", "code",
            available_quantity(F.coalesce("allocated", F.lit(0.0)), F.col("box_qty")).alias("available_qty"),
        )
    )


def form_detail(
    stock: DataFrame,
    delisted: DataFrame,
    avg_sales: DataFrame,
    allocation: DataFrame,
    boxes: DataFrame,
    scores: DataFrame,
    limits: PriorityLimits = PriorityLimits(),
) -> DataFrame:
    """Form lines with the working columns behind them.

    ``stock``: branch stock per identity; ``delisted``: codes to leave out;
    ``avg_sales``: per branch and code; ``allocation``: central offers per
    branch and code; ``boxes``: ``code, box_qty`` (one row per code);
    ``scores``: ingested scores, one row per code.
    """
    lines = listed_stock(stock, delisted)
    lines = lines.join(avg_sales.select("branch_id", "code", "avg_sales"), ["branch_id", "code"], "left")
    offer = allocation.select("branch_id", "code", "allocated", F.lit(True).alias("has_offer"))
    lines = lines.join(offer, ["branch_id", "code"], "left")
    lines = lines.join(boxes.select("code", "box_qty"), "code", "left")
    sc = scores.select("code", "abc", "xyz", "dsi", "doh", "margin", F.lit(True).alias("has_scores"))
    lines = lines.join(sc, "code", "left")

    allocated = F.coalesce("allocated", F.lit(0.0))
    cls = abc_xyz(F.col("abc"), F.col("xyz"))
    p = classify(cls, F.col("dsi"), F.col("doh"), F.col("margin"), limits)
    has_scores = F.coalesce("has_scores", F.lit(False))
    return lines.select(
        "branch_id", *IDENTITY,
        F.when(has_scores, p["priority"]).otherwise(F.lit("C")).alias("priority"),
        "avg_sales", "stock_cost", "stock_qty",
        recommended_quantity(allocated, F.col("avg_sales"), F.col("stock_qty"), F.col("box_qty")).alias(
            "recommended_qty"
        ),
        "box_qty",
        available_quantity(allocated, F.col("box_qty")).alias("available_qty"),
        allocated.alias("allocated"),
        F.when(has_scores, p["is_fallback"]).otherwise(F.lit(True)).alias("is_fallback"),
        has_scores.alias("has_scores"),
        F.coalesce("has_offer", F.lit(False)).alias("has_offer"),
        F.when(~has_scores, F.lit("no_scores"))
        .otherwise(fallback_reason(cls, F.col("abc"), F.col("xyz"), F.col("dsi"), F.col("doh"), F.col("margin"), limits))
        .alias("fallback_reason"),
    )


def replenishment_form(detail: DataFrame) -> DataFrame:
    """The twelve form columns plus ``branch_id``."""
    return detail.select(*FORM_COLUMNS)


def form_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines whose demand, recommendation or availability differs between two versions of the forms.

    Null equals null and differs from any number. Lines that only one version has are left out.
    """
    key, values = ["branch_id", *IDENTITY], ["avg_sales", "recommended_qty", "available_qty"]
    version = lambda lines, name: lines.select(*key, *[F.col(c).alias(f"{c}_{name}") for c in values])
    changed = F.lit(False)
    for c in values:
        changed = changed | ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    return version(before, "before").join(version(after, "after"), key).where(changed).select(
        *key, *[f"{c}_{name}" for c in values for name in ("before", "after")]
    )


def line_order_key():
    """Sort key of form lines: priority A-D, explicit before fallback, then identity."""
    return [F.col("priority"), F.col("is_fallback"), *[F.col(c) for c in IDENTITY]]


def number_lines(detail: DataFrame, stage=None) -> DataFrame:
    """Adds ``line_no`` 1, 2, 3 ... within each branch in form order.

    Identities are unique within a branch, so the order has no ties. The
    numbering is range-partitioned, so a large branch is numbered by many
    tasks (see ``operators.numbering``).
    """
    from shelfwise.operators.numbering import number_within_groups

    return number_within_groups(detail, "branch_id", line_order_key(), "line_no", stage=stage)


def form_line_order(numbered: DataFrame) -> DataFrame:
    return numbered.select(
        "branch_id", "line_no", *IDENTITY, "priority", "is_fallback"
    )


def excluded_form_lines(stock: DataFrame, delisted: DataFrame) -> DataFrame:
    """Branch stock identities left off the forms because their code is delisted."""
    return stock.join(delisted, "code", "left_semi").select(
        "branch_id", *IDENTITY, "stock_qty", "stock_cost"
    )


def form_line_count(lines: DataFrame, branches: DataFrame) -> DataFrame:
    """Lines per branch, 0 for a branch without any."""
    counts = lines.groupBy("branch_id").agg(F.count(F.lit(1)).alias("lines"))
    return branches.join(counts, "branch_id", "left").select(
        "branch_id", F.coalesce("lines", F.lit(0)).cast("long").alias("lines")
    )


def stockout_lines(detail: DataFrame) -> DataFrame:
    """Lines that sell but have no stock in the branch."""
    return detail.where((F.col("avg_sales") > 0) & (F.col("stock_qty") <= 0)).select(
        "branch_id", *IDENTITY, "avg_sales", "stock_qty", "available_qty", "recommended_qty"
    )


def days_of_supply(detail: DataFrame, days_per_month: float = 30.0) -> DataFrame:
    """Days each branch's stock of a code lasts at its average monthly sales."""
    per_code = detail.groupBy("branch_id", "code").agg(
        F.sum("stock_qty").alias("stock_qty"), F.max("avg_sales").alias("avg_sales")
    )
    return per_code.select(
        "branch_id", "code", "stock_qty", "avg_sales",
        F.when(F.col("avg_sales") > 0, F.col("stock_qty") / F.col("avg_sales") * F.lit(days_per_month)).alias(
            "days"
        ),
    )


def lookup_coverage(detail: DataFrame, branches: DataFrame) -> DataFrame:
    """Per branch, form lines lacking scores, a box size, sales or a central offer."""
    agg = detail.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("has_scores"), F.lit(1))).alias("no_scores"),
        F.count(F.when(F.col("box_qty").isNull(), F.lit(1))).alias("no_box"),
        F.count(F.when(F.col("avg_sales").isNull(), F.lit(1))).alias("no_sales"),
        F.count(F.when(~F.col("has_offer"), F.lit(1))).alias("no_offer"),
    )
    cols = ["lines", "no_scores", "no_box", "no_sales", "no_offer"]
    return branches.join(agg, "branch_id", "left").select(
        "branch_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]
    )


def unclassified_products(numbered: DataFrame) -> DataFrame:
    """Form lines whose priority came from the fallback, with the reason."""
    return numbered.where(F.col("is_fallback")).select(
        "branch_id", "line_no", "code", "priority", F.col("fallback_reason").alias("reason")
    )
