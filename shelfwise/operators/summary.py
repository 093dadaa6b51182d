"""Per-branch summaries: stock mix, projected value, capacity band and labels.

These were live spreadsheet formulas on each form. Here they are aggregations
over all forms at once, keyed by ``branch_id``; each branch table is one row
per branch of the (bounded) locations table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise import settings
from shelfwise.functions import label_name, money, safe_divide
from shelfwise.operators import locations as loc


def _targets() -> F.Column:
    return F.array(
        *[F.struct(F.lit(p).alias("priority"), F.lit(t).alias("target")) for p, t in settings.PRIORITY_TARGETS]
    )


def priority_mix(lines: DataFrame, qty_col: str, locations: DataFrame) -> DataFrame:
    """Share of a branch's units (``qty_col``) per priority class, beside the target."""
    total = F.sum(qty_col)
    per = lines.groupBy("branch_id").agg(
        total.alias("_total"),
        *[F.sum(F.when(F.col("priority") == p, F.col(qty_col)).otherwise(F.lit(0.0))).alias(f"_{p}")
          for p, _ in settings.PRIORITY_TARGETS],
    )
    grid = loc.branches(locations).select("branch_id", F.explode(_targets()).alias("_t"))
    j = grid.join(per, "branch_id", "left")
    part = F.coalesce(*[F.when(F.col("_t.priority") == p, F.col(f"_{p}")) for p, _ in settings.PRIORITY_TARGETS])
    return j.select(
        "branch_id",
        F.col("_t.priority").alias("priority"),
        F.col("_t.target").alias("target"),
        safe_divide(part, F.when(F.col("_total") != 0, F.col("_total"))).alias("share"),
    )


def branch_totals(applied: DataFrame, locations: DataFrame) -> DataFrame:
    """Units, cost and updated units per branch (0 for branches without lines)."""
    per = applied.groupBy("branch_id").agg(
        F.sum("stock_qty").alias("stock_qty"),
        F.sum("stock_cost").alias("stock_cost"),
        F.sum("updated_qty").alias("updated_qty"),
    )
    return loc.branches(locations).join(per, "branch_id", "left").select(
        "branch_id",
        F.coalesce("stock_qty", F.lit(0.0)).alias("stock_qty"),
        money(F.coalesce("stock_cost", F.lit(0))).alias("stock_cost"),
        F.coalesce("updated_qty", F.lit(0.0)).alias("updated_qty"),
    )


def projected_value(stock_cost, stock_qty, updated_qty):
    """Stock value after requests at one average unit cost for the whole branch."""
    unit = safe_divide(stock_cost.cast("double"), F.when(stock_qty != 0, stock_qty))
    return unit * updated_qty


def projected_stock_value(totals: DataFrame) -> DataFrame:
    return totals.select(
        "branch_id",
        projected_value(F.col("stock_cost"), F.col("stock_qty"), F.col("updated_qty")).alias("projected_value"),
    )


def capacity_rule_match(locations: DataFrame, capacity_rules: DataFrame) -> DataFrame:
    """Each branch's first capacity rule whose pattern occurs in a member label.

    A theta join (substring match) between two bounded configuration tables.
    """
    members = loc.branch_members(locations)
    rules = F.broadcast(capacity_rules.select("rule_pos", "pattern", "min_value"))
    matches = members.join(rules, F.instr(members["warehouse"], rules["pattern"]) > 0, "inner")
    first = matches.groupBy("branch_id").agg(F.min(F.struct("rule_pos", "min_value")).alias("_r"))
    return loc.branches(locations).join(first, "branch_id", "left").select(
        "branch_id",
        F.col("_r.rule_pos").cast("int").alias("rule_pos"),
        money(F.col("_r.min_value")).alias("min_value"),
    )


def capacity_band(rule: DataFrame, projected: DataFrame, factor: str = settings.CAPACITY_FACTOR) -> DataFrame:
    """Capacity band and the stock value a branch may add to reach each bound."""
    j = rule.join(projected, "branch_id", "left")
    max_value = money(F.round(F.col("min_value") * F.lit(factor).cast("decimal(6,2)"), 2))
    return j.select(
        "branch_id",
        "min_value",
        max_value.alias("max_value"),
        "projected_value",
        (F.col("min_value").cast("double") - F.col("projected_value")).alias("min_top_up"),
        (max_value.cast("double") - F.col("projected_value")).alias("max_top_up"),
    )


def branch_labels(locations: DataFrame) -> DataFrame:
    """Title and file name of each branch's form from its member labels.

    The title uses the second member's name when it has one, else the first
    member's; the file name always uses the first member's. They may differ.
    """
    members = loc.branch_members(locations).withColumn("_name", label_name("warehouse"))
    per = members.groupBy("branch_id").agg(
        F.max(F.when(F.col("member_pos") == 1, F.col("_name"))).alias("_second"),
        F.max(F.when(F.col("member_pos") == 0, F.col("_name"))).alias("file_name"),
    )
    return per.select(
        "branch_id", F.coalesce("_second", "file_name").alias("title"), "file_name"
    )


def with_updated_stock(summary: DataFrame, updated_qty: F.Column) -> DataFrame:
    """Summary rows for new ``updated_qty``, with the value and the top-ups that follow from it."""
    pv = projected_value(F.col("stock_cost"), F.col("stock_qty"), updated_qty)
    return summary.withColumns({
        "updated_qty": updated_qty,
        "projected_value": pv,
        "min_top_up": F.col("min_value").cast("double") - pv,
        "max_top_up": F.col("max_value").cast("double") - pv,
    })


def branch_summary(
    labels: DataFrame, line_counts: DataFrame, totals: DataFrame, band: DataFrame
) -> DataFrame:
    """One row per branch: labels, line count, projected value and capacity band."""
    j = (
        labels.join(line_counts, "branch_id", "full")
        .join(totals, "branch_id", "full")
        .join(band.select("branch_id", "min_value", "max_value"), "branch_id", "left")
    )
    return with_updated_stock(j, F.col("updated_qty")).select(
        "branch_id", "title", "file_name", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        "stock_qty", "stock_cost", "updated_qty", "projected_value",
        "min_value", "max_value", "min_top_up", "max_top_up",
    )


def peak_inventory_value(stock_history: DataFrame, locations: DataFrame) -> DataFrame:
    """Highest month-end stock value per branch, and its (earliest) month."""
    members = loc.branch_members(locations).select("warehouse", "branch_id")
    rows = stock_history.join(members, "warehouse", "inner")
    monthly = rows.groupBy("branch_id", "year", "month").agg(
        F.coalesce(F.sum("cogs"), F.lit(0)).alias("total")
    )
    # Largest total; among equal totals the earliest month (negated for max).
    best = monthly.groupBy("branch_id").agg(
        F.max(F.struct("total", (-F.col("year")).alias("ny"), (-F.col("month")).alias("nm"))).alias("_b")
    )
    return loc.branches(locations).join(best, "branch_id", "left").select(
        "branch_id",
        money(F.col("_b.total")).alias("peak_cogs"),
        (-F.col("_b.ny")).cast("int").alias("peak_year"),
        (-F.col("_b.nm")).cast("int").alias("peak_month"),
    )


def stock_history_reconciliation(report: DataFrame, history: DataFrame) -> DataFrame:
    """Stock report value against the latest month of stock history, per warehouse and barcode."""
    rep = (
        report.where(F.col("warehouse").isNotNull() & F.col("sku").isNotNull())
        .groupBy("warehouse", "sku")
        .agg(F.coalesce(F.sum("cogs"), F.lit(0)).alias("report_cogs"))
    )
    latest = history.select(F.max("month_start")).scalar()
    hist = history.where(F.col("month_start") == latest).select(
        "warehouse", "sku", F.col("cogs").alias("history_cogs")
    )
    j = rep.join(hist, ["warehouse", "sku"], "full")
    r = F.coalesce("report_cogs", F.lit(0))
    h = F.coalesce("history_cogs", F.lit(0))
    return j.select(
        "warehouse", "sku", money(r).alias("report_cogs"), money(h).alias("history_cogs"),
        money(r - h).alias("diff"),
    )
