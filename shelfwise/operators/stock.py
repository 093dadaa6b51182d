"""Stock: clean stock lines, reserve-adjusted central stock, branch stock.

The central warehouse supplies every branch, so each branch's form lists all
central products next to its own stock. That fan-out (branches x central
lines) is the size of the output by definition; the branch side is the
bounded, broadcast configuration table, and per-branch first positions are
computed with aggregations rather than windows over the fanned-out rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import decimal_half_even_ratio, money, normalize_key, sum_or_zero
from shelfwise.operators import locations as loc
from shelfwise.sources.stock_report import STOCK_COLUMNS

IDENTITY = ["code", "sku", "product_name", "category", "type"]


def clean_stock(report: DataFrame, locations: DataFrame, category_keep: DataFrame) -> DataFrame:
    """Report lines of listed warehouses (central or branch) and kept categories.

    ``report`` is the output of ``ingest_stock_report``. Labels and categories
    match exactly: case and trailing spaces count. Repeated codes stay as
    separate lines; zero stock and null names stay.
    """
    keep = F.broadcast(category_keep.select("category").distinct())
    return (
        report.join(loc.listed_labels(locations), "warehouse", "left_semi")
        .join(keep, "category", "left_semi")
        .select(*STOCK_COLUMNS)
    )


def open_reserves(reserve_lines: DataFrame) -> DataFrame:
    """Reserve rows still open and the quantity each keeps out of central stock.

    A row is open when the system balance exceeds the counted balance; it
    withholds ``in_transit - reserved`` units (missing operands count as 0,
    the result may be negative).
    """
    return reserve_lines.where(F.col("system_balance") > F.col("balance")).select(
        normalize_key("sku").alias("sku"),
        normalize_key("code").alias("code"),
        (F.coalesce("in_transit", F.lit(0.0)) - F.coalesce("reserved", F.lit(0.0))).alias(
            "not_removed"
        ),
    )


def central_lines(clean: DataFrame, locations: DataFrame) -> DataFrame:
    """Clean stock lines of the central warehouse."""
    return clean.join(loc.central_labels(locations), "warehouse", "left_semi")


def central_stock_audit(clean: DataFrame, locations: DataFrame, reserve_lines: DataFrame) -> DataFrame:
    """Central lines with unshipped reserves deducted.

    ``n`` sums the open reserves of the line's barcode (0 when none). Quantity
    drops by ``n``; cost drops by ``n`` units at the line's unit cost, rounded
    half to even to cents and computed exactly on decimals (null when the line
    has no units). Nothing is clamped: results may be negative.
    """
    held = open_reserves(reserve_lines).groupBy("sku").agg(F.sum("not_removed").alias("_n"))
    central = central_lines(clean, locations).join(held, "sku", "left")
    n = F.coalesce(F.col("_n"), F.lit(0.0))
    deduction = decimal_half_even_ratio(
        n.cast("decimal(24,6)") * F.col("cogs"),
        F.col("quantity").cast("decimal(24,6)"),
        places=2,
        scale=8,
    )
    cogs = (
        F.when(n == 0, F.col("cogs"))
        .when(F.col("quantity") == 0, F.lit(None))
        .otherwise(F.col("cogs") - deduction)
    )
    return central.select(
        "row_pos", "warehouse", "code", "sku", "product_name", "category", "type",
        money(cogs).alias("cogs"),
        (F.col("quantity") - n).alias("quantity"),
        n.alias("not_removed"),
    )


def central_stock_by_category(audit: DataFrame) -> DataFrame:
    """Adjusted central stock per category and the quantity held back."""
    return audit.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        money(sum_or_zero("cogs")).alias("cogs"),
        F.sum("not_removed").alias("held_back"),
    )


def branch_stock_rows(clean: DataFrame, locations: DataFrame) -> DataFrame:
    """Per branch, its members' lines plus central lines not already listed.

    In (export_id, row_pos) order over a branch's member lines and all central
    lines, a central line is dropped when a line of the same code comes earlier;
    member lines are never dropped. Kept central lines carry zero stock.
    """
    pos = F.struct("export_id", "row_pos")
    members = loc.branch_members(locations).select("warehouse", "branch_id")
    member_lines = clean.join(members, "warehouse", "inner")

    central = central_lines(clean, locations)
    first_central = central.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("code").orderBy("export_id", "row_pos"))
    ).where(F.col("_rn") == 1).drop("_rn")

    member_first = member_lines.groupBy("branch_id", "code").agg(F.min(pos).alias("_mpos"))
    central_for_branch = (
        first_central.crossJoin(loc.branches(locations))
        .join(member_first, ["branch_id", "code"], "left")
        .where(F.col("_mpos").isNull() | (F.col("_mpos") > pos))
    )
    out_cols = [
        "branch_id", "row_pos", "export_id", "warehouse", "code", "sku", "product_name",
        "category", "type", "quantity", "cogs", "is_central",
    ]
    kept_central = central_for_branch.withColumns(
        {"quantity": F.lit(0.0), "cogs": money(F.lit(0)), "is_central": F.lit(True)}
    ).select(*out_cols)
    return member_lines.withColumn("is_central", F.lit(False)).select(*out_cols).unionByName(
        kept_central
    )


def stocked_warehouse_count(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct warehouses in each branch's stock rows (0 when none)."""
    counts = rows.groupBy("branch_id").agg(F.count_distinct("warehouse").alias("warehouses"))
    return loc.branches(locations).join(counts, "branch_id", "left").select(
        "branch_id", F.coalesce("warehouses", F.lit(0)).cast("int").alias("warehouses")
    )


def branch_stock(rows: DataFrame) -> DataFrame:
    """Stock per branch and product identity, members added together.

    Rows with a null barcode, name or type are left out. Central rows add zero,
    so a product held only centrally appears with no stock.
    """
    ident = rows.where(
        F.col("sku").isNotNull() & F.col("product_name").isNotNull() & F.col("type").isNotNull()
    )
    return ident.groupBy("branch_id", *IDENTITY).agg(
        F.sum(F.coalesce("quantity", F.lit(0.0))).alias("stock_qty"),
        money(F.sum(F.coalesce("cogs", F.lit(0)))).alias("stock_cost"),
    )


def branch_stock_by_warehouse(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Branch stock per member warehouse, so that shop and store room stand apart.

    Every identity of a branch gets a row for each member, with 0 where the
    member doesn't hold it; over the members the rows add up to ``branch_stock``.
    Each stock row meets its branch's few members before one aggregation.
    """
    members = loc.branch_members(locations).select("branch_id", F.col("warehouse").alias("_member"), "member_pos")
    ident = rows.where(
        F.col("sku").isNotNull() & F.col("product_name").isNotNull() & F.col("type").isNotNull()
    )
    here = (F.col("warehouse") == F.col("_member")) & ~F.col("is_central")
    return ident.join(members, "branch_id").groupBy(
        "branch_id", F.col("_member").alias("warehouse"), F.col("member_pos").cast("int").alias("member_pos"), *IDENTITY
    ).agg(
        F.sum(F.when(here, F.coalesce("quantity", F.lit(0.0))).otherwise(0.0)).alias("stock_qty"),
        money(F.sum(F.when(here, F.coalesce("cogs", F.lit(0))).otherwise(0))).alias("stock_cost"),
    )


def warehouse_stock_summary(clean: DataFrame) -> DataFrame:
    """Lines, distinct codes, units and cost per warehouse of the clean stock."""
    return clean.groupBy("warehouse").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("code").alias("codes"),
        sum_or_zero("quantity").cast("double").alias("quantity"),
        money(sum_or_zero("cogs")).alias("cogs"),
    )


def branch_stock_by_category(stock: DataFrame) -> DataFrame:
    """Identities, units and cost per branch and category."""
    return stock.groupBy("branch_id", "category").agg(
        F.count(F.lit(1)).alias("identities"),
        F.sum("stock_qty").alias("stock_qty"),
        money(F.sum("stock_cost")).alias("stock_cost"),
    )


def category_filter_report(report: DataFrame, locations: DataFrame, category_keep: DataFrame) -> DataFrame:
    """Which raw categories the keep-list admits, and near-misses it drops.

    A near-miss is not kept but equals a kept value once blanks are trimmed
    from both sides.
    """
    lines = report.join(loc.listed_labels(locations), "warehouse", "left_semi")
    per_cat = lines.groupBy("category").agg(F.count(F.lit(1)).alias("lines"))
    keep = F.broadcast(category_keep.select("category").distinct().withColumn("_kept", F.lit(True)))
    trimmed = F.broadcast(
        category_keep.select(F.trim("category").alias("_t")).distinct().withColumn("_near", F.lit(True))
    )
    out = per_cat.join(keep, "category", "left").join(
        trimmed, F.trim(per_cat["category"]) == trimmed["_t"], "left"
    )
    kept = F.coalesce("_kept", F.lit(False))
    return out.select(
        "category",
        "lines",
        kept.alias("kept"),
        (~kept & F.coalesce("_near", F.lit(False))).alias("near_miss"),
    )


def warehouse_filter_report(report: DataFrame, sale_records: DataFrame, locations: DataFrame) -> DataFrame:
    """Every label in stock and sales with its kind, null when not in locations."""
    stock = (
        report.where(F.col("warehouse").isNotNull())
        .groupBy("warehouse")
        .agg(F.count(F.lit(1)).alias("stock_lines"))
    )
    sales = (
        sale_records.where(F.col("warehouse").isNotNull())
        .groupBy("warehouse")
        .agg(F.count_distinct("line_id").alias("sale_lines"))
    )
    kinds = F.broadcast(locations.select("warehouse", "kind"))
    return (
        stock.join(sales, "warehouse", "full")
        .join(kinds, "warehouse", "left")
        .select(
            "warehouse",
            F.coalesce("stock_lines", F.lit(0)).alias("stock_lines"),
            F.coalesce("sale_lines", F.lit(0)).alias("sale_lines"),
            "kind",
        )
    )
