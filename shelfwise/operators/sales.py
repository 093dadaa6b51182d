"""Sales: deduplicated lines, branch assignment, roll-ups and sales reports.

Sales lines are the largest input. Every job here is an aggregation with a
map-side partial step, so the checkout-bag code (about a tenth of all lines)
never lands in one task: partial sums are combined per partition before the
shuffle. Export repeats share a ``line_id`` and are identical copies, so one
hash aggregation on ``line_id`` removes them exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import money, normalize_key, safe_divide, sum_or_zero
from shelfwise.operators import locations as loc
from shelfwise.operators.topk import top_k_per_group


LINE_COLUMNS = ("sale_date", "warehouse", "code", "sku", "quantity", "cogs", "loaded_at")
ROLLUP_COLUMNS = ("sale_date", "warehouse", "code", "quantity", "cogs")


def dedupe_lines(sale_records: DataFrame, columns=LINE_COLUMNS) -> DataFrame:
    """One row per ``line_id`` with the given columns.

    Export repeats are identical copies, so a ``distinct`` over the line id
    and the needed columns keeps exactly one row per line. It is a hash
    aggregation on a projection: only the columns a job needs are shuffled.
    """
    return sale_records.select("line_id", *columns).distinct()


def normalized_sales(sale_records: DataFrame, columns=LINE_COLUMNS) -> DataFrame:
    """Deduplicated lines with normalised ``code`` and ``sku`` keys."""
    lines = dedupe_lines(sale_records, columns)
    keys = {c: normalize_key(c) for c in ("code", "sku") if c in columns}
    return lines.withColumns(keys)


def branch_sales(sale_records: DataFrame, locations: DataFrame, columns=ROLLUP_COLUMNS) -> DataFrame:
    """Deduplicated lines of branch members, with ``branch_id``.

    A branch's sales are the lines whose warehouse label equals one of its
    member labels exactly. The member table is a broadcast configuration
    table, joined before the dedupe so other warehouses' lines never shuffle.
    """
    members = loc.branch_members(locations).select("warehouse", "branch_id")
    cols = tuple(dict.fromkeys(("warehouse", *columns)))
    lines = sale_records.select("line_id", *cols).join(members, "warehouse", "inner")
    lines = lines.distinct()
    keys = {c: normalize_key(c) for c in ("code", "sku") if c in cols}
    return lines.withColumns(keys)


def assign_branches(lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Branch member lines of already deduplicated, normalised lines."""
    members = loc.branch_members(locations).select("warehouse", "branch_id")
    return lines.join(members, "warehouse", "inner")


def _totals(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero("quantity").cast("double").alias("quantity"),
        money(sum_or_zero("cogs")).alias("cogs"),
    )


def warehouse_sales_totals(sale_records: DataFrame, deduped: DataFrame | None = None) -> DataFrame:
    """Lines, quantity and cost of all sales history per exact warehouse label.

    ``deduped`` may pass lines already reduced to one per line id, so a plan
    that also rolls up branch sales shuffles the sales lines only once.
    """
    if deduped is None:
        deduped = dedupe_lines(sale_records, ("warehouse", "quantity", "cogs"))
    sales = deduped.where(F.col("warehouse").isNotNull())
    return _totals(sales, ["warehouse"]).select("warehouse", "lines", "quantity", "cogs")


def warehouse_code_months(sale_records: DataFrame) -> DataFrame:
    """Sales summary per warehouse label, code and month: the one pass over the lines.

    Lines are deduplicated once and reduced to (warehouse, code, year, month)
    with line counts and sums. Both the warehouse share totals and the branch
    monthly roll-up are computed from this frame, so a plan that needs both
    reads and shuffles the sales lines once. ``usable`` marks groups whose
    lines have a code and a sale date.
    """
    lines = normalized_sales(sale_records, ("sale_date", "warehouse", "code", "quantity", "cogs"))
    lines = lines.where(F.col("warehouse").isNotNull())
    return lines.groupBy(
        "warehouse", "code", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("cogs").alias("cogs"),
        F.max(F.col("code").isNotNull() & F.col("sale_date").isNotNull()).alias("usable"),
    )


def totals_from_summary(summary: DataFrame) -> DataFrame:
    """``warehouse_sales_totals`` from the per-warehouse, code and month summary."""
    return summary.groupBy("warehouse").agg(
        F.sum("lines").alias("lines"),
        sum_or_zero("quantity").cast("double").alias("quantity"),
        money(sum_or_zero("cogs")).alias("cogs"),
    )


def monthly_from_summary(summary: DataFrame, locations: DataFrame) -> DataFrame:
    """``sales_rollup_monthly`` from the summary: member warehouses added per branch."""
    members = loc.branch_members(locations).select("warehouse", "branch_id")
    rows = summary.where(F.col("usable")).join(members, "warehouse", "inner")
    return rows.groupBy("branch_id", "code", "year", "month").agg(
        F.sum("lines").alias("lines"),
        sum_or_zero("quantity").cast("double").alias("quantity"),
        money(sum_or_zero("cogs")).alias("cogs"),
    )


def sales_rollup_daily(branch_lines: DataFrame) -> DataFrame:
    """Daily quantity and cost per branch and product (null code or date left out)."""
    sales = branch_lines.where(F.col("code").isNotNull() & F.col("sale_date").isNotNull())
    return _totals(sales, ["branch_id", "code", "sale_date"]).select(
        "branch_id", "code", "sale_date", "lines", "quantity", "cogs"
    )


def sales_rollup_monthly(branch_lines: DataFrame) -> DataFrame:
    """Monthly quantity and cost per branch and product.

    Aggregates the lines straight to the month; this equals the daily roll-up
    summed by month without materialising the daily grain.
    """
    sales = branch_lines.where(
        F.col("code").isNotNull() & F.col("sale_date").isNotNull()
    ).withColumns({"year": F.year("sale_date"), "month": F.month("sale_date")})
    return _totals(sales, ["branch_id", "code", "year", "month"]).select(
        "branch_id", "code", "year", "month", "lines", "quantity", "cogs"
    )


def avg_monthly_sales(monthly: DataFrame) -> DataFrame:
    """Mean monthly quantity and cost over the months that have sales lines.

    Months without lines do not lower the average. The quantity is rounded half
    to even to a whole number, the cost half to even to cents (exactly, on
    decimals).
    """
    from shelfwise.functions import decimal_half_even_ratio, half_even

    agg = monthly.groupBy("branch_id", "code").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("quantity").alias("_qty"),
        F.sum("cogs").alias("_cogs"),
    )
    return agg.select(
        "branch_id",
        "code",
        F.col("months").cast("int").alias("months"),
        half_even(F.col("_qty") / F.col("months"), 0).alias("avg_sales"),
        money(
            decimal_half_even_ratio(F.col("_cogs"), F.col("months").cast("decimal(20,0)"), 2)
        ).alias("avg_cogs"),
    )


def monthly_sales_by_branch(branch_lines: DataFrame) -> DataFrame:
    """Monthly lines, distinct codes, quantity and cost per branch."""
    sales = branch_lines.where(
        F.col("code").isNotNull() & F.col("sale_date").isNotNull()
    ).withColumns({"year": F.year("sale_date"), "month": F.month("sale_date")})
    return sales.groupBy("branch_id", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("code").alias("codes"),
        sum_or_zero("quantity").cast("double").alias("quantity"),
        money(sum_or_zero("cogs")).alias("cogs"),
    )


def sales_yoy_growth(monthly_by_branch: DataFrame) -> DataFrame:
    """Each branch month's cost against the same month one year earlier."""
    cur = monthly_by_branch.select("branch_id", "year", "month", "cogs")
    prev = monthly_by_branch.select(
        "branch_id",
        (F.col("year") + 1).alias("year"),
        "month",
        F.col("cogs").alias("prev_cogs"),
    )
    joined = cur.join(prev, ["branch_id", "year", "month"], "left").withColumn(
        "prev_cogs", money(F.coalesce("prev_cogs", F.lit(0)))
    )
    return joined.select(
        "branch_id",
        "year",
        "month",
        "cogs",
        "prev_cogs",
        safe_divide(
            (F.col("cogs") - F.col("prev_cogs")).cast("double"),
            F.when(F.col("prev_cogs") != 0, F.col("prev_cogs").cast("double")),
        ).alias("growth"),
    )


def returns_by_branch(branch_lines: DataFrame) -> DataFrame:
    """Monthly returns (negative quantity) per branch with the return rate."""
    is_ret = F.col("quantity") < 0
    sales = branch_lines.withColumns(
        {"year": F.year("sale_date"), "month": F.month("sale_date")}
    ).where(F.col("sale_date").isNotNull())
    agg = sales.groupBy("branch_id", "year", "month").agg(
        F.count(F.when(is_ret, F.lit(1))).alias("return_lines"),
        F.coalesce(F.sum(F.when(is_ret, F.col("quantity"))), F.lit(0.0)).alias("_rq"),
        F.coalesce(F.sum(F.when(is_ret, F.col("cogs"))), F.lit(0)).alias("_rc"),
        F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))).alias("_pos"),
    )
    return agg.select(
        "branch_id",
        "year",
        "month",
        "return_lines",
        (F.lit(0.0) - F.col("_rq")).alias("returned_qty"),
        money(F.lit(0) - F.col("_rc")).alias("returned_cogs"),
        safe_divide(F.lit(0.0) - F.col("_rq"), F.when(F.col("_pos") != 0, F.col("_pos"))).alias(
            "return_rate"
        ),
    )


def delay_days(sale_date: str = "sale_date", loaded_at: str = "loaded_at"):
    """Whole days from the sale date to the UTC date of arrival.

    Computed from epoch seconds, so it does not depend on the session time zone.
    """
    utc_day = F.floor(F.unix_seconds(F.col(loaded_at)) / F.lit(86400))
    return (utc_day - F.unix_date(F.col(sale_date))).cast("int")


def late_sales_report(sale_records: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per sale month: lines, late lines and the longest delay in days."""
    sales = dedupe_lines(sale_records, ("sale_date", "loaded_at")).where(F.col("sale_date").isNotNull())
    sales = sales.withColumn("_delay", delay_days())
    return sales.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_delay") > late_after_days, F.lit(1))).alias("late_lines"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def repeated_sales_lines(sale_records: DataFrame) -> DataFrame:
    """Line ids on two or more export rows, and whether all copies agree.

    Grouping by every column first (nulls group together) makes "identical"
    exact: a line is identical when all its copies fall into one group.
    """
    cols = sale_records.columns
    variants = sale_records.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_line = variants.groupBy("line_id").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants")
    )
    return per_line.where(F.col("copies") >= 2).select(
        "line_id",
        F.col("copies").cast("int").alias("copies"),
        (F.col("_variants") == 1).alias("identical"),
    )


def last_sale_date(sale_records: DataFrame):
    """Latest sale date in all of the sales history, as a scalar subquery column."""
    return sale_records.select(F.max("sale_date")).scalar()


def top_sellers_per_branch(
    sale_records: DataFrame, locations: DataFrame, days: int = 90, k: int = 10
) -> DataFrame:
    """Each branch's k best-selling codes by units over the last ``days`` days."""
    end = last_sale_date(sale_records)
    sales = branch_sales(sale_records, locations, ("sale_date", "code", "quantity")).where(
        F.col("code").isNotNull()
        & F.col("quantity").isNotNull()
        & (F.col("sale_date") > F.date_sub(end, days))
    )
    per_code = sales.groupBy("branch_id", "code").agg(F.sum("quantity").alias("quantity"))
    ranked = top_k_per_group(
        per_code.where(F.col("quantity") > 0),
        ["branch_id"],
        [F.col("quantity").desc(), F.col("code").asc()],
        k,
        salt_cols=["code"],
    )
    return ranked.select(
        "branch_id", F.col("rank").cast("int").alias("rank"), "code", "quantity"
    )


def code_categories(stock_report: DataFrame) -> DataFrame:
    """Smallest non-null category of each code among the stock report lines."""
    return (
        stock_report.where(F.col("category").isNotNull())
        .groupBy("code")
        .agg(F.min("category").alias("category"))
    )


def category_sales_by_month(sale_records: DataFrame, stock_report: DataFrame) -> DataFrame:
    """Monthly sales per product category across the whole chain.

    Sales are first reduced to one row per code and month (a partial
    aggregation that absorbs hot codes), and only that is joined to the
    code-to-category table.
    """
    sales = normalized_sales(sale_records, ("sale_date", "code", "quantity", "cogs")).where(
        F.col("sale_date").isNotNull()
    )
    per_code = sales.groupBy(
        "code", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("cogs").alias("cogs"),
    )
    cats = code_categories(stock_report)
    joined = per_code.join(cats, "code", "left")
    return joined.groupBy("category", "year", "month").agg(
        F.sum("lines").alias("lines"),
        sum_or_zero("quantity").cast("double").alias("quantity"),
        money(sum_or_zero("cogs")).alias("cogs"),
    )


def unlisted_warehouse_sales(totals: DataFrame, shares: DataFrame, locations: DataFrame) -> DataFrame:
    """Sales of labels that are neither a branch member nor central."""
    listed = loc.listed_labels(locations)
    return (
        totals.join(listed, "warehouse", "left_anti")
        .join(shares.select("warehouse", "share"), "warehouse", "left")
        .select("warehouse", "lines", "quantity", "cogs", "share")
    )

