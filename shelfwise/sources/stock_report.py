"""Stock report exports: line order, warehouse fill-down and typed product lines.

A stock balance report is laid out for the page: two banner lines, then per
warehouse a heading line carrying only the label, its product lines with the
label blank, and a "Total" line without a code. Each product line belongs to
the nearest heading at or before it in ``row_pos`` order within its export.

A window over a whole export would put a large export in a single task. The
fill-down therefore runs in two levels:

1. lines are cut into ``row_pos`` buckets; a window per (export, bucket) carries
   the last label forward inside the bucket;
2. a small table with one row per (export, bucket) holds the bucket's last
   label; a window over it carries labels across buckets, and the result is
   joined back to fill lines whose bucket starts before its first heading.

The outcome does not depend on how exports are split into files or partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import normalize_key

DEFAULT_BUCKET_ROWS = 1 << 16

STOCK_COLUMNS = [
    "row_pos", "export_id", "warehouse", "code", "sku", "product_name",
    "category", "type", "cogs", "quantity",
]


def fill_down_warehouse(
    stock_lines: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Every line with the nearest non-null warehouse at or before it (null if none)."""
    bucket = F.floor(F.col("row_pos") / F.lit(bucket_rows))
    lines = stock_lines.withColumn("_bucket", bucket)

    in_bucket = (
        Window.partitionBy("export_id", "_bucket")
        .orderBy("row_pos")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lines = lines.withColumn("_local", F.last("warehouse", ignorenulls=True).over(in_bucket))

    last_in_bucket = lines.groupBy("export_id", "_bucket").agg(
        F.max(F.when(F.col("warehouse").isNotNull(), F.struct("row_pos", "warehouse"))).alias(
            "_last"
        )
    )
    before = (
        Window.partitionBy("export_id")
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = last_in_bucket.select(
        "export_id",
        "_bucket",
        F.last(F.col("_last.warehouse"), ignorenulls=True).over(before).alias("_carry"),
    )
    filled = lines.join(carry, ["export_id", "_bucket"], "left")
    return filled.withColumn("warehouse", F.coalesce("_local", "_carry")).drop(
        "_bucket", "_local", "_carry"
    )


def ingest_stock_report(stock_lines: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Typed product lines of the exports, each with its warehouse label.

    Keys are normalised; lines without a code (banners, headings, totals) drop
    out. Names, categories and types pass unchanged; no filter is applied.
    """
    filled = fill_down_warehouse(stock_lines, bucket_rows)
    return (
        filled.withColumns({"code": normalize_key("code"), "sku": normalize_key("sku")})
        .where(F.col("code").isNotNull())
        .select(*STOCK_COLUMNS)
    )
