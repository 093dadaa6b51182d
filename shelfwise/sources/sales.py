"""Sales export ingest: declared schema, one row per line id, quarantine.

A line is usable when it has a sale date, a warehouse label and a product
code. Unusable lines are not dropped silently: they go to a quarantine table
with the reason. Export repeats (same ``line_id``) count once in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import normalize_key
from shelfwise.operators.sales import dedupe_lines

SALES_COLUMNS = [
    "line_id", "sale_date", "year", "month", "warehouse", "code", "sku",
    "quantity", "cogs", "loaded_at",
]


def _reason() -> F.Column:
    return (
        F.when(F.col("sale_date").isNull(), F.lit("missing_sale_date"))
        .when(F.col("warehouse").isNull(), F.lit("missing_warehouse"))
        .when(F.col("code").isNull(), F.lit("missing_code"))
    )


def classify_lines(sale_records: DataFrame) -> DataFrame:
    """Deduplicated lines with normalised keys, period columns and a ``reason``."""
    lines = dedupe_lines(sale_records).withColumns(
        {"code": normalize_key("code"), "sku": normalize_key("sku")}
    )
    return lines.withColumns(
        {"year": F.year("sale_date"), "month": F.month("sale_date"), "reason": _reason()}
    )


def usable_sales(classified: DataFrame) -> DataFrame:
    """Usable lines in the clean sales layout."""
    return classified.where(F.col("reason").isNull()).select(*SALES_COLUMNS)


def quarantined_sales(classified: DataFrame) -> DataFrame:
    """Unusable lines with the reason they cannot be used."""
    return classified.where(F.col("reason").isNotNull()).select(*SALES_COLUMNS, "reason")


def ingest_sales(sale_records: DataFrame) -> DataFrame:
    """Clean sales: one row per usable line id."""
    return usable_sales(classify_lines(sale_records))
