"""Product lookups: scores, pack sizes, delistings, reserves and stock history.

Lookup tables join the forms by product code. A key on two rows would
multiply form lines, so each lookup is reduced to one row per key here and
ambiguous keys are set aside instead of joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import money, normalize_key
from shelfwise.operators.stock import open_reserves

SCORE_COLUMNS = ["abc", "xyz", "dsi", "doh", "margin"]


def _nan_to_null(c: str):
    return F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c))


def evaluation_rows(evaluation_scores: DataFrame) -> DataFrame:
    """Score rows with normalised codes and NaN scores turned into nulls."""
    return evaluation_scores.select(
        normalize_key("code").alias("code"),
        "abc",
        "xyz",
        _nan_to_null("dsi").alias("dsi"),
        _nan_to_null("doh").alias("doh"),
        _nan_to_null("margin").alias("margin"),
    ).where(F.col("code").isNotNull())


def _evaluation_counts(evaluation_scores: DataFrame) -> DataFrame:
    rows = evaluation_rows(evaluation_scores)
    return rows.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.first(c).alias(c) for c in SCORE_COLUMNS],
    )


def ingest_evaluation(evaluation_scores: DataFrame) -> DataFrame:
    """One row per code that has exactly one score row; letters unchanged."""
    counts = _evaluation_counts(evaluation_scores)
    return counts.where(F.col("rows") == 1).select("code", *SCORE_COLUMNS)


def evaluation_rejects(evaluation_scores: DataFrame) -> DataFrame:
    """Codes with two or more score rows; they count as unscored downstream."""
    counts = _evaluation_counts(evaluation_scores)
    return counts.where(F.col("rows") > 1).select("code", F.col("rows").cast("int").alias("rows"))


def box_sizes(pack_sizes: DataFrame) -> DataFrame:
    """``code, pack_rows, box_qty``: the size when the code has exactly one row."""
    rows = pack_sizes.select(normalize_key("code").alias("code"), "box_qty").where(
        F.col("code").isNotNull()
    )
    return rows.groupBy("code").agg(
        F.count(F.lit(1)).cast("int").alias("pack_rows"),
        F.when(F.count(F.lit(1)) == 1, F.first("box_qty")).alias("box_qty"),
    )


def delisted(delisted_codes: DataFrame) -> DataFrame:
    """Distinct normalised non-null delisted codes."""
    return (
        delisted_codes.select(normalize_key("code").alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
    )


def ingest_lookups(pack_sizes: DataFrame, delisted_codes: DataFrame, reserve_lines: DataFrame) -> DataFrame:
    """One lookup row per code found in pack sizes, delistings or reserves."""
    packs = box_sizes(pack_sizes).select(
        "code", "pack_rows", "box_qty", F.lit(False).alias("delisted"),
        F.lit(None).cast("double").alias("open_not_removed"),
    )
    dl = delisted(delisted_codes).select(
        "code", F.lit(0).alias("pack_rows"), F.lit(None).cast("double").alias("box_qty"),
        F.lit(True).alias("delisted"), F.lit(None).cast("double").alias("open_not_removed"),
    )
    res = (
        open_reserves(reserve_lines)
        .groupBy("code")
        .agg(F.sum("not_removed").alias("open_not_removed"))
        .select(
            "code", F.lit(0).alias("pack_rows"), F.lit(None).cast("double").alias("box_qty"),
            F.lit(False).alias("delisted"), "open_not_removed",
        )
    )
    all_codes = (
        reserve_lines.select(normalize_key("code").alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
        .select(
            "code", F.lit(0).alias("pack_rows"), F.lit(None).cast("double").alias("box_qty"),
            F.lit(False).alias("delisted"), F.lit(None).cast("double").alias("open_not_removed"),
        )
    )
    u = packs.unionByName(dl).unionByName(res).unionByName(all_codes)
    return u.groupBy("code").agg(
        F.max("pack_rows").cast("int").alias("pack_rows"),
        F.max("box_qty").alias("box_qty"),
        F.max("delisted").alias("delisted"),
        F.max("open_not_removed").alias("open_not_removed"),
    )


def multi_pack_codes(pack_sizes: DataFrame) -> DataFrame:
    """Codes with more than one pack size row."""
    return box_sizes(pack_sizes).where(F.col("pack_rows") > 1).select("code", "pack_rows")


def ingest_stock_history(stock_history: DataFrame) -> DataFrame:
    """Month-end stock value per month, warehouse and normalised barcode."""
    rows = stock_history.select(
        F.make_date("year", "month", F.lit(1)).alias("month_start"),
        "warehouse",
        normalize_key("sku").alias("sku"),
        "cogs",
    )
    return rows.groupBy("month_start", "warehouse", "sku").agg(
        money(F.coalesce(F.sum("cogs"), F.lit(0))).alias("cogs"),
        F.count(F.lit(1)).cast("int").alias("rows"),
    )


def duplicate_lookup_keys(
    evaluation_scores: DataFrame, pack_sizes: DataFrame, reserve_lines: DataFrame
) -> DataFrame:
    """Lookup keys on two or more rows, and whether those rows disagree.

    Rows are first grouped by key and all other columns (nulls group
    together, and NaN with NaN), so "conflicting" means more than one group.
    """
    ev = evaluation_scores.select(
        F.lit("evaluation_scores").alias("lookup"), normalize_key("code").alias("key_value"),
        F.struct(*SCORE_COLUMNS).alias("_rest"),
    )
    pk = pack_sizes.select(
        F.lit("pack_sizes").alias("lookup"), normalize_key("code").alias("key_value"),
        F.struct("box_qty").alias("_rest"),
    )
    rs = reserve_lines.select(
        F.lit("reserve_lines").alias("lookup"), normalize_key("sku").alias("key_value"),
        F.to_json(F.struct(
            normalize_key("code").alias("code"), "system_balance", "balance", "in_transit", "reserved"
        )).alias("_rest"),
    )
    ev = ev.withColumn("_rest", F.to_json("_rest"))
    pk = pk.withColumn("_rest", F.to_json("_rest"))
    rows = ev.unionByName(pk).unionByName(rs).where(F.col("key_value").isNotNull())
    variants = rows.groupBy("lookup", "key_value", "_rest").agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy("lookup", "key_value").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("_v")
    )
    return per_key.where(F.col("rows") >= 2).select(
        "lookup", "key_value", F.col("rows").cast("int").alias("rows"),
        (F.col("_v") > 1).alias("conflicting"),
    )
