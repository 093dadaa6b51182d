"""Checking and applying branch order requests against the forms.

The only check the sheet ever made is ``requested <= available``; negative
and part-box amounts pass. Statuses: ``ok``, ``exceeds``, ``unknown`` (the
form shows no availability) and ``not_on_form``. Only ``ok`` requests change
stock, since the sheet refuses entries that fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def form_availability(detail: DataFrame) -> DataFrame:
    """``branch_id, code, available_qty``: every line of a code shares availability."""
    return detail.groupBy("branch_id", "code").agg(F.max("available_qty").alias("available_qty"))


def request_status(requested, available, on_form):
    return (
        F.when(~on_form, F.lit("not_on_form"))
        .when(available.isNull(), F.lit("unknown"))
        .when(requested <= available, F.lit("ok"))
        .otherwise(F.lit("exceeds"))
    )


def validate_requests(current: DataFrame, availability: DataFrame) -> DataFrame:
    """Status of each present request against what its branch's form makes available."""
    avail = availability.withColumn("_on_form", F.lit(True))
    j = current.join(avail, ["branch_id", "code"], "left")
    on_form = F.coalesce("_on_form", F.lit(False))
    return j.select(
        "branch_id", "code", "request_id", "requested_qty", "entered_at", "available_qty",
        request_status(F.col("requested_qty"), F.col("available_qty"), on_form).alias("status"),
    )


def apply_requests_per_code(detail: DataFrame, validated: DataFrame) -> DataFrame:
    """Stock and updated units per branch and code, for sums that need no line numbers.

    All lines of a code share one priority, so it does not matter which of them
    an accepted request lands on.
    """
    codes = detail.groupBy("branch_id", "code", "priority").agg(
        F.sum("stock_qty").alias("stock_qty"), F.sum("stock_cost").alias("stock_cost")
    )
    ok = validated.where(F.col("status") == "ok").select("branch_id", "code", "requested_qty")
    return codes.join(ok, ["branch_id", "code"], "left").withColumn(
        "updated_qty", F.col("stock_qty") + F.coalesce("requested_qty", F.lit(0.0))
    )


def apply_requests(numbered: DataFrame, validated: DataFrame) -> DataFrame:
    """Each form line with the accepted request added to its stock.

    A request lands on the first line (smallest line number) of its code.
    """
    first = Window.partitionBy("branch_id", "code")
    lines = numbered.withColumn("_first", F.min("line_no").over(first) == F.col("line_no"))
    ok = validated.where(F.col("status") == "ok").select(
        "branch_id", "code", F.col("requested_qty").alias("_req"), F.lit(True).alias("_first")
    )
    j = lines.join(ok, ["branch_id", "code", "_first"], "left")
    return j.select(
        "branch_id", "line_no", "code", "priority", "stock_qty", "stock_cost",
        F.col("_req").alias("requested_qty"),
        (F.col("stock_qty") + F.coalesce("_req", F.lit(0.0))).alias("updated_qty"),
    )
