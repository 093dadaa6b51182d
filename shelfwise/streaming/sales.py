"""Sales roll-ups kept up to date as sales lines stream in.

A repeated export line counts once, in whatever order the files are read: each
micro-batch drops its own repeats and the lines that earlier batches have
written. Copies are identical, so only lines of the batch's own ``loaded_at``
range are looked up, however long the history is. What is new is written under
the batch id, which a restart overwrites, and reduced to partial totals; the totals are the
sums of the partials. Lines that arrive too late for their period are left
out of the totals and counted in a side table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import money, sum_or_zero
from shelfwise.operators import locations as loc
from shelfwise.sources.tables import SCHEMAS


def sales_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Sales lines as a stream from parquet files in ``source_dir``, repeats included."""
    return (
        spark.readStream.schema(SCHEMAS["sale_records"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def new_lines(batch: DataFrame, out_root: str, batch_id: int) -> DataFrame:
    """The lines of a micro-batch that no earlier batch had, as written to the ``lines`` table."""
    spark, path = batch.sparkSession, os.path.join(out_root, "lines")
    # Few lines repeat, so they are brought together first and sorted once, not before the shuffle too.
    lines = batch.repartition("line_id").dropDuplicates(["line_id"])
    if batch_id > 0:
        first, last = batch.agg(F.min("loaded_at"), F.max("loaded_at")).first()
        earlier = (
            spark.read.schema("line_id long, loaded_at timestamp, batch long").parquet(path)
            .where((F.col("batch") < batch_id) & F.col("loaded_at").between(F.lit(first), F.lit(last)))
        )
        lines = lines.join(earlier.select("loaded_at", "line_id"), ["loaded_at", "line_id"], "left_anti").select(batch.columns)
    _write_batch(lines, out_root, "lines", batch_id)
    return spark.read.schema(batch.schema).parquet(os.path.join(path, f"batch={batch_id}"))


def _epoch_day_start(date_col: F.Column) -> F.Column:
    return F.unix_date(date_col).cast("long") * F.lit(86400)


def month_close_too_late(days_after_month: int = 35) -> F.Column:
    """Arrival more than ``days_after_month`` days after the first day of the next month."""
    next_month = F.add_months(F.trunc("sale_date", "month"), 1)
    limit = _epoch_day_start(next_month) + F.lit(days_after_month * 86400)
    return F.unix_seconds("loaded_at") > limit


def day_late(days: int = 7) -> F.Column:
    """Arrival more than ``days`` days after the start (UTC) of the sale date."""
    return F.unix_seconds("loaded_at") > _epoch_day_start(F.col("sale_date")) + F.lit(days * 86400)


def _write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, table, f"batch={batch_id}"))


def run_monthly_sales_stream(
    spark: SparkSession, source_dir: str, locations: DataFrame, out_root: str, files_per_batch: int = 1
) -> None:
    """Run the monthly branch sales stream over all files present, then stop."""
    members = loc.branch_members(locations).select("warehouse", "branch_id")
    lines = sales_stream(spark, source_dir, files_per_batch).join(members, "warehouse", "inner")
    lines = lines.withColumns(
        {
            "year": F.year("sale_date"),
            "month": F.month("sale_date"),
            "too_late": month_close_too_late(),
        }
    ).select("line_id", "loaded_at", "branch_id", "year", "month", "too_late", "quantity", "cogs")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = new_lines(batch, out_root, batch_id)
        on_time = batch.where(~F.col("too_late")).groupBy("branch_id", "year", "month").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("cogs").alias("cogs")
        )
        late = batch.where(F.col("too_late")).groupBy("year", "month").agg(
            F.count(F.lit(1)).alias("late_lines")
        )
        _write_batch(on_time, out_root, "totals", batch_id)
        _write_batch(late, out_root, "too_late", batch_id)

    q = (
        lines.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", os.path.join(out_root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def monthly_sales_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Final monthly totals per branch: the sum of every batch's partial totals."""
    parts = spark.read.parquet(os.path.join(out_root, "totals"))
    return parts.groupBy("branch_id", "year", "month").agg(
        F.sum("lines").cast("long").alias("lines"),
        sum_or_zero("quantity").cast("double").alias("quantity"),
        money(sum_or_zero("cogs")).alias("cogs"),
    ).select(
        "branch_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "lines", "quantity", "cogs",
    )


def too_late_by_month(spark: SparkSession, out_root: str) -> DataFrame:
    """Per sale month, the branch lines that came too late for the totals."""
    parts = spark.read.parquet(os.path.join(out_root, "too_late"))
    return parts.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.sum("late_lines").cast("long").alias("late_lines")
    )


def run_daily_warehouse_stream(
    spark: SparkSession, source_dir: str, out_root: str, files_per_batch: int = 1, late_days: int = 7
) -> None:
    """Run the daily per-warehouse sales stream over all files present, then stop."""
    lines = sales_stream(spark, source_dir, files_per_batch).where(
        F.col("warehouse").isNotNull() & F.col("sale_date").isNotNull()
    ).select("line_id", "loaded_at", "warehouse", "sale_date", day_late(late_days).alias("late"), "quantity", "cogs")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = new_lines(batch, out_root, batch_id)
        on_time = batch.where(~F.col("late")).groupBy("warehouse", "sale_date").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("cogs").alias("cogs")
        )
        late = batch.where(F.col("late")).groupBy("sale_date").agg(F.count(F.lit(1)).alias("late_lines"))
        _write_batch(on_time, out_root, "totals", batch_id)
        _write_batch(late, out_root, "late", batch_id)

    q = (
        lines.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", os.path.join(out_root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def daily_warehouse_totals(spark: SparkSession, out_root: str) -> DataFrame:
    parts = spark.read.parquet(os.path.join(out_root, "totals"))
    return parts.groupBy("warehouse", "sale_date").agg(
        F.sum("lines").cast("long").alias("lines"),
        sum_or_zero("quantity").cast("double").alias("quantity"),
        money(sum_or_zero("cogs")).alias("cogs"),
    )


def late_by_day(spark: SparkSession, out_root: str) -> DataFrame:
    parts = spark.read.parquet(os.path.join(out_root, "late"))
    return parts.groupBy("sale_date").agg(F.sum("late_lines").alias("late_lines"))

