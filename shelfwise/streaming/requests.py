"""Order requests as a stream: the current request table and an entry check log.

Entries can arrive out of ``entered_at`` order and twice. Each micro-batch is
merged into the current table, which readers see in whole versions (see
``RequestTable``). The check log validates each entry against the forms,
which stay fixed during the run and are written once before the stream
starts, so micro-batches never recompute them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import trim_blanks
from shelfwise.operators.requests import request_status
from shelfwise.plans.publishing import PublishedTable
from shelfwise.sources.request_table import RequestTable
from shelfwise.sources.tables import SCHEMAS


def request_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS["order_requests"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def run_latest_requests_stream(spark: SparkSession, source_dir: str, out_root: str, files_per_batch: int = 1) -> RequestTable:
    """Merge every micro-batch of entries into the current request table."""
    table = RequestTable(spark, os.path.join(out_root, "table"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    q = (
        request_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", os.path.join(out_root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return table


def run_request_validation_stream(
    spark: SparkSession, source_dir: str, availability: DataFrame, out_root: str, files_per_batch: int = 1
) -> None:
    """Check each arriving entry against the forms and append it to the check log.

    ``availability``: ``branch_id, code, available_qty`` per form code.
    """
    # A restart goes on with the forms of the first start that wrote them completely.
    forms = PublishedTable(spark, os.path.join(out_root, "availability"))
    avail = forms.publish_once(availability.select("branch_id", "code", "available_qty")).withColumn("_on_form", F.lit(True))
    entries = (
        request_stream(spark, source_dir, files_per_batch)
        .withColumn("code", trim_blanks("code"))
    )
    checked = entries.join(avail, ["branch_id", "code"], "left")
    status = F.when(F.col("requested_qty").isNull(), F.lit("cleared")).otherwise(
        request_status(F.col("requested_qty"), F.col("available_qty"), F.coalesce("_on_form", F.lit(False)))
    )
    log = checked.select(
        "request_id", "branch_id", "code", "requested_qty", "available_qty", status.alias("status")
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_root, "log", f"batch={batch_id}"))

    q = (
        log.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", os.path.join(out_root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def request_check_log(spark: SparkSession, out_root: str) -> DataFrame:
    """The check log: one row per request id. Copies of an entry are checked alike, so any of them stands."""
    log = spark.read.parquet(os.path.join(out_root, "log")).drop("batch")
    return log.dropDuplicates(["request_id"])
