"""Branch summaries kept up to date while managers type their requests.

Spark keeps one small state per branch and product: the entry that counts so
far. An arriving entry that wins its cell changes the branch's units by what it
adds over the one before, so a smaller, refused or cleared entry takes back
what an earlier one had added, and an older one changes nothing. Each
micro-batch adds these changes up per branch and writes the new summary table
from that of the batch before, which makes a repeated batch harmless.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfwise.functions import trim_blanks
from shelfwise.operators.requests import request_status
from shelfwise.operators.summary import with_updated_stock
from shelfwise.plans.publishing import PublishedTable
from shelfwise.streaming.requests import request_stream


def change_of_cell(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """How many more units the latest entry of a branch and product orders than the one before."""
    before = state.get if state.exists else None
    best = before
    for entries in batches:
        for entry in zip(entries["entered"], entries["request_id"], entries["accepted"]):
            if best is None or entry[:2] > best[:2]:
                best = (int(entry[0]), int(entry[1]), float(entry[2]))
    if best != before:
        state.update(best)
        change = best[2] - (before[2] if before else 0.0)
        if change:
            yield pd.DataFrame({"branch_id": [key[0]], "change": [change]})


def run_branch_summary_stream(
    spark: SparkSession, source_dir: str, availability: DataFrame, summary: DataFrame, out_root: str, files_per_batch: int = 1
) -> None:
    """Take all request files present into the summaries, then stop.

    ``availability`` has ``branch_id, code, available_qty`` per form code and
    ``summary`` the branch summaries without any request. Both stay fixed: a
    restart goes on with those of the first start.
    """
    fixed = lambda name, table: PublishedTable(spark, os.path.join(out_root, name)).publish_once(table)
    forms = fixed("availability", availability.select("branch_id", "code", "available_qty")).withColumn("_on_form", F.lit(True))
    start = fixed("start", summary)
    entries = request_stream(spark, source_dir, files_per_batch).withColumn("code", trim_blanks("code")).join(forms, ["branch_id", "code"], "left")
    status = request_status(F.col("requested_qty"), F.col("available_qty"), F.coalesce("_on_form", F.lit(False)))
    accepted = F.when(F.col("requested_qty").isNotNull() & (status == "ok"), F.col("requested_qty")).otherwise(0.0)
    changes = (
        entries.select("branch_id", "code", F.unix_micros("entered_at").alias("entered"), "request_id", accepted.alias("accepted"))
        .groupBy("branch_id", "code")
        .applyInPandasWithState(
            change_of_cell, "branch_id string, change double", "entered long, request_id long, accepted double", "update",
            GroupStateTimeout.NoTimeout,
        )
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        before = _summary(spark, out_root, batch_id - 1) if batch_id else start
        change = batch.groupBy("branch_id").agg(F.sum("change").alias("_change"))
        updated = before.join(change, "branch_id", "left")
        updated = with_updated_stock(updated, F.col("updated_qty") + F.coalesce("_change", F.lit(0.0)))
        updated.select(before.columns).coalesce(1).write.mode("overwrite").parquet(_folder(out_root, batch_id))

    query = (
        changes.writeStream.outputMode("update").foreachBatch(per_batch)
        .option("checkpointLocation", os.path.join(out_root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _folder(out_root: str, batch_id: int) -> str:
    return os.path.join(out_root, "summaries", f"batch={batch_id}")


def _summary(spark: SparkSession, out_root: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(_folder(out_root, batch_id))


def current_summaries(spark: SparkSession, out_root: str) -> DataFrame:
    """The branch summaries after the latest micro-batch."""
    written = spark.read.parquet(os.path.join(out_root, "summaries"))
    latest = written.agg(F.max("batch")).first()[0]
    return written.where(F.col("batch") == latest).drop("batch")
