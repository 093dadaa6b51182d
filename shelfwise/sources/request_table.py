"""The current order-request table, maintained by merging batches of entries.

The table keeps the winning entry of each cell, cleared cells included, so an
older entry that arrives later can never bring a cleared cell back. A merge is
the winner over the table and the batch: the order of batches doesn't matter,
and merging one again changes nothing. Each merge publishes a whole new version
of the table, which has at most a row for each product on each branch's form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.publishing import PublishedTable
from shelfwise.sources.requests import REQUEST_COLUMNS, latest_entries, request_entries


class RequestTable:
    def __init__(self, spark: SparkSession, root: str):
        self.published = PublishedTable(spark, root)

    def merge(self, order_requests: DataFrame) -> None:
        """Merge a batch of request entries, of any size."""
        winners = latest_entries(request_entries(order_requests))
        if self.published.version() is not None:
            winners = latest_entries(self.published.read().unionByName(winners))
        self.published.publish(winners)

    def current(self) -> DataFrame:
        """Present requests: winning entry per (branch_id, code) unless cleared."""
        return self.published.read().where(F.col("requested_qty").isNotNull()).select(*REQUEST_COLUMNS)
