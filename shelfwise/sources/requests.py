"""Order requests typed into the forms by branch managers.

A (branch, code) cell can be entered several times; the latest entry wins
(ties to the larger request id) and an entry with no quantity clears the cell.
The latest entry is a ``max`` over a struct ordered by (entered_at,
request_id), an aggregation that is commutative and idempotent: merging
batches in any order, or one batch twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import trim_blanks

REQUEST_COLUMNS = ["branch_id", "code", "request_id", "requested_qty", "entered_at"]


def request_entries(order_requests: DataFrame) -> DataFrame:
    """Entries with trimmed codes, one per request id (repeats are identical copies)."""
    return order_requests.distinct().withColumn("code", trim_blanks("code"))


def latest_entries(entries: DataFrame) -> DataFrame:
    """Winning entry per (branch_id, code), cleared cells included as null quantity."""
    agg = entries.groupBy("branch_id", "code").agg(
        F.max(F.struct("entered_at", "request_id", "requested_qty")).alias("_w")
    )
    return agg.select(
        "branch_id", "code", F.col("_w.request_id").alias("request_id"),
        F.col("_w.requested_qty").alias("requested_qty"), F.col("_w.entered_at").alias("entered_at"),
    )


def current_requests(order_requests: DataFrame) -> DataFrame:
    """Present requests: the winning entry of each cell unless it cleared the cell."""
    return latest_entries(request_entries(order_requests)).where(
        F.col("requested_qty").isNotNull()
    ).select(*REQUEST_COLUMNS)
