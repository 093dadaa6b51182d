"""Views of the locations table: branches, their members, the central warehouse.

``locations`` is a configuration table whose size is checked on load, so the
frames derived here are safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BRANCH, CENTRAL, UNLISTED = "branch", "central", "unlisted"


def branch_members(locations: DataFrame) -> DataFrame:
    """``warehouse, branch_id, member_pos`` of every branch member."""
    return F.broadcast(
        locations.where((F.col("kind") == BRANCH) & F.col("branch_id").isNotNull())
        .select("warehouse", "branch_id", "member_pos")
    )


def branches(locations: DataFrame) -> DataFrame:
    """One row per ``branch_id`` of kind branch."""
    return F.broadcast(branch_members(locations).select("branch_id").distinct())


def central_labels(locations: DataFrame) -> DataFrame:
    """Label(s) of the central warehouse."""
    return F.broadcast(locations.where(F.col("kind") == CENTRAL).select("warehouse"))


def listed_labels(locations: DataFrame) -> DataFrame:
    """Labels of kind central or branch: the warehouses the forms look at."""
    return F.broadcast(
        locations.where(F.col("kind").isin(CENTRAL, BRANCH)).select("warehouse").distinct()
    )
