"""Warehouse label parsing.

Labels read ``<id> - <name>[ - <suffix>]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_name(col: Column | str) -> Column:
    """Second ``' - '``-separated part of a label, null when there is none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get(F.split(c, " - "), 1)
