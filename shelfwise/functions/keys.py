"""Product key normalisation.

Codes and barcodes arrive as text from several exports. Some carry blanks
around them and some went through a spreadsheet that turned ``4800000000017``
into ``4800000000017.0``. Keys therefore compare after trimming surrounding
blanks and dropping one trailing ``.0``. Null stays null and matches nothing.
Warehouse labels and categories are never normalised: they compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_blanks(col: Column | str) -> Column:
    """Remove surrounding blanks (spaces) only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def normalize_key(col: Column | str) -> Column:
    """Trimmed key with one trailing ``.0`` removed."""
    return F.regexp_replace(trim_blanks(col), r"\.0\z", "")
