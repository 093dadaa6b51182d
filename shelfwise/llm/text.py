"""Words and lines of a text as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of anything but the ASCII blanks.
BLANKS = r"\x20\x09-\x0D"


def words(text: str | Column) -> Column:
    """The words of a text in order; none for null."""
    parts = F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), f"[{BLANKS}]+")
    return F.array_remove(parts, "")


def word_count(text: str) -> Column:
    """How many words a text has: 0 for null."""
    return F.size(words(text)).cast("long")


def ascii_lower(text: str) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def window_hashes(hashes: str, size: int) -> Column:
    """One hash for each run of ``size`` consecutive word hashes; none if there are fewer words."""
    last = F.size(hashes) - size
    at = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)])
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), at)).otherwise(F.array().cast("array<bigint>"))
