"""Cut a corpus into shards of nearly equal size by histogram sort.

Rows are ordered by (hash of the text, doc_id), so equal texts lie next to each
other. Boundaries between shards are found without sorting: each pass places a
few probe keys in every open interval, counts the exact bytes below each probe
in one distributed aggregation, and keeps the interval around the wanted size.
A boundary is final once its bytes are within the tolerance. Where one text's
copies are larger than that, the search goes on inside them by doc_id. The search
only looks for the ends of shards, so its plan doesn't grow with the corpus. Then
the rows move, once, into pieces: a shard's rows of one range of hashes, in several
parts by doc_id where copies make the range large. The first slot of each piece is
known from the counts.

Null or empty texts are rows of the overhead size alone. Rows equal in text and
doc_id stay together. A null doc_id sorts first. An empty table gives an empty one.
Columns of the input named like an added column are replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOW, HIGH = -(2**63), 2**63 - 1
PROBES = 15


def with_shard_keys(docs: DataFrame, overhead: int = 8) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus ``overhead``) and the sort key ``_hash``, ``_id``."""
    return docs.withColumns({
        "size": (F.coalesce(F.octet_length("text"), F.lit(0)) + overhead).cast("long"),
        "_hash": F.xxhash64("text"),
        "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(LOW)),
    })


Key = tuple[int, int]  # (hash, doc_id)


@dataclass
class Bin:
    """The rows from one probe key up to the next: exact sums and the range of their keys."""

    start: Key
    end: Key
    below: int
    size: int
    hashes: Key
    ids: Key

    def probes(self) -> list[Key]:
        """Keys that divide the bin evenly: between texts, or between the copies of its only text."""
        low_hash, high_hash = self.hashes
        inside = low_hash == high_hash
        low, high = self.ids if inside else self.hashes
        at = sorted({low + max(1, (high - low) * i // PROBES) for i in range(1, PROBES + 1)}) if low < high else []
        return [(low_hash, p) if inside else (p, LOW) for p in at]

    def nearest(self, wanted: float) -> tuple[float, Key]:
        """How far the nearer end of the bin is from the wanted bytes, and its key."""
        return min((abs(self.below - wanted), self.start), (abs(self.below + self.size - wanted), self.end))


def with_interval(keyed: DataFrame, keys: list[tuple[int, int]], name: str) -> DataFrame:
    """Add how many of the sorted ``keys`` are at or below the row's key, by binary search."""
    longs = lambda values: F.expr(f"array({', '.join(f'{v}L' for v in values)})")
    keyed = keyed.withColumn(name, F.lit(0))
    if not keys:
        return keyed
    hashes, ids = longs(k[0] for k in keys), longs(k[1] for k in keys)
    for step in (1 << i for i in reversed(range(len(keys).bit_length()))):
        at = F.col(name) + (step - 1)
        reached = (F.get(hashes, at) < F.col("_hash")) | ((F.get(hashes, at) == F.col("_hash")) & (F.get(ids, at) <= F.col("_id")))
        keyed = keyed.withColumn(name, F.when(reached, F.col(name) + step).otherwise(F.col(name)))
    return keyed


def histogram(keyed: DataFrame, keys: list[Key]) -> list[Bin]:
    """The bins between the sorted ``keys`` that hold rows."""
    ends = [f(c).alias(f"{f.__name__}{c}") for c in ("_hash", "_id") for f in (F.min, F.max)]
    sums = with_interval(keyed, keys, "i").groupBy("i").agg(F.sum("size").alias("size"), *ends)
    edges, bins, below = [(LOW, LOW), *keys, (HIGH, HIGH)], [], 0
    for r in sorted(sums.collect(), key=lambda r: r.i):
        bins.append(Bin(edges[r.i], edges[r.i + 1], below, r["size"], (r.min_hash, r.max_hash), (r.min_id, r.max_id)))
        below += r["size"]
    return bins


def splitters(keyed: DataFrame, shares: list[float], tolerance: float) -> list[Key]:
    """Sort keys below which the given shares of all bytes lie, each within ``tolerance`` bytes
    or as near as the rows allow."""
    bins = histogram(keyed, [])
    if not bins:
        return [(LOW, LOW) for _ in shares]
    wanted = {s: s * bins[0].size for s in shares}
    found: dict[float, Key] = {}
    while len(found) < len(wanted):
        probes: set[Key] = set()
        for share in wanted.keys() - found.keys():
            around = next(b for b in reversed(bins) if b.below <= wanted[share])
            error, key = around.nearest(wanted[share])
            if error > tolerance and around.probes():
                probes.update([around.start, around.end], around.probes())
            else:
                found[share] = key
        if probes:
            bins = histogram(keyed, sorted(probes))
    return [found[s] for s in shares]


def shard_documents(
    docs: DataFrame,
    stage: Callable[[DataFrame], DataFrame],
    shards: int = 24,
    tolerance: float = 0.005,
    piece_bytes: int = 256 << 20,
) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps).

    Shards differ from the mean by about ``tolerance`` of it, or by one row. A
    shard is written in pieces of about ``piece_bytes`` or less. The two tables of
    ranges and pieces are broadcast: they have some 50 bytes for each piece.
    ``stage`` keeps the sizes and keys, so that the counting passes do not read
    the texts again.
    """
    keyed = with_shard_keys(docs.drop("_parts", "_before"))
    keys = stage(keyed.select("size", "_hash", "_id"))
    total = sum(b.size for b in histogram(keys, []))
    cuts = splitters(keys, [i / shards for i in range(1, shards)], tolerance * total / shards / 2)
    bits = (total // piece_bytes).bit_length()
    in_range = lambda df: df.withColumn("_range", F.shiftright("_hash", 64 - bits) if bits else F.lit(0).cast("long"))
    large = (
        in_range(keys).groupBy("_range").agg(F.ceil(F.sum("size") / piece_bytes).alias("_parts")).where("_parts > 1")
    )
    piece = ["shard", "_range", "_part"]

    def in_pieces(df: DataFrame) -> DataFrame:
        part = F.coalesce(F.pmod(F.xxhash64("_id"), F.col("_parts")), F.lit(0).cast("long"))
        return in_range(with_interval(df, cuts, "shard")).join(F.broadcast(large), "_range", "left").withColumn("_part", part).drop("_parts")

    earlier = Window.partitionBy("shard").orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = in_pieces(keys).groupBy(*piece).agg(F.count("*").alias("_n"))
    first = counts.select(*piece, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    order = Window.partitionBy(*piece).orderBy("_hash", "_id")
    return (
        in_pieces(keyed)
        .withColumn("_row", F.row_number().over(order) - 1)
        .join(F.broadcast(first), piece)
        .withColumn("slot", (F.col("_before") + F.col("_row")).cast("long"))
        .drop("_hash", "_id", "_range", "_part", "_row", "_before")
    )
