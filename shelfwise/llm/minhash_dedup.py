"""Near-duplicate documents by bottom-k sketches of their word shingles.

Every shingle has one hash. A document keeps its ``KEPT`` smallest hashes; for
two documents, the share of the smallest hashes of both together that both have
estimates their similarity. Documents that keep a common hash meet in its
inverted list, where pairs are compared by sketch first and then by full shingle
sets (see ``linking``). Hashes in more than
``COMMON`` sketches (passages that many texts share) only make lists for
documents that have little else. No list is cut short, and links count only if
the full sets confirm them.

A null text or one without words has no shingles and no links. Rows with a null
doc_id come back as they are, without a component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.linking import Stage, link_groups, meet_in_blocks

KEPT = 128
KEYS = 8
COMMON = 100
LONG_LIST, KEPT_LONG = 32, 512
SHINGLES_AT_ONCE = 1_000_000
MARKS = 1 << 24
ODD = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio as a 64-bit fraction
MARGIN = 0.12  # nearly four standard errors of the estimate from ``KEPT`` hashes


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    """The distinct hashes of ``size`` consecutive words, or of all words if fewer, in ascending order."""
    import xxhash

    words = (text or b"").lower().split()  # both know ASCII only
    if len(words) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], np.uint64).view(np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    windows = hashes[: len(words) - size + 1]
    for k in range(1, size):
        windows = windows * ODD + hashes[k : len(words) - size + 1 + k]
    windows = (windows ^ windows >> np.uint64(32)) * ODD
    return np.unique((windows ^ windows >> np.uint64(29)).view(np.int64))


def digest(shingles: np.ndarray) -> bytes:
    import xxhash

    return xxhash.xxh3_128_digest(shingles.tobytes())


def map_shingles(docs: DataFrame, size: int, columns: dict[str, tuple[str, Callable]]) -> DataFrame:
    """``id`` of each document, with columns (their type, and a function) made from its shingles."""
    schema = "id long, " + ", ".join(f"{name} {kind}" for name, (kind, _) in columns.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [{"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.list_(pa.int64())) for kind, _ in columns.values()]

        def result(ids: list, rows: list[tuple]) -> pa.RecordBatch:
            arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *arrays], ["id", *columns])

        ids, rows, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = shingle_hashes(text.as_py(), size)
                ids.append(doc_id)
                rows.append(tuple(make(shingles) for _, make in columns.values()))
                held += len(shingles)
                if held > SHINGLES_AT_ONCE:
                    yield result(ids, rows)
                    ids, rows, held = [], [], 0
        if ids:
            yield result(ids, rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, schema)


def list_keys(sketches: DataFrame, stage: Stage) -> DataFrame:
    """``id, keys, weight``: the lists each document goes into, and how common its hashes are."""
    # Written first: Spark then knows its size, and can leave the sketches where they are.
    common = stage(
        sketches.select(F.explode("sketch").alias("key")).groupBy("key").count()
        .where(F.col("count") > COMMON)
    )
    known = (
        sketches.select("id", F.explode("sketch").alias("key")).join(common, "key")
        .groupBy("id").agg(F.sort_array(F.collect_list("key")).alias("common"), F.sum("count").alias("met"))
    )
    few = F.size("rare") < 0.4 * F.size("sketch")
    return (
        sketches.join(known, "id", "left")
        .withColumn("rare", F.array_except("sketch", F.coalesce("common", F.array().cast("array<bigint>"))))
        .withColumn("keys", F.slice("rare", 1, KEYS))
        .select(
            "id",
            F.when(few, F.concat("keys", F.slice("common", 1, KEYS))).otherwise(F.col("keys")).alias("keys"),
            (F.coalesce("met", F.lit(0)) / F.size("sketch")).alias("weight"),
        )
    )


def overlap(a: str, b: str, n_a: str, n_b: str) -> Column:
    """The similarity of two whole sets."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.col(n_a) + F.col(n_b) - common)


def estimates(sketches: list[np.ndarray], n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all pairs of sketches, the estimated similarity of their sets, and how far it may be too low.

    Up to the smaller of two sketches' largest hashes both are complete, and so is their union.
    ``n`` are the sizes of the whole sets; a set that is no larger than its sketch is known whole.
    """
    sizes = np.array([len(s) for s in sketches])
    _, column, times = np.unique(np.concatenate(sketches), return_inverse=True, return_counts=True)
    shared = (times > 1)[column]
    has = np.zeros((len(sketches), int((times > 1).sum())), np.float32)
    has[np.repeat(np.arange(len(sketches)), sizes)[shared], (np.cumsum(times > 1) - 1)[column[shared]]] = 1
    common = (has @ has.T).astype(float)
    whole = sizes >= n
    last = np.where(whole, np.iinfo(np.int64).max, np.array([s[-1] for s in sketches], np.int64))
    within = np.stack([np.searchsorted(s, last, "right") for s in sketches])
    least = np.minimum(sizes[:, None], sizes)
    margin = np.where(whole[:, None] & whole, 2 / least, MARGIN * np.sqrt(KEPT / np.minimum(least, KEPT_LONG)))
    return common / (within + within.T - common), margin


def similar_pairs(rows: pa.Table, similarity: float) -> pa.RecordBatch:
    """The likely links ``a, b`` between parts, among rows of the same list and two blocks.

    A pair that shares several lists comes from the one of least key only.
    """
    ids, n, part, key, low, high, own = (rows.column(c).to_numpy() for c in ("id", "n", "part", "key", "low", "high", "own"))
    found, margin = estimates([s.values.to_numpy() for s in rows.column("sketch")], n)
    differ = lambda values: values[:, None] != values
    ok = found >= similarity - margin
    ok &= np.minimum(n[:, None], n) >= similarity * np.maximum(n[:, None], n)
    ok &= differ(part) & ~differ(key) & ~differ(low) & ~differ(high) & (differ(own) | (low == high))
    a, b = np.nonzero(np.triu(ok, 1))
    lists = np.full((len(ids), 2 * KEYS), np.iinfo(np.int64).max)
    for row, keys in zip(lists, rows.column("keys")):
        row[: len(keys)] = keys.values.to_numpy()
    both = (lists[a][:, :, None] == lists[b][:, None, :]).any(axis=2)
    once = np.where(both, lists[a], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max) == key[a]
    a, b = ids[a[once]], ids[b[once]]
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def candidates(rows: DataFrame, similarity: float) -> DataFrame:
    """The likely links ``a, b`` between the parts of each list.

    Half a hash is enough to compare two documents. Long lists get longer sketches, which hold most sets
    whole: there, many documents may be almost similar enough, and each of their pairs would need its full sets.
    """
    kept = F.when(F.col("total") > LONG_LIST, KEPT_LONG).otherwise(KEPT)
    halves = F.transform(F.slice("shingles", F.lit(1), kept), lambda h: F.shiftright(h, 32).cast("int"))
    rows = rows.withColumns({"sketch": halves, "n": F.size("shingles").cast("long")})
    return meet_in_blocks(rows, ["n", "keys", "sketch"], lambda group: similar_pairs(group, similarity))


def marked(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows whose ``column`` is in the only column of ``ids``, and a few others, without moving rows between tasks.

    Each id marks one of ``MARKS`` bits by its hash. All tasks get the bits, whose size stays the same for any corpus.
    """
    bit = lambda c: F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(MARKS))
    word, place = lambda c: F.floor(bit(c) / 64), lambda c: (bit(c) % 64).cast("int")
    ids = ids.toDF("_id")
    marks = ids.groupBy(word("_id").alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place("_id"))).alias("_marks"))
    found = rows.join(F.broadcast(marks), word(column) == F.col("_word")).where(F.getbit("_marks", place(column)) == 1)
    return found.select(rows.columns)


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    side = lambda c: marked(sets, "id", pairs.select(c)).select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}"), F.size("shingles").alias(f"n_{c}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").where(overlap("set_a", "set_b", "n_a", "n_b") >= similarity).select("a", "b")


def near_duplicates(docs: DataFrame, stage: Stage, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per document: the smallest doc_id that links lead to."""
    base = stage(map_shingles(docs, size, {
        "n_shingles": ("long", len),
        "sketch": ("array<long>", lambda shingles: shingles[:KEPT]),
        "digest": ("binary", digest),
    }).withColumnRenamed("id", "doc_id"))
    same = ["n_shingles", "digest"]
    classes = stage(base.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id")).where("id is not null"))
    sketches = stage(base.select(F.col("doc_id").alias("id"), "sketch").join(classes.select("id"), "id"))
    members = stage(base.select("doc_id", *same))
    stage.done(base)

    keys = stage(list_keys(sketches, stage))
    stage.done(sketches)
    lists = keys.select("id", "weight", F.explode("keys").alias("key"))
    shared = lists.groupBy("key").count().where("count > 1").select("key")
    lists = stage(lists.join(shared, "key"))
    texts = marked(docs.select("doc_id", "text"), "doc_id", lists.select("id"))
    sets = stage(map_shingles(texts, size, {"shingles": ("array<long>", lambda shingles: shingles)}))
    confirm = lambda pairs: confirmed(stage(pairs), sets, similarity)

    def compare(rows: DataFrame) -> DataFrame:
        rows = stage(rows)
        known = keys.select("id", "keys").join(marked(sets, "id", rows.select("id")), "id")
        return confirm(candidates(rows.join(known, "id"), similarity).distinct())

    found = link_groups(lists, compare, confirm, stage)
    named = classes.join(found, F.col("id") == F.col("node"), "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    return stage.last(
        members.join(named, same, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
