"""Exact top-k by inner product with a vector-approximation file.

Every component is kept as a small cell number as well. From the cells alone
come an upper and a lower bound of each score; exact vectors are then read in
the order of their upper bounds, until the k-th best exact score is above every
bound that is left. Equal scores rank by the smaller id.

Queries and vectors are dealt into blocks, each pair of blocks is one bounded
task that returns its k best per query, and the last step ranks those. So every
query meets every vector, but no pairs are written out.

Vectors that are null or hold null or non-finite components take no part, nor do
rows with a null id. Rows that share an id count as one, with the smallest vector. A
query only meets vectors of its own length. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 2_048
QUERIES_AT_ONCE = 256
CELLS = 64


def integer_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, v``: the vectors with each component x as floor(256 * x)."""
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return table.where(F.col(vector).isNotNull() & sound).select(
        F.col("vec_id").cast("long"), F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long")).alias("v")
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _read(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids in order, their vectors, and where these stand in ``rows``."""
    ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["v"])
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.unique(ids[order], return_index=True)[1]]
    return ids[order], vectors[order], order


def bounds(queries: np.ndarray, cells: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score that each query and cell vector can have."""
    low = cells.astype(np.float64) * width
    up, down = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
    least = up @ low.T + down @ (low + (width - 1)).T
    return least, least + np.abs(queries).sum(1, keepdims=True) * float(width - 1)


def best_of(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, most: np.ndarray, k: int):
    """The k best (id, score) of one query, reading vectors by falling upper bound."""
    others = ids != own
    sure = np.partition(least[others], -k)[-k] if others.sum() > k else -np.inf
    order = np.flatnonzero(others & (most >= sure))
    order = order[np.argsort(-most[order], kind="stable")]
    found_ids, scores, step = ids[:0], np.empty(0, np.int64), 4 * k
    for i in range(0, len(order), step):
        if len(scores) == k and most[order[i]] < scores[-1]:
            break
        part = order[i : i + step]
        found_ids = np.concatenate([found_ids, ids[part]])
        scores = np.concatenate([scores, vectors[part] @ query])
        top = np.lexsort((found_ids, -scores))[:k]
        found_ids, scores = found_ids[top], scores[top]
    return found_ids, scores


def top_k(table: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's k best vectors but its own.

    Both tables have ``vec_id`` and the integer vector ``v``.
    """
    table, queries = table.where("vec_id is not null"), queries.where("vec_id is not null")
    counted = table.agg(F.count("*"), F.max(F.expr("greatest(array_max(v), -array_min(v))"))).first()
    blocks = max(1, -(-counted[0] // VECTORS_PER_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    width = max(1, -(-2 * (counted[1] or 0) // CELLS))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("v").alias("length")
    cells = F.transform("v", lambda x: F.floor(x / width).cast("int")).alias("cells")
    stored = table.select("vec_id", "v", cells, length, deal(blocks).alias("block")).withColumn("part", every(query_blocks))
    asked = queries.select("vec_id", "v", length, deal(query_blocks).alias("part")).withColumn("block", every(blocks))

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(asked) and len(stored) and asked["length"][0].as_py():
            ids, vectors, order = _read(stored)
            cells = _matrix(stored["cells"])[order]
            query_ids, wanted, _ = _read(asked)
            for i in range(0, len(wanted), QUERIES_AT_ONCE):
                part = wanted[i : i + QUERIES_AT_ONCE]
                least, most = bounds(part, cells, width)
                for j, query in enumerate(part):
                    found, scores = best_of(query, query_ids[i + j], ids, vectors, least[j], most[j], k)
                    out[0].append(np.full(len(found), query_ids[i + j]))
                    out[1].append(found)
                    out[2].append(scores)
        columns = [np.concatenate(c) if c else np.empty(0, np.int64) for c in out]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ("part", "block", "length")
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
