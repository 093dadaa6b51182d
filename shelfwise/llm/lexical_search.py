"""Ranked lexical search, term at a time, with a limited number of accumulators.

Documents are read once: each becomes a short list of the queries' terms that
it holds. Term weights need counts over all documents, so those lists are
written, summed up and read again. Each task then ranks its own documents for
every query: it takes a query's terms from the rarest to the commonest and adds
each posting's score to the document's accumulator. Once the terms left cannot
lift a new document to the k-th best partial score, no more accumulators are
made, and only those that exist are updated, so every score that counts is
exact. What the task has found so far raises that threshold for its next
documents. The best k of each task are ranked at the end.

Terms are runs of ASCII digits, ASCII letters in lower case and all non-ASCII
characters. Queries are taken in blocks of bounded size, each a pass over the
documents. A null or empty text has no terms and finds nothing; equal scores
rank by the smaller document id; several queries with one id are one query with
all their terms. An empty table of either kind gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.topk import top_k_per_group

#: Text of the queries that one pass takes on; their terms are sent to every task.
QUERY_BYTES = 16 << 20

_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order."""
    return (text or "").encode().translate(_FOLD).split()


def weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms, terms, counts``: each document's length and the known terms it holds."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            sizes, held, counts, ends = [], [], [], [0]
            for text in batch.column("text"):
                words = terms(text.as_py())
                found = Counter(map(number, words))
                found.pop(None, None)
                sizes.append(len(words))
                held.extend(found)
                counts.extend(found.values())
                ends.append(len(held))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c, pa.int32())) for c in (held, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def best_documents(
    query: list[tuple[int, int]], lists: dict[int, tuple[np.ndarray, np.ndarray]], size: int, k: int, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the documents that may be among the k best of one query.

    ``query`` has its terms and their repeats, rarest first; ``lists`` has each
    term's places and scores among ``size`` documents; ``least`` is a score that
    k documents elsewhere already reach.
    """
    held = [(lists[t][0], lists[t][1] * repeats) for t, repeats in query if t in lists]
    # What a document can still get from each term on: it falls, and the threshold doesn't.
    rest = np.cumsum([int(scores.max()) for _, scores in reversed(held)])[::-1]
    total, threshold = np.zeros(size, np.int64), max(least, 1)
    for (places, scores), left in zip(held, rest):
        if left < threshold:
            started = total[places] > 0
            total[places[started]] += scores[started]
            continue
        total[places] += scores
        reached = total[total > 0]
        if len(reached) >= k:
            threshold = max(threshold, int(np.partition(reached, -k)[-k]))
    found = np.flatnonzero(total >= threshold)
    return found, total[found]


def _lists(batch: pa.RecordBatch, weights: np.ndarray, documents: int, all_terms: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Each term's places among the documents of a batch and the scores there."""
    held = batch.column("terms")
    place = np.repeat(np.arange(batch.num_rows), np.diff(held.offsets.to_numpy()))
    term, count = held.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
    damping = 25 + 75 * batch.column("n_terms").to_numpy() * documents // all_terms
    scores = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * damping[place]))
    order = np.argsort(term, kind="stable")
    found, starts = np.unique(term[order], return_index=True)
    return {int(t): (place[part], scores[part]) for t, part in zip(found, np.split(order, starts[1:]))}


def _search(docs: DataFrame, queries: list, stage: Callable[[DataFrame], DataFrame], k: int) -> DataFrame:
    """The best k of each task for a block of queries: ``query, doc_id, score``, queries by their place."""
    asked = [Counter(terms(text)) for text in queries]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*asked)))}
    held = stage(postings(docs, numbers))
    documents, all_terms = held.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([weight(documents, int(n)) for n in holding], np.int64)
    rarest_first = [sorted(((numbers[t], n) for t, n in q.items()), key=lambda e: (holding[e[0]], e[0])) for q in asked]
    sent = docs.sparkSession.sparkContext.broadcast((weights, rarest_first))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = sent.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for batch in batches:
            lists, ids = _lists(batch, weights, documents, all_terms), batch.column("doc_id").to_numpy()
            for q, query in enumerate(queries):
                own_ids, own_scores = best[q]
                places, scores = best_documents(query, lists, len(ids), k, int(own_scores[-1]) if len(own_scores) == k else 0)
                own_ids, own_scores = np.concatenate([own_ids, ids[places]]), np.concatenate([own_scores, scores])
                top = np.lexsort((own_ids, -own_scores))[:k]
                best[q] = own_ids[top], own_scores[top]
        for q, (own_ids, own_scores) in enumerate(best):
            yield pa.RecordBatch.from_pydict({"query": np.full(len(own_ids), q), "doc_id": own_ids, "score": own_scores})

    return held.where("size(terms) > 0").mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, stage: Callable[[DataFrame], DataFrame], k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the k best documents of each query with a score above 0.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; ``stage`` writes a table and
    returns it.
    """
    spark = docs.sparkSession
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // QUERY_BYTES)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        asked: dict = {}
        for item, text in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect():
            asked[item] = f"{asked.get(item, '')} {text or ''}"
        names = spark.createDataFrame(list(enumerate(asked)), "query long, item_id long")
        best = _search(docs, [*asked.values()], stage, k).join(F.broadcast(names), "query")
        found = found.unionByName(best.drop("query"))
    ranked = top_k_per_group(found, ["item_id"], [F.desc("score"), F.col("doc_id")], k, ["doc_id"])
    return ranked.select("item_id", "rank", "doc_id", "score")
