"""Byte-level BPE encoding and decoding as DuckDB queries inside Spark tasks.

Texts are cut by the split pattern; each piece is encoded on its own. A
recursive query joins the rows of neighbouring tokens and their positions with
the merge table, and contracts each piece's leftmost pair of lowest rank until
no pair is left. Decoding joins ids with the vocabulary and puts the bytes
together in order.

Words repeat, so a worker keeps what it has encoded, up to ``KEPT_PIECES``. Most
texts are first cut before their blanks, where the split pattern cuts too unless
more white space follows; texts where it does are cut by the pattern alone.
The rows of a piece grow with the square of its length while it contracts;
pieces of more than ``LONGEST_ROWS`` bytes, rare in any text, take the tokenizer
library's merge loop, which gives the same ids. A null text counts as empty and
an empty text has no ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_PIECES = 1_200_000
LONGEST_ROWS = 200
PIECES_AT_ONCE = 100_000
TOKENS_AT_ONCE = 1_000_000

CONTRACT = """
WITH RECURSIVE words(piece, ids) AS (
    SELECT piece, ids FROM start
    UNION ALL
    SELECT piece, ids[: best & 255] || [best >> 8] || ids[(best & 255) + 3 :]
    FROM words JOIN (
        SELECT piece, min((merged << 8) + pos) AS best
        FROM (
            SELECT piece, unnest(ids[:-2]) AS id, unnest(ids[2:]) AS after, unnest(range(len(ids) - 1)) AS pos FROM words
        ) JOIN merges ON first = id AND second = after
        GROUP BY piece
    ) USING (piece)
)
SELECT arg_min(ids, len(ids)) AS ids FROM words GROUP BY piece ORDER BY piece
"""

DECODE = """
SELECT text, string_agg(bytes, '' ORDER BY pos) AS bytes FROM ids JOIN vocabulary USING (id) GROUP BY text
"""


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """The ranks file: a token in base64 and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """The vocabulary in an in-memory DuckDB, with the pieces encoded so far."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb
        import regex

        self.ranks, self.split = ranks, regex.compile(PATTERN).findall
        self.kept: dict[str, bytes] = {}  # ids by piece, and by stretch from one blank to the next
        self.loose: set[str] = set()  # stretches that may share a run of white space with their neighbours
        pairs = [
            (ranks[t[:i]], ranks[t[i:]], rank)
            for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        ]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        columns = zip(("first", "second", "merged"), zip(*pairs)) if pairs else [(n, []) for n in ("first", "second", "merged")]
        self._table("merges", {n: np.array(v, np.int32) for n, v in columns})
        # DuckDB joins strings, not bytes: byte n is written as character n.
        self._table("vocabulary", {"id": np.array([*ranks.values()], np.int32), "bytes": [t.decode("latin-1") for t in ranks]})

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    @lru_cache(maxsize=1)
    def _library(self):
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces into ``kept``."""
        single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        short = []
        for piece in pieces:
            if len(raw := piece.encode()) > LONGEST_ROWS:
                self.kept[piece] = np.array(self._library().encode_ordinary(piece), "<u4").tobytes()
            else:
                short.append((piece, raw))
        for i in range(0, len(short), PIECES_AT_ONCE):
            part = short[i : i + PIECES_AT_ONCE]
            ends = np.cumsum([0, *(len(raw) for _, raw in part)])
            ids = single[np.frombuffer(b"".join(raw for _, raw in part), np.uint8)]
            self._table("start", {"piece": np.arange(len(part)), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)})
            lists = self.db.sql(CONTRACT).to_arrow_table().column("ids").combine_chunks()
            ids, ends = lists.flatten().to_numpy().astype("<u4").tobytes(), (lists.offsets.to_numpy() * 4).tolist()
            for (piece, _), start, stop in zip(part, ends, ends[1:]):
                self.kept[piece] = ids[start:stop]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.kept) > KEPT_PIECES:
            self.kept.clear()
        cut = [t.replace(" ", "\0 ").split("\0") for t in texts]
        seen = {w for words in cut for w in words}
        new = seen - self.kept.keys()
        self.loose.update(w for w in new if w[:1] == " " and (len(w) == 1 or w[1].isspace()))
        loose = seen & self.loose
        whole = {i: self.split(texts[i]) for i, words in enumerate(cut) if "\0" in texts[i] or not loose.isdisjoint(words)}
        split = {w: self.split(w) for w in new - loose}
        pieces = {p for ps in (*split.values(), *whole.values()) for p in ps} - self.kept.keys()
        self.loose.update(p for p in pieces if p[:1] == " " and (len(p) == 1 or p[1].isspace()))
        self.learn([*pieces])
        for word, ps in split.items():
            if len(ps) != 1:
                self.kept[word] = b"".join(map(self.kept.__getitem__, ps))
        return [b"".join(map(self.kept.__getitem__, whole.get(i, words))) for i, words in enumerate(cut)]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        sizes = np.array([len(e) // 4 for e in encoded], np.int32)
        out = [b""] * len(encoded)
        ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)
        self._table("ids", {"text": np.repeat(np.arange(len(encoded)), sizes), "pos": np.arange(len(ids)), "id": ids})
        for text, joined in self.db.execute(DECODE).fetchall():
            out[text] = joined.encode("latin-1")
        return out


_codecs: dict[int, Codec] = {}


def codec(ranks_file: tuple[bytes, ...]) -> Codec:
    """This worker's codec for a ranks file; a worker keeps one between tasks."""
    key = hash(ranks_file)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(read_ranks(list(ranks_file)))
    return _codecs[key]


def groups(texts: list[str], characters: int = TOKENS_AT_ONCE) -> Iterator[slice]:
    """Consecutive texts of together about ``characters``, or a single longer one."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > characters:
            yield slice(start, i)
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield slice(start, len(texts))


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``, the bytes that
    the ids give back, in place of the text."""
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(tuple(f.read().splitlines()))
    kept = [c for c in docs.columns if c not in (text, "ids", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            for part in groups(texts):
                ids = own.encode(texts[part])
                columns = [batch.column(c).slice(part.start, part.stop - part.start) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary()), pa.array(own.decode(ids), pa.binary())], [*kept, "ids", "decoded"])

    schema = docs.select(*kept).schema.add("ids", "binary").add("decoded", "binary")
    return docs.select(*kept, text).mapInArrow(run, schema)
