"""SentencePiece BPE encoding and decoding by a table of last tokens.

Merging a text up to some place gives tokens of which the last one is unique.
So the table needs one token for each prefix: an automaton finds the pieces that
end there, and the right one is that which stays whole next to the last token of
the prefix before it. Two neighbours stay whole if merging their joined text
gives them back; the answer is kept for each pair. The ids are then read off
backwards, in time linear in the text.

Blanks count as the character U+2581, and one more stands before the text.
Where no piece has it after another character, texts are cut before it and what
a worker has encoded is kept, up to ``KEPT_CHARACTERS``. Characters without a
piece become one id per byte. A null text counts as empty and an empty text has
no ids. Columns named ``ids`` or ``decoded`` are replaced.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from shelfwise.llm.byte_bpe import groups

BLANK = "▁"
KEPT_CHARACTERS = 10_000_000
KEPT_PAIRS = 1_000_000
CHARACTERS_AT_ONCE = 4_000_000

# Each byte that is no UTF-8 decodes to one replacement character.
codecs.register_error("replace_bytes", lambda e: ("\ufffd", e.start + 1))


class UnsupportedModel(ValueError):
    """The model doesn't encode by merging pieces of unchanged text."""


class Codec:
    """The pieces of a model, with the units and pairs met so far."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2 as proto

        parsed = proto.ModelProto.FromString(model)
        spec, trained, kind = parsed.normalizer_spec, parsed.trainer_spec, proto.ModelProto.SentencePiece
        unchanged = not spec.precompiled_charsmap and not spec.remove_extra_whitespaces and spec.escape_whitespaces
        known = {p.type for p in parsed.pieces} <= {kind.NORMAL, kind.BYTE, kind.CONTROL, kind.UNKNOWN}
        if trained.model_type != trained.BPE or not trained.byte_fallback or trained.treat_whitespace_as_suffix or not (unchanged and known):
            raise UnsupportedModel("only BPE models with byte fallback that leave texts as they are")
        self.start = " " if spec.add_dummy_prefix else ""
        self.pieces = [p.piece if p.type == kind.NORMAL else "" for p in parsed.pieces]
        self.rank = {p.piece: -p.score for p in parsed.pieces if p.type == kind.NORMAL}
        self.byte_ids = [i for i, p in enumerate(parsed.pieces) if p.type == kind.BYTE]
        self.bytes = [p.replace(BLANK, " ").encode() for p in self.pieces]
        for value, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([value])
        automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if piece:
                automaton.add_word(piece, (len(piece), i))
        automaton.make_automaton()
        self.endings = automaton.iter
        characters = set().union(*self.pieces)
        # No token reaches over a line break that is in no piece, nor into blanks that only start pieces.
        ends = "" if "\n" in characters else "\n"
        apart = not any(BLANK in piece.lstrip(BLANK) for piece in self.pieces)
        self.cut = re.compile(f"[ {BLANK}]*[^ {BLANK}{ends}]+|[ {BLANK}]+|\n" if apart else "(?s:.+)").findall
        self.kept: dict[str, bytes] = {}
        self.room = KEPT_CHARACTERS
        self.pairs: dict[int, bool] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces that the characters of a short text merge to: the best pair first, of equals the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.rank.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == float("inf"):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stays(self, before: int, piece: int) -> bool:
        """Whether a piece stays whole, after the token ``before`` or after none (-1)."""
        parts = [self.pieces[i] for i in (before, piece) if i >= 0]
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        fits = self.pairs[before * len(self.pieces) + piece] = self.merge("".join(parts)) == parts
        return fits

    def encode_unit(self, unit: str) -> bytes:
        text, size, pairs = unit.replace(" ", BLANK), len(self.pieces), self.pairs
        last = [-1] * (len(text) + 1)  # of each prefix; -1 after a character without a piece
        for end, (length, piece) in self.endings(text):
            if last[end + 1] < 0:
                before = last[end + 1 - length]
                fits = pairs.get(before * size + piece)
                if fits or fits is None and self.stays(before, piece):
                    last[end + 1] = piece
        ids, at = array("i"), len(text)
        while at:
            if (piece := last[at]) >= 0:
                ids.append(piece)
                at -= len(self.pieces[piece])
            else:
                at -= 1
                ids.extend(self.byte_ids[b] for b in reversed(text[at].encode()))
        ids.reverse()
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        if not text:
            return b""
        units = self.cut(self.start + text)
        if self.room < 0:
            self.kept.clear()
            self.room = KEPT_CHARACTERS
        for unit in set(units):
            if unit not in self.kept:
                self.kept[unit] = self.encode_unit(unit)
                self.room -= len(unit)
        return b"".join(map(self.kept.__getitem__, units))

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for, without the blank before it."""
        ids = memoryview(ids).cast("i")
        text = b"".join(map(self.bytes.__getitem__, ids))
        if self.start and ids and self.pieces[ids[0]].startswith(BLANK):
            text = text[1:]
        return text.decode("utf-8", "replace_bytes")


_codecs: dict[bytes, Codec] = {}


def codec(model: bytes) -> Codec:
    """This worker's codec for a model; a worker keeps one between tasks."""
    if model not in _codecs:
        _codecs.clear()
        _codecs[model] = Codec(model)
    return _codecs[model]


def encode_documents(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (array<int>) and ``decoded``, the text that the ids give back, in place of the text."""
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in docs.columns if c not in (text, "ids", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            for part in groups(texts, CHARACTERS_AT_ONCE):
                ids = [own.encode(t) for t in texts[part]]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(ids), np.int32))
                columns = [batch.column(c).slice(part.start, part.stop - part.start) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, lists, pa.array(map(own.decode, ids), pa.string())], [*kept, "ids", "decoded"])

    return docs.select(*kept, text).mapInArrow(run, docs.select(*kept).schema.add("ids", ArrayType(IntegerType())).add("decoded", "string"))
