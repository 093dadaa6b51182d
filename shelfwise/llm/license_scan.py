"""Find licence notices by matching texts against licence templates.

A template is wording with marked regions: ``[optional words]`` may be missing,
``(one|other)`` needs one of its wordings and ``{n}`` stands for up to n words of
anything (a name, a year). All templates are compiled into one automaton over
words, which accepts a text where all mandatory wording of a template stands in
order and exactly. Case and punctuation don't count. A text that opens like a whole
licence and then differs or ends is labelled as modified.

A null text counts as empty. A null or empty text has no labels and score 0. Rows
are scanned one by one, so repeated rows get equal findings and an empty table gives
an empty one. The time grows in proportion to the text.
Columns of the input named like an added column are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

#: Phrases that name a licence by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: The opening grants of licences whose whole text is a template.
OPENINGS = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
}

_fsf = "[{12} as published by the free software foundation {2}]"

#: Standard notices and the whole texts of short licences, with their SPDX names.
TEMPLATES = {
    "mit": [
        "under the [terms of the] mit license",
        OPENINGS["mit"] + " including without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
        "copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions "
        "the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or "
        "substantial portions of the software the software is provided as is without warranty of any kind express or implied including "
        "but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall "
        "the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or "
        "otherwise arising from out of or in connection with the software or the use or other dealings in the software",
    ],
    "apache-2.0": ["apache license [version|v] 2 0"],
    "mpl-2.0": ["mozilla public license [mpl] [version|v] 2 0"],
    "gpl-2.0": [f"under the [terms of the] [gnu] general public license {_fsf} version 2", "(gnu general public license|gnu gpl|gpl) [gpl] (version 2|v2|2 0)", "gplv2"],
    "gpl-3.0": [f"under the [terms of the] [gnu] general public license {_fsf} version 3", "(gnu general public license|gnu gpl|gpl) [gpl] (version 3|v3|3 0)", "gplv3"],
    "lgpl-2.1": [f"(gnu lesser general public license|gnu lgpl|lgpl) [lgpl] {_fsf} [version|v] (2 1|v2 1)", "lgplv2 1"],
    "lgpl-3.0": [f"(gnu lesser general public license|gnu lgpl|lgpl) [lgpl] {_fsf} (version 3|v3|3 0)", "lgplv3"],
    "agpl-3.0": [f"(gnu affero general public license|gnu agpl|agpl) [agpl] {_fsf} (version 3|v3|3 0)", "agplv3"],
    "bsd": [
        OPENINGS["bsd"] + " [1] redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution "
        "[[3] neither the name of {12} nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission] this software is provided by {12} as is and any express or implied "
        "warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are "
        "disclaimed in no event shall {12} be liable for any direct indirect incidental special exemplary or consequential damages "
        "including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption "
        "however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise "
        "arising in any way out of the use of this software even if advised of the possibility of such damage",
    ],
    "cc0-1.0": ["(cc0|creative commons zero) [v1|1] [0] [universal]"],
    "copyright": ["copyright [c] {8} all rights reserved"],
}

#: The conditions of Creative Commons licences, by their short names.
CONDITIONS = {"nc": "(noncommercial|non commercial)", "nd": "(noderivatives|noderivs|no derivatives)", "sa": "(sharealike|share alike)"}


def templates() -> Iterator[tuple[str, str]]:
    """Every label with each of its templates."""
    for label, wordings in TEMPLATES.items():
        yield from ((label, wording) for wording in wordings)
    for label, wording in OPENINGS.items():
        yield f"{label}-modified", wording
    for kind in ("", "nc", "nd", "sa", "nc nd", "nc sa"):
        long = " ".join(["creative commons attribution", *(CONDITIONS[c] for c in kind.split())])
        for version in ("2.0", "2.5", "3.0", "4.0"):
            label = "-".join(["cc-by", *kind.split(), version])
            yield label, f"({long}|cc by {kind}) [license|international|unported|generic] {version.replace('.', ' ')}"


WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # of a lower-cased UTF-8 text


@dataclass
class Position:
    """The states that some words lead to, the labels accepted there, and the positions after one more word."""

    states: frozenset[int]
    labels: frozenset[str]
    after: dict[bytes, Position] = field(default_factory=dict)


class Automaton:
    """States are numbered; ``steps`` leads from a state by a word, ``free`` by any word, ``skips`` by none.

    Positions are worked out when a text first reaches them. Words of no template
    share one entry, so their number doesn't depend on the texts.
    """

    def __init__(self, templates: Iterator[tuple[str, str]]):
        self.steps: list[dict[bytes, set[int]]] = [{}]
        self.free: dict[int, int] = {}
        self.skips: dict[int, set[int]] = {}
        self.ends: dict[int, str] = {}
        for label, template in templates:
            start = self._state()
            self.skips.setdefault(0, set()).add(start)
            self.ends[self._region(re.findall(r"[\[\]()|]|\{\d+\}|[^\s\[\](){}|]+", template), start)] = label
        self.words = {w for s in self.steps for w in s}
        self._positions: dict[frozenset[int], Position] = {}
        self.start = self._position({0})

    def _state(self) -> int:
        self.steps.append({})
        return len(self.steps) - 1

    def _join(self, ends: list[int]) -> int:
        state = self._state()
        for e in ends:
            self.skips.setdefault(e, set()).add(state)
        return state

    def _region(self, parts: list[str], state: int) -> int:
        """Add the parts from ``state`` on; consumes them up to the end of the region."""
        while parts and parts[0] not in ("]", ")", "|"):
            part = parts.pop(0)
            if part in ("[", "("):
                ends = [state] if part == "[" else []
                while part not in ("]", ")"):
                    ends.append(self._region(parts, state))
                    part = parts.pop(0)
                state = self._join(ends)
            elif part.startswith("{"):
                ends = [state]
                for _ in range(int(part[1:-1])):
                    self.free[ends[-1]] = self._state()
                    ends.append(self.free[ends[-1]])
                state = self._join(ends)
            else:
                after = self._state()
                self.steps[state].setdefault(part.encode(), set()).add(after)
                state = after
        return state

    def _position(self, states: set[int]) -> Position:
        open_, seen = list(states), set(states)
        while open_:
            for s in self.skips.get(open_.pop(), set()) - seen:
                seen.add(s)
                open_.append(s)
        key = frozenset(seen)
        if key not in self._positions:
            self._positions[key] = Position(key, frozenset(self.ends[s] for s in key if s in self.ends))
        return self._positions[key]

    def after(self, position: Position, word: bytes) -> Position:
        word = word if word in self.words else b""
        if word not in position.after:
            states = {n for s in position.states for n in self.steps[s].get(word, ())}
            states.update(self.free[s] for s in position.states if s in self.free)
            position.after[word] = self._position(states)
        return position.after[word]

    def match(self, words: list[bytes], start: int) -> set[str]:
        """The labels of all templates that accept the words from ``start`` on."""
        position, found = self.start, set()
        for i in range(start, len(words)):
            position = self.after(position, words[i])
            if not position.states:
                break
            found |= position.labels
        return {label for label in found if label.removesuffix("-modified") == label or label.removesuffix("-modified") not in found}


@lru_cache(maxsize=1)
def _compiled() -> tuple[Automaton, set[bytes], re.Pattern]:
    automaton = Automaton(templates())
    first = {w for s in automaton.start.states for w in automaton.steps[s]}
    edge, gap = rb"[0-9a-z\x80-\xFF]", rb"[^0-9a-z\x80-\xFF]+"
    phrases = b"|".join(gap.join(p.encode().split()) for p in PHRASES)
    return automaton, first, re.compile(b"(?<!%b)(?:%b)(?!%b)" % (edge, phrases, edge))


def scan(text: bytes) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one UTF-8 text.

    The score is 1 if a template accepts, 0.75 if there are only modified licences,
    0.5 if only a phrase occurs, else 0.
    """
    automaton, first, phrase = _compiled()
    text = text.lower()  # of bytes: A-Z only
    words = WORD.findall(text)
    places, base, labels = [], set(), set()
    before = at = 0
    for m in phrase.finditer(text):
        before += len(WORD.findall(text, at, m.start()))
        at = m.start()
        places.append(before)
        base.add(PHRASES[b" ".join(WORD.findall(m.group())).decode()])
    if not first.isdisjoint(words):
        for i, w in enumerate(words):
            if w in first:
                labels |= automaton.match(words, i)
    score = 0.5 if base else 0.0
    if labels:
        score = 0.75 if all(label.endswith("-modified") for label in labels) else 1.0
    return (
        len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
        ",".join(sorted(base | labels)), score,
    )


FIELDS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with the findings of ``scan`` in place of the text."""
    names = [f.split()[0] for f in FIELDS.split(", ")]
    kept = [c for c in docs.columns if c not in ("text", *names)]
    schema = docs.select(*kept).schema
    for field in FIELDS.split(", "):
        schema = schema.add(*field.split())
    types = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[f.split()[1]] for f in FIELDS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(t or b"") for t in batch.column("_bytes").to_pylist()]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *columns], [*kept, *names])

    return docs.selectExpr(*[f"`{c}`" for c in kept], "cast(text as binary) as _bytes").mapInArrow(run, schema)
