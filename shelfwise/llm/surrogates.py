"""Replace personal data by surrogates of the same kind and format.

Detected are e-mail addresses, phone numbers, IPv4 addresses, card numbers,
access tokens, passwords and names. A name is found after a title or by a common
given name before it; where its parts stand again in the same document, they are
replaced there too, even if the word can mean something else. A given name alone, in a
document that never has the full name, stays. A surrogate follows from a key, so the same entity gets the same surrogate in every document, and it keeps the
original's shape: digits stay digits, letters keep case and script, a given name
keeps its gender (by title, else by the name), and separators stay in place. Each part of a name
has its own surrogate, so "Mr John Smith" and "Mr Smith" stay one family; a
single name after a title counts as a family name.

Two entities may draw the same surrogate, or one that is itself a real entity of
the corpus. All but the first then draw again until none collide. Names, tokens
and addresses get longer with the draws, so there are always enough. Initials
may collide.

Null and empty texts come back as they are, and an empty table gives an empty one.
Rows with a null doc_id get first draws; repeated rows get the same text each. Columns of the input named like an added column are replaced.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.linking import Stage

FEMALE, MALE = "f", "m"
TITLES = {
    **dict.fromkeys("Mrs Ms Miss Madam Frau Mme Madame Mlle Mademoiselle Sra Srta Señora Señorita Г-жа Госпожа".split(), FEMALE),
    **dict.fromkeys("Mr Mister Sir Herr Herrn Monsieur Sr Señor Г-н Господин".split(), MALE),
    **dict.fromkeys("Mx Dr Doctor Prof Professor Professorin Docteur Professeur Доктор Профессор".split()),
}
#: Common given names that are hardly ever other words.
COMMON = {
    **dict.fromkeys(
        "Alice Amanda Amelia Andrea Angela Anna Anne Barbara Beatriz Birgit Carmen Caroline Catherine Charlotte Christina "
        "Claudia Deborah Elena Elizabeth Emily Emma Eva Fatima Fiona Hannah Heike Helen Ines Ingrid Isabel Jane Jennifer Jessica "
        "Julia Karen Katharina Laura Linda Lisa Lucia Margaret Maria Marie Martina Mary Michelle Monika Nancy Nicole Olivia "
        "Patricia Petra Rachel Rebecca Sabine Sandra Sarah Sophie Stefanie Susan Susanne Teresa Ursula Анна Елена Ирина Мария "
        "Наталья Ольга Светлана Татьяна".split(), FEMALE),
    **dict.fromkeys(
        "Alexander Andreas Andrew Antonio Benjamin Brian Carlos Charles Christian Christopher Daniel David Diego Donald Edward "
        "Eric Fernando Francisco François George Hans Heinz Henry Jacques James Javier Jean John Jorge Joseph José Juan Jürgen "
        "Kenneth Kevin Klaus Luis Manuel Markus Martin Matthew Michael Miguel Mohammed Nicholas Patrick Paul Pedro Peter Philippe "
        "Pierre Richard Robert Ronald Stefan Stephen Steven Thomas Timothy William Wolfgang Александр Андрей Дмитрий Иван "
        "Михаил Николай Сергей".split(), MALE),
}
#: Given names to draw from, by script and gender.
GIVEN = {
    ("latin", FEMALE): "Alma Berta Carla Diana Elena Flora Greta Helena Irma Julia Klara Lena Marta Nora Olga Paula".split(),
    ("latin", MALE): "Anton Bruno Carlo David Emil Felix Georg Hugo Ivo Jonas Karl Leon Marco Nils Oskar Paul".split(),
    ("cyrillic", FEMALE): "Анна Вера Дарья Елена Зоя Ирина Лидия Мария Нина Ольга".split(),
    ("cyrillic", MALE): "Антон Борис Вадим Глеб Денис Егор Иван Кирилл Лев Олег".split(),
}

UPPER = "".join(c for c in map(chr, [*range(0x530), *range(0x1E00, 0x2000)]) if c.isupper())
#: Small words inside a family name, which stay.
PARTICLES = "van|von|vom|zu|zur|der|den|dem|de|del|della|di|da|dos|du|la|le|las|los|el|al|bin|ben|ibn|ter|ten|af"
_title = rf"\b(?:{'|'.join(TITLES)})\b\.?"
_name = rf"(?!{_title})(?:[{UPPER}]\.|[{UPPER}][^\W\d_]*(?:['’][{UPPER}][^\W\d_]*|-[^\W\d_]+)*)"
_names = rf"(?:(?:{PARTICLES}) )*{_name}"

#: Where two overlap, the kind listed first wins.
PATTERNS = {
    "token": r"(?i:(?:(?P<short>passw(?:or)?d|passphrase|pwd)|token|secret|api[ _-]?key)[\w-]{0,40})[\"']?\s*[=:]\s*(?P<quote>[\"'])?"
    r"(?P<value>(?(short)(?(quote)[^\"'\n]+|[^\s\"'<>,;&]*\w)|[\w+/.=~-]{15,}\w))",
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?!\w)",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w)|(?<!\w)\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\w)",
    "name": rf"(?:{_title} )+(?P<value>{_names}(?: {_names})*)",
    "untitled": rf"(?<!\w)(?:{'|'.join(COMMON)})(?:-{_name})?(?: {_names}){{1,3}}",
}
#: A text without these characters or words cannot hold the kind.
HINTS = {"email": "@", "ip": r"\d\.\d", "card": r"\d[\d -]{11}", "phone": r"\d[ .-]\d|\+\d"}
SECRETS = ("token", "secret", "passw", "passphrase", "pwd", "api")
COMPILED = {k: re.compile(p).finditer for k, p in PATTERNS.items()}
_hints = {k: re.compile(h).search for k, h in HINTS.items()}
_name_part = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)*").finditer
_capitalised = re.compile(rf"(?<!\w)[{UPPER}][^\W\d_]*(?:['’][{UPPER}][^\W\d_]*)*")
_openers = {"name": {t.partition("-")[0] for t in TITLES}, "untitled": COMMON.keys()}


def entities(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of each entity, in order."""
    found: list[tuple[int, int, str]] = []
    if not text:
        return found

    def add(start: int, end: int, kind: str) -> None:
        at = bisect(found, (start,))
        if (at == len(found) or end <= found[at][0]) and (at == 0 or found[at - 1][1] <= start):
            found.insert(at, (start, end, kind))

    lower, capitalised = text.lower(), set(_capitalised.findall(text))
    possible = {k for k, hint in _hints.items() if hint(text)} | {k for k, words in _openers.items() if not capitalised.isdisjoint(words)}
    if any(word in lower for word in SECRETS):
        possible.add("token")
    for kind, places in COMPILED.items():
        if kind in possible:
            for m in places(text):
                add(*(m.span("value") if "value" in m.re.groupindex else m.span()), "name" if kind == "untitled" else kind)
    known = {
        text[s:e].casefold(): kind for place in found if place[2] == "name"
        for s, e, kind in parts(text, *place) if kind != "initial" and e - s > 1
    }
    if known:
        for m in _capitalised.finditer(text):
            if m[0].casefold() in known:
                add(*m.span(), known[m[0].casefold()])
    return found


def parts(text: str, start: int, end: int, kind: str) -> list[tuple[int, int, str]]:
    """What of an entity gets a surrogate of its own: of a name each given and family name, so that shorter mentions agree."""
    if kind != "name":
        return [(start, end, kind)]
    family = text.rfind(" ", start, end)
    titles = re.findall(r"[^\s.]+", text[max(0, start - 30) : start])[-3:]
    first = re.match(r"[^\W\d_]+", text[start:end])
    gender = next((TITLES[t] for t in reversed(titles) if TITLES.get(t)), None) or COMMON.get(first and first[0])
    gender = gender or (FEMALE if first and first[0][-1] in "aа" else MALE)
    return [
        (m.start(), m.end(), "initial" if text[m.end() : m.end() + 1] == "." and m.end() - m.start() == 1 and m.end() < end
         else "family" if m.start() > family or family < 0 else gender)
        for m in _name_part(text, start, end) if m[0][0].isupper() or "-" == text[m.start() - 1]
    ]


def identity(kind: str, value: str) -> str:
    """What two mentions of one entity have in common, whatever their format."""
    return re.sub(r"\D", "", value) if kind in ("card", "phone") else value if kind in ("ip", "token") else value.casefold()


@lru_cache(maxsize=4096)
def _alike(character: str) -> str:
    """Characters of the same kind, case and script."""
    if character.isdigit():
        return "0123456789"
    if character.isascii():
        return "abcdefghijklmnopqrstuvwxyz" if character.islower() else "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    block = ord(character) // 128 * 128
    return "".join(c for c in map(chr, range(block, block + 128)) if c.isalpha() and c.islower() == character.islower()) or character


def _luhn(digits: str) -> int:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of one part of a mention."""
    seed = f"{kind}|{identity(kind, value)}|{attempt}".encode()
    drawn = iter(hashlib.shake_256(key + b"|" + seed).digest(4 * (len(value) + attempt) + 64))
    pick = lambda options: options[(next(drawn) << 8 | next(drawn)) % len(options)]
    if kind == "ip":
        return ".".join(str(1 + pick(range(254))) for _ in range(4))
    if kind in (FEMALE, MALE):
        script = "cyrillic" if "Ѐ" <= value[0] <= "ӿ" else "latin"
        new = "-".join(pick(GIVEN[script, kind]) for _ in range(attempt + 1))
        return new.upper() if len(value) > 1 and value.isupper() else new
    longer = attempt // 3
    if kind in ("family", "token"):
        value += value[-1] * longer
    if kind == "email":
        local, _, domain = value.partition("@")
        local += "x" * longer
        host, _, _ = domain.rpartition(".")
        low = lambda s: "".join(pick(_alike(c.lower())) if c.isalnum() else c for c in s)
        new = f"{low(local)}@{low(host)}.example"
        return new.upper() if value.isupper() else new
    keep = len(value) - len(value.lstrip("+0123456789")) if kind == "phone" and value[0] == "+" and not value[1:].isdigit() else 0
    new = [*value[:keep], *(pick(_alike(c)) if c.isalnum() else c for c in value[keep:])]
    if kind == "card" and _luhn(identity(kind, value)) == 0:  # a valid number stays valid
        last = max(i for i, c in enumerate(new) if c.isdigit())
        new[last] = next(d for d in "0123456789" if _luhn("".join(c for c in [*new[:last], d] if c.isdigit())) == 0)
    return "".join(new)


def mentions(docs: DataFrame) -> DataFrame:
    """``doc_id, kind, entity, value`` of everything that needs a surrogate of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, kind, identity(kind, t[s:e]), t[s:e])
                for doc_id, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for place in entities(t) for s, e, kind in parts(t, *place) if kind != "initial"
            ]
            if rows:
                types = [pa.int64(), *[pa.string()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "kind", "entity", "value"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, kind string, entity string, value string")


def draws(found: DataFrame, key: bytes, stage: Stage) -> DataFrame:
    """``kind, entity, attempt`` of the entities whose first surrogate collides."""

    @F.udf("string", useArrow=True)
    def drawn(kind, value, attempt):
        return identity(kind, surrogate(kind, value, key, attempt))

    table = found.groupBy("kind", "entity").agg(F.min("value").alias("value"))
    known = stage(table.withColumn("attempt", F.lit(0)))
    real = known.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        order = Window.partitionBy("kind", "surrogate").orderBy("attempt", "entity")
        known = stage(
            known.withColumn("surrogate", drawn("kind", "value", "attempt"))
            .withColumn("turn", F.row_number().over(order)).join(real, ["kind", "surrogate"], "left")
            .withColumn("again", (F.col("turn") > 1) | F.col("real").isNotNull())
            .select("kind", "entity", "value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"), "again")
        )
        if not known.where("again").limit(1).count():
            return known.where("attempt > 0").select("kind", "entity", "attempt")
        known = known.drop("again")


def replace_personal_data(docs: DataFrame, key: bytes, stage: Stage) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``replaced``, the number of mentions."""
    found = stage(mentions(docs))
    redrawn = stage(
        found.join(draws(found, key, stage), ["kind", "entity"]).groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_set(F.struct(F.concat_ws("|", "kind", "entity"), "attempt"))).alias("_attempts"))
        .withColumnRenamed("doc_id", "_redrawn")
    )
    kept = [c for c in docs.columns if c not in ("text", "replaced")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, attempts in zip(batch.column("text").to_pylist(), batch.column("_attempts").to_pylist()):
                attempts, new, at = dict(attempts or ()), [], 0
                places = entities(text)
                for start, end, kind in (part for place in places for part in parts(text, *place)):
                    value = text[start:end]
                    attempt = attempts.get(f"{kind}|{identity(kind, value)}", 0)
                    new += [text[at:start], surrogate(kind, value, key, attempt)]
                    at = end
                texts.append("".join([*new, text[at:]]) if places else text)
                counts.append(len(places))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(texts, pa.string()), pa.array(counts, pa.int32())], [*kept, "text", "replaced"])

    schema = docs.select(*kept, "text").schema.add("replaced", "integer")
    joined = docs.join(redrawn, F.col("doc_id") == F.col("_redrawn"), "left")
    return joined.select(*kept, "text", "_attempts").mapInArrow(run, schema)
