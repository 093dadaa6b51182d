"""Heuristic quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps one bit per failed
rule beside the measurements the rules look at, so another policy (a choice of
rules) or an ablation is a bitwise operation on the ledger and never reads the
texts again.

A null or empty text has no words and fails ``few_words``. Repeated rows get equal
ledger rows, and an empty table an empty ledger. Columns of the input named like an
added column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import BLANKS, window_hashes, words

WINDOW = 5

#: Rules in bit order: a document fails a rule whose condition holds.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "2 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "capitals": "2 * n_capitals > word_chars",
    "word_length": "word_chars < 2 * n_words or word_chars - n_unspaced > 20 * n_words",
}

#: The rules each policy version applies.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("few_words", "repeated_words"),
    2: tuple(RULES),
}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_unspaced"]

#: Scripts that put no blanks between words, so that a run of them is no long word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def policy_mask(version: int) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[version])


def _count(chars: str) -> Column:
    """Characters of the text in the regular expression class ``chars``."""
    return F.length(F.regexp_replace(F.coalesce("text", F.lit("")), f"[^{chars}]+", "")).cast("long")


def _repeat_words() -> list[dict[str, Column]]:
    """Steps that count the words in windows found more than once in the text.

    Windows are compared by 64-bit hashes. Only texts with a repeated window go
    on to sort them: equal neighbours give the repeated starts, and each start
    covers the words up to the next one, ``WINDOW`` at most.
    """
    hashes = F.transform("_words", lambda w: F.xxhash64(w))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twin = lambda x, i: (F.get("_placed", i - 1)["h"] == x["h"]) | (F.get("_placed", i + 1)["h"] == x["h"])
    starts = F.sort_array(F.transform(F.filter("_placed", lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x["i"]))
    state = lambda n, last: F.struct(n.cast("long").alias("n"), last.cast("int").alias("last"))
    covered = F.aggregate(
        "_starts", state(F.lit(0), F.lit(-WINDOW)),
        lambda s, i: state(s["n"] + F.least(F.lit(WINDOW), i - s["last"]), i), lambda s: s["n"],
    )
    return [
        {"_hashes": hashes},
        {"_windows": window_hashes("_hashes", WINDOW)},
        {"_placed": F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed)},
        {"_starts": starts},
        {"n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long")},
    ]


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements and ``failed``, the bits of the failed rules."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n", -1), lambda l: l.rlike(f"[^{BLANKS}]"))
    steps = [
        {"_words": words("text"), "_lines": lines},
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": _count("#*$%&|<>"),
            "n_capitals": _count(r"\p{Lu}"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        },
        {"n_unspaced": F.when(F.expr("word_chars > 20 * n_words"), _count(UNSPACED)).otherwise(F.lit(0).cast("long"))},
        *_repeat_words(),
        {"failed": sum((F.expr(f"if({test}, {1 << i}L, 0L)") for i, test in enumerate(RULES.values())), F.lit(0).cast("long"))},
    ]
    ledger = docs
    for step in steps:
        ledger = ledger.withColumns(step)
    return ledger.drop("_words", "_lines", "_hashes", "_windows", "_placed", "_starts")


def fails(version: int) -> Column:
    """Whether a ledger row fails a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(version)).cast("long")) != 0


def ablation(ledger: DataFrame, version: int) -> DataFrame:
    """Per rule of a policy: ``rejected`` documents that fail it, and ``only`` those that would be
    kept without it."""
    bits = ledger.select(F.col("failed").bitwiseAND(F.lit(policy_mask(version)).cast("long")).alias("bits"))
    counted = bits.groupBy("bits").agg(F.count("*").alias("n"))
    rules = F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, r in enumerate(RULES) if r in POLICIES[version]
    ])
    return (
        counted.select("bits", "n", F.inline(rules))
        .groupBy("rule", "bit")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("rejected"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("only"),
        )
        .drop("bit")
    )
