"""A quality classifier: regularised quadratic discriminant analysis over text statistics.

Each class is a normal distribution of the transformed statistics. Its
covariance is shrunk towards the pooled variances, so few or constant values
still give a proper density. The model keeps the inverse Cholesky factor of
each covariance, and a score is the difference of two Mahalanobis distances
plus constants, all in Spark expressions.

A null text counts as empty. Without labels of both classes every score is the
share of good labels (0.5 without any). Columns of the input named like an
added column are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import BLANKS, words

SHRINKAGE = 0.05


def _share(part: str, whole: str) -> str:
    """A proportion, transformed so that its variance depends little on its size."""
    return f"asin(sqrt(least(1D, {part} / greatest({whole}, 1))))"


FEATURES = [
    "ln(1 + _s.n_words)",
    "ln(1 + _s.n_chars / greatest(_s.n_words, 1))",
    "ln(1 + _s.n_words / greatest(_s.n_lines, 1))",
    _share("_s.n_symbols", "_s.n_chars"),
    _share("_s.n_marks", "_s.n_chars"),
    _share("_s.n_capitals", "_s.n_chars"),
    _share("_s.n_digits", "_s.n_chars"),
    _share("_s.n_words - _s.n_distinct", "_s.n_words"),
    _share("_s.n_pairs - _s.n_distinct_pairs", "_s.n_pairs"),
    _share("_s.n_lines - _s.n_distinct_lines", "_s.n_lines"),
]


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``features``, the transformed statistics of the whole text."""
    text = F.coalesce("text", F.lit(""))
    count = lambda chars: F.length(F.regexp_replace(text, f"[^{chars}]+", ""))
    lines = F.filter(F.split(text, "\n", -1), lambda l: l.rlike(f"[^{BLANKS}]"))
    pairs = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1)))
    steps = [
        {"_words": words("text"), "_lines": lines},
        {"_pairs": pairs},
        {"_s": F.struct(
            F.size("_words").alias("n_words"), F.size(F.array_distinct("_words")).alias("n_distinct"),
            F.size("_pairs").alias("n_pairs"), F.size(F.array_distinct("_pairs")).alias("n_distinct_pairs"),
            F.size("_lines").alias("n_lines"), F.size(F.array_distinct("_lines")).alias("n_distinct_lines"),
            F.length(text).alias("n_chars"), count(r"#*$%&|<>{}\[\]\\^~_=+").alias("n_symbols"),
            count(r".,;:!?").alias("n_marks"), count(r"\p{Lu}").alias("n_capitals"), count("0-9").alias("n_digits"),
        )},
    ]
    out = docs
    for step in steps:
        out = out.withColumns(step)
    return out.withColumn("features", F.array(*[F.expr(f).cast("double") for f in FEATURES])).drop("_words", "_lines", "_pairs", "_s")


@dataclass(frozen=True)
class Density:
    """A class: its log prior and normalising constant, mean, and inverse Cholesky factor."""

    constant: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self) -> Column:
        x = [F.get("features", F.lit(i)) - float(m) for i, m in enumerate(self.mean)]
        rows = [sum((x[j] * float(w) for j, w in enumerate(row[: i + 1])), F.lit(0.0)) for i, row in enumerate(self.factor)]
        return F.lit(self.constant) - sum((r * r for r in rows), F.lit(0.0)) / 2


@dataclass(frozen=True)
class Discriminant:
    good: Density | None
    bad: Density | None
    share: float

    def score(self) -> Column:
        """The probability of a good text, from its ``features``."""
        if self.good is None or self.bad is None:
            return F.lit(self.share)
        return 1 / (1 + F.exp(F.least(self.bad.log_density() - self.good.log_density(), F.lit(700.0))))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Learn from ``features`` and ``quality`` (0 or 1; other rows are ignored) in one aggregation."""
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    at = lambda i: F.get("features", F.lit(i))
    rows = labelled.where("quality in (0, 1)").groupBy("quality").agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(at(i)) for i in range(d)]).alias("sums"),
        F.array(*[F.sum(at(i) * at(j)) for i, j in pairs]).alias("products"),
    ).collect()
    total = sum(r.n for r in rows)
    share = sum(r.n for r in rows if r.quality == 1) / total if total else 0.5
    if len(rows) < 2:
        return Discriminant(None, None, share)
    means, covariances = {}, {}
    for r in rows:
        means[r.quality] = mean = np.array(r.sums) / r.n
        second = np.zeros((d, d))
        for (i, j), p in zip(pairs, r.products):
            second[i, j] = second[j, i] = p / r.n
        covariances[r.quality] = second - np.outer(mean, mean)
    pooled = sum(np.diag(covariances[r.quality]) * r.n for r in rows) / total
    classes = {}
    for r in rows:
        shrunk = (1 - shrinkage) * covariances[r.quality] + np.diag(shrinkage * pooled + 1e-6)
        lower = np.linalg.cholesky(shrunk)
        constant = float(np.log(r.n / total) - np.log(np.diag(lower)).sum())
        classes[r.quality] = Density(constant, means[r.quality], np.linalg.inv(lower))
    return Discriminant(classes[1], classes[0], share)
