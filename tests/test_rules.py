"""Hand-worked cases of the replenishment rules on small rows built here (made up for the test)."""

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import decimal_half_even_ratio, half_even
from shelfwise.operators.form import available_quantity, recommended_quantity
from shelfwise.operators.priority import abc_xyz, classify

# allocated, avg_sales, stock_qty, box_qty -> recommended_qty, available_qty
FORM_CASES = [
    (0.0, 30.0, 0.0, 12.0, 0.0, 0.0),
    (10.0, 50.0, 2.0, 12.0, 48.0, 0.0),
    (100.0, 50.0, 2.0, 12.0, 12.0, 96.0),
    (100.0, 5.0, 80.0, 12.0, 12.0, 96.0),
    (24.0, 30.0, 0.0, 12.0, 24.0, 24.0),
    (18.0, None, 0.0, 12.0, 12.0, 24.0),
    (30.0, None, 0.0, 12.0, 12.0, 24.0),
    (3.0, None, 0.0, 1.0, 10.0, 3.0),
    (20.0, 30.0, 0.0, None, None, None),
    (0.0, 30.0, 0.0, None, 0.0, None),
    (-3.0, 5.0, 80.0, 12.0, -3.0, 0.0),
    (20.0, 30.0, 0.0, 0.0, 0.0, None),
]


def test_recommended_and_available(spark):
    df = spark.createDataFrame(
        [c[:4] for c in FORM_CASES], "allocated double, avg_sales double, stock_qty double, box_qty double"
    )
    out = df.select(
        recommended_quantity(F.col("allocated"), F.col("avg_sales"), F.col("stock_qty"), F.col("box_qty")).alias("r"),
        available_quantity(F.col("allocated"), F.col("box_qty")).alias("a"),
    ).collect()
    assert [(r.r, r.a) for r in out] == [(c[4], c[5]) for c in FORM_CASES]


# class, dsi, doh, margin -> priority
PRIORITY_CASES = [
    ("AX", 90.0, 999.0, 54.48, "A"),
    ("AX", 90.0, 999.0, 54.47, "B"),
    ("AX", 91.0, 180.0, 54.47, "B"),
    ("AX", 91.0, 181.0, 54.47, "C"),
    ("AX", None, None, 60.0, "B"),
    ("AX", 91.0, None, 50.0, "C"),
    ("CX", 90.0, 999.0, 60.0, "B"),
    ("CZ", 90.0, 180.0, 60.0, "B"),
    ("CZ", 90.0, 181.0, 60.0, "C"),
    ("CZ", 91.0, 0.0, 50.0, "D"),
    ("CZ", None, 0.0, 50.0, "C"),
    (None, None, None, None, "C"),
]


def test_priority_table(spark):
    df = spark.createDataFrame(
        [c[:4] for c in PRIORITY_CASES], "cls string, dsi double, doh double, margin double"
    )
    p = classify(F.col("cls"), F.col("dsi"), F.col("doh"), F.col("margin"))
    got = [r.p for r in df.select(p["priority"].alias("p")).collect()]
    assert got == [c[4] for c in PRIORITY_CASES]


def test_priority_grid_is_total(spark):
    """Every combination of class, speed, margin and days on hand gets exactly one class."""
    classes = [a + x for a in "ABC" for x in "XYZ"] + [None]
    values = [None, 89.0, 90.0, 91.0]
    rows = [(c, d, h, m) for c in classes for d in values for h in [None, 180.0, 181.0] for m in [None, 54.47, 54.48]]
    df = spark.createDataFrame(rows, "cls string, dsi double, doh double, margin double")
    p = classify(F.col("cls"), F.col("dsi"), F.col("doh"), F.col("margin"))
    out = df.select(p["priority"].alias("p"), p["is_fallback"].alias("f")).collect()
    assert len(out) == len(rows)
    assert {r.p for r in out} <= set("ABCD")
    assert all(r.f is not None for r in out)


def test_abc_xyz_null_when_either_missing(spark):
    df = spark.createDataFrame([("A", "X"), ("A", None), (None, "Z")], "a string, x string")
    assert [r.c for r in df.select(abc_xyz(F.col("a"), F.col("x")).alias("c")).collect()] == ["AX", None, None]


def test_half_even_doubles(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-0.5,), (5 / 3,), (0.125,)], "x double")
    got = [r.y for r in df.select(half_even("x", 0).alias("y")).collect()]
    assert got == [2.0, 4.0, 0.0, 2.0, 0.0]


@pytest.mark.parametrize("cents", range(1, 100))
def test_decimal_half_even_ratio_matches_python(spark, cents):
    """Exact half-even rounding of x.xx5 ties, where double rounding goes wrong."""
    from decimal import ROUND_HALF_EVEN, Decimal

    num = Decimal(cents) / 100 + Decimal("0.005")
    df = spark.createDataFrame([(num * 8,)], "n decimal(18,3)")
    got = df.select(decimal_half_even_ratio(F.col("n"), F.lit(8).cast("decimal(18,0)"), 2, scale=3).alias("r")).first().r
    assert got == num.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


def test_decimal_ratio_zero_divisor_is_null(spark):
    df = spark.createDataFrame([(1,)], "x int")
    r = df.select(decimal_half_even_ratio(F.lit(5).cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"), 2).alias("r"))
    assert r.first().r is None
