"""End-to-end cases on small input tables written here (all rows made up for the test)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import jobs
from shelfwise.sources.tables import SCHEMAS

CENTRAL = "1000000000 - Main centre"
SHOP = "1000000001 - Hill - shop 1"
DEPOT = "1000000002 - Hill depot"
WEST = "1000000003 - West"
OTHER = "1000000009 - Closed"

LOCATIONS = [
    (CENTRAL, None, 0, "central"),
    (SHOP, "hill", 1, "branch"),
    (DEPOT, "hill", 0, "branch"),
    (WEST, "west", 0, "branch"),
    (OTHER, None, 0, "unlisted"),
]


def _stock_lines():
    rows = []
    pos = 0

    def add(wh=None, code=None, sku=None, name=None, cat=None, typ=None, cogs=None, qty=None):
        nonlocal pos
        rows.append((pos, 1, wh, code, sku, name, cat, typ, cogs, qty))
        pos += 1

    add(name="Stock report")
    add(name="as of today")
    add(wh=CENTRAL)
    add(code="P1", sku="4800000000001", name="Mug", cat="Kitchen", typ="t", cogs=500, qty=100)
    add(code="P2", sku="4800000000002.0", name="Cup", cat="Kitchen", typ="t", cogs=60, qty=12)
    add(code="P2", sku="4800000000022", name="Cup", cat="Kitchen", typ="t", cogs=10, qty=2)
    add(code="P3", sku="4800000000003", name="Toy", cat="Toys ", typ="t", cogs=10, qty=1)
    add(code=" P4 ", sku="4800000000004", name="Pen", cat="Kitchen", typ=None, cogs=5, qty=5)
    add(name="Total")
    add(wh=DEPOT)
    add(code="P2", sku="4800000000002", name="Cup", cat="Kitchen", typ="t", cogs=25, qty=5)
    add(code="P5", sku="4800000000005", name="Bowl", cat="Kitchen", typ="t", cogs=40, qty=4)
    add(wh=SHOP)
    add(code="P1", sku="4800000000001", name="Mug", cat="Kitchen", typ="t", cogs=50, qty=10)
    add(code="P9", sku="4800000000009", name="Odd", cat="Garden", typ="t", cogs=1, qty=1)
    add(wh=OTHER)
    add(code="P1", sku="4800000000001", name="Mug", cat="Kitchen", typ="t", cogs=50, qty=10)
    add(wh=WEST)
    add(code="P6", sku="4800000000006", name="Jar", cat="Kitchen", typ="t", cogs=8, qty=2)
    return rows


def _write(spark, root, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))


@pytest.fixture(scope="module")
def small_dir(spark):
    root = tempfile.mkdtemp(prefix="shelfwise-small-")
    d = dt.date
    ts = dt.datetime
    sales = [
        (1, d(2025, 1, 5), SHOP, "P1", "4800000000001", 1.0, 5.0, ts(2025, 1, 6)),
        (2, d(2025, 1, 9), SHOP, "P1", "4800000000001", 1.0, 5.0, ts(2025, 1, 10)),
        (2, d(2025, 1, 9), SHOP, "P1", "4800000000001", 1.0, 5.0, ts(2025, 1, 10)),
        (3, d(2025, 3, 1), DEPOT, "P1", "4800000000001", 3.0, 15.0, ts(2025, 3, 2)),
        (4, d(2025, 2, 1), WEST, "P2", "4800000000002", 50.0, 250.0, ts(2025, 2, 2)),
        (5, d(2025, 2, 1), CENTRAL, "P2", "4800000000002", 7.0, 35.0, ts(2025, 2, 2)),
        (6, d(2025, 2, 1), OTHER, "P2", "4800000000002", 7.0, 100.0, ts(2025, 2, 2)),
        (7, d(2025, 2, 1), None, "P2", "4800000000002", 7.0, 100.0, ts(2025, 2, 2)),
        (8, d(2025, 2, 3), SHOP, None, None, None, None, ts(2025, 6, 2)),
    ]
    from decimal import Decimal

    sales = [r[:6] + (Decimal(str(r[6])) if r[6] is not None else None,) + r[7:] for r in sales]
    _write(spark, root, "sale_records", sales)
    stock = [r[:8] + (Decimal(r[8]) if r[8] is not None else None,) + (float(r[9]) if r[9] is not None else None,)
             for r in _stock_lines()]
    _write(spark, root, "stock_lines", stock)
    _write(spark, root, "stock_history", [(2025, 1, SHOP, "4800000000001", Decimal("10.00"))])
    _write(spark, root, "evaluation_scores", [
        ("P1", "A", "X", 80.0, 10.0, 60.0), ("P2", "C", "Z", 100.0, 10.0, 50.0),
        ("P5", "A", "X", 1.0, 1.0, 1.0), ("P5", "B", "X", 1.0, 1.0, 1.0),
    ])
    _write(spark, root, "pack_sizes", [("P1", 12.0), ("P2", 6.0), ("P2.0", 6.0), ("P5", 1.0)])
    _write(spark, root, "reserve_lines", [("4800000000001", "P1", 120.0, 100.0, 30.0, 10.0)])
    _write(spark, root, "delisted_codes", [("P3",), (None,), ("P6.0",), ("P6",)])
    _write(spark, root, "order_requests", [
        (1, "hill", "P1", 999.0, ts(2026, 1, 5)),
        (2, "hill", " P1", 12.0, ts(2026, 1, 6)),
        (3, "hill", "P5", 5.0, ts(2026, 1, 5)),
        (4, "west", "P2", None, ts(2026, 1, 5)),
        (5, "west", "P7", 1.0, ts(2026, 1, 5)),
    ])
    _write(spark, root, "locations", LOCATIONS)
    _write(spark, root, "category_keep", [("Kitchen",), ("Toys",)])
    _write(spark, root, "capacity_rules", [(1, "Hill", Decimal("100000.00")), (2, "West", Decimal("50000.00"))])
    return root


def test_clean_stock_fills_down_and_filters(spark, small_dir):
    rows = {r.row_pos: r for r in jobs.clean_stock(spark, small_dir).collect()}
    # Banners, headings and totals drop; "Toys " is not "Toys"; the unlisted and Garden lines drop.
    assert sorted(rows) == [3, 4, 5, 7, 10, 11, 13, 18]
    assert rows[10].warehouse == DEPOT and rows[13].warehouse == SHOP
    assert rows[4].sku == "4800000000002" and rows[7].code == "P4"


def test_central_audit_deducts_open_reserves(spark, small_dir):
    audit = {r.code + r.sku: r for r in jobs.central_stock_audit(spark, small_dir).collect()}
    mug = audit["P14800000000001"]
    assert (mug.quantity, float(mug.cogs), mug.not_removed) == (80.0, 400.0, 20.0)


def test_shares_and_allocation(spark, small_dir):
    shares = {r.warehouse: r.share for r in jobs.warehouse_sales_share(spark, small_dir).collect()}
    # Non-central cost: shop 10, depot 15, west 250, closed 100 -> total 375.
    assert shares == {SHOP: 0.03, DEPOT: 0.04, WEST: 0.67, OTHER: 0.27}
    bshare = {r.branch_id: (r.share_warehouse, r.share) for r in jobs.branch_share(spark, small_dir).collect()}
    # The member label that sorts first (the shop) decides the branch's share, not the sum.
    assert bshare == {"hill": (SHOP, 0.03), "west": (WEST, 0.67)}
    alloc = {(r.branch_id, r.code): r.allocated for r in jobs.central_allocation(spark, small_dir).collect()}
    # Mug: 80 units after reserves; 80 * 0.03 = 2.4 -> 2; cups: 14 units; 14 * 0.67 = 9.38 -> 9.
    assert alloc[("hill", "P1")] == 2.0 and alloc[("west", "P1")] == 54.0
    assert alloc[("hill", "P2")] == 0.0 and alloc[("west", "P2")] == 9.0


def test_branch_stock_rows_central_dedupe(spark, small_dir):
    rows = jobs.branch_stock_rows(spark, small_dir).collect()
    hill = sorted((r.row_pos, r.is_central) for r in rows if r.branch_id == "hill")
    # Central P1 (3) and first central P2 (4) come before the members' lines; second central P2 drops.
    assert hill == [(3, True), (4, True), (7, True), (10, False), (11, False), (13, False)]
    west = sorted(r.row_pos for r in rows if r.branch_id == "west")
    assert west == [3, 4, 7, 18]
    assert all(r.quantity == 0.0 and float(r.cogs) == 0.0 for r in rows if r.is_central)


def test_avg_monthly_sales_counts_months_with_lines(spark, small_dir):
    avg = {(r.branch_id, r.code): (r.months, r.avg_sales) for r in jobs.avg_monthly_sales(spark, small_dir).collect()}
    # 1 + 1 in January (the repeated line counts once), 3 in March: mean 2.5 -> 2.
    assert avg[("hill", "P1")] == (2, 2.0)


def test_form_lines_and_requests(spark, small_dir):
    form = {(r.branch_id, r.code, r.sku): r for r in jobs.replenishment_forms(spark, small_dir).collect()}
    # Null type lines are left out; the delisted code P3 never shows; P5 has two score rows -> C.
    assert ("hill", "P4", "4800000000004") not in form
    assert all(k[1] != "P3" for k in form)
    assert form[("hill", "P5", "4800000000005")].priority == "C"
    assert form[("hill", "P1", "4800000000001")].stock_qty == 10.0
    status = {(r.branch_id, r.code): r.status for r in jobs.validate_requests(spark, small_dir).collect()}
    assert status[("west", "P7")] == "not_on_form"
    assert ("west", "P2") not in status
    excluded = jobs.excluded_form_lines(spark, small_dir).collect()
    assert [(r.branch_id, r.code) for r in excluded] == [("west", "P6")]


def test_summary_rows_for_every_branch(spark, small_dir):
    summary = {r.branch_id: r for r in jobs.branch_summary(spark, small_dir).collect()}
    assert set(summary) == {"hill", "west"}
    assert summary["hill"].title == "Hill"
    assert float(summary["hill"].max_value) == 130000.0
    counts = {r.branch_id: r.lines for r in jobs.form_line_count(spark, small_dir).collect()}
    assert counts["hill"] == len([r for r in jobs.form_line_order(spark, small_dir).collect() if r.branch_id == "hill"])


def test_line_numbers_are_dense(spark, small_dir):
    rows = jobs.form_line_order(spark, small_dir).collect()
    for b in {r.branch_id for r in rows}:
        nums = sorted(r.line_no for r in rows if r.branch_id == b)
        assert nums == list(range(1, len(nums) + 1))


def test_capped_allocation_water_filling(spark):
    needs = spark.createDataFrame(
        [("a", "X", 10.0, 0.5), ("b", "X", 10.0, 0.25), ("c", "X", 1.0, 0.25), ("d", "X", 5.0, 0.0),
         ("a", "Y", 2.0, 0.5), ("b", "Y", 3.0, 0.25)],
        "branch_id string, code string, need double, weight double",
    )
    central = spark.createDataFrame([("X", 12.0), ("Y", 100.0)], "code string, central_qty double")
    from shelfwise.operators.allocation import capped_allocation

    got = {(r.branch_id, r.code): r.qty for r in capped_allocation(needs, central).collect()}
    # X: c saturates at 1; the rest split 11 by 2:1 -> a 7.333, b 3.667; d has no weight.
    assert got[("c", "X")] == pytest.approx(1.0)
    assert got[("a", "X")] == pytest.approx(22 / 3)
    assert got[("b", "X")] == pytest.approx(11 / 3)
    assert got[("d", "X")] == 0.0
    assert got[("a", "Y")] == 2.0 and got[("b", "Y")] == 3.0
