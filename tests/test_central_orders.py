"""Running totals, shipments, purchases and top-up orders against plain loops over small tables."""

import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.operators.central_orders import shipping_list, top_up_orders
from shelfwise.operators.running import with_total_before
from shelfwise.operators.scores import abc_by_value
from shelfwise.plans import jobs
from shelfwise.plans.storage import stager


def test_totals_run_over_tasks(spark):
    rng = random.Random(3)
    rows = [("hot" if i % 3 else rng.choice(["a", "b", None]), i, rng.choice([None, 1, 2, 5])) for i in range(2000)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "g string, at long, v long")
    found = with_total_before(table, ["g"], [F.col("at")], "v", "before", stager(spark, "test"), partitions=7)
    total, expected = defaultdict(int), set()
    for g, at, v in sorted(rows, key=lambda r: r[1]):
        expected.add((g, at, v, total[g]))
        total[g] += v or 0
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(rows)
    assert with_total_before(table.limit(0), [], [F.col("at")], "v", "before", stager(spark, "test")).count() == 0


def test_abc_limits_and_ties(spark):
    values = [("d", "10.00"), ("a", "70.00"), ("b", "10.00"), ("c", "10.00"), ("e", "0.00"), ("f", "-5.00")]
    codes = spark.createDataFrame([(c, Decimal(v)) for c, v in values], "code string, value decimal(18,2)")
    found = {r.code: r.abc for r in abc_by_value(codes, stager(spark, "test")).collect()}
    assert found == {"a": "A", "b": "A", "c": "B", "d": "B"}  # 80 of 100 come before c, which is no longer below the limit


def test_a_popular_product_ships_in_order_of_entry(spark):
    rng = random.Random(4)
    rows = [(f"B{i}", "hot" if i % 4 else f"c{i % 5}", i, float(rng.randint(1, 9)), rng.randint(0, 50), "ok") for i in range(600)]
    rows += [("B1", "c1", 700, 5.0, 0, "exceeds"), ("B1", "c9", 701, 0.0, 0, "ok"), ("B1", "none", 702, 2.0, 0, "ok"), ("B1", "minus", 703, 2.0, 0, "ok")]
    validated = spark.createDataFrame(rows, "branch_id string, code string, request_id long, requested_qty double, entered_at int, status string")
    stock = {"hot": 1000.0, "c0": 30.5, "c1": 1e6, "c2": 0.0, "minus": -4.0}
    found = shipping_list(validated, spark.createDataFrame(list(stock.items()), "code string, central_qty double"), stager(spark, "test"))
    left, expected = dict(stock), {}
    for _, code, request, wanted, _, status in sorted(rows, key=lambda r: (r[4], r[2])):
        if status == "ok" and wanted > 0:
            expected[request] = sent = min(wanted, max(left.get(code, 0), 0))
            left[code] = left.get(code, 0) - sent
    assert {r.request_id: r.shipped_qty for r in found.collect()} == expected
    assert all(r.short_qty == r.requested_qty - r.shipped_qty for r in found.collect())


def plain_top_up(lines, limit):
    quantity = sum(x[4] for x in lines)
    unit = float(sum(x[5] for x in lines)) / quantity if quantity else None
    ordered, open_, seen, out = 0.0, True, set(), {}
    for no, code, available, box, *_ in sorted(lines):
        order = 0.0
        if available and available > 0 and code not in seen and open_:
            if limit is not None and unit is not None and unit > 0:
                order = available
                if unit * (quantity + ordered + order) > limit:
                    open_, order = False, 0.0
                    while unit * (quantity + ordered + order + box) <= limit:
                        order += box
            else:
                open_ = False
        seen.add(code)
        ordered += order
        out[no] = (order, None if unit is None else unit * (quantity + ordered))
    return out


def test_top_up_orders_equal_a_plain_loop(spark):
    rng = random.Random(5)
    rows, limits, expected = [], [], {}
    for b in range(40):
        lines = []
        for no in range(1, rng.randint(2, 60)):
            box = float(rng.choice([1, 6, 12]))
            available = rng.choice([None, 0.0, box, 3 * box, 10 * box])
            lines.append((no, f"c{rng.randint(0, 30)}", available, box, float(rng.randint(0, 20)), Decimal(rng.randint(0, 900)) / 4))
        if b == 0:
            lines = [(no, c, a, x, 0.0, m) for no, c, a, x, _, m in lines]  # no stock, so no unit value
        least = None if b == 1 else Decimal(rng.randint(100, 9000))
        limit = None if least is None else float(round(least * Decimal("1.30"), 2))
        expected |= {(f"B{b}", no): v for no, v in plain_top_up(lines, limit).items()}
        rows += [(f"B{b}", no, c, "A", a, x, q, m) for no, c, a, x, q, m in lines]
        limits.append((f"B{b}", least))
    numbered = spark.createDataFrame(
        rows, "branch_id string, line_no int, code string, priority string, available_qty double, box_qty double, stock_qty double, stock_cost decimal(18,2)"
    )
    rule = spark.createDataFrame(limits, "branch_id string, min_value decimal(18,2)")
    found = {(r.branch_id, r.line_no): r for r in top_up_orders(numbered, rule, stager(spark, "test")).collect()}
    assert found.keys() == expected.keys()
    for key, (order, value) in expected.items():
        assert found[key].order_qty == order, key
        assert value is None and found[key].stock_value is None or abs(found[key].stock_value - value) < 1e-6


def test_top_up_job_stays_within_capacity(spark, sf0001):
    orders = jobs.top_up_orders(spark, sf0001)
    limits = {r.branch_id: r for r in jobs.capacity_band(spark, sf0001).collect()}
    rows = orders.collect()
    assert len(rows) == jobs.form_line_order(spark, sf0001).count() and any(r.order_qty > 0 for r in rows)
    for r in rows:
        assert r.order_qty == 0 or r.stock_value <= float(limits[r.branch_id].max_value)
