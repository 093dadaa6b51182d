"""The sales and request streams on rows stored in any number of files, with restarts."""

import datetime as dt
import os
import uuid

from shelfwise.plans.storage import run_folder
from shelfwise.sources.tables import SCHEMAS
from shelfwise.streaming import requests as req
from shelfwise.streaming import sales, summary


def sale_lines():
    day = dt.date(2025, 1, 1)
    rows = []
    for i in range(120):
        sold = day + dt.timedelta(days=i)
        late = 80 if i % 10 == 0 else 1
        loaded = dt.datetime.combine(sold + dt.timedelta(days=late), dt.time(12))
        rows.append((i, sold, f"w{i % 2}", "10000001", None, 1.0, None, loaded))
    return rows + rows[::7]


def test_sales_totals_do_not_depend_on_files_or_restarts(spark):
    rows = sale_lines()
    results = []
    for parts in ([rows], [rows[3::4], rows[0::4], rows[2::4], rows[1::4]]):
        root = run_folder(spark, f"test-{uuid.uuid4().hex}")
        source, out = os.path.join(root, "in"), os.path.join(root, "out")
        for part in parts:  # one start per file: each but the first is a restart
            spark.createDataFrame(part, SCHEMAS["sale_records"]).coalesce(1).write.mode("append").parquet(source)
            sales.run_daily_warehouse_stream(spark, source, out)
        totals = {(r.warehouse, r.sale_date): r.lines for r in sales.daily_warehouse_totals(spark, out).collect()}
        late = {r.sale_date: r.late_lines for r in sales.late_by_day(spark, out).collect()}
        results.append((totals, late))
    assert results[0] == results[1]
    assert sum(results[0][0].values()) == 108 and sum(results[0][1].values()) == 12


def test_request_checks_resume(spark):
    root = run_folder(spark, f"test-{uuid.uuid4().hex}")
    source, out = os.path.join(root, "in"), os.path.join(root, "out")
    forms = spark.createDataFrame([("b1", "10000001", 5.0)], "branch_id string, code string, available_qty double")
    for start in (0, 2):
        rows = [(i, "b1", "10000001", 4.0 + i, dt.datetime(2026, 1, 1) - dt.timedelta(days=40 * i)) for i in range(start, start + 3)]
        spark.createDataFrame(rows, SCHEMAS["order_requests"]).coalesce(1).write.mode("append").parquet(source)
        req.run_request_validation_stream(spark, source, forms, out)
    assert sorted(r.request_id for r in req.request_check_log(spark, out).collect()) == [0, 1, 2, 3, 4]


def test_summaries_follow_the_latest_entries_in_any_order(spark):
    day = lambda d: dt.datetime(2026, 1, d)
    entries = [
        (1, "b1", "c1", 4.0, day(1)), (2, "b1", "c1 ", 2.0, day(2)),  # smaller entry wins
        (3, "b1", "c2", 5.0, day(1)), (4, "b1", "c2", None, day(2)),  # cleared
        (5, "b1", "c3", 3.0, day(1)), (6, "b1", "c3", 99.0, day(2)),  # refused
        (7, "b2", "c1", 1.0, day(2)), (7, "b2", "c1", 1.0, day(2)), (8, "b2", "c1", 4.0, day(1)),  # twice, and an older one
        (9, "b2", "none", 4.0, day(1)),
    ]
    forms = spark.createDataFrame([(b, c, 10.0) for b in ("b1", "b2") for c in ("c1", "c2", "c3")], "branch_id string, code string, available_qty double")
    start = spark.createDataFrame(
        [(b, 10.0, 20, 10.0, 20.0, 50, 65, 30.0, 45.0) for b in ("b1", "b2", "b3")],
        "branch_id string, stock_qty double, stock_cost int, updated_qty double, projected_value double, min_value int, max_value int, min_top_up double, max_top_up double",
    )
    for parts in ([entries], [[e] for e in entries[::-1]], [entries[1::2], entries[::2]]):
        root = run_folder(spark, f"test-{uuid.uuid4().hex}")
        source, out = os.path.join(root, "in"), os.path.join(root, "out")
        for i, part in enumerate(parts):
            spark.createDataFrame(part, SCHEMAS["order_requests"]).coalesce(1).write.mode("append").parquet(source)
            if i % 5 == 0 or i == len(parts) - 1:  # each start but the first is a restart
                summary.run_branch_summary_stream(spark, source, forms, start, out)
        found = {r.branch_id: (r.updated_qty, r.projected_value, r.max_top_up) for r in summary.current_summaries(spark, out).collect()}
        assert found == {"b1": (12.0, 24.0, 41.0), "b2": (11.0, 22.0, 43.0), "b3": (10.0, 20.0, 45.0)}
