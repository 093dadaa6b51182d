"""What users read outside Spark: the branches' CSV forms, and the lines that were set aside."""

import csv
import datetime as dt
import os
import uuid
from decimal import Decimal
from shelfwise.operators.form import FORM_COLUMNS
from shelfwise.plans.storage import run_folder
from shelfwise.sources.sales import classify_lines, quarantined_sales, usable_sales
from shelfwise.sources.tables import SCHEMAS
from shelfwise.streaming import sales


def test_unusable_sales_lines_are_set_aside_with_a_reason(spark):
    day, loaded = dt.date(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [(1, day, "w", "c"), (1, day, "w", "c"), (2, None, "w", None), (3, day, None, "c"), (4, day, "w", None)]
    records = spark.createDataFrame([(*r, None, 1.0, None, loaded) for r in rows], SCHEMAS["sale_records"])
    lines = classify_lines(records)
    assert [r.line_id for r in usable_sales(lines).collect()] == [1]
    reasons = {r.line_id: r.reason for r in quarantined_sales(lines).collect()}
    assert reasons == {2: "missing_sale_date", 3: "missing_warehouse", 4: "missing_code"}


def test_lines_too_late_for_their_month_are_counted_apart(spark):
    root = run_folder(spark, f"test-{uuid.uuid4().hex}")
    source, out = os.path.join(root, "in"), os.path.join(root, "out")
    arrives = [(1, 0), (2, 35), (3, 36), (3, 36), (4, 90)]  # days after 1 February 2025
    rows = [(i, dt.date(2025, 1, 5), "w", "c", None, 1.0, None, dt.datetime(2025, 2, 1) + dt.timedelta(days=d)) for i, d in arrives]
    for part in (rows[:3], rows[3:]):
        spark.createDataFrame(part, SCHEMAS["sale_records"]).coalesce(1).write.mode("append").parquet(source)
    places = spark.createDataFrame([("w", "b", 0, "branch")], SCHEMAS["locations"])
    sales.run_monthly_sales_stream(spark, source, places, out)
    assert [tuple(r) for r in sales.too_late_by_month(spark, out).collect()] == [(2025, 1, 2)]
    assert [r.lines for r in sales.monthly_sales_totals(spark, out).collect()] == [2]
