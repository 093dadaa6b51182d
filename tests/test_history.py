"""Lost sales on a small made-up history, and how often their plan works out a product's months."""

import datetime as dt
from decimal import Decimal

from shelfwise.operators import history


def test_each_products_months_are_worked_out_once(spark, monkeypatch):
    monkeypatch.setattr(history.loc, "branch_members", lambda locations: locations)
    places = spark.createDataFrame([("w", "b")], "warehouse string, branch_id string")
    held = [("w", "1", dt.date(2025, m, 1), Decimal(v)) for m, v in ((1, 9), (2, 9), (3, 0), (4, 0), (6, 0))]
    stock = spark.createDataFrame(held, "warehouse string, sku string, month_start date, cogs decimal(18,2)")
    sold = [(i, dt.date(2025, m, 5), "w", "1", "1", float(q), None, None) for i, (m, q) in enumerate(((1, 6), (2, 6), (3, 3), (4, 1)))]
    sales = spark.createDataFrame(
        sold, "line_id long, sale_date date, warehouse string, code string, sku string, quantity double, cogs decimal(18,2), loaded_at timestamp"
    )
    found = history.lost_sales(stock, sales, places)
    # Months 4 to 6 are empty; the others sold 5 units on average.
    assert [tuple(r) for r in found.collect()] == [("b", "1", 3, 5.0, 14.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "element_at(map_from_entries" not in plan and plan.count("aggregate(") == 2
