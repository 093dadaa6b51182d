"""Estimates for pairs of branch and product that were never seen."""

import random

import pytest
from pyspark.sql import functions as F
from shelfwise.plans import jobs


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_held_out_pairs_beat_the_branch_means(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = jobs.new_product_demand(spark, path).collect()
    monthly = jobs.sales_rollup_monthly(spark, path).groupBy("branch_id", "code").agg(F.sum("quantity").alias("units")).collect()
    sold = {(r.branch_id, r.code): r.units for r in monthly}
    branches = sorted({b for b, _ in sold})
    held = lambda b, code: code[-1:] == str(branches.index(b))[-1]
    codes = {code for b, code in sold if not held(b, code)}
    assert {(r.branch_id, r.code): r.holdout for r in rows} == {
        (b, c): held(b, c) for b in branches for c in codes if held(b, c) or (b, c) not in sold
    }
    assert len(rows) == len({(r.branch_id, r.code) for r in rows}) and all(r.units_estimate >= 0 for r in rows)
    means = {b: sum(sold.get((b, c), 0) for c in codes if not held(b, c)) / sum(not held(b, c) for c in codes) for b in branches}
    actual = lambda r: sold.get((r.branch_id, r.code), 0)
    error = sum(abs(r.units_estimate - actual(r)) for r in rows if r.holdout)
    assert error <= 0.5 * sum(abs(means[r.branch_id] - actual(r)) for r in rows if r.holdout)
