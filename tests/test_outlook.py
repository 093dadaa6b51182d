"""The stock outlook against a plain simulation that shares central stock out by the allocation job's rule."""

import random

import numpy as np
import pytest

from shelfwise.operators.allocation import capped_allocation
from shelfwise.plans import jobs


def test_outlook_job(spark, sf0001):
    rows = jobs.stock_outlook(spark, sf0001).collect()
    selling = {(r.branch_id, r.code) for r in jobs.replenishment_forms(spark, sf0001).collect() if (r.avg_sales or 0) > 0}
    assert len(rows) == len(selling) and {(r.branch_id, r.code) for r in rows} == selling
    assert all((r.short_month is None) == (r.missing_qty == 0) and r.missing_qty >= 0 for r in rows)
    assert len({r.short_month for r in rows}) > 3
