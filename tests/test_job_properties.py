"""Jobs without a single SQL statement, checked against brute force or exact round trips."""

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwise.plans import jobs
from shelfwise.plans.context import Plan
from shelfwise.sources.request_table import RequestTable
from shelfwise.sources.requests import current_requests
from shelfwise.sources.tables import read_table
from tests.support import duck, rows, spark_rows


def _norm_sql(c):
    return f"regexp_replace(trim({c}), '\\.0$', '')"


def test_identity_groups_match_union_find(spark, sf001):
    got = {r.code: (r.group_id, r.codes, r.skus) for r in jobs.identity_groups(spark, sf001).collect()}
    con = duck(sf001)
    stock = con.sql(
        f"""WITH f AS (SELECT {_norm_sql('code')} c, {_norm_sql('sku')} s FROM stock_lines)
            SELECT c, s FROM f WHERE c IS NOT NULL AND s IS NOT NULL"""
    ).fetchall()
    sales = con.sql(
        f"""SELECT {_norm_sql('code')} c, {_norm_sql('sku')} s FROM sale_records
            WHERE code IS NOT NULL AND sku IS NOT NULL"""
    ).fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = set(stock) | set(sales)
    for c, s in links:
        a, b = find(("c", c)), find(("s", s))
        if a != b:
            parent[a] = b
    groups = {}
    for c, s in links:
        groups.setdefault(find(("c", c)), (set(), set()))
        groups[find(("c", c))][0].add(c)
        groups[find(("c", c))][1].add(s)
    want = {}
    for codes, skus in groups.values():
        for c in codes:
            want[c] = (min(codes), len(codes), len(skus))
    assert got == want


def test_top_sellers_match_brute_force(spark, sf001):
    got = spark_rows(jobs.top_sellers_per_branch(spark, sf001))
    con = duck(sf001)
    want = rows(con.sql(
        f"""WITH s AS (SELECT DISTINCT ON (line_id) * FROM sale_records),
        b AS (SELECT l.branch_id, {_norm_sql('s.code')} code, s.quantity, s.sale_date
              FROM s JOIN locations l ON l.warehouse = s.warehouse AND l.kind = 'branch'),
        w AS (SELECT branch_id, code, sum(quantity) q FROM b
              WHERE code IS NOT NULL AND quantity IS NOT NULL
                AND sale_date > (SELECT max(sale_date) FROM sale_records) - INTERVAL 90 DAY
              GROUP BY ALL HAVING sum(quantity) > 0),
        r AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY q DESC, code) rk FROM w)
        SELECT branch_id, rk::INTEGER, code, q FROM r WHERE rk <= 10"""
    ).fetchall())
    assert got == want


def test_upsert_is_order_independent_and_idempotent(spark, sf001):
    reqs = read_table(spark, sf001, "order_requests")
    batches = [reqs.where(F.pmod(F.col("request_id"), F.lit(3)) == i) for i in range(3)]
    t1 = RequestTable(spark, tempfile.mkdtemp(prefix="req-a-"))
    for i in (2, 0, 1):
        t1.merge(batches[i])
    t1.merge(batches[0])
    assert spark_rows(t1.current()) == spark_rows(jobs.upsert_requests(spark, sf001))


def test_merging_all_entries_at_once_equals_one_by_one(spark, sf001):
    reqs = read_table(spark, sf001, "order_requests").withColumn("_b", F.pmod(F.col("request_id"), F.lit(4)))
    table = RequestTable(spark, tempfile.mkdtemp(prefix="req-b-"))
    table.merge(reqs.drop("_b"))
    before = spark_rows(table.current())
    table.merge(reqs.where(F.col("_b") == 1).drop("_b"))
    assert spark_rows(table.current()) == before
    assert before == spark_rows(current_requests(reqs.drop("_b")))


def test_approx_distinct_within_bound(spark, sf001):
    est = {(r.branch_id, r.year, r.month): r.codes_estimate for r in jobs.approx_distinct_products(spark, sf001).collect()}
    exact = {(r.branch_id, r.year, r.month): r.codes for r in jobs.monthly_sales_by_branch(spark, sf001).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v + 1


def test_quantiles_are_members_near_rank(spark, sf001):
    got = {r.branch_id: r for r in jobs.approx_line_value_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    vals = con.sql(
        """WITH s AS (SELECT DISTINCT ON (line_id) * FROM sale_records)
           SELECT l.branch_id, s.cogs::DOUBLE FROM s JOIN locations l ON l.warehouse = s.warehouse
           WHERE l.kind = 'branch' AND s.quantity > 0 AND s.cogs IS NOT NULL"""
    ).fetchall()
    per = {}
    for b, v in vals:
        per.setdefault(b, []).append(v)
    assert set(per) == set(got)
    for b, xs in per.items():
        xs.sort()
        n = len(xs)
        assert got[b].n == n
        for q, v in ((0.5, got[b].p50), (0.9, got[b].p90), (0.99, got[b].p99)):
            lo = xs.index(v)
            hi = n - 1 - xs[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_top_products_exact(spark, sf001):
    got = [(r.rank, r.code, r.qty_estimate) for r in jobs.approx_top_products(spark, sf001).collect()]
    assert [g[0] for g in sorted(got)] == list(range(1, 21))
    con = duck(sf001)
    want = con.sql(
        f"""WITH s AS (SELECT DISTINCT ON (line_id) * FROM sale_records)
        SELECT {_norm_sql('code')} c, sum(quantity) q FROM s WHERE code IS NOT NULL AND quantity IS NOT NULL
        GROUP BY 1 ORDER BY q DESC, c LIMIT 20"""
    ).fetchall()
    assert [(g[1], g[2]) for g in sorted(got)] == [(c, q) for c, q in want]


def test_capped_allocation_bounds(spark, sf001):
    got = jobs.capped_allocation(spark, sf001)
    per_code = got.groupBy("code").agg(F.sum("qty").alias("q"))
    central = jobs.central_allocation(spark, sf001).select("code", "central_qty").distinct()
    bad = per_code.join(central, "code").where(F.col("q") > F.col("central_qty") + 1e-6).count()
    assert bad == 0
    assert got.where((F.col("qty") < -1e-9) | (F.col("qty") > F.col("need") + 1e-9)).count() == 0


def test_capped_allocation_is_water_filling(spark, sf001):
    weights = {r.branch_id: r.share for r in jobs.branch_share(spark, sf001).collect()}
    central = {r.code: r.central_qty for r in jobs.central_allocation(spark, sf001).select("code", "central_qty").distinct().collect()}
    by_code = {}
    for r in jobs.capped_allocation(spark, sf001).collect():
        by_code.setdefault(r.code, []).append((weights[r.branch_id], r.need, r.qty))
    assert by_code
    for code, rows_ in by_code.items():
        q = central[code]
        weighted_need = sum(n for w, n, _ in rows_ if w > 0)
        assert sum(x for _, _, x in rows_) == pytest.approx(min(q, weighted_need), abs=1e-6)
        assert all(x == 0 for w, _, x in rows_ if w == 0)
        # Capped branches share one level L = qty / weight, and no uncapped branch lies above it.
        levels = [x / w for w, n, x in rows_ if w > 0 and x < n - 1e-9]
        if levels:
            assert max(levels) == pytest.approx(min(levels), rel=1e-9)
            assert all(n <= levels[0] * w + 1e-6 for w, n, x in rows_ if w > 0 and x >= n - 1e-9)


def test_transfer_candidates_within_surplus_and_need(spark, sf001):
    moves = jobs.inter_branch_transfer_candidates(spark, sf001)
    assert moves.where(F.col("from_branch") == F.col("to_branch")).count() == 0
    assert moves.where(F.col("transfer_qty") <= 0).count() == 0
    per_recv = moves.groupBy("code", "to_branch").agg(F.sum("transfer_qty").alias("t"), F.max("to_avg_sales").alias("a"))
    assert per_recv.where(F.col("t") > F.ceil(F.col("a")) + 1e-9).count() == 0


def test_abc_imputation_beats_majority(spark, sf001):
    pred = jobs.abc_class_imputation(spark, sf001)
    scores = jobs.ingest_evaluation(spark, sf001).select("code", "abc")
    hold = pred.where("holdout").join(scores, "code").collect()
    assert hold, "no holdout rows"
    acc = sum(r.predicted == r.abc for r in hold) / len(hold)
    counts = {}
    for r in hold:
        counts[r.abc] = counts.get(r.abc, 0) + 1
    assert acc >= max(counts.values()) / len(hold) + 0.05
    assert {r.predicted for r in pred.collect()} <= {"A", "B", "C"}


def test_forecast_and_anomalies_shapes(spark, sf001):
    fc = jobs.demand_forecast_next_month(spark, sf001)
    assert fc.where(F.col("forecast_qty") < 0).count() == 0
    keys = fc.select("branch_id", "code").distinct().count()
    assert keys == fc.count() == jobs.avg_monthly_sales(spark, sf001).count()
    an = jobs.sales_anomaly_lines(spark, sf001)
    assert an.select("line_id").distinct().count() == an.count()


def _zero_filled_series(monthly, end):
    """(branch, code) -> quantities from the first month with sales to ``end``, gaps as 0."""
    out = {}
    for (b, c), g in monthly[monthly["idx"] <= end].groupby(["branch_id", "code"]):
        by_idx = dict(zip(g["idx"], g["quantity"]))
        out[(b, c)] = [by_idx.get(i, 0.0) for i in range(min(by_idx), end + 1)]
    return out


def _smoothed(series, alpha=0.5):
    w = [(1 - alpha) ** (len(series) - 1 - i) for i in range(len(series))]
    return max(sum(wi * y for wi, y in zip(w, series)) / sum(w), 0.0)


def _monthly_frame(spark, sf001):
    m = Plan(spark, sf001).monthly.select("branch_id", "code", "year", "month", "quantity").toPandas()
    m["idx"] = m["year"] * 12 + m["month"] - 1
    return m


def test_forecast_matches_zero_filled_brute_force(spark, sf001):
    m = _monthly_frame(spark, sf001)
    end = int(m["idx"].max())
    want = {k: _smoothed(v) for k, v in _zero_filled_series(m, end).items()}
    got = {(r.branch_id, r.code): r.forecast_qty for r in jobs.demand_forecast_next_month(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_backtest_matches_brute_force(spark, sf001):
    m = _monthly_frame(spark, sf001)
    end = int(m["idx"].max())
    forecast = {k: _smoothed(v) for k, v in _zero_filled_series(m, end - 1).items()}
    at = lambda i: {(r.branch_id, r.code): r.quantity for r in m[m["idx"] == i].itertuples()}
    actual, before = at(end), at(end - 1)
    per = {}
    for k in forecast.keys() | actual.keys():
        a, f, n = actual.get(k, 0.0), forecast.get(k, 0.0), before.get(k, 0.0)
        per.setdefault(k[0], []).append((abs(f - a), abs(n - a)))
    got = {r.branch_id: r for r in jobs.forecast_backtest(spark, sf001).collect()}
    assert got.keys() == per.keys()
    for b, errs in per.items():
        assert got[b].series == len(errs)
        assert got[b].month == end % 12 + 1
        assert got[b].mae == pytest.approx(sum(e for e, _ in errs) / len(errs))
        assert got[b].naive_mae == pytest.approx(sum(e for _, e in errs) / len(errs))


def test_fill_down_independent_of_bucket_size(spark, sf001):
    from shelfwise.sources.stock_report import ingest_stock_report

    lines = read_table(spark, sf001, "stock_lines")
    a = spark_rows(ingest_stock_report(lines, bucket_rows=7))
    b = spark_rows(ingest_stock_report(lines.repartition(5), bucket_rows=1 << 20))
    assert a == b


def test_branch_stock_conserves_member_stock(spark, sf001):
    rows_ = jobs.branch_stock_rows(spark, sf001)
    member = rows_.where(~F.col("is_central")).agg(F.sum("quantity")).first()[0]
    clean = jobs.clean_stock(spark, sf001)
    members = read_table(spark, sf001, "locations").where("kind = 'branch'").select("warehouse")
    want = clean.join(members, "warehouse", "left_semi").agg(F.sum("quantity")).first()[0]
    assert member == pytest.approx(want)


def test_priority_mix_sums_to_one(spark, sf001):
    mix = jobs.priority_mix_current(spark, sf001)
    sums = mix.groupBy("branch_id").agg(F.sum("share").alias("s")).collect()
    assert all(r.s is None or abs(r.s - 1) < 1e-9 for r in sums)


def test_line_count_matches_line_order(spark, sf001):
    counts = {r.branch_id: r.lines for r in jobs.form_line_count(spark, sf001).collect()}
    order = jobs.form_line_order(spark, sf001).groupBy("branch_id").agg(F.max("line_no").alias("m")).collect()
    for r in order:
        assert counts[r.branch_id] == r.m


def test_no_python_udfs_in_form_plan(spark, sf001):
    import contextlib
    import io

    from shelfwise.plans.context import Plan

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        Plan(spark, sf001).numbered.explain()
    plan = out.getvalue()
    assert "Physical Plan" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_number_within_groups_matches_row_number(spark):
    from pyspark.sql import Window

    from shelfwise.operators.numbering import number_within_groups

    # One hot group holding most rows, several small ones, and a null group.
    df = spark.range(5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).when(F.col("id") % 10 == 9, F.lit(None))
        .otherwise(F.concat(F.lit("g"), (F.col("id") % 13).cast("string"))).alias("g"),
        ((F.col("id") * 7919) % 5000).alias("k"),
    )
    got = number_within_groups(df, "g", [F.col("k")], "n", partitions=7)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert spark_rows(got.select("g", "k", "n")) == spark_rows(want.select("g", "k", "n"))
