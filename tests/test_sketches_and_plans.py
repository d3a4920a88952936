"""Approximate aggregates against exact brute force, forecasts against a
direct computation, and the shape of the physical plans."""

from __future__ import annotations

import bisect
import collections
import datetime as dt
import random
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.operators.forecast import product_demand_forecast
from tillstar.operators.segments import customer_rfm_segments
from tillstar.operators.sketches import (approx_distinct_customers, approx_top_products,
                                         sale_amount_quantiles)
from tillstar.operators.star import Star
from tillstar.plans import reports
from tillstar.session import ensure_checkpoint_dir, scratch_path
from tillstar.sources.tables import Sources


@pytest.fixture(scope="module")
def star(spark, sf0001):
    return jobs.star_of(Sources(spark, sf0001))


def skewed_fact(spark, n=40_000, seed=3):
    """A made-up fact: one product with a third of the rows, a few heavy ones,
    and a long tail, spread over many partitions."""
    rng = random.Random(seed)
    ids = []
    for _ in range(n):
        u = rng.random()
        if u < 1 / 3:
            ids.append(1)
        elif u < 0.45:
            ids.append(rng.choice([2, 3, 4]))
        else:
            ids.append(rng.randint(100, 5000))
    return spark.createDataFrame([(i,) for i in ids], "product_id long").repartition(16), ids


def test_heavy_hitters_meet_their_bounds(spark):
    fact, ids = skewed_fact(spark)
    phi, eps = 0.01, 0.001
    exact = collections.Counter(ids)
    n = len(ids)
    got = {r.product_id: r.est_lines for r in approx_top_products(fact, phi, eps).collect()}
    for pid, count in exact.items():
        if count >= phi * n:
            assert pid in got
    for pid, est in got.items():
        assert exact[pid] >= (phi - eps) * n
        assert abs(est - exact[pid]) <= eps * n


def test_heavy_hitters_on_the_feed(star):
    fact = star.fact
    n = fact.count()
    exact = {r.product_id: r["count"] for r in fact.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_lines for r in approx_top_products(fact).collect()}
    for pid, count in exact.items():
        if count >= 0.01 * n:
            assert pid in got
    for pid, est in got.items():
        assert exact[pid] >= 0.009 * n and abs(est - exact[pid]) <= 0.001 * n


def test_distinct_customers_within_five_percent(star):
    est = approx_distinct_customers(star.fact, star.dim_date)
    exact = (star.fact.join(star.dim_date, "date_id")
             .groupBy("store_id", "year", "month")
             .agg(F.count_distinct("customer_id").alias("exact")))
    rows = est.join(exact, ["store_id", "year", "month"], "full").collect()
    assert rows
    for r in rows:
        assert abs(r.est_customers - r.exact) <= 0.05 * r.exact


def test_quantiles_are_sale_values_within_rank_error(spark):
    rng = random.Random(11)
    rows = [(1 + (i % 2), D(f"{rng.randint(1, 100000) / 100:.2f}")) for i in range(3000)]
    fact = spark.createDataFrame(rows, "product_id long, total_sale decimal(10,2)")
    got = {r.product_id: r for r in sale_amount_quantiles(fact).collect()}
    for pid in (1, 2):
        values = sorted(v for p, v in rows if p == pid)
        n = len(values)
        assert got[pid].sales == n
        for q, v in ((0.5, got[pid].p50), (0.9, got[pid].p90), (0.99, got[pid].p99)):
            assert v in values
            below = bisect.bisect_left(values, v) / n
            at_or_below = bisect.bisect_right(values, v) / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_store_forecast_matches_least_squares(star):
    got = {r.store_id: r for r in reports.store_revenue_forecast(star).collect()}
    points = (star.fact.filter(F.col("store_id").isNotNull()).join(star.dim_date, "date_id")
              .groupBy("store_id", (F.col("year") * 4 + F.col("quarter") - 1).alias("t"))
              .agg(F.sum("total_sale").alias("r")).collect())
    by_store = collections.defaultdict(list)
    for p in points:
        by_store[p.store_id].append((p.t, float(p.r)))
    assert got
    for store, pts in by_store.items():
        t = np.array([a for a, _ in pts], dtype=float)
        r = np.array([b for _, b in pts])
        slope, intercept = np.polyfit(t, r, 1)
        assert got[store].quarters == len(pts)
        assert got[store].slope == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert got[store].forecast == pytest.approx(intercept + slope * (t.max() + 1),
                                                    rel=1e-6, abs=1e-3)


def test_demand_forecast_matches_direct_computation(star):
    fact, dim_date = star.fact, star.dim_date
    got = {(r.product_id, r.store_id, r.forecast_date): r.forecast_units
           for r in product_demand_forecast(fact, dim_date, horizon_days=7).collect()}
    pdf = fact.join(dim_date, "date_id").select(
        "product_id", "store_id", "full_date", "quantity").toPandas()
    lo, hi = pdf.full_date.min(), pdf.full_date.max()
    days = (hi - lo).days + 1
    calendar = [lo + dt.timedelta(days=i) for i in range(days)]
    dow_days = collections.Counter((d.isoweekday() % 7) + 1 for d in calendar)
    month_days = collections.Counter(d.month for d in calendar)
    units = pdf.groupby(["product_id", "store_id", "full_date"]).quantity.sum().reset_index()
    units["dow"] = units.full_date.map(lambda d: (d.isoweekday() % 7) + 1)
    units["month"] = units.full_date.map(lambda d: d.month)
    start = hi - dt.timedelta(days=90)
    sample = list(got.items())[:: max(1, len(got) // 200)]
    for (pid, sid, day), value in sample:
        mine = units[units.product_id == pid]
        total = mine.quantity.sum()
        pair = mine[(mine.store_id == sid) if sid is not None else mine.store_id.isna()]
        level = pair[pair.full_date >= start].quantity.sum() / 91.0
        per_day = total / days
        dow = (day.isoweekday() % 7) + 1
        wf = (mine[mine.dow == dow].quantity.sum() / dow_days[dow]) / per_day if total else 0.0
        mf_target = mine[mine.month == day.month].quantity.sum() / month_days[day.month] / per_day
        mf = {m: mine[mine.month == m].quantity.sum() / n / per_day for m, n in month_days.items()}
        mf_base = sum(mf[d.month] for d in calendar if d >= start) / 91.0
        ratio = mf_target / mf_base if mf_base > 0 else 1.0
        assert value == pytest.approx(max(0.0, level * wf * ratio), rel=1e-9, abs=1e-9)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [
    reports.top_products_by_day_type, reports.store_quarterly_growth,
    reports.supplier_contribution, reports.revenue_rollup, reports.sale_outliers,
    reports.product_affinity, reports.store_quarterly_sales])
def test_reports_have_no_python_or_cartesian_steps(star, report):
    text = plan_text(report(star))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_scans_read_only_needed_columns(spark, sf0001):
    df = reports.store_quarterly_sales(jobs.star_of(Sources(spark, sf0001)))
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    txn_scans = [s for s in scans if "txn_feed" in s]
    assert txn_scans and all("received_at" not in s for s in txn_scans)


def test_store_forecast_on_made_up_quarters(spark):
    # Made-up fact rows: store 1 grows by 10 a quarter, store 2 has one
    # quarter only (no line can be fitted), NULL store ids are left out.
    fact = spark.createDataFrame([
        (1, 20190105, 1, 1, D("10.00")), (2, 20190405, 1, 1, D("20.00")),
        (3, 20190705, 1, 1, D("25.00")), (4, 20190706, 1, 1, D("5.00")),
        (5, 20190105, 2, 2, D("7.00")), (6, 20190105, 3, None, D("99.00")),
        (7, 20190405, 3, None, None)],
        "order_id long, date_id int, product_id long, store_id long, total_sale decimal(10,2)")
    dim_date = spark.createDataFrame(
        [(20190105, 2019, 1), (20190405, 2019, 2), (20190705, 2019, 3), (20190706, 2019, 3)],
        "date_id int, year int, quarter int")
    star = Star(None, None, None, None, dim_date, None, fact)
    got = [tuple(r) for r in reports.store_revenue_forecast(star).collect()]
    t0 = 2019 * 4
    assert len(got) == 1
    store, quarters, last, slope, forecast = got[0]
    assert (store, quarters, last) == (1, 3, t0 + 2)
    assert slope == pytest.approx(10.0) and forecast == pytest.approx(40.0)


def test_rfm_segments_match_direct_scoring(spark):
    # Made-up sales: 30 customers with different order counts, amounts and
    # last purchase days; one customer has a NULL sale amount.
    rng = random.Random(5)
    rows, order = [], 0
    for customer in range(1, 31):
        for _ in range(rng.randint(1, 6)):
            order += 1
            day = 20190101 + rng.randint(0, 27)
            amount = None if customer == 7 else D(f"{rng.randint(100, 99999) / 100:.2f}")
            rows.append((order, day, 1, customer, amount))
    fact = spark.createDataFrame(
        rows, "order_id long, date_id int, product_id long, customer_id long, "
              "total_sale decimal(10,2)")
    days = sorted({r[1] for r in rows})
    dim_date = spark.createDataFrame(
        [(d, dt.date(2019, 1, d - 20190100)) for d in days], "date_id int, full_date date")
    got = {r.customer_id: r for r in customer_rfm_segments(fact, dim_date).collect()}
    last = max(days) - 20190100
    per = collections.defaultdict(lambda: {"orders": set(), "money": D("0"), "last": 0})
    for order_id, day, _, customer, amount in rows:
        per[customer]["orders"].add(order_id)
        per[customer]["money"] += amount or D("0")
        per[customer]["last"] = max(per[customer]["last"], day - 20190100)

    def cuts(values):
        ordered = sorted(values)
        return [ordered[max(0, -(-int(q * 100) * len(ordered) // 100) - 1)]
                for q in (0.2, 0.4, 0.6, 0.8)]

    rec = {c: last - v["last"] for c, v in per.items()}
    freq = {c: len(v["orders"]) for c, v in per.items()}
    money = {c: float(v["money"]) if c != 7 else None for c, v in per.items()}
    r_cuts, f_cuts = cuts(rec.values()), cuts(freq.values())
    m_cuts = cuts([v for v in money.values() if v is not None])
    for c in per:
        row = got[c]
        assert row.recency_days == rec[c] and row.frequency == freq[c]
        assert row.r_score == 5 - sum(rec[c] > t for t in r_cuts)
        assert row.f_score == 1 + sum(freq[c] > t for t in f_cuts)
        if money[c] is not None:
            assert row.m_score == 1 + sum(money[c] > t for t in m_cuts)
        r, f = row.r_score, row.f_score
        if f >= 4 and r >= 3:
            assert row.segment == ("champions" if r >= 4 else "loyal")
        elif r <= 2:
            assert row.segment == ("at_risk" if f >= 3 else "hibernating")
        else:
            assert row.segment == ("new" if r >= 4 and f == 1 else "regular")


def test_enrichment_pushes_filters_and_prunes_columns(spark, sf0001):
    df = jobs.enriched_sales(Sources(spark, sf0001))
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in text.splitlines()
                if "FileScan parquet" in line and "txn_feed" in line)
    assert "IsNotNull(order_ts)" in scan and "IsNotNull(customer_id)" in scan
    assert "received_at" not in scan
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert forbidden not in text


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    root = ensure_checkpoint_dir(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b
