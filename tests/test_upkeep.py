"""Merging stream batches, repairing rejected lines, split feed files and recommendations.

All rows, names and feed lines are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest

from tillstar import jobs
from tillstar.operators import recommend
from tillstar.operators.recommend import foretold_purchases, recommend_products
from tillstar.plans.warehouse import append_enriched, staged_enriched
from tillstar.schemas import ENRICHED_SALES


def sales(spark, *orders):
    day = dt.datetime(2019, 5, 1)
    return spark.createDataFrame(
        [(order, day, 1, 2, 3, 4, "Ann", "F", "Pen", Decimal("1.50"), 5, "Ink", 6, "Shop", Decimal("3.00"))
         for order in orders], ENRICHED_SALES)


def orders(wh) -> list[int]:
    return sorted(row.order_id for row in staged_enriched(wh).collect())


@pytest.fixture()
def batches(spark):
    """Three stream batches, with a repeated row, beside another load."""
    wh = jobs.new_warehouse(spark, "upkeep")
    append_enriched(wh, sales(spark, 1, 1), "typed-0000000000")
    append_enriched(wh, sales(spark, 2), "typed-0000000001")
    append_enriched(wh, sales(spark, 3), "typed-0000000002")
    append_enriched(wh, sales(spark, 9), "recovered")
    return wh


LINES = [
    (1, "1,2019-01-01 10:00:00,2,3,4,5"),               # a sale where the header would be
    (2, '"7",2019/01/31 10:00:00,2.0," 3 ",4,5'),
    (3, "7\t31-01-2019 10:00:00\t2\t3.000\t4\t5"),
    (4, "7,2019-02-30 10:00:00,2,3,4,5"),               # no such day
    (5, "7,2019-01-31 10:00:00,2,3.5,4,5"),
    (6, "7,2019-01-31"),
    (7, "8,2019-01-31 10:00:00,2,3,4,5"),               # right as it is
    (8, "  "),
    (9, '"7,2019-01-31 10:00:00,2,x,4,5'),              # one quote only
]


def brute_force(rows, k, prior):
    """Scores every product for every customer."""
    store = dict(sorted({(p, s) for _, p, s in rows}, reverse=True))
    total, by_store = Counter(p for _, p, _ in rows), Counter(store[p] for _, p, _ in rows)
    out = []
    for customer in {c for c, _, _ in rows}:
        own = {p for c, p, _ in rows if c == customer}
        visits = Counter(store[p] for c, p, _ in rows if c == customer)
        score = {p: total[p] * (1 + visits[store[p]] * len(rows) / (prior * by_store[store[p]]))
                 for p in total if p not in own}
        best = sorted(score, key=lambda p: (-round(score[p], 9), p))[:k]
        out += [(customer, rank, p) for rank, p in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("k, prior", [(3, 5.0), (50, 100.0)])
def test_recommendations_equal_brute_force(spark, k, prior):
    rows = [(n * n % 11, n * 7 % 23 * (n % 3), (n * 7 % 23 * (n % 3)) % 4) for n in range(200)]
    rows += [(100, p, p % 4) for p in {p for _, p, _ in rows}]      # has bought everything
    fact = spark.createDataFrame(rows, "customer_id long, product_id long, store_id long")
    got = sorted(tuple(row) for row in recommend_products(fact, k, prior).collect())
    assert got == brute_force(rows, k, prior)
    assert not recommend_products(fact.limit(0)).count()


@pytest.mark.parametrize("places", [1, 4, 12])
def test_recommendations_do_not_depend_on_the_places_sent(spark, monkeypatch, places):
    rows = [(n % 9, n * n % 23, n * n % 23 % 3) for n in range(150)]
    fact = spark.createDataFrame(rows, "customer_id long, product_id long, store_id long")
    whole = recommend_products(fact, 3, 5.0).collect()
    monkeypatch.setattr(recommend, "FIRST_PLACES", places)
    assert sorted(recommend_products(fact, 3, 5.0).collect()) == sorted(whole)


def test_recommendations_foretell_as_well_as_popularity(spark, data_root):
    star = jobs.built_star(spark, os.path.join(data_root, "sf0.01"))
    found = foretold_purchases(star.fact, star.dim_date).first()
    assert found.customers and found.hits >= 0.9 * found.popular_hits
