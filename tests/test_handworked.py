"""A hand-worked warehouse: eleven sales over three products and two
customers, with every report's expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillstar.operators.enrich import enrich_transactions, unmatched_transactions
from tillstar.operators.star import build_star
from tillstar.plans import reports
from tillstar.schemas import CUSTOMERS, PRODUCTS, TXN_FEED


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module")
def tiny(spark):
    customers = spark.createDataFrame([(1, "Ada", "Female"), (2, None, "Male")], CUSTOMERS)
    products = spark.createDataFrame([
        (10, "Kettle", D("10.00"), 1, "Acme,Co", 1, "North"),
        (20, "Lamp", D("2.50"), 2, "Brill", 2, "South"),
        (30, "Mug", D("1.00"), None, "Cato", 2, "South"),
    ], PRODUCTS)
    received = ts("2021-01-01 00:00:00")
    txns = spark.createDataFrame([
        (1, ts("2018-12-31 09:00:00"), 10, 1, 1, 1, received),   # before the report year
        (2, ts("2019-01-05 10:11:12"), 10, 1, 1, 2, received),   # Saturday, week 0
        (3, ts("2019-01-05 11:00:00"), 10, 1, 2, 3, received),   # customer without a name
        (4, ts("2019-01-05 12:00:00"), 10, 10, 1, 4, received),  # outlier
        (5, ts("2019-07-01 08:00:00"), 10, 6, 1, 5, received),   # skips a quarter
        (6, ts("2019-01-06 08:00:00"), 20, 0, 1, 6, received),   # Sunday, zero revenue
        (7, ts("2019-12-31 23:59:59"), 20, 2, 2, 7, received),   # week 52, divides by zero
        (8, ts("2020-02-29 00:00:00"), 20, 4, 1, 8, received),   # after the report year
        (9, ts("2019-07-01 09:00:00"), 30, 1, 1, 9, received),   # product without supplier
        (10, ts("2019-03-01 09:00:00"), 99, 1, 1, 10, received),  # unknown product
        (11, ts("2019-03-01 09:00:00"), 10, 1, 99, 11, received),  # unknown customer
    ], TXN_FEED)
    enriched = enrich_transactions(txns, customers, products)
    return {"txns": txns, "customers": customers, "products": products,
            "enriched": enriched, "star": build_star(enriched)}


def rows(df, *cols):
    out = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in out.collect()), key=lambda r: tuple(
        (v is None, v if v is not None else 0) for v in r))


def test_enrichment_and_star(tiny):
    enriched, star = tiny["enriched"], tiny["star"]
    assert sorted(r.order_id for r in enriched.collect()) == list(range(1, 10))
    assert enriched.agg(F.sum("total_sale")).first()[0] == D("206.00")
    supplier = {r.order_id: r.supplier_name for r in enriched.collect()}
    assert supplier[2] == "Acme Co"
    counts = {name: df.count() for name, df in star.tables().items()}
    assert counts == {"dim_product": 3, "dim_customer": 2, "dim_store": 2, "dim_supplier": 2,
                      "dim_date": 6, "dim_order": 9, "fact_sales": 8}
    assert star.fact.agg(F.sum("total_sale")).first()[0] == D("205.00")


def test_unmatched_reasons(tiny):
    got = rows(unmatched_transactions(tiny["txns"], tiny["customers"], tiny["products"]),
               "order_id", "reason")
    assert got == [(10, "unknown_product"), (11, "unknown_customer")]


def test_date_dimension(tiny):
    days = {r.full_date: r for r in tiny["star"].dim_date.collect()}
    assert days[dt.date(2019, 1, 5)].week == 0
    assert days[dt.date(2019, 1, 5)].day_of_week == "Saturday"
    assert days[dt.date(2019, 1, 6)].week == 1
    assert days[dt.date(2019, 12, 31)].week == 52
    assert days[dt.date(2019, 12, 31)].date_id == 20191231


def test_top_products_by_day_type(tiny):
    got = rows(reports.top_products_by_day_type(tiny["star"]))
    assert got == sorted([("Kettle", 1, "Weekend", D("120.00")), ("Kettle", 7, "Weekday", D("60.00")),
                          ("Lamp", 12, "Weekday", D("5.00")), ("Lamp", 1, "Weekend", D("0.00"))])


def test_store_quarterly_growth(tiny):
    got = rows(reports.store_quarterly_growth(tiny["star"]), "store_name", "quarter",
               "total_revenue", "previous_quarter_revenue", "growth_rate")
    assert got == [("North", 1, D("120.00"), None, 0.0), ("North", 3, D("60.00"), D("120.00"), -50.0),
                   ("South", 1, D("0.00"), None, 0.0), ("South", 4, D("5.00"), D("0.00"), None)]


def test_supplier_contribution_and_share(tiny):
    got = rows(reports.supplier_contribution(tiny["star"]))
    assert got == [("North", "Acme Co", "Kettle", D("190.00")), ("South", "Brill", "Lamp", D("15.00"))]
    shares = rows(reports.supplier_contribution_share(tiny["star"]), "store_name", "share_pct")
    assert shares == [("North", 100.0), ("South", 100.0)]


def test_seasonal_product_sales(tiny):
    got = rows(reports.seasonal_product_sales(tiny["star"]))
    assert got == [("Kettle", "Summer", D("60.00")), ("Kettle", "Winter", D("130.00")),
                   ("Lamp", "Winter", D("15.00"))]


def test_revenue_volatility(tiny):
    got = rows(reports.revenue_volatility(tiny["star"]), "store_name", "supplier_name", "year",
               "total_sales", "previous_month_sales", "revenue_volatility")
    assert got == [("North", "Acme Co", 2018, D("10.00"), None, 0.0),
                   ("North", "Acme Co", 2019, D("180.00"), D("10.00"), 1700.0),
                   ("South", "Brill", 2019, D("5.00"), None, 0.0),
                   ("South", "Brill", 2020, D("10.00"), D("5.00"), 100.0)]


def test_product_affinity_is_empty_on_single_line_orders(tiny):
    assert reports.product_affinity(tiny["star"]).count() == 0


def test_revenue_rollup(tiny):
    got = reports.revenue_rollup(tiny["star"]).collect()
    assert len(got) == 7
    grand = [r for r in got if r.grouping_level == 3]
    assert [(r.store_name, r.supplier_name, r.product_name, r.total_sales) for r in grand] == [
        (None, None, None, D("205.00"))]


def test_product_period_comparison(tiny):
    got = rows(reports.product_period_comparison(tiny["star"]))
    assert got == [("Kettle", D("180.00"), 18, D("0.00"), 0, D("190.00"), 19),
                   ("Lamp", D("5.00"), 2, D("10.00"), 4, D("15.00"), 6)]


def test_sale_outliers(tiny):
    got = reports.sale_outliers(tiny["star"]).collect()
    assert len(got) == 8
    outliers = [r for r in got if r.sale_status == "Outlier"]
    assert [(r.order_id, r.avg_sales) for r in outliers] == [(4, 40.0)]


def test_store_quarterly_sales(tiny):
    got = rows(reports.store_quarterly_sales(tiny["star"]))
    assert got == [("North", 2018, 4, D("10.00")), ("North", 2019, 1, D("120.00")),
                   ("North", 2019, 3, D("60.00")), ("South", 2019, 1, D("0.00")),
                   ("South", 2019, 4, D("5.00")), ("South", 2020, 1, D("10.00"))]


def test_outlier_boundary_is_strict(spark):
    # Sales of 10, 10 and 40 on one day: 40 is exactly twice the mean of 20.
    fact = spark.createDataFrame(
        [(1, 20190105, 10, D("10.00")), (2, 20190105, 10, D("10.00")),
         (3, 20190105, 10, D("40.00"))],
        "order_id long, date_id int, product_id long, total_sale decimal(10,2)")
    labels = {r.order_id: r.sale_status for r in reports.label_sale_outliers(fact).collect()}
    assert labels == {1: "Normal", 2: "Normal", 3: "Normal"}
