"""Sales and product versions: price changes, products that come late, and copies of
feed lines. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.operators.versions import asof_enrich_transactions, product_versions
from tillstar.plans import history
from tillstar.plans.warehouse import WarehouseCheckError, staged_enriched
from tillstar.schemas import CUSTOMERS, PRODUCT_CHANGES, RAW_PRODUCTS, TRANSACTION_COLUMNS, TXN_FEED
from tillstar.sources.catalog import Warehouse
from tillstar.sources.tables import Sources
from tests.conftest import spark_rows


def day(number: int) -> dt.datetime:
    return dt.datetime(2020, 1, number)


def sale(order: int, product: int | None, received: int, quantity: int = 2, customer: int = 1,
         ordered: dt.datetime | None = day(1)) -> tuple:
    return order, ordered, product, quantity, customer, order, day(received)


def change(number: int, product: int, price: str, at: int) -> tuple:
    return number, product, f"Item {product}", price, 7, "Acme, Inc.", 3, "North", day(at)


@pytest.fixture()
def wh(spark, tmp_dir):
    return Warehouse(spark, f"history_{os.path.basename(tmp_dir).replace('-', '_')}", os.path.join(tmp_dir, "wh"))


@pytest.fixture()
def tables(spark):
    sales = [sale(1, 10, 2), sale(2, 10, 5), sale(2, 10, 5), sale(3, 10, 9), sale(4, 20, 3), sale(5, 20, 8),
             sale(6, 30, 3), sale(7, 20, 3, customer=9), sale(8, 20, 3, ordered=None), sale(9, None, 3)]
    customers = spark.createDataFrame([(1, "Ada", "F")], CUSTOMERS)
    master = spark.createDataFrame([(10, "Item 10", "1.00$", 7, "Acme, Inc.", 3, "North", 1)], RAW_PRODUCTS)
    changes = [change(1, 10, "$2.00", 4), change(2, 10, "3.00", 7), change(3, 20, "5.00", 6),
               change(4, 20, "6.00", 6), change(5, 20, "9.00", 7), change(5, 20, "9.00", 7)]
    return {"txns": spark.createDataFrame(sales, TXN_FEED), "customers": customers, "master": master,
            "changes": changes}


def changes_of(spark, rows):
    return spark.createDataFrame(rows, PRODUCT_CHANGES)


def test_a_price_change_leaves_earlier_sales_as_they_were(spark, wh, tables):
    def build(rows):
        fact = history.rebuild_versioned_warehouse(
            wh, tables["txns"], tables["customers"], tables["master"], changes_of(spark, rows))
        return sorted((r.order_id, r.version_no, r.total_sale) for r in fact.collect())

    first = build(tables["changes"])
    # Of the two changes of product 20 at one instant only the second was ever in force.
    assert first == [(1, 1, D("2.00")), (2, 2, D("4.00")), (2, 2, D("4.00")), (3, 3, D("6.00")), (5, 3, D("18.00"))]
    assert wh.table("dim_product").count() == 6
    later = build([*tables["changes"], change(9, 10, "8.00", 8)])
    assert later == [*first[:3], (3, 4, D("16.00")), first[4]]
    assert build([*tables["changes"], change(9, 10, "8.00", 8)]) == later


def test_a_sale_with_several_versions_stops_the_rebuild(spark, wh, tables, monkeypatch):
    arguments = (tables["txns"], tables["customers"], tables["master"], changes_of(spark, tables["changes"]))
    before = spark_rows(history.rebuild_versioned_warehouse(wh, *arguments))
    numbered = history.numbered_versions
    monkeypatch.setattr(history, "numbered_versions", lambda *masters: numbered(*masters).withColumn(
        "valid_to", F.when(F.col("change_id") != 1, F.col("valid_to"))))
    with pytest.raises(WarehouseCheckError):
        history.rebuild_versioned_warehouse(wh, *arguments)
    assert spark_rows(wh.table("fact_sales")) == before


def test_sales_are_recovered_once_the_product_is_known(spark, wh, tables):
    def recover(rows):
        return history.recover_unmatched_sales(
            wh, tables["txns"], tables["customers"], tables["master"], changes_of(spark, rows))

    row, = recover(tables["changes"]).collect()
    assert (row.order_id, row.product_price, row.total_sale, row.available_at) == (4, D("6.00"), D("12.00"), day(6))
    assert row.supplier_name == "Acme  Inc."
    recover(tables["changes"])
    assert staged_enriched(wh).count() == 1
    recover([*tables["changes"], change(8, 30, "1.00", 20)])
    assert sorted(r.order_id for r in staged_enriched(wh).collect()) == [4, 6]


def test_recovered_and_matched_sales_are_all_that_can_be_known(spark, wh, odd):
    src = Sources(spark, odd)
    recovered = history.recover_unmatched_sales(
        wh, src.txn_feed, src.customer_master, src.product_master, src.product_changes)
    matched = asof_enrich_transactions(src.txn_feed, src.customer_master,
                                       product_versions(src.product_master, src.product_changes))
    products = src.product_master.select("product_id").union(src.product_changes.select("product_id")).distinct()
    known = (src.txn_feed.where("order_ts IS NOT NULL").join(products, "product_id")
             .join(src.customer_master.select("customer_id"), "customer_id").select(*TRANSACTION_COLUMNS))
    assert recovered.count() > 0
    assert spark_rows(known) == spark_rows(
        matched.select(*TRANSACTION_COLUMNS).union(recovered.select(*TRANSACTION_COLUMNS)))


HEADER = "order_id,order_ts,product_id,quantity,customer_id,time_id\n"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amounts_too_large_for_staging_are_reported(spark, tmp_dir, tables, ansi):
    sales = [sale(1, 10, 2, quantity=1000), sale(2, 10, 2, quantity=1)]
    master = [(10, "Item 10", "999999.00$", 7, "Acme", 3, "North", 1)]
    for name, table in {"txn_feed": spark.createDataFrame(sales, TXN_FEED), "customer_master": tables["customers"],
                        "product_master": spark.createDataFrame(master, RAW_PRODUCTS)}.items():
        table.write.parquet(f"{tmp_dir}/{name}.parquet")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        found = [tuple(row) for row in jobs.check_columns_job(spark, tmp_dir).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert found == [(1, "total_sale", "decimal_range", "999999000.00")]
