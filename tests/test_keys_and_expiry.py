"""Unique keys, one feed file for all sales, and removal of customers' names.

All rows and names are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.operators.enrich import enrich_transactions
from tillstar.operators.numbering import number_in_groups
from tillstar.plans import expiry, keyed
from tillstar.plans.warehouse import (WarehouseCheckError, append_enriched, rebuild_warehouse,
                                      staged_enriched, star_from_tables)
from tillstar.schemas import CUSTOMERS, PRODUCTS, TRANSACTIONS, TXN_FEED
from tests.conftest import spark_rows


def day(number: int) -> dt.datetime:
    return dt.datetime(2020, 1, number)


def products(spark, *more):
    return spark.createDataFrame([(10, "Pen", 2, 1, "Ink", 5, "West"), (11, "Pad", 3, 1, "Ink", 5, "East"),
                                  (12, "Cap", 4, 1, "Ink", None, None), (13, "Bag", 5, None, None, 5, None),
                                  *more], "product_id long, product_name string, product_price int, "
                                 "supplier_id long, supplier_name string, store_id long, store_name string"
                                 ).selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()})" for f in PRODUCTS])


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([(1, "Ada", "F"), (2, "Bo", "M"), (3, "Cy", None), (4, None, None)], CUSTOMERS)


def test_a_large_group_is_numbered_over_several_ranges(spark):
    rows = [(7 if n % 3 else n % 5, n * 37 % 1000) for n in range(1000)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "g long, o long").repartition(5)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = number_in_groups(df, ["g"], ["o"], "n").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    groups = {}
    for g, o in rows:
        groups.setdefault(g, []).append(o)
    assert {tuple(row) for row in got if row.g is not None} == {
        (g, o, n) for g, found in groups.items() if g is not None for n, o in enumerate(sorted(found), 1)}
    assert len(got) == len(rows)


def test_orders_and_lines_get_numbers_of_their_own(spark, customers):
    sales = [(1, day(2), 10, 1, 1, 9, day(3)),
             (1, day(2), 10, 1, 1, 9, day(3)),      # sent again
             (1, day(2), 10, 1, 1, 9, day(4)),      # the same sale, received later: a line of its own
             (1, day(2), 12, 1, 1, 9, day(3)),      # without a store
             (1, day(2), 13, 1, 1, 9, day(3)),      # without a supplier: not in the fact
             (1, day(1), 11, 2, 2, 9, day(3)),      # the id issued twice, this one first
             (2, day(1), 11, 2, 2, 9, day(3))]
    wh = jobs.new_warehouse(spark, "keys")
    fact = keyed.rebuild_keyed_warehouse(wh, spark.createDataFrame(sales, TXN_FEED), customers, products(spark))
    assert sorted(tuple(row)[:5] for row in fact.collect()) == [
        (1, 1, 1, 20200101, 11), (1, 2, 1, 20200102, 10), (1, 2, 2, 20200102, 10), (1, 2, 3, 20200102, 12),
        (2, 1, 1, 20200101, 11)]
    assert spark_rows(wh.table("dim_store")) == [(5, "East")]
    assert wh.table("dim_order").count() == 3

    stored = spark_rows(fact)
    twice = products(spark, (10, "Pencil", 2, 1, "Ink", 5, "West"))
    with pytest.raises(WarehouseCheckError) as error:
        keyed.rebuild_keyed_warehouse(wh, spark.createDataFrame(sales[:1], TXN_FEED), customers, twice)
    assert error.value.counts == {"dim_product": 1}
    assert spark_rows(wh.table("fact_sales")) == stored


@pytest.fixture()
def shop(spark, customers):
    """Ada bought last on 5 January, Bo on the 3rd, Cy and the nameless customer never."""
    wh = jobs.new_warehouse(spark, "names")
    for load, sales in {"old": [(1, day(1), 10, 1, 1, 1), (2, day(3), 10, 1, 2, 1)],
                        "new": [(3, day(5), 11, 1, 1, 1)]}.items():
        txns = spark.createDataFrame(sales, TRANSACTIONS)
        append_enriched(wh, enrich_transactions(txns, customers, products(spark)), load)
    wh.write(customers, "customers")
    rebuild_warehouse(wh, strict=False, with_checks=False)
    return wh


def names(df) -> dict:
    return {row.customer_id: row.customer_name for row in df.collect()}


def stored_names(wh) -> set:
    """Customer names in any file of the warehouse."""
    found = set()
    for path in glob.glob(f"{wh.location.removeprefix('file:')}/**/*.parquet", recursive=True):
        table = pq.ParquetFile(path).read()
        if "customer_name" in table.column_names:
            found |= set(table["customer_name"].to_pylist())
    return found - {None}


def test_names_go_with_the_last_sale_and_never_return(shop):
    fact = spark_rows(star_from_tables(shop).fact)
    assert names(expiry.expire_customer_data(shop, day(3))) == {1: "Ada", 2: "Bo", 3: None, 4: None}
    assert stored_names(shop) == {"Ada", "Bo"}
    found = expiry.expire_customer_data(shop, "2020-01-03 00:00:01")
    assert sorted(tuple(row) for row in found.collect()) == [
        (1, "Ada", "F", day(5)), (2, None, None, day(3)), (3, None, None, None), (4, None, None, None)]
    assert stored_names(shop) == {"Ada"}
    tables = [spark_rows(shop.table(name)) for name in expiry.TABLES if shop.exists(name)]
    assert names(expiry.expire_customer_data(shop, day(1)))[2] is None
    assert [spark_rows(shop.table(name)) for name in expiry.TABLES if shop.exists(name)] == tables
    assert staged_enriched(shop).count() == 3
    assert spark_rows(star_from_tables(shop).fact) == fact


@pytest.mark.parametrize("failing", ["cleared_dim_customer", expiry.EXPIRIES, "enriched_sales", "dim_customer"])
def test_a_failed_expiry_is_completed_by_the_next_run(shop, monkeypatch, failing):
    write = type(shop).write

    def fail(self, df, table, **options):
        if table == failing:
            raise OSError("no space")
        return write(self, df, table, **options)

    with monkeypatch.context() as patch:
        patch.setattr(type(shop), "write", fail)
        with pytest.raises(OSError):
            expiry.expire_customer_data(shop, day(4))
    assert names(expiry.expire_customer_data(shop, day(4))) == {1: "Ada", 2: None, 3: None, 4: None}
    assert stored_names(shop) == {"Ada"}
    assert staged_enriched(shop).count() == 3


def test_rows_of_a_large_load_stay_where_they_are(spark):
    rows = spark.range(100).select("id", F.when(F.col("id") < 90, "large").otherwise("small").alias("load_id"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = expiry.rows_of_same_partitions(rows, rows.where("id = 5"), ["load_id"])
        assert found.count() == 90
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_keyed_dimensions_do_not_join_the_masters_again(spark):
    customers = spark.createDataFrame([(1, "Ada", "F")], CUSTOMERS)
    star = keyed.keyed_star(spark.createDataFrame([], TXN_FEED), customers, products(spark))
    for name in ("dim_product", "dim_customer", "dim_store", "dim_supplier", "dim_date"):
        assert "Join" not in star.tables()[name]._jdf.queryExecution().analyzed().toString()
