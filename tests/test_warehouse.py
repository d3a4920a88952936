"""Staging, star builds, checks, incremental loads and replay safety."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.functions.calendar import ntz_literal
from tillstar.operators.checks import check_columns, check_foreign_keys, check_primary_keys
from tillstar.operators.enrich import enrich_transactions
from tillstar.operators.star import STAR_TABLES, build_star
from tillstar.plans import warehouse
from tillstar.schemas import CUSTOMERS, ENRICHED_SALES, PRODUCTS, TXN_FEED
from tillstar.sources.catalog import Warehouse
from tillstar.sources.delimited import write_master_csv
from tillstar.sources.tables import Sources
from tests.conftest import spark_rows


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


@pytest.fixture()
def wh(spark, tmp_dir):
    name = "wh_" + os.path.basename(tmp_dir).replace("-", "_")
    return Warehouse(spark, name, os.path.join(tmp_dir, "warehouse"))


def enriched_row(order_id, product_id=10, price="10.00", store_id=1, customer_id=1,
                 gender="Female", total="10.00", order_ts="2019-01-05 10:00:00"):
    return (order_id, ts(order_ts) if order_ts else None, product_id, 1, customer_id, order_id,
            "Ada", gender, "Kettle", D(price), 1, "Acme", store_id, "North",
            D(total) if total else None)


def test_key_checks_find_seeded_faults(spark):
    rows = [enriched_row(1), enriched_row(1), enriched_row(2, price="12.00", total="12.00"),
            enriched_row(3, store_id=None)]
    enriched = spark.createDataFrame(rows, ENRICHED_SALES)
    found = {(r.table_name, r.key_value, r.kind) for r in
             check_primary_keys(enriched, build_star(enriched)).collect()}
    assert ("enriched_sales", "1", "duplicate_key") in found
    assert ("dim_product", "10", "duplicate_key") in found
    assert ("dim_store", None, "null_key") in found
    assert ("fact_sales", "1", "duplicate_key") in found


def test_foreign_key_check_finds_missing_dimension_rows(spark):
    rows = [enriched_row(1), enriched_row(2, product_id=20), enriched_row(3, product_id=20)]
    star = build_star(spark.createDataFrame(rows, ENRICHED_SALES))
    assert check_foreign_keys(star).count() == 0
    damaged = star.replace(dim_product=star.dim_product.filter(F.col("product_id") != 20))
    got = [tuple(r) for r in check_foreign_keys(damaged).collect()]
    assert got == [("product_id", 20, 2)]


def test_column_check_rules(spark):
    wide = ENRICHED_SALES.fields[:-1]
    schema = "order_id long, order_ts timestamp_ntz, product_id long, quantity int, " \
             "customer_id long, time_id long, customer_name string, gender string, " \
             "product_name string, product_price decimal(10,2), supplier_id long, " \
             "supplier_name string, store_id long, store_name string, total_sale decimal(12,2)"
    assert len(wide) == 14
    rows = [enriched_row(1, order_ts=None), enriched_row(2, gender="Unspecifie2"),
            enriched_row(3, total="100000000.00"), enriched_row(4, gender=None)]
    got = sorted((r.order_id, r.column_name, r.rule) for r in
                 check_columns(spark.createDataFrame(rows, schema)).collect())
    assert got == [(1, "order_ts", "not_null"), (2, "gender", "max_length"),
                   (3, "total_sale", "decimal_range")]


def test_strict_rebuild_fails_and_writes_nothing(spark, wh, sf0001):
    warehouse.append_enriched(wh, jobs.enriched_sales(Sources(spark, sf0001)), "all")
    with pytest.raises(warehouse.WarehouseCheckError):
        warehouse.rebuild_warehouse(wh, strict=True)
    assert not any(wh.exists(t) for t in STAR_TABLES)


def test_rebuild_is_idempotent_and_keeps_staging(spark, wh, sf0001):
    enriched = jobs.enriched_sales(Sources(spark, sf0001))
    warehouse.append_enriched(wh, enriched, "all")
    fact1 = spark_rows(warehouse.rebuild_warehouse(wh, strict=False))
    tables1 = {t: spark_rows(wh.table(t)) for t in STAR_TABLES}
    fact2 = spark_rows(warehouse.rebuild_warehouse(wh, strict=False))
    tables2 = {t: spark_rows(wh.table(t)) for t in STAR_TABLES}
    assert fact1 == fact2 and len(fact1) > 0
    assert tables1 == tables2
    assert wh.table("enriched_sales").count() == enriched.count()
    assert wh.table("violations_primary_keys").count() > 0


def test_incremental_load_equals_full_rebuild_and_replays_as_no_op(spark, wh, sf0001):
    src = Sources(spark, sf0001)
    feed, customers, products = src.txn_feed, src.customer_master, jobs.cleaned_products(src)
    cutoff = ntz_literal(dt.datetime(2020, 1, 1))
    before = enrich_transactions(feed.filter(F.col("received_at") < cutoff), customers, products)
    after = enrich_transactions(feed.filter(F.col("received_at") >= cutoff), customers, products)
    warehouse.append_enriched(wh, before, "before")
    warehouse.rebuild_warehouse(wh, strict=False)
    warehouse.incremental_star_load(wh, after, "after")
    star = warehouse.star_from_tables(wh)
    incremental = {t: spark_rows(df) for t, df in star.tables().items()}
    warehouse.incremental_star_load(wh, after, "after")
    replayed = {t: spark_rows(df) for t, df in warehouse.star_from_tables(wh).tables().items()}
    assert replayed == incremental
    full = build_star(jobs.enriched_sales(src))
    assert incremental == {t: spark_rows(df) for t, df in full.tables().items()}


def test_staging_load_twice_keeps_counts(spark, wh, sf0001):
    src = Sources(spark, sf0001)
    first = sorted(tuple(r) for r in warehouse.load_staging_masters(
        wh, src.customer_master, src.product_master).collect())
    second = sorted(tuple(r) for r in warehouse.load_staging_masters(
        wh, src.customer_master, src.product_master).collect())
    assert first == second
    assert dict(first) == {"customers": src.customer_master.count(),
                           "products": src.product_master.count(), "enriched_sales": 0}


def test_full_load_twice_does_not_grow(spark, wh, sf0001):
    src = Sources(spark, sf0001)
    args = (spark, wh, src.product_master, src.customer_master, src.feed_lines)
    fact1 = spark_rows(warehouse.full_warehouse_load(*args))
    staged1 = wh.table("enriched_sales").count()
    fact2 = spark_rows(warehouse.full_warehouse_load(*args))
    assert fact1 == fact2
    assert wh.table("enriched_sales").count() == staged1
    view = spark.table(f"`{wh.database}`.store_quarterly_sales")
    total = view.agg(F.sum("total_sales")).first()[0]
    fact = wh.table("fact_sales").filter(F.col("store_id").isNotNull())
    assert total == fact.agg(F.sum("total_sale")).first()[0]


def test_feed_ingest_accounts_for_every_line(spark, wh, sf0001):
    src = Sources(spark, sf0001)
    products = jobs.cleaned_products(src)
    recon = warehouse.feed_reconciliation(src.feed_lines, src.customer_master, products)
    for r in recon.collect():
        assert r.total_lines == 1 + r.blank_lines + r.too_few_fields + r.bad_key + \
            r.bad_quantity + r.bad_timestamp + r.accepted_lines
        assert r.accepted_lines == r.enriched_lines + r.unmatched_lines
    enriched = warehouse.ingest_feed(wh, src.feed_lines, src.customer_master, products)
    assert enriched.count() == recon.agg(F.sum("enriched_lines")).first()[0]
    again = warehouse.ingest_feed(wh, src.feed_lines, src.customer_master, products)
    assert again.count() == 0


def test_masters_schemas_are_declared(spark):
    assert [f.name for f in CUSTOMERS.fields] == ["customer_id", "customer_name", "gender"]
    assert len(PRODUCTS.fields) == 7 and len(TXN_FEED.fields) == 7


def test_feed_ingest_rerun_after_a_failed_load_adds_rows_once(spark, wh, sf0001):
    src = Sources(spark, sf0001)
    products = jobs.cleaned_products(src)
    lines = src.feed_lines
    # A first attempt that died after writing its enriched rows but before
    # recording the files in the ledger: the same load id is written again.
    load_id = warehouse.load_fingerprint(lines.select("file_name").distinct())
    enriched, _ = warehouse.enrich_feed_lines(lines, src.customer_master, products)
    warehouse.append_enriched(wh, enriched, load_id)
    assert not wh.exists("loaded_feed_files")
    warehouse.ingest_feed(wh, lines, src.customer_master, products)
    assert spark_rows(warehouse.staged_enriched(wh)) == spark_rows(enriched)
    warehouse.ingest_feed(wh, lines, src.customer_master, products)
    assert spark_rows(warehouse.staged_enriched(wh)) == spark_rows(enriched)


def test_feed_ingest_loads_only_new_files(spark, wh, sf0001):
    src = Sources(spark, sf0001)
    products = jobs.cleaned_products(src)
    names = sorted(r.file_name for r in src.feed_lines.select("file_name").distinct().collect())
    first = src.feed_lines.filter(F.col("file_name").isin(names[:2]))
    warehouse.ingest_feed(wh, first, src.customer_master, products)
    warehouse.ingest_feed(wh, src.feed_lines, src.customer_master, products)
    expected, _ = warehouse.enrich_feed_lines(src.feed_lines, src.customer_master, products)
    assert spark_rows(warehouse.staged_enriched(wh)) == spark_rows(expected)
    assert wh.table("loaded_feed_files").count() == len(names)


def test_load_from_files(spark, tmp_dir, sf0001):
    src = Sources(spark, sf0001)
    products_csv = os.path.join(tmp_dir, "products.csv")
    write_master_csv(src.product_master.orderBy("line_no").drop("line_no").coalesce(1),
                     products_csv)
    customers = os.path.join(tmp_dir, "customers.parquet")
    src.customer_master.write.parquet(customers)
    feed = os.path.join(tmp_dir, "feed")
    by_file = {}
    for r in src.feed_lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, lines in by_file.items():
        path = os.path.join(feed, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for _, line in sorted(lines)))
    fact = warehouse.load_warehouse_from_files(
        spark, products_csv, customers, feed, "files_" + os.path.basename(tmp_dir)
        .replace("-", "_"), os.path.join(tmp_dir, "wh"))
    expected = warehouse.full_warehouse_load(
        spark, Warehouse(spark, "tables_" + os.path.basename(tmp_dir).replace("-", "_"),
                         os.path.join(tmp_dir, "wh2")),
        src.product_master, src.customer_master, src.feed_lines)
    assert spark_rows(fact) == spark_rows(expected)


def feed(spark, *files):
    """Made-up feed files: a header and one sale for each order id."""
    rows = []
    for name, orders in files:
        rows.append((name, 1, "order_id,order_ts,product_id,quantity,customer_id,time_id"))
        rows += [(name, i + 2, f"{order},2019-01-05 10:00:00,10,1,1,{order}")
                 for i, order in enumerate(orders)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


@pytest.fixture()
def masters(spark):
    return (spark.createDataFrame([(1, "Ada", "Female")], CUSTOMERS),
            spark.createDataFrame([(10, "Kettle", D("10.00"), 1, "Acme", 1, "North")], PRODUCTS))


def orders_of(df):
    return sorted(r.order_id for r in df.select("order_id").collect())


def test_feed_without_rejects_loads(spark, wh, masters):
    warehouse.ingest_feed(wh, feed(spark, ("a.csv", [1, 2])), *masters)
    assert orders_of(wh.table("enriched_sales")) == [1, 2]
    assert wh.table("feed_rejects").count() == 0


def test_failed_load_and_a_new_file_give_each_row_once(spark, wh, masters, monkeypatch):
    write = Warehouse.write

    def fail_at_the_ledger(self, df, table, *args, **options):
        if table == "loaded_feed_files":
            raise RuntimeError("lost")
        write(self, df, table, *args, **options)

    monkeypatch.setattr(Warehouse, "write", fail_at_the_ledger)
    with pytest.raises(RuntimeError):
        warehouse.ingest_feed(wh, feed(spark, ("a.csv", [1, 2])), *masters)
    monkeypatch.undo()
    warehouse.ingest_feed(wh, feed(spark, ("a.csv", [1, 2]), ("b.csv", [3])), *masters)
    assert orders_of(wh.table("enriched_sales")) == [1, 2, 3]
    assert wh.table("feed_reconciliation").count() == 2


def test_load_replaced_by_an_empty_one_leaves_no_rows(spark, wh):
    enriched = spark.createDataFrame([enriched_row(1)], ENRICHED_SALES)
    warehouse.append_enriched(wh, enriched, "x")
    warehouse.append_enriched(wh, enriched, "y")
    warehouse.append_enriched(wh, enriched.limit(0), "x")
    assert [r.load_id for r in wh.table("enriched_sales").collect()] == ["y"]


@pytest.mark.parametrize("by_date", [False, True])
def test_incremental_batch_shows_up_and_survives_a_rebuild(spark, wh, by_date):
    first, second = (spark.createDataFrame([enriched_row(i)], ENRICHED_SALES) for i in (1, 2))
    warehouse.append_enriched(wh, first, "first")
    warehouse.rebuild_warehouse(wh, strict=False, partition_fact_by_date=by_date)
    assert orders_of(warehouse.incremental_star_load(wh, second, "b")) == [1, 2]
    assert orders_of(warehouse.rebuild_warehouse(wh, strict=False,
                                                 partition_fact_by_date=by_date)) == [1, 2]
    assert orders_of(warehouse.incremental_star_load(wh, second, "b")) == [1, 2]


def test_checks_are_written_before_the_star_changes(spark, wh, monkeypatch):
    written = []
    write = Warehouse.write
    monkeypatch.setattr(Warehouse, "write", lambda self, df, table, *args, **options: (
        written.append(table), write(self, df, table, *args, **options)))
    enriched = spark.createDataFrame([enriched_row(1)], ENRICHED_SALES)
    warehouse.rebuild_warehouse(wh, enriched, strict=False)
    assert {name.split("_")[0] for name in written[:3]} == {"violations"}
    assert sorted(written[3:]) == sorted(STAR_TABLES)
