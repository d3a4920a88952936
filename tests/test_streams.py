"""Streaming jobs: the drained result equals the batch result for any split of
the input into files and batches, and a restart from the checkpoint neither
loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.operators.enrich import enrich_transactions
from tillstar.operators.versions import asof_enrich_transactions, product_versions
from tillstar.plans import reports
from tillstar.plans.warehouse import enrich_feed_lines
from tillstar.schemas import CUSTOMERS, PRODUCTS, RAW_PRODUCTS, TXN_FEED
from tillstar.sources.catalog import Warehouse
from tillstar.sources.tables import Sources
from tillstar.streaming import live_reports
from tests.conftest import spark_rows


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def split_feed(src, folder, parts):
    """Write the typed feed as ``parts`` parquet files into ``folder``."""
    feed = src.txn_feed.repartitionByRange(parts, "received_at")
    feed.write.mode("append").parquet(folder)


def new_wh(spark, tmp_dir, label):
    return Warehouse(spark, f"{label}_{os.path.basename(tmp_dir).replace('-', '_')}",
                     os.path.join(tmp_dir, label))


@pytest.fixture(scope="module")
def src(spark, sf0001):
    return Sources(spark, sf0001)


def write_feed(folder, src):
    rows = src.feed_lines.collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, lines in by_file.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for _, line in sorted(lines)))
    return sorted(by_file)


def test_live_quarterly_totals_equal_the_view(spark, src, tmp_dir):
    folder = os.path.join(tmp_dir, "in")
    split_feed(src, folder, 4)
    wh = new_wh(spark, tmp_dir, "totals")
    cp = os.path.join(tmp_dir, "cp")
    drain(live_reports.stream_store_quarterly_sales(
        spark, folder, src.customer_master, jobs.cleaned_products(src), wh, cp,
        max_files_per_trigger=1))
    drain(live_reports.stream_store_quarterly_sales(
        spark, folder, src.customer_master, jobs.cleaned_products(src), wh, cp,
        max_files_per_trigger=1))
    expected = reports.store_quarterly_sales(jobs.star_of(src))
    assert spark_rows(wh.table("store_quarterly_totals")) == spark_rows(expected)


@pytest.mark.parametrize("grain", ["month", "day"])
def test_live_outlier_labels_equal_batch(spark, src, tmp_dir, grain):
    folder = os.path.join(tmp_dir, "in")
    split_feed(src, folder, 3)
    wh = new_wh(spark, tmp_dir, "outliers")
    drain(live_reports.stream_sale_outliers(
        spark, folder, src.customer_master, jobs.cleaned_products(src), wh,
        os.path.join(tmp_dir, "cp"), max_files_per_trigger=1, grain=grain))
    expected = reports.sale_outliers(jobs.star_of(src))
    assert spark_rows(live_reports.current_sale_outliers(wh)) == spark_rows(expected)


def test_hourly_windows_equal_batch_hours_when_nothing_is_late(spark, src, tmp_dir):
    folder = os.path.join(tmp_dir, "in")
    split_feed(src, folder, 2)
    wh = new_wh(spark, tmp_dir, "hourly")
    drain(live_reports.stream_hourly_store_revenue(
        spark, folder, src.customer_master, jobs.cleaned_products(src), wh,
        os.path.join(tmp_dir, "cp"), lateness="3650 days", max_files_per_trigger=1))
    enriched = jobs.enriched_sales(src).filter(F.col("store_id").isNotNull())
    expected = enriched.groupBy(F.date_trunc("hour", "order_ts").alias("window_start"),
                                "store_id", "store_name").agg(
        F.sum("total_sale").cast("decimal(20,2)").alias("total_sales"),
        F.count(F.lit(1)).alias("sale_lines"))
    got = live_reports.current_hourly_store_revenue(wh).drop("window_end")
    assert spark_rows(got) == spark_rows(expected)


def test_hourly_windows_and_late_sales_hold_every_sale(spark, src, tmp_dir):
    folder = os.path.join(tmp_dir, "in")
    split_feed(src, folder, 4)
    wh = new_wh(spark, tmp_dir, "late")
    drain(live_reports.stream_hourly_store_revenue(
        spark, folder, src.customer_master, jobs.cleaned_products(src), wh,
        os.path.join(tmp_dir, "cp"), max_files_per_trigger=1))
    late = wh.table("late_store_sales")
    kept = live_reports.current_hourly_store_revenue(wh)
    total = F.coalesce(F.sum("total_sale"), F.lit(0))
    sales = jobs.enriched_sales(src).filter(F.col("store_id").isNotNull())
    assert late.count() > 0
    assert kept.agg(F.sum("sale_lines")).first()[0] + late.count() == sales.count()
    assert (kept.agg(F.sum("total_sales")).first()[0] + late.agg(total).first()[0]
            == sales.agg(total).first()[0])


def test_sales_of_one_hot_product_are_dealt_out(spark, tmp_dir):
    # Made-up sales of one product to one customer; all but the first come too late.
    folder, cp = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "cp")
    wh = new_wh(spark, tmp_dir, "hot")
    customers = spark.createDataFrame([(1, "Ada", "Female")], CUSTOMERS)
    products = spark.createDataFrame([(10, "Kettle", None, 1, "Acme", 1, "North")], PRODUCTS)
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        for day, sales in (("2020-01-09", 1), ("2020-01-01", 20_000)):
            at = F.lit(f"{day} 10:00:00").cast("timestamp_ntz")
            spark.range(0, sales, 1, 1).select(
                F.col("id").alias("order_id"), at.alias("order_ts"), F.lit(10).cast("long").alias("product_id"),
                F.lit(1).alias("quantity"), F.lit(1).cast("long").alias("customer_id"),
                F.col("id").alias("time_id"), at.alias("received_at")).write.mode("append").parquet(folder)
            drain(live_reports.stream_hourly_store_revenue(spark, folder, customers, products, wh, cp))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    late = wh.table("late_store_sales")
    assert late.select("order_id").distinct().count() == late.count() == 20_000
    # Every task writes a file of its own.
    assert late.select(F.input_file_name()).distinct().count() > 1
