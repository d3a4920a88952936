"""Reports kept current while sales stream in.

* :func:`stream_store_quarterly_sales` keeps running revenue totals per store,
  year and quarter in Spark's state store and rewrites the (small) totals
  table after every micro-batch.
* :func:`stream_sale_outliers` keeps the fact rows by month and, after each
  micro-batch, re-labels every sale of the periods the batch touched, so labels
  follow the same-day mean as late sales arrive.
* :func:`stream_hourly_store_revenue` sums revenue per store in hourly
  event-time windows, with a watermark that closes windows after a lateness
  allowance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.calendar import date_key, ntz_literal
from tillstar.operators.enrich import enrich_transactions
from tillstar.plans.reports import label_sale_outliers
from tillstar.schemas import MONEY_SUM
from tillstar.sources.catalog import Warehouse
from tillstar.streaming.enrich_streams import fixed_masters, typed_feed_stream

_EPOCH = dt.datetime(1970, 1, 1)


def _enriched_stream(spark: SparkSession, source_folder: str, customers: DataFrame,
                     products: DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    cust, prod = fixed_masters(customers, products)
    return enrich_transactions(typed_feed_stream(spark, source_folder, max_files_per_trigger),
                               cust, prod)


def _dealt_out(sales: DataFrame) -> DataFrame:
    """The same sales in partitions of a bounded size, for batches that are kept.

    The joins with the masters leave all sales of a hot product or customer in one
    partition, which would grow with the batch.
    """
    return sales.hint("rebalance")


def stream_store_quarterly_sales(spark: SparkSession, source_folder: str,
                                 customers: DataFrame, products: DataFrame, wh: Warehouse,
                                 checkpoint: str, table: str = "store_quarterly_totals",
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running revenue per (store_name, year, quarter) of sales with a supplier
    and a store; every row counts however late it arrives.

    The state holds one row per store id, store name and quarter: the sum and
    number of the sales with a supplier, and (through the rows without one)
    every name the store id carries. After each micro-batch the totals per
    store id are credited to each of its names, as a join with the store
    dimension does, and the complete result replaces ``table``; a replayed
    batch rewrites the same totals and a restart from ``checkpoint`` neither
    loses nor double-counts.
    """
    sales = _enriched_stream(spark, source_folder, customers, products, max_files_per_trigger)
    with_supplier = F.col("supplier_id").isNotNull()
    state = (sales.filter(F.col("store_id").isNotNull())
             .groupBy("store_id", "store_name", F.year("order_ts").alias("year"),
                      F.quarter("order_ts").alias("quarter"))
             .agg(F.sum(F.when(with_supplier, F.col("total_sale"))).alias("_sum"),
                  F.count(F.when(with_supplier, F.lit(1))).alias("_fact_rows")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        names = batch.select("store_id", "store_name").distinct()
        per_store = (batch.groupBy("store_id", "year", "quarter")
                     .agg(F.sum("_sum").alias("_sum"), F.sum("_fact_rows").alias("_fact_rows"))
                     .filter(F.col("_fact_rows") > 0))
        totals = (per_store.join(names, "store_id")
                  .groupBy("store_name", "year", "quarter")
                  .agg(F.sum("_sum").cast(MONEY_SUM).alias("total_sales")))
        wh.write(totals.select("store_name", F.col("year").cast("int"),
                               F.col("quarter").cast("int"), "total_sales"), table)

    return (state.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def stream_sale_outliers(spark: SparkSession, source_folder: str, customers: DataFrame,
                         products: DataFrame, wh: Warehouse, checkpoint: str, factor=2,
                         max_files_per_trigger: int | None = None,
                         grain: str = "day") -> StreamingQuery:
    """Outlier labels (as :func:`tillstar.plans.reports.sale_outliers`) kept
    current while sales stream in.

    Fact rows are stored in ``outlier_fact`` partitioned by period (``grain``:
    ``month`` or ``day``) and batch. After each micro-batch the periods it
    touched are re-labelled from all their rows and replace their partitions of
    ``sale_outlier_labels``; other periods are not read. Replays rewrite the
    same partitions. A day grain re-reads less per late sale but keeps more
    partition folders.
    """
    if grain not in ("month", "day"):
        raise ValueError(f"grain must be 'month' or 'day', not {grain!r}")
    sales = _enriched_stream(spark, source_folder, customers, products, max_files_per_trigger)
    date_id = F.col("date_id")
    period = (date_id / 100).cast("int") if grain == "month" else date_id
    fact = (sales.filter(F.col("supplier_id").isNotNull())
            .select("order_id", date_key(F.col("order_ts")).alias("date_id"), "product_id",
                    "total_sale")
            .withColumn("period_key", period))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("load_id", F.lit(f"b{batch_id:010d}")).persist()
        wh.write(batch, "outlier_fact", partition_by=["period_key", "load_id"],
                 replace_partitions=True)
        periods = [r[0] for r in batch.select("period_key").distinct().collect()]
        batch.unpersist()
        if not periods:
            return
        touched = wh.table("outlier_fact").filter(F.col("period_key").isin(periods))
        labels = label_sale_outliers(touched, factor).select(
            "product_id", "order_id", "total_sale", "avg_sales", "sale_status", "period_key")
        wh.write(labels, "sale_outlier_labels", partition_by=["period_key"],
                 replace_partitions=True)

    return (fact.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def current_sale_outliers(wh: Warehouse) -> DataFrame:
    """The labels as published after the latest micro-batch."""
    return wh.table("sale_outlier_labels").select(
        "product_id", "order_id", "total_sale", "avg_sales", "sale_status")


def stream_hourly_store_revenue(spark: SparkSession, source_folder: str,
                                customers: DataFrame, products: DataFrame, wh: Warehouse,
                                checkpoint: str, lateness: str = "2 hours",
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Revenue and sale lines per store in hourly windows of order time.

    A window closes when it ends ``lateness`` or more before the latest order
    time of earlier micro-batches. Each micro-batch adds its sums per window to
    its own partition of ``hourly_store_revenue_updates``; sales for closed
    windows go to ``late_store_sales`` instead, so every sale with a store is in
    one of the two. :func:`current_hourly_store_revenue` adds the sums up.
    """
    sales = _enriched_stream(spark, source_folder, customers, products, max_files_per_trigger)
    second = F.timestamp_diff("SECOND", ntz_literal(_EPOCH), F.col("order_ts"))
    start = F.timestamp_add("SECOND", F.floor(second / 3600) * 3600, ntz_literal(_EPOCH))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = (batch.filter(F.col("store_id").isNotNull()).withColumn("window_start", start)
                 .withColumn("window_end", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")))
                 .persist())
        latest = None
        if wh.exists("hourly_progress"):
            latest = (wh.table("hourly_progress").filter(F.col("batch_id") < batch_id)
                      .agg(F.max("latest")).first()[0])
        closed = F.lit(False)
        if latest is not None:
            closed = F.col("window_end") <= ntz_literal(latest) - F.expr(f"INTERVAL {lateness}")
        sums = (batch.filter(~closed)
                .groupBy("window_start", "window_end", "store_id", "store_name")
                .agg(F.sum("total_sale").cast(MONEY_SUM).alias("total_sales"),
                     F.count(F.lit(1)).cast("long").alias("sale_lines")))
        wh.write_partition(sums, "hourly_store_revenue_updates", "batch_id", batch_id)
        wh.write_partition(batch.filter(closed), "late_store_sales", "batch_id", batch_id)
        wh.write_partition(batch.agg(F.max("order_ts").alias("latest")), "hourly_progress",
                           "batch_id", batch_id)
        batch.unpersist()

    return (_dealt_out(sales).writeStream.foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def current_hourly_store_revenue(wh: Warehouse) -> DataFrame:
    """Revenue of every window and store, over all micro-batches so far."""
    return (wh.table("hourly_store_revenue_updates")
            .groupBy("window_start", "window_end", "store_id", "store_name")
            .agg(F.sum("total_sales").cast(MONEY_SUM).alias("total_sales"),
                 F.sum("sale_lines").alias("sale_lines")))
