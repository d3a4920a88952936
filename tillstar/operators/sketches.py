"""Approximate aggregates with stated error bounds, for dashboards at scale."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.schemas import MONEY


def approx_top_products(fact: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Heavy-hitter products: every product with at least ``phi`` of the fact
    rows, none below ``phi - eps``, each count within ``eps`` of the rows.

    One pass with a frequent-items sketch. It errs by at most 3.5 / size of the
    rows; with a size of 8 / ``eps`` that is under half of ``eps``, so a threshold
    half of ``eps`` below ``phi`` keeps both bounds whichever way a count errs.
    """
    size, most = math.ceil(8 / eps), math.ceil(1 / (phi - eps))
    sketch = fact.agg(F.count(F.lit(1)).alias("rows"),
                      F.expr(f"approx_top_k(product_id, {most}, {size})").alias("top"))
    return (sketch.select("rows", F.inline("top"))
            .filter(F.col("item").isNotNull() & (F.col("count") >= (phi - eps / 2) * F.col("rows")))
            .select(F.col("item").alias("product_id"), F.col("count").alias("est_lines")))


def approx_distinct_customers(fact: DataFrame, dim_date: DataFrame,
                              rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per store, year and month
    (HyperLogLog++; relative standard deviation ``rsd``)."""
    rows = fact.join(dim_date.select("date_id", "year", "month"), "date_id")
    return rows.groupBy("store_id", "year", "month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("est_customers"))


def sale_amount_quantiles(fact: DataFrame, min_sales: int = 100,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale amounts per product
    with at least ``min_sales`` priced sales. Values are actual sale amounts;
    the rank error is at most 1/``accuracy``."""
    priced = fact.filter(F.col("total_sale").isNotNull())
    q = F.percentile_approx("total_sale", [0.5, 0.9, 0.99], accuracy)
    stats = priced.groupBy("product_id").agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
    return (stats.filter(F.col("sales") >= min_sales)
            .select("product_id", F.col("sales").cast("long"),
                    F.col("_q")[0].cast(MONEY).alias("p50"),
                    F.col("_q")[1].cast(MONEY).alias("p90"),
                    F.col("_q")[2].cast(MONEY).alias("p99")))

