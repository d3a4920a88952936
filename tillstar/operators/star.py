"""The star schema: six dimensions and a line-grain sales fact.

Every table is derived from enriched sales, so unsold products and customers
without purchases are absent. Dimensions are ``DISTINCT`` over all their
columns, never de-duplicated on the key alone: a key seen with two values gives
two rows, which the key check then reports.

The fact's date key is computed from the order time (``yyyyMMdd``), which is
exactly the key of the date dimension row for that day, so no join with the
date dimension is needed; keeping only sales with a supplier is the same as
the semi join with the supplier dimension, which holds every non-NULL
supplier of the enriched rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import calendar_columns, clock_columns, date_key
from tillstar.schemas import FACT_COLUMNS

STAR_TABLES = ("dim_product", "dim_customer", "dim_store", "dim_supplier",
               "dim_date", "dim_order", "fact_sales")


class Star(NamedTuple):
    """The seven star tables as DataFrames."""

    dim_product: DataFrame
    dim_customer: DataFrame
    dim_store: DataFrame
    dim_supplier: DataFrame
    dim_date: DataFrame
    dim_order: DataFrame
    fact_sales: DataFrame

    @property
    def fact(self) -> DataFrame:
        return self.fact_sales

    def tables(self) -> dict[str, DataFrame]:
        return dict(zip(STAR_TABLES, self))

    def replace(self, **tables: DataFrame) -> "Star":
        return self._replace(**tables)


def dim_product(enriched: DataFrame) -> DataFrame:
    return enriched.select("product_id", "product_name", "product_price").distinct()


def dim_customer(enriched: DataFrame) -> DataFrame:
    return enriched.select("customer_id", "customer_name", "gender").distinct()


def dim_store(enriched: DataFrame) -> DataFrame:
    """Distinct (store_id, store_name); a NULL store id is kept."""
    return enriched.select("store_id", "store_name").distinct()


def dim_supplier(enriched: DataFrame) -> DataFrame:
    """Distinct (supplier_id, supplier_name) of sales with a supplier."""
    return (enriched.filter(F.col("supplier_id").isNotNull())
            .select("supplier_id", "supplier_name").distinct())


def dim_date(enriched: DataFrame) -> DataFrame:
    """One row per calendar day with a sale."""
    days = enriched.select(F.to_date("order_ts").alias("full_date")).distinct()
    cols = calendar_columns(F.col("full_date"))
    return days.select(*[expr.alias(name) for name, expr in cols.items()])


def dim_order(enriched: DataFrame) -> DataFrame:
    """Distinct (order_id, time_id, order_ts) with the clock parts."""
    orders = enriched.select("order_id", "time_id", "order_ts").distinct()
    return orders.select("order_id", "time_id", "order_ts",
                         *[expr.alias(name) for name, expr in
                           clock_columns(F.col("order_ts")).items()])


def fact_sales(enriched: DataFrame, *extra: str) -> DataFrame:
    """One row per enriched sale line with a supplier; NULL store ids kept.
    ``extra`` columns are added at the end."""
    return (enriched.filter(F.col("supplier_id").isNotNull())
            .select("order_id", date_key(F.col("order_ts")).alias("date_id"),
                    "product_id", "customer_id", "store_id", "supplier_id",
                    "quantity", "total_sale", *extra)
            .select(*FACT_COLUMNS, *extra))


def build_star(enriched: DataFrame) -> Star:
    """All seven tables, lazily, from enriched sales."""
    return Star(dim_product(enriched), dim_customer(enriched), dim_store(enriched),
                dim_supplier(enriched), dim_date(enriched), dim_order(enriched),
                fact_sales(enriched))
