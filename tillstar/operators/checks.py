"""Integrity checks that return their violations as rows.

Parquet tables do not enforce keys, so the constraints of the staging table
and the star are checked by jobs. Violations are errors to report, never
rows to de-duplicate away.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.star import Star

# Primary key of each checked table.
PRIMARY_KEYS = {
    "enriched_sales": "order_id",
    "dim_product": "product_id",
    "dim_customer": "customer_id",
    "dim_store": "store_id",
    "dim_supplier": "supplier_id",
    "dim_date": "date_id",
    "dim_order": "order_id",
    "fact_sales": "order_id",
}

# Fact column -> (dimension table, dimension key).
FOREIGN_KEYS = {
    "date_id": ("dim_date", "date_id"),
    "product_id": ("dim_product", "product_id"),
    "customer_id": ("dim_customer", "customer_id"),
    "store_id": ("dim_store", "store_id"),
    "supplier_id": ("dim_supplier", "supplier_id"),
    "order_id": ("dim_order", "order_id"),
}

# Column rules of the enriched-sales staging table.
NOT_NULL_COLUMNS = ("order_id", "order_ts", "product_id", "quantity", "customer_id",
                    "time_id")
MAX_LENGTHS = {"customer_name": 255, "gender": 10, "product_name": 255,
               "supplier_name": 255, "store_name": 255}
DECIMAL_LIMITS = {"product_price": 100000000, "total_sale": 100000000}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values that are NULL or occur in more than one row of ``df``."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return (counts.filter(F.col(key).isNull() | (F.col("row_count") > 1))
            .select(F.lit(table_name).alias("table_name"),
                    F.col(key).cast("string").alias("key_value"),
                    F.col("row_count").cast("long"),
                    F.when(F.col(key).isNull(), "null_key").otherwise("duplicate_key")
                    .alias("kind")))


def check_primary_keys(enriched: DataFrame, star: Star) -> DataFrame:
    """Key violations of enriched sales and the seven star tables."""
    tables = {"enriched_sales": enriched, **star.tables()}
    return _union([key_violations(tables[name], name, key)
                   for name, key in PRIMARY_KEYS.items()])


def check_foreign_keys(star: Star) -> DataFrame:
    """Non-NULL fact keys that have no row in their dimension, with the number
    of fact rows carrying each."""
    tables = star.tables()
    frames = []
    for column, (dim_name, dim_key) in FOREIGN_KEYS.items():
        used = (star.fact.filter(F.col(column).isNotNull())
                .groupBy(column).agg(F.count(F.lit(1)).alias("row_count")))
        known = tables[dim_name].select(F.col(dim_key).alias(column)).distinct()
        frames.append(used.join(known, column, "left_anti").select(
            F.lit(column).alias("fk_column"),
            F.col(column).cast("long").alias("key_value"),
            F.col("row_count").cast("long")))
    return _union(frames)


def check_columns(enriched: DataFrame) -> DataFrame:
    """One row per enriched row and broken column rule: NOT NULL columns,
    string lengths (in code points) and decimal ranges."""
    rule = F.struct  # (column_name, rule, value)
    candidates = []
    for name in NOT_NULL_COLUMNS:
        candidates.append(F.when(F.col(name).isNull(), rule(
            F.lit(name).alias("column_name"), F.lit("not_null").alias("rule"),
            F.lit(None).cast("string").alias("value"))))
    for name, limit in MAX_LENGTHS.items():
        candidates.append(F.when(F.char_length(F.col(name)) > limit, rule(
            F.lit(name).alias("column_name"), F.lit("max_length").alias("rule"),
            F.col(name).cast("string").alias("value"))))
    for name, limit in DECIMAL_LIMITS.items():
        candidates.append(F.when(F.abs(F.col(name)) >= F.lit(limit), rule(
            F.lit(name).alias("column_name"), F.lit("decimal_range").alias("rule"),
            F.col(name).cast("string").alias("value"))))
    broken = enriched.select("order_id", F.explode(F.array_compact(F.array(*candidates)))
                             .alias("v"))
    return broken.select("order_id", "v.column_name", "v.rule", "v.value")
