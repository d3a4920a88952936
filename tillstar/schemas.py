"""Declared schemas at every boundary of the warehouse.

Keys are BIGINT, quantities and calendar parts INT, money DECIMAL(10,2) (sums
DECIMAL(20,2)), order times TIMESTAMP_NTZ (no time zone).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("gender", T.StringType()),
])

RAW_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", T.StringType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", MONEY),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_ts", T.TimestampNTZType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("time_id", T.LongType()),
])

TXN_FEED = T.StructType(TRANSACTIONS.fields + [
    T.StructField("received_at", T.TimestampNTZType()),
])

FEED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

FEED_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

ENRICHED_SALES = T.StructType(TRANSACTIONS.fields + [
    T.StructField("customer_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", MONEY),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("total_sale", MONEY),
])

ENRICHED_COLUMNS = [f.name for f in ENRICHED_SALES.fields]
TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]

REJECTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

PRODUCT_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", T.StringType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])

FACT_SALES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("total_sale", MONEY),
])

FACT_COLUMNS = [f.name for f in FACT_SALES.fields]


def ddl(schema: T.StructType) -> str:
    """Column list in DDL form, e.g. for ``CREATE TABLE``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
