"""Enrichment of sales with customer and product attributes.

The result is an inner equi-join of the sales with both masters on typed keys;
rows whose customer or product is unknown, or whose order time is NULL, are
dropped (and listed by :func:`unmatched_transactions`). Store and supplier
belong to the product. The masters are joined with plain joins so Catalyst
picks the strategy from their size: a broadcast hash join while a master is
under the broadcast threshold, otherwise a sort-merge join whose hot product
partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import normalize_supplier_name
from tillstar.schemas import ENRICHED_COLUMNS, MONEY, TRANSACTION_COLUMNS


def price_sale(price, quantity):
    """total_sale = price x quantity, exact, as DECIMAL(10,2); NULL price gives NULL."""
    return (price * quantity).cast(MONEY)


def enriched_columns(df: DataFrame, *extra: str, exact: bool = False) -> DataFrame:
    """Project a joined sale/customer/product frame to the enriched columns, and
    ``extra`` ones. ``exact`` leaves the amount as wide as the product of its factors."""
    price, quantity = F.col("product_price"), F.col("quantity")
    return df.select(
        *TRANSACTION_COLUMNS, "customer_name", "gender", "product_name", "product_price",
        "supplier_id", normalize_supplier_name(F.col("supplier_name")).alias("supplier_name"),
        "store_id", "store_name",
        (price * quantity if exact else price_sale(price, quantity)).alias("total_sale"), *extra,
    ).select(*ENRICHED_COLUMNS, *extra)


def enrich_transactions(txns: DataFrame, customers: DataFrame, products: DataFrame,
                        exact: bool = False) -> DataFrame:
    """One enriched row per sale whose order time is set and whose customer and
    product both exist. Repeated sales stay repeated; zero and negative
    quantities pass.

    ``products`` is the cleaned master (DECIMAL prices, renumbered suppliers);
    both masters must be unique on their keys. With ``exact`` the amounts are not yet
    narrowed to the staging type, so that checks can judge those too large for it.
    """
    sales = txns.filter(F.col("order_ts").isNotNull()).select(*TRANSACTION_COLUMNS)
    cust = customers.select("customer_id", "customer_name", "gender")
    prod = products.select("product_id", "product_name", "product_price", "supplier_id",
                           "supplier_name", "store_id", "store_name")
    return enriched_columns(sales.join(cust, "customer_id").join(prod, "product_id"), exact=exact)


def unmatched_transactions(txns: DataFrame, customers: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Sales that enrichment drops, with the first reason that applies:
    ``null_order_ts``, ``unknown_customer`` or ``unknown_product``."""
    cust = customers.select("customer_id").distinct().withColumn("_known_customer", F.lit(True))
    prod = products.select("product_id").distinct().withColumn("_known_product", F.lit(True))
    marked = txns.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    reason = (F.when(F.col("order_ts").isNull(), "null_order_ts")
              .when(F.col("_known_customer").isNull(), "unknown_customer")
              .when(F.col("_known_product").isNull(), "unknown_product"))
    return (marked.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select(*TRANSACTION_COLUMNS, "received_at", "reason"))
