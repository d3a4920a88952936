"""A star in which every table has a unique key.

Feeds send rows again, sell several products per order and issue order ids twice, so
an order id alone names neither an order nor a sale. Here an order is known by its id
and a number among the orders with that id, and a sale by its order and a line number.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import clock_columns
from tillstar.operators.enrich import enrich_transactions
from tillstar.operators.numbering import number_in_groups
from tillstar.operators.star import Star, build_star, fact_sales
from tillstar.plans.warehouse import WarehouseCheckError, run_together, stage_star, staged_rows
from tillstar.schemas import FACT_COLUMNS
from tillstar.sources.catalog import Warehouse

ORDER_KEY = ["order_id", "order_no"]
#: What tells apart the orders that share an id, in the order of their numbers.
ORDER_PARTS = ["order_ts", "time_id", "customer_id"]
KEYS = {
    "dim_product": ["product_id"],
    "dim_customer": ["customer_id"],
    "dim_store": ["store_id"],
    "dim_supplier": ["supplier_id"],
    "dim_date": ["date_id"],
    "dim_order": ORDER_KEY,
    "fact_sales": [*ORDER_KEY, "line_no"],
}


def keyed_star(txns: DataFrame, customers: DataFrame, products: DataFrame) -> Star:
    """The star of the sales, rows sent again left out, with keys that are unique.

    A store with several names has the first of them by code points. Rows without an
    id are in no dimension; a sale without a store stays.

    The enriched sales are written to the scratch folder once, since every table reads
    them: finding the rows sent again and joining the masters moves all sales.
    """
    enriched = staged_rows(enrich_transactions(txns.distinct(), customers, products), "keyed_sales")
    orders = number_in_groups(enriched.select("order_id", *ORDER_PARTS).distinct(),
                              ["order_id"], ORDER_PARTS, "order_no")
    sales = enriched.join(orders, ["order_id", *ORDER_PARTS])
    lines = number_in_groups(fact_sales(sales, "order_no"), ORDER_KEY, ["product_id", "quantity"], "line_no")
    star = build_star(enriched)
    return star.replace(
        dim_store=(enriched.where("store_id IS NOT NULL").groupBy("store_id")
                   .agg(F.min("store_name").alias("store_name"))),
        dim_order=orders.select(*ORDER_KEY, *ORDER_PARTS, *[
            part.alias(name) for name, part in clock_columns(F.col("order_ts")).items()]),
        fact_sales=lines.select(*ORDER_KEY, "line_no", *FACT_COLUMNS[1:]))


def key_faults(star: Star) -> dict[str, int]:
    """Per table, the keys that are NULL or repeated, and per dimension the keys that
    sales use but it lacks; only those with faults."""
    faults = {}
    for name, table in star.tables().items():
        key = KEYS[name]
        missing = " OR ".join(f"{column} IS NULL" for column in key)
        faults[name] = table.groupBy(*key).count().where(f"count > 1 OR {missing}")
        if name != "fact_sales":
            used = star.fact.select(*key).na.drop().distinct()
            faults[f"{name} of fact_sales"] = used.join(table, key, "left_anti")
    counts = run_together([found.count for found in faults.values()])
    return {name: count for name, count in zip(faults, counts) if count}


def rebuild_keyed_warehouse(wh: Warehouse, txns: DataFrame, customers: DataFrame,
                            products: DataFrame) -> DataFrame:
    """Replace the star of ``wh`` by one with unique keys and return its fact.

    The new star is staged and checked first. If a key is NULL, repeated or unknown
    to its dimension, :class:`WarehouseCheckError` is raised and no table changes.
    """
    star = stage_star(keyed_star(txns, customers, products))
    if faults := key_faults(star):
        raise WarehouseCheckError(faults)
    run_together([partial(wh.write, table, name) for name, table in star.tables().items()])
    return wh.table("fact_sales")
