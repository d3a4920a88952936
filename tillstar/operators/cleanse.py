"""Product master cleaning and supplier-id audits.

The raw export's supplier ids are unreliable (one supplier under several ids,
one id for two suppliers), so cleaning discards them and numbers the exact
supplier names 1..N in order of first appearance (smallest ``line_no``).
Prices become DECIMAL(10,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import clean_price
from tillstar.operators.numbering import number_in_order
from tillstar.schemas import PRODUCT_COLUMNS


def supplier_numbers(raw_products: DataFrame) -> DataFrame:
    """(supplier_name, supplier_id): each exact non-NULL name numbered by its
    first line. Names compare exactly: case, blanks and code points matter."""
    firsts = (raw_products.filter(F.col("supplier_name").isNotNull())
              .groupBy("supplier_name")
              .agg(F.min("line_no").alias("first_line")))
    return number_in_order(firsts, "first_line", "supplier_id").select(
        "supplier_name", "supplier_id")


def clean_product_master(raw_products: DataFrame,
                         fail_on_bad_price: bool = True) -> DataFrame:
    """One cleaned row per raw row, with the cleaned-master columns.

    A NULL supplier name gets a NULL id; all other values are copied as they
    are, commas and blanks included. A price that does not convert fails the
    job unless ``fail_on_bad_price`` is false.
    """
    ids = supplier_numbers(raw_products)
    joined = raw_products.drop("supplier_id").join(ids, "supplier_name", "left")
    return joined.select(
        "product_id", "product_name",
        clean_price(F.col("product_price"), fail_on_bad_price).alias("product_price"),
        "supplier_id", "supplier_name", "store_id", "store_name",
    ).select(*PRODUCT_COLUMNS)


def supplier_id_crosswalk(raw_products: DataFrame) -> DataFrame:
    """Each exported (raw supplier id, exact name) pair with the new id the
    cleaning assigns to the name and the number of product rows carrying it."""
    pairs = (raw_products.groupBy("supplier_id", "supplier_name")
             .agg(F.count(F.lit(1)).alias("product_count"))
             .withColumnRenamed("supplier_id", "raw_supplier_id"))
    ids = supplier_numbers(raw_products)
    return pairs.join(ids, "supplier_name", "left").select(
        "raw_supplier_id", "supplier_name", "supplier_id",
        F.col("product_count").cast("long"))


def product_name_collisions(raw_products: DataFrame) -> DataFrame:
    """Exact product names carried by two or more product ids; reports that
    group by name merge those products."""
    return (raw_products.filter(F.col("product_name").isNotNull())
            .groupBy("product_name")
            .agg(F.count_distinct("product_id").alias("product_count"),
                 F.min("product_id").alias("min_product_id"),
                 F.max("product_id").alias("max_product_id"))
            .filter(F.col("product_count") >= 2)
            .select("product_name", F.col("product_count").cast("long"),
                    "min_product_id", "max_product_id"))
