"""Products that each customer is most likely to buy next.

A product's score for a customer is its number of sales, raised for the stores
where the customer buys more than others do. It is the chance that a next purchase
falls on the product, from the customer's share of purchases in each store (held
near the share of all customers until there are many) and the product's share of
the store's sales.

Customers and products are never all paired. Within a store the score follows the
number of sales, and it is never below that number. So the best ``k`` products that a
customer lacks stand among the first ``k + bought`` of the list of all products
or of the list of a store where the customer has bought, with ``bought`` the number of
products of that list that the customer has. The candidates of all customers together
are as many as their purchases plus ``k`` for each store and customer.

The first places of all lists, which nearly all candidates come from, are sent to the
customers. Of these candidates only those are passed on that may be among the best
``k``: the list of all products holds ``k`` that the customer lacks, none of which
scores below the sales of the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.aggregates import top_k_per_group

#: Purchases of an average customer that a customer's own are weighed against.
PRIOR_PURCHASES = 100.0
ALL_STORES = "all"
#: Places of each list that are sent to all tasks; further ones are joined by a shuffle.
FIRST_PLACES = 100


def _with_lists(rows: DataFrame) -> DataFrame:
    """Each row in the list of all products and in that of its store."""
    store = F.coalesce(F.col("store_id").cast("string"), F.lit("none"))
    return rows.withColumn("list", F.explode(F.array(F.lit(ALL_STORES), store)))


def product_lists(products: DataFrame) -> DataFrame:
    """Products with their ``place``, from the most sales down, in each list.

    Places are counted within products of equally many sales and shifted by the
    products with more, so no task sorts a whole list.
    """
    listed = _with_lists(products)
    levels = listed.groupBy("list", "sales").agg(F.count(F.lit(1)).alias("_products"))
    above = Window.partitionBy("list").orderBy(F.desc("sales")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        "list", "sales", F.coalesce(F.sum("_products").over(above), F.lit(0)).alias("_above"),
        F.sum(F.col("sales") * F.col("_products")).over(Window.partitionBy("list")).alias("list_sales"))
    equal = Window.partitionBy("list", "sales").orderBy("product_id")
    return (listed.withColumn("_at", F.row_number().over(equal)).join(levels, ["list", "sales"])
            .select("list", (F.col("_above") + F.col("_at")).alias("place"), "product_id", "sales",
                    "list_sales"))


def recommend_products(fact: DataFrame, k: int = 10, prior: float = PRIOR_PURCHASES) -> DataFrame:
    """``customer_id``, ``rank`` from 1 to ``k`` and ``product_id``, the likeliest first.

    Products that a customer has bought are left out. A customer gets fewer than ``k`` only
    when fewer others exist. With an infinite ``prior`` everyone gets the most sold products.
    """
    bought = (fact.groupBy("customer_id", "product_id")
              .agg(F.count(F.lit(1)).alias("sales"), F.min("store_id").alias("store_id")).checkpoint())
    # A product has one store in every purchase, also where the fact names several.
    products = bought.groupBy("product_id").agg(
        F.sum("sales").alias("sales"), F.min("store_id").alias("store_id")).checkpoint()
    total = products.agg(F.sum("sales")).first()[0] or 0
    owned = (_with_lists(bought.drop("store_id").join(products.select("product_id", "store_id"), "product_id"))
             .groupBy("customer_id", "list")
             .agg(F.count(F.lit(1)).alias("bought"), F.sum("sales").alias("purchases")))
    lists = product_lists(products)
    first = F.broadcast(lists.where(F.col("place") <= FIRST_PLACES))
    last = F.when(F.col("list") == ALL_STORES, F.col("bought") + k)
    owned = (owned.withColumn("_last", F.max(last).over(Window.partitionBy("customer_id")))
             .join(F.broadcast(lists.where((F.col("list") == ALL_STORES) & (F.col("place") <= FIRST_PLACES))
                               .select(F.col("place").alias("_last"), F.col("sales").alias("_least"))),
                   "_last", "left"))

    def wanted(start: int, end: Column) -> DataFrame:
        return owned.where(F.col("bought") + k >= start).select(
            "customer_id", "list", "purchases", "_least",
            F.explode(F.sequence(F.lit(start).cast("long"), end)).alias("place"))

    until = F.col("bought") + k
    placed = (wanted(1, F.least(until, F.lit(FIRST_PLACES))).join(first, ["list", "place"])
              .unionByName(wanted(FIRST_PLACES + 1, until)
                           .join(lists.where(F.col("place") > FIRST_PLACES), ["list", "place"])))
    liking = F.when(F.col("list") == ALL_STORES, 0.0).otherwise(
        F.col("purchases") * total / (F.lit(float(prior)) * F.col("list_sales")))
    candidates = (placed.withColumn("score", F.col("sales") * (1 + liking))
                  .where(F.col("score") >= F.coalesce("_least", F.lit(0)))
                  .groupBy("customer_id", "product_id").agg(F.max("score").alias("score"))
                  .join(bought, ["customer_id", "product_id"], "left_anti"))
    return top_k_per_group(candidates, ["customer_id"], "score", k, ["product_id"]).select(
        "customer_id", "rank", "product_id")


def foretold_purchases(fact: DataFrame, dim_date: DataFrame, k: int = 10, days: int = 90) -> DataFrame:
    """How well recommendations from earlier sales foretell the last ``days`` of the fact.

    One row: ``customers`` who then bought a known product that was new to them,
    ``hits``, those of them whose list held one, and ``popular_hits``, the same for lists of
    the most sold products.
    """
    dated = fact.join(dim_date.select("date_id", "full_date").distinct(), "date_id")
    start = F.date_sub(F.lit(dated.agg(F.max("full_date")).first()[0]), days)
    earlier = dated.where(F.col("full_date") <= start)
    pair = ["customer_id", "product_id"]
    new = (dated.where(F.col("full_date") > start).select(*pair).distinct()
           .join(earlier.select("customer_id").distinct(), "customer_id", "left_semi")
           .join(earlier.select("product_id").distinct(), "product_id", "left_semi")
           .join(earlier.select(*pair).distinct(), pair, "left_anti"))
    lists = (recommend_products(earlier, k).select(*pair, F.lit(1).alias("own"), F.lit(0).alias("popular"))
             .unionByName(recommend_products(earlier, k, float("inf"))
                          .select(*pair, F.lit(0).alias("own"), F.lit(1).alias("popular"))))
    found = new.join(lists, pair, "left").groupBy("customer_id").agg(
        F.max("own").alias("own"), F.max("popular").alias("popular"))
    return found.agg(F.count(F.lit(1)).alias("customers"),
                     F.coalesce(F.sum("own"), F.lit(0)).alias("hits"),
                     F.coalesce(F.sum("popular"), F.lit(0)).alias("popular_hits"))
