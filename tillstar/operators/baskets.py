"""Basket analysis over the line-grain fact.

Lines are first collapsed to (order, product, number of lines), so repeated
rows and hot orders cost one row per distinct product, and only then paired by
a self-join on the order id with ``product_id1 < product_id2``. An order with
very many distinct products lands in one join partition; adaptive execution's
skew handling splits such partitions on both sides of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_products(fact: DataFrame) -> DataFrame:
    """(order_id, product_id, lines): distinct products per order with their
    number of fact lines."""
    return fact.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))


def _pairs(order_lines: DataFrame) -> DataFrame:
    a = order_lines.select("order_id", F.col("product_id").alias("product_id1"),
                           F.col("lines").alias("lines1"))
    b = order_lines.select("order_id", F.col("product_id").alias("product_id2"),
                           F.col("lines").alias("lines2"))
    return a.join(b, "order_id").filter(F.col("product_id1") < F.col("product_id2"))


def product_pair_counts(fact: DataFrame) -> DataFrame:
    """Every product id pair bought on the same order: ``line_pairs`` (pairs of
    fact rows, repeats pairing separately) and ``orders`` (distinct orders)."""
    pairs = _pairs(order_products(fact))
    return pairs.groupBy("product_id1", "product_id2").agg(
        F.sum(F.col("lines1") * F.col("lines2")).cast("long").alias("line_pairs"),
        F.count(F.lit(1)).cast("long").alias("orders"))


def baskets(fact: DataFrame) -> DataFrame:
    """(order_id, product_id): the set of distinct products of each order."""
    return fact.select("order_id", "product_id").distinct()


def frequent_items(basket_rows: DataFrame, min_support: int) -> DataFrame:
    """(product_id, support_count) of products in at least ``min_support`` baskets."""
    return (basket_rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("support_count"))
            .filter(F.col("support_count") >= min_support))


def frequent_basket_itemsets(fact: DataFrame, min_support: int = 20,
                             max_size: int = 3) -> DataFrame:
    """Sets of 1 to ``max_size`` products contained in at least ``min_support``
    baskets, found level by level (Apriori).

    Two frequent sets of a basket that differ in their last product make a set of
    the next level. It is kept only if all its parts are frequent as well, since a
    set is never more frequent than its parts. Levels are checkpointed to the
    session's checkpoint folder.
    """
    basket_rows = baskets(fact)
    items = frequent_items(basket_rows, min_support).checkpoint()
    kept = basket_rows.join(items.select("product_id"), "product_id", "left_semi").checkpoint()
    levels = [items.select(F.array(F.col("product_id")).alias("items"),
                           F.lit(1).alias("size"),
                           F.col("support_count").cast("long"))]
    occurrences = kept.select("order_id", F.array("product_id").alias("items"))
    for size in range(2, max_size + 1):
        # Each level is written to the checkpoint folder once, so the next
        # level starts from stored rows instead of re-deriving earlier ones.
        sets = occurrences.select("order_id", F.slice("items", 1, size - 2).alias("shared"),
                                  F.element_at("items", -1).alias("last"))
        extended = (sets.join(sets.withColumnRenamed("last", "next"), ["order_id", "shared"])
                    .where("next > last")
                    .select("order_id", F.concat("shared", F.array("last", "next")).alias("items")))
        for at in range(1, size - 1):
            part = F.concat(F.slice("items", 1, at - 1), F.slice("items", at + 1, size - at))
            extended = extended.withColumn("part", part).join(
                levels[-1].select(F.col("items").alias("part")), "part", "left_semi").drop("part")
        extended = extended.checkpoint()
        counts = (extended.groupBy("items").agg(F.count(F.lit(1)).alias("support_count"))
                  .filter(F.col("support_count") >= min_support))
        levels.append(counts.select("items", F.lit(size).alias("size"),
                                    F.col("support_count").cast("long")))
        occurrences = extended.join(counts.select("items"), "items", "left_semi")
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result.select("items", F.col("size").cast("int"), "support_count")


def basket_association_rules(fact: DataFrame, min_support: int = 20) -> DataFrame:
    """Rules "orders with A also contain B" for product pairs in at least
    ``min_support`` baskets, in both directions, with confidence and lift."""
    basket_rows = baskets(fact)
    n_baskets = basket_rows.select(F.count_distinct("order_id")).first()[0]
    items = frequent_items(basket_rows, min_support)
    kept = basket_rows.join(items.select("product_id"), "product_id", "left_semi")
    pair_support = (_pairs(kept.withColumn("lines", F.lit(1)))
                    .groupBy("product_id1", "product_id2")
                    .agg(F.count(F.lit(1)).alias("support_count"))
                    .filter(F.col("support_count") >= min_support))
    both = (pair_support.select(F.col("product_id1").alias("antecedent"),
                                F.col("product_id2").alias("consequent"), "support_count")
            .unionByName(pair_support.select(F.col("product_id2").alias("antecedent"),
                                             F.col("product_id1").alias("consequent"),
                                             "support_count")))
    counts = items.select("product_id", "support_count")
    rules = (both.join(counts.select(F.col("product_id").alias("antecedent"),
                                     F.col("support_count").alias("_ante")), "antecedent")
             .join(counts.select(F.col("product_id").alias("consequent"),
                                 F.col("support_count").alias("_cons")), "consequent"))
    confidence = F.col("support_count").cast("double") / F.col("_ante")
    return rules.select(
        "antecedent", "consequent", F.col("support_count").cast("long"),
        confidence.alias("confidence"),
        (confidence / (F.col("_cons").cast("double") / F.lit(float(n_baskets or 1))))
        .alias("lift"))
