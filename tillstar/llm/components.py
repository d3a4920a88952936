"""Connected components of a graph held as a table of edges.

Every node is moved under the smallest node it can see, by turns among all its
neighbours and among the smaller ones (the large-star and small-star steps of
Kiveris et al., "Connected Components in MapReduce and Beyond"). The number of
rounds grows with the logarithm of the graph's size, also for long chains, and
the number of edges never grows. Only two numbers per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for linked nodes.

    ``edges`` has two columns of one orderable type. Loops and edges with a
    NULL end are ignored; a component's root has no row of its own.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    left, right = (F.col(c) for c in edges.columns)
    edges = (edges.where(left != right)
             .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct()
             .checkpoint())
    before = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
