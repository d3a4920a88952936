"""Relational masters and sinks over JDBC.

Reads are split into key ranges so every executor pulls its own slice; Spark's
range predicates put rows below the first bound, NULL keys included, in the
first slice and rows above the last in the last one, so each row is read
exactly once. Appends are batched inserts per partition; a plain append is
not replay-safe: running it twice inserts the rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, key: str,
                     partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of integral ``key``."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) key_bounds",
        properties=props).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=max(1, partitions),
                           properties=props)


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to ``table`` in insert batches of ``batch_size`` rows."""
    (df.write.option("batchsize", str(batch_size))
     .jdbc(url, table, mode="append", properties=dict(properties or {})))
