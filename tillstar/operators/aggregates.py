"""Aggregation building blocks shared by the reports.

Each is a grouped aggregate (partial aggregation before the shuffle, final
after it) or a window over already-aggregated rows, never over raw fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import money_sum, period_change
from tillstar.schemas import MONEY, MONEY_SUM


def sum_by(df: DataFrame, keys: list, measure: str = "total_sale",
           alias: str = "total_sales") -> DataFrame:
    """SUM of a money measure per group (DECIMAL(20,2)); NULLs ignored, NULL
    keys form their own group."""
    return df.groupBy(*keys).agg(money_sum(F.col(measure)).alias(alias))


def conditional_sums(df: DataFrame, keys: list, buckets: dict[str, Column],
                     measures: dict[str, str]) -> DataFrame:
    """``SUM(CASE WHEN bucket THEN measure ELSE 0 END)`` per bucket and measure,
    plus the unconditional sums; an empty bucket gives 0, not NULL.

    ``buckets`` maps an output prefix to its condition, ``measures`` an output
    suffix to its column (money columns stay DECIMAL, others become BIGINT).
    """
    dtypes = dict(df.dtypes)
    aggs = []
    for prefix, cond in buckets.items():
        for suffix, measure in measures.items():
            money = dtypes[measure].startswith("decimal")
            zero = F.lit(0).cast(MONEY) if money else F.lit(0)
            total = F.sum(F.when(cond, F.col(measure)).otherwise(zero))
            aggs.append(total.cast(MONEY_SUM if money else "long").alias(f"{prefix}_{suffix}"))
    for suffix, measure in measures.items():
        money = dtypes[measure].startswith("decimal")
        aggs.append(F.sum(measure).cast(MONEY_SUM if money else "long")
                    .alias(f"total_{suffix}"))
    return df.groupBy(*keys).agg(*aggs)


def rollup_by(df: DataFrame, hierarchy: list[str], measure: str = "total_sale",
              alias: str = "total_sales") -> DataFrame:
    """Sums for every prefix of ``hierarchy`` and a grand total.

    ``grouping_level`` counts the rolled-up keys (0 for full detail), which
    tells a subtotal from a NULL key in the data. No input rows, no output.
    Rows are first summed at full detail, so that only those sums are multiplied.
    """
    level = sum((F.grouping(k) for k in hierarchy), F.lit(0)).cast("int")
    detail = df.groupBy(*hierarchy).agg(F.sum(measure).alias(alias))
    return detail.rollup(*hierarchy).agg(level.alias("grouping_level"),
                                         money_sum(F.col(alias)).alias(alias))


def sort_report(df: DataFrame, *keys: str) -> DataFrame:
    """Rows in order of ``keys``; a leading ``-`` sorts a key downwards. NULLs
    count as the smallest value: first upwards, last downwards."""
    return df.orderBy(*(F.desc_nulls_last(key[1:]) if key.startswith("-")
                        else F.asc_nulls_first(key) for key in keys))


def previous_period(totals: DataFrame, keys: list[str], period: list[str], measure: str,
                    previous: str, change: str) -> DataFrame:
    """Add the ``measure`` of the same keys' nearest earlier period that has
    rows (gaps are not filled) and the percentage change to it.

    Runs over aggregated rows: each window partition holds one row per period
    of one key.
    """
    w = Window.partitionBy(*keys).orderBy(*period)
    return (totals.withColumn(previous, F.lag(measure).over(w).cast(MONEY_SUM))
            .withColumn(change, period_change(F.col(measure), F.col(previous))))


def top_k(df: DataFrame, measure: str, k: int, tie_breakers: list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULL last), ties broken by
    ``tie_breakers`` ascending with NULL first. Each partition keeps its own
    top k before the merge, so only k rows per partition move."""
    order = [F.desc_nulls_last(measure)] + [F.asc_nulls_first(c) for c in tie_breakers]
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: list[str], measure: str, k: int,
                    tie_breakers: list[str], rank: str = "rank") -> DataFrame:
    """The top ``k`` rows of every group, numbered 1, 2, 3 ... without gaps."""
    w = Window.partitionBy(*groups).orderBy(
        F.desc_nulls_last(measure), *[F.asc_nulls_first(c) for c in tie_breakers])
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)
