"""Customer segments from purchase behaviour (recency, frequency, monetary).

Per customer: days since the last purchase (relative to the last sale date in
the fact), number of distinct orders and revenue. Each measure is scored 1-5
against its quintile cut points over all customers, taken with Spark's
approximate percentile in one global aggregate (partial aggregation, no
ranking window over all customers). Scores name a segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.schemas import MONEY_SUM

QUINTILES = [0.2, 0.4, 0.6, 0.8]

# Segment rules, checked in order: (name, recency score range, frequency
# score range); customers matching none are "regular".
SEGMENTS = [
    ("champions", (4, 5), (4, 5)),
    ("loyal", (3, 5), (4, 5)),
    ("new", (4, 5), (1, 1)),
    ("at_risk", (1, 2), (3, 5)),
    ("hibernating", (1, 2), (1, 2)),
]


def _score(value: Column, cuts: list, higher_is_better: bool) -> Column:
    above = sum((F.when(value > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    return (F.lit(1) + above if higher_is_better else F.lit(5) - above).cast("int")


def _segment(r: Column, f: Column) -> Column:
    expr = None
    for name, (r_lo, r_hi), (f_lo, f_hi) in SEGMENTS:
        cond = r.between(r_lo, r_hi) & f.between(f_lo, f_hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("regular")


def customer_rfm_segments(fact: DataFrame, dim_date: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """One row per customer with recency, frequency and monetary value, their
    1-5 scores and a segment name."""
    dated = fact.join(dim_date.select("date_id", "full_date"), "date_id")
    per_customer = dated.groupBy("customer_id").agg(
        F.max("full_date").alias("last_purchase"),
        F.count_distinct("order_id").cast("long").alias("frequency"),
        F.sum("total_sale").cast(MONEY_SUM).alias("monetary")).checkpoint()
    # The last day, the cut points and the scores all come from these stored rows.
    last_day = per_customer.agg(F.max("last_purchase")).first()[0]
    per_customer = per_customer.withColumn(
        "recency_days", F.datediff(F.lit(last_day), F.col("last_purchase")).cast("int"))
    cuts = per_customer.agg(
        F.percentile_approx("recency_days", QUINTILES, accuracy).alias("r"),
        F.percentile_approx("frequency", QUINTILES, accuracy).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), QUINTILES, accuracy)
        .alias("m")).first()
    if cuts is None or cuts["r"] is None:
        return per_customer.select(
            "customer_id", "last_purchase", "recency_days", "frequency", "monetary",
            F.lit(None).cast("int").alias("r_score"), F.lit(None).cast("int").alias("f_score"),
            F.lit(None).cast("int").alias("m_score"), F.lit(None).cast("string").alias("segment"))
    scored = per_customer.select(
        "customer_id", "last_purchase", "recency_days", "frequency", "monetary",
        _score(F.col("recency_days"), cuts["r"], higher_is_better=False).alias("r_score"),
        _score(F.col("frequency"), cuts["f"], higher_is_better=True).alias("f_score"),
        _score(F.col("monetary").cast("double"), cuts["m"], higher_is_better=True)
        .alias("m_score"))
    return scored.withColumn("segment", _segment(F.col("r_score"), F.col("f_score")))


def customer_cohort_retention(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: active customers and revenue.

    A customer is active in a month with at least one sale, a return included.
    """
    days = dim_date.select("date_id", F.trunc("full_date", "month").alias("_month"))
    active = fact.join(days, "date_id").groupBy("customer_id", "_month").agg(
        F.sum("total_sale").alias("_revenue"))
    cohorts = active.groupBy("customer_id").agg(F.min("_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = F.months_between("_month", "cohort_month").cast("int")
    by_month = (active.join(cohorts, "customer_id")
                .groupBy("cohort_month", months.alias("months_after"))
                .agg(F.count(F.lit(1)).alias("active_customers"),
                     F.sum("_revenue").cast(MONEY_SUM).alias("revenue")))
    return by_month.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size") * 100).alias("retention_pct"), "revenue")
