"""Data-quality profiles of the feed and of enriched sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import seconds_between
from tillstar.functions.text import strip_blanks
from tillstar.operators.parse import ACCEPTED, classify_feed_lines

# Canonical gender codes by spelling (compared after trimming blanks and
# lower-casing); any other non-NULL spelling is "U" (unspecified).
GENDER_CODES = {"male": "M", "m": "M", "female": "F", "f": "F"}


def late_arrival_profile(txns: DataFrame, lateness_seconds: int = 86400) -> DataFrame:
    """Per arrival day: rows received, rows later than ``lateness_seconds``
    after their order time, and the largest delay in whole seconds."""
    delay = seconds_between(F.col("order_ts"), F.col("received_at"))
    return (txns.filter(F.col("order_ts").isNotNull())
            .withColumn("_delay", delay)
            .groupBy(F.to_date("received_at").alias("arrival_date"))
            .agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                 F.sum(F.when(F.col("_delay") > lateness_seconds, 1).otherwise(0))
                 .cast("long").alias("late_rows"),
                 F.max("_delay").cast("long").alias("max_delay_seconds")))


def duplicate_orders(enriched: DataFrame) -> DataFrame:
    """Order ids carried by several enriched rows, with what tells baskets
    (several products), re-sent rows (exact repeats) and ids issued twice
    (several order times) apart.

    Whole rows are grouped first, so the per-order step sees one row per
    distinct row and the hot order ids are combined before the shuffle.
    """
    distinct_rows = enriched.groupBy(*enriched.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_order = distinct_rows.groupBy("order_id").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.count_distinct("product_id").cast("long").alias("distinct_products"),
        F.count_distinct("order_ts").cast("long").alias("distinct_times"))
    return (per_order.filter(F.col("row_count") > 1)
            .select("order_id", "row_count", "distinct_products", "distinct_times",
                    (F.col("row_count") - F.col("_distinct_rows")).cast("long")
                    .alias("exact_repeats")))


def gender_code(gender):
    """The canonical code of a gender spelling: M, F, U, or NULL for NULL."""
    folded = F.lower(strip_blanks(gender))
    expr = F.when(gender.isNull(), F.lit(None).cast("string"))
    for spelling, code in GENDER_CODES.items():
        expr = expr.when(folded == spelling, code)
    return expr.otherwise("U")


def customer_gender_codes(customers: DataFrame) -> DataFrame:
    """Each exact gender spelling of the customer master with its canonical
    code and the number of customers using it."""
    return (customers.groupBy("gender")
            .agg(F.count(F.lit(1)).cast("long").alias("customer_count"))
            .select(F.col("gender").alias("raw_gender"),
                    gender_code(F.col("gender")).alias("gender_code"), "customer_count"))


def feed_file_latency(feed_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per feed file: its accepted lines and their shortest, mean and longest
    delay from order to arrival in whole seconds.

    A file known only by its arrival has no lines, one known only by its lines
    has no arrival and no delays.
    """
    accepted = F.col("outcome") == ACCEPTED
    delay = F.when(accepted, seconds_between(F.col("order_ts"), F.col("arrived_at")))
    per_file = (classify_feed_lines(lines).join(feed_files, "file_name", "left")
                .groupBy("file_name")
                .agg(F.count_if(accepted).alias("_accepted"), F.min(delay).alias("min_delay_seconds"),
                     F.avg(delay).alias("avg_delay_seconds"), F.max(delay).alias("max_delay_seconds")))
    return feed_files.join(per_file, "file_name", "full").select(
        "file_name", "arrived_at", F.coalesce("_accepted", F.lit(0)).alias("accepted_lines"),
        "min_delay_seconds", "avg_delay_seconds", "max_delay_seconds")
