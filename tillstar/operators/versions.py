"""Product versions over time and as-of enrichment.

A product's versions are its master row (in force from the beginning) and each
distinct change-log row (in force from ``changed_at``). Ordered by start time,
NULL first, and equal times by change id, each version is in force until the
next one starts; of two versions starting at the same instant only the one with
the larger change id is ever in force.

As-of lookups join sales to these validity intervals. A plain equi-join on the
product would pair every sale with every version of its product, and gather a
hot product into one task; instead each interval is listed under the time
buckets (default: quarters) it overlaps, and sales join on (product, bucket)
before the exact interval test. A hot product is thereby spread over its
buckets, and each sale meets only the few versions of its own bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import ntz_literal
from tillstar.functions.text import clean_price
from tillstar.operators.enrich import enriched_columns, price_sale
from tillstar.schemas import MONEY_SUM, TRANSACTION_COLUMNS

_VERSION_COLUMNS = ["product_id", "product_name", "product_price", "supplier_id",
                    "supplier_name", "store_id", "store_name"]


def product_versions(product_master: DataFrame, product_changes: DataFrame,
                     fail_on_bad_price: bool = True) -> DataFrame:
    """All versions with ``change_id``, ``valid_from`` and ``valid_to``.

    Prices are cleaned to DECIMAL(10,2); supplier ids are kept as written.
    Re-sent changes (equal change ids) count once.
    """
    master = product_master.select(
        *_VERSION_COLUMNS,
        F.lit(None).cast("long").alias("change_id"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    changes = product_changes.dropDuplicates(["change_id"]).select(
        *_VERSION_COLUMNS, "change_id", F.col("changed_at").alias("valid_from"))
    versions = master.unionByName(changes)
    order = Window.partitionBy("product_id").orderBy(
        F.asc_nulls_first("valid_from"), F.asc_nulls_first("change_id"))
    return (versions
            .withColumn("valid_to", F.lead("valid_from").over(order))
            .withColumn("product_price",
                        clean_price(F.col("product_price"), fail_on_bad_price)))


def product_price_history(product_master: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Validity interval and cleaned price of every product version."""
    return product_versions(product_master, product_changes).select(
        "product_id", "change_id", "valid_from", "valid_to", "product_price", "product_name")


def in_force(valid_from, valid_to, at):
    """True when a version with this interval is in force at time ``at``."""
    return ((valid_from.isNull() | (valid_from <= at))
            & (valid_to.isNull() | (at < valid_to)))


def product_master_as_of(product_master: DataFrame, product_changes: DataFrame,
                         as_of) -> DataFrame:
    """The product master as it stood at ``as_of``: one row per product with a
    version in force, and the change id applied (NULL for the master row)."""
    at = ntz_literal(as_of)
    versions = product_versions(product_master, product_changes)
    return (versions.filter(in_force(F.col("valid_from"), F.col("valid_to"), at))
            .select(*_VERSION_COLUMNS, F.col("change_id").alias("version_change_id")))


def _bucket(ts, bucket_months: int):
    return F.floor((F.year(ts) * 12 + F.month(ts) - 1) / bucket_months).cast("long")


def versions_in_force(sales: DataFrame, versions: DataFrame, at_col: str,
                      bucket_months: int = 3, received: DataFrame | None = None) -> DataFrame:
    """Join each sale to the version of its product in force at ``at_col``.

    Sales without a version in force (a new product before its first change,
    or an unknown product) are dropped. The bucket range is clipped to the
    sales' own time range, read with one small aggregate. ``received`` names rows
    that span the same times and are cheaper to read, such as sales before a join.
    """
    bounds = (sales if received is None else received).agg(F.min(at_col).alias("lo"), F.max(at_col).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return sales.join(versions, "product_id").limit(0)
    lo = ntz_literal(bounds["lo"])
    hi = ntz_literal(bounds["hi"])
    first = _bucket(F.coalesce(F.greatest(F.col("valid_from"), lo), lo), bucket_months)
    last = _bucket(F.coalesce(F.least(F.col("valid_to"), hi), hi), bucket_months)
    spread = (versions.filter(F.col("valid_to").isNull() | (F.col("valid_to") > lo))
              .filter(F.col("valid_from").isNull() | (F.col("valid_from") <= hi))
              .withColumn("_first", first).withColumn("_last", last)
              .filter(F.col("_first") <= F.col("_last"))
              .withColumn("_bucket", F.explode(F.sequence("_first", "_last")))
              .drop("_first", "_last"))
    keyed = sales.withColumn("_bucket", _bucket(F.col(at_col), bucket_months))
    joined = keyed.join(spread, ["product_id", "_bucket"])
    return joined.filter(in_force(F.col("valid_from"), F.col("valid_to"), F.col(at_col))) \
        .drop("_bucket")


def asof_enrich_transactions(txns: DataFrame, customers: DataFrame, versions: DataFrame,
                             bucket_months: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enrich sales with their customer and the product version in force at
    each sale's ``received_at``; columns as in enrichment, and those of the
    version that ``keep`` names."""
    sales = (txns.filter(F.col("order_ts").isNotNull())
             .select(*TRANSACTION_COLUMNS, "received_at")
             .join(customers.select("customer_id", "customer_name", "gender"), "customer_id"))
    matched = versions_in_force(sales, versions, "received_at", bucket_months, txns)
    return enriched_columns(matched, *keep)


def numbered_versions(product_master: DataFrame, product_changes: DataFrame) -> DataFrame:
    """All versions with ``version_no``: 1, 2, 3 ... per product, those never in force included."""
    order = Window.partitionBy("product_id").orderBy(
        F.asc_nulls_first("valid_from"), F.asc_nulls_first("change_id"))
    return (product_versions(product_master, product_changes)
            .withColumn("version_no", F.row_number().over(order).cast("int")))


def late_product_sales(txns: DataFrame, customers: DataFrame, product_master: DataFrame,
                       product_changes: DataFrame) -> DataFrame:
    """Sales that arrived before their product was known at all, enriched with its
    first version; ``available_at`` is when that version came.

    The product is in the change log only, and all its changes are later than the
    sale's arrival; of changes at one instant the one with the larger id counts.
    """
    first = Window.partitionBy("product_id").orderBy("valid_from", F.desc("change_id"))
    versions = (product_versions(product_master, product_changes).where("change_id IS NOT NULL")
                .join(product_master.select("product_id"), "product_id", "left_anti")
                .withColumn("_place", F.row_number().over(first)).where("_place = 1")
                .withColumnRenamed("valid_from", "available_at"))
    sales = txns.where("order_ts IS NOT NULL").select(*TRANSACTION_COLUMNS, "received_at")
    known = customers.select("customer_id", "customer_name", "gender")
    found = sales.join(versions, "product_id").where("received_at < available_at").join(known, "customer_id")
    return enriched_columns(found, "available_at")


def product_price_change_impact(txns: DataFrame, customers: DataFrame, product_master: DataFrame,
                                product_changes: DataFrame) -> DataFrame:
    """Units and revenue of a product before and after each change of its price.

    A sale counts under the price in force when it arrived; a span reaches from
    one price change to the next, over versions that keep the price. A product's
    first version changes nothing, and versions never in force are left out.
    """
    order = Window.partitionBy("product_id").orderBy(
        F.asc_nulls_first("valid_from"), F.asc_nulls_first("change_id"))
    starts, ends = F.col("valid_from"), F.col("valid_to")
    spans = (product_versions(product_master, product_changes)
             .filter(starts.isNull() | ends.isNull() | (starts < ends))
             .withColumn("old_price", F.lag("product_price").over(order))
             .withColumn("_changed", (F.row_number().over(order) > 1)
                         & ~F.col("old_price").eqNullSafe(F.col("product_price")))
             .withColumn("_span", F.sum(F.col("_changed").cast("int")).over(order)))
    sales = (txns.filter(F.col("order_ts").isNotNull())
             .select("product_id", "customer_id", "quantity", "received_at")
             .join(customers.select("customer_id"), "customer_id"))
    sold = versions_in_force(
        sales, spans.select("product_id", "_span", "product_price", "valid_from", "valid_to"),
        "received_at", received=txns)
    sums = sold.groupBy("product_id", "_span").agg(
        F.sum("quantity").alias("units"),
        F.sum(price_sale(F.col("product_price"), F.col("quantity"))).alias("revenue"))

    def totals(label: str, span) -> DataFrame:
        return sums.select("product_id", span.alias("_span"), F.col("units").alias(f"units_{label}"),
                           F.col("revenue").alias(f"revenue_{label}"))

    changes = Window.partitionBy("product_id").orderBy("_span")
    rows = (spans.filter("_changed")
            .withColumn("previous_change_at", F.lag("valid_from").over(changes))
            .withColumn("next_change_at", F.lead("valid_from").over(changes))
            .join(totals("before", F.col("_span") + 1), ["product_id", "_span"], "left")
            .join(totals("after", F.col("_span")), ["product_id", "_span"], "left"))
    nought = F.lit(0)
    return rows.select(
        "product_id", "change_id", starts.alias("changed_at"), "old_price",
        F.col("product_price").alias("new_price"), "previous_change_at", "next_change_at",
        *(F.coalesce(F.col(f"{name}_{label}"), nought).cast(kind).alias(f"{name}_{label}")
          for label in ("before", "after") for name, kind in (("units", "long"), ("revenue", MONEY_SUM))))
