"""Warehouse jobs that follow products through time.

* :func:`rebuild_versioned_warehouse` builds a star whose product dimension has one row
  per version, so that a price change leaves earlier sales as they were.
* :func:`recover_unmatched_sales` adds the sales that enrichment had to drop because
  their product became known only later.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.star import build_star, fact_sales
from tillstar.operators.versions import asof_enrich_transactions, late_product_sales, numbered_versions
from tillstar.plans.warehouse import WarehouseCheckError, append_enriched, run_together, stage_star
from tillstar.schemas import FACT_COLUMNS
from tillstar.sources.catalog import Warehouse

VERSION_KEY = ["product_id", "version_no"]
RECOVERED = "recovered_sales"


def version_faults(versions: DataFrame, fact: DataFrame) -> DataFrame:
    """Product versions because of which a sale does not have exactly one: those that
    occur twice, those that overlap the next one, and those sold but unknown."""
    repeated = (versions.groupBy(*VERSION_KEY).count().where("count > 1")
                .select(*VERSION_KEY, F.lit("repeated").alias("fault")))
    next_from = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("version_no"))
    overlapping = (versions.withColumn("_next", next_from)
                   .where("_next IS NOT NULL AND (valid_to IS NULL OR valid_to > _next)")
                   .select(*VERSION_KEY, F.lit("overlapping").alias("fault")))
    unknown = (fact.select(*VERSION_KEY).distinct().join(versions, VERSION_KEY, "left_anti")
               .select(*VERSION_KEY, F.lit("unknown").alias("fault")))
    return repeated.unionByName(overlapping).unionByName(unknown)


def rebuild_versioned_warehouse(wh: Warehouse, txns: DataFrame, customers: DataFrame,
                                product_master: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Replace the star of ``wh`` by one with a row per product version.

    Each sale refers to the version in force when it arrived. The new star is staged
    and checked first; if a sale had no version or several,
    :class:`WarehouseCheckError` is raised and no table changes. Returns the fact.
    """
    versions = numbered_versions(product_master, product_changes)
    enriched = asof_enrich_transactions(txns, customers, versions, keep=("version_no",))
    star = build_star(enriched)
    columns = [*FACT_COLUMNS[:3], "version_no", *FACT_COLUMNS[3:]]
    staged = stage_star(star.replace(
        dim_product=versions.select(*VERSION_KEY, "product_name", "product_price", "valid_from", "valid_to"),
        fact_sales=fact_sales(enriched, "version_no").select(*columns)))
    if faults := version_faults(staged.dim_product, staged.fact).count():
        raise WarehouseCheckError({"product_versions": faults})
    run_together([partial(wh.write, df, name) for name, df in staged.tables().items()])
    return wh.table("fact_sales")


def recover_unmatched_sales(wh: Warehouse, txns: DataFrame, customers: DataFrame,
                            product_master: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Enrich the sales whose product came after them, and add them to enriched sales.

    They fill a partition of their own, which every run replaces: a rerun adds each of
    them once, also when more have become recoverable since. ``product_master`` is the
    one that the other sales were enriched with. Returns the recovered rows with the
    time from which their product was known.
    """
    wh.write(late_product_sales(txns, customers, product_master, product_changes), RECOVERED)
    recovered = wh.table(RECOVERED)
    append_enriched(wh, recovered, "recovered")
    return recovered
