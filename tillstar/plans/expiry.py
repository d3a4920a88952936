"""Removal of personal data of customers who stopped buying.

Names and genders go from every table of a warehouse that holds them; ids and amounts
stay, so that sales and reports do not change. Loading the customer master again brings
the names back into staging, so this job follows each such load. Published releases,
reports and staged copies in the checkpoint folder are not part of the warehouse's
tables and are not touched.

The cleared rows are first written beside their tables and listed in a ledger; only then
are the tables replaced. A run that failed before the ledger was written has changed
nothing. After a later failure, the next run first replaces the tables from what was
written; run it before loading anything else. The rows beside the tables are emptied at the end of each run, since a customer
in them may expire later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import ntz_literal
from tillstar.operators.checks import check_columns
from tillstar.plans.history import RECOVERED
from tillstar.plans.warehouse import ENRICHED_TABLE, MERGED_SALES, staged_enriched
from tillstar.session import ensure_checkpoint_dir
from tillstar.sources.catalog import Warehouse

PERSONAL = ("customer_name", "gender")
TABLES = ("customers", ENRICHED_TABLE, MERGED_SALES, RECOVERED, "dim_customer")
EXPIRIES = "customer_expiries"
COLUMN_FAULTS = "violations_columns"


def _cleared_name(table: str) -> str:
    return f"cleared_{table}"


def _record(wh: Warehouse, tables: list[str], step: str) -> None:
    rows = [(table, step) for table in tables]
    wh.write(wh.spark.createDataFrame(rows, "table_name string, step string").coalesce(1), EXPIRIES, mode="append")


def rows_of_same_partitions(rows: DataFrame, some: DataFrame, parts: list[str]) -> DataFrame:
    """The rows in partitions of which ``some`` rows are.

    The partitions, one for each load, are sent to the rows. If the rows were dealt out by
    partition, those of a large load would meet in one task.
    """
    return rows.join(F.broadcast(some.select(*parts).distinct()), parts, "left_semi")


def stage_cleared_rows(wh: Warehouse, table: str, kept: DataFrame) -> bool:
    """Write the rows of ``table`` without the personal data of customers not in ``kept``.

    Of a partitioned table, only partitions that hold such data are written. False if
    there is none at all.
    """
    rows = wh.table(table)
    held = F.coalesce(*PERSONAL).isNotNull()
    stale = rows.where(held).join(kept, "customer_id", "left_anti")
    if stale.isEmpty():
        return False
    if parts := wh.partition_columns(table):
        rows = rows_of_same_partitions(rows, stale, parts)

    def clear(column: str) -> Column:
        return F.when(F.col("_kept"), F.col(column)).alias(column) if column in PERSONAL else F.col(column)

    marked = rows.join(kept.withColumn("_kept", F.lit(True)), "customer_id", "left")
    wh.write(marked.select(*map(clear, rows.columns)), _cleared_name(table))
    return True


def replace_from_cleared_rows(wh: Warehouse) -> None:
    """Put staged rows in place of those they were made from, and empty the stage."""
    if wh.exists(EXPIRIES):
        # One row for each table that has ever been replaced.
        steps = wh.table(EXPIRIES, refresh=True).groupBy("table_name").agg(
            F.count_if(F.col("step") == "staged").alias("staged"),
            F.count_if(F.col("step") == "replaced").alias("replaced"))
        pending = [row.table_name for row in steps.where("staged > replaced").collect()]
        for table in pending:
            parts = wh.partition_columns(table)
            wh.write(wh.table(_cleared_name(table), refresh=True), table, partition_by=parts,
                     replace_partitions=bool(parts))
        if pending:
            _record(wh, pending, "replaced")
    for table in map(_cleared_name, TABLES):
        if wh.exists(table) and not wh.table(table).isEmpty():
            wh.write(wh.spark.createDataFrame([], wh.table(table).schema), table)


def expire_customer_data(wh: Warehouse, cutoff: dt.datetime | str) -> DataFrame:
    """Clear name and gender of each customer whose last sale is before ``cutoff``, or
    who has none. Returns the ``customers`` table with the time of each one's last sale.

    Running it again changes nothing, and no cutoff brings a name back.
    """
    ensure_checkpoint_dir(wh.spark)
    replace_from_cleared_rows(wh)
    # Ids only: this copy outlives the run.
    kept = (staged_enriched(wh).where(F.col("order_ts") >= ntz_literal(cutoff))
            .select("customer_id").distinct().checkpoint())
    staged = [table for table in TABLES if wh.exists(table) and stage_cleared_rows(wh, table, kept)]
    if staged:
        _record(wh, staged, "staged")
        replace_from_cleared_rows(wh)
    if wh.exists(COLUMN_FAULTS):
        # It quotes names that are too long.
        wh.write(check_columns(staged_enriched(wh)), COLUMN_FAULTS)
    last = staged_enriched(wh).groupBy("customer_id").agg(F.max("order_ts").alias("last_sale_at"))
    return wh.table("customers").join(last, "customer_id", "left").select(
        "customer_id", *PERSONAL, "last_sale_at")
