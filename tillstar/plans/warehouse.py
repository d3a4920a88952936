"""Warehouse jobs: staging, feed ingestion, full and incremental star loads.

Replay safety. Enriched sales and the fact are partitioned by ``load_id``;
each load replaces only its own partition, so a load that failed half-way and is
run again replaces what it wrote instead of adding to it. Ledgers record finished
loads (feed files, incremental batches) and are written last, so a replay after a
failure repeats the load and a replay after success is recognised and skipped. A
feed load is also noted before it writes: if it fails and more files have come by
the next run, what it left is emptied first.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators.checks import (check_columns, check_foreign_keys,
                                       check_primary_keys)
from tillstar.operators.cleanse import clean_product_master, supplier_id_crosswalk
from tillstar.operators.enrich import enrich_transactions
from tillstar.operators.parse import ACCEPTED, BLANK, REJECT_REASONS, classify_feed_lines
from tillstar.operators.star import STAR_TABLES, Star, build_star
from tillstar.plans.reports import define_store_quarterly_sales_view
from tillstar.schemas import (CUSTOMERS, ENRICHED_COLUMNS, ENRICHED_SALES, FACT_COLUMNS,
                              PRODUCT_COLUMNS, RAW_PRODUCTS)
from tillstar.session import ensure_checkpoint_dir, scratch_path
from tillstar.sources.catalog import Warehouse
from tillstar.sources.delimited import read_master_csv, write_master_csv
from tillstar.sources.feed_files import read_feed_files

LOAD_ID = "load_id"
ENRICHED_TABLE = "enriched_sales"
STARTED_LOADS = "started_feed_loads"
MERGED_SALES = "merged_sales"
MERGES = "finished_merges"
STAGED_ENRICHED = T.StructType(ENRICHED_SALES.fields + [T.StructField(LOAD_ID, T.StringType())])


class WarehouseCheckError(RuntimeError):
    """Raised by a strict rebuild when a key, reference or column check fails."""

    def __init__(self, counts: dict[str, int]):
        super().__init__(f"warehouse checks failed: {counts}")
        self.counts = counts


def run_together(jobs: list[Callable[[], object]], parallelism: int = 8) -> list:
    """Run independent Spark jobs side by side and return their results.

    Submitting them from several threads lets the scheduler run them on the same
    executors at once. Any failure is raised after all have finished.
    """
    if not jobs:
        return []
    with ThreadPoolExecutor(max_workers=min(parallelism, len(jobs))) as pool:
        return [future.result() for future in [pool.submit(job) for job in jobs]]


# ---------------------------------------------------------------- staging


def load_staging_masters(wh: Warehouse, customer_master: DataFrame,
                         raw_products: DataFrame) -> DataFrame:
    """Replace the typed ``customers`` and ``products`` staging tables and
    create ``enriched_sales`` if it is absent (keeping its rows otherwise).

    Returns (table_name, row_count) for the three tables after the load.
    """
    wh.write(customer_master.select(*[f.name for f in CUSTOMERS.fields]), "customers")
    wh.write(clean_product_master(raw_products), "products")
    wh.create_if_absent(ENRICHED_TABLE, STAGED_ENRICHED, partition_by=[LOAD_ID])
    counts = [wh.table(name).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name in ("customers", "products", ENRICHED_TABLE)]
    return reduce(DataFrame.unionByName, counts)


def write_cleaned_master(wh: Warehouse, raw_products: DataFrame, files: int | None = None,
                         table: str = "products_cleaned_csv",
                         with_crosswalk: bool = True) -> DataFrame:
    """Write the cleaned master as delimited text and, unless told otherwise,
    the supplier-id crosswalk beside it as a table; returns the cleaned rows."""
    cleaned = clean_product_master(raw_products)
    write_master_csv(cleaned, wh.path(table), files)
    if with_crosswalk:
        wh.write(supplier_id_crosswalk(raw_products), "supplier_id_crosswalk")
    return cleaned


def append_enriched(wh: Warehouse, enriched: DataFrame, load_id: str) -> None:
    """Write one load of enriched rows into its own ``enriched_sales`` partition,
    replacing whatever an earlier attempt of the same load wrote."""
    wh.write_partition(enriched.select(*ENRICHED_COLUMNS), ENRICHED_TABLE, LOAD_ID, load_id)


def staged_enriched(wh: Warehouse) -> DataFrame:
    """All enriched sales (without the load id), each once.

    Loads that :func:`tillstar.plans.upkeep.merge_stream_batches` has merged are read
    from the merged files. Their own partitions are left out by a filter on the load
    id, so their small files are not opened.
    """
    sales = wh.table(ENRICHED_TABLE)
    if not wh.exists(MERGES):
        return sales.select(*ENRICHED_COLUMNS)
    # One row a stream.
    merges = (wh.table(MERGES, refresh=True).groupBy("stream")
              .agg(F.max("last_load").alias("last_load"), F.max("merge").alias("merge")).collect())
    for row in merges:
        sales = sales.where(~F.col(LOAD_ID).between(f"{row.stream}-", row.last_load))
    merged = wh.table(MERGED_SALES).where(F.col("merge") <= max(row.merge for row in merges))
    return sales.select(*ENRICHED_COLUMNS).unionByName(merged.select(*ENRICHED_COLUMNS))


# ---------------------------------------------------------------- feed ingestion


def mark_matches(classified: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Classified lines with ``matched``: accepted and both masters known."""
    cust = customers.select("customer_id").distinct().withColumn("_c", F.lit(True))
    prod = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    marked = classified.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    return marked.withColumn(
        "matched", (F.col("outcome") == ACCEPTED) & F.col("_c").isNotNull()
        & F.col("_p").isNotNull()).drop("_c", "_p")


def feed_outcomes(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every feed line with its outcome, and for accepted lines whether both
    masters match (the line is then enriched)."""
    return mark_matches(classify_feed_lines(lines), customers, products)


def reconcile_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per-file line counts from lines marked by :func:`feed_outcomes`."""
    outcome = F.col("outcome")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    accepted = outcome == ACCEPTED
    return outcomes.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("total_lines"),
        count_if(outcome == BLANK).alias("blank_lines"),
        *[count_if(outcome == reason).alias(reason) for reason in REJECT_REASONS],
        count_if(accepted).alias("accepted_lines"),
        count_if(accepted & F.col("matched")).alias("enriched_lines"),
        count_if(accepted & ~F.col("matched")).alias("unmatched_lines"))


def feed_reconciliation(lines: DataFrame, customers: DataFrame,
                        products: DataFrame) -> DataFrame:
    """Per feed file: total lines and the lines of each outcome, so that
    total = 1 + blank + rejects + accepted and accepted = enriched + unmatched."""
    return reconcile_outcomes(feed_outcomes(lines, customers, products))


def split_outcomes(classified: DataFrame, customers: DataFrame,
                   products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(enriched rows, reject rows) of classified feed lines."""
    accepted = classified.filter(F.col("outcome") == ACCEPTED)
    rejects = (classified.filter(F.col("outcome").isin(*REJECT_REASONS))
               .select("file_name", "line_no", "line", F.col("outcome").alias("reason")))
    return enrich_transactions(accepted, customers, products), rejects


def enrich_feed_lines(lines: DataFrame, customers: DataFrame,
                      products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(enriched rows, reject rows) of a set of feed lines."""
    return split_outcomes(classify_feed_lines(lines), customers, products)


def load_fingerprint(file_names: DataFrame) -> str | None:
    """A deterministic id for a set of file names (order-independent), or None
    for an empty set. One small aggregate; only two numbers reach the driver."""
    row = file_names.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("file_name").cast("decimal(38,0)")).alias("h")).first()
    if not row or not row["n"]:
        return None
    return f"feed-{row['n']}-{abs(int(row['h'])) % (10 ** 15):015d}"


def empty_unfinished_loads(wh: Warehouse, ledger: str, outputs: tuple[str, ...]) -> None:
    """Empty the partitions of loads that were started and never finished.

    Normally there is none, or one that failed; only their ids reach the driver.
    """
    if not wh.exists(STARTED_LOADS):
        return
    started = wh.table(STARTED_LOADS).select(LOAD_ID).distinct()
    if wh.exists(ledger):
        started = started.join(wh.table(ledger).select(LOAD_ID), LOAD_ID, "left_anti")
    for row in started.collect():
        for name in outputs:
            if wh.exists(name):
                columns = T.StructType([f for f in wh.table(name).schema if f.name != LOAD_ID])
                wh.write_partition(wh.spark.createDataFrame([], columns), name, LOAD_ID, row[0])


def ingest_feed(wh: Warehouse, lines: DataFrame, customers: DataFrame,
                products: DataFrame) -> DataFrame:
    """Enrich the lines of every feed file not loaded before and append them.

    Rejects, per-file counts and enriched rows go to ``feed_rejects``,
    ``feed_reconciliation`` and ``enriched_sales`` partitions of this load; the
    ``loaded_feed_files`` ledger is appended last. Returns the enriched rows of
    this load (empty when every file was loaded before).
    """
    ledger = "loaded_feed_files"
    outputs = ("feed_rejects", "feed_reconciliation", ENRICHED_TABLE)
    empty_unfinished_loads(wh, ledger, outputs)
    if wh.exists(ledger):
        lines = lines.join(wh.table(ledger).select("file_name"), "file_name", "left_anti")
    new_files = lines.select("file_name").distinct()
    load_id = load_fingerprint(new_files)
    if load_id is None:
        return staged_enriched(wh).limit(0)
    spark = lines.sparkSession
    wh.write(spark.range(1).select(F.lit(load_id).alias(LOAD_ID)), STARTED_LOADS, mode="append")
    # The lines are classified once and kept for the three outputs below; a
    # lost cached block is recomputed from the input.
    classified = classify_feed_lines(lines).persist()
    enriched, rejects = split_outcomes(classified, customers, products)
    results = (rejects, reconcile_outcomes(mark_matches(classified, customers, products)),
               enriched.select(*ENRICHED_COLUMNS))
    try:
        run_together([partial(wh.write_partition, df, name, LOAD_ID, load_id)
                      for name, df in zip(outputs, results)])
    finally:
        classified.unpersist()
    wh.write(new_files.select("file_name", F.lit(load_id).alias(LOAD_ID)), ledger, mode="append")
    return wh.table(ENRICHED_TABLE).filter(F.col(LOAD_ID) == load_id).select(*ENRICHED_COLUMNS)


# ---------------------------------------------------------------- star builds


def star_from_tables(wh: Warehouse) -> Star:
    """The star as stored in ``wh`` (fact without its load id)."""
    tables = {name: wh.table(name) for name in STAR_TABLES}
    tables["fact_sales"] = tables["fact_sales"].select(*FACT_COLUMNS)
    return Star(**tables)


def run_checks(enriched: DataFrame, star: Star) -> dict[str, DataFrame]:
    return {
        "violations_primary_keys": check_primary_keys(enriched, star),
        "violations_foreign_keys": check_foreign_keys(star),
        "violations_columns": check_columns(enriched),
    }


def staged_rows(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a new scratch folder and read from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_star(star: Star) -> Star:
    """The same star, written to the scratch folder and read from there."""
    spark = star.fact_sales.sparkSession
    folder = scratch_path(spark, "star")
    tables = star.tables()
    run_together([partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()])
    return Star(**{name: spark.read.schema(df.schema).parquet(f"{folder}/{name}")
                   for name, df in tables.items()})


def rebuild_warehouse(wh: Warehouse, enriched: DataFrame | None = None, strict: bool = True,
                      partition_fact_by_date: bool = False,
                      with_checks: bool = True) -> DataFrame:
    """Full refresh: build the six dimensions and the fact from enriched sales,
    check them, then overwrite these seven tables (and the violation tables).

    The new star is first written to a scratch folder, so that it is computed
    once, and checked there. The violation tables are written before any of the
    seven changes; in strict mode any violation raises
    :class:`WarehouseCheckError` instead. The seven writes are separate commits,
    not one atomic swap. ``with_checks=False`` (non-strict only) skips the checks
    and their tables, for a star that only serves reports. Returns the fact rows.
    """
    if strict and not with_checks:
        raise ValueError("a strict rebuild always runs its checks")
    enriched = staged_enriched(wh) if enriched is None else enriched.select(*ENRICHED_COLUMNS)
    star = build_star(enriched)
    if with_checks:
        star = stage_star(star)
        checks = run_checks(enriched, star)
        if strict:
            counts = dict(zip(checks, run_together(
                [df.limit(1).count for df in checks.values()])))
            if any(counts.values()):
                raise WarehouseCheckError(counts)
        run_together([partial(wh.write, df, name) for name, df in checks.items()])
    parts = [LOAD_ID] + (["date_id"] if partition_fact_by_date else [])
    run_together([
        partial(wh.write, df.withColumn(LOAD_ID, F.lit("rebuild")), name, partition_by=parts)
        if name == "fact_sales" else partial(wh.write, df, name)
        for name, df in star.tables().items()])
    return wh.table("fact_sales").select(*FACT_COLUMNS)


def _null_safe_anti(new: DataFrame, existing: DataFrame) -> DataFrame:
    cond = reduce(lambda a, b: a & b,
                  [new[c].eqNullSafe(existing[c]) for c in new.columns])
    return new.join(existing, cond, "left_anti")


def incremental_star_load(wh: Warehouse, batch_enriched: DataFrame, batch_id: str) -> DataFrame:
    """Add one batch of enriched sales to an existing star.

    Dimension rows not yet present are inserted (present ones stay as they
    are), the batch's rows go to their own partitions of the fact and of
    ``enriched_sales``, from which later rebuilds start, and the batch is recorded
    in ``loaded_batches``; loading a recorded batch again changes nothing. Returns the fact rows.
    """
    ledger = "loaded_batches"
    if wh.exists(ledger) and wh.table(ledger).filter(
            F.col("batch_id") == batch_id).limit(1).count():
        return wh.table("fact_sales").select(*FACT_COLUMNS)
    batch = build_star(batch_enriched.select(*ENRICHED_COLUMNS))
    for name, df in batch.tables().items():
        if name == "fact_sales":
            continue
        existing = wh.table(name)
        fresh = _null_safe_anti(df, existing).checkpoint()
        wh.write(fresh, name, mode="append")
    load_id = f"batch-{batch_id}"
    wh.write_partition(batch.fact_sales, "fact_sales", LOAD_ID, load_id,
                       [c for c in wh.partition_columns("fact_sales") if c != LOAD_ID])
    append_enriched(wh, batch_enriched, load_id)
    wh.write(batch_enriched.sparkSession.range(1).select(F.lit(batch_id).alias("batch_id")),
             ledger, mode="append")
    return wh.table("fact_sales").select(*FACT_COLUMNS)


def full_warehouse_load(spark: SparkSession, wh: Warehouse, raw_products: DataFrame,
                        customer_master: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """End to end: clean the product master (written as delimited text), load
    staging, ingest every feed file not loaded yet, rebuild the star without
    failing on violations, and define the quarterly sales view.

    Running it twice on the same input leaves every table with the same rows.
    Returns the fact rows.
    """
    write_cleaned_master(wh, raw_products)
    load_staging_masters(wh, customer_master, raw_products)
    products = wh.table("products").select(*PRODUCT_COLUMNS)
    customers = wh.table("customers")
    ingest_feed(wh, feed_lines, customers, products)
    fact = rebuild_warehouse(wh, strict=False)
    define_store_quarterly_sales_view(spark, wh.database)
    return fact


def read_master(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A master from parquet, or from delimited text (``.csv``, bound by
    position). A raw product export without a ``line_no`` column gets one from
    its row order: files by path, rows as they stand in their file (quoted fields
    may span lines, so each file is read whole by one task)."""
    if not path.rstrip("/").lower().endswith(".csv"):
        return spark.read.parquet(path).select(*schema.fieldNames())
    if "line_no" not in schema.fieldNames():
        return read_master_csv(spark, path, schema)
    text = T.StructType([f for f in schema.fields if f.name != "line_no"])
    ensure_checkpoint_dir(spark)
    rows = read_master_csv(spark, path, text).select(
        "*", F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_at")).checkpoint()
    files = rows.groupBy("_file").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = files.select("_file", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return (rows.join(offsets, "_file").withColumn("line_no", F.col("_at") + F.col("_shift"))
            .select(*schema.fieldNames()))


def load_warehouse_from_files(spark: SparkSession, product_master: str, customer_master: str,
                              feed_folder: str, database: str, location: str) -> DataFrame:
    """The whole load from files: master paths (parquet or delimited text), a
    folder of feed files and the warehouse database (created at ``location``
    if absent). Returns the fact rows."""
    wh = Warehouse(spark, database, location)
    return full_warehouse_load(
        spark, wh, read_master(spark, product_master, RAW_PRODUCTS),
        read_master(spark, customer_master, CUSTOMERS), read_feed_files(spark, feed_folder))
