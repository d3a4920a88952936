"""One callable per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder of parquet input tables (``product_master``,
``customer_master``, ``product_changes``, ``txn_feed``, ``feed_lines``,
``feed_files``).

Loading jobs (staging, enrichment, feed ingest, rebuilds) write to a new
warehouse under the session's checkpoint folder on every call and return what
they wrote. Reports, checks and the dimension and fact jobs read one star that
is built per session and input folder (:func:`built_warehouse`), the way
reports run against a warehouse rather than against raw inputs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.calendar import ntz_literal
from tillstar.operators import (baskets, checks, cleanse, components, enrich, parse,
                                profiles, sketches, star, versions)
from tillstar.operators.forecast import product_demand_forecast
from tillstar.operators.segments import customer_cohort_retention, customer_rfm_segments
from tillstar.plans import expiry, history, keyed, publishing, reports, upkeep, warehouse
from tillstar.schemas import PRODUCT_COLUMNS, PRODUCTS, TRANSACTION_COLUMNS
from tillstar.session import scratch_path
from tillstar.sources.catalog import Warehouse
from tillstar.sources.delimited import read_master_csv, write_master_csv
from tillstar.sources.feed_files import read_feed_files, write_feed_file
from tillstar.sources.tables import INPUT_COLUMNS, Sources

DEFAULT_CUTOFF = dt.datetime(2020, 1, 1)
DEFAULT_AS_OF = dt.datetime(2020, 1, 1)
RELEASE_TIMES = (dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1))


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A fresh warehouse database under the session's checkpoint folder."""
    name = f"tillstar_{label}_{uuid.uuid4().hex[:10]}"
    return Warehouse(spark, name, scratch_path(spark, name))


def cleaned_products(src: Sources) -> DataFrame:
    return cleanse.clean_product_master(src.product_master)


def enriched_sales(src: Sources) -> DataFrame:
    return enrich.enrich_transactions(src.txn_feed, src.customer_master, cleaned_products(src))


def star_of(src: Sources) -> star.Star:
    """The star a non-strict rebuild makes from the enriched feed, lazily."""
    return star.build_star(enriched_sales(src))


_BUILT_STARS: dict[tuple, Warehouse] = {}


def _input_stamp(spark: SparkSession, data_dir: str) -> tuple:
    """Sizes and times of the input tables' files, on any storage Spark reads."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    stamps = []
    for name in sorted(INPUT_COLUMNS):
        path = path_of(f"{data_dir.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(hadoop)
        if not files.exists(path):
            stamps.append(None)
            continue
        listed = files.listStatus(path)
        stamps.append(tuple((f.getPath().getName(), f.getLen(), f.getModificationTime())
                            for f in listed))
    return tuple(stamps)


def built_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A warehouse holding the star of a non-strict rebuild over ``data_dir``.

    It is built once per session and input folder and reused by every report,
    check and dimension job, until one of the input files changes.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), _input_stamp(spark, data_dir))
    wh = _BUILT_STARS.get(key)
    if wh is None or not wh.exists("fact_sales"):
        wh = new_warehouse(spark, "reports")
        warehouse.append_enriched(wh, enriched_sales(Sources(spark, data_dir)), "txn_feed")
        warehouse.rebuild_warehouse(wh, strict=False, with_checks=False)
        _BUILT_STARS[key] = wh
    return wh


def built_star(spark: SparkSession, data_dir: str) -> star.Star:
    """The stored star of a non-strict rebuild over ``data_dir``.

    Reports read the written star tables, as they do in a warehouse: each
    dimension is then a small file set whose size Catalyst knows, so it is
    broadcast by size instead of shuffling the fact.
    """
    return warehouse.star_from_tables(built_warehouse(spark, data_dir))


# ---------------------------------------------------------------- cleaning and staging


def clean_product_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    wh = new_warehouse(spark, "clean")
    return warehouse.write_cleaned_master(wh, src.product_master, with_crosswalk=False)


def load_staging_masters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    wh = new_warehouse(spark, "staging")
    return warehouse.load_staging_masters(wh, src.customer_master, src.product_master)


def master_csv_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    path = scratch_path(spark, "products_csv")
    write_master_csv(cleaned_products(src), path, files=4)
    return read_master_csv(spark, path, PRODUCTS)


def supplier_id_crosswalk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    wh = new_warehouse(spark, "crosswalk")
    warehouse.write_cleaned_master(wh, src.product_master)
    return wh.table("supplier_id_crosswalk")


def product_name_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.product_name_collisions(Sources(spark, data_dir).product_master)


def supplier_entity_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return components.supplier_entity_components(Sources(spark, data_dir).product_master)


# ---------------------------------------------------------------- feed parsing and enrichment


def parse_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_transactions(Sources(spark, data_dir).feed_lines)


def reject_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.reject_transactions(Sources(spark, data_dir).feed_lines)


def merge_feed_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales of all feed files in one file, in time order, read back with its line numbers."""
    path = scratch_path(spark, "merged_feed")
    write_feed_file(parse.parse_transactions(Sources(spark, data_dir).feed_lines), path)
    return parse.parse_transactions(read_feed_files(spark, path)).select("line_no", *TRANSACTION_COLUMNS)


def enrich_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    wh = new_warehouse(spark, "enrich")
    warehouse.append_enriched(wh, enriched_sales(src), load_id="txn_feed")
    return warehouse.staged_enriched(wh)


def unmatched_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return enrich.unmatched_transactions(src.txn_feed, src.customer_master, src.product_master)


def enrich_feed_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    wh = new_warehouse(spark, "feed")
    return warehouse.ingest_feed(wh, src.feed_lines, src.customer_master,
                                 cleaned_products(src))


def recover_rejected_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return upkeep.recover_rejected_lines(new_warehouse(spark, "repaired"), src.feed_lines,
                                         src.customer_master, cleaned_products(src))


def feed_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return warehouse.feed_reconciliation(src.feed_lines, src.customer_master,
                                         cleaned_products(src))


def late_arrival_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.late_arrival_profile(Sources(spark, data_dir).txn_feed)


def feed_file_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return profiles.feed_file_latency(src.feed_files, src.feed_lines)


def customer_gender_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.customer_gender_codes(Sources(spark, data_dir).customer_master)


def duplicate_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.duplicate_orders(
        warehouse.staged_enriched(built_warehouse(spark, data_dir)))


# ---------------------------------------------------------------- product versions


def product_price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return versions.product_price_history(src.product_master, src.product_changes)


def product_master_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return versions.product_master_as_of(src.product_master, src.product_changes,
                                         DEFAULT_AS_OF)


def asof_enrich_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    product_versions = versions.product_versions(src.product_master, src.product_changes)
    return versions.asof_enrich_transactions(src.txn_feed, src.customer_master,
                                             product_versions)


def product_price_change_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return versions.product_price_change_impact(src.txn_feed, src.customer_master,
                                                src.product_master, src.product_changes)


# ---------------------------------------------------------------- the star


def rebuild_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    wh = new_warehouse(spark, "star")
    warehouse.append_enriched(wh, enriched_sales(src), load_id="txn_feed")
    return warehouse.rebuild_warehouse(wh, strict=False)


def _star_table_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return built_star(spark, data_dir).tables()[name]
    job.__name__ = f"{name}_job"
    job.__doc__ = (f"The {name} table, as written by a non-strict rebuild of the star "
                   "from the enriched feed.")
    return job


dim_product_job = _star_table_job("dim_product")
dim_customer_job = _star_table_job("dim_customer")
dim_store_job = _star_table_job("dim_store")
dim_supplier_job = _star_table_job("dim_supplier")
dim_date_job = _star_table_job("dim_date")
dim_order_job = _star_table_job("dim_order")
fact_sales_job = _star_table_job("fact_sales")


def incremental_star_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    wh = new_warehouse(spark, "incremental")
    feed = src.txn_feed
    cutoff = ntz_literal(DEFAULT_CUTOFF)
    customers, products = src.customer_master, cleaned_products(src)
    before = enrich.enrich_transactions(feed.filter(F.col("received_at") < cutoff),
                                        customers, products)
    after = enrich.enrich_transactions(feed.filter(F.col("received_at") >= cutoff),
                                       customers, products)
    warehouse.append_enriched(wh, before, load_id="before-cutoff")
    warehouse.rebuild_warehouse(wh, strict=False)
    batch_id = f"received-from-{DEFAULT_CUTOFF:%Y%m%dT%H%M%S}"
    warehouse.incremental_star_load(wh, after, batch_id)
    # Loading the same batch again is recognised from the ledger and is a no-op.
    return warehouse.incremental_star_load(wh, after, batch_id)


def full_warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    wh = new_warehouse(spark, "full")
    return warehouse.full_warehouse_load(spark, wh, src.product_master, src.customer_master,
                                         src.feed_lines)


def check_primary_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = built_warehouse(spark, data_dir)
    return checks.check_primary_keys(warehouse.staged_enriched(wh),
                                     warehouse.star_from_tables(wh))


def check_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column faults of the enriched feed, judged before any amount is narrowed."""
    src = Sources(spark, data_dir)
    return checks.check_columns(enrich.enrich_transactions(
        src.txn_feed, src.customer_master, cleaned_products(src), exact=True))


def rebuild_versioned_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return history.rebuild_versioned_warehouse(
        new_warehouse(spark, "versioned"), src.txn_feed, src.customer_master, src.product_master,
        src.product_changes)


def rebuild_keyed_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return keyed.rebuild_keyed_warehouse(new_warehouse(spark, "keyed"), src.txn_feed,
                                         src.customer_master, cleaned_products(src))


def expire_customer_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers after the names of those without a sale since the cutoff are gone."""
    src = Sources(spark, data_dir)
    wh = new_warehouse(spark, "expiry")
    warehouse.load_staging_masters(wh, src.customer_master, src.product_master)
    warehouse.append_enriched(wh, enriched_sales(src), "txn_feed")
    # Checks would leave a staged copy of the names beside the warehouse.
    warehouse.rebuild_warehouse(wh, strict=False, with_checks=False)
    return expiry.expire_customer_data(wh, DEFAULT_CUTOFF)


def recover_unmatched_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return history.recover_unmatched_sales(
        new_warehouse(spark, "recovered"), src.txn_feed, src.customer_master, src.product_master,
        src.product_changes)


def publish_warehouse_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star as known at two times and count what the second changed."""
    src = Sources(spark, data_dir)
    wh = new_warehouse(spark, "releases")
    published = []
    for at in RELEASE_TIMES:
        products = versions.product_master_as_of(src.product_master, src.product_changes, at)
        received = src.txn_feed.filter(F.col("received_at") <= ntz_literal(at))
        published.append(publishing.publish_release(wh, star.build_star(enrich.enrich_transactions(
            received, src.customer_master, products.select(*PRODUCT_COLUMNS)))))
    return publishing.release_changes(*(publishing.released_star(wh, number) for number in published))


# ---------------------------------------------------------------- reports


def publish_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.publish_reports(built_star(spark, data_dir), scratch_path(spark, "reports"))


def _report_job(report, **params):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(built_star(spark, data_dir), **params)
    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = report.__doc__
    return job


top_products_by_day_type_job = _report_job(reports.top_products_by_day_type)
top_products_per_month_day_type_job = _report_job(reports.top_products_per_month_day_type)
store_quarterly_growth_job = _report_job(reports.store_quarterly_growth)
supplier_contribution_job = _report_job(reports.supplier_contribution)
supplier_contribution_share_job = _report_job(reports.supplier_contribution_share)
seasonal_product_sales_job = _report_job(reports.seasonal_product_sales)
revenue_volatility_job = _report_job(reports.revenue_volatility)
supplier_monthly_volatility_job = _report_job(reports.supplier_monthly_volatility)
product_affinity_job = _report_job(reports.product_affinity)
revenue_rollup_job = _report_job(reports.revenue_rollup)
yearly_revenue_rollup_job = _report_job(reports.yearly_revenue_rollup)
product_period_comparison_job = _report_job(reports.product_period_comparison)
product_half_year_comparison_job = _report_job(reports.product_half_year_comparison)
sale_outliers_job = _report_job(reports.sale_outliers)
product_daily_spikes_job = _report_job(reports.product_daily_spikes)
store_revenue_forecast_job = _report_job(reports.store_revenue_forecast)


def store_quarterly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the catalog view over the stored star and return its rows."""
    return reports.define_store_quarterly_sales_view(
        spark, built_warehouse(spark, data_dir).database)


# ---------------------------------------------------------------- baskets and sketches


def product_pair_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_pair_counts(built_star(spark, data_dir).fact)


def basket_association_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_association_rules(built_star(spark, data_dir).fact)


def frequent_basket_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_basket_itemsets(built_star(spark, data_dir).fact)


def approx_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_products(built_star(spark, data_dir).fact)


def approx_distinct_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = built_star(spark, data_dir)
    return sketches.approx_distinct_customers(s.fact, s.dim_date)


def sale_amount_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.sale_amount_quantiles(built_star(spark, data_dir).fact)


def product_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = built_star(spark, data_dir)
    return product_demand_forecast(s.fact, s.dim_date)


def customer_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = built_star(spark, data_dir)
    return customer_cohort_retention(s.fact, s.dim_date)


def customer_product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.publish_recommendations(new_warehouse(spark, "recommendations"),
                                              built_star(spark, data_dir))


def customer_rfm_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = built_star(spark, data_dir)
    return customer_rfm_segments(s.fact, s.dim_date)
