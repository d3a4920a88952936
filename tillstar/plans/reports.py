"""OLAP reports over the star.

The first ten reports compute what the warehouse's classic report set
computes, as written (not as their titles suggest): the top-k cells are k rows
in total, "volatility" is a year-over-year change, the period comparison sets
one year against all later years, and outliers are single sales above a
multiple of their product's same-day mean. The further reports compute what
those titles ask for.

Grouping is by name where a report groups by name, so products sharing a
name merge. Joins to dimensions are inner joins: a NULL store id drops out of
store reports but still counts in product reports. Reports keyed by store or
supplier id show the smallest non-NULL name of that id, in case a dimension
carries two names for one id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import day_type, quarter_index, season
from tillstar.functions.measures import exceeds_mean, mean_as_double, money_sum
from tillstar.operators.aggregates import (conditional_sums, previous_period, rollup_by,
                                           sum_by, top_k, top_k_per_group)
from tillstar.operators.baskets import product_pair_counts
from tillstar.operators.star import Star
from tillstar.schemas import MONEY_SUM


def _product_cells(star: Star, year: int) -> DataFrame:
    """Revenue per (product name, month, day type) of one year."""
    days = star.dim_date.filter(F.col("year") == year).select(
        "date_id", "month", day_type(F.col("day_of_week")).alias("day_type"))
    rows = (star.fact.join(star.dim_product.select("product_id", "product_name"), "product_id")
            .join(days, "date_id"))
    return sum_by(rows, ["product_name", "month", "day_type"], alias="total_revenue")


def top_products_by_day_type(star: Star, year: int = 2019, k: int = 5) -> DataFrame:
    """The k highest-revenue (product, month, day type) cells of one year."""
    cells = _product_cells(star, year)
    return top_k(cells, "total_revenue", k, ["product_name", "month", "day_type"]).select(
        "product_name", "month", "day_type", "total_revenue")


def top_products_per_month_day_type(star: Star, year: int = 2019, k: int = 5) -> DataFrame:
    """The top k product names by revenue within each month and day type."""
    cells = _product_cells(star, year)
    return top_k_per_group(cells, ["month", "day_type"], "total_revenue", k,
                           ["product_name"]).select(
        "month", "day_type", "rank", "product_name", "total_revenue")


def store_quarterly_growth(star: Star, year: int = 2019) -> DataFrame:
    """Revenue per store and quarter of one year with the previous quarter that
    has rows and the percentage growth (0 for a store's first quarter)."""
    days = star.dim_date.filter(F.col("year") == year).select("date_id", "quarter")
    rows = star.fact.join(days, "date_id").join(star.dim_store, "store_id")
    totals = rows.groupBy("store_id", "quarter").agg(
        F.min("store_name").alias("store_name"),
        money_sum(F.col("total_sale")).alias("total_revenue"))
    return previous_period(totals, ["store_id"], ["quarter"], "total_revenue",
                           "previous_quarter_revenue", "growth_rate").select(
        "store_id", "store_name", "quarter", "total_revenue", "previous_quarter_revenue",
        "growth_rate")


def _store_supplier_product_rows(star: Star) -> DataFrame:
    return (star.fact.join(star.dim_store, "store_id")
            .join(star.dim_product.select("product_id", "product_name"), "product_id")
            .join(star.dim_supplier, "supplier_id"))


def supplier_contribution(star: Star) -> DataFrame:
    """Revenue per store, supplier and product name over all years."""
    return sum_by(_store_supplier_product_rows(star),
                  ["store_name", "supplier_name", "product_name"])


def supplier_contribution_share(star: Star) -> DataFrame:
    """Supplier contribution with each row's share of its store's revenue, in %."""
    contrib = supplier_contribution(star)
    totals = contrib.groupBy(F.col("store_name").alias("_store")).agg(
        F.sum("total_sales").alias("_store_total"))
    joined = contrib.join(totals, contrib["store_name"].eqNullSafe(totals["_store"]))
    share = F.try_divide(F.col("total_sales").cast("double"),
                         F.col("_store_total").cast("double")) * 100.0
    return joined.select("store_name", "supplier_name", "product_name", "total_sales",
                         share.alias("share_pct"))


def seasonal_product_sales(star: Star) -> DataFrame:
    """Revenue per product name and season, all years pooled."""
    rows = (star.fact.join(star.dim_product.select("product_id", "product_name"), "product_id")
            .join(star.dim_date.select("date_id", "month"), "date_id"))
    return sum_by(rows, ["product_name", season(F.col("month")).alias("season")])


def _store_supplier_period_totals(star: Star, period: list[str]) -> DataFrame:
    rows = (star.fact.join(star.dim_store, "store_id")
            .join(star.dim_supplier, "supplier_id")
            .join(star.dim_date.select("date_id", *period), "date_id"))
    return rows.groupBy("store_id", "supplier_id", *period).agg(
        F.min("store_name").alias("store_name"), F.min("supplier_name").alias("supplier_name"),
        money_sum(F.col("total_sale")).alias("total_sales"))


def revenue_volatility(star: Star) -> DataFrame:
    """Revenue per store, supplier and year with the previous year that has rows
    and the percentage change (the previous column keeps its historic name)."""
    totals = _store_supplier_period_totals(star, ["year"])
    return previous_period(totals, ["store_id", "supplier_id"], ["year"], "total_sales",
                           "previous_month_sales", "revenue_volatility").select(
        "store_id", "store_name", "supplier_id", "supplier_name", "year", "total_sales",
        "previous_month_sales", "revenue_volatility")


def supplier_monthly_volatility(star: Star) -> DataFrame:
    """Month-to-month revenue change per store and supplier, across years."""
    totals = _store_supplier_period_totals(star, ["year", "month"])
    return previous_period(totals, ["store_id", "supplier_id"], ["year", "month"],
                           "total_sales", "previous_sales", "change_pct").select(
        "store_id", "store_name", "supplier_id", "supplier_name", "year", "month",
        "total_sales", "previous_sales", "change_pct")


def product_affinity(star: Star, k: int = 5) -> DataFrame:
    """The k product-name pairs with the most line pairs on the same order.

    Pairs are counted by product id first (see
    :func:`tillstar.operators.baskets.product_pair_counts`) and only then
    named, so the name join runs over distinct id pairs, not line pairs.
    """
    pairs = product_pair_counts(star.fact)
    names = star.dim_product.select("product_id", "product_name")
    named = (pairs.join(names.withColumnRenamed("product_id", "product_id1")
                        .withColumnRenamed("product_name", "product1"), "product_id1")
             .join(names.withColumnRenamed("product_id", "product_id2")
                   .withColumnRenamed("product_name", "product2"), "product_id2"))
    freq = named.groupBy("product1", "product2").agg(
        F.sum("line_pairs").cast("long").alias("frequency"))
    return top_k(freq, "frequency", k, ["product1", "product2"])


def revenue_rollup(star: Star) -> DataFrame:
    """Revenue by store, supplier and product name with subtotals and a grand
    total; ``grouping_level`` counts the rolled-up names (0 to 3)."""
    return rollup_by(_store_supplier_product_rows(star),
                     ["store_name", "supplier_name", "product_name"])


def yearly_revenue_rollup(star: Star) -> DataFrame:
    """Rollup by year, store, supplier and product name (levels 0 to 4)."""
    rows = _store_supplier_product_rows(star).join(
        star.dim_date.select("date_id", "year"), "date_id")
    return rollup_by(rows, ["year", "store_name", "supplier_name", "product_name"])


def _period_sums(rows: DataFrame, first, second) -> DataFrame:
    return conditional_sums(rows, ["product_name"], {"h1": first, "h2": second},
                            {"total_sales": "total_sale", "quantity": "quantity"}).select(
        "product_name", "h1_total_sales", "h1_quantity", "h2_total_sales", "h2_quantity",
        F.col("total_total_sales").alias("total_sales"), "total_quantity")


def product_period_comparison(star: Star, year: int = 2019) -> DataFrame:
    """Revenue and quantity per product name in ``year``, in later years and
    over all years (earlier years included in the totals only)."""
    rows = (star.fact.join(star.dim_product.select("product_id", "product_name"), "product_id")
            .join(star.dim_date.select("date_id", "year"), "date_id"))
    return _period_sums(rows, F.col("year") == year, F.col("year") > year)


def product_half_year_comparison(star: Star, year: int = 2019) -> DataFrame:
    """Revenue and quantity per product name in the two halves of one year."""
    rows = (star.fact.join(star.dim_product.select("product_id", "product_name"), "product_id")
            .join(star.dim_date.filter(F.col("year") == year).select("date_id", "month"),
                  "date_id"))
    return _period_sums(rows, F.col("month") <= 6, F.col("month") >= 7)


def label_sale_outliers(fact: DataFrame, factor=2) -> DataFrame:
    """Label fact rows against the mean sale of their product id and day.

    The per-(product, day) sums and counts are aggregated (partially, before
    the shuffle) and joined back, so no product-day group is ever gathered
    into one task. Extra fact columns are kept.
    """
    stats = fact.groupBy("product_id", "date_id").agg(
        F.sum("total_sale").alias("_sum"), F.count("total_sale").alias("_n"))
    rows = fact.join(stats, ["product_id", "date_id"])
    outlier = exceeds_mean(F.col("total_sale"), F.col("_sum"), F.col("_n"), factor)
    return (rows.withColumn("avg_sales", mean_as_double(F.col("_sum"), F.col("_n")))
            .withColumn("sale_status", F.when(outlier, "Outlier").otherwise("Normal"))
            .drop("_sum", "_n"))


def sale_outliers(star: Star, factor=2) -> DataFrame:
    """Every sale labelled ``Outlier`` when it is strictly above ``factor``
    times the mean sale of its product id on its day, else ``Normal``."""
    return label_sale_outliers(star.fact, factor).select(
        "product_id", "order_id", "total_sale", "avg_sales", "sale_status")


def product_daily_spikes(star: Star, factor=2) -> DataFrame:
    """Days on which a product's revenue is strictly above ``factor`` times its
    mean daily revenue over the days it sold."""
    daily = star.fact.groupBy("product_id", "date_id").agg(
        F.sum("total_sale").cast(MONEY_SUM).alias("daily_sales"))
    per_product = Window.partitionBy("product_id")
    days_sum = F.sum("daily_sales").over(per_product)
    days_n = F.count("daily_sales").over(per_product)
    dated = daily.join(star.dim_date.select("date_id", "full_date"), "date_id")
    return (dated.withColumn("_sum", days_sum).withColumn("_n", days_n)
            .select("product_id", "date_id", "full_date", "daily_sales",
                    mean_as_double(F.col("_sum"), F.col("_n")).alias("avg_daily_sales"),
                    F.when(exceeds_mean(F.col("daily_sales"), F.col("_sum"), F.col("_n"),
                                        factor), "Spike").otherwise("Normal")
                    .alias("day_status")))


def store_quarterly_sales(star: Star) -> DataFrame:
    """Revenue per store name, year and quarter."""
    rows = (star.fact.join(star.dim_store, "store_id")
            .join(star.dim_date.select("date_id", "year", "quarter"), "date_id"))
    return sum_by(rows, ["store_name", "year", "quarter"])


STORE_QUARTERLY_SALES_VIEW = """
CREATE OR REPLACE VIEW {database}.store_quarterly_sales AS
WITH store_days AS (
  SELECT store_id, date_id, SUM(total_sale) AS day_sales
  FROM {database}.fact_sales
  WHERE store_id IS NOT NULL
  GROUP BY ALL
)
SELECT store_name, year, quarter, CAST(SUM(day_sales) AS DECIMAL(20, 2)) AS total_sales
FROM store_days
INNER JOIN {database}.dim_store USING (store_id)
INNER JOIN {database}.dim_date USING (date_id)
GROUP BY ALL
"""


def define_store_quarterly_sales_view(spark: SparkSession, database: str) -> DataFrame:
    """Create or replace the catalog view over the star tables of ``database``.
    The view reads the tables when queried, so it follows every rebuild."""
    spark.sql(STORE_QUARTERLY_SALES_VIEW.format(database=f"`{database}`"))
    return spark.table(f"`{database}`.store_quarterly_sales")


def store_revenue_forecast(star: Star) -> DataFrame:
    """Next-quarter revenue per store from a least-squares line through its
    quarterly revenue (quarters with sales only, equally weighted)."""
    days = star.dim_date.select("date_id", quarter_index(F.col("year"), F.col("quarter"))
                                .alias("t"))
    points = (star.fact.filter(F.col("store_id").isNotNull()).join(days, "date_id")
              .groupBy("store_id", "t").agg(F.sum("total_sale").cast("double").alias("r")))
    fit = points.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("quarters"), F.max("t").alias("last_quarter"),
        F.regr_slope("r", "t").alias("slope"), F.regr_intercept("r", "t").alias("_a"))
    return (fit.filter(F.col("quarters") >= 2)
            .select("store_id", F.col("quarters").cast("long"),
                    F.col("last_quarter").cast("int"), F.col("slope").cast("double"),
                    (F.col("_a") + F.col("slope") * (F.col("last_quarter") + 1))
                    .cast("double").alias("forecast")))
