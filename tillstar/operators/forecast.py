"""Demand forecasts from sales history.

Daily demand per product and store is a recent level (mean units per day over
the last ``history_days``) scaled by two multiplicative profiles of the
product, both estimated over the whole history as "mean units on such a day /
mean units per day": one per weekday, and one per calendar month, applied as
the ratio of the target month to the mean over the days the level was measured
on. Days without sales count as zero-demand days. Returns can outweigh sales in
the history; a forecast is never below zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _profile(units: DataFrame, calendar: DataFrame, key: str, total_days: int) -> DataFrame:
    """(product_id, key, factor): mean units on days of each ``key`` value
    relative to the product's mean units per day."""
    days_per_key = calendar.groupBy(key).agg(F.count(F.lit(1)).alias("_days"))
    per_key = units.groupBy("product_id", key).agg(F.sum("units").alias("_u"))
    per_product = units.groupBy("product_id").agg(F.sum("units").alias("_total"))
    return (per_key.join(days_per_key, key).join(per_product, "product_id")
            .select("product_id", key,
                    F.when(F.col("_total") > 0,
                           (F.col("_u") / F.col("_days"))
                           / (F.col("_total") / F.lit(float(total_days))))
                    .alias("factor")))


def product_demand_forecast(fact: DataFrame, dim_date: DataFrame, horizon_days: int = 28,
                            history_days: int = 91) -> DataFrame:
    """Forecast units per product, store and day for the ``horizon_days``
    after the last sale date: level x weekday factor x month ratio."""
    dated = fact.join(dim_date.select("date_id", "full_date"), "date_id")
    bounds = dated.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi")).first()
    if bounds is None or bounds["hi"] is None:
        return fact.sparkSession.createDataFrame(
            [], "product_id long, store_id long, forecast_date date, forecast_units double")
    lo, hi = bounds["lo"], bounds["hi"]
    spark = fact.sparkSession
    total_days = (hi - lo).days + 1
    calendar = (spark.range(total_days)
                .select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("full_date"))
                .select("full_date", F.dayofweek("full_date").alias("weekday"),
                        F.month("full_date").alias("month")))
    units = (dated.groupBy("product_id", "store_id", "full_date")
             .agg(F.sum("quantity").cast("double").alias("units"))
             .withColumn("weekday", F.dayofweek("full_date"))
             .withColumn("month", F.month("full_date")))
    window_start = hi - dt.timedelta(days=history_days - 1)
    recent = F.col("full_date") >= F.lit(window_start)
    levels = units.groupBy("product_id", "store_id").agg(
        (F.sum(F.when(recent, F.col("units")).otherwise(0.0)) / float(history_days)).alias("level"))
    weekday = _profile(units, calendar, "weekday", total_days)
    month = _profile(units, calendar, "month", total_days)
    recent_days = calendar.filter(recent).groupBy("month").agg(F.count(F.lit(1)).alias("_n"))
    base = (month.join(recent_days, "month").groupBy("product_id")
            .agg((F.sum(F.col("factor") * F.col("_n"))
                  / float(min(history_days, total_days))).alias("_base")))
    first_day = hi + dt.timedelta(days=1)
    last_day = hi + dt.timedelta(days=horizon_days)
    horizon = (levels.join(base, "product_id", "left")
               .withColumn("forecast_date",
                           F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
               .withColumn("weekday", F.dayofweek("forecast_date"))
               .withColumn("month", F.month("forecast_date")))
    per_day = (horizon
               .join(weekday.withColumnRenamed("factor", "_wf"), ["product_id", "weekday"], "left")
               .join(month.withColumnRenamed("factor", "_mf"), ["product_id", "month"], "left"))
    ratio = F.when(F.col("_base") > 0, F.coalesce(F.col("_mf"), F.lit(0.0)) / F.col("_base")) \
        .otherwise(F.lit(1.0))
    forecast = F.greatest(F.lit(0.0), F.col("level") * F.coalesce(F.col("_wf"), F.lit(0.0)) * ratio)
    return per_day.select("product_id", "store_id", "forecast_date",
                          forecast.alias("forecast_units"))
