"""Distinct orders and products of any period, estimated from one stored summary per day.

Distinct counts of days cannot be added, but their sketches can be merged. A sketch takes at most a few
kilobytes however many orders a day has, so periods are answered without reading the sales again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkpi.star import Star

COUNTED = {"orders": "order_id", "products": "product_id"}
# 2**14 registers: a relative standard error of 0.8 %.
PRECISION = 14


def write_daily_sketches(star: Star, path: str) -> DataFrame:
    """Write ``full_date`` and a sketch of distinct orders and products for every day with sales."""
    days = star.fact_sales.join(star.dim_date.select("date_key", "full_date"), "date_key")
    sketches = (F.hll_sketch_agg(column, PRECISION).alias(name) for name, column in COUNTED.items())
    days.groupBy("full_date").agg(*sketches).write.mode("overwrite").parquet(path)
    return star.spark.read.parquet(path)


def distinct_in_periods(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (``first_day``, ``last_day`` and more) with estimates of what each holds.

    Days are merged into months once. A period then takes whole months where it can and single days at
    its ends, so long periods cost little more than short ones.
    """
    month = F.trunc("full_date", "month")
    merged = lambda name: F.hll_union_agg(name).alias(name)
    months = sketches.groupBy(month.alias("start")).agg(*map(merged, COUNTED)).withColumn("whole", F.lit(True))
    parts = months.unionByName(sketches.withColumnRenamed("full_date", "start").withColumn("whole", F.lit(False)))
    keyed = periods.select("first_day", "last_day").distinct()
    days = keyed.withColumn("full_date", F.explode(F.sequence("first_day", "last_day")))
    whole = (month >= F.col("first_day")) & (F.last_day("full_date") <= F.col("last_day"))
    needed = days.select("first_day", "last_day", F.when(whole, month).otherwise(F.col("full_date")).alias("start"), whole.alias("whole")).distinct()
    united = needed.join(parts, ["start", "whole"]).groupBy("first_day", "last_day").agg(*map(merged, COUNTED))
    estimates = {f"approx_{name}": F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).cast("long") for name in COUNTED}
    return periods.join(united, ["first_day", "last_day"], "left").withColumns(estimates).drop(*COUNTED)


def distinct_counts_any_period(star: Star, path: str) -> DataFrame:
    """Estimated distinct orders and products for every run of calendar months."""
    sketches = write_daily_sketches(star, path)
    starts = star.dim_date.select("month_start").distinct()
    ends = starts.select(F.col("month_start").alias("to_month"))
    periods = starts.withColumnRenamed("month_start", "from_month").join(ends, F.col("from_month") <= F.col("to_month"))
    periods = periods.withColumns({"first_day": F.col("from_month"), "last_day": F.last_day("to_month")})
    return distinct_in_periods(sketches, periods).select("from_month", "to_month", "approx_orders", "approx_products")
