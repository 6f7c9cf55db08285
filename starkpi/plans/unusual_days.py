"""Days on which a region sold unusually much or little for the season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkpi.schema import REVENUE_SUM
from starkpi.star import Star


def _middle_two(values: Column) -> Column:
    """Sum of the middle two of sorted values (twice the middle one if their number is odd): twice the median."""
    n = F.size(values)
    at = lambda place: F.get(values, F.floor(place).cast("int"))
    return at((n - 1) / 2) + at(n / 2)


def unusual_sales_days(star: Star, days: int = 28, tolerance: int = 5) -> DataFrame:
    """Revenue of every region and day, judged by the region's other days at most ``days`` away.

    Expected is their median revenue, and the spread is the median distance from it. A day is ``high`` or
    ``low`` if it lies more than ``tolerance`` spreads away; the verdict is NULL where the spread is zero.
    Medians ignore how far outliers lie off, so one extreme day hardly moves what its neighbours expect.
    """
    daily = star.fact_sales.groupBy("region_id", "date_key").agg(F.sum("revenue").alias("revenue"))
    regions, calendar = star.dim_region.select("region_id"), star.dim_date.select("date_key", "full_date")
    every = regions.join(calendar.withColumn("day", F.unix_date("full_date")))
    every = every.join(daily, ["region_id", "date_key"], "left")
    # Whole cents keep the medians and the comparison exact.
    every = every.withColumn("cents", (F.coalesce("revenue", F.lit(0)) * 100).cast("long"))
    near = Window.partitionBy("region_id").orderBy("day")
    others = F.concat(*(F.collect_list("cents").over(near.rangeBetween(*ends)) for ends in ((-days, -1), (1, days))))
    judged = every.withColumn("others", F.array_sort(others)).withColumn("middle", _middle_two(F.col("others")))
    distances = F.array_sort(F.transform("others", lambda c: F.abs(2 * c - F.col("middle"))))
    judged = judged.withColumn("spread", _middle_two(distances)).withColumn("off", 2 * (2 * F.col("cents") - F.col("middle")))
    far = tolerance * F.col("spread")
    verdict = F.when(F.col("off") > far, "high").when(F.col("off") < -far, "low").otherwise("normal")
    return judged.select(
        "region_id",
        "full_date",
        F.coalesce("revenue", F.lit(0)).cast(REVENUE_SUM).alias("revenue"),
        (F.col("middle") / 200).alias("expected_revenue"),
        (F.col("spread") / 400).alias("spread"),
        F.when(F.col("spread") > 0, verdict).alias("verdict"),
    )


UNUSUAL_SALES_DAYS_SQL = """
WITH r AS (
  SELECT g.region_id, d.full_date, COALESCE(SUM(f.revenue), 0) AS revenue
  FROM dim_region g CROSS JOIN dim_date d LEFT JOIN fact_sales f ON f.region_id = g.region_id AND f.date_key = d.date_key GROUP BY 1, 2),
m AS (
  SELECT a.region_id, a.full_date, any_value(a.revenue) AS revenue, median(CAST(b.revenue AS DOUBLE)) AS expected, list(b.revenue) AS others
  FROM r a JOIN r b ON a.region_id = b.region_id AND a.full_date <> b.full_date AND abs(a.full_date - b.full_date) <= 28 GROUP BY 1, 2),
s AS (SELECT *, list_median(list_transform(others, lambda x: abs(x - expected))) AS spread FROM m)
SELECT region_id, full_date, CAST(revenue AS DECIMAL(22,2)) AS revenue, expected AS expected_revenue, spread,
       CASE WHEN spread = 0 THEN NULL WHEN revenue > expected + 5 * spread THEN 'high' WHEN revenue < expected - 5 * spread THEN 'low' ELSE 'normal' END AS verdict
FROM s
"""
