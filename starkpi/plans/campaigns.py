"""Where and when to promote: regions that fall short in a quarter, and each category's weakest weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkpi.schema import REVENUE_SUM
from starkpi.star import Star

CAMPAIGN_DAYS = 28
LAST_START = 365 - CAMPAIGN_DAYS + 1


def _product_categories(products: DataFrame) -> DataFrame:
    """The distinct categories of each product, in lower case and without outer white space."""
    category = F.lower(F.regexp_replace("category", r"^\s+|\s+$", ""))
    return products.where("product_id IS NOT NULL AND category IS NOT NULL").select("product_id", category.alias("category")).distinct()


def regional_promotion_targets(star: Star, quarter: str = "Q3", least: float = 0.01) -> DataFrame:
    """Categories to promote in the regions that sell less in ``quarter`` than the season explains.

    A region is expected to make the same share of its revenue in the quarter as all regions together,
    category by category. Regions whose shortfalls add up to ``least`` or more are listed with the
    categories that fall short, the greatest shortfall first.
    """
    quarters = star.dim_date.select("date_key", (F.col("quarter_label") == quarter).alias("in_quarter"))
    lines = star.fact_sales.where("revenue IS NOT NULL").join(quarters, "date_key")
    lines = lines.join(star.dim_region.select("region_id", "region_name"), "region_id")
    of_quarter = F.coalesce(F.sum(F.when(F.col("in_quarter"), F.col("revenue"))), F.lit(0)).cast(REVENUE_SUM)
    cells = (
        lines.join(_product_categories(star.dim_product), "product_id")
        .groupBy("region_id", "region_name", "category")
        .agg(of_quarter.alias("quarter_revenue"), F.sum("revenue").alias("revenue"))
    )
    everywhere = lambda name: F.sum(name).over(Window.partitionBy("category")).cast("double")
    expected = F.col("revenue").cast("double") * everywhere("quarter_revenue") / F.nullif(everywhere("revenue"), F.lit(0.0))
    region = Window.partitionBy("region_id")
    return (
        cells.withColumn("expected_revenue", expected)
        .where("expected_revenue IS NOT NULL")
        .withColumn("shortfall", F.col("expected_revenue") - F.col("quarter_revenue").cast("double"))
        .withColumn("region_shortfall", F.sum("shortfall").over(region))
        .where((F.col("region_shortfall") >= least) & (F.col("shortfall") >= least))
        .withColumn("priority", F.dense_rank().over(region.orderBy(F.desc("shortfall"))))
        .select("region_id", "region_name", "category", "quarter_revenue", "expected_revenue", "shortfall", "priority")
    )


def _starts(day: Column) -> Column:
    """Every first day of a campaign that includes ``day``; none for the last day of a leap year."""
    first, last = F.greatest(day - CAMPAIGN_DAYS + 1, F.lit(1)), F.least(day, F.lit(LAST_START))
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def category_campaign_timing(star: Star) -> DataFrame:
    """For each category, next year's campaign on the 28 days of the year that usually sell least.

    Lines are summed per category and day first; only these sums, whose number the calendar bounds,
    are added up for every possible start.
    """
    days = star.dim_date.select("date_key", "year", F.dayofyear("full_date").alias("day"))
    daily = (
        star.fact_sales.join(days, "date_key")
        .join(_product_categories(star.dim_product), "product_id")
        .groupBy("category", "year", "day")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_SUM).alias("revenue"))
    )
    years = star.dim_date.groupBy("year").agg(F.count("*").alias("days"))
    calendar = years.agg(F.max("year").alias("last_year"), F.count("*").alias("years"), F.sum("days").alias("all_days"))

    # Each category's sales by year, and a row without sales for every start.
    by_year = daily.groupBy("category", "year").agg(F.sum("revenue").alias("year_revenue"))
    sold = daily.select("category", "year", F.explode(_starts(F.col("day"))).alias("start"), "revenue")
    unsold = by_year.select("category", "year", F.explode(F.sequence(F.lit(1), F.lit(LAST_START))).alias("start"), F.lit(0).cast(REVENUE_SUM).alias("revenue"))
    spans = sold.unionByName(unsold).groupBy("category", "year", "start").agg(F.sum("revenue").alias("revenue"))
    below = F.col("revenue") * F.col("days") < F.col("year_revenue") * CAMPAIGN_DAYS
    slumps = (
        spans.join(by_year, ["category", "year"])
        .join(years, "year")
        .groupBy("category", "start")
        .agg(F.sum("revenue").alias("slump"), F.count_if(below).cast("int").alias("slump_years"), F.sum("year_revenue").alias("total"))
        .groupBy("category")
        .agg(F.min(F.struct("slump", "start", "slump_years", "total")).alias("best"))
        .select("category", "best.*")
    )
    usual = CAMPAIGN_DAYS * F.col("years") * F.col("total").cast("double") / F.col("all_days")
    return slumps.join(F.broadcast(calendar)).select(
        "category",
        F.date_add(F.make_date(F.col("last_year") + 1, F.lit(1), F.lit(1)), F.col("start") - 1).alias("campaign_start"),
        F.col("slump").cast(REVENUE_SUM).alias("slump_revenue"),
        F.when(usual != 0, 100 * (1 - F.col("slump").cast("double") / usual)).alias("slump_pct"),
        "slump_years",
    )


_CATEGORIES_SQL = r"""SELECT DISTINCT product_id, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category
  FROM dim_product WHERE category IS NOT NULL"""

REGIONAL_PROMOTION_TARGETS_SQL = f"""
WITH p AS ({_CATEGORIES_SQL}),
c AS (
  SELECT region_id, region_name, category, COALESCE(SUM(revenue) FILTER (quarter_label = 'Q3'), 0) AS q, SUM(revenue) AS w
  FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_region USING (region_id) JOIN p USING (product_id)
  WHERE revenue IS NOT NULL GROUP BY ALL),
a AS (SELECT category, SUM(q) AS all_q, SUM(w) AS all_w FROM c GROUP BY 1),
e AS (SELECT c.*, CAST(w AS DOUBLE) * CAST(all_q AS DOUBLE) / CAST(all_w AS DOUBLE) AS expected FROM c JOIN a USING (category) WHERE all_w <> 0),
s AS (SELECT *, expected - CAST(q AS DOUBLE) AS shortfall FROM e)
SELECT region_id, region_name, category, CAST(q AS DECIMAL(22,2)) AS quarter_revenue, expected AS expected_revenue, shortfall,
       CAST(DENSE_RANK() OVER (PARTITION BY region_id ORDER BY shortfall DESC) AS INTEGER) AS priority
FROM s WHERE shortfall >= 0.01 AND region_id IN (SELECT region_id FROM s GROUP BY 1 HAVING SUM(shortfall) >= 0.01)
"""

CATEGORY_CAMPAIGN_TIMING_SQL = f"""
WITH p AS ({_CATEGORIES_SQL}),
d AS (SELECT date_key, year, dayofyear(full_date) AS day FROM dim_date),
r AS (SELECT category, year, day, SUM(COALESCE(revenue, 0)) AS revenue FROM fact_sales JOIN d USING (date_key) JOIN p USING (product_id) GROUP BY ALL),
y AS (SELECT year, COUNT(*) AS days FROM dim_date GROUP BY 1),
g AS (SELECT category, year, n FROM (SELECT DISTINCT category FROM r), y, range(1, 339) t(n)),
s AS (SELECT g.category, g.year, g.n, COALESCE(SUM(revenue), 0) AS revenue
      FROM g LEFT JOIN r ON r.category = g.category AND r.year = g.year AND r.day BETWEEN g.n AND g.n + 27 GROUP BY ALL),
b AS (SELECT category, n, SUM(revenue) AS slump FROM s GROUP BY category, n QUALIFY ROW_NUMBER() OVER (PARTITION BY category ORDER BY slump, n) = 1),
t AS (SELECT category, year, SUM(revenue) AS total FROM r GROUP BY ALL),
k AS (SELECT category, CAST(SUM(total) AS DOUBLE) / (SELECT COUNT(*) FROM dim_date) * 28 * (SELECT COUNT(*) FROM y) AS usual FROM t GROUP BY 1)
SELECT category, make_date((SELECT MAX(year) FROM y) + 1, 1, 1) + CAST(n - 1 AS INTEGER) AS campaign_start, CAST(slump AS DECIMAL(22,2)) AS slump_revenue,
       CASE WHEN usual <> 0 THEN 100 * (1 - CAST(slump AS DOUBLE) / usual) END AS slump_pct,
       (SELECT CAST(COUNT(*) AS INTEGER) FROM s JOIN t USING (category, year) JOIN y USING (year)
        WHERE s.category = b.category AND s.n = b.n AND s.revenue * days < total * 28) AS slump_years
FROM b JOIN k USING (category)
"""
