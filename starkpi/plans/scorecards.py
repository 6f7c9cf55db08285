"""Margin, region and basket reports over whole quarters and months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkpi.functions.columns import round_ratio
from starkpi.operators.windows import sorted_by
from starkpi.plans import sqltext as q
from starkpi.schema import REVENUE_SUM
from starkpi.star import Star


def margin_by_category(star: Star) -> DataFrame:
    """Gross margin per quarter and category; revenue of products without a clear cost stands apart.

    A product's cost is clear if all its catalog rows give the same one.
    """
    catalog = star.dim_product.where("product_id IS NOT NULL")
    same = (F.min("unit_cost") == F.max("unit_cost")) & (F.count("unit_cost") == F.count("*"))
    costs = catalog.groupBy("product_id").agg(F.when(same, F.min("unit_cost")).alias("unit_cost"))
    categories = catalog.select("product_id", "category").distinct()
    # Lines are added up per quarter and product before they meet the catalog.
    sales = (
        star.fact_sales.where("revenue IS NOT NULL AND quantity IS NOT NULL")
        .join(star.dim_date.select("date_key", "year", "quarter_label"), "date_key")
        .groupBy("year", "quarter_label", "product_id")
        .agg(F.sum("revenue").alias("r"), F.sum("quantity").alias("n"))
    )
    known = F.col("unit_cost").isNotNull()
    revenue, cost = F.sum(F.when(known, F.col("r"))), F.sum(F.col("n").cast("decimal(18,0)") * F.col("unit_cost"))
    return (
        sales.join(costs, "product_id", "left")
        .join(categories, "product_id", "left")
        .groupBy("year", "quarter_label", "category")
        .agg(
            revenue.cast(REVENUE_SUM).alias("revenue"),
            cost.cast(REVENUE_SUM).alias("cost"),
            (revenue - cost).cast(REVENUE_SUM).alias("gross_margin"),
            F.coalesce(F.sum(F.when(~known, F.col("r"))), F.lit(0)).cast(REVENUE_SUM).alias("uncosted_revenue"),
            F.count_distinct(F.when(~known, F.col("product_id"))).alias("uncosted_products"),
        )
        .transform(sorted_by("year", "quarter_label", "category"))
    )


MARGIN_BY_CATEGORY_SQL = """
WITH c AS (
  SELECT product_id, CASE WHEN MIN(unit_cost) = MAX(unit_cost) AND COUNT(unit_cost) = COUNT(*) THEN MIN(unit_cost) END AS unit_cost
  FROM dim_product GROUP BY product_id),
g AS (SELECT DISTINCT product_id, category FROM dim_product)
SELECT d.year, d.quarter_label, g.category,
       CAST(SUM(CASE WHEN c.unit_cost IS NOT NULL THEN f.revenue END) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(f.quantity * c.unit_cost) AS DECIMAL(22,2)) AS cost,
       CAST(SUM(CASE WHEN c.unit_cost IS NOT NULL THEN f.revenue - f.quantity * c.unit_cost END) AS DECIMAL(22,2)) AS gross_margin,
       CAST(COALESCE(SUM(CASE WHEN c.unit_cost IS NULL THEN f.revenue END), 0) AS DECIMAL(22,2)) AS uncosted_revenue,
       COUNT(DISTINCT CASE WHEN c.unit_cost IS NULL THEN f.product_id END) AS uncosted_products
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN c ON c.product_id = f.product_id LEFT JOIN g ON g.product_id = f.product_id
WHERE f.revenue IS NOT NULL AND f.quantity IS NOT NULL
GROUP BY 1, 2, 3
"""


def region_manager_scorecard(star: Star) -> DataFrame:
    """Revenue, orders and year-over-year growth of every region and quarter, vacant posts included."""
    quarters = star.dim_date.select("date_key", "year", "quarter_label")
    sales = (
        star.fact_sales.join(quarters, "date_key")
        .groupBy("region_id", "year", "quarter_label")
        .agg(F.sum("revenue").cast(REVENUE_SUM).alias("total_revenue"), F.count_distinct("order_id").alias("total_orders"))
    )
    earlier = sales.select(
        "region_id", (F.col("year") + 1).alias("year"), "quarter_label", F.col("total_revenue").alias("earlier")
    )
    # Every region gets the calendar's quarters as one array, whose size the calendar bounds.
    calendar = quarters.agg(F.collect_set(F.struct("year", "quarter_label"))).scalar()
    key = ["region_id", "year", "quarter_label"]
    return (
        star.dim_region.select("region_id", "region_name", "manager_name", F.explode(calendar).alias("quarter"))
        .select("region_id", "region_name", "manager_name", "quarter.*")
        .join(sales, key, "left")
        .join(earlier, key, "left")
        .select(
            "region_id",
            "region_name",
            "manager_name",
            "year",
            "quarter_label",
            "total_revenue",
            F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
            round_ratio((F.col("total_revenue") - F.col("earlier")) * 100, "earlier").alias("yoy_growth_pct"),
        )
        .transform(sorted_by(*key))
    )


REGION_MANAGER_SCORECARD_SQL = f"""
WITH s AS (
  SELECT f.region_id, d.year, d.quarter_label, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue, COUNT(DISTINCT f.order_id) AS orders
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1, 2, 3),
p AS (SELECT DISTINCT year, quarter_label FROM dim_date)
SELECT r.region_id, r.region_name, r.manager_name, p.year, p.quarter_label, s.revenue AS total_revenue,
       COALESCE(s.orders, 0) AS total_orders, {q.round_pct_change('s.revenue', 'e.revenue')} AS yoy_growth_pct
FROM dim_region r CROSS JOIN p
LEFT JOIN s ON s.region_id = r.region_id AND s.year = p.year AND s.quarter_label = p.quarter_label
LEFT JOIN s e ON e.region_id = r.region_id AND e.year = p.year - 1 AND e.quarter_label = p.quarter_label
"""


def basket_size_trend(star: Star) -> DataFrame:
    """Mean distinct products and units per order, by month of the order's first day and channel."""
    lines = star.fact_sales.where("order_id IS NOT NULL").join(
        star.dim_date.select("date_key", "full_date"), "date_key", "left"
    )
    orders = lines.groupBy("order_id").agg(
        F.min("full_date").alias("day"),
        F.min("sales_channel").alias("sales_channel"),
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity").alias("units"),
    )
    return (
        orders.where("day IS NOT NULL")
        .groupBy(F.year("day").alias("year"), F.month("day").alias("month_num"), "sales_channel")
        .agg(
            F.count("*").alias("order_count"),
            F.avg("products").alias("mean_products"),
            F.avg("units").alias("mean_units"),
        )
        .transform(sorted_by("year", "month_num", "sales_channel"))
    )


BASKET_SIZE_TREND_SQL = """
WITH o AS (
  SELECT f.order_id, MIN(d.full_date) AS day, MIN(f.sales_channel) AS sales_channel,
         COUNT(DISTINCT f.product_id) AS products, SUM(f.quantity) AS units
  FROM fact_sales f LEFT JOIN dim_date d ON f.date_key = d.date_key
  WHERE f.order_id IS NOT NULL GROUP BY f.order_id)
SELECT CAST(YEAR(day) AS INTEGER) AS year, CAST(MONTH(day) AS INTEGER) AS month_num, sales_channel,
       COUNT(*) AS order_count, AVG(products) AS mean_products, AVG(units) AS mean_units
FROM o WHERE day IS NOT NULL GROUP BY 1, 2, 3
"""
