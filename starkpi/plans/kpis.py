"""KPI exports and insights over the wide, left-joined sales model.

The model keeps every fact line (and repeats a line once per extra catalog row of its
product). Each export drops the rows whose grouping attributes are NULL before any
total, share or lag, while the run summary counts every model row. Ratios here are
unrounded doubles; the dip is rounded to two places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkpi.functions.columns import pct_change, quarter_num, ratio
from starkpi.operators.joins import sales_model, with_list_price
from starkpi.operators.measures import base_measures, with_avg_order_value
from starkpi.operators.windows import global_dense_rank, sorted_by, top_k, with_dense_rank, with_previous
from starkpi.plans import sqltext as q
from starkpi.plans.reports import dip_columns, dip_sql, top_order
from starkpi.star import Star

# The wide model as reference SQL: every fact line left-joined to the three dimensions.
SALES_MODEL_SQL = """
SELECT f.*, d.full_date, d.year, d.quarter_label, d.month_num, d.month_name, d.month_start,
       p.product_name, p.category, p.unit_cost, p.unit_price AS list_price,
       r.region_name, r.country, r.manager_name
FROM fact_sales f
LEFT JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_product p ON f.product_id = p.product_id
LEFT JOIN dim_region r ON f.region_id = r.region_id
"""


def sales_model_wide(star: Star) -> DataFrame:
    """Every fact line with its calendar, product and region attributes (left joins)."""
    return sales_model(star)


def monthly_kpis(model: DataFrame) -> DataFrame:
    """Monthly totals, unrounded order value, previous month's revenue and growth."""
    m = (
        model.where(F.col("year").isNotNull() & F.col("month_num").isNotNull())
        .groupBy("year", "month_num", "month_name")
        .agg(*base_measures())
    )
    m = with_avg_order_value(m)
    m = with_previous(m, "total_revenue", ["year", "month_num"], "previous_month_revenue")
    return m.select(
        "year",
        "month_num",
        "month_name",
        "total_revenue",
        "total_orders",
        "total_units",
        "avg_order_value",
        "previous_month_revenue",
        pct_change("total_revenue", "previous_month_revenue").alias("mom_growth_pct"),
    ).orderBy("year", "month_num")


MONTHLY_KPIS_SQL = f"""
WITH model AS ({SALES_MODEL_SQL}),
m AS (
  SELECT year, month_num, month_name, CAST(SUM(revenue) AS DECIMAL(22,2)) AS total_revenue,
         COUNT(DISTINCT order_id) AS total_orders, CAST(SUM(quantity) AS BIGINT) AS total_units
  FROM model WHERE year IS NOT NULL AND month_num IS NOT NULL
  GROUP BY year, month_num, month_name),
l AS (SELECT *, LAG(total_revenue) OVER (ORDER BY year, month_num) AS previous_month_revenue FROM m)
SELECT year, month_num, month_name, total_revenue, total_orders, total_units,
       {q.ratio('total_revenue', 'total_orders')} AS avg_order_value,
       previous_month_revenue,
       {q.pct_change('total_revenue', 'previous_month_revenue')} AS mom_growth_pct
FROM l ORDER BY year, month_num
"""


def category_performance(model: DataFrame) -> DataFrame:
    """Per category: revenue, units, distinct orders, unrounded share and dense rank."""
    c = model.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("quantity").cast("long").alias("total_units"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    total = F.sum("total_revenue").over(Window.partitionBy())
    share = F.when(total != 0, F.lit(100.0) * F.col("total_revenue").cast("double") / total.cast("double"))
    c = with_dense_rank(c.withColumn("revenue_share_pct", share), "total_revenue", "revenue_rank")
    return c.select(
        "category", "total_revenue", "total_units", "total_orders", "revenue_share_pct", "revenue_rank"
    ).orderBy(F.col("total_revenue").desc_nulls_last(), "category")


CATEGORY_PERFORMANCE_SQL = f"""
WITH model AS ({SALES_MODEL_SQL}),
c AS (
  SELECT category, CAST(SUM(revenue) AS DECIMAL(22,2)) AS total_revenue,
         CAST(SUM(quantity) AS BIGINT) AS total_units, COUNT(DISTINCT order_id) AS total_orders
  FROM model WHERE category IS NOT NULL GROUP BY category),
t AS (SELECT *, SUM(total_revenue) OVER () AS total FROM c)
SELECT category, total_revenue, total_units, total_orders, {q.pct('total_revenue', 'total')} AS revenue_share_pct,
       CAST(DENSE_RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM t ORDER BY total_revenue DESC NULLS LAST, category
"""


def regional_performance(model: DataFrame) -> DataFrame:
    """Revenue, distinct orders and units per region and quarter label, years pooled."""
    return (
        model.where(F.col("region_name").isNotNull() & F.col("quarter_label").isNotNull())
        .groupBy("region_name", "quarter_label")
        .agg(*base_measures())
        .select("region_name", "quarter_label", "total_revenue", "total_orders", "total_units")
        .transform(sorted_by("region_name", "quarter_label"))
    )


REGIONAL_PERFORMANCE_SQL = f"""
WITH model AS ({SALES_MODEL_SQL})
SELECT region_name, quarter_label, CAST(SUM(revenue) AS DECIMAL(22,2)) AS total_revenue,
       COUNT(DISTINCT order_id) AS total_orders, CAST(SUM(quantity) AS BIGINT) AS total_units
FROM model WHERE region_name IS NOT NULL AND quarter_label IS NOT NULL
GROUP BY region_name, quarter_label ORDER BY region_name, quarter_label
"""


def top_products(model: DataFrame, k: int = 10) -> DataFrame:
    """The k (product_name, category) groups with most revenue in the model."""
    g = (
        model.where(F.col("product_name").isNotNull() & F.col("category").isNotNull())
        .groupBy("product_name", "category")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("quantity").cast("long").alias("total_units"),
            F.count_distinct("order_id").alias("total_orders"),
        )
    )
    return top_k(g, k, top_order())


TOP_PRODUCTS_SQL = f"""
WITH model AS ({SALES_MODEL_SQL})
SELECT product_name, category, CAST(SUM(revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(SUM(quantity) AS BIGINT) AS total_units, COUNT(DISTINCT order_id) AS total_orders
FROM model WHERE product_name IS NOT NULL AND category IS NOT NULL
GROUP BY product_name, category
ORDER BY total_revenue DESC NULLS LAST, product_name, category
LIMIT 10
"""


def quarterly_performance(model: DataFrame) -> DataFrame:
    """Revenue per year and quarter with quarter_num, previous quarter and unrounded growth."""
    qr = (
        model.where(F.col("year").isNotNull() & F.col("quarter_label").isNotNull())
        .groupBy("year", "quarter_label")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("quarter_num", quarter_num("quarter_label"))
    )
    qr = with_previous(qr, "revenue", ["year", "quarter_num"], "previous_quarter_revenue")
    return qr.select(
        "year",
        "quarter_label",
        "revenue",
        "quarter_num",
        "previous_quarter_revenue",
        pct_change("revenue", "previous_quarter_revenue").alias("qoq_growth_pct"),
    ).orderBy("year", "quarter_num")


QUARTERLY_PERFORMANCE_SQL = f"""
WITH model AS ({SALES_MODEL_SQL}),
m AS (
  SELECT year, quarter_label, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue,
         CASE quarter_label WHEN 'Q1' THEN 1 WHEN 'Q2' THEN 2 WHEN 'Q3' THEN 3 WHEN 'Q4' THEN 4 END AS quarter_num
  FROM model WHERE year IS NOT NULL AND quarter_label IS NOT NULL GROUP BY year, quarter_label),
l AS (SELECT *, LAG(revenue) OVER (ORDER BY year, quarter_num) AS previous_quarter_revenue FROM m)
SELECT year, quarter_label, revenue, CAST(quarter_num AS INTEGER) AS quarter_num, previous_quarter_revenue,
       {q.pct_change('revenue', 'previous_quarter_revenue')} AS qoq_growth_pct
FROM l ORDER BY year, quarter_num
"""

QUARTERLY_FROM_MODEL_SQL = f"""
SELECT year, quarter_label, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue
FROM ({SALES_MODEL_SQL}) model WHERE year IS NOT NULL AND quarter_label IS NOT NULL
GROUP BY year, quarter_label"""


def quarter_dip(quarterly: DataFrame, quarter: str = "Q3") -> DataFrame:
    """How far a quarter's revenue (earliest year) falls below the strongest other quarter."""
    return dip_columns(quarterly.select("year", "quarter_label", "revenue"), quarter, [])


QUARTER_DIP_SQL = dip_sql(QUARTERLY_FROM_MODEL_SQL)


def run_summary(model: DataFrame, quarterly: DataFrame | None = None) -> DataFrame:
    """One row: model rows, their total revenue and the third-quarter dip."""
    quarterly = quarterly_performance(model) if quarterly is None else quarterly
    totals = model.agg(F.count(F.lit(1)).alias("total_rows"), F.sum("revenue").alias("total_revenue"))
    dip = quarter_dip(quarterly).select("dip_pct").scalar()
    return totals.select("total_rows", "total_revenue", dip.alias("dip_pct"))


RUN_SUMMARY_SQL = f"""
WITH model AS ({SALES_MODEL_SQL}),
t AS (SELECT COUNT(*) AS total_rows, CAST(SUM(revenue) AS DECIMAL(22,2)) AS total_revenue FROM model),
d AS ({QUARTER_DIP_SQL})
SELECT t.total_rows, t.total_revenue, d.dip_pct FROM t, d
"""


def seasonal_mean(periods: DataFrame, axis: list[str], value: str, order: str) -> DataFrame:
    """Mean of ``value`` per seasonal axis across years (missing years do not count as zero).

    The exact sum is divided by the count of non-NULL values, as a double.
    """
    return (
        periods.groupBy(*axis)
        .agg(ratio(F.sum(value), F.count(value)).alias("mean_revenue"))
        .transform(sorted_by(order))
    )


def chart_monthly_mean(model: DataFrame) -> DataFrame:
    """Mean monthly revenue per month of the year, from the monthly KPI rows."""
    return seasonal_mean(monthly_kpis(model), ["month_num", "month_name"], "total_revenue", "month_num")


CHART_MONTHLY_MEAN_SQL = f"""
WITH k AS ({MONTHLY_KPIS_SQL})
SELECT month_num, month_name, {q.ratio('SUM(total_revenue)', 'COUNT(total_revenue)')} AS mean_revenue
FROM k GROUP BY month_num, month_name ORDER BY month_num
"""


def chart_quarterly_mean(model: DataFrame) -> DataFrame:
    """Mean quarterly revenue per quarter label, from the quarterly KPI rows."""
    return seasonal_mean(quarterly_performance(model), ["quarter_label"], "revenue", "quarter_label")


CHART_QUARTERLY_MEAN_SQL = f"""
WITH k AS ({QUARTERLY_PERFORMANCE_SQL})
SELECT quarter_label, {q.ratio('SUM(revenue)', 'COUNT(revenue)')} AS mean_revenue
FROM k GROUP BY quarter_label ORDER BY quarter_label
"""


def line_revenue_rank(star: Star) -> DataFrame:
    """Dense rank of every stored line by revenue across the whole fact, largest first."""
    lines = star.fact_sales.select("sales_id", "loaded_at", "revenue")
    return global_dense_rank(lines, "revenue", "revenue_rank").select(
        "sales_id", "loaded_at", "revenue", "revenue_rank"
    )


LINE_REVENUE_RANK_SQL = """
SELECT sales_id, loaded_at, revenue,
       CASE WHEN revenue IS NOT NULL THEN DENSE_RANK() OVER (ORDER BY revenue DESC NULLS LAST) END AS revenue_rank
FROM fact_sales
"""


def lines_with_list_price(star: Star) -> DataFrame:
    """Each line with its product's catalog list price when the catalog gives exactly one."""
    lines = star.fact_sales.select("sales_id", "loaded_at", "product_id", "unit_price")
    return with_list_price(lines, star).select("sales_id", "loaded_at", "product_id", "unit_price", "list_price")


LIST_PRICES_SQL = """
SELECT product_id,
       CASE WHEN MIN(unit_price) = MAX(unit_price) AND COUNT(*) = COUNT(unit_price) THEN MIN(unit_price) END
         AS list_price
FROM dim_product WHERE product_id IS NOT NULL GROUP BY product_id
"""

LINES_WITH_LIST_PRICE_SQL = f"""
SELECT f.sales_id, f.loaded_at, f.product_id, f.unit_price, lp.list_price
FROM fact_sales f LEFT JOIN ({LIST_PRICES_SQL}) lp ON f.product_id = lp.product_id
"""
