"""Period, category and region reports over the inner-joined star.

Each report joins only the dimensions it needs (inner joins: lines whose key is NULL or
unknown drop out, a key listed k times in a dimension counts its lines k times), then
aggregates. Ratios are rounded half away from zero to two places, exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkpi.functions.columns import quarter_num, round_ratio, year_month
from starkpi.operators.joins import join_dims
from starkpi.operators.measures import base_measures
from starkpi.operators.windows import sorted_by, top_k, with_dense_rank, with_previous
from starkpi.plans import sqltext as q
from starkpi.schema import REVENUE_SUM
from starkpi.star import Star

AOV = T.DecimalType(12, 2)


def _lines(star: Star, *cols: str) -> DataFrame:
    return star.fact_sales.select(*cols)


def monthly_sales(star: Star) -> DataFrame:
    """Revenue, distinct orders, units and rounded order value per calendar month."""
    lines = join_dims(
        _lines(star, "date_key", "order_id", "revenue", "quantity"),
        star,
        date=["year", "month_num", "month_name"],
    )
    agg = lines.groupBy("year", "month_num", "month_name").agg(*base_measures())
    return agg.select(
        "year",
        "month_num",
        "month_name",
        "total_revenue",
        "total_orders",
        "total_units",
        round_ratio("total_revenue", "total_orders", out=AOV).alias("avg_order_value"),
    ).transform(sorted_by("year", "month_num"))


MONTHLY_SALES_SQL = f"""
WITH m AS (
  SELECT d.year, d.month_num, d.month_name,
         CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS total_revenue,
         COUNT(DISTINCT f.order_id) AS total_orders,
         CAST(SUM(f.quantity) AS BIGINT) AS total_units
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY d.year, d.month_num, d.month_name)
SELECT year, month_num, month_name, total_revenue, total_orders, total_units,
       {q.round_div(q.cents('total_revenue'), 'CAST(total_orders AS HUGEINT) * 100', out='DECIMAL(12,2)')}
         AS avg_order_value
FROM m ORDER BY year, month_num
"""


def monthly_revenue(star: Star) -> DataFrame:
    """Revenue per (year, month_num) of the lines dated on the calendar."""
    lines = join_dims(_lines(star, "date_key", "revenue"), star, date=["year", "month_num"])
    return lines.groupBy("year", "month_num").agg(F.sum("revenue").alias("revenue"))


def monthly_growth(star: Star) -> DataFrame:
    """Month-over-month growth in percent against the previous month that had sales."""
    m = with_previous(monthly_revenue(star), "revenue", ["year", "month_num"], "previous_month_revenue")
    return m.select(
        year_month("year", "month_num").alias("year_month"),
        "revenue",
        "previous_month_revenue",
        round_ratio(
            (F.col("revenue") - F.col("previous_month_revenue")) * 100, "previous_month_revenue"
        ).alias("mom_growth_pct"),
    ).orderBy("year_month")


MONTHLY_GROWTH_SQL = f"""
WITH m AS (
  SELECT d.year, d.month_num, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY d.year, d.month_num),
l AS (SELECT *, LAG(revenue) OVER (ORDER BY year, month_num) AS previous_month_revenue FROM m)
SELECT CAST(year AS VARCHAR) || '-' || lpad(CAST(month_num AS VARCHAR), 2, '0') AS year_month,
       revenue, previous_month_revenue,
       {q.round_pct_change('revenue', 'previous_month_revenue')} AS mom_growth_pct
FROM l ORDER BY year, month_num
"""


def category_contribution(star: Star) -> DataFrame:
    """Revenue and units per category with rounded percent share and dense rank."""
    lines = join_dims(_lines(star, "product_id", "revenue", "quantity"), star, product=["category"])
    agg = lines.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue"), F.sum("quantity").cast("long").alias("total_units")
    )
    total = F.sum("category_revenue").over(Window.partitionBy())
    out = agg.withColumn(
        "revenue_share_pct", round_ratio(F.col("category_revenue") * 100, total)
    )
    out = with_dense_rank(out, "category_revenue", "revenue_rank")
    return out.select(
        "category", "category_revenue", "total_units", "revenue_share_pct", "revenue_rank"
    ).orderBy("revenue_rank", "category")


CATEGORY_CONTRIBUTION_SQL = f"""
WITH c AS (
  SELECT p.category, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS category_revenue,
         CAST(SUM(f.quantity) AS BIGINT) AS total_units
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.category),
t AS (SELECT *, SUM(category_revenue) OVER () AS total FROM c)
SELECT category, category_revenue, total_units,
       {q.round_div('100 * ' + q.cents('category_revenue'), q.cents('total'))} AS revenue_share_pct,
       CAST(DENSE_RANK() OVER (ORDER BY category_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM t ORDER BY revenue_rank, category
"""


def region_quarter_sales(star: Star) -> DataFrame:
    """Revenue, distinct orders and units per region and quarter label, years pooled."""
    lines = join_dims(
        _lines(star, "date_key", "region_id", "order_id", "revenue", "quantity"),
        star,
        date=["quarter_label"],
        region=["region_name"],
    )
    agg = lines.groupBy("region_name", "quarter_label").agg(*base_measures())
    return agg.select(
        "region_name",
        "quarter_label",
        F.col("total_revenue").alias("revenue"),
        F.col("total_orders").alias("orders_count"),
        F.col("total_units").alias("units_sold"),
    ).transform(sorted_by("region_name", "quarter_label"))


REGION_QUARTER_SALES_SQL = """
SELECT r.region_name, d.quarter_label, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue,
       COUNT(DISTINCT f.order_id) AS orders_count, CAST(SUM(f.quantity) AS BIGINT) AS units_sold
FROM fact_sales f
JOIN dim_region r ON f.region_id = r.region_id
JOIN dim_date d ON f.date_key = d.date_key
GROUP BY r.region_name, d.quarter_label
ORDER BY r.region_name, d.quarter_label
"""

def top_order() -> list:
    """Revenue descending (NULL last), then product_name and category ascending (NULL first)."""
    return [
        F.col("total_revenue").desc_nulls_last(),
        F.col("product_name").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    ]


def top_products_by_revenue(star: Star, k: int = 10) -> DataFrame:
    """The k best (product_name, category) groups by revenue; ties broken by name, category."""
    lines = join_dims(
        _lines(star, "product_id", "order_id", "revenue", "quantity"),
        star,
        product=["product_name", "category"],
    )
    agg = lines.groupBy("product_name", "category").agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("quantity").cast("long").alias("total_units"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    return top_k(agg, k, top_order())


TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT p.product_name, p.category, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(SUM(f.quantity) AS BIGINT) AS total_units, COUNT(DISTINCT f.order_id) AS total_orders
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_name, p.category
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST, category ASC NULLS FIRST
LIMIT 10
"""


def quarterly_revenue(star: Star) -> DataFrame:
    """Revenue per (year, quarter_label) with quarter_num, for lines on the calendar."""
    lines = join_dims(_lines(star, "date_key", "revenue"), star, date=["year", "quarter_label"])
    agg = lines.groupBy("year", "quarter_label").agg(F.sum("revenue").alias("revenue"))
    return agg.withColumn("quarter_num", quarter_num("quarter_label"))


def quarterly_growth(star: Star) -> DataFrame:
    """Quarter-over-quarter growth in percent, across year ends, over quarters with sales."""
    qr = with_previous(quarterly_revenue(star), "revenue", ["year", "quarter_num"], "previous_quarter_revenue")
    return qr.select(
        "year",
        "quarter_label",
        "revenue",
        "previous_quarter_revenue",
        round_ratio(
            (F.col("revenue") - F.col("previous_quarter_revenue")) * 100, "previous_quarter_revenue"
        ).alias("qoq_growth_pct"),
    ).orderBy("year", "quarter_label")


QUARTERLY_GROWTH_SQL = f"""
WITH m AS (
  SELECT d.year, d.quarter_label,
         CASE d.quarter_label WHEN 'Q1' THEN 1 WHEN 'Q2' THEN 2 WHEN 'Q3' THEN 3 WHEN 'Q4' THEN 4 END
           AS quarter_num,
         CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY d.year, d.quarter_label),
l AS (SELECT *, LAG(revenue) OVER (ORDER BY year, quarter_num) AS previous_quarter_revenue FROM m)
SELECT year, quarter_label, revenue, previous_quarter_revenue,
       {q.round_pct_change('revenue', 'previous_quarter_revenue')} AS qoq_growth_pct
FROM l ORDER BY year, quarter_num
"""


def region_category_revenue(star: Star) -> DataFrame:
    """Revenue and units per (region_name, category) pair that has lines."""
    lines = join_dims(
        _lines(star, "product_id", "region_id", "revenue", "quantity"),
        star,
        product=["category"],
        region=["region_name"],
    )
    return lines.groupBy("region_name", "category").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").cast("long").alias("units_sold")
    )


def region_category_matrix(star: Star) -> DataFrame:
    """Heat-map cells in long form; empty cells are absent."""
    return region_category_revenue(star).transform(sorted_by(
        F.col("region_name").asc(), F.col("revenue").desc_nulls_last()
    ))


REGION_CATEGORY_MATRIX_SQL = """
SELECT r.region_name, p.category, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(f.quantity) AS BIGINT) AS units_sold
FROM fact_sales f
JOIN dim_region r ON f.region_id = r.region_id
JOIN dim_product p ON f.product_id = p.product_id
GROUP BY r.region_name, p.category
ORDER BY r.region_name, revenue DESC NULLS LAST
"""


def region_category_share(star: Star) -> DataFrame:
    """Each category's percent share of its region's revenue, with a dense rank in the region."""
    cells = region_category_revenue(star)
    total = F.sum("revenue").over(Window.partitionBy("region_name"))
    share = F.when(total != 0, F.lit(100.0) * F.col("revenue").cast("double") / total.cast("double"))
    out = cells.withColumn("share_in_region_pct", share)
    out = with_dense_rank(out, "revenue", "rank_in_region", partition=["region_name"])
    return out.select("region_name", "category", "revenue", "share_in_region_pct", "rank_in_region")


REGION_CATEGORY_SHARE_SQL = f"""
WITH c AS (
  SELECT r.region_name, p.category, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue
  FROM fact_sales f
  JOIN dim_region r ON f.region_id = r.region_id
  JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY r.region_name, p.category),
t AS (SELECT *, SUM(revenue) OVER (PARTITION BY region_name) AS total FROM c)
SELECT region_name, category, revenue, {q.pct('revenue', 'total')} AS share_in_region_pct,
       CAST(DENSE_RANK() OVER (PARTITION BY region_name ORDER BY revenue DESC NULLS LAST) AS INTEGER)
         AS rank_in_region
FROM t
"""


def yoy_monthly_growth(star: Star) -> DataFrame:
    """Each month's revenue against the same month a year earlier, in percent."""
    m = monthly_revenue(star)
    prev = m.select(
        (F.col("year") + 1).alias("year"), "month_num", F.col("revenue").alias("previous_year_revenue")
    )
    out = m.join(prev, ["year", "month_num"], "left")
    return out.select(
        "year",
        "month_num",
        "revenue",
        "previous_year_revenue",
        round_ratio(
            (F.col("revenue") - F.col("previous_year_revenue")) * 100, "previous_year_revenue"
        ).alias("yoy_growth_pct"),
    ).transform(sorted_by("year", "month_num"))


YOY_MONTHLY_GROWTH_SQL = f"""
WITH m AS (
  SELECT d.year, d.month_num, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY d.year, d.month_num)
SELECT a.year, a.month_num, a.revenue, b.revenue AS previous_year_revenue,
       {q.round_pct_change('a.revenue', 'b.revenue')} AS yoy_growth_pct
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month_num = a.month_num
ORDER BY a.year, a.month_num
"""


def running_ytd_revenue(star: Star) -> DataFrame:
    """Year-to-date revenue per month with sales; the running total restarts each year."""
    w = Window.partitionBy("year").orderBy("month_num").rowsBetween(Window.unboundedPreceding, 0)
    return monthly_revenue(star).select(
        "year", "month_num", "revenue", F.sum("revenue").over(w).cast(REVENUE_SUM).alias("ytd_revenue")
    ).transform(sorted_by("year", "month_num"))


RUNNING_YTD_REVENUE_SQL = """
WITH m AS (
  SELECT d.year, d.month_num, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY d.year, d.month_num)
SELECT year, month_num, revenue,
       CAST(SUM(revenue) OVER (PARTITION BY year ORDER BY month_num
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS ytd_revenue
FROM m ORDER BY year, month_num
"""


def rolling_3m_revenue(star: Star) -> DataFrame:
    """Revenue over each month and the two calendar months before it (not three rows)."""
    m = monthly_revenue(star).withColumn("_month_index", F.col("year") * 12 + F.col("month_num"))
    w = Window.orderBy("_month_index").rangeBetween(-2, 0)
    return m.select(
        "year", "month_num", "revenue", F.sum("revenue").over(w).cast(REVENUE_SUM).alias("rolling_3m_revenue")
    ).orderBy("year", "month_num")


ROLLING_3M_REVENUE_SQL = """
WITH m AS (
  SELECT d.year, d.month_num, d.year * 12 + d.month_num AS idx, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY d.year, d.month_num)
SELECT year, month_num, revenue,
       CAST(SUM(revenue) OVER (ORDER BY idx RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(22,2))
         AS rolling_3m_revenue
FROM m ORDER BY year, month_num
"""


def category_rank_by_quarter(star: Star) -> DataFrame:
    """Category revenue per year and quarter with a dense rank inside each quarter."""
    lines = join_dims(
        _lines(star, "date_key", "product_id", "revenue"),
        star,
        date=["year", "quarter_label"],
        product=["category"],
    )
    agg = lines.groupBy("year", "quarter_label", "category").agg(F.sum("revenue").alias("revenue"))
    out = with_dense_rank(agg, "revenue", "category_rank", partition=["year", "quarter_label"])
    return out.transform(sorted_by("year", "quarter_label", "category_rank", "category"))


CATEGORY_RANK_BY_QUARTER_SQL = """
WITH c AS (
  SELECT d.year, d.quarter_label, p.category, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue
  FROM fact_sales f
  JOIN dim_date d ON f.date_key = d.date_key
  JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY d.year, d.quarter_label, p.category)
SELECT year, quarter_label, category, revenue,
       CAST(DENSE_RANK() OVER (PARTITION BY year, quarter_label ORDER BY revenue DESC NULLS LAST) AS INTEGER)
         AS category_rank
FROM c
"""


def dip_columns(quarterly: DataFrame, quarter: str, by: list[str]) -> DataFrame:
    """Per group in ``by``: the quarter's revenue in its earliest year, the strongest
    other quarter's revenue in any year, and the rounded percent dip between them.

    ``quarterly`` holds year, quarter_label and revenue (plus the ``by`` columns).
    """
    is_q = F.col("quarter_label") == F.lit(quarter)
    agg = quarterly.groupBy(*by).agg(
        F.min_by(F.when(is_q, F.col("revenue")), F.when(is_q, F.col("year"))).alias("quarter_revenue"),
        F.max(F.when(~is_q, F.col("revenue"))).alias("strongest_other_revenue"),
    )
    dip = round_ratio(
        (F.col("strongest_other_revenue") - F.col("quarter_revenue")) * 100, "strongest_other_revenue"
    ).cast("double")
    return agg.select(*by, "quarter_revenue", "strongest_other_revenue", dip.alias("dip_pct"))


def seasonal_dip_by_region(star: Star, quarter: str = "Q3") -> DataFrame:
    """The quarter's revenue dip against the strongest other quarter, for every region."""
    lines = join_dims(
        _lines(star, "date_key", "region_id", "revenue"),
        star,
        date=["year", "quarter_label"],
        region=["region_name"],
    )
    quarterly = lines.groupBy("region_name", "year", "quarter_label").agg(F.sum("revenue").alias("revenue"))
    return dip_columns(quarterly, quarter, ["region_name"]).transform(sorted_by("region_name"))


def dip_sql(source: str, by: str | None = None) -> str:
    """Reference SQL for the Q3 dip over a (by, year, quarter_label, revenue) relation."""
    key = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    keys = f"SELECT DISTINCT {by} FROM src" if by else "SELECT 1 AS one"
    on_q3 = f"q3.{by} IS NOT DISTINCT FROM k.{by}" if by else "TRUE"
    on_other = f"o.{by} IS NOT DISTINCT FROM k.{by}" if by else "TRUE"
    dip = q.round_div(
        f"100 * ({q.cents('o.strongest_other_revenue')} - {q.cents('q3.quarter_revenue')})",
        q.cents("o.strongest_other_revenue"),
    )
    return f"""
WITH src AS ({source}),
q3 AS (SELECT {key}arg_min(revenue, year) AS quarter_revenue FROM src WHERE quarter_label = 'Q3' {group}),
o AS (SELECT {key}MAX(revenue) AS strongest_other_revenue FROM src WHERE quarter_label <> 'Q3' {group}),
k AS ({keys})
SELECT {"k." + by + ", " if by else ""}q3.quarter_revenue, o.strongest_other_revenue, CAST({dip} AS DOUBLE) AS dip_pct
FROM k LEFT JOIN q3 ON {on_q3} LEFT JOIN o ON {on_other}
"""


SEASONAL_DIP_BY_REGION_SQL = dip_sql(
    """SELECT r.region_name, d.year, d.quarter_label, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue
       FROM fact_sales f JOIN dim_region r ON f.region_id = r.region_id
       JOIN dim_date d ON f.date_key = d.date_key
       GROUP BY r.region_name, d.year, d.quarter_label""",
    by="region_name",
)


def product_seasonality_index(star: Star) -> DataFrame:
    """Per category and month of the year: pooled revenue against the category's average month."""
    lines = join_dims(
        _lines(star, "date_key", "product_id", "revenue"), star, date=["month_num"], product=["category"]
    )
    agg = lines.groupBy("category", "month_num").agg(F.sum("revenue").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("category"))
    index = F.when(
        total != 0, F.lit(1200.0) * F.col("revenue").cast("double") / total.cast("double")
    )
    return agg.select("category", "month_num", "revenue", index.alias("seasonality_index")).transform(sorted_by(
        "category", "month_num"
    ))


PRODUCT_SEASONALITY_INDEX_SQL = """
WITH c AS (
  SELECT p.category, d.month_num, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue
  FROM fact_sales f
  JOIN dim_date d ON f.date_key = d.date_key
  JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.category, d.month_num),
t AS (SELECT *, SUM(revenue) OVER (PARTITION BY category) AS total FROM c)
SELECT category, month_num, revenue,
       CASE WHEN total <> 0 THEN 1200.0 * CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS seasonality_index
FROM t
"""


def region_quarter_pivot(star: Star) -> DataFrame:
    """Region by quarter revenue grid in wide form, years pooled."""
    lines = join_dims(
        _lines(star, "date_key", "region_id", "revenue"),
        star,
        date=["quarter_label"],
        region=["region_name"],
    )
    labels = ["Q1", "Q2", "Q3", "Q4"]
    wide = lines.groupBy("region_name").pivot("quarter_label", labels).agg(F.sum("revenue"))
    return wide.select(
        "region_name", *[F.col(lab).alias(f"{lab.lower()}_revenue") for lab in labels]
    ).transform(sorted_by("region_name"))


REGION_QUARTER_PIVOT_SQL = """
SELECT r.region_name,
       CAST(SUM(CASE WHEN d.quarter_label = 'Q1' THEN f.revenue END) AS DECIMAL(22,2)) AS q1_revenue,
       CAST(SUM(CASE WHEN d.quarter_label = 'Q2' THEN f.revenue END) AS DECIMAL(22,2)) AS q2_revenue,
       CAST(SUM(CASE WHEN d.quarter_label = 'Q3' THEN f.revenue END) AS DECIMAL(22,2)) AS q3_revenue,
       CAST(SUM(CASE WHEN d.quarter_label = 'Q4' THEN f.revenue END) AS DECIMAL(22,2)) AS q4_revenue
FROM fact_sales f
JOIN dim_region r ON f.region_id = r.region_id
JOIN dim_date d ON f.date_key = d.date_key
GROUP BY r.region_name
ORDER BY r.region_name
"""
