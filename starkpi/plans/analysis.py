"""Order, product, discount, calendar and load-process analyses of the sales lines.

Unless a query says otherwise, every stored fact row counts (repeats included), text is
compared exactly as stored and NULL forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkpi.functions.columns import month_factor, pct_change, ratio, utc_date
from starkpi.operators.joins import bounded_broadcast, join_dims, with_list_price
from starkpi.operators.measures import base_measures, with_avg_order_value
from starkpi.operators.windows import global_running_sum, materialize, sorted_by, top_k_per_group
from starkpi.plans import sqltext as q
from starkpi.plans.kpis import LIST_PRICES_SQL
from starkpi.schema import REVENUE_SUM
from starkpi.star import Star


def order_rollup(star: Star) -> DataFrame:
    """One row per order: lines, units, revenue, distinct products and sale-date range."""
    return (
        star.fact_sales.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").cast("long").alias("total_units"),
            F.sum("revenue").alias("order_revenue"),
            F.count_distinct("product_id").alias("distinct_products"),
            F.min("date_key").alias("first_date_key"),
            F.max("date_key").alias("last_date_key"),
        )
    )


ORDER_ROLLUP_SQL = """
SELECT order_id, COUNT(*) AS line_count, CAST(SUM(quantity) AS BIGINT) AS total_units,
       CAST(SUM(revenue) AS DECIMAL(22,2)) AS order_revenue, COUNT(DISTINCT product_id) AS distinct_products,
       MIN(date_key) AS first_date_key, MAX(date_key) AS last_date_key
FROM fact_sales WHERE order_id IS NOT NULL GROUP BY order_id
"""

# Order-value bands: label and lower bound (included); the last band is open-ended.
ORDER_VALUE_BANDS = (("under_50", None), ("50_to_200", 50), ("200_to_1000", 200), ("1000_plus", 1000))


def order_value_band(value: str = "order_revenue"):
    v = F.col(value)
    expr = None
    for label, lower in reversed(ORDER_VALUE_BANDS):
        cond = v.isNotNull() if lower is None else v >= lower
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def order_value_bands(star: Star) -> DataFrame:
    """Orders and their revenue per order-value band; NULL-revenue orders form a NULL band."""
    orders = order_rollup(star).select("order_revenue").withColumn("band", order_value_band())
    return orders.groupBy("band").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("order_revenue").cast(REVENUE_SUM).alias("band_revenue")
    )


ORDER_VALUE_BANDS_SQL = f"""
WITH o AS ({ORDER_ROLLUP_SQL})
SELECT CASE WHEN order_revenue >= 1000 THEN '1000_plus' WHEN order_revenue >= 200 THEN '200_to_1000'
            WHEN order_revenue >= 50 THEN '50_to_200' WHEN order_revenue IS NOT NULL THEN 'under_50' END AS band,
       COUNT(*) AS order_count, CAST(SUM(order_revenue) AS DECIMAL(22,2)) AS band_revenue
FROM o GROUP BY 1
"""


def discount_band_summary(star: Star) -> DataFrame:
    """Lines, units, revenue and revenue share per discount level."""
    g = star.fact_sales.groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("total_units"),
        F.sum("revenue").alias("total_revenue"),
    )
    total = F.sum("total_revenue").over(Window.partitionBy())
    share = F.when(total != 0, F.lit(100.0) * F.col("total_revenue").cast("double") / total.cast("double"))
    return g.withColumn("revenue_share_pct", share).transform(sorted_by("discount_pct"))


DISCOUNT_BAND_SUMMARY_SQL = f"""
WITH g AS (
  SELECT discount_pct, COUNT(*) AS line_count, CAST(SUM(quantity) AS BIGINT) AS total_units,
         CAST(SUM(revenue) AS DECIMAL(22,2)) AS total_revenue
  FROM fact_sales GROUP BY discount_pct),
t AS (SELECT *, SUM(total_revenue) OVER () AS total FROM g)
SELECT discount_pct, line_count, total_units, total_revenue, {q.pct('total_revenue', 'total')} AS revenue_share_pct
FROM t ORDER BY discount_pct
"""


def segment_channel_matrix(star: Star) -> DataFrame:
    """Revenue, distinct orders, units and order value per segment and channel as stored."""
    g = star.fact_sales.groupBy("customer_segment", "sales_channel").agg(*base_measures())
    return with_avg_order_value(g)


SEGMENT_CHANNEL_MATRIX_SQL = f"""
SELECT customer_segment, sales_channel, CAST(SUM(revenue) AS DECIMAL(22,2)) AS total_revenue,
       COUNT(DISTINCT order_id) AS total_orders, CAST(SUM(quantity) AS BIGINT) AS total_units,
       {q.ratio('SUM(revenue)', 'COUNT(DISTINCT order_id)')} AS avg_order_value
FROM fact_sales GROUP BY customer_segment, sales_channel
"""


def daily_revenue(star: Star) -> DataFrame:
    """Revenue, lines and distinct orders for every calendar day, days without sales included."""
    per_key = star.fact_sales.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("revenue").alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    days = star.dim_date.select("date_key", "full_date")
    out = days.join(per_key, "date_key", "left")
    return out.select(
        "full_date",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("total_revenue", F.lit(0).cast(REVENUE_SUM)).cast(REVENUE_SUM).alias("total_revenue"),
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
    ).transform(sorted_by("full_date"))


DAILY_REVENUE_SQL = """
WITH k AS (
  SELECT date_key, COUNT(*) AS line_count, SUM(revenue) AS total_revenue, COUNT(DISTINCT order_id) AS total_orders
  FROM fact_sales GROUP BY date_key)
SELECT d.full_date, CAST(COALESCE(k.line_count, 0) AS BIGINT) AS line_count,
       CAST(COALESCE(k.total_revenue, 0) AS DECIMAL(22,2)) AS total_revenue,
       CAST(COALESCE(k.total_orders, 0) AS BIGINT) AS total_orders
FROM dim_date d LEFT JOIN k ON d.date_key = k.date_key ORDER BY d.full_date
"""


def iso_weekday(d):
    """ISO weekday number: 1 for Monday to 7 for Sunday."""
    return (F.weekday(d) + 1).cast("int")


def weekday_revenue(star: Star) -> DataFrame:
    """Revenue and lines per ISO weekday, with the average revenue per calendar day."""
    days = star.dim_date.select("date_key", iso_weekday("full_date").alias("weekday_num"))
    per_key = star.fact_sales.groupBy("date_key").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    sales = per_key.join(bounded_broadcast(star, "dim_date", days), "date_key").groupBy("weekday_num").agg(
        F.sum("revenue").alias("total_revenue"), F.sum("lines").alias("line_count")
    )
    calendar = days.groupBy("weekday_num").agg(F.count(F.lit(1)).alias("calendar_days"))
    out = calendar.join(sales, "weekday_num", "left")
    revenue = F.coalesce("total_revenue", F.lit(0)).cast(REVENUE_SUM)
    return out.select(
        "weekday_num",
        revenue.alias("total_revenue"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.col("calendar_days").cast("long").alias("calendar_days"),
        ratio(revenue, "calendar_days").alias("avg_daily_revenue"),
    ).transform(sorted_by("weekday_num"))


WEEKDAY_REVENUE_SQL = """
WITH days AS (SELECT date_key, CAST(isodow(full_date) AS INTEGER) AS weekday_num FROM dim_date),
s AS (SELECT d.weekday_num, SUM(f.revenue) AS total_revenue, COUNT(*) AS line_count
      FROM fact_sales f JOIN days d ON f.date_key = d.date_key GROUP BY d.weekday_num),
c AS (SELECT weekday_num, COUNT(*) AS calendar_days FROM days GROUP BY weekday_num)
SELECT c.weekday_num, CAST(COALESCE(s.total_revenue, 0) AS DECIMAL(22,2)) AS total_revenue,
       CAST(COALESCE(s.line_count, 0) AS BIGINT) AS line_count, CAST(c.calendar_days AS BIGINT) AS calendar_days,
       CAST(COALESCE(s.total_revenue, 0) AS DOUBLE) / CAST(c.calendar_days AS DOUBLE) AS avg_daily_revenue
FROM c LEFT JOIN s ON c.weekday_num = s.weekday_num ORDER BY c.weekday_num
"""


def product_first_last_sale(star: Star) -> DataFrame:
    """First and last sale day, lines and active days of every product with dated sales."""
    lines = star.fact_sales.select("product_id", "date_key").where(F.col("product_id").isNotNull())
    lines = join_dims(lines, star, "inner", date=["full_date"])
    return lines.groupBy("product_id").agg(
        F.min("full_date").alias("first_sale_date"),
        F.max("full_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("full_date").alias("active_days"),
    )


PRODUCT_FIRST_LAST_SALE_SQL = """
SELECT f.product_id, MIN(d.full_date) AS first_sale_date, MAX(d.full_date) AS last_sale_date,
       COUNT(*) AS line_count, COUNT(DISTINCT d.full_date) AS active_days
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
WHERE f.product_id IS NOT NULL GROUP BY f.product_id
"""


def products_without_sales(star: Star, days: int = 90) -> DataFrame:
    """Catalog products with no dated sale in the last ``days`` calendar days.

    The window ends on the calendar's last day, both ends included. last_sale_date is the
    product's latest dated sale (necessarily before the window), NULL if it never sold.
    """
    window_start = star.dim_date.agg(F.date_sub(F.max("full_date"), days - 1)).scalar()
    sold = join_dims(
        star.fact_sales.select("product_id", "date_key").where(F.col("product_id").isNotNull()),
        star,
        "inner",
        date=["full_date"],
    ).groupBy("product_id").agg(F.max("full_date").alias("last_sale_date"))
    products = star.dim_product.select("product_id").distinct()
    out = products.join(sold, "product_id", "left")
    return out.where(F.col("last_sale_date").isNull() | (F.col("last_sale_date") < window_start)).select(
        "product_id", "last_sale_date"
    )


PRODUCTS_WITHOUT_SALES_SQL = """
WITH s AS (SELECT f.product_id, MAX(d.full_date) AS last_sale_date
           FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
           WHERE f.product_id IS NOT NULL GROUP BY f.product_id),
w AS (SELECT CAST(MAX(full_date) - INTERVAL 89 DAY AS DATE) AS start_day FROM dim_date)
SELECT p.product_id, s.last_sale_date
FROM (SELECT DISTINCT product_id FROM dim_product) p LEFT JOIN s ON p.product_id = s.product_id, w
WHERE s.last_sale_date IS NULL OR s.last_sale_date < w.start_day
"""


def top_products_per_category(star: Star, k: int = 3) -> DataFrame:
    """The k products with most revenue in each category, ranked within the category."""
    cats = star.dim_product.select("product_id", "category").where(F.col("category").isNotNull()).distinct()
    lines = star.fact_sales.select("product_id", "revenue").join(
        bounded_broadcast(star, "dim_product", cats), "product_id"
    )
    g = lines.groupBy("category", "product_id").agg(F.sum("revenue").alias("total_revenue"))
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc()]
    ranked = top_k_per_group(g, ["category"], order, k, "product_rank", salt="product_id")
    return ranked.select(
        "category", "product_rank", "product_id", "total_revenue"
    ).transform(sorted_by("category", "product_rank"))


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH c AS (SELECT DISTINCT product_id, category FROM dim_product WHERE category IS NOT NULL),
g AS (SELECT c.category, f.product_id, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS total_revenue
      FROM fact_sales f JOIN c ON f.product_id = c.product_id GROUP BY c.category, f.product_id),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST, product_id) AS INTEGER)
        AS product_rank FROM g)
SELECT category, product_rank, product_id, total_revenue FROM r WHERE product_rank <= 3
"""

# Cumulative revenue share limits of the ABC classes.
ABC_LIMITS = (("A", "0.80"), ("B", "0.95"))


def product_abc_class(star: Star) -> DataFrame:
    """ABC class of each product with positive revenue by cumulative revenue share."""
    per_product = (
        star.fact_sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("revenue").alias("total_revenue"))
        .where(F.col("total_revenue") > 0)
    )
    per_product = materialize(per_product)
    running = global_running_sum(per_product, "total_revenue", "product_id", name="_running", stored=True)
    total = per_product.agg(F.sum("total_revenue")).scalar()
    out = running.withColumn("_total", total)
    before = F.col("_running") - F.col("total_revenue")
    cls = F.lit("C")
    for label, limit in reversed(ABC_LIMITS):
        cls = F.when(before < F.col("_total") * F.lit(limit).cast("decimal(3,2)"), F.lit(label)).otherwise(cls)
    return out.select(
        "product_id",
        "total_revenue",
        ratio("_running", "_total").alias("cumulative_share"),
        cls.alias("abc_class"),
    )


PRODUCT_ABC_CLASS_SQL = """
WITH p AS (SELECT product_id, CAST(SUM(revenue) AS DECIMAL(22,2)) AS total_revenue
           FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id HAVING SUM(revenue) > 0),
r AS (SELECT *, SUM(total_revenue) OVER (ORDER BY total_revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
             SUM(total_revenue) OVER () AS total FROM p)
SELECT product_id, total_revenue, CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN running - total_revenue < total * 0.80 THEN 'A'
            WHEN running - total_revenue < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""


def revenue_reconciliation(star: Star) -> DataFrame:
    """How much revenue each reporting grain keeps, loses or double counts.

    One pass over the fact: each line carries how many rows of each dimension match its
    key (0 when none), so a grain's grouped revenue is sum(revenue x matches).
    """
    fact = star.fact_sales.select("date_key", "product_id", "region_id", "revenue")
    for dim, key, name in (
        ("dim_date", "date_key", "_dm"),
        ("dim_product", "product_id", "_pm"),
        ("dim_region", "region_id", "_rm"),
    ):
        matches = star.table(dim).groupBy(key).agg(F.count(F.lit(1)).alias(name))
        fact = fact.join(bounded_broadcast(star, dim, matches), key, "left")
    rev = F.col("revenue")
    sums = fact.agg(
        F.sum(rev).alias("total"),
        F.sum(rev * F.coalesce("_dm", F.lit(0))).cast(REVENUE_SUM).alias("month"),
        F.sum(rev * F.coalesce("_pm", F.lit(0))).cast(REVENUE_SUM).alias("category"),
        F.sum(rev * F.coalesce("_rm", F.lit(0))).cast(REVENUE_SUM).alias("region"),
    )
    sums = sums.withColumn("segment", F.col("total")).withColumn("channel", F.col("total"))
    grains = ["total", "month", "category", "region", "segment", "channel"]
    long = sums.withColumn("_fact", F.col("total")).unpivot("_fact", grains, "grain", "grouped_revenue")
    return long.select(
        "grain",
        F.col("grouped_revenue").cast(REVENUE_SUM).alias("grouped_revenue"),
        F.col("_fact").cast(REVENUE_SUM).alias("fact_revenue"),
        (F.col("_fact") - F.col("grouped_revenue")).cast("decimal(23,2)").alias("gap"),
    )


REVENUE_RECONCILIATION_SQL = """
WITH t AS (SELECT SUM(revenue) AS fact_revenue FROM fact_sales),
g AS (
  SELECT 'total' AS grain, (SELECT SUM(revenue) FROM fact_sales) AS grouped_revenue
  UNION ALL SELECT 'month', (SELECT SUM(f.revenue) FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key)
  UNION ALL SELECT 'category', (SELECT SUM(f.revenue) FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id)
  UNION ALL SELECT 'region', (SELECT SUM(f.revenue) FROM fact_sales f JOIN dim_region r ON f.region_id = r.region_id)
  UNION ALL SELECT 'segment', (SELECT SUM(revenue) FROM fact_sales)
  UNION ALL SELECT 'channel', (SELECT SUM(revenue) FROM fact_sales))
SELECT g.grain, CAST(g.grouped_revenue AS DECIMAL(22,2)) AS grouped_revenue, CAST(t.fact_revenue AS DECIMAL(22,2)) AS fact_revenue,
       CAST(t.fact_revenue - g.grouped_revenue AS DECIMAL(23,2)) AS gap
FROM g, t
"""


def lateness_class(days):
    return (
        F.when(days.isNull(), "undated")
        .when(days <= 1, "on_time")
        .when(days <= 30, "late")
        .otherwise("very_late")
    )


def late_arrival_report(star: Star) -> DataFrame:
    """Rows and revenue per UTC load day and lateness class."""
    days = bounded_broadcast(star, "dim_date", star.dim_date.select("date_key", "full_date"))
    lines = star.fact_sales.select("date_key", "loaded_at", "revenue").join(days, "date_key", "left")
    load_date = utc_date("loaded_at")
    lines = lines.select(
        load_date.alias("load_date"),
        lateness_class(F.datediff(load_date, F.col("full_date"))).alias("lateness"),
        "revenue",
    )
    return lines.groupBy("load_date", "lateness").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("revenue").cast(REVENUE_SUM).alias("revenue")
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH l AS (
  SELECT CAST(timezone('UTC', f.loaded_at) AS DATE) AS load_date, d.full_date, f.revenue
  FROM fact_sales f LEFT JOIN dim_date d ON f.date_key = d.date_key)
SELECT load_date,
       CASE WHEN full_date IS NULL THEN 'undated' WHEN load_date - full_date <= 1 THEN 'on_time'
            WHEN load_date - full_date <= 30 THEN 'late' ELSE 'very_late' END AS lateness,
       COUNT(*) AS row_count, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue
FROM l GROUP BY 1, 2
"""


def duplicate_delivery_report(star: Star) -> DataFrame:
    """Per UTC load day: stored rows, extra copies of identical rows, and corrections.

    Identical rows share (sales_id, loaded_at). Copies collapse in one aggregation; the
    first load of each sales_id comes from another aggregation joined back by sales_id
    (no window, so a line delivered very often does not land in one task).
    """
    deliveries = star.fact_sales.groupBy("sales_id", "loaded_at").agg(F.count(F.lit(1)).alias("_copies"))
    first = star.fact_sales.groupBy("sales_id").agg(F.min("loaded_at").alias("_first"))
    d = deliveries.join(first, "sales_id")
    return d.groupBy(utc_date("loaded_at").alias("load_date")).agg(
        F.sum("_copies").cast("long").alias("row_count"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeat_rows"),
        F.count_if(F.col("loaded_at") > F.col("_first")).cast("long").alias("correction_rows"),
    )


DUPLICATE_DELIVERY_REPORT_SQL = """
WITH d AS (SELECT sales_id, loaded_at, COUNT(*) AS copies FROM fact_sales GROUP BY sales_id, loaded_at),
fst AS (SELECT sales_id, MIN(loaded_at) AS first_load FROM fact_sales GROUP BY sales_id)
SELECT CAST(timezone('UTC', d.loaded_at) AS DATE) AS load_date, CAST(SUM(copies) AS BIGINT) AS row_count,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeat_rows,
       CAST(COUNT(CASE WHEN d.loaded_at > fst.first_load THEN 1 END) AS BIGINT) AS correction_rows
FROM d JOIN fst ON d.sales_id = fst.sales_id GROUP BY 1
"""


def reprice_lines(star: Star) -> DataFrame:
    """Each line's revenue recomputed from list price, discount and the month factor."""
    lines = star.fact_sales.select("sales_id", "loaded_at", "product_id", "date_key", "quantity", "discount_pct")
    lines = with_list_price(lines, star)
    lines = lines.join(bounded_broadcast(star, "dim_date", star.dim_date.select("date_key", "month_num")), "date_key", "left")
    factor = month_factor("month_num")
    exact = F.col("quantity") * F.col("list_price") * (F.lit(1) - F.col("discount_pct")) * factor
    return lines.select(
        "sales_id",
        "loaded_at",
        "list_price",
        factor.alias("month_factor"),
        F.round(exact, 2).cast("decimal(12,2)").alias("repriced_revenue"),
    )


REPRICE_LINES_SQL = f"""
WITH l AS (
  SELECT f.sales_id, f.loaded_at, lp.list_price, f.quantity, f.discount_pct,
         CAST(CASE WHEN d.month_num IN (7, 8, 9) THEN 0.84 WHEN d.month_num IN (11, 12) THEN 1.06
                   WHEN d.month_num IS NOT NULL THEN 1.00 END AS DECIMAL(3,2)) AS month_factor
  FROM fact_sales f
  LEFT JOIN ({LIST_PRICES_SQL}) lp ON f.product_id = lp.product_id
  LEFT JOIN dim_date d ON f.date_key = d.date_key)
SELECT sales_id, loaded_at, list_price, month_factor,
       CAST(round(CAST(quantity AS DECIMAL(38,6)) * list_price * (1 - discount_pct) * month_factor, 2) AS DECIMAL(12,2))
         AS repriced_revenue
FROM l
"""


def price_deviation_lines(star: Star) -> DataFrame:
    """Lines charged a price other than their product's unambiguous list price."""
    lines = star.fact_sales.select("sales_id", "loaded_at", "product_id", "unit_price")
    lines = with_list_price(lines, star).where(
        F.col("list_price").isNotNull() & (F.col("unit_price") != F.col("list_price"))
    )
    return lines.select(
        "sales_id",
        "loaded_at",
        "product_id",
        "unit_price",
        "list_price",
        pct_change("unit_price", "list_price").alias("deviation_pct"),
    )


PRICE_DEVIATION_LINES_SQL = f"""
SELECT f.sales_id, f.loaded_at, f.product_id, f.unit_price, lp.list_price,
       {q.pct_change('f.unit_price', 'lp.list_price')} AS deviation_pct
FROM fact_sales f JOIN ({LIST_PRICES_SQL}) lp ON f.product_id = lp.product_id
WHERE lp.list_price IS NOT NULL AND f.unit_price <> lp.list_price
"""
