"""Small queries over the star, one per building block of the reports.

Each shows one operator (a scan, projection, filter, join, aggregate, window, sort,
scalar function, measure or generation step) applied to the stored tables, so every
block can be run and checked on its own at full table size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkpi.functions.columns import (
    date_key,
    format_money,
    month_factor,
    pct_change,
    quarter_num,
    ratio,
    uniform,
    year_month,
)
from starkpi.functions.dates import date_dimension
from starkpi.operators.generate import SEGMENTS, normalize_weights, pick_by_counts, pick_uniform, redraw_within_month
from starkpi.operators.joins import join_dims, with_list_price
from starkpi.operators.measures import calendar_period_measures, evaluate, monthly_revenue_by_start, shift_period
from starkpi.operators.windows import top_k, with_dense_rank, with_previous
from starkpi.plans import kpis
from starkpi.plans import sqltext as q
from starkpi.plans.kpi_job import kpi_tables, stored_model
from starkpi.schema import SCHEMAS, TABLES
from starkpi.sources import csv as csv_io
from starkpi.star import Star, conform

# --- scans, sources and sinks ----------------------------------------------------------


def csv_scan_inferred(spark: SparkSession, star: Star, folder: str) -> DataFrame:
    """The fact written as headed CSV and read back with inferred column types."""
    csv_io.write_table(star.fact_sales, f"{folder}/fact_sales")
    return csv_io.read_csv(spark, f"{folder}/fact_sales")


def csv_scan_dates(spark: SparkSession, star: Star, folder: str) -> DataFrame:
    """The calendar written as CSV and read back with its two date columns parsed."""
    csv_io.write_table(star.dim_date, f"{folder}/dim_date")
    return csv_io.read_csv(spark, f"{folder}/dim_date", ["full_date", "month_start"])


CSV_SCAN_DATES_SQL = "SELECT * FROM dim_date"


def csv_load_star(spark: SparkSession, star: Star, folder: str) -> DataFrame:
    """The four tables exported as CSV and loaded under their declared types; the fact."""
    csv_io.export_star(star, folder)
    return csv_io.load_star_csv(spark, folder).fact_sales


CSV_LOAD_STAR_SQL = "SELECT * FROM fact_sales"


def save_star(spark: SparkSession, star: Star, database: str, root: str) -> None:
    """Recreate the four typed tables: drop the fact first (it references the
    dimensions), then write each table under ``root`` as a catalog table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    for name in ("fact_sales", "dim_date", "dim_product", "dim_region"):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    for name in ("dim_date", "dim_product", "dim_region", "fact_sales"):
        star.table(name).write.mode("overwrite").option("path", f"{root}/{name}").saveAsTable(f"{database}.{name}")


def table_recreate(spark: SparkSession, star: Star, root: str, database: str = "starkpi_star") -> DataFrame:
    """Recreate the star as catalog tables and return the fact table as stored."""
    save_star(spark, star, database, root)
    return spark.table(f"{database}.fact_sales")


TABLE_RECREATE_SQL = "SELECT * FROM fact_sales"


def product_dimension(spark: SparkSession, rows) -> DataFrame:
    """The product dimension from supplied rows (tuples or a DataFrame), typed as declared."""
    df = rows if isinstance(rows, DataFrame) else spark.createDataFrame(rows, SCHEMAS["dim_product"])
    return conform(df, "dim_product")


def region_dimension(spark: SparkSession, rows) -> DataFrame:
    """The region dimension from supplied rows (tuples or a DataFrame), typed as declared."""
    df = rows if isinstance(rows, DataFrame) else spark.createDataFrame(rows, SCHEMAS["dim_region"])
    return conform(df, "dim_region")


DIM_PRODUCT_BUILD_SQL = "SELECT * FROM dim_product"
DIM_REGION_BUILD_SQL = "SELECT * FROM dim_region"


def csv_export_star(spark: SparkSession, star: Star, folder: str) -> DataFrame:
    """Write the four raw tables as headed CSV; return the rows each file holds, read back."""
    csv_io.export_star(star, folder)
    counts = [
        csv_io.read_table(spark, f"{folder}/{name}", SCHEMAS[name]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


CSV_EXPORT_STAR_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}" for t in TABLES)


def csv_export_kpis(spark: SparkSession, star: Star, folder: str) -> DataFrame:
    """Write the five KPI tables as headed CSV in report order; return rows per export."""
    exports = kpi_tables(stored_model(star, folder))
    csv_io.export_reports(exports, folder)
    counts = [
        spark.read.option("header", "true").csv(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("export_name"), "rows"
        )
        for name in exports
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


CSV_EXPORT_KPIS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS export_name, COUNT(*) AS rows FROM ({sql})"
    for name, sql in (
        ("monthly_kpis", kpis.MONTHLY_KPIS_SQL),
        ("category_performance", kpis.CATEGORY_PERFORMANCE_SQL),
        ("regional_performance", kpis.REGIONAL_PERFORMANCE_SQL),
        ("top_products", kpis.TOP_PRODUCTS_SQL),
        ("quarterly_performance", kpis.QUARTERLY_PERFORMANCE_SQL),
    )
)

# --- projections, filters and predicates --------------------------------------------------


def project_columns(star: Star) -> DataFrame:
    """Choose, reorder and rename fact columns."""
    return star.fact_sales.select(
        "sales_id", "loaded_at", F.col("order_id").alias("order_number"), F.col("revenue").alias("line_revenue")
    )


PROJECT_COLUMNS_SQL = "SELECT sales_id, loaded_at, order_id AS order_number, revenue AS line_revenue FROM fact_sales"


def derive_columns(star: Star) -> DataFrame:
    """Gross value, discount value and net value of each line, in exact decimals."""
    gross = F.col("quantity") * F.col("unit_price")
    return star.fact_sales.select(
        "sales_id",
        "loaded_at",
        gross.alias("gross_value"),
        (gross * F.col("discount_pct")).alias("discount_value"),
        (gross - gross * F.col("discount_pct")).alias("net_value"),
    )


DERIVE_COLUMNS_SQL = """
SELECT sales_id, loaded_at, quantity * unit_price AS gross_value, quantity * unit_price * discount_pct AS discount_value,
       quantity * unit_price - quantity * unit_price * discount_pct AS net_value
FROM fact_sales
"""


def filter_compare(star: Star) -> DataFrame:
    """Lines sold at full price (discount equal to zero) outside the 'Online' channel."""
    return star.fact_sales.where((F.col("discount_pct") == 0) & (F.col("sales_channel") != "Online"))


FILTER_COMPARE_SQL = "SELECT * FROM fact_sales WHERE discount_pct = 0 AND sales_channel <> 'Online'"


def case_quarter_num(star: Star) -> DataFrame:
    """Each calendar day's quarter label mapped to its number (NULL for other labels)."""
    return star.dim_date.select("date_key", "quarter_label", quarter_num("quarter_label").alias("quarter_num"))


CASE_QUARTER_NUM_SQL = """
SELECT date_key, quarter_label,
       CAST(CASE quarter_label WHEN 'Q1' THEN 1 WHEN 'Q2' THEN 2 WHEN 'Q3' THEN 3 WHEN 'Q4' THEN 4 END AS INTEGER) AS quarter_num
FROM dim_date
"""


def case_in_list(star: Star) -> DataFrame:
    """Each calendar day's seasonal price factor, chosen by month membership."""
    return star.dim_date.select("date_key", "month_num", month_factor("month_num").alias("month_factor"))


CASE_IN_LIST_SQL = """
SELECT date_key, month_num, CAST(CASE WHEN month_num IN (7, 8, 9) THEN 0.84 WHEN month_num IN (11, 12) THEN 1.06
       WHEN month_num IS NOT NULL THEN 1.00 END AS DECIMAL(3,2)) AS month_factor FROM dim_date
"""

# Months whose revenue beats the average month, written as a common table expression.
CTE_TEXT = """
WITH monthly AS (
  SELECT d.year, d.month_num, SUM(f.revenue) AS revenue
  FROM {fact} f JOIN {dates} d ON f.date_key = d.date_key
  GROUP BY d.year, d.month_num)
SELECT year, month_num, revenue FROM monthly
WHERE revenue > (SELECT AVG(revenue) FROM monthly)
"""


def cte_compose(star: Star) -> DataFrame:
    """Months above the average month, via Spark SQL over the star's DataFrames."""
    return star.spark.sql(CTE_TEXT, fact=star.fact_sales, dates=star.dim_date)


CTE_COMPOSE_SQL = CTE_TEXT.format(fact="fact_sales", dates="dim_date").replace(
    "SUM(f.revenue) AS revenue", "CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue"
)

# --- joins -----------------------------------------------------------------------------------


def join_inner_dim(star: Star) -> DataFrame:
    """Each line with its region's name; lines with no region row drop out."""
    lines = star.fact_sales.select("sales_id", "loaded_at", "region_id")
    return join_dims(lines, star, "inner", region=["region_name"]).select("sales_id", "loaded_at", "region_name")


JOIN_INNER_DIM_SQL = """
SELECT f.sales_id, f.loaded_at, r.region_name FROM fact_sales f JOIN dim_region r ON f.region_id = r.region_id
"""


def join_inner_star(star: Star) -> DataFrame:
    """Each line with its region's name and its sale day (both must match)."""
    lines = star.fact_sales.select("sales_id", "loaded_at", "region_id", "date_key")
    return join_dims(lines, star, "inner", region=["region_name"], date=["full_date"]).select(
        "sales_id", "loaded_at", "region_name", "full_date"
    )


JOIN_INNER_STAR_SQL = """
SELECT f.sales_id, f.loaded_at, r.region_name, d.full_date
FROM fact_sales f JOIN dim_region r ON f.region_id = r.region_id JOIN dim_date d ON f.date_key = d.date_key
"""


def join_period_shift(star: Star, months: int = 1) -> DataFrame:
    """Each calendar month's revenue paired with the revenue ``months`` months earlier."""
    monthly = monthly_revenue_by_start(star.fact_sales.select("date_key", "revenue"), star)
    cal = star.dim_date.select("year", "month_num", "month_start").distinct()
    out = cal.join(monthly, "month_start", "left").join(
        shift_period(monthly, months, "revenue", "shifted_revenue"), "month_start", "left"
    )
    return out.where(F.col("revenue").isNotNull() | F.col("shifted_revenue").isNotNull()).select(
        "year", "month_num", "revenue", "shifted_revenue"
    )


JOIN_PERIOD_SHIFT_SQL = """
WITH m AS (SELECT d.month_start, SUM(f.revenue) AS revenue FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
           GROUP BY d.month_start),
c AS (SELECT DISTINCT year, month_num, month_start FROM dim_date)
SELECT c.year, c.month_num, CAST(a.revenue AS DECIMAL(22,2)) AS revenue, CAST(b.revenue AS DECIMAL(22,2)) AS shifted_revenue
FROM c LEFT JOIN m a ON a.month_start = c.month_start
LEFT JOIN m b ON b.month_start = CAST(c.month_start - INTERVAL 1 MONTH AS DATE)
WHERE a.revenue IS NOT NULL OR b.revenue IS NOT NULL
"""

# --- aggregations ----------------------------------------------------------------------------


def agg_sum_by(star: Star) -> DataFrame:
    """Revenue and units per region_id and sales channel, as stored."""
    return star.fact_sales.groupBy("region_id", "sales_channel").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").cast("long").alias("units")
    )


AGG_SUM_BY_SQL = """
SELECT region_id, sales_channel, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units
FROM fact_sales GROUP BY region_id, sales_channel
"""


def agg_count_distinct(star: Star) -> DataFrame:
    """Exact distinct orders per customer segment."""
    return evaluate(star, ["customer_segment"], measures=["total_orders"])


AGG_COUNT_DISTINCT_SQL = "SELECT customer_segment, COUNT(DISTINCT order_id) AS total_orders FROM fact_sales GROUP BY 1"


def agg_multi_measure(star: Star) -> DataFrame:
    """Revenue, distinct orders, units and order value per calendar year in one pass."""
    return evaluate(star, ["year"])


AGG_MULTI_MEASURE_SQL = f"""
SELECT d.year, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS total_revenue, COUNT(DISTINCT f.order_id) AS total_orders,
       CAST(SUM(f.quantity) AS BIGINT) AS total_units, {q.ratio('SUM(f.revenue)', 'COUNT(DISTINCT f.order_id)')} AS avg_order_value
FROM fact_sales f LEFT JOIN (SELECT DISTINCT date_key, year FROM dim_date) d ON f.date_key = d.date_key GROUP BY d.year
"""


def agg_global(star: Star) -> DataFrame:
    """Whole-table row count and revenue."""
    return star.fact_sales.agg(F.count(F.lit(1)).alias("total_rows"), F.sum("revenue").alias("total_revenue"))


AGG_GLOBAL_SQL = "SELECT COUNT(*) AS total_rows, CAST(SUM(revenue) AS DECIMAL(22,2)) AS total_revenue FROM fact_sales"


def agg_filtered_max(star: Star) -> DataFrame:
    """Largest line revenue among full-price lines and among discounted lines."""
    return star.fact_sales.agg(
        F.max(F.when(F.col("discount_pct") == 0, F.col("revenue"))).alias("max_full_price_revenue"),
        F.max(F.when(F.col("discount_pct") > 0, F.col("revenue"))).alias("max_discounted_revenue"),
    )


AGG_FILTERED_MAX_SQL = """
SELECT MAX(CASE WHEN discount_pct = 0 THEN revenue END) AS max_full_price_revenue,
       MAX(CASE WHEN discount_pct > 0 THEN revenue END) AS max_discounted_revenue FROM fact_sales
"""

# --- windows ---------------------------------------------------------------------------------


def _yearly(star: Star) -> DataFrame:
    lines = join_dims(star.fact_sales.select("date_key", "revenue"), star, "inner", date=["year"])
    return lines.groupBy("year").agg(F.sum("revenue").alias("revenue"))


def win_lag(star: Star) -> DataFrame:
    """Yearly revenue with the previous year's row (NULL on the first)."""
    return with_previous(_yearly(star), "revenue", ["year"], "previous_revenue").orderBy("year")


WIN_LAG_SQL = """
WITH y AS (SELECT d.year, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue FROM fact_sales f JOIN dim_date d
           ON f.date_key = d.date_key GROUP BY d.year)
SELECT year, revenue, LAG(revenue) OVER (ORDER BY year) AS previous_revenue FROM y ORDER BY year
"""


def _regional(star: Star) -> DataFrame:
    lines = join_dims(star.fact_sales.select("region_id", "revenue"), star, "inner", region=["region_name"])
    return lines.groupBy("region_name").agg(F.sum("revenue").alias("revenue"))


def win_share_of_total(star: Star) -> DataFrame:
    """Each region's percent of all region revenue (a window over the whole result)."""
    total = F.sum("revenue").over(Window.partitionBy())
    share = F.when(total != 0, F.lit(100.0) * F.col("revenue").cast("double") / total.cast("double"))
    return _regional(star).withColumn("share_pct", share)


WIN_SHARE_OF_TOTAL_SQL = f"""
WITH r AS (SELECT g.region_name, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue FROM fact_sales f
           JOIN dim_region g ON f.region_id = g.region_id GROUP BY g.region_name),
t AS (SELECT *, SUM(revenue) OVER () AS total FROM r)
SELECT region_name, revenue, {q.pct('revenue', 'total')} AS share_pct FROM t
"""


def win_dense_rank(star: Star) -> DataFrame:
    """Regions ranked by revenue: ties share a rank, no gaps."""
    return with_dense_rank(_regional(star), "revenue", "revenue_rank")


WIN_DENSE_RANK_SQL = """
WITH r AS (SELECT g.region_name, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue FROM fact_sales f
           JOIN dim_region g ON f.region_id = g.region_id GROUP BY g.region_name)
SELECT region_name, revenue, CAST(DENSE_RANK() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM r
"""

# --- sorts, limits and top-k ---------------------------------------------------------------------


def sort_ascending(star: Star) -> DataFrame:
    """All lines in sale-day then sales_id order; the sort keys need not be output."""
    return star.fact_sales.orderBy("date_key", "sales_id", "loaded_at").select("sales_id", "loaded_at", "revenue")


SORT_ASCENDING_SQL = "SELECT sales_id, loaded_at, revenue FROM fact_sales ORDER BY date_key, sales_id, loaded_at"


def sort_mixed(star: Star) -> DataFrame:
    """Per category and product: revenue, category ascending, revenue descending."""
    lines = join_dims(star.fact_sales.select("product_id", "revenue"), star, "inner", product=["category"])
    g = lines.groupBy("category", "product_id").agg(F.sum("revenue").alias("revenue"))
    return g.orderBy(F.col("category").asc(), F.col("revenue").desc_nulls_last(), F.col("product_id").asc())


SORT_MIXED_SQL = """
SELECT p.category, f.product_id, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2
"""


def top_k_lines(star: Star, k: int = 10) -> DataFrame:
    """The k lines with the largest revenue (ties by sales_id, then load time)."""
    return top_k(
        star.fact_sales.select("sales_id", "loaded_at", "revenue"),
        k,
        [F.col("revenue").desc_nulls_last(), F.col("sales_id").asc(), F.col("loaded_at").asc()],
    )


TOP_K_SQL = """
SELECT sales_id, loaded_at, revenue FROM fact_sales ORDER BY revenue DESC NULLS LAST, sales_id, loaded_at LIMIT 10
"""


def first_match(star: Star) -> DataFrame:
    """Per region_id: the revenue of its earliest-loaded full-price line."""
    full = star.fact_sales.where((F.col("discount_pct") == 0) & F.col("region_id").isNotNull())
    return full.groupBy("region_id").agg(
        F.min_by("revenue", F.struct("loaded_at", "sales_id")).alias("first_full_price_revenue")
    )


FIRST_MATCH_SQL = """
SELECT region_id, arg_min(revenue, (loaded_at, sales_id)) AS first_full_price_revenue
FROM fact_sales WHERE discount_pct = 0 AND region_id IS NOT NULL GROUP BY region_id
"""

# --- scalar functions ------------------------------------------------------------------------------


def fn_concat(star: Star) -> DataFrame:
    """Year and quarter joined into one label per calendar day, e.g. '2023-Q3'."""
    return star.dim_date.select("date_key", F.concat_ws("-", F.col("year").cast("string"), "quarter_label").alias("year_quarter"))


FN_CONCAT_SQL = "SELECT date_key, concat_ws('-', CAST(year AS VARCHAR), quarter_label) AS year_quarter FROM dim_date"


def fn_zero_pad(star: Star) -> DataFrame:
    """'YYYY-MM' with a two-digit month for each calendar day."""
    return star.dim_date.select("date_key", year_month("year", "month_num").alias("year_month"))


FN_ZERO_PAD_SQL = "SELECT date_key, CAST(year AS VARCHAR) || '-' || lpad(CAST(month_num AS VARCHAR), 2, '0') AS year_month FROM dim_date"


def fn_cast(star: Star) -> DataFrame:
    """Line values converted between integer, text and floating point."""
    return star.fact_sales.select(
        "sales_id",
        "loaded_at",
        F.col("quantity").cast("string").alias("quantity_text"),
        F.col("date_key").cast("string").alias("date_text"),
        F.col("revenue").cast("double").alias("revenue_double"),
    )


FN_CAST_SQL = """
SELECT sales_id, loaded_at, CAST(quantity AS VARCHAR) AS quantity_text, CAST(date_key AS VARCHAR) AS date_text,
       CAST(revenue AS DOUBLE) AS revenue_double FROM fact_sales
"""


def fn_round_money(star: Star) -> DataFrame:
    """Net unit price after discount, rounded half away from zero to cents."""
    net = F.col("unit_price") * (F.lit(1) - F.col("discount_pct"))
    return star.fact_sales.select("sales_id", "loaded_at", F.round(net, 2).cast("decimal(10,2)").alias("net_unit_price"))


FN_ROUND_MONEY_SQL = """
SELECT sales_id, loaded_at, CAST(round(unit_price * (1 - discount_pct), 2) AS DECIMAL(10,2)) AS net_unit_price FROM fact_sales
"""


def fn_safe_divide(star: Star) -> DataFrame:
    """Revenue per unit of each line; NULL when the quantity is zero or missing."""
    return star.fact_sales.select("sales_id", "loaded_at", ratio("revenue", "quantity").alias("revenue_per_unit"))


FN_SAFE_DIVIDE_SQL = f"SELECT sales_id, loaded_at, {q.ratio('revenue', 'quantity')} AS revenue_per_unit FROM fact_sales"


def fn_pct_change(star: Star) -> DataFrame:
    """Percent difference of each line's charged price from its product's list price."""
    lines = with_list_price(star.fact_sales.select("sales_id", "loaded_at", "product_id", "unit_price"), star)
    return lines.select("sales_id", "loaded_at", pct_change("unit_price", "list_price").alias("price_change_pct"))


FN_PCT_CHANGE_SQL = f"""
SELECT f.sales_id, f.loaded_at, {q.pct_change('f.unit_price', 'lp.list_price')} AS price_change_pct
FROM fact_sales f LEFT JOIN ({kpis.LIST_PRICES_SQL}) lp ON f.product_id = lp.product_id
"""


def fn_date_key(star: Star) -> DataFrame:
    """The yyyyMMdd key computed from each calendar day's date."""
    return star.dim_date.select("date_key", date_key("full_date").alias("computed_key"))


FN_DATE_KEY_SQL = """
SELECT date_key, CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS computed_key FROM dim_date
"""


def fn_date_parts(star: Star) -> DataFrame:
    """Year, quarter and month number of each calendar day."""
    d = F.col("full_date")
    return star.dim_date.select("date_key", F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"))


FN_DATE_PARTS_SQL = """
SELECT date_key, CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month FROM dim_date
"""


def fn_month_name(star: Star) -> DataFrame:
    """Three-letter month name of each calendar day."""
    return star.dim_date.select("date_key", F.date_format("full_date", "MMM").alias("month_name"))


FN_MONTH_NAME_SQL = "SELECT date_key, strftime(full_date, '%b') AS month_name FROM dim_date"


def fn_month_start(star: Star) -> DataFrame:
    """First day of each calendar day's month."""
    return star.dim_date.select("date_key", F.trunc("full_date", "month").alias("month_start"))


FN_MONTH_START_SQL = "SELECT date_key, CAST(date_trunc('month', full_date) AS DATE) AS month_start FROM dim_date"


def fn_date_shift(star: Star) -> DataFrame:
    """Each calendar day moved back one month and one quarter (clamped to month end)."""
    return star.dim_date.select(
        "date_key",
        F.add_months("full_date", -1).alias("month_earlier"),
        F.add_months("full_date", -3).alias("quarter_earlier"),
    )


FN_DATE_SHIFT_SQL = """
SELECT date_key, CAST(full_date - INTERVAL 1 MONTH AS DATE) AS month_earlier,
       CAST(full_date - INTERVAL 3 MONTH AS DATE) AS quarter_earlier FROM dim_date
"""


def fn_format_number(star: Star) -> DataFrame:
    """Region revenue as display text with thousands separators and a currency sign."""
    return _regional(star).select("region_name", format_money("revenue").alias("revenue_text"))


FN_FORMAT_NUMBER_SQL = """
SELECT g.region_name, '$' || format('{:,.2f}', CAST(SUM(f.revenue) AS DOUBLE)) AS revenue_text
FROM fact_sales f JOIN dim_region g ON f.region_id = g.region_id GROUP BY g.region_name
"""

# --- measures --------------------------------------------------------------------------------------

_MONTH = ["year", "month_num"]


def measure_total_revenue(star: Star) -> DataFrame:
    """Total revenue per calendar month, a measure evaluated at month grain."""
    return evaluate(star, _MONTH, measures=["total_revenue"])


def measure_total_orders(star: Star) -> DataFrame:
    """Distinct orders per calendar month, a measure evaluated at month grain."""
    return evaluate(star, _MONTH, measures=["total_orders"])


def measure_total_units(star: Star) -> DataFrame:
    """Units sold per calendar month, a measure evaluated at month grain."""
    return evaluate(star, _MONTH, measures=["total_units"])


def measure_avg_order_value(star: Star) -> DataFrame:
    """Average order value (revenue over distinct orders) per calendar month."""
    return evaluate(star, _MONTH, measures=["avg_order_value"])


def _calendar(star: Star, col: str) -> DataFrame:
    return calendar_period_measures(star).select("year", "month_num", col).where(F.col(col).isNotNull())


def measure_previous_month(star: Star) -> DataFrame:
    """Revenue of the previous calendar month, for each month that has a value."""
    return _calendar(star, "previous_month_revenue")


def measure_mom_growth(star: Star) -> DataFrame:
    """Month-over-month growth as a fraction against the previous calendar month."""
    return _calendar(star, "mom_growth")


def measure_previous_quarter(star: Star) -> DataFrame:
    """Revenue of the calendar month three months earlier, for each month."""
    return _calendar(star, "previous_quarter_revenue")


def measure_qoq_growth(star: Star) -> DataFrame:
    """Growth as a fraction against the calendar month three months earlier."""
    return _calendar(star, "qoq_growth")


def _measure_sql(col: str) -> str:
    from starkpi.plans.dashboard import measures_by_sql

    return f"SELECT year, month_num, {col} FROM ({measures_by_sql(_MONTH, None)}) m"


def _calendar_sql(col: str) -> str:
    from starkpi.plans.dashboard import CALENDAR_PERIOD_MEASURES_SQL

    return f"SELECT year, month_num, {col} FROM ({CALENDAR_PERIOD_MEASURES_SQL}) m WHERE {col} IS NOT NULL"


MEASURE_TOTAL_REVENUE_SQL = _measure_sql("total_revenue")
MEASURE_TOTAL_ORDERS_SQL = _measure_sql("total_orders")
MEASURE_TOTAL_UNITS_SQL = _measure_sql("total_units")
MEASURE_AVG_ORDER_VALUE_SQL = _measure_sql("avg_order_value")
MEASURE_PREVIOUS_MONTH_SQL = _calendar_sql("previous_month_revenue")
MEASURE_MOM_GROWTH_SQL = _calendar_sql("mom_growth")
MEASURE_PREVIOUS_QUARTER_SQL = _calendar_sql("previous_quarter_revenue")
MEASURE_QOQ_GROWTH_SQL = _calendar_sql("qoq_growth")

# --- calendar and generation steps ------------------------------------------------------------------


def dim_date_build(spark: SparkSession, star: Star) -> DataFrame:
    """A calendar rebuilt from the first to the last day the star's calendar covers."""
    span = star.dim_date.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi")).collect()[0]
    return date_dimension(spark, span["lo"], span["hi"])


DIM_DATE_BUILD_SQL = "SELECT * FROM dim_date"


def assign_uniform(star: Star, seed: int = 42) -> DataFrame:
    """Each line given a segment drawn uniformly and repeatably from its sales_id."""
    u = uniform(seed, "segment", F.col("sales_id"))
    return star.fact_sales.select("sales_id", "loaded_at", pick_uniform(u, SEGMENTS).alias("drawn_segment"))


def product_line_weights(star: Star) -> DataFrame:
    """Each product's share of the fact's lines: weights that sum to one."""
    counts = star.fact_sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return normalize_weights(counts, "lines").select("product_id", "weight")


NORMALIZE_WEIGHTS_SQL = """
SELECT product_id, CAST(COUNT(*) AS DOUBLE) / CAST(SUM(COUNT(*)) OVER () AS DOUBLE) AS weight
FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id
"""


def assign_weighted(star: Star, seed: int = 42) -> DataFrame:
    """Each line given a product drawn with probability proportional to product line counts."""
    counts = star.fact_sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    lines = star.fact_sales.select("sales_id", "loaded_at")
    drawn = pick_by_counts(lines, uniform(seed, "weighted_product", F.col("sales_id")), counts, "product_id")
    return drawn.select("sales_id", "loaded_at", F.col("product_id").alias("drawn_product_id"))


def redraw_days(star: Star, seed: int = 42) -> DataFrame:
    """Each line's sale day, kept or redrawn within its month by the month's weight."""
    lines = star.fact_sales.select("sales_id", "loaded_at", "date_key")
    return redraw_within_month(lines, star.dim_date, seed)
