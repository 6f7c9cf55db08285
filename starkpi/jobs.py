"""Runnable jobs: each takes a Spark session and the folder of a stored star.

A star folder holds ``dim_date``, ``dim_product``, ``dim_region`` and ``fact_sales`` as
Parquet. Every job loads the star lazily and returns a DataFrame; jobs that maintain
tables write them under the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkpi.operators.joins import sales_model
from starkpi.plans import (
    analysis,
    basics,
    baskets,
    campaigns,
    choices,
    cross_check,
    cube,
    current,
    dashboard,
    distinct_days,
    generation,
    kpi_refresh,
    kpis,
    labels,
    models,
    periods,
    quality,
    repair,
    reports,
    scorecards,
    sketches,
    stock,
    unusual_days,
)
from starkpi.star import load_star
from starkpi.streaming import jobs as streams
from starkpi.streaming import orders
from starkpi.sources import csv as csv_io
from starkpi.sources.layout import read_fact_layout, write_fact_layout
from starkpi.sources.warehouse import warehouse_load as load_warehouse
from starkpi.plans.kpi_job import run_kpis
from starkpi.workspace import job_dir


# --- period, category and region reports (inner joins, rounded ratios) ---------------

def monthly_sales(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue, distinct orders, units and rounded order value per calendar month."""
    return reports.monthly_sales(load_star(spark, star_dir))


def monthly_growth(spark: SparkSession, star_dir: str) -> DataFrame:
    """Month-over-month growth in percent against the previous month that had sales."""
    return reports.monthly_growth(load_star(spark, star_dir))


def category_contribution(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue and units per category with rounded percent share and dense rank."""
    return reports.category_contribution(load_star(spark, star_dir))


def region_quarter_sales(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue, distinct orders and units per region and quarter label, years pooled."""
    return reports.region_quarter_sales(load_star(spark, star_dir))


def top_products_by_revenue(spark: SparkSession, star_dir: str) -> DataFrame:
    """The k best (product_name, category) groups by revenue; ties broken by name, category."""
    return reports.top_products_by_revenue(load_star(spark, star_dir))


def quarterly_growth(spark: SparkSession, star_dir: str) -> DataFrame:
    """Quarter-over-quarter growth in percent, across year ends, over quarters with sales."""
    return reports.quarterly_growth(load_star(spark, star_dir))


def region_category_matrix(spark: SparkSession, star_dir: str) -> DataFrame:
    """Heat-map cells in long form; empty cells are absent."""
    return reports.region_category_matrix(load_star(spark, star_dir))


def region_category_share(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each category's percent share of its region's revenue, with a dense rank in the region."""
    return reports.region_category_share(load_star(spark, star_dir))


def yoy_monthly_growth(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each month's revenue against the same month a year earlier, in percent."""
    return reports.yoy_monthly_growth(load_star(spark, star_dir))


def running_ytd_revenue(spark: SparkSession, star_dir: str) -> DataFrame:
    """Year-to-date revenue per month with sales; the running total restarts each year."""
    return reports.running_ytd_revenue(load_star(spark, star_dir))


def rolling_3m_revenue(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue over each month and the two calendar months before it (not three rows)."""
    return reports.rolling_3m_revenue(load_star(spark, star_dir))


def category_rank_by_quarter(spark: SparkSession, star_dir: str) -> DataFrame:
    """Category revenue per year and quarter with a dense rank inside each quarter."""
    return reports.category_rank_by_quarter(load_star(spark, star_dir))


def seasonal_dip_by_region(spark: SparkSession, star_dir: str) -> DataFrame:
    """The quarter's revenue dip against the strongest other quarter, for every region."""
    return reports.seasonal_dip_by_region(load_star(spark, star_dir))


def product_seasonality_index(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per category and month of the year: pooled revenue against the category's average month."""
    return reports.product_seasonality_index(load_star(spark, star_dir))


def region_quarter_pivot(spark: SparkSession, star_dir: str) -> DataFrame:
    """Region by quarter revenue grid in wide form, years pooled."""
    return reports.region_quarter_pivot(load_star(spark, star_dir))


# --- KPI exports over the left-joined sales model (unrounded ratios) ------------------

def sales_model_wide(spark: SparkSession, star_dir: str) -> DataFrame:
    """Every fact line with its calendar, product and region attributes (left joins)."""
    return kpis.sales_model_wide(load_star(spark, star_dir))


def monthly_kpis(spark: SparkSession, star_dir: str) -> DataFrame:
    """Monthly totals, unrounded order value, previous month's revenue and growth."""
    return kpis.monthly_kpis(sales_model(load_star(spark, star_dir)))


def category_performance(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per category: revenue, units, distinct orders, unrounded share and dense rank."""
    return kpis.category_performance(sales_model(load_star(spark, star_dir)))


def regional_performance(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue, distinct orders and units per region and quarter label, years pooled."""
    return kpis.regional_performance(sales_model(load_star(spark, star_dir)))


def top_products(spark: SparkSession, star_dir: str) -> DataFrame:
    """The k (product_name, category) groups with most revenue in the model."""
    return kpis.top_products(sales_model(load_star(spark, star_dir)))


def quarterly_performance(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue per year and quarter with quarter_num, previous quarter and unrounded growth."""
    return kpis.quarterly_performance(sales_model(load_star(spark, star_dir)))


def quarter_dip(spark: SparkSession, star_dir: str) -> DataFrame:
    """How far a quarter's revenue (earliest year) falls below the strongest other quarter."""
    return kpis.quarter_dip(kpis.quarterly_performance(sales_model(load_star(spark, star_dir))))


def run_summary(spark: SparkSession, star_dir: str) -> DataFrame:
    """One row: model rows, their total revenue and the third-quarter dip."""
    return kpis.run_summary(sales_model(load_star(spark, star_dir)))


def chart_monthly_mean(spark: SparkSession, star_dir: str) -> DataFrame:
    """Mean monthly revenue per month of the year, from the monthly KPI rows."""
    return kpis.chart_monthly_mean(sales_model(load_star(spark, star_dir)))


def chart_quarterly_mean(spark: SparkSession, star_dir: str) -> DataFrame:
    """Mean quarterly revenue per quarter label, from the quarterly KPI rows."""
    return kpis.chart_quarterly_mean(sales_model(load_star(spark, star_dir)))


def line_revenue_rank(spark: SparkSession, star_dir: str) -> DataFrame:
    """Dense rank of every stored line by revenue across the whole fact, largest first."""
    return kpis.line_revenue_rank(load_star(spark, star_dir))


def lines_with_list_price(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each line with its product's catalog list price when the catalog gives exactly one."""
    return kpis.lines_with_list_price(load_star(spark, star_dir))


# --- dashboard: slicers, measures and visuals -----------------------------------------

def slice_sales(spark: SparkSession, star_dir: str) -> DataFrame:
    """The stored fact lines passing every given slicer, columns unchanged."""
    return dashboard.slice_sales(load_star(spark, star_dir), dashboard.SAVED_VIEW)


def kpi_measures_by(spark: SparkSession, star_dir: str) -> DataFrame:
    """The four base measures at any grouping under the slicers."""
    return dashboard.kpi_measures_by(load_star(spark, star_dir), dashboard.SCHEDULED_BY)


def calendar_period_measures(spark: SparkSession, star_dir: str) -> DataFrame:
    """Monthly revenue with calendar previous-month and previous-quarter comparisons, optionally per
    group of non-calendar attributes (``by``)."""
    return dashboard.period_measures(load_star(spark, star_dir))


def dash_kpi_cards(spark: SparkSession, star_dir: str) -> DataFrame:
    """One row: total revenue, distinct orders, units and average order value."""
    return dashboard.kpi_cards(load_star(spark, star_dir))


def dash_monthly_trend(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue per month name in calendar order, all years added together."""
    return dashboard.monthly_trend(load_star(spark, star_dir))


def dash_category_revenue(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue per category (bar chart)."""
    return dashboard.category_revenue(load_star(spark, star_dir))


def dash_region_revenue(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue per region name (map)."""
    return dashboard.region_revenue(load_star(spark, star_dir))


def dash_top_products(spark: SparkSession, star_dir: str) -> DataFrame:
    """The k best (product_name, category) groups, ranked after slicing."""
    return dashboard.product_table(load_star(spark, star_dir), dashboard.SAVED_VIEW)


def dash_quarter_comparison(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue per quarter label, years pooled (column chart)."""
    return dashboard.quarter_comparison(load_star(spark, star_dir))


def dashboard_refresh(spark: SparkSession, star_dir: str) -> DataFrame:
    """All six visuals for one slicer selection, stacked into one long table."""
    return dashboard.refresh(load_star(spark, star_dir), dashboard.SAVED_VIEW)


# --- validation of the declared constraints ---------------------------------------


def check_primary_key(spark: SparkSession, star_dir: str) -> DataFrame:
    """Declared key values that are NULL or repeated, per table."""
    return quality.check_primary_key(load_star(spark, star_dir))


def check_not_null(spark: SparkSession, star_dir: str) -> DataFrame:
    """NULL counts of every declared column (all 27 listed, zero when clean)."""
    return quality.check_not_null(load_star(spark, star_dir))


def check_foreign_keys(spark: SparkSession, star_dir: str) -> DataFrame:
    """Fact key values missing from their dimension, with their row counts."""
    return quality.check_foreign_keys(load_star(spark, star_dir))


def check_types(spark: SparkSession, star_dir: str) -> DataFrame:
    """Stored text values longer than their declared length."""
    return quality.check_types(load_star(spark, star_dir))


def data_quality_report(spark: SparkSession, star_dir: str) -> DataFrame:
    """Violations per table and rule in one validation pass."""
    return quality.data_quality_report(load_star(spark, star_dir))


# --- order, product, discount, calendar and load analyses ---------------------------


def order_rollup(spark: SparkSession, star_dir: str) -> DataFrame:
    """One row per order: lines, units, revenue, distinct products and sale-date range."""
    return analysis.order_rollup(load_star(spark, star_dir))


def order_value_bands(spark: SparkSession, star_dir: str) -> DataFrame:
    """Orders and their revenue per order-value band; NULL-revenue orders form a NULL band."""
    return analysis.order_value_bands(load_star(spark, star_dir))


def discount_band_summary(spark: SparkSession, star_dir: str) -> DataFrame:
    """Lines, units, revenue and revenue share per discount level."""
    return analysis.discount_band_summary(load_star(spark, star_dir))


def segment_channel_matrix(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue, distinct orders, units and order value per segment and channel as stored."""
    return analysis.segment_channel_matrix(load_star(spark, star_dir))


def daily_revenue(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue, lines and distinct orders for every calendar day, days without sales included."""
    return analysis.daily_revenue(load_star(spark, star_dir))


def margin_by_category(spark: SparkSession, star_dir: str) -> DataFrame:
    """Gross margin per quarter and category."""
    return scorecards.margin_by_category(load_star(spark, star_dir))


def region_manager_scorecard(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue, orders and growth of every region and quarter, with its manager."""
    return scorecards.region_manager_scorecard(load_star(spark, star_dir))


def basket_size_trend(spark: SparkSession, star_dir: str) -> DataFrame:
    """Mean distinct products and units per order, by month and channel."""
    return scorecards.basket_size_trend(load_star(spark, star_dir))


def measures_by_grain(spark: SparkSession, star_dir: str) -> DataFrame:
    """All eight measures per month, quarter, year and over the whole calendar."""
    return periods.measures_by_grain(load_star(spark, star_dir))


def month_close_restatement(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue per month at its close, and what late lines and corrections changed since."""
    return periods.month_close_restatement(load_star(spark, star_dir))


def revenue_change_drivers(spark: SparkSession, star_dir: str) -> DataFrame:
    """Quarterly revenue change per region, split into volume, price and product mix."""
    return periods.revenue_change_drivers(load_star(spark, star_dir))


def kpi_cross_check(spark: SparkSession, star_dir: str) -> DataFrame:
    """Figures on which a report and its exported KPI table disagree."""
    return cross_check.kpi_cross_check(load_star(spark, star_dir))


def slicer_cube(spark: SparkSession, star_dir: str) -> DataFrame:
    """The four base measures for every combination of the dashboard's slicers, as a stored table."""
    return cube.write_slicer_cube(load_star(spark, star_dir), job_dir(spark, "slicer_cube", star_dir))


def weekday_revenue(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue and lines per ISO weekday, with the average revenue per calendar day."""
    return analysis.weekday_revenue(load_star(spark, star_dir))


def product_first_last_sale(spark: SparkSession, star_dir: str) -> DataFrame:
    """First and last sale day, lines and active days of every product with dated sales."""
    return analysis.product_first_last_sale(load_star(spark, star_dir))


def products_without_sales(spark: SparkSession, star_dir: str) -> DataFrame:
    """Catalog products with no dated sale in the last ``days`` calendar days."""
    return analysis.products_without_sales(load_star(spark, star_dir))


def top_products_per_category(spark: SparkSession, star_dir: str) -> DataFrame:
    """The k products with most revenue in each category, ranked within the category."""
    return analysis.top_products_per_category(load_star(spark, star_dir))


def product_abc_class(spark: SparkSession, star_dir: str) -> DataFrame:
    """ABC class of each product with positive revenue by cumulative revenue share."""
    return analysis.product_abc_class(load_star(spark, star_dir))


def revenue_reconciliation(spark: SparkSession, star_dir: str) -> DataFrame:
    """How much revenue each reporting grain keeps, loses or double counts."""
    return analysis.revenue_reconciliation(load_star(spark, star_dir))


def late_arrival_report(spark: SparkSession, star_dir: str) -> DataFrame:
    """Rows and revenue per UTC load day and lateness class."""
    return analysis.late_arrival_report(load_star(spark, star_dir))


def duplicate_delivery_report(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per UTC load day: stored rows, extra copies of identical rows, and corrections."""
    return analysis.duplicate_delivery_report(load_star(spark, star_dir))


def reprice_lines(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each line's revenue recomputed from list price, discount and the month factor."""
    return analysis.reprice_lines(load_star(spark, star_dir))


def price_deviation_lines(spark: SparkSession, star_dir: str) -> DataFrame:
    """Lines charged a price other than their product's unambiguous list price."""
    return analysis.price_deviation_lines(load_star(spark, star_dir))


# --- approximate reports and samples --------------------------------------------------


def approx_distinct_orders_by_month(spark: SparkSession, star_dir: str) -> DataFrame:
    """Approximate distinct orders per calendar month (HyperLogLog++, about 1% error)."""
    return sketches.approx_distinct_orders_by_month(load_star(spark, star_dir))


def approx_order_value_quantiles(spark: SparkSession, star_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per year."""
    return sketches.approx_order_value_quantiles(load_star(spark, star_dir))


def approx_heavy_products(spark: SparkSession, star_dir: str) -> DataFrame:
    """Products carrying at least ``min_share`` of all sales lines, with their share."""
    return sketches.approx_heavy_products(load_star(spark, star_dir))


def sample_lines_by_region(spark: SparkSession, star_dir: str) -> DataFrame:
    """About ``fraction`` of the lines of every region, the same for the same seed."""
    return sketches.sample_lines_by_region(load_star(spark, star_dir))


# --- current-state tables ---------------------------------------------------------------


def fact_dedupe_latest(spark: SparkSession, star_dir: str) -> DataFrame:
    """Write the current-state fact under the shared folder and return it read back."""
    return current.write_current_state(load_star(spark, star_dir), job_dir(spark, "fact_dedupe_latest", star_dir))


def fact_incremental_merge(spark: SparkSession, star_dir: str) -> DataFrame:
    """Merge the fact into a current-state table in four load-time batches."""
    return current.incremental_merge(spark, load_star(spark, star_dir), job_dir(spark, "fact_incremental_merge", star_dir))


# --- storage: CSV interchange, laid-out fact, warehouse load, whole KPI job -----------------


def star_csv_roundtrip(spark: SparkSession, star_dir: str) -> DataFrame:
    """Export the star as headed CSV, read it back typed, and return the fact as read."""
    folder = job_dir(spark, "star_csv_roundtrip", star_dir)
    csv_io.export_star(load_star(spark, star_dir), folder)
    return csv_io.load_star_csv(spark, folder).fact_sales


def fact_layout_write(spark: SparkSession, star_dir: str) -> DataFrame:
    """Write the fact clustered by date with lookup statistics and return it read back."""
    path = job_dir(spark, "fact_layout_write", star_dir)
    write_fact_layout(load_star(spark, star_dir).fact_sales, path)
    return read_fact_layout(spark, path)


def warehouse_load(spark: SparkSession, star_dir: str) -> DataFrame:
    """Load the typed warehouse with quarantine and return per-table load counts."""
    return load_warehouse(spark, load_star(spark, star_dir), job_dir(spark, "warehouse_load", star_dir))


def kpi_run(spark: SparkSession, star_dir: str) -> DataFrame:
    """Run the whole KPI job, exporting five CSV tables, and return the run summary."""
    return run_kpis(spark, star_dir, job_dir(spark, "kpi_run", star_dir))


# --- sample data ----------------------------------------------------------------------------


def generate_fact(spark: SparkSession, star_dir: str) -> DataFrame:
    """A seeded synthetic fact over the star's dimensions, as many lines as the star has."""
    return generation.fact_like(load_star(spark, star_dir), seed=42)


def sample_star_generate(spark: SparkSession, star_dir: str) -> DataFrame:
    """Write a 12,000-line sample star over the star's products and regions; report totals."""
    star = load_star(spark, star_dir)
    return generation.sample_star(spark, star.dim_product, star.dim_region, job_dir(spark, "sample_star", star_dir))


# --- basket analyses --------------------------------------------------------------------------


def frequent_itemsets(spark: SparkSession, star_dir: str) -> DataFrame:
    """Every product set bought together in at least ``min_support`` of the orders."""
    return baskets.frequent_itemsets(load_star(spark, star_dir))


def product_pair_affinity(spark: SparkSession, star_dir: str) -> DataFrame:
    """Pairs bought together in at least ``min_orders`` orders: support, confidence, lift."""
    return baskets.product_pair_affinity(load_star(spark, star_dir))


def co_purchase_components(spark: SparkSession, star_dir: str) -> DataFrame:
    """Connected clusters of products linked by being bought together often."""
    return baskets.co_purchase_components(load_star(spark, star_dir))


# --- learned models ---------------------------------------------------------------------------


def revenue_forecast(spark: SparkSession, star_dir: str) -> DataFrame:
    """Monthly revenue for the six months after the data, with 80% intervals."""
    return models.revenue_forecast(load_star(spark, star_dir))


def product_clusters(spark: SparkSession, star_dir: str) -> DataFrame:
    """Segment products into k groups of similar sales profile with k-means."""
    return models.product_clusters(load_star(spark, star_dir))


def discount_response_model(spark: SparkSession, star_dir: str) -> DataFrame:
    """How units per line respond to the discount, per category and quarter (season)."""
    return models.discount_response(load_star(spark, star_dir))


# --- streaming: the fact table read as a stream of landed lines --------------------------------


def _fact_source(star_dir: str) -> str:
    return f"{star_dir.rstrip('/')}/fact_sales.parquet"


def _dims(spark: SparkSession, star_dir: str) -> dict:
    star = load_star(spark, star_dir)
    return {"dim_date": star.dim_date, "dim_product": star.dim_product, "dim_region": star.dim_region}


def stream_monthly_kpis(spark: SparkSession, star_dir: str) -> DataFrame:
    """Monthly revenue, exact distinct orders and units, kept current as lines stream in."""
    return streams.stream_monthly_kpis(
        spark, _fact_source(star_dir), load_star(spark, star_dir).dim_date, job_dir(spark, "stream_monthly_kpis", star_dir)
    )


def stream_daily_revenue_cutoff(spark: SparkSession, star_dir: str) -> DataFrame:
    """Daily revenue by sale day, counting lines loaded after the cut-off as late."""
    return streams.stream_daily_revenue_cutoff(
        spark, _fact_source(star_dir), load_star(spark, star_dir).dim_date, job_dir(spark, "stream_daily_revenue_cutoff", star_dir)
    )


def stream_dedupe_sales(spark: SparkSession, star_dir: str) -> DataFrame:
    """Append each distinct delivery (sales_id, loaded_at) once to a Parquet table."""
    return streams.stream_dedupe_sales(spark, _fact_source(star_dir), job_dir(spark, "stream_dedupe_sales", star_dir))


def stream_upsert_latest(spark: SparkSession, star_dir: str) -> DataFrame:
    """Maintain the current-state table: each micro-batch is merged into it."""
    return streams.stream_upsert_latest(spark, _fact_source(star_dir), job_dir(spark, "stream_upsert_latest", star_dir))


def stream_arrival_hourly(spark: SparkSession, star_dir: str) -> DataFrame:
    """Rows, revenue and distinct lines per hour of load time (UTC hours)."""
    return streams.stream_arrival_hourly(spark, _fact_source(star_dir), job_dir(spark, "stream_arrival_hourly", star_dir))


def stream_quarantine_bad_rows(spark: SparkSession, star_dir: str) -> DataFrame:
    """Pass valid lines to a clean table and quarantine the rest with their reasons."""
    return streams.stream_quarantine_bad_rows(
        spark, _fact_source(star_dir), _dims(spark, star_dir), job_dir(spark, "stream_quarantine_bad_rows", star_dir)
    )


# --- building blocks: one small query per operator, over the whole star --------------------------


def csv_scan_inferred(spark: SparkSession, star_dir: str) -> DataFrame:
    """The fact written as headed CSV and read back with inferred column types."""
    return basics.csv_scan_inferred(spark, load_star(spark, star_dir), job_dir(spark, "csv_scan_inferred", star_dir))


def csv_scan_dates(spark: SparkSession, star_dir: str) -> DataFrame:
    """The calendar written as CSV and read back with its two date columns parsed."""
    return basics.csv_scan_dates(spark, load_star(spark, star_dir), job_dir(spark, "csv_scan_dates", star_dir))


def csv_load_star(spark: SparkSession, star_dir: str) -> DataFrame:
    """The four tables exported as CSV and loaded under their declared types; the fact."""
    return basics.csv_load_star(spark, load_star(spark, star_dir), job_dir(spark, "csv_load_star", star_dir))


def table_recreate(spark: SparkSession, star_dir: str) -> DataFrame:
    """Recreate the star as catalog tables and return the fact table as stored."""
    return basics.table_recreate(spark, load_star(spark, star_dir), job_dir(spark, "table_recreate", star_dir))


def dim_product_build(spark: SparkSession, star_dir: str) -> DataFrame:
    """The product dimension from supplied rows (tuples or a DataFrame), typed as declared."""
    return basics.product_dimension(spark, load_star(spark, star_dir).dim_product)


def dim_region_build(spark: SparkSession, star_dir: str) -> DataFrame:
    """The region dimension from supplied rows (tuples or a DataFrame), typed as declared."""
    return basics.region_dimension(spark, load_star(spark, star_dir).dim_region)


def csv_export_star(spark: SparkSession, star_dir: str) -> DataFrame:
    """Write the four raw tables as headed CSV; return the rows each file holds, read back."""
    return basics.csv_export_star(spark, load_star(spark, star_dir), job_dir(spark, "csv_export_star", star_dir))


def csv_export_kpis(spark: SparkSession, star_dir: str) -> DataFrame:
    """Write the five KPI tables as headed CSV in report order; return rows per export."""
    return basics.csv_export_kpis(spark, load_star(spark, star_dir), job_dir(spark, "csv_export_kpis", star_dir))


def dim_date_build(spark: SparkSession, star_dir: str) -> DataFrame:
    """A calendar rebuilt from the first to the last day the star's calendar covers."""
    return basics.dim_date_build(spark, load_star(spark, star_dir))


def project_columns(spark: SparkSession, star_dir: str) -> DataFrame:
    """Choose, reorder and rename fact columns."""
    return basics.project_columns(load_star(spark, star_dir))


def derive_columns(spark: SparkSession, star_dir: str) -> DataFrame:
    """Gross value, discount value and net value of each line, in exact decimals."""
    return basics.derive_columns(load_star(spark, star_dir))


def filter_compare(spark: SparkSession, star_dir: str) -> DataFrame:
    """Lines sold at full price (discount equal to zero) outside the 'Online' channel."""
    return basics.filter_compare(load_star(spark, star_dir))


def case_quarter_num(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each calendar day's quarter label mapped to its number (NULL for other labels)."""
    return basics.case_quarter_num(load_star(spark, star_dir))


def case_in_list(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each calendar day's seasonal price factor, chosen by month membership."""
    return basics.case_in_list(load_star(spark, star_dir))


def cte_compose(spark: SparkSession, star_dir: str) -> DataFrame:
    """Months above the average month, via Spark SQL over the star's DataFrames."""
    return basics.cte_compose(load_star(spark, star_dir))


def join_inner_dim(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each line with its region's name; lines with no region row drop out."""
    return basics.join_inner_dim(load_star(spark, star_dir))


def join_inner_star(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each line with its region's name and its sale day (both must match)."""
    return basics.join_inner_star(load_star(spark, star_dir))


def join_period_shift(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each calendar month's revenue paired with the revenue ``months`` months earlier."""
    return basics.join_period_shift(load_star(spark, star_dir))


def agg_sum_by(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue and units per region_id and sales channel, as stored."""
    return basics.agg_sum_by(load_star(spark, star_dir))


def agg_count_distinct(spark: SparkSession, star_dir: str) -> DataFrame:
    """Exact distinct orders per customer segment."""
    return basics.agg_count_distinct(load_star(spark, star_dir))


def agg_multi_measure(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue, distinct orders, units and order value per calendar year in one pass."""
    return basics.agg_multi_measure(load_star(spark, star_dir))


def agg_global(spark: SparkSession, star_dir: str) -> DataFrame:
    """Whole-table row count and revenue."""
    return basics.agg_global(load_star(spark, star_dir))


def agg_filtered_max(spark: SparkSession, star_dir: str) -> DataFrame:
    """Largest line revenue among full-price lines and among discounted lines."""
    return basics.agg_filtered_max(load_star(spark, star_dir))


def win_lag(spark: SparkSession, star_dir: str) -> DataFrame:
    """Yearly revenue with the previous year's row (NULL on the first)."""
    return basics.win_lag(load_star(spark, star_dir))


def win_share_of_total(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each region's percent of all region revenue (a window over the whole result)."""
    return basics.win_share_of_total(load_star(spark, star_dir))


def win_dense_rank(spark: SparkSession, star_dir: str) -> DataFrame:
    """Regions ranked by revenue: ties share a rank, no gaps."""
    return basics.win_dense_rank(load_star(spark, star_dir))


def sort_ascending(spark: SparkSession, star_dir: str) -> DataFrame:
    """All lines in sale-day then sales_id order; the sort keys need not be output."""
    return basics.sort_ascending(load_star(spark, star_dir))


def sort_mixed(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per category and product: revenue, category ascending, revenue descending."""
    return basics.sort_mixed(load_star(spark, star_dir))


def first_match(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per region_id: the revenue of its earliest-loaded full-price line."""
    return basics.first_match(load_star(spark, star_dir))


def fn_concat(spark: SparkSession, star_dir: str) -> DataFrame:
    """Year and quarter joined into one label per calendar day, e.g. '2023-Q3'."""
    return basics.fn_concat(load_star(spark, star_dir))


def fn_zero_pad(spark: SparkSession, star_dir: str) -> DataFrame:
    """'YYYY-MM' with a two-digit month for each calendar day."""
    return basics.fn_zero_pad(load_star(spark, star_dir))


def fn_cast(spark: SparkSession, star_dir: str) -> DataFrame:
    """Line values converted between integer, text and floating point."""
    return basics.fn_cast(load_star(spark, star_dir))


def fn_round_money(spark: SparkSession, star_dir: str) -> DataFrame:
    """Net unit price after discount, rounded half away from zero to cents."""
    return basics.fn_round_money(load_star(spark, star_dir))


def fn_safe_divide(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue per unit of each line; NULL when the quantity is zero or missing."""
    return basics.fn_safe_divide(load_star(spark, star_dir))


def fn_pct_change(spark: SparkSession, star_dir: str) -> DataFrame:
    """Percent difference of each line's charged price from its product's list price."""
    return basics.fn_pct_change(load_star(spark, star_dir))


def fn_date_key(spark: SparkSession, star_dir: str) -> DataFrame:
    """The yyyyMMdd key computed from each calendar day's date."""
    return basics.fn_date_key(load_star(spark, star_dir))


def fn_date_parts(spark: SparkSession, star_dir: str) -> DataFrame:
    """Year, quarter and month number of each calendar day."""
    return basics.fn_date_parts(load_star(spark, star_dir))


def fn_month_name(spark: SparkSession, star_dir: str) -> DataFrame:
    """Three-letter month name of each calendar day."""
    return basics.fn_month_name(load_star(spark, star_dir))


def fn_month_start(spark: SparkSession, star_dir: str) -> DataFrame:
    """First day of each calendar day's month."""
    return basics.fn_month_start(load_star(spark, star_dir))


def fn_date_shift(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each calendar day moved back one month and one quarter (clamped to month end)."""
    return basics.fn_date_shift(load_star(spark, star_dir))


def fn_format_number(spark: SparkSession, star_dir: str) -> DataFrame:
    """Region revenue as display text with thousands separators and a currency sign."""
    return basics.fn_format_number(load_star(spark, star_dir))


def measure_total_revenue(spark: SparkSession, star_dir: str) -> DataFrame:
    """Total revenue per calendar month, a measure evaluated at month grain."""
    return basics.measure_total_revenue(load_star(spark, star_dir))


def measure_total_orders(spark: SparkSession, star_dir: str) -> DataFrame:
    """Distinct orders per calendar month, a measure evaluated at month grain."""
    return basics.measure_total_orders(load_star(spark, star_dir))


def measure_total_units(spark: SparkSession, star_dir: str) -> DataFrame:
    """Units sold per calendar month, a measure evaluated at month grain."""
    return basics.measure_total_units(load_star(spark, star_dir))


def measure_avg_order_value(spark: SparkSession, star_dir: str) -> DataFrame:
    """Average order value (revenue over distinct orders) per calendar month."""
    return basics.measure_avg_order_value(load_star(spark, star_dir))


def measure_previous_month(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue of the previous calendar month, for each month that has a value."""
    return basics.measure_previous_month(load_star(spark, star_dir))


def measure_mom_growth(spark: SparkSession, star_dir: str) -> DataFrame:
    """Month-over-month growth as a fraction against the previous calendar month."""
    return basics.measure_mom_growth(load_star(spark, star_dir))


def measure_previous_quarter(spark: SparkSession, star_dir: str) -> DataFrame:
    """Revenue of the calendar month three months earlier, for each month."""
    return basics.measure_previous_quarter(load_star(spark, star_dir))


def measure_qoq_growth(spark: SparkSession, star_dir: str) -> DataFrame:
    """Growth as a fraction against the calendar month three months earlier."""
    return basics.measure_qoq_growth(load_star(spark, star_dir))


def assign_uniform(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each line given a segment drawn uniformly and repeatably from its sales_id."""
    return basics.assign_uniform(load_star(spark, star_dir))


def assign_weighted(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each line given a product drawn with probability proportional to product line counts."""
    return basics.assign_weighted(load_star(spark, star_dir))


def top_k_lines(spark: SparkSession, star_dir: str) -> DataFrame:
    """The k lines with the largest revenue (ties by sales_id, then load time)."""
    return basics.top_k_lines(load_star(spark, star_dir))


def normalize_weights(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each product's share of the fact's lines: weights that sum to one."""
    return basics.product_line_weights(load_star(spark, star_dir))


def redraw_within_month(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each line's sale day, kept or redrawn within its month by the month's weight."""
    return basics.redraw_days(load_star(spark, star_dir))


# --- text label variants -------------------------------------------------------------------------


def label_variants_report(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per attribute and folded label: the most common spelling, the number of spellings, and the lines
    and revenue they carry together (NULL labels apart)."""
    return labels.label_variants_report(load_star(spark, star_dir))


# --- planning, repair and stored summaries -----------------------------------------------


def repaired_star(spark: SparkSession, star_dir: str) -> DataFrame:
    """Publish a clean star and return its lines with their product's category and list price."""
    return repair.repaired_lines(load_star(spark, star_dir), job_dir(spark, "repaired_star", star_dir))


def preseason_stock_plan(spark: SparkSession, star_dir: str) -> DataFrame:
    """Units that each product will sell in each region next quarter, with a backtest on the last one."""
    return stock.preseason_stock_plan(load_star(spark, star_dir))


def multi_choice_slicers(spark: SparkSession, star_dir: str) -> DataFrame:
    """KPI cards for choices of several categories and quarters, from a stored summary of orders."""
    return choices.category_quarter_choices(load_star(spark, star_dir), job_dir(spark, "order_places", star_dir))


def distinct_counts_any_period(spark: SparkSession, star_dir: str) -> DataFrame:
    """Estimated distinct orders and products of every run of months, from stored daily summaries."""
    return distinct_days.distinct_counts_any_period(load_star(spark, star_dir), job_dir(spark, "daily_sketches", star_dir))


def unusual_sales_days(spark: SparkSession, star_dir: str) -> DataFrame:
    """Every region and day, judged by what the region sold on the days around it."""
    return unusual_days.unusual_sales_days(load_star(spark, star_dir))


def stream_closed_orders(spark: SparkSession, star_dir: str) -> DataFrame:
    """Orders of the sales stream, each emitted once no further line has arrived for a day."""
    return orders.stream_closed_orders(spark, _fact_source(star_dir), job_dir(spark, "stream_closed_orders", star_dir))


# --- campaigns and the KPI table kept current --------------------------------------------


def regional_promotion_targets(spark: SparkSession, star_dir: str) -> DataFrame:
    """Categories to promote in the regions that fall short in the third quarter."""
    return campaigns.regional_promotion_targets(load_star(spark, star_dir))


def category_campaign_timing(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each category's campaign for next year, on the four weeks that usually sell least."""
    return campaigns.category_campaign_timing(load_star(spark, star_dir))


def incremental_kpi_refresh(spark: SparkSession, star_dir: str) -> DataFrame:
    """The monthly KPI table after every load, each of which rewrites only the months it touches."""
    return kpi_refresh.incremental_kpi_refresh(load_star(spark, star_dir), job_dir(spark, "kpi_refresh", star_dir))


def generate_fact_weighted(spark: SparkSession, star_dir: str) -> DataFrame:
    """As many synthetic lines as the star has, with its product and region shares and seasonal days."""
    return generation.weighted_fact_like(load_star(spark, star_dir))
