"""Plan properties: no Python UDFs, pruned scans, broadcast calendar joins, distributed ranks."""

from __future__ import annotations

import contextlib
import io

import pytest

from starkpi import jobs
from starkpi.operators.joins import sales_model
from starkpi.plans import analysis, kpis, reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


READ_ONLY_JOBS = [
    "monthly_sales", "monthly_growth", "category_contribution", "region_quarter_sales", "top_products_by_revenue",
    "quarterly_growth", "region_category_matrix", "monthly_kpis", "category_performance", "regional_performance",
    "top_products", "quarterly_performance", "run_summary", "kpi_measures_by", "calendar_period_measures",
    "dash_kpi_cards", "dash_monthly_trend", "dash_category_revenue", "dash_region_revenue", "dash_top_products",
    "dash_quarter_comparison", "slice_sales", "sales_model_wide", "line_revenue_rank", "lines_with_list_price",
    "check_primary_key", "check_not_null", "check_foreign_keys", "check_types", "data_quality_report",
    "order_rollup", "order_value_bands", "discount_band_summary", "segment_channel_matrix", "daily_revenue",
    "weekday_revenue", "product_first_last_sale", "products_without_sales", "top_products_per_category",
    "product_abc_class", "revenue_reconciliation", "late_arrival_report", "duplicate_delivery_report",
    "reprice_lines", "price_deviation_lines", "approx_distinct_orders_by_month", "approx_order_value_quantiles",
    "approx_heavy_products", "sample_lines_by_region", "generate_fact", "discount_response_model",
    "product_clusters", "revenue_forecast", "label_variants_report",
]

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_plan(spark, sf_dir, name):
    text = plan_text(getattr(jobs, name)(spark, sf_dir))
    assert not any(op in text for op in PYTHON_OPERATORS)


def test_report_scan_is_pruned_and_calendar_broadcast(star):
    text = plan_text(reports.monthly_sales(star))
    assert "ReadSchema: struct<order_id:string,date_key:int,quantity:int,revenue:decimal(12,2)>" in text
    assert "BroadcastHashJoin" in text


def test_sales_model_does_not_shuffle_the_fact(star):
    tree = plan_text(sales_model(star)).split("\n\n")[0]
    assert tree.count("BroadcastHashJoin LeftOuter") == 3
    assert tree.count("Exchange") == tree.count("BroadcastExchange")


def test_line_rank_window_is_partitioned(star):
    text = plan_text(kpis.line_revenue_rank(star))
    # every window that ranks values is partitioned by the value bucket
    windows = [line for line in text.splitlines() if "dense_rank(" in line and "windowspecdefinition" in line]
    assert windows and all("windowspecdefinition(_b" in w for w in windows)


def test_abc_running_sum_window_is_partitioned(star):
    text = plan_text(analysis.product_abc_class(star))
    sums = [line for line in text.splitlines() if "sum(total_revenue" in line and "windowspecdefinition" in line]
    assert sums and all("windowspecdefinition(_b" in w for w in sums)
