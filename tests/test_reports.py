"""Reports and period analyses against their reference SQL on the sf0.01 star."""

from __future__ import annotations

import pytest

from starkpi.plans import reports
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    ("monthly_sales", reports.monthly_sales, reports.MONTHLY_SALES_SQL),
    ("monthly_growth", reports.monthly_growth, reports.MONTHLY_GROWTH_SQL),
    ("category_contribution", reports.category_contribution, reports.CATEGORY_CONTRIBUTION_SQL),
    ("region_quarter_sales", reports.region_quarter_sales, reports.REGION_QUARTER_SALES_SQL),
    ("top_products_by_revenue", reports.top_products_by_revenue, reports.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("quarterly_growth", reports.quarterly_growth, reports.QUARTERLY_GROWTH_SQL),
    ("region_category_matrix", reports.region_category_matrix, reports.REGION_CATEGORY_MATRIX_SQL),
    ("region_category_share", reports.region_category_share, reports.REGION_CATEGORY_SHARE_SQL),
    ("yoy_monthly_growth", reports.yoy_monthly_growth, reports.YOY_MONTHLY_GROWTH_SQL),
    ("running_ytd_revenue", reports.running_ytd_revenue, reports.RUNNING_YTD_REVENUE_SQL),
    ("rolling_3m_revenue", reports.rolling_3m_revenue, reports.ROLLING_3M_REVENUE_SQL),
    ("category_rank_by_quarter", reports.category_rank_by_quarter, reports.CATEGORY_RANK_BY_QUARTER_SQL),
    ("seasonal_dip_by_region", reports.seasonal_dip_by_region, reports.SEASONAL_DIP_BY_REGION_SQL),
    ("product_seasonality_index", reports.product_seasonality_index, reports.PRODUCT_SEASONALITY_INDEX_SQL),
    ("region_quarter_pivot", reports.region_quarter_pivot, reports.REGION_QUARTER_PIVOT_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(star, duck, name, build, sql):
    assert_same_rows(rows_of_spark(build(star)), rows_of_duck(duck, sql))


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql_on_odd_rows(odd_star, odd_duck, name, build, sql):
    assert_same_rows(rows_of_spark(build(odd_star)), rows_of_duck(odd_duck, sql))


def test_monthly_sales_is_sorted(star):
    rows = reports.monthly_sales(star).select("year", "month_num").collect()
    assert rows == sorted(rows)


def test_top_products_keeps_ten(star):
    assert reports.top_products_by_revenue(star).count() == 10
