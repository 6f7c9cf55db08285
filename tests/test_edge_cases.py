"""Edge cases on a tiny hand-made star: empty months, zero revenue, ties, shared names.

All rows here are made up for the test: four products (two share a name), two regions,
seven lines over two years with gaps between the months that have sales.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starkpi.functions.dates import date_dimension
from starkpi.operators.joins import sales_model
from starkpi.operators.measures import calendar_period_measures
from starkpi.plans import kpis, quality, reports
from starkpi.schema import DIM_PRODUCT, DIM_REGION, FACT_SALES_DECLARED
from starkpi.star import Star

PRODUCTS = [
    (1, "Alpha", "A", D("6.00"), D("10.00")),
    (2, "Beta", "B", D("12.00"), D("20.00")),
    (3, "Gamma", "C", D("3.00"), D("5.00")),
    (4, "Alpha", "A", D("6.00"), D("10.00")),
]
REGIONS = [(1, "Coast", "Testland", "Manager 1"), (2, "Hills", "Testland", "Manager 2")]
LINES = [
    (1, "O1", 20230110, 1, 1, 10, D("10.00"), D("100.00"), D("0.00"), "Consumer", "Online"),
    (2, "O1", 20230110, 2, 1, 5, D("20.00"), D("100.00"), D("0.00"), "Consumer", "Online"),
    (3, "O2", 20230215, 4, 2, 30, D("10.00"), D("300.00"), D("0.00"), "Corporate", "In-Store"),
    (4, "O3", 20230405, 3, 1, 1, D("5.00"), D("0.00"), D("1.00"), "Consumer", "In-Store"),
    (5, "O4", 20230520, 2, 2, 15, D("20.00"), D("300.00"), D("0.00"), "Home Office", "Online"),
    (6, "O5", 20230801, 3, 1, 20, D("5.00"), D("100.00"), D("0.00"), "Corporate", "Online"),
    (7, "O6", 20240105, 3, 1, 10, D("5.00"), D("50.00"), D("0.00"), "Consumer", "Online"),
]


def make_star(spark, lines=LINES, products=PRODUCTS) -> Star:
    fact = spark.createDataFrame(lines, FACT_SALES_DECLARED).withColumn(
        "loaded_at", F.to_timestamp(F.lit("2024-06-01 00:00:00"))
    )
    return Star(
        dim_date=date_dimension(spark, "2023-01-01", "2024-12-31"),
        dim_product=spark.createDataFrame(products, DIM_PRODUCT),
        dim_region=spark.createDataFrame(REGIONS, DIM_REGION),
        fact_sales=fact,
    )


@pytest.fixture(scope="module")
def edge(spark):
    return make_star(spark)


def test_row_lag_skips_empty_months(edge):
    got = [(r.year_month, r.revenue, r.previous_month_revenue, r.mom_growth_pct) for r in reports.monthly_growth(edge).collect()]
    assert got == [
        ("2023-01", D("200.00"), None, None),
        ("2023-02", D("300.00"), D("200.00"), D("50.00")),
        ("2023-04", D("0.00"), D("300.00"), D("-100.00")),
        ("2023-05", D("300.00"), D("0.00"), None),
        ("2023-08", D("100.00"), D("300.00"), D("-66.67")),
        ("2024-01", D("50.00"), D("100.00"), D("-50.00")),
    ]


def test_calendar_lag_sees_empty_months(edge):
    got = {(r.year, r.month_num): (r.total_revenue, r.previous_month_revenue, r.mom_growth) for r in calendar_period_measures(edge).collect()}
    assert got[(2023, 1)] == (D("200.00"), None, None)
    assert got[(2023, 2)] == (D("300.00"), D("200.00"), 0.5)
    assert got[(2023, 3)] == (None, D("300.00"), -1.0)
    assert got[(2023, 4)] == (D("0.00"), None, None)
    assert got[(2023, 5)] == (D("300.00"), D("0.00"), None)
    assert got[(2023, 6)] == (None, D("300.00"), -1.0)
    assert got[(2023, 8)] == (D("100.00"), None, None)
    assert got[(2023, 9)] == (None, D("100.00"), -1.0)
    assert got[(2024, 1)] == (D("50.00"), None, None)
    assert got[(2024, 2)] == (None, D("50.00"), -1.0)


def test_previous_quarter_reaches_outside_the_slice(edge):
    got = {(r.year, r.month_num): r.previous_quarter_revenue for r in calendar_period_measures(edge, {"quarter_label": ["Q2"]}).collect()}
    assert got[(2023, 4)] == D("200.00") and got[(2023, 5)] == D("300.00")
    assert all(m in (4, 5, 6) for _, m in got)


def test_category_share_ties(edge):
    got = {r.category: (r.category_revenue, r.revenue_share_pct, r.revenue_rank) for r in reports.category_contribution(edge).collect()}
    assert got == {"A": (D("400.00"), D("42.11"), 1), "B": (D("400.00"), D("42.11"), 1), "C": (D("150.00"), D("15.79"), 2)}


def test_region_quarter_pools_years(edge):
    got = {(r.region_name, r.quarter_label): (r.revenue, r.orders_count, r.units_sold) for r in reports.region_quarter_sales(edge).collect()}
    assert got[("Coast", "Q1")] == (D("250.00"), 2, 25)


def test_top_products_merge_names_and_break_ties_by_name(edge):
    rows = reports.top_products_by_revenue(edge).collect()
    alpha = [r for r in rows if r.product_name == "Alpha"][0]
    assert (alpha.total_revenue, alpha.total_units, alpha.total_orders) == (D("400.00"), 40, 2)
    assert reports.top_products_by_revenue(edge, k=1).collect()[0].product_name == "Alpha"


def test_quarterly_growth(edge):
    got = [(r.revenue, r.qoq_growth_pct) for r in reports.quarterly_growth(edge).collect()]
    assert got == [(D("500.00"), None), (D("300.00"), D("-40.00")), (D("100.00"), D("-66.67")), (D("50.00"), D("-50.00"))]


def test_quarter_dip(spark, edge):
    assert kpis.quarter_dip(kpis.quarterly_performance(sales_model(edge))).collect()[0].dip_pct == 80.0
    no_q3 = make_star(spark, [line for line in LINES if line[0] != 6])
    assert kpis.quarter_dip(kpis.quarterly_performance(sales_model(no_q3))).collect()[0].dip_pct is None


def test_line_rank(edge):
    got = [r.revenue_rank for r in kpis.line_revenue_rank(edge).orderBy("sales_id").collect()]
    assert got == [2, 2, 1, 4, 1, 2, 3]


def test_orphan_line_counts_in_totals_only(spark):
    orphan = LINES[6][:3] + (99,) + LINES[6][4:]
    star = make_star(spark, LINES + [(8,) + orphan[1:]])
    missing = quality.check_foreign_keys(star).collect()
    assert [(r.fk_column, r.key_value, r.row_count) for r in missing] == [("product_id", 99, 1)]
    model = sales_model(star)
    assert model.count() == 8
    assert kpis.run_summary(model).collect()[0].total_revenue == D("1000.00")
    assert kpis.monthly_kpis(model).agg(F.sum("total_revenue")).collect()[0][0] == D("1000.00")
    cats = kpis.category_performance(model).collect()
    assert sum(r.total_revenue for r in cats) == D("950.00") and all(r.category is not None for r in cats)
    assert reports.category_contribution(star).agg(F.sum("category_revenue")).collect()[0][0] == D("950.00")


def test_repeated_product_fans_out(spark):
    star = make_star(spark, products=PRODUCTS + [PRODUCTS[0]])
    assert [(r.key_value, r.row_count) for r in quality.check_primary_key(star).collect()] == [("1", 2)]
    assert sales_model(star).count() == 8
