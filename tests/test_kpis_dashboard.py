"""KPI exports over the sales model and dashboard datasets against reference SQL."""

from __future__ import annotations

import pytest

from starkpi.operators.joins import sales_model
from starkpi.plans import kpis
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

MODEL_CASES = [
    ("monthly_kpis", kpis.monthly_kpis, kpis.MONTHLY_KPIS_SQL),
    ("category_performance", kpis.category_performance, kpis.CATEGORY_PERFORMANCE_SQL),
    ("regional_performance", kpis.regional_performance, kpis.REGIONAL_PERFORMANCE_SQL),
    ("top_products", kpis.top_products, kpis.TOP_PRODUCTS_SQL),
    ("quarterly_performance", kpis.quarterly_performance, kpis.QUARTERLY_PERFORMANCE_SQL),
    ("run_summary", kpis.run_summary, kpis.RUN_SUMMARY_SQL),
    ("chart_monthly_mean", kpis.chart_monthly_mean, kpis.CHART_MONTHLY_MEAN_SQL),
    ("chart_quarterly_mean", kpis.chart_quarterly_mean, kpis.CHART_QUARTERLY_MEAN_SQL),
    ("quarter_dip", lambda m: kpis.quarter_dip(kpis.quarterly_performance(m)), kpis.QUARTER_DIP_SQL),
]


@pytest.mark.parametrize("name,build,sql", MODEL_CASES, ids=[c[0] for c in MODEL_CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_model_kpis(request, which, name, build, sql):
    star = request.getfixturevalue("star" if which == "sf" else "odd_star")
    duck = request.getfixturevalue("duck" if which == "sf" else "odd_duck")
    assert_same_rows(rows_of_spark(build(sales_model(star))), rows_of_duck(duck, sql))


def test_calendar_measures_by_group_match_per_group_runs(star):
    """Grouped calendar measures equal the ungrouped ones computed for each group alone."""
    from pyspark.sql import functions as F

    from starkpi.operators.measures import calendar_period_measures

    grouped = calendar_period_measures(star, {"quarter_label": ["Q2", "Q3"]}, by=["sales_channel"])
    for channel in ("Online", "Marketplace"):
        alone = calendar_period_measures(star, {"quarter_label": ["Q2", "Q3"], "sales_channel": [channel]})
        part = grouped.where(F.col("sales_channel") == channel).drop("sales_channel")
        assert_same_rows(rows_of_spark(part), rows_of_spark(alone))
    nulls = grouped.where(F.col("sales_channel").isNull()).count()
    assert nulls > 0
