"""Validation jobs and line, order and product analyses against reference SQL."""

from __future__ import annotations

import pytest

from starkpi.plans import analysis, quality
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    ("check_primary_key", quality.check_primary_key, quality.CHECK_PRIMARY_KEY_SQL),
    ("check_not_null", quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    ("check_foreign_keys", quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    ("check_types", quality.check_types, quality.CHECK_TYPES_SQL),
    ("data_quality_report", quality.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
    ("order_rollup", analysis.order_rollup, analysis.ORDER_ROLLUP_SQL),
    ("order_value_bands", analysis.order_value_bands, analysis.ORDER_VALUE_BANDS_SQL),
    ("discount_band_summary", analysis.discount_band_summary, analysis.DISCOUNT_BAND_SUMMARY_SQL),
    ("segment_channel_matrix", analysis.segment_channel_matrix, analysis.SEGMENT_CHANNEL_MATRIX_SQL),
    ("daily_revenue", analysis.daily_revenue, analysis.DAILY_REVENUE_SQL),
    ("weekday_revenue", analysis.weekday_revenue, analysis.WEEKDAY_REVENUE_SQL),
    ("product_first_last_sale", analysis.product_first_last_sale, analysis.PRODUCT_FIRST_LAST_SALE_SQL),
    ("products_without_sales", analysis.products_without_sales, analysis.PRODUCTS_WITHOUT_SALES_SQL),
    ("top_products_per_category", analysis.top_products_per_category, analysis.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("product_abc_class", analysis.product_abc_class, analysis.PRODUCT_ABC_CLASS_SQL),
    ("revenue_reconciliation", analysis.revenue_reconciliation, analysis.REVENUE_RECONCILIATION_SQL),
    ("late_arrival_report", analysis.late_arrival_report, analysis.LATE_ARRIVAL_REPORT_SQL),
    ("duplicate_delivery_report", analysis.duplicate_delivery_report, analysis.DUPLICATE_DELIVERY_REPORT_SQL),
    ("reprice_lines", analysis.reprice_lines, analysis.REPRICE_LINES_SQL),
    ("price_deviation_lines", analysis.price_deviation_lines, analysis.PRICE_DEVIATION_LINES_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(request, which, name, build, sql):
    star = request.getfixturevalue("star" if which == "sf" else "odd_star")
    duck = request.getfixturevalue("duck" if which == "sf" else "odd_duck")
    assert_same_rows(rows_of_spark(build(star)), rows_of_duck(duck, sql))


def test_not_null_lists_all_27_columns(star):
    assert quality.check_not_null(star).count() == 27


def test_quality_report_has_16_rows(star):
    assert quality.data_quality_report(star).count() == 16


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_label_variants_report(request, which):
    from starkpi.plans import labels

    star = request.getfixturevalue("star" if which == "sf" else "odd_star")
    duck = request.getfixturevalue("duck" if which == "sf" else "odd_duck")
    assert_same_rows(rows_of_spark(labels.label_variants_report(star)), rows_of_duck(duck, labels.LABEL_VARIANTS_REPORT_SQL))


def test_label_key_folds_variants(spark):
    # Made-up labels: spelling variants of one channel.
    from pyspark.sql import functions as F

    from starkpi.plans.labels import label_key

    df = spark.createDataFrame([("In-Store",), ("IN-STORE",), ("In Store",), (" in  store ",)], "v string")
    assert {r[0] for r in df.select(label_key(F.col("v"))).collect()} == {"in store"}
