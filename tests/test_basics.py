"""Building-block queries against reference SQL, and the generation steps by their rules."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from starkpi.operators.generate import MONTH_WEIGHTS
from starkpi.plans import basics
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

STAR_CASES = [
    (n, getattr(basics, n), getattr(basics, n.upper() + "_SQL"))
    for n in [
        "project_columns", "derive_columns", "filter_compare", "case_quarter_num", "case_in_list", "cte_compose",
        "join_inner_dim", "join_inner_star", "join_period_shift", "agg_sum_by", "agg_count_distinct",
        "agg_multi_measure", "agg_global", "agg_filtered_max", "win_lag", "win_share_of_total", "win_dense_rank",
        "sort_ascending", "sort_mixed", "first_match", "fn_concat", "fn_zero_pad", "fn_cast", "fn_round_money",
        "fn_safe_divide", "fn_pct_change", "fn_date_key", "fn_date_parts", "fn_month_name", "fn_month_start",
        "fn_date_shift", "fn_format_number", "measure_total_revenue", "measure_total_orders", "measure_total_units",
        "measure_avg_order_value", "measure_previous_month", "measure_mom_growth", "measure_previous_quarter",
        "measure_qoq_growth",
    ]
] + [("top_k", basics.top_k_lines, basics.TOP_K_SQL), ("normalize_weights", basics.product_line_weights, basics.NORMALIZE_WEIGHTS_SQL)]


@pytest.mark.parametrize("name,build,sql", STAR_CASES, ids=[c[0] for c in STAR_CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_block_matches_reference_sql(request, which, name, build, sql):
    star = request.getfixturevalue("star" if which == "sf" else "odd_star")
    duck = request.getfixturevalue("duck" if which == "sf" else "odd_duck")
    assert_same_rows(rows_of_spark(build(star)), rows_of_duck(duck, sql))


@pytest.mark.parametrize(
    "name",
    ["csv_scan_dates", "csv_load_star", "table_recreate", "csv_export_star", "csv_export_kpis"],
)
def test_storage_blocks(spark, odd_star, odd_duck, name):
    folder = tempfile.mkdtemp(prefix=f"{name}-")
    build = getattr(basics, name)
    df = build(spark, odd_star, folder) if name != "table_recreate" else build(spark, odd_star, folder, "blocks_test")
    assert_same_rows(rows_of_spark(df), rows_of_duck(odd_duck, getattr(basics, name.upper() + "_SQL")))


def test_csv_scan_inferred_reads_every_row(spark, odd_star):
    df = basics.csv_scan_inferred(spark, odd_star, tempfile.mkdtemp(prefix="inferred-"))
    assert df.columns == odd_star.fact_sales.columns
    assert df.count() == odd_star.fact_sales.count()


def test_dim_date_build_equals_stored_calendar(spark, star, duck):
    assert_same_rows(rows_of_spark(basics.dim_date_build(spark, star)), rows_of_duck(duck, basics.DIM_DATE_BUILD_SQL))


def test_assign_weighted_follows_line_counts(star):
    drawn = basics.assign_weighted(star).cache()
    n = drawn.count()
    assert n == star.fact_sales.count()
    weights = {r.product_id: r.weight for r in basics.product_line_weights(star).collect()}
    got = {r.drawn_product_id: r["count"] / n for r in drawn.groupBy("drawn_product_id").count().collect()}
    assert set(got) <= set(weights)
    for pid, w in weights.items():
        assert abs(got.get(pid, 0.0) - w) <= 4 * math.sqrt(w * (1 - w) / n) + 1e-9


def test_assign_uniform_is_uniform(star):
    df = basics.assign_uniform(star)
    n = df.count()
    for r in df.groupBy("drawn_segment").count().collect():
        assert abs(r["count"] / n - 1 / 3) <= 4 * math.sqrt((2 / 9) / n)


def test_redraw_keeps_month_and_rate(star):
    out = basics.redraw_days(star).join(star.dim_date.select("date_key", "year", "month_num"), "date_key")
    moved_month = out.join(
        star.dim_date.select(F.col("date_key").alias("redrawn_date_key"), F.col("year").alias("y2"), F.col("month_num").alias("m2")),
        "redrawn_date_key",
    )
    assert moved_month.where((F.col("year") != F.col("y2")) | (F.col("month_num") != F.col("m2"))).count() == 0
    assert moved_month.count() == out.count()
    n = out.where(F.col("month_num") == 9).count()
    kept = out.where((F.col("month_num") == 9) & (F.col("redrawn_date_key") == F.col("date_key"))).count()
    p = MONTH_WEIGHTS[8] / 1.25
    assert kept / n >= p - 4 * math.sqrt(p * (1 - p) / n)
