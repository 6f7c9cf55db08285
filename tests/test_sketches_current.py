"""Approximate reports within their error bounds; current-state tables equal brute force."""

from __future__ import annotations

import math
import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starkpi.operators.approx import bernoulli_sample
from starkpi.plans import current, sketches
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sales_id ORDER BY loaded_at DESC) AS rn FROM fact_sales) WHERE rn = 1
"""


def test_approx_distinct_orders_within_5_percent(star, duck):
    exact = dict(
        ((y, m), n)
        for y, m, n in duck.execute(
            "SELECT d.year, d.month_num, COUNT(DISTINCT f.order_id) FROM fact_sales f JOIN dim_date d "
            "ON f.date_key = d.date_key GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r.year, r.month_num): r.approx_orders for r in sketches.approx_distinct_orders_by_month(star).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n + 0.5, (k, got[k], n)


def test_order_value_quantiles_rank_within_one_percent(star, duck):
    orders = duck.execute(
        "SELECT d.year, o.rev FROM (SELECT order_id, SUM(revenue) rev, MIN(date_key) dk FROM fact_sales "
        "WHERE order_id IS NOT NULL GROUP BY order_id) o JOIN dim_date d ON o.dk = d.date_key WHERE o.rev IS NOT NULL"
    ).fetchall()
    by_year: dict = {}
    for y, v in orders:
        by_year.setdefault(y, []).append(v)
    rows = sketches.approx_order_value_quantiles(star).collect()
    assert {r.year for r in rows} == set(by_year)
    for r in rows:
        values = sorted(by_year[r.year])
        n = len(values)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            lo = values.index(got) / n
            hi = (n - values[::-1].index(got)) / n
            assert lo - 0.01 <= p <= hi + 0.01, (r.year, p, got)
        assert r.p50 <= r.p90 <= r.p99


def test_heavy_products_complete_and_accurate(star, duck):
    total = duck.execute("SELECT COUNT(*) FROM fact_sales").fetchall()[0][0]
    exact = dict(duck.execute("SELECT product_id, COUNT(*) FROM fact_sales WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.product_id: r.approx_share for r in sketches.approx_heavy_products(star).collect()}
    for pid, n in exact.items():
        share = n / total
        if share >= 0.01:
            assert pid in got
        if pid in got:
            assert share >= 0.009 and abs(got[pid] - share) <= 0.001


def test_sample_is_stratified_and_repeatable(star, duck):
    s1 = sketches.sample_lines_by_region(star)
    strata = dict(duck.execute("SELECT region_id, COUNT(*) FROM fact_sales WHERE region_id IS NOT NULL GROUP BY 1").fetchall())
    got = dict((r.region_id, r["count"]) for r in s1.groupBy("region_id").count().collect())
    assert None not in got
    for rid, n in strata.items():
        assert abs(got.get(rid, 0) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    again = sketches.sample_lines_by_region(star.replace(fact_sales=star.fact_sales.repartition(3)))
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, again.collect()))


def test_sample_keeps_each_copy_independently(spark):
    # Made-up rows: one line stored 2,000 times; about half of its copies must be kept.
    df = spark.range(2000).select(F.lit(1).alias("k"), F.lit("x").alias("v"))
    kept = bernoulli_sample(df, ["k"], 0.5, 7).count()
    assert 800 < kept < 1200


def test_sample_spreads_a_hot_row_over_chunks(spark):
    # Made-up rows: one line stored 25,000 times (more than one expansion chunk) plus 100 singles.
    from pyspark.sql import functions as F2

    hot = spark.range(25_000).select(F2.lit(0).alias("k"), F2.lit("hot").alias("v"))
    singles = spark.range(1, 101).select(F2.col("id").alias("k"), F2.lit("one").alias("v"))
    df = hot.unionByName(singles)
    sample = bernoulli_sample(df, ["k"], 0.2, 11)
    n_hot = sample.where("k = 0").count()
    assert abs(n_hot - 5000) < 4 * math.sqrt(25_000 * 0.2 * 0.8)
    assert sample.where("k = 0 AND v <> 'hot'").count() == 0
    again = bernoulli_sample(df.repartition(7), ["k"], 0.2, 11)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))


def test_dedupe_latest_matches_brute_force(star, duck):
    assert_same_rows(rows_of_spark(current.fact_dedupe_latest(star)), rows_of_duck(duck, LATEST_SQL))


def test_incremental_merge_equals_dedupe_and_reruns_cleanly(spark, star, duck):
    root = tempfile.mkdtemp(prefix="merge-")
    cut = current.load_time_cutoffs(star.fact_sales, 3)
    first = current.incremental_merge(spark, star, root, cut)
    assert_same_rows(rows_of_spark(first), rows_of_duck(duck, LATEST_SQL))
    again = current.incremental_merge(spark, star, root, cut)
    assert_same_rows(rows_of_spark(again), rows_of_duck(duck, LATEST_SQL))


def test_coverage_of_batches_equals_that_of_their_lines(star):
    fact = star.fact_sales.where("sales_id < 500")
    # Made-up rows: lines that come twice, and some without a key or a load time.
    odd = fact.where("sales_id < 20").withColumns({"sales_id": F.lit(None).cast("long"), "loaded_at": F.lit(None).cast("timestamp")})
    lines = fact.unionByName(fact.where("sales_id < 100")).unionByName(odd)
    first, *rest = current.load_time_cutoffs(lines)
    cutoffs = [first, first, *rest]  # nothing is loaded between the first two
    found = current.coverage(lines, cutoffs)
    assert found[:-1] == [current.coverage(lines.where(F.col("loaded_at") < F.lit(c)))[0] for c in cutoffs]
    assert found[-1:] == current.coverage(lines) and found[-1]["rows"] == lines.count()
    assert current.coverage(lines.limit(0), cutoffs) == [{"rows": 0, "digest": 0, "through": None}] * 5


def test_incremental_merge_on_odd_rows(spark, odd_star, odd_duck):
    root = tempfile.mkdtemp(prefix="merge-odd-")
    out = current.incremental_merge(spark, odd_star, root)
    assert_same_rows(rows_of_spark(out), rows_of_duck(odd_duck, LATEST_SQL))
