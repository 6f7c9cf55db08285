"""Margin, region and basket reports against their reference SQL, and ranks at many partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starkpi.functions.columns import uniform
from starkpi.operators.windows import global_dense_rank
from starkpi.plans import scorecards
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("name", ["margin_by_category", "region_manager_scorecard", "basket_size_trend"])
def test_reports(star, duck, odd_star, odd_duck, name):
    sql = getattr(scorecards, f"{name.upper()}_SQL")
    for data, con in ((star, duck), (odd_star, odd_duck)):
        assert_same_rows(rows_of_spark(getattr(scorecards, name)(data)), rows_of_duck(con, sql))


def test_rank_with_thousands_of_buckets(spark):
    df = spark.range(5000).select((F.col("id") * 7 % 3000).alias("v"))
    rows = global_dense_rank(df, "v", buckets=2000).distinct().collect()
    assert {(r.v, r["rank"]) for r in rows} == {(v, 3000 - v) for v in range(3000)}


def test_draws_use_53_bits(spark):
    u = [r[0] for r in spark.range(200).select(uniform(1, "x", F.col("id"))).collect()]
    assert all(0 <= x < 1 for x in u) and any((x * 2**53) % 2 for x in u)
