"""Generated sales lines: repeatable at any partitioning, distributed as declared."""

from __future__ import annotations

import decimal
import math
import tempfile

from pyspark.sql import functions as F

from starkpi.functions.dates import date_dimension
from starkpi.operators.generate import generate_fact
from starkpi.plans.generation import sample_star


def test_date_dimension_columns(spark):
    d = date_dimension(spark, "2024-02-27", "2024-03-02").collect()
    assert [r.date_key for r in d] == [20240227, 20240228, 20240229, 20240301, 20240302]
    r = d[2]
    assert (r.year, r.quarter_label, r.month_num, r.month_name, str(r.month_start)) == (2024, "Q1", 2, "Feb", "2024-02-01")


def test_same_seed_same_rows_any_partitioning(spark, star):
    a = generate_fact(star.dim_date, star.dim_product, star.dim_region, 5000, 7)
    b = generate_fact(
        star.dim_date.repartition(5), star.dim_product.repartition(3), star.dim_region.repartition(2), 5000, 7
    )
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    other = generate_fact(star.dim_date, star.dim_product, star.dim_region, 5000, 8)
    assert a.exceptAll(other).count() > 0


def test_distributions_and_revenue(spark, star):
    n = 20000
    fact = generate_fact(star.dim_date, star.dim_product, star.dim_region, n, 42).cache()
    assert fact.count() == n
    assert fact.select("sales_id").distinct().count() == n
    bound = lambda p: 4 * math.sqrt(p * (1 - p) / n)
    for col, probs in (
        ("quantity", {1: 0.34, 2: 0.26, 3: 0.18, 4: 0.11, 5: 0.07, 6: 0.04}),
        ("discount_pct", {decimal.Decimal("0.00"): 0.55, decimal.Decimal("0.05"): 0.23, decimal.Decimal("0.10"): 0.17, decimal.Decimal("0.15"): 0.05}),
        ("customer_segment", {"Consumer": 1 / 3, "Corporate": 1 / 3, "Home Office": 1 / 3}),
        ("sales_channel", {"Online": 0.5, "In-Store": 0.5}),
    ):
        freq = {r[0]: r[1] / n for r in fact.groupBy(col).count().collect()}
        assert set(freq) == set(probs)
        for v, p in probs.items():
            assert abs(freq[v] - p) <= bound(p), (col, v, freq[v], p)
    regions = star.dim_region.select("region_id").distinct().count()
    for r in fact.groupBy("region_id").count().collect():
        assert abs(r["count"] / n - 1 / regions) <= bound(1 / regions)
    rows = fact.join(star.dim_date.select("date_key", "month_num"), "date_key").limit(500).collect()
    for r in rows:
        factor = decimal.Decimal("0.84") if r.month_num in (7, 8, 9) else decimal.Decimal("1.06") if r.month_num in (11, 12) else decimal.Decimal(1)
        exact = r.quantity * r.unit_price * (1 - r.discount_pct) * factor
        assert r.revenue == exact.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        assert r.order_id == f"ORD-{100000 + r.sales_id}"


def test_sample_star_writes_four_tables(spark, star):
    out = tempfile.mkdtemp(prefix="sample-star-")
    row = sample_star(spark, star.dim_product, star.dim_region, out, n=3000, seed=42).collect()[0]
    fact = spark.read.parquet(f"{out}/fact_sales.parquet")
    assert row.fact_rows == 3000 == fact.count()
    assert row.total_revenue == fact.agg(F.sum("revenue")).collect()[0][0]
    assert spark.read.parquet(f"{out}/dim_date.parquet").count() == 365
    again = sample_star(spark, star.dim_product, star.dim_region, out, n=3000, seed=42).collect()[0]
    assert again == row


def test_generated_star_is_valid_and_shows_the_seasonal_dip(spark, star):
    from starkpi.operators.joins import sales_model
    from starkpi.plans import kpis, quality
    from starkpi.star import Star

    dates = date_dimension(spark, "2023-01-01", "2023-12-31")
    products = star.dim_product.dropDuplicates(["product_id"]).where(
        F.col("category").isNotNull() & F.col("unit_cost").isNotNull() & (F.length("product_name") <= 100)
    )
    fact = generate_fact(dates, products, star.dim_region, 100_000, 42)
    generated = Star(dim_date=dates, dim_product=products, dim_region=star.dim_region, fact_sales=fact)
    report = {(r.table_name, r.rule): r.violations for r in quality.data_quality_report(generated).collect()}
    assert all(report[("fact_sales", rule)] == 0 for rule in ("primary_key", "not_null", "foreign_key", "length"))
    dip = kpis.quarter_dip(kpis.quarterly_performance(sales_model(generated))).collect()[0].dip_pct
    # Expected dip: 1 - (92 days x 0.84) / (31 + 61 x 1.06) = 19.2%.
    assert abs(dip - 19.2) < 5
