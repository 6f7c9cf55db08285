"""Storage jobs: exact CSV round trips, laid-out fact, warehouse load and the KPI job."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from starkpi.schema import TABLES
from starkpi.sources.layout import read_fact_layout, write_fact_layout
from starkpi.sources.warehouse import warehouse_load
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


def _same_table(a, b):
    assert a.schema == b.schema
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_layout_round_trip_and_clustering(spark, star):
    path = os.path.join(tempfile.mkdtemp(prefix="layout-"), "fact")
    write_fact_layout(star.fact_sales, path)
    back = read_fact_layout(spark, path)
    _same_table(star.fact_sales, back)
    edges = [f(c).alias(f"{c}_{n}") for c in ("date_key", "region_id", "product_id") for n, f in (("lo", F.min), ("hi", F.max))]
    files = back.groupBy(F.input_file_name().alias("file")).agg(*edges).collect()
    assert len(files) >= 16
    for column, value, share in (("date_key", 20230615, 0.25), ("region_id", 7, 0.75), ("product_id", 150, 0.75)):
        hit = [f for f in files if f[f"{column}_lo"] <= value <= f[f"{column}_hi"]]
        assert 0 < len(hit) <= share * len(files)


def test_order_lookup_reads_few_rows(spark, star):
    path = os.path.join(tempfile.mkdtemp(prefix="layout-orders-"), "fact")
    write_fact_layout(star.fact_sales, path)
    orders = star.fact_sales.groupBy("order_id").count().orderBy(F.xxhash64("order_id")).limit(5).collect()
    total = star.fact_sales.count()
    for order in orders:
        found = read_fact_layout(spark, path).where(F.col("order_id") == order.order_id)
        assert len(found.collect()) == order["count"]
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        assert scan.metrics().apply("numOutputRows").value() <= total / 4


def test_warehouse_load_counts(spark, odd_star, odd_duck):
    from starkpi.sources.warehouse import WAREHOUSE_LOAD_SQL

    root = tempfile.mkdtemp(prefix="wh-")
    result = warehouse_load(spark, odd_star, root, "wh_test")
    assert_same_rows(rows_of_spark(result), rows_of_duck(odd_duck, WAREHOUSE_LOAD_SQL))
    out = {r.table_name: r for r in result.collect()}
    assert set(out) == set(TABLES)
    for name, r in out.items():
        n = odd_duck.execute(f"SELECT COUNT(*) FROM {name}").fetchall()[0][0]
        assert r.rows_read == n
        assert r.distinct_rows == r.rows_loaded + r.rows_rejected
    fact = spark.table("wh_test.fact_sales")
    assert "loaded_at" not in fact.columns
    # every loaded fact key exists in the loaded dimensions
    for col, dim in (("date_key", "dim_date"), ("product_id", "dim_product"), ("region_id", "dim_region")):
        assert fact.join(spark.table(f"wh_test.{dim}"), col, "left_anti").count() == 0
    assert spark.table("wh_test.fact_sales_rejects").where("reasons IS NULL").count() == 0
