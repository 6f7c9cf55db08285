"""The repaired star against its reference SQL, and the laws that make it a clean star."""

from __future__ import annotations

from starkpi import load_star
from starkpi.plans.repair import REPAIRED_LINES_SQL, repaired_lines, with_one_spelling
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.test_plans import plan_text


def test_repair_and_its_laws(spark, star, duck, odd_star, odd_duck, tmp_path):
    for name, data, con in (("plain", star, duck), ("odd", odd_star, odd_duck)):
        path = str(tmp_path / name)
        found = rows_of_spark(repaired_lines(data, path))
        assert_same_rows(found, rows_of_duck(con, REPAIRED_LINES_SQL))
        clean = load_star(spark, path)
        assert clean.dim_product.count() == clean.dim_product.select("product_id").distinct().count()
        rejected = spark.read.parquet(f"{path}/rejected_sales.parquet")
        assert rejected.where("reasons IS NULL").isEmpty()
        assert len(found) + rejected.count() == data.fact_sales.select("sales_id").distinct().count()
        assert_same_rows(rows_of_spark(repaired_lines(clean, f"{path}-again")), found)


def test_spellings(spark):
    # Made-up labels: the most frequent spelling wins, a tie goes to the first in binary order.
    labels = ["In-Store", "in store", "in store", "INSTORE", "b", "B", None, "", " "]
    rows = spark.createDataFrame([(label,) for label in labels], "label string")
    found = sorted((r[0] for r in with_one_spelling(rows, "label", rows).collect()), key=str)
    assert found == sorted([*["in store"] * 4, "B", "B", None, "", ""], key=str)


def test_frequent_labels_are_not_gathered(spark, star):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "100k")  # less than the sales lines take, more than their few spellings do
    try:
        plan = plan_text(with_one_spelling(star.fact_sales, "customer_segment", star.fact_sales))
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
