"""The stored slicer cube against its reference SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from starkpi.operators.measures import orders_by_places
from starkpi.plans.cube import SLICER_CUBE_SQL, SLICERS, _orders, write_slicer_cube
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


def test_slicer_cube(star, duck, odd_star, odd_duck, tmp_path):
    for name, data, con in (("plain", star, duck), ("odd", odd_star, odd_duck)):
        found = write_slicer_cube(data, str(tmp_path / name))
        assert_same_rows(rows_of_spark(found), rows_of_duck(con, SLICER_CUBE_SQL))


def test_alike_orders_are_counted_together(spark):
    # Made-up lines: a thousand orders with the same two categories make one group.
    lines = spark.range(2000).selectExpr(
        "CAST(id DIV 2 AS STRING) AS order_id", "'Q1' AS quarter_label", "IF(id % 2 = 0, 'Toys', 'Books') AS category",
        "'North' AS region_name", "CAST(NULL AS STRING) AS customer_segment", "'Online' AS sales_channel",
    )
    assert [r.orders for r in orders_by_places(lines, F.struct(*SLICERS)).collect()] == [1000]
    found = _orders(lines).groupBy("grouped_by", "category").agg(F.sum("orders").alias("orders")).collect()
    assert len(found) == 16 + 16 * 2
    assert {r.orders for r in found} == {1000}
