"""Orders closed by the stream: any arrival order within the day, and a stop in between."""

from __future__ import annotations

import os

from starkpi.streaming.orders import STREAM_CLOSED_ORDERS_SQL, stream_closed_orders
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


def test_closed_orders_over_several_files_and_a_restart(spark, duck, tmp_path):
    # Files hold 30 days each, except that half of the lines near a border wait for the next file.
    late = "CASE WHEN hash(sales_id) % 2 = 0 THEN INTERVAL 23 HOUR ELSE INTERVAL 0 HOUR END"
    number = f"CAST(floor(epoch(loaded_at + {late}) / (30 * 86400)) AS INT)"
    landing, root = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    numbers = [r[0] for r in duck.execute(f"SELECT DISTINCT {number} FROM fact_sales ORDER BY 1").fetchall()][:14]

    def land(some):
        for n in some:
            path = landing / f"{n}.parquet"
            duck.execute(f"COPY (SELECT * FROM fact_sales WHERE {number} = {n}) TO '{path}' (FORMAT parquet)")
            os.utime(path, (n, n))
        return stream_closed_orders(spark, str(landing), root, pattern="*.parquet", max_files_per_trigger=1)

    first = land(numbers[:6]).count()
    found = rows_of_spark(land(numbers[6:]))
    assert 0 < first < len(found)
    landed = f"(SELECT * FROM read_parquet('{landing}/*.parquet'))"
    assert_same_rows(found, rows_of_duck(duck, STREAM_CLOSED_ORDERS_SQL.replace("fact_sales", landed)))


def test_lines_a_day_apart_are_two_deliveries(spark, tmp_path):
    # Made-up lines: exactly 24 hours apart, one microsecond less, and a last one that closes the others.
    spark.sql(
        """SELECT CAST(id AS BIGINT) AS sales_id, o AS order_id, 2 AS quantity, CAST(1 AS DECIMAL(12,2)) AS revenue,
                  CAST(t AS TIMESTAMP) AS loaded_at
           FROM VALUES (1, 'a', '2024-01-01 00:00:00'), (2, 'a', '2024-01-02 00:00:00'), (3, 'b', '2024-01-01 00:00:00.000001'),
                       (4, 'b', '2024-01-02 00:00:00'), (5, 'c', '2024-02-01 00:00:00') AS v(id, o, t)"""
    ).write.parquet(str(tmp_path / "in"))
    found = stream_closed_orders(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted((r.order_id, r.line_count, r.total_units) for r in found.collect()) == [("a", 1, 2), ("a", 1, 2), ("b", 2, 4)]
