"""Orders of the sales stream, each emitted once no further line has arrived for a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkpi.schema import REVENUE_SUM
from starkpi.streaming.source import run_available, sales_stream

DAY = "INTERVAL 24 HOURS"
# A session takes in what arrives up to and including its gap; a line 24 hours later starts a new one.
GAP = "86399999999 microseconds"


def _total(lines: Column, field: str, kind) -> Column:
    """Sum of a field over an array of lines; NULL if none has a value."""
    values = F.filter(F.transform(lines, lambda line: line[field]), lambda v: v.isNotNull())
    return F.when(F.size(values) > 0, F.reduce(values, F.lit(0).cast(kind), lambda total, v: (total + v).cast(kind)))


def stream_closed_orders(spark: SparkSession, source: str, root: str, **stream_opts) -> DataFrame:
    """One row per delivery of an order: lines of it that arrived less than 24 hours after one another.

    Lines may arrive a day out of order. The watermark trails the latest one by that day; a delivery is
    written and forgotten once the watermark passes its end, so the state holds open orders only. Each
    sales_id counts by its latest row, so repeats change nothing. Restarts go on from the checkpoint.
    """
    root = root.rstrip("/")
    lines = sales_stream(spark, source, **stream_opts).where("order_id IS NOT NULL").withWatermark("loaded_at", "1 day")
    row = F.struct("sales_id", "loaded_at", "quantity", "revenue")
    deliveries = lines.groupBy("order_id", F.session_window("loaded_at", GAP)).agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"), F.collect_set(row).alias("rows")
    )
    superseded = lambda line: F.exists("rows", lambda r: (r["sales_id"] == line["sales_id"]) & (r["loaded_at"] > line["loaded_at"]))
    latest = deliveries.withColumn("lines", F.filter("rows", lambda line: ~superseded(line)))
    orders = latest.select(
        "order_id",
        "first_loaded_at",
        (F.col("last_loaded_at") + F.expr(DAY)).alias("closed_at"),
        F.size("lines").cast("long").alias("line_count"),
        _total(F.col("lines"), "quantity", "long").alias("total_units"),
        _total(F.col("lines"), "revenue", REVENUE_SUM).alias("order_revenue"),
    )
    query = (
        orders.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/orders")
        .option("checkpointLocation", f"{root}/_checkpoints/orders")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.schema(orders.schema).parquet(f"{root}/orders")


STREAM_CLOSED_ORDERS_SQL = """
WITH l AS (SELECT DISTINCT order_id, sales_id, loaded_at, quantity, revenue FROM fact_sales WHERE order_id IS NOT NULL),
s AS (SELECT *, COALESCE(loaded_at - LAG(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) >= INTERVAL 24 HOUR, TRUE) AS fresh FROM l),
d AS (SELECT *, SUM(fresh::INT) OVER (PARTITION BY order_id ORDER BY loaded_at) AS delivery FROM s),
e AS (SELECT *, MIN(loaded_at) OVER w AS first_loaded_at, MAX(loaded_at) OVER w + INTERVAL 24 HOUR AS closed_at,
             ROW_NUMBER() OVER (PARTITION BY order_id, delivery, sales_id ORDER BY loaded_at DESC) AS rn
      FROM d WINDOW w AS (PARTITION BY order_id, delivery))
SELECT order_id, first_loaded_at, closed_at, COUNT(*) AS line_count, CAST(SUM(quantity) AS BIGINT) AS total_units,
       CAST(SUM(revenue) AS DECIMAL(22,2)) AS order_revenue
FROM e WHERE rn = 1 AND closed_at <= (SELECT MAX(loaded_at) FROM l) - INTERVAL 24 HOUR GROUP BY 1, 2, 3
"""
