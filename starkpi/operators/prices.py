"""Which list price was in force on a day, from a price list with start days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def _month(day: Column | str) -> Column:
    return F.trunc(day, "month")


def with_price_in_force(lines: DataFrame, prices: DataFrame, day: str = "sale_date", key: str = "product_id") -> DataFrame:
    """``lines`` with ``list_price`` and ``price_since``: the latest price that started by the line's day.

    ``prices`` holds ``key``, ``start_day`` and ``list_price``; of several prices from one day the highest
    counts. A price is listed under every month in which it is in force, and lines are joined by product
    and month. So a line meets few prices, and the lines of a best seller are spread over its months. No
    line is lost or repeated; both columns are NULL without a day, a product or a price yet.
    """
    last = lines.agg(F.max(day)).scalar()
    starts = prices.where(F.col(key).isNotNull() & F.col("start_day").isNotNull())
    starts = starts.groupBy(key, "start_day").agg(F.max("list_price").alias("list_price"))
    until = F.lead("start_day").over(Window.partitionBy(key).orderBy("start_day"))
    spans = starts.withColumn("until", until).withColumn("last", last).where("start_day <= last")
    months = F.sequence(_month("start_day"), _month(F.least(F.coalesce(F.date_sub("until", 1), F.col("last")), "last")), F.expr("INTERVAL 1 MONTH"))
    spans = spans.select(key, F.explode(months).alias("month"), F.col("start_day").alias("price_since"), "until", "list_price")
    line, span = lines.withColumn("month", _month(day)).alias("line"), spans.alias("span")
    met = (
        (F.col(f"line.{key}") == F.col(f"span.{key}"))
        & (F.col("line.month") == F.col("span.month"))
        & (F.col("span.price_since") <= F.col(f"line.{day}"))
        & (F.col("span.until").isNull() | (F.col(f"line.{day}") < F.col("span.until")))
    )
    return line.join(span, met, "left").select(*(F.col(f"line.{c}") for c in lines.columns), "span.list_price", "span.price_since")


def price_effects(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Every line's charged price next to the list price in force on its day, and what the difference brought."""
    effect = F.col("quantity") * (F.col("unit_price") - F.col("list_price"))
    return with_price_in_force(lines, prices).select(
        "sales_id", "loaded_at", "product_id", "sale_date", "unit_price", "list_price", "price_since",
        effect.cast("decimal(22,2)").alias("price_effect"),
    )
