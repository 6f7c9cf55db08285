"""The calendar dimension, generated with Spark from a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkpi.functions.columns import date_key


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_dimension(
    spark: SparkSession, start: str | dt.date = "2023-01-01", end: str | dt.date = "2023-12-31"
) -> DataFrame:
    """One row per day from start to end, both included, with the seven calendar columns.

    Rows come from ``spark.range`` so the calendar is built on the executors, one day per
    row, and the output keeps the dimension's declared column order.
    """
    first, last = _as_date(start), _as_date(end)
    days = (last - first).days + 1
    if days <= 0:
        raise ValueError(f"empty calendar: {first} to {last}")
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return (
        spark.range(days)
        .select(d.alias("full_date"))
        .select(
            date_key("full_date").alias("date_key"),
            "full_date",
            F.year("full_date").alias("year"),
            F.concat(F.lit("Q"), F.quarter("full_date").cast("string")).alias("quarter_label"),
            F.month("full_date").alias("month_num"),
            F.date_format("full_date", "MMM").alias("month_name"),
            F.trunc("full_date", "month").alias("month_start"),
        )
    )
