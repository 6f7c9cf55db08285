"""Keep a monthly KPI table true to the current sales lines, load after load.

A load brings new lines, late ones and corrections. It touches the months in which a line became
current or was replaced; only these are computed anew and rewritten. The folder holds

- ``lines``: the current lines with the columns that the KPIs need, in ranges of their key;
- ``touched/load=<n>``: the months that load n touches, taken from the lines that it changed;
- ``kpis``: the table, one partition per month;
- ``refreshed``: what the last load held that is in the table.

Every step can be repeated: the number of refreshes is counted from ``touched``, not added up. So after a
stop at any point, the next run ends with the same table.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkpi.operators.current_state import CurrentTable, read_mark, write_mark
from starkpi.operators.current_state import latest as latest
from starkpi.plans.current import batches_by_cutoffs, coverage
from starkpi.schema import FACT_SALES, REVENUE_SUM
from starkpi.star import Star

MONTH = ["year", "month_num"]
KPI_COLUMNS = [*MONTH, "total_revenue", "total_orders", "total_units", "refresh_count", "last_refresh"]
KPI_SCHEMA = (
    "total_revenue decimal(22,2), total_orders long, total_units long, refresh_count int, last_refresh int, year int, month_num int"
)
LINES = T.StructType([FACT_SALES[c] for c in ("sales_id", "order_id", "date_key", "quantity", "revenue", "loaded_at")])
# The last quarter of 2024 is loaded month by month.
CUTOFFS = tuple(dt.datetime(year, month, 1, tzinfo=dt.timezone.utc) for year, month in ((2024, 10), (2024, 11), (2024, 12), (2025, 1)))


class MonthlyKpis:
    """The stored KPI table of one star under ``root``."""

    def __init__(self, star: Star, root: str):
        self.star, self.spark, self.root = star, star.spark, root.rstrip("/")
        self.lines = CurrentTable(self.spark, f"{self.root}/lines", LINES)
        self.days = star.dim_date.select("date_key", *MONTH).distinct()

    def read(self) -> DataFrame:
        return self.spark.read.schema(KPI_SCHEMA).parquet(f"{self.root}/kpis").select(KPI_COLUMNS)

    def _write(self, months: DataFrame, mode: str) -> None:
        writer = months.select(KPI_COLUMNS).repartition(*MONTH).write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy(*MONTH).parquet(f"{self.root}/kpis")

    def clear(self) -> None:
        """Start with every calendar month empty."""
        none = lambda kind: F.lit(None).cast(kind)
        blank = {
            "total_revenue": none(REVENUE_SUM),
            "total_orders": F.lit(0).cast("long"),
            "total_units": none("long"),
            "refresh_count": F.lit(0),
            "last_refresh": none("int"),
        }
        self._write(self.days.select(MONTH).distinct().withColumns(blank), "static")

    def merge(self, number: int, load: DataFrame, note: str, replace: bool) -> None:
        """Merge the lines of load ``number``, which is also the number of its batch."""
        self.lines.merge(load, note=note, replace=replace)

    def refresh(self, number: int) -> None:
        """Rewrite the months that load ``number``, the last one merged, touched from the current lines."""
        touched = self.lines.changed().select("date_key").distinct().join(self.days, "date_key").select(MONTH).distinct()
        touched.write.mode("overwrite").parquet(f"{self.root}/touched/load={number}")
        log = self.spark.read.schema("year int, month_num int, load int").parquet(f"{self.root}/touched").where(F.col("load") <= number)
        months = log.groupBy(*MONTH).agg(F.count("*").cast("int").alias("refresh_count"), F.max("load").alias("last_refresh"))
        months = months.where(F.col("last_refresh") == number)
        days = self.days.join(months, MONTH)
        # The bounds let the scan skip files of other times.
        first, last = days.agg(F.min("date_key"), F.max("date_key")).collect()[0]
        if first is None:
            return
        sums = (
            self.lines.read()
            .where(F.col("date_key").between(first, last))
            .join(days, "date_key")
            .groupBy(*MONTH)
            .agg(
                F.sum("revenue").cast(REVENUE_SUM).alias("total_revenue"),
                F.count_distinct("order_id").alias("total_orders"),
                F.sum("quantity").cast("long").alias("total_units"),
            )
        )
        filled = months.join(sums, MONTH, "left").withColumn("total_orders", F.coalesce("total_orders", F.lit(0).cast("long")))
        self._write(filled, "dynamic")


def incremental_kpi_refresh(star: Star, root: str, cutoffs: Sequence[dt.datetime] = CUTOFFS) -> DataFrame:
    """Merge the loads that are not yet in the table under ``root`` and return it as stored.

    ``cutoffs`` split the lines by ``loaded_at`` into loads, numbered from 1. To add a load, give the time
    at which the last one ended as a further cut-off. Loads merged before are skipped; if their lines or
    their cut-offs have changed since, the table is built anew.
    """
    table = MonthlyKpis(star, root)
    loads = batches_by_cutoffs(star.fact_sales, cutoffs)
    ends = sorted(cutoffs)
    held = coverage(star.fact_sales, ends)

    def until(number: int) -> str:
        """What load ``number`` and those before it hold."""
        return json.dumps({"load": number, "cutoffs": [c.isoformat() for c in ends[: number - 1]], "lines": held[number - 1]})

    note = table.lines.finish()
    done = json.loads(note)["load"] if note else 0
    if done and (done > len(loads) or until(done) != note):
        done = 0
    refreshed = f"{table.root}/refreshed"
    if not done:
        table.clear()
    elif read_mark(star.spark, refreshed) != note:
        table.refresh(done)
        write_mark(star.spark, refreshed, note)
    for number, load in enumerate(loads[done:], done + 1):
        note = until(number)
        table.merge(number, load, note, replace=number == 1)
        table.refresh(number)
        write_mark(star.spark, refreshed, note)
    return table.read()


INCREMENTAL_KPI_REFRESH_SQL = """
WITH l AS (
  SELECT DISTINCT *, 1 + (loaded_at >= '2024-10-01 00:00+00')::INT + (loaded_at >= '2024-11-01 00:00+00')::INT
         + (loaded_at >= '2024-12-01 00:00+00')::INT + (loaded_at >= '2025-01-01 00:00+00')::INT AS load FROM fact_sales),
c AS (SELECT * FROM l QUALIFY ROW_NUMBER() OVER (PARTITION BY sales_id, load ORDER BY loaded_at DESC) = 1),
n AS (SELECT *, LEAD(load) OVER (PARTITION BY sales_id ORDER BY load) AS replaced FROM c),
t AS (SELECT year, month_num, COUNT(DISTINCT load) AS refresh_count, MAX(load) AS last_refresh
      FROM (SELECT date_key, load FROM n UNION ALL SELECT date_key, replaced FROM n WHERE replaced IS NOT NULL) JOIN dim_date USING (date_key) GROUP BY ALL),
k AS (SELECT year, month_num, SUM(revenue) AS revenue, COUNT(DISTINCT order_id) AS orders, SUM(quantity) AS units
      FROM n JOIN dim_date USING (date_key) WHERE replaced IS NULL GROUP BY ALL)
SELECT m.year, m.month_num, CAST(revenue AS DECIMAL(22,2)) AS total_revenue, COALESCE(orders, 0) AS total_orders, CAST(units AS BIGINT) AS total_units,
       CAST(COALESCE(refresh_count, 0) AS INTEGER) AS refresh_count, CAST(last_refresh AS INTEGER) AS last_refresh
FROM (SELECT DISTINCT year, month_num FROM dim_date) m LEFT JOIN t USING (year, month_num) LEFT JOIN k USING (year, month_num)
"""
