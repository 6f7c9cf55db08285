"""Forecast the units that each product will sell in each region, one quarter ahead.

Most products sell a few units or none in a region and quarter, so a pair's own past is a poor guide.
The forecast therefore mixes two views of the last four quarters: the units of the pair itself, and
what the pair would have sold if the product were equally popular in all regions. The mixture that would
have forecast the quarter before best is taken. All pairs together get the expected total: as many lines
as in the same quarter a year earlier, grown as the last four quarters did, of average size. Lines are
steadier than units, which a few bulk orders can double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkpi.functions.columns import quarter_num
from starkpi.operators.windows import materialize
from starkpi.star import Star

PAIR = ["product_id", "region_id"]
# Candidate shares of a pair's own past in its forecast, in percent.
OWN_SHARES = (0, 10, 25, 50, 75, 100)


def quarterly_units(star: Star) -> DataFrame:
    """product_id, region_id, quarter (counted from year 0), units and lines of all sales with known keys."""
    days = star.dim_date.select("date_key", (F.col("year") * 4 + quarter_num("quarter_label") - 1).alias("quarter")).distinct()
    lines = star.fact_sales.join(days, "date_key")
    for key, table in (("product_id", star.dim_product), ("region_id", star.dim_region)):
        lines = lines.join(table.select(key), key, "left_semi")
    return lines.groupBy(*PAIR, "quarter").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"), F.count("*").alias("lines"))


def _forecasts(cells: DataFrame, quarter: int) -> DataFrame:
    """One forecast per candidate share for every pair that sold before ``quarter``, in ``own_<share>``."""
    before = F.lit(quarter) - F.col("quarter")
    within = lambda first, last, of="lines": F.coalesce(F.sum(F.when(before.between(first, last), F.col(of))), F.lit(0))
    past = cells.where(F.col("quarter") < quarter)
    pairs = past.groupBy(*PAIR).agg(F.greatest(within(1, 4, "units"), F.lit(0)).alias("own"))
    by_product = pairs.groupBy("product_id").agg(F.sum("own").alias("of_product"))
    by_region = pairs.groupBy("region_id").agg(F.sum("own").alias("of_region"))
    totals = past.agg(
        within(1, 4).alias("year"),
        within(5, 8).alias("year_before"),
        within(4, 4).alias("season"),
        within(1, 1).alias("last"),
        (F.sum("units") / F.sum("lines")).alias("size"),
    ).join(pairs.agg(F.sum("own").alias("all_own")))
    grown = F.col("season") * F.col("year") / F.when(F.col("year_before") > 0, F.col("year_before"))
    expected = F.greatest(F.coalesce(grown, F.col("last").cast("double")) * F.col("size"), F.lit(0.0))
    shared = F.coalesce(F.col("of_product") * F.col("of_region") / F.when(F.col("all_own") > 0, F.col("all_own")), F.lit(0.0))
    mixed = pairs.join(by_product, "product_id").join(by_region, "region_id").join(F.broadcast(totals)).select(
        *PAIR, expected.alias("expected"), *((F.col("own") * s / 100 + shared * (1 - s / 100)).alias(f"own_{s}") for s in OWN_SHARES)
    )
    sums = mixed.agg(*(F.sum(f"own_{s}").alias(f"sum_{s}") for s in OWN_SHARES))
    scaled = lambda s: F.coalesce(F.col("expected") * F.col(f"own_{s}") / F.when(F.col(f"sum_{s}") > 0, F.col(f"sum_{s}")), F.lit(0.0))
    return mixed.join(F.broadcast(sums)).select(*PAIR, *(scaled(s).alias(f"own_{s}") for s in OWN_SHARES))


def _with_actual(forecasts: DataFrame, cells: DataFrame, quarter: int) -> DataFrame:
    sold = cells.where(F.col("quarter") == quarter).select(*PAIR, F.col("units").alias("actual_units"))
    return forecasts.join(sold, PAIR, "left").withColumn("actual_units", F.coalesce("actual_units", F.lit(0)).cast("long"))


def preseason_stock_plan(star: Star) -> DataFrame:
    """Forecast units of every pair for the last quarter with sales, next to what was sold, and for the next one.

    The forecast of a quarter uses only lines dated before it.
    """
    cells = materialize(quarterly_units(star))
    last = cells.agg(F.max("quarter")).collect()[0][0]
    plans = []
    for quarter in [] if last is None else [last, last + 1]:
        rehearsal = _with_actual(_forecasts(cells, quarter - 1), cells, quarter - 1)
        misses = rehearsal.agg(*(F.sum(F.abs(F.col(f"own_{s}") - F.col("actual_units"))).alias(str(s)) for s in OWN_SHARES)).collect()[0]
        share = min(OWN_SHARES, key=lambda s: (misses[str(s)] or 0.0, abs(s - 50)))
        plan = _forecasts(cells, quarter).select(*PAIR, F.col(f"own_{share}").alias("forecast_units"))
        plan = _with_actual(plan, cells, quarter) if quarter == last else plan.withColumn("actual_units", F.lit(None).cast("long"))
        plans.append(plan.withColumns({"year": F.lit(quarter // 4), "quarter_label": F.lit(f"Q{quarter % 4 + 1}")}))
    if not plans:
        return star.spark.createDataFrame([], "product_id long, region_id int, year int, quarter_label string, forecast_units double, actual_units long")
    return plans[0].unionByName(plans[1]).select(*PAIR, "year", "quarter_label", "forecast_units", "actual_units")
