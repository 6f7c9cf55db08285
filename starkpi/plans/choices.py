"""The dashboard's KPI cards for slicers with several chosen values, answered from a stored summary.

Distinct orders of single values cannot be added, since an order may have lines in several categories.
The summary therefore counts orders by all places where they have lines, a place being one combination of
the five slicer attributes. An order passes a selection if one of its places does. Orders alike in their
places are one row, so the summary grows with the variety of orders and not with their number.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkpi.functions.columns import ratio
from starkpi.operators.measures import orders_by_places
from starkpi.operators.slicers import SLICER_SOURCES, Slicers, normalize
from starkpi.schema import REVENUE_SUM
from starkpi.star import Star
from starkpi.workspace import run_dir


def write_order_places(star: Star, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the summary and return its two tables as read back.

    ``places`` has revenue and units per place, ``orders`` the number of orders per set of places. Every
    attribute of a place is an array, as a key with several dimension rows may have several values.
    """
    lines = star.fact_sales
    for name, (table, key) in SLICER_SOURCES.items():
        if table is None:
            lines = lines.withColumn(name, F.array(name))
        else:
            values = star.table(table).where(F.col(key).isNotNull()).groupBy(key).agg(F.array_sort(F.collect_set(name)).alias(name))
            lines = lines.join(values, key, "left")
    lines = lines.select("order_id", "revenue", "quantity", F.array(F.struct(*SLICER_SOURCES)).alias("places"))
    lines.groupBy("places").agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")).write.mode("overwrite").parquet(f"{path}/places")
    orders_by_places(lines, F.col("places")[0]).write.mode("overwrite").parquet(f"{path}/orders")
    return star.spark.read.parquet(f"{path}/places"), star.spark.read.parquet(f"{path}/orders")


def _passing(summary: DataFrame, names: Sequence[str], wanted: DataFrame, values: Sequence[str]) -> DataFrame:
    """Sums of ``values`` per selection over the rows with a place that has wanted values in all ``names``."""
    if not names:
        return summary.agg(*(F.sum(v).alias(v) for v in values)).join(wanted.select("selection"))
    part = F.array_distinct(F.transform("places", lambda place: F.struct(*(place[name].alias(name) for name in names))))
    rows = summary.groupBy(part.alias("places")).agg(*(F.sum(v).alias(v) for v in values))
    # A stored number stands for the places of a row, which would be long keys to tell its selections apart by.
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "*")
    path = run_dir(summary.sparkSession, "numbered_places")
    numbered.write.parquet(path)
    stored = summary.sparkSession.read.schema(numbered.schema).parquet(path)
    rows = stored.select("row", *values, F.explode("places").alias("place"))
    for name in names:
        rows = rows.withColumn(name, F.explode(F.col("place")[name]))
    met = rows.join(wanted, list(names)).select("selection", "row", *values).distinct()
    return met.groupBy("selection").agg(*(F.sum(v).alias(v) for v in values))


def kpi_cards_of(places: DataFrame, orders: DataFrame, selections: Sequence[Slicers]) -> DataFrame:
    """One row of KPI cards per selection, numbered from 0 in ``selection``; no selection is left out."""
    spark, chosen = places.sparkSession, [normalize(s) for s in selections]
    cards = spark.range(len(chosen)).select(F.col("id").cast("int").alias("selection"))
    found = None
    for names in sorted({tuple(c) for c in chosen}):
        # Each selection is listed once per combination of its values, which makes the lookup an equi-join.
        wanted = [(i, *values) for i, c in enumerate(chosen) if tuple(c) == names for values in product(*map(set, c.values()))]
        wanted = spark.createDataFrame(wanted, ", ".join(["selection int", *(f"{name} string" for name in names)]))
        sums = _passing(places, names, wanted, ["revenue", "units"]).join(_passing(orders, names, wanted, ["orders"]), "selection", "left")
        sums = sums.select("selection", "revenue", "units", "orders")
        found = sums if found is None else found.unionByName(sums)
    if found is None:
        found = spark.createDataFrame([], "selection int, revenue decimal(22,2), units long, orders long")
    return cards.join(found, "selection", "left").select(
        "selection",
        F.col("revenue").cast(REVENUE_SUM).alias("total_revenue"),
        F.coalesce("orders", F.lit(0)).alias("total_orders"),
        F.col("units").alias("total_units"),
    ).withColumn("avg_order_value", ratio("total_revenue", "total_orders"))


def category_quarter_choices(star: Star, path: str) -> DataFrame:
    """KPI cards for every choice of one or two categories together with one or two quarter labels."""
    values = lambda table, name: sorted(r[0] for r in table.select(name).where(F.col(name).isNotNull()).distinct().collect())
    picks = lambda all_: [*((v, None) for v in all_), *combinations(all_, 2)]
    choices = list(product(picks(values(star.dim_product, "category")), picks(values(star.dim_date, "quarter_label"))))
    given = lambda pair: [v for v in pair if v is not None]
    selections = [{"category": given(c), "quarter_label": given(q)} for c, q in choices]
    cards = kpi_cards_of(*write_order_places(star, path), selections)
    rows = [(i, *c, *q) for i, (c, q) in enumerate(choices)]
    named = star.spark.createDataFrame(rows, "selection int, category_1 string, category_2 string, quarter_1 string, quarter_2 string")
    return named.join(cards, "selection").drop("selection")


CATEGORY_QUARTER_CHOICES_SQL = """
WITH c AS (SELECT DISTINCT category AS v FROM dim_product WHERE category IS NOT NULL), q AS (SELECT DISTINCT quarter_label AS v FROM dim_date),
cc AS (SELECT a.v AS c1, b.v AS c2 FROM c a JOIN c b ON a.v < b.v UNION ALL SELECT v, NULL FROM c),
qq AS (SELECT a.v AS q1, b.v AS q2 FROM q a JOIN q b ON a.v < b.v UNION ALL SELECT v, NULL FROM q),
l AS (SELECT f.rowid AS line, f.order_id, f.revenue, f.quantity, p.category, d.quarter_label FROM (SELECT row_number() OVER () AS rowid, * FROM fact_sales) f
      JOIN dim_date d ON f.date_key = d.date_key JOIN (SELECT DISTINCT product_id, category FROM dim_product) p ON p.product_id = f.product_id),
m AS (SELECT DISTINCT c1, c2, q1, q2, line, order_id, revenue, quantity FROM l JOIN cc ON category IN (c1, c2) JOIN qq ON quarter_label IN (q1, q2)),
s AS (SELECT c1, c2, q1, q2, CAST(SUM(revenue) AS DECIMAL(22,2)) AS r, COUNT(DISTINCT order_id) AS o, CAST(SUM(quantity) AS BIGINT) AS u FROM m GROUP BY ALL)
SELECT cc.c1 AS category_1, cc.c2 AS category_2, qq.q1 AS quarter_1, qq.q2 AS quarter_2, r AS total_revenue, COALESCE(o, 0) AS total_orders,
       u AS total_units, CAST(r AS DOUBLE) / NULLIF(o, 0) AS avg_order_value
FROM cc CROSS JOIN qq LEFT JOIN s ON s.c1 = cc.c1 AND s.c2 IS NOT DISTINCT FROM cc.c2 AND s.q1 = qq.q1 AND s.q2 IS NOT DISTINCT FROM qq.q2
"""
