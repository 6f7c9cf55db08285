"""The dashboard's base measures for every combination of its slicers, stored so that slicing needs no fact scan."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkpi.functions.columns import ratio
from starkpi.operators.joins import join_dims
from starkpi.operators.measures import orders_by_places
from starkpi.schema import REVENUE_SUM
from starkpi.star import Star

SLICERS = ["quarter_label", "category", "region_name", "customer_segment", "sales_channel"]


def _subsets(always: list[str]) -> list[list[str]]:
    """``always`` together with every subset of the slicers other than the category, in the order of ``SLICERS``."""
    free = [c for c in SLICERS if c != "category"]
    picks = [some for n in range(len(free) + 1) for some in combinations(free, n)]
    return [[c for c in SLICERS if c in always or c in some] for some in picks]


def _sums(lines: DataFrame, always: list[str]) -> DataFrame:
    """Revenue and units for ``always`` together with every subset of the other slicers."""
    grouped = [c for c in SLICERS if c in always or c != "category"]
    names = F.concat_ws(",", *(F.when(F.grouping(c) == 0, c) for c in grouped))
    # Lines are added up first, so the subsets repeat combinations of values and not lines.
    return (
        lines.groupBy(*grouped)
        .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units"))
        .groupingSets([[F.col(c) for c in some] for some in _subsets(always)], *grouped)
        .agg(names.alias("grouped_by"), F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    )


def _orders(lines: DataFrame) -> DataFrame:
    """Distinct orders for every subset of the slicers.

    Orders alike in all five slicers of their lines are counted together; each such group then counts once
    per combination of values that it has within a subset.
    """
    groups = orders_by_places(lines, F.struct(*SLICERS))

    def within(some: list[str]) -> Column:
        value = lambda place, c: (place[c] if c in some else F.lit(None).cast("string")).alias(c)
        name = F.lit(",".join(some)).alias("grouped_by")
        return F.array_distinct(F.transform("places", lambda place: F.struct(name, *(value(place, c) for c in SLICERS))))

    found = F.flatten(F.array(*(within(some) for always in ([], ["category"]) for some in _subsets(always))))
    return groups.select(F.explode(found).alias("found"), "orders").select("found.*", "orders")


def write_slicer_cube(star: Star, path: str) -> DataFrame:
    """Write the cube to ``path`` and return it as read back.

    ``grouped_by`` names the slicers of a row; the others are NULL there. A product listed under
    several categories counts once in each, and once where categories are not told apart.
    """
    lines = join_dims(star.fact_sales, star, "left", date=["quarter_label"], region=["region_name"], distinct=True)
    by_category = join_dims(lines, star, "left", product=["category"], distinct=True)
    parts = _sums(lines, []).unionByName(_sums(by_category, ["category"]), allowMissingColumns=True)
    cube = (
        parts.unionByName(_orders(by_category), allowMissingColumns=True)
        .groupBy("grouped_by", *SLICERS)
        .agg(
            F.sum("revenue").cast(REVENUE_SUM).alias("total_revenue"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
            F.sum("units").cast("long").alias("total_units"),
        )
    )
    cube.select("*", ratio("total_revenue", "total_orders").alias("avg_order_value")).write.mode("overwrite").parquet(path)
    return star.spark.read.parquet(path)


_MEASURES_SQL = """CAST(SUM(revenue) AS DECIMAL(22,2)) AS total_revenue, COUNT(DISTINCT order_id) AS total_orders,
       CAST(SUM(quantity) AS BIGINT) AS total_units, CAST(SUM(revenue) AS DOUBLE) / NULLIF(COUNT(DISTINCT order_id), 0) AS avg_order_value"""
_NAMES_SQL = "CONCAT_WS(',', {})".format(", ".join(f"CASE WHEN GROUPING({c}) = 0 THEN '{c}' END" for c in SLICERS))
SLICER_CUBE_SQL = f"""
WITH l AS (SELECT f.*, d.quarter_label, g.region_name FROM fact_sales f
           LEFT JOIN dim_date d ON f.date_key = d.date_key LEFT JOIN dim_region g ON f.region_id = g.region_id),
c AS (SELECT l.*, p.category FROM l LEFT JOIN (SELECT DISTINCT product_id, category FROM dim_product) p ON l.product_id = p.product_id)
SELECT * FROM (SELECT {_NAMES_SQL} AS grouped_by, {", ".join(SLICERS)}, {_MEASURES_SQL} FROM c GROUP BY CUBE ({", ".join(SLICERS)}))
WHERE grouped_by LIKE '%category%'
UNION ALL
SELECT {_NAMES_SQL.replace("CASE WHEN GROUPING(category) = 0 THEN 'category' END, ", "")} AS grouped_by,
       quarter_label, NULL AS category, region_name, customer_segment, sales_channel, {_MEASURES_SQL}
FROM l GROUP BY CUBE (quarter_label, region_name, customer_segment, sales_channel)
"""
