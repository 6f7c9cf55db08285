"""Period comparisons: all measures at any calendar grain, restated months, and what drove a change."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkpi.functions.columns import quarter_num, ratio, round_ratio, utc_midnight
from starkpi.operators.joins import join_dims
from starkpi.operators.measures import DATE_BY, GROUPABLE, PRODUCT_BY, REGION_BY, shift_period
from starkpi.operators.slicers import Slicers, apply_slicers, normalize
from starkpi.operators.windows import sorted_by
from starkpi.schema import REVENUE_SUM
from starkpi.star import Star


def _new_orders(lines: DataFrame, by: Sequence[str], calendar: Sequence[str]) -> DataFrame:
    """Orders per group and month, each counted in the first of its months within every longer period.

    ``new_n`` counts orders without an earlier line in the period that the first n columns of ``calendar``
    tell, so its sum over the months of such a period is the number of distinct orders there.
    """
    before = F.lag(F.struct(*calendar)).over(Window.partitionBy(*by, "order_id").orderBy(*calendar))
    known = lines.select(*by, *calendar, before.alias("before"))

    def new(n: int) -> Column:
        same = [F.col("before")[c].eqNullSafe(F.col(c)) for c in calendar[:n]]
        return F.count_if(~reduce(and_, same, F.col("before").isNotNull())).alias(f"new_{n}")

    return known.groupBy(*by, *calendar).agg(*(new(n) for n in range(len(calendar) + 1)))


def measures_by_grain(star: Star, slicers: Slicers | None = None, by: Sequence[str] = ()) -> DataFrame:
    """All eight measures per month, quarter, year and over the whole calendar.

    Previous periods are the period's own months moved back by one month or by three, so the
    second quarter compares with March to May. The quarter slicer selects calendar months and the
    other slicers select lines. ``by`` adds non-calendar groupings; NULL is a group of its own.
    Periods without lines and without previous revenue are absent.
    """
    by = list(by)
    unknown = [c for c in by if c not in GROUPABLE or c in DATE_BY]
    if unknown:
        raise ValueError(f"cannot group the calendar grains by {unknown}")
    chosen = normalize(slicers)
    lines = apply_slicers(star, chosen, skip=("quarter_label",))
    lines = join_dims(
        lines,
        star,
        "left",
        product=[c for c in by if c in PRODUCT_BY] or None,
        region=[c for c in by if c in REGION_BY] or None,
        distinct=True,
    )
    lines = join_dims(lines, star, "inner", date=["month_start"], distinct=True)
    # Every grain and every shifted period is added up from the months.
    sums = lines.groupBy(*by, "month_start").agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units"))
    monthly = sums.where("revenue IS NOT NULL").select(*by, "month_start", "revenue")
    parts = sums.unionByName(shift_period(monthly, 1, "revenue", "month_before", by), allowMissingColumns=True)
    parts = parts.unionByName(shift_period(monthly, 3, "revenue", "quarter_before", by), allowMissingColumns=True)
    months = star.dim_date.select("year", "quarter_label", "month_num", "month_start").distinct()
    if "quarter_label" in chosen:
        months = months.where(F.col("quarter_label").isin(*chosen["quarter_label"]))
    calendar = ["year", "quarter_label", "month_num"]
    placed = lines.where("order_id IS NOT NULL").select(*by, "month_start", "order_id").join(months, "month_start")
    parts = parts.join(months, "month_start").unionByName(_new_orders(placed, by, calendar), allowMissingColumns=True)
    groups = [[F.col(c) for c in (*by, *calendar[:n])] for n in (3, 2, 1, 0)]
    total = lambda name: F.sum(name).cast(REVENUE_SUM)
    grain = (
        F.when(F.grouping("month_num") == 0, "month")
        .when(F.grouping("quarter_label") == 0, "quarter")
        .when(F.grouping("year") == 0, "year")
        .otherwise("total")
    )
    orders = (
        F.when(F.grouping("month_num") == 0, F.sum("new_3"))
        .when(F.grouping("quarter_label") == 0, F.sum("new_2"))
        .when(F.grouping("year") == 0, F.sum("new_1"))
        .otherwise(F.sum("new_0"))
    )
    found = (
        parts.groupingSets(groups, *by, *calendar)
        .agg(
            grain.alias("grain"),
            total("revenue").alias("total_revenue"),
            F.coalesce(orders, F.lit(0)).alias("total_orders"),
            F.sum("units").cast("long").alias("total_units"),
            total("month_before").alias("previous_month_revenue"),
            total("quarter_before").alias("previous_quarter_revenue"),
        )
    )
    growth = lambda before: ratio(F.coalesce("total_revenue", F.lit(0)) - F.col(before), before)
    return found.select(
        *by,
        "grain",
        *calendar,
        "total_revenue",
        "total_orders",
        "total_units",
        ratio("total_revenue", "total_orders").alias("avg_order_value"),
        "previous_month_revenue",
        growth("previous_month_revenue").alias("mom_growth"),
        "previous_quarter_revenue",
        growth("previous_quarter_revenue").alias("qoq_growth"),
    )


MEASURES_BY_GRAIN_SQL = """
WITH m AS (SELECT DISTINCT year, quarter_label, month_num, month_start FROM dim_date),
l AS (SELECT m.*, f.revenue, f.quantity, f.order_id FROM fact_sales f
      JOIN (SELECT DISTINCT date_key, month_start FROM dim_date) d ON f.date_key = d.date_key
      JOIN m ON m.month_start = d.month_start),
s AS (SELECT month_start, SUM(revenue) AS r FROM l GROUP BY 1),
p AS (SELECT m.*, a.r AS pm, b.r AS pq FROM m
      LEFT JOIN s a ON a.month_start = m.month_start - INTERVAL 1 MONTH
      LEFT JOIN s b ON b.month_start = m.month_start - INTERVAL 3 MONTH),
cur AS (SELECT GROUPING(year, quarter_label, month_num) AS g, year, quarter_label, month_num, SUM(revenue) AS r,
               COUNT(DISTINCT order_id) AS n, SUM(quantity) AS u
        FROM l GROUP BY GROUPING SETS ((year, quarter_label, month_num), (year, quarter_label), (year), ())),
old AS (SELECT GROUPING(year, quarter_label, month_num) AS g, year, quarter_label, month_num, SUM(pm) AS pm, SUM(pq) AS pq
        FROM p GROUP BY GROUPING SETS ((year, quarter_label, month_num), (year, quarter_label), (year), ()))
SELECT CASE o.g WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       o.year, o.quarter_label, o.month_num, CAST(c.r AS DECIMAL(22,2)) AS total_revenue, COALESCE(c.n, 0) AS total_orders,
       CAST(c.u AS BIGINT) AS total_units, CAST(c.r AS DOUBLE) / NULLIF(c.n, 0) AS avg_order_value,
       CAST(o.pm AS DECIMAL(22,2)) AS previous_month_revenue,
       CAST(COALESCE(c.r, 0) - o.pm AS DOUBLE) / NULLIF(CAST(o.pm AS DOUBLE), 0) AS mom_growth,
       CAST(o.pq AS DECIMAL(22,2)) AS previous_quarter_revenue,
       CAST(COALESCE(c.r, 0) - o.pq AS DOUBLE) / NULLIF(CAST(o.pq AS DOUBLE), 0) AS qoq_growth
FROM old o LEFT JOIN cur c ON c.g = o.g AND c.year IS NOT DISTINCT FROM o.year
  AND c.quarter_label IS NOT DISTINCT FROM o.quarter_label AND c.month_num IS NOT DISTINCT FROM o.month_num
WHERE c.g IS NOT NULL OR o.pm IS NOT NULL OR o.pq IS NOT NULL
"""


def month_close_restatement(star: Star) -> DataFrame:
    """Each month's revenue when its books closed, and what late lines and corrections changed since.

    Books close at 00:00 UTC on the sixth day of the next month. A delivery of a line is valid from
    its load time to that of the next one, so one pass over the deliveries gives both states.
    """
    deliveries = (
        star.fact_sales.groupBy("sales_id", "loaded_at")
        .agg(F.max(F.struct("date_key", "revenue")).alias("line"))
        .select("sales_id", "loaded_at", "line.*")
    )
    line = Window.partitionBy("sales_id").orderBy("loaded_at")
    dated = (
        deliveries.withColumn("replaced_at", F.lead("loaded_at").over(line))
        .withColumn("first_loaded", F.first("loaded_at").over(line))
        .join(star.dim_date.select("date_key", "year", "month_num", "month_start"), "date_key")
        .withColumn("closes", utc_midnight(F.date_add(F.add_months("month_start", 1), 5)))
    )
    current = F.col("replaced_at").isNull()
    at_close = (F.col("loaded_at") < F.col("closes")) & (current | (F.col("replaced_at") >= F.col("closes")))
    amount = lambda wanted: F.coalesce(F.sum(F.when(wanted, F.col("revenue"))), F.lit(0)).cast(REVENUE_SUM)
    sums = dated.groupBy("year", "month_num").agg(
        amount(at_close).alias("closed"),
        amount(current & (F.col("first_loaded") >= F.col("closes"))).alias("late"),
        amount(current).alias("now"),
    )
    value = lambda name: F.coalesce(name, F.lit(0)).cast(REVENUE_SUM)
    return (
        star.dim_date.select("year", "month_num")
        .distinct()
        .join(sums, ["year", "month_num"], "left")
        .select(
            "year",
            "month_num",
            value("closed").alias("closed_revenue"),
            value("late").alias("late_revenue"),
            (value("now") - value("closed") - value("late")).cast(REVENUE_SUM).alias("corrected_revenue"),
            value("now").alias("current_revenue"),
            round_ratio((value("now") - value("closed")) * 100, value("closed")).alias("restated_pct"),
        )
        .transform(sorted_by("year", "month_num"))
    )


MONTH_CLOSE_RESTATEMENT_SQL = """
WITH m AS (SELECT DISTINCT year, month_num,
                  CAST(month_start + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS closes FROM dim_date),
f AS (SELECT DISTINCT s.sales_id, s.loaded_at, s.revenue, d.year, d.month_num
      FROM fact_sales s LEFT JOIN dim_date d ON s.date_key = d.date_key),
known AS (SELECT m.year AS y, m.month_num AS n, f.sales_id, ARG_MAX(STRUCT_PACK(y := f.year, n := f.month_num, r := f.revenue), f.loaded_at) AS x
          FROM m JOIN f ON f.loaded_at < m.closes GROUP BY 1, 2, 3),
closed AS (SELECT y, n, SUM(x.r) AS r FROM known WHERE x.y = y AND x.n = n GROUP BY 1, 2),
last AS (SELECT sales_id, ARG_MAX(STRUCT_PACK(y := year, n := month_num, r := revenue), loaded_at) AS x, MIN(loaded_at) AS since
         FROM f GROUP BY 1),
now AS (SELECT m.year AS y, m.month_num AS n, SUM(x.r) AS r, SUM(CASE WHEN since >= closes THEN x.r END) AS late
        FROM last JOIN m ON x.y = m.year AND x.n = m.month_num GROUP BY 1, 2),
v AS (SELECT m.year, m.month_num, COALESCE(c.r, 0) AS c, COALESCE(now.late, 0) AS l, COALESCE(now.r, 0) AS r
      FROM m LEFT JOIN closed c ON c.y = m.year AND c.n = m.month_num LEFT JOIN now ON now.y = m.year AND now.n = m.month_num)
SELECT year, month_num, CAST(c AS DECIMAL(22,2)) AS closed_revenue, CAST(l AS DECIMAL(22,2)) AS late_revenue,
       CAST(r - c - l AS DECIMAL(22,2)) AS corrected_revenue, CAST(r AS DECIMAL(22,2)) AS current_revenue,
       CAST(ROUND(100 * CAST(r - c AS DOUBLE) / NULLIF(CAST(c AS DOUBLE), 0), 2) AS DECIMAL(10,2)) AS restated_pct
FROM v
"""


def revenue_change_drivers(star: Star) -> DataFrame:
    """Each region's revenue change on the quarter before, split into volume, price and product mix.

    Volume is what the change in units alone would have given, price what the same products' dearer
    or cheaper units gave, and mix the rest, new and dropped products included.
    """
    quarters = star.dim_date.select("date_key", (F.col("year") * 4 + quarter_num("quarter_label") - 1).alias("quarter"))
    key = ["region_id", "quarter", "product_id"]
    sales = (
        star.fact_sales.where("revenue IS NOT NULL AND quantity IS NOT NULL")
        .join(quarters, "date_key")
        .join(star.dim_region.select("region_id"), "region_id", "left_semi")
        .groupBy(*key)
        .agg(F.sum("revenue").alias("r"), F.sum("quantity").alias("u"))
    )
    before = sales.select("region_id", (F.col("quarter") + 1).alias("quarter"), "product_id", F.col("r").alias("r0"), F.col("u").alias("u0"))
    products = (
        sales.unionByName(before, allowMissingColumns=True)
        .groupBy(*key)
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("r", "u", "r0", "u0")))
    )
    same_units = F.col("u") * F.col("r0").cast("double") / F.col("u0")
    regions = (
        products.groupBy("region_id", "quarter")
        .agg(
            *(F.sum(c).alias(c) for c in ("r", "u", "r0", "u0")),
            F.coalesce(F.sum(F.when((F.col("u") > 0) & (F.col("u0") > 0), F.col("r").cast("double") - same_units)), F.lit(0.0)).alias("price_effect"),
        )
        .where("u > 0 AND u0 > 0")
        .withColumn("revenue_change", (F.col("r") - F.col("r0")).cast(REVENUE_SUM))
        .withColumn("volume_effect", F.col("r0").cast("double") * (F.col("u") / F.col("u0") - 1))
    )
    return regions.select(
        "region_id",
        F.floor(F.col("quarter") / 4).cast("int").alias("year"),
        F.concat(F.lit("Q"), (F.col("quarter") % 4 + 1).cast("string")).alias("quarter_label"),
        "revenue_change",
        "volume_effect",
        "price_effect",
        (F.col("revenue_change").cast("double") - F.col("volume_effect") - F.col("price_effect")).alias("mix_effect"),
    ).transform(sorted_by("region_id", "year", "quarter_label"))


REVENUE_CHANGE_DRIVERS_SQL = """
WITH s AS (
  SELECT f.region_id, d.year * 4 + CAST(SUBSTR(d.quarter_label, 2) AS INT) - 1 AS q, COALESCE(f.product_id, -1) AS p,
         SUM(f.revenue) AS r, SUM(f.quantity) AS u
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_region g ON f.region_id = g.region_id
  WHERE f.revenue IS NOT NULL AND f.quantity IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT region_id, q, CAST(SUM(r) AS DOUBLE) AS r, SUM(u) AS u FROM s GROUP BY 1, 2),
x AS (SELECT a.region_id, a.q, SUM(a.r - a.u * CAST(b.r AS DOUBLE) / b.u) AS price
      FROM s a JOIN s b ON a.region_id = b.region_id AND a.p = b.p AND b.q = a.q - 1 WHERE a.u > 0 AND b.u > 0 GROUP BY 1, 2)
SELECT a.region_id, CAST(a.q // 4 AS INT) AS year, 'Q' || (a.q % 4 + 1) AS quarter_label,
       CAST(a.r - b.r AS DECIMAL(22,2)) AS revenue_change, b.r * (a.u / b.u - 1) AS volume_effect,
       COALESCE(x.price, 0) AS price_effect,
       a.r - b.r - b.r * (a.u / b.u - 1) - COALESCE(x.price, 0) AS mix_effect
FROM t a JOIN t b ON a.region_id = b.region_id AND b.q = a.q - 1 LEFT JOIN x ON x.region_id = a.region_id AND x.q = a.q
WHERE a.u > 0 AND b.u > 0
"""
