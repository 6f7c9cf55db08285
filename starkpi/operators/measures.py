"""The dashboard's measures, evaluable at any grouping and slicer selection.

Base measures: total revenue (sum), total orders (exact distinct count), total units
(sum) and average order value (revenue / orders). Calendar measures shift the selected
months by one month or one quarter on the calendar, not by rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkpi.functions.columns import ratio
from starkpi.operators.joins import bounded_broadcast, join_dims
from starkpi.operators.slicers import Slicers, apply_slicers, normalize
from starkpi.operators.windows import sorted_by
from starkpi.star import Star

# Attributes a grouping may use, by the table that holds them.
DATE_BY = ("year", "quarter_label", "month_num", "month_name")
PRODUCT_BY = ("category", "product_name")
REGION_BY = ("region_name",)
LINE_BY = ("customer_segment", "sales_channel")
GROUPABLE = DATE_BY + PRODUCT_BY + REGION_BY + LINE_BY


def total_revenue(col: str = "revenue") -> Column:
    return F.sum(col).alias("total_revenue")


def total_orders(col: str = "order_id") -> Column:
    return F.count_distinct(col).alias("total_orders")


def total_units(col: str = "quantity") -> Column:
    return F.sum(col).cast("long").alias("total_units")


def base_measures() -> list[Column]:
    """Revenue, distinct orders and units in one aggregation."""
    return [total_revenue(), total_orders(), total_units()]


def orders_by_places(lines: DataFrame, place: Column) -> DataFrame:
    """How many ``orders`` have lines in exactly the same set of ``places``.

    From these counts follow the distinct orders of any choice of places. Lines are dealt out by their
    order first, so a task collects sets for its own share of the orders and not for all it has read.
    """
    placed = lines.where("order_id IS NOT NULL").select("order_id", place.alias("place")).repartition("order_id")
    sets = placed.groupBy("order_id").agg(F.sort_array(F.collect_set("place")).alias("places"))
    return sets.groupBy("places").agg(F.count("*").alias("orders"))


def with_avg_order_value(df: DataFrame) -> DataFrame:
    """Add the unrounded order value: revenue / orders as a double, NULL without orders."""
    return df.withColumn("avg_order_value", ratio("total_revenue", "total_orders"))


MEASURES = ("total_revenue", "total_orders", "total_units", "avg_order_value")


def evaluate(
    star: Star,
    by: Sequence[str] = (),
    slicers: Slicers | None = None,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Base measures grouped by ``by`` over the lines passing ``slicers``.

    A line counts once per distinct combination of grouping values its matching dimension
    rows give; a line whose key matches nothing falls in the NULL group. Only the
    dimensions named by ``by`` are joined, and only the requested measures are computed
    (the exact distinct order count costs an extra shuffle, so it is skipped when unused).
    """
    bad = [m for m in measures if m not in MEASURES]
    if bad:
        raise ValueError(f"unknown measures {bad}; choose from {MEASURES}")
    by = list(by)
    unknown = [c for c in by if c not in GROUPABLE]
    if unknown:
        raise ValueError(f"cannot group by {unknown}; choose from {GROUPABLE}")
    lines = apply_slicers(star, slicers)
    date = [c for c in by if c in DATE_BY] or None
    product = [c for c in by if c in PRODUCT_BY] or None
    region = [c for c in by if c in REGION_BY] or None
    lines = join_dims(lines, star, "left", date=date, product=product, region=region, distinct=True)
    wanted = set(measures)
    if "avg_order_value" in wanted:
        wanted |= {"total_revenue", "total_orders"}
    makers = {"total_revenue": total_revenue, "total_orders": total_orders, "total_units": total_units}
    aggs = [makers[m]() for m in ("total_revenue", "total_orders", "total_units") if m in wanted]
    agg = lines.groupBy(*by).agg(*aggs) if by else lines.agg(*aggs)
    if "avg_order_value" in wanted:
        agg = with_avg_order_value(agg)
    return agg.select(*by, *measures)


def monthly_revenue_by_start(lines: DataFrame, star: Star) -> DataFrame:
    """Revenue per calendar month_start of the lines dated on the calendar."""
    days = bounded_broadcast(star, "dim_date", star.dim_date.select("date_key", "month_start"))
    return lines.join(days, "date_key").groupBy("month_start").agg(F.sum("revenue").alias("revenue"))


def shift_period(monthly: DataFrame, months: int, value: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Re-key a (by..., month_start, value) table ``months`` calendar months later.

    Joining the result to the calendar on month_start pairs each month with the value of
    the month ``months`` earlier, whether or not the months between had sales.
    """
    return monthly.select(*by, F.add_months("month_start", months).alias("month_start"), F.col(value).alias(name))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL (a NULL group is a group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for c in keys:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in keys])


def calendar_period_measures(star: Star, slicers: Slicers | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Monthly revenue with previous-month and previous-quarter revenue and growth.

    The quarter slicer selects calendar months; the other slicers select lines. A month's
    previous month (and quarter) is looked up on the calendar, even outside the quarter
    selection, so April sliced to Q2 still compares with March. Growth is a fraction:
    (coalesce(revenue, 0) - previous) / previous, NULL when previous is NULL or zero.
    ``by`` adds non-calendar groupings (category, region_name, customer_segment, ...):
    each group is compared with its own earlier months. A (group, month) row is listed
    when any of its five values is not NULL; candidates come from the months with sales
    shifted forward, so no calendar-by-group product is ever built.
    """
    by = list(by)
    bad = [c for c in by if c not in GROUPABLE or c in DATE_BY]
    if bad:
        raise ValueError(f"calendar measures group by month already; cannot also group by {bad}")
    chosen = normalize(slicers)
    lines = apply_slicers(star, chosen, skip=("quarter_label",))
    product = [c for c in by if c in PRODUCT_BY] or None
    region = [c for c in by if c in REGION_BY] or None
    lines = join_dims(lines, star, "left", product=product, region=region, distinct=True)
    lines = join_dims(lines.select("date_key", "revenue", *by), star, "inner", date=["month_start"])
    monthly = lines.groupBy(*by, "month_start").agg(F.sum("revenue").alias("revenue"))
    months = star.dim_date
    if "quarter_label" in chosen:
        months = months.where(F.col("quarter_label").isin(*chosen["quarter_label"]))
    months = months.select("year", "month_num", "month_start").distinct()
    if by:
        candidates = (
            monthly.select(*by, "month_start")
            .unionByName(monthly.select(*by, F.add_months("month_start", 1).alias("month_start")))
            .unionByName(monthly.select(*by, F.add_months("month_start", 3).alias("month_start")))
            .distinct()
            .join(months, "month_start")
        )
    else:
        # Without groups the candidates are simply the selected calendar months.
        candidates = months
    keys = [*by, "month_start"]
    cur = monthly.select(*by, "month_start", F.col("revenue").alias("total_revenue"))
    prev_m = shift_period(monthly, 1, "revenue", "previous_month_revenue", by)
    prev_q = shift_period(monthly, 3, "revenue", "previous_quarter_revenue", by)
    out = _null_safe_join(_null_safe_join(_null_safe_join(candidates, cur, keys), prev_m, keys), prev_q, keys)
    cur_or_zero = F.coalesce(F.col("total_revenue"), F.lit(0))
    out = out.select(
        *by,
        "year",
        "month_num",
        "total_revenue",
        "previous_month_revenue",
        ratio(cur_or_zero - F.col("previous_month_revenue"), "previous_month_revenue").alias("mom_growth"),
        "previous_quarter_revenue",
        ratio(cur_or_zero - F.col("previous_quarter_revenue"), "previous_quarter_revenue").alias(
            "qoq_growth"
        ),
    )
    keep = (
        F.col("total_revenue").isNotNull()
        | F.col("previous_month_revenue").isNotNull()
        | F.col("previous_quarter_revenue").isNotNull()
    )
    return out.where(keep).transform(sorted_by(*by, "year", "month_num"))
