"""Seeded, repeatable synthetic sales lines drawn with Spark column expressions.

Every random choice is a hash-uniform of (seed, column, sales_id), so the same seed gives
the same rows at any partitioning and the table is generated in parallel from
``spark.range``. Choices among dimension rows pick a dense index (computed without a
single-partition window) and join the chosen row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkpi.functions.columns import month_factor, uniform
from starkpi.operators.joins import fits_broadcast, list_prices
from starkpi.operators.windows import global_dense_rank

# Units per line and their probabilities, in percent.
QUANTITY_WEIGHTS = ((1, 34), (2, 26), (3, 18), (4, 11), (5, 7), (6, 4))
# Discount levels and their probabilities, in percent.
DISCOUNT_WEIGHTS = (("0.00", 55), ("0.05", 23), ("0.10", 17), ("0.15", 5))
# Uniform choices for the line's buyer segment and sales channel.
SEGMENTS = ("Consumer", "Corporate", "Home Office")
CHANNELS = ("Online", "In-Store")
# Order ids are 'ORD-' followed by this base plus the sales_id.
ORDER_ID_BASE = 100000


def pick_weighted(u: Column, weighted: Sequence[tuple[object, float]]) -> Column:
    """The value whose cumulative-weight interval holds u (u uniform in [0, 1))."""
    total = float(sum(w for _, w in weighted))
    expr = None
    acc = 0.0
    for i, (value, w) in enumerate(weighted):
        acc += w / total
        cond = u < F.lit(acc) if i < len(weighted) - 1 else F.lit(True)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def pick_uniform(u: Column, values: Sequence[str]) -> Column:
    """One of ``values`` with equal probability."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def indexed(df: DataFrame, key: str) -> DataFrame:
    """Distinct keys numbered 0..n-1 (by a distributed dense rank, not one partition)."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return global_dense_rank(keys, key, "_rank").select(key, (F.col("_rank") - 1).alias("_idx"))


def _choose(lines: DataFrame, table: DataFrame, key: str, u: Column, weights: Mapping | DataFrame | None) -> DataFrame:
    """Attach a chosen key to every line: uniform over the table's keys, or by weights."""
    if isinstance(weights, DataFrame):
        return pick_by_counts(lines, u, weights.join(table.select(key).distinct(), key, "left_semi"), key)
    if weights:
        picked = pick_weighted(u, list(weights.items()))
        return lines.withColumn(key, picked.cast(table.schema[key].dataType))
    idx = indexed(table, key)
    n = idx.count()
    if n == 0:
        raise ValueError(f"no {key} to draw from")
    if fits_broadcast(idx):
        idx = F.broadcast(idx)
    lines = lines.withColumn("_idx", F.floor(u * n).cast("long"))
    return lines.join(idx, "_idx").drop("_idx")


def generate_fact(
    dates: DataFrame,
    products: DataFrame,
    regions: DataFrame,
    n: int,
    seed: int = 42,
    product_weights: Mapping | DataFrame | None = None,
    region_weights: Mapping | DataFrame | None = None,
    month_weights: Sequence[float] | None = None,
) -> DataFrame:
    """n synthetic sales lines over the given calendar, products and regions.

    Products are the catalog ids whose rows agree on one list price. Sale day, product
    and region are uniform unless weights are given, as id -> weight or, for any number
    of ids, as a table of ids and whole counts ``n``; quantity, discount, segment and
    channel follow the module's distributions. Revenue is quantity x list price x
    (1 - discount) x the month's seasonal factor, rounded half away from zero.

    With ``month_weights`` (see ``redraw_in_any_year``) the lines also have ``date_redrawn``.
    """
    spark = dates.sparkSession
    base = spark.range(1, n + 1).select(F.col("id").alias("sales_id"))
    sid = F.col("sales_id")
    base = base.select(
        "sales_id",
        uniform(seed, "date", sid).alias("_u_date"),
        uniform(seed, "product", sid).alias("_u_product"),
        uniform(seed, "region", sid).alias("_u_region"),
        pick_weighted(uniform(seed, "quantity", sid), QUANTITY_WEIGHTS).cast("int").alias("quantity"),
        pick_weighted(uniform(seed, "discount", sid), DISCOUNT_WEIGHTS).cast("decimal(5,2)").alias("discount_pct"),
        pick_uniform(uniform(seed, "segment", sid), SEGMENTS).alias("customer_segment"),
        pick_uniform(uniform(seed, "channel", sid), CHANNELS).alias("sales_channel"),
    )
    priced = list_prices(products).where(F.col("list_price").isNotNull())
    lines = _choose(base, dates.select("date_key"), "date_key", F.col("_u_date"), None)
    if month_weights is not None:
        lines = redraw_in_any_year(lines, dates, month_weights, seed)
    lines = _choose(lines, priced, "product_id", F.col("_u_product"), product_weights)
    lines = _choose(lines, regions, "region_id", F.col("_u_region"), region_weights)
    calendar = dates.select("date_key", "month_num").distinct()
    if fits_broadcast(calendar):
        calendar = F.broadcast(calendar)
    price_table = F.broadcast(priced) if fits_broadcast(priced) else priced
    lines = lines.join(calendar, "date_key").join(price_table, "product_id")
    factor = month_factor("month_num")
    revenue = F.round(F.col("quantity") * F.col("list_price") * (F.lit(1) - F.col("discount_pct")) * factor, 2)
    return lines.select(
        "sales_id",
        F.concat(F.lit("ORD-"), (sid + ORDER_ID_BASE).cast("string")).alias("order_id"),
        F.col("date_key").cast("int"),
        F.col("product_id").cast("long"),
        F.col("region_id").cast("int"),
        "quantity",
        F.col("list_price").cast("decimal(10,2)").alias("unit_price"),
        revenue.cast("decimal(12,2)").alias("revenue"),
        "discount_pct",
        "customer_segment",
        "sales_channel",
        *([] if month_weights is None else ["date_redrawn"]),
    )


# Month weights, January to December, that decide how often a drawn sale day is kept:
# with probability 1 - weight / 1.25 it is redrawn within the same month.
MONTH_WEIGHTS = (1.05, 1.02, 1.08, 1.10, 1.12, 1.06, 0.82, 0.79, 0.76, 1.04, 1.15, 1.21)
REDRAW_SCALE = 1.25


def redraw_in_any_year(lines: DataFrame, dates: DataFrame, weights: Sequence[float], seed: int) -> DataFrame:
    """Keep each line's sale day with probability weight(month) / 1.25; else redraw it.

    The new day is uniform over the calendar's days of the same month number in any year, so every day
    stays equally likely. ``date_redrawn`` tells which lines were redrawn.
    """
    of_month = dates.groupBy("month_num").agg(F.array_sort(F.collect_set("date_key")).alias("_days"))
    days = dates.select("date_key", "month_num").distinct().join(of_month, "month_num")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("month_num"))
    redrawn = uniform(seed, "redraw", "sales_id") >= weight / F.lit(REDRAW_SCALE)
    place = F.floor(uniform(seed, "redraw_day", "sales_id") * F.size("_days")).cast("int")
    return (
        lines.join(days, "date_key")
        .withColumn("date_redrawn", redrawn)
        .withColumn("date_key", F.when(F.col("date_redrawn"), F.get("_days", place)).otherwise(F.col("date_key")))
        .drop("month_num", "_days")
    )


def normalize_weights(df: DataFrame, weight: str, name: str = "weight") -> DataFrame:
    """Scale a weight column so that it sums to one (NULL weights count as zero)."""
    total = df.agg(F.sum(weight)).scalar()
    w = F.coalesce(F.col(weight), F.lit(0)).cast("double") / total.cast("double")
    return df.withColumn(name, w)


def pick_by_counts(
    lines: DataFrame, u: Column, counts: DataFrame, key: str, count: str = "n", buckets: int = 1024
) -> DataFrame:
    """Attach a ``key`` to every line, drawn with probability proportional to ``count``.

    The draw is the integer r = floor(u x total); each key owns the integer interval
    [lo, hi) of its cumulative counts. The interval lookup is a range join made into an
    equi-join: intervals are listed under every one of ``buckets`` equal slices they
    touch, and each line looks only into its own slice. Counts must be whole numbers.
    """
    from starkpi.operators.windows import global_running_sum, materialize

    positive = materialize(counts.where(F.col(count) > 0).select(key, F.col(count).cast("long").alias("_n")))
    cum = global_running_sum(positive, "_n", key, name="_hi", stored=True)
    total = positive.agg(F.sum("_n")).scalar()
    cum = cum.withColumn("_total", total).withColumn("_lo", F.col("_hi") - F.col("_n"))
    first = F.call_function("div", F.col("_lo") * buckets, F.col("_total"))
    last = F.call_function("div", (F.col("_hi") - 1) * buckets, F.col("_total"))
    slices = cum.select(key, "_lo", "_hi", F.explode(F.sequence(first, last)).alias("_slice"))
    drawn = lines.withColumn("_total", total).withColumn("_r", F.floor(u * F.col("_total")).cast("long"))
    drawn = drawn.withColumn("_slice", F.call_function("div", F.col("_r") * buckets, F.col("_total")))
    matched = drawn.join(slices, "_slice").where((F.col("_r") >= F.col("_lo")) & (F.col("_r") < F.col("_hi")))
    return matched.drop("_slice", "_r", "_lo", "_hi", "_total")


def redraw_within_month(lines: DataFrame, dates: DataFrame, seed: int, key: str = "sales_id") -> DataFrame:
    """Move some lines to another day of the same calendar month.

    A line's day is kept with probability weight(month) / 1.25 and otherwise redrawn
    uniformly among the calendar's days of that month, so month volumes keep their
    shares while the days within a month are reshuffled. Adds ``redrawn_date_key``;
    NULL when the line's date_key is not a calendar day.
    """
    weights = F.element_at(F.array(*[F.lit(w) for w in MONTH_WEIGHTS]), F.col("month_num"))
    months = dates.groupBy("year", "month_num").agg(
        F.min("full_date").alias("_first"), F.count(F.lit(1)).alias("_days")
    )
    days = dates.select("date_key", "year", "month_num")
    out = lines.join(days, "date_key", "left").join(months, ["year", "month_num"], "left")
    keep = uniform(seed, "redraw", F.col(key)) <= weights / F.lit(REDRAW_SCALE)
    offset = F.floor(uniform(seed, "redraw_day", F.col(key)) * F.col("_days")).cast("int")
    moved = F.date_add(F.col("_first"), offset)
    new_day = F.when(keep, F.col("date_key")).otherwise(
        (F.year(moved) * 10000 + F.month(moved) * 100 + F.dayofmonth(moved)).cast("int")
    )
    return out.withColumn("redrawn_date_key", F.when(F.col("_first").isNotNull(), new_day)).drop(
        "year", "month_num", "_first", "_days"
    )
