"""Approximate reports and repeatable samples, cheap enough for very large fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkpi.operators.approx import approx_distinct, approx_quantiles, bernoulli_sample, heavy_hitters
from starkpi.operators.joins import join_dims
from starkpi.plans.analysis import order_rollup
from starkpi.schema import REVENUE_SUM
from starkpi.operators.windows import sorted_by
from starkpi.star import Star


def approx_distinct_orders_by_month(star: Star, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orders per calendar month (HyperLogLog++, about 1% error)."""
    lines = join_dims(star.fact_sales.select("date_key", "order_id"), star, date=["year", "month_num"])
    return approx_distinct(lines, ["year", "month_num"], "order_id", "approx_orders", rsd).transform(sorted_by(
        "year", "month_num"
    ))


def approx_order_value_quantiles(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per year."""
    orders = order_rollup(star).where(F.col("order_revenue").isNotNull())
    orders = orders.select(F.col("first_date_key").alias("date_key"), "order_revenue")
    orders = join_dims(orders, star, date=["year"])
    q = approx_quantiles(orders, ["year"], "order_revenue", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy)
    return q.select("year", *[F.col(c).cast(REVENUE_SUM).alias(c) for c in ("p50", "p90", "p99")]).transform(sorted_by("year"))


def approx_heavy_products(star: Star, min_share: float = 0.01) -> DataFrame:
    """Products carrying at least ``min_share`` of all sales lines, with their share."""
    return heavy_hitters(star.fact_sales.select("product_id"), "product_id", min_share, "approx_share")


def sample_lines_by_region(star: Star, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the lines of every region, the same for the same seed.

    Each stored row (copies included) is kept independently, so each region's sample
    size is binomial around its share; lines without a region are never sampled.
    """
    return bernoulli_sample(
        star.fact_sales,
        ["sales_id", "loaded_at"],
        fraction,
        seed,
        keep_if=F.col("region_id").isNotNull(),
    )
