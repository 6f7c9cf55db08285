"""Sample data: a seeded fact over a star's dimensions, and whole sample stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkpi.functions.dates import date_dimension
from starkpi.operators.generate import MONTH_WEIGHTS, generate_fact
from starkpi.schema import FACT_SALES_DECLARED
from starkpi.star import Star, conform


def fact_like(star: Star, seed: int = 42, n: int | None = None) -> DataFrame:
    """A synthetic fact over the star's own dimensions, as many lines as the star has."""
    n = star.fact_sales.count() if n is None else n
    return generate_fact(star.dim_date, star.dim_product, star.dim_region, n, seed)


def weighted_fact_like(star: Star, seed: int = 42) -> DataFrame:
    """As ``fact_like``, with products and regions as frequent as in the star and days redrawn by month weights."""
    counts = lambda key: star.fact_sales.groupBy(key).agg(F.count("*").alias("n"))
    return generate_fact(
        star.dim_date,
        star.dim_product,
        star.dim_region,
        star.fact_sales.count(),
        seed,
        product_weights=counts("product_id"),
        region_weights=counts("region_id"),
        month_weights=MONTH_WEIGHTS,
    )


def sample_star(
    spark: SparkSession,
    products: DataFrame,
    regions: DataFrame,
    out_dir: str,
    n: int = 12_000,
    seed: int = 42,
    start: str = "2023-01-01",
    end: str = "2023-12-31",
) -> DataFrame:
    """Write a repeatable sample star (calendar, products, regions, n lines) to ``out_dir``.

    Each table replaces its older copy. Returns one row: fact_rows and the exact total
    revenue of the written fact, read back.
    """
    out_dir = out_dir.rstrip("/")
    dates = date_dimension(spark, start, end)
    products = conform(products, "dim_product")
    regions = conform(regions, "dim_region")
    tables = {"dim_date": dates, "dim_product": products, "dim_region": regions}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet")
    fact = generate_fact(
        spark.read.parquet(f"{out_dir}/dim_date.parquet"),
        spark.read.parquet(f"{out_dir}/dim_product.parquet"),
        spark.read.parquet(f"{out_dir}/dim_region.parquet"),
        n,
        seed,
    )
    fact.write.mode("overwrite").parquet(f"{out_dir}/fact_sales.parquet")
    written = spark.read.schema(FACT_SALES_DECLARED).parquet(f"{out_dir}/fact_sales.parquet")
    return written.agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("revenue").alias("total_revenue"))
