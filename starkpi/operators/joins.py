"""Joins of the sales fact to its dimensions.

Dimensions are joined with only the columns a query needs, so the Parquet scans read
nothing else. The join strategy is left to Spark's size checks: the planner broadcasts a
dimension only when its estimated size (from the Parquet files, after column pruning)
is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-plans from
the measured shuffle sizes. A catalog that outgrows the threshold is joined by a
shuffle join instead, where adaptive execution splits skewed keys (one product carries
a tenth of all lines). ``fits_broadcast`` is the explicit row-count check for the few
places that hint a broadcast of a derived table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkpi.star import Star

# Largest dimension (in rows) that may be broadcast to every executor. A catalog row is a
# few hundred bytes, so this keeps a broadcast table well under 100 MB.
BROADCAST_MAX_ROWS = 200_000

DATE_ATTRS = ("full_date", "year", "quarter_label", "month_num", "month_name", "month_start")
PRODUCT_ATTRS = ("product_name", "category", "unit_cost", "unit_price")
REGION_ATTRS = ("region_name", "country", "manager_name")

DIM_KEY = {"dim_date": "date_key", "dim_product": "product_id", "dim_region": "region_id"}
DIM_ATTRS = {"dim_date": DATE_ATTRS, "dim_product": PRODUCT_ATTRS, "dim_region": REGION_ATTRS}


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when df has at most max_rows rows; reads no more than max_rows + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(star: Star, name: str, df: DataFrame) -> DataFrame:
    """A projection of dimension ``name`` for joining to the fact.

    No hint is added unless the star was marked with a proven row bound for ``name``
    (``star.small[name] = True``, e.g. after ``fits_broadcast``); otherwise Spark's
    statistics-based broadcast threshold and adaptive execution choose the strategy,
    which costs no extra job.
    """
    return F.broadcast(df) if star.small.get(name) else df


def dim_projection(star: Star, name: str, cols: Iterable[str], distinct: bool = False) -> DataFrame:
    """Key plus the requested attribute columns of a dimension, optionally de-duplicated."""
    key = DIM_KEY[name]
    cols = [c for c in cols if c != key]
    df = star.table(name).select(key, *cols)
    if distinct:
        df = df.distinct()
    return bounded_broadcast(star, name, df)


def join_dims(
    fact: DataFrame,
    star: Star,
    how: str = "inner",
    date: Iterable[str] | None = None,
    product: Iterable[str] | None = None,
    region: Iterable[str] | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Join the fact to the dimensions whose attribute lists are given.

    With ``distinct=True`` each dimension is first reduced to distinct (key, attributes)
    rows, so a line counts once per distinct attribute combination instead of once per
    catalog row carrying its key.
    """
    for name, cols in (("dim_date", date), ("dim_product", product), ("dim_region", region)):
        if cols is None:
            continue
        fact = fact.join(dim_projection(star, name, cols, distinct), DIM_KEY[name], how)
    return fact


def sales_model(star: Star) -> DataFrame:
    """The wide sales model: every fact line left-joined to all three dimensions.

    A key with no dimension row keeps the line once with NULL attributes; a key listed k
    times yields k rows. The catalog's unit_price becomes list_price so it does not
    collide with the price charged on the line.
    """
    products = star.dim_product.withColumnRenamed("unit_price", "list_price")
    fact_cols = star.fact_sales.columns
    model = (
        star.fact_sales.join(bounded_broadcast(star, "dim_date", star.dim_date), "date_key", "left")
        .join(bounded_broadcast(star, "dim_product", products), "product_id", "left")
        .join(bounded_broadcast(star, "dim_region", star.dim_region), "region_id", "left")
    )
    return model.select(
        *fact_cols,
        *DATE_ATTRS,
        "product_name",
        "category",
        "unit_cost",
        "list_price",
        *REGION_ATTRS,
    )


def list_prices(products: DataFrame) -> DataFrame:
    """One row per product_id whose catalog rows all carry the same unit_price.

    Ids whose rows disagree (or mix a price with NULL) get a NULL list_price; the result
    is an aggregate of the catalog, so it has one row per id whatever the repeats.
    """
    return (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min("unit_price").alias("_lo"),
            F.max("unit_price").alias("_hi"),
            F.count(F.lit(1)).alias("_rows"),
            F.count("unit_price").alias("_priced"),
        )
        .select(
            "product_id",
            F.when(
                (F.col("_lo") == F.col("_hi")) & (F.col("_rows") == F.col("_priced")), F.col("_lo")
            ).alias("list_price"),
        )
    )


def with_list_price(lines: DataFrame, star: Star) -> DataFrame:
    """Attach each line's unambiguous catalog list price; no line is added or lost."""
    prices = bounded_broadcast(star, "dim_product", list_prices(star.dim_product))
    return lines.join(prices, "product_id", "left")
