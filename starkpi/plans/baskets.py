"""Basket analyses: frequent itemsets, pair affinity and co-purchase clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkpi.operators.baskets import basket_items, frequent_itemsets as mine, pair_affinity
from starkpi.operators.graph import connected_components
from starkpi.star import Star


def frequent_itemsets(star: Star, min_support: float = 0.001) -> DataFrame:
    """Every product set bought together in at least ``min_support`` of the orders."""
    return mine(star.fact_sales, min_support)


def product_pair_affinity(star: Star, min_orders: int = 20) -> DataFrame:
    """Pairs bought together in at least ``min_orders`` orders: support, confidence, lift."""
    return pair_affinity(star.fact_sales, min_orders)


def co_purchase_components(star: Star, min_orders: int = 20) -> DataFrame:
    """Connected clusters of products linked by being bought together often."""
    nodes = basket_items(star.fact_sales).select(F.col("product_id").alias("id")).distinct()
    edges = pair_affinity(star.fact_sales, min_orders).select(
        F.col("product_a").alias("src"), F.col("product_b").alias("dst")
    )
    return connected_components(nodes, edges, "id").withColumnRenamed("id", "product_id")


PRODUCT_PAIR_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM fact_sales WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT COUNT(DISTINCT order_id) AS baskets FROM b),
s AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS pair_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING COUNT(*) >= 20)
SELECT p.product_a, p.product_b, p.pair_orders,
       CAST(p.pair_orders AS DOUBLE) / CAST(sa.orders AS DOUBLE) AS confidence_ab,
       CAST(p.pair_orders AS DOUBLE) / CAST(sb.orders AS DOUBLE) AS confidence_ba,
       CAST(p.pair_orders AS DOUBLE) * CAST(n.baskets AS DOUBLE) / (CAST(sa.orders AS DOUBLE) * CAST(sb.orders AS DOUBLE)) AS lift
FROM p JOIN s sa ON sa.product_id = p.product_a JOIN s sb ON sb.product_id = p.product_b, n
"""
