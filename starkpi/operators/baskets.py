"""Market-basket mining over orders.

A basket is the set of distinct products of one order. Frequent itemsets of every size come from
Spark ML's parallel FP-growth; pair statistics are counted directly, since mining larger sets only to
read off the pairs would grow exponentially with the size of an order.
"""

from __future__ import annotations

import decimal
import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkpi.operators.windows import materialize


def basket_items(fact: DataFrame, order: str = "order_id", item: str = "product_id") -> DataFrame:
    """Distinct (order, item) pairs with both values present."""
    return fact.select(order, item).where(F.col(order).isNotNull() & F.col(item).isNotNull()).distinct()


def baskets(fact: DataFrame, order: str = "order_id", item: str = "product_id") -> DataFrame:
    """One row per order with the sorted array of its distinct items.

    The array holds at most the order's distinct products; its pairs are never built.
    """
    return basket_items(fact, order, item).groupBy(order).agg(F.array_sort(F.collect_list(item)).alias("items"))


def min_count(min_support: float, n_baskets: int) -> int:
    """Smallest whole support reaching min_support x n_baskets, computed exactly."""
    return max(1, math.ceil(decimal.Decimal(str(min_support)) * n_baskets))


def mine_itemsets(basket_df: DataFrame, min_baskets: int, n_baskets: int, partitions: int | None = None) -> DataFrame:
    """Every itemset contained in at least ``min_baskets`` baskets: items, item_count, support."""
    spark = basket_df.sparkSession
    if n_baskets == 0:
        return spark.createDataFrame([], "items array<bigint>, item_count int, support bigint")
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # FP-growth keeps itemsets with freq >= ceil(minSupport x n); aim between two integers.
    support = (min_baskets - 0.5) / n_baskets
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0, numPartitions=partitions).fit(basket_df)
    found = model.freqItemsets
    return found.select(
        F.array_sort(F.col("items").cast("array<bigint>")).alias("items"),
        F.size("items").cast("int").alias("item_count"),
        F.col("freq").cast("long").alias("support"),
    )


def frequent_itemsets(fact: DataFrame, min_support: float = 0.001) -> DataFrame:
    """All itemsets bought together in at least ``min_support`` of the baskets."""
    b = baskets(fact).persist()
    try:
        n = b.count()
        return materialize(mine_itemsets(b, min_count(min_support, n), n))
    finally:
        b.unpersist()


def pair_affinity(fact: DataFrame, min_orders: int = 20) -> DataFrame:
    """Product pairs together in at least ``min_orders`` baskets, with confidence and lift.

    Products in fewer baskets cannot form such a pair and are dropped first. The pairs of each order
    are then counted by joining its products with each other; adaptive execution splits wide orders.
    """
    items = materialize(basket_items(fact).toDF("order_id", "item"))
    n = items.agg(F.count_distinct("order_id").cast("double")).scalar()
    frequent = items.groupBy("item").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    kept = items.join(frequent, "item")
    a = kept.select("order_id", F.col("item").alias("product_a"), F.col("orders").alias("orders_a"))
    b = kept.select("order_id", F.col("item").alias("product_b"), F.col("orders").alias("orders_b"))
    pair, orders_a, orders_b = (F.col(c).cast("double") for c in ("pair_orders", "orders_a", "orders_b"))
    return (
        a.join(b, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b", "orders_a", "orders_b")
        .agg(F.count("*").alias("pair_orders"))
        .where(F.col("pair_orders") >= min_orders)
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            (pair / orders_a).alias("confidence_ab"),
            (pair / orders_b).alias("confidence_ba"),
            (pair * n / (orders_a * orders_b)).alias("lift"),
        )
    )
