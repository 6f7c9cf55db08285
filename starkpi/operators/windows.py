"""Window operators: previous row, share of total, dense ranks and top-k.

The period windows (lag over months or quarters) run on aggregates whose size is bounded
by the calendar, never by the fact. The one rank over the whole fact table is done by
``global_dense_rank``, which never sends the table to a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, value: str, order: Sequence[str | Column], name: str) -> DataFrame:
    """Add the value of the preceding row in ``order`` (NULL on the first row).

    Used on period aggregates (one row per month or quarter), so the unpartitioned window
    holds at most a few thousand rows.
    """
    return df.withColumn(name, F.lag(value).over(Window.orderBy(*order)))


def with_total(df: DataFrame, value: str, name: str, partition: Sequence[str] = ()) -> DataFrame:
    """Add the sum of ``value`` over the partition (the whole frame by default)."""
    return df.withColumn(name, F.sum(value).over(Window.partitionBy(*partition)))


def with_dense_rank(
    df: DataFrame, value: str, name: str, partition: Sequence[str] = (), ascending: bool = False
) -> DataFrame:
    """Dense rank by value (largest first by default), ties shared, no gaps; an int."""
    order = F.col(value).asc_nulls_last() if ascending else F.col(value).desc_nulls_last()
    return df.withColumn(name, F.dense_rank().over(Window.partitionBy(*partition).orderBy(order)).cast("int"))


def sort_small(df: DataFrame, *order) -> DataFrame:
    """Sort a result whose size is bounded by the calendar or a dimension, not the fact.

    The rows are gathered into one partition by a plain shuffle and sorted there, which
    avoids the sampling pass a global range-partitioned sort would run first.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def sorted_by(*order):
    """``df.transform(sorted_by(...))``: ``sort_small`` as a chainable step."""
    return lambda df: sort_small(df, *order)


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first k rows by ``order``; include tie-breakers in ``order`` for a stable cut.

    Spark plans this as TakeOrderedAndProject: each partition keeps its own k best rows
    and only those reach the final merge.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str, salt: str, salts: int = 64
) -> DataFrame:
    """The first k rows of each group by ``order`` (a total order), numbered 1..k as ``name``.

    A group as large as the table would sort in one task under a plain window. Rows are
    first spread over ``salts`` sub-groups by a hash of the ``salt`` column and only each
    sub-group's first k survive; the exact top k of the group is among those k x salts
    rows, which are then ranked per group.
    """
    sub = F.pmod(F.xxhash64(F.col(salt)), F.lit(salts))
    pre = df.withColumn("_salt", sub).withColumn(
        "_pre", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    ).where(F.col("_pre") <= k)
    ranked = pre.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))
    return ranked.where(F.col(name) <= k).drop("_salt", "_pre")


def value_buckets(values: DataFrame, col: str, buckets: int, relative_error: float = 0.001) -> Column:
    """A bucket number (0 = smallest values) cutting ``col`` at approximate quantiles.

    The mapping is monotone in the value, so equal values always share a bucket and every
    value of a higher bucket is larger than every value of a lower one. Only the
    ``buckets - 1`` cut points reach the driver.
    """
    cuts: list[float] = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        as_double = values.select(F.col(col).cast("double").alias("_q")).where(F.col("_q").isNotNull())
        cuts = sorted(set(as_double.approxQuantile("_q", probs, relative_error)))
    return passed_cuts(F.col(col).cast("double"), cuts)


def passed_cuts(value: Column, cuts: Sequence[float]) -> Column:
    """How many of the sorted ``cuts`` are smaller than ``value``; 0 for NULL.

    The cuts stand in one array. The first step skips whole runs of about the square root of their
    number, the second looks inside one run, so the expression stays small however many there are.
    """
    step = max(1, round(len(cuts) ** 0.5))

    def listed(numbers: Sequence[float]) -> Column:
        return F.expr(f"CAST(ARRAY({', '.join(f'{float(n)!r}D' for n in numbers)}) AS ARRAY<DOUBLE>)")

    def passed(numbers: Column) -> Column:
        return F.size(F.filter(numbers, lambda cut: cut < value))

    skipped = passed(listed(cuts[step - 1 :: step])) * step
    return (skipped + passed(F.slice(listed(cuts), skipped + 1, F.lit(step)))).cast("int")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint under the shared folder."""
    from starkpi.workspace import shared_root

    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _default_buckets(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def global_dense_rank(
    df: DataFrame, value: str, name: str = "rank", buckets: int | None = None
) -> DataFrame:
    """Dense rank of every row by ``value``, largest first, across the whole frame.

    A plain ``dense_rank().over(Window.orderBy(...))`` moves every row to one partition.
    Instead: (1) take the distinct non-NULL values, so a value repeated on many rows is
    ranked once; (2) cut the value range into buckets at approximate quantiles of those
    distinct values, so buckets are balanced; (3) rank values inside each bucket in
    parallel; (4) add, per bucket, the number of distinct values in all higher buckets,
    from a table with one row per bucket; (5) join the ranks back to the rows by value.
    NULL values get a NULL rank.
    """
    buckets = _default_buckets(df) if buckets is None else buckets
    values = df.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    # The distinct values feed both the quantile pass and the ranking: store them once
    # (reliable checkpoint in the shared folder) instead of scanning the table twice.
    values = materialize(values)
    bucketed = values.withColumn("_b", value_buckets(values, "_v", buckets))
    per_bucket = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_b", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_offset"))
    within = bucketed.withColumn(
        "_r", F.dense_rank().over(Window.partitionBy("_b").orderBy(F.col("_v").desc()))
    )
    ranked = within.join(F.broadcast(offsets), "_b").select(
        F.col("_v"), (F.col("_offset") + F.col("_r")).cast("long").alias(name)
    )
    return df.join(ranked, df[value] == ranked["_v"], "left").drop("_v")


def global_running_sum(
    df: DataFrame,
    value: str,
    tiebreak: str,
    name: str = "running",
    buckets: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Running total of ``value`` in order value descending, then ``tiebreak`` ascending.

    Rows are cut into buckets at quantiles of ``value`` (ties stay together), each bucket
    gets its running total in parallel, and the totals of all higher buckets, from a
    one-row-per-bucket table, are added. NULL values are not allowed in ``value``.
    ``df`` is read twice (quantiles, then totals), so it is checkpointed first unless
    the caller says it is ``stored`` already.
    """
    buckets = _default_buckets(df) if buckets is None else buckets
    df = df if stored else materialize(df)
    bucketed = df.withColumn("_b", value_buckets(df, value, buckets))
    per_bucket = bucketed.groupBy("_b").agg(F.sum(value).alias("_s"))
    higher = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_b", F.sum("_s").over(higher).alias("_offset"))
    inside = Window.partitionBy("_b").orderBy(F.col(value).desc(), F.col(tiebreak).asc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    out = bucketed.withColumn("_in", F.sum(value).over(inside)).join(F.broadcast(offsets), "_b")
    total = F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_in")
    return out.withColumn(name, total.cast(df.schema[value].dataType)).drop("_b", "_in", "_offset")
