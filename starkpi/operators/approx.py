"""Approximate aggregates and repeatable sampling for very large fact tables.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna summaries,
both merged map-side, so no group ever has to hold its raw values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkpi.functions.columns import uniform


def approx_distinct(df: DataFrame, by: list[str], col: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL values of ``col`` per group (relative std. dev. ``rsd``)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).alias(name))


def approx_quantiles(
    df: DataFrame, by: list[str], col: str, probs: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles per group; each is an actual value whose rank error is at
    most 1 / accuracy of the group size."""
    q = F.percentile_approx(col, list(probs.values()), accuracy)
    out = df.groupBy(*by).agg(q.alias("_q"))
    return out.select(*by, *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def heavy_hitters(df: DataFrame, col: str, min_share: float, name: str = "share") -> DataFrame:
    """Values of ``col`` carrying at least ``min_share`` of all rows, with their share.

    Counts are partial-aggregated per task, so the hot value never sits in one task; the
    total is a scalar subquery.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    share = F.col("_n").cast("double") / total.cast("double")
    return counts.select(col, share.alias(name)).where(F.col(name) >= min_share)


# Copies of one row expanded by a single task at most; larger counts are cut into chunks
# of this size that are spread over tasks before they are expanded.
EXPAND_CHUNK = 10_000


def expand_counts(df: DataFrame, count: str, index: str, keys: list[str]) -> DataFrame:
    """One row per i in 1..count for every input row, with i in column ``index``.

    Rows with small counts expand in place. A row with a huge count (one identity
    holding a large share of the table) is first cut into chunks of ``EXPAND_CHUNK``,
    the chunks are shuffled over the tasks by (keys, chunk), and only then expanded, so
    no single task produces all of that row's copies.
    """
    small = df.where(F.col(count) <= EXPAND_CHUNK).withColumn(index, F.explode(F.sequence(F.lit(1), F.col(count))))
    big = df.where(F.col(count) > EXPAND_CHUNK)
    chunks = big.withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0), F.call_function("div", F.col(count) - 1, F.lit(EXPAND_CHUNK)))),
    ).repartition(*keys, "_chunk")
    first = F.col("_chunk") * EXPAND_CHUNK + 1
    last = F.least(F.col(count), (F.col("_chunk") + 1) * EXPAND_CHUNK)
    spread = chunks.withColumn(index, F.explode(F.sequence(first, last))).drop("_chunk")
    return small.unionByName(spread)


def bernoulli_sample(
    df: DataFrame, identity: list[str], fraction: float, seed: int, keep_if=None
) -> DataFrame:
    """Keep each stored row independently with probability ``fraction``, repeatably.

    Rows with equal ``identity`` columns must be identical copies. Copy i of a row is
    kept when the hash-uniform of (seed, identity, i) falls below the fraction, so the
    sample does not depend on partitioning or order. Only the identity columns are
    shuffled to count copies; full rows are then fetched for the few identities that
    keep a copy (a semi-join) and repeated as many times as copies were kept.
    ``keep_if`` restricts which rows may be sampled at all.
    """
    if keep_if is not None:
        df = df.where(keep_if)
    cols = df.columns
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in identity])
    copies = df.groupBy(*identity).agg(F.count(F.lit(1)).alias("_copies"))
    drawn = expand_counts(copies, "_copies", "_copy", identity)
    draw = uniform(seed, "sample", F.concat_ws("#", key, F.col("_copy").cast("string")))
    kept = drawn.where(draw < F.lit(fraction)).groupBy(*identity).agg(F.count(F.lit(1)).alias("_kept"))
    rows = df.join(kept.select(*identity), identity, "left_semi")
    others = [c for c in cols if c not in identity]
    one = rows.groupBy(*identity).agg(*[F.any_value(c, ignoreNulls=False).alias(c) for c in others])
    out = expand_counts(one.join(kept, identity), "_kept", "_rep", identity)
    return out.select(*cols)
