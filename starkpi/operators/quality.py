"""Data-quality checks for the star's declared constraints.

Spark does not enforce primary keys, NOT NULL, lengths or references on files, so each
check is a job that returns the violations: an empty result means the data is valid.
Each table is scanned once per check, and every check is an aggregation (partial
aggregation on the executors) or a join to the dimensions' distinct keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkpi.operators.joins import bounded_broadcast
from starkpi.schema import FOREIGN_KEYS, MAX_LENGTHS, PRIMARY_KEYS, TABLES, declared_columns
from starkpi.star import Star


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(df: DataFrame, key: str, table: str) -> DataFrame:
    """Key values that are NULL or held by more than one stored row."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
    return bad.select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "row_count"
    )


def primary_key_violations(star: Star) -> DataFrame:
    return _union([key_violations(star.table(t), PRIMARY_KEYS[t], t) for t in TABLES])


def null_counts(df: DataFrame, cols: list[str], table: str) -> DataFrame:
    """One row per column with its number of NULL cells (zero included)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.unpivot([], cols, "column_name", "null_count")
    return long.select(F.lit(table).alias("table_name"), "column_name", F.col("null_count").cast("long"))


def null_violations(star: Star) -> DataFrame:
    return _union([null_counts(star.table(t), declared_columns(t), t) for t in TABLES])


def missing_keys(star: Star, *cols: str) -> DataFrame:
    """Fact columns ``cols`` and ``missing``: an array of the row's keys that their dimension lacks.

    The fact is read once; each dimension is joined by its distinct keys, so no row repeats.
    """
    fact = star.fact_sales.select(*dict.fromkeys([*FOREIGN_KEYS, *cols]))
    cells = []
    for col, dim in FOREIGN_KEYS.items():
        keys = star.table(dim).select(col).distinct().withColumn(f"_has_{col}", F.lit(True))
        fact = fact.join(bounded_broadcast(star, dim, keys), col, "left")
        absent = F.col(col).isNotNull() & F.col(f"_has_{col}").isNull()
        cells.append(F.when(absent, F.struct(F.lit(col).alias("fk_column"), F.col(col).cast("long").alias("key_value"))))
    return fact.select(*cols, F.array_compact(F.array(*cells)).alias("missing"))


def orphans(star: Star) -> DataFrame:
    """Non-NULL fact keys absent from their dimension, with the fact rows holding each."""
    found = missing_keys(star).select(F.inline("missing"))
    return found.groupBy("fk_column", "key_value").agg(F.count(F.lit(1)).alias("row_count"))


def length_violations(star: Star) -> DataFrame:
    """One row per stored row and column whose text is longer than declared (characters).

    Each table is read once; its over-long cells become rows.
    """
    frames = []
    for table, limits in MAX_LENGTHS.items():
        cells = F.array(
            *(
                F.struct(F.lit(col).alias("column_name"), F.length(col).cast("int").alias("actual_length"), F.lit(n).alias("max_length"))
                for col, n in limits.items()
            )
        )
        frames.append(
            star.table(table)
            .select(
                F.lit(table).alias("table_name"),
                F.col(PRIMARY_KEYS[table]).cast("string").alias("key_value"),
                F.inline(F.filter(cells, lambda cell: cell["actual_length"] > cell["max_length"])),
            )
            .select("table_name", "column_name", "key_value", "actual_length", "max_length")
        )
    return _union(frames)


def quality_report(star: Star) -> DataFrame:
    """Violation counts per table and rule: primary_key, not_null, foreign_key, length.

    One aggregation per table counts NULL cells, over-long cells and missing references
    together; the key rule adds a group-by on the key. All 16 rows are present.
    """
    frames = []
    for table in TABLES:
        df = star.table(table)
        cols = declared_columns(table)
        limits = MAX_LENGTHS.get(table, {})
        fact = table == "fact_sales"
        cells = (missing_keys(star, *cols) if fact else df).agg(
            F.sum(sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0))).alias("not_null"),
            F.sum(
                sum((F.coalesce((F.length(c) > n).cast("long"), F.lit(0)) for c, n in limits.items()), F.lit(0))
            ).alias("length"),
            (F.sum(F.size("missing")) if fact else F.lit(0)).cast("long").alias("foreign_key"),
        )
        key = PRIMARY_KEYS[table]
        pk = (
            df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col(key).isNull() | (F.col("row_count") > 1))
            .agg(F.sum("row_count"))
            .scalar()
        )
        row = cells.select(pk.alias("primary_key"), "not_null", "foreign_key", "length")
        long = row.unpivot([], ["primary_key", "not_null", "foreign_key", "length"], "rule", "violations")
        frames.append(
            long.select(
                F.lit(table).alias("table_name"),
                "rule",
                F.coalesce(F.col("violations").cast("long"), F.lit(0)).alias("violations"),
            )
        )
    return _union(frames)
