"""Typed warehouse tables for the star, loaded with the declared constraints enforced.

The load recreates the four tables (dropping the fact first, since it references the
dimensions), creates them with their declared types, loads the dimensions before the
fact, and writes every rejected row with its reasons to a quarantine table next to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkpi.schema import FOREIGN_KEYS, MAX_LENGTHS, PRIMARY_KEYS, SCHEMAS, TABLES, declared_columns
from starkpi.star import Star

LOAD_ORDER = ("dim_date", "dim_product", "dim_region", "fact_sales")
DROP_ORDER = ("fact_sales", "dim_date", "dim_product", "dim_region")


def _ddl(table: str) -> str:
    fields = [f for f in SCHEMAS[table].fields if f.name in declared_columns(table)]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def validate(df: DataFrame, table: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """Distinct declared rows of a table with a ``reasons`` column (NULL when valid).

    Reasons, comma-separated: not_null, length, primary_key (its key has another distinct
    row) and, for the fact, foreign_key (a key missing from the loaded dimension).
    """
    cols = declared_columns(table)
    rows = df.select(*cols).distinct()
    key = PRIMARY_KEYS[table]
    dup_keys = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key, F.lit(True).alias("_dup"))
    rows = rows.join(dup_keys, key, "left")
    checks = [
        ("not_null", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])),
        (
            "length",
            reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in MAX_LENGTHS[table].items()]),
        ),
        ("primary_key", F.coalesce(F.col("_dup"), F.lit(False))),
    ]
    if table == "fact_sales":
        missing = []
        for col, dim in FOREIGN_KEYS.items():
            keys = loaded[dim].select(col).distinct().withColumn(f"_has_{col}", F.lit(True))
            rows = rows.join(keys, col, "left")
            missing.append(F.col(col).isNotNull() & F.col(f"_has_{col}").isNull())
        checks.append(("foreign_key", reduce(lambda a, b: a | b, missing)))
    reasons = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in checks])
    return rows.select(*cols, F.when(reasons != "", reasons).alias("reasons"))


def warehouse_load(spark: SparkSession, star: Star, root: str, database: str = "starkpi_warehouse") -> DataFrame:
    """Recreate and load the typed warehouse under ``root``; return per-table counts.

    Columns: table_name, rows_read, distinct_rows, rows_loaded, rows_rejected.
    """
    root = root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    for table in DROP_ORDER:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}_rejects")
    loaded: dict[str, DataFrame] = {}
    for table in LOAD_ORDER:
        spark.sql(f"CREATE TABLE {database}.{table} ({_ddl(table)}) USING parquet LOCATION '{root}/{table}'")
        spark.sql(
            f"CREATE TABLE {database}.{table}_rejects ({_ddl(table)}, `reasons` string) USING parquet "
            f"LOCATION '{root}/{table}_rejects'"
        )
        checked = validate(star.table(table), table, loaded).persist()
        checked.where(F.col("reasons").isNull()).drop("reasons").write.insertInto(f"{database}.{table}", overwrite=True)
        checked.where(F.col("reasons").isNotNull()).write.insertInto(f"{database}.{table}_rejects", overwrite=True)
        checked.unpersist()
        loaded[table] = spark.table(f"{database}.{table}")
    frames = []
    for table in TABLES:
        read = star.table(table).agg(F.count(F.lit(1)).alias("rows_read"))
        ok = spark.table(f"{database}.{table}").agg(F.count(F.lit(1))).scalar()
        bad = spark.table(f"{database}.{table}_rejects").agg(F.count(F.lit(1))).scalar()
        frames.append(
            read.select("rows_read", ok.alias("rows_loaded"), bad.alias("rows_rejected")).select(
                F.lit(table).alias("table_name"),
                "rows_read",
                (F.col("rows_loaded") + F.col("rows_rejected")).alias("distinct_rows"),
                "rows_loaded",
                "rows_rejected",
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def _warehouse_sql() -> str:
    """Reference SQL (DuckDB) for the load counts, built from the declared schema."""
    ctes = []
    selects = []
    for table in LOAD_ORDER:
        cols = declared_columns(table)
        key = PRIMARY_KEYS[table]
        nulls = " OR ".join(f"{c} IS NULL" for c in cols)
        longs = " OR ".join(f"length({c}) > {n}" for c, n in MAX_LENGTHS[table].items())
        refs = ""
        if table == "fact_sales":
            refs = " OR " + " OR ".join(
                f"({c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ok_{d} x WHERE x.{c} = d_{table}.{c}))"
                for c, d in FOREIGN_KEYS.items()
            )
        ctes.append(f"d_{table} AS (SELECT DISTINCT {', '.join(cols)} FROM {table})")
        ctes.append(f"dup_{table} AS (SELECT {key} FROM d_{table} GROUP BY {key} HAVING COUNT(*) > 1)")
        ctes.append(
            f"ok_{table} AS (SELECT * FROM d_{table} WHERE NOT ({nulls} OR COALESCE({longs}, FALSE) "
            f"OR {key} IN (SELECT {key} FROM dup_{table} WHERE {key} IS NOT NULL){refs}))"
        )
        selects.append(
            f"SELECT '{table}' AS table_name, (SELECT COUNT(*) FROM {table}) AS rows_read, "
            f"(SELECT COUNT(*) FROM d_{table}) AS distinct_rows, (SELECT COUNT(*) FROM ok_{table}) AS rows_loaded, "
            f"(SELECT COUNT(*) FROM d_{table}) - (SELECT COUNT(*) FROM ok_{table}) AS rows_rejected"
        )
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


WAREHOUSE_LOAD_SQL = _warehouse_sql()
