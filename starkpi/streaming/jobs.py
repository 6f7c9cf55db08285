"""The streaming jobs.

Stateful results (monthly KPIs, daily revenue, hourly arrivals) are streaming
aggregations in complete mode whose output is small (one row per month, day or hour);
each trigger rewrites the result table. Exact distinct counts use streaming
de-duplication followed by a count, since distinct aggregates are not streamable.
Per-line outputs (de-duplicated deliveries, clean and quarantined rows) are appended
exactly once, either by the file sink's commit log or by writing each micro-batch into
its own batch partition, which a replay overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkpi.functions.columns import utc_midnight
from starkpi.operators.current_state import CurrentTable
from starkpi.operators.quality import FOREIGN_KEYS
from starkpi.schema import FACT_SALES, MAX_LENGTHS, REVENUE_SUM, declared_columns
from starkpi.streaming.source import run_available, sales_stream
from starkpi.workspace import read_if_written

MICROS_PER_HOUR = 3_600_000_000


def _complete_to_table(df: DataFrame, table: str, checkpoint: str):
    """Start a complete-mode query that rewrites ``table`` (Parquet) after every batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return (
        df.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_monthly_kpis(spark: SparkSession, source: str, dates: DataFrame, root: str, **stream_opts) -> DataFrame:
    """Monthly revenue, exact distinct orders and units, kept current as lines stream in."""
    root = root.rstrip("/")
    days = dates.select("date_key", "year", "month_num")
    lines = sales_stream(spark, source, **stream_opts).join(days, "date_key")
    # Orders are counted from a second branch of the same stream, so both go into one table per batch.
    month = ["year", "month_num"]
    orders = lines.where(F.col("order_id").isNotNull()).dropDuplicates([*month, "order_id"])
    sums = lines.select(*month, "revenue", "quantity").unionByName(orders.select(*month, "order_id"), allowMissingColumns=True)
    kpis = sums.groupBy(*month).agg(
        F.sum("revenue").cast(REVENUE_SUM).alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_units"),
    )
    run_available(_complete_to_table(kpis, f"{root}/monthly", f"{root}/_checkpoints/monthly"))
    return spark.read.parquet(f"{root}/monthly")


def stream_daily_revenue_cutoff(
    spark: SparkSession, source: str, dates: DataFrame, root: str, days_allowed: int = 7, **stream_opts
) -> DataFrame:
    """Daily revenue by sale day, counting lines loaded after the cut-off as late.

    A line is accepted when loaded before 00:00 UTC of the day ``days_allowed + 1`` days
    after its sale day. The rule depends only on the line, so arrival order and restarts
    cannot change the result; late lines are counted, never dropped.
    """
    root = root.rstrip("/")
    days = dates.select("date_key", "full_date")
    lines = sales_stream(spark, source, **stream_opts).join(days, "date_key")
    accepted = F.col("loaded_at") < utc_midnight(F.date_add("full_date", days_allowed + 1))
    daily = lines.groupBy("full_date").agg(
        F.count_if(accepted).alias("accepted_rows"),
        F.count_if(~accepted).alias("late_rows"),
        F.sum(F.when(accepted, F.col("revenue"))).alias("revenue"),
    )
    run_available(_complete_to_table(daily, f"{root}/daily", f"{root}/_checkpoints/daily"))
    return spark.read.parquet(f"{root}/daily").select(
        "full_date", "accepted_rows", "late_rows", F.col("revenue").cast(REVENUE_SUM).alias("revenue")
    )


def stream_dedupe_sales(spark: SparkSession, source: str, root: str, **stream_opts) -> DataFrame:
    """Append each distinct delivery (sales_id, loaded_at) once to a Parquet table."""
    root = root.rstrip("/")
    distinct = sales_stream(spark, source, **stream_opts).dropDuplicates(["sales_id", "loaded_at"])
    query = (
        distinct.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/deliveries")
        .option("checkpointLocation", f"{root}/_checkpoints/deliveries")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.schema(FACT_SALES).parquet(f"{root}/deliveries")


def stream_upsert_latest(spark: SparkSession, source: str, root: str, **stream_opts) -> DataFrame:
    """Maintain the current-state table by merging each micro-batch; a replayed one changes nothing."""
    root = root.rstrip("/")
    table = CurrentTable(spark, f"{root}/merged", FACT_SALES)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (its key ranges, then the merge): keep it for the call.
        batch = batch.persist()
        try:
            table.merge(batch)
        finally:
            batch.unpersist()

    query = (
        sales_stream(spark, source, **stream_opts)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{root}/_checkpoints/current")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return table.read()


def stream_arrival_hourly(spark: SparkSession, source: str, root: str, **stream_opts) -> DataFrame:
    """Rows, revenue and distinct lines per hour of load time (UTC hours)."""
    root = root.rstrip("/")
    hour = F.timestamp_micros(
        F.floor(F.unix_micros("loaded_at") / F.lit(MICROS_PER_HOUR)).cast("long") * F.lit(MICROS_PER_HOUR)
    )
    lines = sales_stream(spark, source, **stream_opts).withColumn("window_start", hour)
    sums = lines.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("revenue").alias("revenue")
    )
    distinct = (
        lines.dropDuplicates(["window_start", "sales_id"]).where(F.col("sales_id").isNotNull())
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("distinct_lines"))
    )
    run_available(_complete_to_table(sums, f"{root}/sums", f"{root}/_checkpoints/sums"))
    run_available(_complete_to_table(distinct, f"{root}/lines", f"{root}/_checkpoints/lines"))
    s = spark.read.parquet(f"{root}/sums")
    d = spark.read.parquet(f"{root}/lines")
    return s.join(d, "window_start", "left").select(
        "window_start",
        "row_count",
        F.col("revenue").cast(REVENUE_SUM).alias("revenue"),
        F.coalesce("distinct_lines", F.lit(0)).cast("long").alias("distinct_lines"),
    )


# Length limits the stream checks on the line itself.
STREAM_LENGTHS = MAX_LENGTHS["fact_sales"]


def validation_reasons(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Add ``reasons``: failing rules in the order not_null, foreign_key, length, or NULL."""
    cols = declared_columns("fact_sales")
    out = lines
    missing = []
    for col, dim in FOREIGN_KEYS.items():
        keys = dims[dim].select(col).where(F.col(col).isNotNull()).distinct().withColumn(f"_has_{col}", F.lit(True))
        out = out.join(keys, col, "left")
        missing.append(F.col(col).isNotNull() & F.col(f"_has_{col}").isNull())
    not_null = F.lit(False)
    for c in cols:
        not_null = not_null | F.col(c).isNull()
    fk = F.lit(False)
    for m in missing:
        fk = fk | m
    too_long = F.lit(False)
    for c, n in STREAM_LENGTHS.items():
        too_long = too_long | F.coalesce(F.length(c) > n, F.lit(False))
    reasons = F.concat_ws(
        ",", F.when(not_null, "not_null"), F.when(fk, "foreign_key"), F.when(too_long, "length")
    )
    return out.select(*lines.columns, F.when(reasons != "", reasons).alias("reasons"))


def stream_quarantine_bad_rows(
    spark: SparkSession, source: str, dims: dict[str, DataFrame], root: str, **stream_opts
) -> DataFrame:
    """Pass valid lines to a clean table and quarantine the rest with their reasons.

    Each micro-batch is written into its own ``batch_id`` partition of both tables with
    dynamic partition overwrite, so a replayed batch replaces its own output.
    """
    root = root.rstrip("/")
    checked = validation_reasons(sales_stream(spark, source, **stream_opts), dims)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_id", F.lit(batch_id)).persist()
        for name, cond in (("clean", F.col("reasons").isNull()), ("quarantine", F.col("reasons").isNotNull())):
            part = batch.where(cond)
            part = part.drop("reasons") if name == "clean" else part
            (
                part.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(f"{root}/{name}")
            )
        batch.unpersist()

    query = (
        checked.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoints/validate")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    bad = _read_or_empty(spark, f"{root}/quarantine", _with(FACT_SALES, ("reasons", "string"), ("batch_id", "long")))
    return bad.select("sales_id", "loaded_at", "reasons")


def _with(schema: T.StructType, *extra: tuple[str, str]) -> T.StructType:
    """A copy of ``schema`` with extra columns (StructType.add would change it in place)."""
    out = T.StructType(list(schema.fields))
    for name, type_name in extra:
        out = T.StructType(out.fields + [T.StructField(name, {"string": T.StringType(), "long": T.LongType()}[type_name])])
    return out


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table, or an empty one of ``schema`` when nothing was ever written."""
    table = read_if_written(lambda: spark.read.parquet(path))
    return spark.createDataFrame([], schema) if table is None else table


def clean_rows(spark: SparkSession, root: str) -> DataFrame:
    """The clean table written by ``stream_quarantine_bad_rows``."""
    return _read_or_empty(spark, f"{root.rstrip('/')}/clean", _with(FACT_SALES, ("batch_id", "long"))).drop("batch_id")


# Reference SQL (DuckDB) for the final result of each job over the whole fact table.
STREAM_MONTHLY_KPIS_SQL = """
SELECT d.year, d.month_num, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS total_revenue,
       COUNT(DISTINCT f.order_id) AS total_orders, CAST(SUM(f.quantity) AS BIGINT) AS total_units
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1, 2
"""

_ACCEPTED = "f.loaded_at < CAST(d.full_date + INTERVAL 8 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'"
STREAM_DAILY_REVENUE_CUTOFF_SQL = f"""
SELECT d.full_date, COUNT(CASE WHEN {_ACCEPTED} THEN 1 END) AS accepted_rows,
       COUNT(CASE WHEN NOT ({_ACCEPTED}) THEN 1 END) AS late_rows,
       CAST(SUM(CASE WHEN {_ACCEPTED} THEN f.revenue END) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1
"""

STREAM_DEDUPE_SALES_SQL = "SELECT DISTINCT * FROM fact_sales"

STREAM_UPSERT_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sales_id ORDER BY loaded_at DESC) AS rn FROM fact_sales) WHERE rn = 1
"""

STREAM_ARRIVAL_HOURLY_SQL = """
SELECT to_timestamp(floor(epoch(loaded_at) / 3600) * 3600) AS window_start, COUNT(*) AS row_count,
       CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue, COUNT(DISTINCT sales_id) AS distinct_lines
FROM fact_sales GROUP BY 1
"""

_NOT_NULL = " OR ".join(f"f.{c} IS NULL" for c in declared_columns("fact_sales"))
_MISSING = " OR ".join(
    f"(f.{c} IS NOT NULL AND f.{c} NOT IN (SELECT {c} FROM {d} WHERE {c} IS NOT NULL))" for c, d in FOREIGN_KEYS.items()
)
_LONG = " OR ".join(f"length(f.{c}) > {n}" for c, n in STREAM_LENGTHS.items())
STREAM_QUARANTINE_BAD_ROWS_SQL = f"""
WITH r AS (
  SELECT f.sales_id, f.loaded_at,
         concat_ws(',', CASE WHEN {_NOT_NULL} THEN 'not_null' END, CASE WHEN {_MISSING} THEN 'foreign_key' END,
                   CASE WHEN {_LONG} THEN 'length' END) AS reasons
  FROM fact_sales f)
SELECT sales_id, loaded_at, reasons FROM r WHERE reasons <> ''
"""
