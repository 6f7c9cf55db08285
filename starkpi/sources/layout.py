"""A fact table laid out for lookups by sale date, product, region and order.

Rows are cut into date ranges of about equal size, and each range into cells of neighbouring regions
and products whose order alternates between the two. Every file holds a few neighbouring cells, so the
minimum and maximum that Parquet keeps per column let a lookup by date, region or product skip files,
and one busy sale day can span several files. Lookups by order profit where orders follow the calendar,
and from bloom filters, which Parquet writes for column chunks that are not fully dictionary encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkpi.operators.windows import passed_cuts
from starkpi.schema import FACT_SALES

BLOOM_COLUMNS = ("order_id", "product_id", "region_id")
# Target rows per output file; with ~60 bytes a row this is ~60 MB of Parquet per file.
ROWS_PER_FILE = 1_000_000
LEAST_FILES = 64


def _cell(fact: DataFrame, date_ranges: int) -> Column:
    """Number of a row's cell: its date range, then one bit each of region and product in turn."""

    def part(name: str, parts: int) -> Column:
        cuts = fact.approxQuantile(name, [i / parts for i in range(1, parts)], 0.002)
        return passed_cuts(F.col(name).cast("double"), sorted(set(cuts)))

    region, product = part("region_id", 4), part("product_id", 4)
    bit = lambda value, place: F.shiftright(value, place).bitwiseAND(1)
    inner = bit(region, 1) * 8 + bit(product, 1) * 4 + bit(region, 0) * 2 + bit(product, 0)
    return part("date_key", date_ranges) * 16 + inner


def write_fact_layout(fact: DataFrame, path: str, files: int | None = None) -> None:
    """Write the fact in ``files`` files, by default one per million rows and at least 64."""
    if files is None:
        files = max(LEAST_FILES, -(-fact.count() // ROWS_PER_FILE))
    writer = (
        fact.withColumn("_cell", _cell(fact, max(1, files // 8)))
        .repartitionByRange(files, "_cell", "date_key", "region_id", "product_id", "order_id")
        .sortWithinPartitions("date_key", "order_id")
        .drop("_cell")
        .write.mode("overwrite")
        .option("parquet.bloom.filter.enabled", "false")
    )
    for col in BLOOM_COLUMNS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
    writer.parquet(path)


def read_fact_layout(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACT_SALES).parquet(path)


# Reference SQL of the laid-out fact as read back: the stored rows, unchanged.
FACT_LAYOUT_WRITE_SQL = "SELECT * FROM fact_sales"
