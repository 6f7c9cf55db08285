"""The star: three dimensions and the sales fact, as lazy DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkpi.schema import SCHEMAS, TABLES


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a table's columns in declared order, cast to the declared types."""
    schema = SCHEMAS[table]
    present = set(df.columns)
    cols = []
    for fld in schema.fields:
        if fld.name in present:
            cols.append(F.col(fld.name).cast(fld.dataType).alias(fld.name))
    return df.select(*cols)


@dataclass
class Star:
    """A loaded star schema. Every member is a lazy DataFrame; nothing is collected."""

    dim_date: DataFrame
    dim_product: DataFrame
    dim_region: DataFrame
    fact_sales: DataFrame
    # Memo of bounded-size checks per dimension (see operators.joins.bounded_broadcast).
    small: dict = field(default_factory=dict, repr=False, compare=False)

    @property
    def spark(self) -> SparkSession:
        return self.fact_sales.sparkSession

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Star":
        """A copy of the star with some tables swapped (for slicing or tests)."""
        current = {name: self.table(name) for name in TABLES}
        current.update(tables)
        return Star(**current)

    def register_views(self, prefix: str = "") -> None:
        """Expose the four tables as temporary views for Spark SQL."""
        for name in TABLES:
            self.table(name).createOrReplaceTempView(prefix + name)


def load_star(spark: SparkSession, path: str, fmt: str = "parquet") -> Star:
    """Load the four tables of a star stored as ``{path}/{table}.{fmt}``.

    Tables are read under their declared schemas, which spares a footer read per table to
    infer them, and conformed to the declared types. Reading stays lazy so Catalyst can
    prune columns and push filters into the scans of each query built on top.
    """
    tables = {}
    for name in TABLES:
        df = spark.read.format(fmt).schema(SCHEMAS[name]).load(f"{path.rstrip('/')}/{name}.{fmt}")
        tables[name] = conform(df, name)
    return Star(**tables)
