"""Declared schema of the retail star.

The star has one fact table of sales lines and three dimensions. These declarations are
what the quality checks, the typed CSV reader and the warehouse loader enforce.
Ids that the original schema declares as 32-bit integers are widened to 64 bits where the
data outgrows them (sales_id, product_id).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
REVENUE = T.DecimalType(12, 2)
DISCOUNT = T.DecimalType(5, 2)
# Sum of a DECIMAL(12,2) column as Spark types it: ten more digits of precision.
REVENUE_SUM = T.DecimalType(22, 2)

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter_label", T.StringType()),
        T.StructField("month_num", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("month_start", T.DateType()),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_cost", MONEY),
        T.StructField("unit_price", MONEY),
    ]
)

DIM_REGION = T.StructType(
    [
        T.StructField("region_id", T.IntegerType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("manager_name", T.StringType()),
    ]
)

# Declared columns of the fact; loaded_at is the landing time, added by the load process.
FACT_SALES_DECLARED = T.StructType(
    [
        T.StructField("sales_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("region_id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("revenue", REVENUE),
        T.StructField("discount_pct", DISCOUNT),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("sales_channel", T.StringType()),
    ]
)

FACT_SALES = T.StructType(
    FACT_SALES_DECLARED.fields + [T.StructField("loaded_at", T.TimestampType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "dim_date": DIM_DATE,
    "dim_product": DIM_PRODUCT,
    "dim_region": DIM_REGION,
    "fact_sales": FACT_SALES,
}

# Declared primary key of each table.
PRIMARY_KEYS: dict[str, str] = {
    "dim_date": "date_key",
    "dim_product": "product_id",
    "dim_region": "region_id",
    "fact_sales": "sales_id",
}

# Foreign keys of the fact: fact column -> referenced dimension (same column name there).
FOREIGN_KEYS: dict[str, str] = {
    "date_key": "dim_date",
    "product_id": "dim_product",
    "region_id": "dim_region",
}

# Declared VARCHAR lengths, in characters, per table and column.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "dim_date": {"quarter_label": 2, "month_name": 20},
    "dim_product": {"product_name": 100, "category": 50},
    "dim_region": {"region_name": 50, "country": 50, "manager_name": 100},
    "fact_sales": {"order_id": 20, "customer_segment": 30, "sales_channel": 30},
}

TABLES = ("dim_date", "dim_product", "dim_region", "fact_sales")


def declared_columns(table: str) -> list[str]:
    """Columns the schema declares (and requires) for a table; excludes loaded_at."""
    schema = FACT_SALES_DECLARED if table == "fact_sales" else SCHEMAS[table]
    return [f.name for f in schema.fields]
