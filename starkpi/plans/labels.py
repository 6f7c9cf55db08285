"""How much revenue hides behind spelling variants of the text labels.

Segment, channel and category labels arrive with variants in case, spacing and
hyphenation ('In-Store', 'IN-STORE', 'In Store'). Reports compare text as stored, so
each variant is its own group; this report folds them to one key per label so the
size of the problem is visible before anyone cleans the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkpi.operators.joins import join_dims
from starkpi.operators.windows import sorted_by
from starkpi.star import Star


def label_key(c: Column) -> Column:
    """Fold a label: lower case, runs of spaces and hyphens to one space, ends trimmed."""
    return F.trim(F.lower(F.regexp_replace(c, "[ -]+", " ")))


def _variants(lines: DataFrame, col: str) -> DataFrame:
    per_raw = lines.groupBy(col).agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))
    return per_raw.select(F.lit(col).alias("attribute"), F.col(col).alias("raw"), "lines", "revenue")


def label_variants_report(star: Star) -> DataFrame:
    """Per attribute and folded label: the most common spelling, the number of
    spellings, and the lines and revenue they carry together (NULL labels apart).

    Lines count once per distinct category among their product's catalog rows;
    lines without a catalog row are left out of the category rows.
    """
    fact = star.fact_sales.select("customer_segment", "sales_channel", "product_id", "revenue")
    cats = join_dims(fact.select("product_id", "revenue"), star, "inner", product=["category"], distinct=True)
    raw = reduce(
        lambda a, b: a.unionByName(b),
        [_variants(fact, "customer_segment"), _variants(fact, "sales_channel"), _variants(cats, "category")],
    )
    folded = raw.withColumn("label_key", label_key(F.col("raw")))
    out = folded.groupBy("attribute", "label_key").agg(
        F.max_by("raw", F.struct("lines", "raw")).alias("canonical_label"),
        F.count("raw").alias("spellings"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )
    return out.select("attribute", "canonical_label", "spellings", "lines", "revenue").transform(
        sorted_by("attribute", F.col("lines").desc())
    )


_FOLD = "trim(lower(regexp_replace(raw, '[ -]+', ' ', 'g')))"
LABEL_VARIANTS_REPORT_SQL = f"""
WITH raw AS (
  SELECT 'customer_segment' AS attribute, customer_segment AS raw, COUNT(*) AS lines, SUM(revenue) AS revenue
  FROM fact_sales GROUP BY customer_segment
  UNION ALL
  SELECT 'sales_channel', sales_channel, COUNT(*), SUM(revenue) FROM fact_sales GROUP BY sales_channel
  UNION ALL
  SELECT 'category', p.category, COUNT(*), SUM(f.revenue)
  FROM fact_sales f JOIN (SELECT DISTINCT product_id, category FROM dim_product) p ON f.product_id = p.product_id
  GROUP BY p.category)
SELECT attribute, arg_max(raw, struct_pack(l := lines, r := raw)) AS canonical_label, COUNT(raw) AS spellings,
       CAST(SUM(lines) AS BIGINT) AS lines, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue
FROM raw GROUP BY attribute, {_FOLD}
"""
