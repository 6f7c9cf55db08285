"""Publish a clean star from a raw one.

Sales lines arrive repeated, corrected, with keys that match nothing and with labels in several
spellings, and the catalog lists some products twice. The repaired star has one current line per
sales_id, one spelling per label and one catalog row per product; lines that cannot be placed are set
aside with their reasons. Repairing a repaired star changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkpi.operators.current_state import latest
from starkpi.schema import FACT_SALES
from starkpi.star import Star, load_star
from starkpi.workspace import run_dir

LABELS = ["customer_segment", "sales_channel"]
KEYS = {"date_key": "dim_date", "product_id": "dim_product", "region_id": "dim_region"}


def _folded(label: Column) -> Column:
    """What spellings of one label have in common: no case, white space or hyphens."""
    return F.regexp_replace(F.lower(label), r"[\s\-]+", "")


def with_one_spelling(rows: DataFrame, column: str, seen: DataFrame) -> DataFrame:
    """``rows`` with every label of ``column`` in its most frequent spelling among ``seen``.

    Ties go to the first spelling in binary order; NULL stays NULL.
    """
    spellings = seen.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    best = spellings.groupBy(_folded(F.col(column)).alias("_folded")).agg(F.min(F.struct(-F.col("n"), column))[column].alias("_best"))
    spelled = spellings.withColumn("_folded", _folded(F.col(column))).join(best, "_folded").select(column, "_best")
    # A stored table has a known size: Spark sends the few spellings to the rows, instead of gathering all
    # rows of a frequent label in one task.
    path = run_dir(rows.sparkSession, "spellings")
    spelled.write.parquet(path)
    spelled = rows.sparkSession.read.schema(spelled.schema).parquet(path)
    return rows.join(spelled, column, "left").withColumn(column, F.col("_best")).select(rows.columns)


def one_row_per_product(products: DataFrame, lines: DataFrame) -> DataFrame:
    """For each product the catalog row with the price that most lines were charged.

    Ties go to the lower price, then to the first category; missing values come last.
    """
    charged = lines.where("product_id IS NOT NULL AND unit_price IS NOT NULL")
    votes = charged.groupBy("product_id", "unit_price").agg(F.count("*").alias("votes"))
    voted = products.where("product_id IS NOT NULL").join(votes, ["product_id", "unit_price"], "left")
    last = lambda name: F.struct(F.col(name).isNull(), F.col(name))
    order = F.struct(-F.coalesce("votes", F.lit(0)), *(last(c) for c in ("unit_price", "category", "product_name", "unit_cost")))
    picked = voted.groupBy("product_id").agg(F.min_by(F.struct(*products.columns), order).alias("row"))
    return picked.select("row.*")


def with_key_reasons(lines: DataFrame, star: Star) -> DataFrame:
    """Lines with ``reasons``: which keys are missing or unknown to their dimension, NULL if none."""
    reasons = []
    for key, table in KEYS.items():
        known = star.table(table).select(key).where(F.col(key).isNotNull()).distinct()
        lines = lines.join(known.withColumn(f"has_{key}", F.lit(True)), key, "left")
        reasons.append(F.when(F.col(key).isNull(), f"{key} missing").when(F.col(f"has_{key}").isNull(), f"{key} unknown"))
    found = F.concat_ws(", ", *reasons)
    return lines.select(*FACT_SALES.fieldNames(), F.when(found != "", found).alias("reasons"))


def repair_star(star: Star, path: str) -> Star:
    """Write the repaired star to ``path`` and load it from there.

    The folder holds the four tables and, under ``rejected_sales.parquet``, the rejected lines.
    """
    spark, lines = star.spark, with_key_reasons(latest(star.fact_sales), star)
    order_id = F.regexp_replace("order_id", r"^\s+|\s+$", "")
    kept = lines.where("reasons IS NULL").withColumn("order_id", order_id).drop("reasons")
    for label in LABELS:
        kept = with_one_spelling(kept, label, star.fact_sales)
    products = with_one_spelling(one_row_per_product(star.dim_product, star.fact_sales), "category", star.dim_product)
    tables = {
        "dim_date": star.dim_date,
        "dim_region": star.dim_region,
        "dim_product": products,
        "fact_sales": kept.select(FACT_SALES.fieldNames()),
        "rejected_sales": lines.where("reasons IS NOT NULL"),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    return load_star(spark, path)


def repaired_lines(star: Star, path: str) -> DataFrame:
    """The lines of the repaired star with their product's category and list price."""
    clean = repair_star(star, path)
    catalog = clean.dim_product.select("product_id", "category", F.col("unit_price").alias("list_price"))
    return clean.fact_sales.join(catalog, "product_id").select(*FACT_SALES.fieldNames(), "category", "list_price")


_SPELLING_SQL = """(
  SELECT s.{c}, b.best FROM (SELECT DISTINCT {c} FROM {t}) s JOIN (
    SELECT label, first({c} ORDER BY n DESC, {c}) AS best FROM (
      SELECT lower(regexp_replace({c}, '[\\s-]+', '', 'g')) AS label, {c}, COUNT(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY 1, 2)
    GROUP BY label) b ON b.label = lower(regexp_replace(s.{c}, '[\\s-]+', '', 'g')))"""
REPAIRED_LINES_SQL = f"""
WITH f AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sales_id ORDER BY loaded_at DESC) AS rn FROM fact_sales) WHERE rn = 1),
v AS (SELECT product_id, unit_price, COUNT(*) AS votes FROM fact_sales GROUP BY 1, 2),
p AS (SELECT * FROM (
  SELECT p.*, ROW_NUMBER() OVER (PARTITION BY p.product_id ORDER BY COALESCE(votes, 0) DESC, p.unit_price NULLS LAST, category NULLS LAST) AS rn
  FROM dim_product p LEFT JOIN v ON v.product_id = p.product_id AND v.unit_price = p.unit_price) WHERE rn = 1)
SELECT f.sales_id, regexp_replace(f.order_id, '^\\s+|\\s+$', '', 'g') AS order_id, f.date_key, f.product_id, f.region_id, f.quantity,
       f.unit_price, f.revenue, f.discount_pct, s.best AS customer_segment, c.best AS sales_channel, f.loaded_at,
       g.best AS category, p.unit_price AS list_price
FROM f JOIN p ON p.product_id = f.product_id
LEFT JOIN {_SPELLING_SQL.format(c="customer_segment", t="fact_sales")} s ON s.customer_segment = f.customer_segment
LEFT JOIN {_SPELLING_SQL.format(c="sales_channel", t="fact_sales")} c ON c.sales_channel = f.sales_channel
LEFT JOIN {_SPELLING_SQL.format(c="category", t="dim_product")} g ON g.category = p.category
WHERE f.date_key IN (SELECT date_key FROM dim_date) AND f.region_id IN (SELECT region_id FROM dim_region)
"""
