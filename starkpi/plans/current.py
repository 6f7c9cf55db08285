"""Current-state fact tables: de-duplication and incremental merges by sales_id."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkpi.operators.current_state import CurrentTable, latest
from starkpi.schema import FACT_SALES
from starkpi.star import Star


def fact_dedupe_latest(star: Star) -> DataFrame:
    """One current row per sales_id: repeats collapse, the latest correction wins."""
    return latest(star.fact_sales)


FACT_DEDUPE_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sales_id ORDER BY loaded_at DESC) AS rn FROM fact_sales) WHERE rn = 1
"""
LATEST_SQL = FACT_DEDUPE_LATEST_SQL
# Whatever the batches, the merged table ends as the de-duplicated current state.
FACT_INCREMENTAL_MERGE_SQL = FACT_DEDUPE_LATEST_SQL


def write_current_state(star: Star, path: str) -> DataFrame:
    """Write the current-state fact table to ``path`` and return it as read back."""
    fact_dedupe_latest(star).write.mode("overwrite").parquet(path)
    return star.spark.read.schema(FACT_SALES).parquet(path)


def load_time_cutoffs(fact: DataFrame, batches: int = 4) -> list:
    """Cut-offs splitting the load-time span into ``batches`` equal periods."""
    span = fact.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).collect()[0]
    if span["lo"] is None:
        return []
    step = (span["hi"] - span["lo"]) / batches
    return [span["lo"] + step * i for i in range(1, batches)]


def batches_by_cutoffs(fact: DataFrame, cutoffs: Sequence) -> list[DataFrame]:
    """Successive batches: loaded_at before the first cut-off, between cut-offs, after the last."""
    bounds = [None, *sorted(cutoffs), None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("loaded_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("loaded_at") < F.lit(hi))
        out.append(fact.where(cond))
    return out


def coverage(lines: DataFrame, cutoffs: Sequence = ()) -> list[dict]:
    """What the lines up to the end of each batch hold, for all batches that ``cutoffs`` make, in one scan.

    That is how many lines there are, an order-free digest of them, and their latest load time. Lines
    without a load time count to the last batch.
    """
    reached = [F.when(F.col("loaded_at") >= F.lit(c), 1).otherwise(0) for c in cutoffs]
    number = F.when(F.col("loaded_at").isNull(), len(cutoffs)).otherwise(sum(reached, F.lit(0)))
    found = lines.groupBy(number.alias("batch")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*lines.columns).cast("decimal(38,0)")).alias("digest"),
        F.max(F.unix_micros("loaded_at")).alias("through"),
    )
    batches = {r["batch"]: r for r in found.collect()}
    held, out = {"rows": 0, "digest": 0, "through": None}, []
    for n in range(len(cutoffs) + 1):
        if n in batches:
            new = batches[n]
            through = held["through"] if new["through"] is None else new["through"]
            held = {"rows": held["rows"] + new["rows"], "digest": held["digest"] + int(new["digest"]), "through": through}
        out.append(held)
    return out


def incremental_merge(
    spark: SparkSession, star: Star, root: str, cutoffs: Sequence | None = None
) -> DataFrame:
    """Upsert the fact batch after batch into a current-state table under ``root``.

    Every batch stores up to which load time the fact is merged, with a digest of those lines.
    A later run, whole or after a stop part-way, merges only lines loaded after that time, in
    batches split at ``cutoffs``. If the lines merged before have changed since, or older ones
    were added, the state is replaced by that of the whole fact in one batch.
    """
    fact = star.fact_sales.where("loaded_at IS NOT NULL")
    table = CurrentTable(spark, f"{root.rstrip('/')}/merged", FACT_SALES)
    note = table.finish()
    done = json.loads(note) if note else {"rows": 0, "digest": 0, "through": None}
    if done["rows"]:
        merged_until = F.timestamp_micros(F.lit(done["through"]))
        if coverage(fact.where(F.col("loaded_at") <= merged_until)) != [done]:
            table.merge(fact, note=json.dumps(coverage(fact)[0]), replace=True)
            return table.read()
        fact = fact.where(F.col("loaded_at") > merged_until)
    cutoffs = load_time_cutoffs(fact) if cutoffs is None else cutoffs
    merged = 0
    for batch, new in zip(batches_by_cutoffs(fact, cutoffs), coverage(fact, cutoffs)):
        if new["rows"] > merged:
            merged = new["rows"]
            note = {"rows": done["rows"] + merged, "digest": done["digest"] + new["digest"], "through": new["through"]}
            table.merge(batch, note=json.dumps(note))
    return table.read()
