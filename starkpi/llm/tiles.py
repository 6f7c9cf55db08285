"""Compare the members of groups of any size: large groups are dealt to tasks in tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tiled(rows: DataFrame, group: str, item: str, slots: str) -> DataFrame:
    """``rows`` with a ``tile`` and a ``side``, repeated so that every two members of a group meet once.

    A group is cut into its number of ``slots`` by a hash of ``item``, and every two slots share a tile.
    Rows of side 0 are to be compared with each other, those of side -1 with those of side 1.
    """
    slot = F.pmod(F.xxhash64(item), F.col(slots)).cast("int")
    met = rows.withColumn("slot", slot).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(slots).cast("int") - 1)))
    tile = F.xxhash64(group, F.least("slot", "other"), F.greatest("slot", "other"))
    return met.withColumns({"tile": tile, "side": F.signum(F.col("slot") - F.col("other")).cast("int")}).drop("slot", "other")


def by_tile(rows: DataFrame, *order: str) -> DataFrame:
    """Whole tiles in each partition, one after the other, each sorted by ``order``."""
    return rows.repartition("tile").sortWithinPartitions("tile", *order)
