"""Dashboard slicers applied to the sales lines.

A slicer is an optional set of values for one attribute: quarter_label (calendar),
category (catalog), region_name (regions), customer_segment and sales_channel (the line).
A line passes a slicer when the line, or any dimension row matching its key, carries a
listed value; NULL never passes. Values are compared exactly as stored. Dimension
slicers are semi-joins, so a line is never repeated by a key listed twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkpi.operators.joins import bounded_broadcast
from starkpi.star import Star

# Slicer name -> (dimension table, join key), or (None, None) for attributes of the line.
SLICER_SOURCES = {
    "quarter_label": ("dim_date", "date_key"),
    "category": ("dim_product", "product_id"),
    "region_name": ("dim_region", "region_id"),
    "customer_segment": (None, None),
    "sales_channel": (None, None),
}

Slicers = Mapping[str, Iterable[str]]


def normalize(slicers: Slicers | None) -> dict[str, tuple[str, ...]]:
    """Validate slicer names and freeze the value sets; absent or None slicers are dropped."""
    out = {}
    for name, values in (slicers or {}).items():
        if name not in SLICER_SOURCES:
            raise ValueError(f"unknown slicer {name!r}; expected one of {sorted(SLICER_SOURCES)}")
        if values is None:
            continue
        out[name] = tuple(values)
    return out


def apply_slicers(
    star: Star, slicers: Slicers | None, fact: DataFrame | None = None, skip: Iterable[str] = ()
) -> DataFrame:
    """The fact lines passing every given slicer (except those named in ``skip``)."""
    fact = star.fact_sales if fact is None else fact
    columns = fact.columns
    skip = set(skip)
    for name, values in normalize(slicers).items():
        if name in skip:
            continue
        table, key = SLICER_SOURCES[name]
        if table is None:
            fact = fact.where(F.col(name).isin(*values))
        else:
            keys = star.table(table).where(F.col(name).isin(*values)).select(key)
            fact = fact.join(bounded_broadcast(star, table, keys), key, "left_semi")
    return fact.select(*columns)
