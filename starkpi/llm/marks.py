"""A bitmap of fixed size that tells which hashes may belong to a set, however large the set is.

It never denies a member. Other hashes pass about as often as marks are set, so callers confirm them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 16 MB. With more members than a tenth of this, take more.
MARKS = 1 << 27
_ROW_MARKS = 1 << 15  # marks in one row of ``bitmap_construct_agg``


def collect_marks(hashes: DataFrame, column: str) -> np.ndarray:
    """Mark every 64-bit hash in ``column``."""
    # The hash as an unsigned number modulo a power of two is its last bits.
    place = F.col(column).bitwiseAND(F.lit(MARKS - 1))
    rows = hashes.groupBy(F.shiftright(place, 15).alias("part")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit(_ROW_MARKS - 1))).alias("marks")
    )
    marks = np.zeros((MARKS // _ROW_MARKS, _ROW_MARKS // 8), np.uint8)
    for row in rows.toLocalIterator():
        marks[row["part"]] = np.frombuffer(row["marks"], np.uint8)
    return marks.reshape(-1)


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes.view(np.uint64) % np.uint64(MARKS)
    return (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
