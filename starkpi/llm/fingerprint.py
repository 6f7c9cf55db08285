"""Locality-sensitive document fingerprints: a quartile digest of hashed byte triplets.

Every stretch of five bytes gives three triplets, each hashed into one of 256 buckets. The digest
holds, for each bucket, in which quarter of the document's bucket counts it falls (two bits), and
the length on a logarithmic scale. Similar texts fill the buckets alike, so their digests differ in
few places. ``likeness`` turns the differences into a score from 0 to 1: 1 for equal digests, 0 at
or beyond the difference that unrelated bucket patterns have on average.

Defined results: NULL counts as empty; texts under five bytes have no triplets and differ only in
length and a checksum; equal texts have equal digests; repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from starkpi.llm.batches import flat, pieces

BUCKETS = 256
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 4))
LENGTH_STEP = 1.3  # lengths within about this factor share a code


def digests(texts: pa.Array) -> np.ndarray:
    """One row of codes per text: 256 quarter codes, the length code, and a checksum byte."""
    data, offsets = flat(texts)
    n, sizes = len(offsets) - 1, np.diff(offsets)
    codes = np.zeros((n, BUCKETS + 2), np.uint8)
    if len(data) >= 5:
        row = np.repeat(np.arange(n, dtype=np.int32), np.maximum(sizes - 4, 0))
        at = np.arange(len(row)) + np.repeat(offsets[:-1] - np.cumsum(np.maximum(sizes - 4, 0)) + np.maximum(sizes - 4, 0), np.maximum(sizes - 4, 0))
        wide = data.astype(np.uint32)
        counts = np.zeros(n * BUCKETS, np.int64)
        for salt, (a, b, c) in enumerate(TRIPLETS):
            key = wide[at + a] | wide[at + b] << 8 | wide[at + c] << 16 | np.uint32(salt << 24)
            key = (key ^ key >> 15) * np.uint32(0x2C1B3C6D)
            key = (key ^ key >> 12) * np.uint32(0x297A2D39)
            counts += np.bincount(row * BUCKETS + (key >> 24), minlength=n * BUCKETS)
        counts = counts.reshape(n, BUCKETS)
        ranked = np.sort(counts, axis=1)
        for quarter in (1, 2, 3):
            codes[:, :BUCKETS] += counts > ranked[:, quarter * BUCKETS // 4 - 1 : quarter * BUCKETS // 4]
    codes[:, BUCKETS] = np.minimum(255, np.round(np.log1p(sizes) / np.log(LENGTH_STEP)))
    sums = np.concatenate([[0], np.cumsum(data, dtype=np.int64)])
    codes[:, BUCKETS + 1] = np.where(sizes < 5, (sums[offsets[1:]] - sums[offsets[:-1]]) % 251, 0)
    return codes


def as_text(codes: np.ndarray) -> list[str]:
    """Digests as strings of 132 hexadecimal digits: length, checksum, then four codes a byte."""
    quads = codes[:, :BUCKETS].reshape(len(codes), -1, 4) @ np.array([64, 16, 4, 1], np.uint8)
    packed = np.concatenate([codes[:, BUCKETS:], quads.astype(np.uint8)], axis=1)
    return [row.tobytes().hex() for row in packed]


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Score from 0 to 1 for each pair of digests in the same row."""
    gap = np.abs(one.astype(np.int16) - other.astype(np.int16))
    # How far apart the same codes would be on average if they were dealt to the buckets at random. Short
    # texts fill few buckets, so they can differ in few.
    dealt = [np.stack([(x[:, :BUCKETS] == c).sum(axis=1) for c in range(4)], axis=1) for x in (one, other)]
    apart = np.abs(np.subtract.outer(np.arange(4), np.arange(4)))
    chance = ((dealt[0] @ apart) * dealt[1]).sum(axis=1) / BUCKETS
    codes = gap[:, :BUCKETS].sum(axis=1) / np.maximum(chance, 1)
    length = np.minimum(gap[:, BUCKETS], 20) / 100
    return np.clip(1 - codes - length - 0.5 * (gap[:, BUCKETS + 1] > 0), 0.0, 1.0)


def fingerprints(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with the digest of each text in column ``into``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            found = as_text(digests(piece.column(text)))
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(found, pa.string())], [*piece.schema.names, into])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(into, StringType())]))


def compare_texts(docs: DataFrame, text: str, others: list[str]) -> DataFrame:
    """``docs`` without these texts, but with their fingerprints and how alike they are.

    Adds ``<name>_fingerprint`` for ``text`` and each of the ``others``, and for each of the others
    ``near_<name>``, the likeness of its fingerprint to that of ``text``.
    """
    names = [text, *others]
    kept = [field for field in docs.schema.fields if field.name not in names]
    added = [StructField(f"{name}_fingerprint", StringType()) for name in names]
    added += [StructField(f"near_{name}", DoubleType()) for name in others]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            codes = [digests(piece.column(name)) for name in names]
            found = [pa.array(as_text(c), pa.string()) for c in codes]
            found += [pa.array(likeness(codes[0], c)) for c in codes[1:]]
            columns = [piece.column(field.name) for field in kept]
            yield pa.RecordBatch.from_arrays([*columns, *found], [f.name for f in [*kept, *added]])

    return docs.mapInArrow(run, StructType([*kept, *added]))
