"""Quality classifier: boosted trees over document statistics.

The statistics are counted on whole texts, many documents at a time. The trees are trained on a
sample of at most ``MAX_TRAINING_ROWS`` labelled documents, chosen by a hash of their keys; every
document is then scored in one scan. Scores depend on the text alone.

Defined results: NULL counts as empty; an empty text has zero statistics and still gets a score;
labels that are NULL or name no document are ignored; repeated rows get equal scores; without
labels every score is one half.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starkpi.llm.batches import flat, pieces, prefix_hashes, stretch_hashes, words
from starkpi.llm.boosting import Forest, train

MAX_TRAINING_ROWS = 20_000

# Bytes counted as a share of all bytes of a text.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "symbol": b"#*$%&|<>{}[]\\^~_=+@/",
    "stop": b".?!;:",
    "shout": b"!",
    "comma": b",",
    "line": b"\n",
}


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text."""
    data, offsets = flat(texts)
    n, size = len(offsets) - 1, np.diff(offsets).astype(float)
    starts, ends, before = words(data, offsets)
    count = np.diff(before).astype(float)
    share = lambda part, whole: np.divide(part, whole, out=np.zeros(n), where=whole > 0)

    def per_row(values: np.ndarray, places: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
        return sums[places[1:]] - sums[places[:-1]]

    hashes = stretch_hashes(prefix_hashes(data), starts, ends)
    row = np.repeat(np.arange(n), np.diff(before))

    def distinct(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How many different values each row has."""
        order = np.lexsort((values, rows))
        v, r = values[order], rows[order]
        new = np.ones(len(v), bool)
        new[1:] = (v[1:] != v[:-1]) | (r[1:] != r[:-1])
        return np.bincount(r[new], minlength=n).astype(float)

    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    whole = row[: max(0, len(row) - 3)] == row[3:]
    grams = (hashes[:-3] * np.uint64(3) + hashes[1:-2] * np.uint64(5) + hashes[2:-1] * np.uint64(7) + hashes[3:])[whole] if len(row) > 3 else hashes[:0]
    gram_rows = row[: len(whole)][whole]
    gram_count = np.bincount(gram_rows, minlength=n).astype(float)
    length = (ends - starts).astype(float)
    spread = share(per_row(length**2, before), count) - share(per_row(length, before), count) ** 2
    columns = [
        share(per_row(length, before), count),
        np.sqrt(np.maximum(spread, 0)),
        share(per_row(length <= 3, before), count),
        share(per_row(same, before), count),
        share(distinct(grams, gram_rows), gram_count),
    ]
    for members in BYTE_CLASSES.values():
        table = np.zeros(256, bool)
        table[list(members)] = True
        columns.append(share(per_row(table[data], offsets), size))
    return np.stack(columns, axis=1)


def fit(docs: DataFrame, labels: DataFrame, label: str, most: int = MAX_TRAINING_ROWS) -> Forest:
    """Train on up to ``most`` labelled documents, picked by a hash of ``doc_id``."""
    sample = (
        labels.select("doc_id", F.col(label).cast("double").alias("label"))
        .dropna()
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows = statistics(piece.column("text"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("label"), pa.array(rows.tolist(), pa.list_(pa.float64()))],
                ["doc_id", "label", "stats"],
            )

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .mapInArrow(run, "doc_id long, label double, stats array<double>")
        .toArrow()
        .sort_by("doc_id")
    )
    x = np.array(rows["stats"].to_pylist(), float).reshape(rows.num_rows, -1)
    return train(x, rows["label"].to_numpy())


def score(docs: DataFrame, forest: Forest, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability of class 1 in column ``into``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            found = pa.array(forest.score(statistics(piece.column(text))))
            yield pa.RecordBatch.from_arrays([*piece.columns, found], [*piece.schema.names, into])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(into, DoubleType())]))
