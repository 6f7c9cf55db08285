"""Group spelling variants: words one edit apart, each led to its most frequent neighbour.

Two words differ by one inserted, deleted or replaced letter exactly if their common prefix and common
suffix together reach the longer length minus one. One of the two then covers half of the longer word,
so words are grouped by their halves. Inside a group, all words stand in matrices of padded code points,
one aligned left and one right, and whole blocks of rows are compared with the group at once. Large
groups are dealt to tasks in tiles. Only counts and the best neighbour of each word leave a tile.

Results: NULL texts have no words; a word without near words has no form and is its own root.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkpi.llm.batches import whole_runs
from starkpi.llm.tiles import by_tile, tiled
from starkpi.workspace import run_dir

LETTERS = r"A-Za-zÀ-ÿ"
GROUP_ROWS = 2048
# Cells of the block of comparisons held in memory at a time.
BLOCK_CELLS = 1 << 23


def text_words(docs: DataFrame, key: str = "doc_id", text: str = "text", letters: int = 1) -> DataFrame:
    """doc_id, word for every run of at least ``letters`` Latin letters, with A to Z in lower case."""
    runs = F.regexp_extract_all(F.col(f"`{text}`").cast("string"), F.lit(f"[{LETTERS}]{{{letters},}}+"), F.lit(0))
    found = docs.select(F.col(f"`{key}`").alias("doc_id"), F.explode(runs).alias("word"))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return found.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), lower).otherwise(F.col("word")))


def _points(words: list[str]) -> np.ndarray:
    """One row of code points per word, padded with zeros."""
    padded = np.array(words, dtype=np.str_)
    return padded.view(np.uint32).reshape(len(words), -1)


def _common(block: np.ndarray, points: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each row of ``block`` and each row of ``points``."""
    length, alike = np.zeros(most.shape, np.int16), np.ones(most.shape, bool)
    for k in range(points.shape[1]):
        alike &= block[:, k, None] == points[None, :, k]
        length += alike
    return np.minimum(length, most)


def single_edits(words: list[str], longest: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of (first row, near, prefix): which words are one edit apart, and their common prefixes.

    With ``longest``, only pairs whose longer word has that length count.
    """
    left, right = _points(words), _points([w[::-1] for w in words])
    size = np.array([len(w) for w in words], np.int16)
    step = max(1, BLOCK_CELLS // len(words))
    for start in range(0, len(words), step):
        rows = slice(start, start + step)
        short, long = np.minimum(size[rows, None], size), np.maximum(size[rows, None], size)
        prefix = _common(left[rows], left, short)
        near = (prefix + _common(right[rows], right, short) >= long - 1) & (long - short <= 1)
        near[np.arange(near.shape[0]), np.arange(near.shape[0]) + start] = False
        yield start, near & (long == longest) if longest else near, prefix


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of each tile: how many near words it has there, and the most frequent of them."""
    for part in whole_runs(batches, "tile"):
        tile, side, at_end, longest, n = (
            part.column(c).to_numpy(zero_copy_only=False) for c in ("tile", "side", "at_end", "longest", "n")
        )
        words = np.array(part.column("word").to_pylist(), dtype=object)
        cuts = np.concatenate([[0], np.flatnonzero(tile[1:] != tile[:-1]) + 1, [len(tile)]])
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a < 2:
                continue
            length, of = int(longest[a]), side[a:b]
            for start, near, prefix in single_edits(list(words[a:b]), length):
                own = of[start : start + len(near), None]
                near &= (own != of) | (own == 0)
                if at_end[a]:  # pairs with half of the word in common at the front are counted there
                    near &= prefix < length // 2
                rows = np.flatnonzero(near.any(axis=1))
                # Words are sorted, so the first of the largest counts is the smallest word.
                best = np.where(near[rows], n[a:b], 0).argmax(axis=1)
                found.append((a + start + rows, near[rows].sum(axis=1), a + best))
        if found:
            word, count, best = (np.concatenate(column) for column in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[word], pa.string()), pa.array(count), pa.array(n[best]), pa.array(words[best], pa.string())],
                ["word", "n_near", "best_n", "best"],
            )


def _follow(forms: DataFrame) -> DataFrame:
    """word, root: where each word ends when forms are followed; the steps double in every round.

    A form is more frequent than its word, so there are no circles.
    """
    spark, root, number = forms.sparkSession, run_dir(forms.sparkSession, "spelling_roots"), 0
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{root}/0")
    while True:
        now = spark.read.parquet(f"{root}/{number}")
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(ahead, "root", "left_semi").isEmpty():
            return now
        number += 1
        now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(f"{root}/{number}")


def group_variants(words: DataFrame, letters: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near, form_n for every frequent word of the column ``word``.

    Words have ``letters`` letters and ``least`` occurrences (``n``) at least; ``n_near`` others are one
    edit away. The most frequent of those is the ``form`` if it occurs ``ratio`` times as often as the
    word; ties go to the first in code-point order. ``root`` is where following the forms ends.
    ``letters`` and ``ratio`` must be 2 or more.
    """
    spark = words.sparkSession
    counts = words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    folder = run_dir(spark, "spelling_words")
    counts.write.parquet(folder)
    counts = spark.read.parquet(folder)

    length = F.length("word")
    keyed = counts.withColumn("longest", F.explode(F.array(length, length + 1)))
    keyed = keyed.withColumn("at_end", F.explode(F.array(F.lit(False), F.lit(True))))
    half = F.floor(F.col("longest") / 2).cast("int")
    part = F.when(F.col("at_end"), F.substring("word", length - half + 1, half)).otherwise(F.substring("word", F.lit(1), half))
    keyed = keyed.withColumn("half", F.xxhash64("longest", "at_end", part))
    sizes = keyed.groupBy("half").agg(F.count("*").alias("rows")).where("rows > 1")
    met = tiled(keyed.join(sizes.select("half", F.ceil(F.col("rows") / GROUP_ROWS).alias("slots")), "half"), "half", "word", "slots")
    near = by_tile(met.select("tile", "side", "at_end", "longest", "n", "word"), "word").mapInArrow(
        _neighbours, "word string, n_near long, best_n long, best string"
    )
    near = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("form"))).alias("best")
    )
    leads = -F.col("best.less") >= ratio * F.col("n")
    formed = counts.join(near, "word", "left").select(
        "word",
        F.when(leads, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("best.less")).alias("form_n"),
    )
    folder = run_dir(spark, "spelling_forms")
    formed.write.parquet(folder)
    formed = spark.read.parquet(folder)
    roots = _follow(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
