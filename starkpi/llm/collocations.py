"""Mine word pairs and triples that occur together far more often than their parts suggest.

Phrases are found in two passes. The corpus is partitioned into a few shards, and each is mined
completely at a support lowered in proportion: a phrase with ``least`` occurrences overall has
``least / SHARDS`` of them in one shard at least. Phrases frequent in some shard are marked in a bitmap
of fixed size; triples are mined after pairs, and only where both of their pairs are marked. The second pass counts all marked phrases exactly, over the whole corpus, as text; marks
shared by chance only add phrases that the exact counts remove again.

Results: a NULL language counts as ``und``, a NULL text as empty; phrases never cross punctuation or lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkpi.llm.batches import flat, mix, pieces, prefix_hashes, spread, stretch_hashes, words
from starkpi.llm.marks import collect_marks, marked
from starkpi.operators.windows import top_k_per_group
from starkpi.workspace import run_dir

SHARDS = 4
PIECE_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_STOPS = np.zeros(256, bool)
_STOPS[list(b".,;:!?\n\x0b\x0c\r")] = True


def _phrases(piece: pa.RecordBatch):
    """Words of a piece as text, and for one to three words: a hash and the first word of every phrase.

    Hashes tell languages apart.
    """
    data, offsets = flat(piece.column("text"))
    data, stop = _FOLD[data], _STOPS[data]
    starts, ends, before = words(np.where(stop, np.uint8(32), data), offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    part = np.cumsum(stop)[starts]
    langs = piece.column("lang").dictionary_encode()
    tags = np.array([zlib.crc32(lang.encode()) for lang in langs.dictionary.to_pylist()], np.uint64)
    hashes = stretch_hashes(prefix_hashes(data), starts, ends)
    value = mix(hashes + tags[langs.indices.to_numpy()[row]])
    follows = np.zeros(len(starts), bool)
    follows[:-1] = (row[1:] == row[:-1]) & (part[1:] == part[:-1])
    found, first = [(value, np.arange(len(starts)))], np.arange(len(starts))
    for k in (1, 2):
        on = follows[first + k - 1]
        first = first[on]
        value = mix(value[on] + hashes[first + k])
        found.append((value, first))
    cuts = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    texts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(data[spread(starts, ends - starts)]))
    return texts, row, found


def _mined(marks: np.ndarray | None):
    """Counts of the pairs of a shard or, given the marks of frequent pairs, of the triples made of them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for piece in pieces(batches, most=PIECE_BYTES):
            texts, _, (_, (pair, begin), (triple, first)) = _phrases(piece)
            if marks is not None:
                frequent = np.zeros(len(texts), bool)
                frequent[begin] = marked(marks, pair)
                pair = triple[frequent[first] & frequent[first + 1]]
            phrase, n = np.unique(pair, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), shard, np.int32)), pa.array(phrase.view(np.int64)), pa.array(n.astype(np.int32))], ["shard", "phrase", "n"]
            )

    return run


def _counted(marks: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most=PIECE_BYTES):
            texts, row, found = _phrases(piece)
            for size, (value, first) in enumerate(found, 1):
                if size > 1:
                    keep = marked(marks, value)
                    value, first = value[keep], first[keep]
                _, one, n = np.unique(value, return_index=True, return_counts=True)
                at = first[one]
                phrase = pc.binary_join_element_wise(*(texts.take(pa.array(at + k)) for k in range(size)), " ")
                yield pa.RecordBatch.from_arrays(
                    [piece.column("lang").take(pa.array(row[at])), phrase, pa.array(np.full(len(n), size, np.int32)), pa.array(n)],
                    ["lang", "phrase", "size", "n"],
                )

    return run


def _frequent_marks(docs: DataFrame, least: int, pairs: np.ndarray | None = None) -> np.ndarray:
    """Bitmap of the pairs, or of the triples made of marked ``pairs``, that are frequent in some shard."""
    mined = docs.mapInArrow(_mined(pairs), "shard int, phrase long, n int").repartition("phrase")
    local = mined.groupBy("shard", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= -(-least // SHARDS))
    return collect_marks(local, "phrase")


def count_phrases(docs: DataFrame, least: int = 10) -> DataFrame:
    """lang, phrase, size, n for all words, and all phrases of two and three words with ``n >= least``."""
    pairs = _frequent_marks(docs, least)
    counts = docs.mapInArrow(_counted(pairs | _frequent_marks(docs, least, pairs)), "lang string, phrase string, size int, n long")
    return counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("size") == 1) | (F.col("n") >= least))


def find_collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, covered: int = 50, top: int = 2000
) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the ``top`` phrases of each language.

    ``a``, ``l`` and ``r`` count a phrase and the two parts of its weakest cut, ``n`` all words of the
    language; the score is ``floor(1000000 * a * a / (l * r))``. Pairs are left out if a triple that holds
    them has at least ``covered`` percent of their occurrences.
    """
    docs = docs.select(
        F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
    )
    folder = run_dir(docs.sparkSession, "phrase_counts")
    count_phrases(docs, least).write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)

    words_ = F.split("phrase", " ")
    join = lambda start, size: F.array_join(F.slice(words_, start, size), " ")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    inner = phrases.where("size = 3").select("lang", F.explode(F.array(join(1, 2), join(2, 2))).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))
    )

    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": join(F.lit(1), F.col("cut")), "right": join(F.col("cut") + 1, F.col("size") - F.col("cut"))})
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    exact = lambda c: F.col(c).cast("decimal(14,0)")
    cuts = cuts.withColumns({"aa": exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), "lr": exact("l") * exact("r")})
    cuts = cuts.withColumn("score", F.expr("aa div lr"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    best = top_k_per_group(scored, ["lang"], order, top, "rank", "phrase").join(totals, "lang")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
