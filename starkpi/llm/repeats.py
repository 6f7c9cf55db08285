"""Remove long passages that occurred before, exactly, with sharded suffix arrays.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a document
with a smaller key, or earlier in the same one. No array over the whole corpus is needed:

1. Every window of ``LENGTH`` bytes belongs to the smallest hashed 24-byte string inside it, its
   anchor. Neighbouring windows with the same anchor form a segment. Equal windows have equal anchors,
   so all places of a repeated string meet under one anchor.
2. Copies of a whole segment are repeats of its first place; they are folded inside each task before
   any shuffle, so a passage that a third of all documents share stays small.
3. Where one anchor has different segments, these may still share windows. Their texts go to shards by
   anchor, and each shard builds a suffix array whose common prefixes show the equal windows.
   Anchors with very many different segments are settled by one row per window instead, which spreads
   over all tasks.

Defined results: matches never cross documents; NULL counts as empty; documents without a key stay whole; rows with the same key and the
same text count as one document; of different texts with the same key, each loses the spans of all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from starkpi.llm.batches import flat, pieces, prefix_hashes, stretch_hashes
from starkpi.llm.suffix_arrays import common_prefixes, suffix_array
from starkpi.workspace import run_dir

LENGTH = 100
ANCHOR = 24
CROWDED = 2000  # different segments of one anchor beyond which its windows are compared row by row
SHARD_BYTES = 1 << 19


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring keys."""
    have = 1
    while have * 2 <= width:
        keys = np.minimum(keys[:-have], keys[have:])
        have *= 2
    return np.minimum(keys[: len(keys) - (width - have)], keys[width - have :])


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of each document: anchor hash, segment hash, document, first window, windows, copy.

    A copy of a segment seen earlier in the same piece is only marked, under a key of its own.
    """
    for piece in pieces(batches):
        data, offsets = flat(piece.column("text"))
        if len(data) < LENGTH:
            continue
        sums = prefix_hashes(data)
        places = np.arange(len(data) - ANCHOR + 1)
        grams = stretch_hashes(sums, places, places + ANCHOR)
        anchors = _smallest(grams & np.uint64(0xFFFFFFFF00000000) | places.astype(np.uint64), LENGTH - ANCHOR + 1)
        anchors = (anchors & np.uint64(0xFFFFFFFF)).astype(np.int64)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchors)]
        whole = np.arange(len(anchors)) + LENGTH <= offsets[row + 1]
        first = whole.copy()
        first[1:] &= (anchors[1:] != anchors[:-1]) | ~whole[:-1]
        last = whole.copy()
        last[:-1] &= first[1:] | ~whole[1:]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        key, segment = grams[anchors[start]], stretch_hashes(sums, start, end + LENGTH - 1)
        doc, place = piece.column("doc_id").to_numpy()[row[start]], start - offsets[row[start]]
        order = np.lexsort((place, doc, segment, key))
        again = np.zeros(len(order), bool)
        now, then = order[1:], order[:-1]
        again[now] = (key[now] == key[then]) & (segment[now] == segment[then]) & ((doc[now] != doc[then]) | (place[now] != place[then]))
        key[again] = (segment[again] ^ (doc[again] * 0x9E3779B1 + place[again]).view(np.uint64)) | np.uint64(1)
        key[~again] &= ~np.uint64(1)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(key.view(np.int64)),
                pa.array(segment.view(np.int64)),
                pa.array(doc),
                pa.array(place.astype(np.int32)),
                pa.array((end - start).astype(np.int32)),
                pa.array(again),
            ],
            ["key", "segment", "doc_id", "start", "windows", "again"],
        )


def _array_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that occurred before, from rows sorted by anchor: (doc_id, start, windows).

    Whole anchors are gathered until a shard is full.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for piece in pieces(batches, "bytes", SHARD_BYTES):
        keys = piece.column("key").to_numpy()
        if size >= SHARD_BYTES:
            # The last anchor of the held rows may go on in this piece.
            other = np.flatnonzero(keys != held[-1].column("key")[-1].as_py())
            cut = int(other[0]) if len(other) else len(keys)
            held.append(piece.slice(0, cut))
            piece = piece.slice(cut)
            if piece.num_rows == 0:
                continue
            yield _shard(held)
            held, size = [], 0
        held.append(piece)
        size += piece.column("bytes").nbytes
    if held:
        yield _shard(held)


def _shard(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(held).combine_chunks()
    data, offsets = flat(rows["bytes"].combine_chunks())
    doc, start = rows["doc_id"].to_numpy(), rows["start"].to_numpy().astype(np.int64)
    order = suffix_array(data, LENGTH)
    row = np.repeat(np.arange(len(doc)), np.diff(offsets))
    inside = np.arange(len(data)) + LENGTH <= offsets[row + 1]
    order = order[inside[order]]
    same = common_prefixes(data, order, LENGTH)[order] >= LENGTH
    string = np.cumsum(~same)
    d, p = doc[row[order]], start[row[order]] + order - offsets[row[order]]
    ranked = np.lexsort((p, d, string))
    first = np.append(True, string[ranked][1:] != string[ranked][:-1])
    lead = ranked[np.maximum.accumulate(np.where(first, np.arange(len(ranked)), 0))]
    again = ranked[(d[ranked] != d[lead]) | (p[ranked] != p[lead])]
    # Neighbouring places of one document become runs.
    again = again[np.lexsort((p[again], d[again]))]
    d, p = d[again], p[again]
    new = np.append(True, (d[1:] != d[:-1]) | (p[1:] > p[:-1] + 1))[: len(d)]
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(d)) - 1 if len(begins) else begins
    return pa.RecordBatch.from_arrays(
        [pa.array(d[begins]), pa.array(p[begins].astype(np.int32)), pa.array((p[ends] - p[begins] + 1).astype(np.int32))],
        ["doc_id", "start", "windows"],
    )


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, start, windows): runs of places where a string starts that also starts earlier.

    ``docs`` has ``doc_id`` and the bytes of ``text``.
    """
    segments = docs.mapInArrow(
        _segments, "key long, segment long, doc_id long, start int, windows int, again boolean"
    )
    anchor = Window.partitionBy("key")
    ordered = anchor.orderBy("segment", "doc_id", "start")
    earlier = lambda name: F.lag(name).over(ordered)
    repeated = (F.col("segment") == F.col("before.segment")) & (
        (F.col("doc_id") != F.col("before.doc_id")) | (F.col("start") != F.col("before.start"))
    )
    leads = F.col("before").isNull() | (F.col("segment") != F.col("before.segment"))
    folder = run_dir(docs.sparkSession, "segments")
    (
        segments.withColumn("before", earlier(F.struct("segment", "doc_id", "start")))
        .withColumn("leads", leads)
        .withColumn("kinds", F.sum(F.col("leads").cast("int")).over(anchor))
        .withColumn("again", F.col("again") | F.coalesce(repeated, F.lit(False)))
        .where("again OR (leads AND kinds > 1)")
        .select("key", "doc_id", "start", "windows", "again", "kinds")
        .write.parquet(folder)
    )
    found = docs.sparkSession.read.parquet(folder)
    asked = (
        found.where("NOT again")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("key", "start", "windows", "kinds")).alias("segments"))
    )
    texts = (
        docs.join(asked, "doc_id")
        .select("doc_id", "text", F.explode("segments").alias("s"))
        .select("doc_id", "s.*", F.substring("text", F.col("s.start") + 1, F.col("s.windows") + LENGTH - 1).alias("bytes"))
    )
    folder = run_dir(docs.sparkSession, "segment_texts")
    texts.write.parquet(folder)
    texts = docs.sparkSession.read.parquet(folder)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = (
        texts.where(F.col("kinds") <= CROWDED)
        .select("key", "doc_id", "start", "bytes")
        .repartition(partitions, "key")
        .sortWithinPartitions("key")
        .mapInArrow(_array_repeats, "doc_id long, start int, windows int")
    )
    windows = (
        texts.where(F.col("kinds") > CROWDED)
        .select("doc_id", "start", "bytes", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("i"))
        .select("doc_id", (F.col("start") + F.col("i")).alias("start"), F.md5(F.substring("bytes", F.col("i") + 1, F.lit(LENGTH))).alias("string"))
    )
    firsts = windows.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    crowded = (
        windows.join(firsts, "string")
        .where(F.struct("doc_id", "start") != F.col("first"))
        .select("doc_id", "start", F.lit(1).alias("windows"))
    )
    return found.where("again").select("doc_id", "start", "windows").unionByName(sharded).unionByName(crowded)


def _cut(text: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            rest, removed, spans = [], [], []
            for body, found in zip(piece.column(text), piece.column("_spans").to_pylist(), strict=True):
                body = body.as_py() or b""
                if not found:
                    rest.append(body)
                    removed.append(0)
                    spans.append(0)
                    continue
                edge = np.zeros(len(body) + LENGTH, np.int64)
                start = np.minimum([s["start"] for s in found], len(body))
                end = np.minimum(start + [s["windows"] + LENGTH - 1 for s in found], len(body))
                np.add.at(edge, start, 1)
                np.add.at(edge, end, -1)
                gone = np.cumsum(edge)[: len(body)] > 0
                rest.append(np.frombuffer(body, np.uint8)[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
            kept = piece.drop_columns("_spans")
            found = [pa.array(rest, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
            yield pa.RecordBatch.from_arrays([*kept.columns, *found], [*kept.schema.names, "rest", "n_removed", "n_spans"])

    return run


def _with_spans(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` with the text as bytes and its repeated windows in column ``_spans``."""
    docs = docs.withColumn(text, F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary"))
    keyed = docs.where(F.col(f"`{key}`").isNotNull())
    found = repeated_windows(keyed.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").alias("text")))
    spans = found.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("start", "windows")).alias("_spans"))
    return docs.join(spans, F.col(f"`{key}`") == F.col("_doc"), "left").drop("_doc")


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the text as bytes, the bytes that are left, and how many bytes and runs went."""
    joined = _with_spans(docs, key, text)
    extra = [StructField("rest", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())]
    return joined.mapInArrow(_cut(text), StructType([*joined.drop("_spans").schema.fields, *extra]))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the repeated passages in their texts.

    Characters that lose some of their bytes go as a whole.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cutting and decoding share one Python worker; a second step would hold another one per task.
        for piece in _cut("text")(batches):
            texts = pa.array([x.decode("utf-8", "ignore") for x in piece.column("rest").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([piece.column("row"), texts], ["row", "text"])

    # The other columns travel together, so that none of their names can clash.
    others = F.struct(F.lit(0).alias("_"), *(f"`{c}`" for c in docs.columns if c != text)).alias("row")
    packed = docs.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), others)
    schema = StructType([packed.schema["row"], StructField("text", StringType())])
    left = _with_spans(packed, "doc_id", "text").select("row", "text", "_spans").mapInArrow(run, schema)
    return left.select(*(F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
