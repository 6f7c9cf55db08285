"""Exact similarity join of documents as sets of word n-grams, grouped by their links.

1. Documents with equal sets are one node. A set's n-grams are ordered from rare to common, by counts
   over all rows, so that sets alike enough must share one of their first n-grams.
2. These first n-grams form index lists, each cut into blocks by set size. An n-gram's position tells
   how large a partner can still be; blocks beyond that are skipped.
3. Inside a list, sets are compared by parity outlines. The distance of two outlines never exceeds the
   number of n-grams that only one of the sets has, so no link is lost here. A set close to a compared
   one skips its own comparison, except where the triangle inequality leaves a partner open.
4. Sets joined by close outlines form families, in which every link is found exactly: the common counts
   of a set follow from those of a similar set by the few n-grams in which the two differ.

Large lists and families are dealt to tasks in tiles of bounded size. Results: NULL and texts without
words have no n-grams and link with nothing; rows under one key are compared each for itself; a NULL
key never names a component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkpi.llm.batches import flat, mix, pieces, prefix_hashes, spread, stretch_hashes, whole_runs, words
from starkpi.llm.marks import collect_marks, marked
from starkpi.llm.tiles import by_tile, tiled
from starkpi.operators.graph import component_labels
from starkpi.workspace import run_dir

# N-grams are counted in this many classes by hash; it bounds what reaches the driver.
RARITY_CLASSES = 1 << 14
LIST_ROWS = 8192
FAMILY_ROWS = 2048
FAMILY_NGRAMS = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _written(frame: DataFrame, name: str) -> DataFrame:
    """Store an intermediate result in the shared folder and read it back."""
    folder = run_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def ngrams(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each row as sorted 64-bit hashes, and where each row begins.

    A to Z count as lower case. A row with fewer than ``size`` words has its whole sequence as one.
    """
    data = _FOLD[data]
    starts, ends, before = words(data, offsets)
    hashes = stretch_hashes(prefix_hashes(data), starts, ends)
    counts = np.diff(before)
    width = np.minimum(counts, size)
    number = np.where(counts > 0, counts - width + 1, 0)
    row, first = np.repeat(np.arange(len(counts)), number), spread(before[:-1], number)
    value = np.zeros(len(row), np.uint64)
    for k in range(size):
        inside = width[row] > k
        value = mix(value + np.uint64(0x9E3779B97F4A7C15))
        value[inside] += hashes[first[inside] + k]
    value = mix(value)
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[new], np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=len(counts)))])


def _sets(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sets, offsets = ngrams(*flat(piece.column("text")), size)
            ends = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)])[offsets] for x in (sets, mix(sets))]
            packed = [sets[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(np.diff(offsets)), *(pa.array(np.diff(e).view(np.int64)) for e in ends), pa.array(packed, pa.binary())],
                ["doc_id", "n_shingles", "key", "key2", "ngrams"],
            )

    return run


def _unpacked(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat(packed)
    return np.frombuffer(data.tobytes(), np.uint64), offsets // 8


def _rarity(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(RARITY_CLASSES, np.int64)
    for piece in pieces(batches, "ngrams"):
        counts += np.bincount((_unpacked(piece.column("ngrams"))[0] % np.uint64(RARITY_CLASSES)).astype(np.int64), minlength=RARITY_CLASSES)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(RARITY_CLASSES)), pa.array(counts)], ["class", "n"])


def _block(size: np.ndarray, percent: int) -> np.ndarray:
    """The size block of each size; a block spans about the sizes that can be alike."""
    return np.floor(np.log(np.maximum(size, 1)) / np.log(100 / min(percent, 99))).astype(np.int64)


def _blocks(size: np.ndarray, position: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks where partners of a set can lie whose first common n-gram
    has this position: the set's own block, and those of the larger sets still possible."""
    largest = ((100 + percent) * (size - position)) // percent - size
    first = _block(size, percent)
    return first, np.maximum(_block(largest, percent) - first, 0) + 1


def _entries(rarity: np.ndarray, percent: int):
    """Index entries: the first n-grams of every set, in every size block where a partner can lie."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "ngrams"):
            sets, offsets = _unpacked(piece.column("ngrams"))
            size = np.diff(offsets)
            row = np.repeat(np.arange(len(size)), size)
            order = np.lexsort((sets, rarity[(sets % np.uint64(RARITY_CLASSES)).astype(np.int64)], row))
            front = size + (-percent * size) // 100 + 1  # size - ceil(percent * size / 100) + 1
            at, row = order[spread(offsets[:-1], front)], np.repeat(np.arange(len(size)), front)
            position = np.arange(len(row)) - np.repeat(np.cumsum(front) - front, front)
            first, number = _blocks(size[row], position, percent)
            block = spread(first, number)
            key = mix(np.repeat(sets[at], number) + mix(block.astype(np.uint64)))
            node = piece.column("node").to_numpy()[np.repeat(row, number)]
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(node), pa.array(block.astype(np.int32))], ["list", "node", "block"])

    return run


def _outlines(percent: int):
    """Parity outlines of every set, one for each of its size blocks; equal blocks have equal lengths."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "ngrams"):
            sets, offsets = _unpacked(piece.column("ngrams"))
            size = np.diff(offsets)
            first, number = _blocks(size, np.zeros(len(size), np.int64), percent)
            row, block = np.repeat(np.arange(len(size)), number), spread(first, number)
            largest = (100 / min(percent, 99)) ** (block + 1.0)
            bits = 2 ** np.maximum(9, np.ceil(np.log2(largest / 3))).astype(np.int64)
            begin = np.concatenate([[0], np.cumsum(bits)])
            each = size[row]
            place = sets[spread(offsets[:-1][row], each)] >> np.uint64(20)
            place = np.repeat(begin[:-1], each) + (place % np.repeat(bits, each).astype(np.uint64)).astype(np.int64)
            packed = np.packbits(np.bincount(place, minlength=begin[-1]) & 1)
            cuts = begin // 8
            outlines = [packed[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece.column("node").to_numpy()[row]), pa.array(block.astype(np.int32)), pa.array(each), pa.array(outlines, pa.binary())],
                ["node", "block", "size", "outline"],
            )

    return run


def _apart(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams two linked sets of these sizes can have that the other one lacks."""
    return a + b + 2 * ((-percent * (a + b)) // (100 + percent))


def close_pairs(lists: np.ndarray, sizes: np.ndarray, outlines: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all rows of a list whose outlines are close enough for a link.

    Rows are sorted by list. In each round one row of every list is compared with the whole list. Rows
    close to it need no round of their own unless some compared row leaves them open: farther than a
    link allows, but within the distance at which a close row of it could still link with them. A list
    gives fewer pairs than it has rows.
    """
    number = np.cumsum(np.concatenate([[0], lists[1:] != lists[:-1]])) if len(lists) else np.zeros(0, np.int64)
    most = np.zeros(int(number[-1]) + 1 if len(lists) else 0, np.int64)
    np.maximum.at(most, number, sizes)
    label, rows = np.arange(len(lists)), np.arange(len(lists))
    done, near, open_ = (np.zeros(len(lists), bool) for _ in range(3))
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        todo = rows[~done[rows] & (~near[rows] | open_[rows])]
        active, at = np.unique(number[todo], return_index=True)
        if not len(active):
            break
        lead = np.full(len(most), -1)
        lead[active] = todo[at]
        rows = rows[lead[number[rows]] >= 0]
        leader = lead[number[rows]]
        apart = np.bitwise_count(outlines[rows] ^ outlines[leader]).sum(axis=1, dtype=np.int64)
        close = apart <= _apart(sizes[rows], sizes[leader], percent)
        largest = most[number[rows]]
        open_[rows[~close & (apart <= 2 * _apart(largest, largest, percent))]] = True
        near[rows[close]] = True
        done[todo[at]] = True
        met, first = np.unique(label[rows[close]], return_index=True)
        src, dst = leader[close][first], rows[close][first]
        new = label[src] != met
        pairs.append((src[new], dst[new]))
        merged = np.arange(len(lists))
        merged[met] = label[src]
        label[rows] = merged[label[rows]]
    return tuple(np.concatenate([p[i] for p in pairs]) if pairs else np.zeros(0, np.int64) for i in (0, 1))


def _close(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_runs(batches, "tile"):
            data, offsets = flat(part.column("outline"))
            lengths, (tile, node, size) = np.diff(offsets), (part.column(c).to_numpy() for c in ("tile", "node", "size"))
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                outlines = data[spread(offsets[rows], lengths[rows])].view(np.uint64).reshape(len(rows), length // 8)
                src, dst = close_pairs(tile[rows], size[rows], outlines, percent)
                yield pa.RecordBatch.from_arrays([pa.array(node[rows[src]]), pa.array(node[rows[dst]])], ["src", "dst"])

    return run


def family_links(sets: np.ndarray, offsets: np.ndarray, side: np.ndarray, weight: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set of a family, the first set it is connected with and the weight of its links.

    Sets of side 0 are compared with each other, those of other sides with the other side only. The
    counts of common n-grams with all other sets are added up from scratch for some sets only. For a
    set similar to one of those, they are corrected by the n-grams in which the two differ.
    """
    size, n = np.diff(offsets), len(offsets) - 1
    _, gram = np.unique(sets, return_inverse=True)
    holders = np.repeat(np.arange(n), size)[np.argsort(gram, kind="stable")]
    held = np.bincount(gram)
    begin = np.cumsum(held) - held
    own = [gram[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    common = lambda grams: np.bincount(holders[spread(begin[grams], held[grams])], minlength=n)
    known: dict[int, np.ndarray] = {}
    base, label, links = np.full(n, -1), np.arange(n), np.zeros(n, np.int64)
    for i in range(n):
        if base[i] >= 0:
            other = own[base[i]]
            counts = known[base[i]] + common(np.setdiff1d(own[i], other, True)) - common(np.setdiff1d(other, own[i], True))
        else:
            counts = known[i] = common(own[i])
            base[(base < 0) & (100 * counts >= 80 * np.maximum(size, size[i]))] = i
        linked = 100 * counts >= percent * (size + size[i] - counts)
        linked &= (side != side[i]) | ((side == 0) & (np.arange(n) != i))
        links[i] = weight[linked].sum()
        label[np.isin(label, label[linked])] = label[i]
    return label, links


def _among(marks: np.ndarray):
    """The sets that may be marked, so that the others are not moved by a join."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = marked(marks, batch.column("mark").to_numpy())
            yield batch.select(["node", "ngrams"]).filter(pa.array(keep))

    return run


def _linked(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_runs(batches, "tile"):
            tile, node, side, weight = (part.column(c).to_numpy(zero_copy_only=False) for c in ("tile", "node", "side", "copies"))
            cuts = np.concatenate([[0], np.flatnonzero(tile[1:] != tile[:-1]) + 1, [len(tile)]])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                sets, offsets = _unpacked(part.column("ngrams").slice(a, b - a))
                label, links = family_links(sets, offsets, side[a:b], weight[a:b], percent)
                yield pa.RecordBatch.from_arrays([pa.array(node[a:b]), pa.array(node[a:b][label]), pa.array(links)], ["src", "dst", "links"])

    return run


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 90, words_each: int = 3) -> DataFrame:
    """doc_id, n_shingles, component_id, n_links for every row.

    Rows link when ``100 * common >= percent * united`` holds for their sets of ``words_each``-word
    n-grams. The component is the smallest key reachable over links, ``n_links`` the number of other
    rows linked directly, equal texts included.
    """
    docs = docs.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    found = docs.mapInArrow(_sets(words_each), "doc_id long, n_shingles long, key long, key2 long, ngrams binary")
    found = _written(found.withColumn("row", F.monotonically_increasing_id()), "ngram_sets")
    filled = found.where("n_shingles > 0")
    firsts = filled.groupBy("key", "key2").agg(F.min("row").alias("node"), F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    firsts = _written(firsts, "ngram_firsts")
    sets = filled.select(F.col("row").alias("node"), "ngrams")

    counted = sets.select("ngrams").mapInArrow(_rarity, "class long, n long").groupBy("class").agg(F.sum("n").alias("n"))
    rarity = np.zeros(RARITY_CLASSES, np.int64)
    for row in counted.collect():
        rarity[row["class"]] = row["n"]

    entries = sets.mapInArrow(_entries(rarity, percent), "list long, node long, block int")
    entries = _written(entries.join(firsts.select("node"), "node", "left_semi"), "ngram_lists")
    lists = entries.groupBy("list").agg(F.count("*").alias("rows")).where("rows > 1")
    lists = lists.select("list", F.ceil(F.col("rows") / LIST_ROWS).alias("slots"))
    outlines = sets.mapInArrow(_outlines(percent), "node long, block int, size long, outline binary")
    placed = tiled(entries.join(lists, "list"), "list", "node", "slots").join(outlines, ["node", "block"])
    close = by_tile(placed.select("tile", "node", "size", "outline")).mapInArrow(_close(percent), "src long, dst long")

    members = component_labels(_written(close, "close_sets")).select(F.col("id").alias("node"), F.col("component_id").alias("family"))
    mark = F.xxhash64("node").alias("mark")
    wanted = sets.select("node", "ngrams", mark).mapInArrow(_among(collect_marks(members.select(mark), "mark")), "node long, ngrams binary")
    members = _written(members.join(firsts.select("node", "copies"), "node").join(wanted, "node"), "ngram_families")
    families = members.groupBy("family").agg(F.count("*").alias("rows"), F.sum(F.length("ngrams") / 8).alias("held"))
    slots = F.ceil(F.greatest(F.col("rows") / FAMILY_ROWS, F.col("held") / FAMILY_NGRAMS))
    met = tiled(members.join(families.select("family", slots.alias("slots")), "family"), "family", "node", "slots")
    links = by_tile(met.select("tile", "side", "node", "copies", "ngrams")).mapInArrow(_linked(percent), "src long, dst long, links long")
    links = _written(links, "ngram_links")

    # Back from nodes to rows: the smallest key of each component, and the links of every set.
    parts = component_labels(links.select("src", "dst")).select(F.col("id").alias("node"), "component_id")
    parts = firsts.join(parts, "node", "left").withColumn("part", F.coalesce("component_id", "node")).drop("component_id")
    names = parts.groupBy("part").agg(F.min("first").alias("component_id"))
    counts = links.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links"))
    named = parts.join(names, "part").join(counts, "node", "left")
    named = named.select("key", "key2", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    empty = F.col("n_shingles") == 0
    return found.join(named, ["key", "key2"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(empty, F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"),
    )
