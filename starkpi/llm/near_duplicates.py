"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

1. Sketch every document; documents with equal shingle sets are one node from here on.
2. Runs of registers are bucket keys. In each bucket the member that shares most buckets overall is
   the hub: copies made from one text gather around it. Every other member is paired with its hub
   only, so a bucket of n members gives n pairs, not n squared.
3. The likelihood estimate of the sketches drops pairs that are clearly apart; the rest are compared
   exactly, and components of the links are formed.
4. Where a family of similar texts still has several components, the texts outside its largest
   component are compared exactly with the whole family, in blocks of bounded size. So a link between
   two texts of one family is found even if neither is linked to the hub, and no pair is written
   unless it is a link.

The search can miss a link in two ways. With 40 runs of five registers, two texts at the threshold of
0.75 share no bucket with probability 0.00002. And where many texts share a long passage, the hub of
every bucket that two texts share may be unlike both; this befell 2 of 16,000 such pairs in a
simulation. Results: documents without words link with nothing; NULL counts as empty; a repeated key
counts as one document that has all its texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkpi.llm import setsketch
from starkpi.llm.batches import flat, mix, pieces
from starkpi.operators.graph import component_labels
from starkpi.workspace import run_dir

BAND_REGISTERS = 5
# Estimates of pairs at the threshold fall short of it by more than this once in about 10,000 times
# (three to four standard errors of 200 registers).
ESTIMATE_MARGIN = 0.15
# Mean rows of a block of the exact comparison within families.
OUTER_ROWS = 256
MEMBER_ROWS = 2048


def _written(frame: DataFrame, name: str) -> DataFrame:
    """Store an intermediate result in the shared folder and read it back."""
    folder = run_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        sets, offsets = setsketch.shingles(*flat(piece.column("text")))
        ends = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)])[offsets] for x in (sets, mix(sets))]
        keys = [pa.array(np.diff(e).view(np.int64)) for e in ends]
        found = setsketch.registers(sets, offsets)
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(np.diff(offsets)), *keys, pa.array([r.tobytes() for r in found], pa.binary())],
            ["doc_id", "n_shingles", "key", "key2", "sketch"],
        )


def _bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "sketch"):
        keys = setsketch.bands(_registers(piece.column("sketch")), BAND_REGISTERS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(piece.column("id").to_numpy(), keys.shape[1])), pa.array(keys.ravel())], ["id", "bucket"]
        )


def _registers(sketches: pa.Array) -> np.ndarray:
    return flat(sketches)[0].view(np.uint16).reshape(len(sketches), setsketch.REGISTERS)


def _estimates(least: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "sketch_a"):
            a, b = (_registers(piece.column(c)) for c in ("sketch_a", "sketch_b"))
            n_a, n_b = (piece.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
            near = setsketch.similarity(a, b, n_a, n_b) >= least
            yield piece.select(["src", "dst"]).filter(pa.array(near))

    return run


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        sets, offsets = setsketch.shingles(*flat(piece.column("text")))
        packed = [sets[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(packed, pa.binary())], ["id", "shingles"])


def _alike(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def _confirmed(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "set_a"):
            pairs = zip(*(piece.column(c).to_pylist() for c in ("set_a", "set_b")), strict=True)
            sets = [(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in pairs]
            keep = [bool(_alike(len(np.intersect1d(a, b, True)), len(a), len(b), percent)) for a, b in sets]
            yield piece.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return run


def _block_links(percent: int):
    """Exact links between the outer texts and the members of one block, both bounded in number."""

    def run(block: pa.Table) -> pa.Table:
        outer = np.array(block["outer"].to_pylist(), bool)
        ids = block["id"].to_numpy()
        data, offsets = flat(block["shingles"].combine_chunks())
        sets, offsets = np.frombuffer(data.tobytes(), np.uint64), offsets // 8
        sizes = np.diff(offsets)
        row = np.repeat(np.arange(len(ids)), sizes)
        held, order = np.unique(sets[outer[row]]), np.flatnonzero(outer)
        links: list[tuple[int, int]] = []
        if len(held) and not outer.all():
            # A table of shingles against outer texts; each member adds up the lines of its shingles.
            table = np.zeros((len(held), len(order)), np.uint8)
            table[np.searchsorted(held, sets[outer[row]]), np.searchsorted(order, row[outer[row]])] = 1
            for member in np.flatnonzero(~outer):
                own = sets[offsets[member] : offsets[member + 1]]
                at = np.minimum(np.searchsorted(held, own), len(held) - 1)
                common = table[at[held[at] == own]].sum(axis=0, dtype=np.int64)
                for i in order[_alike(common, sizes[order], sizes[member], percent)]:
                    links.append((int(ids[i]), int(ids[member])))
        src, dst = zip(*links, strict=True) if links else ((), ())
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return run


def _family_links(near: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the parts of families of similar texts that the hubs did not show.

    ``parts`` names the component of each linked text; texts without a link are a part of their own.
    """
    part_of = lambda end: parts.select(F.col("id").alias(end), F.col("part").alias(f"{end}_part"))
    ends = near.join(part_of("src"), "src", "left").join(part_of("dst"), "dst", "left")
    apart = ends.select(F.coalesce("src_part", "src").alias("src"), F.coalesce("dst_part", "dst").alias("dst"))
    families = component_labels(apart.where("src <> dst")).select(F.col("id").alias("part"), F.col("component_id").alias("family"))
    members = _written(families.join(parts, "part", "left").withColumn("id", F.coalesce("id", "part")), "families")
    sizes = members.groupBy("family", "part").agg(F.count("*").alias("n"))
    cores = sizes.groupBy("family").agg(
        F.max_by("part", "n").alias("core"), F.sum("n").alias("all"), F.max("n").alias("most")
    )
    cores = cores.withColumns(
        {
            "outer_blocks": F.ceil((F.col("all") - F.col("most")) / OUTER_ROWS).cast("int"),
            "member_blocks": F.ceil(F.col("all") / MEMBER_ROWS).cast("int"),
        }
    )
    placed = members.join(cores, "family").join(sets, "id")
    draw = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    outer = placed.where("part <> core").select(
        "family", draw("outer_blocks", 1).alias("i"), every("member_blocks").alias("j"), "id", "shingles", F.lit(True).alias("outer")
    )
    inner = placed.select(
        "family", every("outer_blocks").alias("i"), draw("member_blocks", 2).alias("j"), "id", "shingles", F.lit(False).alias("outer")
    )
    return outer.unionByName(inner).groupBy("family", "i", "j").applyInArrow(_block_links(percent), "src long, dst long")


def find_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id for every document.

    Documents are linked when ``100 * common >= percent * united`` holds for their shingle sets; the
    component is the smallest key reachable over links.
    """
    docs = docs.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    sketched = _written(
        docs.mapInArrow(_sketches, "doc_id long, n_shingles long, key long, key2 long, sketch binary"), "sketches"
    )
    filled = sketched.where("n_shingles > 0")
    firsts = filled.groupBy("key", "key2").agg(F.min("doc_id").alias("id"))
    nodes = _written(
        filled.join(firsts.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
        .dropDuplicates(["doc_id"])
        .select(F.col("doc_id").alias("id"), "n_shingles", "sketch"),
        "nodes",
    )

    # Buckets with two members or more, and the hub of each.
    bands = nodes.select("id", "sketch").mapInArrow(_bands, "id long, bucket long")
    shared = bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = _written(bands.join(shared, "bucket"), "buckets")
    reach = buckets.groupBy("id").agg(F.sum("size").alias("reach"))
    hubs = buckets.join(reach, "id").groupBy("bucket").agg(F.max(F.struct("reach", "id"))["id"].alias("src"))
    pairs = buckets.join(hubs, "bucket").where("src <> id").select("src", F.col("id").alias("dst")).distinct()

    side = lambda end, s: nodes.select(F.col("id").alias(end), F.col("n_shingles").alias(f"n_{s}"), F.col("sketch").alias(f"sketch_{s}"))
    near = _written(
        pairs.join(side("src", "a"), "src")
        .join(side("dst", "b"), "dst")
        .mapInArrow(_estimates(percent / 100 - ESTIMATE_MARGIN), "src long, dst long"),
        "near",
    )
    wanted = _written(near.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct(), "wanted")
    sets = _written(docs.join(wanted, "doc_id").mapInArrow(_sets, "id long, shingles binary"), "sets")
    set_of = lambda end, s: sets.select(F.col("id").alias(end), F.col("shingles").alias(f"set_{s}"))
    links = _written(
        near.join(set_of("src", "a"), "src").join(set_of("dst", "b"), "dst").mapInArrow(_confirmed(percent), "src long, dst long"),
        "links",
    )
    parts = component_labels(links).withColumnRenamed("component_id", "part")
    bridges = _written(_family_links(near, parts, sets, percent), "bridges")

    # Every text hangs on the first of its part, and a document on the part of the first text equal to its own.
    copies = (
        filled.join(firsts, ["key", "key2"])
        .where("doc_id <> id")
        .join(parts, "id", "left")
        .select(F.col("doc_id").alias("src"), F.coalesce("part", "id").alias("dst"))
    )
    stars = parts.select(F.col("id").alias("src"), F.col("part").alias("dst")).unionByName(copies)
    components = component_labels(stars.unionByName(bridges)).withColumnRenamed("id", "doc_id")
    return sketched.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
