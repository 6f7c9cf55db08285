"""Pack tokenized documents into fixed windows: concatenate everything, then cut.

Pass one encodes each document and writes its ids with the number of tokens before it in its task.
The totals per task, one small row each, give every task its global offset by a prefix sum. Pass two
reads the ids back and cuts each document wherever a window ends, so windows need no padding except
the last one, and no document moves between tasks.

Defined results: a NULL or empty text is the end token alone; repeated rows are packed again; an
empty table gives no pieces.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkpi.llm.batches import flat, pieces
from starkpi.workspace import run_dir

SEQUENCE_TOKENS = 2048
END_ID = 1

# Split patterns of the byte-level vocabulary. The second needs no look-ahead and is about a third
# faster; both agree on texts where no blank follows another.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SINGLE_BLANKS_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""

# Bytes that are blanks, or that begin the UTF-8 form of a blank beyond ASCII.
BLANK_BYTES = np.isin(np.arange(256), [*range(9, 14), 32])
WIDE_BLANK_BYTES = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """Encode texts by a file of ranked byte sequences; a listed special string is one token."""

    def __init__(self, path: str, special: dict[str, int]):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.special = list(special)
        self.exact, self.fast = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
            for name, pattern in (("exact", PATTERN), ("fast", SINGLE_BLANKS_PATTERN))
        )
        self.kind = "H" if max(*ranks.values(), *special.values(), 0) < 1 << 16 else "I"

    def encode(self, texts: pa.Array, end: int) -> list[array]:
        """The ids of each text, then ``end``, as unsigned integers of two bytes if all ids fit, else four."""
        data, offsets = flat(texts)
        odd = WIDE_BLANK_BYTES[data]
        odd[1:] |= BLANK_BYTES[data[1:]] & BLANK_BYTES[data[:-1]]
        before = np.concatenate([[0], np.cumsum(odd)])
        plain = before[offsets[1:]] == before[offsets[:-1]]
        found = []
        for text, simple in zip(texts.to_pylist(), plain, strict=True):
            text = text or ""
            if any(s in text for s in self.special):
                ids = self.exact.encode(text, allowed_special="all")
            else:
                ids = (self.fast if simple else self.exact).encode_ordinary(text)
            ids.append(end)
            found.append(array(self.kind, ids))
        return found


def token_table(
    docs: DataFrame,
    vocabulary: str,
    special: dict[str, int],
    key: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
) -> DataFrame:
    """Encode every document once, into a table in the shared folder.

    ``vocabulary`` is the path of the rank file on every machine. One row per document: ``doc_id``,
    its ``ids`` with the end token, ``tokens``, the writing task ``part``, and the tokens ``before`` it
    in that task.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, part = Encoder(vocabulary, special), 0, TaskContext.get().partitionId()
        for piece in pieces(batches):
            ids = encoder.encode(piece.column("text"), end_id)
            sizes = np.array([len(x) for x in ids], np.int64)
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array([x.tobytes() for x in ids], pa.binary()),
                    pa.array(sizes),
                    pa.array(np.full(len(ids), part, np.int32)),
                    pa.array(starts),
                ],
                ["doc_id", "ids", "tokens", "part", "before"],
            )

    folder = run_dir(docs.sparkSession, "tokens")
    (
        docs.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
        .mapInArrow(run, "doc_id long, ids binary, tokens long, part int, before long")
        .write.parquet(folder)
    )
    return docs.sparkSession.read.parquet(folder)


def cut_windows(tokens: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of the encoded documents: which window each lies in, where, and its ids (four bytes each)."""
    parts = tokens.groupBy("part").agg(F.sum("tokens").alias("total"))
    # One row per task of the first pass.
    offsets = parts.select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "ids"):
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            out: dict[str, list] = {name: [] for name in names}
            for doc, ids, total, at in zip(*(piece.column(c).to_pylist() for c in ("doc_id", "ids", "tokens", "at")), strict=True):
                wide = np.frombuffer(ids, "<u2" if len(ids) == 2 * total else "<u4").astype("<u4")
                start = 0
                while start < total:
                    sequence, offset = divmod(at + start, length)
                    end = min(total, start + length - offset)
                    row = (doc, start, end - start, total, sequence, offset, wide[start:end].tobytes())
                    for name, value in zip(names, row, strict=True):
                        out[name].append(value)
                    start = end
            kinds = [pa.int64()] * 6 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(out[n], k) for n, k in zip(names, kinds, strict=True)], names)

    return (
        tokens.join(F.broadcast(offsets), "part")
        .select("doc_id", "ids", "tokens", (F.col("base") + F.col("before")).alias("at"))
        .mapInArrow(
            run,
            "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
        )
    )


def pack(
    docs: DataFrame,
    vocabulary: str,
    special: dict[str, int] | None = None,
    key: str = "doc_id",
    text: str = "text",
    length: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Encode ``docs`` and pack them into windows of ``length`` tokens; one row per piece."""
    return cut_windows(token_table(docs, vocabulary, special or {}, key, text), length)
