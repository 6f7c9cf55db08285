"""Encode texts by a SentencePiece vocabulary with merge dropout, and decode them back exactly.

Symbols merge in order of the scores of the pieces they form, and each merge whose turn comes is skipped
with probability ``dropout``. A hash of the seed, the document's key and the word's place in the text
draws how many merges happen before the next skipped one; so the same call always gives the same pieces,
while a word is cut anew at each of its places. Pieces never reach over the start of a word. What a word
becomes after the same merges were skipped is worked out once per task and kept, so only the draws are
made for every word of the corpus.

Defined results: without dropout the ids are those of the SentencePiece library for texts that its
normalizer leaves alone; characters outside the vocabulary become byte pieces; decoding gives back
every text exactly; NULL counts as empty, and an empty text has no pieces.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

from starkpi.llm.batches import mix, pieces

WORD = re.compile(" *[^ ]+| +")
BLANK = "▁"
LONG_WORD = 40
KEPT_WORDS = 800_000  # ways to cut a word, about 200 bytes each
NEVER = -np.inf
ENDLESS = 1 << 40  # more merges than any word has

SLOTS, SPREAD = 1 << 21, 0x9E3779B97F4A7C15  # the table of joins: size and multiplier


class PieceEncoder:
    """Encode and decode with one vocabulary file, seed and dropout rate."""

    def __init__(self, path: str, seed: int, dropout: float):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.text = {i: model.id_to_piece(i).replace(BLANK, " ") for i in normal}
        self.ids = {text: i for i, text in self.text.items()}
        self.score = np.array([model.get_score(i) for i in range(size)])
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.content = [self.text.get(i, "").encode() for i in range(size)]
        for value, i in enumerate(self.bytes):
            self.content[i] = bytes([value])
        # Which pieces join to which: a hash table from (left, right) to the joined piece. Pairs whose
        # slot is taken go to the next free one.
        table: dict[int, tuple[int, int]] = {}
        for text, i in self.ids.items():
            for cut in range(1, len(text)):
                left, right = self.ids.get(text[:cut]), self.ids.get(text[cut:])
                if left is not None and right is not None:
                    key = left << 32 | right
                    slot = (key * SPREAD & (1 << 64) - 1) >> 43
                    while slot in table:
                        slot += 1
                    table[slot] = key, i
        self.slot_keys, self.slot_pieces = (np.full(SLOTS + len(table), -1, np.int64) for _ in range(2))
        places = np.fromiter(table, np.int64, len(table))
        self.slot_keys[places], self.slot_pieces[places] = np.array(list(table.values()), np.int64).reshape(-1, 2).T
        self.first = np.full(0x110000, -1, np.int32)
        for text, i in self.ids.items():
            if len(text) == 1:
                self.first[ord(text)] = i
        self.seed, self.dropout = seed, min(dropout, 1 - 2**-53)
        self._forget()

    def _forget(self) -> None:
        # Every known way to cut a word has a number: its pieces, and how many merges follow its last
        # skipped one. ``after`` leads from a way and the next skipped merge to another way.
        self.plain: dict[str, int] = {}
        self.after: dict[int, int] = {}
        self.cuts: list[bytes] = []
        self.merges = np.zeros(0, np.int64)

    def _gaps(self, names: np.ndarray, skipped: int) -> np.ndarray:
        """How many merges happen before the next skipped one, for words with so many skipped already."""
        if not self.dropout:
            return np.full(len(names), ENDLESS)
        draws = (mix(names + np.uint64((skipped + 1) * SPREAD & (1 << 64) - 1)) >> np.uint64(11)) * 2.0**-53
        return np.minimum(np.log1p(-draws) / np.log1p(-self.dropout), ENDLESS).astype(np.int64)

    def _merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece and score of each candidate merge; an impossible one never happens."""
        key = left << 32 | np.maximum(right, 0)
        slot = (key.view(np.uint64) * np.uint64(SPREAD) >> np.uint64(43)).view(np.int64)
        piece = np.where(self.slot_keys[slot] == key, self.slot_pieces[slot], -1)
        more = np.flatnonzero((piece < 0) & (self.slot_keys[slot] >= 0))
        step = 0
        while len(more):
            step += 1
            other = self.slot_keys[slot[more] + step]
            piece[more] = np.where(other == key[more], self.slot_pieces[slot[more] + step], -1)
            more = more[(other >= 0) & (other != key[more])]
        piece[(left < 0) | (right < 0)] = -1
        return piece, np.where(piece >= 0, self.score[piece], NEVER)

    def _short(self, chars: np.ndarray, sizes: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many words at once: in each round, every word makes or skips its best merge.

        ``chars`` is a matrix of first pieces with a row per word, filled up with -2; so is the first
        result. ``gaps`` has the merges before each skipped one; the second result counts those after
        the last.
        """
        # Flat tables with two spare columns; a symbol stands at the place of its first character.
        n, width = chars.shape[0], chars.shape[1] + 2
        ids = np.full((n, width), -2, np.int64)
        ids[:, :-2] = chars
        column = np.broadcast_to(np.arange(width), ids.shape)
        after, before = (column + 1).ravel(), (column - 1).ravel()
        piece, score = np.full(n * width, -1), np.full(n * width, NEVER)
        can = np.flatnonzero((column < sizes[:, None] - 1).ravel())
        ids, column = ids.ravel(), column.ravel()
        piece[can], score[can] = self._merge(ids[can], ids[can + 1])
        gaps = np.column_stack([gaps, np.full(n, ENDLESS)])
        left_over, skipped = gaps[:, 0].copy(), np.zeros(n, np.int64)
        base = np.arange(n) * width
        while len(base):
            at = score.reshape(n, width)[base // width].argmax(axis=1)
            best = score[base + at] > NEVER
            base, at = base[best], at[best]
            row = base // width
            skip = left_over[row] == 0
            score[(base + at)[skip]] = NEVER
            skipped[row[skip]] += 1
            left_over[row[skip]] = gaps[row[skip], skipped[row[skip]]]
            left_over[row[~skip]] -= 1
            # Join the symbol at each chosen place with the one after it.
            line, at = base[~skip], at[~skip]
            gone = after[line + at]
            follow = after[line + gone]
            ids[line + at], ids[line + gone] = piece[line + at], -2
            after[line + at], score[line + gone] = follow, NEVER
            inside = follow < width
            before[(line + follow)[inside]] = at[inside]
            # Look at its new neighbours on both sides.
            left = before[line + at]
            has = left >= 0
            a, b = np.concatenate([at, left[has]]), np.concatenate([follow, at[has]])
            line = np.concatenate([line, line[has]])
            piece[line + a], score[line + a] = self._merge(ids[line + a], ids[line + np.minimum(b, width - 1)])
        return ids.reshape(n, width), ENDLESS - left_over

    def _long(self, ids: list[int], name: np.ndarray | None = None) -> tuple[list[int], int]:
        """Merge one long word with an agenda of candidates, best score first, then leftmost.

        Returns the pieces and the number of merges. Without a name, no merge is skipped.
        """
        n = len(ids)
        after, before, end = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
        agenda: list[tuple[float, int, int, int, int]] = []

        def offer(lefts: list[int]) -> None:
            pairs = [(i, after[i]) for i in lefts if i >= 0 and after[i] < n]
            if pairs:
                a, b = (np.array(x) for x in zip(*pairs, strict=True))
                found = self._merge(np.array([ids[i] for i in a]), np.array([ids[j] for j in b]))
                for i, j, piece, score in zip(a.tolist(), b.tolist(), *(x.tolist() for x in found), strict=True):
                    if score > NEVER:
                        heapq.heappush(agenda, (-score, i, end[i], end[j], piece))

        offer(list(range(n)))
        made = skipped = 0
        gap = ENDLESS if name is None else int(self._gaps(name, 0)[0])
        while agenda:
            _, i, middle, stop, piece = heapq.heappop(agenda)
            j = after[i]
            if ids[i] == -2 or end[i] != middle or j >= n or end[j] != stop:
                continue  # one of the two symbols has changed since
            if not gap:
                skipped += 1
                gap = int(self._gaps(name, skipped)[0])
                continue
            gap, made = gap - 1, made + 1
            ids[i], ids[j], end[i], after[i] = piece, -2, stop, after[j]
            if after[i] < n:
                before[after[i]] = i
            offer([before[i], i])
        return [x for x in ids if x != -2], made

    def _spell(self, word: str, ids: Iterable[int]) -> bytes:
        """The ids of a word, with byte pieces for characters outside the vocabulary (-1)."""
        out, at = [], 0
        for i in ids:
            if i >= 0:
                out.append(i)
                at += len(self.text[i])
            else:
                out.extend(self.bytes[list(word[at].encode())])
                at += 1
        return np.array(out, "<i4").tobytes()

    def _first(self, words: list[str]) -> np.ndarray:
        """The pieces of the single characters of all words, -1 for those outside the vocabulary."""
        return self.first[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)].astype(np.int64)

    def _learn(self, words: list[str], gaps: np.ndarray) -> np.ndarray:
        """Cut each word with the merges skipped that its row of ``gaps`` tells; returns the new numbers."""
        sizes = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(sizes) - sizes
        chars = np.append(self._first(words), -2)
        cuts, merges = [b""] * len(words), np.zeros(len(words), np.int64)
        order = np.argsort(sizes, kind="stable")
        short = order[: np.searchsorted(sizes[order], LONG_WORD, side="right")]
        for some in np.array_split(short, max(1, len(short) // 2048)):
            if len(some):
                columns = np.arange(sizes[some].max())
                at = np.where(columns < sizes[some][:, None], starts[some][:, None] + columns, len(chars) - 1)
                ids, merges[some] = self._short(chars[at], sizes[some], gaps[some])
                packed = ids[ids != -2].astype("<i4").tobytes()
                ends = 4 * np.cumsum((ids != -2).sum(axis=1))
                for k, a, b in zip(some.tolist(), [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                    cuts[k] = packed[a:b]
                for k in some[(ids == -1).any(axis=1)].tolist():
                    cuts[k] = self._spell(words[k], np.frombuffer(cuts[k], "<i4").tolist())
        for k in order[len(short) :].tolist():
            ids, merges[k] = self._long(chars[starts[k] : starts[k] + sizes[k]].tolist())
            cuts[k] = self._spell(words[k], ids)
        numbers = np.arange(len(self.cuts), len(self.cuts) + len(words))
        self.cuts += cuts
        self.merges = np.concatenate([self.merges, merges])
        return numbers

    def encode(self, texts: list[str], keys: np.ndarray) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; ``keys`` are unsigned 64-bit integers."""
        if len(self.cuts) > KEPT_WORDS:
            self._forget()
        # As the library does, a blank is put before the text.
        rows = [WORD.findall(f" {text}") if text else [] for text in texts]
        words = list(chain.from_iterable(rows))
        new = list(set(words) - self.plain.keys())
        self.plain.update(zip(new, self._learn(new, np.zeros((len(new), 0), np.int64)).tolist(), strict=True))
        way = np.fromiter(map(self.plain.__getitem__, words), np.int64, len(words))

        # Each word of each text has a name of its own, from which its skipped merges follow.
        sizes = np.array([len(row) for row in rows], np.int64)
        ends = np.cumsum(sizes)
        place = np.arange(len(words)) - np.repeat(ends - sizes, sizes)
        seeded = mix(keys ^ mix(np.array([self.seed & (1 << 64) - 1], np.uint64) + np.uint64(SPREAD)))
        names = mix(np.repeat(seeded, sizes) + place.astype(np.uint64))
        gaps = self._gaps(names, 0)
        changed = np.flatnonzero(gaps < self.merges[way])
        is_long = np.array([len(words[i]) > LONG_WORD for i in changed.tolist()], bool)
        long, changed = changed[is_long], changed[~is_long]
        gaps = gaps[changed][:, None]
        while len(changed):
            steps, first, which = np.unique(way[changed] * LONG_WORD + gaps[:, -1], return_index=True, return_inverse=True)
            found = np.array([self.after.get(step, -1) for step in steps.tolist()], np.int64)
            fresh = found < 0
            found[fresh] = self._learn([words[i] for i in changed[first[fresh]].tolist()], gaps[first[fresh]])
            self.after.update(zip(steps[fresh].tolist(), found[fresh].tolist(), strict=True))
            way[changed] = found[which]
            following = self._gaps(names[changed], gaps.shape[1])
            more = following < self.merges[way[changed]]
            changed, gaps = changed[more], np.column_stack([gaps, following])[more]
        cuts = list(map(self.cuts.__getitem__, way.tolist()))
        for i in long.tolist():
            cuts[i] = self._spell(words[i], self._long(self._first([words[i]]).tolist(), names[i : i + 1])[0])
        return [b"".join(cuts[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]

    def decode(self, ids: bytes) -> str:
        """The text that the ids were made from."""
        content = self.content
        return b"".join([content[i] for i in np.frombuffer(ids, "<i4").tolist()])[1:].decode()


def encode_pieces(
    docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", seed: int = 1, dropout: float = 0.1, variants: int = 2
) -> DataFrame:
    """``docs`` with ``variant`` and ``pieces``, the ids of the text's pieces (four bytes each).

    The variant, a number below ``variants``, deals the documents out by their keys. It does not limit in
    how many ways a word is cut.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(vocabulary, seed, dropout)
        for piece in pieces(batches, text):
            keys = piece.column(key).cast(pa.int64()).fill_null(0).to_numpy().view(np.uint64)
            variant = (mix(keys + np.uint64(seed)) % np.uint64(variants)).astype(np.int32)
            ids = encoder.encode([t or "" for t in piece.column(text).to_pylist()], keys)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(variant), pa.array(ids, pa.binary())], [*piece.schema.names, "variant", "pieces"]
            )

    extra = [StructField("variant", IntegerType()), StructField("pieces", BinaryType())]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *extra]))


def decode_pieces(encoded: DataFrame, vocabulary: str, into: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ``pieces`` in column ``into``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(vocabulary, 0, 0.0)
        for piece in pieces(batches, "pieces"):
            texts = pa.array([encoder.decode(x) for x in piece.column("pieces").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*piece.columns, texts], [*piece.schema.names, into])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField(into, StringType())]))
