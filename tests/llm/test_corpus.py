"""Fingerprints, quality model, duplicates, repeats, pieces and packing against brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from starkpi.llm import fingerprint, near_duplicates, packing, piece_encoding, quality_model, queries, repeats
from starkpi.llm.suffix_arrays import common_prefixes, suffix_array

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def _texts() -> list[str | None]:
    """Made-up texts: random words, noisy copies, exact copies, shared passages and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    base = [" ".join(word() for _ in range(rng.randint(3, 150))) for _ in range(25)]
    noisy = [" ".join(w if rng.random() > 0.03 else word() for w in rng.choice(base[:3]).split()) for _ in range(40)]
    passage = " ".join(word() for _ in range(40))
    shared = [f"{word()} {passage} {word()}" for _ in range(20)]
    return base + noisy + shared + [base[0], base[0], None, "", " \n", "a", "ab " * 300, "A b C", "a B c"]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string")


def test_compared_fingerprints(spark, texts):
    pairs = list(zip(range(len(texts)), texts, texts[1:] + texts[:1], strict=True))
    docs = spark.createDataFrame(pairs, "doc_id long, text string, other string")
    rows = {r.doc_id: r for r in fingerprint.compare_texts(docs, "text", ["other"]).collect()}
    assert len(rows) == len(texts)
    single = {r.doc_id: r.fingerprint for r in fingerprint.fingerprints(docs).collect()}
    for i, one, other in pairs:
        assert rows[i].text_fingerprint == single[i]
        assert rows[i].other_fingerprint == single[(i + 1) % len(texts)]
        assert 0 <= rows[i].near_other <= 1
        if (one or "") == (other or ""):
            assert rows[i].near_other == 1
    assert single[0] == single[85] == single[86]


def test_near_duplicates(docs, texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: group.index(g) for g in group}
    rows = near_duplicates.find_near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(sets[i]), first[group[i]]) for i in range(len(sets))
    }


@pytest.mark.parametrize("crowded", [2, 2000])
def test_repeats(docs, texts, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    seen: set[bytes] = set()
    rows = {r.doc_id: r for r in repeats.cut_repeats(docs).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = [True] * 100
            seen.add(data[p : p + 100])
        assert rows[i].rest == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert rows[i].n_removed == sum(gone)


def test_suffix_arrays():
    rng = np.random.default_rng(0)
    for _ in range(200):
        data = rng.integers(0, rng.integers(1, 5) + 1, rng.integers(1, 60)).astype(np.uint8)
        raw = data.tobytes()
        order = suffix_array(data, 100)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        shared = common_prefixes(data, order, 100)
        for a, b in zip(order[:-1], order[1:], strict=True):
            assert shared[b] == len(os.path.commonprefix([raw[a:], raw[b:]]))


def test_quality_model_on_held_out_labels(spark, sf_dir):
    labels = {r.doc_id: r.quality for r in queries.read_table(spark, sf_dir, "labels").collect()}
    rows = [r for r in queries.quality_scores(spark, sf_dir).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 50 and np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.95


def test_quality_statistics_of_odd_texts():
    found = quality_model.statistics(pa.array([None, "", "a", " ", "x " * 10]))
    assert np.isfinite(found).all() and not found[0].any()


@needs_tokenizers
def test_packing(spark, docs, texts):
    from tokenizers import Tokenizer

    # Blanks in a row and a special token take other paths through the encoder.
    odd = ["a  b\n \n c  d　e", "x<|endoftext|> y", "tail \n"]
    more = spark.createDataFrame([(1000 + i, t, "x") for i, t in enumerate(odd)], docs.schema)
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    pieces = packing.pack(docs.unionByName(more), *queries.byte_vocabulary(), length=64).collect()
    joined: dict[int, list[int]] = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(joined.setdefault(r.doc_id, []))
        joined[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for i, text in [*enumerate(texts), *enumerate(odd, 1000)]:
        assert joined[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    ends = sorted((r.sequence_id, r.offset, r.length) for r in pieces)
    places = [s * 64 + o for s, o, _ in ends]
    assert places == np.cumsum([0, *(n for *_, n in ends[:-1])]).tolist() and all(o + n <= 64 for _, o, n in ends)


@needs_tokenizers
def test_pieces(texts):
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    whole = [*(t or "" for t in texts), "日本 ▁ x", "  two  blanks ", "long" * 100]
    keys = np.arange(len(whole), dtype=np.uint64)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = piece_encoding.PieceEncoder(path, 1, 0.0)
    for text, ids in zip(whole, plain.encode(whole, keys), strict=True):
        assert plain.decode(ids) == text
        if "▁" not in text:
            assert np.frombuffer(ids, "<i4").tolist() == library.encode(text)
    runs = [piece_encoding.PieceEncoder(path, seed, 0.2).encode(whole, keys) for seed in (1, 1, 2)]
    assert runs[0] == runs[1] != runs[2]
    assert [plain.decode(ids) for ids in runs[2]] == whole


@needs_tokenizers
def test_frequent_words_are_cut_in_many_ways(spark):
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    docs = spark.range(3000).selectExpr("id AS doc_id", "'information' AS text")
    got = [r.pieces for r in piece_encoding.encode_pieces(docs, path).collect()]
    assert len(set(got)) > 20
    # The plain form stays as often as with the dropout of the library.
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = piece_encoding.PieceEncoder(path, 1, 0.0)
    form = np.array(library.encode("information"), "<i4").tobytes()
    draws = [library.encode("information", enable_sampling=True, alpha=0.1, nbest_size=-1) for _ in range(3000)]
    assert abs(got.count(form) - draws.count(library.encode("information"))) < 0.05 * 3000
    # Places within one text differ as well, also those of long words.
    encoder = piece_encoding.PieceEncoder(path, 1, 0.1)
    for word in ("information", "information" * 5):
        text = f"{word} " * 300
        ids = encoder.encode([text], np.zeros(1, np.uint64))[0]
        assert encoder.decode(ids) == text and len(ids) > len(plain.encode([text], np.zeros(1, np.uint64))[0])
    # Words merged together and one by one skip the same merges.
    names, first = np.arange(300, dtype=np.uint64), encoder._first([" information"])
    gaps = np.column_stack([encoder._gaps(names, skipped) for skipped in range(20)])
    together, _ = encoder._short(np.tile(first, (300, 1)), np.full(300, len(first)), gaps)
    assert [row[row != -2].tolist() for row in together] == [encoder._long(first.tolist(), names[i : i + 1])[0] for i in range(300)]


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert near_duplicates.find_near_duplicates(none).count() == 0
    assert repeats.cut_repeats(none).count() == 0
    assert fingerprint.compare_texts(none.withColumn("other", none.text), "text", ["other"]).count() == 0


def test_short_unrelated_texts_are_unlike():
    pairs = [("hello you", "qwerty 12"), ("abcdef", "uvwxyz"), ("the red house on the hill", "many boats left at noon")]
    codes = [fingerprint.digests(pa.array(side)) for side in zip(*pairs, strict=True)]
    assert (fingerprint.likeness(*codes) < 0.3).all() and (fingerprint.likeness(codes[0], codes[0]) == 1).all()


def test_repeats_keep_rows_without_a_key_and_clashing_columns(spark):
    passage = "A made-up passage that is longer than one hundred bytes, so that its second copy is found and removed. " * 2
    rows = [(1, passage + "x", "r"), (2, passage + "y", "s"), (None, passage, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rest string")
    left = repeats.remove_repeats(docs)
    assert left.columns == docs.columns
    got = {r.rest: (r.doc_id, r.text) for r in left.collect()}
    assert got["s"] == (2, "y") and got["t"] == (None, passage)


def test_repeats_are_cut_and_decoded_in_one_worker(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    plan = repeats.remove_repeats(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.partition("Join")[0].count("MapInArrow") == 1
