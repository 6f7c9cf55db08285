"""The exact set join against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starkpi.llm import set_join


def _texts() -> list[str | None]:
    """Made-up texts: random words, chains and stars of edited copies, shared passages and odd rows."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    base = [[word() for _ in range(rng.choice([5, 12, 40, 90, 300]))] for _ in range(30)]
    texts = [" ".join(words) for words in base]
    for words in base[:12]:
        now = list(words)
        for step in range(12):
            source = now if step % 2 else list(words)
            source[rng.randrange(len(source))] = word()
            now = source
            texts.append(" ".join(source))
    passage = [word() for _ in range(60)]
    texts += [" ".join([word(), word(), *passage, word()]) for _ in range(30)]
    return texts + [texts[0], texts[0].upper(), None, "", " \n\t", "one", "One", "one two", "go on " * 500]


_FOLD = {code: code + 32 for code in range(65, 91)}  # only A to Z, so that É stays apart from é


def _expected(texts: list[str | None], percent: int) -> dict[int, tuple[int, int, int]]:
    sets = []
    for text in texts:
        words = (text or "").translate(_FOLD).split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group, links = list(range(len(sets))), [0] * len(sets)
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: group.index(g) for g in group}
    return {i: (len(sets[i]), first[group[i]], links[i]) for i in range(len(sets))}


@pytest.mark.parametrize(("percent", "rows"), [(90, 8192), (90, 7), (60, 8192)])
def test_all_links_are_found(spark, monkeypatch, percent, rows):
    monkeypatch.setattr(set_join, "LIST_ROWS", rows)
    monkeypatch.setattr(set_join, "FAMILY_ROWS", rows)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    found = set_join.join_similar(docs, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == _expected(texts, percent)


def test_repeated_and_missing_keys(spark):
    rows = [(7, "a b c d"), (7, "a b c d"), (7, "x y z"), (None, "A b c d"), (None, "q r s"), (3, "x y z"), (9, None)]
    found = set_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(7, 2, 7, 2), (7, 2, 7, 2), (7, 1, 3, 1), (None, 2, 7, 2), (None, 1, None, 0), (3, 1, 3, 1), (9, 0, 9, 0)], key=str
    )


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert set_join.join_similar(docs).collect() == []


def test_close_pairs_connect_what_all_pairs_connect():
    """Random outlines around a few centres: the pairs found join the same rows as all close pairs."""
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2, (6, 512), dtype=np.uint8)
    bits = centres[rng.integers(0, 6, 300)] ^ (rng.random((300, 512)) < 0.015)
    outlines = np.packbits(bits.astype(np.uint8), axis=1).view(np.uint64)
    lists, sizes = np.repeat(np.arange(3), 100), np.full(300, 100)

    def groups(pairs):
        label = np.arange(300)
        for a, b in pairs:
            label[label == label[b]] = label[a]
        return {frozenset(np.flatnonzero(label == g)) for g in label}

    apart = np.bitwise_count(outlines[:, None] ^ outlines[None]).sum(axis=2)
    close = (apart <= set_join._apart(sizes, sizes, 90)) & (lists[:, None] == lists[None])
    src, dst = set_join.close_pairs(lists, sizes, outlines, 90)
    assert groups(zip(src, dst)) == groups(np.argwhere(close))
    assert len(src) < 300
