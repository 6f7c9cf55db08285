"""Spelling variants and collocations against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starkpi.llm import collocations, spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("rows", [2048, 5])
def test_variants_equal_all_pairs(spark, monkeypatch, rows):
    monkeypatch.setattr(spelling, "GROUP_ROWS", rows)
    rng = random.Random(2)
    draw = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(5, 9)))
    count = Counter({draw(): rng.choice([1, 5, 6, 30, 31, 200, 1200]) for _ in range(250)})
    frame = spark.createDataFrame([(w,) for w, n in count.items() for _ in range(n)] + [(None,)], "word string")
    kept = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in kept if _one_edit(w, v)] for w in kept}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        form[word] = best if best and kept[best] >= 5 * kept[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    found = {tuple(r) for r in spelling.group_variants(frame).collect()}
    assert found == {(w, form[w], root(w), kept[w], len(near[w]), kept.get(form[w])) for w in kept}


def test_text_words(spark):
    docs = spark.createDataFrame([(1, "Don't stop Éclair-ÉCLAIR ßx1abc"), (2, None), (3, "")], "doc_id long, text string")
    found = [tuple(r) for r in spelling.text_words(docs, letters=3).collect()]
    assert found == [(1, "don"), (1, "stop"), (1, "Éclair"), (1, "Éclair"), (1, "abc")]


def _phrases(texts):
    """Counts of one to three words per language, as plain text."""
    counts = {}
    for text, lang in texts:
        count = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                count.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts


def _collocations(texts, top):
    rows = set()
    for lang, f in _phrases(texts).items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= 10}
        held = [(q, n) for p, n in frequent.items() if len(p) == 3 for q in (p[:2], p[1:])]
        best = []
        for p, a in frequent.items():
            if any(q == p and 100 * n >= 50 * a for q, n in held):
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            rows.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return rows


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_equal_plain_counts(spark, top):
    rng = random.Random(4)
    words = ["New", "York", "city", "é", "É", "of", "the", "a b", "run"]
    text = lambda: "".join(rng.choices(words, range(9, 0, -1))[0] + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(60))
    texts = [(text(), rng.choice(["en", "de", None])) for _ in range(80)] + [(None, "en"), ("", "fr"), (" . ", None)]
    texts += [("rare words here stay together " * 12, "en")]
    docs = spark.createDataFrame(texts, "text string, lang string").repartition(7)
    found = {tuple(r) for r in collocations.find_collocations(docs, top=top).collect()}
    assert found == _collocations(texts, top)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations.find_collocations(docs).collect() == []
    assert spelling.group_variants(spelling.text_words(docs)).collect() == []
