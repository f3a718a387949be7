"""Spelling variants against a comparison of all pairs. The words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from msgflow.llm.spelling import near_words, spelling_variants, word_counts

SCHEMA = "doc_id long, text string, word string, n string"


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :]


def variants(texts, min_letters, min_count, times):
    counts: Counter = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(c.lower() if c < "\x80" else c for c in run)] += 1
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= times * words[w]:
            form[w] = best
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n, len(near[w]), words[form[w]] if w in form else None


@pytest.fixture(scope="module")
def texts():
    r = random.Random(1)
    letters = "abiqyé"  # most of these share a symbol
    words = ["".join(r.choices(letters, k=r.randint(3, 6))) for _ in range(150)]
    text = " ".join(r.choices(words, weights=[1 / (k + 1) for k in range(150)], k=6000))
    chain = " ".join(["motherx"] * 2 + ["mother"] * 10 + ["Mothe"] * 50 + ["mothÉ"] * 3 + ["mothé"] * 2)
    long = "z" * 30_000
    return [text, chain, None, "", " \n1234", f"{long} {long} {long}x {long}", "×÷Āb" * 3]


@pytest.mark.parametrize("symbols", [1, 3, 8])
def test_equals_all_pairs(spark, texts, symbols):
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    got = [tuple(r) for r in spelling_variants(docs, min_letters=3, min_count=2, times=5, symbols=symbols).collect()]
    want = list(variants(texts, 3, 2, 5))
    key = lambda row: tuple(map(str, row))
    assert sorted(got, key=key) == sorted(want, key=key)
    assert {w: (f, r) for w, f, r, *_ in got}["motherx"] == ("mother", "mothe")


def test_pairs_come_both_ways_round(spark):
    words = spark.createDataFrame([("ab", 1), ("ac", 2), ("abc", 3), ("b", 4), ("xyz", 5)], "word string, n long")
    pairs = {(r.word, r.near_word) for r in near_words(words).collect()}
    assert pairs == {(a, b) for a in ("ab", "ac", "abc", "b") for b in ("ab", "ac", "abc", "b") if one_edit(a, b)}


def test_no_words(spark):
    for rows in ([], [(1, None, None, None), (2, "12 34", None, None)]):
        docs = spark.createDataFrame(rows, SCHEMA)
        assert word_counts(docs).collect() == []
        assert spelling_variants(docs).collect() == []
