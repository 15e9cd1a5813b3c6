"""Spelling variants against a comparison of all words, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from givingpanels.llm.spelling import near_words, spelling_forms


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_same_neighbours_forms_and_roots_as_comparing_all(spark):
    draw = random.Random(4)
    words = {"".join(draw.choices("abé", k=draw.randint(3, 7))) for _ in range(500)} | {"colour", "color", "aaaaa", "aaaaaa", "中中中中", "中中中"}
    counts = {w: int(3 * 6 ** draw.uniform(0, 3)) for w in sorted(words)}
    # A chain: each word is five times as frequent as the one before.
    counts |= {"zzzzzzz": 5, "zzzzzzy": 25, "zzzzzyy": 125, "zzzzyyy": 625}
    rows = [(w, "own") for w, n in counts.items() for _ in range(n)] + [(None, "own"), ("", "own"), ("ab\0abab", "own")] * 7
    got = {r.word: r for r in spelling_forms(spark.createDataFrame(rows, "word string, root string"), least_length=4).collect()}
    kept = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 4}
    assert set(got) == {*kept, "ab\0abab"}
    forms = {}
    for w in kept:
        near = [x for x in kept if one_apart(w, x)]
        best = min(near, key=lambda x: (-kept[x], x), default=None)
        forms[w] = best if best and kept[best] >= 5 * kept[w] else None
        assert (got[w].n, got[w].n_near, got[w].form, got[w].form_n) == (kept[w], len(near), forms[w], kept.get(forms[w]))
    for w in kept:
        root = w
        while forms[root]:
            root = forms[root]
        assert got[w].root == root
    assert got["zzzzzzz"].root == "zzzzyyy"


def test_each_pair_comes_once_each_way(spark):
    words = spark.createDataFrame([("aaab", 1), ("aab", 2), ("aaaa", 3), (None, 4)], "word string, n long")
    pairs = Counter((r.word, r.near) for r in near_words(words).collect())
    assert pairs == Counter([("aaab", "aab"), ("aab", "aaab"), ("aaab", "aaaa"), ("aaaa", "aaab")])


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string")).count() == 0
