"""Phrase mining against plain counting, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from givingpanels.llm import collocations


def plainly(rows: list[tuple[str | None, str | None]], least: int, most: int) -> set[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(zip(*[words[i:] for i in range(k)]))
    best = set()
    for lang, c in counts.items():
        phrases = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, b in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * b >= 80 * c[p[i:j]]}
        ranked = sorted((-min(2000000 * a // (c[p[:k]] + c[p[k:]]) for k in range(1, len(p))), -a, " ".join(p))
                        for p, a in phrases.items() if p not in covered)
        best |= {(lang, rank, p, -a, total[lang], -score) for rank, (score, a, p) in enumerate(ranked[:most], 1)}
    return best


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    words = ["New", "york", "de", "de", "la", "élan", "\x00", "a b", "x" * 300, "city"]
    texts = ["".join(w + rng.choice([" ", " ", " ", "\t ", ", ", "\n"]) for w in rng.choice(words, int(n))) for n in rng.integers(0, 90, 120)]
    rows = [(t, ["en", "fr", None, "a b"][i % 4]) for i, t in enumerate(texts)]
    return rows + [rows[1]] * 3 + [(None, "en"), ("", None), ("de la", "rare"), ("New york de. " * 200_000 + "new " * 9000, "en")]


def test_same_phrases_as_plain_counting(spark, rows):
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, n int").repartition(3)
    found = collocations.collocations(docs, least=8, most=25)
    got = [(r.lang, r["rank"], r.phrase, r.a, r.n, r.score) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == plainly(rows, 8, 25)


def test_several_tries_count_like_one(spark, rows):
    texts = spark.createDataFrame(rows, "text string, lang string").select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")).withColumn("lang_key", F.xxhash64("lang"))
    phrases = collocations.candidates(texts, 8)
    one, many = (Counter(map(tuple, collocations.count_phrases(texts, phrases, n).collect())) for n in (1_000_000, 40))
    assert one == many and len(one) > 40


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_trie_knows_its_rows_only():
    rng = np.random.default_rng(1)
    rows = np.unique(rng.integers(0, 60, (4000, 4)), axis=0)
    trie = collocations.Trie()
    states = trie.add(rows)
    assert len(set(states.tolist())) == len(rows)

    def walk(row):
        state = 0
        for digit in row:
            after = trie.base[state] + digit
            state = after if trie.check[after] == state else collocations.DEAD
        return state
    assert [walk(r) for r in rows] == states.tolist()
    known = {tuple(r) for r in rows.tolist()}
    assert all(walk(r) == collocations.DEAD for r in rng.integers(0, 60, (500, 4)).tolist() if tuple(r) not in known)
