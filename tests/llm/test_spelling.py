"""Near words against a comparison of all pairs."""

import random
import re
from collections import Counter

import pytest
from corpus import SCHEMA

from candlebridge.llm import spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts):
    n = Counter(w.translate(LOWER) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}
    others = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w, found in others.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(others[w]), n[form[w]] if form[w] else None))
    return sorted(rows, key=str)


@pytest.mark.parametrize("cell", [spelling.CELL, 20])
def test_near_words_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "LEAF", 8)
    rng = random.Random(5)
    lexicon = ["".join(rng.choices("abcÉéß×", k=rng.randint(5, 9))) for _ in range(80)]
    for w in lexicon[:60]:
        for _ in range(6):
            at = rng.randrange(len(w))
            w = w[:at] + rng.choice(["", "a", "b", "ÿ", "ab"]) + w[at + rng.choice([0, 1]) :]
            lexicon.append(w)
    lexicon += ["a" * 300, "a" * 301, "a" * 150 + "b" + "a" * 149, "banana", "Banana", "banane", "ananab"]
    words = [w for w in lexicon for _ in range(rng.choice([1, 5, 6, 30, 200]))]
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    texts += [None, "", "-1-", "日本banana日本BANANA’banana\x00banana_banana", texts[0]]
    rows = [(i, t, "x", "y", "z", "w") for i, t in enumerate(texts)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == plain(texts)
    assert any(r[1] != r[2] and r[1] for r in plain(texts))  # some chains have two steps


def test_an_empty_table_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
