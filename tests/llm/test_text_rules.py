"""Compression rules against plain counts, and on texts that are plainly good or bad."""

import base64
import random
import re
from collections import Counter

import zstandard
from corpus import SCHEMA, documents, words

from candlebridge.llm.text_rules import judge_texts


def plain(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(repeated), len(found) < 50 or 100 * len(repeated) > 50 * len(found),
    )


def test_measures_equal_plain_counts(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["a", "A", "ß", "日本", "#x", "<b>"], k=rng.randint(1, 90))) for _ in range(60)]
    texts += ["x\ny\nx\n \n \nX", "a b c\x0ba b c", "one two\x1fthree\xa0four", "a\r\nb\na\nb", "$" * 500, "é\n" * 70]
    docs = documents(spark).select("doc_id", "text").union(
        spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    found = judge_texts(docs).collect()
    rows = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found]
    assert sorted(map(str, rows)) == sorted(str((r.doc_id, *plain(r.text))) for r in docs.collect())
    raw = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    for r in found:
        packed = len(zstandard.ZstdCompressor(level=3).compress(raw[r.doc_id]))
        assert r.ratio == (len(raw[r.doc_id]) / packed if raw[r.doc_id] else None)


def test_prose_stays_and_repetitive_or_random_text_goes(spark):
    rng = random.Random(4)
    # Made-up prose: words drawn as unevenly as in real text.
    lexicon = sorted({w for w in words(rng, 4000, "etaoinshrdlu").split()})
    weights = [1 / (i + 3) for i in range(len(lexicon))]

    def prose(n):
        return " ".join(rng.choices(lexicon, weights, k=n))

    noise = base64.b64encode(rng.randbytes(3000)).decode()
    noise = " ".join(noise[i : i + 40] for i in range(0, len(noise), 40))
    item = [f"Item {i} costs {i} coins today." for i in range(900)]
    texts = {
        "short prose": (prose(60), True), "prose": (prose(800), True), "long prose": (prose(20_000), True),
        "random characters": (noise, False), "filler": (" ".join(item), False),
        "prose with a filler part": (prose(3000) + " ".join(item[:500]), False),
    }
    docs = spark.createDataFrame([(k, t) for k, (t, _) in texts.items()], "doc_id string, text string")
    assert {r.doc_id: r.kept for r in judge_texts(docs).collect()} == {k: good for k, (_, good) in texts.items()}


def test_an_empty_table_gives_no_rows(spark):
    assert judge_texts(spark.createDataFrame([], SCHEMA)).count() == 0
