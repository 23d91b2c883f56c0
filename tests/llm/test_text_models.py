"""Held-out accuracy of the trained operators, and patterns against plain searches."""

import math
import random
import re
from collections import Counter

import xxhash
from corpus import SCHEMA, documents, words
from pyspark.sql import functions as F

from candlebridge.llm.fingerprints import containment, fingerprint
from candlebridge.llm.language import identify_languages, in_known_languages, train_languages
from candlebridge.llm.perplexity import cross_entropy_difference
from candlebridge.llm.personal_data import find_personal_data
from candlebridge.llm.quality import score_quality, train_quality


def two_kinds(spark, n=400):
    """Texts of two alphabets; the second kind also repeats its words."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        text = words(rng, rng.randint(5, 60), "abcdefg" if i % 2 else "stuvwxyz")
        rows.append((i, text if i % 2 else " ".join(w for w in text.split() for _ in "ab"), "xy"[i % 2], None, None, None))
    return spark.createDataFrame(rows, SCHEMA)


def test_languages_of_held_out_texts(spark):
    docs = two_kinds(spark)
    model = train_languages(docs.filter("doc_id % 3 != 0"))
    found = identify_languages(docs.filter("doc_id % 3 = 0"), model).collect()
    assert sum(r.lang_pred == "xy"[r.doc_id % 2] for r in found) > 0.97 * len(found)
    odd = {r.doc_id: r for r in identify_languages(spark.createDataFrame([(1, None), (2, ""), (3, "12 34!"), (4, "stu vwx")], "doc_id long, text string"), model).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "x"]
    mixed = documents(spark).limit(20).unionByName(spark.createDataFrame([(900, "123", None, None, None, None)], SCHEMA))
    kept = in_known_languages(mixed, model)
    assert kept.columns == mixed.columns and kept.filter("doc_id = 900").count() == 0


def test_quality_of_held_out_texts(spark):
    docs = two_kinds(spark)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = train_quality(docs, labels.filter("doc_id % 4 < 2"))
    found = score_quality(docs, model).collect()
    assert sum((r.score >= 0.7) == r.doc_id % 2 for r in found) > 0.97 * len(found)
    odd = score_quality(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)


def test_target_like_texts_score_lower(spark):
    docs = two_kinds(spark)
    scores = cross_entropy_difference(docs, docs.filter("doc_id % 4 = 1").select("doc_id"), seen=1)
    means = {r[0]: r[1] for r in scores.groupBy(F.col("doc_id") % 4).agg(F.avg("score")).collect()}
    assert means[3] < means[0] and means[3] < means[2]
    assert cross_entropy_difference(documents(spark), docs.select("doc_id")).filter("n_tokens = 0 and score != 0").count() == 0


def test_every_pair_of_words_has_its_own_count(spark):
    rng = random.Random(8)
    texts = [[f"w{rng.randrange(900)}" for _ in range(150)] for _ in range(300)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in cross_entropy_difference(docs, docs.filter("doc_id < 100"), seen=45).collect()}
    common = {w for w, n in Counter(w for t in texts for w in t).items() if n >= 45}
    coded = [[w if w in common else "" for w in t] for t in texts]

    def loss(i, model):
        others = [t for k, t in enumerate(coded) if k in model and k != i]
        words = Counter(w for t in others for w in t)
        pairs = Counter(p for t in others for p in zip(["", *t], t))
        total = 0
        for before, word in zip(["", *coded[i]], coded[i]):
            # A word that ends the text itself is not taken out of its context's count.
            context = words[before] + (len(others) if before == "" else 0) + (before == coded[i][-1])
            total -= math.log(0.5 * pairs[before, word] / max(context, 1) + 0.5 * (words[word] + 1) / (sum(words.values()) + len(common) + 1))
        return total / len(coded[i])

    for i in (0, 50, 99, 100, 299):
        assert abs(found[i].target_loss - loss(i, range(100))) < 1e-9
        assert abs(found[i].background_loss - loss(i, range(300))) < 1e-9


def test_fingerprints_estimate_containment(spark):
    rng = random.Random(6)
    long = words(rng, 4000).split()
    rows = [(" ".join(long), " ".join(long[:2000] + words(rng, 2000).split()), 0.5), (" ".join(long), " ".join(long[500:1500]), 1.0),
            (" ".join(long), words(rng, 900), 0.0), ("a b", "A B", 1.0), ("", None, 1.0), ("", " ".join(long), 0.0), (" ".join(long[:300]), " ".join(long), 1.0)]
    df = spark.createDataFrame(rows, "a string, b string, truth double")
    for r in df.select("truth", containment(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("found")).collect():
        assert abs(r.found - r.truth) < 0.12


def test_personal_data_is_found_and_learned(spark):
    # Invented addresses and numbers; the last card number has a wrong digit.
    cards = ["4539578763621486", "4485275742308327", "6011000990139424", "5555555555554444"]
    texts = [f"é please bill card number {c} today" for c in cards]
    texts += ["now bill card number 4539578763621487 please", "mail a.b@c.example.com, or 10.0.0.256 and 10.0.0.25.7 or +1 (017) 555-7713.", None, "", "7 " * 9000]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0].spans == found[0].found_text == "card:26:42"
    assert (found[4].n_card, found[4].found_text, found[4].spans) == (0, "", "card:21:37")
    assert found[5].found_text == "email:5:22,ip:42:51,phone:57:74"
    assert [found[i].spans for i in (6, 7, 8)] == ["", "", ""]


def test_trusted_contexts_admit_other_shapes(spark):
    # Invented phone numbers; the last three lack the country code.
    texts = [f"please call me at +1 (017) 555-77{n} today" for n in range(10, 30)]
    texts += ["call me at 017 555 7731 today", "a@b.example.com call me at 0175557732", "me at 017-555-7733, or not"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert [found[i] for i in (20, 21, 22)] == ["phone:11:23", "email:0:15,phone:27:37", "phone:6:18"]


def test_models_without_anything_to_learn_from(spark):
    docs = documents(spark).limit(5)
    none = docs.filter("doc_id < 0")
    found = identify_languages(docs, train_languages(none)).collect()
    assert len(found) == 5 and all((r.lang_pred, r.score, r.accepted) == ("und", 0.0, False) for r in found)
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    for known in (labels.limit(0), labels.limit(1)):
        assert all(0 <= r.score <= 1 for r in score_quality(docs, train_quality(docs, known)).collect())
    assert score_quality(none, train_quality(none, labels)).count() == 0


def test_addresses_in_and_after_long_runs(spark):
    # Made-up addresses: a run without one, one at the end of a run, and one that begins where another ends.
    texts = ["a" * 1_000_000, "b" * 300_000 + "@c.de", "x@y.zz_d@e.ff @ g@h", "1" * 500_000 + " 1.2.3.4.5.6.7.8 10.20.30.400"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.found_text for r in find_personal_data(rows).collect()}
    assert found == {0: "", 1: "email:0:300005", 2: "email:0:6,email:6:13", 3: "ip:500001:500008,ip:500009:500016"}


def test_fingerprints_hold_every_low_hash(spark):
    def signed(data, seed):
        n = xxhash.xxh64_intdigest(data, seed)
        return n - (n >> 63 << 64)

    def plain(text):
        found = [signed(w.encode(), 42) for w in re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))]
        kept = set()
        for i in range(max(len(found) - 4, min(len(found), 1))):
            code = 42
            for h in found[i : i + 5]:
                code = signed(h.to_bytes(8, "little", signed=True), code % 2**64)
            kept |= {code} if code < -(2**62) else set()
        return sorted(kept)

    # A text of fewer than five words is hashed as an array, which has no codes of its own here.
    docs = documents(spark).filter("text is null or size(split(trim(text), ' ')) > 5").select("text", fingerprint(F.col("text")).alias("print"))
    rows = docs.collect()
    assert len(rows) > 100 and all(r.print == plain(r.text) for r in rows)


def plain_spans(text):
    """Identifiers by ordinary searches and checks."""

    def luhn(digits):
        return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda v, d: 12 <= len(d) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
    ]
    spans = [
        (m.start(), rank, m.end(), kind) for rank, (kind, pattern, valid) in enumerate(kinds)
        for m in re.finditer(pattern, text) if valid(m[0], re.sub("[^0-9]", "", m[0]))
    ]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))


def test_patterns_equal_plain_searches(spark):
    # Random characters that the patterns are made of.
    rng = random.Random(12)
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 300))) for letters in ("a1.@", "12 -", "+12 ()-.", "é1.\n", "a.@+_ 12-") for _ in range(80)]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sum(r.found_text != "" for r in found) > 100
    for r in found:
        assert r.found_text == plain_spans(texts[r.doc_id]), texts[r.doc_id]


def test_long_words_are_whole_contexts(spark):
    # Made-up numbers after words of 200 characters, which differ in their first one.
    one, other = "x" + "a" * 199, "y" + "a" * 199
    texts = [f"{one} is +1 (017) 555-77{n} now" for n in range(10, 20)] + [f"{one} is 0175557732", f"{other} is 0175557733", "1," * 30_000 + " 2"]
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert (found[10], found[11], found[12]) == ("phone:204:214", "", "")
