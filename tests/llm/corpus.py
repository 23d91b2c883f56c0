"""Small made-up corpora for the tests of the text operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, digest string, row string"


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, n: int = 120, seed: int = 1):
    """Copies, near copies, odd texts and nulls, with columns that operators use names of."""
    rng = random.Random(seed)
    texts = [words(rng, rng.randint(1, 200)) for _ in range(n)]
    for i in range(0, n // 3):
        base = rng.choice(texts).split(" ")
        for _ in range(rng.choice([0, 1, 3, 30])):
            base[rng.randrange(len(base))] = "edited"
        texts.append(" ".join(base))
    shared = words(rng, 60)
    texts += [f"{shared} {words(rng, k)}" for k in (3, 5, 12, 15, 40)]
    texts += [None, "", " \t\n", "Å É ß", "One two THREE", "one two three", words(rng, 20_000), words(rng, 20_000)]
    rows = [(i, t, "xy"[i % 2], ["s1", "s2", "s3", None][i % 7 % 4], "x", "y") for i, t in enumerate(texts)]
    rows += [rows[0], (None, "no id", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
