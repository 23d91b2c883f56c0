"""Language identification by averaged subword embeddings.

Every character n-gram of 2 to 4 bytes hashes to an embedding; a text is the
mean of its n-grams' embeddings, and a linear softmax over that mean gives the
languages.  Both are trained by stochastic gradient descent in numpy.  As mean
and linear layer commute, prediction adds up one row of class scores per
n-gram, which numpy does for many whole texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlebridge.llm.common import text_slices
from candlebridge.llm.grams import PAD, gram_hashes, padded_bytes

BUCKETS, SIZES = 1 << 15, (2, 3, 4)
#: Languages do not differ in ASCII digits and signs: they count as spaces.
LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], "u1")


def _grams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    data, bounds = padded_bytes(pc.utf8_lower(texts))
    return gram_hashes(LETTERS[data], SIZES, BUCKETS), bounds


@dataclass
class LanguageModel:
    """Class scores per n-gram, a temperature, and the confidence below which a text is rejected."""

    languages: list[str]
    table: np.ndarray  # buckets x (languages + 1); the last column counts n-grams
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def confidences(self, texts: pa.Array) -> np.ndarray:
        """Probabilities of the languages, one row per text."""
        hashes, bounds = _grams(texts)
        # Windows that begin in the last three spaces would reach into the next text.
        spans = np.stack([bounds[:-1], bounds[1:] - PAD + 1], 1).ravel()
        total = sum(np.add.reduceat(self.table[h], spans, axis=0)[::2] for h in hashes)
        scores = (total[:, :-1] / np.maximum(total[:, -1:], 1) + self.bias) / self.temperature
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)


def _gram_shares(texts: list[str], at_once: int = 256) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """The distinct n-grams of all texts in a row, their shares of their text, and where each text's begin (plus the end).

    They stand in two arrays, as thousands of small ones would leave the process
    with memory that it can't give back.
    """
    room = len(SIZES) * (pc.sum(pc.binary_length(pc.utf8_lower(pa.array(texts, pa.string())))).as_py() or 0)
    buckets, shares, cuts = np.empty(room, "u2"), np.empty(room, "f4"), [0]
    for k in range(0, len(texts), at_once):
        hashes, bounds = _grams(pa.array(texts[k : k + at_once], pa.string()))
        for a, b in zip(bounds, bounds[1:] - PAD + 1):
            bucket, count = np.unique(np.concatenate([h[a:b] for h in hashes]), return_counts=True)
            count = count[bucket > 0]
            end = cuts[-1] + len(count)
            buckets[cuts[-1] : end], shares[cuts[-1] : end] = bucket[bucket > 0], count / max(count.sum(), 1)
            cuts.append(end)
    return buckets, shares, cuts


def fit_languages(
    texts: list[str], names: list[str], dimensions: int = 16, epochs: int = 5, rate: float = 2.0, seed: int = 5
) -> LanguageModel:
    """Train on four fifths of the passages and calibrate on the rest.

    Calibration picks the temperature that makes the probabilities most likely,
    and rejects below the confidence that all but one in a thousand rightly
    named passages reach; never at half or above.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(names))
    label = np.array([languages.index(n) for n in names])
    # Passages of all lengths, so that short texts are known too.
    texts = [t[: int(rng.integers(20, 40 + len(t)))] for t in texts]
    bucket, share, cuts = _gram_shares(texts)
    embedding = rng.uniform(-1 / dimensions, 1 / dimensions, (BUCKETS, dimensions)).astype("f4")
    weight, bias = np.zeros((dimensions, len(languages)), "f4"), np.zeros(len(languages), "f4")
    held = rng.random(len(texts)) < 0.2 if len(texts) >= 50 else np.zeros(len(texts), bool)
    steps, step = epochs * int((~held).sum()), 0
    for _ in range(epochs):
        for i in rng.permutation(np.flatnonzero(~held)):
            own, weights = bucket[cuts[i] : cuts[i + 1]], share[cuts[i] : cuts[i + 1]]
            mean = weights @ embedding[own]
            p = np.exp((z := mean @ weight + bias) - z.max())
            slope = p / p.sum()
            slope[label[i]] -= 1
            slope *= rate * (1 - step / steps)
            embedding[own] -= np.outer(weights, weight @ slope)
            weight -= np.outer(mean, slope)
            bias -= 0.1 * slope
            step += 1
    table = np.concatenate([embedding @ weight, np.ones((BUCKETS, 1), "f4")], 1)
    table[0] = 0  # white space alone
    model = LanguageModel(languages, table.astype("f4"), bias)
    if held.any():
        test, truth = pa.array([t for t, h in zip(texts, held) if h]), label[held]
        row = np.arange(len(truth))

        def likelihood(temperature: float) -> float:
            model.temperature = temperature
            return float(np.log(model.confidences(test)[row, truth] + 1e-9).mean())

        model.temperature = max(np.geomspace(0.05, 5, 25), key=likelihood)
        found = model.confidences(test)
        right = found.argmax(1) == truth
        if right.any():
            model.least = min(0.5, float(np.quantile(found.max(1)[right], 0.001)))
    return model


def train_languages(
    docs: DataFrame, per_language: int = 1500, passage: int = 2000, seed: int = 5,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> LanguageModel:
    """Learn from about ``per_language`` rows of each language, drawn by a hash of their ids.

    Each gives one passage of up to ``passage`` characters at a random place.
    Rows without a text or a language are left out.  If none is left, the model
    knows no language and accepts no text.
    """
    known = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).filter("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 1), "f4"), np.zeros(0, "f4"))
    chance = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) / float(1 << 30)
    shares = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, per_language / n))])
    start = 1 + F.floor(F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.greatest(F.length("text") - passage, F.lit(1)))).cast("int")
    rows = (
        known.filter(chance <= shares[F.col("lang")])
        .select("lang", F.substring("text", start, F.lit(passage)).alias("text"))
        .limit(2 * per_language * len(counts)).collect()
    )
    rows.sort()
    return fit_languages([r["text"] for r in rows], [r["lang"] for r in rows])


def _accepted(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best language of each text, its probability (0 without a letter), and whether to accept it."""
    if not model.languages:
        return np.full(len(texts), "und", dtype=object), np.zeros(len(texts)), np.zeros(len(texts), bool)
    found = model.confidences(texts)
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    score = np.where(lettered, found.max(1), 0.0).astype("f8")
    names = np.where(lettered, np.array(model.languages, dtype=object)[found.argmax(1)], "und")
    return names, score, lettered & (score >= model.least)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each whole text.

    Returns the id column, ``lang_pred`` (``und`` for a null text or one without
    a letter), ``score`` (the probability, 0 for ``und``) and ``accepted``,
    false for ``und`` and below the model's least confidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1 << 20):
            names, score, accepted = _accepted(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names, pa.string()), pa.array(score), pa.array(accepted)],
                [id_col, "lang_pred", "score", "accepted"],
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(
        run, f"`{id_col}` {source.schema['id'].dataType.simpleString()}, lang_pred string, score double, accepted boolean"
    )


def in_known_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose language the model accepts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        found = [_accepted(shared.value, part.column("text"))[2] for part in text_slices([batch], 1 << 20)]
        return pd.Series(np.concatenate([np.zeros(0, bool), *found]))

    return docs.filter(known(text_col))
