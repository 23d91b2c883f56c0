"""Text quality by the votes of similar labelled documents.

Documents are compared in a latent-semantic space: hashed character n-grams of
1 to 3 bytes, plus one term that counts words repeating the word before them,
projected on the main directions of a labelled sample.  The sample's vectors
are a small table that every task holds; each document is multiplied with all
of them, in blocks, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlebridge.llm.common import text_slices
from candlebridge.llm.grams import gram_hashes, padded_bytes

BUCKETS, SIZES = 1024, (1, 2, 3)
TERMS = BUCKETS * len(SIZES) + 1


def term_vectors(texts: pa.Array) -> np.ndarray:
    """One row of square-rooted term shares per text; nulls and empty texts give zeros."""
    data, bounds = padded_bytes(texts)
    n = len(texts)
    found = np.zeros((n, TERMS), "f4")
    row = np.repeat(np.arange(n) * BUCKETS, np.diff(bounds))
    for k, hashes in enumerate(gram_hashes(data, SIZES, BUCKETS)):
        found[:, k * BUCKETS : (k + 1) * BUCKETS] = np.bincount(row + hashes, minlength=n * BUCKETS).reshape(n, -1)
        found[:, k * BUCKETS] = 0  # white space alone
    # A word is compared with the one before by its first four bytes and length.
    space = data <= 32
    begins = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    word = gram_hashes(data, (4,), 1 << 20)[0][begins].astype("i8") << 32 | (ends - begins)
    again = begins[1:][word[1:] == word[:-1]]
    found[:, -1] = np.bincount(np.searchsorted(bounds, again, "right") - 1, minlength=n)[:n] * 4
    return np.sqrt(found / np.maximum(found.sum(1, keepdims=True), 1))


@dataclass
class NeighbourVotes:
    """Labelled vectors in a latent space, and how votes become probabilities."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 24
    scale: tuple[float, float] = (1.0, 0.0)

    def project(self, terms: np.ndarray) -> np.ndarray:
        latent = (terms - self.mean) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def votes(self, latent: np.ndarray, skip_self: bool = False) -> np.ndarray:
        """The similarity-weighted share of neighbours with label 1; a half without neighbours."""
        near = latent @ self.vectors.T
        if skip_self:
            np.fill_diagonal(near, -2)
        k = min(self.neighbours, near.shape[1] - skip_self)
        if k == 0:
            return np.full(len(near), 0.5)
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, top, 1), 1e-3) ** 8
        return (weight * self.labels[top]).sum(1) / weight.sum(1)

    def probability(self, votes: np.ndarray) -> np.ndarray:
        slope, offset = self.scale
        odds = np.log((votes + 0.01) / (1.01 - votes))
        return 1 / (1 + np.exp(-(slope * odds + offset)))

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.probability(self.votes(self.project(term_vectors(texts))))


def fit_votes(terms: np.ndarray, labels: np.ndarray, dimensions: int = 32) -> NeighbourVotes:
    """Fit the latent space, then scale leave-one-out votes to the labels by logistic regression."""
    mean = terms.mean(0)
    centred = terms - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    model = NeighbourVotes(mean, axes[:, ::-1][:, :dimensions].astype("f4"), np.zeros((0, dimensions), "f4"), labels.astype("f4"))
    model.vectors = model.project(terms)
    votes = model.votes(model.vectors, skip_self=True)
    odds = np.log((votes + 0.01) / (1.01 - votes))
    design, weights = np.stack([odds, np.ones_like(odds)], 1), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2)
        weights = weights + np.linalg.solve(hessian, design.T @ (labels - p) - (weights - [1.0, 0.0]))
    model.scale = (max(float(weights[0]), 0.1), float(weights[1]))
    return model


def train_quality(
    docs: DataFrame, labels: DataFrame, sample: int = 4000, seed: int = 3,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> NeighbourVotes:
    """Learn from at most ``sample`` of the rows of ``labels``, drawn by a hash of their ids.

    Rows with a null label are left out.  Without a labelled text, every text scores a half.
    """
    rated = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    share = min(1.0, sample / max(rated.count(), 1))
    drawn = (
        rated.filter(F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).limit(sample)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1 << 20):
            terms = term_vectors(batch.column("text")).astype("f2")
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([t.tobytes() for t in terms], pa.binary())], ["label", "terms"])

    # ``drawn`` has at most ``sample`` rows, and each gives a vector of fixed size.
    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(drawn), "id").select("label", "text")
        .mapInArrow(run, "label int, terms binary").toArrow()
    )
    if not len(rows):
        return NeighbourVotes(np.zeros(TERMS, "f4"), np.zeros((TERMS, 1), "f4"), np.zeros((0, 1), "f4"), np.zeros(0, "f4"))
    rows = rows.sort_by([("terms", "ascending"), ("label", "ascending")])  # whatever order the tasks end in
    terms = np.frombuffer(b"".join(rows["terms"].to_pylist()), "f2").reshape(-1, TERMS).astype("f4")
    return fit_votes(terms, np.array(rows["label"].to_pylist(), "f4"))


def score_quality(docs: DataFrame, model: NeighbourVotes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each text has label 1, from the whole text; null counts as empty.

    Returns the id column and ``score``, one row per input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1 << 20):
            # Blocks of rows keep the products with all labelled vectors small.
            for a in range(0, len(batch), 512):
                part = batch.slice(a, 512)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(shared.value.score(part.column("text")).astype("f8"))], [id_col, "score"]
                )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"`{id_col}` {source.schema['id'].dataType.simpleString()}, score double")
