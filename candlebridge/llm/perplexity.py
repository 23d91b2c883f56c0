"""Cross-entropy difference between a target and a background language model.

Both are word bigram models with one vocabulary: the words that the corpus uses
often enough.  The background model counts every document, the target model
those marked as wanted.  A document scores by how much better the target model
predicts each of its tokens; low values mean text like the target's.  A
document's own counts are taken out of both models first, or target documents
would recognise themselves.

Every n-gram has a count of its own, under a 64-bit hash, so the models grow
with the corpus.  The texts are cut into slices.  Each slice sends its distinct
n-grams, counted, to the parts of the hash range; a part adds up what all slices
sent and answers each with the totals of its n-grams.  A slice sends an n-gram
once however often it occurs, and the number of parts follows that of the words,
so neither common n-grams nor a large corpus make a part large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlebridge.llm.common import saved, text_slices
from candlebridge.llm.shingles import mixed, word_hashes

#: Bytes of text in a slice, and words of the corpus for each part of the hash range.
SLICE, PART = 8 << 20, 1 << 21
_STEP = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "slice long, part int, keys binary, counts binary"
_TOTALS = "slice long, part int, totals binary, frequent long"


def _packed(values: np.ndarray) -> bytes:
    """Compress an array of ``u8``; bytes of one rank lie together, as the high ones are mostly zero."""
    planes = np.ascontiguousarray(values, "<u8").view("u1").reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, "u1").reshape(8, -1).T).view("<u8").ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data), dtype="u8")


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per slice: ids and lengths of its texts, its distinct words, their counts, and the texts as places among them."""
    number = TaskContext.get().partitionId() << 32
    for batch in text_slices(batches, SLICE):
        hashes, first = word_hashes(batch.column("text"))
        words, codes = np.unique(hashes, return_inverse=True)
        lengths = np.diff(first)
        whole = pa.array([0, len(batch)], pa.int32())
        lists = [pa.ListArray.from_arrays(whole, values) for values in (batch.column("id"), pa.array(lengths, pa.int64()))]
        binary = [_packed_keys(words), _packed(np.bincount(codes, minlength=len(words))), _packed(codes)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), *lists, *(pa.array([b], pa.binary()) for b in binary)],
            ["slice", "ids", "lengths", "words", "counts", "codes"],
        )
        number += 1


def _by_part(number: int, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.Table:
    """The sorted ``keys`` of a slice and their rows of ``counts``, cut at the bounds of the parts."""
    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    cuts = [*np.flatnonzero(np.diff(part, prepend=np.uint64(parts))).tolist(), len(keys)]
    spans = list(zip(cuts, cuts[1:]))
    return pa.table({
        "slice": pa.array([number] * len(spans), pa.int64()),
        "part": pa.array([int(part[a]) for a, _ in spans], pa.int32()),
        "keys": pa.array([_packed_keys(keys[a:b]) for a, b in spans], pa.binary()),
        "counts": pa.array([_packed(counts[:, a:b].ravel()) for a, b in spans], pa.binary()),
    })


def _totals(counted: DataFrame, tables: int, seen: int = 1) -> DataFrame:
    """Answer each slice with the totals of its keys, in their order.

    ``frequent`` is the number of different keys counted at least ``seen``
    times; a part gives it once.
    """

    def add(rows: pa.Table) -> pa.Table:
        keys = [_unpacked_keys(k) for k in rows["keys"].to_pylist()]
        counts = np.concatenate([_unpacked(c).reshape(tables, -1) for c in rows["counts"].to_pylist()], axis=1)
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.stack([np.bincount(place, c, len(distinct)) for c in counts]).astype("u8")
        ends = np.cumsum([len(k) for k in keys])[:-1]
        answers = [_packed(sums[:, p].ravel()) for p in np.split(place, ends)]
        frequent = [int((sums[0] >= seen).sum())] + [0] * (len(keys) - 1)
        return pa.table({
            "slice": rows["slice"], "part": rows["part"], "totals": pa.array(answers, pa.binary()), "frequent": pa.array(frequent, pa.int64())
        })

    return counted.groupBy("part").applyInArrow(add, _TOTALS)


def _answer(answers: pa.Table, kind: str, tables: int) -> np.ndarray:
    """The totals of a slice's keys from all parts."""
    rows = sorted((r["part"], r["totals"]) for r in answers.select(["kind", "part", "totals"]).to_pylist() if r["kind"] == kind)
    return np.concatenate([np.zeros((tables, 0), "u8"), *(_unpacked(t).reshape(tables, -1) for _, t in rows)], axis=1)


def _ngrams(row: dict, answers: pa.Table, seen: int) -> tuple[np.ndarray, ...]:
    """A slice's n-grams: their sorted keys, and for each token the text, whether that is wanted, and the places of word, word before and pair.

    Key 0, at place 0, stands for all words outside the vocabulary and for the
    beginning of a text.
    """
    lengths = np.array(row["lengths"], "i8")
    known = _answer(answers, "words", 1)[0] >= seen
    words = np.where(known, _unpacked_keys(row["words"]), np.uint64(0))[_unpacked(row["codes"]).astype("i8")]
    begins = (np.cumsum(lengths) - lengths)[lengths > 0]
    before = np.append(np.uint64(0), words[:-1])[: len(words)]
    before[begins] = 0
    pairs = mixed(before * _STEP + words + np.uint64(1))
    keys, place = np.unique(np.concatenate([np.zeros(1, "u8"), words, pairs]), return_inverse=True)
    word, pair = place[1 : len(words) + 1], place[len(words) + 1 :]
    context = np.append(0, word[:-1])[: len(words)]
    context[begins] = 0
    wanted = np.zeros(len(lengths), bool)
    for places in answers["places"].to_pylist():
        wanted[places or []] = True
    text = np.repeat(np.arange(len(lengths)), lengths)
    return keys, lengths, text, wanted[text], word, context, pair


def _own(values: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How often each value occurs in its own text."""
    _, place, counts = np.unique(texts << 32 | values, return_inverse=True, return_counts=True)
    return counts[place]


def _per_slice(slices: DataFrame, answers: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    return slices.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(run, schema)


def cross_entropy_difference(
    docs: DataFrame, wanted: DataFrame, seen: int = 20, trust: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Per-token loss of each whole text under both models, and their difference.

    ``wanted`` lists the ids of target documents.  Words counted fewer than
    ``seen`` times are unknown ones for both models; ``trust`` weighs bigrams
    against single words.  Returns the id column, ``n_tokens``,
    ``target_loss``, ``background_loss`` (natural logarithms) and ``score``,
    their difference; texts without words score 0.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    slices = saved(texts.mapInArrow(
        _sliced, f"slice long, ids array<{id_type}>, lengths array<long>, words binary, counts binary, codes binary"
    ), "slices")
    texts_of = slices.select("slice", F.posexplode(F.arrays_zip("ids", "lengths")).alias("place", "of")).select("slice", "place", "of.*")
    sizes = [F.coalesce(F.sum("lengths"), F.lit(0)), F.count_if(F.col("lengths") > 0)]
    size = texts_of.agg(*sizes).first()  # words, and texts with any
    parts = 1 + size[0] // PART

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _by_part(row["slice"], _unpacked_keys(row["words"]), _unpacked(row["counts"])[None], parts).to_batches()

    used = saved(_totals(slices.select("slice", "words", "counts").mapInArrow(words, _COUNTS), 1, seen), "words")
    vocabulary = (used.agg(F.sum("frequent")).first()[0] or 0) + 1

    # The list of wanted ids grows with the corpus, so it is never broadcast.
    ids = wanted.select(F.col(id_col).alias("ids")).distinct().hint("merge")
    marked = saved(texts_of.join(ids, "ids", "left_semi").select("slice", "place", "lengths"), "marked")
    target_size = marked.agg(*sizes).first()
    places = marked.groupBy("slice").agg(F.collect_list("place").alias("places"))
    known = used.select("slice", F.lit("words").alias("kind"), "part", "totals").unionByName(places, allowMissingColumns=True)
    coded = slices.select("slice", "lengths", "words", "codes")

    def count(rows: pa.Table, answers: pa.Table) -> pa.Table:
        row = rows.to_pylist()[0]
        keys, _, _, target, word, _, pair = _ngrams(row, answers, seen)
        counts = [np.bincount(np.concatenate(p), minlength=len(keys)) for p in ((word, pair), (word[target], pair[target]))]
        return _by_part(row["slice"], keys, np.stack(counts), parts)

    totals = saved(_totals(_per_slice(coded, known, count, _COUNTS), 2), "ngrams")
    answered = known.unionByName(totals.select("slice", F.lit("ngrams").alias("kind"), "part", "totals"), allowMissingColumns=True)

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        _, n, text, target, word, before, pair = _ngrams(rows.drop_columns("ids").to_pylist()[0], answers, seen)
        own = [_own(values, text) for values in (word, before, pair)]
        everywhere, in_target = _answer(answers, "ngrams", 2).astype("i8")
        losses = []
        for counts, n_words, n_texts, inside in ((in_target, *target_size, target), (everywhere, *size, True)):
            alone = (counts[word] - own[0] * inside + 1) / (n_words + vocabulary - n[text] * inside)
            # Every text begins after an unknown word.
            context = counts[before] + n_texts * (before == 0) - own[1] * inside
            after = (counts[pair] - own[2] * inside) / np.maximum(context, 1)
            loss = np.bincount(text, -np.log(trust * after + (1 - trust) * alone), len(n))
            losses.append(loss / np.maximum(n, 1))
        return pa.table(
            [rows["ids"].combine_chunks().flatten(), pa.array(n), *map(pa.array, losses), pa.array(losses[0] - losses[1])],
            [id_col, "n_tokens", "target_loss", "background_loss", "score"],
        )

    return _per_slice(
        slices.select("slice", "ids", "lengths", "words", "codes"), answered, score,
        f"`{id_col}` {id_type}, n_tokens long, target_loss double, background_loss double, score double",
    )
