"""Groups of words that differ in one letter, each led to its commonest form.

Words become vectors of letter counts.  One inserted, deleted or replaced
letter moves such a vector by at most two steps, so the words near a given one
lie in a small box around it.  K-d trees over the vectors, one set per word
length, find them: a branch is left as soon as its box is further away than
that.  What remains is compared letter by letter.

The tops of the trees are built from a sample of the vocabulary and cut it into
cells of bounded size, which tasks search apart.  A word is stored in one cell
and looked up in every cell within reach, so the sample affects how even the
cells are, but not what is found.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlebridge.llm.common import saved, text_slices

#: A-Z, a-z and the Latin-1 letters belong to words (with the two signs among them); A-Z count as a-z.
_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 192 for b in range(256)])
_TO_WORDS = bytes((b + 32 if b <= 90 else b) if _LETTER[b] else 32 for b in range(256))
#: The dimension of each letter: a-z have their own, the others share six.
_DIMENSION = np.array([b - 97 if 97 <= b <= 122 else 26 + b % 6 for b in range(256)])
DIMENSIONS = 32
#: Words per cell that the sample aims at, words in a tree's leaf, and words in the sample.
CELL, LEAF, SAMPLE = 1 << 15, 128, 1 << 17
#: Distinct words that a task collects before it hands them on.
HELD = 500_000


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` (A-Z in lower case, as Latin-1 bytes) and its number of occurrences ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

        for batch in text_slices(batches):
            # Other characters become "?", which separates words as they do.
            texts = " ".join(filter(None, batch.column("text").to_pylist()))
            found.update(texts.encode("latin-1", "replace").translate(_TO_WORDS).split())
            if len(found) > HELD:
                yield rows()
                found.clear()
        yield rows()

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word binary, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def letter_matrix(words: list[bytes]) -> np.ndarray:
    """Words of one length as rows of bytes."""
    return np.frombuffer(b"".join(words), "u1").reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each dimension's letters occur in each row, up to 127 times."""
    flat = _DIMENSION[letters] + DIMENSIONS * np.arange(len(letters))[:, None]
    counts = np.bincount(flat.ravel(), minlength=DIMENSIONS * len(letters)).reshape(-1, DIMENSIONS)
    return np.minimum(counts, 127).astype("i1")


def _marks(counts: np.ndarray) -> np.ndarray:
    """Two bits per dimension, for a count of one and of two or more: close vectors differ in few bits."""
    one = (counts >= 1) @ (np.uint64(1) << np.arange(0, 64, 2, dtype="u8"))
    return one | (counts >= 2) @ (np.uint64(2) << np.arange(0, 64, 2, dtype="u8"))


def _split(counts: np.ndarray) -> tuple[int, int] | None:
    """The dimension and the value up to which it halves the vectors best, if any splits them."""
    best, found = len(counts), None
    for d in range(counts.shape[1]):
        below = np.cumsum(np.bincount(counts[:, d]))[:-1]
        if len(below):
            k = int(np.abs(2 * below - len(counts)).argmin())
            if 0 < below[k] < len(counts) and abs(2 * below[k] - len(counts)) < best:
                best, found = abs(2 * below[k] - len(counts)), (d, k)
    return found


class Cells:
    """The top of a k-d tree: the cell of a vector, and all cells within reach of it."""

    def __init__(self, sample: np.ndarray, cells: float):
        """Split the sample until each part stands for one of ``cells`` equal shares."""
        self.splits: list[tuple[int, int, int, int]] = []
        self.cells = 0
        self.root = self._build(sample, max(1.0, len(sample) / cells))

    def _build(self, sample: np.ndarray, share: float) -> int:
        at = _split(sample) if len(sample) > share else None
        if at is None:
            self.cells += 1
            return -self.cells
        side = sample[:, at[0]] <= at[1]
        left, right = self._build(sample[side], share), self._build(sample[~side], share)
        self.splits.append((*at, left, right))
        return len(self.splits) - 1

    def reach(self, counts: np.ndarray, steps: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each cell with the rows of ``counts`` that are at most ``steps`` away from it; 0 steps give the own cell."""
        todo = [(self.root, np.arange(len(counts)), np.zeros_like(counts))]
        while todo:
            node, rows, away = todo.pop()
            if node < 0:
                yield -1 - node, rows
                continue
            d, k, left, right = self.splits[node]
            value = counts[rows, d]
            for child, gap in ((left, value - k), (right, k + 1 - value)):
                further = away.copy()
                further[:, d] = np.maximum(away[:, d], np.maximum(gap, 0))
                near = further.sum(1, dtype="i4") <= steps
                if near.any():
                    todo.append((child, rows[near], further[near]))


class WordTree:
    """A k-d tree over the letter counts of words of one length."""

    def __init__(self, letters: np.ndarray):
        self.letters = letters
        self.marks = _marks(counts := letter_counts(letters))
        self.root = self._build(counts, np.arange(len(letters)))

    def _build(self, counts: np.ndarray, rows: np.ndarray) -> tuple:
        own = counts[rows]
        at = _split(own) if len(rows) > LEAF else None
        if at is None:
            return own.min(0), own.max(0), rows, None
        side = own[:, at[0]] <= at[1]
        return own.min(0), own.max(0), None, (self._build(counts, rows[side]), self._build(counts, rows[~side]))

    def close(self, counts: np.ndarray, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of ``counts`` and words of the tree whose vectors may be at most ``steps`` apart."""
        marks = _marks(counts)
        todo = [(self.root, np.arange(len(counts)))]
        while todo:
            (low, high, rows, children), asked = todo.pop()
            own = counts[asked]
            away = np.maximum(low - own, 0) + np.maximum(own - high, 0)
            asked = asked[away.sum(1, dtype="i4") <= steps]
            if not len(asked):
                continue
            if children:
                todo += [(child, asked) for child in children]
            else:
                x, y = np.nonzero(np.bitwise_count(marks[asked][:, None] ^ self.marks[rows]) <= steps)
                yield asked[x], rows[y]


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of ``b`` are those of ``a`` with exactly one letter replaced or, if longer by one, inserted."""
    n = a.shape[1]
    if b.shape[1] == n:
        return (a != b).sum(1) == 1
    before = np.logical_and.accumulate(a == b[:, :n], axis=1).sum(1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return before + after >= n


def _near_words(words: DataFrame) -> DataFrame:
    """Per ``word`` of ``words`` (with ``n``) and cell: how many words near it the cell holds, and the best as ``lead``."""
    size = F.length("word")
    sizes = {r[0]: r[1] for r in words.groupBy(size).count().collect()}  # one per word length
    total = sum(sizes.values())
    chosen: dict[int, list[bytes]] = {}
    sampled = words.filter(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int((1 << 30) * min(1, SAMPLE / max(total, 1))))
    for r in sampled.select("word").collect():
        chosen.setdefault(len(r[0]), []).append(bytes(r[0]))
    tops = {n: Cells(letter_counts(letter_matrix(sorted(w))), sizes[n] / CELL) for n, w in chosen.items()}
    whole = Cells(np.zeros((0, DIMENSIONS), "i1"), 1)  # a length that the sample lacks has one cell
    known = words.sparkSession.sparkContext.broadcast((tops, set(sizes)))  # bounded by SAMPLE

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word to the cell that stores it (role 0) and to those where words near it may be (role 1)."""
        tops, lengths = known.value
        for batch in batches:
            sizes = pc.binary_length(batch.column("word")).to_numpy(zero_copy_only=False)
            for n in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == n))
                counts = letter_counts(letter_matrix(part.column("word").to_pylist()))
                for length, steps, role in ((n, 0, 0), (n, 2, 1), (n + 1, 1, 1)):
                    if length not in lengths:
                        continue
                    for cell, rows in tops.get(length, whole).reach(counts, steps):
                        some = part.take(pa.array(rows))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), v), t) for v, t in ((length, pa.int32()), (cell, pa.int32()), (role, pa.int8()))]
                            + [some.column("word"), some.column("n")], ["length", "cell", "role", "word", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each cell holds near the words that ask there; the rows of a cell stand in a row, the stored ones first."""
        where, stored, tree, held = None, [], None, None
        for batch in batches:
            columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "cell", "role")]
            lengths = pc.binary_length(batch.column("word")).to_numpy(zero_copy_only=False)
            keys = np.stack([*columns, lengths], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
                if b == a:
                    continue
                length, cell, role, size = keys[a].tolist()
                part = batch.slice(a, b - a)
                if where != (length, cell):
                    where, stored, tree = (length, cell), [], None
                if role == 0:
                    stored.append(part)
                    continue
                if not stored:
                    continue
                if tree is None:
                    held = pa.Table.from_batches(stored).combine_chunks()
                    tree = WordTree(letter_matrix(held.column("word").to_pylist()))
                yield from _found(tree, held, part, size)

    dealt = words.mapInArrow(deal, "length int, cell int, role byte, word binary, n long")
    dealt = dealt.repartition("length", "cell").sortWithinPartitions("length", "cell", "role", F.length("word"))
    return dealt.mapInArrow(search, "word binary, n_near long, lead struct<n: long, word: binary>")


def _found(tree: WordTree, held: pa.Table, asking: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The near words of ``asking`` (words of one size) and, where those are longer, the other way round."""
    letters = letter_matrix(asking.column("word").to_pylist())
    longer = tree.letters.shape[1] > size
    pairs = [np.zeros((2, 0), "i8")]
    for x, y in tree.close(letter_counts(letters), 1 if longer else 2):
        for i in range(0, len(x), 1 << 18):
            a, b = x[i : i + (1 << 18)], y[i : i + (1 << 18)]
            near = one_edit(letters[a], tree.letters[b])
            pairs.append(np.stack([a[near], b[near]]))
    x, y = np.concatenate(pairs, axis=1)
    for own, other, mine, theirs in [(asking, held, x, y), (held, asking, y, x)][: 1 + longer]:
        if not len(mine):
            continue
        words, n = other.column("word").to_pylist(), other.column("n").to_numpy()
        rank = np.empty(len(words), "i8")
        rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        # The commonest near word of each, and the first in the alphabet of those.
        order = np.lexsort((rank[theirs], -n[theirs], mine))
        mine, theirs = mine[order], theirs[order]
        first = np.flatnonzero(np.append(True, mine[1:] != mine[:-1]))
        lead = pa.StructArray.from_arrays(
            [pa.array(n[theirs[first]], pa.int64()), pa.array([words[i] for i in theirs[first].tolist()], pa.binary())], ["n", "word"])
        word = own.column("word")
        word = word.combine_chunks() if isinstance(word, pa.ChunkedArray) else word
        yield pa.RecordBatch.from_arrays(
            [word.take(pa.array(mine[first])).cast(pa.binary()), pa.array(np.diff(np.append(first, len(mine))), pa.int64()), lead],
            ["word", "n_near", "lead"])


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that begins at it, from ``word`` and ``form``.

    Every pass doubles how far each word has followed its chain.
    """
    now = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = now.join(ahead, "root", "left")
        now = saved(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if now.filter("moved").isEmpty():
            return now.select("word", "root")
        now = now.select("word", "root")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Every word of the corpus with its near words and the form that it is probably a slip of.

    Words are runs of Latin-1 letters, A-Z in lower case, of at least
    ``min_length`` letters that occur ``min_count`` times or more.  Two are near
    if one inserted, deleted or replaced letter leads from one to the other.

    Returns ``word``; ``n``, its occurrences; ``n_near``, its near words;
    ``form``, the commonest of them (of equals the first in code-point order)
    if it occurs at least ``ratio`` times as often (more than once as often),
    else null; ``form_n``, its occurrences; and ``root``, the last in the chain
    of forms, or the word itself.  Null and empty texts have no words.
    """
    words = saved(count_words(docs, text_col).filter((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    near = _near_words(words).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("lead.n")).alias("less"), F.col("lead.word").alias("word"))).alias("lead"))
    found = words.join(near, "word", "left").withColumn("form_n", -F.col("lead.less"))
    follows = (F.col("form_n") >= ratio * F.col("n")) & (F.col("form_n") > F.col("n"))
    found = saved(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(follows, F.col("lead.word")).alias("form"),
        F.when(follows, F.col("form_n")).alias("form_n"),
    ), "near")
    found = found.join(_last_forms(found.filter("form is not null")), "word", "left")
    text = lambda c: F.decode(F.col(c), "ISO-8859-1").alias(c)
    return found.select(text("word"), text("form"), F.decode(F.coalesce("root", "word"), "ISO-8859-1").alias("root"), "n", "n_near", "form_n")
