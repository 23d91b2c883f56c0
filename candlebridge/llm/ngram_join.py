"""Exact Jaccard join of documents on their word shingles.

Shingles have one global order: those that a count sketch of the whole corpus
finds frequent come last, and hashes decide the rest.  Two sets that are
similar enough share one of their first few shingles in this order (the
prefix), while passages that many documents quote bring nothing together.

Documents that share a prefix shingle are compared in tries of ordered sets:
sets with equal beginnings share the overlap counted so far, and a branch is
left as soon as the lengths that remain cannot reach the threshold.  All
branches are walked together, one range of depths at a time.

1. Each document is compared with the first of those that share a prefix
   shingle with it.  This joins large groups of near copies with few comparisons.
2. Where documents that share a prefix shingle are still in different groups,
   every pair from different groups is compared, in blocks of bounded size.

Sets whose sizes alone rule out a link are not brought together, and each task
gets a document's text once.

Documents with equal sets count as one node throughout, named by a 64-bit
digest of the set.  Shingles are compared by 56-bit hashes.  The prefix is as
long as it takes to overlook a similar pair with a probability below ``MISS``,
which is less than that of a hash collision.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlebridge.llm.common import saved, text_slices
from candlebridge.llm.components import connected_components
from candlebridge.llm.shingles import shingle_hashes

#: Buckets of the count sketch, and the parts it is added up in.
SKETCH, PARTS = 1 << 20, 64
#: Bytes of text that are cut into shingles at once.  The numbers made on the way take about 50 times as much.
SLICE = 1 << 20
#: Documents on each side of a comparison, and the shingles that one trie holds.
#: Long documents fill several tries, one after the other.
BLOCK, TRIE = 256, 1 << 19
#: Depth of the first level of a trie; each further one doubles the depth.
FIRST_LEVEL = 64
#: Rows of the table of bits that tells which keys are wanted.
MARKS = 1 << 18
MISS = 1e-15


def shingle_levels(docs: DataFrame, words: int) -> np.ndarray:
    """0 for the sketch buckets of ordinary shingles, else a logarithm of their frequency."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH, "i8")
        for batch in text_slices(batches, SLICE):
            hashes = np.concatenate([np.zeros(0, "u8"), *shingle_hashes(batch.column("text"), words)])
            total += np.bincount((hashes >> np.uint64(44)).astype("i8"), minlength=SKETCH)
        parts = total.astype("u4").reshape(PARTS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH // PARTS, "i8")
        for batch in batches:
            for counts in batch.column("counts").to_pylist():
                total += np.frombuffer(counts, "u4")
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    if not rows:
        return np.zeros(SKETCH, "u1")
    counts = np.frombuffer(b"".join(r["counts"] for r in sorted(rows)), "i8")
    # A bucket holds a fair share of all shingles; beyond what chance adds to
    # that, one of its shingles is frequent itself.
    usual = counts.mean()
    frequent = counts > usual + 6 * np.sqrt(usual) + 16
    return np.where(frequent, np.floor(4 * np.log2(counts + 1)), 0).astype("u1")


def ordered_sets(texts: pa.Array, levels: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as numbers that sort in the global order."""
    for hashes in shingle_hashes(texts, words):
        level = levels[(hashes >> np.uint64(44)).astype("i8")].astype("u8")
        # The level takes the place of the lowest bits, which no comparison needs.
        yield np.unique(level << np.uint64(56) | hashes >> np.uint64(8))


def prefix_length(ordered: np.ndarray, percent: int) -> int:
    """How many of its first shingles a set shares at least one of with every similar set.

    A similar set lacks at most ``missing`` of them, so one more is always
    enough.  Ordinary shingles stand in the random order of their hashes; if
    there are many of them, all of the first few are missing with a
    probability that soon falls below ``MISS``.
    """
    n = len(ordered)
    missing = n - -(-percent * n // 100)
    ordinary = int(np.searchsorted(ordered, np.uint64(1 << 56)))
    if 0 < missing < ordinary:
        few = int(np.ceil(np.log(MISS) / np.log(missing / ordinary)))
        if few <= min(ordinary, missing):
            return few
    return min(n, missing + 1)


def _node(ordered: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(ordered.tobytes(), digest_size=8).digest(), "little", signed=True)


class SetTrie:
    """A trie of ordered sets, walked level by level.

    Each level covers a range of depths.  Sets with the same beginning up to its
    end are one branch there, whose overlap with a probe is counted once.
    """

    def __init__(self, sets: list[np.ndarray]):
        # Big-endian bytes sort like the sequences of numbers.
        self.order = sorted(range(len(sets)), key=[s.astype(">u8").tobytes() for s in sets].__getitem__)
        self.sizes = np.array([len(sets[i]) for i in self.order])
        self.values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        cuts = np.cumsum([0, *map(len, sets)])
        paths = [codes[cuts[i] : cuts[i + 1]] for i in self.order]
        shared = [0]  # how long the common beginning with the set before is
        for x, y in zip(paths, paths[1:]):
            n = min(len(x), len(y))
            differ = np.flatnonzero(x[:n] != y[:n])
            shared.append(int(differ[0]) if len(differ) else n)
        #: The end of each level, every set's branch there, and the branches' steps.
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        begin, end = 0, FIRST_LEVEL
        while begin < self.sizes.max():
            # Sets that ended above have no steps here, and no branch.
            first = (np.array(shared) < end) & (self.sizes > begin)
            steps = np.full((int(first.sum()), min(end, int(self.sizes.max())) - begin), len(self.values), "i4")
            for row, k in zip(steps, np.flatnonzero(first).tolist()):
                part = paths[k][begin:end]
                row[: len(part)] = part
            self.levels.append((end, np.cumsum(first) - 1, steps))
            begin, end = end, 2 * end

    def similar(self, probe: np.ndarray, percent: int, skip=lambda member: False) -> Iterator[int]:
        """The members whose overlap with ``probe`` reaches the threshold; ``skip`` leaves some out."""
        need = -(-percent * (len(probe) + self.sizes) // (100 + percent))
        alive = np.flatnonzero(np.minimum(len(probe), self.sizes) >= need)
        at = np.searchsorted(self.values, probe)
        at = at[self.values[np.minimum(at, len(self.values) - 1)] == probe]
        inside = np.zeros(len(self.values) + 1, "?")  # the last one is for steps past a set's end
        inside[at] = True
        found = np.zeros(len(self.sizes), "i8")
        for end, branches, steps in self.levels:
            if not len(alive):
                return
            walked, places = np.unique(branches[alive], return_inverse=True)
            found[alive] += np.count_nonzero(inside[steps[walked]], axis=1)[places]
            # Sets whose remaining length cannot reach the threshold are left.
            alive = alive[found[alive] + np.maximum(self.sizes[alive] - end, 0) >= need[alive]]
            ended = self.sizes[alive] <= end
            for k in alive[ended].tolist():
                if not skip(self.order[k]):
                    yield self.order[k]
            alive = np.array([k for k in alive[~ended].tolist() if not skip(self.order[k])], "i8")


def task_links(rows: list[tuple], percent: int) -> list[tuple[int, int]]:
    """Links between nodes of side 0 and of side 1, as many as it takes to hold their groups together.

    ``rows`` has (task, node, root, side, set) for each node of one task; side 2 is both.
    """
    probes, inside, links = [r for r in rows if r[3] != 1], [r for r in rows if r[3]], []
    if not probes:
        return links
    group = {r[2]: r[2] for r in rows}

    def root(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    ends = np.cumsum([len(r[4]) for r in inside])
    begin = 0
    while begin < len(inside):
        held = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, held + TRIE, "right")))
        members = inside[begin:end]
        trie = SetTrie([r[4] for r in members])
        for _, node, own, _, ordered in probes:
            # What earlier links already hold together needs no comparison.
            for m in trie.similar(ordered, percent, lambda m: root(members[m][2]) == root(own)):
                links.append((node, members[m][1]))
                group[root(members[m][2])] = root(own)
        begin = end
    return links


def matching(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``wanted`` on ``key``, a column of 64-bit hashes.

    A broadcast table of bits, at most ``MARKS`` rows, first drops most rows whose
    key is not wanted, so that they are not shuffled.
    """
    place, bit = F.expr(f"(`{key}` >> 6) & {MARKS - 1}"), F.expr(f"shiftleft(1L, cast(`{key}` & 63 as int))")
    marks = wanted.select(place.alias("place"), bit.alias("bit")).groupBy("place").agg(F.bit_or("bit").alias("bits"))
    likely = rows.withColumn("place", place).join(F.broadcast(marks), "place").filter(F.col("bits").bitwiseAND(bit) != 0)
    return likely.drop("place", "bits").join(wanted, key)


def with_similar_sizes(meetings: DataFrame, percent: int) -> DataFrame:
    """The ``meetings`` of sets that meet another one there whose size allows a link.

    Sizes are compared by classes: those of similar sets are equal or neighbours.
    """
    width = math.log(100 / percent) + 1e-9  # rounding must not part two sizes at the limit
    sized = meetings.withColumn("size", F.floor(F.log("n_shingles") / width))
    near = (
        sized.groupBy("shingle", "size").agg(F.count("*").alias("n"))
        .select("shingle", "n", F.explode(F.array(*[F.col("size") + k for k in (-1, 0, 1)])).alias("size"))
        .groupBy("shingle", "size").agg(F.sum("n").alias("n")).filter("n > 1")
    )
    return sized.join(near, ["shingle", "size"], "left_semi").drop("size")


def _compare(tasks: DataFrame, texts: DataFrame, levels: Broadcast, words: int, percent: int) -> DataFrame:
    """Links between the nodes of each task.

    ``tasks`` has ``task``, ``node``, ``root`` (its group so far) and ``side``:
    nodes of side 0 are compared with those of side 1, and side 2 is both.
    ``texts`` has a text for each node, which takes less room on the way than
    its set.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        """The (task, node, root, side, set) of each task, which stand in a row."""
        rows: list[tuple] = []
        for batch in text_slices(batches, SLICE):
            columns = [batch.column(c).to_pylist() for c in ("task", "node", "root", "side")]
            for row in zip(*columns, ordered_sets(batch.column("text"), levels.value, words)):
                if rows and row[0] != rows[0][0]:
                    yield rows
                    rows = []
                rows.append(row)
        if rows:
            yield rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in members(batches):
            links = task_links(rows, percent)
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in links], pa.int64()), pa.array([y for _, y in links], pa.int64())], ["a", "b"])

    return (
        matching(texts, saved(tasks, "tasks"), "node").repartition("task").sortWithinPartitions("task")
        .select("task", "node", "root", "side", "text").mapInArrow(run, "a long, b long")
    )


def ngram_components(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents that links of at least ``percent`` Jaccard similarity hold together.

    A document's set holds its distinct runs of ``words`` words, A-Z in lower
    case; a shorter text is one run, and one without words has no links.
    Returns one row per input row: the id column, ``n_shingles`` and
    ``component_id``, the smallest id of the group.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("row_key", F.xxhash64("id", "text"))
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(texts, words))  # SKETCH bytes

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE):
            sizes, names, prefixes = [], [], []
            for ordered in ordered_sets(batch.column("text"), levels.value, words):
                n = len(ordered)
                sizes.append(n)
                names.append(_node(ordered) if n else None)
                prefixes.append(ordered[: prefix_length(ordered, percent)].view("i8"))
            cuts = np.cumsum([0, *map(len, prefixes)]).astype("i4")
            values = np.concatenate(prefixes) if prefixes else np.zeros(0, "i8")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row_key"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(values))],
                ["id", "row_key", "n_shingles", "node", "prefix"],
            )

    id_type = texts.schema["id"].dataType.simpleString()
    known = saved(texts.select("id", "text", "row_key").mapInArrow(
        nodes, f"id {id_type}, row_key long, n_shingles long, node long, prefix array<long>"), "shingles")
    postings = known.filter("node is not null").select("node", "n_shingles", F.explode("prefix").alias("shingle"))

    # Shingles that different sets have in their prefixes, and the first such set.
    met = (
        postings.groupBy("shingle")
        .agg(F.min("node").alias("first"), F.max("node").alias("last"), F.min_by("n_shingles", "node").alias("first_size"))
        .filter("first < last").drop("last")
    )
    meetings = saved(postings.join(met, "shingle").distinct(), "meetings")
    meetings = saved(with_similar_sizes(meetings, percent), "meetings")

    # One text for each set that met another.
    chosen = known.join(meetings.select("node").distinct(), "node").groupBy("node").agg(F.min("row_key").alias("row_key"))
    chosen = saved(chosen.select("row_key").distinct(), "chosen")

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE):
            names = [_node(s) for s in ordered_sets(batch.column("text"), levels.value, words)]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), batch.column("text")], ["node", "text"])

    met_texts = saved(
        matching(texts.select("row_key", "text"), chosen, "row_key")
        .dropDuplicates(["row_key"]).select("text").mapInArrow(named, "node long, text string"), "texts",
    )

    # 1. Everything against the first set it met, in chunks of BLOCK.
    alike = F.least("n_shingles", "first_size") * 100 >= F.greatest("n_shingles", "first_size") * percent
    pairs = meetings.filter(alike).select("node", "first").distinct().filter("node != first")
    chunks = pairs.groupBy("first").agg(F.ceil(F.count("*") / BLOCK).alias("chunks"))
    pairs = pairs.join(chunks, "first").withColumn("task", F.xxhash64("first", F.pmod(F.xxhash64("node"), "chunks")))
    tasks = pairs.select("task", "node", F.col("node").alias("root"), F.lit(1).alias("side")).unionByName(
        pairs.select("task", F.col("first").alias("node"), F.col("first").alias("root"), F.lit(0).alias("side")).distinct()
    )
    links = saved(_compare(tasks, met_texts, levels, words, percent), "links")
    roots = saved(connected_components(links), "roots")

    # 2. Where different groups still meet at a shingle, everything outside the
    # largest of them is compared with everything there.
    grouped = meetings.join(roots, "node", "left").select("shingle", "node", F.coalesce("root", "node").alias("root"))
    open_shingles = (
        grouped.groupBy("shingle", "root").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who"))
        .groupBy("shingle")
        .agg(F.sum("n").alias("members"), F.max("n").alias("most"), F.max_by("root", "n").alias("largest"),
             F.bit_xor("who").alias("who"))
        .filter("members > most")
        # Shingles at which the same documents meet are settled together.
        .groupBy("members", "who").agg(F.min(F.struct("shingle", "largest", "most")).alias("s")).select("members", "s.*")
        .select("shingle", "largest", F.ceil(F.col("members") / BLOCK).alias("blocks"),
                F.ceil((F.col("members") - F.col("most")) / BLOCK).alias("probes"))
    )
    chance = F.xxhash64("node")
    placed = grouped.join(open_shingles, "shingle").withColumns(
        {"own_block": F.pmod(chance, "blocks"), "own_probe": F.pmod(chance, "probes"), "probing": F.col("root") != F.col("largest")}
    )

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    # A document that is on both sides of a task goes there once.
    inside = placed.withColumns({"block": F.col("own_block"), "probe": each("probes")}).withColumn(
        "side", F.when(F.col("probing") & (F.col("probe") == F.col("own_probe")), 2).otherwise(1)
    )
    probes = placed.filter("probing").withColumns({"block": each("blocks"), "probe": F.col("own_probe"), "side": F.lit(0)})
    tasks = inside.unionByName(probes.filter("block != own_block")).select(
        F.xxhash64("shingle", "block", "probe").alias("task"), "node", "root", "side"
    )
    # The groups so far take the place of the links that made them.
    links = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(
        _compare(tasks, met_texts, levels, words, percent)
    )
    roots = saved(connected_components(links), "roots")

    grouped = known.select("id", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.filter("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return grouped.join(smallest, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
