"""Pack tokenized documents into fixed-length training sequences.

Every document is encoded and closed with an end id.  Only documents longer
than a sequence are cut.  Pieces then go to sequences by best fit decreasing:
from the longest on, each goes to the open sequence it fills most tightly,
found in a segment tree over the room that sequences have left.

Pieces are dealt at random to shards of a fixed text volume, each packed by
one task.  A shard fills thousands of sequences and leaves about one of them
partly empty, so packing apart costs next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlebridge.llm.common import text_slices
from candlebridge.llm.tokens import encoder

#: Characters per shard: some ten million tokens when only lengths are packed,
#: and an eighth of that when the ids come along.
LENGTHS_SHARD, IDS_SHARD = 32 << 20, 4 << 20


class OpenSequences:
    """Sequences with room left, searched by the room they have.

    A segment tree over the possible amounts of room: each node knows whether
    any sequence below it is open, so the tightest fit takes one walk up and
    down, logarithmic in the sequence length.
    """

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.stacks: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        if room:
            self.stacks[room].append(sequence)
            self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``length``, and that room."""
        node = length + self.leaves
        if not self.open[node]:
            # Up to the first node whose right neighbour has open sequences.
            while node & 1 or not self.open[node + 1]:
                if node & (node + 1) == 0:  # the right edge of the tree
                    return None
                node >>= 1
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.open[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.stacks[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the place in it for each piece; sequences count from 0."""
    tree, used = OpenSequences(capacity), 0
    sequence, offset = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        found = tree.take(n)
        if found is None:
            found = used, capacity
            used += 1
        sequence[i], offset[i] = found[0], capacity - found[1]
        tree.put(found[0], found[1] - n)
    return sequence, offset


def token_pieces(
    docs: DataFrame, tokenizer_json: str, length: int = 2048, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The token ids of every document in pieces of at most ``length``.

    Null texts count as empty; those have one piece that is the end id alone.
    Returns the id column, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit).
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary file, whatever the corpus
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        for batch in text_slices(batches, 1 << 20):
            rows, starts, ids = [], [], []
            for i, data in enumerate(encode([t or "" for t in batch.column("text").to_pylist()])):
                data += end
                for a in range(0, len(data), 4 * length):
                    rows.append(i)
                    starts.append(a // 4)
                    ids.append(data[a : a + 4 * length])
            starts = np.array(starts, "int64")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows)),
                    pa.array(starts // length, pa.int32()), pa.array(starts),
                    pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                ],
                [id_col, "piece", "start", "length", "ids"],
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType(
        [T.StructField(id_col, source.schema["id"].dataType), T.StructField("piece", T.IntegerType()),
         T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())]
    )
    return source.mapInArrow(run, schema)


def _shards(docs: DataFrame, text_col: str, volume: int) -> int:
    """Shards of about ``volume`` characters; a document counts as one more."""
    total = docs.agg(F.sum(F.coalesce(F.length(text_col), F.lit(0)) + 1)).first()[0] or 0
    return -(-total // volume) or 1


def _dealt(pieces: DataFrame, id_col: str, shards: int) -> DataFrame:
    return pieces.withColumn("shard", F.pmod(F.xxhash64(id_col, "piece"), F.lit(shards)))


def pack_pieces(pieces: DataFrame, shards: int, capacity: int = 2048, id_col: str = "doc_id") -> DataFrame:
    """Give each piece its ``sequence_id`` and ``offset``; its other columns stay.

    Sequences hold at most ``capacity`` tokens and have no gaps.  Of pieces of
    one length, the smaller id goes first.
    """
    schema = T.StructType(
        [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )

    def run(group: pa.Table) -> pa.Table:
        shard = group.column("shard")[0].as_py()
        group = group.sort_by([(id_col, "ascending"), ("piece", "ascending")]).drop_columns("shard")
        sequence, offset = best_fit_decreasing(group.column("length").to_numpy(), capacity)
        return group.append_column("sequence_id", pa.array(sequence * shards + shard)).append_column("offset", pa.array(offset))

    return _dealt(pieces, id_col, shards).groupBy("shard").applyInArrow(run, schema)


def pack_documents(
    docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Where each piece of each document goes: the packing plan, without the ids.

    Returns the id column, ``piece``, ``start``, ``length``, ``ids_crc32`` (of
    the piece's ids, to check a sequence built from it), ``sequence_id`` and
    ``offset``.  Rows that repeat an id are packed one by one.  An empty table
    gives an empty plan.
    """
    pieces = token_pieces(docs, tokenizer_json, capacity, end_id, id_col, text_col)
    plan = pieces.select(id_col, "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(plan, _shards(docs, text_col, LENGTHS_SHARD), capacity, id_col)


def packed_matrices(
    docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0, pad_id: int = 0,
    rows: int = 64, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Training input in binary form: blocks of packed sequences.

    Each row holds a matrix of up to ``rows`` sequences: ``ids`` and
    ``positions`` are row-major little-endian 32-bit matrices of ``n_sequences``
    by ``capacity``, with positions starting again at 0 in every segment.
    ``cu_seqlens`` lists where segments begin in the flattened matrix, and its
    end; padding at the end of a sequence is a segment of its own.  ``segments``
    names each segment's document and its start there, null for padding, so
    that every document can be put together again.  Of pieces of one length, the
    smaller id goes first, so reruns give the same matrices.
    """
    pieces = token_pieces(docs, tokenizer_json, capacity, end_id, id_col, text_col)
    shards = _shards(docs, text_col, IDS_SHARD)
    id_type = pieces.schema[id_col].dataType
    segment = T.StructType([T.StructField(id_col, id_type), T.StructField("start", T.LongType())])
    schema = T.StructType([
        T.StructField("matrix_id", T.LongType()), T.StructField("n_sequences", T.IntegerType()),
        T.StructField("ids", T.BinaryType()), T.StructField("positions", T.BinaryType()),
        T.StructField("cu_seqlens", T.ArrayType(T.IntegerType())), T.StructField("segments", T.ArrayType(segment)),
    ])

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        ids, lengths = group.column("ids"), group.column("length").to_numpy()
        # Ties follow the documents, not the order in which the shuffle delivers them.
        ranked = pc.sort_indices(group, [(c, "ascending") for c in (id_col, "start", "ids")]).to_numpy()
        sequence, offset = np.empty((2, len(ranked)), "i8")
        sequence[ranked], offset[ranked] = best_fit_decreasing(lengths[ranked], capacity)
        order = np.lexsort([offset, sequence])
        names, starts = group.column(id_col), group.column("start")
        cuts = np.searchsorted(sequence[order], np.arange(0, sequence.max() + 1 + rows, rows))
        for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a == b:
                continue
            members = order[a:b]
            height = int(sequence[members[-1]]) - number * rows + 1
            matrix = np.full(height * capacity, pad_id, "<u4")
            begins = (sequence[members] - number * rows) * capacity + offset[members]
            ends = begins + lengths[members]
            for i, x, y in zip(members.tolist(), begins.tolist(), ends.tolist()):
                matrix[x:y] = np.frombuffer(ids[i].as_buffer(), "<u4")
            # What follows a sequence's last segment is padding.
            gaps = ends[(ends % capacity > 0) & (np.append(begins[1:], height * capacity) > ends)]
            bounds = np.concatenate([begins, gaps])
            place = np.argsort(bounds)
            bounds = np.append(bounds[place], height * capacity)
            spans = np.diff(bounds)
            positions = np.arange(height * capacity) - np.repeat(bounds[:-1], spans)
            what = [{id_col: names[i].as_py(), "start": starts[i].as_py()} for i in members.tolist()] + [None] * len(gaps)
            yield pa.RecordBatch.from_pylist(
                [{
                    "matrix_id": key[0].as_py() + number * shards, "n_sequences": height, "ids": matrix.tobytes(),
                    "positions": positions.astype("<u4").tobytes(), "cu_seqlens": bounds.tolist(),
                    "segments": [what[i] for i in place.tolist()],
                }],
                out_schema,
            )

    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = to_arrow_schema(schema)
    dealt = _dealt(pieces, id_col, shards).select("shard", id_col, "start", "length", "ids")
    return dealt.groupBy("shard").applyInArrow(run, schema)
