"""A Merkle manifest of a table: one hash that vouches for every row.

Each row is a leaf of its group's tree.  Every ``fan_out`` neighbouring nodes
become one parent until a single node is left, the group's root; the roots of
the groups are joined into the root of the table in the same way.  With the
hashes of its siblings on the way up, anyone can check a single row against the
root without seeing the rest of the table.

Trees are built level by level, all groups at once.  Each node sends its hash
to the places of its siblings, an equality join on (tree, place) delivers it
where there is one, and the first node of each run writes the parent.  No tree
is ever gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlebridge.llm.common import saved

#: The siblings before and after a node, each as a run of 32-byte hashes.
STEP = "struct<left: binary, right: binary>"


def row_hash(columns: list[str | Column]) -> Column:
    """SHA-256 of a row: each value's text after its length in bytes and a colon, or ``-`` for a null."""
    parts = []
    for c in columns:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _hex(hashes: Column) -> Column:
    return F.lower(F.hex(hashes))


def _numbered(rows: DataFrame, by: list[str], name: str) -> DataFrame:
    """``rows`` with ``number``, their place (from 0) in the order of the columns ``by``.

    Ranges of rows are sorted apart and written once; the numbers of a range
    begin where those of the ranges before it end.
    """
    row = F.monotonically_increasing_id()
    kept = saved(
        rows.repartitionByRange(*by).sortWithinPartitions(*by)
        .withColumn("range", F.shiftright(row, 33)).withColumn("row", row.bitwiseAND(F.lit((1 << 33) - 1))),
        name,
    )
    # One row per range.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = kept.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return kept.join(F.broadcast(starts), "range").withColumn("number", F.col("start") + F.col("row")).drop("range", "row", "start")


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """``nodes`` (``tree``, ``place``, ``hash``, ...) with the hashes of their siblings, ``left`` and ``right``."""
    place, shift = F.col("place"), F.col("shift")
    slot = F.pmod(place, F.lit(fan_out))
    # Over all shifts, a node reaches each of its siblings once.
    sibling = place.bitwiseXOR(shift) if fan_out == 2 else place - slot + F.pmod(slot + shift, F.lit(fan_out))
    sent = nodes.select("tree", "place", "hash", F.explode(F.sequence(F.lit(1), F.lit(fan_out - 1))).alias("shift"))
    sent = sent.select("tree", sibling.alias("place"), F.struct(place.alias("place"), "hash").alias("sibling"))
    met = nodes.join(sent, ["tree", "place"], "left").groupBy("tree", "place").agg(
        F.first(F.struct(*[c for c in nodes.columns if c not in ("tree", "place")])).alias("node"),
        F.array_sort(F.collect_list("sibling")).alias("siblings"),
    )

    def run(keep) -> Column:
        chosen = F.filter("siblings", lambda x: keep(x["place"]))
        return F.aggregate(chosen, F.unhex(F.lit("")), lambda done, x: F.concat(done, x["hash"]))

    return met.select("tree", "place", "node.*", run(lambda p: p < place).alias("left"), run(lambda p: p > place).alias("right"))


def _levels(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """Every level of all trees, from the leaves (``tree``, ``place``, ``hash``, ``size``, ...) up.

    ``size`` is the number of nodes that a tree has on the level.
    """
    nodes, levels = leaves, []
    tallest = leaves.agg(F.max("size")).first()[0] or 1
    while True:
        levels.append(saved(_with_siblings(nodes, fan_out), "level"))
        if tallest == 1:
            return levels
        tallest = -(-tallest // fan_out)
        nodes = levels[-1].filter((F.col("size") > 1) & (F.pmod("place", F.lit(fan_out)) == 0)).select(
            "tree", F.floor(F.col("place") / fan_out).alias("place"),
            F.unhex(F.sha2(_hex(F.concat("hash", "right")), 256)).alias("hash"),
            F.ceil(F.col("size") / fan_out).alias("size"),
        )


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``hash`` of the last node of each tree."""
    return reduce(DataFrame.unionByName, [x.filter("size = 1").select("tree", "hash") for x in levels])


def _with_paths(levels: list[DataFrame], roots: DataFrame, fan_out: int) -> DataFrame:
    """The leaves with their ``path``: their siblings on every level, followed by the path of their tree's root.

    ``roots`` has ``tree``, ``root`` (its hash) and ``path``.  Levels shrink by
    ``fan_out``, so paths are put together from the top down, where few nodes share them.
    """
    ends = roots.withColumn("parent", F.lit(-1).cast("long"))
    nodes = None
    for level in reversed(levels):
        above = ends if nodes is None else ends.unionByName(nodes.select("tree", F.col("place").alias("parent"), "root", "path"))
        above = above.withColumnRenamed("path", "rest")
        ended = F.col("size") == 1
        step = F.array(F.struct("left", "right"))
        nodes = (
            level.withColumn("parent", F.when(ended, -1).otherwise(F.floor(F.col("place") / fan_out)))
            .join(above, ["tree", "parent"])
            .withColumn("path", F.when(ended, F.col("rest")).otherwise(F.concat(step, "rest")))
            .drop("rest", "parent", "left", "right")
        )
    return nodes


def fold(leaf: Column, path: Column) -> Column:
    """The root to which a leaf's hash leads with the siblings on its path."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.concat(_hex(step["left"]), own, _hex(step["right"])), 256))


def siblings(path: Column) -> Column:
    """All hashes on a path as one text, level by level and from left to right."""
    return F.array_join(F.transform(path, lambda step: _hex(F.concat(step["left"], step["right"]))), "")


def manifest(
    docs: DataFrame, columns: list[str], group_col: str = "source", id_col: str = "doc_id", fan_out: int = 16,
    received: dict[str, str] | None = None,
) -> DataFrame:
    """Each row's hashes and proof, and whether a received copy of the row agrees with them.

    Rows are hashed over ``columns`` and ordered by ``id_col`` within their
    group, groups by name; nulls come first and form a group.  Rows with equal
    ids are ordered by their hash.  ``received`` names, for some of the columns,
    the column that holds the copy to check; the others are taken as they are.

    Returns one row per input row: the id column; ``leaf``, ``subroot`` and
    ``root``, the hashes of the row, its group and the table; ``path``, its
    siblings on every level; ``folded_root``, the root that the received copy
    leads to; and ``verified``, whether that is the root.  An empty table has
    no rows and no root.
    """
    copy = [(received or {}).get(c, c) for c in columns]
    rows = saved(docs.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.unhex(row_hash(columns)).alias("hash"),
        F.unhex(row_hash(copy)).alias("copy"),
    ), "hashes")
    rows = _numbered(rows, ["group", "id", "hash"], "leaves")
    groups = rows.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    groups = _numbered(groups, ["group"], "groups").withColumnRenamed("number", "tree")
    named = groups.select(F.col("group").alias("name"), "tree", "first", "size")
    leaves = rows.join(named, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "hash", "size", "id", "copy"
    )
    levels = _levels(leaves, fan_out)

    # The roots of the groups are the leaves of one more tree.
    upper = _roots(levels).select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "hash", F.lit(groups.count()).alias("size"))
    upper_levels = _levels(upper, fan_out)
    top = _roots(upper_levels).select("tree", F.col("hash").alias("root"), F.array().cast(f"array<{STEP}>").alias("path"))
    tops = _with_paths(upper_levels, top, fan_out).select(
        F.col("place").alias("tree"), F.struct(F.col("hash").alias("group"), F.col("root").alias("table")).alias("root"), "path")

    found = _with_paths(levels, saved(tops, "roots"), fan_out)
    found = found.select(
        F.col("id").alias(id_col), _hex("hash").alias("leaf"), _hex("root.group").alias("subroot"),
        _hex("root.table").alias("root"), "path", fold(_hex("copy"), F.col("path")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
