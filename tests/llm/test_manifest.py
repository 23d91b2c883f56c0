"""The manifest against trees that plain Python builds."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from candlebridge.llm.manifest import manifest, siblings

SCHEMA = "doc_id long, source string, text string, copy string, hash string, size long"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, fan_out):
    """The root of some hashes, and for each the siblings before and after it on every level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, above = [], []
        for at in range(0, len(nodes), fan_out):
            run = nodes[at : at + fan_out]
            for k in range(len(run)):
                for i in members[at + k]:
                    paths[i].append((run[:k], run[k + 1 :]))
            parents.append(sha(*run))
            above.append(sum(members[at : at + fan_out], []))
        nodes, members = parents, above
    return nodes[0], paths


def plain(rows, fan_out):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0], leaf(*r[:3]))):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(*r[:3]) for r in groups[s]], fan_out) for s in names}
    root, upper = climb([trees[s][0] for s in names], fan_out)
    found = []
    for s, rest in zip(names, upper):
        for r, path in zip(groups[s], trees[s][1]):
            own = leaf(r[0], r[1], r[3])
            for left, right in path + rest:
                own = sha(*left, own, *right)
            proof = "".join(h for left, right in path + rest for h in left + right)
            found.append((r[0], leaf(*r[:3]), trees[s][0], root, proof, own, own == root))
    return sorted(found)


@pytest.mark.parametrize("fan_out", [2, 16])
def test_manifest_equals_plain_trees(spark, fan_out):
    rng = random.Random(fan_out)
    # Groups of 1, 2, 16, 17 and more rows, odd names, a null group, nulls and repeated rows.
    sizes = {"only": 1, "Z": 2, "ä": 16, "a": 17, "": 5, "日": 1, None: 40, "large": fan_out * fan_out + 9}
    rows, names = [], [s for s, n in sizes.items() for _ in range(n)]
    for i, s in zip(rng.sample(range(5000), len(names)), names):
        text = rng.choice([None, "", "Ünï", "plain", "Capital"])
        rows.append((i, s, text, text and text.lower(), "x", 3))
    rows += [rows[0], rows[30], rows[-1]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = manifest(docs, ["doc_id", "source", "text"], fan_out=fan_out, received={"text": "copy"})
    found = found.select("doc_id", "leaf", "subroot", "root", siblings(F.col("path")), "folded_root", "verified")
    assert sorted(map(tuple, found.collect())) == plain(rows, fan_out)


def test_small_tables(spark):
    columns = ["doc_id", "text"]
    assert manifest(spark.createDataFrame([], SCHEMA), columns).count() == 0
    one = manifest(spark.createDataFrame([(1, None, "a", None, None, None)], SCHEMA), columns).first()
    assert one.verified and one.leaf == one.subroot == one.root == leaf(1, "a") and one.path == []
