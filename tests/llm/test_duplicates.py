"""Exact and near duplicates against brute force."""

import re
import tracemalloc
from collections import defaultdict

import numpy as np
from corpus import SCHEMA, documents
from pyspark.sql import functions as F

from candlebridge.llm import components as components_of_links
from candlebridge.llm import ngram_join
from candlebridge.llm.exact_dedup import exact_duplicates
from candlebridge.llm.ngram_join import SetTrie, ngram_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_exact_duplicates_keep_the_largest_id(spark):
    docs = documents(spark)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[(r.text or "").translate(LOWER)].append(r.doc_id)
    found = exact_duplicates(docs).collect()
    expected = []
    for ids in groups.values():
        best = max(ids, key=lambda i: -1 if i is None else i)
        expected += [(i, best, len(ids)) for i in ids]
    none_first = lambda x: tuple(-1 if v is None else v for v in x)
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=none_first) == sorted(expected, key=none_first)
    assert sum(r.kept for r in found) == len(groups)


def test_trie_finds_what_plain_overlaps_find():
    rng = np.random.default_rng(5)
    for _ in range(60):
        sets = {}
        for _ in range(rng.integers(1, 40)):
            if not sets or rng.random() < 0.3:
                base = np.unique(rng.integers(0, 1 << 60, rng.integers(1, 400), dtype="u8"))
            kept = base[rng.random(len(base)) < rng.choice([0.7, 0.9, 0.97])]
            own = np.unique(np.concatenate([kept, rng.integers(0, 1 << 60, rng.integers(1, 6), dtype="u8")]))
            sets[own.tobytes()] = own
        members = list(sets.values())
        trie = SetTrie(members)
        for probe in members[:10]:
            overlaps = [len(np.intersect1d(m, probe)) for m in members]
            alike = [i for i, (m, n) in enumerate(zip(members, overlaps)) if 100 * n >= 80 * (len(m) + len(probe) - n)]
            assert sorted(trie.similar(probe, 80)) == alike


def components(rows, percent=80):
    sets = []
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(LOWER))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i].doc_id for i in range(len(rows)) if group[i] == g and rows[i].doc_id is not None), default=None) for g in set(group)}
    return [(r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group)]


def test_shingle_join_loses_no_link(spark):
    docs = documents(spark)
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in ngram_components(docs).collect()]
    assert sorted(map(str, found)) == sorted(map(str, components(docs.collect())))


def test_a_chain_of_near_copies_is_one_group(spark):
    # Each text drops the first of 100 numbers and adds one: the ends share nothing.
    rows = [(i, " ".join(map(str, range(4 * i, 4 * i + 100))), None, None, None, None) for i in range(40)]
    found = ngram_components(spark.createDataFrame(rows, SCHEMA)).agg(F.max("component_id")).first()[0]
    assert found == 0


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(empty).count() == 0
    assert ngram_components(empty).count() == 0


def test_long_documents_are_compared_in_little_memory():
    rng = np.random.default_rng(5)
    common = rng.integers(0, 1 << 60, 20_000, dtype="u8")
    rows = []
    for node in range(257):
        own = common.copy()
        own[rng.integers(0, 20_000, 500)] = rng.integers(0, 1 << 60, 500, dtype="u8")
        rows.append((1, node, node, int(node > 0), np.unique(own)))
    tracemalloc.start()
    links = ngram_join.task_links(rows, 80)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(links) == [(0, node) for node in range(1, 257)]
    assert most < 100e6  # 250 MB if one trie holds them all


def test_each_comparison_gets_a_text_once(spark, monkeypatch):
    calls, compare = [], ngram_join._compare

    def recorded(tasks, *others):
        calls.append([tuple(r) for r in tasks.select("task", "node").collect()])
        return compare(tasks, *others)

    monkeypatch.setattr(ngram_join, "_compare", recorded)
    # Made-up texts that quote one passage, so that they meet without being alike.
    shared = " ".join(f"shared{i}" for i in range(40))
    rows = [(i, f"{shared} " + " ".join(f"own{i}x{k}" for k in range(16)), None, None, None, None) for i in range(10)]
    found = ngram_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert all(calls) and all(len(set(sent)) == len(sent) for sent in calls)


def test_only_sets_of_similar_sizes_meet(spark):
    rng = np.random.default_rng(7)
    rows = [(int(s), node, int(n)) for node, (s, n) in enumerate(zip(rng.integers(0, 40, 160), rng.integers(1, 60, 160)))]
    rows += [(99, 1000, 4), (99, 1001, 5), (98, 1002, 4), (98, 1003, 40)]
    kept = {r.node for r in ngram_join.with_similar_sizes(spark.createDataFrame(rows, "shingle long, node long, n_shingles long"), 80).collect()}
    alike = {a[1] for a in rows for b in rows if a[0] == b[0] and a[1] != b[1] and 100 * min(a[2], b[2]) >= 80 * max(a[2], b[2])}
    assert alike <= kept and not {1002, 1003} & kept


def test_matching_finds_every_wanted_key(spark):
    keys = [int(k) for k in np.random.default_rng(8).integers(-(1 << 63), 1 << 63, 500)] + [0, -1, 63, 64]
    rows = spark.createDataFrame([(k, str(k)) for k in keys], "node long, text string")
    wanted = spark.createDataFrame([(k, i) for i, k in enumerate(keys[::3])] * 2, "node long, task int")
    found = ngram_join.matching(rows, wanted, "node").collect()
    assert sorted((r.node, r.text, r.task) for r in found) == sorted([(k, str(k), i) for i, k in enumerate(keys[::3])] * 2)


def test_settled_groups_are_not_joined_again(spark, monkeypatch):
    written, save = [], components_of_links.saved
    monkeypatch.setattr(components_of_links, "saved", lambda df, name: written.append(name) or save(df, name))

    def roots(links):
        written.clear()
        found = components_of_links.connected_components(spark.createDataFrame(links, "a long, b long"))
        return {r.node: r.root for r in found.collect()}

    assert roots([(1, 5), (6, 1), (1, 1), (2, 9), (5, 1)]) == {1: 1, 5: 1, 6: 1, 2: 2, 9: 2}
    assert len(written) == 1
    assert roots([(k, k + 1) for k in range(20)] + [(40, 30), (40, 35)]) == {k: 0 for k in range(21)} | {30: 30, 35: 30, 40: 30}
