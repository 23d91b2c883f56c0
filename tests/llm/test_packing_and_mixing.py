"""Round trips of packed sequences, and what a mix takes."""

import random
import sys
import zlib
from collections import defaultdict

import numpy as np
from corpus import SCHEMA, documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlebridge.llm.mixing import mix_sources
from candlebridge.llm.packing import OpenSequences, best_fit_decreasing, pack_documents, packed_matrices
from candlebridge.llm.queries import tokenizer_file
from candlebridge.llm.tokens import TextEncoder


def test_encoder_gives_the_ids_of_the_tokenizer(spark):
    spec = tokenizer_file()
    texts = ["Hello, world's 12 tests!", "", " \n", "É à ß µ ½ İ Σας", "a\x1cb", "\x1c \x1f", "<|endoftext|> x", "don't stop", "é   日本語", "x" * 500]
    texts += [r.text for r in documents(spark).collect() if r.text][:50]
    whole = Tokenizer.from_str(spec)
    for text, data in zip(texts, TextEncoder(spec).encode(texts)):
        assert np.frombuffer(data, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text[:40]


def test_any_characters_give_the_ids_of_the_tokenizer():
    draw = random.Random(3)
    letters = "abcdefsStmdrevl'\"'' .,12²½ªµ_ÿÀß\x00\x7f\x80\x85\xa0\xad\n\té<|#-\x1cя中"
    texts = ["".join(draw.choices(letters[: draw.choice((40, 99))], k=draw.randint(0, 60))) for _ in range(5000)]
    ours = TextEncoder(tokenizer_file())
    assert ours.encode(texts) == ours._whole(texts)


def test_a_small_memo_changes_no_ids():
    spec = tokenizer_file()
    small, large = TextEncoder(spec, remember=20), TextEncoder(spec)
    texts = [" ".join(f"word{(i * k) % 37}" for i in range(12)) for k in range(60)]
    assert [small.encode([t]) for t in texts] == [large.encode([t]) for t in texts]
    assert len(small.known) + len(small.older) < 50


def test_new_words_are_encoded_together():
    ours, calls = TextEncoder(tokenizer_file()), []
    texts = [" ".join(f"new{i:x}word{k:x}" for i in range(200)) for k in range(10)]
    sys.setprofile(lambda frame, event, what: calls.append(event))
    try:
        found = ours.encode(texts)
    finally:
        sys.setprofile(None)
    assert found == ours._whole(texts)
    assert calls.count("call") + calls.count("c_call") < 500  # for 2000 words


def test_tightest_open_sequence_is_found():
    rng, tree, rooms = np.random.default_rng(1), OpenSequences(50), []
    for n in rng.integers(1, 51, 500).tolist():
        fits = [r for r in rooms if r >= n]
        found = tree.take(n)
        assert (found and found[1]) == (min(fits) if fits else None)
        if found:
            rooms.remove(found[1])
        room = int(rng.integers(1, 51))
        tree.put(0, room)
        rooms.append(room)


def test_best_fit_fills_sequences_without_overlap():
    lengths = np.random.default_rng(2).integers(1, 101, 3000)
    sequence, offset = best_fit_decreasing(lengths, 100)
    assert np.bincount(sequence, lengths).max() <= 100
    assert sequence.max() + 1 <= 1.02 * lengths.sum() / 100 + 1
    for s in range(50):
        members = np.flatnonzero(sequence == s)
        members = members[np.argsort(offset[members])]
        assert offset[members].tolist() == np.cumsum([0, *lengths[members][:-1]]).tolist()


def test_matrices_hold_every_document_once(spark):
    docs, spec = documents(spark).filter("doc_id > 0"), tokenizer_file()
    pieces = {}
    for m in packed_matrices(docs, spec, capacity=256, rows=8).collect():
        ids, positions = np.frombuffer(m.ids, "<u4"), np.frombuffer(m.positions, "<u4")
        assert len(ids) == len(positions) == m.n_sequences * 256 == m.cu_seqlens[-1]
        for a, b, s in zip(m.cu_seqlens, m.cu_seqlens[1:], m.segments):
            assert positions[a:b].tolist() == list(range(b - a)) and a // 256 == (b - 1) // 256
            if s is not None:
                pieces[s.doc_id, s.start] = ids[a:b].tolist()
    whole = Tokenizer.from_str(spec)
    for r in docs.collect():
        want, got = whole.encode(r.text or "", add_special_tokens=False).ids + [0], []
        while (r.doc_id, len(got)) in pieces:
            got += pieces.pop((r.doc_id, len(got)))
        assert got == want
    assert not pieces


def test_a_mix_meets_its_targets(spark):
    docs = documents(spark, 400)
    first, second = (sorted(mix_sources(docs).select("doc_id", "size", "target", "source_size", "copies").collect(), key=str) for _ in "ab")
    assert first == second and max(r.copies for r in first) <= 2
    taken, largest = {}, {}
    for r in first:
        taken[r.target] = taken.get(r.target, 0) + r.copies * r["size"]
        largest[r.target] = max(largest.get(r.target, 0), r["size"])
    assert all(abs(taken[t] - t) <= largest[t] for t in taken)
    assert abs(sum(taken) - 1.5 * sum(r["size"] for r in first)) < 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert pack_documents(empty, tokenizer_file()).count() == 0
    assert packed_matrices(empty, tokenizer_file()).count() == 0
    assert mix_sources(empty).agg(F.count("*")).first()[0] == 0


def test_a_plan_places_every_piece_once(spark):
    docs, spec = documents(spark).filter("doc_id > 0"), tokenizer_file()
    whole, want, tokens = Tokenizer.from_str(spec), {}, 0
    for r in docs.collect():
        ids = np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        tokens += len(ids)
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start : start + 256]
            want[r.doc_id, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    plan, sequences = pack_documents(docs, spec, capacity=256).collect(), defaultdict(list)
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in plan} == want and len(plan) == len(want)
    for r in plan:
        sequences[r.sequence_id].append((r.offset, r.length))
    for members in sequences.values():
        ends = np.cumsum([n for _, n in sorted(members)])
        assert [at for at, _ in sorted(members)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= 1.02 * tokens / 256 + 1


def test_matrices_do_not_depend_on_the_order_of_rows(spark):
    docs = documents(spark)
    first, second = (
        sorted((r.matrix_id, r.ids) for r in packed_matrices(d, tokenizer_file(), capacity=256, rows=8).collect())
        for d in (docs.repartition(3), docs.orderBy(F.desc("doc_id")).coalesce(1))
    )
    assert first == second


def test_targets_equal_a_plain_calculation(spark):
    docs = documents(spark, 300)
    sizes = defaultdict(int)
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").split())
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, left, free = {}, 1.5 * sum(sizes.values()), set(sizes)
    while free:
        share = left / sum(weights[s] for s in free)
        full = {s for s in free if share * weights[s] > 2 * sizes[s]}
        for s in full or free:
            targets[s] = 2 * sizes[s] if full else share * weights[s]
        left -= sum(targets[s] for s in full)
        free = free - full if full else set()
    found = docs.select("doc_id", "source").distinct().join(mix_sources(docs).select("doc_id", "target", "source_size"), "doc_id").collect()
    assert len(found) > 300 and all(abs(r.target - targets[r.source]) < 1e-6 and r.source_size == sizes[r.source] for r in found)
