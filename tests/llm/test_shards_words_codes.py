"""Sharding, spelling variants and vector codes, each against a brute-force version on rows made for the test."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerflow.llm.sharding import assign_shards
from ledgerflow.llm.spelling import spelling_variants
from ledgerflow.llm.vector_codes import vector_codes

DOCS = "doc_id bigint, text string"
VECTORS = "vec_id bigint, embedding array<float>, label int"


def test_shards_are_even_and_slots_have_no_gaps(rows):
    data = [(i, f"text {i}") for i in range(1000)] + [(7, "copy")] * 500 + [(None, None), (None, "é" * 9), (2000, "")]
    out = assign_shards(rows(data, DOCS, "position"), shards=7).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [214, 214, 215, 215, 215, 215, 215]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(r.doc_id for r in out) == Counter(i for i, _ in data)
    assert {r.size for r in out if r.doc_id is None} == {8, 26}


def test_documents_follow_the_ring_until_a_shard_is_full(rows):
    """Placed one by one: first all whose own shard has room, in ring order, then what was refused at the next points."""
    from ledgerflow.llm.sharding import quotas, ring
    from pyspark.sql import functions as F

    docs = rows([(i, "x") for i in range(300)], DOCS)
    where = sorted((r.p, r.doc_id) for r in docs.select("doc_id", F.xxhash64("doc_id").alias("p")).collect())
    positions, owner = ring(5, 8)
    home = {d: next((k for k, q in enumerate(positions) if q >= p), 0) for p, d in where}
    first = [d for p, d in where if home[d] == 0 and p > positions[-1]]  # the stretch over the end of the numbers starts there
    waiting = first + [d for _, d in where if d not in first]
    room, want = quotas(300, 5).tolist(), {}
    for hop in range(len(positions)):
        refused = []
        for d in sorted(waiting, key=lambda d: home[d]):
            shard = int(owner[(home[d] + hop) % len(positions)])
            if room[shard]:
                room[shard] -= 1
                want[d] = shard
            else:
                refused.append(d)
        waiting = refused
    assert {r.doc_id: r.shard for r in assign_shards(docs, shards=5, points=8).collect()} == want


def test_one_more_shard_moves_few_documents(rows):
    docs = rows([(i, "x") for i in range(5000)], DOCS)
    old, new = ({r.doc_id: r.shard for r in assign_shards(docs, shards=n, slack=0.1).collect()} for n in (10, 11))
    assert max(Counter(old.values()).values()) <= 550
    assert sum(old[d] != new[d] for d in old) < 0.2 * len(old)  # placing by remainder would move nine tenths


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_words_equal_all_pairs(rows):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(4, 9))) for _ in range(900)} | {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "a" * 60, "a" * 61, "b" + "a" * 60}
    text = " ".join(w for w in sorted(words) for _ in range(rng.choice([1, 2, 7, 30])))
    data = [(1, text.replace("aab", "AAB")), (None, None), (3, "")]
    n = Counter({w: k for w, k in Counter(re.findall("[a-zé]{4,}", text)).items() if k > 1})
    got = spelling_variants(rows(data, DOCS, "word"), least_length=4, least_count=2, ratio=3).collect()
    beside = {w: [v for v in n if near(v, w)] for w in n}
    form = {w: min(v, key=lambda x: (-n[x], x)) for w, v in beside.items() if v}
    form = {w: f for w, f in form.items() if n[f] >= 3 * n[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    assert len(got) == len(n) and any(f in form for f in form.values())
    for r in got:
        assert (r.n, r.n_near, r.form, r.root) == (n[r.word], len(beside[r.word]), form.get(r.word), root(r.word)), r
        assert r.form_n == n.get(r.form)


def test_no_texts_give_no_words(rows):
    assert spelling_variants(rows([], DOCS)).collect() == []
    assert assign_shards(rows([], DOCS)).collect() == []


def coded(data, parts, entries, rounds):
    """Plain k-means on each part of the usable vectors."""
    good = sorted((v for v in data if v[1] and all(x is not None and np.isfinite(x) for x in v[1])),
                  key=lambda v: (v[0] is None, v[0]))
    cells = np.floor(256 * np.array([np.float32(v[1]) for v in good], np.float64)).astype(int).reshape(len(good), parts, -1)
    books = cells[:entries].swapaxes(0, 1).copy()
    for again in range(rounds + 1):
        nearest = np.stack([((cells[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)
        for p in range(parts if again < rounds else 0):
            for e in set(nearest[:, p]):
                own = cells[nearest[:, p] == e, p]
                books[p, e] = own.sum(0) // len(own)
    errors = sum(((cells[:, p] - books[p, nearest[:, p]]) ** 2).sum(1) for p in range(parts))
    labels = Counter()
    for v, e in zip(good, errors):
        labels[v[2]] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return Counter((v[0], "".join(f"{x:02x}" for x in c), int(e), labels[v[2]], digest) for v, c, e in zip(good, nearest, errors))


def test_codes_equal_plain_k_means(rows):
    rng = np.random.default_rng(3)
    data = [(i, rng.normal(size=8).tolist(), None if i % 5 == 0 else i % 3) for i in range(3000)]
    data += [(4000 + i, [0.5] * 8, 1) for i in range(1500)]  # one vector a third of all
    data += [(-1, None, 1), (-2, [float("nan")] * 8, 1), (-3, [None] + [0.1] * 7, 1), (-4, [float("inf")] * 8, 2), (-5, [], 1)]
    got = vector_codes(rows(data, VECTORS, "cells"), parts=4, entries=16).collect()
    assert Counter(map(tuple, got)) == coded(data, 4, 16, 2)


def test_few_or_no_vectors(rows):
    same = [(i, [1.0, 2.0, 3.0], None) for i in range(3)]  # three components in two parts
    assert {(r.code, r.error) for r in vector_codes(rows(same, VECTORS), parts=2).collect()} == {("0000", 0)}
    assert vector_codes(rows([], VECTORS)).collect() == []
    assert vector_codes(rows([(1, None, 1)], VECTORS)).collect() == []
