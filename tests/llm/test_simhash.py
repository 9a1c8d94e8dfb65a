"""Fingerprints and their groups against a direct calculation."""

import random

import numpy as np
import xxhash

from quadrules.llm import simhash


def fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(ids, prints):
    found = dict.fromkeys(range(len(ids)))
    for start in sorted(found, key=lambda i: (ids[i] is None, ids[i] or 0)):
        todo = [start] if found[start] is None else []
        while todo:
            i = todo.pop()
            found[i] = ids[start]
            todo += [j for j in found if found[j] is None and j not in todo and (prints[i] ^ prints[j]).bit_count() <= 2]
    return found


def test_groups_match_a_direct_calculation(spark, texts):
    # Made-up texts: equal, almost equal and odd ones, with extra and repeated ids.
    long = " ".join(str(i * i) for i in range(900))
    texts = texts + [long, long + " end", "x " + long, None, "A b C", "a B c", "one", "x y"]
    rows = [(i, t, "a", "b") for i, t in enumerate(texts)] + [(0, "other text", "a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component string")
    got = simhash.similar_fingerprints(docs).collect()
    prints = [fingerprint(t) for _, t, *_ in rows]
    want = least_reachable([r[0] for r in rows], prints)
    wanted = sorted((rows[i][0], prints[i], want[i]) for i in want)
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == wanted
    assert len({w[2] for w in wanted}) < len(wanted) - 5


def test_trees_miss_no_link(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 64, 40, dtype=np.uint64)
    found = [rng.integers(0, 1 << 64, 1500, dtype=np.uint64)]
    for bits in (1, 2, 3, 4):  # made-up clusters, some of them dense
        flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (1500, bits), dtype=np.uint64), axis=1)
        found.append(rng.choice(centres, 1500) ^ flips)
    prints = np.unique(np.concatenate(found))
    monkeypatch.setattr(simhash, "SHARD", 300)
    monkeypatch.setattr(simhash, "LEAF", 64)
    table = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    links = {(r.a, r.b) for r in simhash.close_fingerprints(table).collect()}

    group = {int(x): int(x) for x in prints.view(np.int64)}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in links:
        assert (a ^ b) % 2**64
        group[root(a)] = root(b)
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None]) <= 2)
    ids = prints.view(np.int64)
    for i, j in near[near[:, 0] < near[:, 1]]:
        assert root(int(ids[i])) == root(int(ids[j]))


def test_odd_and_empty_tables(spark, odd_docs):
    got = simhash.similar_fingerprints(odd_docs)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got.collect()) == [(0, 0), (0, 0), (7, 7), (7, 7)]
    assert simhash.similar_fingerprints(odd_docs.limit(0)).isEmpty()
