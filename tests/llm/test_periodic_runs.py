"""Suffix trees and periodic runs against plain versions."""

import hashlib
import random

import numpy as np

from quadrules.llm.periodic_runs import periodic_runs, run_digest, runs_of_texts
from quadrules.llm.suffix_tree import SuffixTree


def plain_runs(words):
    """Every stretch with equal words one period apart, smallest period first."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(24, 3 * period):
                found.setdefault((start, stop), period)
            start = max(start + 1, stop - period + 1)
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts(rng):
    texts = []
    for _ in range(300):
        words = []
        while len(words) < rng.randrange(20, 160):
            unit = [rng.choice("abc") for _ in range(rng.randrange(1, 13))]
            words += (unit * rng.randrange(1, 12))[: rng.randrange(1, 70)]
        texts.append(words)
    return [*texts, [], ["a"] * 24, ["a"] * 23, ["a", "b"] * 12 + ["b", "a"] * 12, ["x"] * 500]


def test_suffixes_agree_as_far_as_the_tree_says():
    rng = random.Random(2)
    for size in (1, 2, 9, 60, 400):
        text = [rng.randrange(3) for _ in range(size)] + [3]
        tree = SuffixTree(text, 4)
        assert sorted(range(size + 1), key=lambda i: text[i:]) == np.argsort(tree.leaf).tolist()
        for _ in range(200):
            a, b = rng.sample(range(size + 1), 2)
            same = next(k for k in range(size + 2) if text[a : a + k + 1] != text[b : b + k + 1])
            assert tree.agreement(np.array([a]), np.array([b])).tolist() == [same]


def test_runs_match_a_plain_search():
    texts = made_up_texts(random.Random(1))
    found = runs_of_texts([[w.encode() for w in words] for words in texts])
    assert found == [plain_runs(words) for words in texts]
    assert sum(map(len, found)) > 300


def test_runs_and_collapsed_texts_of_a_table(spark, texts, odd_docs):
    texts = texts + [" ".join(w) for w in made_up_texts(random.Random(7))[:60]] + [("one two\tthree\n" * 9)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, runs string, collapsed string")
    found = periodic_runs(docs)
    got = {r.doc_id: r for r in run_digest(found).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        lines = "".join("{},{},{}\n".format(*r) for r in runs)
        exponent = 1000 * best[1] // best[2] if runs else None
        want = [i, len(runs), *best, exponent, *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept))]
        assert list(got[i]) == want
    assert periodic_runs(odd_docs).count() == odd_docs.count()
    assert periodic_runs(odd_docs.limit(0)).isEmpty()
