"""Near-duplicate labels against brute-force Jaccard; the Rasch fit against a direct
NumPy computation of the same Newton steps."""

import itertools
import math
import random

import numpy as np

from quadrules.plans.difficulty import fit_rasch
from quadrules.plans.labels import near_duplicate_pairs
from quadrules.schema import VOCAB as V


def shingles(text):
    w = text.lower().split()
    if len(w) < 3:
        return {" ".join(w)}
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}


def test_near_duplicates_match_brute_force(spark, quads):
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(40)] + ["Ünïcode", "ΚΑΛΗ", "ключ", "漢字"]
    texts = {}
    for i in range(60):
        texts[f"q{i}"] = " ".join(rng.choice(vocab) for _ in range(rng.randint(1, 40)))
    # Made-up near copies: a word changed, case changed, a label split in two rows.
    for i in range(0, 20, 2):
        words = texts[f"q{i}"].split()
        if len(words) > 10:
            words[-1] = "changed"
        texts[f"q{i + 100}"] = " ".join(words).upper()
    rows = [(q, V.label, t) for q, t in texts.items()]
    rows.append(("q0", V.label, None))
    got = {(r.q1, r.q2): r.similarity for r in near_duplicate_pairs(quads(rows)).collect()}
    sets = {q: shingles(t) for q, t in texts.items()}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[(a, b)] = j
    assert want
    assert set(got) == set(want)
    for k, v in got.items():
        assert math.isclose(v, want[k], rel_tol=1e-12)


def test_exactly_four_fifths_counts(spark, quads):
    # Made-up labels of 11 words: nine shingles, of which one or two differ.
    words = "a b c d e f g h i j k".split()
    labels = {"q1": words, "q2": [*words[:-1], "x"], "q3": [*words[:-2], "y", "z"], "q4": ["", " "]}
    got = near_duplicate_pairs(quads([(q, V.label, " ".join(w)) for q, w in labels.items()]))
    assert {(r.q1, r.q2, r.similarity) for r in got.collect()} == {("q1", "q2", 0.8)}


def test_repeated_label_pairs_are_all_reported(spark, quads):
    # Made-up labels: one text shared by 30 questions (a hot group), a near copy of it
    # on two more, one question whose two label rows together equal the shared text,
    # and unrelated labels.
    shared = "which of these statements about the cell membrane are true today"
    near = shared.replace("today", "now")
    texts = {f"h{i:02d}": [shared] for i in range(30)}
    texts["n1"] = [near]
    texts["n2"] = [near, near]
    texts["split"] = ["which of these statements about the", "cell membrane are true today"]
    texts["u1"] = ["an unrelated question about rivers and mountains of europe"]
    texts["u2"] = ["short"]
    rows = [(q, V.label, t) for q, ts in texts.items() for t in ts]
    got = {(r.q1, r.q2): r.similarity for r in near_duplicate_pairs(quads(rows)).collect()}
    sets = {q: set().union(*(shingles(t) for t in ts)) for q, ts in texts.items()}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[(a, b)] = j
    assert len([k for k in want if k[0].startswith("h") and k[1].startswith("h")]) == 435
    assert set(got) == set(want)
    for k, v in got.items():
        assert math.isclose(v, want[k], rel_tol=1e-12)


def rasch_numpy(cells, steps, prior_var=1.0):
    answers = sorted({a for a, _, _, _ in cells})
    questions = sorted({q for _, q, _, _ in cells})
    th = dict.fromkeys(answers, 0.0)
    be = dict.fromkeys(questions, 0.0)
    for _ in range(steps):
        ga, ha = dict.fromkeys(answers, 0.0), dict.fromkeys(answers, 0.0)
        gq, hq = dict.fromkeys(questions, 0.0), dict.fromkeys(questions, 0.0)
        for a, q, n, k in cells:
            p = 1.0 / (1.0 + np.exp(be[q] - th[a]))
            ga[a] += k - n * p
            gq[q] += k - n * p
            ha[a] += n * p * (1 - p)
            hq[q] += n * p * (1 - p)
        th = {a: th[a] + (ga[a] - th[a] / prior_var) / (ha[a] + 1 / prior_var) for a in answers}
        be = {q: be[q] + (-gq[q] - be[q] / prior_var) / (hq[q] + 1 / prior_var) for q in questions}
    return th, be


def test_rasch_fit_equals_direct_computation(spark, scratch):
    rng = random.Random(3)
    cells = []
    for i in range(80):
        q = f"q{rng.randint(0, 6)}"
        n = rng.randint(1, 5)
        cells.append((f"a{i}", q, n, rng.randint(0, n)))
    df = spark.createDataFrame(cells, "answer string, question string, n long, k long")
    theta, beta = fit_rasch(spark, df, scratch, steps=6)
    th, be = rasch_numpy(cells, 6)
    for r in theta.collect():
        assert math.isclose(r.ability, th[r.answer], rel_tol=1e-9, abs_tol=1e-12)
    for r in beta.collect():
        assert math.isclose(r.difficulty, be[r.question], rel_tol=1e-9, abs_tol=1e-12)
    # Harder questions (fewer right decisions) get higher difficulty.
    rate = {}
    for _, q, n, k in cells:
        a, b = rate.get(q, (0, 0))
        rate[q] = (a + k, b + n)
    order_rate = sorted(rate, key=lambda q: rate[q][0] / rate[q][1])
    order_beta = sorted(be, key=lambda q: -be[q])
    assert order_rate[0] == order_beta[0]


def test_answers_to_one_question_cost_no_rows_in_the_steps(spark, scratch):
    # Alike answers to one question, answers to several, and a question that only those have.
    cells = [(f"a{i}", f"q{i % 3}", 4, i % 5) for i in range(300)]
    cells += [(f"b{i}", q, 3, (i + j) % 4) for i in range(9) for j, q in enumerate(["q1", "q2", "only"])]
    df = spark.createDataFrame(cells, "answer string, question string, n long, k long")
    theta, beta = fit_rasch(spark, df, scratch, steps=5)
    th, be = rasch_numpy(cells, 5)
    got = {r.answer: r.ability for r in theta.collect()}
    assert got.keys() == th.keys() and theta.count() == len(th)
    assert all(math.isclose(got[a], th[a], rel_tol=1e-9, abs_tol=1e-12) for a in th)
    got = {r.question: r.difficulty for r in beta.collect()}
    assert got.keys() == be.keys()
    assert all(math.isclose(got[q], be[q], rel_tol=1e-9, abs_tol=1e-12) for q in be)
    assert spark.read.parquet(f"{scratch}/theta=4").count() == 9
    assert spark.read.parquet(f"{scratch}/beta=4").count() == 4
