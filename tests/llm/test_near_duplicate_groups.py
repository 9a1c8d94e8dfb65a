"""Near duplicates in large groups, on pages of one template, and under repeated ids."""

import random

from quadrules.llm.near_duplicates import near_duplicate_groups


def table(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string")


def edited(words, rng, n):
    words = list(words)
    for i in rng.sample(range(len(words)), n):
        words[i] = f"new{rng.randrange(10**9)}"
    return words


def least_reachable(sets, percent):
    """The component of each set, by comparing all pairs."""
    found = {}
    for start in sorted(sets):
        todo = [start] if start not in found else []
        while todo:
            i = todo.pop()
            found[i] = start
            for j in sets.keys() - found.keys() - set(todo):
                common = len(sets[i] & sets[j])
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    todo.append(j)
    return found


def grams(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_edited_copies_and_pages_of_one_template(spark):
    """Made-up texts: copies that resemble their original but not each other, and pages that
    have over half of their words in common without being copies."""
    rng = random.Random(8)
    original = [f"w{rng.randrange(5000)}" for _ in range(300)]
    texts = [original, *(edited(original, rng, 4) for _ in range(250))]
    template = [f"t{i}" for i in range(150)]
    texts += [template + [f"p{rng.randrange(10**9)}" for _ in range(70)] for _ in range(250)]
    texts.append(edited(texts[-1], rng, 1))
    got = near_duplicate_groups(table(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])).collect()
    want = least_reachable({i: grams(t) for i, t in enumerate(texts)}, 85)
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) > 250


def test_rows_with_the_same_id_are_judged_one_by_one(spark):
    rng = random.Random(9)
    text = [f"w{i}" for i in range(200)]
    near, other = " ".join(edited(text, rng, 1)), " ".join(edited(text, rng, 150))
    rows = [(3, " ".join(text)), (7, near), (7, other), (None, other), (None, "alone"), (9, None), (9, "")]
    got = near_duplicate_groups(table(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in got) == [
        (0, 1, 0, True), (0, 196, 7, True), (3, 196, 3, True),
        (7, 196, 3, False), (7, 196, 7, True), (9, 0, 9, True), (9, 0, 9, True),
    ]
