"""The tree of conversation beginnings against a plain version."""

import random
from hashlib import sha256

from quadrules.llm import conversation_trie
from quadrules.llm.conversation_trie import gathered_turns


def plain_trie(turns):
    """``turns``: the (role, text) pairs of each conversation."""
    members = {}
    for conv_id, said in turns.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in below if n}
        ends = ",".join(map(str, sorted(i for i in ids if len(turns[i]) == len(node))))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(n[:-1] == node for n in below if n), sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def made_up_turns(n):
    """Conversations with common beginnings, copies, and some without turns."""
    rng, known = random.Random(6), [()]
    for _ in range(n):
        begin = rng.choice(known)[: rng.randrange(7)]
        known.append((*begin, *((rng.choice("ua"), rng.choice(["", "é😀", "yes", "x" * 9])) for _ in range(rng.randrange(4)))))
    return {3 * i + 5: list(said) for i, said in enumerate(rng.sample(known, len(known)))}


def compared(spark, turns):
    table = spark.createDataFrame(list(turns.items()), "conv_id long, turns array<struct<role:string,text:string>>")
    got = conversation_trie.conversation_trie(table).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(turns)


def test_trie_matches_a_plain_version(spark):
    compared(spark, made_up_turns(300) | {9000: []} | {9001 + i: [("u", f"own text {i}")] * 3 for i in range(40)})


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "MAX_CELLS", 64)
    compared(spark, made_up_turns(120))


def test_turns_of_odd_tables(spark):
    # Made-up chat turns: missing and repeated ones, and a column that clashes.
    rows = [(1, 2, "b", None, 0), (1, None, None, "a", 0), (1, 2, "a", "z", 0), (1, 2, "a", "z", 0), (None, 1, "u", "t", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    (got,) = gathered_turns(table).collect()
    assert [tuple(t) for t in got.turns] == [("", "a"), ("a", "z"), ("a", "z"), ("b", "")]
    assert conversation_trie.conversation_trie(gathered_turns(table.limit(0))).isEmpty()
