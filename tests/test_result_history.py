"""Periods of score results against a run of the reference SQL for every state."""

import random
from datetime import datetime, timedelta

from quadrules.plans import result_history
from quadrules.plans.feed import apply_changes
from quadrules.plans.scoring import base_quads, results_of
from quadrules.plans import program as prog
from quadrules.schema import VOCAB
from quadrules.sources.tables import read_feed, table_path

from .conftest import SMALL
from .helpers import bag

BEGAN = datetime(2026, 9, 1)


def possible_facts():
    """Facts about two questions with a common proposal, and answers with a common line."""
    v = VOCAB
    facts = [("q2", v.label, "no rule reads it"), ("q1", v.type, v.qua_class), ("a", v.weight, "Indispensable"), ("f", v.weight, "Unacceptable")]
    for question, proposals in {"q1": "abc", "q2": "cdef"}.items():
        facts += [(question, v.proposal, p) for p in proposals]
    facts += [(p, v.correction, "1.0" if p == "b" else "1") for p in "abcd"]
    for answer, question, ticked in (("x y", "q1", "abf"), ("z", "q2", "cde"), ("w", "q2", "d")):
        facts += [(answer, v.type, v.answer_class), (answer, v.corresponds, question)]
        for p in ticked:
            facts += [(answer + p, v.part_of, answer), (answer + p, v.rightly if p in "abcd" else v.wrongly, p)]
    facts += [("zc", v.part_of, "w"), ("w", v.corresponds, "q1")]
    return [(*f, "g1") for f in facts] + [(*f, None) for f in facts[::6]]


def test_first_and_last_states_of_the_tables(spark):
    periods = result_history.result_history(spark, SMALL).cache()
    base, keys = base_quads(spark, SMALL), ["answer", "rule", "result"]
    states = {
        "from_seq is null": base.distinct(),
        "to_seq is null": apply_changes(base, read_feed(spark, table_path(SMALL, "quad_feed"))),
    }
    for held, state in states.items():
        want = results_of(prog.derive(spark, state)).select(*keys)
        assert bag(periods.where(held).select(*keys).collect()) == bag(want.collect())
