"""Which answers are scored again after a change, and what a change of facts does to scores."""

from quadrules.plans.affected import affected_answers
from quadrules.schema import VOCAB as V


def test_a_change_touches_only_answers_that_rest_on_it(spark, quads):
    # Made-up answers a and b to the question q, each with a line that ticks the proposal p.
    rows = [("q", V.proposal, "p"), ("p", V.correction, "1")]
    for a in "ab":
        rows += [(a, V.corresponds, "q"), (f"{a}/l", V.part_of, a), (f"{a}/l", V.rightly, "p")]
    store = quads(rows)

    def touched(*changes):
        return {r.answer for r in affected_answers(store, quads(list(changes))).collect()}

    assert touched(("a", V.corresponds, "q"), ("a/l", V.part_of, "a"), ("a/l", V.rightly, "p")) == {"a"}
    assert touched(("b/l", V.rightly, "p")) == {"b"}
    assert touched(("p", V.correction, "1")) == {"a", "b"}
    assert touched(("q", V.proposal, "p")) == {"a", "b"}
    assert touched(("gone/l", V.part_of, "gone")) == {"gone"}
