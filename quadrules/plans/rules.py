"""The 18 exam-scoring rules.

Each rule has a body (triple patterns joined on shared variables, numeric and literal
object tests, negation as anti-joins, counts as aggregations) that produces binding rows,
and a head that turns every binding row into quads whose graph is the rule's name.

Semantics: the quad table is a bag. Matching ignores the graph; strings compare exactly;
repeated facts multiply in joins and counts, except in rules 9-11, which emit one pair
of quads per distinct answer. Numeric tests use ``num`` (see ``functions.terms``).

Scale notes. Answers, lines and ticks grow with the data; the question bank is smaller
but grows too, so no side is broadcast by hint: adaptive execution turns a join into a
broadcast join only when the runtime size of a side is measured below the threshold, and
splits skewed partitions (popular questions) otherwise. Counts are aggregated before
joins where that is exact (wrong ticks per line before joining lines to answers), so a
hot key costs one partial aggregate per task instead of one row per pair.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.templates import Head, const, var
from ..functions.terms import count_text, num, num_text
from ..operators.patterns import Facts, exists, not_exists
from ..schema import VOCAB, Vocabulary

Body = Callable[[Facts, Vocabulary], DataFrame]

# Among the predicates of a rule: it may read, or derive, any predicate.
ANY = "*"


@dataclass(frozen=True)
class Rule:
    """A named rule: body -> binding columns ``bound`` -> quads by ``heads``.

    ``negates`` holds the predicates whose facts must be complete before the rule runs,
    because it negates or counts them; ``reads`` those where more facts only add bindings.
    """

    name: str
    body: Body
    bound: tuple[str, ...]
    heads: tuple[Head, ...]
    stratum: int = 0
    layer: int = 0
    reads: frozenset[str] = field(default_factory=frozenset)
    negates: frozenset[str] = field(default_factory=frozenset)
    derives: frozenset[str] = field(default_factory=frozenset)
    text: str | None = None  # the body's SQL text, if the rule was given as one
    once: bool = False  # emits no quad twice

    def may_repeat(self) -> bool:
        """Whether bindings that differ can give the same quad although none may be emitted twice."""
        every = all(set(self.bound) <= h.variables() for h in self.heads)
        return self.once and not (every and len(set(self.heads)) == len(self.heads))

    def bindings(self, facts: Facts, vocab: Vocabulary = VOCAB) -> DataFrame:
        return self.body(facts, vocab)


# ---------------------------------------------------------------- shared patterns


def _answer_lines(f: Facts, v: Vocabulary) -> DataFrame:
    """(line, answer) for every is_part_of row."""
    return f.match(v.part_of, "line", "answer")


def _rightly_ticked(f: Facts, v: Vocabulary) -> DataFrame:
    """(answer, proposal) pairs with a line of the answer rightly ticking the proposal."""
    ticks = f.match(v.rightly, "line", "proposal")
    return _answer_lines(f, v).join(ticks, "line").select("answer", "proposal")


def _answer_question(f: Facts, v: Vocabulary) -> DataFrame:
    return f.match(v.corresponds, "answer", "question")


# ---------------------------------------------------------------- rule bodies


def proposals_per_question(f: Facts, v: Vocabulary) -> DataFrame:
    """Rule 1: number of proposal rows of each question (non-null objects)."""
    props = f.match(v.proposal, "question", "proposal")
    return props.groupBy("question").agg(count_text(F.count("proposal")).alias("np"))


def wrong_ticks_per_answer(f: Facts, v: Vocabulary) -> DataFrame:
    """Rule 2: number of (is_part_of, has_wrongly_ticked) row pairs per answer."""
    per_line = (
        f.match(v.wrongly, "line", None).groupBy("line").agg(F.count(F.lit(1)).alias("k"))
    )
    return (
        _answer_lines(f, v)
        .join(per_line, "line")
        .groupBy("answer")
        .agg(count_text(F.sum("k")).alias("nw"))
    )


def missed_right_ticks_per_answer(f: Facts, v: Vocabulary) -> DataFrame:
    """Rule 3: right proposals (correction numerically 1) of the answer's question that
    no line of the answer rightly ticked, counted per answer over all chains."""
    right = f.match(v.correction, "proposal", None, where=num(F.col("o")) == 1)
    props = f.match(v.proposal, "question", "proposal").join(right, "proposal")
    chains = _answer_question(f, v).join(props, "question")
    missed = not_exists(chains, _rightly_ticked(f, v), ["answer", "proposal"])
    return missed.groupBy("answer").agg(count_text(F.count(F.lit(1))).alias("nm"))


def zero_discordance(f: Facts, v: Vocabulary) -> DataFrame:
    """Rule 4: typed answers with neither a wrong-tick nor a missed-tick count."""
    typed = f.match(v.type, "answer", None, where=F.col("o") == v.answer_class)
    counted = f.match(v.n_wrong, "answer", None).unionByName(
        f.match(v.n_missed, "answer", None)
    )
    return not_exists(typed, counted, "answer")


def summed_discordance(f: Facts, v: Vocabulary) -> DataFrame:
    """Rule 5: wrong + missed counts, for every pair of count rows of an answer."""
    wrong = f.match(v.n_wrong, "answer", "nw")
    missed = f.match(v.n_missed, "answer", "nm")
    return wrong.join(missed, "answer").select(
        "answer", num_text(num("nw") + num("nm")).alias("count")
    )


def wrong_only_discordance(f: Facts, v: Vocabulary) -> DataFrame:
    """Rule 6: the wrong-tick count of answers without a missed-tick count."""
    wrong = f.match(v.n_wrong, "answer", "nw")
    return not_exists(wrong, f.match(v.n_missed, "answer", None), "answer")


def missed_only_discordance(f: Facts, v: Vocabulary) -> DataFrame:
    """Rule 7: the missed-tick count of answers without a wrong-tick count."""
    missed = f.match(v.n_missed, "answer", "nm")
    return not_exists(missed, f.match(v.n_wrong, "answer", None), "answer")


def full_marks(f: Facts, v: Vocabulary) -> DataFrame:
    """Rule 8: every discordance row that is numerically 0."""
    return f.match(v.discordance, "answer", None, where=num(F.col("o")) == 0)


def ticked_unacceptable(f: Facts, v: Vocabulary) -> DataFrame:
    """Rule 9: distinct answers with a line that wrongly ticked an 'Unacceptable'
    proposal. Existence tests are semi-joins, so no pair is ever multiplied out."""
    unacceptable = f.match(v.weight, "proposal", None, where=F.col("o") == "Unacceptable")
    bad_lines = exists(f.match(v.wrongly, "line", "proposal"), unacceptable, "proposal")
    return exists(_answer_lines(f, v), bad_lines, "line").select("answer").distinct()


def missed_indispensable(f: Facts, v: Vocabulary) -> DataFrame:
    """Rule 10: distinct answers whose question has a proposal with correction exactly
    '1' and weight exactly 'Indispensable' that no line of the answer rightly ticked.

    Only existence matters until the final distinct, so repeated rows are never removed
    on the way (semi- and anti-joins do not multiply rows; each removal would cost a
    shuffle)."""
    right = f.match(v.correction, "proposal", None, where=F.col("o") == "1")
    indispensable = f.match(
        v.weight, "proposal", None, where=F.col("o") == "Indispensable"
    )
    key = exists(right, indispensable, "proposal")
    props = exists(f.match(v.proposal, "question", "proposal"), key, "proposal")
    chains = _answer_question(f, v).join(props, "question").select("answer", "proposal")
    missed = not_exists(chains, _rightly_ticked(f, v), ["answer", "proposal"])
    return missed.select("answer").distinct()


def qua_with_discordance(f: Facts, v: Vocabulary) -> DataFrame:
    """Rule 11: distinct answers to QUA-typed questions with discordance above 0."""
    qua = f.match(v.type, "question", None, where=F.col("o") == v.qua_class)
    positive = f.match(v.discordance, "answer", None, where=num(F.col("o")) > 0)
    linked = exists(_answer_question(f, v), qua, "question")
    return exists(linked, positive, "answer").select("answer").distinct()


@dataclass(frozen=True)
class CountsTest:
    """Shape of the result rules 12-18: an answer's discordance row, its question link
    and the question's proposal-count row, with tests on both numbers and an optional
    exclusion of strongly wrong answers."""

    disc_test: Callable
    nprop_test: Callable
    unless_strongly_wrong: bool

    def condition(self, dv, nv, strongly):
        cond = self.disc_test(dv) & self.nprop_test(nv)
        if self.unless_strongly_wrong:
            cond = cond & ~strongly
        return cond


def counted_answers(f: Facts, v: Vocabulary, with_strongly_wrong: bool) -> DataFrame:
    """Every combination (discordance row, question link, proposal-count row) of an
    answer as ``(answer, dv, nv[, strongly])``: the join the result rules share.

    ``strongly`` marks answers with a (A, stronglyWrong, 'true') row. It comes from a
    left join with the distinct strongly wrong answers, so it never multiplies rows.
    """
    disc = f.match(v.discordance, "answer", "d").select(
        "answer", num("d").alias("dv")).where(F.col("dv").isNotNull())
    nprops = f.match(v.n_proposals, "question", "k").select(
        "question", num("k").alias("nv")).where(F.col("nv").isNotNull())
    rows = disc.join(_answer_question(f, v), "answer").join(nprops, "question")
    rows = rows.select("answer", "dv", "nv")
    if with_strongly_wrong:
        strongly = (
            f.match(v.strongly_wrong, "answer", None, where=F.col("o") == "true")
            .distinct()
            .withColumn("strongly", F.lit(True))
        )
        rows = rows.join(strongly, "answer", "left").select(
            "answer", "dv", "nv", F.coalesce("strongly", F.lit(False)).alias("strongly")
        )
    return rows


def _result_by_counts(test: CountsTest) -> Body:
    """Result rules 12-18 on their own: the shared join filtered by the rule's tests."""

    def body(f: Facts, v: Vocabulary) -> DataFrame:
        rows = counted_answers(f, v, test.unless_strongly_wrong)
        strongly = F.col("strongly") if test.unless_strongly_wrong else F.lit(False)
        return rows.where(test.condition(F.col("dv"), F.col("nv"), strongly)).select(
            "answer"
        )

    body.counts_test = test
    return body


# ---------------------------------------------------------------- shared evaluation
#
# Rules of one group that read the same join pipeline are evaluated together: the
# pipeline runs once and yields one row per answer with the binding columns of every
# member and a condition per member; each member's heads are emitted where its
# condition holds. Equality with the separate bodies above is part of the tests.


def tick_counts_family(f: Facts, v: Vocabulary) -> DataFrame:
    """Rules 2 and 9 together: per line the number of wrong ticks and whether one of
    them hit an 'Unacceptable' proposal, then per answer the sum and the flag.

    Columns: answer, nw (rule 2 binding), keep_rule2, keep_rule9.
    """
    unacceptable = (
        f.match(v.weight, "proposal", None, where=F.col("o") == "Unacceptable")
        .distinct()
        .withColumn("bad", F.lit(True))
    )
    per_line = (
        f.match(v.wrongly, "line", "proposal")
        .join(unacceptable, "proposal", "left")
        .groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("k"),
            F.max(F.coalesce("bad", F.lit(False))).alias("bad"),
        )
    )
    per_answer = (
        _answer_lines(f, v)
        .join(per_line, "line")
        .groupBy("answer")
        .agg(F.sum("k").alias("k"), F.max("bad").alias("bad"))
    )
    return per_answer.select(
        "answer",
        count_text("k").alias("nw"),
        F.lit(True).alias("keep_rule2"),
        F.col("bad").alias("keep_rule9"),
    )


def question_chains_family(f: Facts, v: Vocabulary) -> DataFrame:
    """Rules 3 and 10 together: per proposal the number of corrections reading as 1
    (rule 3 counts every such chain) and whether it has correction exactly '1' and weight
    exactly 'Indispensable' (rule 10); one chain join, one anti-join with the rightly
    ticked proposals, one aggregation per answer.

    Columns: answer, nm (rule 3 binding), keep_rule3, keep_rule10.
    """
    flags = (
        f.quads.where(F.col("p").isin(v.correction, v.weight))
        .groupBy(F.col("s").alias("proposal"))
        .agg(
            F.count(F.when((F.col("p") == v.correction) & (num(F.col("o")) == 1), 1)).alias("m"),
            (
                F.max((F.col("p") == v.correction) & (F.col("o") == "1"))
                & F.max((F.col("p") == v.weight) & (F.col("o") == "Indispensable"))
            ).alias("key"),
        )
        .where((F.col("m") > 0) | F.col("key"))
    )
    props = f.match(v.proposal, "question", "proposal").join(flags, "proposal")
    chains = _answer_question(f, v).join(props, "question")
    missed = not_exists(chains, _rightly_ticked(f, v), ["answer", "proposal"])
    per_answer = missed.groupBy("answer").agg(
        F.sum("m").alias("m"), F.max("key").alias("key")
    )
    return per_answer.select(
        "answer",
        count_text("m").alias("nm"),
        (F.col("m") > 0).alias("keep_rule3"),
        F.col("key").alias("keep_rule10"),
    )


FAMILIES = {
    "tick_counts": (tick_counts_family, ("rule2", "rule9")),
    "question_chains": (question_chains_family, ("rule3", "rule10")),
}


# ---------------------------------------------------------------- the rule set


def _head(s: str, p: str, o, rule: str) -> Head:
    obj = var(o[2:-1]) if isinstance(o, str) and o.startswith("${") else const(o)
    return Head(var(s), const(p), obj, const(rule))


def scoring_rules(v: Vocabulary = VOCAB) -> list[Rule]:
    """The 18 rules of the exam-scoring program, with strata and declared layers.

    Strata follow the dependency graph: a rule runs after every rule whose predicate it
    reads or negates. Layers are the grouping the program was declared with, where rule
    12 shares a layer with rule 11 and therefore does not see its stronglyWrong quads.
    """
    def result(rule, value):
        return (_head("answer", v.result, value, rule),)

    def result_and_strongly_wrong(rule):
        return (
            _head("answer", v.result, "0", rule),
            _head("answer", v.strongly_wrong, "true", rule),
        )

    def rule(name, body, bound, heads, stratum, layer, reads, negates=()):
        derives = frozenset(h.p.value for h in heads)
        return Rule(name, body, tuple(bound), heads, stratum, layer,
                    frozenset(reads), frozenset(negates), derives,
                    once=name in ("rule9", "rule10", "rule11"))

    def eq(n):
        return lambda c: c == n

    def gt(n):
        return lambda c: c > n

    def between(low, high):
        return lambda c: (c > low) & (c < high)

    ans = ("answer",)
    base_links = (v.corresponds, v.n_proposals)
    return [
        rule("rule1", proposals_per_question, ("question", "np"),
             (_head("question", v.n_proposals, "${np}", "rule1"),), 1, 1, (), (v.proposal,)),
        rule("rule2", wrong_ticks_per_answer, ("answer", "nw"),
             (_head("answer", v.n_wrong, "${nw}", "rule2"),), 1, 1,
             (), (v.part_of, v.wrongly)),
        rule("rule3", missed_right_ticks_per_answer, ("answer", "nm"),
             (_head("answer", v.n_missed, "${nm}", "rule3"),), 1, 1,
             (), (v.corresponds, v.proposal, v.correction, v.part_of, v.rightly)),
        rule("rule4", zero_discordance, ans,
             (_head("answer", v.discordance, "0", "rule4"),), 2, 2,
             (v.type,), (v.n_wrong, v.n_missed)),
        rule("rule5", summed_discordance, ("answer", "count"),
             (_head("answer", v.discordance, "${count}", "rule5"),), 2, 2,
             (v.n_wrong, v.n_missed)),
        rule("rule6", wrong_only_discordance, ("answer", "nw"),
             (_head("answer", v.discordance, "${nw}", "rule6"),), 2, 2,
             (v.n_wrong,), (v.n_missed,)),
        rule("rule7", missed_only_discordance, ("answer", "nm"),
             (_head("answer", v.discordance, "${nm}", "rule7"),), 2, 2,
             (v.n_missed,), (v.n_wrong,)),
        rule("rule8", full_marks, ans, result("rule8", "1"), 3, 3, (v.discordance,)),
        rule("rule9", ticked_unacceptable, ans, result_and_strongly_wrong("rule9"), 1, 1,
             (v.part_of, v.wrongly, v.weight)),
        rule("rule10", missed_indispensable, ans, result_and_strongly_wrong("rule10"),
             1, 1, (v.corresponds, v.proposal, v.correction, v.weight),
             (v.part_of, v.rightly)),
        rule("rule11", qua_with_discordance, ans, result_and_strongly_wrong("rule11"),
             3, 3, (v.corresponds, v.type, v.discordance)),
        rule("rule12", _result_by_counts(CountsTest(eq(1), eq(5), True)), ans,
             result("rule12", "0.5"), 4, 3, (v.discordance,) + base_links,
             (v.strongly_wrong,)),
        rule("rule13", _result_by_counts(CountsTest(eq(2), eq(5), True)), ans,
             result("rule13", "0.2"), 4, 4, (v.discordance,) + base_links,
             (v.strongly_wrong,)),
        rule("rule14", _result_by_counts(CountsTest(eq(1), eq(4), True)), ans,
             result("rule14", "0.425"), 4, 4, (v.discordance,) + base_links,
             (v.strongly_wrong,)),
        rule("rule15", _result_by_counts(CountsTest(eq(2), eq(4), True)), ans,
             result("rule15", "0.1"), 4, 4, (v.discordance,) + base_links,
             (v.strongly_wrong,)),
        rule("rule16", _result_by_counts(CountsTest(gt(2), between(3, 6), False)), ans,
             result("rule16", "0"), 3, 4, (v.discordance,) + base_links),
        rule("rule17", _result_by_counts(CountsTest(eq(1), eq(3), True)), ans,
             result("rule17", "0.3"), 4, 4, (v.discordance,) + base_links,
             (v.strongly_wrong,)),
        rule("rule18", _result_by_counts(CountsTest(gt(1), eq(3), False)), ans,
             result("rule18", "0"), 3, 4, (v.discordance,) + base_links),
    ]


RULES = scoring_rules()
RULES_BY_NAME = {r.name: r for r in RULES}
