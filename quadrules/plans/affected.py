"""The answers whose scores may change with some facts, and the facts that score them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.patterns import exists
from ..schema import VOCAB
from .rules import RULES

# All that scoring reads or derives; a report may also read scores that lie in the base quads.
SCORING_PREDICATES = sorted(set().union(*(r.reads | r.negates | r.derives for r in RULES)))


def affected_answers(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Answers whose score may change with ``changes`` (columns ``s, p, o``).

    A changed fact touches the answer it is about, or the answer of the line it is about, or all
    answers to the question it is about (a correction change in the bank rescores every answer to
    that question) and those with a line that ticked the proposal it is about. A new answer
    to a question touches no other answer to it.
    """
    v = VOCAB

    def about(column: str, name: str, *predicates: str) -> DataFrame:
        return changes.where(F.col("p").isin(*predicates)).select(F.col(column).alias(name))

    def links(s: str, o: str, *predicates: str) -> DataFrame:
        return store.where(F.col("p").isin(*predicates)).select(F.col("s").alias(s), F.col("o").alias(o))

    proposals = about("s", "proposal", v.correction, v.weight).distinct()
    questions = (
        about("s", "question", v.proposal, v.n_proposals)
        .unionByName(changes.where((F.col("p") == v.type) & (F.col("o") == v.qua_class)).select(F.col("s").alias("question")))
        .unionByName(links("question", "proposal", v.proposal).join(proposals, "proposal").select("question"))
    )
    lines = about("s", "line", v.rightly, v.wrongly).unionByName(
        links("line", "proposal", v.rightly, v.wrongly).join(proposals, "proposal").select("line")
    )
    own = (v.corresponds, v.type, v.n_wrong, v.n_missed, v.discordance, v.strongly_wrong, v.result)
    return (
        about("s", "answer", *own)
        .unionByName(about("o", "answer", v.part_of))
        .unionByName(exists(links("line", "answer", v.part_of), lines, "line").select("answer"))
        .unionByName(exists(links("answer", "question", v.corresponds), questions, "question").select("answer"))
        .where("answer is not null")
        .distinct()
    )


def facts_of_answers(store: DataFrame, answers: DataFrame) -> DataFrame:
    """The quads every rule needs to score ``answers``: quads about the answers, their
    lines, their questions, those questions' proposals and the proposals the lines
    ticked."""
    v = VOCAB
    lines = store.where(F.col("p") == v.part_of).join(
        answers.select(F.col("answer").alias("o")), "o", "left_semi"
    ).select(F.col("s").alias("subject"))
    questions = store.where(F.col("p") == v.corresponds).join(
        answers.select(F.col("answer").alias("s")), "s", "left_semi"
    ).select(F.col("o").alias("subject"))
    proposals = store.where(F.col("p") == v.proposal).join(
        questions.select(F.col("subject").alias("s")), "s", "left_semi"
    ).select(F.col("o").alias("subject"))
    ticked = store.where(F.col("p").isin(v.rightly, v.wrongly)).join(
        lines.select(F.col("subject").alias("s")), "s", "left_semi"
    ).select(F.col("o").alias("subject"))
    subjects = (
        answers.select(F.col("answer").alias("subject"))
        .unionByName(lines)
        .unionByName(questions)
        .unionByName(proposals)
        .unionByName(ticked)
        .where(F.col("subject").isNotNull())
        .distinct()
    )
    return store.join(subjects.select(F.col("subject").alias("s")), "s", "left_semi")
