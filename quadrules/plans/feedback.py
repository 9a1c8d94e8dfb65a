"""Correction sheets of answers, and what they tell about the question bank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.terms import num
from ..operators.patterns import Facts
from ..schema import VOCAB
from ..sources.tables import read_quads, table_path
from .oracle import expand_num


def _any(test: Column) -> Column:
    """Whether a row of the group passes the test."""
    return F.coalesce(F.bool_or(test), F.lit(False))


def correction_sheets(quads: DataFrame) -> DataFrame:
    """A row for each answer and proposal of its question, with how the proposal was ticked.

    ``right`` tells whether the bank calls the proposal right, ``missed`` whether it is right
    and wasn't rightly ticked, ``eliminating`` whether it alone makes the answer strongly
    wrong. The bank's facts are joined to each other before the answers, so an answer costs
    one join with its question and one with its ticks.
    """
    v, facts = VOCAB, Facts(quads)
    p, o = F.col("p"), F.col("o")
    marks = (
        quads.where(p.isin(v.correction, v.weight))
        .groupBy(F.col("s").alias("proposal"))
        .agg(
            _any((p == v.correction) & (num(o) == 1)).alias("right"),
            (
                _any((p == v.correction) & (o == "1"))
                & _any((p == v.weight) & (o == "Indispensable"))
            ).alias("indispensable"),
            _any((p == v.weight) & (o == "Unacceptable")).alias("unacceptable"),
        )
    )
    bank = facts.match(v.proposal, "question", "proposal", where=o.isNotNull()).distinct()
    ticks = (
        quads.where(p.isin(v.rightly, v.wrongly))
        .select(F.col("s").alias("line"), o.alias("proposal"), (p == v.rightly).alias("rightly"))
        .join(facts.match(v.part_of, "line", "answer"), "line")
        .groupBy("answer", "proposal")
        .agg(
            F.bool_or("rightly").alias("rightly_ticked"),
            F.bool_or(~F.col("rightly")).alias("wrongly_ticked"),
        )
    )
    sheets = (
        facts.match(v.corresponds, "answer", "question")
        .distinct()
        .join(bank.join(marks, "proposal", "left"), "question")
        .join(ticks, ["answer", "proposal"], "left")
        .na.fill(False)
    )
    rightly, wrongly = F.col("rightly_ticked"), F.col("wrongly_ticked")
    return sheets.select(
        "answer",
        "question",
        "proposal",
        "rightly_ticked",
        "wrongly_ticked",
        "right",
        (~rightly & F.col("right")).alias("missed"),
        ((wrongly & F.col("unacceptable")) | (~rightly & F.col("indispensable"))).alias("eliminating"),
    )


def doubtful_corrections(sheets: DataFrame) -> DataFrame:
    """For each proposal, whether the better answers treat it against its correction.

    An answer is as good as the number of the question's other proposals that it handled:
    ticked if right, left alone if not.
    """
    ticked = F.col("rightly_ticked") | F.col("wrongly_ticked")
    handled = (ticked == F.col("right")).cast("long")
    of_answer = Window.partitionBy("answer", "question")
    rows = sheets.select(
        "question",
        "proposal",
        "right",
        ticked.alias("ticked"),
        (F.sum(handled).over(of_answer) - handled).alias("others"),
    )
    totals = rows.groupBy("question", "proposal").agg(
        F.bool_or("right").alias("right"),
        F.count(F.lit(1)).alias("n_answers"),
        F.count_if("ticked").alias("n_ticked"),
        F.avg(F.when(F.col("ticked"), F.col("others"))).alias("others_ticked"),
        F.avg(F.when(~F.col("ticked"), F.col("others"))).alias("others_unticked"),
    )
    better = F.col("others_ticked") - F.col("others_unticked")
    against = F.when(F.col("right"), better < 0).otherwise(better > 0)
    return totals.withColumn("suspect", F.coalesce(against, F.lit(False)))


def answer_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correction sheet of every answer."""
    return correction_sheets(read_quads(spark, table_path(data_dir, "quads"))).drop("right")


def answer_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposals with how good answers treat them, and those whose correction looks wrong."""
    return doubtful_corrections(correction_sheets(read_quads(spark, table_path(data_dir, "quads"))))


# Reference SQL (DuckDB) over the view ``quads``.
_SHEETS_SQL = expand_num("""
WITH pairs AS (
  SELECT DISTINCT a.s AS answer, a.o AS question, b.o AS proposal FROM quads a JOIN quads b ON a.o = b.s
  WHERE a.p = 'urn:quiz#correspond_to_question' AND b.p = 'urn:quiz#has_for_proposal_of_answer'
    AND b.o IS NOT NULL),
ticks AS (SELECT DISTINCT l.o AS answer, t.o AS proposal, t.p FROM quads l JOIN quads t ON t.s = l.s
          WHERE l.p = 'urn:quiz#is_part_of'),
sheet AS (
  SELECT *,
    EXISTS (FROM ticks t WHERE t.answer = x.answer AND t.proposal = x.proposal
            AND t.p = 'urn:quiz#has_rightly_ticked') AS rightly_ticked,
    EXISTS (FROM ticks t WHERE t.answer = x.answer AND t.proposal = x.proposal
            AND t.p = 'urn:quiz#has_wrongly_ticked') AS wrongly_ticked,
    proposal IN (SELECT s FROM quads q WHERE p = 'urn:quiz#has_for_correction' AND NUM(q.o) = 1) AS is_right,
    proposal IN (SELECT s FROM quads WHERE p = 'urn:quiz#has_for_correction' AND o = '1') AS exactly_right,
    proposal IN (SELECT s FROM quads WHERE p = 'urn:quiz#has_for_weight_of_correction'
                 AND o = 'Indispensable') AS needed,
    proposal IN (SELECT s FROM quads WHERE p = 'urn:quiz#has_for_weight_of_correction'
                 AND o = 'Unacceptable') AS barred
  FROM pairs x)
""")

ANSWER_FEEDBACK_SQL = _SHEETS_SQL + """
SELECT answer, question, proposal, rightly_ticked, wrongly_ticked,
  NOT rightly_ticked AND is_right AS missed,
  (wrongly_ticked AND barred) OR (NOT rightly_ticked AND exactly_right AND needed) AS eliminating
FROM sheet"""

ANSWER_KEY_CHECK_SQL = _SHEETS_SQL + """
, h AS (SELECT *, (rightly_ticked OR wrongly_ticked) AS ticked, ticked = is_right AS handled FROM sheet),
o AS (SELECT a.question, a.proposal, a.is_right, a.ticked,
        (SELECT count(*) FROM h b WHERE b.answer = a.answer AND b.question = a.question
         AND b.proposal <> a.proposal AND b.handled) AS others FROM h a),
t AS (SELECT question, proposal, is_right, count(*) AS n_answers, count(*) FILTER (ticked) AS n_ticked,
        avg(others) FILTER (ticked) AS x, avg(others) FILTER (NOT ticked) AS y FROM o GROUP BY ALL)
SELECT *, coalesce(CASE WHEN is_right THEN x < y ELSE x > y END, false) AS suspect FROM t"""
