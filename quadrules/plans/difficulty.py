"""Question difficulty and answer ability from tick outcomes (a Rasch model).

Responses: for every answer and every proposal of its question whose correction reads
as 0 or 1, the answer decided right when it ticked a right proposal or left a wrong one
unticked (a tick is any rightly or wrongly ticked row of one of its lines). Per
(answer, question) the responses collapse to ``n`` decisions and ``k`` right ones.

Model: P(right) = sigmoid(ability(answer) - difficulty(question)), with a standard
normal prior on both (so an answer with all decisions right still gets a finite
ability). Fitting: simultaneous Newton steps on the log posterior until they settle.

An answer to a single question has the same ability as every other one with as many right
decisions there. Such answers are counted once, and their few abilities lie in the row of
their question, so a step over them moves no rows between tasks. Answers to several questions
keep rows of their own: they cost two joins and two aggregations a step. Estimates are written
to the work folder and read back, which keeps the plan short.
"""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.terms import num
from ..schema import VOCAB
from ..session import new_work_path
from ..sources.tables import read_quads, table_path
from . import program as prog


def response_cells(quads: DataFrame) -> DataFrame:
    """(answer, question, n, k): decisions and right decisions per answer."""
    v = VOCAB
    link = quads.where(F.col("p") == v.corresponds).select(
        F.col("s").alias("answer"), F.col("o").alias("question")
    ).distinct()
    props = quads.where(F.col("p") == v.proposal).select(
        F.col("s").alias("question"), F.col("o").alias("proposal")
    ).distinct()
    corr = (
        quads.where(F.col("p") == v.correction)
        .select(F.col("s").alias("proposal"), num("o").alias("c"))
        .where(F.col("c").isin(0.0, 1.0))
        .groupBy("proposal")
        .agg(F.min("c").alias("c"), F.max("c").alias("c_max"))
        .where(F.col("c") == F.col("c_max"))
        .select("proposal", "c")
    )
    lines = quads.where(F.col("p") == v.part_of).select(
        F.col("s").alias("line"), F.col("o").alias("answer")
    )
    ticks = quads.where(F.col("p").isin(v.rightly, v.wrongly)).select(
        F.col("s").alias("line"), F.col("o").alias("proposal")
    )
    ticked = lines.join(ticks, "line").select("answer", "proposal").distinct()
    ticked = ticked.withColumn("ticked", F.lit(True))
    decisions = (
        link.join(props.join(corr, "proposal"), "question")
        .join(ticked, ["answer", "proposal"], "left")
        .select(
            "answer",
            "question",
            (
                (F.col("ticked").isNotNull() & (F.col("c") == 1.0))
                | (F.col("ticked").isNull() & (F.col("c") == 0.0))
            ).cast("int").alias("right"),
        )
    )
    return decisions.groupBy("answer", "question").agg(
        F.count(F.lit(1)).alias("n"), F.sum("right").cast("long").alias("k")
    )


def _misfit(right: Column, n: Column, ability: Column, difficulty: Column) -> tuple[Column, Column]:
    """Slope and curvature of the log likelihood of ``right`` among ``n`` decisions."""
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(difficulty - ability))
    return right - n * p, n * p * (F.lit(1.0) - p)


def _stepped(estimate: Column, slope: Column, curvature: Column, prior_var: float) -> Column:
    return estimate + (slope - estimate / prior_var) / (curvature + 1.0 / prior_var)


def _total(items: Column, name: str) -> Column:
    """The sum of a field over items that each stand for ``answers`` answers."""
    return F.aggregate(items, F.lit(0.0), lambda total, x: total + x["answers"] * x[name])


def fit_rasch(
    spark: SparkSession,
    cells: DataFrame,
    work_path: str,
    steps: int | None = None,
    prior_var: float = 1.0,
    tolerance: float = 1e-3,
) -> tuple[DataFrame, DataFrame]:
    """Abilities (answer, ability) and difficulties (question, difficulty).

    Steps go on until no estimate changes by more than ``tolerance``, or for ``steps``.
    """

    def kept(rows: DataFrame, name: str) -> DataFrame:
        return prog.materialize_frame(spark, rows, os.path.join(work_path, name))

    cells = kept(cells, "cells")
    of_answer = kept(
        cells.groupBy("answer").agg(
            F.count(F.lit(1)).alias("questions"),
            *(F.min(c).alias(c) for c in ("question", "n", "k")),
        ),
        "answers",
    )
    alone = of_answer.where("questions = 1").drop("questions")
    several = of_answer.where("questions > 1").select("answer")
    shared = kept(cells.join(several, "answer"), "shared")
    # At most one group for each number of decisions and right ones, so a question has few.
    group = F.struct("n", "k", "answers", F.lit(0.0).alias("ability"))
    groups = (
        alone.groupBy("question", "n", "k")
        .agg(F.count(F.lit(1)).alias("answers"))
        .groupBy("question")
        .agg(F.collect_list(group).alias("groups"))
    )
    only_shared = shared.select("question").distinct().join(groups, "question", "left_anti")
    beta = groups.unionByName(only_shared, allowMissingColumns=True).select(
        "question", F.lit(0.0).alias("difficulty"), F.coalesce("groups", F.array()).alias("groups")
    )
    theta = several.withColumn("ability", F.lit(0.0))
    any_shared = not shared.isEmpty()

    def fitted(x: Column) -> Column:
        slope, curvature = _misfit(x["k"], x["n"], x["ability"], F.col("difficulty"))
        return F.struct(
            x["n"].alias("n"), x["k"].alias("k"), x["answers"].alias("answers"),
            x["ability"].alias("before"),
            _stepped(x["ability"], slope, curvature, prior_var).alias("ability"),
            slope.alias("g"), curvature.alias("h"),
        )

    for step in count() if steps is None else range(steps):
        old = F.col("difficulty")
        rows = beta.select("question", old, F.transform("groups", fitted).alias("x"))
        g, h = _total(F.col("x"), "g"), _total(F.col("x"), "h")
        if any_shared:
            pairs = shared.join(beta.select("question", "difficulty"), "question").join(
                theta.select("answer", "ability"), "answer"
            )
            slope, curvature = _misfit(F.col("k"), F.col("n"), F.col("ability"), old)
            pairs = pairs.select("answer", "question", "ability", slope.alias("g"), curvature.alias("h"))
            sums = [F.sum("g").alias("g"), F.sum("h").alias("h")]
            new = _stepped(F.col("ability"), F.col("g"), F.col("h"), prior_var)
            theta = kept(
                pairs.groupBy("answer", "ability").agg(*sums).select(
                    "answer", new.alias("ability"), F.abs(new - F.col("ability")).alias("change")
                ),
                f"theta={step}",
            )
            rows = rows.join(pairs.groupBy("question").agg(*sums), "question", "left")
            g, h = g + F.coalesce("g", F.lit(0.0)), h + F.coalesce("h", F.lit(0.0))
        new = _stepped(old, -g, h, prior_var)
        changes = F.transform("x", lambda x: F.abs(x["ability"] - x["before"]))
        groups = F.transform(
            "x", lambda x: F.struct(*(x[c].alias(c) for c in ("n", "k", "answers", "ability")))
        )
        beta = kept(
            rows.select(
                "question",
                new.alias("difficulty"),
                groups.alias("groups"),
                F.greatest(F.abs(new - old), F.array_max(changes)).alias("change"),
            ),
            f"beta={step}",
        )
        if steps is None:
            estimates = [beta, theta] if any_shared else [beta]
            if max(e.agg(F.max("change")).first()[0] or 0.0 for e in estimates) <= tolerance:
                break
    abilities = beta.select("question", F.inline("groups")).select("question", "n", "k", "ability")
    of_alone = alone.join(abilities, ["question", "n", "k"]).select("answer", "ability")
    return of_alone.unionByName(theta.select("answer", "ability")), beta.select("question", "difficulty")


def item_difficulty_of(spark: SparkSession, quads: DataFrame, steps: int | None = None) -> DataFrame:
    """One row per question and per answer: kind, id, estimate, decisions, right ones."""
    work = new_work_path(spark, "rasch")
    cells = response_cells(quads)
    theta, beta = fit_rasch(spark, cells, work, steps)
    cells = spark.read.parquet(os.path.join(work, "cells"))
    per_answer = cells.groupBy("answer").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    per_question = cells.groupBy("question").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    answers = theta.join(per_answer, "answer").select(
        F.lit("answer").alias("kind"), F.col("answer").alias("id"),
        F.col("ability").alias("estimate"), F.col("n").cast("long").alias("n_decisions"),
        F.col("k").cast("long").alias("n_right"),
    )
    questions = beta.join(per_question, "question").select(
        F.lit("question").alias("kind"), F.col("question").alias("id"),
        F.col("difficulty").alias("estimate"), F.col("n").cast("long").alias("n_decisions"),
        F.col("k").cast("long").alias("n_right"),
    )
    return questions.unionByName(answers)


def item_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difficulty per question and ability per answer from tick outcomes."""
    return item_difficulty_of(spark, read_quads(spark, table_path(data_dir, "quads")))
