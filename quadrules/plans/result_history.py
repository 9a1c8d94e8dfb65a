"""The periods in which each score result held while changes arrived.

The program isn't run for every state. Instead, each answer, line, question and proposal is
split into versions, one from every change that concerns it to the next. A version's facts are
those of its time, and they name the versions that the other things had then. One run of the
program over the versions scores every answer at all times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import VOCAB
from ..session import new_work_path
from ..sources.tables import read_feed, read_quads, table_path
from . import program as prog
from .history import fact_periods
from .scoring import results_of

START = -1  # before the first change
NEVER = 2**63 - 1  # the end of what still holds


def _changes(facts: DataFrame, thing: str = "s") -> DataFrame:
    """``thing, at``: when facts about the thing begin or end."""
    times = F.explode(F.array("begin", "end")).alias("at")
    return facts.select(F.col(thing).alias("thing"), times).where(F.col("at") < NEVER)


def _changes_of_parts(links: DataFrame, thing: str, part: str, parts: DataFrame) -> DataFrame:
    """``thing, at``: when a part changes while it is linked to the thing."""
    return (
        links.select(F.col(thing).alias("whole"), F.col(part).alias("thing"), "begin", "end")
        .join(parts.select("thing", "at"), "thing")
        .where("at >= begin and at < end")
        .select(F.col("whole").alias("thing"), "at")
    )


def _versions(*changes: DataFrame) -> DataFrame:
    """``thing, at, until, version``: the stretches between changes. The version's name holds all three."""
    points = reduce(DataFrame.unionByName, changes).where("thing is not null").distinct()
    following = F.lead("at").over(Window.partitionBy("thing").orderBy("at"))
    return points.withColumn("until", F.coalesce(following, F.lit(NEVER))).withColumn(
        "version", F.concat_ws(" ", "at", "until", "thing")
    )


def _facts_of(
    facts: DataFrame, owners: DataFrame, owner: str = "s", parts: DataFrame | None = None
) -> DataFrame:
    """``s, p, o`` for every version of the owners, naming the versions of ``parts``.

    A part without versions has no facts at that time and keeps its own name.
    """
    other = "o" if owner == "s" else "s"
    rows = (
        facts.join(owners.withColumnRenamed("thing", owner), owner)
        .where("at >= begin and at < end")
        .select(F.col("version").alias(owner), "p", other, "at")
    )
    if parts is not None:
        named = parts.select("thing", F.col("at").alias("since"), "until", F.col("version").alias("then"))
        in_time = (F.col("at") >= F.col("since")) & (F.col("at") < F.col("until"))
        rows = rows.join(named, (F.col(other) == F.col("thing")) & in_time, "left").withColumn(
            other, F.coalesce("then", other)
        )
    return rows.select("s", "p", "o")


def versioned_facts(spark: SparkSession, periods: DataFrame, folder: str) -> DataFrame:
    """The facts that scoring reads, for every version of the things they are about.

    Versions are written to ``folder``, as several steps read them. An answer has as many
    versions as changes concern it, so only answers and questions that change cost more than
    in a plain run.
    """
    v = VOCAB
    of_question = (F.col("p") == v.n_proposals) | ((F.col("p") == v.type) & (F.col("o") == v.qua_class))
    of_answer = F.col("p").isin(v.n_wrong, v.n_missed, v.discordance, v.strongly_wrong) | (
        (F.col("p") == v.type) & (F.col("o") == v.answer_class)
    )
    read = [v.correction, v.weight, v.proposal, v.rightly, v.wrongly, v.part_of, v.corresponds]
    facts = periods.where(F.col("p").isin(read) | of_question | of_answer).select(
        "s",
        "p",
        "o",
        F.coalesce("from_seq", F.lit(START)).alias("begin"),
        F.coalesce("to_seq", F.lit(NEVER)).alias("end"),
    )
    facts = prog.materialize_frame(spark, facts, f"{folder}/facts")

    def about(*predicates: str) -> DataFrame:
        return facts.where(F.col("p").isin(*predicates))

    def kept(name: str, *changes: DataFrame) -> DataFrame:
        return prog.materialize_frame(spark, _versions(*changes), f"{folder}/{name}")

    marks, bank, ticks = about(v.correction, v.weight), about(v.proposal), about(v.rightly, v.wrongly)
    links, parts = about(v.corresponds), about(v.part_of)
    proposals = kept("proposals", _changes(marks))
    questions = kept(
        "questions",
        _changes(bank),
        _changes(facts.where(of_question)),
        _changes_of_parts(bank, "s", "o", proposals),
    )
    lines = kept("lines", _changes(ticks), _changes_of_parts(ticks, "s", "o", proposals))
    answers = kept(
        "answers",
        _changes(links),
        _changes(facts.where(of_answer)),
        _changes(parts, "o"),
        _changes_of_parts(links, "s", "o", questions),
        _changes_of_parts(parts, "o", "s", lines),
    )
    return reduce(
        DataFrame.unionByName,
        [
            _facts_of(marks, proposals),
            _facts_of(bank, questions, parts=proposals),
            _facts_of(facts.where(of_question), questions),
            _facts_of(ticks, lines, parts=proposals),
            _facts_of(links, answers, parts=questions),
            _facts_of(parts, answers, owner="o", parts=lines),
            _facts_of(facts.where(of_answer), answers),
        ],
    )


def result_periods(spark: SparkSession, base: DataFrame, feed: DataFrame) -> DataFrame:
    """``answer, rule, result, from_seq, from_at, to_seq, to_at``: a row for each unbroken period.

    Null as the beginning means that the result held before the first change, null as the
    end that it still holds. Sequence numbers are 0 or more.
    """
    folder = new_work_path(spark, "result-history")
    derived = prog.derive(spark, versioned_facts(spark, fact_periods(base, feed), folder))
    prog.delete_folder(spark, folder)  # the program has written all it derived
    name = F.split("answer", " ", 3)
    held = results_of(derived).select(
        name[2].alias("answer"),
        "rule",
        "result",
        name[0].cast("long").alias("at"),
        name[1].cast("long").alias("until"),
    )
    in_order = Window.partitionBy("answer", "rule", "result").orderBy("at")
    begins = ~F.col("at").eqNullSafe(F.lag("until").over(in_order))
    runs = (
        held.withColumn("begins", begins.cast("int"))
        .withColumn("run", F.sum("begins").over(in_order))
        .groupBy("answer", "rule", "result", "run")
        .agg(F.min("at").alias("at"), F.max("until").alias("until"))
        .select(
            "answer",
            "rule",
            "result",
            F.nullif("at", F.lit(START)).alias("from_seq"),
            F.nullif("until", F.lit(NEVER)).alias("to_seq"),
        )
    )
    arrived = feed.groupBy("seq").agg(F.min("loaded_at").alias("at"))
    for end in ("from", "to"):
        runs = runs.join(arrived.toDF(f"{end}_seq", f"{end}_at"), f"{end}_seq", "left")
    return runs.select("answer", "rule", "result", "from_seq", "from_at", "to_seq", "to_at")


def result_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods of all score results, from the quad table through all of its changes."""
    return result_periods(
        spark,
        read_quads(spark, table_path(data_dir, "quads")),
        read_feed(spark, table_path(data_dir, "quad_feed")),
    )
