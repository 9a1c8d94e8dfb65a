"""Applying the quad change feed: current facts, correction changes, score changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import QUAD_COLUMNS, VOCAB
from ..session import new_work_path
from ..sources.tables import read_feed, read_quads, table_path
from . import program as prog
from .affected import SCORING_PREDICATES, affected_answers, facts_of_answers
from .scoring import results_of

# A quad's newest event decides: its version is twice the sequence number (0 or more), plus
# one if the event adds the quad. Base quads count as added before every change.
BASE_VERSION = -1


def deduplicated(feed: DataFrame) -> DataFrame:
    """The feed with redelivered rows dropped: rows sharing a seq are one delivery."""
    return feed.dropDuplicates(["seq"])


def base_versions(base: DataFrame) -> DataFrame:
    return base.select(*QUAD_COLUMNS, F.lit(BASE_VERSION).cast("long").alias("version"))


def change_versions(feed: DataFrame) -> DataFrame:
    added = F.col("op").eqNullSafe("add").cast("long")
    return feed.select(*QUAD_COLUMNS, (F.col("seq") * 2 + added).alias("version"))


def newest_versions(versions: DataFrame, *more: Column) -> DataFrame:
    """One row per quad (null equal to null) with its highest version, and ``more`` aggregates.

    A redelivered row has the version of the first delivery, so it changes nothing. The
    buffer of the aggregation is one number, so Spark hashes and never sorts. Rows go to the
    task of their quad's hash first: most quads have one row, so an aggregation of what a
    task reads would hold nearly all of it in memory.
    """
    return versions.repartition(*QUAD_COLUMNS).groupBy(*QUAD_COLUMNS).agg(
        F.max("version").alias("version"), *more
    )


def is_present(version: Column) -> Column:
    return version.bitwiseAND(F.lit(1)) == 1


def present(versions: DataFrame) -> DataFrame:
    """The quads whose newest event added them."""
    return versions.where(is_present(F.col("version"))).select(*QUAD_COLUMNS)


def apply_changes(base: DataFrame, feed: DataFrame) -> DataFrame:
    """The set of quads present after applying the feed to the base quads."""
    return present(newest_versions(base_versions(base).unionByName(change_versions(feed))))


def feed_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts after applying the change feed to the base quads."""
    return apply_changes(
        read_quads(spark, table_path(data_dir, "quads")),
        read_feed(spark, table_path(data_dir, "quad_feed")),
    )


def correction_changes(feed: DataFrame) -> DataFrame:
    """Corrections replaced by the feed: a ``del`` directly followed (next seq among the
    proposal's correction rows) by an ``add`` in the same graph.

    The window is per proposal over its correction rows only, a handful per proposal.
    """
    rows = deduplicated(feed).where(F.col("p") == VOCAB.correction)
    w = Window.partitionBy("s").orderBy("seq")
    nxt = rows.select(
        "s", "g", "op", "o",
        F.lead("op").over(w).alias("next_op"),
        F.lead("g").over(w).alias("next_g"),
        F.lead("o").over(w).alias("next_o"),
        F.lead("event_at").over(w).alias("next_event_at"),
    )
    return nxt.where(
        (F.col("op") == "del") & (F.col("next_op") == "add") & F.col("g").eqNullSafe(F.col("next_g"))
    ).select(
        F.col("s").alias("proposal"),
        F.col("o").alias("old"),
        F.col("next_o").alias("new"),
        F.col("next_event_at").alias("changed_at"),
    )


def feed_correction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposals whose correction the feed replaced, with old and new value."""
    return correction_changes(read_feed(spark, table_path(data_dir, "quad_feed")))


def score_changes(base: DataFrame, feed: DataFrame) -> DataFrame:
    """``answer, rule, result, change``: results that appear or disappear when the feed is applied.

    Only answers that a changed quad can reach may change, so the program runs before and after
    the feed over the facts of these answers. A quad that ``base`` repeats counts as changed too:
    the facts after the feed are a set, and rules count repeated facts.
    """
    spark = base.sparkSession
    copies = F.count_if(F.col("version") == BASE_VERSION).alias("copies")
    versions = newest_versions(base_versions(base).unionByName(change_versions(feed)), copies)
    path = new_work_path(spark, "applied-feed")
    quads = prog.facts_by_predicate(spark, versions, path, set(SCORING_PREDICATES))
    quads = quads.where((F.col("copies") > 0) | is_present(F.col("version")))
    changed = quads.where(F.col("copies") != is_present(F.col("version")).cast("int"))
    answers = prog.materialize_frame(
        spark, affected_answers(quads, changed), new_work_path(spark, "affected-answers")
    )
    facts_path = new_work_path(spark, "affected-facts")
    facts = prog.facts_by_predicate(spark, facts_of_answers(quads, answers), facts_path, set(SCORING_PREDICATES))
    # Every row of the base quads, repeated ones included.
    held = facts.select(*QUAD_COLUMNS, F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).drop("col")
    # Lines shared with other answers bring parts of those; only complete ones count.
    before, after = (
        results_of(prog.derive(spark, side, prepare=False)).join(answers, "answer", "left_semi")
        for side in (held, present(facts))
    )
    for folder in (path, facts_path):
        prog.delete_folder(spark, folder)
    keys = ["answer", "rule", "result"]
    both = before.select(*keys, F.lit(1).alias("side")).unionByName(after.select(*keys, F.lit(2).alias("side")))
    sides = both.groupBy(*keys).agg(
        F.max((F.col("side") == 1).cast("int")).alias("b"),
        F.max((F.col("side") == 2).cast("int")).alias("a"),
    )
    return sides.where(F.col("a") != F.col("b")).select(
        *keys,
        F.when(F.col("a") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
    )


def results_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score results that appear or disappear when the feed is applied."""
    return score_changes(
        read_quads(spark, table_path(data_dir, "quads")),
        read_feed(spark, table_path(data_dir, "quad_feed")),
    )


# Reference SQL (DuckDB) over the views ``quads`` and ``quad_feed``.
APPLIED_QUADS_SQL = """
SELECT s, p, o, g FROM (
  SELECT s, p, o, g, arg_max(op, seq) AS op FROM (
    SELECT s, p, o, g, -9223372036854775808 AS seq, 'add' AS op FROM quads
    UNION ALL
    SELECT s, p, o, g, seq, op FROM (SELECT DISTINCT ON (seq) * FROM quad_feed))
  GROUP BY s, p, o, g)
WHERE op = 'add'"""

CORRECTION_CHANGES_SQL = """
WITH f AS (SELECT DISTINCT ON (seq) * FROM quad_feed
           WHERE p = 'urn:quiz#has_for_correction'),
n AS (SELECT s, g, op, o,
        lead(op) OVER w AS next_op, lead(g) OVER w AS next_g,
        lead(o) OVER w AS next_o, lead(event_at) OVER w AS next_event_at
      FROM f WINDOW w AS (PARTITION BY s ORDER BY seq))
SELECT s AS proposal, o AS old, next_o AS new, next_event_at AS changed_at
FROM n WHERE op = 'del' AND next_op = 'add' AND g IS NOT DISTINCT FROM next_g"""
