"""The topic class hierarchy: transitive closure, type inheritance and rollups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import VOCAB
from ..session import new_work_path
from ..sources.tables import read_quads, table_path
from . import program as prog


def subclass_edges(quads: DataFrame) -> DataFrame:
    """Distinct (sub, super) edges of rdfs:subClassOf rows with a non-null object."""
    return (
        quads.where((F.col("p") == VOCAB.subclass) & F.col("o").isNotNull())
        .select(F.col("s").alias("sub"), F.col("o").alias("super"))
        .distinct()
    )


def transitive_closure(spark: SparkSession, edges: DataFrame, work_path: str) -> DataFrame:
    """All (sub, super) pairs joined by a chain of one or more edges, cycles included.

    Each round joins the pairs that the last one found with all pairs known so far, so the
    chains it covers are twice as long and the number of rounds is the logarithm of the
    longest one. Only new pairs are written, to a folder of their own in the work folder;
    plans stay short and a lost executor never forces a recompute of earlier rounds. The
    loop ends when a round finds nothing, which must happen as there are finitely many pairs.
    """
    new = edges.select("sub", "super").distinct()
    paths: list[str] = []
    while True:
        paths.append(os.path.join(work_path, f"round={len(paths)}"))
        new = prog.materialize_frame(spark, new, paths[-1])
        closure = spark.read.schema(new.schema).parquet(*paths)
        if new.isEmpty():
            return closure
        new = (
            new.withColumnRenamed("super", "mid")
            .join(closure.withColumnRenamed("sub", "mid"), "mid")
            .select("sub", "super")
            .distinct()
            .join(closure, ["sub", "super"], "left_anti")
        )


def class_closure_of(spark: SparkSession, quads: DataFrame) -> DataFrame:
    return transitive_closure(
        spark, subclass_edges(quads), new_work_path(spark, "class-closure")
    )


def class_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitive closure of the topic class hierarchy."""
    return class_closure_of(spark, read_quads(spark, table_path(data_dir, "quads")))


def inherited_types(quads: DataFrame, closure: DataFrame) -> DataFrame:
    """(s, class) for every direct type and every superclass of a direct type."""
    direct = quads.where((F.col("p") == VOCAB.type) & F.col("o").isNotNull()).select(
        "s", F.col("o").alias("class")
    )
    inherited = direct.join(
        closure.select(F.col("sub").alias("class"), F.col("super")), "class"
    ).select("s", F.col("super").alias("class"))
    return direct.unionByName(inherited).distinct()


def type_inheritance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed resource with all classes it belongs to, directly or by inheritance."""
    quads = read_quads(spark, table_path(data_dir, "quads"))
    return inherited_types(quads, class_closure_of(spark, quads))


def class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: its members (direct or inherited) and the answers given to them.

    Answers are counted through a join of members with question links; the distinct
    count is a two-phase aggregation, so a class holding most questions is spread over
    many tasks.
    """
    quads = read_quads(spark, table_path(data_dir, "quads"))
    types = inherited_types(quads, class_closure_of(spark, quads))
    members = types.groupBy("class").agg(F.countDistinct("s").alias("n_members"))
    links = quads.where(F.col("p") == VOCAB.corresponds).select(
        F.col("s").alias("answer"), F.col("o").alias("s")
    )
    answers = (
        types.join(links, "s")
        .groupBy("class")
        .agg(F.countDistinct("answer").alias("n_answers"))
    )
    return members.join(answers, "class", "left").select(
        "class",
        "n_members",
        F.coalesce(F.col("n_answers"), F.lit(0)).cast("long").alias("n_answers"),
    )


# Reference SQL (DuckDB): the closure as a recursive CTE (UNION removes repeats, so
# cycles terminate), then inherited types and the rollup.
CLOSURE_CTE_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT s AS sub, o AS super FROM quads
  WHERE p = 'http://www.w3.org/2000/01/rdf-schema#subClassOf' AND o IS NOT NULL),
closure(sub, super) AS (
  SELECT sub, super FROM edges
  UNION
  SELECT c.sub, e.super FROM closure c JOIN edges e ON c.super = e.sub),
types AS (
  SELECT DISTINCT s, class FROM (
    SELECT s, o AS class FROM quads
    WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o IS NOT NULL
    UNION ALL
    SELECT t.s, c.super FROM quads t JOIN closure c ON t.o = c.sub
    WHERE t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'))
"""
CLASS_CLOSURE_SQL = CLOSURE_CTE_SQL + "SELECT sub, super FROM closure"
TYPE_INHERITANCE_SQL = CLOSURE_CTE_SQL + "SELECT s, class FROM types"
CLASS_ROLLUP_SQL = CLOSURE_CTE_SQL + """
, members AS (SELECT class, count(DISTINCT s) AS n_members FROM types GROUP BY class),
answers AS (
  SELECT t.class, count(DISTINCT l.s) AS n_answers
  FROM types t JOIN quads l ON l.o = t.s
  WHERE l.p = 'urn:quiz#correspond_to_question' GROUP BY t.class)
SELECT m.class, m.n_members, coalesce(a.n_answers, 0) AS n_answers
FROM members m LEFT JOIN answers a USING (class)"""
