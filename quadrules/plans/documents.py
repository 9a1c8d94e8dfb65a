"""Nested records made from quads: the question bank as one document for each question."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import VOCAB, Vocabulary
from ..sources.tables import read_quads, table_path


def _values(p: str) -> Column:
    """Distinct objects of a predicate in ascending order; empty if there are none."""
    return F.sort_array(F.collect_set(F.when(F.col("p") == p, F.col("o"))))


def question_records(quads: DataFrame, v: Vocabulary = VOCAB) -> DataFrame:
    """``question, labels, classes, proposals`` for every subject of a proposal link.

    Every proposal is a struct ``proposal, corrections, weights``. A record is as large as its
    question, and sets are reduced in each task before the shuffle. Two aggregations and one
    join build all levels.
    """
    marks = (
        quads.where(F.col("p").isin(v.correction, v.weight))
        .groupBy(F.col("s").alias("o"))
        .agg(_values(v.correction).alias("corrections"), _values(v.weight).alias("weights"))
    )
    none = F.array().cast("array<string>")
    proposal = F.struct(
        F.col("o").alias("proposal"),
        F.coalesce("corrections", none).alias("corrections"),
        F.coalesce("weights", none).alias("weights"),
    )
    links = quads.where(F.col("p") == v.proposal).select("s", "p", "o").distinct().join(marks, "o", "left")
    links = links.select("s", "p", F.lit(None).cast("string").alias("o"), F.when(F.col("o").isNotNull(), proposal).alias("proposal"))
    about = quads.where(F.col("p").isin(v.label, v.type)).select("s", "p", "o")
    return (
        about.unionByName(links, allowMissingColumns=True)
        .groupBy(F.col("s").alias("question"))
        .agg(
            _values(v.label).alias("labels"),
            _values(v.type).alias("classes"),
            F.sort_array(F.collect_set("proposal")).alias("proposals"),
            F.max(F.col("p") == v.proposal).alias("asked"),
        )
        .where("asked")
        .drop("asked")
    )


def question_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The question bank as nested records."""
    return question_records(read_quads(spark, table_path(data_dir, "quads")))


# Reference SQL (DuckDB) over the view ``quads``.
def _list_sql(p: str, s: str) -> str:
    return f"coalesce((SELECT list_sort(list(DISTINCT o)) FROM quads x WHERE x.p = '{p}' AND x.s = {s} AND o IS NOT NULL), [])"


QUESTION_DOCUMENTS_SQL = f"""
SELECT q AS question, {_list_sql(VOCAB.label, "q")} AS labels, {_list_sql(VOCAB.type, "q")} AS classes,
  coalesce((SELECT list((proposal, corrections, weights) ORDER BY proposal) FROM (
    SELECT k.s, k.o AS proposal, {_list_sql(VOCAB.correction, "k.o")} AS corrections, {_list_sql(VOCAB.weight, "k.o")} AS weights
    FROM (SELECT DISTINCT s, o FROM quads WHERE p = '{VOCAB.proposal}' AND o IS NOT NULL) k) d WHERE d.s = q), []) AS proposals
FROM (SELECT DISTINCT s AS q FROM quads WHERE p = '{VOCAB.proposal}')"""
