"""Profiling, validation and data-quality reports over the raw quad table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import QUAD_COLUMNS, VOCAB
from ..session import new_work_path
from ..sources.tables import read_quads, table_path


def _quads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_quads(spark, table_path(data_dir, "quads"))


def quads_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quad table as a set: one row per distinct (s, p, o, g), null equal to null.

    Quads go to the task of their hash before any are compared. Hardly one has a copy, so
    comparing what a task reads first would fill its memory with nearly all of it.
    """
    return _quads(spark, data_dir).repartition(*QUAD_COLUMNS).distinct()


def triples_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triples across graphs with the number of rows and of graphs carrying each."""
    return _quads(spark, data_dir).groupBy("s", "p", "o").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("g").alias("n_graphs")
    )


def quads_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct subjects and null objects per (graph, predicate)."""
    return _quads(spark, data_dir).groupBy("g", "p").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("s").alias("n_subjects"),
        F.count(F.when(F.col("o").isNull(), F.lit(1))).alias("n_null_o"),
    )


def preview_first_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` quads in (s, p, o, g) code-point order, nulls first.

    A top-k: each task keeps its own first ``n`` rows and only those reach the final
    merge, so the table is never sorted as a whole.
    """
    order = [F.col(c).asc_nulls_first() for c in QUAD_COLUMNS]
    return _quads(spark, data_dir).orderBy(*order).limit(n)


# ---------------------------------------------------------------- validation


def _blank(c: str):
    return F.col(c).isNull() | (F.regexp_replace(F.col(c), r"\s", "") == "")


def with_rejection_reason(quads: DataFrame) -> DataFrame:
    """Add ``reason``: the first of s, p, o that is null or only white space, else null."""
    reason = (
        F.when(_blank("s"), F.lit("null_or_blank_s"))
        .when(_blank("p"), F.lit("null_or_blank_p"))
        .when(_blank("o"), F.lit("null_or_blank_o"))
    )
    return quads.withColumn("reason", reason)


def ingest_quads(
    spark: SparkSession, quads: DataFrame, out_path: str
) -> tuple[DataFrame, DataFrame]:
    """Split quads into good rows and quarantined rows with their reason.

    Good rows are written under ``out_path/good`` partitioned by graph and predicate
    (so later jobs prune by predicate), rebalanced on those columns first so each folder
    gets few files while adaptive execution splits a hot graph over several tasks; bad
    rows under ``out_path/quarantine``; both
    writes replace earlier output. Returns (good, quarantined) as lazy DataFrames over
    the input: values stay exactly as read, repeats and null graphs included.
    """
    tagged = with_rejection_reason(quads)
    good = tagged.where(F.col("reason").isNull()).select(*QUAD_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull())
    good.hint("rebalance", "g", "p").write.mode("overwrite").partitionBy("g", "p").parquet(
        f"{out_path}/good"
    )
    bad.write.mode("overwrite").parquet(f"{out_path}/quarantine")
    return good, bad


def quads_ingest_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw quads with the fixed schema, quarantine malformed rows, keep the rest."""
    good, _ = ingest_quads(spark, _quads(spark, data_dir), new_work_path(spark, "ingest"))
    return good


# ---------------------------------------------------------------- integrity reports


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that point to nothing: lines without a typed answer, answers whose question
    has no proposals, ticks whose proposal is null or never a proposal of a question.
    Each check is one anti-join on the link target."""
    v = VOCAB
    q = _quads(spark, data_dir)
    typed_answers = q.where((F.col("p") == v.type) & (F.col("o") == v.answer_class)).select(
        F.col("s").alias("target")
    )
    questions = q.where(F.col("p") == v.proposal).select(F.col("s").alias("target"))
    proposals = q.where(F.col("p") == v.proposal).select(F.col("o").alias("target"))

    def dangling(kind: str, rows: DataFrame, targets: DataFrame) -> DataFrame:
        return (
            rows.withColumn("target", F.col("o"))
            .join(targets, "target", "left_anti")
            .select(F.lit(kind).alias("kind"), "s", "p", "o")
        )

    lines = q.where(F.col("p") == v.part_of)
    links = q.where(F.col("p") == v.corresponds)
    ticks = q.where(F.col("p").isin(v.rightly, v.wrongly))
    return (
        dangling("line_without_answer", lines, typed_answers)
        .unionByName(dangling("answer_without_question", links, questions))
        .unionByName(dangling("tick_without_proposal", ticks, proposals))
        .distinct()
    )


def proposal_data_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposals whose correction or weight is missing, not canonical or contradictory."""
    v = VOCAB
    q = _quads(spark, data_dir)
    proposals = (
        q.where((F.col("p") == v.proposal) & F.col("o").isNotNull())
        .select(F.col("o").alias("proposal"))
        .distinct()
    )
    corr = q.where(F.col("p") == v.correction).select(
        F.col("s").alias("proposal"), F.col("o").alias("value")
    )
    weight = q.where(F.col("p") == v.weight).select(
        F.col("s").alias("proposal"), F.col("o").alias("value")
    )
    no_corr = proposals.join(corr, "proposal", "left_anti").select(
        "proposal", F.lit("no_correction").alias("issue"), F.lit(None).cast("string").alias("value")
    )
    bad_corr = (
        corr.where(~F.coalesce(F.col("value").isin("0", "1"), F.lit(False)))
        .join(proposals, "proposal", "left_semi")
        .select("proposal", F.lit("bad_correction").alias("issue"), "value")
    )
    bad_weight = (
        weight.where(
            ~F.coalesce(F.col("value").isin("Indispensable", "Unacceptable"), F.lit(False))
        )
        .join(proposals, "proposal", "left_semi")
        .select("proposal", F.lit("bad_weight").alias("issue"), "value")
    )
    canonical_w = weight.where(F.col("value").isin("Indispensable", "Unacceptable")).distinct()
    canonical_c = corr.where(F.col("value").isin("0", "1")).select(
        "proposal", F.col("value").alias("c")
    ).distinct()
    conflict = (
        canonical_w.join(canonical_c, "proposal")
        .where(
            ((F.col("value") == "Indispensable") & (F.col("c") == "0"))
            | ((F.col("value") == "Unacceptable") & (F.col("c") == "1"))
        )
        .join(proposals, "proposal", "left_semi")
        .select("proposal", F.lit("weight_conflict").alias("issue"), "value")
    )
    return no_corr.unionByName(bad_corr).unionByName(bad_weight).unionByName(conflict).distinct()


def proposal_tick_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per proposal: lines that ticked it rightly / wrongly, answers to its question and
    the share of answers that ticked it. Three aggregations joined on their keys;
    distinct counts are two-phase aggregations, so a popular question is spread over
    many tasks before its final count."""
    v = VOCAB
    q = _quads(spark, data_dir)
    props = (
        q.where((F.col("p") == v.proposal) & F.col("o").isNotNull())
        .groupBy(F.col("o").alias("proposal"))
        .agg(F.min("s").alias("question"))
    )
    ticks = (
        q.where(F.col("p").isin(v.rightly, v.wrongly) & F.col("o").isNotNull())
        .groupBy(F.col("o").alias("proposal"))
        .agg(
            F.countDistinct(F.when(F.col("p") == v.rightly, F.col("s"))).alias("n_right"),
            F.countDistinct(F.when(F.col("p") == v.wrongly, F.col("s"))).alias("n_wrong"),
        )
    )
    answers = (
        q.where((F.col("p") == v.corresponds) & F.col("o").isNotNull())
        .groupBy(F.col("o").alias("question"))
        .agg(F.countDistinct("s").alias("n_answers"))
    )
    rows = props.join(ticks, "proposal", "left").join(answers, "question", "left")
    n_right = F.coalesce(F.col("n_right"), F.lit(0)).cast("long")
    n_wrong = F.coalesce(F.col("n_wrong"), F.lit(0)).cast("long")
    n_answers = F.coalesce(F.col("n_answers"), F.lit(0)).cast("long")
    return rows.select(
        "proposal",
        "question",
        n_right.alias("n_right"),
        n_wrong.alias("n_wrong"),
        n_answers.alias("n_answers"),
        F.when(n_answers > 0, (n_right + n_wrong) / n_answers).alias("tick_rate"),
    )


# Reference SQL (DuckDB, views named like the tables) stating the same results.
QUADS_DISTINCT_SQL = "SELECT DISTINCT s, p, o, g FROM quads"

TRIPLES_DISTINCT_SQL = """
SELECT s, p, o, count(*) AS n_rows, count(DISTINCT g) AS n_graphs
FROM quads GROUP BY s, p, o"""

QUADS_PROFILE_SQL = """
SELECT g, p, count(*) AS n_rows, count(DISTINCT s) AS n_subjects,
       count(*) FILTER (WHERE o IS NULL) AS n_null_o
FROM quads GROUP BY g, p"""

PREVIEW_FIRST_ROWS_SQL = """
SELECT s, p, o, g FROM quads
ORDER BY s NULLS FIRST, p NULLS FIRST, o NULLS FIRST, g NULLS FIRST LIMIT 10"""

GOOD_QUADS_SQL = r"""
SELECT s, p, o, g FROM quads
WHERE s IS NOT NULL AND regexp_replace(s, '[\s\v]', '', 'g') <> ''
  AND p IS NOT NULL AND regexp_replace(p, '[\s\v]', '', 'g') <> ''
  AND o IS NOT NULL AND regexp_replace(o, '[\s\v]', '', 'g') <> ''"""

DANGLING_REFERENCES_SQL = """
SELECT DISTINCT 'line_without_answer' AS kind, l.s, l.p, l.o FROM quads l
WHERE l.p = 'urn:quiz#is_part_of' AND NOT EXISTS (
  SELECT 1 FROM quads t WHERE t.s = l.o
  AND t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND t.o = 'urn:quiz#answer')
UNION ALL
SELECT DISTINCT 'answer_without_question', c.s, c.p, c.o FROM quads c
WHERE c.p = 'urn:quiz#correspond_to_question' AND NOT EXISTS (
  SELECT 1 FROM quads x WHERE x.s = c.o AND x.p = 'urn:quiz#has_for_proposal_of_answer')
UNION ALL
SELECT DISTINCT 'tick_without_proposal', k.s, k.p, k.o FROM quads k
WHERE k.p IN ('urn:quiz#has_rightly_ticked', 'urn:quiz#has_wrongly_ticked')
  AND (k.o IS NULL OR NOT EXISTS (
    SELECT 1 FROM quads x WHERE x.o = k.o AND x.p = 'urn:quiz#has_for_proposal_of_answer'))"""

PROPOSAL_DATA_ISSUES_SQL = """
WITH props AS (SELECT DISTINCT o AS proposal FROM quads
               WHERE p = 'urn:quiz#has_for_proposal_of_answer' AND o IS NOT NULL),
corr AS (SELECT s AS proposal, o AS value FROM quads WHERE p = 'urn:quiz#has_for_correction'),
wt AS (SELECT s AS proposal, o AS value FROM quads
       WHERE p = 'urn:quiz#has_for_weight_of_correction')
SELECT DISTINCT * FROM (
  SELECT proposal, 'no_correction' AS issue, NULL::VARCHAR AS value FROM props
  WHERE proposal NOT IN (SELECT proposal FROM corr WHERE proposal IS NOT NULL)
  UNION ALL
  SELECT c.proposal, 'bad_correction', c.value FROM corr c JOIN props USING (proposal)
  WHERE c.value IS NULL OR c.value NOT IN ('0', '1')
  UNION ALL
  SELECT w.proposal, 'bad_weight', w.value FROM wt w JOIN props USING (proposal)
  WHERE w.value IS NULL OR w.value NOT IN ('Indispensable', 'Unacceptable')
  UNION ALL
  SELECT w.proposal, 'weight_conflict', w.value
  FROM wt w JOIN corr c USING (proposal) JOIN props USING (proposal)
  WHERE (w.value = 'Indispensable' AND c.value = '0')
     OR (w.value = 'Unacceptable' AND c.value = '1'))"""

PROPOSAL_TICK_RATES_SQL = """
WITH props AS (SELECT o AS proposal, min(s) AS question FROM quads
               WHERE p = 'urn:quiz#has_for_proposal_of_answer' AND o IS NOT NULL GROUP BY o),
ticks AS (SELECT o AS proposal,
            count(DISTINCT s) FILTER (WHERE p = 'urn:quiz#has_rightly_ticked') AS n_right,
            count(DISTINCT s) FILTER (WHERE p = 'urn:quiz#has_wrongly_ticked') AS n_wrong
          FROM quads WHERE p IN ('urn:quiz#has_rightly_ticked', 'urn:quiz#has_wrongly_ticked')
            AND o IS NOT NULL GROUP BY o),
ans AS (SELECT o AS question, count(DISTINCT s) AS n_answers FROM quads
        WHERE p = 'urn:quiz#correspond_to_question' AND o IS NOT NULL GROUP BY o)
SELECT pr.proposal, pr.question, coalesce(t.n_right, 0) AS n_right,
       coalesce(t.n_wrong, 0) AS n_wrong, coalesce(a.n_answers, 0) AS n_answers,
       CASE WHEN coalesce(a.n_answers, 0) > 0
            THEN (coalesce(t.n_right, 0) + coalesce(t.n_wrong, 0)) / a.n_answers END
         AS tick_rate
FROM props pr LEFT JOIN ticks t USING (proposal) LEFT JOIN ans a USING (question)"""
