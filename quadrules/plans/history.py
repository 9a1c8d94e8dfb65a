"""The periods in which facts held, from the base table through all delivered changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import QUAD_COLUMNS
from ..sources.tables import read_feed, read_quads, table_path


def fact_periods(base: DataFrame, feed: DataFrame) -> DataFrame:
    """``s, p, o, g, from_seq, from_at, to_seq, to_at``: a row for each unbroken period.

    Facts of ``base`` hold from the start, with null as their beginning; null as the end
    means that the fact still holds. Of rows delivered several times, the first counts.

    One shuffle and one sort by fact and sequence number serve both windows, which see one row
    at a time and the one beside it. Repeated base rows and deliveries lie side by side there
    and change nothing, so they are not looked for before, which would hold most of what a task
    reads in memory.
    """
    start = base.select(
        *QUAD_COLUMNS,
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("timestamp").alias("at"),
        F.lit(True).alias("holds"),
    )
    changes = feed.select(
        *QUAD_COLUMNS, "seq", F.col("loaded_at").alias("at"), F.col("op").eqNullSafe("add").alias("holds")
    )
    in_order = Window.partitionBy(*QUAD_COLUMNS).orderBy(F.col("seq").asc_nulls_first(), "at")
    events = start.unionByName(changes).withColumn(
        "held", F.coalesce(F.lag("holds").over(in_order), F.lit(False))
    )
    turns = events.where("holds != held").select(
        *QUAD_COLUMNS,
        "holds",
        F.col("seq").alias("from_seq"),
        F.col("at").alias("from_at"),
        F.lead("seq").over(in_order).alias("to_seq"),
        F.lead("at").over(in_order).alias("to_at"),
    )
    return turns.where("holds").drop("holds")


def facts_at(periods: DataFrame, seq: int) -> DataFrame:
    """The facts that held once the change numbered ``seq`` had been applied."""
    begun = F.col("from_seq").isNull() | (F.col("from_seq") <= seq)
    return periods.where(begun & (F.col("to_seq").isNull() | (F.col("to_seq") > seq))).select(*QUAD_COLUMNS)


def quad_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All periods in which facts of the quad table and its change feed held."""
    return fact_periods(
        read_quads(spark, table_path(data_dir, "quads")),
        read_feed(spark, table_path(data_dir, "quad_feed")),
    )


# Reference SQL (DuckDB) over the views ``quads`` and ``quad_feed``: periods are runs of
# events with the same number of earlier retractions.
QUAD_HISTORY_SQL = """
WITH f AS (SELECT seq, any_value(op) AS op, any_value(s) AS s, any_value(p) AS p, first(o) AS o,
             first(g) AS g, min(loaded_at) AS arrived FROM quad_feed GROUP BY seq),
e AS (
  SELECT s, p, o, g, -1 AS seq, NULL AS arrived, 'add' AS op FROM quads GROUP BY s, p, o, g
  UNION ALL SELECT s, p, o, g, seq, arrived, op FROM f),
n AS (SELECT *, count(*) FILTER (op = 'del') OVER (PARTITION BY s, p, o, g ORDER BY seq) AS k FROM e),
spans AS (SELECT s, p, o, g, k, min(seq) AS start FROM n WHERE op = 'add' GROUP BY ALL),
ends AS (SELECT s, p, o, g, k - 1 AS k, seq, arrived FROM n WHERE op = 'del')
SELECT x.s, x.p, x.o, x.g, nullif(x.start, -1) AS from_seq, b.arrived AS from_at, d.seq AS to_seq, d.arrived AS to_at
FROM spans x
JOIN e b ON (b.s, b.p, b.seq) = (x.s, x.p, x.start) AND b.o IS NOT DISTINCT FROM x.o AND b.g IS NOT DISTINCT FROM x.g
LEFT JOIN ends d ON (d.s, d.p, d.k) = (x.s, x.p, x.k) AND d.o IS NOT DISTINCT FROM x.o AND d.g IS NOT DISTINCT FROM x.g"""
