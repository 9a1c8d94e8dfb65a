"""Estimates with bounded error: distinct answers per session, discordance quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_quads, table_path
from . import program as prog
from .scoring import scorecard_from, session_answers


def approx_answers_per_session(
    spark: SparkSession, data_dir: str, rsd: float = 0.005
) -> DataFrame:
    """Estimated distinct answers per exam session graph.

    HyperLogLog++ sketches per task are merged per session, so a session holding a
    large share of all rows costs one fixed-size sketch per task. ``rsd`` is the
    relative standard deviation (0.5 % keeps the error far below 5 %).
    """
    from ..schema import SESSION_GRAPH_PREFIX, VOCAB

    quads = read_quads(spark, table_path(data_dir, "quads"))
    rows = quads.where(
        (F.col("p") == VOCAB.type)
        & (F.col("o") == VOCAB.answer_class)
        & F.col("g").startswith(SESSION_GRAPH_PREFIX)
    )
    return rows.groupBy(F.col("g").alias("session")).agg(
        F.approx_count_distinct("s", rsd).alias("n_answers_est")
    )


def approx_discordance_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Per session: answers with a discordance, and its estimated median and 90th
    percentile (Greenwald-Khanna summaries, rank error about n / accuracy)."""
    base = read_quads(spark, table_path(data_dir, "quads"))
    card = scorecard_from(base, prog.derive(spark, base)).select("answer", "discordance")
    rows = session_answers(base).join(card, "answer").where(F.col("discordance").isNotNull())
    q = F.percentile_approx("discordance", [0.5, 0.9], accuracy)
    return rows.groupBy("session").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("session", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
