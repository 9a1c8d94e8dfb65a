"""Structured Streaming jobs over the quad change feed and over text lines.

Every job reads new Parquet files with ``readStream`` and writes what a micro-batch changes
to a folder named by the batch's number. A batch that is replayed after a failure replaces
its own output, so together with the stream's checkpoint each row counts exactly once, and a
stopped job resumes where it was.

* Counts are streaming aggregations. Their state lives in the checkpoint; each batch emits
  the counts that it changed. For event times, state is dropped once no row can be late.
* The quad store and the scores are kept by ``LiveQuads``: a batch rewrites only the parts of
  the store that it touches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import program as prog
from ..plans.affected import affected_answers, facts_of_answers
from ..plans.scoring import results_of
from ..plans.text import word_counts
from ..schema import FEED_SCHEMA, QUAD_COLUMNS, TEXT_LINES_SCHEMA, VOCAB
from ..session import new_work_path
from ..sources.tables import read_quads, table_path
from .live_quads import LiveQuads

# Feed rows arrive up to 72 hours after their event.
LATENESS = "73 hours"


def exact_file_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly ``<name>.parquet`` (stream sources need a pattern or
    a folder, not a single file path)."""
    return os.path.join(data_dir, f"{name[:-1]}[{name[-1]}].parquet")


def feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def lines_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TEXT_LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Pass everything that has arrived to ``write_batch``, one micro-batch after another."""
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- feed to store


def stream_feed_into_store(
    spark: SparkSession,
    base: DataFrame,
    feed_path: str,
    store_path: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply what has arrived of the feed to the store in ``store_path``, which starts with
    the base quads, and return the store's quads."""
    store = LiveQuads(spark, store_path)
    store.start(base)
    feed = feed_stream(spark, feed_path, files_per_trigger)
    run_stream(feed, store.update, f"{store_path}/_checkpoint")
    return store.quads()


def stream_feed_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a quad store current from the streamed change feed."""
    base = read_quads(spark, table_path(data_dir, "quads"))
    return stream_feed_into_store(
        spark, base, exact_file_glob(data_dir, "quad_feed"), new_work_path(spark, "feed-store")
    )


# ---------------------------------------------------------------- running counts


def running_counts(
    spark: SparkSession, counts: DataFrame, keys: list[str], work: str
) -> DataFrame:
    """Run a streaming aggregation into ``work`` and return its current counts.

    Each micro-batch writes the new values of the counts it changed to
    ``work/updates/batch=<number>``. Counts only grow, so the highest value is the current one.
    """

    def emit(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{work}/updates/batch={batch_id}")

    run_stream(counts, emit, f"{work}/_checkpoint", "update")
    if not prog.path_exists(spark, f"{work}/updates"):
        return spark.createDataFrame([], counts.schema)
    updates = spark.read.schema(counts.schema).parquet(f"{work}/updates")
    values = [c for c in counts.columns if c not in keys]
    return updates.groupBy(*keys).agg(*(F.max(c).alias(c) for c in values))


def answers_per_hour(feed: DataFrame) -> DataFrame:
    """Distinct new answers per (event hour, graph); repeated rows count once."""
    is_new = (F.col("op") == "add") & (F.col("p") == VOCAB.type) & (F.col("o") == VOCAB.answer_class)
    return (
        feed.withWatermark("event_at", LATENESS)
        .where(is_new)
        .select(F.window("event_at", "1 hour").alias("during"), "g", "s")
        .dropDuplicates(["during", "g", "s"])
        .groupBy("during", "g")
        .agg(F.count("s").alias("n_answers"))
        .select(F.col("during.start").alias("hour"), "g", "n_answers")
    )


def stream_answers_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """New answers per session graph and event hour from the streamed feed."""
    counts = answers_per_hour(feed_stream(spark, exact_file_glob(data_dir, "quad_feed")))
    return running_counts(spark, counts, ["hour", "g"], new_work_path(spark, "answers-per-hour"))


def ticks_per_window(feed: DataFrame, minutes: int = 10) -> DataFrame:
    """Right and wrong tick rows per (event-time window, graph); a repeated seq counts once."""
    return (
        feed.withWatermark("event_at", LATENESS)
        .where((F.col("op") == "add") & F.col("p").isin(VOCAB.rightly, VOCAB.wrongly))
        .dropDuplicates(["seq", "event_at"])
        .groupBy(F.window("event_at", f"{minutes} minutes").alias("during"), "g")
        .agg(
            F.count_if(F.col("p") == VOCAB.rightly).alias("n_right"),
            F.count_if(F.col("p") == VOCAB.wrongly).alias("n_wrong"),
        )
        .select(F.col("during.start").alias("window_start"), "g", "n_right", "n_wrong")
    )


def stream_ticks_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick facts per session graph in ten-minute event-time windows, streamed."""
    counts = ticks_per_window(feed_stream(spark, exact_file_glob(data_dir, "quad_feed")))
    work = new_work_path(spark, "ticks-per-window")
    return running_counts(spark, counts, ["window_start", "g"], work)


def stream_wordcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts kept current while text lines stream in."""
    counts = word_counts(lines_stream(spark, exact_file_glob(data_dir, "text_lines")))
    return running_counts(spark, counts, ["word"], new_work_path(spark, "stream-wordcount"))


# ---------------------------------------------------------------- scoring


RESULT_SCHEMA = "answer string, rule string, result string, result_value double"


def stream_scores(
    spark: SparkSession,
    base: DataFrame,
    feed_path: str,
    work: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Score results kept current while the feed streams in.

    The first results come from one run over the distinct base quads. Each micro-batch
    updates the quad store, finds the answers it can affect, reruns the rule program on just
    the facts of those answers, and writes their new results as the batch's output; the
    current results are, per answer, those of the last batch that rescored it.
    """
    results_path = f"{work}/results"
    store = LiveQuads(spark, f"{work}/store")
    store.start(base)
    if not prog.path_exists(spark, f"{results_path}/batch=-1/_SUCCESS"):
        first = results_of(prog.derive(spark, store.quads()))
        first.write.mode("overwrite").parquet(f"{results_path}/batch=-1")

    def rescore(changes: DataFrame, batch_id: int) -> None:
        store.update(changes, batch_id)
        quads = store.quads()
        answers = affected_answers(quads, changes.select(*QUAD_COLUMNS))
        answers = prog.materialize_frame(spark, answers, f"{work}/affected/batch={batch_id}")
        # Written once: every rule of every stratum scans these facts again.
        facts = prog.materialize(
            spark, facts_of_answers(quads, answers), f"{work}/facts/batch={batch_id}"
        )
        # Lines shared with other answers bring parts of those; only complete ones count.
        scored = results_of(prog.derive(spark, facts))
        # Affected answers without any result get a row without a rule, so that older
        # results of theirs are replaced by "no result".
        answers.join(scored, "answer", "left").write.mode("overwrite").parquet(
            f"{results_path}/batch={batch_id}"
        )

    run_stream(feed_stream(spark, feed_path, files_per_trigger), rescore, f"{work}/_checkpoint")
    return latest_results(spark, results_path)


def latest_results(spark: SparkSession, results_path: str) -> DataFrame:
    """Per answer, the results written by the last batch that scored it."""
    rows = spark.read.schema(RESULT_SCHEMA + ", batch bigint").parquet(results_path)
    last = rows.groupBy("answer").agg(F.max("batch").alias("batch"))
    return (
        rows.join(last, ["answer", "batch"])
        .where(F.col("rule").isNotNull())
        .select("answer", "rule", "result", "result_value")
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer's score results, kept current while the change feed streams in."""
    base = read_quads(spark, table_path(data_dir, "quads"))
    return stream_scores(
        spark, base, exact_file_glob(data_dir, "quad_feed"), new_work_path(spark, "scoring")
    )


# Reference SQL (DuckDB) for the final state of the event-time counts.
ANSWERS_PER_HOUR_SQL = """
SELECT date_trunc('hour', event_at) AS hour, g, count(DISTINCT s) AS n_answers
FROM (SELECT DISTINCT ON (seq) * FROM quad_feed)
WHERE op = 'add' AND p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
  AND o = 'urn:quiz#answer'
GROUP BY 1, 2"""

TICKS_PER_WINDOW_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, event_at) AS window_start, g,
       count(*) FILTER (WHERE p = 'urn:quiz#has_rightly_ticked') AS n_right,
       count(*) FILTER (WHERE p = 'urn:quiz#has_wrongly_ticked') AS n_wrong
FROM (SELECT DISTINCT ON (seq) * FROM quad_feed)
WHERE op = 'add' AND p IN ('urn:quiz#has_rightly_ticked', 'urn:quiz#has_wrongly_ticked')
GROUP BY 1, 2"""
