"""Text jobs over lines: tokenizing, word counts and the most frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_path
from ..sources.tables import read_text_lines, table_path

# Word separators: space, tab, line feed, carriage return and form feed.
WORD_SEPARATORS = r"[ \t\n\r\f]+"


def tokenize(lines: DataFrame) -> DataFrame:
    """Split each line at every single space, keeping empty tokens (leading, trailing
    and between repeated spaces); tabs and carriage returns stay inside tokens."""
    return lines.select("path", "line_no", F.split(F.col("value"), " ", -1).alias("tokens"))


def words(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: maximal runs of non-separator characters."""
    tokens = F.explode(F.split(F.col("value"), WORD_SEPARATORS, -1)).alias("word")
    return lines.select(tokens).where(F.col("word") != "")


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each word over all lines (partial counts per task first)."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def text_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every text line, split on single spaces."""
    return tokenize(read_text_lines(spark, table_path(data_dir, "text_lines")))


def write_word_counts(spark: SparkSession, lines: DataFrame, out_path: str) -> DataFrame:
    """Count words, write the counts to ``out_path`` (replacing earlier output), and
    return them read back from there."""
    word_counts(lines).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def text_wordcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over all text lines, written to an output folder."""
    lines = read_text_lines(spark, table_path(data_dir, "text_lines"))
    return write_word_counts(spark, lines, new_work_path(spark, "wordcount"))


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts (ties broken by word).

    Counts are exact: a word count is one shuffle with per-task partial counts, and the
    top-k keeps only ``k`` rows per task before the final merge.
    """
    counts = word_counts(lines).withColumnRenamed("count", "count_est")
    return counts.orderBy(F.col("count_est").desc(), F.col("word").asc()).limit(k)


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent words of the feedback text with their counts."""
    return top_words(read_text_lines(spark, table_path(data_dir, "text_lines")))


# Reference SQL (DuckDB) over the view ``text_lines``.
TEXT_TOKENIZE_SQL = "SELECT path, line_no, string_split(value, ' ') AS tokens FROM text_lines"

WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word"""

TOP_WORDS_SQL = (
    "SELECT word, count AS count_est FROM (" + WORD_COUNTS_SQL + ") "
    "ORDER BY count DESC, word ASC LIMIT 100"
)
