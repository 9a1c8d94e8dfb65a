"""Readers for the quad table, the change feed, text lines and the rule catalogue.

All readers apply an explicit schema: Parquet files whose physical types differ (for
example a timestamp written with a time zone) are read into the same logical types, and
no schema inference pass runs over the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..schema import (
    FEED_SCHEMA,
    QUAD_COLUMNS,
    QUAD_SCHEMA,
    RULE_HEADS_SCHEMA,
    TEXT_LINES_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_quads(spark: SparkSession, path: str) -> DataFrame:
    """Read a quad table (Parquet) as four strings ``s, p, o, g``."""
    return spark.read.schema(QUAD_SCHEMA).parquet(path).select(*QUAD_COLUMNS)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the quad change feed with its fixed schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of text lines ``(path, line_no, value)``."""
    return spark.read.schema(TEXT_LINES_SCHEMA).parquet(path)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text files as ``(path, line_no, value)``, one row per line.

    Files stay splittable: each split is read by its own task. A line's number is the
    number of lines in the earlier splits of its file plus its position in its own split.
    Positions come from ``monotonically_increasing_id`` (increasing in read order within
    a task), split sizes from one aggregation whose result has one row per split, so no
    file is ever funnelled through a single task.
    """
    lines = spark.read.text(path).select(
        F.input_file_name().alias("path"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        "value",
    )
    splits = lines.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("rid").alias("first_rid")
    )
    before = F.sum("n").over(
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = splits.select(
        "path", "block", "first_rid", F.coalesce(before, F.lit(0)).alias("lines_before")
    )
    return lines.join(splits, ["path", "block"]).select(
        "path",
        (F.col("lines_before") + F.col("rid") - F.col("first_rid") + 1)
        .cast("long")
        .alias("line_no"),
        "value",
    )


def read_rule_heads(spark: SparkSession, path: str) -> DataFrame:
    """Read the rule head catalogue ``(rule_name, layer, template)``."""
    return spark.read.schema(RULE_HEADS_SCHEMA).parquet(path)
