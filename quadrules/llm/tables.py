"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrules.session import new_work_path


# Whole texts are large rows. Python workers get them in batches of so many rows and bytes
# at most, where the session doesn't ask for still fewer.
TEXT_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1_000,
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20,
}


def bound_text_batches(spark: SparkSession) -> None:
    for key, most in TEXT_BATCHES.items():
        digits = re.fullmatch("[0-9]+", spark.conf.get(key))
        if not digits or not 0 < int(digits[0]) <= most:
            spark.conf.set(key, most)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bound_text_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def kept_result(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The copy cuts the lineage, is computed once however often it is read, and survives
    the loss of executors.
    """
    bound_text_batches(df.sparkSession)
    path = new_work_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Up to so many ids (8 bytes each) are sent to all executors to pick documents.
MAX_BROADCAST_IDS = 4_000_000


def small_or_shuffled(ids: DataFrame) -> DataFrame:
    """``ids`` marked for broadcasting if a count shows that they are few; else as they are."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


# Rows of a key are spread over so many tasks where its values can't be broadcast.
SPREAD = 32


def with_values(rows: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of ``values``, null where it lacks their key.

    ``values`` has a row for each key at most. However many rows share a key, no task gets
    all of them: few values are broadcast, and more are copied for each piece of a key.
    """
    values = kept_result(values, "values")
    if values.count() <= MAX_BROADCAST_IDS // len(values.columns):
        return rows.join(F.broadcast(values), keys, "left")
    piece = F.floor(F.rand(1) * SPREAD).cast("int").alias("piece of a key")
    pieces = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("piece of a key")
    joined = kept_result(rows.select("*", piece), "pieces").join(
        values.select("*", pieces), [*keys, "piece of a key"], "left"
    )
    return joined.drop("piece of a key")
