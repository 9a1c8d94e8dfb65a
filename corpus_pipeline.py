"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``. Its result is written as Parquet and read
again as the next stage's documents. ``data_dir`` holds the tables of labels and benchmarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrules.llm.decontamination import benchmark_passages, without_places
from quadrules.llm.encoding import default_tokenizer_file
from quadrules.llm.near_duplicates import near_duplicate_groups
from quadrules.llm.packing import pack_documents
from quadrules.llm.personal_data import fit_tagger, masked, personal_spans
from quadrules.llm.tables import kept_result, read_table, small_or_shuffled
from quadrules.llm.toxicity import fit_severity, severity

FOUND = "found by this stage"  # a column name that no table has


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text, and its length where the table has that column."""
    changed = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.char_length("text").cast(kind))
    return changed


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the severity model calls toxic go."""
    model = fit_severity(docs, read_table(spark, data_dir, "labels"))
    graded = docs.withColumn(FOUND, severity(model, F.col("text")))
    return graded.filter(~F.col(FOUND)["toxic"]).drop(FOUND)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays; four fifths in common link two.

    Where ids are missing or repeated, rows are judged by numbers in the order of their ids,
    and one of several rows with the same id and text stays.
    """
    columns, key = docs.columns, "doc_id"
    if not docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        rows = docs.dropDuplicates(["doc_id", "text"]).orderBy("doc_id", F.xxhash64("text"))
        docs, key = kept_result(rows.withColumn(FOUND, F.monotonically_increasing_id()), "numbered"), FOUND
    groups = near_duplicate_groups(docs, threshold_percent=80, id_col=key)
    dropped = groups.filter("not kept").select(F.col("doc_id").alias(key)).distinct()
    dropped = small_or_shuffled(kept_result(dropped, "dropped-ids"))
    return docs.join(dropped, key, "left_anti").select(*columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of benchmark items are cut out of the texts."""
    found = benchmark_passages(docs, read_table(spark, data_dir, "benchmark"), found_col=FOUND)
    return _with_text(found, without_places(F.col("text"), F.col(FOUND)["places"])).drop(FOUND)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data is replaced by its kind, such as ``<email>``."""
    found = docs.withColumn(FOUND, personal_spans(fit_tagger(docs), F.col("text")))
    spans = F.concat(F.col(FOUND)["base"], F.col(FOUND)["added"])
    return _with_text(found, masked(F.col("text"), spans)).drop(FOUND)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as pieces of sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = kept_result(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
