"""Packing documents into fixed-length training sequences: concatenate and cut."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrules.llm.encoding import default_tokenizer_file, encoder
from quadrules.llm.tables import kept_result, read_table

SEQUENCE_TOKENS = 2048
TEXTS_PER_CALL = 500


def encoded_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str, text_col: str
) -> DataFrame:
    """First pass: the ids of each document and its place among those of its task."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4").tobytes()
        task, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(i, TEXTS_PER_CALL)
                found = encoder(tokenizer_file).encode(part.column(1).to_pylist())
                ids = [x + end for x in found]
                lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                starts = before + np.cumsum(lengths) - lengths
                before += int(lengths.sum())
                columns = [
                    part.column(0),
                    pa.array(ids, pa.binary()),
                    pa.array(lengths),
                    pa.array(np.full(len(ids), task, dtype=np.int32)),
                    pa.array(starts),
                ]
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "ids", "doc_tokens", "task", "before"]
                )

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    ).mapInArrow(encode, "doc_id long, ids binary, doc_tokens long, task int, before long")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 1,
    sequence_tokens: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Lay all documents end to end and cut the stream every ``sequence_tokens`` ids.

    Returns one boundary record for each piece: ``doc_id``, ``start`` (ids of its document
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the
    sequence) and ``ids``. Every sequence but the last is full, so only that one is padded.

    Token totals of the first pass's tasks, one row each, add up to global positions; the
    second pass cuts each document by arithmetic, with no shuffle of ids. Documents follow
    the order in which the table is read. A null or empty text is its end id alone; ids
    may be null or repeated; an empty table gives no pieces; other columns are ignored.
    """
    encoded = kept_result(
        encoded_documents(docs, tokenizer_file, end_id, id_col, text_col), "packing-ids"
    )
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = (
        encoded.groupBy("task")
        .agg(F.sum("doc_tokens").alias("total"))
        .select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("task_start"))
    )
    # One row for each task of the first pass.
    placed = encoded.join(F.broadcast(tasks), "task").withColumn(
        "first", F.col("task_start") + F.col("before")
    )
    first, size = F.col("first"), F.lit(sequence_tokens).cast("long")

    def piece(sequence):
        begin = F.greatest(first, sequence * size)
        length = F.least(first + F.col("doc_tokens"), (sequence + 1) * size) - begin
        return F.struct(
            (begin - first).alias("start"),
            length.alias("length"),
            sequence.alias("sequence_id"),
            (begin - sequence * size).alias("offset"),
            F.substring(
                F.col("ids"), ((begin - first) * 4 + 1).cast("int"), (length * 4).cast("int")
            ).alias("ids"),
        )

    last = F.floor((first + F.col("doc_tokens") - 1) / size)
    pieces = F.transform(F.sequence(F.floor(first / size), last), piece)
    return placed.select("doc_id", "doc_tokens", F.inline(pieces))


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """One row for each sequence: its ids, and its documents with their boundaries."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    hexed = F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), "")
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.unhex(hexed).alias("ids"),
            F.transform("parts", lambda p: p.dropFields("ids")).alias("boundaries"),
        )
    )


def packing_digest(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; each piece with its checksum."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_file or default_tokenizer_file()).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
