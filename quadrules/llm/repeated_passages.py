"""Removal of long passages that an earlier document already holds."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrules.llm.tables import kept_result, read_table, small_or_shuffled
from quadrules.llm.word_hashes import hash_runs, hash_words

WINDOW_WORDS = 50
# A difference cover: for any two positions there is a shift below the period that brings
# both, modulo the period, onto one of these residues.
PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])
# So a run of 50 equal words always holds an equal anchor that both documents have hashed.
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1

# Windows are compared by two hashes, 96 bits in all: the second is taken of the words'
# hashes after a change of their bits.
SECOND = np.uint64(0xA5A5A5A55A5A5A5B)

# Fewer hashes than this have over one part in so many of all rows.
MOST_FREQUENT = 10_000

TEXTS_PER_STEP = 1_000
KEY = ["doc_id", "text_id"]


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()  # at ASCII white space only


def anchor_positions(n: int) -> np.ndarray:
    """The first ``n`` positions of the difference cover."""
    k = np.arange(n)
    return k // len(COVER) * PERIOD + COVER[k % len(COVER)]


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text: its number of words, the digest of all, and its anchors in order."""
    for batch in batches:
        for i in range(0, batch.num_rows, TEXTS_PER_STEP):
            part = batch.slice(i, TEXTS_PER_STEP)
            sizes, digests, anchors = [], [], []
            for text in part.column(2):
                words = _words(text.as_py())
                sizes.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                runs = hash_runs(hash_words(words), ANCHOR_WORDS)
                at = anchor_positions(len(runs)) if len(words) >= WINDOW_WORDS else COVER[:0]
                anchors.append(runs[at[: np.searchsorted(at, len(runs))]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    part.column(1),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests),
                    pa.array(anchors, pa.list_(pa.int64())),
                ],
                [*KEY, "n_words", "digest", "anchors"],
            )


def _extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of all windows around a text's shared anchors."""
    for batch in batches:
        for i in range(0, batch.num_rows, TEXTS_PER_STEP):
            part = batch.slice(i, TEXTS_PER_STEP)
            starts, hashes, checks = [], [], []
            for text, shared in zip(part.column(2), part.column(3), strict=True):
                words = hash_words(_words(text.as_py()))
                runs = hash_runs(words, WINDOW_WORDS)
                numbers = shared.values.to_numpy()
                at = anchor_positions(int(numbers.max()) + 1)[numbers]
                near = np.zeros(len(runs) + 1, dtype=np.int64)
                np.add.at(near, np.clip(at - PERIOD + 1, 0, len(runs)), 1)
                np.add.at(near, np.clip(at + 1, 0, len(runs)), -1)
                here = np.flatnonzero(np.cumsum(near)[:-1] > 0)
                starts.append(here.astype(np.int32))
                hashes.append(runs[here].view(np.int64))
                second = hash_runs(words ^ SECOND, WINDOW_WORDS)[here]
                checks.append((second >> np.uint64(32)).astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    part.column(1),
                    pa.array(starts, pa.list_(pa.int32())),
                    pa.array(hashes, pa.list_(pa.int64())),
                    pa.array(checks, pa.list_(pa.int32())),
                ],
                [*KEY, "start", "hash", "check"],
            )


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a text's repeated windows and take out their words."""
    for batch in batches:
        for i in range(0, batch.num_rows, TEXTS_PER_STEP):
            part = batch.slice(i, TEXTS_PER_STEP)
            removed, digests, spans = [], [], []
            for text, starts in zip(part.column(2), part.column(3), strict=True):
                words = _words(text.as_py())
                at = np.unique(starts.values.to_numpy())
                gaps = np.flatnonzero(np.diff(at) > WINDOW_WORDS)
                begins = at[np.concatenate([[0], gaps + 1])].tolist()
                ends = (at[np.append(gaps, len(at) - 1)] + WINDOW_WORDS).tolist()
                left, end = [], 0
                for a, b in zip(begins, ends, strict=True):
                    left += words[end:a]
                    end = b
                left += words[end:]
                removed.append(len(words) - len(left))
                digests.append(hashlib.sha256(b" ".join(left)).hexdigest())
                spans.append([{"start": a, "end": b} for a, b in zip(begins, ends, strict=True)])
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    part.column(1),
                    pa.array(removed, pa.int64()),
                    pa.array(digests),
                    pa.array(spans, pa.list_(span)),
                ],
                [*KEY, "n_removed", "left", "spans"],
            )


def _held_by_several(rows: DataFrame, *key: str) -> DataFrame:
    """Rows whose ``key`` more than one document has, with the least id of these.

    The most frequent keys are broadcast, so no task gets all rows of one of them.
    """
    several = kept_result(
        rows.groupBy(*key)
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
        .filter("first < last")
        .drop("last"),
        "passage-several",
    )
    total = several.agg(F.sum("n")).first()[0] or 0
    is_frequent = F.col("n") * MOST_FREQUENT > total
    frequent = F.broadcast(several.filter(is_frequent).drop("n"))
    others = several.filter(~is_frequent).drop("n")
    return rows.join(frequent, [*key]).unionByName(
        rows.join(frequent, [*key], "left_anti").join(others, [*key])
    )


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, spans``: one row for each input row.

    A word goes if it lies in 50 consecutive words that also start in a document with a
    smaller id. ``spans`` lists what goes, as word numbers; ``kept_sha256`` is the digest of
    the other words, joined by spaces.

    Later copies of a whole text go at once. Other texts are hashed at the positions of a
    difference cover only, a fifth of all. Anchors in several documents are then extended:
    the full windows around them are compared by hash, and the least id that holds each
    window decides. Hashes are aggregated before they are joined, and rows of one hash are
    joined in several tasks, so a passage in a third of all documents is no burden for one.

    Null and empty texts have no words. Rows with a null id keep all their words and count
    for no other; rows with equal ids are the same document. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(F.col(text_col)).alias("text_id"),
        F.col(text_col).alias("text"),
    )
    key = "doc_id long, text_id long"
    measured = kept_result(
        texts.mapInArrow(_measure, f"{key}, n_words long, digest string, anchors array<long>"),
        "passage-anchors",
    )
    long_texts = measured.filter(f"doc_id is not null and n_words >= {WINDOW_WORDS}")
    copies = kept_result(
        _held_by_several(long_texts.select(*KEY, "digest"), "digest")
        .filter("doc_id > first")
        .select(*KEY)
        .distinct(),
        "passage-copies",
    )
    copied = small_or_shuffled(copies)
    anchors = long_texts.join(copied, KEY, "left_anti").select(
        *KEY, F.posexplode("anchors").alias("number", "anchor")
    )
    shared = kept_result(
        _held_by_several(anchors, "anchor")
        .groupBy(*KEY)
        .agg(F.collect_list("number").alias("numbers")),
        "passage-shared",
    )

    def with_texts(found: DataFrame) -> DataFrame:
        some = texts.join(small_or_shuffled(found.select(*KEY)), KEY, "left_semi")
        return some.join(found, KEY)

    windows = kept_result(
        with_texts(shared).mapInArrow(
            _extend, f"{key}, start array<int>, hash array<long>, check array<int>"
        ),
        "passage-windows",
    ).select(*KEY, F.inline(F.arrays_zip("start", "hash", "check")))
    repeated = kept_result(
        _held_by_several(windows, "hash", "check")
        .filter("doc_id > first")
        .groupBy(*KEY)
        .agg(F.collect_list("start").alias("starts")),
        "passage-repeats",
    )
    cut = (
        with_texts(repeated)
        .mapInArrow(
            _cut,
            f"{key}, n_removed long, left string, spans array<struct<start: int, end: int>>",
        )
        .dropDuplicates(KEY)
    )
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").cast("int").alias("end")))
    is_copy = F.col("copy").isNotNull()
    return (
        measured.drop("anchors")
        .join(copied.withColumn("copy", F.lit(True)), KEY, "left")
        .join(cut, KEY, "left")
        .select(
            "doc_id",
            "n_words",
            F.when(is_copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(is_copy, F.sha2(F.lit("").cast("binary"), 256))
            .otherwise(F.coalesce("left", "digest"))
            .alias("kept_sha256"),
            F.when(is_copy, whole).otherwise(F.coalesce("spans", F.array().cast(cut.schema["spans"].dataType))).alias("spans"),
        )
    )


def passage_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
