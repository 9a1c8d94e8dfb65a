"""Token files: one zstandard frame for each document, with a trailing seek table.

A file holds, in ascending document id:

* for each document an independent zstandard frame of its ids, little-endian unsigned
  32-bit integers, with the frame's own content checksum;
* a skippable frame with the document ids (signed 64-bit; a bitmap of null ids first);
* a skippable frame with the seek table in the public seekable format: compressed size,
  size and checksum (low half of XXH64 of the content) of each frame, then their number, a
  descriptor and a magic number.

A plain zstandard reader sees one stream of ids. A reader that wants some documents reads
the end of the file and then only their frames.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrules.llm.encoding import default_tokenizer_file, encoder
from quadrules.llm.tables import kept_result, read_table
from quadrules.session import new_work_path

IDS_MAGIC = 0x184D2A5F
SEEK_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SEEK_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER_BYTES = 9

TEXTS_PER_CALL = 500
BATCH_BYTES = 16 << 20


def open_fs(uri: str) -> tuple[pafs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    return pafs.FileSystem.from_uri(uri)


class TokenFileWriter:
    def __init__(self, out):
        self._out = out
        self._pack = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
        self._entries: list[tuple[int, int, int]] = []
        self._ids: list[int | None] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        packed = self._pack(ids)
        if max(len(ids), len(packed)) >= 1 << 32:
            raise ValueError(f"document {doc_id} has more ids than a frame can hold")
        self._out.write(packed)
        self._entries.append((len(packed), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self._ids.append(doc_id)

    def _skippable(self, magic: int, body: bytes) -> None:
        self._out.write(np.array([magic, len(body)], dtype="<u4").tobytes() + body)

    def finish(self) -> None:
        nulls = np.packbits([x is None for x in self._ids]).tobytes()
        self._skippable(
            IDS_MAGIC, nulls + np.array([x or 0 for x in self._ids], dtype="<i8").tobytes()
        )
        footer = np.array([len(self._ids)], dtype="<u4").tobytes() + bytes([HAS_CHECKSUMS])
        footer += np.array([SEEKABLE_MAGIC], dtype="<u4").tobytes()
        self._skippable(SEEK_MAGIC, np.array(self._entries, dtype=SEEK_ENTRY).tobytes() + footer)


class TokenFile:
    """Random access to a token file: ``doc_ids``, token counts, and single documents."""

    def __init__(self, source):
        self._source = source
        end = source.size()
        footer = source.read_at(FOOTER_BYTES, end - FOOTER_BYTES)
        if int.from_bytes(footer[5:], "little") != SEEKABLE_MAGIC:
            raise ValueError("no seek table at the end of the file")
        n = int.from_bytes(footer[:4], "little")
        at = end - FOOTER_BYTES - n * SEEK_ENTRY.itemsize
        self._entries = np.frombuffer(source.read_at(n * SEEK_ENTRY.itemsize, at), SEEK_ENTRY)
        nulls = (n + 7) // 8
        body = source.read_at(nulls + 8 * n, at - 8 - nulls - 8 * n)
        missing = np.unpackbits(np.frombuffer(body[:nulls], np.uint8))[:n]
        ids = np.frombuffer(body[nulls:], "<i8").tolist()
        self.doc_ids = [None if m else x for x, m in zip(ids, missing, strict=True)]
        self.n_tokens = self._entries["size"].astype(np.int64) // 4
        self._at = np.concatenate([[0], np.cumsum(self._entries["packed"], dtype=np.int64)])
        self._unpack = zstandard.ZstdDecompressor().decompress

    def read(self, i: int) -> bytes:
        """The ids of the i-th document; only its frame is read and decompressed."""
        packed, _, checksum = self._entries[i]
        ids = self._unpack(self._source.read_at(int(packed), int(self._at[i])))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} doesn't match its checksum")
        return ids


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode whole texts into token files; returns the list of files.

    Documents are range-partitioned by id, and each task streams its range into one file,
    so files in order of ``first_id`` hold the corpus in ascending id. A null text counts
    as empty, a null id comes first, rows with equal ids stay next to each other, and an
    empty table gives no file. Only files in the returned list count: what a lost or
    repeated task leaves behind carries another name. Other columns are ignored.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file).encode, np.array([end_id], dtype="<u4").tobytes()
        fs, base = open_fs(folder)
        out = writer = name = None
        first, n_docs, n_tokens = None, 0, 0
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(i, TEXTS_PER_CALL)
                doc_ids = part.column(0).to_pylist()
                if writer is None:
                    fs.create_dir(base, recursive=True)
                    number = TaskContext.get().partitionId()
                    name = f"part-{number:05d}-{uuid.uuid4().hex}.tokens.zst"
                    out = fs.open_output_stream(f"{base}/{name}", compression=None)
                    writer, first = TokenFileWriter(out), doc_ids[0]
                for doc_id, ids in zip(doc_ids, encode(part.column(1).to_pylist()), strict=True):
                    writer.add(doc_id, ids + end)
                    n_docs, n_tokens = n_docs + 1, n_tokens + len(ids) // 4 + 1
        if writer is not None:
            writer.finish()
            out.close()
            row = {"file": f"{folder}/{name}", "first_id": first, "n_docs": n_docs, "n_tokens": n_tokens}
            yield pa.RecordBatch.from_pylist([row], schema=files_schema)

    files_schema = pa.schema(
        [("file", pa.string()), ("first_id", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]
    )
    ranged = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", F.xxhash64("text"))
    )
    files = ranged.mapInArrow(write, "file string, first_id long, n_docs long, n_tokens long")
    return kept_result(files, "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before this one. It is a sum over the list,
    which has one row for each file, plus the counts in the file's own seek table.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids"]
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = open_fs(row["file"])
                with fs.open_input_file(path) as source:
                    file = TokenFile(source)
                    starts = row["start"] + np.cumsum(file.n_tokens) - file.n_tokens
                    ids, size, begin = [], 0, 0
                    for i in range(len(file.doc_ids)):
                        ids.append(file.read(i))
                        size += len(ids[-1])
                        if size >= BATCH_BYTES or i + 1 == len(file.doc_ids):
                            span = slice(begin, i + 1)
                            columns = [
                                pa.array(file.doc_ids[span], pa.int64()),
                                pa.array(starts[span], pa.int64()),
                                pa.array(file.n_tokens[span], pa.int64()),
                                pa.array(ids, pa.binary()),
                            ]
                            yield pa.RecordBatch.from_arrays(columns, names)
                            ids, size, begin = [], 0, i + 1

    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    n_files = max(1, files.count())
    return (
        placed.select("file", "start")
        .repartitionByRange(n_files, "start")
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
    )


def token_stream_digest(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Write all documents as token files, read them back, and give each one's place,
    length and checksum."""
    files = write_token_files(
        read_table(spark, data_dir, "documents"),
        new_work_path(spark, "token-files"),
        tokenizer_file or default_tokenizer_file(),
    )
    return read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
