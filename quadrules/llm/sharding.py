"""Shards of near-equal size from sampled splitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrules.llm.tables import kept_result, read_table

RANGES_PER_SHARD = 8
RANGE_BYTES = 1 << 28
SAMPLES_PER_RANGE = 64
# Equal texts stay in one shard up to this share of a shard's size.
TOGETHER_SHARE = 0.01
LEAST_TIE = -(1 << 63)


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[tuple[int, int]]:
    """Quantiles of a size-weighted sample of the keys.

    A row is drawn once for every ``total / samples`` bytes it has, the rest by chance. A
    key that takes up several ranges shows as neighbouring quantiles with the same key:
    those keep their tie-breaker and so subdivide the key; all others fall between keys.
    """
    samples = ranges * SAMPLES_PER_RANGE
    chance = F.pmod(F.xxhash64("key", "tie", F.lit(7)), F.lit(1 << 20)) / float(1 << 20)
    drawn = F.floor(F.col("size") * F.lit(samples / total) + chance).cast("int")
    points = F.array_repeat(F.struct("key", "tie"), drawn)
    row = (
        rows.withColumn("drawn", drawn)
        .filter("drawn > 0")
        .agg(F.sort_array(F.flatten(F.collect_list(points))).alias("p"))
        .select(
            F.transform(
                F.sequence(F.lit(1), F.lit(ranges - 1)),
                lambda i: F.get("p", F.floor(i * F.size("p") / ranges).cast("int")),
            ).alias("q")
        )
        .first()
    )
    found = [(q["key"], q["tie"]) for q in row["q"] if q is not None]
    keys = [None, *(k for k, _ in found), None]
    return sorted(
        {
            (k, t if k in (keys[i], keys[i + 2]) else LEAST_TIE)
            for i, (k, t) in enumerate(found)
        }
    )


def _range_of(splitters: list[tuple[int, int]]) -> Column:
    """How many splitters lie at or below a row's key: a binary search."""

    def longs(values) -> Column:
        return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")

    if not splitters:
        return F.lit(0)
    keys, ties = longs(k for k, _ in splitters), longs(t for _, t in splitters)
    steps = [1 << i for i in reversed(range(len(splitters).bit_length()))]

    def step(low: Column, width: Column) -> Column:
        at = low + width - 1
        key = F.get(keys, at)
        below = (key < F.col("key")) | ((key == F.col("key")) & (F.get(ties, at) <= F.col("tie")))
        return F.when(below, low + width).otherwise(low)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


def _place(rows: DataFrame, ranges: DataFrame, shards: int, total: int) -> DataFrame:
    """Each row's shard and its number in the order of all rows."""
    in_range = Window.partitionBy("range").orderBy("key", "tie")
    so_far = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_key = Window.partitionBy("range", "key")
    small_group = F.sum("size").over(same_key) <= F.lit(TOGETHER_SHARE * total / shards)
    at = F.when(small_group, F.min("at").over(same_key)).otherwise(F.col("at"))
    return (
        rows.join(F.broadcast(ranges), "range")  # a row for each range
        .withColumn("at", F.col("bytes_before") + F.sum("size").over(so_far) - F.col("size"))
        .withColumn("number", F.col("rows_before") + F.row_number().over(in_range) - 1)
        .withColumn("shard", F.floor(at * F.lit(shards) / F.lit(total)).cast("int"))
    )


def shard_documents(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Divide documents into shards with nearly the same number of bytes.

    Rows are ordered by a hash of their text and cut into ranges at sampled splitters;
    the ranges' exact totals then give every row its byte position in the whole, and its
    shard is the position's share of the total. Shards differ by about one document, or a
    hundredth of a shard. Equal texts share a shard unless there are more of them than
    that. No task handles more than a range, also where one text makes up a third of all.

    Returns ``docs`` with ``size`` (UTF-8 bytes plus 1; a null text has none), ``shard`` and
    ``slot`` (gapless from 0 in each shard); columns that had these names are replaced. Null
    and repeated ids are rows like others. An empty table gives an empty result.
    """
    text = F.col(text_col)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(
        row,
        F.xxhash64(text).alias("key"),
        F.xxhash64(F.col(id_col), F.lit(1)).alias("tie"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
    )
    lean = kept_result(keyed.drop("row"), "shard-keys")
    total = lean.agg(F.sum("size")).first()[0] or 1
    n_ranges = max(shards * RANGES_PER_SHARD, total // RANGE_BYTES)
    of_range = _range_of(_splitters(lean, total, n_ranges))
    lean = lean.withColumn("range", of_range)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = kept_result(
        lean.groupBy("range")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        .select(
            "range",
            F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
        ),
        "shard-ranges",
    )
    starts = (
        _place(lean, ranges, shards, total).groupBy("shard").agg(F.min("number").alias("begin"))
    )
    placed = _place(keyed.withColumn("range", of_range), ranges, shards, total)
    own = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("size", "shard", "slot")]
    return placed.join(F.broadcast(starts), "shard").select(  # a row for each shard
        *own, "size", "shard", (F.col("number") - F.col("begin")).alias("slot")
    )


def shard_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, each row with its text's checksum."""
    return shard_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
