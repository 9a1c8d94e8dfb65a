"""Documents with nearly equal fingerprints, found by vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrules.llm.components import connected_components
from quadrules.llm.tables import kept_result, read_table, with_values

SHINGLE_WORDS = 3
SEED = 42
MAX_DISTANCE = 2
SHINGLES_PER_STEP = 100_000

# The tree that deals fingerprints to shards is grown on about so many of them, or on all if they
# are fewer. It has so many for each shard, and a shard has so many fingerprints, about.
SAMPLE = 1 << 17
LEAST_IN_SAMPLE = 16
SHARD = 20_000
# Fingerprints that are compared with each other at the ends of a shard's own tree.
LEAF = 512
# A split must leave at most this share on its larger side, copies included.
WORST_SPLIT = 0.9
VANTAGE_POINTS = 8


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def voted(shingles: list[int], sizes: list[int]) -> np.ndarray:
        """For each text, the bits that are set in over half of its shingles' hashes."""
        hashes = np.array(shingles, dtype="<u8")
        starts = np.cumsum([0, *sizes[:-1]])
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        chosen = 2 * counts > np.array(sizes)[:, None]
        return np.packbits(chosen, axis=1, bitorder="little").view("<i8").ravel()

    for batch in batches:
        found = np.zeros(batch.num_rows, dtype=np.int64)
        rows, shingles, sizes = [], [], []
        for i, text in enumerate(batch.column(1)):
            words = (text.as_py() or "").encode().lower().split()
            if words:
                last = max(1, len(words) - SHINGLE_WORDS + 1)
                runs = (b" ".join(words[k : k + SHINGLE_WORDS]) for k in range(last))
                rows.append(i)
                sizes.append(last)
                shingles += [xxhash.xxh64_intdigest(run, SEED) for run in runs]
            if rows and (len(shingles) >= SHINGLES_PER_STEP or i == batch.num_rows - 1):
                found[rows] = voted(shingles, sizes)
                rows, shingles, sizes = [], [], []
        if rows:
            found[rows] = voted(shingles, sizes)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fingerprint"])


@dataclass
class Split:
    """A vantage point and a radius; fingerprints within it go to ``near``, others to ``far``.

    Those so close to the border that a partner may lie outside also go to ``far``. So any two
    that are linked meet in some leaf: where they part, the inner one crosses the border.
    """

    point: int
    radius: int
    near: Split | int
    far: Split | int

    def sides(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = np.bitwise_count(prints ^ np.uint64(self.point))
        return distance <= self.radius, distance + MAX_DISTANCE > self.radius


def best_split(prints: np.ndarray) -> Split | None:
    """A split with a small larger side; None if no vantage point tried parts the fingerprints."""
    best, smallest = None, WORST_SPLIT * len(prints)
    for point in prints[:: max(1, len(prints) // VANTAGE_POINTS)][:VANTAGE_POINTS]:
        counts = np.bincount(np.bitwise_count(prints ^ point), minlength=65)
        within = np.cumsum(counts)
        far = len(prints) - np.concatenate([np.zeros(MAX_DISTANCE, dtype=np.int64), within])[: len(within)]
        larger = np.maximum(within, far)
        radius = int(larger.argmin())
        if larger[radius] < smallest:
            best, smallest = Split(int(point), radius, 0, 0), larger[radius]
    return best


def grown_tree(prints: np.ndarray, leaf_size: float) -> Split | int:
    """A vantage-point tree whose leaves are numbered from 0."""
    leaves = iter(range(1 << 62))

    def grow(part: np.ndarray) -> Split | int:
        split = best_split(part) if len(part) > leaf_size else None
        if split is None:
            return next(leaves)
        near, far = split.sides(part)
        split.near, split.far = grow(part[near]), grow(part[far])
        return split

    return grow(prints)


def _dealt(tree: Split | int):
    """Every fingerprint with each shard that its neighbourhood reaches."""

    def deal(node: Split | int, rows: np.ndarray, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        if len(rows) == 0:
            return
        if isinstance(node, Split):
            near, far = node.sides(prints[rows])
            yield from deal(node.near, rows[near], prints)
            yield from deal(node.far, rows[far], prints)
        else:
            yield node, rows

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _larger(batches, 50_000):
            prints = table.column(0).to_numpy()
            for shard, rows in deal(tree, np.arange(len(prints)), prints.view(np.uint64)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), shard)), pa.array(prints[rows])], ["shard", "fingerprint"]
                )

    return run


def _larger(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= size:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _compared(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links inside a leaf: every fingerprint with the first one of its group."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= MAX_DISTANCE
    linked = np.flatnonzero(near.sum(1) > 1)
    if not len(linked):
        return prints[:0], prints[:0]
    near, group = near[np.ix_(linked, linked)], np.arange(len(linked))
    while True:
        least = np.where(near, group, len(linked)).min(1)
        least = least[least]
        if (least == group).all():
            others = group != np.arange(len(linked))
            return prints[linked[group[others]]], prints[linked[others]]
        group = least


def close_pairs(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among distinct fingerprints, as few as reach the same ones."""
    split = best_split(prints) if len(prints) > LEAF else None
    if split is not None:
        for side in split.sides(prints):
            yield from close_pairs(prints[side])
        return
    # What no vantage point parts is compared block by block.
    blocks = np.array_split(prints, max(1, -(-len(prints) // LEAF)))
    for i, block in enumerate(blocks):
        yield _compared(block)
        for other in blocks[i + 1 :]:
            yield _compared(np.concatenate([block, other]))


def _shard_links(shard: pa.Table) -> pa.Table:
    pairs = list(close_pairs(shard.column("fingerprint").to_numpy().view(np.uint64)))
    a, b = (np.concatenate(side).view(np.int64) for side in zip(*pairs, strict=True))
    return pa.table({"a": a, "b": b})


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """``a, b``: links between distinct fingerprints that differ in two bits or fewer.

    A tree of vantage points, grown on a sample of bounded size, deals all fingerprints to
    shards; each shard is searched by a tree of its own. No link is missed.
    """
    share = min(1.0, SAMPLE / max(1, prints.count()))
    chance = F.xxhash64("fingerprint").bitwiseAND(F.lit((1 << 32) - 1))
    sample = prints.filter(chance < share * 2**32).toPandas()["fingerprint"]
    tree = grown_tree(sample.to_numpy(np.int64).view(np.uint64), max(LEAST_IN_SAMPLE, SHARD * share))
    return (
        prints.mapInArrow(_dealt(tree), "shard long, fingerprint long")
        .groupBy("shard")
        .applyInArrow(_shard_links, "a long, b long")
    )


def similar_fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id``: one row for each input row.

    A fingerprint is a SimHash of 64 bits over three-word shingles with A-Z in lower case:
    a bit is set if it is set in over half of the shingles' XXH64 hashes, repeats included.
    Documents whose fingerprints differ in two bits or fewer are linked, and ``component_id``
    is the least id that links reach.

    A shorter text is one shingle. A text without words, null included, has the fingerprint 0
    and is linked like any other. Rows with a null id have the component of their partners, or
    none; rows with the same id are fingerprinted one by one. An empty table gives an empty
    result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = kept_result(texts.mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "simhash")
    groups = kept_result(
        signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")),
        "simhash-groups",
    )
    reached = connected_components(close_fingerprints(groups.select("fingerprint")))
    # The least id of each component, for fingerprints of several documents or with links.
    merged = groups.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    component = F.coalesce("component", "fingerprint").alias("component")
    least = merged.filter("component is not null").groupBy("component").agg(F.min("first").alias("component_id"))
    several = (
        merged.filter("n > 1 or component is not null")
        .select("fingerprint", "first", component)
        .join(least, "component", "left")
        .select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    )
    return with_values(signed, several, ["fingerprint"]).select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document as hexadecimal text, and its group."""
    found = similar_fingerprints(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
