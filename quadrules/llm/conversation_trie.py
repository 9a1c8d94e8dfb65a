"""The tree of conversation beginnings, with what a cache of shared prefixes would save."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrules.llm.tables import kept_result, with_values

# The count-min sketch has two rows of so many cells for each turn, up to a size (32 MB a row)
# that can be sent to every executor. With fewer cells, more prefixes are grouped exactly.
CELLS_PER_TURN = 16
MAX_CELLS = 1 << 28
KEY = ["x", "y"]  # both halves of a prefix's digest


def gathered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: the roles and texts of each conversation, in the order of its turns.

    A null turn comes first; equal ones are ordered by role and text. A null role or text
    is empty. Rows without an id are left out, and repeated rows are turns of their own.
    """
    said = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    turns = F.transform(F.sort_array(F.collect_list(said)), lambda t: F.struct(t["role"], t["text"]))
    return (
        conversations.filter("conv_id is not null")
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(turns.cast("array<struct<role:string,text:string>>").alias("turns"))
    )


def _digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation, digests of its first 0, 1, ... turns and the texts' lengths."""
    for batch in batches:
        digests, chars = [], []
        for turns in batch.column(1):
            last = bytes(16)
            row, sizes = [last], [0]
            for turn in turns.as_py() or ():
                role, text = (turn["role"] or "").encode(), turn["text"] or ""
                last = xxhash.xxh3_128_digest(b"%b%d:%b%b" % (last, len(role), role, text.encode()))
                row.append(last)
                sizes.append(len(text))
            digests.append(np.frombuffer(b"".join(row), "<i8"))
            chars.append(sizes)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(digests, pa.list_(pa.int64())), pa.array(chars, pa.list_(pa.int64()))],
            ["conv_id", "digests", "chars"],
        )


def counted_twice(paths: DataFrame, cells: int) -> np.ndarray:
    """A count-min sketch of all prefixes, of which a bit for each cell is kept: counted twice or more.

    Two rows of ``cells`` cells, as words of 64 bits.
    """
    digest = F.posexplode(F.slice("digests", 3, 1 << 30)).alias("at", "digest")
    words = (
        paths.select(digest)
        .select((F.col("at") % 2).alias("row"), F.col("digest").bitwiseAND(F.lit(cells - 1)).alias("cell"))
        .groupBy("row", "cell")
        .count()
        .filter("count > 1")
        .groupBy("row", F.shiftright("cell", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(cell & 63 as int)))").alias("bits"))
        .toPandas()
    )
    sketch = np.zeros((2, max(1, cells // 64)), dtype=np.int64)
    sketch[words["row"], words["word"]] = words["bits"]
    return sketch.view(np.uint64)


def _screened(sketch: np.ndarray, cells: int):
    """How many first turns of a conversation may be shared; all longer prefixes are its own."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = []
            for digests in batch.column(1):
                cell = digests.values.to_numpy().view(np.uint64).reshape(-1, 2)[1:] & np.uint64(cells - 1)
                words = sketch[[0, 1], (cell >> np.uint64(6)).astype(np.int64)]
                several = (words >> (cell & np.uint64(63)) & np.uint64(1)).all(1)
                shared.append(int(np.argmin(np.append(several, False))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared, pa.int64())], [*batch.schema.names, "shared"])

    return run


NODE_SCHEMA = """x long, y long, conv_id long, depth long, n_convs long, n_leaves long, saved_tokens long,
    n_children long, ended boolean, parent_x long, parent_y long"""


def _chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's own nodes, and what they add to the nodes above.

    A node belongs to its smallest member, so the nodes of a conversation are the deepest part
    of its path. Rows without a conversation are for the nodes above.
    """
    schema = [f.split() for f in NODE_SCHEMA.split(",")]
    types = {"long": pa.int64(), "boolean": pa.bool_()}
    for batch in batches:
        rows = []
        for conv_id, digests, chars, shared, owned in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            last = len(chars) - 1
            first = owned[0]["depth"] if owned else shared + 1
            if first > last:
                continue
            counts = [o["n"] for o in owned or ()] + [1] * (last - max(shared, first - 1))
            leaf = int(last > shared or owned[-1]["n"] == owned[-1]["ends"])
            saved = [(n - 1) * c for n, c in zip(counts, chars[first:], strict=True)]
            below = [*accumulate(reversed(saved))][::-1]
            for depth in range(first, last + 1):
                x, y = digests[2 * depth : 2 * depth + 2] if depth <= shared else (None, None)
                parent = digests[2 * depth - 2 : 2 * depth] if depth == first > 0 else (None, None)
                at = depth - first
                ended = depth == last > shared
                rows.append((x, y, conv_id, depth, counts[at], leaf, below[at], int(depth < last), ended, *parent))
            for depth in range(first):
                x, y = digests[2 * depth : 2 * depth + 2]
                rows.append((x, y, None, depth, 0, leaf, below[0], int(depth == first - 1), False, None, None))
        columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
        arrays = [pa.array(list(c), types[kind]) for c, (_, kind) in zip(columns, schema, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, [name for name, _ in schema])


def _hashed_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids that follow each other under the same key, comma-joined."""
    key, state = None, None

    def row() -> pa.RecordBatch:
        columns = [[key[0]], [key[1]], [state.hexdigest()]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*KEY, "ends_sha256"])

    for batch in batches:
        for x, y, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (x, y) != key:
                if key is not None:
                    yield row()
                key, state = (x, y), sha256(str(conv_id).encode())
            else:
                state.update(b",%d" % conv_id)
    if key is not None:
        yield row()


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of conversations ``conv_id, turns``.

    Its ``depth`` is its number of turns, from the root with none, and its members are the
    conversations that start with it. ``conv_id`` is the smallest member, ``parent_conv_id``
    that of the beginning one turn shorter; ``n_convs`` counts members, ``n_children`` the
    beginnings one turn longer, ``n_leaves`` those below without any longer one, itself
    included. ``saved_tokens`` sums, over itself and all below, the characters of the last text
    for every member but one. ``ends_sha256`` hashes the ids of members that end there,
    ascending and comma-joined.

    A count-min sketch of all beginnings proves most of them to have one member: their rows are
    made from that conversation alone. Only digests of the others are grouped. No conversations
    give no rows. Ids must be unique and not null, as ``gathered_turns`` makes them. A
    conversation has to fit into the memory of a task; a group of conversations need not.
    """
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turns")
    columns = "conv_id long, digests array<long>, chars array<long>"
    paths = kept_result(turns.mapInArrow(_digested, columns), "prefixes")
    n_turns = paths.agg(F.sum(F.size("chars"))).first()[0] or 1
    cells = min(MAX_CELLS, max(64, 1 << (CELLS_PER_TURN * n_turns - 1).bit_length()))
    screen = _screened(counted_twice(paths, cells), cells)
    paths = kept_result(paths.mapInArrow(screen, f"{columns}, shared long"), "screened-prefixes")

    last = F.size("chars") - 1
    prefixes = paths.select(
        "conv_id", "digests", last.alias("last"), F.explode(F.sequence(F.lit(0).cast("long"), "shared")).alias("depth")
    ).select(
        *[F.get("digests", (2 * F.col("depth") + i).cast("int")).alias(k) for i, k in enumerate(KEY)],
        "conv_id",
        "depth",
        (F.col("last") == F.col("depth")).alias("ended"),
    )
    nodes = kept_result(
        prefixes.groupBy(*KEY, "depth").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.count_if(F.col("ended")).alias("ends")
        ),
        "shared-prefixes",
    )
    owned = nodes.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("depth", "n", "ends"))).alias("owned")
    )
    chains = kept_result(
        paths.join(owned, "conv_id", "left")
        .select("conv_id", "digests", "chars", "shared", "owned")
        .mapInArrow(_chains, NODE_SCHEMA),
        "prefix-chains",
    )

    ends = (
        prefixes.filter("ended").select(*KEY, "conv_id").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
    ).mapInArrow(_hashed_members, "x long, y long, ends_sha256 string")
    sums = ["n_leaves", "saved_tokens", "n_children"]
    added = (
        chains.filter("conv_id is null").select(*KEY, *sums).unionByName(ends, allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(f"more_{c}") for c in sums], F.max("ends_sha256").alias("ends"))
    )
    own = chains.filter("conv_id is not null").join(added, KEY, "left")
    parents = nodes.select(
        F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("conv_id").alias("above")
    )
    alone = F.when(F.col("ended"), F.col("conv_id").cast("string")).otherwise("").cast("binary")
    return with_values(own, parents, ["parent_x", "parent_y"]).select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.coalesce("above", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")],
        F.coalesce("ends", F.sha2(alone, 256)).alias("ends_sha256"),
    )
