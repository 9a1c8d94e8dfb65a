"""Near-duplicate documents by an LSH forest over MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrules.llm.components import connected_components
from quadrules.llm.tables import kept_result, read_table, small_or_shuffled, with_values
from quadrules.llm.word_hashes import hash_runs, hash_words

SHINGLE_WORDS = 5
TREES = 16
TREE_HASHES = 8
HASHES = TREES * TREE_HASHES
# Documents are compared if they agree on some first hashes in the order of some tree: as many
# as let this share of pairs at the threshold go unseen at most,
UNSEEN = 2e-5
# first with so many neighbours on either side, those with the longest common prefix. In
# regions of more documents, the rest is compared in blocks.
NEIGHBOURS = 24
# Documents and shingles on each side of a block, about.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 500_000
# Candidates come in rounds: so many trees, and whether each document looks for one candidate
# only. Documents that earlier rounds joined are no candidates any more.
ROUNDS = [(2, True), (8, True), (TREES, False)]
# Standard deviations that an estimate may lie below the threshold.
SLACK = 4.0
WORDS_PER_STEP = 200_000

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 64, HASHES, dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of a text's five-word shingles, with A-Z in lower case.

    ``bytes`` methods change and split at ASCII characters only. A text of fewer words is
    one shingle; a text without words has none.
    """
    words = hash_words((text or "").encode().lower().split())
    return np.unique(hash_runs(words, min(SHINGLE_WORDS, max(1, len(words)))))


def set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures, a row of 32-bit hashes for each non-empty set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.concatenate(sets)
    out = np.empty((len(sets), HASHES), dtype=np.uint32)
    for i, factor in enumerate(_FACTORS):
        high = ((values * factor) >> np.uint64(32)).astype(np.uint32)
        out[:, i] = np.minimum.reduceat(high, starts)
    return out


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["row", "doc_id", "n_shingles", "set_key", "signature", "sketch"]
    rows_before = TaskContext.get().partitionId() << 33

    def signed(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        full = [i for i, s in enumerate(sets) if len(s)]
        keys, rows, sketches = ([None] * len(sets) for _ in range(3))
        if full:
            found = signatures([sets[i] for i in full])
            halves = (found & 15).astype(np.uint8)
            packed = halves[:, ::2] << 4 | halves[:, 1::2]
            for i, row, sketch in zip(full, found.astype(">u4"), packed, strict=True):
                keys[i] = set_key(sets[i])
                rows[i], sketches[i] = row.tobytes(), sketch.tobytes()
        sizes = pa.array([len(s) for s in sets], pa.int64())
        binary = [pa.array(x, pa.binary()) for x in (keys, rows, sketches)]
        nonlocal rows_before
        numbers = pa.array(range(rows_before, rows_before + len(ids)), pa.int64())
        rows_before += len(ids)
        return pa.RecordBatch.from_arrays([numbers, pa.array(ids, pa.int64()), sizes, *binary], names)

    for batch in batches:
        ids, sets, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc_id)
            sets.append(shingles(text.as_py()))
            size += len(sets[-1])
            if size >= WORDS_PER_STEP:
                yield signed(ids, sets)
                ids, sets, size = [], [], 0
        if ids:
            yield signed(ids, sets)


def region_hashes(threshold: float) -> int:
    """How many first hashes documents of a region have in common."""
    depths = range(2, TREE_HASHES + 1)
    return max((d for d in depths if (1 - threshold**d) ** TREES <= UNSEEN), default=1)


def _neighbours(threshold: float, one: bool):
    """Pairs of a tree's neighbours in different groups whose sketches may reach the threshold.

    With ``one``, only the most similar one of those that follow each document.
    """
    agree = threshold + (1 - threshold) / 16  # different hashes have equal half bytes by chance
    least = HASHES * agree - SLACK * (HASHES * agree * (1 - agree)) ** 0.5

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        n = rows.num_rows
        region, group = rows.column("region").to_numpy(), rows.column("component").to_numpy()
        nodes, sizes = rows.column("node").to_numpy(), rows.column("n_shingles").to_numpy()
        packed = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8)
        packed = packed.reshape(n, HASHES // 2)
        found = []
        best, partner = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        left = np.arange(n - 1)
        for distance in range(1, NEIGHBOURS + 1):
            left = left[left + distance < n]
            left = left[region[left] == region[left + distance]]
            if not len(left):
                break
            right = left + distance
            low = np.minimum(sizes[left], sizes[right])
            fits = low >= threshold * np.maximum(sizes[left], sizes[right])
            fits &= group[left] != group[right]
            a, b = left[fits], right[fits]
            differ = packed[a] ^ packed[b]
            equal = ((differ & 15) == 0).sum(1) + ((differ >> 4) == 0).sum(1)
            near = equal >= (np.maximum(least, best[a] + 1) if one else least)
            best[a[near]], partner[a[near]] = equal[near], b[near]
            if not one:
                found.append(np.stack([nodes[a[near]], nodes[b[near]]]))
        if one:
            found.append(np.stack([nodes[best > 0], nodes[partner[best > 0]]]))
        both = np.concatenate(found, axis=1) if found else np.empty((2, 0), dtype=np.int64)
        return pa.RecordBatch.from_arrays([pa.array(both.min(0)), pa.array(both.max(0))], ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each step also sees the last rows of the one before, so no neighbours are missed.
        last = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([last, rows]) if last is not None else rows
            if rows.num_rows:
                yield pairs(rows)
            last = rows.slice(max(0, rows.num_rows - NEIGHBOURS))

    return run


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            sets = [shingles(t.as_py()) for t in batch.column(0).slice(i, 500)]
            keys = pa.array(map(set_key, sets), pa.binary())
            values = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([keys, values], ["set_key", "shingles"])


def _common(owners: np.ndarray, values: np.ndarray, n: int, n_left: int) -> np.ndarray:
    """How many values each of the first ``n_left`` of ``n`` sets shares with each other one."""
    _, column, counts = np.unique(values, return_inverse=True, return_counts=True)
    several = counts > 1
    order = np.argsort(column, kind="stable")
    order = order[several[column[order]]]
    owners, column = owners[order], (np.cumsum(several) - 1)[column[order]]
    common = np.zeros((n_left, n - n_left), dtype=np.int64)
    for start in range(0, int(several.sum()), 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((n, 4096), dtype=np.float32)
        has[owners[low:high], column[low:high] - start] = 1
        common += (has[:n_left] @ has[n_left:].T).astype(np.int64)
    return common


def _block_links(threshold_percent: int):
    """Links between a block's strays and its other rows, as few as reach the same documents."""

    def links(block: pa.Table) -> pa.Table:
        block = block.sort_by([("stray", "descending")])
        n, n_left = block.num_rows, pc.sum(block.column("stray")).as_py()
        ids, sets = block.column("node").to_numpy(), block.column("shingles")
        sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        values = pc.list_flatten(sets).to_numpy()
        common = _common(np.repeat(np.arange(n), sizes), values, n, n_left)
        either = sizes[:n_left, None] + sizes[None, n_left:] - common
        linked = np.zeros((n, n), dtype=bool)
        linked[:n_left, n_left:] = 100 * common >= threshold_percent * either
        linked |= linked.T
        left, a, b = np.ones(n, dtype=bool), [], []
        for start in range(n):
            if left[start]:
                left[start] = False
                found = np.flatnonzero(linked[start] & left)
                while len(found):
                    left[found] = False
                    a.append(np.full(len(found), ids[start]))
                    b.append(ids[found])
                    found = np.flatnonzero(linked[found].any(0) & left)
        none = [np.empty(0, dtype=np.int64)]
        return pa.table({"a": np.concatenate(a or none), "b": np.concatenate(b or none)})

    return links


def _crowded_blocks(forest: DataFrame) -> DataFrame | None:
    """``region, i, j, stray, node``: what is left to compare in regions of many documents.

    Documents of a region's largest group are linked already. The others, its strays, meet
    every document of the region in some block. None if there are no strays.
    """
    parts = kept_result(
        forest.groupBy("region", "component").agg(
            F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")
        ),
        "region-groups",
    )
    totals = parts.groupBy("region").agg(
        F.max(F.struct("n", "shingles", "component")).alias("main"),
        F.sum("n").alias("n"),
        F.sum("shingles").alias("shingles"),
    )

    def blocks(n, shingles):
        return F.ceil(F.greatest(n / BLOCK_DOCUMENTS, shingles / BLOCK_SHINGLES)).cast("int")

    regions = kept_result(
        totals.filter((F.col("n") > NEIGHBOURS + 1) & (F.col("n") > F.col("main.n"))).select(
            "region",
            F.col("main.component").alias("main"),
            blocks(F.col("n") - F.col("main.n"), F.col("shingles") - F.col("main.shingles")).alias("rows"),
            blocks(F.col("n"), F.col("shingles")).alias("columns"),
        ),
        "open-regions",
    )
    if regions.isEmpty():
        return None
    rows = kept_result(forest.join(small_or_shuffled(regions), "region"), "crowded-documents")
    own, every = "cast(pmod(xxhash64(node), {0}) as int)", "explode(sequence(0, {0} - 1))"
    strays = rows.filter("component != main").selectExpr(
        "region", f"{own.format('rows')} i", f"{every.format('columns')} j", "true stray", "node"
    )
    return strays.union(
        rows.selectExpr(
            "region", f"{every.format('rows')} i", f"{own.format('columns')} j", "false stray", "node"
        )
    )


def near_duplicate_groups(
    docs: DataFrame,
    threshold_percent: int = 85,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: one row for each input row.

    Documents are linked if ``100 * |A & B| >= threshold_percent * |A | B|`` for their sets
    of shingles; ``component_id`` is the least id that links reach, and that document is kept.

    Equal sets form one class, so any number of copies costs one signature. Classes are
    sorted by 16 signature orders (the trees of the forest); a class's candidates are its
    neighbours there. Candidates are confirmed on their full sets, in rounds: first each
    document's nearest one, later only documents of different groups. So a large group of
    near copies costs a few candidates for each. In regions with more classes than neighbours,
    those outside the region's largest group are then compared with all others, on full sets
    too. Two documents at the threshold are missed about once in 100,000 times.

    A text without words has no links. Rows with a null id are kept and have no component,
    unless they equal others; rows with the same id and different texts are judged one by
    one. An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = kept_result(
        texts.mapInArrow(
            _sign,
            "row long, doc_id long, n_shingles long, set_key binary, signature binary, sketch binary",
        ),
        "minhash",
    )
    # A class is known by the number of one of its rows, as ids may repeat.
    named = F.when(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull(), F.col("row"))
    classes = signed.filter("set_key is not null").groupBy("set_key").agg(
        F.min(named).alias("class"), F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    members = with_values(
        signed.select("row", "doc_id", "n_shingles", "set_key"),
        classes.filter("n > 1").drop("n"),
        ["set_key"],
    ).select(
        "row", "doc_id", "n_shingles", F.coalesce("class", named).alias("node"), F.coalesce("first", "doc_id").alias("first")
    )
    members = kept_result(members, "minhash-members")
    copies = small_or_shuffled(kept_result(members.filter("node is null or node != row").select("row"), "copies"))
    nodes = signed.join(copies, "row", "left_anti").withColumnRenamed("row", "node")
    order = F.expr(f"substring(signature, tree * {4 * TREE_HASHES} + 1, {4 * TREE_HASHES})")
    prefix = F.substring("order", 1, 4 * region_hashes(threshold_percent / 100))
    region = F.xxhash64("tree", prefix).alias("region")

    def forest(groups: DataFrame | None, trees: int = TREES) -> DataFrame:
        rows, component = nodes, F.col("node")
        if groups is not None:
            rows, component = rows.join(small_or_shuffled(groups), "node", "left"), F.coalesce("component", "node")
        tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
        return rows.select(
            tree, "node", "n_shingles", "signature", "sketch", component.alias("component")
        ).withColumn("order", order)

    def sets_of(picked: DataFrame) -> DataFrame:
        """``picked`` rows, which have a ``node``, with the node's shingles."""
        picked = kept_result(nodes.select("node", "doc_id", "set_key").join(picked, "node"), "near-nodes")
        found = texts.join(small_or_shuffled(picked.select("doc_id").distinct()), "doc_id", "left_semi")
        sets = found.select("text").mapInArrow(_sets, "set_key binary, shingles array<long>")
        return kept_result(sets.join(picked.drop("doc_id"), "set_key").drop("set_key"), "near-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        common = F.size(F.array_intersect("x", "y"))
        either = F.size("x") + F.size("y") - common
        return (
            pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .filter(100 * common >= threshold_percent * either)
            .select("a", "b")
        )

    groups = None
    for trees, one in ROUNDS:
        ordered = (
            forest(groups, trees)
            .repartitionByRange("tree", "order")
            .sortWithinPartitions("tree", "order", "sketch")
            .select(region, "node", "n_shingles", "sketch", "component")
        )
        found = ordered.mapInArrow(_neighbours(threshold_percent / 100, one), "a long, b long")
        links = confirmed(kept_result(found.distinct(), "near-pairs"))
        if groups is not None:
            links = links.union(groups)
        groups = connected_components(links)
    blocks = _crowded_blocks(forest(groups).select(region, "node", "n_shingles", "component"))
    if blocks is not None:
        blocks = kept_result(blocks, "crowded-blocks")
        more = (
            blocks.join(sets_of(blocks.select("node").distinct()), "node")
            .groupBy("region", "i", "j")
            .applyInArrow(_block_links(threshold_percent), "a long, b long")
        )
        groups = connected_components(more.union(groups))

    # The least id of each component, for classes with links.
    least = (
        members.join(small_or_shuffled(groups), "node")
        .groupBy("component").agg(F.min("first").alias("component_id"))
    )
    linked = groups.join(least, "component").select("node", "component_id")
    component = F.coalesce("component_id", "first")
    found = with_values(members, linked, ["node"])
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.col("doc_id").isNull()).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
