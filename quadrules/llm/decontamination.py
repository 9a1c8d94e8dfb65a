"""Benchmark passages in training documents, found with an FM-index for each shard."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrules.llm.fm_index import FMIndex
from quadrules.llm.tables import read_table

PHRASE_WORDS = 10
SHARD_WORDS = 1_000_000
# Benchmark text that one pass over the documents searches for.
BLOCK_BYTES = 8 << 20

# A-Z in lower case; what is neither a digit, a letter nor beyond ASCII separates words.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)
_WORD = re.compile(rb"[^ ]+")


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LETTERS).split()


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        return 0


class Phrases:
    """The windows of ten words of benchmark items; a shorter item is one window."""

    def __init__(self, items: list[tuple[str, str | None]]):
        self.numbers = _Numbers()
        self._names = [item for item, _ in items]
        windows, owners = [np.empty((0, PHRASE_WORDS), dtype=np.int32)], [np.empty(0, dtype=np.int32)]
        for k, (_, text) in enumerate(items):
            codes = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text)]
            if codes:
                padded = np.array([0] * (PHRASE_WORDS - len(codes)) + codes, dtype=np.int32)
                windows.append(np.lib.stride_tricks.sliding_window_view(padded, PHRASE_WORDS))
                owners.append(np.full(len(windows[-1]), k, dtype=np.int32))
        # A row for each phrase, right-aligned, and the items of all phrases one after another.
        self.codes, phrase = np.unique(np.concatenate(windows), axis=0, return_inverse=True)
        phrase = phrase.reshape(-1)
        self.lengths = np.count_nonzero(self.codes, axis=1)
        self._owners = np.concatenate(owners)[np.argsort(phrase, kind="stable")]
        self._ends = np.cumsum(np.bincount(phrase, minlength=len(self.codes)))

    def items(self, phrase: int) -> set[str]:
        """The items that hold a phrase."""
        begin = self._ends[phrase - 1] if phrase else 0
        return {self._names[k] for k in self._owners[begin : self._ends[phrase]].tolist()}

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers where phrases start in a shard, and the phrases' numbers.

        ``codes`` has 0 for a word of no benchmark item and after each document. Phrases lie
        in the stretches between, so these are what the index holds.
        """
        none = np.empty(0, dtype=np.int64)
        if not len(self.lengths):
            return none, none
        ends = np.flatnonzero(codes == 0)
        sizes = np.diff(ends, prepend=-1) - 1
        long = sizes >= self.lengths.min()
        if not long.any():
            return none, none
        mark = np.zeros(len(codes) + 1, dtype=np.int64)
        mark[ends[long] - sizes[long]] += 1
        mark[ends[long] + 1] -= 1
        places = np.flatnonzero(np.cumsum(mark)[:-1])
        index = FMIndex(codes[places], len(self.numbers))
        low, high = index.search(self.codes, self.lengths)
        count = high - low
        phrase = np.repeat(np.arange(len(count)), count)
        rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
        return places[index.locate(rows)], phrase


def _places(text: str, starts: list[int], ends: list[int]) -> tuple[list[int], list[int]]:
    """Where spans of words begin and end in the text's UTF-8 bytes."""
    words = [m.span() for m in _WORD.finditer(text.encode().translate(_LETTERS))]
    return [words[a][0] for a in starts], [words[b - 1][1] for b in ends]


def _search_shard(phrases: Phrases, values: list, texts: list[list[bytes]]) -> pd.DataFrame:
    sizes = np.array([len(w) for w in texts], dtype=np.int64)
    first = np.cumsum(sizes + 1) - sizes - 1
    codes = np.zeros(int((sizes + 1).sum()), dtype=np.int64)
    number = phrases.numbers.__getitem__
    for at, words in zip(first.tolist(), texts, strict=True):
        codes[at : at + len(words)] = list(map(number, words))
    starts, phrase = phrases.find(codes)
    spans: list[tuple[list, list]] = [([], []) for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    doc = np.searchsorted(first, starts, side="right") - 1
    for d, p in np.unique(np.stack([doc, phrase], axis=1), axis=0).tolist():
        items[d].update(phrases.items(p))
    change = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + phrases.lengths[phrase], -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    for a, b in edges.reshape(-1, 2).tolist():
        d = int(np.searchsorted(first, a, side="right")) - 1
        spans[d][0].append(a - int(first[d]))
        spans[d][1].append(b - int(first[d]))
    places = [_places(v, *s) if s[0] else s for v, s in zip(values, spans, strict=True)]
    return pd.DataFrame(
        {
            "n_words": sizes,
            "starts": [s for s, _ in spans],
            "ends": [e for _, e in spans],
            "first_bytes": [s for s, _ in places],
            "end_bytes": [e for _, e in places],
            "items": [sorted(x) for x in items],
        }
    )


def _search(phrases: Phrases, text: Column) -> Column:
    @F.pandas_udf(
        "n_words long, starts array<int>, ends array<int>, first_bytes array<int>, "
        "end_bytes array<int>, items array<string>"
    )
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, values, texts, size = [], [], [], 0
            for value in batch:
                values.append(value)
                texts.append(plain_words(value))
                size += len(texts[-1])
                if size >= SHARD_WORDS:
                    parts.append(_search_shard(phrases, values, texts))
                    values, texts, size = [], [], 0
            if texts or not parts:
                parts.append(_search_shard(phrases, values, texts))
            yield pd.concat(parts, ignore_index=True)

    return search.asNondeterministic()(text)  # so that it runs once for each row


def _merged(spans: Column) -> Column:
    """Overlapping and touching spans joined."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["end"] < span["start"])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
        )

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:int,end:int>>"), add)


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    found_col: str = "found",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with a struct ``found_col``: ``n_words``, ``spans`` of words that benchmark
    phrases cover, merged, the same as ``places`` in the text's bytes, and the ``items`` that
    they come from.

    ``benchmark`` has ``item_id`` and ``text``. Documents stay where they are read: each
    task indexes its own, about a million words at a time, and searches the index for all
    phrases. Phrases travel in blocks of bounded size, one pass for each. Null or empty
    texts have no words; an empty benchmark finds nothing; a column ``found_col`` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    names = [f"{found_col} {i}" for i in range(blocks)]
    found = docs
    for i, name in enumerate(names):
        rows = items.filter(block == i).collect()  # about block_bytes
        phrases = Phrases([(r["item_id"] or "", r["text"]) for r in rows])
        found = found.withColumn(name, _search(phrases, F.col(text_col)))
    parts = [F.col(f"`{n}`") for n in names]

    def spans(start: str, end: str) -> Column:
        each = [
            F.arrays_zip(p[start].alias("start"), p[end].alias("end")).cast(
                "array<struct<start:int,end:int>>"
            )
            for p in parts
        ]
        return _merged(F.concat(*each)) if blocks > 1 else each[0]

    return found.withColumn(
        found_col,
        F.struct(
            parts[0]["n_words"].alias("n_words"),
            spans("starts", "ends").alias("spans"),
            spans("first_bytes", "end_bytes").alias("places"),
            F.array_sort(F.array_distinct(F.concat(*[p["items"] for p in parts]))).alias("items"),
        ),
    ).drop(*names)


def without_places(text: Column, places: Column) -> Column:
    """The text without the bytes between each place's start and end."""
    begins = F.concat(F.array(F.lit(0)), places["end"])
    ends = F.concat(places["start"], F.array(F.octet_length(text)))
    raw = text.cast("binary")
    kept = F.zip_with(begins, ends, lambda a, b: F.substring(raw, a + 1, b - a).cast("string"))
    return F.when(F.size(places) > 0, F.array_join(kept, "")).otherwise(text)


def contamination_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return benchmark_passages(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
