"""Stretches of words that repeat themselves with a fixed period."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrules.llm.suffix_tree import SuffixTree
from quadrules.llm.word_hashes import hash_runs

LEAST_WORDS = 24
LEAST_TURNS = 3
# Every window of so many words inside a run occurs twice or more in the run.
WINDOW = 8
WORDS_PER_STEP = 50_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

RUNS = "array<struct<start:long,length:long,period:long>>"


def maximal_runs(sequence: np.ndarray) -> np.ndarray:
    """``start, end, period`` of all long runs in a sequence of numbers, sorted.

    Every run contains a Lyndon word of the length of its period that reaches from some place
    to the next smaller suffix, in the order of the numbers or in the reverse order. These
    candidates are extended to both sides as far as the sequence agrees with itself.
    """
    values, codes = np.unique(sequence, return_inverse=True)
    n, end = len(codes), len(values)
    forward = SuffixTree([*codes.tolist(), end], end + 1)
    backward = SuffixTree([*codes[::-1].tolist(), end], end + 1)
    rank = np.argsort(np.argsort(forward.leaf))
    found = []
    for order in (rank.tolist(), (n - rank).tolist()):
        smaller = [n] * (n + 1)
        for i in range(n - 1, -1, -1):
            j, own = i + 1, order[i]
            while j < n and order[j] > own:
                j = smaller[j]
            smaller[i] = j
        a = np.arange(n)
        b = np.array(smaller[:n])
        start = a - backward.agreement(n - a, n - b)
        stop = b + forward.agreement(a, b)
        long = stop - start >= np.maximum(LEAST_WORDS, LEAST_TURNS * (b - a))
        found.append(np.stack([start, stop, b - a], axis=1)[long])
    return np.unique(np.concatenate(found), axis=0)


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """``start, length, period`` of the runs in each text.

    Runs lie in stretches whose windows occur several times in their text. Only these go into
    the trees, all together, with a number of its own after each.
    """
    codes: dict[bytes, int] = {}
    numbers, sizes = [], [len(words) for words in texts]
    for i, words in enumerate(texts):
        numbers += [codes.setdefault(word, len(codes)) for word in words]
        numbers.append(-1 - i)
    sequence = np.array(numbers, dtype=np.int64)
    text = np.repeat(np.arange(len(texts)), np.array(sizes, dtype=np.int64) + 1)
    windows = hash_runs(sequence.view(np.uint64), WINDOW)
    windows ^= text[: len(windows)].astype(np.uint64) * _FACTOR
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    turns = np.zeros(len(sequence) + 1, dtype=np.int64)
    repeated = np.flatnonzero(counts[which] > 1)
    np.add.at(turns, repeated, 1)
    np.add.at(turns, repeated + WINDOW, -1)
    borders = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(turns) > 0, [0]])))
    stretches = [(a, b) for a, b in borders.reshape(-1, 2).tolist() if b - a >= LEAST_WORDS]
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if stretches:
        first = np.cumsum([0, *(size + 1 for size in sizes)])
        parts = [np.append(sequence[a:b], -1 - len(texts) - k) for k, (a, b) in enumerate(stretches)]
        begins = np.cumsum([0, *map(len, parts)])
        for start, stop, period in maximal_runs(np.concatenate(parts)).tolist():
            k = int(np.searchsorted(begins, start, "right")) - 1
            at = stretches[k][0] + start - int(begins[k])
            found[text[at]].append((at - int(first[text[at]]), stop - start, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, with only the first period of each run."""
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = compress(words, keep.tolist())
    return b" ".join(words)


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def found(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = runs_of_texts(texts)
        named = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in one] for one in runs]
        kept = pa.array(map(_collapsed, texts, runs), pa.binary()).cast(pa.string())
        columns = [pa.array(ids, pa.int64()), pa.array(named, pa.list_(run)), kept]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc_id)
            texts.append((text.as_py() or "").encode().split())
            size += len(texts[-1])
            if size >= WORDS_PER_STEP:
                yield found(ids, texts)
                ids, texts, size = [], [], 0
        if ids:
            yield found(ids, texts)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed``: one row for each input row.

    A run is a stretch of words in which words one period apart are equal, three periods and
    24 words long at least, that can't be made longer. ``runs`` holds their first words'
    numbers from 0, lengths and smallest periods, by start and period. ``collapsed`` has the
    words of the text with every run cut down to its first period.

    Words are what white space in ASCII separates. A text without words, null included, has no
    runs and collapses to an empty text. Null and repeated ids are kept as they are. An empty
    table gives an empty result; other columns are ignored. Each text is searched whole, in
    time that grows with its length.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_find, f"doc_id long, runs {RUNS}, collapsed string")


def run_digest(found: DataFrame) -> DataFrame:
    """The strongest run of each text, with hashes of all its runs and of the collapsed text."""
    stronger = F.aggregate(
        F.slice("runs", 2, 1 << 30),
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best),
    )
    line = F.transform(
        "runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    )
    return found.select("doc_id", "runs", "collapsed", stronger.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
