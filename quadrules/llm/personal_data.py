"""Personal data in texts: exact patterns, and what a tagger trained on their finds adds."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrules.llm.tables import read_table
from quadrules.llm.tagger import Tagger, letter_codes

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # number of the kind, start and end in code points

SAMPLE_DOCUMENTS = 6_000
WINDOW = 128
STRIDE = WINDOW // 2
TRAINING_WINDOW = 64
MARGIN = 40
WINDOWS_PER_STEP = 1_024
TEXTS_PER_STEP = 250

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is tried once, from its first digit: later digits of it can't do better.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_WITH_DIGIT = re.compile(r"[^\s]*[0-9][^\s]*")


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def passes_luhn(digits: str) -> bool:
    twice = "".join(str(2 * int(d)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(map(int, twice))) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    digits = _digits(text)
    if kind == "email":
        return "@" in text
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return 8 <= len(digits) <= 15


def _emails(text: str) -> list[Span]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            found.append((0, start, end))
        at = text.find("@", end)
    return found


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that don't overlap, without those that aren't valid."""
    found = _emails(text)
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        for m in pattern.finditer(text):
            if is_valid(KINDS[kind], m[0]):
                found.append((kind, *m.span()))
    return found


def snippets(text: str | None) -> list[dict]:
    """The surroundings of each find, and of other words with digits, as training text."""
    text = text or ""
    spans = pattern_spans(text)
    others = [(-1, *m.span()) for m in _WITH_DIGIT.finditer(text)]
    free = [o for o in others if all(o[2] <= s[1] or o[1] >= s[2] for s in spans)]
    found = []
    for _, start, end in spans + free[:20]:
        a, b = max(0, start - MARGIN), min(len(text), end + MARGIN)
        inside = [(k, s - a, e - a) for k, s, e in spans if s >= a and e <= b]
        cut = any(s < a < e or s < b < e for _, s, e in spans)
        if not cut and b - a <= 4 * MARGIN:
            found.append(
                {"text": text[a:b], "spans": [{"k": k, "s": s, "e": e} for k, s, e in inside]}
            )
    return found


def _windows(rows: list, seed: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Windows of letter codes and tags. Some phone numbers lose their country code, so the
    tagger learns what a number looks like without the sign that the pattern asks for."""
    random = np.random.default_rng(seed)
    xs, ys = [], []
    for row in rows:
        text, tags = row["text"], np.zeros(len(row["text"]), dtype=np.int64)
        drop = np.zeros(len(text), dtype=bool)
        for span in row["spans"]:
            tags[span["s"] : span["e"]] = span["k"] + 1
            code = re.match(r"\+[0-9]{1,3} (?=\()", text[span["s"] : span["e"]])
            if span["k"] == 3 and code and random.random() < 0.4:
                drop[span["s"] : span["s"] + code.end()] = True
        codes = letter_codes(text)[~drop]
        tags = tags[~drop]
        start = int(random.integers(0, max(1, len(codes) - TRAINING_WINDOW + 1)))
        pad = max(0, TRAINING_WINDOW - len(codes))
        xs.append(np.pad(codes[start : start + TRAINING_WINDOW], (0, pad)))
        ys.append(np.pad(tags[start : start + TRAINING_WINDOW], (0, pad)))
    return np.array(xs), np.array(ys)


def fit_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Tagger | None:
    """Train on the labelled spans of at most ``SAMPLE_DOCUMENTS`` documents.

    Only short surroundings of the spans reach the driver. Without any find in the sample
    there is nothing to learn, and the patterns work alone.
    """
    chosen = (
        docs.select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS)
    )
    cut = F.udf(snippets, "array<struct<text:string,spans:array<struct<k:int,s:int,e:int>>>>")
    rows = (
        docs.join(chosen, F.col(id_col) == F.col("id"), "left_semi")
        .select(F.explode(cut(F.col(text_col))).alias("r"))
        .select("r.*")
        .orderBy(F.xxhash64("text"), "text")
        .limit(SAMPLE_DOCUMENTS)
        .collect()
    )
    if not any(r["spans"] for r in rows):
        return None
    tagger = Tagger(len(KINDS) + 1)
    tagger.fit(*_windows(rows))
    return tagger


def _tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Decode overlapping windows of all texts at once and join them.

    A character takes its tag from the window that has it nearest to the middle, and runs
    of equal tags become spans, also across windows. All kinds of data here hold a digit or
    an @, so windows without either are left out.
    """
    telling = np.zeros(128, dtype=bool)
    telling[[*range(48, 58), 64]] = True
    codes = [letter_codes(t) for t in texts]
    jobs = []
    for i, c in enumerate(codes):
        for start in np.unique(np.flatnonzero(telling[c]) // STRIDE).tolist():
            for w in {max(0, start - 1), start}:
                jobs.append((i, w))
    jobs = sorted(set(jobs))
    padded = {i: np.pad(codes[i], (0, WINDOW + STRIDE)) for i, _ in jobs}
    tags = {i: np.zeros(len(padded[i]), dtype=np.int8) for i in padded}
    quarter = WINDOW // 4
    for at in range(0, len(jobs), WINDOWS_PER_STEP):
        some = jobs[at : at + WINDOWS_PER_STEP]
        rows = np.stack([padded[i][w * STRIDE : w * STRIDE + WINDOW] for i, w in some])
        for (i, w), found in zip(some, tagger.decode(rows), strict=True):
            first = 0 if w == 0 else quarter
            begin = w * STRIDE
            tags[i][begin + first : begin + WINDOW - quarter] = found[first : WINDOW - quarter]
    spans: list[list[Span]] = [[] for _ in texts]
    for i, t in tags.items():
        t = np.concatenate([[0], t[: len(codes[i])], [0]])
        edges = np.flatnonzero(np.diff(t))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if t[a + 1]:
                spans[i].append((int(t[a + 1]) - 1, a, b))
    return spans


def _added(text: str, base: list[Span], tagged: list[Span]) -> list[Span]:
    """Tagged spans that are valid for their kind and touch no span of the patterns."""
    found = []
    for kind, start, end in tagged:
        part = text[start:end]
        start, end = start + len(part) - len(part.lstrip()), end - len(part) + len(part.rstrip())
        while end < len(text) and text[end] in "0123456789" and text[end - 1] in "0123456789":
            end += 1  # a number is never cut
        free = all(end <= s or start >= e for _, s, e in base)
        if free and is_valid(KINDS[kind], text[start:end]):
            found.append((kind, start, end))
    return found


def personal_spans(tagger: Tagger | None, text: Column) -> Column:
    """A struct of two arrays of ``kind, start, end``: ``base`` from the patterns and
    ``added`` by the tagger, sorted. A null or empty text has none."""
    spans = "array<struct<kind:int,start:int,end:int>>"

    @F.pandas_udf(f"base {spans}, added {spans}")
    def find(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        base = [sorted(pattern_spans(t)) for t in texts]
        tagged: list[list[Span]] = [[] for _ in texts]
        for i in range(0, len(texts) if tagger else 0, TEXTS_PER_STEP):
            some = slice(i, i + TEXTS_PER_STEP)
            tagged[some] = _tagged_spans(tagger, texts[some])
        added = [sorted(_added(*x)) for x in zip(texts, base, tagged, strict=True)]
        named = [
            [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in rows]
            for rows in (base, added)
        ]
        return pd.DataFrame({"base": named[0], "added": named[1]})

    return find.asNondeterministic()(text)  # so that it runs once for each row


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, such as ``<email>``."""

    def step(state: Column, span: Column) -> Column:
        begin = F.greatest(span["start"], state["end"])
        kept = F.substring(text, state["end"] + 1, begin - state["end"])
        mark = F.concat(F.lit("<"), F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1), F.lit(">"))
        hidden = span["end"] <= state["end"]  # inside an earlier span
        return F.when(hidden, state).otherwise(
            F.struct(
                F.concat(state["out"], F.array(kept, mark)).alias("out"), span["end"].alias("end")
            )
        )

    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.array().cast("array<string>").alias("out"), F.lit(0).alias("end"))
    rest = F.aggregate(
        order,
        start,
        step,
        lambda s: F.array_join(
            F.concat(s["out"], F.array(F.substring(text, s["end"] + 1, F.char_length(text)))), ""
        ),
    )
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    texts = F.transform(
        F.array_sort(spans),
        lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"]),
    )
    return F.array_join(texts, ",")


def personal_data_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", personal_spans(fit_tagger(docs), F.col("text")).alias("f"))

    def count(kind: int) -> Column:
        of_kind = F.filter("f.base", lambda s: s["kind"] == kind)
        return F.size(of_kind).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select(
        "doc_id",
        *map(count, range(len(KINDS))),
        F.sha2(_listed(F.col("f.base")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("f.base", "f.added")).alias("spans"),
    )
