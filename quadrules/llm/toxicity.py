"""Severity grades of toxic text by cumulative-link ordinal regression."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrules.llm.tables import kept_result, read_table

SAMPLE_DOCUMENTS = 8_000
MAX_TERMS = 512
# A term counts if its shares in toxic and clean documents differ by so many deviations.
LEAST_DEVIATIONS = 3.0
# A labelled toxic document is of the second or third grade from so many marker words on.
GRADE_FROM = (3, 6)
GRADES = len(GRADE_FROM) + 1

TOXIC_FROM = 0.3

_WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5)


def text_terms(text: str | None) -> set[str]:
    """The text's different words, and their first letters as ``stem-``."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in STEMS))


@dataclass(frozen=True)
class SeverityModel:
    """P(grade >= k) = logistic(sum of the weights of the text's terms - thresholds[k - 1])."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def at_least(self, text: str | None) -> np.ndarray:
        score = sum(self.weights[t] for t in text_terms(text).intersection(self.weights))
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - score, -500, 500)))


def fit_ordinal(
    x: np.ndarray, grades: np.ndarray, ridge: float = 5e-5, steps: int = 400, rate: float = 0.1
) -> tuple[np.ndarray, np.ndarray]:
    """Weights shared by all thresholds, and the ordered thresholds, by Adam's method."""
    n, k = len(x), GRADES
    w, cuts = np.zeros(x.shape[1], x.dtype), np.arange(1, k + 1, dtype=x.dtype)
    m, v = np.zeros(len(w) + k, x.dtype), np.zeros(len(w) + k, x.dtype)
    rows = np.arange(n)
    for t in range(1, steps + 1):
        above = np.zeros((n, k + 2), x.dtype)  # P(grade >= 0), ..., P(grade >= k), 0
        above[:, 0] = 1
        above[:, 1:-1] = 1 / (1 + np.exp(np.clip(cuts - (x @ w)[:, None], -30, 30)))
        high, low = above[rows, grades], above[rows, grades + 1]
        gap = np.maximum(high - low, 1e-9)
        to_cuts = np.zeros((n, k + 2), x.dtype)
        to_cuts[rows, grades] = high * (1 - high) / gap
        to_cuts[rows, grades + 1] -= low * (1 - low) / gap
        slope = np.concatenate(
            [x.T @ (high + low - 1) / n + ridge * w, to_cuts[:, 1:-1].sum(0) / n]
        )
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        move = rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        w, cuts = w - move[: len(w)], np.sort(cuts - move[len(w) :])
    return w, cuts


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> SeverityModel:
    """Fit the model on at most ``sample_documents`` labelled documents.

    Labels tell only toxic (1) from clean (0). The grade of a toxic document comes from how
    many marker words it holds: words at least ten times as common in toxic documents.
    The executors count terms and choose the ``MAX_TERMS`` most telling ones; only those
    of each sampled document reach the driver. With no toxic or no clean labelled text,
    the model calls everything clean.
    """
    terms = F.udf(lambda t: sorted(text_terms(t)), "array<string>", useArrow=True)
    chosen = (
        labels.filter("toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_documents)
    )
    sample = kept_result(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .join(chosen, "doc_id")
        .select("toxic", F.monotonically_increasing_id().alias("row"), terms("text").alias("terms")),
        "toxicity-sample",
    )
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    nothing = SeverityModel({}, tuple(float(10 + k) for k in range(GRADES)))
    if not n.get(0) or not n.get(1):
        return nothing
    share = [F.count_if(F.col("toxic") == y) / n[y] for y in (0, 1)]
    counted = (
        sample.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"), share[0].alias("clean"), share[1].alias("toxic"))
    )
    strength = F.abs(F.col("toxic") - F.col("clean")) / F.sqrt(
        F.col("toxic") + F.col("clean") + F.lit(1 / n[1])
    )
    telling = (F.col("n") >= 3) & (strength * n[1] ** 0.5 >= LEAST_DEVIATIONS)
    top = counted.filter(telling).orderBy(strength.desc(), "term").limit(MAX_TERMS).collect()
    if not top:
        return nothing
    names = [r["term"] for r in top]
    number = {t: i for i, t in enumerate(names)}
    marker = np.array([r["toxic"] > 10 * r["clean"] and not r["term"].endswith("-") for r in top])
    known = F.array(*map(F.lit, names))
    rows = sample.select("toxic", F.array_intersect("terms", known).alias("terms")).collect()
    x = np.zeros((len(rows), len(names)), dtype=np.float32)
    for i, r in enumerate(rows):
        x[i, [number[t] for t in r["terms"]]] = 1
    toxic = np.array([r["toxic"] for r in rows])
    grades = toxic * (1 + np.searchsorted(GRADE_FROM, x @ marker, side="right"))
    w, cuts = fit_ordinal(x, grades)
    return SeverityModel(dict(zip(names, w.tolist(), strict=True)), tuple(cuts.tolist()))


def severity(model: SeverityModel, text: Column) -> Column:
    """A struct of ``expected_severity``, the most probable ``grade`` (0 clean, then 1 to 3)
    and ``toxic``: whether a grade above 0 has a probability of ``TOXIC_FROM`` or more."""

    @F.pandas_udf("expected_severity double, grade int, toxic boolean")
    def score(texts: pd.Series) -> pd.DataFrame:
        above = np.array([model.at_least(t) for t in texts]).reshape(-1, GRADES)
        each = -np.diff(above, prepend=1, append=0)
        return pd.DataFrame(
            {
                "expected_severity": above.sum(1),
                "grade": each.argmax(1),
                "toxic": above[:, 0] >= TOXIC_FROM,
            }
        )

    return score.asNondeterministic()(text)  # so that it runs once for each row


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity, grade and verdict of all documents.

    The table of labels trains the model. A null or empty text has no terms and is clean.
    """
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = fit_severity(docs, labels)
    return docs.select("doc_id", severity(model, F.col("text")).alias("s")).select("doc_id", "s.*")
