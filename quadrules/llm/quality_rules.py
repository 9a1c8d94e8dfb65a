"""Quality rules whose cut-offs are proven, on labelled documents, to reject few good ones.

All steps are DataFrame expressions. A word is a run of characters other than ASCII spaces,
tabs, line breaks, vertical tabs and form feeds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrules.llm.tables import kept_result, read_table

SPACES = r"[\x20\x09-\x0D]+"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Each rule's score grows as a text gets worse; the cut-offs are tried as listed. They are
# fixed beforehand, as the bounds hold only for cut-offs that don't come from the labels.
RULES = {
    "symbols": ("n_symbols / n_words", (0.02, 0.05, 0.1, 0.2, 0.5, 1.0)),
    "line_copies": ("n_dup_lines / n_words", (0.005, 0.01, 0.02, 0.05, 0.1)),
    "repeats": ("n_repeat_words / n_words", (0.02, 0.05, 0.1, 0.2)),
    "word_length": ("word_chars / n_words", (7.0, 8.0, 9.0, 10.0, 12.0, 15.0)),
}


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = REPEAT_WORDS) -> Column:
    """How many words lie in windows of eight words that the text holds more than once."""
    n = F.size(words)

    def joined(hashes: Column, shift: int) -> Column:
        # Hashes of twice as many words: each with the one ``shift`` words further on.
        length = F.size(hashes) - shift
        return F.zip_with(
            F.slice(hashes, 1, length),
            F.slice(hashes, shift + 1, length),
            lambda a, b: F.xxhash64(a, b),
        )

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

        def step(state: Column, place: Column) -> Column:
            end = place + window
            return F.struct(
                end.alias("end"), (state["n"] + end - F.greatest(state["end"], place)).alias("n")
            )

        return F.aggregate(places, start, step, lambda s: s["n"])

    def repeats(windows: Column) -> Column:
        ordered = F.sort_array(
            F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        )

        def twice(rows: Column) -> Column:
            same = F.filter(
                rows,
                lambda x, i: (x["h"] == F.get(rows, i - 1)["h"])
                | (x["h"] == F.get(rows, i + 1)["h"]),
            )
            return covered(F.sort_array(F.transform(same, lambda x: x["i"])))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            _bind(ordered, twice)
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _bind(
        _bind(_bind(hashes, lambda h: joined(h, 1)), lambda h: joined(h, 2)),
        lambda h: joined(h, 4),
    )
    return F.when(n <= window, 0).otherwise(_bind(windows, repeats))


def text_measures(text: Column) -> Column:
    """A struct of the counts that the rules use; zeros for a null or empty text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _bind(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    return F.struct(
        of_words.alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias(
            "n_dup_lines"
        ),
    )


def binomial_tail_log(hits: Column, n: Column, rate: float) -> Column:
    """Logarithm of P(X <= hits) for X binomial with ``n`` draws at ``rate``, in log space."""
    odds = F.lit(rate / (1 - rate))
    first = n * F.log1p(F.lit(-rate))
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i * odds)
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    counts = F.when(hits > 0, F.sequence(F.lit(1).cast("long"), hits)).otherwise(
        F.array().cast("array<long>")
    )
    return F.aggregate(counts, start, add, lambda s: s["total"])


def safe_cutoffs(
    measured: DataFrame, labels: DataFrame, false_rejections: float, error: float
) -> DataFrame:
    """``stratum, rule, cutoff``: the strictest proven cut-off of each rule.

    For each stratum, rule and cut-off, the number of good labelled documents that would go
    is tested against ``false_rejections / rules``: the cut-off passes if so few would be
    seen with a probability below ``error / tests`` at that true rate (the exact one-sided
    binomial bound, with Bonferroni's correction for all tests). So with probability
    ``1 - error``, no stratum loses more than ``false_rejections`` of its good documents to
    all rules together. Too few labels prove nothing, and the rule then rejects nothing.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("q")).filter("q = 1")
    tries = [
        F.struct(F.lit(name).alias("rule"), F.expr(score).alias("score"), F.lit(c).alias("cutoff"))
        for name, (score, cutoffs) in RULES.items()
        for c in cutoffs
    ]
    counts = (
        measured.filter("not base_failed")
        .join(good.select("doc_id"), "doc_id", "left_semi")
        .select("stratum", F.inline(F.array(*tries)))
        .groupBy("stratum", "rule", "cutoff")
        .agg(F.count("*").alias("n"), F.count_if(F.col("score") > F.col("cutoff")).alias("hits"))
    )
    strata = counts.agg(F.greatest(F.count_distinct(F.struct("stratum")), F.lit(1)).alias("strata"))
    tail = binomial_tail_log(F.col("hits"), F.col("n"), false_rejections / len(RULES))
    return (
        counts.join(F.broadcast(strata))  # a single row
        .filter(tail <= F.log(F.lit(error / len(tries)) / F.col("strata")))
        .groupBy("stratum", "rule")
        .agg(F.min("cutoff").alias("cutoff"))
    )


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    false_rejections: float = 0.05,
    error: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
) -> DataFrame:
    """Measures, ``base_failed`` and the verdict ``kept`` of every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); a document with labels of both
    kinds counts as bad. A null or empty text has no words and fails; a null stratum is one
    of its own; rows with equal or null ids are judged like others; other columns are
    ignored. An empty table gives an empty result.
    """
    measured = kept_result(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(stratum_col).cast("string").alias("stratum"),
            text_measures(F.col(text_col)).alias("m"),
        )
        .select("doc_id", "stratum", "m.words.*", "m.n_symbols", "m.n_dup_lines")
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        ),
        "quality-measures",
    )
    cutoffs = safe_cutoffs(measured, labels, false_rejections, error)
    by_stratum = (
        cutoffs.groupBy(F.col("stratum").alias("for"))
        .pivot("rule", list(RULES))
        .agg(F.first("cutoff"))
    )
    passed = reduce(
        Column.__and__,
        [
            F.coalesce(F.try_divide(*map(F.expr, score.split(" / "))) <= F.col(name), F.lit(True))
            for name, (score, _) in RULES.items()
        ],
    )
    return measured.join(by_stratum, F.col("stratum").eqNullSafe(F.col("for")), "left").select(
        *[measured[c] for c in measured.columns],
        (~F.col("base_failed") & passed).alias("kept"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of all documents, with cut-offs from the table of labels."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return judge_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
