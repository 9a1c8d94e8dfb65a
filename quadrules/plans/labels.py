"""Questions whose labels are near duplicates: an exact set-similarity join.

1. Shingles: labels are lower-cased and split on white space; every run of three
   consecutive words is a shingle (a label under three words is one shingle). A question
   with several labels has the union of their shingles, kept as 64-bit hashes.
2. Classes: questions with the same shingles form one class, of which one question stands
   for all, so a label repeated by many questions costs one set.
3. Rare shingles first: two sets that share four fifths of their shingles must share one of
   the few rarest of each. Only these are joined, and only pairs whose sizes and positions
   allow the threshold go on. Nothing above the threshold is missed.
4. Each pair is confirmed on the full sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import VOCAB
from ..session import new_work_path
from ..sources.tables import read_quads, table_path
from . import program as prog


def label_shingles(quads: DataFrame) -> DataFrame:
    """Distinct (question, shingle hash) over every label of every question."""
    labels = quads.where((F.col("p") == VOCAB.label) & F.col("o").isNotNull()).select(
        F.col("s").alias("question"),
        F.filter(F.split(F.lower(F.col("o")), r"\s+"), lambda w: w != "").alias("w"),
    )
    n = F.size("w")
    three = F.transform(
        F.sequence(F.lit(0), n - 3), lambda i: F.concat_ws(" ", F.slice("w", i + 1, 3))
    )
    shingles = F.when(n >= 3, three).when(n > 0, F.array(F.concat_ws(" ", "w")))
    return (
        labels.select("question", F.explode(shingles).alias("shingle"))
        .select("question", F.xxhash64("shingle").alias("sh"))
        .distinct()
    )


def shingle_classes(shingles: DataFrame) -> DataFrame:
    """(question, cls): questions with the same shingle set share one class id.

    The id is an order-independent fingerprint of the set: its size and the exclusive
    or of two seeded 64-bit hashes over its (distinct) members, 128 bits of hash,
    computed with partial aggregates per task, so a question with many labels or a label shared by a third
    of all questions never gathers its rows in one task.
    """
    h1 = F.xxhash64(F.lit(101), F.col("sh"))
    h2 = F.xxhash64(F.lit(202), F.col("sh"))
    per_question = shingles.groupBy("question").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(h1).alias("h1"), F.bit_xor(h2).alias("h2")
    )
    cls = F.concat_ws(":", F.col("n"), F.hex("h1"), F.hex("h2"))
    return per_question.select("question", cls.alias("cls"))


def rare_first_sets(sets: DataFrame) -> DataFrame:
    """``cls, sh``: every class's shingles as one array, those of the fewest classes first.

    A set is as large as its labels are long.
    """
    counts = sets.groupBy("sh").agg(F.count("*").alias("n"))
    ranked = F.array_sort(F.collect_list(F.struct("n", "sh")))
    return sets.join(counts, "sh").groupBy("cls").agg(ranked["sh"].alias("sh"))


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` of sets ``cls, sh`` with at least ``percent`` Jaccard similarity."""
    n = F.size("sh")
    rarest = n - F.ceil(n * percent / 100).cast("int") + 1
    rows = sets.select("cls", n.alias("n"), F.posexplode(F.slice("sh", F.lit(1), rarest)).alias("at", "sh"))
    a, b = rows.alias("a"), rows.alias("b")
    # After a first shared shingle, at most the rest of the shorter remainder is shared too.
    most = F.least(F.expr("a.n - a.at"), F.expr("b.n - b.at"))
    pairs = (
        a.join(b, F.expr("a.sh = b.sh AND a.cls < b.cls"))
        .where((100 + percent) * most >= percent * F.expr("a.n + b.n"))
        .select(F.col("a.cls").alias("a"), F.col("b.cls").alias("b"))
        .distinct()
    )
    common = F.size(F.array_intersect("x", "y"))
    either = F.size("x") + F.size("y") - common
    return (
        pairs.join(sets.select(F.col("cls").alias("a"), F.col("sh").alias("x")), "a")
        .join(sets.select(F.col("cls").alias("b"), F.col("sh").alias("y")), "b")
        .where(100 * common >= percent * either)
        .select("a", "b", (common / either).alias("similarity"))
    )


def near_duplicate_pairs(quads: DataFrame, percent: int = 80) -> DataFrame:
    """All pairs ``q1 < q2`` of questions whose label shingles have a Jaccard similarity of
    ``percent`` or more, with the exact similarity.

    Pairs of questions are expanded from pairs of classes and from pairs inside a class
    (similarity 1); that is exactly the size of the output.
    """
    spark = quads.sparkSession
    sh = prog.materialize_frame(spark, label_shingles(quads), new_work_path(spark, "label-shingles"))
    classes = prog.materialize_frame(spark, shingle_classes(sh), new_work_path(spark, "label-classes"))
    first = classes.groupBy("cls").agg(F.min("question").alias("question"))
    sets = prog.materialize_frame(
        spark, rare_first_sets(sh.join(first, "question").select("cls", "sh")), new_work_path(spark, "label-sets")
    )
    a = classes.select(F.col("cls").alias("a"), F.col("question").alias("q1"))
    b = classes.select(F.col("cls").alias("b"), F.col("question").alias("q2"))
    across = similar_sets(sets, percent).join(a, "a").join(b, "b")
    within = a.join(b, F.expr("a = b AND q1 < q2")).withColumn("similarity", F.lit(1.0))
    return across.select(
        F.least("q1", "q2").alias("q1"), F.greatest("q1", "q2").alias("q2"), "similarity"
    ).unionByName(within.select("q1", "q2", "similarity"))


def near_duplicate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of questions whose label texts are near duplicates (Jaccard >= 0.8)."""
    return near_duplicate_pairs(read_quads(spark, table_path(data_dir, "quads")))


# Reference SQL (DuckDB) over the view ``quads``: compares all pairs that share a shingle.
NEAR_DUPLICATE_LABELS_SQL = rf"""
WITH w AS (SELECT s, list_filter(regexp_split_to_array(lower(o), '[ \t\n\v\f\r]+'), lambda x: x <> '') AS w
           FROM quads WHERE p = '{VOCAB.label}' AND o IS NOT NULL),
sh AS (SELECT DISTINCT s AS q, unnest(CASE WHEN len(w) = 0 THEN [] WHEN len(w) < 3 THEN [w]
         ELSE list_transform(range(1, len(w) - 1), lambda i: w[i:i + 2]) END) AS sh FROM w),
n AS (SELECT q, count(*) AS n FROM sh GROUP BY q),
c AS (SELECT a.q AS q1, b.q AS q2, count(*) AS c FROM sh a JOIN sh b ON a.sh = b.sh AND a.q < b.q GROUP BY ALL)
SELECT q1, q2, c / (x.n + y.n - c) AS similarity
FROM c JOIN n x ON x.q = q1 JOIN n y ON y.q = q2 WHERE 5 * c >= 4 * (x.n + y.n - c)"""
