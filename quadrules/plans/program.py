"""Running a rule program: strata, layers, lineage cuts and the run report.

A program is a list of rules split into groups that run one after another. Every rule of
a group reads the base quads plus the output of all earlier groups, never the output of
its own group, so the result does not depend on the order of rules within a group.

* ``strata`` groups rules by the dependency graph: a rule's stratum is one more than
  the highest stratum of any rule deriving a predicate it reads or negates. Rules that
  read their own output, directly or through each other, are repeated until they add
  nothing (see ``closure``); all others run once.
* ``single`` runs the rules one by one in the order of their strata, to time each.
* ``layers`` groups rules as the program was declared (``Rule.layer``); there rule 12
  runs next to rule 11 and misses its stronglyWrong quads.

Each group is one Spark job: the union of its rules is written once as Parquet,
partitioned by predicate, and read back with the quad schema. The write cuts the
lineage (later groups would otherwise re-plan and re-run every earlier group inside each
of their joins, and the plans grow with every group), survives lost executors (the data
sits in the shared checkpoint folder, not in executor memory) and lets later groups
prune by predicate. Base quads are never rewritten and never mixed with derived output
of an earlier run: a program always reads ``base + this run's groups``.
"""

from __future__ import annotations

import hashlib
import os
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.construct import construct
from ..operators.patterns import ChangedFacts, Facts
from ..schema import QUAD_COLUMNS, QUAD_SCHEMA, VOCAB, Vocabulary
from ..session import new_work_path
from .rules import ANY, FAMILIES, RULES, Rule, counted_answers

STRATA = "strata"
LAYERS = "layers"
SINGLE = "single"


def needed(rules: list[Rule]) -> dict[str, set[str]]:
    """For every rule, the rules it depends on, directly or through others.

    A rule that is in its own set is recursive.
    """

    def meet(predicates: frozenset[str], derived: frozenset[str]) -> bool:
        return bool(predicates & derived or predicates and ANY in derived or derived and ANY in predicates)

    found = {r.name: {d.name for d in rules if meet(r.reads | r.negates, d.derives)} for r in rules}
    while True:
        more = {n: deps.union(*(found[d] for d in deps)) for n, deps in found.items()}
        if more == found:
            break
        found = more
    for r in rules:
        own = [d.name for d in rules if meet(r.negates, d.derives) and r.name in found[d.name] | {d.name}]
        if own:
            raise ValueError(f"{r.name} negates or counts what depends on its own output: {own}")
    return found


def compute_strata(rules: list[Rule]) -> dict[str, int]:
    """Stratum of every rule from what it reads and negates.

    Rules that read each other's output share a stratum. Raises ``ValueError`` if a rule
    negates or counts what depends on its own output, as no order suits such a rule.
    """
    deps = needed(rules)
    level: dict[str, int] = {}
    for name in sorted(deps, key=lambda n: len(deps[n] | {n})):
        below = [d for d in deps[name] if name not in deps[d]]
        level[name] = 1 + max((level[d] for d in below), default=0)
    return level


def groups_of(rules: list[Rule], grouping: str = STRATA) -> list[list[Rule]]:
    """Rules split into the groups that run one after another.

    Recursive rules of a stratum form a group of their own. ``SINGLE`` is the order of the
    strata with a group for every rule that is not recursive.
    """
    if grouping in (STRATA, SINGLE):
        deps = needed(rules)
        level = {
            n: (k, n in deps[n], n if grouping == SINGLE and n not in deps[n] else "")
            for n, k in compute_strata(rules).items()
        }
    elif grouping == LAYERS:
        level = {r.name: r.layer for r in rules}
    else:
        raise ValueError(f"unknown grouping {grouping!r}")
    ordered = sorted({level[r.name] for r in rules})
    return [[r for r in rules if level[r.name] == k] for k in ordered]


def rule_quads(rule: Rule, facts: Facts, vocab: Vocabulary = VOCAB) -> DataFrame:
    """The quads one rule derives from ``facts``."""
    quads = construct(rule.bindings(facts, vocab), list(rule.heads))
    return quads.distinct() if rule.may_repeat() else quads


def group_quads(rules: list[Rule], facts: Facts, vocab: Vocabulary = VOCAB) -> DataFrame:
    """Bag union of the quads of rules that do not see each other.

    Rules that share a join pipeline are evaluated together when the group holds more
    than one of them: the pipeline runs once and each row emits the heads of every
    member whose condition it meets, through one ``inline(filter(array(...)))``
    projection (see ``rules.FAMILIES`` and the result rules' shared join).
    """
    names = {r.name: r for r in rules if not r.may_repeat()}
    done: set[str] = set()
    parts = []
    for evaluate, members in FAMILIES.values():
        present = [names[m] for m in members if m in names]
        if len(present) > 1:
            rows = evaluate(facts, vocab)
            parts.append(_emit(rows, [(r, F.col(f"keep_{r.name}")) for r in present]))
            done.update(r.name for r in present)
    shared = [
        r for r in rules
        if r.name not in done and getattr(r.body, "counts_test", None) is not None
    ]
    if len(shared) > 1:
        parts.append(_shared_result_quads(shared, facts, vocab))
        done.update(r.name for r in shared)
    parts += [rule_quads(r, facts, vocab) for r in rules if r.name not in done]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _emit(rows: DataFrame, members) -> DataFrame:
    """Quads of every (rule, condition) member for each row where the condition holds."""
    candidates = []
    for r, keep in members:
        for h in r.heads:
            candidates.append(
                F.struct(
                    h.s.column().alias("s"),
                    h.p.column().alias("p"),
                    h.o.column().alias("o"),
                    h.g.column().alias("g"),
                    F.coalesce(keep, F.lit(False)).alias("keep"),
                )
            )
    emitted = rows.select(F.inline(F.filter(F.array(*candidates), lambda c: c["keep"])))
    return emitted.select(*QUAD_COLUMNS).dropna()


def _shared_result_quads(rules: list[Rule], facts: Facts, vocab: Vocabulary) -> DataFrame:
    needs_flag = any(r.body.counts_test.unless_strongly_wrong for r in rules)
    rows = counted_answers(facts, vocab, needs_flag)
    strongly = F.col("strongly") if needs_flag else F.lit(False)
    return _emit(
        rows,
        [(r, r.body.counts_test.condition(F.col("dv"), F.col("nv"), strongly)) for r in rules],
    )


# So many predicates at most have a file open in a task.
OPEN_FILES = 16
# Of a shuffled side of a join, the largest part that a task may hold in a hash table.
HASHED_BYTES = "64m"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Spark settings for the jobs that start within the block."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def hashed_joins(spark: SparkSession):
    """Within the block, adaptive execution hashes a side of a join if its parts turn out small.

    Else it sorts both sides. Terms mostly begin alike, so comparing them to sort takes long.
    """
    return settings(spark, {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": HASHED_BYTES})


def write_by_predicate(quads: DataFrame, path: str) -> None:
    """Write rows with a column ``p`` to a folder for each predicate.

    Predicates are a vocabulary, so a task can keep a file open for each that it meets. Else
    Spark would sort all rows by predicate first, and hold them for that. Of more predicates,
    it sorts what is left.
    """
    spark = quads.sparkSession
    with hashed_joins(spark), settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES}):
        quads.write.mode("overwrite").partitionBy("p").parquet(path)


def materialize(spark: SparkSession, quads: DataFrame, path: str) -> DataFrame:
    """Write quads once (partitioned by predicate) and read them back.

    Overwrite makes a retried or repeated write replace, never add to, earlier files.
    """
    write_by_predicate(quads.select(*QUAD_COLUMNS), path)
    return spark.read.schema(QUAD_SCHEMA).parquet(path).select(*QUAD_COLUMNS)


def materialize_frame(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write any DataFrame once (overwrite) and read it back with the same schema."""
    with hashed_joins(spark):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def columns_read(rules: list[Rule]) -> list[str]:
    """Built-in bodies never read the graph; SQL texts may."""
    return QUAD_COLUMNS if any(r.text for r in rules) else ["s", "p", "o"]


def facts_over(
    base: DataFrame, derived: list[DataFrame], columns: list[str] | None = None
) -> Facts:
    """The quads a group reads: base plus earlier groups."""
    parts = [df.select(*(columns or ["s", "p", "o"])) for df in [base, *derived]]
    return Facts(reduce(lambda a, b: a.unionByName(b), parts))


def closure(
    spark: SparkSession, rules: list[Rule], facts: Facts, path: str, vocab: Vocabulary = VOCAB
) -> DataFrame:
    """What recursive rules derive, repeated until nothing new appears.

    Every round is written to a folder of its own below ``path``. After the first, a rule's
    body is evaluated once for each of its patterns over derived predicates, with that
    pattern matching only what the last round added, so no combination of older facts is
    tried again. (A rule given as SQL text reads all facts in every round.) A fact that is
    there already, in whatever graph, is not derived again, so cycles end; one that several
    rules derive in a round is emitted by the first of them in the order of their names.
    Rules that make new terms out of their own output never end.
    """
    derives = set().union(*(r.derives for r in rules))
    key, done, added = ["s", "p", "o"], [], None

    def of_rule(rule: Rule, seen: DataFrame) -> list[DataFrame]:
        if added is None:
            return [rule_quads(rule, Facts(seen), vocab)]
        parts: list[DataFrame] = []
        while True:
            changed = ChangedFacts(seen, added, derives, len(parts))
            found = rule_quads(rule, changed, vocab)
            if len(parts) >= changed.matched:
                return parts or [found]
            parts.append(found)

    while True:
        seen = facts_over(facts.quads, done, facts.quads.columns).quads
        found = reduce(DataFrame.unionByName, [q for r in rules for q in of_rule(r, seen)])
        old = seen if ANY in derives else seen.where(F.col("p").isin(sorted(derives)))
        new = found.groupBy(*key).agg(F.min("g").alias("g")).join(old.select(*key), key, "left_anti")
        added = materialize(spark, new, f"{path}/round={len(done)}")
        if added.isEmpty():
            return reduce(DataFrame.unionByName, [*done, added])
        done.append(added)


def write_group(
    spark: SparkSession, group: list[Rule], facts: Facts, path: str,
    grouping: str = STRATA, vocab: Vocabulary = VOCAB,
) -> DataFrame:
    """Evaluate a group over ``facts`` and write its quads to ``path``."""
    if grouping != LAYERS and any(name in deps for name, deps in needed(group).items()):
        return closure(spark, group, facts, path, vocab)
    return materialize(spark, group_quads(group, facts, vocab), path)


@dataclass
class ProgramRun:
    """Output of a run: one materialized DataFrame per group, in run order."""

    groups: list[list[Rule]]
    outputs: list[DataFrame] = field(default_factory=list)
    paths: list[str] = field(default_factory=list)
    facts: DataFrame | None = None  # the base facts as the groups read them
    folder: str = ""  # of the group outputs
    seconds: list[float] = field(default_factory=list)  # per group; 0 if read back
    copied_facts: str | None = None  # the copy of the base facts, if this run made one

    def derived(self) -> DataFrame:
        return reduce(lambda a, b: a.unionByName(b), self.outputs)

    def drop_facts(self, spark: SparkSession) -> None:
        """Delete this run's own copy of the base facts, once no group needs it."""
        if self.copied_facts:
            delete_folder(spark, self.copied_facts)
            self.copied_facts = self.facts = None


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a group output folder carries its completion marker."""
    return path_exists(spark, path.rstrip("/") + "/" + DONE_MARKER)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Record durably (in the output folder itself) that a group finished writing."""
    fs, hpath = _fs_path(spark, path.rstrip("/") + "/" + DONE_MARKER)
    fs.create(hpath, True).close()


DONE_MARKER = "_GROUP_COMPLETE"


def facts_by_predicate(
    spark: SparkSession, base: DataFrame, path: str, predicates: set[str]
) -> DataFrame:
    """The base facts of some predicates written once, partitioned by predicate.

    Every triple pattern of every rule filters on one constant predicate; on this layout
    the filter becomes partition pruning, so a pattern reads only its predicate's files
    instead of the whole table (rules scan the facts about fifty times in a run). Only
    predicates that the program reads are copied, so no label text is. Every task writes what
    it has read, without a shuffle. A completed copy (marker present) is reused.
    """
    if not is_complete(spark, path):
        wanted = base if ANY in predicates else base.where(F.col("p").isin(sorted(predicates)))
        write_by_predicate(wanted, path)
        mark_complete(spark, path)
    return spark.read.schema(base.schema).parquet(path).select(*base.columns)


def run_key(base: DataFrame, rules: list[Rule], predicates: set[str], *settings) -> str:
    """A digest of what a run's output depends on: its rules and the facts they read.

    One aggregation over those facts, whatever the order of their rows.
    """
    wanted = base if ANY in predicates else base.where(F.col("p").isin(sorted(predicates)))
    facts = wanted.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64(*columns_read(rules)).cast("decimal(38,0)"))
    )
    program = [(r.name, r.heads, sorted(r.reads), sorted(r.negates), r.text) for r in rules]
    return hashlib.sha256(repr((tuple(facts.first()), program, settings)).encode()).hexdigest()


def run_program(
    spark: SparkSession,
    base: DataFrame,
    rules: list[Rule] | None = None,
    grouping: str = STRATA,
    vocab: Vocabulary = VOCAB,
    work_path: str | None = None,
    through: int | None = None,
    prepare: bool = True,
) -> ProgramRun:
    """Run the groups of a program in order, materializing each.

    ``through`` stops after that many groups. ``work_path`` is the folder of this run's
    group outputs (default: a fresh folder under ``spark.checkpoint.dir``). A group whose
    folder carries the completion marker is read back instead of rerun, so calling this
    again with the same ``work_path`` resumes a stopped run. Runs over other facts or with
    other rules have folders of their own there (see ``run_key``). On resuming, the
    group that was being written when it stopped has no marker and is rewritten with
    overwrite, which discards its partial files. ``prepare`` first lays the base facts
    out by predicate (see ``facts_by_predicate``); pass False when ``base`` already is.
    """
    rules = list(RULES if rules is None else rules)
    groups = groups_of(rules, grouping)
    if through is not None:
        groups = groups[:through]
    read = set().union(*(r.reads | r.negates for r in rules))
    columns = columns_read(rules)
    if work_path:
        folder = os.path.join(work_path, run_key(base, rules, read, grouping, vocab))
    else:
        folder = new_work_path(spark, f"program-{grouping}")
    run = ProgramRun(groups, folder=folder)
    paths = [os.path.join(folder, f"group={k}") for k in range(1, len(groups) + 1)]
    if prepare and not all(is_complete(spark, path) for path in paths):
        copy = os.path.join(folder, "facts")
        run.copied_facts = None if path_exists(spark, copy) else copy
        base = facts_by_predicate(spark, base.select(*columns), copy, read)
    run.facts = base
    for group, path in zip(groups, paths, strict=True):
        began = time.monotonic()
        if is_complete(spark, path):
            out = spark.read.schema(QUAD_SCHEMA).parquet(path).select(*QUAD_COLUMNS)
            run.seconds.append(0.0)
        else:
            facts = facts_over(base, run.outputs, columns)
            out = write_group(spark, group, facts, path, grouping, vocab)
            mark_complete(spark, path)
            run.seconds.append(time.monotonic() - began)
        run.outputs.append(out)
        run.paths.append(path)
    return run


def derive(
    spark: SparkSession,
    base: DataFrame,
    rules: list[Rule] | None = None,
    grouping: str = STRATA,
    vocab: Vocabulary = VOCAB,
    prepare: bool = True,
) -> DataFrame:
    """All quads derived by the program (base quads not included)."""
    run = run_program(spark, base, rules, grouping, vocab, prepare=prepare)
    run.drop_facts(spark)
    return run.derived()


def needed_rules(rule: Rule, rules: list[Rule]) -> list[Rule]:
    """The rules whose output ``rule`` reads or negates, directly or through others."""
    found: set[str] = set()
    wanted = [rule]
    while wanted:
        predicates = wanted[0].reads | wanted.pop(0).negates
        new = [r for r in rules if r.name not in found and r.derives & predicates]
        found.update(r.name for r in new)
        wanted += new
    return [r for r in rules if r.name in found]


def single_rule(
    spark: SparkSession,
    base: DataFrame,
    name: str,
    rules: list[Rule] | None = None,
    vocab: Vocabulary = VOCAB,
) -> DataFrame:
    """The quads of one rule, evaluated on base plus the output of the rules it needs."""
    rules = list(RULES if rules is None else rules)
    rule = next(r for r in rules if r.name == name)
    needed = needed_rules(rule, rules)
    if not needed:
        return rule_quads(rule, facts_over(base, []), vocab)
    before = run_program(spark, base, needed, STRATA, vocab)
    before.drop_facts(spark)
    return rule_quads(rule, facts_over(base, before.outputs), vocab)


def single_group(
    spark: SparkSession,
    base: DataFrame,
    k: int,
    rules: list[Rule] | None = None,
    grouping: str = LAYERS,
    vocab: Vocabulary = VOCAB,
) -> DataFrame:
    """The output of group ``k`` (1-based), materialized once."""
    run = run_program(spark, base, rules, grouping, vocab, through=k)
    run.drop_facts(spark)
    return run.outputs[k - 1]


def rule_timings(spark: SparkSession, run: ProgramRun) -> DataFrame:
    """``rule, rows, seconds`` of a run with a group for every rule (``SINGLE``)."""
    names = [(group[0].name, seconds) for group, seconds in zip(run.groups, run.seconds, strict=True)]
    rows = run.derived().groupBy(F.col("g").alias("rule")).agg(F.count("*").alias("rows"))
    return (
        spark.createDataFrame(names, "rule string, seconds double")
        .join(rows, "rule", "left")
        .select("rule", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "seconds")
    )


def rule_report(spark: SparkSession, base: DataFrame, run: ProgramRun) -> DataFrame:
    """Per rule: its group, rows emitted, and table size after its group.

    One aggregation over the derived quads (by graph = rule name) and one count of the
    base. The running total is a window over one row per rule (plus one for the base),
    so it is tiny whatever the data size. Rules that emitted nothing get 0.
    """
    names = [(r.name, k) for k, g in enumerate(run.groups, start=1) for r in g]
    catalog = spark.createDataFrame(names, "rule string, stratum int")
    per_rule = run.derived().groupBy(F.col("g").alias("rule")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    counts = catalog.join(per_rule, "rule", "left").select(
        "rule", "stratum", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )
    base_rows = base.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(None).cast("string").alias("rule"), F.lit(0).alias("stratum"), "rows"
    )
    upto = Window.orderBy("stratum").rangeBetween(Window.unboundedPreceding, 0)
    return (
        counts.unionByName(base_rows)
        .select("rule", "stratum", "rows", F.sum("rows").over(upto).alias("total_after"))
        .where(F.col("rule").isNotNull())
        .select("rule", "stratum", "rows", F.col("total_after").cast("long"))
    )
