"""Jobs of the exam-scoring program: the program itself, single rules and layers, and
reports built on its output.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a lazy DataFrame (the program's strata are already
materialized in the checkpoint folder when the job returns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.terms import num
from ..schema import SESSION_GRAPH_PREFIX, VOCAB
from ..sources.tables import read_quads, table_path
from . import program as prog


def base_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_quads(spark, table_path(data_dir, "quads"))


# ---------------------------------------------------------------- whole program


def stratified_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """All quads derived by the 18 rules run in dependency order (strata)."""
    return prog.derive(spark, base_quads(spark, data_dir), grouping=prog.STRATA)


def declared_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """All quads derived by the 18 rules run in their four declared layers."""
    return prog.derive(spark, base_quads(spark, data_dir), grouping=prog.LAYERS)


def _layer(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    return prog.single_group(spark, base_quads(spark, data_dir), k, grouping=prog.LAYERS)


def declared_layer_1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer 1: rules 10, 1, 2, 3 and 9 over the base quads."""
    return _layer(spark, data_dir, 1)


def declared_layer_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer 2: discordance rules 4-7 over base quads plus layer 1."""
    return _layer(spark, data_dir, 2)


def declared_layer_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer 3: rules 8, 12 and 11 over base quads plus layers 1-2."""
    return _layer(spark, data_dir, 3)


def declared_layer_4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer 4: rules 13-18 over base quads plus layers 1-3."""
    return _layer(spark, data_dir, 4)


# ---------------------------------------------------------------- single rules


def _rule(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prog.single_rule(spark, base_quads(spark, data_dir), name)


def proposal_counts(spark, data_dir):
    """Rule 1: number of proposals of each question."""
    return _rule(spark, data_dir, "rule1")


def wrong_tick_counts(spark, data_dir):
    """Rule 2: number of wrongly ticked lines of each answer."""
    return _rule(spark, data_dir, "rule2")


def missed_right_tick_counts(spark, data_dir):
    """Rule 3: right proposals of the answer's question that it did not tick rightly."""
    return _rule(spark, data_dir, "rule3")


def zero_discordance(spark, data_dir):
    """Rule 4: discordance 0 for typed answers without wrong or missed counts."""
    return _rule(spark, data_dir, "rule4")


def summed_discordance(spark, data_dir):
    """Rule 5: discordance = wrong + missed counts."""
    return _rule(spark, data_dir, "rule5")


def wrong_only_discordance(spark, data_dir):
    """Rule 6: discordance = wrong count when no missed count."""
    return _rule(spark, data_dir, "rule6")


def missed_only_discordance(spark, data_dir):
    """Rule 7: discordance = missed count when no wrong count."""
    return _rule(spark, data_dir, "rule7")


def full_marks(spark, data_dir):
    """Rule 8: result 1 for discordance 0."""
    return _rule(spark, data_dir, "rule8")


def ticked_unacceptable(spark, data_dir):
    """Rule 9: result 0 and strongly wrong for ticking an Unacceptable proposal."""
    return _rule(spark, data_dir, "rule9")


def missed_indispensable(spark, data_dir):
    """Rule 10: result 0 and strongly wrong for missing an Indispensable proposal."""
    return _rule(spark, data_dir, "rule10")


def qua_with_discordance(spark, data_dir):
    """Rule 11: result 0 and strongly wrong for QUA questions with any discordance."""
    return _rule(spark, data_dir, "rule11")


def half_marks_five_proposals(spark, data_dir):
    """Rule 12: result 0.5 for discordance 1 on 5 proposals, unless strongly wrong."""
    return _rule(spark, data_dir, "rule12")


def fifth_marks_five_proposals(spark, data_dir):
    """Rule 13: result 0.2 for discordance 2 on 5 proposals, unless strongly wrong."""
    return _rule(spark, data_dir, "rule13")


def marks_one_off_four_proposals(spark, data_dir):
    """Rule 14: result 0.425 for discordance 1 on 4 proposals, unless strongly wrong."""
    return _rule(spark, data_dir, "rule14")


def marks_two_off_four_proposals(spark, data_dir):
    """Rule 15: result 0.1 for discordance 2 on 4 proposals, unless strongly wrong."""
    return _rule(spark, data_dir, "rule15")


def zero_marks_many_off(spark, data_dir):
    """Rule 16: result 0 for discordance above 2 on 4 or 5 proposals."""
    return _rule(spark, data_dir, "rule16")


def marks_one_off_three_proposals(spark, data_dir):
    """Rule 17: result 0.3 for discordance 1 on 3 proposals, unless strongly wrong."""
    return _rule(spark, data_dir, "rule17")


def zero_marks_three_proposals(spark, data_dir):
    """Rule 18: result 0 for discordance above 1 on 3 proposals."""
    return _rule(spark, data_dir, "rule18")


# ---------------------------------------------------------------- reports


def rule_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule of the stratified run: stratum, rows emitted, table size after it."""
    base = base_quads(spark, data_dir)
    run = prog.run_program(spark, base, grouping=prog.STRATA)
    run.drop_facts(spark)
    return prog.rule_report(spark, base, run)


def rule_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds that evaluating and writing each rule of the stratified program takes.

    Rules run one by one, so no rule waits for another's tasks, and none shares a join.
    """
    run = prog.run_program(spark, base_quads(spark, data_dir), grouping=prog.SINGLE)
    run.drop_facts(spark)
    return prog.rule_timings(spark, run)


def results_of(derived: DataFrame) -> DataFrame:
    """Distinct (answer, rule, result) of the result quads of a run."""
    return (
        derived.where(F.col("p") == VOCAB.result)
        .select(
            F.col("s").alias("answer"), F.col("g").alias("rule"), F.col("o").alias("result")
        )
        .distinct()
        .select("answer", "rule", "result", num("result").alias("result_value"))
    )


def answer_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result an answer receives from the stratified program, with its rule."""
    return results_of(stratified_program(spark, data_dir))


def result_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers per (rule, result) of the stratified run."""
    return (
        answer_results(spark, data_dir)
        .groupBy("rule", "result")
        .agg(F.count(F.lit(1)).alias("n_answers"))
    )


def discordance_text_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived discordance quads counted by the exact text of their value."""
    return (
        stratified_program(spark, data_dir)
        .where(F.col("p") == VOCAB.discordance)
        .groupBy("o")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def provenance_by_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per derived triple: the rules that derived it and how many rows carry it.

    The rule list of a triple is bounded by the number of rules, so collecting it per
    group is safe whatever the data size.
    """
    return (
        stratified_program(spark, data_dir)
        .groupBy("s", "p", "o")
        .agg(
            F.sort_array(F.collect_set("g")).alias("rules"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def program_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quads produced by only one of the declared-layer and the stratified run.

    Both runs are tagged and reduced in a single aggregation on the quad, so there is
    one shuffle and no join.
    """
    base = base_quads(spark, data_dir)
    strat = prog.derive(spark, base, grouping=prog.STRATA).withColumn("side", F.lit(1))
    decl = prog.derive(spark, base, grouping=prog.LAYERS).withColumn("side", F.lit(2))
    sides = strat.unionByName(decl).groupBy("s", "p", "o", "g").agg(
        F.max((F.col("side") == 1).cast("int")).alias("in_strat"),
        F.max((F.col("side") == 2).cast("int")).alias("in_decl"),
    )
    return sides.where(F.col("in_strat") != F.col("in_decl")).select(
        "s",
        "p",
        "o",
        "g",
        F.when(F.col("in_decl") == 1, F.lit("declared_only"))
        .otherwise(F.lit("stratified_only"))
        .alias("side"),
    )


def answers_conflicting_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers that get two or more distinct result values under the declared layers."""
    results = (
        declared_program(spark, data_dir)
        .where(F.col("p") == VOCAB.result)
        .select(F.col("s").alias("answer"), num("o").alias("value"), "g")
    )
    per_answer = results.groupBy("answer").agg(
        F.sort_array(F.collect_set("value")).alias("results"),
        F.sort_array(F.collect_set("g")).alias("rules"),
    )
    return per_answer.where(F.size("results") >= 2)


# ---------------------------------------------------------------- scorecard


def scorecard_from(base: DataFrame, derived: DataFrame) -> DataFrame:
    """One row per typed answer with the facts that explain its score.

    Answer-level facts come from one aggregation grouped by subject over the needed
    predicates (conditional minimums), the proposal count from one aggregation by
    question; the two are joined to the distinct typed answers.
    """
    v = VOCAB
    facts = base.select("s", "p", "o").unionByName(derived.select("s", "p", "o"))
    wanted = [v.corresponds, v.n_wrong, v.n_missed, v.discordance, v.result,
              v.strongly_wrong]
    per_answer = (
        facts.where(F.col("p").isin(wanted))
        .groupBy(F.col("s").alias("answer"))
        .agg(
            F.min(F.when(F.col("p") == v.corresponds, F.col("o"))).alias("question"),
            F.min(F.when(F.col("p") == v.n_wrong, num("o"))).alias("n_wrong"),
            F.min(F.when(F.col("p") == v.n_missed, num("o"))).alias("n_missed"),
            F.min(F.when(F.col("p") == v.discordance, num("o"))).alias("discordance"),
            F.max(
                (F.col("p") == v.strongly_wrong) & (F.col("o") == "true")
            ).alias("strongly_wrong"),
            F.min(F.when(F.col("p") == v.result, num("o"))).alias("result"),
        )
    )
    nprops = (
        facts.where(F.col("p") == v.n_proposals)
        .groupBy(F.col("s").alias("question"))
        .agg(F.min(num("o")).alias("n_proposals"))
    )
    answers = (
        base.where((F.col("p") == v.type) & (F.col("o") == v.answer_class))
        .select(F.col("s").alias("answer"))
        .distinct()
    )
    card = answers.join(per_answer, "answer", "left").join(nprops, "question", "left")
    return card.select(
        "answer",
        "question",
        "n_proposals",
        "n_wrong",
        "n_missed",
        "discordance",
        F.coalesce(F.col("strongly_wrong"), F.lit(False)).alias("strongly_wrong"),
        "result",
    )


def answer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per answer: question, proposal count, tick counts, discordance,
    strongly-wrong flag and result."""
    base = base_quads(spark, data_dir)
    return scorecard_from(base, prog.derive(spark, base))


def answers_without_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed answers the program leaves without a result, with the facts explaining it."""
    return (
        answer_scorecard(spark, data_dir)
        .where(F.col("result").isNull())
        .select("answer", "question", "n_proposals", "discordance")
    )


def question_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question: answers, scored answers, mean score, strongly wrong answers."""
    return (
        answer_scorecard(spark, data_dir)
        .where(F.col("question").isNotNull())
        .groupBy("question")
        .agg(
            F.count(F.lit(1)).alias("n_answers"),
            F.count("result").alias("n_scored"),
            F.avg("result").alias("mean_result"),
            F.count(F.when(F.col("strongly_wrong"), F.lit(1))).alias("n_strongly_wrong"),
        )
    )


def session_answers(base: DataFrame) -> DataFrame:
    """Distinct (session, answer) from the answer type rows of each session graph."""
    return (
        base.where(
            (F.col("p") == VOCAB.type)
            & (F.col("o") == VOCAB.answer_class)
            & F.col("g").startswith(SESSION_GRAPH_PREFIX)
        )
        .select(F.col("g").alias("session"), F.col("s").alias("answer"))
        .distinct()
    )


def session_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exam session graph: answers, scored answers and mean score."""
    base = base_quads(spark, data_dir)
    card = scorecard_from(base, prog.derive(spark, base)).select("answer", "result")
    return (
        session_answers(base)
        .join(card, "answer", "left")
        .groupBy("session")
        .agg(
            F.count(F.lit(1)).alias("n_answers"),
            F.count("result").alias("n_scored"),
            F.avg("result").alias("mean_result"),
        )
    )
