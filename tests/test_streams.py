"""Streaming jobs over several micro-batches, with restarts, late and redelivered rows."""

import collections
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from quadrules.plans import program as prog
from quadrules.plans.feed import apply_changes, base_versions
from quadrules.plans.scoring import results_of
from quadrules.plans.text import word_counts
from quadrules.schema import FEED_SCHEMA, TEXT_LINES_SCHEMA, VOCAB as V
from quadrules.streaming import feeds
from quadrules.streaming.live_quads import LiveQuads

from .helpers import bag

NOON = dt.datetime(2026, 10, 5, 12, 0)


def feed_rows(spark, rows):
    """Feed rows from (seq, op, s, p, o[, g[, hours after noon]])."""
    full = []
    for seq, op, s, p, o, *more in rows:
        g, hours = (*more, *("g", 0)[len(more) :])
        full.append((seq, op, s, p, o, g, NOON + dt.timedelta(hours=hours), NOON))
    return spark.createDataFrame(full, FEED_SCHEMA)


def deliver(df, folder):
    """One more file for a stream that reads ``folder``."""
    df.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def changes():
    """Batches of random changes; some come twice, in the same batch or a later one."""
    rng = random.Random(5)
    events = [
        (seq, rng.choice(["add", "del"]), f"s{rng.randrange(6)}", "p", rng.choice(["1", None]),
         rng.choice(["g", "h", None]))
        for seq in range(60)
    ]
    events += rng.sample(events, 15)
    late = events[3:8]  # older than what other batches have applied by then
    del events[3:8]
    return [events[:20], events[20:21], events[21:50], events[50:] + late]


def newest(base, events):
    state = {q: (-1, "add") for q in base}
    for seq, op, *quad in events:
        state[tuple(quad)] = max(state.get(tuple(quad), (-2, "")), (seq, op))
    return {q for q, (_, op) in state.items() if op == "add"}


def test_store_follows_the_feed_over_batches_and_a_restart(spark, quads, scratch, changes):
    base = [("s1", "p", "1", "g"), ("s9", "p", None, None)]
    source, store = os.path.join(scratch, "feed"), os.path.join(scratch, "store")
    applied = []
    for run in (changes[:3], changes[3:], []):
        for batch in run:
            deliver(feed_rows(spark, batch), source)
            applied += batch
        got = feeds.stream_feed_into_store(spark, quads(base * 2), source, store, 1)
        assert bag(got.collect()) == bag(newest(base, applied))
    assert len([n for n in os.listdir(f"{store}/layout") if n.startswith("batch=")]) == 5


def test_applying_a_batch_again_changes_nothing(spark, quads, scratch, changes):
    store = LiveQuads(spark, scratch)
    store.start(quads([]))
    assert store.quads().isEmpty()
    for k, batch in enumerate(changes[:2]):
        store.update(feed_rows(spark, batch), k)
    want = bag(store.quads().collect())
    store.start(quads([("other", "p", "1")]))
    store.update(feed_rows(spark, changes[1]), 1)
    assert bag(store.quads().collect()) == want == bag(newest([], changes[0] + changes[1]))


def test_store_deals_its_quads_out_once(spark, quads, scratch):
    rows = base_versions(quads([("s", "p", "1")] * 2)).withColumn("before", F.lit(None).cast("long"))
    laid_out = LiveQuads(spark, scratch)._laid_out(rows, 8)
    plan = laid_out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Sort ") == 1 and laid_out.count() == 1


def test_scores_follow_the_feed(spark, quads, scratch):
    base = [("q", V.proposal, "q/p1"), ("q", V.proposal, "q/p2"), ("q/p1", V.correction, "1"),
            ("q/p2", V.correction, "0"), *(("r", V.proposal, f"r/p{k}") for k in (1, 2, 3)), ("r/p1", V.correction, "1"),
            ("a1", V.type, V.answer_class), ("a1", V.corresponds, "q"),
            ("a2", V.type, V.answer_class), ("a2", V.corresponds, "r"),
            # One line of two answers, to different questions.
            ("l", V.part_of, "a1"), ("l", V.part_of, "a2"), ("l", V.wrongly, "q/p2")]
    batches = [
        [(1, "del", "q/p1", V.correction, "1", "base"), (2, "add", "q/p1", V.correction, "0", "base")],
        [(3, "add", "a3", V.type, V.answer_class), (4, "add", "a3", V.corresponds, "q")],
        [(5, "del", "a2", V.corresponds, "r", "base"), (4, "add", "a3", V.corresponds, "q")],
    ]
    source, work = os.path.join(scratch, "feed"), os.path.join(scratch, "work")
    applied, scored = [], []
    for run in (batches[:2], batches[2:]):
        for batch in run:
            deliver(feed_rows(spark, batch), source)
            applied += batch
        got = feeds.stream_scores(spark, quads(base), source, work, 1)
        now = apply_changes(quads(base), feed_rows(spark, applied))
        want = results_of(prog.derive(spark, now)).select(got.columns)
        assert bag(got.collect()) == bag(want.collect())
        scored.append({r.answer for r in got.collect()})
    assert scored == [{"a2", "a3"}, {"a3"}]


def test_event_time_counts_take_rows_72_hours_late(spark, scratch):
    batches = [
        [(1, "add", "a1", V.type, V.answer_class, "g", 72), (2, "add", "l", V.rightly, "x", "g", 72),
         (2, "add", "l", V.rightly, "x", "g", 72)],
        [(3, "add", "a2", V.type, V.answer_class, "g", 72), (4, "add", "l", V.wrongly, "y", "g", 72)],
        [(1, "add", "a1", V.type, V.answer_class, "g", 72), (5, "add", "a3", V.type, V.answer_class, "g", 0),
         (2, "add", "l", V.rightly, "x", "g", 72), (6, "add", "m", V.wrongly, "y", None, 0),
         (7, "del", "m", V.wrongly, "y", None, 0)],
    ]
    source = os.path.join(scratch, "feed")
    late = NOON + dt.timedelta(hours=72)
    for k, batch in enumerate(batches):
        deliver(feed_rows(spark, batch), source)
        stream = feeds.feed_stream(spark, source, 1)
        answers = feeds.running_counts(
            spark, feeds.answers_per_hour(stream), ["hour", "g"], f"{scratch}/answers"
        )
        ticks = feeds.running_counts(
            spark, feeds.ticks_per_window(stream), ["window_start", "g"], f"{scratch}/ticks"
        )
        if k == 0:
            assert [r.n_answers for r in answers.collect()] == [1]
    assert bag(answers.collect()) == bag([(late, "g", 2), (NOON, "g", 1)])
    assert bag(ticks.collect()) == bag([(late, "g", 1, 1), (NOON, None, 0, 1)])


def test_word_counts_run_on_after_a_restart(spark, scratch):
    lines = ["a b  a", "b c\tB", "", "a"]
    source, work = os.path.join(scratch, "lines"), os.path.join(scratch, "work")
    seen = collections.Counter()
    for run in (lines[:2], lines[2:], []):
        for line in run:
            deliver(spark.createDataFrame([("f", 1, line)], TEXT_LINES_SCHEMA), source)
            seen.update(line.split())
        counts = word_counts(feeds.lines_stream(spark, source, 1))
        got = feeds.running_counts(spark, counts, ["word"], work)
        assert {r.word: r["count"] for r in got.collect()} == seen
    first = spark.read.parquet(f"{work}/updates/batch=0")
    assert first.count() in (2, 3)  # only what the first file's line changed
