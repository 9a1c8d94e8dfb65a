"""Estimates against exact answers within their stated error, and the program diff
against the two runs computed independently."""

import math
import os

import pytest

from quadrules.plans import estimates, oracle
from quadrules.plans.difficulty import item_difficulty, response_cells
from quadrules.sources.tables import read_quads, table_path

from .conftest import DATA_ROOT, MEDIUM
from .helpers import bag, duck

SESSION_ANSWERS_SQL = (
    ", sa AS (SELECT DISTINCT g AS session, s AS answer FROM quads "
    "WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' "
    "AND o = 'urn:quiz#answer' AND starts_with(g, 'urn:quiz:session/')) "
)


@pytest.mark.parametrize("data", [MEDIUM, os.path.join(DATA_ROOT, "odd")], ids=["medium", "odd"])
def test_distinct_answers_within_five_percent(spark, data):
    got = {r.session: r.n_answers_est for r in estimates.approx_answers_per_session(spark, data).collect()}
    exact = dict(
        duck(data).execute(
            "SELECT g, count(DISTINCT s) FROM quads "
            "WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' "
            "AND o = 'urn:quiz#answer' AND starts_with(g, 'urn:quiz:session/') GROUP BY g"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for session, n in exact.items():
        assert abs(got[session] - n) <= 0.05 * n


def _acceptable(values, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, int(0.01 * n))
    return {values[r - 1] for r in range(max(1, target - tol), min(n, target + tol) + 1)}


RESPONSE_CELLS_SQL = oracle.expand_num("""
WITH link AS (SELECT DISTINCT s AS answer, o AS question FROM quads
              WHERE p = 'urn:quiz#correspond_to_question'),
props AS (SELECT DISTINCT s AS question, o AS proposal FROM quads
          WHERE p = 'urn:quiz#has_for_proposal_of_answer'),
corr AS (SELECT proposal, min(c) AS c FROM (
           SELECT s AS proposal, NUM(o) AS c FROM quads WHERE p = 'urn:quiz#has_for_correction')
         WHERE c IN (0, 1) GROUP BY proposal HAVING min(c) = max(c)),
ticked AS (SELECT DISTINCT l.o AS answer, t.o AS proposal FROM quads l JOIN quads t
           ON l.s = t.s WHERE l.p = 'urn:quiz#is_part_of'
           AND t.p IN ('urn:quiz#has_rightly_ticked', 'urn:quiz#has_wrongly_ticked'))
SELECT link.answer, link.question, count(*) AS n,
       sum(CASE WHEN (t.answer IS NOT NULL AND corr.c = 1)
                  OR (t.answer IS NULL AND corr.c = 0) THEN 1 ELSE 0 END) AS k
FROM link JOIN props ON link.question = props.question
JOIN corr ON props.proposal = corr.proposal
LEFT JOIN ticked t ON t.answer = link.answer AND t.proposal = props.proposal
GROUP BY link.answer, link.question""")


@pytest.mark.parametrize("data", [MEDIUM, os.path.join(DATA_ROOT, "odd")], ids=["medium", "odd"])
def test_response_cells_match_reference_sql(spark, data):
    got = response_cells(read_quads(spark, table_path(data, "quads"))).collect()
    want = duck(data).execute(RESPONSE_CELLS_SQL).fetchall()
    assert bag(got) == bag(want)


def test_item_difficulty_follows_right_rates(spark):
    rows = item_difficulty(spark, MEDIUM).collect()
    for kind, sign in (("question", -1.0), ("answer", 1.0)):
        pts = [(r.n_right / r.n_decisions, r.estimate) for r in rows if r.kind == kind]
        assert pts and all(math.isfinite(e) for _, e in pts)
        rates = [x for x, _ in pts]
        est = [y for _, y in pts]
        mx, my = sum(rates) / len(rates), sum(est) / len(est)
        cov = sum((x - mx) * (y - my) for x, y in pts)
        assert sign * cov > 0
