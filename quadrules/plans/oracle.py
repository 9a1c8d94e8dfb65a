"""Reference SQL texts, used to check the Spark jobs against an independent engine.

The SQL is written for DuckDB over views named like the tables (``quads``, ...). It
states the same results as the Spark jobs in plain joins and ``NOT EXISTS``; it is not
used by the jobs themselves.
"""

from __future__ import annotations

import os
import re

from ..functions.terms import NUMBER_PATTERN

_HERE = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(_HERE, name), encoding="utf-8") as f:
        return f.read()


def _expand_num(sql: str) -> str:
    duck_pattern = NUMBER_PATTERN.strip("^$")
    return re.sub(
        r"NUM\(([\w.]+)\)",
        lambda m: (
            f"(CASE WHEN regexp_full_match({m.group(1)}, '{duck_pattern}') "
            f"THEN TRY_CAST({m.group(1)} AS DOUBLE) END)"
        ),
        sql,
    )


expand_num = _expand_num


RESULT = "urn:quiz#has_for_result"

# Reports over the program's output, in the same dialect.
PROGRAM_RESULTS_SQL = f"""
SELECT DISTINCT s AS answer, g AS rule, o AS result, TRY_CAST(o AS DOUBLE) AS result_value
FROM derived_quads WHERE p = '{RESULT}'"""

RESULT_DISTRIBUTION_SQL = f"""
SELECT rule, result, count(*) AS n_answers FROM ({PROGRAM_RESULTS_SQL}) GROUP BY rule, result"""

DISCORDANCE_TEXT_FORMS_SQL = """
SELECT o, count(*) AS n FROM derived_quads
WHERE p = 'urn:quiz#has_for_number_of_discordance' GROUP BY o"""

PROVENANCE_BY_TRIPLE_SQL = """
SELECT s, p, o, list_sort(list(DISTINCT g)) AS rules, count(*) AS n_rows
FROM derived_quads GROUP BY s, p, o"""

CONFLICTING_RESULTS_SQL = f"""
SELECT s AS answer, list_sort(list(DISTINCT TRY_CAST(o AS DOUBLE))) AS results,
       list_sort(list(DISTINCT g)) AS rules
FROM derived_quads WHERE p = '{RESULT}'
GROUP BY s HAVING count(DISTINCT TRY_CAST(o AS DOUBLE)) >= 2"""

SCORECARD_SQL = """
, facts AS (SELECT s, p, o FROM quads UNION ALL SELECT s, p, o FROM derived_quads)
, answers AS (SELECT DISTINCT s AS answer FROM quads
              WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
                AND o = 'urn:quiz#answer')
, per_answer AS (
  SELECT s AS answer,
    min(CASE WHEN p = 'urn:quiz#correspond_to_question' THEN o END) AS question,
    min(CASE WHEN p = 'urn:quiz#has_for_number_of_wrong_tick' THEN NUM(o) END) AS n_wrong,
    min(CASE WHEN p = 'urn:quiz#has_for_number_of_missed_right_tick' THEN NUM(o) END)
      AS n_missed,
    min(CASE WHEN p = 'urn:quiz#has_for_number_of_discordance' THEN NUM(o) END)
      AS discordance,
    bool_or(p = 'urn:quiz#stronglyWrong' AND o = 'true') AS strongly_wrong,
    min(CASE WHEN p = 'urn:quiz#has_for_result' THEN NUM(o) END) AS result
  FROM facts GROUP BY s)
, nprops AS (SELECT s AS question, min(NUM(o)) AS n_proposals FROM facts
             WHERE p = 'urn:quiz#has_for_number_of_proposals' GROUP BY s)
, scorecard AS (
  SELECT a.answer, pa.question, np.n_proposals, pa.n_wrong, pa.n_missed, pa.discordance,
         coalesce(pa.strongly_wrong, false) AS strongly_wrong, pa.result
  FROM answers a LEFT JOIN per_answer pa ON a.answer = pa.answer
  LEFT JOIN nprops np ON pa.question = np.question)
"""


# Reports over the scorecard.
ANSWERS_WITHOUT_RESULT_SQL = """
SELECT answer, question, n_proposals, discordance FROM scorecard WHERE result IS NULL"""

QUESTION_STATS_SQL = """
SELECT question, count(*) AS n_answers, count(result) AS n_scored, avg(result) AS mean_result,
       count(*) FILTER (WHERE strongly_wrong) AS n_strongly_wrong
FROM scorecard WHERE question IS NOT NULL GROUP BY question"""

SESSION_RESULTS_SQL = """
, sa AS (SELECT DISTINCT g AS session, s AS answer FROM quads
         WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
           AND o = 'urn:quiz#answer' AND starts_with(g, 'urn:quiz:session/'))
SELECT sa.session, count(*) AS n_answers, count(sc.result) AS n_scored,
       avg(sc.result) AS mean_result
FROM sa LEFT JOIN scorecard sc ON sa.answer = sc.answer GROUP BY sa.session"""


RULE_REPORT_SQL = """
, strata(rule, stratum) AS (VALUES
  ('rule1', 1), ('rule2', 1), ('rule3', 1), ('rule9', 1), ('rule10', 1),
  ('rule4', 2), ('rule5', 2), ('rule6', 2), ('rule7', 2),
  ('rule8', 3), ('rule11', 3), ('rule16', 3), ('rule18', 3),
  ('rule12', 4), ('rule13', 4), ('rule14', 4), ('rule15', 4), ('rule17', 4))
, per_rule AS (SELECT g AS rule, count(*) AS n FROM derived_quads GROUP BY g)
, per_stratum AS (SELECT st.stratum, sum(coalesce(pr.n, 0)) AS n
                  FROM strata st LEFT JOIN per_rule pr ON st.rule = pr.rule
                  GROUP BY st.stratum)
SELECT st.rule, st.stratum, coalesce(pr.n, 0) AS rows,
       (SELECT count(*) FROM quads)
       + (SELECT sum(n) FROM per_stratum ps WHERE ps.stratum <= st.stratum) AS total_after
FROM strata st LEFT JOIN per_rule pr ON st.rule = pr.rule"""
