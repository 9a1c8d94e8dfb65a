"""Triple patterns over a quad DataFrame.

``Facts`` wraps the quad table a rule reads. ``match`` returns the rows of one predicate
with subject and object renamed to the pattern's variable names, so that rule bodies are
plain joins on shared column names (``a.join(b, "answer")``). The predicate test is an
equality filter that Catalyst pushes into the Parquet scan (and into every branch of a
union of base and derived quads); only the two used columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Facts:
    """The quads a rule body matches against (graph ignored)."""

    def __init__(self, quads: DataFrame):
        self.quads = quads

    def match(
        self,
        p: str,
        s: str = "s",
        o: str | None = "o",
        where: Column | None = None,
    ) -> DataFrame:
        """Rows ``(s, p, o)`` with constant predicate ``p`` as columns ``s`` and ``o``.

        ``where`` is a condition on the original columns ``s``/``o`` (for example an
        object test); ``o=None`` drops the object column.
        """
        rows = self.quads.where(F.col("p") == F.lit(p))
        if where is not None:
            rows = rows.where(where)
        cols = [F.col("s").alias(s)]
        if o is not None:
            cols.append(F.col("o").alias(o))
        return rows.select(*cols)


class ChangedFacts(Facts):
    """Facts of which one pattern sees only those that were added last.

    Patterns over ``predicates`` are numbered in the order in which a rule's body matches
    them, and ``matched`` counts them. Number ``turn`` matches the added facts, all others
    match everything.
    """

    def __init__(self, quads: DataFrame, added: DataFrame, predicates: set[str], turn: int):
        super().__init__(quads)
        self.added, self.predicates, self.turn, self.matched = added, predicates, turn, 0

    def match(self, p, s="s", o="o", where=None) -> DataFrame:
        facts = super()
        if p in self.predicates:
            self.matched += 1
            if self.matched - 1 == self.turn:
                facts = Facts(self.added)
        return facts.match(p, s, o, where)


def not_exists(df: DataFrame, negated: DataFrame, keys: list[str] | str) -> DataFrame:
    """Rows of ``df`` with no row in ``negated`` on the same key values (anti-join).

    Null keys never match, as in a correlated ``NOT EXISTS`` with equality.
    """
    return df.join(negated, keys, "left_anti")


def exists(df: DataFrame, other: DataFrame, keys: list[str] | str) -> DataFrame:
    """Rows of ``df`` with at least one row in ``other`` on the same keys (semi-join)."""
    return df.join(other, keys, "left_semi")
