"""CONSTRUCT: turn binding rows into quads by a rule's head."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.templates import Head
from ..schema import QUAD_COLUMNS


def construct(bindings: DataFrame, heads: list[Head]) -> DataFrame:
    """One quad per binding row and head, as columns ``s, p, o, g``.

    Several heads become one ``inline(array(struct, ...))`` projection, a narrow
    operation in the same stage as the rule body. A quad with a null term is not
    emitted, as in a SPARQL CONSTRUCT.
    """
    missing = set().union(*(h.variables() for h in heads)) - set(bindings.columns)
    if missing:
        raise ValueError(f"head uses unbound variables: {sorted(missing)}")
    structs = [
        F.struct(
            h.s.column().alias("s"),
            h.p.column().alias("p"),
            h.o.column().alias("o"),
            h.g.column().alias("g"),
        )
        for h in heads
    ]
    if len(structs) == 1:
        quads = bindings.select(structs[0].alias("q")).select("q.*")
    else:
        quads = bindings.select(F.inline(F.array(*structs)))
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in QUAD_COLUMNS])
    return quads.where(not_null)
