"""Text head templates: ``"${x} ~ p ~ ${y} ~ rule | ..."``.

A template lists the quads a rule emits for each binding row: quads are separated by
``|``, the four terms of a quad (subject, predicate, object, graph) by ``~``, and a term
is text in which ``${name}`` stands for a column of the rule's bindings.
Templates are parsed once, on the driver, into column expressions; values are therefore
never pasted into text and re-split, so values containing ``~``, ``|`` or ``${`` stay
intact, and no per-row Python runs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

VARIABLE = re.compile(r"\$\{([^}]*)\}")


def _binding(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`").cast("string")


@dataclass(frozen=True)
class Term:
    """A constant, a variable naming a binding column, or text with variables inside."""

    value: str
    is_variable: bool = False

    def variables(self) -> set[str]:
        return {self.value} if self.is_variable else set(VARIABLE.findall(self.value))

    def column(self) -> Column:
        """The term's value; null if one of its variables is."""
        if self.is_variable:
            return _binding(self.value)
        if not self.variables():
            return F.lit(self.value)
        parts = VARIABLE.split(self.value)  # texts and names by turns
        return F.concat(
            *[_binding(x) if i % 2 else F.lit(x) for i, x in enumerate(parts)]
        )


@dataclass(frozen=True)
class Head:
    """One quad of a rule head."""

    s: Term
    p: Term
    o: Term
    g: Term

    def variables(self) -> set[str]:
        return set().union(*(t.variables() for t in (self.s, self.p, self.o, self.g)))


def term(text: str) -> Term:
    """Parse one trimmed term; ``${name}`` alone is a variable."""
    m = VARIABLE.fullmatch(text)
    if m:
        return Term(m.group(1), True)
    return Term(text)


def var(name: str) -> Term:
    return Term(name, True)


def const(value: str) -> Term:
    return Term(value)


def split_template(template: str) -> list[list[str]]:
    """Split a template into parts and trimmed terms, keeping malformed parts."""
    return [[t.strip() for t in part.split("~")] for part in template.split("|")]


def parse_template(template: str, bound: set[str] | None = None) -> list[Head]:
    """Parse a template into heads, checking its shape and variables.

    Raises ``ValueError`` when a part does not have exactly four non-empty terms or when
    a variable is not in ``bound`` (the columns the rule body binds). Checking happens
    here, before any data is read.
    """
    heads = []
    for i, terms in enumerate(split_template(template), start=1):
        if len(terms) != 4 or any(t == "" for t in terms):
            raise ValueError(f"template part {i} is not four non-empty terms: {terms!r}")
        head = Head(*(term(t) for t in terms))
        if bound is not None:
            unknown = head.variables() - set(bound)
            if unknown:
                raise ValueError(
                    f"template part {i} uses variables the rule does not bind: "
                    f"{sorted(unknown)}"
                )
        heads.append(head)
    return heads
