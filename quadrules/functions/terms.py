"""Column helpers for quad terms.

Objects are strings. Numeric tests read them as numbers: optional surrounding white
space, an optional sign, digits with an optional fraction and exponent. Anything else
(IRIs, words, null) is not a number and never matches a numeric test, so a filter such
as ``num(o) = 1`` silently drops non-numeric rows instead of failing under ANSI SQL.
All helpers are built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, surrounded by optional
# white space.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num(c: Column | str) -> Column:
    """The term read as a double, or null when it is not a number."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def num_text(c: Column | str) -> Column:
    """A number written as text with at least one fractional digit (``3.0``),
    never with an exponent."""
    number = _col(c).cast("double")
    short = (F.abs(number) < 1e7) & ((F.abs(number) >= 1e-3) | (number == 0))
    digits = F.regexp_replace(number.try_cast("decimal(38,12)").cast("string"), "0+$", "")
    plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    return F.when(short, number.cast("string")).otherwise(plain)


def count_text(c: Column | str) -> Column:
    """A count written as decimal text (``3``)."""
    return _col(c).cast("long").cast("string")
