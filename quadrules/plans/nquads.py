"""Exchange of quads as N-Quads text files, one line for each quad."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_path
from ..sources.tables import read_quads, table_path

# Objects that begin so are IRIs; all others are literals.
IRI_OBJECT = "^(urn:|http://|https://)"
# Characters that may not stand in an IRI.
NOT_IN_IRI = r'[\x00-\x20<>"{}|^`\\]'

# Subject, predicate, object and graph. The object is the only term that may hold quotes or
# spaces, so a literal ends at the last quote of its line.
LINE = r'(?s)^<([^>]*)> <([^>]*)> (<[^>]*>|".*") (<[^>]*> )?\.$'


def _iri(c: Column) -> Column:
    escaped = F.transform(
        F.split(c, ""),
        lambda x: F.when(
            x.rlike(NOT_IN_IRI), F.concat(F.lit("\\u"), F.lpad(F.hex(F.ascii(x)), 4, "0"))
        ).otherwise(x),
    )
    text = F.when(c.rlike(NOT_IN_IRI), F.array_join(escaped, "")).otherwise(c)
    return F.concat(F.lit("<"), text, F.lit(">"))


def _from_iri(c: Column) -> Column:
    """The IRI between angle brackets, with its ``\\u`` escapes undone."""
    text = F.substring(c, F.lit(2), F.length(c) - 2)
    parts = F.transform(
        F.split(text, r"\\u"),
        lambda x, i: F.when(i == 0, x).otherwise(
            F.concat(F.decode(F.unhex(F.substring(x, 1, 4)), "UTF-16BE"), F.substring(x, 5, 1 << 30))
        ),
    )
    return F.when(text.contains("\\u"), F.array_join(parts, "")).otherwise(text)


LITERAL_ESCAPES = [('"', '\\"'), ("\n", "\\n"), ("\r", "\\r")]


def _literal(c: Column) -> Column:
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    for plain, escaped in LITERAL_ESCAPES:
        c = F.replace(c, F.lit(plain), F.lit(escaped))
    return F.concat(F.lit('"'), c, F.lit('"'))


def _from_literal(c: Column) -> Column:
    """The text between quotes. Backslashes are written in pairs, so the text is cut there first."""

    def plain(part: Column) -> Column:
        for char, escaped in LITERAL_ESCAPES:
            part = F.replace(part, F.lit(escaped), F.lit(char))
        return part

    text = F.substring(c, F.lit(2), F.length(c) - 2)
    parts = F.transform(F.split(text, r"\\\\"), plain)
    return F.when(text.contains("\\"), F.array_join(parts, "\\")).otherwise(text)


def nquads_lines(quads: DataFrame) -> DataFrame:
    """One line of N-Quads text (``value``) for each quad; quads without an object are left out."""
    o = F.when(F.col("o").rlike(IRI_OBJECT), _iri(F.col("o"))).otherwise(_literal(F.col("o")))
    graph = F.coalesce(F.concat(_iri(F.col("g")), F.lit(" ")), F.lit(""))
    return quads.where("o IS NOT NULL").select(
        F.concat(_iri(F.col("s")), F.lit(" "), _iri(F.col("p")), F.lit(" "), o, F.lit(" "), graph, F.lit(".")).alias("value")
    )


def write_nquads(quads: DataFrame, path: str) -> None:
    """Write quads as text files in folder ``path``, in place of what it held before."""
    nquads_lines(quads).write.mode("overwrite").text(path)


def read_nquads(spark: SparkSession, path: str) -> DataFrame:
    """``line, s, p, o, g`` for every line of N-Quads files; no terms if it isn't a quad.

    Files are split between tasks. Language tags and datatypes are not supported: such a
    line isn't a quad here.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
    terms = [F.regexp_extract("line", LINE, i) for i in (1, 2, 3, 4)]
    found = lines.select("line", F.when(F.col("line").rlike(LINE), F.array(*terms)).alias("t"))
    o, g = F.col("t")[2], F.rtrim(F.col("t")[3])
    brackets = [F.concat(F.lit("<"), F.col("t")[i], F.lit(">")) for i in (0, 1)]
    return found.select(
        "line",
        _from_iri(brackets[0]).alias("s"),
        _from_iri(brackets[1]).alias("p"),
        F.when(o.startswith("<"), _from_iri(o)).otherwise(_from_literal(o)).alias("o"),
        F.when(g != "", _from_iri(g)).alias("g"),
    )


def nquads_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quad table written as N-Quads files and read back from them."""
    path = new_work_path(spark, "nquads")
    write_nquads(read_quads(spark, table_path(data_dir, "quads")), path)
    return read_nquads(spark, path)


# Reference SQL (DuckDB) over the view ``quads``: escapes one character after another.
def _iri_sql(term: str) -> str:
    codes = [*range(1, 33), *map(ord, '<>"{}|^`')]
    sql = f"replace({term}, chr(92), '\\u005C')"
    for code in codes:
        sql = f"replace({sql}, chr({code}), '\\u{code:04X}')"
    return f"'<' || {sql} || '>'"


NQUADS_SQL = rf"""
SELECT {_iri_sql("s")} || ' ' || {_iri_sql("p")} || ' ' ||
  CASE WHEN starts_with(o, 'urn:') OR starts_with(o, 'http://') OR starts_with(o, 'https://')
  THEN {_iri_sql("o")}
  ELSE '"' || replace(replace(replace(replace(o, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r') || '"' END
  || coalesce(' ' || {_iri_sql("g")}, '') || ' .' AS line, s, p, o, g
FROM quads WHERE o IS NOT NULL"""
