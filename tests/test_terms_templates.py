import pytest
from pyspark.sql import functions as F

from quadrules.functions.templates import Head, const, parse_template, split_template, var
from quadrules.functions.terms import num
from quadrules.operators.construct import construct


def test_num_reads_numbers_and_rejects_text(spark):
    vals = [" 1", "1.0", "\t2\n", "+3", ".5", "1e1", "1.5", "abc", "1d", "0x10", "inf", "NaN", None]
    df = spark.createDataFrame([(v,) for v in vals], "o string")
    got = [r.n for r in df.select(num("o").alias("n")).collect()]
    assert got == [1.0, 1.0, 2.0, 3.0, 0.5, 10.0, 1.5, None, None, None, None, None, None]


def test_split_template_keeps_malformed_parts():
    assert split_template("${a} ~ p ~ 0 ~ r |") == [["${a}", "p", "0", "r"], [""]]


def test_parse_template_checks_shape_and_variables():
    heads = parse_template("${x} ~ p ~ 0  ~ r | ${x} ~ q ~ true ~ r ", bound={"x"})
    assert heads[0] == Head(var("x"), const("p"), const("0"), const("r"))
    assert heads[1].o == const("true")
    with pytest.raises(ValueError, match="nope"):
        parse_template("${nope} ~ p ~ 0 ~ r", bound={"x"})
    with pytest.raises(ValueError, match="four"):
        parse_template("${x} ~ p ~ 0 ~ r |", bound={"x"})


def test_construct_keeps_values_whole_and_drops_null_terms(spark):
    # Values with the template separators must survive intact.
    rows = spark.createDataFrame([("a~b|c", "1"), ("d", None)], "x string, y string")
    heads = parse_template("${x} ~ p ~ ${y} ~ r | ${x} ~ q ~ ${x} ~ r", bound={"x", "y"})
    got = sorted(tuple(r) for r in construct(rows, heads).collect())
    assert got == [
        ("a~b|c", "p", "1", "r"),
        ("a~b|c", "q", "a~b|c", "r"),
        ("d", "q", "d", "r"),
    ]


def test_construct_rejects_unbound_variables(spark):
    rows = spark.createDataFrame([("a",)], "x string")
    with pytest.raises(ValueError):
        construct(rows, parse_template("${z} ~ p ~ 0 ~ r"))


def test_template_value_containing_placeholder_is_not_substituted_again(spark):
    rows = spark.createDataFrame([("${y}", "v")], "x string, y string")
    got = construct(rows, parse_template("${x} ~ p ~ ${y} ~ r")).select(F.col("s")).first()[0]
    assert got == "${y}"


def test_variables_inside_terms_and_plain_numbers(spark):
    from quadrules.functions.templates import parse_template
    from quadrules.functions.terms import num_text

    (head,) = parse_template("urn:${x}/n-${y} ~ p ~ ${y} ~ g", {"x", "y"})
    df = spark.createDataFrame([("a", 10000001.0), ("b", None)], "x string, y double")
    rows = df.withColumn("y", num_text("y")).select(head.s.column()).collect()
    assert [r[0] for r in rows] == ["urn:a/n-10000001.0", None]
    with pytest.raises(ValueError):
        parse_template("${nope}-1 ~ p ~ o ~ g", {"x"})
