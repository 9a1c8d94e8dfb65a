"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrules.llm.tables import kept_result


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``: the least node it reaches.

    Each step hangs all larger neighbours of a node under its least neighbour, then does
    the same with the smaller ones; links shrink to stars in a number of steps that grows
    with the logarithm of the longest path. Steps are kept in the shared folder. Links with
    a null end, or from a node to itself, are ignored.
    """
    edges = kept_result(
        links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "components",
    )
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        seen = mark
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        larger = (
            both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        ).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").filter("v != m").select(F.col("v").alias("u"), "m")
        edges = kept_result(
            smaller.union(least).distinct().select("u", F.col("m").alias("v")), "components"
        )
