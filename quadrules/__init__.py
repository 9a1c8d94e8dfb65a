"""Forward-chaining rule engine over quads (subject, predicate, object, graph) on Spark.

Rules match triple patterns with joins, numeric and text filters, negation and counting,
and emit new quads from a head template, keeping the rule name in the graph column as
provenance. Rules run in strata so that every rule sees exactly the facts it depends on.
Everything is expressed with DataFrames so that Catalyst plans the joins, pushes the
predicate filters into the Parquet scan and Spark distributes the work.
"""

__version__ = "0.1.0"
