import collections
import math

import duckdb


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def duck(data_dir, tables=("quads", "quad_feed", "text_lines", "rule_heads")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def duck_over(rows, columns="s, p, o, g", name="quads"):
    """DuckDB with a view ``name`` over given rows (for hand-built inputs)."""
    import pandas as pd

    con = duckdb.connect()
    df = pd.DataFrame(rows, columns=[c.strip() for c in columns.split(",")])
    con.register(name + "_df", df)
    con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_df")
    return con
