"""Helpers to run reference SQL in DuckDB and compare it with a Spark result."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("raw_postings", "batch_files", "payloads", "contest_stages", "career_terms", "skill_catalog", "cantons", "place_aliases")


def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_key(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def compare(spark_df, con, sql):
    """Return (spark_rows, duck_rows) normalised and sorted, for an equality assert."""
    cols = spark_df.columns
    duck_rel = con.execute(sql)
    dcols = [d[0] for d in duck_rel.description]
    drows = duck_rel.fetchall()
    assert dcols == cols, f"columns differ: {dcols} vs {cols}"
    return rows_key(spark_df.collect()), rows_key(drows)
