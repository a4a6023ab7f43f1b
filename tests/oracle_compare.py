"""Compare a Spark job's rows with the reference SQL run in DuckDB."""

from __future__ import annotations

import decimal
import math
import os
from collections import Counter

import duckdb

from marquee.plans.oracle import composed

TABLES = (
    "title_basics", "title_ratings", "title_crew", "title_episode", "title_principals", "title_akas",
    "name_basics", "pipeline_runs", "cleaning_runs", "query_timings", "title_updates", "rating_updates",
)


def duckdb_rows(sf_dir: str, sql_name: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(composed(sql_name))
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row):
    # rows are paired by their exact values first and by coarsely rounded floats second
    exact = tuple(repr(v) for v in row if not isinstance(v, float))
    coarse = tuple(round(v, 3) for v in row if isinstance(v, float))
    return exact, coarse


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def normalised(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def compare(df, sf_dir: str, sql_name: str) -> tuple[bool, str]:
    """Rows must match one to one; floats agree to a relative 1e-9."""
    names, expected = duckdb_rows(sf_dir, sql_name)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != names:
        return False, f"columns differ: spark {df.columns} sql {names}"
    a = sorted((tuple(norm(v) for v in r) for r in got), key=_sort_key)
    b = sorted((tuple(norm(v) for v in r) for r in expected), key=_sort_key)
    if len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)):
        return True, f"{len(got)} rows match"
    diff = [(x, y) for x, y in zip(a, b) if not _same(x, y)][:3]
    return False, f"spark {len(got)} rows, sql {len(expected)}; first differences (spark, sql): {diff}"
