"""Reference SQL (DuckDB dialect) stating what each job returns.

The ``sql/`` folder beside this module holds one statement per file, named
for what it computes, over the raw tables registered as views under their
own names.  A file may build on others, listed in a ``-- needs:`` line; they
are inlined as common table expressions.  The test suite runs these against
the Spark jobs to check that both compute the same rows.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Job name -> the reference statement whose rows it must return.
JOB_SQL: dict[str, str] = {
    "load_or_clean": "cleaned_table_counts",
    "stream_merge_title_updates": "movies_after_updates",
    "stream_join_updates": "matched_updates",
    "cleaned_catalog_scan": "cleaned_table_counts",
    "publish_master": "movie_master_rows",
    "master_upsert": "movie_master_rows",
    "clean_and_build_master": "movie_master_rows",
    "jdbc_partitioned_read": "movie_master_rows",
    "master_partitioned_export": "master_by_year",
    "export_run_summary_csv": "run_averages_rows",
    "raw_tsv_round_trip": "credits_dump_rows",
    "jdbc_export_people": "people_json_lists",
    "top_k": "top_genres",
    "limit_preview": "master_preview",
    "null_profile": "raw_null_profile",
    "scan_parquet_catalog": "cleaned_table_counts",
    "sink_csv": "run_averages_rows",
    "sink_jdbc": "people_json_lists",
    "scan_jdbc": "movie_master_rows",
    "scan_tsv": "raw_title_rows",
}

_NEEDS = re.compile(r"^--\s*needs:\s*(.+)$", re.MULTILINE)


@cache
def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _needs(name: str) -> list[str]:
    m = _NEEDS.search(statement(name))
    return [n.strip() for n in m.group(1).split(",")] if m else []


def _body(name: str) -> str:
    lines = [ln for ln in statement(name).splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip()


def _ordered_needs(name: str) -> list[str]:
    seen: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs(n):
            if dep not in seen:
                visit(dep)
                seen.append(dep)

    visit(name)
    return seen


def composed(name: str) -> str:
    """A standalone statement: the file's body with everything it needs inlined."""
    ctes = [f"{dep} AS (\n{_body(dep)}\n)" for dep in _ordered_needs(name)]
    body = _body(name)
    if not ctes:
        return body
    if body[:4].upper() == "WITH":
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body


def oracle_queries() -> dict[str, str]:
    """Job name -> standalone DuckDB statement over the raw table views."""
    return {job: composed(sql) for job, sql in JOB_SQL.items()}
