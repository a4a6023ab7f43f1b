"""Keyed deduplication and per-group picks, expressed as aggregates.

All of these use ``groupBy(...).agg(min(struct(...)))`` rather than a window
with ``row_number``: an aggregate is combined on the map side before the
shuffle, so a key that holds a third of all rows is reduced to one row per
input partition before it moves, and the result is deterministic (the
smallest candidate wins, struct fields compared in order, nulls first).
``keep_one_per_key`` can leave out that first step where keys seldom repeat.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_one_per_key(
    df: DataFrame,
    key: Sequence[str | Column],
    payload: Sequence[str] | None = None,
    combine: bool = True,
    keyless: bool = False,
) -> DataFrame:
    """One row per key value, nulls in a key being one value.

    ``key`` items are column names or aliased expressions.  The surviving row
    is the one whose ``payload`` columns (default: every other column, in
    schema order) are smallest, compared left to right with nulls first.  A
    caller that only needs a leading prefix of the payload may therefore
    compute the same choice from that prefix alone.

    Combining rows before the shuffle makes each task sort all that it reads.
    Where keys seldom repeat this only costs memory; ``combine=False`` moves
    the rows first, so that a task sorts only its own share of the keys, but
    all copies of a key meet in one task.  With ``keyless``, rows whose key
    values are all null, of which there may be many, are left out of that:
    each task reduces its own to one without sorting them.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in key]
    key_names = [k for k in key if isinstance(k, str)]
    if payload is None:
        payload = [c for c in df.columns if c not in key_names]
    if not payload:
        return df.select(*key_cols).distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in payload]).alias("__row")
    if combine:
        picked = df.groupBy(*key_cols).agg(F.min(row).alias("__row"))
    else:
        # Computed keys become columns first, so that grouping by them needs no second shuffle.
        rows = df.select(*key_cols, row)
        keys = [F.col(f"`{c}`") for c in rows.columns[:-1]]
        has_key = reduce(or_, [k.isNotNull() for k in keys])
        moved = rows.where(has_key) if keyless else rows
        picked = moved.repartition(*keys).groupBy(*keys).agg(F.min("__row").alias("__row"))
        if keyless:
            without = rows.where(~has_key).agg(F.min("__row").alias("__row")).where(F.col("__row").isNotNull())
            picked = picked.unionByName(without, allowMissingColumns=True)
    rest = [c for c in picked.columns if c != "__row"]
    return picked.select(*[F.col(f"`{c}`") for c in rest], "__row.*")


def first_per_group(
    df: DataFrame,
    key: str,
    order: str | Column,
    value: str | Column,
    name: str,
) -> DataFrame:
    """Per ``key``, the ``value`` of the row with the lowest ``order``.

    A null ``order`` counts lowest; ties go to the smallest value.  Returns
    ``(key, name)``.
    """
    order_c = F.col(order) if isinstance(order, str) else order
    value_c = F.col(value) if isinstance(value, str) else value
    return df.groupBy(key).agg(
        F.min(F.struct(order_c.alias("o"), value_c.alias("v")))["v"].alias(name)
    )


def first_per_category(
    df: DataFrame,
    key: str,
    category: str | Column,
    categories: dict[str, str],
    order: str | Column,
    value: str | Column,
) -> DataFrame:
    """Per ``key``, one column per category holding the lowest-``order`` value.

    ``categories`` maps a category value to its output column name.  One scan
    and one aggregate serve every category (a conditional ``min`` each); the
    rows are filtered to the wanted categories first.  A null ``order`` counts
    lowest; ties go to the smallest value; no row of a category gives null.
    """
    cat_c = F.col(category) if isinstance(category, str) else category
    order_c = F.col(order) if isinstance(order, str) else order
    value_c = F.col(value) if isinstance(value, str) else value
    wanted = df.where(cat_c.isin(list(categories)))
    pair = F.struct(order_c.alias("o"), value_c.alias("v"))
    aggs = [
        F.min(F.when(cat_c == F.lit(cat), pair))["v"].alias(out)
        for cat, out in categories.items()
    ]
    return wanted.groupBy(key).agg(*aggs)
