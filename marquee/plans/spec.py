"""Declarative table specs: row rules, a key, and output columns.

A spec becomes exactly one ``where``, one keyed aggregate and one ``select``.
Row rules see the raw text, before any conversion (so a rule such as "season
is not null" tests the text, and blank tests precede trimming).  The surviving
row of a key is the one with the smallest raw payload, compared in raw column
order (``decisive`` columns before the others) with nulls first, and conversions run after the choice, on one row per
key only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.dedup import keep_one_per_key

ColumnFn = Callable[[], Column]


@dataclass(frozen=True)
class TableSpec:
    """How one raw table becomes its cleaned table.

    name:     the raw table's name.
    columns:  the raw columns the spec knows, in raw order.
    rules:    named row rules over raw columns, in the order they are checked;
              a row is kept when every rule is true.
    key:      key column name -> expression over raw columns, or None when
              the raw column is the key as it is.
    outputs:  output column name -> expression over raw columns, in output
              order; raw columns the spec does not know pass through after them.
    dropped:  raw columns removed from the output.
    decisive: raw columns compared first when several rows of a key are valid,
              narrow ones that many reports read.
    inputs:   output column name -> the raw columns it reads, where that is not
              just the raw column of the same name.
    keyless:  whether rows without an id are kept, as one key; they are then
              combined before they are shuffled, since there may be many.
    """

    name: str
    columns: tuple[str, ...]
    rules: tuple[tuple[str, ColumnFn], ...]
    key: tuple[tuple[str, ColumnFn | None], ...]
    outputs: tuple[tuple[str, ColumnFn], ...]
    dropped: tuple[str, ...] = field(default=())
    inputs: tuple[tuple[str, tuple[str, ...]], ...] = field(default=())
    decisive: tuple[str, ...] = field(default=())
    keyless: bool = False

    def keep(self) -> Column:
        """The conjunction of the row rules (null counts as false)."""
        cond = F.lit(True)
        for _, rule in self.rules:
            cond = cond & F.coalesce(rule(), F.lit(False))
        return cond

    def first_failure(self) -> Column:
        """Name of the first rule a raw row breaks, or null when it passes all."""
        out = F.lit(None).cast("string")
        for reason, rule in reversed(self.rules):
            out = F.when(~F.coalesce(rule(), F.lit(False)), F.lit(reason)).otherwise(out)
        return out

    def identity_keys(self) -> list[str]:
        return [name for name, expr in self.key if expr is None]

    def key_columns(self) -> list[Column]:
        """Grouping expressions of the key, over raw columns."""
        return [
            F.col(name) if expr is None else expr().alias(f"__key_{name}")
            for name, expr in self.key
        ]

    def payload(self, raw: DataFrame) -> list[str]:
        """Raw columns besides the key, in the order in which rows of a key are compared."""
        rest = [c for c in raw.columns if c not in self.identity_keys()]
        return [c for c in self.decisive if c in rest] + [c for c in rest if c not in self.decisive]

    def convert(self, df: DataFrame) -> DataFrame:
        """Apply the output expressions to rows that still hold raw text."""
        known = set(self.columns)
        extra = [c for c in df.columns if c not in known and c not in self.dropped]
        return df.select(
            *[expr().alias(name) for name, expr in self.outputs],
            *[F.col(f"`{c}`") for c in extra],
        )

    def validated(self, raw: DataFrame) -> DataFrame:
        """Raw rows passing every rule, still as raw text."""
        return raw.where(self.keep())

    def dedup_raw(self, raw: DataFrame, combine: bool = True) -> DataFrame:
        """One kept raw row per key, still as raw text (the surviving row choice)."""
        picked = keep_one_per_key(self.validated(raw), self.key_columns(), self.payload(raw), combine, self.keyless)
        return picked.select(*[F.col(f"`{c}`") for c in raw.columns])

    def apply(self, raw: DataFrame) -> DataFrame:
        """The cleaned table."""
        return self.convert(self.dedup_raw(raw, combine=False))

    def _reads(self, output: str) -> tuple[str, ...]:
        return dict(self.inputs).get(output, (output,))

    def apply_columns(self, raw: DataFrame, columns: list[str]) -> DataFrame:
        """Only ``columns`` of the cleaned table, reading as little raw data as possible.

        The surviving row of a key is decided by comparing the raw payload
        left to right, so the leading payload columns up to the last one the
        requested outputs read decide it alone: the result equals the same
        columns of ``apply(raw)``, while later (often wide) columns are never
        scanned or shuffled.
        """
        picked = keep_one_per_key(self.validated(raw), self.key_columns(), self._leading_payload(raw, columns))
        return self.convert_columns(picked, columns)

    def _leading_payload(self, raw: DataFrame, columns: list[str]) -> list[str]:
        """The payload columns up to the last one that ``columns`` of the cleaned table read."""
        payload = self.payload(raw)
        needed = {r for out in columns for r in self._reads(out)}
        return payload[: max((payload.index(c) for c in needed if c in payload), default=-1) + 1]

    def raw_columns(self, raw: DataFrame, columns: list[str]) -> list[str]:
        """The raw columns that decide ``columns`` of the cleaned table, in raw order.

        Deduplicating (``dedup_raw``) only these gives the same values in them as deduplicating whole rows.
        """
        wanted = {*self.identity_keys(), *self._leading_payload(raw, columns)}
        return [c for c in raw.columns if c in wanted]

    def convert_columns(self, df: DataFrame, columns: list[str]) -> DataFrame:
        """Only ``columns`` of the cleaned table, from rows that still hold raw text."""
        wanted = dict(self.outputs)
        return df.select(*[wanted[c]().alias(c) for c in columns])
