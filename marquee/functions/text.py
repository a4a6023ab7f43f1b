"""Column helpers for validating and normalising raw dump text.

Every helper returns a built-in Spark ``Column`` expression, so the work stays
inside the JVM (whole-stage code generation, no Python per row) and Catalyst
can push, fold and prune around it.  None of them depends on the session's
ANSI setting: parsing is done with a regular expression and ``try_cast``,
which never throws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field of a dump: optional ASCII spaces, an optional sign, digits,
# optionally a point and dropped fraction digits, optional spaces.  ``\z`` (not
# ``$``) so that a trailing line break does not slip through.
INT_PATTERN = r"^ *([+-]?[0-9]+)(\.[0-9]*)? *\z"

# A plain decimal number (no exponent, no NaN or Infinity) between spaces.
DECIMAL_PATTERN = r"^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)) *\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True when the value is null or the empty string (spaces are not blank)."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def not_blank(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing ASCII spaces only (tabs, no-break spaces stay)."""
    return F.trim(col(c))


def title_case(c: str | Column) -> Column:
    """Lower-case, then upper-case the first character of each space-separated word."""
    return F.initcap(col(c))


def parse_int(c: str | Column) -> Column:
    """Lenient 32-bit integer parse: ' 12', '+3', '12.7' (-> 12), '01' (-> 1).

    Anything else, and values beyond 32 bits, give null instead of an error.
    """
    digits = F.regexp_extract(col(c), INT_PATTERN, 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def parse_decimal(c: str | Column) -> Column:
    """Parse a plain finite decimal number to double; anything else gives null."""
    text = F.regexp_extract(col(c), DECIMAL_PATTERN, 1)
    return F.nullif(text, F.lit("")).try_cast("double")


def default_if_blank(c: str | Column, default: str) -> Column:
    """Replace a null or '' value with ``default``; other values pass unchanged."""
    c = col(c)
    return F.when(is_blank(c), F.lit(default)).otherwise(c)


def blank_to_null_trimmed(c: str | Column) -> Column:
    """Null for a blank value, otherwise the value without surrounding spaces."""
    c = col(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(F.trim(c))


def split_list(c: str | Column, when_blank: Column | None) -> Column:
    """Split comma-joined text into an array, keeping every item exactly.

    Empty items survive ('a,,b,' gives ['a', '', 'b', '']).  A blank value gives
    ``when_blank``: an array column, or ``None`` for a null array.
    """
    c = col(c)
    blank_value = when_blank if when_blank is not None else F.lit(None).cast("array<string>")
    return F.when(is_blank(c), blank_value).otherwise(F.split(c, ",", -1))


def empty_list() -> Column:
    return F.array().cast("array<string>")


def single_item_list(item: str) -> Column:
    return F.array(F.lit(item))


def parse_bracket_list(c: str | Column) -> Column:
    """A bracketed list of quoted names, e.g. '["Ann Lee","Self"]', as an array.

    Every '[', ']' and '"' is deleted and the rest split at each comma, so a
    name holding a comma becomes two items and '[]' gives [''].  Blank gives null.
    """
    c = col(c)
    return F.when(is_blank(c), F.lit(None).cast("array<string>")).otherwise(
        F.split(F.translate(c, '[]"', ""), ",", -1)
    )
