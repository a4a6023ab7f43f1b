"""Parsing helpers against plain-Python statements of the same rules, on random odd text.

The strings are made up by the test: digits, signs, points, spaces, tabs,
no-break spaces, letters and commas in any order.
"""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.functions import text as T

ALPHABET = "0123456789+-. \t\u00a0xeE,N\\aé"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def int_rule(s):
    if s is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", s.strip(" "))
    if not m:
        return None
    v = int(m.group(1))
    return v if INT_MIN <= v <= INT_MAX else None


def decimal_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    return float(t)


def title_rule(s):
    return " ".join(w[:1].upper() + w[1:] for w in s.strip(" ").lower().split(" "))


texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=50, max_size=200)


@settings(max_examples=6, deadline=None)
@given(values=texts)
def test_parse_int_and_decimal_follow_the_rules(spark, values):
    values += ["2147483647", "2147483648", "-2147483648", " 12.7 ", "01", "+3", "3.", ".5", "1,250", " 12"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", T.parse_int("s").alias("i"), T.parse_decimal("s").alias("d")).collect()
    for r in rows:
        assert r.i == int_rule(r.s), repr(r.s)
        assert r.d == decimal_rule(r.s), repr(r.s)


words = st.lists(st.text(alphabet="abcXYZ é-'1 ", max_size=12), min_size=30, max_size=100)


@settings(max_examples=4, deadline=None)
@given(values=words)
def test_title_case_follows_the_rule(spark, values):
    values += [" sPIDER-man II ", "   ", "a  b", "élan vital"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for r in df.select("s", T.title_case(T.trim_spaces("s")).alias("t")).collect():
        assert r.t == title_rule(r.s), repr(r.s)


@settings(max_examples=4, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet='ab,[]" \\', max_size=12)), min_size=30, max_size=100))
def test_list_splitting_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = df.select(
        "s",
        T.split_list("s", T.empty_list()).alias("plain"),
        T.parse_bracket_list("s").alias("bracket"),
    ).collect()
    for r in out:
        blank = r.s is None or r.s == ""
        assert r.plain == ([] if blank else r.s.split(","))
        expected = None if blank else r.s.replace("[", "").replace("]", "").replace('"', "").split(",")
        assert r.bracket == expected
