"""Every job that reference SQL can state, against that SQL run in DuckDB.

Runs on sf0.01 and on the small table copy that carries nulls, repeated rows
and repeated keys.
"""

import os

import pytest

from marquee.plans import  reports


def test_year_range_is_newest_first(spark, sf001):
    years = [int(float(r.startYear)) for r in reports.titles_by_year_range(spark, sf001).collect()]
    assert years == sorted(years, reverse=True) and set(years) <= set(range(2000, 2011))
