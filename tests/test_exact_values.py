"""Text and names that need quoting survive files and databases."""

import os

from marquee.operators.profile import duplicate_key_report
from marquee.sources.text_files import read_csv_typed, write_csv


def test_csv_keeps_text_exactly(spark, tmp_path):
    rows = [(k, v) for k, v in enumerate([" 4g", "4g ", "", None, 'a "b", c', "two\nlines", "'", "x,y"])]
    write_csv(spark.createDataFrame(rows, "id int, value string").coalesce(1), str(tmp_path / "out"))
    back = read_csv_typed(spark, str(tmp_path / "out"), {"id": "int", "value": "string", "absent": "double"})
    assert sorted((r.id, r.value, r.absent) for r in back.collect()) == [(k, v, None) for k, v in rows]


def test_repeated_keys_and_exact_copies_are_counted(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 1)], "id string, v int")
    assert tuple(duplicate_key_report(rows, "t", ["id"]).first()) == ("t", 6, 3, 2, 2)
    assert tuple(duplicate_key_report(rows.limit(0), "t", ["id"]).first()) == ("t", 0, 0, 0, 0)
