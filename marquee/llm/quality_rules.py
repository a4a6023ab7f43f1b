"""Judges texts by rules of thumb that vote, with DataFrame functions only.

A filter that drops every text breaking any rule also drops much good text.
Here each rule votes keep or drop, or abstains where its measure says little.
Expectation-maximisation then estimates, without labels, how often each rule
votes drop on good and on bad texts, and a text is kept if it is probably good.
The votes are counted by pattern first, so what the estimate reads is bounded by
the number of rules (three votes each), not by the number of texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.line_dedup import UPPER, WHITE
from marquee.llm.storage import stored

SYMBOLS = "#*$%&|<>"
MARKS = "!#$%&*+/:;<=>?@[\\]^_`{|}~"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_distinct")


def count_chars(text: Column, chars: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, chars, ""))).cast("long")


def with_measures(docs: DataFrame, text_col: str = "text", window: int = 3) -> DataFrame:
    """``docs`` with the columns ``MEASURES``, which replace columns of those names.

    Words are parted by ASCII white space.  ``n_repeat_words`` counts words in a
    stretch of ``window`` words that the text holds at least twice, ``n_lines`` lines with a
    word, and ``n_dup_lines`` those equal to an earlier one.  A null text counts as empty.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c == text_col or c not in MEASURES]
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t\n\x0b\f\r]+"))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    # Each step is a projection of its own, so that what the next one reads for every word is worked out once.
    parts = docs.select(*kept, words.alias("__words"), lines.alias("__lines"), F.regexp_replace(text, "[^!-`{-~]+", "").alias("__marks"))

    # A window's hash above its place in one number: sorting brings equal windows together.
    place_bits = F.length(F.bin(F.size("__words")))
    packed = F.transform(
        F.slice("__words", F.lit(1), F.greatest(F.size("__words") - (window - 1), F.lit(0))),
        lambda _, i: F.coalesce(F.call_function("shiftleft", F.xxhash64(*[F.get("__words", i + k) for k in range(window)]), F.col("__bits")).bitwiseOR(i.cast("long")), F.lit(0)),
    )
    parts = parts.withColumn("__bits", place_bits).withColumn("__keys", F.sort_array(packed))

    hash_of = lambda key: F.call_function("shiftrightunsigned", key, F.col("__bits"))
    place_of = lambda key: key.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("__bits")) - 1).cast("int")

    def same_window(key: Column, other: Column) -> Column:
        same = hash_of(key) == hash_of(other)
        for k in range(window):
            same = same & (F.get("__words", place_of(key) + k) == F.get("__words", place_of(other) + k))
        return F.coalesce(same, F.lit(False))

    twice = F.filter("__keys", lambda key, k: same_window(key, F.get("__keys", k + 1)) | same_window(key, F.get("__keys", k - 1)))
    parts = parts.withColumn("__at", F.sort_array(F.transform(twice, lambda key: F.coalesce(place_of(key), F.lit(0)))))
    covered = F.transform("__at", lambda p, k: F.least(F.lit(window), F.coalesce(F.get("__at", k + 1) - p, F.lit(window))))
    return parts.select(
        *kept,
        F.size("__words").cast("long").alias("n_words"),
        F.char_length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        count_chars(F.col("__marks"), SYMBOLS).alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long").alias("n_repeat_words"),
        F.size("__lines").cast("long").alias("n_lines"),
        count_chars(F.col("__marks"), UPPER).alias("n_upper"),
        count_chars(F.col("__marks"), MARKS).alias("n_marks"),
        F.size(F.array_distinct("__words")).cast("long").alias("n_distinct"),
    )


@dataclass(frozen=True)
class Rule:
    """Votes drop where ``bad`` is true, keep where ``good`` is, and else abstains; SQL over the measures."""

    name: str
    bad: str
    good: str


RULES = (
    Rule("word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words", "word_chars BETWEEN 4 * n_words AND 10 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("capitals", "n_upper > 0.25 * word_chars", "n_upper < 0.08 * word_chars"),
    Rule("marks", "n_marks > 0.06 * word_chars", "n_marks < 0.03 * word_chars"),
    Rule("plain_letters", "n_upper + n_marks > 0.1 * word_chars", "n_upper + n_marks < 0.06 * word_chars"),
    Rule("repeated_lines", "n_lines > 1 AND n_dup_lines > 0.3 * n_lines", "n_lines > 3 AND n_dup_lines < 0.05 * n_lines"),
    Rule("repeated_words", "n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"),
    Rule("few_words", "n_distinct < 0.2 * n_words AND n_words < 1000", "n_distinct > 0.4 * n_words"),
)


def votes(rules: tuple[Rule, ...]) -> list[Column]:
    """One column per rule: 1 to keep, -1 to drop, 0 to abstain."""
    return [F.expr(f"CASE WHEN {r.bad} THEN -1 WHEN {r.good} THEN 1 ELSE 0 END").alias(f"vote_{r.name}") for r in rules]


@dataclass(frozen=True)
class Reliability:
    """``good`` is the share of good texts; ``drops_bad`` and ``drops_good`` are each rule's share of drop votes on bad and good texts."""

    good: float
    drops_bad: tuple[float, ...]
    drops_good: tuple[float, ...]

    def weights(self) -> tuple[float, list[tuple[float, float]]]:
        """Log-odds of a good text before any vote, and what a keep and a drop vote of each rule add."""
        return math.log(self.good / (1 - self.good)), [
            (math.log((1 - g) / (1 - b)), math.log(g / b)) for b, g in zip(self.drops_bad, self.drops_good)
        ]


def probability(weights: tuple[float, list[tuple[float, float]]], pattern: tuple[int, ...]) -> float:
    odds = weights[0] + sum(w[0] if v > 0 else w[1] if v < 0 else 0.0 for w, v in zip(weights[1], pattern))
    return 1 / (1 + math.exp(-odds))


def estimate(patterns: list[tuple[tuple[int, ...], int]], rules: int, rounds: int = 100) -> Reliability:
    """Expectation-maximisation over vote patterns and their counts.

    It starts from rules that mostly vote drop on bad texts only, and holds each to
    a drop vote being likelier on a bad text.  Every rule also counts as if it
    had cast a few votes of that kind, so one that never votes has a defined effect.
    """
    found = Reliability(0.8, (0.5,) * rules, (0.05,) * rules)
    total = sum(n for _, n in patterns)
    for _ in range(rounds):
        weights = found.weights()
        good = [(p, n * probability(weights, p), n) for p, n in patterns]
        rates = []
        for k in range(rules):
            on_good = [sum(g for p, g, _ in good if p[k] == v) for v in (-1, 1)]
            on_bad = [sum(n - g for p, g, n in good if p[k] == v) for v in (-1, 1)]
            drops_good = (on_good[0] + 0.5) / (sum(on_good) + 10)
            rates.append((max((on_bad[0] + 5) / (sum(on_bad) + 10), drops_good), drops_good))
        found = Reliability((sum(g for _, g, _ in good) + 8) / (total + 10), *zip(*rates))
    return found


def judge(measured: DataFrame, required: str = "true", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measured`` with ``quality_probability``, from the votes of ``rules`` over all its rows that are as ``required``.

    ``required`` is SQL over the measures.  Rows that break it are known to be bad, so the
    rules are weighed by how they vote on the others.  ``measured`` is read twice; store it if its
    measures are not yet.  Rows whose id repeats count once each.  A table without rows gives no rows.
    """
    counted = measured.where(required).select(*votes(rules)).groupBy(*[f"vote_{r.name}" for r in rules]).count()
    patterns = [(tuple(row)[:-1], row["count"]) for row in counted.collect()]  # at most 3 ** len(rules)
    start, weights = estimate(patterns, len(rules)).weights()
    odds = F.lit(start)
    for vote, (keep, drop) in zip(votes(rules), weights):
        odds = odds + F.when(vote > 0, F.lit(keep)).when(vote < 0, F.lit(drop)).otherwise(F.lit(0.0))
    return measured.withColumn("quality_probability", 1 / (1 + F.exp(-odds)))


def rule_report(spark: SparkSession, sf_dir: str, required: str = "n_words >= 50 AND 100 * n_repeat_words <= 50 * n_words") -> DataFrame:
    """Per document: its measures, whether it is too short or too repetitive in any case, and whether it is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    measured = stored(with_measures(docs).drop("text"), "text-measures")
    return judge(measured, required).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", F.expr(f"NOT ({required})").alias("base_failed"),
        F.expr(f"({required}) AND quality_probability >= 0.5").alias("kept"), "quality_probability",
    )
