"""Finds personal data with exact patterns and a semi-Markov conditional random field.

The patterns find e-mail addresses, IPv4 addresses, payment cards and
international phone numbers in their usual form.  The random field finds
further ways of writing them.  It scores whole candidate segments, with features
of the entire span (its digits, separators, check digit, neighbours), and a
dynamic program over segments of bounded length chooses boundaries and kinds
together.  It is trained on examples that this module makes from formats.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import in_batches
from marquee.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
LONGEST = 16  # tokens in a segment

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_AT = r"(?:@|\[at\]|\(at\))"
_SIGN = re.compile(r"[0-9@]|\[at\]|\(at\)")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|\s+|.", re.S)
_REGION = re.compile(
    rf"(?<!\S)(?:\S*(?:[0-9]|{_AT})\S*|\S+\s{{1,2}}{_AT}\S*)"
    rf"(?:\s{{1,2}}\S{{0,3}}?(?:[0-9]|{_AT})\S*|(?:(?<=@)|(?<=\[at\])|(?<=\(at\)))\s{{1,2}}\S+)*"
)

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for k, d in enumerate(reversed(digits)):
        x = int(d) * (1 + k % 2)
        total += x - 9 * (x > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Starts from each @ and reads back, so that long words cost no more than their length."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end(), "email"
            done = found.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _addresses(text: str) -> Iterator[Span]:
    """Each run of dotted numbers holds one match per four numbers."""
    for run in _DOTTED.finditer(text):
        parts = run[0].split(".")
        start = run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end, "ip"
            start = end + 1


def pattern_spans(text: str) -> list[Span]:
    """Spans in the usual forms, by start and then kind; ends are exclusive."""
    if not _SIGN.search(text):
        return []
    found = [*_emails(text), *_addresses(text)]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = re.sub("[^0-9]", "", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), m.end(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def span_features(span: str, before: str, after: str) -> list[float]:
    """What the random field sees of a whole segment and the characters around it."""
    digits = re.sub("[^0-9]", "", span)
    n, groups, rest = len(digits), re.findall("[0-9]+", span), re.sub("[0-9]", "", span)
    letters = any(c.isalpha() for c in rest)
    name, at, host = re.sub(rf"\s*{_AT}\s*", "@", span).partition("@")
    return [
        1.0,
        float(bool(name and re.fullmatch(r"[\w.%+-]+", name) and re.fullmatch(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", host))),
        float(bool(at)),
        float(letters),
        float(len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups) and not letters),
        float(len(set(re.sub(r"\s", "", rest))) == 1 and len(groups) == 4 and len(re.sub(r"\s", "", rest)) == 3),
        float(14 <= n <= 19),
        float(14 <= n <= 19 and not letters and luhn(digits)),
        float(14 <= n <= 19 and {len(g) for g in groups} in ({n}, {4})),
        float(10 <= n <= 13),
        float(span[0] in "+(" or digits.startswith("00")),
        float([len(g) for g in groups][-3:] == [3, 3, 4] and n <= 12 and not letters),
        float(n in (11, 13) and groups[0] in ("1", "001") and [len(g) for g in groups[1:]] == [3, 3, 4]),
        float(n < 10),
        float(bool(set(rest) - set(" ()+-./"))),
        float(before[-1:].isalnum() or after[:1].isalnum()),
        float(before[-1:] in tuple("+-./=#_\"'@") or after[:1] in tuple("-/=#_\"'@")),
        float((after[:1] == "." and after[1:].isalnum()) or (before[-1:] == "." and before[:-1].isalnum())),
        float(len(re.findall(r"\s", rest)) > 3 or "\n" in rest),
        float(len(groups) > 6),
    ]


FEATURES = len(span_features("1", "", ""))


def segments(text: str) -> tuple[int, list[tuple[int, int]], list[tuple[int, int]], np.ndarray]:
    """Tokens of a stretch of text and its candidate segments.

    Returns the number of tokens, the segments as token ranges and as character
    ranges, and a row of features for each.  A candidate has an @, [at] or (at) or
    at least eight digits, and neither begins nor ends with a separator.
    """
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    weight = np.cumsum([0, *(8 if text[a] == "@" or text[max(0, a - 1) : b + 1] in ("[at]", "(at)") else b - a if text[a] in "0123456789" else 0 for a, b in tokens)])
    ranges, chars, rows = [], [], []
    for i, (start, _) in enumerate(tokens):
        if not (text[start].isalnum() or text[start] in "+("):
            continue
        for j in range(i, min(i + LONGEST, len(tokens))):
            end = tokens[j][1]
            if weight[j + 1] - weight[i] >= 8 and text[end - 1].isalnum() and end - start <= 80:
                ranges.append((i, j + 1))
                chars.append((start, end))
                rows.append(span_features(text[start:end], text[max(0, start - 2) : start], text[end : end + 2]))
    return len(tokens), ranges, chars, np.array(rows).reshape(-1, FEATURES)


def best_segments(n: int, ranges: list[tuple[int, int]], scores: np.ndarray) -> list[tuple[int, int]]:
    """The best set of segments that don't overlap, as (segment, kind); tokens outside score 0."""
    ending: dict[int, list[int]] = {}
    for s, (_, end) in enumerate(ranges):
        ending.setdefault(end, []).append(s)
    kind = scores.argmax(1) if len(scores) else []
    total, back = [0.0] * (n + 1), [None] * (n + 1)
    for end in range(1, n + 1):
        total[end] = total[end - 1]
        for s in ending.get(end, ()):
            value = total[ranges[s][0]] + scores[s, kind[s]]
            if value > total[end]:
                total[end], back[end] = value, s
    out, at = [], n
    while at > 0:
        if back[at] is None:
            at -= 1
        else:
            out.append((back[at], int(kind[back[at]])))
            at = ranges[back[at]][0]
    return out[::-1]


def _posteriors(n: int, ranges: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """The probability of each segment and kind, by the forward and backward sums."""
    ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
    both = np.logaddexp.reduce(scores, axis=1)
    by_end, by_start = {}, {}
    for s, (i, j) in enumerate(ranges):
        by_end.setdefault(j, []).append(s)
        by_start.setdefault(i, []).append(s)
    for j in range(1, n + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[ranges[s][0]] + both[s] for s in by_end.get(j, ()))])
    for i in range(n - 1, -1, -1):
        behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[ranges[s][1]] + both[s] for s in by_start.get(i, ()))])
    edges = np.array([ahead[i] + behind[j] for i, j in ranges]) - ahead[n]
    return np.exp(scores + edges[:, None])


def training_examples(count: int, seed: int) -> Iterator[tuple[str, list[Span]]]:
    """Made-up stretches of text with personal data in many formats, and look-alikes without any."""
    rng = random.Random(seed)
    num = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 9)))

    def card() -> str:
        body = "4" + num(14)
        body += next(d for d in "0123456789" if luhn(body + d))
        return rng.choice(["", " ", "-", ".", "  "]).join(body[k : k + 4] for k in range(0, 16, 4))

    def phone() -> str:
        a, b, c = rng.choice("23456789") + num(2), num(3), num(4)
        return rng.choice([f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"({a}) {b} {c}", f"+1-{a}-{b}-{c}", f"001 {a} {b} {c}", f"{a}-{b}-{c}", f"1 ({a}) {b}-{c}"])

    make = {
        "email": lambda: f"{word()}{rng.choice(['', '.' + num(2), '.' + word()])}{rng.choice(['@', ' @ ', '@ ', ' [at] ', ' (at) ', '[at]'])}{word()}{rng.choice(['', num(1)])}.{word()}.{rng.choice(['com', 'org', 'net'])}",
        "ip": lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)),
        "card": card,
        "phone": phone,
    }
    others = [
        lambda: f"{num(1)}.{num(1)}.", lambda: f"20{num(2)}-0{rng.randint(1, 9)}-1{num(1)}", lambda: f"{num(2)}:{num(2)}:{num(2)}",
        lambda: num(rng.randint(8, 20)), lambda: "AKIA" + num(3) + word().upper() + num(4), lambda: f"password={num(5)}{word()[:2]}{num(9)}",
        lambda: f'"{num(7)}{word()[:1]}{num(6)}{word()[:2]}{num(8)}"', lambda: ".".join(str(rng.randint(256, 999)) for _ in range(4)),
        lambda: f"{num(4)}-{num(4)}", lambda: f"@{word()}", lambda: f"{num(3)},{num(3)},{num(3)}", lambda: ".".join(num(1) for _ in range(9)),
        lambda: f"{word()}{rng.choice(['@', ' @ ', ' [at] '])}{word()}", lambda: f"{num(3)}-{num(1)}-{num(2)}-{num(6)}-{num(1)}", lambda: " ".join(num(2) for _ in range(7)),
    ]
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.randint(1, 2)):
            text += rng.choice(["", word() + " ", word() + ": "])
            if rng.random() < 0.6:
                kind = rng.choice(KINDS)
                value = make[kind]()
                spans.append((len(text), len(text) + len(value), kind))
            else:
                value = rng.choice(others)()
                if re.fullmatch("[0-9]{14,19}", value) and luhn(value):
                    continue
            text += value + rng.choice([" ", ". ", ", ", " " + word() + " "])
        yield text.rstrip(), spans


@lru_cache(maxsize=2)
def train(count: int = 400, epochs: int = 12, seed: int = 3) -> np.ndarray:
    """Weights (features x kinds) that maximise the likelihood of the examples' segmentations."""
    data = []
    for text, spans in training_examples(count, seed):
        n, ranges, chars, rows = segments(text)
        gold = np.zeros((len(ranges), len(KINDS)))
        for start, end, kind in spans:
            if (start, end) in chars:
                gold[chars.index((start, end)), KINDS.index(kind)] = 1
        if ranges:
            data.append((n, ranges, rows, gold))
    weights, squares = np.zeros((FEATURES, len(KINDS))), np.full((FEATURES, len(KINDS)), 1e-6)
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in order.permutation(len(data)):
            n, ranges, rows, gold = data[k]
            slope = rows.T @ (gold - _posteriors(n, ranges, rows @ weights)) - 1e-4 * weights
            squares += slope**2
            weights += 0.5 * slope / np.sqrt(squares)
    return weights


def further_spans(text: str, weights: np.ndarray, known: list[Span]) -> list[Span]:
    """Spans the random field finds that don't overlap ``known`` ones."""
    out = []
    for region in _REGION.finditer(text) if _SIGN.search(text) else ():
        if len(region[0]) < 8 or any(s <= region.start() and region.end() <= e for s, e, _ in known):
            continue
        n, ranges, chars, rows = segments(region[0])
        for s, kind in best_segments(n, ranges, rows @ weights):
            start, end = (region.start() + x for x in chars[s])
            if all(end <= a or b <= start for a, b, _ in known):
                out.append((start, end, KINDS[kind]))
    return out


def _find(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("usual", pa.bool_())]))
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                usual = pattern_spans(text or "")
                found = [(*s, True) for s in usual] + [(*s, False) for s in further_spans(text or "", weights, usual)]
                found.sort(key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
                rows.append([dict(zip(("start", "end", "kind", "usual"), s)) for s in found])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, kind)], names=["id", "spans"])

    return run


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``spans``: start and end (code points, end exclusive),
    kind, and whether the usual patterns found it (``usual``) or the random field.

    Spans are ordered by start and kind.  Null and empty texts have none; every
    row gets a result, repeated rows and null ids included.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, spans array<struct<start: int, end: int, kind: string, usual: boolean>>"
    return in_batches(texts, _find(train()), schema).withColumnRenamed("id", id_col)


def personal_data_report(spark, sf_dir: str) -> DataFrame:
    """Per document: counts of each kind in the usual forms, a digest of these spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    usual = F.filter("spans", lambda s: s["usual"])
    count = lambda kind: F.size(F.filter(usual, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(F.encode(joined(usual), "UTF-8"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
