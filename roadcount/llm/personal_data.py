"""Finding personal data and secrets in texts, and masking them.

Fixed rules find e-mail addresses, IP addresses, payment cards and phone numbers. A
semi-Markov conditional random field adds what they miss: passwords and keys, and
numbers written in other ways. It scores whole spans, a few neighbouring tokens each,
by how they look and what stands before them, and dynamic programming picks boundaries
and kinds together. Candidates are runs of tokens with digits or an @, and whatever is
assigned to a password, a key or the like (``password=...``).
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount.llm.texts import byte_class, parts, read_table, utf8

RULE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*RULE_KINDS, "secret"]
FOUND = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # from each @ outwards: a search from the left would read long words again and again
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """All spans that the fixed rules find, as (start, end, kind), in order."""
    found = [(start, end, "email") for start, end in _emails(text)]
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x[-4:]) < 256 for x in m[0].split("."))]
    for pattern, kind, least, most in ((_CARD, "card", 14, 19), (_PHONE, "phone", 10, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


LONGEST_SPAN = 5  # tokens
STRETCH = 2000  # tokens of a run scored at once
_TOKEN = re.compile(r"[A-Za-z0-9@._%+/-]+")
_SIGN = re.compile("[0-9@]")
_BETWEEN = re.compile(r"[ ()-]{1,2}")
_NAMES = r"(?i)(?:pass|pwd|secret|token|key|auth|credential)"
_NAMED = re.compile(_NAMES + r"\w*\W*$")
_ASSIGNED = _NAMES + r'[A-Za-z0-9_]{0,20}"? ?[=:] ?"?'
_ASSIGNMENT = re.compile(_ASSIGNED)


def candidate_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of tokens with digits or an @, or that follow an assignment to a secret's name,
    and stand close to each other."""
    run: list[tuple[int, int]] = []
    assigned = {m.end() for m in _ASSIGNMENT.finditer(text)}
    for m in _TOKEN.finditer(text):
        if not _SIGN.search(m[0]) and m.start() not in assigned:
            continue
        start, end = m.start(), m.start() + len(m[0].rstrip("."))
        if run and not _BETWEEN.fullmatch(text, run[-1][1], start):
            yield run
            run = []
        run.append((start, end))
    if run:
        yield run


def span_features(text: str, start: int, end: int, tokens: int) -> list[float]:
    """How the span looks as a whole and what stands right before it."""
    span, before = text[start:end], text[max(0, start - 24) : start]
    digits = _NOT_DIGIT.sub("", span)
    letters = sum(c.isalpha() for c in span)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]) if a.isalnum() and b.isalnum())
    capitals = sum(a.islower() and b.isupper() for a, b in zip(span, span[1:]))
    groups = span.split(".")
    return [
        1.0,
        tokens - 1.0,
        float("@" in span),
        float("@" in span and "." in span.rpartition("@")[2]),
        float(len(groups) == 4 and all(g.isdigit() and int(g[-4:]) < 256 for g in groups)),
        float(len(digits) < 7),
        float(10 <= len(digits) <= 15),
        float(len(digits) > 11),
        float(14 <= len(digits) <= 19),
        float(14 <= len(digits) <= 19 and passes_luhn(digits)),
        float(letters == 0),
        float(span[0] == "+" or before.endswith("(")),
        float(any(c in span for c in "()- ")),
        float(tokens == 1 and letters > 0 and changes >= 3),
        float(tokens == 1 and letters > 0 and len(span) >= 16),
        float(bool(_NAMED.search(before))),
        float(before[-1:] in ("=", '"', ":") or before[-2:] in ("= ", ": ")),
        float(tokens == 1 and letters == len(span) and capitals < 2 and len(span) < 14),
        float(tokens == 1 and letters == len(span) and capitals >= 2),
    ]


@dataclass
class SpanModel:
    """Weights of each feature for each kind, and for a token outside any span (last)."""

    weights: np.ndarray

    def scored(self, text: str, run: list[tuple[int, int]], ends: range | None = None) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
        """All candidate spans of a run, as (first token, end token), their features, and
        their score for each kind. Only single tokens can be outside. ``ends`` picks the spans
        by their end tokens."""
        spans = [(i, j) for j in ends or range(1, len(run) + 1) for i in range(max(0, j - LONGEST_SPAN), j)]
        x = np.array([span_features(text, run[i][0], run[j - 1][1], j - i) for i, j in spans])
        scores = x @ self.weights
        scores[[j - i > 1 for i, j in spans], -1] = -np.inf
        return spans, x, scores

    def best(self, text: str, run: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
        """The most likely spans of a run."""
        total, last = [0.0] + [-np.inf] * len(run), [(0, 0)] * (len(run) + 1)
        for start in range(1, len(run) + 1, STRETCH):
            spans, _, scores = self.scored(text, run, range(start, min(start + STRETCH, len(run) + 1)))
            for (i, j), kind, score in zip(spans, scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()):
                if total[i] + score > total[j]:
                    total[j], last[j] = total[i] + score, (i, kind)
        found, j = [], len(run)
        while j:
            i, kind = last[j]
            if kind < len(KINDS):
                found.append((run[i][0], run[j - 1][1], KINDS[kind]))
            j = i
        return found[::-1]

    def slope(self, text: str, run: list[tuple[int, int]], truth: dict[tuple[int, int], int]) -> np.ndarray:
        """The gradient of the log likelihood of the true spans of a run."""
        spans, x, scores = self.scored(text, run)
        ahead, back = np.full(len(run) + 1, -np.inf), np.full(len(run) + 1, -np.inf)
        ahead[0] = back[-1] = 0.0
        sums = np.logaddexp.reduce(scores, axis=1)
        for (i, j), s in zip(spans, sums):
            ahead[j] = np.logaddexp(ahead[j], ahead[i] + s)
        for (i, j), s in sorted(zip(spans, sums), reverse=True):
            back[i] = np.logaddexp(back[i], back[j] + s)
        first, last = np.array(spans).T
        expected = np.exp(ahead[first, None] + scores + back[last, None] - ahead[-1])
        actual = np.zeros_like(expected)
        for at, span in enumerate(spans):
            if span in truth:
                actual[at, truth[span]] = 1.0
        return x.T @ (actual - expected)


def composed_examples(count: int, seed: int = 7) -> Iterator[tuple[str, int, int, str | None]]:
    """Training texts with one span each: (text, start, end, kind), made of random letters
    and digits. Kind None stands for harmless numbers: years, versions, dates, order numbers."""
    r = random.Random(seed)
    some = lambda letters, low, high: "".join(r.choices(letters, k=r.randint(low, high)))
    low, digit = "abcdefghijklmnopqrstuvwxyz", "0123456789"

    def card(valid: bool = True) -> str:
        while passes_luhn(number := some(digit, 16, 16)) != valid:
            pass
        return r.choice(["", "", " ", "-"]).join(number[i : i + 4] for i in range(0, 16, 4))

    makers: list[tuple[str | None, Callable[[], str]]] = [
        ("email", lambda: f"{some(low, 2, 9)}{r.choice(['', '.', '_'])}{some(low + digit, 1, 5)}@{some(low, 3, 9)}.{r.choice(['com', 'org', 'example.net'])}"),
        ("ip", lambda: ".".join(str(r.randint(1, 255)) for _ in range(4))),
        ("card", card),
        ("phone", lambda: f"{r.choice(['+1 ', '+44 ', '+49', ''])}({some(digit, 3, 3)}) {some(digit, 3, 3)}-{some(digit, 4, 4)}"),
        ("secret", lambda: some("0123456789abcdef", 16, 40)),
        ("secret", lambda: "AKIA" + some(low.upper() + "234567", 16, 16)),
        ("secret", lambda: some(low + low.upper() + digit, 20, 40)),
        ("letters", lambda: some(low + low.upper(), 14, 30)),
        ("letters", lambda: "".join(some(low, 4, 8).capitalize() for _ in range(r.randint(3, 4)))),
        ("word", lambda: r.choice([some(low, 2, 12), some(low, 2, 12).capitalize()])),
        (None, lambda: str(r.randint(1, 2100))),
        (None, lambda: f"{r.randint(0, 30)}.{r.randint(0, 20)}"),
        (None, lambda: f"{r.randint(1900, 2100)}-{r.randint(10, 12)}-{r.randint(10, 28)}"),
        (None, lambda: some(low, 1, 5) + some(digit, 1, 3)),
        (None, lambda: some(digit, 5, 9)),
        (None, lambda: card(valid=False)),
        (None, lambda: f"{some(low, 3, 8)}/{some(low, 3, 8)}{some(digit, 1, 4)}"),
        (None, lambda: f"@{some(low, 3, 8)}"),
    ]
    for n in range(count):
        kind, make = makers[n % len(makers)]
        lead = some(low, 2, 8) + " "
        names = ['token = "', "password=", "api_key: ", "secret="]
        if kind == "secret":
            lead += r.choice(["", *names])
        elif kind in ("letters", "word"):  # only what is assigned is looked at
            lead += r.choice(names)
            kind = "secret" if kind == "letters" else None
        span = make()
        start = len(lead) + (span[0] == "(")
        number = some(digit, 1, 2) + " " if r.random() < 0.2 else ""
        yield f"{lead}{span} {number}{some(low, 2, 8)}", start, len(lead) + len(span), kind


def fit_span_model(examples: int = 700, turns: int = 40, rate: float = 0.5, shrink: float = 1e-3) -> SpanModel:
    """Train by gradient ascent on the likelihood of composed examples; no corpus is read."""
    cases = []
    for text, start, end, kind in composed_examples(examples):
        for run in candidate_runs(text):
            inside = [i for i, (a, b) in enumerate(run) if a >= start and b <= end]
            if kind and inside:
                truth = {(inside[0], inside[-1] + 1): KINDS.index(kind)}
                truth |= {(i, i + 1): len(KINDS) for i in range(len(run)) if i not in inside}
            else:
                truth = {(i, i + 1): len(KINDS) for i in range(len(run))}
            cases.append((text, run, truth))
    size = len(span_features("0", 0, 1, 1)), len(KINDS) + 1
    model, squares = SpanModel(np.zeros(size)), np.full(size, 1e-6)
    for _ in range(turns):
        for start in range(0, len(cases), 50):
            slope = sum(model.slope(*case) for case in cases[start::len(cases) // 50 + 1]) - shrink * model.weights
            squares += slope**2
            model.weights += rate * slope / np.sqrt(squares)
    return model


def find_spans(text: str, model: SpanModel) -> list[dict]:
    """The spans of the rules, and those of the model that touch none of them."""
    rules = rule_spans(text)
    found = [(start, end, kind, True) for start, end, kind in rules]
    at = 0
    for run in candidate_runs(text):
        for start, end, kind in model.best(text, run):
            while at < len(rules) and rules[at][1] <= start:
                at += 1
            near = takewhile(lambda s: s[0] < end, (rules[i] for i in range(at, len(rules))))
            if all(s[1] <= start for s in near):
                found.append((start, end, kind, False))
    found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return [{"kind": kind, "start": start, "end": end, "by_rule": by_rule} for start, end, kind, by_rule in found]


_SIGNS = byte_class(b"0123456789@", beyond_ascii=False)


def _rows_to_search(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8(texts)
    signs = np.diff(np.searchsorted(np.flatnonzero(_SIGNS[data]), offsets)) > 0
    return np.flatnonzero(signs | pc.match_substring_regex(texts, _ASSIGNED).fill_null(False).to_numpy(zero_copy_only=False))


def span_finder(spark: SparkSession, model: SpanModel) -> Callable[[Column], Column]:
    """A column function giving the spans of a text: kind, start and end (in characters,
    end exclusive), and whether a fixed rule found it. A null text has none."""
    known = spark.sparkContext.broadcast(model)

    @F.arrow_udf(FOUND)
    def spans(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = []
        for column in parts(texts):
            rows: list[list[dict]] = [[] for _ in range(len(column))]
            for row in _rows_to_search(column):
                rows[row] = find_spans(column[int(row)].as_py(), known.value)
            found += rows
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())])
        return pa.array(found, pa.list_(kind))

    return spans.asNondeterministic()


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; spans that overlap
    an earlier one are covered by the earlier one's mask."""
    step = F.aggregate(
        spans,
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda a, s: F.when(
            s["start"] >= a["at"],
            F.struct(F.concat(a["done"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("<"), s["kind"], F.lit(">")).alias("done"), s["end"].alias("at")),
        ).otherwise(F.struct(a["done"].alias("done"), F.greatest(a["at"], s["end"]).alias("at"))),
        lambda a: F.concat(a["done"], F.substring(text, a["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, step).otherwise(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, how many spans of each kind the fixed rules find (n_email,
    n_ip, n_card, n_phone), base_sha256 over these spans, and ``spans`` with the model's
    added, each as kind:start:end, joined by commas; and n_secret."""
    find = span_finder(spark, fit_span_model())
    found = read_table(spark, folder, "documents").select("doc_id", find(F.col("text")).alias("found"))
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    rules = F.filter("found", lambda s: s["by_rule"])
    count = lambda spans, kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(rules, kind) for kind in RULE_KINDS),
        F.sha2(written(rules), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
        count(F.col("found"), "secret"),
    )
