"""Periodic runs against a search over all periods."""

import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from roadcount.llm.periodic_runs import find_periodic, find_periodic_runs, summarised_runs
from tests.llm.conftest import invented_text, odd_rows


def all_runs(words):
    """(start, length, smallest period) of every stretch of one period that cannot grow."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end), q)
            start = end - q + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def split(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def collapsed(words, runs):
    gone = {i for a, n, q in runs for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@st.composite
def looping_words(draw):
    """Words made up of repeated phrases of all lengths, some inside others."""
    r = random.Random(draw(st.integers(0, 10**9)))
    words = [r.randrange(r.choice([2, 5, 1000])) for _ in range(r.randrange(30))]
    for _ in range(r.randrange(1, 5)):
        phrase = (words or [0])[-r.randrange(1, 70) :] if r.random() < 0.4 else [r.randrange(r.choice([2, 3, 1000])) for _ in range(r.randrange(1, 70))]
        words += phrase * r.randrange(1, 9) + phrase[: r.randrange(len(phrase))]
        words += [r.randrange(1000) for _ in range(r.choice([0, 0, 1, 20]))]
    return words


@given(st.lists(looping_words(), max_size=5))
@settings(max_examples=400, deadline=None)
def test_runs_equal_search_over_all_periods(rows):
    first = np.cumsum([0, *map(len, rows)])
    start, end, period = find_periodic(np.array([w for x in rows for w in x], np.int64), first)
    expected = [(first[i] + a, first[i] + a + n, q) for i, x in enumerate(rows) for a, n, q in all_runs(x)]
    assert list(zip(start, end, period)) == expected


def test_columns_equal_search_over_all_periods(documents):
    phrase = invented_text(5, 37)
    rows = [r for r in odd_rows() if len(r[1] or "") < 100_000]
    rows += [(100, "a " * 5), (101, "a\n" * 6), (102, "b " + "a " * 30 + "c d " * 4), (103, f"x {phrase} " * 9 + "x end"), (104, " ".join([phrase] * 40)), (104, "é é é é é é")]
    table = documents(rows)
    found = {str((r.doc_id, r.text)): r for r in find_periodic_runs(table).collect()}
    hashed = {(r.doc_id, r.collapsed_sha256): r for r in summarised_runs(table).collect()}
    some = 0
    for i, text in rows:
        words = split(text)
        runs = [] if len(words) > 20_000 else all_runs(words)
        r = found[str((i, text))]
        assert [tuple(x) for x in r.periodic.runs] == runs
        assert r.periodic.collapsed == collapsed(words, runs)
        s = hashed[i, hashlib.sha256(collapsed(words, runs).encode()).hexdigest()]
        best = max(runs, key=lambda x: (x[1], -x[0], -x[2]), default=(None, None, None))
        assert (s.n_runs, s.start, s.length, s.period) == (len(runs), *best)
        assert s.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert s.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{q}\n" for a, n, q in runs).encode()).hexdigest()
        some += bool(runs)
    assert some >= 5
    assert summarised_runs(documents([])).count() == 0
