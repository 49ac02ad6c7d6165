"""Resampling towards a target corpus against a plain version, word by word."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from roadcount.llm.target_sampling import crc32_spans, resample
from tests.llm.conftest import invented_text, odd_rows

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text):
    words = WORD.findall((text or "").translate(SMALL))
    return len(words), [zlib.crc32(" ".join(x).encode()) % 10_000 for x in [*zip(words), *zip(words, words[1:])]]


def drawn(rows, target):
    """Sorted (doc_id, n_words, n_features, weight, score, rank)."""
    own, theirs = (Counter(b for _, text in table for b in features(text)[1]) for table in (rows, target))
    s_all, t_all = own.total() + 10_000, theirs.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((theirs[b] + 1) * s_all / ((own[b] + 1) * t_all)))
    scored = []
    for i, text in rows:
        n, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        scored.append((i, n, len(found), weight, None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    ordered = sorted((r for r in scored if r[1] >= 20 and r[0] is not None), key=lambda r: (-r[4], r[0]))
    kept = ordered[: len(ordered) * 25 // 100]
    return sorted(map(str, [(*r, n + 1) for n, r in enumerate(kept)] + [(*r, None) for r in ordered[len(kept) :] + [r for r in scored if r[1] < 20 or r[0] is None]]))


def test_draw_equals_plain_version(spark, documents):
    rows = odd_rows() + [(i, invented_text(i, 15 + i % 30)) for i in range(100, 220)]
    target = [(0, invented_text(7, 900, vocabulary=30)), (1, None), (2, "")]
    found = resample(documents(rows), spark.createDataFrame(target, "item_id int, text string"))
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    found = sorted(str(tuple(r)) for r in found.collect())
    assert found == drawn(rows, target)
    assert sum(not r.endswith("None)") for r in found) > 20


def test_draw_from_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id int, text string")
    assert resample(documents([]), none).count() == 0
    assert [r["rank"] for r in resample(documents([(i, "some words " * 10) for i in range(4)]), none).collect()].count(1) == 1


def test_checksums_of_spans():
    text = np.frombuffer(("é longer " + "x" * 500 + " ab cd").encode(), np.uint8)
    starts, lengths = np.array([0, 3, 10, 10, 12, 511]), np.array([2, 6, 101, 100, 1, 5])
    assert crc32_spans(text, starts, lengths).tolist() == [zlib.crc32(text[a : a + n].tobytes()) for a, n in zip(starts, lengths)]
    assert len(crc32_spans(text, starts[:0], lengths[:0])) == 0
