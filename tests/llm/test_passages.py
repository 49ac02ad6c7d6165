"""Benchmark overlap, repeated passages and near duplicates against brute force."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadcount.llm import near_duplicates, texts
from roadcount.llm.benchmark_overlap import find_overlap, search_strings
from roadcount.llm.repeated_passages import remove_repeated
from tests.llm.conftest import common_and_rare_words, invented_text, odd_rows, shuffled_bytes

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(SMALL))


def overlap(text, items, width=13):
    """The places of shared words and the items that share them, window by window."""
    own, hit, found = words(text), set(), set()
    for name, item in items:
        theirs = words(item)
        size = min(width, len(theirs))
        for i in range(len(theirs) - size + 1 if theirs else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == theirs[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(name))
    return hit, found


@pytest.mark.parametrize("group_bytes", [1 << 20, 700])
def test_overlap_equals_window_search(spark, documents, group_bytes):
    rows = [(i, t) for i, t in odd_rows() if t is None or len(t) < 5000]
    source = dict(rows)[40]
    items = [(1, source[:400]), (2, "Tab, and"), (3, "a"), (4, invented_text(11, 51)), (5, None), (6, ""), (7, source[100:300].upper()), (7, "a"), (8, "of nothing here at all")]
    found = find_overlap(documents(rows), spark.createDataFrame(items, "item_id int, text string"), group_bytes).collect()
    assert len(found) == len(rows)
    some = 0
    for r in found:
        hit, names = overlap(r.text, items)
        assert r.overlap.n_words == len(words(r.text))
        assert {i for s in r.overlap.hits for i in range(s.start, s.end)} == hit
        assert set(r.overlap["items"]) == names and len(r.overlap["items"]) == len(names)
        some += bool(hit)
    assert some > 5


def test_overlap_with_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id int, text string")
    assert find_overlap(documents([]), none).count() == 0
    assert find_overlap(documents([(1, "a b c")]), none).select("overlap.n_words", "overlap.hits", "overlap.items").collect() == [(3, [], [])]


def kept_words(rows, width=13):
    first = {}
    split = lambda t: re.findall("[^\x20\x09-\x0d]+", t or "")
    for i, t in rows:
        w = split(t)
        for a in range(len(w) - width + 1 if i is not None else 0):
            k = tuple(w[a : a + width])
            first[k] = min(i, first.get(k, i))
    for i, t in rows:
        w = split(t)
        gone = {b for a in range(len(w) - width + 1 if i is not None else 0) if first[tuple(w[a : a + width])] < i for b in range(a, a + width)}
        yield i, len(w), len(gone), " ".join(x for n, x in enumerate(w) if n not in gone)


def test_repeated_passages_equal_brute_force(documents):
    common = invented_text(77, 20)
    rows = odd_rows() + [(i, f"{invented_text(i, 15)} {common} {invented_text(i + 500, 9)}") for i in range(100, 160)]
    rows += [(i, "same word " * 40) for i in (200, 201)] + [(i, invented_text(5, 200)) for i in (300, 301, 302)]
    found = [tuple(r) for r in remove_repeated(documents(rows)).collect()]
    expected = list(kept_words(rows))
    assert sorted(map(str, found)) == sorted(map(str, expected))
    assert sum(e[2] > 0 for e in expected) > 60
    assert remove_repeated(documents([])).count() == 0


def test_repeated_passages_write_little_between_stages(documents):
    lines = common_and_rare_words(1_500)
    assert 0 < shuffled_bytes(remove_repeated(documents(list(enumerate(lines))))) < 1.65 * sum(map(len, lines))


def changed(text, share, seed):
    r = random.Random(seed)
    return " ".join(f"new{r.random()}" if r.random() < share else w for w in text.split())


def shingles(text, width=5):
    w = words(text)
    size = min(width, len(w))
    return Counter(tuple(w[i : i + size]) for i in range(len(w) - size + 1)) if w else Counter()


def similarity(a, b):
    return sum(1 / sum(max(a[e] / a[d], b[e] / b[d]) for e in a.keys() | b.keys()) for d in a.keys() & b.keys())


def test_classes_equal_all_pairs(documents):
    rows = [(i, t) for i, t in odd_rows() if t is None or len(t) < 5000]
    for base in range(12):
        text = invented_text(base + 900, 150 + 10 * base, vocabulary=10**9)
        rows += [(1000 + 100 * base + n, changed(text, share, n)) for n, share in enumerate([0, 0, 0.005, 0.01, 0.01, 0.02, 0.3])]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(rows)).collect()}
    parent = {i: i for i, _ in rows if i is not None}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a.keys() & b.keys() and similarity(a, b) >= 0.8:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    assert {i: c for i, c in found.items() if i is not None} == {i: root(i) for i in parent}
    assert near_duplicates.near_duplicate_classes(documents([])).count() == 0


@pytest.mark.parametrize("block", [1_024, 16])
def test_copies_that_only_resemble_their_original(spark, documents, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)  # the small one cuts each band into several blocks
    original, rows = invented_text(4242, 200, vocabulary=10**9).split(), []
    for n in range(150):
        copy = list(original)
        for place in range(4):  # far apart, so that each changes five runs of words
            copy[10 + 48 * place + (7 * n + 11 * place * (n % 5)) % 36] = f"other{n}x{place}"
        rows.append((n, " ".join(copy)))
    rows.append((1000, " ".join(original)))
    sets = [shingles(t) for _, t in rows]
    assert min(similarity(sets[-1], s) for s in sets[:-1]) >= 0.8 > similarity(sets[0], sets[1])
    found = near_duplicates.near_duplicate_classes(documents(rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: 0 for i, _ in rows}


def test_signatures_estimate_the_similarity():
    a, b = shingles(invented_text(1, 300, 10**9)), shingles(changed(invented_text(1, 300, 10**9), 0.05, 2))
    hashed = [{hash(k) & (2**64 - 1): n for k, n in x.items()} for x in (a, b)]
    arrays = [(np.array(sorted(h), np.uint64), np.array([h[k] for k in sorted(h)])) for h in hashed]
    assert near_duplicates.probability_jaccard(*arrays) == pytest.approx(similarity(a, b))
    rows = near_duplicates.signatures(np.concatenate([x[0] for x in arrays]), np.concatenate([x[1] for x in arrays]), np.array([0, len(a), len(a) + len(b)]))
    assert (rows[0] == rows[1]).mean() == pytest.approx(similarity(a, b), abs=0.2)


def test_classes_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 100), (7, 7)], "a bigint, b bigint")
    found = {r.id: r.class_id for r in near_duplicates.connected_classes(chain).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {90: 90, 100: 90}


def test_few_links_take_few_tasks(spark):
    links = spark.createDataFrame([(i, i // 2) for i in range(1, 200)], "a bigint, b bigint")
    context, settings = spark.sparkContext, {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        context.setJobGroup("few links", "")
        assert near_duplicates.connected_classes(links).where("class_id != 0").count() == 0
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    jobs = context.statusTracker()
    stages = {s for job in jobs.getJobIdsForGroup("few links") for s in jobs.getJobInfo(job).stageIds}
    assert 0 < sum(jobs.getStageInfo(s).numCompletedTasks for s in stages if jobs.getStageInfo(s)) < 1_000


def test_hashes_of_long_texts_equal_those_of_short_ones(monkeypatch):
    data = np.frombuffer(b"some words and some more words " * 50, np.uint8)
    starts = np.flatnonzero(np.append(True, data[:-1] == 32))
    ends = np.flatnonzero(data == 32)
    whole = texts.hash_spans(data, starts, ends)
    monkeypatch.setattr(texts, "HASH_BYTES", 100)
    assert (texts.hash_spans(data, starts, ends) == whole).all() and len(set(whole.tolist())) == 4


def test_a_long_text_full_of_matches_needs_little_memory():
    item = invented_text(5, 400)
    groups, _ = search_strings([("a", item)])
    line = " " + " ".join(words(item)) + " "
    text = np.frombuffer((line * (3_000_000 // len(line))).encode(), np.uint8)
    tracemalloc.start()
    found = sum(len(group.search(text)[0]) for group in groups)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 300_000 and peak < 250e6


def test_full_comparisons_take_little_memory():
    rng = np.random.default_rng(5)
    sets = [(np.unique(rng.integers(0, 1 << 62, 50).astype(np.uint64)), rng.integers(1, 3, 50).astype(np.int32)) for _ in range(2_048)]
    sets[-1] = sets[0]
    tracemalloc.start()
    joined = near_duplicates.joined_classes(sets, np.arange(len(sets)), 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert joined == [(2_047, 0)]
    assert peak < 100 << 20


def test_many_texts_take_little_memory():
    column = pa.array([invented_text(i, 300) for i in range(20)] * 200)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(column))), column], ["doc_id", "text"])
    tracemalloc.start()
    rows = sum(found.num_rows for found in near_duplicates._sketches(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(column)
    assert peak < 60 << 20
