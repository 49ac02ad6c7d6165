"""Quality, language scores, personal data and nearest vectors."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadcount.llm import language_scores, nearest_vectors, personal_data, quality, texts
from tests.llm.conftest import common_and_rare_words, invented_text, odd_rows, shuffled_bytes
from tests.llm.test_passages import words


def labelled(count):
    """Ordinary texts, and such with repeated words or signs everywhere."""
    rows, labels = [], []
    for i in range(count):
        text, good = invented_text(i, 50 + i % 90), i % 3 > 0
        if not good:
            text = " ".join(w + "###" for w in text.split()) if i % 2 else " ".join(text.split()[0] for _ in range(60))
        rows.append((i, text))
        labels.append((i, int(good)))
    return rows, labels


def test_quality_on_held_out_documents(spark, documents):
    rows, labels = labelled(600)
    table = documents(rows + [(i + 1000 if i else None, t) for i, t in odd_rows()])
    model = quality.fit_quality_model(table, spark.createDataFrame(labels + [(5000, None), (None, 1)], "doc_id bigint, quality int"))
    score = quality.quality_scorer(spark, model)
    found = table.select("doc_id", quality.held_out().alias("held_out"), score(F.col("text")).alias("s")).collect()
    assert len(found) == table.count() and all(0 <= r.s <= 1 for r in found)
    known = dict(labels)
    right = [(r.s >= 0.7) == known[r.doc_id] for r in found if r.held_out and r.doc_id in known]
    assert len(right) > 100 and np.mean(right) > 0.97


def test_quality_without_labels(spark, documents):
    model = quality.fit_quality_model(documents([(1, "a b")]), spark.createDataFrame([], "doc_id bigint, quality int"))
    assert documents([(1, "a b")]).select(quality.quality_scorer(spark, model)("text")).first()[0] == pytest.approx(0.5)


def test_additive_model_learns_a_pair():
    x = np.random.default_rng(3).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # neither number tells anything alone
    model = quality.fit_additive_model(x[:3000], y[:3000], turns=100)
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_language_scores_equal_counted_models(spark, documents):
    rows = [(i, t) for i, t in odd_rows() if i is not None]
    target = [(invented_text(i, 60),) for i in range(900, 930)] + [(None,), ("",)]
    found = language_scores.language_scores(documents(rows), spark.createDataFrame(target, "text string")).collect()

    def counted(texts):
        one, two = Counter(), Counter()
        for w in filter(None, map(words, texts)):
            line = ["", *w, ""]
            one.update(line[1:])
            two.update(zip(line, line[1:]))
        return one, two, sum(one.values()) + language_scores.CLASSES

    (t1, t2, t), (d1, d2, d) = counted(x for x, in target), counted(x for _, x in rows)
    prior, expected = language_scores.PRIOR, {}
    for i, text in rows:
        line = ["", *words(text), ""]
        own, total = Counter(zip(line, line[1:])) if len(line) > 2 else Counter(), 0.0
        for (a, b), n in own.items():
            by_target = (t2[a, b] + prior * (t1[b] + 1) / t) / (t1[a] + prior)
            by_documents = ((d2[a, b] - n) * t / d + prior * (d1[b] - n + 1) / d) / ((d1[a] - n) * t / d + prior)
            total += n * math.log(by_target / by_documents)
        expected[i] = (sum(own.values()), total / max(1, sum(own.values())))
    assert len(found) == len(rows)
    for r in found:
        assert r.n_tokens == expected[r.doc_id][0]
        assert r.score == pytest.approx(expected[r.doc_id][1], abs=0.03)  # two words may share a class
    assert language_scores.language_scores(documents([]), spark.createDataFrame([], "text string")).count() == 0


def test_words_are_counted_apart(spark, documents):
    names = [f"word{i}" for i in range(6000)]
    hashes, _ = texts.word_hashes(pa.array([" ".join(names)]))
    seen = {}
    # two words that fall together when hashes are reduced to 2**20 - 1 classes
    one, other = next((seen[c], w) for c, w in zip((hashes % np.uint64((1 << 20) - 1)).tolist(), names) if seen.setdefault(c, w) != w)
    target = spark.createDataFrame([(f"{one} {one}",)] * 50, "text string")
    found = {r.doc_id: r.score for r in language_scores.language_scores(documents([(1, f"{other} {other}"), (2, "else else")]), target).collect()}
    assert found[1] == pytest.approx(found[2])


def plain_rules(text):
    """The rules as ordinary patterns, searched from the left."""
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    for pattern, kind, low, high in ((r"[0-9]([\x20-]?[0-9])+", "card", 14, 19), (r"\+[0-9][\x20().0-9-]+[0-9]", "phone", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
            if low <= len(digits) <= high and (kind == "phone" or total % 10 == 0):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


@given(st.sampled_from(["a@.-1", "0123456789 -", "0123456789.", "+12 ().-3", "a@.b+1 5-é"]).flatmap(lambda a: st.text(a, max_size=50)))
@settings(max_examples=2000, deadline=None)
def test_rules_equal_plain_patterns(text):
    assert personal_data.rule_spans(text) == plain_rules(text)


@pytest.fixture(scope="module")
def span_model():
    return personal_data.fit_span_model()


def test_span_model_on_new_examples(span_model):
    cases = list(personal_data.composed_examples(700, seed=99))
    right = [[x for run in personal_data.candidate_runs(t) for x in span_model.best(t, run)] == ([(a, b, k)] if k else []) for t, a, b, k in cases]
    assert np.mean(right) > 0.95


def test_personal_data_is_masked(spark, documents, span_model):
    # all values are made up
    text = "é write to jo.doe@mail.example.com or +1 (555) 010-9999, password=9f8e7d6c5b4a39281706 from 10.0.0.7 in 2024"
    rows = [*odd_rows(), (70, text), (71, "1" * 50_000), (72, "@" * 20_000), (73, "x" * 70_000 + " 1")]
    found = documents(rows).select("doc_id", "text", personal_data.span_finder(spark, span_model)(F.col("text")).alias("found"))
    masked = found.select("doc_id", "text", "found", personal_data.masked(F.col("text"), F.col("found")).alias("masked")).collect()
    assert len(masked) == len(rows)
    for r in masked:
        if r.doc_id == 70:
            assert r.masked == "é write to <email> or <phone>, password=<secret> from <ip> in 2024"
            assert [s.kind for s in r.found if s.by_rule] == ["email", "phone", "ip"]
        elif r.doc_id != 71:
            assert r.masked == r.text and r.found == []


def brute_nearest(rows, k=5):
    for i, x in rows:
        if i % 50 == 0:
            best = sorted((-int(sum(a * b for a, b in zip(x, y))), j) for j, y in rows if j != i)[:k]
            yield from ((i, n + 1, j, -s) for n, (s, j) in enumerate(best))


def nearest(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").select("vec_id", nearest_vectors.whole_numbers().alias("x"))
    return [tuple(r) for r in nearest_vectors.nearest_vectors(table, F.col("vec_id") % 50 == 0, **options).collect()]


def test_nearest_vectors_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "QUERY_BLOCK", 3)
    monkeypatch.setattr(nearest_vectors, "VECTOR_BLOCK", 40)
    r = random.Random(5)
    centres = [[r.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + r.gauss(0, 0.1) for c in r.choice(centres)]) for i in range(700)]
    rows += [(i, [0.5] * 6) for i in range(700, 900)]  # many equal vectors, hence ties
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (950, [float("nan")] * 6), (951, [float("inf")] * 6), (1000, [1.0] * 5), (None, [9.0] * 6)]
    whole = [(i, [math.floor(256 * float(np.float32(v))) for v in x]) for i, x in rows]
    assert sorted(nearest(spark, rows + odd, pivots=16)) == sorted(brute_nearest(whole))


def test_nearest_vectors_of_small_tables(spark):
    assert nearest(spark, []) == []
    assert nearest(spark, [(0, [1.0, 0.0])]) == []
    assert sorted(nearest(spark, [(0, [1.0, 0.0]), (1, [0.5, 0.0])])) == [(0, 1, 1, 256 * 128)]


def test_repeated_queries_keep_all_matches(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 9)]
    whole = [(i, [256 * int(v) for v in x]) for i, x in [(0, [1.0, 0.0]), *rows]]
    assert sorted(nearest(spark, [(0, [1.0, 0.0])] * 2 + rows)) == sorted(brute_nearest(whole))
    other = [(0, [-1.0, 0.0])]  # the same id with another vector has matches of its own
    found = nearest(spark, [(0, [1.0, 0.0]), *other, *rows])
    assert sorted(found) == sorted([*brute_nearest(whole), *brute_nearest([(0, [-256, 0]), *whole[1:]])])


def test_products_beyond_double_precision():
    a, b = np.array([[2.0**30, 1.0]]), np.array([[2.0**30, 1.0], [2.0**40, 0.0], [-(2.0**40), 0.0]])
    assert nearest_vectors.products(a, b).tolist() == [[2**60 + 1, 2**63 - 1, -(2**63) + 1]]


def test_language_scores_write_little_between_stages(spark, documents):
    lines = common_and_rare_words(1_500)
    scores = language_scores.language_scores(documents(list(enumerate(lines))).coalesce(1), spark.createDataFrame([(lines[0],)], "text string"))
    assert 0 < shuffled_bytes(scores) < 1.3 * sum(map(len, lines))


def test_scores_do_not_depend_on_partitions(spark, documents):
    docs = documents([(i, invented_text(i, 50)) for i in range(8)])
    target = spark.createDataFrame([(invented_text(i, 60),) for i in range(900, 905)], "text string")
    one, many = (
        {r.doc_id: r.score for r in language_scores.language_scores(docs.repartition(n), target.repartition(n)).coalesce(1).collect()} for n in (1, 8)
    )
    whole = {r.doc_id: r.score for r in language_scores.language_scores(docs.coalesce(1).sort("doc_id"), target.coalesce(1)).collect()}
    assert one == pytest.approx(many) and one == pytest.approx(whole) and one.keys() == set(range(8))


def test_best_spans_equal_all_segmentations(monkeypatch):
    monkeypatch.setattr(personal_data, "STRETCH", 3)
    r = np.random.default_rng(4)
    text = "12 ab3 4.5.6.7 a@b.c 555 (0199)"
    (run,) = personal_data.candidate_runs(text)

    def segmentations(tokens):
        if tokens == 0:
            yield []
        for i in range(max(0, tokens - personal_data.LONGEST_SPAN), tokens):
            yield from ([*s, (i, tokens)] for s in segmentations(i))

    for _ in range(30):
        model = personal_data.SpanModel(r.normal(size=(len(personal_data.span_features("0", 0, 1, 1)), len(personal_data.KINDS) + 1)))
        spans, _, scores = model.scored(text, run)
        score, kind = dict(zip(spans, scores.max(axis=1))), dict(zip(spans, scores.argmax(axis=1)))
        best = max(segmentations(len(run)), key=lambda s: sum(score[x] for x in s))
        expected = [(run[i][0], run[j - 1][1], personal_data.KINDS[kind[i, j]]) for i, j in best if kind[i, j] < len(personal_data.KINDS)]
        assert model.best(text, run) == expected


def test_secrets_of_letters_alone(spark, documents, span_model):
    # the secrets are made up
    texts = {1: "use password=CorrectHorseBattery here", 2: "the key: value pairs and Token: Ring", 3: "Passwords: they matter"}
    find = personal_data.span_finder(spark, span_model)
    found = {r.doc_id: r.m for r in documents([*texts.items()]).select("doc_id", personal_data.masked(F.col("text"), find(F.col("text"))).alias("m")).collect()}
    assert found == texts | {1: "use password=<secret> here"}


def test_long_lists_of_numbers_need_little_memory(span_model):
    text = " ".join(map(str, range(1000, 60_000)))
    tracemalloc.start()
    found = personal_data.find_spans(text, span_model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6 and [(s["start"], s["end"], s["kind"]) for s in found if s["by_rule"]] == personal_data.rule_spans(text)


def test_empty_tables(spark, documents, span_model):
    empty = documents([])
    assert empty.select(personal_data.span_finder(spark, span_model)(F.col("text"))).count() == 0
    model = quality.fit_quality_model(empty, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert empty.select(quality.quality_scorer(spark, model)("text")).count() == 0
