"""A quality score for texts from a generalised additive model with pairwise terms.

Numbers that describe the form of a text (how often words repeat, how much of it is
capitals or symbols, how long its words are) are cut into bins. Boosting goes round
the numbers one at a time, each turn adding a shallow tree, so the sum of trees per
number is a lookup table, and likewise for a few pairs of numbers. Scoring adds up
table entries, and the tables show what each number contributes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from roadcount.llm.texts import NOT_SPACE, byte_class, find_words, hash_spans, parts, read_table, utf8

FEATURES = [
    "log_words",
    "word_length",
    "distinct_words",
    "words_as_before",
    "words_of_symbols",
    "words_ending_in_symbols",
    "capitals",
    "digits",
    "symbols",
    "line_length",
]
ACCEPTED = 0.7
TRAINING_ROWS = 20_000

_CAPITALS = byte_class(bytes(range(65, 91)), beyond_ascii=False)
_DIGITS = byte_class(b"0123456789", beyond_ascii=False)
_SYMBOLS = byte_class(b"!\"#$%&()*+/:;<=>@[\\]^_`{|}~", beyond_ascii=False)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text. Shares are of all words or characters; an empty
    text has zeros only."""
    data, offsets = utf8(column)
    starts, ends, first = find_words(data, offsets, NOT_SPACE)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    words = np.maximum(np.diff(first), 1)
    size = np.maximum(np.diff(offsets), 1)

    def share_of_bytes(table: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(table[data]), offsets)) / size

    def share_of_words(flags: np.ndarray) -> np.ndarray:
        return np.bincount(row[flags], minlength=len(column)) / words

    hashes = hash_spans(data, starts, ends)
    order = np.lexsort([hashes, row])
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
    again = np.zeros(len(row), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    symbols = _SYMBOLS[data]
    last = symbols[ends - 1] if len(ends) else np.zeros(0, bool)
    return np.stack(
        [
            np.log1p(np.diff(first)),
            np.bincount(row, ends - starts, len(column)) / words,
            np.bincount(row[order][new], minlength=len(column)) / np.sqrt(words),
            share_of_words(again),
            share_of_words(last & (ends - starts == 1)),
            share_of_words(last & (ends - starts > 1)),
            share_of_bytes(_CAPITALS),
            share_of_bytes(_DIGITS),
            share_of_bytes(_SYMBOLS),
            np.log1p(size / (1 + np.diff(np.searchsorted(np.flatnonzero(data == 10), offsets)))),
        ],
        axis=1,
    ).astype(np.float64)


@dataclass
class AdditiveModel:
    """``edges`` cut each feature into bins; ``tables`` hold what a bin adds to the log odds,
    ``pairs`` what a combination of coarse bins of two features adds."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of a good text for each row of features."""
        bins = self.bins(features)
        total = np.full(len(features), self.start)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i] // COARSE, bins[:, j] // COARSE]
        return 1 / (1 + np.exp(-total))


BINS, COARSE, WEIGHT = 32, 4, 1.0


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + WEIGHT)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values per bin of a tree of ``depth`` cuts over ordered bins."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + WEIGHT))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values of the best tree with one cut along either axis, and its gain."""
    sums = [np.cumsum(np.cumsum(x, axis=0), axis=1) for x in (g, h)]
    corner = [s[:-1, :-1] for s in sums]
    upper = [s[:-1, -1:] - s[:-1, :-1] for s in sums]
    lower = [s[-1:, :-1] - s[:-1, :-1] for s in sums]
    rest = [s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + s[:-1, :-1] for s in sums]
    gains = sum(_gain(*x) for x in (corner, upper, lower, rest))
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    leaves = np.empty_like(g)
    for part, (rows, cols) in zip((corner, upper, lower, rest), ((slice(i + 1), slice(j + 1)), (slice(i + 1), slice(j + 1, None)), (slice(i + 1, None), slice(j + 1)), (slice(i + 1, None), slice(j + 1, None)))):
        leaves[rows, cols] = part[0][i, j] / (part[1][i, j] + WEIGHT)
    return leaves, float(gains[i, j])


def fit_additive_model(features: np.ndarray, labels: np.ndarray, turns: int = 200, pairs: int = 6, rate: float = 0.1) -> AdditiveModel:
    """Fit by cyclic boosting on the log loss: ``turns`` times round all features, then
    as often round the ``pairs`` of features that explain most of what is left. Without
    rows the model scores one half everywhere."""
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for x in features.T]
    start = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    model = AdditiveModel(start, edges, [np.zeros(BINS) for _ in edges])
    if not len(labels):
        return model
    bins = model.bins(features)
    total = np.full(len(labels), start)

    def slopes(cells: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - p, count), np.bincount(cells, p * (1 - p), count)

    for _ in range(turns):
        for i, table in enumerate(model.tables):
            step = rate * _tree(*slopes(bins[:, i], BINS))
            table += step
            total += step[bins[:, i]]
    side = BINS // COARSE
    cells = {(i, j): bins[:, i] // COARSE * side + bins[:, j] // COARSE for i, j in combinations(range(len(edges)), 2)}
    square = lambda pair: [x.reshape(side, side) for x in slopes(cells[pair], side * side)]
    chosen = sorted(cells, key=lambda pair: -_quadrants(*square(pair))[1])[:pairs]
    model.pairs = {pair: np.zeros((side, side)) for pair in chosen}
    for _ in range(turns):
        for pair, table in model.pairs.items():
            step = rate * _quadrants(*square(pair))[0]
            table += step
            total += step.ravel()[cells[pair]]
    return model


@F.arrow_udf(ArrayType(DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    found = np.concatenate([np.zeros((0, len(FEATURES))), *(text_features(x) for x in parts(texts))])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(FEATURES)), pa.array(found.ravel()))


def held_out() -> Column:
    """A fixed quarter of all documents, by their id, that takes no part in fitting."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_quality_model(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """A model of ``labels.quality`` from the form of the texts.

    It learns from ``rows`` labelled documents at most, chosen by a hash of their ids,
    without those held out. Rows without an id or label are left out.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", F.col("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", _features(F.col("text")).alias("x"))
    table = found.toPandas().sort_values(["doc_id", "label"])
    return fit_additive_model(np.array(table["x"].tolist(), np.float64).reshape(-1, len(FEATURES)), table["label"].to_numpy(np.float64))


def quality_scorer(spark: SparkSession, model: AdditiveModel) -> Callable[[Column], Column]:
    """A column function giving the score of a text, from 0 to 1; null counts as empty."""
    known = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(known.value.scores(text_features(x)) for x in parts(texts))]))

    return score.asNondeterministic()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from a score of 0.7 on)."""
    documents = read_table(spark, folder, "documents")
    score = quality_scorer(spark, fit_quality_model(documents, read_table(spark, folder, "labels")))
    return documents.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int")
    )
