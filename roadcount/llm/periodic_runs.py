"""Finding stretches of text that repeat themselves at once, as broken pages and looping
generators write them.

A run is a stretch of words with period q (words q apart are equal) that holds four
periods, six words at least, and that no neighbouring word extends. Short periods are
found by comparing the text with itself, shifted by each of them. Longer ones are
looked for at scales 16, 32, 64 and so on. At scale Q every Q words in a row form a
gram. In a run of a period over Q/2 and up to Q, equal grams are exactly multiples of the
period apart, and so are the least grams of each Q/2 neighbours (minimisers). Equal
minimisers therefore show both the place and the period, and only there words are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from roadcount.llm.texts import NOT_SPACE, hash_spans, mix, parts, runs, same_spans, spaced_words, utf8

LEAST_WORDS = 6
LEAST_PERIODS = 4
SHORT_PERIODS = 8
_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_FOUND = StructType([StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType())])


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    return best(values[: len(values) - width + size], values[width - size :]) if size < width else values


def _equal_words(text: np.ndarray, spaces: np.ndarray) -> np.ndarray:
    """A number for each word; equal words have equal ones."""
    starts, lengths = spaces[:-1] + 1, np.diff(spaces) - 1
    _, leader, word = np.unique(hash_spans(text, starts, spaces[1:]), return_index=True, return_inverse=True)
    leader = leader[word]
    same = lengths == lengths[leader]
    same[same] = same_spans(text, starts[same], text, starts[leader[same]], lengths[same])
    if same.all():
        return leader
    names: dict[bytes, int] = {}  # two words share a hash
    return np.array([names.setdefault(text[a : a + n].tobytes(), len(names)) for a, n in zip(starts, lengths)])


def _short_runs(words: np.ndarray, row: np.ndarray, period: int) -> np.ndarray:
    """Maximal stretches of ``period`` that are long enough: start, end, period."""
    same = (words[period:] == words[:-period]) & (row[period:] == row[:-period])
    edges = np.flatnonzero(np.diff(same.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2] + period
    long = ends - starts >= max(LEAST_WORDS, LEAST_PERIODS * period)
    return np.stack([starts[long], ends[long], np.full(long.sum(), period)])


def _extended(words: np.ndarray, row: np.ndarray, at: np.ndarray, lag: np.ndarray, step: int) -> np.ndarray:
    """How far from ``at`` on, in direction ``step``, words equal those ``lag`` later."""
    length, going = np.zeros(len(at), np.int64), np.arange(len(at))
    while len(going):
        here = at[going] + step * length[going]
        there = here + lag[going]
        inside = (here >= 0) & (there < len(words))
        going, here, there = going[inside], here[inside], there[inside]
        going = going[(words[here] == words[there]) & (row[here] == row[there])]
        length[going] += 1
    return length


def _long_runs(words: np.ndarray, row: np.ndarray, grams: np.ndarray, scale: int) -> np.ndarray:
    """Runs of periods over half the ``scale`` and up to it: start, end, period.
    ``grams`` has a hash of the ``scale`` words from each word on."""
    window = scale // 2
    if len(grams) < window:
        return np.zeros((3, 0), np.int64)
    least = _sliding(grams, window, np.minimum)
    # a gram is a minimiser if it is as small as the least of some window around it
    around = _sliding(np.concatenate([np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)]), window, np.maximum)
    chosen = np.flatnonzero((grams == around) & (row[: len(grams)] == row[scale - 1 :]))
    chosen = chosen[np.argsort(grams[chosen], kind="stable")]
    lag = np.diff(chosen)
    pair = (grams[chosen[1:]] == grams[chosen[:-1]]) & (lag > scale // 2) & (lag <= scale) & (row[chosen[1:]] == row[chosen[:-1]])
    start, lag = chosen[:-1][pair], lag[pair]
    # pairs of one lag whose grams touch belong to one stretch
    order = np.lexsort([start, lag])
    start, lag = start[order], lag[order]
    begins = np.flatnonzero(np.append(True, (np.diff(lag) != 0) | (np.diff(start) > scale))[: len(start)])
    lasts = np.append(begins[1:], len(start))[: len(begins)] - 1
    start, end, lag = start[begins], start[lasts] + scale, lag[begins]
    # a run's minimisers lie within a window of both its ends
    near = end - start + lag + 2 * window >= LEAST_PERIODS * lag
    start, end, lag = start[near], end[near], lag[near]
    start = start - _extended(words, row, start - 1, lag, -1)
    end = end + lag + _extended(words, row, end, lag, 1)
    long = end - start >= LEAST_PERIODS * lag
    start, end, lag = start[long], end[long], lag[long]
    # grams are compared by hash, so the words decide
    same = same_spans(words, start, words, start + lag, end - start - lag)
    return np.stack([start[same], end[same], lag[same]])


def find_periodic(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs: start, end (exclusive) and smallest period, by start and period. ``words``
    are numbers, row i has those from first[i] on, and no run spans two rows."""
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    found = [_short_runs(words, row, q) for q in range(1, SHORT_PERIODS + 1) if q < len(words)]
    places, grams, size = np.arange(len(words)), mix(words), 1
    scale = 2 * SHORT_PERIODS
    while True:
        # shorter texts hold no run of this scale
        enough = counts >= LEAST_PERIODS * (scale // 2 + 1)
        if not enough.any():
            break
        if not enough.all():
            stay = enough[row]
            words, row, places = words[stay], row[stay], places[stay]
            grams = grams[stay[: len(grams)]]
            # texts that go take their grams along; those that reach beyond a text never count
            row, counts = np.cumsum(np.diff(row, prepend=row[0]) != 0), counts[enough]
            grams = np.append(grams, np.zeros(max(0, len(words) - len(grams)), np.uint64))
        while size < scale:
            grams = mix(grams[:-size] * np.uint64(0x9E3779B97F4A7C15) + grams[size:])
            size *= 2
        start, end, lag = _long_runs(words, row, grams[: len(words) - scale + 1], scale)
        found.append(np.stack([places[start], places[start] + end - start, lag]))
        scale *= 2
    start, end, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    # a stretch of a period also has its multiples as periods: the smallest counts
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    smallest = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[: len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort([period, start])
    return start[order], end[order], period[order]


@F.arrow_udf(_FOUND)
def _periodic(texts: pa.Array) -> pa.Array:
    found = []
    for column in parts(texts):
        data, offsets = utf8(column)
        data, offsets = np.insert(data, offsets[1:], 32), offsets + np.arange(len(offsets))
        text, spaces, first = spaced_words(data, offsets, NOT_SPACE)
        start, end, period = find_periodic(_equal_words(text, spaces), first)
        per_row = np.searchsorted(start, first)
        shift = np.repeat(first[:-1], np.diff(per_row))
        lists = pa.StructArray.from_arrays([pa.array(x) for x in (start - shift, end - start, period)], ["start", "length", "period"])
        edges = np.zeros(len(spaces), np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, end, -1)
        kept = joined_words(text, spaces, first, np.cumsum(edges)[:-1] == 0)
        found.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(per_row.astype(np.int32)), lists), kept], ["runs", "collapsed"]))
    return pa.concat_arrays(found)


def joined_words(text: np.ndarray, spaces: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The ``kept`` words of each text, joined by single spaces."""
    stays = np.repeat(kept, np.diff(spaces))  # each word with the space after it
    _, ends, in_row = runs(kept, first)
    last = ends[in_row[1:][np.diff(in_row) > 0] - 1]  # after the last kept word of a text
    stays[spaces[last] - 1] = False
    offsets = np.append(0, np.cumsum(stays))[spaces[first]]
    return pa.Array.from_buffers(pa.string(), len(first) - 1, [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(text[1:][stays].tobytes())])


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with a column ``periodic``: its ``runs`` (start and length in words,
    smallest period), by start and period, and the ``collapsed`` text, in which only the
    first period of each run is left, words joined by single spaces.

    A null text has no words. Repeated rows each get their result. An existing column
    ``periodic`` is replaced.
    """
    return documents.withColumn("periodic", _periodic.asNondeterministic()(F.col("text")))


def longest_run(column: str = "periodic.runs") -> Column:
    """The run of most words as (length, start, period), ties by start, then by period;
    null without runs."""
    ordered = F.array_max(F.transform(column, lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return F.when(F.size(column) > 0, F.struct(ordered["length"].alias("length"), (-ordered["start"]).alias("start"), (-ordered["period"]).alias("period")))


def summarised_runs(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_runs, the longest run's start, length, period and
    exponent_milli (thousandths of periods in it), runs_sha256 (of every run's
    ``start,length,period`` and a line feed) and collapsed_sha256 (of the collapsed text)."""
    found = find_periodic_runs(documents.select("doc_id", "text")).select("doc_id", "periodic.*").withColumn("longest", longest_run("runs"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), F.concat(r["period"].cast("string"), F.lit("\n"))))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
