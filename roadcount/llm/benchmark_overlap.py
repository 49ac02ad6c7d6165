"""Finding benchmark texts inside training documents.

A document is contaminated when enough of its words lie in runs of 13 words that also
occur in a benchmark item. The search is Wu and Manber's for many strings: a table of
blocks tells how far the search may jump, so most positions are never looked at; where
it may not jump, a hash selects the few strings that can end there, and comparing their
bytes decides. A whole batch is searched at once, by one cursor per kilobyte of text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount.llm.texts import LETTERS, LOWER, SPANS, hash_spans, parts, read_table, runs, same_spans, spaced_words, span_lists, utf8
from roadcount.session import checkpointed

WINDOW_WORDS = 13
GROUP_BYTES = 32 << 20
CURSOR_BYTES = 1024
COMPARED_BYTES = 4 << 20
OVERLAP = f"n_words: bigint, hits: {SPANS}, items: array<string>"


@dataclass
class Strings:
    """Search strings of similar length and their tables; ``least`` is the shortest's length."""

    text: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    item_ends: np.ndarray
    items: np.ndarray
    least: int
    block: int
    jumps: np.ndarray
    heads: np.ndarray

    def blocks(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A table index for the block of bytes before each of ``ends``."""
        code = np.zeros(len(ends), np.uint64)
        for i in range(self.block, 0, -1):
            code = (code << np.uint64(8)) | text[ends - i]
        return (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def places(self, text: np.ndarray) -> np.ndarray:
        """Where the first ``least`` bytes of a string may begin."""
        stops = np.arange(CURSOR_BYTES, len(text) + CURSOR_BYTES, CURSOR_BYTES) + self.least
        np.minimum(stops, len(text) + 1, out=stops)
        at = np.arange(0, len(text), CURSOR_BYTES) + self.least
        found = []
        while True:
            going = at < stops
            at, stops = at[going], stops[going]
            if not len(at):
                return np.concatenate([np.zeros(0, np.int64), *found]) - self.least
            jump = self.jumps[self.blocks(text, at)]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: where they begin and which string it is."""
        places = self.places(text)
        heads = hash_spans(text, places, places + self.least)
        low, high = np.searchsorted(self.heads, heads), np.searchsorted(self.heads, heads, side="right")
        which = np.repeat(low, high - low) + (np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - (high - low), high - low))
        places = np.repeat(places, high - low)
        fits = places + self.lengths[which] <= len(text)
        places, which = places[fits], which[fits]
        # a text full of matches has many times its own length to compare: in slices
        slices = np.flatnonzero(np.diff(np.cumsum(self.lengths[which]) // COMPARED_BYTES)) + 1
        same = [same_spans(text, p, self.text, self.starts[w], self.lengths[w]) for p, w in zip(np.split(places, slices), np.split(which, slices))]
        same = np.concatenate(same)
        return places[same], which[same]


def search_strings(items: list[tuple[str | None, str | None]], width: int = WINDOW_WORDS) -> tuple[list[Strings], list[str | None]]:
    """Tables for every run of ``width`` words of the items, given as (id, text), and the
    ids they refer to. An item of fewer words, but not none, is one string as a whole."""
    ids = list(dict.fromkeys(i for i, _ in items))
    numbers = {name: n for n, name in enumerate(ids)}
    data, offsets = utf8(pa.array([(text or "") + " " for _, text in items], pa.string()))
    text, spaces, first = spaced_words(LOWER[data], offsets, LETTERS)
    count = np.diff(first)
    windows = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    word = np.repeat(first[:-1], windows) + step
    words = np.repeat(np.minimum(count, width), windows)
    item = np.repeat(np.array([numbers[i] for i, _ in items], np.int64), windows)
    starts = spaces[word]
    lengths = spaces[word + words] + 1 - starts

    groups = []
    for low, high in ((0, 16), (16, 64), (64, 1 << 62)):  # short strings allow short jumps only
        own = (lengths >= low) & (lengths < high)
        if not own.any():
            continue
        least = int(lengths[own].min())
        block = min(8, max(3, least // 4))
        whole = hash_spans(text, starts[own], starts[own] + lengths[own])
        order = np.lexsort([item[own], whole])
        pairs = np.stack([whole[order], item[own][order].astype(np.uint64)])
        order = order[np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0))]
        is_first = np.append(True, whole[order][1:] != whole[order][:-1])
        chosen = order[is_first]
        ends = np.append(np.flatnonzero(is_first)[1:], len(order))
        heads = hash_spans(text, starts[own][chosen], starts[own][chosen] + least)
        by_head = np.argsort(heads, kind="stable")
        begins = np.flatnonzero(is_first)[by_head]
        sizes = ends[by_head] - begins
        listed = np.repeat(begins, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        chosen = chosen[by_head]
        group = Strings(
            text, starts[own][chosen], lengths[own][chosen], words[own][chosen], np.append(0, np.cumsum(sizes)), item[own][order][listed],
            least, block, np.full(1 << 20, least - block + 1, np.int32), heads[by_head],
        )
        for end in range(block, least + 1):
            np.minimum.at(group.jumps, group.blocks(text, group.starts + end), least - end)
        groups.append(group)
    return groups, ids


def overlap_finder(spark: SparkSession, items: list[tuple[str | None, str | None]]) -> Callable[[Column, Column], Column]:
    """A column function adding to what is known of a text's overlap (null at first) the
    overlap with ``items``. It takes the text with a space after it."""
    tables = spark.sparkContext.broadcast(search_strings(items))

    @F.arrow_udf(f"struct<{OVERLAP}>")
    def overlap(texts: pa.Array, known: pa.Array) -> pa.Array:
        found, start = [], 0
        for column in parts(texts):
            found.append(_overlap(*utf8(column), known.slice(start, len(column)), *tables.value))
            start += len(column)
        return pa.concat_arrays(found) if found else known

    return overlap.asNondeterministic()


def _overlap(data: np.ndarray, offsets: np.ndarray, known: pa.Array, groups: list[Strings], ids: list[str | None]) -> pa.Array:
    text, spaces, first = spaced_words(LOWER[data], offsets, LETTERS)
    edges = np.zeros(len(spaces) + 1, np.int64)
    pairs = []
    for group in groups:
        places, which = group.search(text)
        word = np.searchsorted(spaces, places)
        row = np.searchsorted(first, word, side="right") - 1
        inside = word + group.words[which] <= first[row + 1]
        word, row, which = word[inside], row[inside], which[inside]
        np.add.at(edges, word, 1)
        np.add.at(edges, word + group.words[which], -1)
        sizes = group.item_ends[which + 1] - group.item_ends[which]
        at = np.repeat(group.item_ends[which], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        pairs.append(np.stack([np.repeat(row, sizes), group.items[at]], axis=1))
    items: dict[int, list[str | None]] = {}
    for row, item in np.unique(np.concatenate([np.zeros((0, 2), np.int64), *pairs]), axis=0):
        items.setdefault(int(row), []).append(ids[item])
    if known.null_count < len(known):
        for row, old in enumerate(known.to_pylist()):
            for span in old["hits"] if old else ():
                edges[first[row] + span["start"]] += 1
                edges[first[row] + span["end"]] -= 1
            if old and old["items"]:
                items[row] = list(dict.fromkeys(old["items"] + items.get(row, [])))
    starts, ends, first_run = runs(np.cumsum(edges)[: first[-1]] > 0, first)
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(first).astype(np.int64)),
            span_lists(starts, ends, first_run, first[:-1]),
            pa.array([items.get(row, []) for row in range(len(offsets) - 1)], pa.list_(pa.string())),
        ],
        ["n_words", "hits", "items"],
    )


def find_overlap(documents: DataFrame, benchmark: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``documents`` with a column ``overlap``: the number of words, the runs of words that
    a benchmark item shares (``hits``, end exclusive), and the ids of those items as texts.

    Benchmark items are search strings in memory. They are taken in groups of about
    ``group_bytes`` of text, one pass over the documents for each; usually one is enough.
    A null text has no words; repeated documents each get their result; an empty
    benchmark hits nothing. An existing column ``overlap`` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // group_bytes))
    group = F.pmod(F.xxhash64("id", "text"), F.lit(passes))
    result = documents.withColumn("overlap", F.lit(None).cast(f"struct<{OVERLAP}>"))
    for number in range(passes):
        find = overlap_finder(documents.sparkSession, [tuple(r) for r in items.where(group == number).collect()])
        result = result.withColumn("overlap", find(F.concat(F.coalesce("text", F.lit("")), F.lit(" ")), F.col("overlap")))
        if number + 1 < passes:
            result = checkpointed(result)
    return result


def hit_words(overlap: str = "overlap") -> Column:
    """The number of words that lie in a shared run."""
    return F.aggregate(f"{overlap}.hits", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])


def is_contaminated(overlap: str = "overlap") -> Column:
    """Whether a twentieth of the words or more, and one at least, lie in a shared run."""
    return (hit_words(overlap) > 0) & (20 * hit_words(overlap) >= F.col(f"{overlap}.n_words"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: n_words, n_hit (words shared with a benchmark item), n_items,
    items_sha256 (of the items' ids, sorted as texts and joined by commas), contaminated."""
    found = find_overlap(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        F.col("overlap.n_words").alias("n_words"),
        hit_words().alias("n_hit"),
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("overlap.items")), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
