"""Shared helpers for text columns: reading tables, cutting Arrow batches by bytes,
and finding and hashing words in raw UTF-8 buffers with numpy."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

#: Working memory is many times this, and Python processes keep some of it between tasks.
PART_BYTES = 1 << 20
#: For texts that send each different word or string once: in larger parts fewer repeat.
SENDER_BYTES = 3 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The input table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def parts(column: pa.Array, limit: int = PART_BYTES) -> Iterator[pa.Array]:
    """``column`` in slices of about ``limit`` bytes, one row at least.

    Arrow batches hold a number of rows, whatever their length; this keeps the
    working memory of a task independent of how long its texts are.
    """
    _, offsets = utf8(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield column.slice(start, end - start)
        start = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, one after the other, and where each row starts
    (with the total length at the end). Null rows are empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, ends, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class Recent(dict):
    """Results of ``function`` by its argument. Looking up an unknown argument computes it.
    Between ``limit`` and twice as many results stay, those used last. Texts longer than
    ``longest`` are computed anew each time."""

    def __init__(self, function: Callable[[Any], Any], limit: int = 120_000, longest: int | None = 100):
        super().__init__()
        self.function, self.limit, self.longest, self.older = function, limit, longest, {}

    def __missing__(self, key: Any) -> Any:
        found = self.older.get(key)
        if found is None:
            found = self.function(key)
            if self.longest and len(key) > self.longest:
                return found
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


def byte_class(inside: bytes, beyond_ascii: bool = True) -> np.ndarray:
    """A table telling for each byte value whether it belongs to a word: those in
    ``inside`` and, if ``beyond_ascii``, every byte of a non-ASCII character."""
    table = np.zeros(256, bool)
    table[list(inside)] = True
    table[128:] = beyond_ascii
    return table


#: Words as ``bytes.split()`` gives them: anything between ASCII white space.
NOT_SPACE = byte_class(bytes(b for b in range(128) if b not in b" \t\n\r\x0b\x0c"))


#: Words of letters and digits, once capitals A-Z are turned into small letters.
LETTERS = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyz")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in ``data``, and the first word of each row (with
    the number of words at the end). No word spans two rows."""
    inside = table[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def spaced_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words behind each other with single spaces around them, the place of every
    space, and the first word of each row (with the number of words at the end). Word i
    lies between spaces i and i + 1. Each row must end in a byte outside all words."""
    _, ends, first = find_words(data, offsets, table)
    inside = table[data]
    text = np.where(inside, data, np.uint8(32))
    inside[ends] = True
    text = np.concatenate([np.array([32], np.uint8), text[inside]])
    return text, np.flatnonzero(text == 32), first


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


HASH_BYTES = 4 << 20
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]  # of _BASE modulo 2**64, and their inverses


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; equal bytes get equal hashes."""
    if len(data) > HASH_BYTES and len(starts) > 1:  # long texts in parts, to bound the memory
        found = np.empty(len(starts), np.uint64)
        for low in range(0, len(data), HASH_BYTES):
            own = np.flatnonzero((starts >= low) & (starts < low + HASH_BYTES))
            if len(own):
                found[own] = _hash_spans(data[low : ends[own].max()], starts[own] - low, ends[own] - low)
        return found
    return _hash_spans(data, starts, ends)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    if len(_powers[0]) <= len(data):
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            _powers[i] = np.full(1 << int(len(data)).bit_length(), base, np.uint64)
            _powers[i][0] = 1
            np.cumprod(_powers[i], out=_powers[i])
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers[0][: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, without regard to case and signs, and where each text starts."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, first = find_words(data, offsets, LETTERS)
    return hash_spans(data, starts, ends), first


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive word hashes."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total *= np.uint64(_BASE)
        total += words[i : i + count]
    return mix(total)


def same_spans(a: np.ndarray, a_starts: np.ndarray, b: np.ndarray, b_starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each pair of spans of one length (over 0), whether their bytes are equal."""
    if not len(lengths):
        return np.zeros(0, bool)
    firsts = np.cumsum(lengths) - lengths
    steps = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    return np.logical_and.reduceat(a[np.repeat(a_starts, lengths) + steps] == b[np.repeat(b_starts, lengths) + steps], firsts)


def runs(flags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true ``flags`` that stay within a row: starts, ends (exclusive), and the
    first run of each row (with the number of runs at the end)."""
    return find_words(flags.view(np.uint8), offsets, np.arange(256) > 0)


def span_lists(starts: np.ndarray, ends: np.ndarray, first: np.ndarray, base: np.ndarray) -> pa.Array:
    """One list of ``{start, end}`` per row, counted from the row's own ``base``."""
    shift = np.repeat(base, np.diff(first))
    pairs = pa.StructArray.from_arrays([pa.array((starts - shift).astype(np.int32)), pa.array((ends - shift).astype(np.int32))], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pairs)


SPANS = "array<struct<start: int, end: int>>"


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of numbers as one compressed value, to travel in a row.

    Each array is compressed apart, with bytes of one rank together: the upper ones
    hardly differ, so they take next to no room.
    """
    compressor = zstandard.ZstdCompressor(level=3)
    planes = (np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T for a in arrays)
    return pickle.dumps([(a.dtype.str, compressor.compress(p.tobytes())) for a, p in zip(arrays, planes)], protocol=5)


def unpack(packed: bytes) -> tuple[np.ndarray, ...]:
    """The arrays that ``pack`` was given."""
    decompressor = zstandard.ZstdDecompressor()
    found = ((np.dtype(kind), np.frombuffer(decompressor.decompress(data), np.uint8)) for kind, data in pickle.loads(packed))
    return tuple(np.ascontiguousarray(data.reshape(kind.itemsize, -1).T).view(kind).ravel() for kind, data in found)
