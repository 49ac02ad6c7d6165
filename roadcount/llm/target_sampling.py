"""Drawing documents so that the sample resembles a target corpus.

Importance resampling with hashed features: every run of one or two words is counted in
one of 10,000 buckets, once for all documents and once for the target. A document weighs
the mean log ratio of its features' buckets, and adding random noise of the right shape
to the weights turns the highest sums into a draw without replacement.

A bucket is a feature's CRC-32. Each batch reduces its features to the different ones,
lays those of equal length side by side in a matrix of bytes, and takes all checksums of
a matrix at once, one byte column after the other.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount.llm.texts import LETTERS, LOWER, hash_spans, parts, read_table, same_spans, spaced_words, utf8
from roadcount.operators.ranking import distributed_rank
from roadcount.session import new_run_folder

BUCKETS = 10_000
FEATURE_WORDS = 2
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
#: Longer features are rare, and a matrix of few rows and many columns saves nothing.
MATRIX_COLUMNS = 100
MATRIX_ROWS = 50_000


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_matrix(strings: np.ndarray) -> np.ndarray:
    """The CRC-32 of each column of ``strings``: row i holds byte i of all of them."""
    crc = np.full(strings.shape[1], 0xFFFFFFFF, np.uint32)
    for column in strings:
        crc = _CRC[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
    return ~crc


def crc32_spans(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of ``text``."""
    found = np.empty(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for low, high in zip(cuts, cuts[1:]):
        length = int(lengths[order[low]])
        if length > MATRIX_COLUMNS:
            for i in order[low:high]:
                found[i] = zlib.crc32(text[starts[i] : starts[i] + length])
            continue
        for at in range(low, high, MATRIX_ROWS):
            own = order[at : min(high, at + MATRIX_ROWS)]
            found[own] = crc32_matrix(text[starts[own] + np.arange(length)[:, None]])
    return found


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS, width: int = FEATURE_WORDS) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The first word of each text (with the number of words at the end), and for each
    length of features the words they start at and their buckets."""
    data, offsets = utf8(texts)
    # a byte outside all words ends each text
    data, offsets = np.insert(data, offsets[1:], 32), offsets + np.arange(len(offsets))
    text, spaces, first = spaced_words(LOWER[data], offsets, LETTERS)
    starts, lengths = spaces[:-1] + 1, np.diff(spaces) - 1
    _, leader, word = np.unique(hash_spans(text, starts, starts + lengths), return_index=True, return_inverse=True)
    if not ((lengths == lengths[leader[word]]).all() and same_spans(text, starts, text, starts[leader[word]], lengths).all()):
        leader = word = np.arange(len(starts))  # two words share a hash: take each for itself
    last = np.repeat(first[1:], np.diff(first))
    at, feature, found = np.arange(len(starts)), word, []
    for size in range(1, width + 1):
        if size > 1:
            at = at[at + size <= last[at]]
            _, leader, feature = np.unique(known[at] * len(starts) + word[at + size - 1], return_index=True, return_inverse=True)
            leader = at[leader]
        found.append((at, (crc32_spans(text, starts[leader], spaces[leader + size] - starts[leader]) % np.uint32(buckets))[feature]))
        known = np.zeros(len(starts), np.int64)
        known[at] = feature
    return first, found


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, width: int = FEATURE_WORDS) -> np.ndarray:
    """How many features of all ``texts`` (column text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for column in parts(batch.column(0)):
                for _, found in feature_buckets(column, buckets, width)[1]:
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for r in counted.collect():  # at most one row a bucket
        total[r["bucket"]] = r["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, down
    to whole numbers. Each bucket counts one feature more than it has."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def feature_weigher(spark: SparkSession, gains: np.ndarray, width: int = FEATURE_WORDS) -> Callable[[Column], Column]:
    """A column function giving a text's n_words, n_features and weight, the mean gain of
    its features, down to a whole number (0 without features)."""
    shared = spark.sparkContext.broadcast(gains)

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = [np.zeros((3, 0), np.int64)]
        for column in parts(texts):
            first, found = feature_buckets(column, len(shared.value), width)
            totals = np.zeros((2, first[-1] + 1), np.int64)
            for at, buckets in found:
                totals[0, at + 1] += 1
                totals[1, at + 1] += shared.value[buckets]
            features, gain = np.diff(np.cumsum(totals, axis=1)[:, first])
            rows.append(np.stack([np.diff(first), features, gain // np.maximum(features, 1)]))
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(rows, axis=1)], ["n_words", "n_features", "weight"])

    return weigh.asNondeterministic()  # so that its three fields take one call


def _noise(seed: int) -> Column:
    """A thousand times a Gumbel variate drawn from the hash of seed and doc_id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("bigint")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Per document: doc_id, n_words, n_features, weight, score and rank. Of the documents
    with ``least_words`` or more, ``percent`` in a hundred are drawn and ranked from 1 by
    their scores, ties by doc_id; the others' rank is null.

    ``target`` has a column text. A null text has no words. Repeated rows take part one by
    one. Documents without an id have no score and are never drawn.
    """
    spark, folder = documents.sparkSession, new_run_folder(documents.sparkSession, "target_sampling")
    weigh = feature_weigher(spark, bucket_gains(bucket_counts(documents), bucket_counts(target)))
    weighed = documents.select(F.col("doc_id").cast("bigint"), weigh(F.col("text")).alias("found")).select("doc_id", "found.*")
    # written, as placing the rows in order reads them twice
    weighed.withColumn("score", F.col("weight") + _noise(seed)).write.parquet(folder)
    scored = spark.read.parquet(folder)
    takes_part = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    drawn = scored.where(takes_part).count() * percent // 100
    order = [F.desc(takes_part), F.desc("score"), F.asc("doc_id")]
    ranked = distributed_rank(scored, order, kind="bigint")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents so that they resemble the benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
