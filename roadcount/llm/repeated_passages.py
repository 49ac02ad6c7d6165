"""Removing passages that already occur in an earlier document.

A passage is a window of 13 consecutive words. To find equal windows across a corpus
without sending each one, consecutive windows travel together: of the word triples in
a window the one with the least hash is its minimiser, and neighbouring windows mostly
share it. Such a run is cut out as one string (a super-k-mer) and sent to the bucket of
its minimiser, where all windows with that minimiser meet; sorting them there shows which
occur in several documents. Before sending, equal strings of a batch are reduced to that
of the earliest document, as the windows of the others are then known to be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from roadcount.llm.texts import (
    NOT_SPACE,
    PART_BYTES,
    SENDER_BYTES,
    hash_spans,
    hash_windows,
    mix,
    pack,
    parts,
    read_table,
    runs,
    same_spans,
    spaced_words,
    unpack,
    utf8,
)

WINDOW_WORDS = 13
MINIMISER_WORDS = 3
BUCKETS_PER_PARTITION = 4
BALANCE_SHARE = 0.01
#: Tells texts of one doc_id apart; short, as it travels with every string.
_MARK = "pmod(hash(text), 65536) AS mark"
REPEATED = "doc_id bigint, mark int, start int, end int"


def super_kmers(words: np.ndarray, first: np.ndarray, hot: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a minimiser: first word, last word, minimiser. ``words``
    are hashes, row i has those from first[i] on. Windows with a minimiser in ``hot``
    (sorted) stay single and take their own hash instead, so they spread."""
    count = max(0, len(words) - width + 1)
    row_end = np.repeat(first[1:], np.diff(first))[:count]
    valid = np.arange(count) + width <= row_end
    triples = hash_windows(words, MINIMISER_WORDS)
    least = triples[:count].copy()
    for i in range(1, width - MINIMISER_WORDS + 1):
        np.minimum(least, triples[i : i + count], out=least)
    single = np.zeros(count, bool)
    if len(hot):
        single = hot[np.minimum(np.searchsorted(hot, least), len(hot) - 1)] == least
        least[single] = hash_windows(words, width)[single]
    begins = valid.copy()
    begins[1:] &= ~valid[:-1] | (least[1:] != least[:-1]) | single[1:] | (row_end[1:] != row_end[:-1])
    starts = np.flatnonzero(begins)
    stops = np.append(starts[1:], count)
    last_valid = np.cumsum(valid)
    windows = (last_valid[stops - 1] - last_valid[starts] + 1) if len(starts) else starts
    return starts, starts + windows + width - 2, least[starts]


def _word_hashes(text: np.ndarray, spaces: np.ndarray) -> np.ndarray:
    return hash_spans(text, spaces[:-1] + 1, spaces[1:])


def _messages(batch: pa.RecordBatch, hot: np.ndarray, buckets: int, width: int) -> Iterator[tuple[int, bytes, bytes | None]]:
    """What a part of the documents sends: (bucket, strings with their places, spans that
    are known to be repeated already)."""
    ids, marks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    text, spaces, first = spaced_words(*utf8(batch.column(2)), NOT_SPACE)
    begins, lasts, keys = super_kmers(_word_hashes(text, spaces), first, hot, width)
    if not len(begins):
        return
    row = np.searchsorted(first, begins, side="right") - 1
    starts, ends = spaces[begins] + 1, spaces[lasts + 1]
    hashes = hash_spans(text, starts, ends)
    order = np.lexsort([ids[row], hashes])
    leads = np.append(True, hashes[order][1:] != hashes[order][:-1])
    leader = np.empty_like(order)
    leader[order] = order[np.flatnonzero(leads)[np.cumsum(leads) - 1]]
    later = np.flatnonzero((ids[row] > ids[row[leader]]) & (ends - starts == (ends - starts)[leader]))
    later = later[same_spans(text, starts[later], text, starts[leader[later]], (ends - starts)[later])]
    edges = np.zeros(len(spaces), np.int64)
    np.add.at(edges, begins[later], 1)
    np.add.at(edges, lasts[later] + 1, -1)
    from_word, to_word, first_run = runs(np.cumsum(edges)[:-1] > 0, first)
    owner = np.repeat(np.arange(len(ids)), np.diff(first_run))
    known = (ids[owner], marks[owner], (from_word - first[owner]).astype(np.int32), (to_word - first[owner]).astype(np.int32))

    sent = np.ones(len(begins), bool)
    sent[later] = False
    sent = np.flatnonzero(sent)
    bucket = (mix(keys[sent]) % np.uint64(buckets)).astype(np.int64)
    by_bucket = np.argsort(bucket, kind="stable")
    sent, bucket = sent[by_bucket], bucket[by_bucket]
    cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(sent))
    bearer = int(ids[0]) % (len(cuts) - 1)  # any of the messages takes the known spans along
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        own = sent[a:b]
        strings = b" ".join([text[s:e].tobytes() for s, e in zip(starts[own], ends[own])])
        place = (begins[own] - first[row[own]]).astype(np.int32)
        yield int(bucket[a]), pack(np.diff(ids[row[own]], prepend=0), marks[row[own]].astype(np.uint16), place, (lasts - begins + 1)[own].astype(np.int32), np.frombuffer(strings, np.uint8)), (
            pack(*known) if i == bearer and len(owner) else None
        )


def _repeated_windows(messages: list[tuple[np.ndarray, ...]], width: int) -> tuple[np.ndarray, ...]:
    """Of one bucket, the spans of words whose windows also start in an earlier document."""
    hashes, owners, ats, lengths, places = [], [], [], [], []
    texts, held, strings = [], 0, 0
    for steps, _, _, sizes, text in messages:
        text = np.concatenate([np.array([32], np.uint8), text, np.array([32], np.uint8)])
        spaces = np.flatnonzero(text == 32)
        first = np.append(0, np.cumsum(sizes))
        windows = sizes - width + 1
        word = np.repeat(first[:-1], windows) + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        hashes.append(hash_windows(_word_hashes(text, spaces), width)[word])
        owners.append(np.repeat(np.arange(len(steps)) + strings, windows))
        places.append((word - np.repeat(first[:-1], windows)).astype(np.int32))
        ats.append(spaces[word] + held)
        lengths.append((spaces[word + width] - spaces[word]).astype(np.int32))
        texts.append(text)
        held, strings = held + len(text), strings + len(steps)
    ids = np.concatenate([np.cumsum(m[0]) for m in messages])
    marks, begins = (np.concatenate([m[i] for m in messages]).astype(np.int32) for i in (1, 2))
    hashes, owners, ats, lengths, places, text = (np.concatenate(x) for x in (hashes, owners, ats, lengths, places, texts))
    order = np.lexsort([ids[owners], hashes])
    leads = np.append(True, hashes[order][1:] != hashes[order][:-1])
    leader = order[np.flatnonzero(leads)[np.cumsum(leads) - 1]]
    later = (ids[owners[order]] > ids[owners[leader]]) & (lengths[order] == lengths[leader])
    order, leader = order[later], leader[later]
    same = np.concatenate([np.zeros(0, bool), *(same_spans(text, ats[order[i : i + 50_000]], text, ats[leader[i : i + 50_000]], lengths[order[i : i + 50_000]]) for i in range(0, len(order), 50_000))])
    found = np.sort(order[same])
    # neighbouring windows of one string make one span
    joined = np.zeros(len(found), bool)
    joined[1:] = (owners[found][1:] == owners[found][:-1]) & (places[found][1:] == places[found][:-1] + 1)
    starts = np.flatnonzero(~joined)
    ends = np.append(starts[1:], len(found)) - 1 if len(starts) else starts
    owner = owners[found[starts]]
    return ids[owner], marks[owner], begins[owner] + places[found[starts]], begins[owner] + places[found[ends]] + width


def find_repeated(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Spans of words covered by windows that also start in a document of smaller doc_id:
    doc_id, mark (a hash of the text), start, end (exclusive); spans may overlap.

    Documents without an id take no part. Rows that share an id are one document for the
    comparison, so they do not remove each other's passages.
    """
    spark = documents.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint"), F.expr(_MARK), F.concat(F.coalesce("text", F.lit("")), F.lit(" ")).alias("text")
    )

    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in parts(batch.column(2)):
                text, spaces, first = spaced_words(*utf8(texts), NOT_SPACE)
                keys, counts = np.unique(super_kmers(_word_hashes(text, spaces), first, np.zeros(0, np.uint64), width)[2], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    # Only to spread the work: minimisers that would fill half a bucket or more alone.
    # There are two per bucket at most, whatever the size of the corpus.
    counted = rows.sample(BALANCE_SHARE, seed=1).mapInArrow(minimisers, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).where("n > 3")
    frequent = counted.orderBy(F.desc("n"), "key").limit(2 * buckets).collect()
    total = sum(r["n"] for r in frequent)
    hot = np.sort(np.array([r["key"] for r in frequent if r["n"] * 2 * buckets > total], np.int64).view(np.uint64))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in parts(batch.column(2), SENDER_BYTES):
                messages = list(_messages(batch.slice(start, len(texts)), hot, buckets, width))
                start += len(texts)
                if messages:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*messages), (pa.int32(), pa.binary(), pa.binary()))], ["bucket", "strings", "known"])

    def meet(messages: pa.Table) -> pa.Table:
        found = [unpack(x) for x in messages.column("known").drop_null().to_pylist()]
        found.append(_repeated_windows([unpack(x) for x in messages.column("strings").to_pylist()], width))
        return pa.table({name: pa.array(np.concatenate(x), t) for name, x, t in zip(("doc_id", "mark", "start", "end"), zip(*found), (pa.int64(), *[pa.int32()] * 3))})

    return rows.mapInArrow(send, "bucket int, strings binary, known binary").groupBy("bucket").applyInArrow(meet, REPEATED)


_LEFT = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())])


@F.arrow_udf(BinaryType())
def _compressed(texts: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=3)
    return pa.array([compressor.compress(x.as_buffer()) for x in texts.cast(pa.binary())], pa.binary())


def _restored(texts: pa.Array) -> Iterator[pa.Array]:
    """Compressed texts as they were, in slices of about PART_BYTES, one row at least."""
    decompressor, held, size = zstandard.ZstdDecompressor(), [], 0
    for text in texts:
        held.append(decompressor.decompress(text.as_buffer()))
        size += len(held[-1])
        if size >= PART_BYTES:
            yield pa.array(held, pa.binary())
            held, size = [], 0
    if held:
        yield pa.array(held, pa.binary())


@F.arrow_udf(_LEFT)
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    found, start = [], 0
    for column in _restored(texts):
        text, spaces, first = spaced_words(*utf8(column), NOT_SPACE)
        own = spans.slice(start, len(column))
        start += len(column)
        sizes = np.diff(own.offsets.to_numpy()) if not own.null_count else np.array([len(x) if x else 0 for x in own.to_pylist()])
        base = np.repeat(first[:-1], sizes)
        flat = own.flatten()
        edges = np.zeros(len(spaces), np.int64)
        np.add.at(edges, flat.field("start").to_numpy() + base, 1)
        np.add.at(edges, flat.field("end").to_numpy() + base, -1)
        gone = np.cumsum(edges)[:-1] > 0
        removed = np.diff(np.append(0, np.cumsum(gone))[first])
        sizes = np.diff(spaces)  # of each word with the space after it
        kept = np.repeat(~gone, sizes)
        stay = np.flatnonzero(~gone)
        in_row = np.searchsorted(stay, first)
        last = stay[in_row[1:][np.diff(in_row) > 0] - 1]
        kept[spaces[last + 1] - 1] = False  # no space after the last word
        ends = np.append(0, np.cumsum(kept))[spaces[first]]
        data = text[1:][kept]
        out = pa.Array.from_buffers(pa.string(), len(column), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])
        found.append(pa.StructArray.from_arrays([pa.array(np.diff(first).astype(np.int64)), pa.array(removed.astype(np.int64)), out], ["n_words", "n_removed", "kept"]))
    return pa.concat_arrays(found)


def remove_repeated(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept, the words that no repeated
    passage covers, joined by single spaces.

    The earliest document keeps a passage. Passages are judged on the texts as given. A
    null text has no words; texts under 13 words stay whole; repeated rows repeat.
    """
    spans = find_repeated(documents, width).groupBy("doc_id", "mark").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    # compressed, as every text travels to meet its spans
    texts = documents.select("doc_id", F.expr(_MARK), _compressed(F.concat(F.coalesce("text", F.lit("")), F.lit(" "))).alias("text"))
    joined = texts.join(spans, ["doc_id", "mark"], "left")
    none = F.array().cast("array<struct<start: int, end: int>>")
    return joined.select("doc_id", _without.asNondeterministic()(F.col("text"), F.coalesce("spans", none)).alias("r")).select("doc_id", "r.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept_sha256, the hash of what is left."""
    left = remove_repeated(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
