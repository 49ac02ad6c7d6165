"""Scoring documents by how much they read like a target corpus.

Two bigram models are counted, one on the target texts and one on the documents
themselves. They share smoothing, and the second one's counts are scaled to the first
one's size. A document's score is its cross-entropy difference: how much better the
target model predicts each of its words, on average.

Words and bigrams are counted exactly, under 64-bit hashes. Both tables grow with the
corpus, so they are never gathered in one place. Texts are worked on in parts of a few
megabytes. Each part sends its different words and bigrams to their buckets, one entry
each however frequent they are; a bucket sums them over all parts and answers each part,
which then scores its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount.llm.texts import SENDER_BYTES, mix, pack, parts, read_table, unpack, word_hashes

#: How many different words the smoothing allows for; not a limit to those counted.
CLASSES = 1 << 20
PRIOR = 5.0
BUCKETS_PER_PARTITION = 4
BUCKET_BYTES = 32 << 20  # of text, at most, for each bucket
_ANY = np.array([0x9E3779B97F4A7C15], np.uint64)  # stands for every token, to count them all


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the different words in order, the number of each token's word among
    them, and how many tokens each text has. Each text with words ends in a token 0."""
    hashes, first = word_hashes(texts)
    count = np.diff(first)
    filled = count > 0
    words = np.zeros(len(hashes) + int(filled.sum()), np.uint64)
    inside = np.ones(len(words), bool)
    inside[(first[1:] + np.cumsum(filled) - 1)[filled]] = False
    words[inside] = hashes
    names, places = np.unique(words, return_inverse=True)
    return names, places.astype(np.uint32), count + filled


class Bigrams:
    """The different bigrams of a part, in the order of their hashes."""

    def __init__(self, names: np.ndarray, places: np.ndarray):
        self.places = places.astype(np.uint64)
        before = np.append(np.zeros(1, np.uint64), self.places[:-1])[: len(places)]  # a text begins after an end
        self.bigrams = before << np.uint64(32) | self.places
        pairs, times = np.unique(self.bigrams, return_counts=True)
        self.pairs, self.before, self.word = pairs, (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(2**32 - 1)).astype(np.int64)
        hashes = mix(mix(names[self.before] + _ANY) + names[self.word])
        self.order = np.argsort(hashes, kind="stable")
        self.hashes, self.counts = hashes[self.order], times[self.order]

    def gains(self, tokens: np.ndarray, totals: np.ndarray, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Per text, the sum of the differences of losses. ``totals`` (of all tokens),
        ``words`` and ``counts`` (of the bigrams) have two rows, target and documents, in the
        order of the hashes. A text's own bigrams are no evidence."""
        pairs = np.empty(counts.shape)
        pairs[:, self.order] = counts
        totals = totals + CLASSES
        scale = totals[0] / totals[1]
        row = np.repeat(np.arange(len(tokens), dtype=np.uint64), tokens)
        found, own = np.unique(row << np.uint64(32) | np.searchsorted(self.pairs, self.bigrams).astype(np.uint64), return_counts=True)
        row, pair = (found >> np.uint64(32)).astype(np.int64), (found & np.uint64(2**32 - 1)).astype(np.int64)
        before, word = self.before[pair], self.word[pair]
        by_target = (pairs[0, pair] + PRIOR * (words[0, word] + 1) / totals[0]) / (words[0, before] + PRIOR)
        by_documents = ((pairs[1, pair] - own) * scale + PRIOR * (words[1, word] - own + 1) / totals[1]) / ((words[1, before] - own) * scale + PRIOR)
        return np.bincount(row, own * (np.log(by_target) - np.log(by_documents)), len(tokens))


def _steps(hashes: np.ndarray) -> np.ndarray:
    """Ordered hashes as differences, which have fewer digits; ``np.cumsum`` undoes it."""
    return np.diff(hashes, prepend=np.uint64(0))


def language_scores(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Per document: doc_id, n_tokens (words and one end) and score, the mean difference of
    losses in nats; above 0 the text reads more like ``target``, which has a column text.

    A document's own bigrams are no evidence for the documents' model. A null
    text or one without words has no tokens and the score 0; repeated rows repeat.
    """
    own = documents.select(F.lit(False).alias("is_target"), F.col("doc_id").cast("bigint"), "text")
    rows = own.union(target.select(F.lit(True), F.lit(None).cast("bigint"), "text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // (BUCKETS_PER_PARTITION * BUCKET_BYTES))
    buckets = BUCKETS_PER_PARTITION * tasks

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        # a batch may hold rows of both tables
        for batch, is_target in ((b.filter(pc.equal(b.column(0), t)), t) for b in batches for t in (False, True)):
            start = 0
            for texts in parts(batch.column(2), SENDER_BYTES):
                ids = batch.column(1).slice(start, len(texts))
                start, part = start + len(texts), part + 1
                names, places, tokens = numbered_words(texts)
                bigrams = Bigrams(names, places)
                any_word = int(np.searchsorted(names, _ANY)[0])
                words = np.insert(names, any_word, _ANY)
                counts = np.insert(np.bincount(places, minlength=len(names)), any_word, len(places))
                w, b = (np.searchsorted((h >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64)) for h in (words, bigrams.hashes))
                to = np.flatnonzero(np.diff(w) + np.diff(b)).tolist()
                own = [(slice(w[i], w[i + 1]), slice(b[i], b[i + 1])) for i in to]
                messages = [pack(_steps(words[i]), _steps(bigrams.hashes[j]), np.append(counts[i], bigrams.counts[j]).astype(np.int32)) for i, j in own]
                if not is_target:  # the texts travel along as numbers of words, to meet the answers
                    messages.append(pack(ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), tokens, places))
                    to.append(-1 - part % buckets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to, pa.int32()), pa.array([part] * len(to), pa.int64()), pa.array([is_target] * len(to)), pa.array(messages, pa.binary())],
                    ["bucket", "part", "is_target", "message"],
                )

    def meet(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() < 0:
            return table.select(["part", "bucket", "message"])
        messages = [unpack(x.as_py()) for x in table.column("message")]
        hashes = [np.append(np.cumsum(words, dtype=np.uint64), np.cumsum(bigrams, dtype=np.uint64)) for words, bigrams, _ in messages]
        size = [len(h) for h in hashes]
        is_target = table.column("is_target").to_pylist()
        different, which = np.unique(np.concatenate(hashes), return_inverse=True)
        times, targets = np.concatenate([n for *_, n in messages]), np.repeat(is_target, size)
        sums = [np.bincount(which, times * chosen, len(different)).astype(np.int64) for chosen in (targets, ~targets)]
        ends = np.cumsum(size)
        # the part's own words go back too: their order tells the numbers in its texts
        answers = [None if t else pack(words, *(s[which[end - n : end]] for s in sums)) for (words, *_), t, n, end in zip(messages, is_target, size, ends)]
        found = table.select(["part", "bucket"]).append_column("message", pa.array(answers, pa.binary()))
        return found.filter(pa.array([not t for t in is_target]))

    def score(table: pa.Table) -> pa.Table:
        messages = [unpack(x.as_py()) for x in table.sort_by("bucket").column("message")]
        (ids, no_id, tokens, places), *answers = messages  # its bucket is below 0
        names = np.concatenate([np.cumsum(words, dtype=np.uint64) for words, *_ in answers])
        words = np.concatenate([np.stack(sums)[:, : len(steps)] for steps, *sums in answers], axis=1)
        bigrams = np.concatenate([np.stack(sums)[:, len(steps) :] for steps, *sums in answers], axis=1)
        any_word = int(np.searchsorted(names, _ANY)[0])
        total = Bigrams(np.delete(names, any_word), places).gains(tokens, words[:, any_word], np.delete(words, any_word, axis=1), bigrams)
        return pa.table({"doc_id": pa.array(ids, pa.int64(), mask=no_id), "n_tokens": pa.array(tokens, pa.int64()), "score": pa.array(total / np.maximum(tokens, 1))})

    sent = rows.mapInArrow(send, "bucket int, part bigint, is_target boolean, message binary")
    answers = sent.repartition(tasks, "bucket").groupBy("bucket").applyInArrow(meet, "part bigint, bucket int, message binary")
    return answers.repartition(tasks, "part").groupBy("part").applyInArrow(score, "doc_id bigint, n_tokens bigint, score double")


def conversation_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like the texts of the conversations."""
    return language_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "conversations").select("text"))
