"""Grouping documents that are copies of each other, word for word or nearly.

Similarity is the probability Jaccard index of the documents' runs of five words, each
weighted by how often it occurs. Signatures estimate it (ProbMinHash): every run of words
has arrivals in random time, faster with more weight, each going to a random register;
a register keeps the run that arrives first, and a run stops once it arrives later than
every register's best. Equal stretches of registers (bands) bring candidates together, a
comparison of whole signatures thins them out, and the exact index decides. Links
between documents then form classes.

Every two documents of a band are compared unless they are of one class already. Most
large classes are found cheaply: equal texts are reduced to one beforehand, and each
document first meets the first and the previous one of its bands. Only bands that then
still hold several classes are compared in full, some bands at a time. There the
documents travel with their shingles and meet in blocks; a meeting verifies its pairs
itself and tells no more than which classes it joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from roadcount.llm.texts import hash_windows, mix, parts, read_table, utf8, word_hashes
from roadcount.session import new_run_folder, stored

SHINGLE_WORDS = 5
SIMILAR = 0.8
BANDS, BAND_REGISTERS = 20, 4
REGISTERS = BANDS * BAND_REGISTERS
#: Signatures that agree in fewer registers belong to a pair of 0.8 once in 30,000 times.
AGREEING = 49
#: Full comparisons take these bands in turn: few bring most classes together.
BAND_GROUPS = ((0, 3), (3, 9), (9, BANDS))
BLOCK, BLOCK_SHINGLES = 1_024, 1 << 20
PAIRS_AT_ONCE = 1_000_000
MATRIX_CELLS = 1 << 21
STRIP = 128


def fingerprints(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """128 bits for each text that tell its sequence of words from any other."""
    place = np.arange(len(words), dtype=np.uint64) - np.repeat(first[:-1], np.diff(first)).astype(np.uint64)
    sums = [np.append(np.zeros(1, np.uint64), np.cumsum(mix(words ^ mix(place + np.uint64(seed << 40))))) for seed in (1, 2)]
    return np.stack([s[first[1:]] - s[first[:-1]] for s in sums], axis=1)


def weighted_shingles(words: np.ndarray, first: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different runs of ``width`` words of each text in order, how often
    each occurs, and where each text starts. Shorter texts are one run as a whole."""
    count = np.diff(first)
    row = np.repeat(np.arange(len(count)), np.maximum(count - width + 1, 0))
    long = hash_windows(words, width)[np.arange(max(0, len(words) - width + 1)) + width <= np.repeat(first[1:], count)[: max(0, len(words) - width + 1)]]
    short = np.flatnonzero((count > 0) & (count < width))
    whole = [hash_windows(words[first[i] : first[i + 1]], int(count[i])) for i in short]
    row, hashes = np.append(row, short), np.concatenate([long, *whole])
    order = np.lexsort([hashes, row])
    row, hashes = row[order], hashes[order]
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1]))[: len(row)])
    return hashes[new], np.diff(np.append(new, len(row))), np.searchsorted(row[new], np.arange(len(count) + 1))


def signatures(hashes: np.ndarray, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of registers for each set of weighted hashes; zeros for an empty set."""
    rows = len(offsets) - 1
    row = np.repeat(np.arange(rows), np.diff(offsets))
    best, kept = np.full(rows * REGISTERS, np.inf), np.zeros(rows * REGISTERS, np.uint64)
    time, state, rate = np.zeros(len(row)), hashes, weights.astype(np.float64)
    while len(row):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / rate
        register = row * REGISTERS + (mix(state) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(best, register, time)
        first = best[register] == time
        kept[register[first]] = hashes[first]
        going = time < best.reshape(rows, REGISTERS).max(axis=1)[row]
        row, time, state, rate, hashes = row[going], time[going], state[going], rate[going], hashes[going]
    return kept.reshape(rows, REGISTERS)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The index of two weighted sets, given as sorted hashes and weights: the chance that
    random arrivals at these rates begin with the same element."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(in_a):
        return 0.0
    x, y = a[1][in_a].astype(np.float64), b[1][in_b].astype(np.float64)
    # for element d the sum over e of max(x_e / x_d, y_e / y_d), by the order of x / y
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    from_x = a[1].sum() - x.sum() + np.append(0, np.cumsum(x[::-1]))[::-1][:-1]
    from_y = b[1].sum() - y.sum() + np.append(0, np.cumsum(y))[:-1]
    return float((1 / (from_x / x + from_y / y)).sum())


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for texts in parts(batch.column(1)):
            rows = len(texts)
            words, first = word_hashes(texts)
            shingles = weighted_shingles(words, first)
            registers = signatures(*shingles)
            bands = mix(registers).reshape(rows, BANDS, BAND_REGISTERS)
            keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((rows, 1), np.uint64)
            for i in range(BAND_REGISTERS):
                keys = mix(keys + bands[:, :, i])
            empty = np.diff(first) == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(start, rows),
                    pa.array([None if e else x.tobytes() for e, x in zip(empty, fingerprints(words, first))], pa.binary()),
                    pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                    pa.array([x.tobytes() for x in (mix(registers) >> np.uint64(56)).astype(np.uint8)], pa.binary()),
                    pa.array(np.diff(shingles[2])),
                ],
                ["doc_id", "content", "bands", "sketch", "size"],
            )
            start += rows


def _agreement(sketch: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many registers the sketches of rows ``a`` and ``b`` agree."""
    step = 50_000
    return np.concatenate([np.zeros(0, np.int64), *(np.count_nonzero(sketch[a[i : i + step]] == sketch[b[i : i + step]], axis=1) for i in range(0, len(a), step))])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of the first and of the previous document of a band with each other one, if
    their sketches agree enough. Rows come sorted by band and id."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, ids = (batch.column(i).to_numpy() for i in (0, 1))
        sketch = np.frombuffer(utf8(batch.column(2))[0], np.uint8).reshape(-1, REGISTERS)
        if last is not None:  # the first and the last row so far of the band that may go on
            key, ids, sketch = (np.concatenate(x) for x in zip(last, (key, ids, sketch)))
        begins = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        first = np.repeat(begins, np.diff(np.append(begins, len(key))))
        here = np.arange(len(key))
        a = np.concatenate([first[first < here], here[:-1][first[1:] < here[:-1]]])
        b = np.concatenate([here[first < here], here[1:][first[1:] < here[:-1]]])
        close = (_agreement(sketch, a, b) >= AGREEING) & (ids[a] != ids[b])
        pairs = np.unique(np.stack([ids[a[close]], ids[b[close]]], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
        keep = np.unique([first[-1], len(key) - 1])
        last = key[keep], ids[keep], sketch[keep]


def _whole_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables that cut no meeting (the first three columns) in two. Rows come
    sorted by them."""
    rest: list[pa.RecordBatch] = []  # of the meeting that may go on
    for batch in batches:
        if not batch.num_rows:
            continue
        key = [batch.column(i).to_numpy() for i in range(3)]
        cut = batch.num_rows - int(np.logical_and.reduce([k == k[-1] for k in key]).sum())
        if rest and (cut or any(rest[-1].column(i)[-1].as_py() != key[i][0] for i in range(3))):
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)]).combine_chunks()
            rest = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest).combine_chunks()


def _meeting_places(table: pa.Table) -> np.ndarray:
    """Where each meeting begins, with the number of rows at the end."""
    band, low, high = (table.column(i).to_numpy() for i in range(3))
    return np.flatnonzero(np.concatenate([[True], (band[1:] != band[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]), [True]]))


def _resembling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each meeting whose sketch agrees enough with one of another class."""
    for table in _whole_meetings(batches):
        places = _meeting_places(table)
        ids, classes = (table.column(i).to_numpy() for i in (3, 4))
        sketch = np.frombuffer(utf8(table.column(5).combine_chunks())[0], np.uint8).reshape(-1, REGISTERS)
        close = np.zeros(len(ids), bool)
        after = np.repeat(places[1:], np.diff(places)) - np.arange(len(ids)) - 1  # rows of the meeting that follow
        total, start = np.append(0, np.cumsum(after)), 0
        while start < len(ids):
            end = max(start + 1, int(np.searchsorted(total, total[start] + PAIRS_AT_ONCE, side="right")) - 1)
            a = np.repeat(np.arange(start, end), after[start:end])
            b = a + 1 + np.arange(len(a)) - (total[a] - total[start])
            new = classes[a] != classes[b]
            a, b = a[new], b[new]
            agree = _agreement(sketch, a, b) >= AGREEING
            close[a[agree]] = close[b[agree]] = True
            start = end
        yield pa.RecordBatch.from_arrays([table.column(0).combine_chunks().filter(pa.array(close)), pa.array(ids[close])], ["band", "doc_id"])


def _common(keys: np.ndarray, rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """For each two of ``count`` rows the sum of the first one's values at keys of both."""
    _, column, times = np.unique(keys, return_inverse=True, return_counts=True)
    shared = times > 1
    column, rows, values = (np.cumsum(shared) - 1)[column[shared[column]]], rows[shared[column]], values[shared[column]]
    order = np.argsort(column, kind="stable")
    column, rows, values = column[order], rows[order], values[order]
    found, width = np.zeros((count, count), np.float32), max(1, MATRIX_CELLS // count)
    for low in range(0, int(shared.sum()), width):
        own = slice(*np.searchsorted(column, [low, low + width]))
        size = min(width, int(shared.sum()) - low)
        has, much = np.zeros((2, count, size), np.float32)
        has[rows[own], column[own] - low] = 1
        much[rows[own], column[own] - low] = values[own]
        found += much @ has.T
    return found


def joined_classes(sets: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of ``classes`` that exact similarities of ``least`` or more join, one fewer
    than the classes that come together.

    With the greater and the smaller weights of two sets summed up over their common
    elements, and the greater ones over all, the ratios bound the index from above and below.
    They are equal if the weights are, so few pairs need the index itself.
    """
    count = len(sets)
    hashes, weights = (np.concatenate([s[i] for s in sets]) for i in (0, 1))
    rows = np.repeat(np.arange(count), [len(s[0]) for s in sets])
    total = np.bincount(rows, weights, count)
    if (weights == 1).all():
        smaller = both = _common(hashes, rows, weights, count)
    else:
        place = np.arange(int(weights.sum())) - np.repeat(np.cumsum(weights) - weights, weights)
        each = mix(np.repeat(hashes, weights) + mix(place) * (place > 0))
        smaller = _common(each, np.repeat(rows, weights), np.ones(len(each)), count)
        both = _common(hashes, rows, weights, count)
    names, label = np.unique(classes, return_inverse=True)
    group = np.arange(len(names))  # by class, the least class it is joined with
    similar, possible = np.zeros((2, count, count), bool)
    strips = [slice(i, i + STRIP) for i in range(0, count, STRIP)]  # all pairs at once would take much memory
    for own in strips:
        less = smaller[own].astype(np.float64)
        greater = total[own, None] + total - less
        similar[own] = less >= least * greater
        possible[own] = both[own].astype(np.float64) + both[:, own].T - less >= least * greater
    while True:
        near = np.concatenate([np.zeros(0, np.int64), *(np.where(similar[own], group[label], len(names)).min(axis=1, initial=len(names)) for own in strips)])
        best = group.copy()
        np.minimum.at(best, group[label], near)
        best = np.minimum(group, best[group])
        if (best == group).all():
            break
        group = best[best]
    open_pairs = np.argwhere(np.triu(~similar & possible & (group[label][:, None] != group[label]), 1))
    less = smaller[tuple(open_pairs.T)].astype(np.float64)
    greater = total[open_pairs].sum(axis=1) - less
    for a, b in open_pairs[np.argsort(-less / greater, kind="stable")]:
        low, high = sorted((group[label[a]], group[label[b]]))
        if low != high and probability_jaccard(sets[a], sets[b]) >= least:
            group[group == high] = low
    return [(int(names[i]), int(names[g])) for i, g in enumerate(group) if i != g]


_SETS = StructType([StructField("hashes", BinaryType()), StructField("weights", BinaryType())])


@F.arrow_udf(_SETS)
def _weighted_sets(texts: pa.Array) -> pa.Array:
    rows = []
    for column in parts(texts):
        hashes, weights, offsets = weighted_shingles(*word_hashes(column))
        weights = weights.astype(np.int32)
        rows += [{"hashes": hashes[a:b].tobytes(), "weights": weights[a:b].tobytes()} for a, b in zip(offsets, offsets[1:])]
    return pa.array(rows, pa.struct([("hashes", pa.binary()), ("weights", pa.binary())]))


@F.arrow_udf(DoubleType())
def _similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    read = lambda x: (np.frombuffer(x["hashes"], np.uint64), np.frombuffer(x["weights"], np.int32))
    return pa.array([probability_jaccard(read(x.as_py()), read(y.as_py())) for x, y in zip(a, b)], pa.float64())


def _in_few_files(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` of two or three numbers each, written to ``path`` by a few tasks for each core
    and read back. A local file system may start a process for each file, which takes as much
    memory as the executor for a moment."""
    return stored(rows.coalesce(4 * rows.sparkSession.sparkContext.defaultParallelism), path)


def _first_candidates(sketches: DataFrame, folder: str) -> DataFrame:
    """Pairs a < b of doc_id that are neighbours in a band and agree in most of their
    signatures: few, but enough to connect most documents of large classes."""
    bands = sketches.select(F.explode("bands").alias("band"), "doc_id", "sketch")
    # by range, so that a band shared by very many documents takes several tasks
    in_order = bands.repartitionByRange("band", "doc_id").sortWithinPartitions("band", "doc_id")
    return _in_few_files(in_order.mapInArrow(_neighbours, "a bigint, b bigint").distinct(), f"{folder}/pairs")


def _meetings(members: DataFrame, payload: DataFrame) -> DataFrame:
    """Rows of ``members`` (band, doc_id, class_id, size) whose band holds several classes,
    once for each meeting they take part in, with the ``payload`` of their doc_id: band,
    low, high, doc_id, class_id and the payload's columns.

    A band's documents are cut into blocks, and two blocks meet in a place of their own. Those
    of the commonest class have blocks apart, which need not meet each other.
    """
    by_class = members.groupBy("band", "class_id").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    bands = by_class.groupBy("band").agg(F.count("*").alias("classes"), F.max(F.struct("n", "size", "class_id")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size")).where("classes > 1")
    blocks = lambda n, size: F.ceil(F.greatest(n / BLOCK, size / BLOCK_SHINGLES, F.lit(1))).cast("int")
    bands = bands.select(
        "band",
        F.col("main.class_id").alias("main"),
        blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("others"),
        blocks(F.col("main.n"), F.col("main.size")).alias("mains"),
    )
    placed = members.join(bands.hint("merge"), "band").withColumn("block", F.expr("if(class_id = main, others + pmod(xxhash64(doc_id), mains), pmod(xxhash64(doc_id), others))").cast("int"))
    met = placed.withColumn("other", F.explode(F.expr("filter(sequence(0, if(block < others, others + mains, others) - 1), x -> x != block)")))
    rows = met.select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "class_id").join(payload.hint("merge"), "doc_id")
    meeting = ["band", "low", "high"]
    return rows.select(*meeting, "doc_id", "class_id", *(c for c in payload.columns if c != "doc_id")).repartition(*meeting).sortWithinPartitions(*meeting)


def _with_classes(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """``rows`` with their class_id, that of their own doc_id if they have no other."""
    return rows.join(classes.toDF("doc_id", "class_id").hint("merge"), "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _join_all(sketches: DataFrame, documents: DataFrame, classes: DataFrame, least: float, folder: str) -> DataFrame:
    """``classes`` (id, class_id), joined by every pair of documents that share a band."""
    spark = sketches.sparkSession
    members = stored(_with_classes(sketches.drop("sketch"), classes), f"{folder}/members").select(F.posexplode("bands").alias("number", "band"), "doc_id", "class_id", "size")
    close = _meetings(members.drop("number"), sketches.select("doc_id", "sketch")).mapInArrow(_resembling, "band bigint, doc_id bigint").distinct()
    members.drop("class_id").join(close.hint("merge"), ["band", "doc_id"]).write.parquet(f"{folder}/close")
    close = spark.read.parquet(f"{folder}/close")
    _shingles(documents, close).write.parquet(f"{folder}/close_shingles")
    sets = spark.read.parquet(f"{folder}/close_shingles").select("doc_id", "shingles.*")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_meetings(batches):
            places, links = _meeting_places(table), []
            for a, b in zip(places, places[1:]):
                own = table.slice(a, b - a)
                read = [(np.frombuffer(h, np.uint64), np.frombuffer(w, np.int32)) for h, w in zip(own.column(5).to_pylist(), own.column(6).to_pylist())]
                links += joined_classes(read, own.column(4).to_numpy(), least)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    for low, high in BAND_GROUPS:
        own = _with_classes(close.where(F.col("number").between(low, high - 1)).drop("number"), classes)
        links = _in_few_files(_meetings(own, sets).mapInArrow(join, "a bigint, b bigint").distinct(), f"{folder}/links_{low}")
        if not links.isEmpty():
            classes = connected_classes(links.union(classes.select("id", "class_id")))
    return classes


def _shingles(documents: DataFrame, named: DataFrame) -> DataFrame:
    """doc_id and weighted shingles of the documents whose doc_id ``named`` holds."""
    # merge joins throughout: the pairs grow with the corpus, so none of these sides is small
    found = documents.select("doc_id", "text").join(named.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
    return found.select("doc_id", _weighted_sets.asNondeterministic()(F.col("text")).alias("shingles"))


def _similar(pairs: DataFrame, documents: DataFrame, least: float, folder: str) -> DataFrame:
    """Those ``pairs`` whose exact similarity is ``least`` or more, with it."""
    _shingles(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))).write.parquet(f"{folder}/shingles")
    sets = documents.sparkSession.read.parquet(f"{folder}/shingles")
    a, b = (sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set")) for name in "ab")
    scored = pairs.join(b.hint("merge"), "b").join(a.hint("merge"), "a").select("a", "b", _similarity.asNondeterministic()(F.col("a_set"), F.col("b_set")).alias("similarity"))
    return scored.where(F.col("similarity") >= least)


def connected_classes(links: DataFrame) -> DataFrame:
    """Per linked id: ``id`` and ``class_id``, the smallest id that links lead to.

    ``links`` has a and b, in any order. Each round hangs all neighbours of an id under the
    smallest of them, first the larger ones and then the smaller; the depth shrinks
    with each, and the result is reached when a round changes nothing.
    """
    folder = new_run_folder(links.sparkSession, "connected_classes")
    edges = _in_few_files(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), f"{folder}/0")
    state, number = None, 0
    while True:
        number += 1
        both = edges.select(F.inline(F.expr("array(struct(a, b), struct(b AS a, a AS b))")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges = _in_few_files(small.union(least.select("a", F.col("m").alias("b"))).distinct(), f"{folder}/{number}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("class_id")).union(edges.select("b", "b").distinct())
        state = now


def near_duplicate_classes(documents: DataFrame, least: float = SIMILAR) -> DataFrame:
    """Per document: doc_id and class_id, the smallest doc_id of all that are equal or
    linked by similarities of ``least`` or more; a document without copies has its own.

    Words are compared without case and signs. Texts without words are no copies of each
    other. Rows that repeat a doc_id are kept and share its class; a null id stays null.
    """
    spark, folder = documents.sparkSession, new_run_folder(documents.sparkSession, "near_duplicates")
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    documents.mapInArrow(_sketches, "doc_id bigint, content binary, bands array<bigint>, sketch binary, size bigint").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    firsts = sketches.where("content is not null and doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("first_id"))
    # written, so that the joins below can split the many copies of one text over tasks
    firsts = _in_few_files(firsts, f"{folder}/firsts").hint("merge")
    different = sketches.join(firsts, "content").where("doc_id = first_id").dropDuplicates(["content"])
    different = stored(different.select("doc_id", "bands", "sketch", "size"), f"{folder}/different")
    classes = connected_classes(_similar(_first_candidates(different, folder), documents, least, folder))
    classes = _join_all(different, documents, classes, least, folder)
    classes = classes.withColumnRenamed("id", "first_id")
    members = sketches.select("doc_id", "content").join(firsts, "content", "left").withColumn("first_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id")))
    return members.join(classes, "first_id", "left").select("doc_id", F.coalesce("class_id", "first_id").alias("class_id"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
