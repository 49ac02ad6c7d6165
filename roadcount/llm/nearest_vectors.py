"""Exact nearest vectors by inner product, as a join over Voronoi cells.

A few vectors serve as pivots and every vector belongs to the cell of its nearest one.
A small summary per cell (how many vectors, how far the farthest lies) bounds the inner
product of a query with anything in the cell: at most q·p + |q| r. A query's products
with the pivots bound its k-th best from below, so cells that cannot reach that are left
out. Queries are grouped by cell too. Groups and cells are cut into blocks of bounded
size, each block of queries meets only the blocks it needs, and the best per query are
merged. How much this saves depends on the vectors: the fewer clusters, the less.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcount.llm.texts import read_table

PIVOTS = 64
QUERY_BLOCK = 8_192
VECTOR_BLOCK = 65_536
SCORES_AT_ONCE = 4_000_000


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; beyond 64 bits the nearest 64-bit number."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -(2**63) + 1, 2**63 - 1).astype(np.int64)


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best of ``vectors`` for each query, without the query itself: places in
    ``queries``, vector ids, scores. Of equal scores the smaller id is better."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    found = []
    step = max(1, SCORES_AT_ONCE // max(1, len(ids)))
    for start in range(0, len(query_ids), step):
        own = query_ids[start : start + step]
        scores = products(queries[start : start + step], vectors)
        other = own[:, None] != ids[None, :]
        scores[~other] = np.iinfo(np.int64).min
        least = np.partition(scores, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(own), np.iinfo(np.int64).min)
        row, col = np.nonzero((scores >= least[:, None]) & other)
        value = scores[row, col]
        by_score = np.lexsort([col, -value, row])
        row, col, value = row[by_score], col[by_score], value[by_score]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        found.append((start + row[rank < k], ids[col[rank < k]], value[rank < k]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _of_cell(values: list[int], cell: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), cell + 1)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each row where ``is_query``
    holds: query_id, rank (from 1), vec_id, score. Ties go to the smaller vec_id; fewer
    rows come where there are fewer vectors.

    ``vectors`` has vec_id and x, an array of whole numbers as doubles. Rows without an
    id take no part, nor do those whose length is not the commonest. Repeated rows are
    vectors of their own, but never match the id of their query. Equal query rows are
    answered once, different ones of one id each on their own.
    """
    vectors = vectors.where("vec_id is not null and size(x) > 0").select(F.col("vec_id").cast("bigint"), "x", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    lengths = vectors.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    vectors = vectors.where(F.size("x") == (lengths["n"] if lengths else 0))
    chosen = vectors.select("vec_id", "x").orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    spark = vectors.sparkSession
    known = spark.sparkContext.broadcast((np.array([r["vec_id"] for r in chosen]), np.array([r["x"] for r in chosen], np.float64)))

    def distances(x: np.ndarray) -> np.ndarray:
        p = known.value[1]
        return np.sqrt(np.maximum(0, (x * x).sum(axis=1)[:, None] + (p * p).sum(axis=1) - 2 * x @ p.T))

    @F.arrow_udf("struct<cell: int, distance: double>")
    def place(x: pa.Array) -> pa.Array:
        far = distances(matrix(x)) if len(x) else np.zeros((0, 1))
        return pa.StructArray.from_arrays([pa.array(far.argmin(axis=1).astype(np.int32)), pa.array(far.min(axis=1))], ["cell", "distance"])

    placed = vectors.withColumn("place", place.asNondeterministic()(F.col("x"))).select("vec_id", "x", "is_query", "place.*")
    # one row per pivot
    summary = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius"), F.count_if("is_query").alias("queries")).collect()}
    count = lambda cell, name: summary[cell][name] if cell in summary else 0
    cells = range(len(chosen) or 1)
    blocks = [max(1, -(-count(c, "n") // VECTOR_BLOCK)) for c in cells]
    radius = np.array([count(c, "radius") for c in cells], np.float64)
    # cells with few queries share a group, cells with many are cut into several
    group_of, splits, group, filled = [], [], 0, 0
    for c in cells:
        n = count(c, "queries")
        if filled and filled + n > QUERY_BLOCK:
            group, filled = group + 1, 0
        group_of.append(group)
        splits.append(max(1, -(-n // QUERY_BLOCK)))
        filled += n
        if splits[-1] > 1:
            group, filled = group + splits[-1], 0

    @F.arrow_udf("array<int>")
    def needed_cells(ids: pa.Array, x: pa.Array) -> pa.Array:
        if not len(x):
            return pa.array([], pa.list_(pa.int32()))
        names, p = known.value
        q = matrix(x)
        size = np.sqrt((q * q).sum(axis=1))[:, None]
        scores = q @ p.T
        others = np.where(ids.to_numpy()[:, None] == names, -np.inf, scores)
        least = np.partition(others, -k, axis=1)[:, -k] if len(names) > k else np.full(len(q), -np.inf)
        slack = 1e-9 * (1 + size * (np.sqrt((p * p).sum(axis=1)) + radius))  # for rounding
        row, cell = np.nonzero(scores + size * radius + slack >= least[:, None])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(q) + 1)).astype(np.int32)), pa.array(cell.astype(np.int32)))

    some = lambda parts: F.pmod(F.xxhash64("vec_id"), parts).cast("int")
    queries = placed.where("is_query").dropDuplicates(["vec_id", "x"]).select(
        (_of_cell(group_of, F.col("cell")) + some(_of_cell(splits, F.col("cell")))).alias("group"),
        "vec_id",
        "x",
        F.explode(needed_cells.asNondeterministic()(F.col("vec_id"), F.col("x"))).alias("cell"),
    )
    pairs = queries.select("group", "cell").distinct()
    asked = queries.withColumn("block", F.explode(F.sequence(F.lit(0), _of_cell(blocks, F.col("cell")) - 1)))
    asked = asked.toDF("group", "query_id", "q", "cell", "block").withColumn("query", F.xxhash64("q"))  # columns of its own, unlike those offered
    offered = placed.select("cell", "vec_id", "x").withColumn("block", some(_of_cell(blocks, F.col("cell")))).join(pairs, "cell")

    def meet(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: tuple = ([], [], [], [])
        if queries.num_rows and vectors.num_rows:
            (a, x), (b, y) = ((t.column(name).to_numpy(), matrix(t.column(x).combine_chunks())) for t, name, x in ((queries, "query_id", "q"), (vectors, "vec_id", "x")))
            row, *matches = best_matches(a, x, b, y, k)
            found = (a[row], queries.column("query").to_numpy()[row], *matches)
        return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(("query_id", "query", "vec_id", "score"), found)})

    key = ["group", "cell", "block"]
    best = asked.groupBy(*key).cogroup(offered.groupBy(*key)).applyInArrow(meet, "query_id bigint, query bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embedding: str = "embedding") -> Column:
    """Each component times 256, rounded down; null if the vector holds a null or a
    component that is not finite."""
    usable = F.forall(embedding, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(embedding, lambda v: F.floor(v.cast("double") * 256).cast("double")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    embeddings = read_table(spark, folder, "embeddings").select("vec_id", whole_numbers().alias("x"))
    return nearest_vectors(embeddings, F.col("vec_id") % 50 == 0)
