"""Exact nearest vectors by inner product, without looking at most of each vector.

Each task takes its vectors by descending length.  All vectors are rotated by
the singular vectors of the whole table, which puts most of their length into
the first few coordinates; the product over those plus the product of the
remaining lengths (Cauchy-Schwarz) bounds the score from above.  A candidate is
scored in full only if that bound reaches the query's k-th best score so far,
and a task stops when even the length product of the rest can't.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lfsurvey.sinks import cut_lineage

HEAD = 16
CHUNK = 2048


def _matrix(column: pa.Array) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), -1) if len(lists) else np.zeros((0, 0))


def _gram(batches):
    total = None
    for batch in batches:
        x = _matrix(batch.column("vector"))
        if len(x):
            total = x.T @ x if total is None else total + x.T @ x
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))],
                                         ["cell", "value"])


def _rotation(vectors: DataFrame, dims: int) -> np.ndarray:
    """Right singular vectors of all rows, strongest first, from their summed outer products."""
    cells = vectors.select("vector").mapInArrow(_gram, "cell long, value double") \
        .groupBy("cell").agg(F.sum("value").alias("value")).collect()
    gram = np.zeros(dims * dims)
    for cell, value in cells:
        gram[cell] = value
    return np.linalg.svd(gram.reshape(dims, dims))[0]


def _keep_best(best_score, best_id, scores, ids, k):
    """The k highest scores of each row, ties to the smaller id, among those held and new ones."""
    score = np.concatenate([best_score, scores], 1)
    ident = np.concatenate([best_id, np.broadcast_to(ids, scores.shape)], 1)
    order = np.lexsort((ident, -score), axis=1)[:, :k]
    return np.take_along_axis(score, order, 1), np.take_along_axis(ident, order, 1)


def _search(query_ids, queries, rotation, k):
    turned = queries @ rotation
    head, tail = turned[:, :HEAD], np.linalg.norm(turned[:, HEAD:], axis=1)
    length = np.linalg.norm(queries, axis=1)
    nobody = np.iinfo(np.int64).max

    def run(batches):
        score = np.full((len(queries), k), -np.inf)
        ident = np.full((len(queries), k), nobody)
        for batch in batches:
            ids, vectors = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
            for low in range(0, len(ids), CHUNK):
                x, own = vectors[low:low + CHUNK], ids[low:low + CHUNK]
                worst = score[:, -1]
                slack = 1e-9 * length * np.linalg.norm(x[0]) + 1e-6
                alive = np.flatnonzero(length * np.linalg.norm(x[0]) + slack >= worst)
                if not len(alive):
                    break
                rotated = x @ rotation
                bound = head[alive] @ rotated[:, :HEAD].T \
                    + np.outer(tail[alive], np.linalg.norm(rotated[:, HEAD:], axis=1)) + slack[alive, None]
                maybe = (bound >= worst[alive, None]) & (query_ids[alive, None] != own)
                rows, columns = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0))
                if len(rows):
                    exact = queries[alive[rows]] @ x[columns].T
                    exact[~maybe[np.ix_(rows, columns)]] = -np.inf
                    at = alive[rows]
                    score[at], ident[at] = _keep_best(score[at], ident[at], exact, own[columns], k)
        row, column = np.nonzero(np.isfinite(score))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids[row]), pa.array(ident[row, column]), pa.array(score[row, column].astype(np.int64))],
            ["query_id", "vec_id", "score"])
    return run


def _hits(vectors: DataFrame, dims: int, k: int, block: int) -> DataFrame:
    """The best partners that each task finds for each query among ``vectors``, all of ``dims`` components."""
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    ordered = vectors.select("vec_id", "vector", square.alias("square")) \
        .sortWithinPartitions(F.desc("square")).select("vec_id", "vector")
    rotation = _rotation(vectors, dims)
    found, after = None, None
    while True:
        queries = vectors.where("is_query") if after is None else vectors.where(F.col("is_query") & (F.col("vec_id") > after))
        part = queries.select("vec_id", "vector").orderBy("vec_id").limit(block).toArrow()
        if not part.num_rows:
            break
        ids = part.column("vec_id").to_numpy()
        hits = ordered.mapInArrow(_search(ids, _matrix(part.column("vector")), rotation, k),
                                  "query_id long, vec_id long, score long")
        found, after = hits if found is None else found.union(hits), int(ids[-1])
        if part.num_rows < block:
            break
    return found


def top_inner_products(table: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                       block: int = 16_384) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best partners of each query.

    ``table`` holds ``vec_id`` and ``embedding``; components count as
    ``floor(scale * x)``, so scores are exact integers.  A row is no partner of
    its own id.  Ties go to the smaller ``vec_id``.  Vectors that are null or
    empty, or hold a null or a number that isn't finite take no part, nor do
    rows without an id; of rows that repeat an id and vector one counts.
    Partners have as many components as the query.  Queries are taken in blocks
    of ``block``, each of which passes over all rows once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite) \
        .select(F.col("vec_id").cast("long"), is_query.alias("is_query"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    vectors = cut_lineage(vectors.groupBy("vec_id", "vector").agg(F.max("is_query").alias("is_query")))
    lengths = vectors.groupBy(F.size("vector").alias("dims")).agg(F.max("is_query").alias("asked")).where("asked").collect()
    found = None
    for dims, _ in lengths:
        hits = _hits(vectors.where(F.size("vector") == dims), dims, k, block)
        found = hits if found is None else found.union(hits)
    if found is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
