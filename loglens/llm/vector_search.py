"""Exact top-k search by inner product with vector approximations.

Vectors are turned into integers and each component is also kept as a one-byte
cell. For a query, the cells of all vectors give an upper bound of every score.
Exact vectors are then read in order of that bound until the k-th best score
found is out of reach of everything unread. The result is exact; the cells only
decide what is read.

Queries are searched in blocks of fixed size. Every task scans its own vectors
for a block and keeps k results per query, so tasks send k rows per query on,
and nothing else moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import stored

QUERY_BLOCK = 2048
CELLS = 256
FOUND = "query_id long, vec_id long, score long"


class ApproximatedVectors:
    """Integer vectors of one length with their cells, uniform per component between its extremes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        low = vectors.min(axis=0).astype(float)
        self.width = np.maximum((vectors.max(axis=0) - low) / CELLS, 1e-9)
        self.low, self.largest = low, float(np.abs(vectors).max())
        self.cells = np.minimum((vectors - low) / self.width, CELLS - 1).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Upper bound of each query's score with each vector, from the cells alone."""
        scaled = queries * self.width
        middle = scaled @ (self.cells.T + 0.5)
        reach = np.abs(scaled).sum(axis=1) / 2 + (queries @ self.low)
        rounding = 1e-12 * np.abs(queries).sum(axis=1) * self.largest + 1e-6
        return middle + (reach + rounding)[:, None]

    def search(self, query_id: int, query: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than the query's own, ties to the smaller id."""
        ids, scores, read, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, 4 * k
        order = np.argsort(-bound)
        while read < len(order) and (len(scores) < k or bound[order[read]] >= scores[-1]):
            block = order[read : read + step]
            block, read, step = block[self.ids[block] != query_id], read + step, step * 2
            ids = np.concatenate([ids, self.ids[block]])
            scores = np.concatenate([scores, self.vectors[block] @ query])
            best = np.lexsort((ids, -scores))
            best = best[np.sort(np.unique(ids[best], return_index=True)[1])[:k]]
            ids, scores = ids[best], scores[best]
        return ids, scores


def scaled_integers(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _block_search(queries: list[tuple[int, list[int]]], k: int):
    by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for length in {len(v) for _, v in queries}:
        own = [(i, v) for i, v in queries if len(v) == length]
        by_length[length] = np.array([i for i, _ in own], np.int64), np.array([v for _, v in own], np.int64).reshape(len(own), length)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["vector"].map(len).to_numpy()
            for length in by_length.keys() & set(lengths.tolist()):
                rows = batch[lengths == length]
                ids = rows["vec_id"].to_numpy(np.int64)
                query_ids, queries = by_length[length]
                if not length:
                    vectors = ApproximatedVectors(ids, np.zeros((len(ids), 1), np.int64))
                    queries = np.zeros((len(query_ids), 1), np.int64)
                else:
                    vectors = ApproximatedVectors(ids, np.stack(rows["vector"].to_numpy()).astype(np.int64))
                for start in range(0, len(query_ids), 128):
                    part = slice(start, start + 128)
                    best = [vectors.search(query_id, query, bound, k)
                            for query_id, query, bound in zip(query_ids[part], queries[part], vectors.bounds(queries[part]), strict=True)]
                    yield pd.DataFrame({
                        "query_id": np.repeat(query_ids[part], [len(found) for found, _ in best]),
                        "vec_id": np.concatenate([found for found, _ in best]),
                        "score": np.concatenate([scores for _, scores in best]),
                    })

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 1024) -> DataFrame:
    """The k highest integer inner products of each query with all other rows: query_id, rank, vec_id, score.

    Queries are the rows of ``vectors`` for which ``is_query`` holds. Components
    are scaled and floored first. Rows whose vector is null or has a component
    that is null or not finite take no part; vectors are compared with those of
    their own length. A query with fewer than k others gets all of them; ties
    go to the smaller id. Rows repeated under one id count once, with their best score. Scores must fit
    a 64-bit integer.

    Query blocks hold about 2,048 vectors each; they are what the tasks receive.
    Each block's results are stored before the next one is read.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), scaled_integers(F.col(vector_col), scale).alias("vector"),
                          is_query.alias("is_query")).where("vec_id is not null and vector is not null")
    queries = rows.where("is_query").select("vec_id", "vector").dropDuplicates(["vec_id"])
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = []
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        if own:
            search = _block_search([(q.vec_id, q.vector) for q in own], k)
            found.append(stored(rows.select("vec_id", "vector").mapInPandas(search, FOUND), "nearest_vectors"))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = reduce(DataFrame.unionAll, found).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
