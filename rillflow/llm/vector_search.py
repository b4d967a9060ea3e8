"""Exact search for the largest inner products.

Each task reads its vectors by descending length and keeps the best matches of
every query so far.  A matrix of singular vectors, the same for all, turns
vectors so that the first coordinates hold most of their length.  By the
Cauchy-Schwarz inequality the product of two vectors is at most the product of
their leading parts plus the product of the lengths of the rest, and at most
the product of their lengths.  Pairs whose bound stays under a query's worst
kept match are never scored; once no vector left can reach any query, the task
stops.  All others are scored in full, so the result is exact.

Queries are taken in blocks of ``QUERY_BLOCK``; only one block at a time is
held by the driver and sent to the tasks, which return ``k`` rows a query.

Vectors that are null or hold null or non-finite components take no part, and
shorter vectors count as filled up with zeros.  A repeated id counts once, with
its greatest vector.  Scores are exact as long as they fit a 64-bit integer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 8192
VECTOR_BLOCK = 2048
LEADING_SHARE = 4
NO_SCORE = np.iinfo(np.int64).min


def usable_vectors(table: DataFrame, scale: int) -> DataFrame:
    """vec_id, its components as floor(scale * x), and its squared length, once per id."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("double"))
    whole = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v.cast("double"))
                     & (F.abs(v.cast("double")) < float("inf")))
    return (table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(F.coalesce(whole, F.lit(False)))
            .groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
            .select("vec_id", x.alias("vector"))
            .withColumn("norm2", F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors together, strongest first."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            m = matrix(batch.vector, width)
            total += m.T @ m
        yield pd.DataFrame({"cell": range(width * width), "value": total.ravel()})

    cells = (vectors.select("vector").mapInPandas(products, "cell int, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    gram = np.zeros(width * width)
    gram[cells.cell] = cells.value
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


def products(queries: np.ndarray, vectors: np.ndarray, most: float) -> np.ndarray:
    """Integer inner products of whole-numbered vectors, none larger than ``most``."""
    if most < 1 << 52:  # floating point is exact here, and faster
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's ``k`` largest scores; among equal ones the earlier columns."""
    k = min(k, scores.shape[1])
    last = np.partition(scores, -k, axis=1)[:, -k][:, None]
    above, equal = scores > last, scores == last
    room = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | equal & (np.cumsum(equal, axis=1) <= room))[1].reshape(-1, k)


class BestMatches:
    """The ``k`` best vectors of each query among those offered so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, k: int):
        self.ids, self.queries, self.k, self.turn = ids, queries, k, turn
        self.lead = max(1, queries.shape[1] // LEADING_SHARE)
        turned = queries @ turn
        self.head, self.rest = turned[:, :self.lead], np.linalg.norm(turned[:, self.lead:], axis=1)
        self.length = np.linalg.norm(queries, axis=1)
        self.score = np.full((len(ids), k), NO_SCORE)
        self.match = np.full((len(ids), k), np.iinfo(np.int64).max)

    def reachable(self, length: float) -> bool:
        """Whether a vector of this length could still be among some query's best."""
        return bool((self.length * length * (1 + 1e-9) + 1e-6 >= self.score[:, -1]).any())

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        turned = vectors @ self.turn
        bound = self.head @ turned[:, :self.lead].T
        bound += np.outer(self.rest, np.linalg.norm(turned[:, self.lead:], axis=1))
        length = np.linalg.norm(vectors, axis=1).max(initial=0)
        slack = 1e-6 + 1e-9 * self.length * length
        live = bound >= (self.score[:, -1] - slack)[:, None]
        q, v = np.flatnonzero(live.any(axis=1)), np.flatnonzero(live.any(axis=0))
        if not len(q) or not len(v):
            return
        v = v[np.argsort(ids[v])]
        scores = products(self.queries[q], vectors[v], self.length[q].max() * length)
        scores[self.ids[q][:, None] == ids[v][None, :]] = NO_SCORE
        taken = largest(scores, self.k)  # vectors are in the order of their ids
        score = np.hstack([self.score[q], np.take_along_axis(scores, taken, axis=1)])
        match = np.hstack([self.match[q], ids[v][taken]])
        order = np.lexsort((match, ~score), axis=1)[:, :self.k]
        self.score[q] = np.take_along_axis(score, order, axis=1)
        self.match[q] = np.take_along_axis(match, order, axis=1)

    def rows(self) -> pd.DataFrame:
        found = self.score > NO_SCORE
        return pd.DataFrame({"query_id": np.repeat(self.ids, found.sum(axis=1)),
                             "vec_id": self.match[found], "score": self.score[found]})


def top_products(table: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` largest inner products of every query row.

    ``table`` holds vec_id and embedding; components count as floor(scale * x).
    Equal scores rank by smaller vec_id.
    """
    vectors = usable_vectors(table, scale)
    queries = vectors.where(is_query)
    sizes = vectors.agg(F.max(F.size("vector")), F.count(F.when(is_query, 1))).first()
    width, n_blocks = max(sizes[0] or 1, 1), -(-sizes[1] // QUERY_BLOCK)
    turn = rotation(vectors, width)
    by_length = vectors.sortWithinPartitions(F.desc("norm2"))

    def search(block: pd.DataFrame):
        ids, rows = block.vec_id.to_numpy(np.int64), matrix(block.vector, width)
        sent = table.sparkSession.sparkContext.broadcast((ids, rows, turn))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best = BestMatches(*sent.value, k)
            for batch in batches:
                for at in range(0, len(batch), VECTOR_BLOCK):
                    part = batch.iloc[at:at + VECTOR_BLOCK]
                    if best.reachable(part.norm2.iloc[0] ** 0.5):
                        best.offer(part.vec_id.to_numpy(np.int64), matrix(part.vector, width))
            yield best.rows()

        return by_length.mapInPandas(run, "query_id long, vec_id long, score long")

    in_block = F.pmod(F.xxhash64("vec_id"), F.lit(max(n_blocks, 1)))
    found = [search(queries.where(in_block == b).select("vec_id", "vector").toPandas())
             for b in range(max(n_blocks, 1))]
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best_first))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
