"""Nearest neighbours through learned partitions.

A neighbour graph of a bounded sample is cut into parts of equal size that keep
neighbours together, and a softmax classifier learns the part of a vector (after
Dong et al., "Learning space partitions for nearest neighbor search", 2020).
The classifier files every vector under its most probable part and sends a
query to its most probable parts, where all candidates are ranked exactly. How many parts
a query visits follows from the sample: as many as hold the wanted share of true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.vectors import block_numbers, cosines, lengths, matrix, usable

BLOCK = 10_000


class Router(NamedTuple):
    """Softmax weights over the parts, and the number of parts a query visits."""

    weights: np.ndarray
    probes: int

    def order(self, unit: np.ndarray) -> np.ndarray:
        """Parts from most to least probable, per row of unit vectors."""
        return np.argsort(-(np.hstack([unit, np.ones((len(unit), 1))]) @ self.weights), axis=1, kind="stable")


def _neighbours(unit: np.ndarray, k: int) -> np.ndarray:
    out = np.empty((len(unit), k), np.int64)
    for at in range(0, len(unit), 1024):
        near = unit[at:at + 1024] @ unit.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        out[at:at + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def partition_graph(neighbours: np.ndarray, start: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Equal parts of a graph that cut few edges: nodes join the part of most neighbours while it has room."""
    n, part = len(neighbours), start.copy()
    room = -(-n // parts)
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (np.arange(n)[:, None], part[neighbours]), 1)
        np.add.at(votes, (neighbours, part[:, None]), 1)
        votes[np.arange(n), part] += 0.5
        left, fresh, open_nodes = np.full(parts, room), np.full(n, -1), np.arange(n)
        while len(open_nodes):
            best = np.where(left > 0, votes[open_nodes], -1).argmax(1)
            gain = votes[open_nodes, best]
            order = np.lexsort((-gain, best))
            place = np.arange(len(order)) - np.searchsorted(best[order], best[order])
            taken = order[place < left[best[order]]]
            fresh[open_nodes[taken]] = best[taken]
            left -= np.bincount(best[taken], minlength=parts)
            open_nodes = np.delete(open_nodes, taken)
        if (fresh == part).all():
            break
        part = fresh
    return part


def fit_router(sample: np.ndarray, parts: int = 16, k: int = 10, covered: float = 0.97, seed: int = 3) -> Router:
    """Learn parts from sample vectors; a query visits enough parts for ``covered`` of its neighbours."""
    unit = sample / lengths(sample)[:, None] if len(sample) else sample
    parts, k = min(parts, max(1, len(unit) // 50)), min(k, len(unit) - 1)
    if parts < 2:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    near, rng = _neighbours(unit, k), np.random.default_rng(seed)
    # Start from equal slices around random directions.
    start = np.empty(len(unit), np.int64)
    start[np.argsort((unit @ rng.normal(size=(unit.shape[1], parts))).argmax(1), kind="stable")] = np.arange(len(unit)) * parts // len(unit)
    part = partition_graph(near, start, parts)
    target = 0.5 * np.eye(parts)[part] + 0.5 * np.eye(parts)[part[near]].mean(1)
    x, weights, speed = np.hstack([unit, np.ones((len(unit), 1))]), np.zeros((unit.shape[1] + 1, parts)), 0.0
    for _ in range(300):
        raw = x @ weights
        p = np.exp(raw - raw.max(1, keepdims=True))
        speed = 0.9 * speed + x.T @ (target - p / p.sum(1, keepdims=True)) / len(x) - 1e-5 * weights
        weights = weights + 2.0 * speed
    router = Router(weights, parts)
    order = router.order(unit)
    rank = np.argsort(order, axis=1)
    needed = np.sort(rank[np.arange(len(unit))[:, None], order[near, 0]].ravel())
    return Router(weights, int(needed[int(np.ceil(covered * len(needed))) - 1]) + 1)


def _route(router: Router, visits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                x = matrix(rows["vector"])
                yield rows.assign(parts=list(router.order(x / lengths(x)[:, None])[:, :visits]))
    return run


def _rank(k: int):
    """The k nearest candidates of each query within one block; ties go to the smaller id."""
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        if len(queries) and len(rows):
            rows = rows.drop_duplicates("vec_id")
            q, x, ids = matrix(queries["vector"]), matrix(rows["vector"]), rows["vec_id"].to_numpy()
            unit_q, unit_x = q / lengths(q)[:, None], x / lengths(x)[:, None]
            for at in range(0, len(q), 256):
                near = unit_q[at:at + 256] @ unit_x.T
                for i, row in enumerate(near, at):
                    own = queries["query_id"].iat[i]
                    row[ids == own] = -np.inf
                    least = np.partition(row, -k)[-k] if len(row) > k else -2.0
                    found = np.flatnonzero(row >= max(least - 1e-9, -2.0))
                    score = cosines(np.broadcast_to(q[i], (len(found), q.shape[1])), x[found])
                    out += [(own, ids[found[j]], score[j]) for j in np.lexsort((ids[found], -score))[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, sample_rows: int = 8000) -> DataFrame:
    """The ``k`` nearest vectors by cosine of each query: query_id, rank from 1, vec_id and score.

    Both inputs have vec_id and vector. The classifier is fitted on at most
    ``sample_rows`` vectors, chosen by a hash of their ids; every vector is
    filed and can be found. A query never finds its own vec_id. Vectors that are null,
    zero, or hold null or non-finite components take no part; only vectors of equal length meet;
    rows that repeat a vec_id count once. With fewer candidates all are returned.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).where("vec_id is not null").where(usable(F.col("vector")))
    asked = queries.select(F.col("vec_id").cast("long").alias("query_id"), F.col("vector").cast("array<double>")) \
        .where("query_id is not null").where(usable(F.col("vector"))).dropDuplicates(["query_id"])
    found = {r[0]: r[1] for r in rows.groupBy(F.size("vector")).count().collect()}
    parts = [_nearest_of_length(*(t.where(F.size("vector") == length) for t in (rows, asked)), k, sample_rows, found[length]) for length in sorted(found)]
    return reduce(DataFrame.unionByName, parts) if parts else asked.select(
        "query_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)


def _nearest_of_length(rows: DataFrame, asked: DataFrame, k: int, sample_rows: int, count: int) -> DataFrame:
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    # More vectors get more parts, as far as the sample can tell them apart, so that a query's parts stay small.
    router = fit_router(matrix(sample["vector"]), max(16, count // (4 * BLOCK)))

    filed = rows.mapInPandas(_route(router, 1), "vec_id long, vector array<double>, parts array<int>") \
        .select("vec_id", "vector", F.col("parts")[0].alias("part"))
    filed, blocks = block_numbers(["part"], "vec_id", BLOCK, filed)
    # Queries too are cut into blocks; each block of candidates meets each block of its queries.
    sent = asked.mapInPandas(_route(router, router.probes), "query_id long, vector array<double>, parts array<int>") \
        .select("query_id", "vector", F.explode("parts").alias("part"))
    sent, chunks = block_numbers(["part"], "query_id", BLOCK, sent)
    sent = sent.withColumnRenamed("block", "chunk").join(blocks, "part") \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    filed = filed.join(chunks, "part").withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    keys = ["part", "block", "chunk"]
    found = sent.groupBy(*keys).cogroup(filed.groupBy(*keys)).applyInPandas(_rank(k), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
