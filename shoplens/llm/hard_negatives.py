"""Hard-negative mining on an inverted multi-index.

Vectors are cut in half, and each half has a codebook of its own, so that a
pair of codewords names a cell (Babenko and Lempitsky, "The inverted
multi-index", 2012). A half's score for a codeword plus what the codeword's radius
can add bounds the score of everything filed there. Cells are visited by the
falling sum of both bounds, from a heap; the visit ends when no cell left can hold
anything better than what was found, so results are exact.

The table is cut into blocks with an index each, and the anchors into chunks; every chunk
meets every block, once for the positives and once for the negatives.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import store
from shoplens.llm.vectors import rows_of_lists

BLOCK = 32768
CODEWORDS = 16
FOUND = "anchor_id long, cut long, vec_id long, score long"


def codebook(x: np.ndarray, size: int = CODEWORDS, sample: int = 2000, rounds: int = 8) -> np.ndarray:
    """K-means centres of evenly spaced rows of ``x``; only bounds depend on them, not results."""
    x = x[np.linspace(0, len(x) - 1, min(len(x), sample)).astype(int)]
    centres = x[np.linspace(0, len(x) - 1, min(len(x), size)).astype(int)]
    for _ in range(rounds):
        near = nearest(x, centres)
        centres = np.array([x[near == j].mean(0) if (near == j).any() else centres[j] for j in range(len(centres))])
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(1) - 2 * x @ centres.T).argmin(1)


class MultiIndex:
    """Integer vectors filed in cells of two half-space codewords."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        half = x.shape[1] // 2
        self.halves = [slice(0, half), slice(half, None)]
        self.books, words, self.radii = [], [], []
        for part in self.halves:
            book = codebook(x[:, part].astype(float))
            word = nearest(x[:, part], book)
            away = np.sqrt(((x[:, part] - book[word]) ** 2).sum(1))
            self.radii.append(np.array([away[word == j].max(initial=0) for j in range(len(book))]))
            self.books.append(book)
            words.append(word)
        cell = words[0] * len(self.books[1]) + words[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels = ids[order], labels[order]
        # Sums of products below 2^53 are exact in floating point, which is much faster.
        self.reach = float(np.abs(x).max(initial=0))
        self.x = x[order]
        self.float_x = self.x.astype(float)
        self.starts = np.searchsorted(cell[order], np.arange(len(self.books[0]) * len(self.books[1]) + 1))

    def scores(self, rows: slice, q: np.ndarray) -> np.ndarray:
        if self.reach * float(np.abs(q).max(initial=0)) * len(q) < 1 << 53:
            return (self.float_x[rows] @ q).astype(np.int64)
        return self.x[rows] @ q

    def cells(self, q: np.ndarray) -> Iterator[tuple[float, float, slice]]:
        """Cells that hold rows, with the largest and smallest score possible there, by falling largest."""
        best, width = [], []
        for part, book, radius in zip(self.halves, self.books, self.radii, strict=True):
            middle, spread = book @ q[part], np.sqrt(float(q[part].astype(float) @ q[part])) * radius
            slack = 1e-9 * (np.abs(middle) + spread) + 1e-3
            order = np.argsort(-(middle + spread + slack), kind="stable")
            best.append(((middle + spread + slack)[order], order))
            width.append((2 * (spread + slack))[order])
        (first, order_a), (second, order_b) = best
        heap = [(-(first[0] + second[0]), 0, 0)]
        while heap:
            top, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))
            cell = order_a[i] * len(second) + order_b[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -top, -top - width[0][i] - width[1][j], slice(self.starts[cell], self.starts[cell + 1])


class Best:
    """The ``k`` highest scores seen in a window of scores, ties by smaller id."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def needs(self) -> float:
        """The lowest score that could still enter."""
        return self.low if len(self.ids) < self.k else self.scores[-1]

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.needs()) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]


def _search(k: int, same_label: bool, low: int = 0, high: int = 0):
    """The best rows of a block for each anchor: of its own label, or of others below each of its cuts.

    A row passes a cut when its score lies within ``low`` to ``high`` percent of it.
    """
    def run(anchors: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if anchors.num_rows and block.num_rows:
            index = MultiIndex(block["vec_id"].to_numpy(), block["label"].to_numpy(), rows_of_lists(block["vector"].combine_chunks()))
            for own, label, q, cuts in zip(anchors["anchor_id"].to_pylist(), anchors["label"].to_pylist(),
                                           rows_of_lists(anchors["vector"].combine_chunks()), anchors["cuts"].to_pylist(), strict=True):
                # Whole scores within the percentages: low is rounded up, high down.
                windows = [(cut, Best(k, -(-low * cut // 100), high * cut // 100)) for cut in cuts] if not same_label else [(None, Best(k))]
                windows = [(cut, w) for cut, w in windows if w.low <= w.high]
                for largest, smallest, rows in index.cells(q) if windows else ():
                    if largest < min(w.needs() for _, w in windows):
                        break
                    if smallest > max(w.high for _, w in windows):
                        continue
                    ids = index.ids[rows]
                    fits = ((index.labels[rows] == label) & (ids != own)) if same_label else index.labels[rows] != label
                    scores = index.scores(rows, q)[fits]
                    for _, w in windows:
                        w.add(scores, ids[fits])
                out += [(own, cut, i, s) for cut, w in windows for i, s in zip(w.ids.tolist(), w.scores.tolist(), strict=True)]
        columns = list(zip(*out, strict=True)) or [()] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "cut", "vec_id", "score"])
    return run


def _meet(anchors: DataFrame, rows: DataFrame, search) -> DataFrame:
    """Search every block of rows for every chunk of anchors of the same vector length."""
    chunks = anchors.groupBy("length").agg(F.ceil(F.count("*") / BLOCK).alias("chunks"))
    blocks = rows.groupBy("length").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))

    def cut(table: DataFrame, id_column: str, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        counted = table.join(F.broadcast(chunks.join(blocks, "length")), "length")
        return counted.withColumn(own, F.pmod(F.xxhash64(id_column), own_count)) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1)))

    keys = ["length", "block", "chunk"]
    asked = cut(anchors, "anchor_id", "chunk", "chunks", "block", "blocks").select(*keys, "anchor_id", "label", "vector", "cuts").toDF(*keys, "anchor_id", "label", "vector", "cuts")
    filed = cut(rows, "vec_id", "block", "blocks", "chunk", "chunks").select(*keys, "vec_id", "label", "vector")
    return asked.groupBy(*keys).cogroup(filed.groupBy(*keys)).applyInArrow(search, FOUND)


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Vectors of other labels that score nearly as high with an anchor as its positives.

    ``vectors`` has vec_id, vector (whole numbers; scale fractions first) and label; ``anchors``
    has the vec_id of rows to mine for. The score is the inner product. An anchor's positives are the
    ``positives`` rows of its label with the highest scores. For each, the highest ``negatives`` rows
    of another label within ``low_percent`` to ``high_percent`` of the positive's score are returned:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. Ties go to the smaller
    vec_id. Fewer are returned where fewer exist, none for a positive whose score is negative.

    Rows with a null vec_id, label or vector, an empty vector or a null component take no part. Of rows that
    repeat a vec_id one counts, by smallest label and vector. Only vectors of equal length meet.
    """
    complete = (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<bigint>")).where(
        F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & complete, F.lit(False)))
    rows = store(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "vec_id", "row.*", F.size("row.vector").alias("length")))
    asked = rows.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi").withColumnRenamed("vec_id", "anchor_id")

    near = _meet(asked.withColumn("cuts", F.lit(None).cast("array<bigint>")), rows, _search(positives, True))
    near = store(_first(near, ["anchor_id"], positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    cuts = near.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("cuts"))
    far = _meet(asked.join(cuts, "anchor_id"), rows, _search(negatives, False, low_percent, high_percent))
    best = _first(far, ["anchor_id", "cut"], negatives).withColumnRenamed("cut", "positive_score")
    return near.join(best, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
