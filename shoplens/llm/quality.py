"""Text quality by a factorisation machine.

Every text is a sparse vector: its hashed words (each occurrence weighs
one over the word count), statistics of its structure, and its declared length.
The machine adds a linear part and all pairwise interactions, each
pair weighted by the inner product of two short factor vectors. The
sum-of-squares identity gives the pairwise part in time linear in the words.

The model is fitted on a bounded sample of labelled documents and scores every
document in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import map_batches
from shoplens.llm.words import Block, blocks, word_hashes

BUCKET_BITS, FACTORS = 14, 8
BUCKETS = 1 << BUCKET_BITS
# Statistics of a text, in column order.
STATISTICS = ("upper", "digit", "symbol", "white", "line", "non_ascii", "word_length",
              "distinct_words", "log_words", "log_chars")
BATCH_ROWS, EPOCHS, RATE, DECAY = 64, 12, 0.05, 1e-5

_CLASSES = np.zeros((6, 256), bool)
_CLASSES[0, 65:91] = True
_CLASSES[1, 48:58] = True
_CLASSES[2, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_CLASSES[3, [32, *range(9, 14)]] = True
_CLASSES[4, 10] = True
_CLASSES[5, 128:] = True


class Model(NamedTuple):
    """Bias, linear weights, factors, and the scale of the statistics."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


def _features(block: Block, declared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word buckets of a block and the statistics of each of its documents."""
    words = (word_hashes(block) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    counts = np.diff(block.offsets)
    docs = np.repeat(np.arange(len(counts)), counts)
    length = block.ends - block.starts
    # Bytes are counted from a document's first to its last word.
    some = counts > 0
    low, high = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    low[some], high[some] = block.starts[block.offsets[:-1][some]], block.ends[block.offsets[1:][some] - 1]
    size = np.maximum(high - low, 1)
    columns = []
    for kind in _CLASSES:
        sums = np.concatenate([[0], np.cumsum(kind[block.data], dtype=np.int64)])
        columns.append((sums[high] - sums[low]) / size)
    distinct = np.bincount(np.unique(docs * BUCKETS + words) // BUCKETS, minlength=len(counts))
    total = np.maximum(counts, 1)
    columns += [np.bincount(docs, length, len(counts)) / total, distinct / np.minimum(total, BUCKETS), np.log1p(counts), np.log1p(declared)]
    return words, np.stack(columns, axis=1)


def _declared(batch: pa.RecordBatch) -> np.ndarray:
    return np.maximum(batch.column("n_chars").fill_null(0).to_numpy(zero_copy_only=False), 0)


def _rows(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, text and the declared length; a length that is absent or null is counted."""
    length = F.coalesce(F.col("n_chars").cast("long"), F.length("text")) if "n_chars" in docs.columns else F.length("text")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), length.cast("long").alias("n_chars"), *more)


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct buckets and counts of sampled texts, for fitting."""
    for batch in batches:
        found, stats = [], []
        for block in blocks(batch.column("text")):
            declared = _declared(batch)[block.first:block.first + len(block.offsets) - 1]
            words, dense = _features(block, declared)
            stats += list(dense)
            found += [np.unique(words[a:b], return_counts=True) for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), pa.array([f[0] for f in found], pa.list_(pa.int64())),
             pa.array([f[1] for f in found], pa.list_(pa.int64())), pa.array(stats, pa.list_(pa.float64()))],
            ["doc_id", "label", "buckets", "counts", "stats"])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 6000, seed: int = 5) -> Model:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and label (0 or 1); a document labelled twice counts
    as 1 if any label is 1. Without any labelled document every score is 0.5.
    """
    chosen = labels.where("doc_id is not null and label is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")) \
        .agg(F.max("label").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    taught = _rows(docs).join(F.broadcast(chosen), "doc_id")
    rows = map_batches(
        taught, _sparse, "doc_id long, label double, buckets array<long>, counts array<long>, stats array<double>").toPandas()
    rows = rows.sort_values("doc_id", kind="stable").drop_duplicates("doc_id")
    size = BUCKETS + len(STATISTICS)
    rng = np.random.default_rng(seed)
    linear, factors = np.zeros(size), rng.normal(0, 0.05, (size, FACTORS))
    if rows.empty:
        return Model(0.0, linear.astype(np.float32), 0 * factors.astype(np.float32), np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    stats = np.stack(rows["stats"].to_numpy())
    mean, spread = stats.mean(0), np.maximum(stats.std(0), 1e-3)
    stats = np.clip((stats - mean) / spread, -4, 4)
    label, tail = rows["label"].to_numpy(), BUCKETS + np.arange(len(STATISTICS))
    index = [np.append(np.array(b, np.int64), tail) for b in rows["buckets"]]
    value = [np.append(np.array(c, float) / max(sum(c), 1), s) for c, s in zip(rows["counts"], stats, strict=True)]
    share = np.clip(label.mean(), 0.02, 0.98)
    bias, bias_sum = float(np.log(share / (1 - share))), 1e-8
    linear_sum, factor_sum = np.full(size, 1e-8), np.full((size, FACTORS), 1e-8)
    for _ in range(EPOCHS):
        order = rng.permutation(len(label))
        for at in range(0, len(order), BATCH_ROWS):
            part = order[at:at + BATCH_ROWS]
            j, x = np.concatenate([index[i] for i in part]), np.concatenate([value[i] for i in part])
            cuts = np.concatenate([[0], np.cumsum([len(index[i]) for i in part])[:-1]])
            row = np.repeat(np.arange(len(part)), [len(index[i]) for i in part])
            scaled = factors[j] * x[:, None]
            sums = np.add.reduceat(scaled, cuts)
            raw = bias + np.add.reduceat(linear[j] * x, cuts) + 0.5 * (sums ** 2 - np.add.reduceat(scaled ** 2, cuts)).sum(1)
            slope = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[part]) / len(part)
            used, place = np.unique(j, return_inverse=True)
            step = np.bincount(place, slope[row] * x) + DECAY * linear[used]
            pair = slope[row, None] * x[:, None] * (sums[row] - scaled)
            steps = np.stack([np.bincount(place, pair[:, k]) for k in range(FACTORS)], axis=1) + DECAY * factors[used]
            linear_sum[used] += step ** 2
            factor_sum[used] += steps ** 2
            linear[used] -= RATE * step / np.sqrt(linear_sum[used])
            factors[used] -= RATE * steps / np.sqrt(factor_sum[used])
            bias_sum += slope.sum() ** 2
            bias -= RATE * slope.sum() / np.sqrt(bias_sum)
    return Model(bias, linear.astype(np.float32), factors.astype(np.float32), mean, spread)


def _score(model: Model, words: np.ndarray, counts: np.ndarray, stats: np.ndarray) -> np.ndarray:
    """Probability of label 1 per document, in time linear in the words."""
    sums, squares, flat = np.zeros((len(counts), FACTORS)), np.zeros(len(counts)), np.zeros(len(counts))
    some, weight = counts > 0, 1 / np.maximum(counts, 1)
    if some.any():
        cuts = (np.cumsum(counts) - counts)[some]
        # A word that stands k times is one feature of value k / n.
        key = np.repeat(np.arange(len(counts)), counts) * BUCKETS + words
        distinct, times = np.unique(key, return_counts=True)
        doc, bucket = distinct // BUCKETS, distinct % BUCKETS
        x = (times * weight[doc]).astype(np.float32)
        cuts = np.searchsorted(doc, np.flatnonzero(some))
        scaled = model.factors[bucket] * x[:, None]
        sums[some] = np.add.reduceat(scaled, cuts)
        squares[some] = np.add.reduceat((scaled ** 2).sum(1), cuts)
        flat[some] = np.add.reduceat(model.linear[bucket] * x, cuts)
    stats = np.clip((stats - model.mean) / model.spread, -4, 4)
    own = model.factors[BUCKETS:]
    sums += stats @ own
    squares += (stats ** 2) @ (own ** 2).sum(1)
    raw = model.bias + flat + stats @ model.linear[BUCKETS:] + 0.5 * ((sums ** 2).sum(1) - squares)
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _scores(model: Model, texts: pa.Array, declared: np.ndarray) -> np.ndarray:
    scores = [np.zeros(0)]
    for block in blocks(texts):
        words, stats = _features(block, declared[block.first:block.first + len(block.offsets) - 1])
        scores.append(_score(model, words, np.diff(block.offsets), stats))
    return np.concatenate(scores)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of every row.

    Whole texts are scored; a null or empty text is scored on its statistics.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_scores(model, batch.column("text"), _declared(batch)))], ["doc_id", "score"])

    return map_batches(_rows(docs), run, "doc_id long, score double")


def keep_quality(docs: DataFrame, model: Model, least: float) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, with all their columns.

    ``docs`` has a string column text and may have n_chars.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            counted = pa.compute.utf8_length(texts.fill_null(""))
            length = pa.compute.coalesce(batch.column("n_chars").cast(pa.int64()), counted.cast(pa.int64())) if "n_chars" in batch.schema.names else counted
            declared = np.maximum(length.to_numpy(zero_copy_only=False), 0)
            yield batch.filter(pa.array(_scores(model, texts, declared) >= least))

    return map_batches(docs, run, docs.schema)
