"""Log-probability of texts under a trigram model of the corpus.

Tasks count the trigrams of their texts and send them, packed, to shards by the middle
word; each shard becomes one trie file in the cluster's shared folder, and
scoring tasks map the shards and look up what their texts need. The number of
shards grows with the corpus, so none outgrows a task. A word with a large
share of all tokens is split by the class of the word before it; its shorter context is
then that class with the word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.ngram_trie import Shard, build_shard, write_shard
from shoplens.llm.words import blocks, mix, word_hashes
from shoplens.session import checkpoint_root

# Hashes that stand for the start and the end of a text.
START, END = np.uint64(0x5EED0001), np.uint64(0x5EED0002)
SHARD_TOKENS, FREQUENT, CLASSES = 2_500_000, 1 / 500, 16
BATCH_TOKENS = 2_000_000
SCORE_TOKENS = 1_000_000


class LanguageModel(NamedTuple):
    """Where the shards are, the frequent words with their counts, and the totals of the corpus."""

    folder: str
    shards: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    tokens: int
    distinct: int
    texts: int


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, tokens and offsets of blocks of texts: the start, the words and the end of each."""
    for block in blocks(texts, lower=True):
        n = len(block.offsets) - 1
        out = np.empty(len(block.starts) + 2 * n, np.uint64)
        start, end = block.offsets[:-1] + 2 * np.arange(n), block.offsets[1:] + 2 * np.arange(n) + 1
        out[start], out[end] = START, END
        inner = np.ones(len(out), bool)
        inner[start] = inner[end] = False
        out[inner] = word_hashes(block)
        yield block.first, out, np.append(start, len(out))


def _trigrams(tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of predicted tokens, and before each the middle word and the word before that."""
    at = np.delete(np.arange(len(tokens)), offsets[:-1])
    before = np.roll(tokens, 2)
    before[offsets[:-1][np.diff(offsets) > 1] + 1] = START
    return at, tokens[at - 1], before[at]


def _shard_of(word: np.ndarray, before: np.ndarray, frequent: np.ndarray, shards: int) -> np.ndarray:
    often = np.isin(word, frequent)
    return (mix(word + np.where(often, before % np.uint64(CLASSES) + np.uint64(1), np.uint64(0))) % np.uint64(shards)).astype(np.int64)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each block, its tokens and the words that may be frequent: a bounded number of rows."""
    for batch in batches:
        found: list[tuple] = []
        for _, tokens, offsets in _tokens(batch.column("text")):
            words, counts = np.unique(tokens, return_counts=True)
            some = counts * 4 >= len(tokens) * FREQUENT
            found += [(None, len(tokens) - len(offsets) + 1), *zip(words[some].view(np.int64).tolist(), counts[some].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64())], ["word", "n"])


def _merge(word: np.ndarray, pair: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((pair, word))
    word, pair = word[order], pair[order]
    new = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (pair[1:] != pair[:-1])]))
    return word[new], pair[new], np.add.reduceat(count[order], new)


def _count(frequent: np.ndarray, shards: int):
    """Distinct trigrams with counts, packed by shard."""
    def packed(parts: list[tuple]) -> pa.RecordBatch:
        word, pair, count = _merge(*(np.concatenate([p[i] for p in parts]) for i in range(2)), np.ones(sum(len(p[0]) for p in parts), np.uint64))
        shard = _shard_of(word, pair >> np.uint64(32), frequent, shards)
        order = np.argsort(shard, kind="stable")
        used, first = np.unique(shard[order], return_index=True)
        rows, packer = [], zstandard.ZstdCompressor(level=1)
        for own in np.split(order, first[1:]):
            rows.append((len(own), packer.compress(word[own].tobytes()), pair[own].tobytes(), packer.compress(count[own].tobytes())))
        columns = [pa.array([r[i] for r in rows], pa.int64() if i == 0 else pa.binary()) for i in range(4)]
        return pa.RecordBatch.from_arrays([pa.array(used), *columns], ["shard", "n", "word", "pair", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for _, tokens, offsets in _tokens(batch.column("text")):
                at, word, before = _trigrams(tokens, offsets)
                low = np.uint64(0xFFFFFFFF)
                parts.append((word, ((before & low) << np.uint64(32)) | (tokens[at] & low)))
                size += len(at)
                if size > BATCH_TOKENS:
                    yield packed(parts)
                    parts, size = [], 0
        if size:
            yield packed(parts)
    return run


def _write(folder: str, frequent: np.ndarray):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        reader = zstandard.ZstdDecompressor()
        word = np.concatenate([np.frombuffer(reader.decompress(x), np.uint64) for x in rows["word"]])
        pair = np.concatenate([np.frombuffer(x, np.uint64) for x in rows["pair"]])
        count = np.concatenate([np.frombuffer(reader.decompress(x), np.uint64) for x in rows["count"]])
        word, pair, count = _merge(word, pair, count)
        arrays = build_shard(word, pair, count)
        write_shard(f"{folder}/{rows['shard'].iloc[0]}.trie", arrays)
        words = np.unique(word)
        often = np.isin(words, frequent)
        # One row for the ordinary words, and one for each frequent word that has a part here.
        return pd.DataFrame({"word": pd.array([None, *words[often].view(np.int64).tolist()], "Int64"),
                             "n": np.append(arrays["total"].sum(), arrays["total"][often]),
                             "kinds": np.append((~often).sum(), np.zeros(often.sum(), int))})
    return run


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count the trigrams of all texts (column text; null is empty) and write the trie.

    The files lie in the checkpoint folder, which tasks must reach as a path or through
    Arrow's file systems.
    """
    texts = docs.select(F.col("text").cast("string"))
    heavy = texts.mapInArrow(_frequent, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = heavy.where("word is null").first()
    tokens = total["n"] if total else 0
    top = heavy.where(F.col("word").isNotNull() & (F.col("n") >= tokens * FREQUENT)).toPandas()["word"].to_numpy(np.int64).view(np.uint64)
    frequent = np.sort(np.union1d(top, [START]))
    shards = max(1, -(-tokens // SHARD_TOKENS))
    folder = f"{checkpoint_root(docs.sparkSession).rstrip('/')}/trie-{uuid.uuid4().hex}"
    _make_folder(folder)
    packed = texts.mapInArrow(_count(frequent, shards), "shard long, n long, word binary, pair binary, count binary")
    stats = packed.groupBy("shard").applyInPandas(_write(folder, frequent), "word long, n long, kinds long") \
        .groupBy("word").agg(F.sum("n").alias("n"), F.sum("kinds").alias("kinds")).collect()
    counts = {r["word"]: r["n"] for r in stats}
    own = np.array([counts.get(int(w), 0) for w in frequent.view(np.int64)])
    # The start is no token; the end is one, and stands as often.
    number, distinct = counts.get(None, 0), sum(r["kinds"] for r in stats) + int((own > 0).sum())
    return LanguageModel(folder, shards, frequent, own, number, distinct, counts.get(int(START), 0))


def _make_folder(folder: str) -> None:
    from shoplens.llm.ngram_trie import _open

    store, name = _open(folder)
    store.create_dir(name)


def _evaluate(model: LanguageModel, tokens: np.ndarray, offsets: np.ndarray, shards: dict[int, Shard]) -> tuple[np.ndarray, ...]:
    """Number of tokens, known tokens, base score and score of each text."""
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) - 1)
    at, word, before = _trigrams(tokens, offsets)

    def shard(k: int) -> Shard:
        if k not in shards:
            shards[k] = Shard(f"{model.folder}/{k}.trie")
        return shards[k]

    words, place = np.unique(tokens, return_inverse=True)
    counts = np.zeros(len(words), np.int64)
    own = _shard_of(words, words, model.frequent[:0], model.shards)
    for k in np.unique(own) if model.tokens else ():
        counts[own == k] = shard(k).count(words[own == k])[1] if _exists(model, k, shards) else 0
    often = np.isin(words, model.frequent)
    counts[often] = model.frequent_counts[np.searchsorted(model.frequent, words[often])]
    counts[words == END] = model.texts
    base = ((counts + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))[place[at]]
    p, low = base.copy(), np.uint64(0xFFFFFFFF)
    target = _shard_of(word, before & low, model.frequent, model.shards)
    order = np.argsort(target, kind="stable")
    used, first = np.unique(target[order], return_index=True)
    for k, own in zip(used, np.split(order, first[1:]), strict=True) if model.tokens else ():
        if _exists(model, k, shards):
            distinct, back = np.unique(word[own], return_inverse=True)
            p[own] = shard(k).probability(shard(k).count(distinct)[0][back], before[own] & low, tokens[at[own]] & low, base[own])
    n = len(offsets) - 1
    return (np.bincount(texts, minlength=n), np.bincount(texts, counts[place[at]] > 0, n).astype(np.int64),
            np.bincount(texts, np.log10(base), n), np.bincount(texts, np.log10(p), n))


def _exists(model: LanguageModel, k: int, shards: dict[int, Shard]) -> bool:
    """Whether any trigram fell into a shard; small corpora may leave some without a file."""
    from shoplens.llm.ngram_trie import _open

    if k in shards:
        return True
    store, name = _open(f"{model.folder}/{k}.trie")
    return store.get_file_info(name).is_file


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text); a null text is empty and has one token, its end.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (unigrams) and
    score: log10 probabilities of the whole text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[int, Shard] = {}
        for batch in batches:
            parts, held, size, out = [], [], 0, []
            for _, tokens, offsets in _tokens(batch.column("text")):
                parts.append(tokens)
                held.append(offsets[:-1] + size)
                size += len(tokens)
                if size > SCORE_TOKENS:
                    out.append(_evaluate(model, np.concatenate(parts), np.append(np.concatenate(held), size), shards))
                    parts, held, size = [], [], 0
            if size:
                out.append(_evaluate(model, np.concatenate(parts), np.append(np.concatenate(held), size), shards))
            if out:
                n, known, base, score = (np.concatenate([o[i] for o in out]) for i in range(4))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n), pa.array(known), pa.array(np.full(len(n), model.tokens)), pa.array(base), pa.array(score)],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
