"""Removal of word passages that an earlier document already holds.

A window is ``window`` consecutive words of one document. Its minimiser is the
smallest hash among the short word runs in it, so equal windows have equal
minimisers, and neighbouring windows mostly share theirs. Each stretch of
windows with one minimiser (a super-k-mer) travels as one packed string to the
minimiser's bucket, where sorting its windows finds the first document of
each. Only minimisers that at least two documents hold need to travel.

A bucket that very many documents share is not gathered: its windows are counted
by an aggregate that combines them before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from shoplens.llm.tables import Batches, map_batches, store
from shoplens.llm.words import Block, blocks, mix, sequence_hashes, word_hashes

RUN = 8
CHUNK_BYTES = 8 << 20


def _window_minimisers(words: np.ndarray, window: int) -> np.ndarray:
    """The minimiser of every window of a document."""
    low = sequence_hashes(words, RUN)
    width, reach = window - RUN + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    return low


def _stretches(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, window count and minimiser of each super-k-mer of a document."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = _window_minimisers(words, window)
    first = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
    return first, np.diff(np.append(first, len(low))), low[first].view(np.int64)


def _documents(texts: pa.Array) -> Iterator[tuple[Block, int, int, np.ndarray]]:
    for block in blocks(texts):
        hashes = word_hashes(block)
        for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True):
            yield block, int(a), int(b), hashes[a:b]


def _minimisers(window: int):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            found = [np.unique(_stretches(words, window)[2]) for _, _, _, words in _documents(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))],
                                             ["doc_id", "minimisers"])
    return run


def _compress(batches: Batches) -> Batches:
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        texts = [None if t is None else packer.compress(t.encode()) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())], [*batch.schema.names[:-1], "packed"])


def _texts(packed: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Decompressed texts a few at a time, with the row number of the first."""
    reader, part, size, first = zstandard.ZstdDecompressor(), [], 0, 0
    for i, x in enumerate(packed):
        part.append(reader.decompress(x.as_py()))
        size += len(part[-1])
        if size > CHUNK_BYTES or i == len(packed) - 1:
            yield first, pa.array(part, pa.binary()).cast(pa.string())
            part, size, first = [], 0, i + 1


_SENT = "bucket long, hot boolean, doc_id long, start long, words binary"


def _send(window: int):
    """Cut the super-k-mers whose minimisers are shared out of each document."""
    names = [x.split()[0] for x in _SENT.split(", ")]

    def run(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for first_row, texts in _texts(batch.column("packed")):
                out: list[list] = [[], [], [], [], []]
                for i, (block, a, _, words) in enumerate(_documents(texts), first_row):
                    shared = batch.column("shared")[i].values
                    keys = shared.field("minimiser").to_numpy()
                    hot = dict(zip(keys.tolist(), shared.field("hot").to_pylist(), strict=True))
                    first, count, low = _stretches(words, window)
                    for k in np.flatnonzero(np.isin(low, keys)):
                        s, e = a + first[k], a + first[k] + count[k] + window - 2
                        for column, value in zip(out, (low[k], hot[int(low[k])], ids[i], first[k],
                                                       block.data[block.starts[s]:block.ends[e]].tobytes()), strict=True):
                            column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary()), strict=True)], names)
    return run


def _windows(rows: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, document and position of every window of packed strings."""
    keys, docs, places = [], [], []
    ids, starts = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
    buckets = rows["bucket"].to_numpy().view(np.uint64)
    texts = rows["words"].combine_chunks().cast(pa.string())
    for i, (_, _, _, words) in enumerate(_documents(texts)):
        found = sequence_hashes(words, window)
        keys.append(mix(found ^ mix(buckets[i:i + 1])))
        docs.append(np.full(len(found), ids[i]))
        places.append(starts[i] + np.arange(len(found)))
    return np.concatenate(keys), np.concatenate(docs), np.concatenate(places)


def _bucket_chunks(batches: Batches) -> Iterator[pa.Table]:
    """Whole buckets, a few megabytes at a time, from rows sorted by bucket."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        size += batch.nbytes
        if size > CHUNK_BYTES:
            table = pa.Table.from_batches(held)
            cut = int(np.searchsorted(table["bucket"].to_numpy(), batch.column("bucket")[-1].as_py()))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).combine_chunks().to_batches()
                size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)


def _repeats(window: int):
    """Word ranges covered by windows that a document with a smaller id holds too."""
    def run(batches: Batches) -> Batches:
        for table in _bucket_chunks(batches):
            keys, docs, places = _windows(table, window)
            order = np.lexsort((docs, keys))
            fresh = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
            first = docs[order][np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
            again = np.empty(len(keys), bool)
            again[order] = first < docs[order]
            docs, places = docs[again], places[again]
            if len(docs) == 0:
                continue
            new = np.concatenate([[True], (docs[1:] != docs[:-1]) | (places[1:] != places[:-1] + 1)])
            last = np.append(np.flatnonzero(new)[1:], len(docs)) - 1
            yield pa.RecordBatch.from_arrays([pa.array(docs[new]), pa.array(places[new]), pa.array(places[last] + window)],
                                             ["doc_id", "low", "high"])
    return run


def _window_rows(window: int):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            if batch.num_rows:
                keys, docs, places = _windows(pa.Table.from_batches([batch]), window)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(docs), pa.array(places)],
                                                 ["window", "doc_id", "low"])
    return run


def _shorten(words: list[bytes], ranges: pa.Scalar) -> list[bytes]:
    """The words outside the given ranges."""
    if not ranges.is_valid:
        return words
    gone = np.zeros(len(words) + 1, np.int32)
    np.add.at(gone, ranges.values.field("low").to_numpy(), 1)
    np.add.at(gone, ranges.values.field("high").to_numpy(), -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]


def _cut(batches: Batches) -> Batches:
    """Texts without the covered words; a text that loses none stays as it is."""
    reader = zstandard.ZstdDecompressor()
    for batch in batches:
        texts = []
        for packed, ranges in zip(batch.column("packed"), batch.column("ranges"), strict=True):
            text = reader.decompress(packed.as_py()) if packed.is_valid else None
            texts.append(b" ".join(_shorten(text.split(), ranges)) if text is not None and ranges.is_valid else text)
        names = [c for c in batch.schema.names if c not in ("packed", "ranges")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(texts, pa.binary()).cast(pa.string())], [*names, "text"])


def _digest(batches: Batches) -> Batches:
    reader = zstandard.ZstdDecompressor()
    for batch in batches:
        rows = []
        for packed, ranges in zip(batch.column("packed"), batch.column("ranges"), strict=True):
            words = reader.decompress(packed.as_py()).split() if packed.is_valid else []
            kept = _shorten(words, ranges)
            rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string())))],
            ["doc_id", "n_words", "n_removed", "kept_sha256"])


def repeated_ranges(docs: DataFrame, window: int = 50, hot: int = 5000) -> DataFrame:
    """doc_id and the word ranges (low, high) to remove, one row per document that has any."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    seen = store(map_batches(rows, _minimisers(window), "doc_id long, minimisers array<long>"))
    each = seen.select("doc_id", F.explode("minimisers").alias("minimiser"))
    shared = each.groupBy("minimiser").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")) \
        .where("a < b").select("minimiser", (F.col("n") > hot).alias("hot"))
    wanted = each.join(shared, "minimiser").groupBy("doc_id").agg(F.collect_set(F.struct("minimiser", "hot")).alias("shared"))
    packed = map_batches(rows, _compress, "doc_id long, packed binary")
    sent = store(map_batches(packed.join(wanted, "doc_id"), _send(window), _SENT))
    dealt = sent.where("not hot").repartition("bucket").sortWithinPartitions("bucket")
    ranges = map_batches(dealt, _repeats(window), "doc_id long, low long, high long")
    single = map_batches(sent.where("hot"), _window_rows(window), "window long, doc_id long, low long")
    first = single.groupBy("window").agg(F.min("doc_id").alias("first"))
    ranges = ranges.union(single.join(first, "window").where("first < doc_id").select("doc_id", "low", F.col("low") + window))
    return ranges.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))


def _with_ranges(docs: DataFrame, window: int) -> DataFrame:
    """``docs`` with its text compressed as ``packed`` and the ranges to remove from it."""
    rest = [f for f in docs.schema.fields if f.name != "text"]
    schema = StructType([*rest, StructField("packed", BinaryType())])
    packed = map_batches(docs.select(*(docs[f.name] for f in rest), docs["text"].cast("string")), _compress, schema)
    found = repeated_ranges(docs, window).withColumnRenamed("doc_id", "ranged_id")
    return packed.join(found, packed["doc_id"].cast("long") == found["ranged_id"], "left").drop("ranged_id")


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` without the words that a window of an earlier document covers.

    A word goes when a window over it also stands in a document with a smaller
    doc_id; windows are judged on the input. The words left in such a text are joined by one
    space; other texts and columns stay as they are. Rows without a doc_id keep
    all words and are no earlier document for others; rows that repeat a doc_id
    are one document.
    """
    # Other columns go by their number, so that none can share a name with a working column.
    plain = docs.toDF(*(c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)))
    joined = _with_ranges(plain, window)
    schema = StructType([*(f for f in plain.schema.fields if f.name != "text"), StructField("text", StringType())])
    return map_batches(joined, _cut, schema).select(*plain.columns).toDF(*docs.columns)


def passage_removal_digest(docs: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 of the kept words, joined by one space, per row.

    A null text has no words.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(_with_ranges(rows, window), _digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
