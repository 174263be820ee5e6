"""Token sequences of near-equal length from whole documents.

Each task tokenises its documents and collects them into groups of a few dozen
windows. A text longer than a window first fills whole windows; what is left of
every document is dealt to the group's windows by Karmarkar-Karp multiway
differencing: partial partitions are merged so that the fullest window of one
meets the emptiest of the other, largest imbalance first. If a window still
exceeds the capacity, the group gets one window more. Nothing is shuffled.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import map_batches

GROUP_WINDOWS = 48
SLACK = 12
CACHE_WORDS = 1_500_000
TEXT_BYTES = 1 << 20


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Partition items into ``windows`` lists of item numbers with near-equal total size."""
    heap = [(-size, i, [0] * (windows - 1) + [size], [()] * (windows - 1) + [(i,)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, low, left = heapq.heappop(heap)
        _, _, high, right = heapq.heappop(heap)
        # Both are sorted by size, so reversing one pairs full windows with empty ones.
        merged = sorted((a + b, k) for k, (a, b) in enumerate(zip(low, reversed(high), strict=True)))
        sums = [s for s, _ in merged]
        heapq.heappush(heap, (sums[0] - sums[-1], tie, sums, [(left[k], right[-1 - k]) for _, k in merged]))

    def flat(node: tuple) -> Iterator[int]:
        stack = [node]
        while stack:
            for x in stack.pop():
                if isinstance(x, tuple):
                    stack.append(x)
                else:
                    yield x

    return [sorted(flat(w)) for w in heap[0][3]] if heap else [[] for _ in range(windows)]


class _Words(dict):
    """Numbers the distinct words of a task and remembers which are not tokenised yet."""

    def __init__(self):
        super().__init__()
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        self.fresh.append(word)
        return n


class WordTokenizer:
    """Token ids of texts from the ids of their words, each distinct word being encoded once.

    Right for tokenizers that drop white space and letter case and never join
    across white space.
    """

    def __init__(self, definition: str, cached_words: int = CACHE_WORDS):
        from tokenizers import Tokenizer

        self.model, self.cached_words = Tokenizer.from_str(definition), cached_words
        self._clear()

    def _clear(self) -> None:
        self.words = _Words()
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.words) > self.cached_words:
            self._clear()
        # The model ignores case, but for the names of its special tokens.
        split = [(t.encode() if "<|" in t else t.encode().lower()).split() for t in texts]
        numbers = np.fromiter((n for words in split for n in map(self.words.__getitem__, words)), np.int64, sum(map(len, split)))
        if self.words.fresh:
            fresh, self.words.fresh = [w.decode() for w in self.words.fresh], []
            found = self.model.encode(fresh, is_pretokenized=True, add_special_tokens=False)
            counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(fresh)) if found.ids else np.zeros(len(fresh), np.int64)
            self.ids = np.concatenate([self.ids, np.array(found.ids, np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        low, size = self.ends[numbers], np.diff(self.ends)[numbers]
        after = np.cumsum(size)
        ids = self.ids[np.repeat(low - (after - size), size) + np.arange(after[-1] if len(after) else 0)]
        return np.split(ids, np.concatenate([[0], after])[np.cumsum([len(w) for w in split])[:-1]]) if texts else []


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str, cached_words: int) -> WordTokenizer:
    """One tokenizer per worker process, so that later tasks find the words of earlier ones."""
    return WordTokenizer(definition, cached_words)


def _windows(pieces: list[tuple], capacity: int) -> list[list[tuple]]:
    """Deal pieces (row, start, ids) to as few near-equal windows as hold them."""
    sizes = [len(p[2]) for p in pieces]
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = difference(sizes, windows)
        if max(sum(sizes[i] for i in w) for w in dealt) <= capacity:
            return [[pieces[i] for i in w] for w in dealt if w]
        windows += 1


def _packed(docs: Iterator[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Windows of pieces (document, start, ids) from documents and their ids."""
    room = GROUP_WINDOWS * (capacity - min(SLACK, capacity // 8))
    group, held = [], 0
    for doc, ids in docs:
        whole = len(ids) // capacity * capacity
        for at in range(0, whole, capacity):
            yield [(doc, at, ids[at:at + capacity])]
        while whole < len(ids):
            part = ids[whole:whole + room - held]
            group.append((doc, whole, part))
            held, whole = held + len(part), whole + len(part)
            if held == room:
                yield from _windows(group, capacity)
                group, held = [], 0
    if group:
        yield from _windows(group, capacity)


_COLUMNS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
            "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2,
                   cached_words: int = CACHE_WORDS, keep_words: bool = True) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, start (tokens of its document before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in
    the sequence. A document is its token ids and ``end_id``; a null or empty
    text is just that id. Every row of ``docs`` is packed, repeated ones too.
    ``tokenizer`` is the path of a tokenizer file that drops white space. It is read once here and sent to the tasks. A worker process remembers
    the ids of up to ``cached_words`` words, about 200 bytes each; fewer save memory and cost time.
    Without ``keep_words`` it forgets them, and the tokenizer, when its task ends.
    """
    with open(tokenizer, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = (_tokenizer if keep_words else WordTokenizer)(model.value, cached_words)
        base = TaskContext.get().partitionId() << 32

        def tokenised() -> Iterator[tuple]:
            for batch in batches:
                ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").fill_null("")
                first, size = 0, 0
                lengths = pa.compute.binary_length(texts).to_pylist()
                for i, n in enumerate(lengths):
                    size += n
                    if size > TEXT_BYTES or i == len(lengths) - 1:
                        for doc, found in zip(ids[first:i + 1], encode(texts[first:i + 1].to_pylist()), strict=True):
                            yield (doc, len(found) + 1), np.append(found, np.uint32(end_id))
                        first, size = i + 1, 0

        rows: list[tuple] = []
        for n, window in enumerate(_packed(tokenised(), capacity)):
            offset = 0
            for (doc, total), start, ids in window:
                rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, base + n, offset))
                offset += len(ids)
            if len(rows) > 2000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _COLUMNS.values(), strict=True)], list(_COLUMNS))
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _COLUMNS.values(), strict=True)], list(_COLUMNS))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(
        rows, run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
