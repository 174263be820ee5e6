"""An n-gram trie in Elias-Fano levels, read from memory-mapped files.

A shard of the trie holds all trigrams (before, word, next) whose middle word
belongs to it. Its levels are the words; the successors of each word; the
words before it, each with it a two-word context; and the successors of each context. In the
last level a successor is stored as its place among the successors of the
middle word, a small number that is found by searching the shorter context first.
Every level is one rising sequence, kept in Elias-Fano form.
"""

from __future__ import annotations

import json
import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs

# Discount of a count, and strength of the shorter context, of the smoothing.
DISCOUNT, STRENGTH = 0.5, 20.0
STEP = 16_384


class Rising:
    """A non-decreasing sequence of 64-bit values: unary high parts and packed low bytes."""

    def __init__(self, high: np.ndarray, zeros: np.ndarray, low: np.ndarray, size: np.ndarray):
        self.high, self.zeros = high, zeros
        self.n, self.bits = int(size[0]), int(size[1])
        # Each value's low bytes, read eight at a time; the array ends with room for the last.
        self.low = np.ndarray(self.n, "<u8", low, strides=(-(-self.bits // 8),)) if self.n and self.bits else None

    @staticmethod
    def pack(values: np.ndarray) -> dict[str, np.ndarray]:
        """The arrays of a sorted uint64 array."""
        n = len(values)
        bits = max(0, int(values[-1]).bit_length() - max(n, 1).bit_length()) if n else 0
        places = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        marks = np.zeros((int(places[-1]) + 128) // 64 * 64 if n else 64, np.uint8)
        marks[places] = 1
        high = np.packbits(marks, bitorder="little").view("<u8")
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(high).astype(np.int64))])[:-1].astype(np.uint32)
        low = values.astype("<u8").view(np.uint8).reshape(n, 8)[:, :-(-bits // 8)]
        return {"high": high, "zeros": zeros, "low": np.append(low.ravel(), np.zeros(8, np.uint8)), "size": np.array([n, bits], np.int64)}

    def _before(self, part: np.ndarray) -> np.ndarray:
        """How many values have a high part smaller than ``part``."""
        word = np.searchsorted(self.zeros, np.maximum(part, 1), "left") - 1
        left = part - self.zeros[word].astype(np.int64)  # find this zero within the word
        gaps, at = ~self.high[word], np.zeros(len(part), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(gaps & np.uint64((1 << step) - 1)).astype(np.int64)
            skip = count < left
            left -= np.where(skip, count, 0)
            at += np.where(skip, step, 0)
            gaps = np.where(skip, gaps >> np.uint64(step), gaps)
        return np.where(part > 0, word * 64 + at + 1 - part, 0)

    def _low(self, i: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.zeros(len(i), np.uint64)
        return self.low[i] & np.uint64((1 << self.bits) - 1)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        out, order = np.full(len(values), -1), np.argsort(values)
        # In rising order neighbouring values lie close by, and short arrays stay in the processor's cache.
        for i in range(0, len(values) if self.n else 0, STEP):
            part = order[i:i + STEP]
            out[part] = self._find(values[part])
        return out

    def _find(self, values: np.ndarray) -> np.ndarray:
        part = (values >> np.uint64(self.bits)).astype(np.int64)
        inside = part <= len(self.high) * 64 - self.n - 1
        part = np.where(inside, part, 0)
        a, b = self._before(part), self._before(part + 1)
        want, end = values & np.uint64((1 << self.bits) - 1), b
        while (a < b).any():
            mid = (a + b) // 2
            less = (self._low(np.minimum(mid, self.n - 1)) < want) & (a < b)
            a, b = np.where(less, mid + 1, a), np.where(less | (a >= b), b, mid)
        return np.where(inside & (a < end) & (self._low(np.minimum(a, self.n - 1)) == want), a, -1)


def _code(p: np.ndarray, steps: int) -> np.ndarray:
    """Quantise probabilities to one byte of equal steps of their logarithm."""
    return np.minimum(np.rint(-np.log2(p) * steps), 255).astype(np.uint8)


def _value(code: np.ndarray, steps: int) -> np.ndarray:
    return np.exp2(-code.astype(np.float64) / steps)


def build_shard(word: np.ndarray, pair: np.ndarray, count: np.ndarray) -> dict[str, np.ndarray]:
    """Levels of a shard from its distinct trigrams, sorted by middle word, then ``pair``.

    ``pair`` holds 32-bit hashes of the word before and the next word.
    """
    before, after = pair >> np.uint64(32), pair & np.uint64(0xFFFFFFFF)
    words, place = np.unique(word, return_inverse=True)
    total = np.bincount(place, count, len(words))
    # Successors of each word.
    follows, follow = np.unique((place.astype(np.uint64) << np.uint64(32)) | after, return_inverse=True)
    owner = (follows >> np.uint64(32)).astype(np.int64)
    times = np.bincount(follow, count, len(follows))
    kinds = np.bincount(owner, minlength=len(words))
    # Two-word contexts, and their successors by place among the successors of the word.
    contexts, context = np.unique((place.astype(np.uint64) << np.uint64(32)) | before, return_inverse=True)
    seen, seen_kinds = np.bincount(context, count, len(contexts)), np.bincount(context, minlength=len(contexts))
    first, width = np.cumsum(kinds) - kinds, int(kinds.max()).bit_length()
    order = np.argsort(relative := ((context << width) + follow - first[place]), kind="stable")
    levels = {"words": words, "follows": follows, "contexts": contexts, "last": relative[order].astype(np.uint64)}
    out = {f"{k}.{part}": v for k in ("words", "follows", "contexts", "last") for part, v in Rising.pack(levels[k]).items()}
    return out | {
        "total": total.astype(np.uint32), "first": first.astype(np.uint32), "width": np.array([width], np.int64),
        "rest1": ((DISCOUNT * kinds + STRENGTH) / (total + STRENGTH)).astype(np.float32),
        "p2": _code((times - DISCOUNT) / (total[owner] + STRENGTH), 8),
        "rest2": _code((DISCOUNT * seen_kinds + STRENGTH) / (seen + STRENGTH), 32),
        "p3": _code((count - DISCOUNT)[order] / (seen[context] + STRENGTH)[order], 8)}


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def write_shard(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write a shard under a name of its own and then rename it, so that a repeated task does no harm."""
    store, name = _open(path)
    head, at = {}, 0
    for key, a in arrays.items():
        head[key] = (a.dtype.str, at, len(a))
        at += -(-a.nbytes // 8) * 8
    text = json.dumps(head).encode()
    text += b" " * (-len(text) % 8)
    part = f"{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(len(text).to_bytes(8, "little") + text)
        for a in arrays.values():
            out.write(a.tobytes() + b"\0" * (-a.nbytes % 8))
    store.move(part, name)


class Shard:
    """A shard read in place: mapped where the folder is a file system, loaded where it is a store."""

    def __init__(self, path: str):
        store, name = _open(path)
        data = pa.memory_map(name).read_buffer() if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name).read_buffer()
        size = int.from_bytes(data[:8].to_pybytes(), "little")
        self.arrays = {k: np.frombuffer(data, np.dtype(kind), n, 8 + size + at) for k, (kind, at, n) in json.loads(data[8:8 + size].to_pybytes()).items()}
        self.levels = {k: Rising(*(self.arrays[f"{k}.{part}"] for part in ("high", "zeros", "low", "size"))) for k in ("words", "follows", "contexts", "last")}

    def count(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place (-1 if absent) and count of each word."""
        at = self.levels["words"].find(words)
        return at, np.where(at >= 0, self.arrays["total"][np.maximum(at, 0)], 0) if len(self.arrays["total"]) else np.zeros(len(at), np.int64)

    def probability(self, place: np.ndarray, before: np.ndarray, after: np.ndarray, base: np.ndarray) -> np.ndarray:
        """Smoothed probability of ``after`` behind ``before`` and the word at ``place``; ``base`` is its own."""
        a, p = self.arrays, base.copy()
        known = np.flatnonzero(place >= 0)
        if not len(known):
            return p
        at, shift = place[known], np.uint64(32)
        follow = self.levels["follows"].find((at.astype(np.uint64) << shift) | after[known])
        p[known] = a["rest1"][at] * p[known] + np.where(follow >= 0, _value(a["p2"][np.maximum(follow, 0)], 8), 0)
        context = self.levels["contexts"].find((at.astype(np.uint64) << shift) | before[known])
        some = np.flatnonzero(context >= 0)
        known, context, follow, at = known[some], context[some], follow[some], at[some]
        p[known] *= _value(a["rest2"][context], 32)
        some = np.flatnonzero(follow >= 0)
        last = self.levels["last"].find(((context[some] << a["width"][0]) + follow[some] - a["first"][at[some]]).astype(np.uint64))
        p[known[some]] += np.where(last >= 0, _value(a["p3"][np.maximum(last, 0)], 8), 0)
        return p
