"""Words of whole texts as NumPy arrays, a block of documents at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; in UTF-8 that equals the same rule on characters.
Blocks keep the working arrays small however long a text or a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Odd multiplier of the positional hash, its inverse modulo 2**64, and a random value per byte.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_BYTE = np.random.default_rng(20260302).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK_BYTES, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_STEP), _powers(_BACK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Block(NamedTuple):
    """Words of consecutive documents ``first`` to ``first + len(offsets) - 2`` of a batch.

    ``data`` holds their bytes; word ``i`` is ``data[starts[i]:ends[i]]``, and
    document ``d`` has the words ``offsets[d]`` to ``offsets[d + 1]``.
    """

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the byte offset of each text; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def blocks(texts: pa.Array, lower: bool = False) -> Iterator[Block]:
    """Cut a string column into blocks of whole documents of about ``BLOCK_BYTES``."""
    data, at = text_buffer(texts)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1)
        part, inner = data[at[first]:at[last]], at[first:last + 1] - at[first]
        part = _LOWER[part] if lower else part
        # A word starts where the byte before is white or belongs to another text.
        solid = ~_WHITE[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[inner] = True
        before = np.concatenate([[False], solid[:-1]]) if len(part) else solid
        after = np.concatenate([solid[1:], [False]]) if len(part) else solid
        starts = np.flatnonzero(solid & (~before | edge[:-1]))
        ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
        yield Block(first, part, starts, ends, np.searchsorted(starts, inner))
        first = last


def word_hashes(block: Block) -> np.ndarray:
    """A 64-bit hash of each word of a block, equal wherever the same word stands."""
    out = np.empty(len(block.starts), np.uint64)
    i = 0
    while i < len(out):
        low = int(block.starts[i])
        j = int(np.searchsorted(block.ends, low + BLOCK_BYTES, "right"))
        if j == i:  # one word longer than a block: hash its pieces in turn
            h = 0
            for k in range(low, int(block.ends[i]), BLOCK_BYTES):
                piece = _BYTE[block.data[k:min(k + BLOCK_BYTES, int(block.ends[i]))]]
                h = (h * _STEP + int((piece * _UP[:len(piece)]).sum(dtype=np.uint64))) % (1 << 64)
            out[i] = h
            i += 1
            continue
        span = _BYTE[block.data[low:int(block.ends[j - 1])]]
        sums = np.empty(len(span) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(span * _UP[:len(span)], out=sums[1:])
        s, e = block.starts[i:j] - low, block.ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * _DOWN[s]
        i = j
    return mix(out)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words; empty if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0xF1357AEA2E62A9C5) + words[k:k + n]
    return mix(out)
