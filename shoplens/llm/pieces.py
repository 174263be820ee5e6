"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary.

A unit is a run of spaces with the characters behind it that pieces can join, such
as the letters of one script; no piece reaches over its end. A forward
Viterbi pass gives the best score of every prefix of a unit. Read from the end,
these scores are exact estimates of what is left, so an A-star search
backwards over the piece lattice completes segmentations in order of their
score. The best segmentations of a text combine those of its units.
"""

from __future__ import annotations

import heapq
import math
import re
from bisect import insort
from collections.abc import Iterable, Iterator
from itertools import chain, count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Stands for a literal "▁" of a text while spaces are written that way.
LITERAL = "\U0010ffff"
CACHE_UNITS = 150_000
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


def unit_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Matches the units of a text: two characters side by side may share one only if some piece can join them."""
    group: dict[str, set[str]] = {}
    for piece in pieces:
        word = piece.lstrip(SPACE)
        for a, b in zip(word, word[1:]):
            one, other = group.setdefault(a, {a}), group.setdefault(b, {b})
            if one is not other:
                one |= other
                group.update(dict.fromkeys(other, one))
    runs = {id(g): f"[{re.escape(''.join(sorted(g)))}]+" for g in group.values()}
    return re.compile(f"{SPACE}*(?:{'|'.join([*runs.values(), f'[^{SPACE}]'])})|{SPACE}+")


class _Units(dict):
    """Best segmentations of units, found when first asked for."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, unit: str) -> tuple:
        self[unit] = found = self.find(unit)
        return found


class Vocabulary:
    """Pieces and scores of a model, and the best segmentations of units seen before.

    A character without a piece becomes its UTF-8 bytes, at ten below the lowest
    score for each byte.
    """

    def __init__(self, model: bytes, best: int = 3):
        import ahocorasick
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.text = [source.id_to_piece(i) for i in range(len(source))]
        self.bytes = {int(m[1], 16): i for i, p in enumerate(self.text) if (m := _BYTE.fullmatch(p)) and source.is_byte(i)}
        special = {i for i in range(len(source)) if source.is_byte(i) or source.is_control(i) or source.is_unknown(i)}
        self.pieces = {p: (source.get_score(i), i) for i, p in enumerate(self.text) if i not in special}
        self.single = frozenset(p for p in self.pieces if len(p) == 1)
        self.matches = ahocorasick.Automaton()
        for piece, (score, i) in self.pieces.items():
            self.matches.add_word(piece, (len(piece), score, (i,)))
        self.matches.make_automaton()
        self.lowest = min(s for s, _ in self.pieces.values()) - 10
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        self.spelled = [values.get(i) or piece.replace(SPACE, " ").encode() for i, piece in enumerate(self.text)]
        self.units = unit_pattern(self.pieces)
        self.best, self.known = best, _Units(self._forward)

    def _arcs(self, unit: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """For each end, the pieces that stop there: length, score and ids."""
        arcs: list[list] = [[] for _ in range(len(unit) + 1)]
        for last, piece in self.matches.iter(unit):
            arcs[last + 1].append(piece)
        if not self.pieces.keys() >= set(unit):
            for end, character in enumerate(unit, 1):
                if character not in self.pieces:
                    code = character.replace(LITERAL, SPACE).encode()
                    arcs[end].append((1, self.lowest * len(code), tuple(self.bytes[b] for b in code)))
        return arcs

    def _forward(self, unit: str) -> tuple[float, tuple[int, ...], float]:
        """Score and ids of the best segmentation of a unit, and what its second best scores less.

        Viterbi over both the best and the second-best score of every prefix.
        """
        size = len(unit)
        first, second, by = [-math.inf] * (size + 1), [-math.inf] * (size + 1), [None] * (size + 1)
        first[0] = 0.0
        # The automaton reports pieces by the place they end, just as the scores are needed.
        found = self.matches.iter(unit) if self.single.issuperset(unit) else (
            (end - 1, arc) for end, arcs in enumerate(self._arcs(unit)) for arc in arcs)
        for end, arc in found:
            end += 1
            before = end - arc[0]
            total = first[before] + arc[1]
            if total > first[end]:
                second[end], first[end], by[end] = first[end], total, arc
            elif total > second[end]:
                second[end] = total
            total = second[before] + arc[1]
            if total > second[end]:
                second[end] = total
        parts, at = [], len(unit)
        while at:
            parts.append(by[at][2])
            at -= by[at][0]
        return first[-1], tuple(i for part in reversed(parts) for i in part), first[-1] - second[-1]

    def ranked(self, unit: str) -> list[tuple[float, tuple[int, ...]]]:
        """The best segmentations of a unit with their scores, best first."""
        score, ids, _ = self.known[unit]
        return [(score, ids), *(way for way in self._search(unit) if way[1] != ids)][:self.best]

    def _search(self, unit: str) -> list[tuple[float, tuple[int, ...]]]:
        """Forward scores of all prefixes, then the search from the end.

        Every way on the front completes with exactly the score it is ranked by,
        so only as many ways are kept as segmentations are still wanted.
        """
        arcs = self._arcs(unit)
        ahead = [0.0]
        for end in range(1, len(unit) + 1):
            top = -math.inf
            for length, own, _ in arcs[end]:
                total = ahead[end - length] + own
                if total > top:
                    top = total
            ahead.append(top)
        found: list[tuple[float, tuple[int, ...]]] = []
        # Ways by falling rank: rank, a number that settles ties, place, score and pieces so far (leftmost first).
        front: list[tuple] = [(-ahead[-1], 0, len(unit), 0.0, None)]
        made = 0
        while front:
            rank, _, at, score, way = front.pop(0)
            if at == 0:
                ids: list[int] = []
                while way:
                    ids += way[0]
                    way = way[1]
                found.append((-rank, tuple(ids)))
                if len(found) == self.best:
                    break
                continue
            wanted = self.best - len(found)
            for length, own, piece in arcs[at]:
                rank = -(score + own + ahead[at - length])
                if len(front) < wanted or rank < front[-1][0]:
                    made += 1
                    insort(front, (rank, made, at - length, score + own, (piece, way)))
                    del front[wanted:]
        return found

    def encode(self, text: str) -> tuple[np.ndarray, list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]]:
        """Ids of the best segmentation, and for each of the best ones its score and its changes to these ids.

        A change is the first place, the number of ids replaced, and the new ids.
        """
        words = self.units.findall(SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE)) if text else []
        if len(self.known) > CACHE_UNITS:
            self.known.clear()
        units = list(map(self.known.__getitem__, words))
        score, ids = sum(map(itemgetter(0), units)), np.fromiter(chain.from_iterable(map(itemgetter(1), units)), np.uint32)
        # Only the units with the cheapest second choices can differ in the best segmentations of the text,
        # so only they are searched for more than two scores.
        near = [(loss, n) for loss, n in heapq.nsmallest(self.best - 1, zip(map(itemgetter(2), units), count())) if loss < math.inf]
        ranked: list[tuple[float, tuple]] = [(0.0, ())]
        ways = {n: self.ranked(words[n]) for _, n in near}
        for n in sorted(ways):
            ranked = heapq.nsmallest(self.best, ((loss + ways[n][0][0] - s, (*way, (n, k)) if k else way)
                                                for loss, way in ranked for k, (s, _) in enumerate(ways[n])))
        starts = {n: sum(map(len, map(itemgetter(1), units[:n]))) for n in ways}
        return ids, [
            (score - loss, [(starts[n], len(units[n][1]), ways[n][k][1]) for n, k in way]) for loss, way in ranked]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace")[1:]


_SHARED: dict[int, Vocabulary] = {}


def _vocabulary(model: bytes, best: int) -> Vocabulary:
    """One vocabulary per worker process, so that later tasks find the units of earlier ones."""
    key = hash((model, best))
    if key not in _SHARED:
        _SHARED.clear()
        _SHARED[key] = Vocabulary(model, best)
    return _SHARED[key]


_CHANGES = pa.list_(pa.struct({"score": pa.float64(), "changes": pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}))}))


def encode_pieces(docs: DataFrame, model: bytes, best: int = 3) -> DataFrame:
    """doc_id, ids, segmentations and whole of every row of ``docs`` (doc_id, text).

    ``ids`` are those of the best segmentation (little-endian unsigned 32-bit). ``segmentations``
    lists the ``best`` ones by falling score, each as changes to ``ids``. A null or empty text has no ids and
    one segmentation of score 0. ``whole`` tells whether decoding ``ids`` gives the text back. ``model`` is the content of a SentencePiece model file.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(sent.value, best)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                rows = [vocabulary.encode(t) for t in texts]
                whole = [vocabulary.decode(r[0].tolist()) == t for r, t in zip(rows, texts, strict=True)]
                ways = [[{"score": s, "changes": [{"start": a, "length": n, "ids": i} for a, n, i in c]} for s, c in r[1]] for r in rows]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([r[0].astype("<u4").tobytes() for r in rows], pa.binary()),
                                                  pa.array(ways, _CHANGES), pa.array(whole, pa.bool_())], ["doc_id", "ids", "segmentations", "whole"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids binary, segmentations array<struct<score: double, changes: array<struct<start: int, length: int, ids: array<int>>>>>, whole boolean")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id and text of every row of ``encoded`` (doc_id, ids); null ids give a null text."""
    sent = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(sent.value, 1)
        for batch in batches:
            texts = [None if x is None else vocabulary.decode(np.frombuffer(x, "<u4").tolist()) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
