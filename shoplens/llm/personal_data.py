"""Personal data and credentials in whole texts.

Four kinds have an exact shape: e-mail addresses, IPv4 addresses, payment card
numbers and international phone numbers. Less regular ones, credentials and
national identity or phone numbers, are found by weak supervision: several
labelers (shape, variety of characters, a gazetteer of naming words, and the
context before the value) vote on every candidate, expectation-maximisation
estimates how reliable each labeler is from the votes of the whole corpus,
and the resulting labels train a logistic classifier of spans, which sees the characters
of a value and the words before it instead of the votes. Votes are
counted by their pattern, so the corpus reaches the fit as a table whose size
does not grow with it.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import map_batches

KINDS = ("email", "ip", "card", "phone", "credential", "identity")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_CREDENTIAL = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+=*")
_IDENTITY = re.compile(r"(?<![0-9A-Za-z.+-])\(?[0-9]{2,4}\)?(?:[\x20./-][0-9]{2,5}){2,3}(?![0-9A-Za-z-])")
# Words that name a credential or a personal number, and words that name other long values.
_SECRET_WORDS = re.compile(r"token|secret|passw|pwd|api.?key|private.?key|access.?key|auth|bearer|credential", re.I)
_NUMBER_WORDS = re.compile(r"\b(?:ssn|passport|phone|tel|mobile|fax|call|identity|tax.?id|licen[cs]e.?no)\b", re.I)
_OTHER_WORDS = re.compile(r"commit|checksum|digest|sha-?\d*|md5|isbn|version|http|www\.", re.I)
# How access keys of common services begin.
_ISSUED = ("AKIA", "ASIA", "AIza", "eyJ", "ghp_", "gho_", "ghs_", "github_pat_", "glpat-", "npm_", "rk_live_", "sk_live_", "xoxb-", "xoxp-")
LABELERS = 4
# Hashed features of the span classifier, and how many spans of each vote pattern it learns from.
FEATURES, EXAMPLES = 512, 48
_RUN = re.compile(r"[0-9]+|[a-z]+|[A-Z]+")
_WORD = re.compile(r"[^\W\d_]+")
_PATTERN_ROWS = pa.schema([("pattern", pa.list_(pa.int32())), ("n", pa.int64()),
                           ("examples", pa.list_(pa.struct([("mark", pa.int64()), ("features", pa.list_(pa.int32()))])))])


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of the kinds with an exact shape, in order.

    Matches of one kind are the leftmost ones that do not overlap; a match that fails its check is
    dropped and its text is not searched again for that kind.
    """
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, 0, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
        for m in _CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(c in "0123456789" for c in m.group()) <= 15]
    return sorted(found)


def _votes(text: str, start: int, end: int, kind: int) -> tuple[int, ...]:
    """Each labeler's vote on a candidate (1 yes, 0 no, -1 none), then its length class."""
    value, before = text[start:end], text[max(0, start - 24):start]
    naming = _SECRET_WORDS if kind == 4 else _NUMBER_WORDS
    if kind == 4:
        kinds = sum(any(test(c) for c in value) for test in (str.islower, str.isupper, str.isdigit))
        hexadecimal = not value.lower().strip("0123456789abcdef=")
        shape = 1 if hexadecimal and len(value) >= 32 or kinds == 3 else 0 if any(c in value for c in "/_-") else -1
        varied = int(len(set(value)) >= min(10, len(value) // 2))
    else:
        digits = sum(c.isdigit() for c in value)
        shape = int(9 <= digits <= 11)
        varied = int(len(set(value)) >= 5)
    gazetteer = 1 if naming.search(before) or value.startswith(_ISSUED) else 0 if _OTHER_WORDS.search(before) else -1
    context = 1 if before.rstrip(" \"'").endswith(("=", ":")) else 0
    return shape, varied, gazetteer, context, min(len(value) // 8, 7)


def span_features(text: str, start: int, end: int) -> list[int]:
    """Numbers of the features of a span that no labeler votes on alone: characters, length and the words before it.

    They are hashed into ``FEATURES`` numbers; 0 is the constant.
    """
    value, before = text[start:end], text[max(0, start - 40):start]
    runs = _RUN.sub(lambda m: "0" if m.group()[0] in "0123456789" else "a" if m.group()[0].islower() else "A", value[:64])
    found = [f"shape {runs[:6]}", f"runs {min(len(runs) // 4, 8)}", f"length {min(len(value) // 4, 16)}", f"distinct {len(set(value)) // 3}",
             f"digits {8 * sum(c in '0123456789' for c in value) // len(value)}", f"start {value[:4]}", f"mark {before[-1:]}", f"marks {before[-3:].strip(chr(32))[:1]}"]
    words = _WORD.findall(before.lower())[-3:]
    found += [f"word {w}" for w in words] + [f"last {w}" for w in words[-1:]]
    return [0, *sorted({1 + zlib.crc32(f.encode("utf-8", "replace")) % (FEATURES - 1) for f in found})]


def _candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of values that may be personal and overlap no span of an exact kind."""
    if not _DIGIT.search(text) and not any(p in text for p in _ISSUED):
        return
    for kind, pattern in ((4, _CREDENTIAL), (5, _IDENTITY)):
        i = 0
        for m in pattern.finditer(text):
            start, end = m.span()
            while i < len(taken) and taken[i][2] <= start:
                i += 1
            if i < len(taken) and taken[i][0] < end:
                continue
            if kind == 4 and not m.group().startswith(_ISSUED) and not (_DIGIT.search(m.group()) and re.search("[A-Za-z]", m.group())):
                continue
            yield start, kind, end


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each batch, how often each vote pattern occurs, with the features of its ``EXAMPLES`` spans of smallest hash."""
    for batch in batches:
        counts: dict[tuple, int] = {}
        examples: dict[tuple, dict[int, list[int]]] = {}
        for text in batch.column("text").to_pylist():
            for start, kind, end in _candidates(text or "", base_spans(text or "")):
                key = (kind, *_votes(text, start, end, kind))
                counts[key] = counts.get(key, 0) + 1
                # The order of the hashes draws a sample that does not depend on how texts are dealt to tasks.
                mark = xxhash.xxh64_intdigest(text[max(0, start - 40):end].encode("utf-8", "replace")) >> 1
                held = examples.setdefault(key, {})
                if mark not in held and (len(held) < EXAMPLES or mark < max(held)):
                    held[mark] = span_features(text, start, end)
                    if len(held) > EXAMPLES:
                        del held[max(held)]
        rows = [{"pattern": list(k), "n": n, "examples": [{"mark": m, "features": f} for m, f in examples[k].items()]} for k, n in counts.items()]
        yield pa.RecordBatch.from_pylist(rows, _PATTERN_ROWS)


def label_patterns(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    ``votes`` has a column per labeler (1, 0, or -1 for none). Each labeler has
    a rate of votes for true and for false candidates, pulled towards being
    better than chance.
    """
    cast = votes >= 0
    belief = np.clip(np.where(cast, votes, 0.5).mean(1), 0.05, 0.95)
    for _ in range(rounds):
        true, false = counts * belief, counts * (1 - belief)
        prior = (true.sum() + 1) / (counts.sum() + 2)
        hit = ((true[:, None] * (votes == 1)).sum(0) + 4) / ((true[:, None] * cast).sum(0) + 5)
        slip = ((false[:, None] * (votes == 1)).sum(0) + 1) / ((false[:, None] * cast).sum(0) + 5)
        gain = np.where(votes == 1, np.log(hit / slip), np.where(votes == 0, np.log((1 - hit) / (1 - slip)), 0)).sum(1)
        belief = 1 / (1 + np.exp(-np.clip(gain + np.log(prior / (1 - prior)), -30, 30)))
    return belief


def train_spans(examples: list[list[int]], weight: np.ndarray, belief: np.ndarray) -> np.ndarray:
    """Weights of a logistic classifier of spans, fitted by Newton steps to the estimated labels of examples."""
    x = np.zeros((len(examples), FEATURES))
    for row, features in zip(x, examples, strict=True):
        row[features] = 1
    theta, weight = np.zeros(FEATURES), weight / weight.mean()
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (weight * (belief - p)) - theta
        theta += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(FEATURES), slope)
    return theta


def fit_spans(docs: DataFrame) -> dict[int, np.ndarray]:
    """The classifier of each less regular kind, learned from all texts of ``docs``.

    Every candidate's votes count towards the reliability of the labelers. The classifier is then
    trained on up to ``EXAMPLES`` different candidates of each vote pattern.
    """
    texts = docs.select(F.col("text").cast("string"))
    found = map_batches(
        texts, _patterns, "pattern array<int>, n long, examples array<struct<mark: long, features: array<int>>>").checkpoint()
    counts = {tuple(r["pattern"]): r["n"] for r in found.groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()}
    first = Window.partitionBy("pattern").orderBy("mark")
    spans = found.select("pattern", F.inline("examples")).groupBy("pattern", "mark").agg(F.min("features").alias("features")) \
        .withColumn("place", F.row_number().over(first)).where(F.col("place") <= EXAMPLES).orderBy("pattern", "mark").collect()
    model: dict[int, np.ndarray] = {}
    for kind in (4, 5):
        own = [p for p in counts if p[0] == kind]
        if own:
            n = np.array([counts[p] for p in own], float)
            belief = dict(zip(own, label_patterns(np.array(own)[:, 1:1 + LABELERS], n), strict=True))
            drawn = Counter(tuple(r["pattern"]) for r in spans)
            taught = [r for r in spans if r["pattern"][0] == kind]
            # Frequent patterns weigh more, but do not drown the rare ones.
            weight = np.array([np.sqrt(counts[tuple(r["pattern"])]) / drawn[tuple(r["pattern"])] for r in taught])
            model[kind] = train_spans([r["features"] for r in taught], weight, np.array([belief[tuple(r["pattern"])] for r in taught]))
    return model


def _all_spans(text: str, model: dict[int, np.ndarray]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    base = base_spans(text)
    return base, sorted(base + [(s, k, e) for s, k, e in _candidates(text, base) if k in model and model[k][span_features(text, s, e)].sum() > 0])


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_personal_data(docs: DataFrame, model: dict[int, np.ndarray] | None = None) -> DataFrame:
    """Personal data of every row of ``docs`` (doc_id, text).

    Returns doc_id, the counts n_email, n_ip, n_card and n_phone, base_sha256
    (digest of the spans of these four kinds), spans: all spans as kind:start:end in
    code points, joined by commas, and n_spans, their number. A null text is empty. ``model`` comes
    from ``fit_spans``; without it the texts themselves are used for the fit.
    """
    model = fit_spans(docs) if model is None else model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                base, spans = _all_spans(text or "", model)
                kinds = [k for _, k, _ in base]
                rows.append((*(kinds.count(k) for k in range(4)), hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans), len(spans)))
            columns = [pa.array([r[i] for r in rows], pa.string() if i in (4, 5) else pa.int64()) for i in range(7)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    names = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_spans"]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(
        rows, run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_spans long")


def mask_personal_data(docs: DataFrame, model: dict[int, np.ndarray] | None = None) -> DataFrame:
    """``docs`` with each personal value in ``text`` replaced by its kind in angle brackets.

    Overlapping values become one, named for the first. A null text stays null.
    """
    model = fit_spans(docs) if model is None else model

    def mask(text: str | None) -> str | None:
        if text is None:
            return None
        parts, end = [], 0
        for s, k, e in _all_spans(text, model)[1]:
            if s >= end:
                parts += [text[end:s], f"<{KINDS[k]}>"]
            end = max(end, e)
        return "".join([*parts, text[end:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array([mask(t) for t in batch.column(at).to_pylist()], pa.string()))

    rows = docs.withColumn("text", F.col("text").cast("string"))
    return map_batches(rows, run, rows.schema)
