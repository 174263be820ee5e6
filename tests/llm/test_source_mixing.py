"""Source mixing: targets against a step-by-step division, and words taken against the targets."""

import random

import numpy as np

from shoplens.llm import source_mixing
from shoplens.llm.source_mixing import exchange, mix_sources


def divided(sizes: list[int], weights=(5, 2, 1), share=1.5, most=2.0) -> list[float]:
    """Share by weight, stop full sources, share what they leave, until none is above."""
    target, full = [0.0] * len(sizes), set()
    while len(full) < len(sizes):
        rest = share * sum(sizes) - sum(most * sizes[i] for i in full)
        weight = sum(weights[i % len(weights)] for i in range(len(sizes)) if i not in full)
        target = [most * s if i in full else rest * weights[i % len(weights)] / weight for i, s in enumerate(sizes)]
        above = {i for i, s in enumerate(sizes) if i not in full and target[i] > most * s}
        if not above:
            break
        full |= above
    else:
        target = [most * s for s in sizes]
    return target


def test_mix_meets_targets_and_repeats_itself(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "GROUP", 64)  # small groups, so that the tree has three levels
    rng = random.Random(2)
    rows = [(i, "word " * int(rng.lognormvariate(3, 1)), rng.choice(["a", "a", "a", "b", "é", "zz", None]), "extra") for i in range(9000)]
    rows += [(9000, None, "a", ""), (9001, "", "only-empty", ""), (9002, " \t\n", None, ""), (9003, "long " * 100_000, "b", ""), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and sorted(r["doc_id"] for r in got) == sorted(r[0] for r in rows)
    words = {r[0]: len((r[1] or "").split()) for r in rows}
    assert all(r["size"] == words[r["doc_id"]] and r["taken"] in (0, r["size"], 2 * r["size"]) for r in got)
    names = ["a", "b", "only-empty", "zz", "é", None]
    sizes = [sum(r["size"] for r in got if r["source"] == s) for s in names]
    for name, size, target in zip(names, sizes, divided(sizes), strict=True):
        mine = [r for r in got if r["source"] == name]
        assert {r["source_size"] for r in mine} == {size} and np.allclose([r["target"] for r in mine], target)
        assert abs(sum(r["taken"] for r in mine) - target) <= (50_000 if name == "b" else 20)  # b has one document that outweighs the rest
    assert sorted(got) == sorted(mix_sources(docs.repartition(7)).collect())
    assert mix_sources(docs.limit(0)).count() == 0


def test_exchange_keeps_words_and_expectations():
    rng = np.random.default_rng(1)
    size = np.array([900, 40, 30, 30, 20, 10, 5, 1, 1, 0])
    held = size * 0.3
    runs = np.array([exchange(size, held, rng.random(len(size))) for _ in range(20_000)])
    assert np.allclose(runs.sum(1), held.sum())
    assert (((runs > 0) & (runs < size)).sum(1) <= 1).all()
    assert np.allclose(runs.mean(0)[:-1] / size[:-1], 0.3, atol=0.02)
