"""Hard negatives against brute force, over several blocks, with odd rows among random ones."""

import numpy as np
import pytest

from shoplens.llm import hard_negatives
from shoplens.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, vector array<long>, label int, rank string"


@pytest.mark.parametrize("block", [400, 32768])
def test_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 9))
    x = np.floor(256 * (centres[rng.integers(0, 12, 1500)] + 0.4 * rng.normal(size=(1500, 9)))).astype(int)
    x[20:40], x[50] = x[19], 0
    x[60] = -x[0]
    label = rng.choice([0, 0, 0, 1, 2, 3], 1500)
    label[70] = 9  # the only row of its label
    rows = [(i, v.tolist(), int(k), "") for i, (v, k) in enumerate(zip(x, label, strict=True))]
    odd = [(5000, None, 1, ""), (5010, [None] + [1] * 8, 1, ""), (5020, [9999] * 9, None, ""), (5030, [], 1, ""), (None, [5] * 9, 1, ""), rows[7],
           (5040, [1, 2], 1, ""), (5050, [2, 2], 1, "")]
    vectors = spark.createDataFrame(rows + odd, SCHEMA)
    got = {tuple(r) for r in mine_hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect()}
    want, ids = set(), np.arange(1500)
    for i in range(0, 1500, 10):
        score = x @ x[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if label[j] == label[i] and j != i][:5]:
            fits = [j for j in order if label[j] != label[i] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]][:10]
            want |= {(i, p, r, j, score[p], score[j]) for r, j in enumerate(fits, 1)}
    assert len(want) > 1000 and got == want
    assert mine_hard_negatives(vectors.limit(0), vectors).count() == 0
    assert mine_hard_negatives(vectors, vectors.limit(0)).count() == 0


def test_large_components_stay_exact(spark):
    big = 3 * 10**8
    vectors = spark.createDataFrame([(0, [big, 1], 0, ""), (1, [big, 3], 0, ""), (2, [big // 2, 5], 1, ""), (3, [big // 2, 6], 1, "")], SCHEMA)
    got = [tuple(r) for r in mine_hard_negatives(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 3, big * big + 3, big * big // 2 + 6), (0, 1, 2, 2, big * big + 3, big * big // 2 + 5)]
