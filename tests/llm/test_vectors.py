"""Vector operators against brute force, with odd rows among random ones."""

import numpy as np
import pytest

from shoplens.llm.near_vectors import near_duplicate_vectors
from shoplens.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, vector array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    x = (centres[rng.integers(0, 40, 1500)] + rng.normal(size=(1500, 16)) * rng.choice([0.02, 0.1, 0.5], (1500, 1))).astype(np.float32)
    x[10:14] = x[9]
    out = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [0.0] * 16, [nan] * 16, [inf] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0]]
    return out, [*((5000 + i, v, 0) for i, v in enumerate(odd)), (6000, out[9][1], None), out[3]]


def test_links_and_components_equal_brute_force(spark, rows):
    good, odd = rows
    got = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(good + odd, SCHEMA)).collect()}
    x, label = np.array([r[1] for r in good]), np.array([r[2] for r in good])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    link = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(link, False)
    part = np.arange(len(x))
    while (low := np.minimum(part, np.where(link, part, len(x)).min(1))).tolist() != part.tolist():
        part = low
    assert link.sum() > 100 and len(got) == len(good) + len(odd) - 1
    assert [(got[i]["n_links"], got[i]["component_id"]) for i in range(len(x))] == list(zip(link.sum(1), part, strict=True))
    assert all((got[r[0]]["n_links"], got[r[0]]["component_id"], got[r[0]]["kept"]) == (0, r[0], True) for r in odd[:-1])
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_recall_scores_and_order(spark, rows):
    good, odd = rows
    table = spark.createDataFrame(good + odd, SCHEMA)
    got = nearest_vectors(table, table.where("vec_id % 50 = 0")).toPandas()
    every = {r[0]: np.array(r[1], float) for r in [*good, odd[-2]]}
    hits = 0
    for query, own in got.groupby("query_id"):
        own = own.sort_values("rank")
        q = every[query]
        score = {i: v @ q / np.sqrt((v @ v) * (q @ q)) for i, v in every.items() if i != query}
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(own.score, [score[i] for i in own.vec_id], atol=1e-12)
        assert own.sort_values(["score", "vec_id"], ascending=[False, True]).vec_id.tolist() == own.vec_id.tolist()
        hits += sum(s >= sorted(score.values())[-5] - 1e-12 for s in own.score)
    assert got.query_id.nunique() == 31 and hits >= 0.9 * 5 * 31
    few = spark.createDataFrame(good[:3], SCHEMA)
    assert nearest_vectors(few, few).count() == 6 and nearest_vectors(few.limit(0), few.limit(0)).count() == 0


def test_vectors_of_each_length_meet_their_like(spark):
    rows = [(i, [1.0, i / 1000], 1) for i in range(6)] + [(10 + i, [1.0, 0.0, i / 1000], 1) for i in range(4)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(vectors).collect()}
    assert got == {i: (5, 0) for i in range(6)} | {10 + i: (3, 10) for i in range(4)}
    near = {(r["query_id"], r["vec_id"]) for r in nearest_vectors(vectors, vectors.where("vec_id in (0, 10)")).collect()}
    assert near == {(0, i) for i in range(1, 6)} | {(10, i) for i in range(11, 14)}
