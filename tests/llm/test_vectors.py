"""Vector search and near-duplicate vectors against all pairs."""

import math

import numpy as np
import pytest

from hirelens.llm import near_vectors, top_products as products
from hirelens.llm.near_vectors import near_duplicate_vectors
from hirelens.llm.top_products import top_products

SCHEMA = "vec_id long, embedding array<float>, digest string, id int"
UNUSABLE = [None, [], [0.0] * 8, [None] + [1.0] * 7, [math.nan] * 8, [math.inf] + [0.0] * 7]


@pytest.fixture(scope="module")
def vectors():
    pick = np.random.default_rng(3)
    centres = pick.standard_normal((20, 8))
    near = centres[pick.integers(0, 20, 150)] + 0.15 * pick.standard_normal((150, 8))
    near[100:120] = near[100]
    return [row.astype(np.float32).tolist() for row in near]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "other", 0) for i, v in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("region_rows", [4096, 20])
def test_near_vectors_match_all_pairs(spark, vectors, region_rows, monkeypatch):
    """With small regions the vectors are dealt several times, and crowded regions into cells."""
    monkeypatch.setattr(near_vectors, "REGION_ROWS", region_rows)
    found = near_duplicate_vectors(frame(spark, vectors + UNUSABLE)).orderBy("vec_id").collect()
    x = np.array(vectors, float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    group = np.arange(len(x))
    for _ in x:
        group = np.array([group[row].min() for row in linked])
    assert [r.component_id for r in found] == [*group, *range(150, 150 + len(UNUSABLE))]
    assert [r.n_links for r in found] == [*(linked.sum(axis=1) - 1), *[0] * len(UNUSABLE)]
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


@pytest.mark.parametrize("query_block, stripe", [(2048, 8192), (4, 25)])
def test_top_products_match_all_pairs(spark, vectors, query_block, stripe, monkeypatch):
    """With small blocks and stripes each query's best rows come from many tasks."""
    monkeypatch.setattr(products, "QUERY_BLOCK", query_block)
    monkeypatch.setattr(products, "STRIPE", stripe)
    found = [tuple(r) for r in top_products(frame(spark, vectors + UNUSABLE), "vec_id % 10 = 0", k=4).orderBy("query_id", "rank").collect()]
    whole = [[math.floor(256 * x) for x in v] for v in vectors] + [None, [], [0] * 8]
    expected = []
    for q in range(0, 151, 10):
        if whole[q] is not None:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if v is not None and i != q)
            expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:4])]
    assert found == expected


def test_large_components_stay_exact(spark):
    big = [[2.0**40, 3.0], [2.0**40, 1.0], [2.0**40, 2.0], [2.0**70, 0.0]]
    found = top_products(frame(spark, big), "vec_id = 0", k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 2**63 - 1), (2, 2**63 - 1), (3, 2**63 - 1)]


def test_empty_tables_and_few_candidates(spark):
    assert near_duplicate_vectors(frame(spark, [])).collect() == []
    assert top_products(frame(spark, [])).collect() == []
    assert top_products(frame(spark, [[1.0, 2.0]])).collect() == []
