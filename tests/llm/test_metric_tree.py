"""Search against all inner products."""

import random

import numpy as np

from obsengine.llm import metric_tree
from obsengine.llm.metric_tree import top_k


def test_equals_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "PART", 300)
    monkeypatch.setattr(metric_tree, "PAGE", 40)
    monkeypatch.setattr(metric_tree, "BLOCK", 60)
    rng = random.Random(4)
    rows = [(i, [rng.randrange(-9, 10) + (i % 5) * 3 for _ in range(6)]) for i in range(1500)]
    rows += [(2000 + i, [7, 7, 7, 7, 7, 7]) for i in range(900)]
    rows += [(5000, None), (None, [1] * 6), (5010, [40]), (5011, []), (5020, [3, None])]
    docs = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in top_k(docs, "vec_id % 10 = 0", 12).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    valid = [(i, v + [0] * (6 - len(v))) for i, v in rows if i is not None and v is not None and None not in v]
    for q, a in valid:
        if q % 10 == 0:
            all_scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in valid if i != q)[:12]
            assert sorted(got.pop(q)) == [(k + 1, i, -s) for k, (s, i) in enumerate(all_scores)]
    assert not got and top_k(docs.limit(0), "vec_id % 10 = 0", 12).count() == 0


def test_rows_with_one_id_count_once(spark):
    rows = [(0, [1, 0]), (0, [2, 0]), (0, [2, 0]), (1, [5, 5]), (2, [4, 9]), (2, [3, 9])]
    got = top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id = 0", 5).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [(1, 1, 10), (2, 2, 8)]


def test_far_pages_are_left_out():
    rng = np.random.default_rng(5)
    centres = rng.integers(-500, 500, (40, 8))
    vectors = np.repeat(centres, 200, 0) + rng.integers(-5, 6, (8000, 8))
    square = (vectors ** 2).sum(1)
    points = np.column_stack([vectors, np.sqrt(square.max() - square)])
    tree = metric_tree.Tree(metric_tree.build(0, 0, np.arange(8000), points))
    asked = np.arange(0, 8000, 100)
    queries = np.column_stack([vectors[asked], np.zeros(80)])
    ids, scores = tree.search(asked, queries, 10, np.full(80, -np.inf))
    every = vectors[asked] @ vectors.T
    for row, own in enumerate(asked):
        order = [i for i in np.lexsort((np.arange(8000), -every[row])) if i != own][:10]
        assert ids[row].tolist() == order and scores[row].tolist() == every[row, order].tolist()
    assert tree.scored < 0.5 * every.size
