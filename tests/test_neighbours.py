"""Related items against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from aisle.operators import neighbours as N
from aisle.operators import vectors as V
from aisle.plans.catalog import Catalog
from aisle.plans.vector_index_jobs import similar_products
from conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_products_recall_and_scores(spark, scale):
    root = data_dir(scale)
    cat = Catalog(spark, root)
    names = {r.item_id: r.item_name for r in cat.products.select("item_id", "item_name").collect()}
    stored = {r.item_id: r.embedding for r in cat.search_store.collect() if r.item_id in names}
    ids = sorted(stored)
    unit = np.array([stored[i] for i in ids], dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scores = unit @ unit.T
    found = {}
    for r in similar_products(spark, root).collect():
        found.setdefault(r.item_id, {})[r.rank] = r
    assert sorted(found) == ids
    shares = []
    for a, item in enumerate(ids):
        rows = [found[item][rank] for rank in range(1, min(3, len(ids) - 1) + 1)]
        assert len(found[item]) == len(rows) == len({r.similar_id for r in rows}) and item not in {r.similar_id for r in rows}
        assert [(-round(r.score, 6), r.similar_id) for r in rows] == sorted((-round(r.score, 6), r.similar_id) for r in rows)
        for r in rows:
            assert abs(r.score - scores[a, ids.index(r.similar_id)]) < 1e-9 and r.similar_name == names[r.similar_id]
        exact = sorted((-round(s, 6), i) for s, i in zip(scores[a], ids) if i != item)[:3]
        shares.append(len({i for _, i in exact} & {r.similar_id for r in rows}) / len(exact))
    assert np.mean(shares) >= 0.95


def test_copies_of_a_vector_are_searched_once(spark):
    rows = [(f"c{n:03d}", [1.0, 0.0], "copy") for n in range(500)] + [("x", [0.9, 0.1], "x"), ("y", [0.0, 1.0], None)]
    items = spark.createDataFrame(rows, "item_id string, embedding array<float>, item_name string")
    distinct = N.distinct_vectors(items, 3)
    distinct = spark.createDataFrame(distinct.collect(), distinct.schema)
    assert distinct.count() == 3
    store = distinct.selectExpr("'ns1' namespace", "string(vector_id) item_id", "embedding", "'' item_name")
    near = V.vector_search(spark, store, distinct.selectExpr("vector_id query_id", "embedding", "4L k"), dim=2)
    found = {}
    for r in N.similar_items(items, distinct, near, 3).orderBy("rank").collect():
        found.setdefault(r.item_id, []).append(r.similar_id)
    assert len(found) == 502 and found["c000"] == ["c001", "c002", "c003"]
    assert found["c499"] == found["x"] == ["c000", "c001", "c002"] and found["y"] == ["x", "c000", "c001"]
