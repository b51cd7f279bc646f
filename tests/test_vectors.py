"""Vector search: exact scoring on small vectors, bucketed and approximate search, cell training."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from aisle.functions import vectors as kernels
from aisle.functions.vectors import batch_candidates, pair_cosine
from aisle.operators import cells as C
from aisle.operators import vectors as V
from aisle.plans import search_jobs, vector_index_jobs
from aisle.plans.catalog import Catalog
from conftest import data_dir


def _store(spark, rows):
    return spark.createDataFrame(
        [("ns1", i, [float(x) for x in v], f"name {i}") for i, v in rows],
        "namespace string, item_id string, embedding array<float>, item_name string")


def test_cosine_top_k_small(spark):
    store = _store(spark, [("A", [2, 0]), ("B", [3, 4]), ("C", [0, 1]), ("D", [-1, 0]), ("Z", [0, 0])])
    queries = spark.createDataFrame([(1, [1.0, 0.0], 3), (2, [0.0, 0.0], 3)],
                                    "query_id long, embedding array<float>, k long")
    got = [(r.item_id, round(r.score, 6), r.rank)
           for r in V.vector_search(spark, store, queries, dim=2).orderBy("rank").collect()]
    assert got == [("A", 1.0, 1), ("B", 0.6, 2), ("C", 0.0, 3)]


def test_ties_rank_by_item_id(spark):
    store = _store(spark, [("b", [1, 1]), ("a", [2, 2]), ("c", [1, 0])])
    queries = spark.createDataFrame([(7, [1.0, 1.0], 2)], "query_id long, embedding array<float>, k long")
    got = [(r.item_id, r.rank) for r in V.vector_search(spark, store, queries, dim=2).orderBy("rank").collect()]
    assert got == [("a", 1), ("b", 2)]


def test_upsert_last_valid_write_wins(spark):
    ups = spark.createDataFrame(
        [(1, "ns1", "x", [1.0, 0.0], {"item_name": "old"}),
         (2, "ns1", "x", [0.0, 1.0], {"item_name": "new"}),
         (3, "ns1", "x", [0.0, 0.0], {"item_name": "zero"}),
         (4, "ns1", "x", [1.0, 2.0, 3.0], None),
         (4, "ns1", "x", [1.0, 2.0, 3.0], None),
         (5, "ns1 ", "x", [1.0, 1.0], None)],
        "write_seq long, namespace string, id string, embedding array<float>, metadata struct<item_name:string>")
    state = {(r.namespace, r.item_id): (r.write_seq, r.item_name) for r in V.upsert_vectors(ups, dim=2).collect()}
    assert state == {("ns1", "x"): (2, "new"), ("ns1 ", "x"): (5, None)}
    verdicts = {r.write_seq: r.reason for r in V.validate_vectors(ups, dim=2).collect()}
    assert verdicts == {1: None, 2: None, 3: "zero_vector", 4: "wrong_dimension", 5: None}


def test_query_blocks_give_same_hits(spark, monkeypatch):
    rng = np.random.default_rng(3)
    store = _store(spark, [(f"i{n}", rng.normal(size=8)) for n in range(300)])
    queries = spark.createDataFrame([(q, [float(x) for x in rng.normal(size=8)], 5) for q in range(40)],
                                    "query_id long, embedding array<float>, k long")
    whole = sorted(map(tuple, V.vector_search(spark, store, queries, dim=8).collect()))
    monkeypatch.setattr(V, "QUERY_BLOCK", 7)
    blocked = sorted(map(tuple, V.vector_search(spark, store, queries, dim=8).collect()))
    assert whole == blocked


@pytest.fixture(scope="module")
def mid(spark):
    return data_dir("sf0.01")


def test_bucketed_with_all_cells_is_exact(spark, mid):
    cat = Catalog(spark, mid)
    celled = V.with_cells(spark, cat.search_store, cat.cells)
    everything = V.vector_search_bucketed(spark, celled, cat.query_vectors, cat.cells, n_probe=64)
    exact = search_jobs.vector_search(spark, mid)
    assert sorted(map(tuple, everything.collect())) == sorted(map(tuple, exact.collect()))


def test_recall_is_a_share(spark, mid):
    rows = search_jobs.vector_recall_at_k(spark, mid).collect()
    assert rows and all(0 <= r.recall <= 1 and r.found <= r.exact_hits for r in rows)


def test_ann_recall_and_true_scores(spark, mid):
    ann = vector_index_jobs.vector_search_ann(spark, mid).collect()
    exact = search_jobs.vector_search(spark, mid).collect()
    want = {}
    for r in exact:
        want.setdefault(r.query_id, set()).add(r.item_id)
    got = {}
    for r in ann:
        got.setdefault(r.query_id, []).append(r)
    scores = {(r.query_id, r.item_id): r.score for r in exact}
    recalls = []
    for q, items in want.items():
        rows = got.get(q, [])
        assert len(rows) == len(items) == len({r.item_id for r in rows})
        recalls.append(len(items & {r.item_id for r in rows}) / len(items))
        for r in rows:
            if (q, r.item_id) in scores:
                assert abs(r.score - scores[(q, r.item_id)]) <= 1e-9
    assert np.mean(recalls) >= 0.95


def test_trained_cells_are_a_fixed_point(spark, mid):
    store = Catalog(spark, mid).search_store
    centres, sizes = C.train_cells(spark, store, k=16)
    vectors = np.array([r.embedding for r in store.select("embedding").collect()], dtype=np.float64)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = np.argmax(unit @ centres.T, axis=1)
    assert (sizes > 0).all() and sizes.sum() == len(unit)
    assert np.array_equal(np.bincount(cells, minlength=len(centres)), sizes)
    for c in range(len(centres)):
        mean = unit[cells == c].sum(axis=0)
        assert np.allclose(centres[c], mean / np.linalg.norm(mean), atol=1e-6)


def test_copies_of_one_vector_pass_at_most_k_rows(spark):
    # A store where most vectors are copies of one vector under different ids.
    rows = [(f"c{n:05d}", [1.0, 2.0, 3.0]) for n in range(2000)] + [("x", [3.0, 2.0, 1.0]), ("y", [1.0, 2.0, 2.9])]
    store = _store(spark, rows).repartition(3)
    queries = spark.createDataFrame([(1, [1.0, 2.0, 3.0], 4), (2, [3.0, 2.0, 1.0], 2)],
                                    "query_id long, embedding array<float>, k long")
    got = [(r.query_id, r.item_id, r.rank) for r in
           V.vector_search(spark, store, queries, dim=3).orderBy("query_id", "rank").collect()]
    assert got == [(1, "c00000", 1), (1, "c00001", 2), (1, "c00002", 3), (1, "c00003", 4),
                   (2, "x", 1), (2, "y", 2)]


def test_cap_ties_keeps_k_per_query_and_exact_score():
    from aisle.functions.vectors import cap_ties
    q = np.array([0, 0, 0, 0, 1, 1])
    s = np.array([0.9, 0.9, 0.9, 0.1, 0.5, 0.4])
    ids = np.array(["b", "a", "c", "d", "e", "f"])
    kept = cap_ties(q, s, ids, np.array([2, 1]))
    assert sorted(ids[kept]) == ["a", "b", "e"]


def test_scoring_a_full_query_block_copies_few_vectors():
    rng = np.random.default_rng(3)
    queries, vectors = rng.normal(size=(4000, 384)), rng.normal(size=(500, 384))
    norms = np.linalg.norm(queries, axis=1)
    tracemalloc.start()
    q, s, v = batch_candidates(queries, norms, np.full(4000, 10), vectors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20
    assert np.array_equal(s, pair_cosine(queries[q], norms[q], vectors[v]))


def test_candidates_of_many_vectors_do_not_pile_up(monkeypatch):
    monkeypatch.setattr(kernels, "SCORE_BLOCK", 200_000)
    rng = np.random.default_rng(5)
    queries, vectors = rng.normal(size=(2000, 16)).astype(np.float32), rng.normal(size=(10_000, 16)).astype(np.float32)

    def batch(values, **columns):
        n = len(values)
        empty = {"query_id": pa.nulls(n, pa.int64()), "k": pa.nulls(n, pa.int64()), "item_id": pa.nulls(n, pa.string()), "item_name": pa.nulls(n, pa.string())}
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * 16), pa.array(values.ravel()))
        return pa.RecordBatch.from_pydict({"unit": pa.array(np.zeros(n, np.int64)), **empty, **columns, "embedding": lists})

    asked = batch(queries, stored=pa.array([False] * 2000), query_id=pa.array(np.arange(2000)), k=pa.array(np.full(2000, 10)))
    held = batch(vectors, stored=pa.array([True] * 10_000), item_id=pa.array([f"i{n:05d}" for n in range(10_000)]))
    tracemalloc.start()
    found = pa.Table.from_batches(V._score_units(16)([asked, held]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20
    best = np.sort((queries / np.linalg.norm(queries, axis=1)[:, None]) @ (vectors / np.linalg.norm(vectors, axis=1)[:, None]).T, axis=1)[:, -10:]
    scores = np.sort(found["score"].to_numpy()[np.lexsort((found["score"].to_numpy(), found["query_id"].to_numpy()))].reshape(2000, 10), axis=1)
    assert np.allclose(scores, best, atol=1e-5)


def test_tables_are_copied_only_for_cells_that_need_it(monkeypatch):
    monkeypatch.setattr(V, "QUERY_BLOCK", 1000)
    # Many queries in all, but few in each cell: nothing is copied.
    even = {c: 600 for c in range(50)}
    assert V._units(even, even, 8) == [(c, c, 1, 1) for c in range(50)]
    # A crowded cell is shared by tasks; cells without queries or vectors have no units.
    assert V._units({1: 2500, 2: 10, 3: 5}, {1: 9000, 2: 9, 4: 7}, 12) == [(1, 0, 3, 4), (2, 12, 1, 1)]


def test_query_copies_follow_cores_and_not_shuffle_partitions(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(V, "_units", lambda *a, units=V._units: dealt.append(units(*a)) or dealt[-1])
    around = [[float(np.cos(n / 50)), float(np.sin(n / 50))] for n in range(300)]
    store = _store(spark, [(f"i{n:03d}", v) for n, v in enumerate(around)])
    queries = spark.createDataFrame([(q, v, 1) for q, v in enumerate(around[:100])], "query_id long, embedding array<float>, k long")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        found = V.vector_search(spark, store, queries, dim=2).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert {r.query_id: r.item_id for r in found} == {q: f"i{q:03d}" for q in range(100)}
    [[(_, _, blocks, parts)]] = dealt
    assert blocks == 1 and parts <= 2 * spark.sparkContext.defaultParallelism
    # More vectors than a task can sort are dealt out all the same.
    monkeypatch.undo()
    assert V._units({0: 10}, {0: 10 * V.VECTOR_PART}, 4) == [(0, 0, 1, 10)]
