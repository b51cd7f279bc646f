"""Laws the jobs keep: partitioning does not change results, replays change nothing,
fusions agree, and plans keep the text path on the JVM with top-k pushed before the shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from aisle.operators import listings as L
from aisle.operators import text_index as TI
from aisle.operators import text_search as TS
from aisle.operators import vectors as V
from aisle.plans import search_jobs
from aisle.plans.catalog import Catalog
from conftest import data_dir
from helpers import spark_rows


@pytest.fixture(scope="module")
def cat(spark):
    return Catalog(spark, data_dir("sf0.01"))


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_products_and_search_do_not_depend_on_partitioning(spark, cat, parts):
    base_products = spark_rows(cat.products)
    base_hits = spark_rows(TS.text_search(cat.queries, cat.postings, cat.stats))
    listings = cat.listings.repartition(parts)
    products = L.products_from_listings(listings)
    assert spark_rows(products) == base_products
    postings = TI.build_postings(products.repartition(parts))
    stats = TI.corpus_stats(postings)
    assert spark_rows(TS.text_search(cat.queries.repartition(parts), postings, stats)) == base_hits


def test_replayed_vector_writes_change_nothing(spark, cat):
    upserts = cat.table("vector_upserts")
    once = spark_rows(V.upsert_vectors(upserts))
    assert spark_rows(V.upsert_vectors(upserts.unionByName(upserts).repartition(5))) == once


def test_replayed_update_messages_change_nothing(spark, cat):
    from aisle.operators import updates as U
    messages = cat.messages
    once = spark_rows(U.apply_updates(cat.products, messages))
    shuffled = messages.unionByName(messages.orderBy(F.rand(7))).repartition(7)
    assert spark_rows(U.apply_updates(cat.products, shuffled)) == once


def test_summed_literal_fusion_is_rrf(spark):
    root = data_dir("sf0.01")
    literal = search_jobs.reciprocal_rank_scores(spark, root)
    summed = {(r.query_id, r.item_id): r.s for r in
              literal.groupBy("query_id", "item_id").agg(F.sum("score").alias("s")).collect()}
    fused = {(r.query_id, r.item_id): r.score for r in search_jobs.rrf_fuse(spark, root).collect()}
    assert summed.keys() == fused.keys()
    assert all(abs(summed[k] - fused[k]) < 1e-12 for k in fused)


def test_text_plan_stays_on_the_jvm_with_partial_top_k(cat):
    plan = TS.text_search(cat.queries, cat.postings, cat.stats)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "EvalPython" not in plan and "MapInArrow" not in plan and "Python" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_large_query_side_takes_the_salted_shuffle_path(spark, cat, monkeypatch):
    from aisle.operators import common
    clauses = cat.table("query_clauses")
    broadcast = (spark_rows(TS.text_search(cat.queries, cat.postings, cat.stats)),
                 spark_rows(TS.boolean_search(clauses, cat.postings, cat.stats)),
                 spark_rows(TS.phrase_search(clauses, cat.postings)))
    monkeypatch.setattr(common, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(TS, "BROADCAST_ROW_LIMIT", 0)
    hits = TS.text_search(cat.queries, cat.postings, cat.stats)
    assert "BroadcastExchange" not in hits._jdf.queryExecution().sparkPlan().toString()
    shuffled = (spark_rows(hits), spark_rows(TS.boolean_search(clauses, cat.postings, cat.stats)),
                spark_rows(TS.phrase_search(clauses, cat.postings)))
    assert shuffled == broadcast


def test_rank_all_matches_one_window_per_key(spark):
    from aisle.operators.common import rank_all, rank_top_k
    # One key holds most rows, with many tied scores, so it spans several ranges.
    rows = [(1, f"i{n:04d}", float(n % 37) / 7) for n in range(3000)] + \
           [(2, f"j{n}", 1.0) for n in range(5)] + [(3, "z", 0.5)]
    df = spark.createDataFrame(rows, "query_id long, item_id string, score double").repartition(6)
    assert sorted(map(tuple, rank_all(df).collect())) == sorted(map(tuple, rank_top_k(df).collect()))
