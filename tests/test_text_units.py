"""Searches of large query logs: the same results without a row for every match."""

from __future__ import annotations

import re

import pytest

from aisle.operators import text_index as TI
from aisle.operators import text_search as TS
from aisle.operators import text_units as TU


@pytest.mark.parametrize("unit_rows", [1 << 19, 40])
def test_large_batches_find_the_same_products(spark, monkeypatch, unit_rows):
    names = ["oak table", "oak lamp table", "red oak chair", "lamp", None, "blue lamp lamp shade"]
    products = spark.createDataFrame(
        [(f"P{n:03d}", names[n % 6], names[n % 5]) for n in range(90)], "item_id string, item_name string, brand string")
    fields = ["item_name", "brand"]
    postings = TI.build_postings(products, fields)
    stats = TI.corpus_stats(postings)
    queries = spark.createDataFrame([(1, "oak"), (2, "Lamp lamp table"), (3, "shade oak"), (4, "none"), (None, "chair"), (5, None)],
                                    "query_id long, query string")
    terms = TS.query_terms(queries, fields).cache()

    def found(by_field: bool) -> list[tuple]:
        rows = TS.best_text_matches(terms, postings, stats, "query_id", 7, by_field).collect()
        return sorted(((r.query_id or 0, r["rank"], r.item_id, round(r.score, 9)) for r in rows))

    joined = [found(False), found(True)]
    assert len(joined[0]) == 4 * 7
    monkeypatch.setattr(TS, "MATCH_ROW_LIMIT", 0)
    monkeypatch.setattr(TU, "UNIT_ROWS", unit_rows)
    monkeypatch.setattr(TS, "bm25_field_scores", None)
    assert [found(False), found(True)] == joined


def test_candidates_do_not_grow_with_shuffle_partitions(spark):
    products = spark.createDataFrame([(f"P{n:04d}", "oak " * (1 + n % 50)) for n in range(2000)], "item_id string, item_name string")
    postings = TI.build_postings(products, ["item_name"])
    terms = spark.createDataFrame([(1, "item_name", "oak")], "query_id long, field string, term string")
    weighted = TS.weighted_postings(postings, TI.corpus_stats(postings))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        found = TU.best_matches(terms, weighted, "query_id", 1).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert 1 <= len(found) <= 4 * spark.sparkContext.defaultParallelism


def test_phrases_meet_only_texts_where_they_may_begin(spark):
    texts = ["oak table oak table", "table oak", "oak and table", "red oak table lamp", "table table table"]
    products = spark.createDataFrame([(f"P{n}", t) for n, t in enumerate(texts * 40)], "item_id string, item_name string")
    phrases = ["Oak table", "table table", "oak table lamp", "lamp", "oak table oak table", "lamp oak", ""]
    clauses = spark.createDataFrame([(1, n, "phrase", None, t) for n, t in enumerate(phrases)],
                                    "query_id long, clause_id int, kind string, field string, text string")
    found = TS.phrase_search(clauses, TI.build_postings(products, ["item_name"]))
    counts = {(r.clause_id, int(r.item_id[1:]) % 5): r.occurrences for r in found.collect()}
    assert counts == {(0, 0): 2, (0, 3): 1, (1, 4): 2, (2, 3): 1, (3, 3): 1, (4, 0): 1}
    assert found.count() == 6 * 40
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Aggregate \[query_id#\w+, clause_id#\w+, item_id", plan)) == 1


def test_a_word_asked_in_many_fields_is_dealt_out_once(spark):
    queries = spark.createDataFrame([(1, "oak oak lamp"), (2, "oak")], "query_id long, query string")
    asked = TU.in_fields(TS.query_terms(queries, ["item_name", "brand"]), ["query_id"])
    assert {tuple(r) for r in asked.select("query_id", "term", "times", "fields").collect()} == {
        (1, "oak", 2, "brand item_name"), (1, "lamp", 1, "brand item_name"), (2, "oak", 1, "brand item_name")}


CLAUSES = "query_id long, clause_id int, occur string, kind string, field string, text string, boost double"


def test_structured_searches_make_no_row_for_a_match(spark, monkeypatch):
    texts = ["oak table", "oak lamp", "red oak table", "lamp"]
    products = spark.createDataFrame([(f"P{n:03d}", texts[n % 4]) for n in range(80)], "item_id string, item_name string")
    clauses = spark.createDataFrame([
        (1, 1, "must", "term", None, "Oak", 2.0), (1, 2, "must_not", "phrase", None, "oak table", None), (2, 1, "should", "prefix", "item_name", "ta", -1.0),
        (2, 2, "should", "phrase", None, "oak table", None), (3, 1, "must", "term", None, "absent", None), (3, 2, "should", "term", None, "oak", None)], CLAUSES)
    postings = TI.build_postings(products, ["item_name"])
    for name in ("bm25_field_scores", "bm25_scores"):
        monkeypatch.setattr(TS, name, None)
    monkeypatch.setattr(TU, "UNIT_ROWS", 40)
    found = {(r.query_id, r["rank"]): r.item_id for r in TS.boolean_search(clauses, postings, TI.corpus_stats(postings), 3).collect()}
    assert found == {(1, 1): "P001", (1, 2): "P005", (1, 3): "P009", (2, 1): "P000", (2, 2): "P002", (2, 3): "P004"}


def test_matches_in_both_states_are_no_changes(spark):
    def postings(texts):
        return TI.build_postings(spark.createDataFrame([(f"P{n}", t) for n, t in enumerate(texts)], "item_id string, item_name string"), ["item_name"])

    clauses = spark.createDataFrame([(1, 1, "must", "term", None, "oak", None), (1, 2, "must_not", "fuzzy", None, "lanp", None),
                                     (2, 1, "should", "phrase", None, "red oak", None)], CLAUSES)
    changes = TS.boolean_changes(clauses, postings(["oak", "oak", "red oak", "elm"]), postings(["oak desk", "oak lamp", "oak red", "red oak"]))
    assert {tuple(r) for r in changes.collect()} == {(1, "P1", "left"), (1, "P3", "entered"), (2, "P2", "left"), (2, "P3", "entered")}
