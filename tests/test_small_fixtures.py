"""Small hand-made inputs with stated answers: locales, cards, stop words, BM25, fusion, patches.

All listings, queries and update messages here are invented for the tests.
"""

from __future__ import annotations

import gzip
import json
import os
import tempfile

import pytest
from aisle.operators import listings as L
from aisle.operators import text_index as TI
from aisle.operators import text_search as TS
from aisle.operators import updates as U
from aisle.operators.common import number_in_source_order
from aisle.schemas import LISTING_SCHEMA
from aisle.sources.listings import read_listing_shards


def loc(*pairs):
    return [{"language_tag": t, "value": v} for t, v in pairs]


LINES = [
    {"item_id": "SKU1", "brand": loc(("en_US", "Acme")),
     "item_name": loc(("de_DE", "Tisch"), ("en_US", "Oak Table")),
     "item_keywords": loc(("en_US", "kitchen"), ("en_US", "table")),
     "bullet_point": loc(("en_US", "Solid oak"), ("en_US", "Seats four")),
     "product_description": loc(("en_US", "A table for the kitchen."))},
    {"item_id": "SKU2", "brand": loc(("en_US", " \t")),
     "item_name": loc(("en_US", "Lamp"), ("en_US", "Desk Lamp")),
     "item_keywords": loc(("en_US", "light")), "bullet_point": loc(("en_US", "Warm"))},
    {"item_id": "SKU3", "item_name": loc(("en_GB", "Cooker"), (None, "untagged"))},
    {"item_id": "SKU4", "item_name": loc(("en_US", "Chair")), "bullet_point": []},
]


@pytest.fixture(scope="module")
def listings(spark):
    rows = [{**{a: None for a in LISTING_SCHEMA.fieldNames()}, **line, "shard": "listings_0.json.gz",
             "line_no": i} for i, line in enumerate(LINES, 1)]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def by_id(df, col):
    return {r["item_id"]: r[col] for r in df.collect()}


def test_locale_selection(spark, listings):
    assert by_id(L.first_locale_value(listings), "item_name") == {
        "SKU1": "Oak Table", "SKU2": "Lamp", "SKU3": "", "SKU4": "Chair"}
    assert by_id(L.flatten_product(listings), "item_name") == {
        "SKU1": "Oak Table", "SKU2": "Lamp Desk Lamp", "SKU3": None, "SKU4": "Chair"}
    assert by_id(L.flatten_product(listings), "brand")["SKU2"] == ""
    assert sorted(by_id(L.filter_by_locale(listings), "item_id")) == ["SKU1", "SKU2", "SKU4"]
    assert sorted(by_id(L.require_fields(L.flatten_product(listings)), "item_id")) == ["SKU1", "SKU2"]
    assert sorted(by_id(L.qualified_products(listings), "item_id")) == ["SKU1", "SKU2"]
    assert L.locale_values(listings).filter("item_id = 'SKU3'").first()["bullet_point"] == []


def test_product_card(spark, listings):
    assert by_id(L.product_card(listings), "card") == {
        "SKU1": "Product Name: Oak Table\n- bullet points: Solid oak,Seats four\n"
                "- description: A table for the kitchen.",
        "SKU2": "Product Name: Lamp\n- bullet points: Warm",
        "SKU4": "Product Name: Chair"}


def test_rerank_passage_and_embedding_text(spark):
    products = spark.createDataFrame(
        [("a", "Oak", "oak", None), ("b", "", "x", "y"), ("c", "Lamp", "", "Bright")],
        "item_id string, item_name string, bullet_point string, product_description string")
    assert by_id(L.rerank_passage(products), "passage") == {
        "a": "Product Name: Oak\n- bullet points: oak", "b": "", "c": "Product Name: Lamp\n- description: Bright"}
    assert by_id(L.embedding_text(products), "text") == {"a": "Oak oak", "b": "x y", "c": "Lamp  Bright"}


def test_stop_words(spark):
    words = ["the", "a", "of", "and", "me"]
    df = spark.createDataFrame([(1, "Find me a kitchen table"), (2, "The Oak table, and THE oak Table."),
                                (3, "the a of"), (4, None)], "id int, t string")
    got = {r.id: r.s for r in L.add_stopword_free(df, words, ["id"], {"t": "s"}).collect()}
    assert got == {1: "Find kitchen table", 2: "Oak table , oak Table .", 3: "", 4: None}
    table = spark.createDataFrame([(w,) for w in words], "word string")
    # A stop table too large to inline takes the join path; force it with a tiny limit.
    original = L.STOP_LIST_LIMIT
    try:
        L.STOP_LIST_LIMIT = 1
        joined = {r.id: r.s for r in L.add_stopword_free(df, table, ["id"], {"t": "s"}).collect()}
    finally:
        L.STOP_LIST_LIMIT = original
    assert joined == got


def test_bm25_scores(spark):
    products = spark.createDataFrame(
        [("A", "oak kitchen table"), ("B", "table lamp table"), ("C", "kitchen chair with soft blue cushion")],
        "item_id string, item_name string")
    postings = TI.build_postings(products, ["item_name"])
    stats = TI.corpus_stats(postings)
    queries = spark.createDataFrame([(1, "Kitchen TABLE")], "query_id long, query string")
    terms = TS.query_terms(queries, ["item_name"])
    scores = TS.bm25_scores(terms, postings, stats, ["query_id"])
    ranked = {r.item_id: (round(r.score, 6), r.rank) for r in TS.rank_top_k(scores).collect()}
    assert ranked == {"A": (0.475953, 1), "B": (0.315969, 2), "C": (0.17736, 3)}
    pos = {(r.term, r.item_id): (r.tf, r.dl, r.positions) for r in postings.collect()}
    assert pos[("table", "B")] == (2, 3, [0, 2])


def test_patches(spark):
    products = spark.createDataFrame(
        [(1, "SKU1", "Acme", "Oak Table", "kitchen table", "Solid oak", "A table"),
         (2, "SKU2", "", "Lamp", "light", "Warm", None)],
        "doc_no long, item_id string, brand string, item_name string, item_keywords string, "
        "bullet_point string, product_description string")
    msgs = [(1, b'{"ASIN":"SKU1","item_keywords":"dining","product_description":"For the patio"}'),
            (2, b'{"ASIN":"SKU1","item_keywords":"the bench"}'),
            (2, b'{"ASIN":"SKU1","item_keywords":"the bench"}'),
            (3, b'{"ASIN":"SKU9","item_keywords":"ghost"}'),
            (4, b'{bad'), (5, None), (6, b'{"item_keywords": 5}'), (7, b'{"ASIN":"SKU2","item_keywords":null}')]
    messages = spark.createDataFrame([(s, f"k{s}".encode(), v) for s, v in msgs], "seq long, key binary, value binary")
    patched = {r.item_id: (r.item_keywords, r.product_description) for r in U.apply_updates(products, messages).collect()}
    assert patched == {"SKU1": ("the bench", "For the patio"), "SKU2": ("light", None)}
    classified = U.classify_messages(messages, products)
    assert {r.seq: r.reason for r in U.update_rejects(classified).collect()} == {
        3: "unknown_asin", 4: "malformed", 5: "null_value", 6: "missing_asin"}
    assert {r.outcome: r.messages for r in U.update_counts(classified).collect()} == {
        "applied": 3, "null_value": 1, "malformed": 1, "missing_asin": 1, "unknown_asin": 1}


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 16])
def test_source_order_numbering_does_not_depend_on_blocks(spark, block):
    rows = [(f"s{s}", n) for s in range(3) for n in range(1, 8) if (s + n) % 3]
    df = spark.createDataFrame(rows, "shard string, line_no long")
    got = [(r.shard, r.line_no, r.doc_no) for r in number_in_source_order(df, block=block).collect()]
    want = [(s, n, i) for i, (s, n) in enumerate(sorted(rows), 1)]
    assert sorted(got) == want


def test_json_shards(spark):
    folder = tempfile.mkdtemp(prefix="shards-")
    for name, lines in [("listings_0.json.gz", LINES[:2]), ("listings_1.json.gz", LINES[2:] + [LINES[0]]),
                        ("listings_2.json.gz", [])]:
        with gzip.open(os.path.join(folder, name), "wt") as f:
            for line in lines:
                f.write(json.dumps(line) + "\n")
    rows = read_listing_shards(spark, folder).collect()
    assert sorted((r.shard, r.line_no, r.item_id) for r in rows) == [
        ("listings_0.json.gz", 1, "SKU1"), ("listings_0.json.gz", 2, "SKU2"),
        ("listings_1.json.gz", 1, "SKU3"), ("listings_1.json.gz", 2, "SKU4"), ("listings_1.json.gz", 3, "SKU1")]
    products = L.products_from_listings(read_listing_shards(spark, folder))
    assert by_id(products, "doc_no") == {"SKU1": 3, "SKU2": 2}
    spread = read_listing_shards(spark, folder, spread=5)
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, read_listing_shards(spark, folder).collect()))
    # A line that is not JSON stands for a corrupted shard.
    with gzip.open(os.path.join(folder, "listings_3.json.gz"), "wt") as f:
        f.write("{not json\n")
    with pytest.raises(Exception):
        read_listing_shards(spark, folder).collect()


def test_listing_table_with_a_wrong_type_fails_the_scan(spark):
    from aisle.sources.listings import read_listings
    folder = tempfile.mkdtemp(prefix="badtable-")
    # A brand stored as a plain string stands for a table that does not fit the listing schema.
    spark.createDataFrame([("SKU1", "Acme", "s", 1)], "item_id string, brand string, shard string, line_no long") \
        .write.parquet(folder + "/listings.parquet")
    with pytest.raises(Exception):
        read_listings(spark, folder + "/listings.parquet").collect()


def test_outcome_counts_without_message_join(spark):
    products = spark.createDataFrame([(1, "SKU1")], "doc_no long, item_id string")
    msgs = [(1, b'{"ASIN":"SKU1"}'), (2, b'{"ASIN":"SKU1"}'), (2, b'{"ASIN":"SKU1"}'), (3, b'{"ASIN":"SKU9"}'),
            (4, b'{bad'), (5, None), (6, b'{"item_keywords": 5}')]
    messages = spark.createDataFrame([(s, v) for s, v in msgs], "seq long, value binary")
    direct = {r.outcome: r.messages for r in U.count_outcomes(messages, products).collect()}
    assert direct == {"applied": 2, "unknown_asin": 1, "malformed": 1, "null_value": 1, "missing_asin": 1}
