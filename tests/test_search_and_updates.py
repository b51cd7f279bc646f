"""Hand-made cases: searches by id and by field, message identity, payload strictness, probes."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import regex

from aisle.operators import cells, text_index, text_search, updates, vectors
from aisle.plans import listing_jobs, search_jobs
from aisle.sources.tables import read_table

FIELDS = ["item_id", "brand", "item_name", "item_keywords", "bullet_point", "product_description"]


def test_product_is_found_by_its_id(spark):
    products = spark.createDataFrame(
        [("B0AAAAAAA1", "acme", "chair", "seat", "oak", None), ("B0AAAAAAA2", "acme", "table", "desk", "pine", "")],
        ", ".join(f"{f} string" for f in FIELDS))
    postings = text_index.build_postings(products)
    assert {r.field for r in postings.collect()} == set(FIELDS) - {"product_description"}
    queries = spark.createDataFrame([(1, "b0aaaaaaa2")], "query_id long, query string")
    hits = text_search.text_search(queries, postings, text_index.corpus_stats(postings)).collect()
    assert [(r.item_id, r["rank"]) for r in hits] == [("B0AAAAAAA2", 1)]


def test_single_field_search_matches_brute_force(spark, mid_dir):
    def tokens(text):
        return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())

    docs = {f: {r["item_id"]: tokens(r[f]) for r in listing_jobs.dedupe_products(spark, mid_dir).collect()}
            for f in FIELDS}
    docs = {f: {i: t for i, t in by_id.items() if t} for f, by_id in docs.items()}
    expected = set()
    for search in read_table(spark, mid_dir, "field_queries").collect():
        field = docs.get(search["field"], {})
        mean = sum(map(len, field.values())) / max(len(field), 1)
        scores = defaultdict(float)
        for term in tokens(search["query"]):
            holding = {i: Counter(t)[term] for i, t in field.items() if term in t}
            idf = math.log(1 + (len(field) - len(holding) + 0.5) / (len(holding) + 0.5))
            for i, tf in holding.items():
                scores[i] += idf * tf / (tf + 1.2 * (0.25 + 0.75 * len(field[i]) / mean))
        best = sorted(scores.items(), key=lambda x: (-round(x[1], 6), x[0]))[:10]
        expected |= {(search["search_id"], i, round(s, 6), n) for n, (i, s) in enumerate(best, start=1)}
    found = search_jobs.text_search_single_field(spark, mid_dir).collect()
    assert {(r.search_id, r.item_id, round(r.score, 6), r["rank"]) for r in found} == expected


def test_equal_offsets_of_two_partitions_are_two_messages(spark):
    rows = [(5, "t", 0, b'{"ASIN": "A"}'), (5, "t", 1, b'{"ASIN": "B"}'), (5, "t", 1, b'{"ASIN": "B"}')]
    messages = spark.createDataFrame(rows, "seq long, topic string, partition int, value binary")
    assert sorted(r.ASIN for r in updates.decode_updates(messages).collect()) == ["A", "B"]


def test_only_a_single_json_object_is_a_payload(spark):
    # Payloads made up for this test, most of them broken on purpose.
    good = ['{"ASIN": "A"}', ' {"ASIN": "A"}\n', "{}", '{"ASIN": null, "x": [1, {"y": 2}]}']
    bad = ['{"ASIN": "A"} trailing', '{"ASIN": "A"}{"ASIN": "B"}', '{"ASIN": "A"}]', '{"ASIN": "A"}, null', "[]", "null",
           "", '"text"', '{"ASIN": "A"', '{"ASIN": "A"}, {"ASIN": "B"}', "1"]
    rows = spark.createDataFrame([(x,) for x in good + bad], "value string")
    assert [x for x in good + bad if x in {r.value for r in updates.parse_payload(rows).collect() if r._payload_ok}] == good


def test_cells_count_directions_not_lengths(spark):
    points = [[float(n), 0.0] for n in range(1, 6)] + [[0.0, 2.0]]
    table = spark.createDataFrame([(p,) for p in points], "embedding array<float>")
    _, sizes = cells.train_cells(spark, table, k=4, dim=2)
    assert sorted(sizes.tolist()) == [1, 5]


def test_probes_go_on_until_k_vectors_are_found(spark):
    angles = np.linspace(0, 3, 12)
    store = spark.createDataFrame(
        [("ns1", f"i{n:02}", [math.cos(a), math.sin(a)], None, n // 2) for n, a in enumerate(angles)],
        "namespace string, item_id string, embedding array<float>, item_name string, cell_id int")
    centres = spark.createDataFrame([(c, [math.cos(angles[2 * c]), math.sin(angles[2 * c])]) for c in range(6)],
                                    "cell_id int, centroid array<float>")
    queries = spark.createDataFrame([(1, [1.0, 0.0], 7), (2, [0.0, 1.0], 50)], "query_id long, embedding array<float>, k int")
    hits = vectors.vector_search_bucketed(spark, store, queries, centres, n_probe=1, dim=2, fill=True).collect()
    assert Counter(r.query_id for r in hits) == {1: 7, 2: 12}
