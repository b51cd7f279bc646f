"""Index builds and keyed tables: stored indexes answer like the in-job plans; loads are repeatable."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from aisle.operators import listings as L
from aisle.operators.tables import KeyedTable, declare_index_tables, table_property
from aisle.plans import index_jobs
from aisle.plans.catalog import Catalog
from conftest import data_dir
from helpers import spark_rows


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_load_products_twice_leaves_the_same_table(spark, root):
    out = tempfile.mkdtemp(prefix="load-")
    first = index_jobs.load_products(spark, root, out_dir=out).first().rows_written
    table = spark_rows(spark.read.parquet(f"{out}/products"))
    second = index_jobs.load_products(spark, root, out_dir=out).first().rows_written
    assert first == second == len(table)
    assert spark_rows(spark.read.parquet(f"{out}/products")) == table


def test_shard_by_shard_appends_equal_one_append(spark, root):
    rows = index_jobs.enriched_lines(Catalog(spark, root))
    shards = sorted(r.shard for r in rows.select("shard").distinct().collect())
    one = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-") + "/t", "item_id", ["shard", "line_no"])
    one.create_if_absent(rows.schema)
    one.append(rows)
    many = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-") + "/t", "item_id", ["shard", "line_no"])
    many.create_if_absent(rows.schema)
    for shard in shards:
        many.append(rows.filter(F.col("shard") == shard))
    many.append(rows.filter(F.col("shard") == shards[0]))
    assert spark_rows(many.current()) == spark_rows(one.current())
    assert spark_rows(one.current()) == spark_rows(index_jobs.load_enriched_listings(spark, root)
                                                   .join(one.current().select("item_id", "shard", "line_no"),
                                                         "item_id")
                                                   .select(*one.current().columns))


def test_declared_tables_keep_rows_and_join_without_shuffle(spark, root):
    first = spark_rows(index_jobs.create_index_tables(spark, root, "declared_once"))
    declare_index_tables(spark, "declared_once", "/unused", dimension=7, metric="dot")
    assert table_property(spark, "declared_once.vectors", "metric") == "cosine"
    assert spark.table("declared_once.products").count() > 0
    assert spark_rows(index_jobs.create_index_tables(spark, root, "declared_once")) == first
    vectors = spark.table("declared_once.vectors").filter("namespace = 'ns1'")
    joined = spark.table("declared_once.products").hint("merge").join(vectors, "item_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() > 0


def test_only_the_shards_that_hold_the_first_rows_are_read(spark, root):
    cat = Catalog(spark, root)
    rows = [(f"s{k:03d}", line, f"i{k}") for k in range(50) for line in range(1, 4)]
    source = spark.createDataFrame(rows, "shard string, line_no long, item_id string")
    shards = source.select("shard").distinct()
    assert L.last_shard_needed(source, shards, 20) == "s007"
    assert L.last_shard_needed(source, shards, 60) == "s031"
    assert L.last_shard_needed(source, shards, 10_000) is None
    few = L.take_numbered(cat.qualified, 7, cat.listings.select("shard").distinct())
    assert spark_rows(few) == spark_rows(L.take_numbered(cat.qualified, 7))
