"""Index builds and keyed loads: from listings to product table, postings, statistics, vectors.

Each job takes (spark, root) and writes under a fresh folder of the shared
work folder, or under ``out_dir`` when given. The product table is written
once and read back, so its lineage is cut before the index branches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.functions.text import first_value, flat_value, locale_values
from aisle.operators import listings as L
from aisle.operators import models as M
from aisle.operators import text_index as TI
from aisle.operators import vectors as V
from aisle.operators.tables import KeyedTable, declare_index_tables, load_bucketed, table_property, write_counted
from aisle.plans.catalog import Catalog
from aisle.schemas import TEXT_ATTRIBUTES
from aisle.session import new_run_dir

ENRICHED_COLUMNS = ["item_id", "brand", "item_name", "item_keywords", "bullet_point",
                    "product_description", "preprocessed_keywords", "preprocessed_description"]


def ingest_counts_of(listings: DataFrame) -> DataFrame:
    """One row: documents_created (lines with a non-empty first en_US name, repeats
    counted) and documents_indexed (distinct qualifying item_ids), in one pass."""
    named = first_value(locale_values("item_name")) != ""
    flat = {a: flat_value(locale_values(a)) for a in TEXT_ATTRIBUTES}
    qualifies = F.col("item_id").isNotNull()
    for a in L.REQUIRED_FIELDS:
        if a != "item_id":
            qualifies = qualifies & flat[a].isNotNull()
    return listings.select(named.alias("_named"), F.when(qualifies, F.col("item_id")).alias("_qid")).agg(
        F.count_if("_named").cast("long").alias("documents_created"),
        F.count_distinct("_qid").cast("long").alias("documents_indexed"))


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Product documents created from the listings, and documents indexed."""
    return ingest_counts_of(Catalog(spark, root).listings)


def load_products(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the product documents to the products table; report the rows written."""
    out = out_dir or new_run_dir(spark, "load_products")
    n = write_counted(Catalog(spark, root).documents, f"{out}/products")
    return spark.createDataFrame([(n,)], "rows_written long")


def _write_text_index(spark: SparkSession, cat: Catalog, out: str) -> dict[str, int]:
    counts = {"products": write_counted(cat.documents, f"{out}/products")}
    products = spark.read.parquet(f"{out}/products")
    counts["postings"] = write_counted(TI.build_postings(products), f"{out}/postings")
    postings = spark.read.parquet(f"{out}/postings")
    counts["corpus_stats"] = write_counted(TI.corpus_stats(postings), f"{out}/corpus_stats")
    report = ingest_counts_of(cat.listings)
    write_counted(report, f"{out}/ingest_counts")
    return counts


def build_text_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Product table, postings and corpus statistics from raw listings; returns the products."""
    out = out_dir or new_run_dir(spark, "build_text_index")
    _write_text_index(spark, Catalog(spark, root), out)
    return spark.read.parquet(f"{out}/products")


def write_vector_index(spark: SparkSession, products: DataFrame, path: str,
                       encoder_factory: Callable[[], M.Encoder] | None = None, dim: int = V.DIM) -> int:
    """Embed each product's text and write one ns1 record per product.

    Each vector's dimension is checked on the executors; a wrong one fails
    the write.
    """
    encoded = products.select("item_id", M.embed_column(L.embedding_text_column(), encoder_factory).alias("embedding"), "item_name")
    checked = F.when(F.size("embedding") == dim, F.col("embedding")).otherwise(
        F.raise_error(F.lit(f"embedding without {dim} values")))
    return write_counted(encoded.select(F.lit(V.SEARCH_NAMESPACE).alias("namespace"), "item_id",
                                        checked.alias("embedding"), "item_name"), path)


def build_indexes(spark: SparkSession, root: str, out_dir: str | None = None,
                  encoder_factory: Callable[[], M.Encoder] | None = None) -> DataFrame:
    """The whole index build over one product table: products, postings, statistics, vectors.

    Returns one row per written table with its row count.
    """
    out = out_dir or new_run_dir(spark, "build_indexes")
    cat = Catalog(spark, root)
    counts = _write_text_index(spark, cat, out)
    products = spark.read.parquet(f"{out}/products")
    counts["vectors"] = write_vector_index(spark, products, f"{out}/vectors", encoder_factory)
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "table_name string, rows long")


def create_index_tables(spark: SparkSession, root: str, database: str = "product_search") -> DataFrame:
    """Declare the product and vector tables of the session catalog, load both, and report what they hold."""
    declare_index_tables(spark, database, new_run_dir(spark, "tables"))
    cat = Catalog(spark, root)
    products, vectors = f"{database}.products", f"{database}.vectors"
    load_bucketed(cat.documents, products)
    load_bucketed(cat.store, vectors)
    fields = [c for c in spark.table(products).columns if c in TI.INDEXED_FIELDS]
    return spark.createDataFrame(
        [("products", fields, None, None, spark.table(products).count()),
         ("vectors", None, int(table_property(spark, vectors, "dimension")), table_property(spark, vectors, "metric"),
          spark.table(vectors).count())],
        "table_name string, text_fields array<string>, dimension int, metric string, rows long")


def build_vector_index_hashed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The product vector index with the feature-hashing encoder; returns the written table."""
    out = out_dir or new_run_dir(spark, "build_vector_index")
    write_vector_index(spark, Catalog(spark, root).products, f"{out}/vectors")
    return spark.read.parquet(f"{out}/vectors")


def enriched_lines(cat: Catalog) -> DataFrame:
    """English-named listing lines, flattened, with stop-word-free keywords and description."""
    flat = L.flatten_product(L.filter_by_locale(cat.listings))
    enriched = L.add_stopword_free(
        flat, cat.table("stop_words"), L.LINE_KEY,
        {"item_keywords": "preprocessed_keywords", "product_description": "preprocessed_description"})
    return enriched.select("shard", "line_no", *ENRICHED_COLUMNS)


def append_keyed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Append enriched lines to a table keyed by item_id, created when absent.

    A row replaces the stored row of its item_id whole when it comes later in
    (shard, line_no) order, so appending a shard again changes nothing.
    """
    out = out_dir or new_run_dir(spark, "append_keyed")
    table = KeyedTable(spark, f"{out}/enriched", "item_id", ["shard", "line_no"])
    rows = enriched_lines(Catalog(spark, root))
    table.create_if_absent(rows.schema)
    table.append(rows)
    return table.current().select(*ENRICHED_COLUMNS)


def load_enriched_listings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched listing table keyed by item_id (the last line wins); return it."""
    out = out_dir or new_run_dir(spark, "load_enriched_listings")
    path = write_enriched_table(spark, Catalog(spark, root), out)
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


def write_enriched_table(spark: SparkSession, cat: Catalog, out: str) -> str:
    """Resolve enriched lines to one row per item_id and write them; returns the path."""
    table = KeyedTable(spark, f"{out}/enriched_parts", "item_id", ["shard", "line_no"])
    rows = enriched_lines(cat)
    table.create_if_absent(rows.schema)
    table.append(rows)
    # Range-partitioned and sorted by item_id, so lookups of a few ids skip
    # most row groups.
    current = table.current().select(*ENRICHED_COLUMNS)
    write_counted(current.repartitionByRange("item_id").sortWithinPartitions("item_id"), f"{out}/enriched")
    return f"{out}/enriched"
