"""Retrieval jobs over a catalog folder: full-text, vector and fused search.

Each takes (spark, root) and answers the whole query table in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.operators import fusion as H
from aisle.operators import text_index as TI
from aisle.operators import text_search as TS
from aisle.operators import vectors as V
from aisle.operators.tables import write_counted
from aisle.plans.catalog import Catalog
from aisle.session import new_run_dir


# --- full text ---------------------------------------------------------------

def build_postings(spark: SparkSession, root: str) -> DataFrame:
    """Term postings of every product field."""
    return Catalog(spark, root).postings


def corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    """Document frequency per field and term, with the field's document count and mean length."""
    return Catalog(spark, root).stats


def analyze_queries(spark: SparkSession, root: str) -> DataFrame:
    """The index tokens of every query."""
    return TI.analyze_queries(Catalog(spark, root).queries)


def _text_hits(cat: Catalog, products: DataFrame | None = None, k: int | None = TS.TEXT_TOP_K,
               name: str = "products") -> tuple[DataFrame, DataFrame]:
    """(products, BM25 hits) over ``products`` (the catalog's products by default)."""
    written, postings, stats = cat.query_index(TI.analyze_queries(cat.queries), products, name)
    return written, TS.rank_text_matches(cat.queries, postings, stats, k)


def text_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten best products per query by BM25."""
    return _text_hits(Catalog(spark, root))[1]


def rank_top_k(spark: SparkSession, root: str) -> DataFrame:
    """Every BM25 match of every query, ranked, no cut-off."""
    return _text_hits(Catalog(spark, root), k=None)[1]


def expand_terms(spark: SparkSession, root: str) -> DataFrame:
    """Index terms that the prefix, wildcard and fuzzy clauses match."""
    cat = Catalog(spark, root)
    return TS.expand_terms(cat.table("query_clauses"), cat.stats)


def phrase_search(spark: SparkSession, root: str) -> DataFrame:
    """Products holding a phrase clause in order within one field."""
    cat = Catalog(spark, root)
    return TS.phrase_search(cat.table("query_clauses"), cat.postings)


def boolean_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten best products per structured query of must / should / must_not clauses."""
    cat = Catalog(spark, root)
    postings, stats = cat.text_index()
    return TS.boolean_search(cat.table("query_clauses"), postings, stats)


# --- vectors -----------------------------------------------------------------

def validate_vectors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """A verdict for every vector write; invalid writes are written to a quarantine table."""
    out = out_dir or new_run_dir(spark, "validate_vectors")
    upserts = Catalog(spark, root).table("vector_upserts")
    verdicts = V.validate_vectors(upserts)
    write_counted(V.invalid_writes(upserts), f"{out}/vector_rejects")
    return verdicts


def upsert_vectors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the vector store after every valid write (partitioned by namespace) and its
    quarantine of invalid writes; return the store."""
    out = out_dir or new_run_dir(spark, "upsert_vectors")
    cat = Catalog(spark, root)
    write_counted(V.invalid_writes(cat.table("vector_upserts")), f"{out}/vector_rejects")
    # The folder name has a prefix, since an empty namespace has no folder name of its own.
    write_counted(cat.store.withColumn("store", F.concat(F.lit("namespace "), "namespace")), f"{out}/vectors",
                  partition_by=["store"])
    return spark.read.schema(V.STORE_SCHEMA).parquet(f"{out}/vectors").select(*V.STORE_COLUMNS)


def text_search_single_field(spark: SparkSession, root: str) -> DataFrame:
    """The ten best products of each search that looks at one field only."""
    cat = Catalog(spark, root)
    searches = cat.table("field_queries").select("search_id", "field", F.explode(TI.index_tokens("query")).alias("term"))
    _, postings, stats = cat.query_index(searches)
    return TS.best_text_matches(searches, postings, stats, "search_id", TS.TEXT_TOP_K, by_field=True)


def vector_search(spark: SparkSession, root: str) -> DataFrame:
    """Exact cosine top-k per query vector in namespace ns1."""
    cat = Catalog(spark, root)
    return V.vector_search(spark, cat.store, cat.query_vectors)


def _celled_store(spark: SparkSession, cat: Catalog, store: DataFrame, name: str) -> DataFrame:
    """The store with each vector's cell, written partitioned by cell_id and read back."""
    path = f"{cat.work_dir}/{name}"
    write_counted(V.clustered_by_cell(V.with_cells(spark, store, cat.cells)), path, partition_by=["cell_id"])
    return spark.read.schema(V.CELLED_SCHEMA).parquet(path)


def assign_vector_cells(spark: SparkSession, root: str) -> DataFrame:
    """The nearest cell centre of every stored vector; the vectors are stored grouped by cell."""
    cat = Catalog(spark, root)
    celled = _celled_store(spark, cat, cat.store, "vectors_by_cell")
    return celled.select("namespace", "item_id", "cell_id", F.col("cell_score").alias("score"))


def vector_search_bucketed(spark: SparkSession, root: str) -> DataFrame:
    """Top-k over the 8 cells nearest each query, reading only the probed cells' files."""
    cat = Catalog(spark, root)
    celled = _celled_store(spark, cat, cat.search_store, "vectors_by_cell")
    return V.vector_search_bucketed(spark, celled, cat.query_vectors, cat.cells)


def vector_recall_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Per query, the share of the exact top-k the bucketed search finds."""
    return V.recall_at_k(vector_search(spark, root), vector_search_bucketed(spark, root))


# --- fusion ------------------------------------------------------------------

def _lists(spark: SparkSession, root: str) -> tuple[Catalog, DataFrame, DataFrame, DataFrame]:
    """(catalog, written products, vector hits, text hits) of the whole query table."""
    cat = Catalog(spark, root)
    vector_hits = V.vector_search(spark, cat.store, cat.query_vectors)
    products, text_hits = _text_hits(cat)
    return cat, products, vector_hits, text_hits


def reciprocal_rank_scores(spark: SparkSession, root: str) -> DataFrame:
    """Both lists scored 1 / (rank + 60), concatenated without merging."""
    _, _, vec, txt = _lists(spark, root)
    return H.reciprocal_rank_scores([vec, txt])


def rrf_fuse(spark: SparkSession, root: str) -> DataFrame:
    """Reciprocal rank fusion of the vector and text lists."""
    _, _, vec, txt = _lists(spark, root)
    return H.rrf_fuse([vec, txt])


def candidate_ids(spark: SparkSession, root: str) -> DataFrame:
    """The distinct product ids either list returned per query."""
    _, _, vec, txt = _lists(spark, root)
    return H.candidate_ids([vec, txt])


def fetch_documents(spark: SparkSession, root: str) -> DataFrame:
    """The product rows of each query's candidates."""
    cat, products, vec, txt = _lists(spark, root)
    return H.fetch_documents(H.candidate_ids([vec, txt]), products)


def hybrid_search_rrf(spark: SparkSession, root: str) -> DataFrame:
    """Vector and text retrieval fused by reciprocal rank fusion, with product names."""
    cat, products, vec, txt = _lists(spark, root)
    # The hits and the fused rows are read again by the name lookup; writing them
    # (a few rows per query) keeps both retrievals from running twice.
    vec = cat.written("vector_hits", vec)
    fused = cat.written("fused", H.rrf_fuse([vec, txt]))
    return (H.with_item_name(fused, products, vec.dropDuplicates(["item_id"]))
            .select("query_id", "item_id", "score", "rank", "item_name"))


def hybrid_search_rrf_literal(spark: SparkSession, root: str) -> DataFrame:
    """The literal fusion (entries of both lists kept apart), with product names."""
    cat, products, vec, txt = _lists(spark, root)
    vec = cat.written("vector_hits", vec)
    entries = cat.written("entries", H.reciprocal_rank_scores([vec, txt]))
    return (H.with_item_name(entries, products, vec.dropDuplicates(["item_id"]))
            .select("query_id", "position", "list_no", "item_id", "score", "item_name"))

