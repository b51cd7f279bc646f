"""Jobs that run an encoder or a reranker over the catalog; each takes (spark, root).

They run with the built-in lexical stand-ins (feature hashing, query-term
overlap) unless a model factory is passed, so the pipelines can be run
end to end without model files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.operators import fusion as H
from aisle.operators import listings as L
from aisle.operators import models as M
from aisle.operators import updates as U
from aisle.operators import vectors as V
from aisle.operators.tables import write_counted
from aisle.plans.catalog import Catalog
from aisle.plans.index_jobs import write_vector_index
from aisle.plans.search_jobs import _lists, _text_hits
from aisle.session import new_run_dir


def embed_documents_hashed(spark: SparkSession, root: str,
                           encoder_factory: Callable[[], M.Encoder] | None = None) -> DataFrame:
    """One embedding per product, from its embedding text."""
    return M.embed_documents(L.embedding_text(Catalog(spark, root).products), encoder_factory)


def embed_queries_hashed(spark: SparkSession, root: str,
                         encoder_factory: Callable[[], M.Encoder] | None = None) -> DataFrame:
    """One embedding per query with text."""
    return M.embed_queries(Catalog(spark, root).queries, encoder_factory)


def hybrid_search_rerank(spark: SparkSession, root: str,
                         scorer_factory: Callable[[], M.Scorer] | None = None) -> DataFrame:
    """Both retrievals give candidates; their products are fetched and ordered by the reranker."""
    cat, products, vec, txt = _lists(spark, root)
    fetched = cat.written("fetched", H.fetch_documents(H.candidate_ids([vec, txt]), products))
    ranked = M.rerank(fetched, cat.queries, L.rerank_passage(products), scorer_factory)
    names = fetched.select("query_id", "item_id", "item_name")
    return ranked.join(names, ["query_id", "item_id"]).select("query_id", "item_id", "score", "rank", "item_name")


def hybrid_search_from_text(spark: SparkSession, root: str) -> DataFrame:
    """Answer every query from its text alone: hashed token vectors and BM25, fused by reciprocal rank."""
    cat = Catalog(spark, root)
    products, txt = _text_hits(cat)
    store = cat.written("text_vectors", L.embedding_text(products).select(
        F.lit(V.SEARCH_NAMESPACE).alias("namespace"), "item_id", M.token_counts("text").alias("embedding"),
        F.lit(None).cast("string").alias("item_name"))).filter(F.col("embedding").isNotNull())
    queries = cat.queries.select("query_id", M.token_counts("query").alias("embedding"),
                                 F.coalesce("topk", F.lit(V.DEFAULT_K)).cast("long").alias("k"))
    vec = V.vector_search(spark, store, queries.filter(F.col("embedding").isNotNull()))
    fused = cat.written("fused", H.rrf_fuse([vec, txt]))
    return H.with_item_name(fused, products).select("query_id", "item_id", "score", "rank", "item_name")


def refresh_vectors(spark: SparkSession, root: str, out_dir: str | None = None,
                    encoder_factory: Callable[[], M.Encoder] | None = None) -> DataFrame:
    """Vectors after the updates: only products whose embedding text changed are re-embedded.

    Builds the vector table over the products, applies the update log, and
    rewrites the vectors of changed products only; returns the new table.
    """
    out = out_dir or new_run_dir(spark, "refresh_vectors")
    cat = Catalog(spark, root)
    write_counted(cat.products, f"{out}/products")
    before = spark.read.parquet(f"{out}/products")
    write_vector_index(spark, before, f"{out}/vectors_before", encoder_factory)
    after = U.apply_updates(before, cat.messages)
    text_before = L.embedding_text(before).withColumnRenamed("text", "_before")
    text_after = L.embedding_text(after)
    changed = (text_after.join(text_before, "item_id")
               .filter(~F.col("text").eqNullSafe(F.col("_before"))).select("item_id"))
    old = spark.read.parquet(f"{out}/vectors_before")
    fresh_products = after.join(changed, "item_id", "left_semi")
    fresh = M.embed_documents(L.embedding_text(fresh_products), encoder_factory)
    fresh_records = V.vector_records(fresh_products, fresh).select(
        "namespace", "item_id", "embedding", F.col("metadata.item_name").alias("item_name"))
    kept = old.join(changed, "item_id", "left_anti").select("namespace", "item_id", "embedding", "item_name")
    refreshed = kept.unionByName(fresh_records)
    write_counted(refreshed, f"{out}/vectors")
    return spark.read.parquet(f"{out}/vectors")
