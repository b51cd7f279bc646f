"""The derived tables of one catalog folder, as lazy DataFrames.

``Catalog(spark, root)`` reads the raw tables under ``root`` and defines the
product table, postings, statistics and vector store from them. Nothing runs
until a job acts on one of them. A table that several branches of a job read
(the product table and its postings, in search) is written once to the job's
folder under the shared work folder and read back, which cuts its lineage and
keeps the branches from recomputing it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.operators import listings as L
from aisle.operators import text_index as TI
from aisle.operators import updates as U
from aisle.operators import vectors as V
from aisle.operators.common import broadcast_if_small
from aisle.operators.tables import write_counted
from aisle.session import new_run_dir
from aisle.sources.listings import read_listings, read_listings_inferred
from aisle.sources.tables import read_table, table_path


class Catalog:
    def __init__(self, spark: SparkSession, root: str, work_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._work_dir = work_dir

    @property
    def work_dir(self) -> str:
        if self._work_dir is None:
            self._work_dir = new_run_dir(self.spark, "catalog")
        return self._work_dir

    def written(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the job's folder and return it read back."""
        path = f"{self.work_dir}/{name}"
        write_counted(df, path)
        return self.spark.read.parquet(path)

    def text_index(self) -> tuple[DataFrame, DataFrame]:
        """(postings, corpus statistics) of the whole catalog, with the postings written once."""
        postings = self.written("postings", TI.build_postings(self.products))
        return postings, TI.corpus_stats(postings)

    def query_index(self, terms: DataFrame, products: DataFrame | None = None,
                    name: str = "products") -> tuple[DataFrame, DataFrame, DataFrame]:
        """(products, postings, statistics) for searches that ask for ``terms`` (column term) only.

        Other terms are dropped before the postings are written; the statistics are
        those of the whole index.
        """
        kept = self.written(name, self.products if products is None else products)
        wanted = broadcast_if_small(terms.select("term").distinct())
        postings = self.written(f"{name}_postings", TI.build_postings(kept).drop("positions").join(wanted, "term", "left_semi"))
        return kept, postings, TI.corpus_stats(postings, TI.field_lengths(kept))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # --- listings and products ---------------------------------------------

    @property
    def listings(self) -> DataFrame:
        return read_listings(self.spark, table_path(self.root, "listings"))

    @property
    def listings_all_attributes(self) -> DataFrame:
        return read_listings_inferred(self.spark, table_path(self.root, "listings"))

    @property
    def flat(self) -> DataFrame:
        return L.flatten_product(self.listings)

    @property
    def qualified(self) -> DataFrame:
        return L.qualified_products(self.listings)

    @property
    def products(self) -> DataFrame:
        return L.dedupe_products(self.qualified)

    @property
    def documents(self) -> DataFrame:
        return L.index_documents(self.products)

    @property
    def postings(self) -> DataFrame:
        return TI.build_postings(self.products)

    @property
    def stats(self) -> DataFrame:
        return TI.corpus_stats(self.postings)

    @cached_property
    def stop_words(self) -> list[str] | DataFrame:
        """The stop words as a list if they are few, else their table."""
        words = L.stop_word_list(self.table("stop_words"))
        return self.table("stop_words") if words is None else words

    # --- updates ------------------------------------------------------------

    @property
    def messages(self) -> DataFrame:
        return self.table("listing_updates")

    @property
    def decoded(self) -> DataFrame:
        return U.decode_updates(self.messages)

    @property
    def patched_products(self) -> DataFrame:
        return U.apply_updates(self.products, self.messages)

    # --- queries and vectors --------------------------------------------------

    @property
    def queries(self) -> DataFrame:
        return self.table("search_queries")

    @property
    def query_vectors(self) -> DataFrame:
        """Query vectors with the k each query asks for (its topk, else 3)."""
        return V.search_queries_with_k(self.table("query_vectors"), self.queries)

    @property
    def store(self) -> DataFrame:
        return V.upsert_vectors(self.table("vector_upserts"))

    @property
    def search_store(self) -> DataFrame:
        return self.store.filter(F.col("namespace") == F.lit(V.SEARCH_NAMESPACE))

    @property
    def cells(self) -> DataFrame:
        return self.table("vector_cells")
