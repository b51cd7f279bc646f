"""Building and using an inverted-file vector index; each job takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.operators import cells as C
from aisle.operators import listings as L
from aisle.operators import neighbours as N
from aisle.operators import updates as U
from aisle.operators import vectors as V
from aisle.operators.common import salted_join
from aisle.operators.tables import write_counted
from aisle.plans.catalog import Catalog
from aisle.session import new_run_dir

# Cells an approximate search probes. There are about as many cells as each holds vectors,
# so a query scores some 12 times the root of the number of vectors.
ANN_PROBES = 12

# Related items listed per product, and cells probed to find them.
SIMILAR = 3
SIMILAR_PROBES = 6


def train_vector_cells(spark: SparkSession, root: str) -> DataFrame:
    """64 cell centres learned from the ns1 vectors by spherical k-means."""
    cat = Catalog(spark, root)
    # Written first: every pass of the training reads the vectors again.
    centres, sizes = C.train_cells(spark, cat.written("store", cat.search_store))
    return C.cells_table(spark, centres, sizes)


def vector_index_build_report(spark: SparkSession, root: str) -> DataFrame:
    """Per cell and probe, the vectors that queries score there: what one more probe per query costs."""
    cat = Catalog(spark, root)
    vectors = (V.assign_vector_cells(spark, cat.search_store, cat.cells)
               .groupBy("cell_id").agg(F.count(F.lit(1)).alias("vectors")))
    places = F.explode(F.sequence(F.lit(1), F.lit(cat.cells.count()).cast("int"))).alias("probe")
    return (cat.cells.select("cell_id", places).join(vectors, "cell_id", "left")
            .join(V.probe_counts(cat.cells, cat.table("query_vectors")), ["cell_id", "probe"], "left")
            .na.fill(0, ["vectors", "queries"])
            .select("cell_id", "probe", "vectors", "queries",
                    (F.col("vectors") * F.col("queries")).alias("vectors_scored")))


def reconcile_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Items on which the product table and the vector store disagree, to repair either of them."""
    cat = Catalog(spark, root)
    products = cat.products.select("item_id", F.col("item_name").alias("product_name"), F.lit(True).alias("listed"))
    vectors = V.stored_names(cat.table("vector_upserts")).withColumn("stored", F.lit(True))
    state = (F.when(F.col("stored").isNull(), "no_vector").when(F.col("listed").isNull(), "no_product")
             .when(F.col("vector_name").isNull() | (F.col("vector_name") != F.col("product_name")), "other_name"))
    return (products.join(vectors, "item_id", "full").withColumn("state", state).filter(F.col("state").isNotNull())
            .select("item_id", "state", "product_name", "vector_name"))


def stale_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The work list for re-embedding: products without a stored vector, or whose text changed since it was sent.

    Only descriptions change the embedded text. Messages meet their product's sending time
    in a join salted by message, as one product can be named by a tenth of them.
    """
    cat = Catalog(spark, root)
    products = cat.written("products", cat.products)
    sent = (products.select("item_id").join(V.stored_names(cat.table("vector_upserts")), "item_id", "left")
            .select(F.col("item_id").alias("ASIN"), "sent_at"))
    changes = (U.parse_payload(U.unique_messages(cat.messages))
               .filter(F.col("ASIN").isNotNull() & F.col("product_description").isNotNull())
               .select("ASIN", "product_description", "seq", "ts"))
    known = F.when(F.col("ts") <= F.col("sent_at"), F.col("seq"))
    latest = (salted_join(changes, sent, ["ASIN"], salt_by="seq").groupBy(F.col("ASIN").alias("item_id"))
              .agg(F.max_by("product_description", "seq").alias("now"), F.max_by("product_description", known).alias("then")))
    joined = (products.join(latest, "item_id", "left").join(sent.withColumnRenamed("ASIN", "item_id"), "item_id")
              .withColumns({c: F.coalesce(c, "product_description") for c in ("now", "then")}))
    text, encoded = L.embedding_text_column("now"), L.embedding_text_column("then")
    reason = F.when(F.col("sent_at").isNull(), "no_vector").when(text != encoded, "text_changed")
    return joined.select("item_id", reason.alias("reason"), text.alias("text")).filter(F.col("reason").isNotNull())


def vector_search_ann(spark: SparkSession, root: str, out_dir: str | None = None,
                      n_probe: int = ANN_PROBES) -> DataFrame:
    """Approximate top-k: learn cells, store the vectors grouped by cell, probe the nearest cells.

    The vectors are written partitioned by cell, so a query's probe reads
    only its cells' files; scores are exact cosines of the probed vectors.
    """
    out = out_dir or new_run_dir(spark, "vector_search_ann")
    cat = Catalog(spark, root)
    write_counted(cat.search_store, f"{out}/store")
    celled, cells = _cell_index(spark, spark.read.parquet(f"{out}/store"), out)
    return V.vector_search_bucketed(spark, celled, cat.query_vectors, cells, n_probe=n_probe, fill=True)


def _cell_index(spark: SparkSession, store: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """(vectors stored by cell, learned cells) of a written store."""
    write_counted(C.index_cells(spark, store), f"{out}/cells")
    cells = spark.read.parquet(f"{out}/cells")
    write_counted(V.clustered_by_cell(V.with_cells(spark, store, cells)), f"{out}/vectors", partition_by=["cell_id"])
    return spark.read.schema(V.CELLED_SCHEMA).parquet(f"{out}/vectors"), cells


def similar_products(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The three most similar other products of every product with a stored vector."""
    out = out_dir or new_run_dir(spark, "similar_products")
    cat = Catalog(spark, root)
    items = cat.search_store.select("item_id", "embedding").join(cat.products.select("item_id", "item_name"), "item_id")
    write_counted(items, f"{out}/items")
    items = spark.read.parquet(f"{out}/items")
    write_counted(N.distinct_vectors(items, SIMILAR), f"{out}/distinct")
    distinct = spark.read.parquet(f"{out}/distinct")
    store = distinct.select(F.lit(V.SEARCH_NAMESPACE).alias("namespace"), F.col("vector_id").cast("string").alias("item_id"),
                            "embedding", F.lit(None).cast("string").alias("item_name"))
    celled, cells = _cell_index(spark, store, out)
    queries = distinct.select(F.col("vector_id").alias("query_id"), "embedding", F.lit(SIMILAR + 1).cast("long").alias("k"))
    near = V.vector_search_bucketed(spark, celled, queries, cells, n_probe=SIMILAR_PROBES, fill=True)
    return N.similar_items(items, distinct, near, SIMILAR)
