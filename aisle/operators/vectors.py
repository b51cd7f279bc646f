"""The vector store as a table: validation, upserts, exact and bucketed top-k search.

Queries and stored vectors are both distributed tables. They are dealt into
units, each a block of queries with a part of the vectors that these queries
look at, and sorted so that a unit's queries come first. A task keeps one block
of queries as a matrix, streams the unit's vectors past it with one matrix product
per Arrow batch, and forwards only each query's best candidates. A final window
ranks the few survivors per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.functions.vectors import (
    SCORE_BLOCK, TopKAccumulator, batch_candidates, directions, list_matrix, nearest_centroids, score_step,
)
from aisle.operators.common import rank_top_k, row_count_at_most, units_at_once

DIM = 384
DEFAULT_K = 3
SEARCH_NAMESPACE = "ns1"
# Queries a task holds at a time (16,384 x 384 doubles = 48 MiB).
QUERY_BLOCK = 16_384
# Vectors of a unit, so that its task can sort them in memory.
VECTOR_PART = 131_072
# Cell tables are fixed and small; this bounds what is broadcast.
MAX_CELLS = 65_536
# Cells each query probes in bucketed search.
DEFAULT_PROBES = 8


def write_verdict(dim: int = DIM):
    """The reason a vector write is invalid, or null: null_embedding, wrong_dimension, zero_vector."""
    emb = F.col("embedding")
    return (F.when(emb.isNull(), F.lit("null_embedding"))
            .when(F.size(emb) != dim, F.lit("wrong_dimension"))
            .when(F.forall(emb, lambda x: x == 0), F.lit("zero_vector")))


def validate_vectors(upserts: DataFrame, dim: int = DIM) -> DataFrame:
    """One verdict per write: null_embedding, wrong_dimension, zero_vector, or valid.

    The verdict is computed before the copies of a retried write are merged,
    so the de-duplicating shuffle carries no vectors.
    """
    verdicts = upserts.select("write_seq", "namespace", "id", write_verdict(dim).alias("reason"))
    return (verdicts.dropDuplicates(["write_seq"])
            .select("write_seq", "namespace", "id", F.col("reason").isNull().alias("valid"), "reason"))


STORE_COLUMNS = ["namespace", "item_id", "embedding", "item_name", "write_seq"]
STORE_SCHEMA = ("namespace string, item_id string, embedding array<float>, item_name string, "
                "write_seq long")
CELLED_SCHEMA = ("namespace string, item_id string, embedding array<float>, item_name string, "
                 "cell_score double, cell_id int")


def invalid_writes(upserts: DataFrame, dim: int = DIM) -> DataFrame:
    """The writes that fail validation, whole, with the reason (for a quarantine table).

    Invalid writes are filtered before copies are merged, so only they are
    shuffled.
    """
    return (upserts.withColumn("reason", write_verdict(dim)).filter(F.col("reason").isNotNull())
            .dropDuplicates(["write_seq"]))


def is_valid_vector(dim: int = DIM):
    return write_verdict(dim).isNull()


def upsert_vectors(upserts: DataFrame, dim: int = DIM) -> DataFrame:
    """Vector-store state: per (namespace, id), its valid write with the greatest write_seq.

    Invalid writes change nothing; replays change nothing, since the winner
    is a maximum. ``max_by`` aggregates partially before the shuffle, so an
    id written many times costs one row per task.
    """
    latest = (upserts.filter(is_valid_vector(dim))
              .groupBy("namespace", "id")
              .agg(F.max_by(F.struct("embedding", F.col("metadata.item_name").alias("item_name"), "write_seq"),
                            "write_seq").alias("w")))
    return latest.select("namespace", F.col("id").alias("item_id"), F.col("w.embedding").alias("embedding"),
                         F.col("w.item_name").alias("item_name"), F.col("w.write_seq").alias("write_seq"))


def stored_names(upserts: DataFrame, namespace: str = SEARCH_NAMESPACE, dim: int = DIM) -> DataFrame:
    """(item_id, vector_name, sent_at) of every stored vector of ``namespace``, without moving the vectors."""
    return (upserts.filter((F.col("namespace") == F.lit(namespace)) & is_valid_vector(dim))
            .groupBy(F.col("id").alias("item_id"))
            .agg(F.max_by(F.struct(F.col("metadata.item_name").alias("name"), "sent_at"), "write_seq").alias("w"))
            .select("item_id", F.col("w.name").alias("vector_name"), "w.sent_at"))


def search_queries_with_k(query_vectors: DataFrame, search_queries: DataFrame,
                          default_k: int = DEFAULT_K) -> DataFrame:
    """Query vectors with their k: the query's topk, else ``default_k``."""
    ks = search_queries.select("query_id", F.coalesce("topk", F.lit(default_k)).alias("k"))
    return (query_vectors.join(ks, "query_id", "left")
            .select("query_id", "embedding", F.coalesce("k", F.lit(default_k)).cast("long").alias("k")))


HIT_SCHEMA = "query_id long, item_id string, score double, item_name string, k long"


def _score_units(dim: int):
    """Score each unit's vectors against its queries, which come first."""
    def hits(ids: np.ndarray, found: TopKAccumulator):
        q, s, payload = found.result()
        if len(q):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[q]), payload[0], pa.array(s), payload[1], pa.array(found.ks[q])],
                names=["query_id", "item_id", "score", "item_name", "k"])

    def kernel(batches):
        unit, waiting, ids, found = None, [], None, None
        for b in batches:
            units = b.column("unit").to_numpy()
            stored = b.column("stored").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((np.diff(units) != 0) | np.diff(stored)) + 1).tolist(), b.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                run = b.slice(start, end - start)
                if units[start] != unit:
                    if found is not None:
                        yield from hits(ids, found)
                    unit, waiting, found = units[start], [], None
                if not stored[start]:
                    waiting.append([run.column(c) for c in ("query_id", "k", "embedding")])
                    continue
                if waiting:
                    ids, ks, asked = (pa.concat_arrays(x) for x in zip(*waiting))
                    ids, queries, found, waiting = ids.to_numpy(), list_matrix(asked, dim), TopKAccumulator(ks.to_numpy()), []
                    norms = np.linalg.norm(queries, axis=1)
                    toward, step = directions(queries, norms), score_step(len(ids), found.ks)
                if found is None:
                    continue
                # A few vectors at a time, so that each step knows how good a candidate has to be by then.
                for at in range(0, run.num_rows, step):
                    some = run.slice(at, step)
                    q, s, v = batch_candidates(queries, norms, found.ks, list_matrix(some.column("embedding"), dim), found.least, toward)
                    rows = pa.array(v, pa.int64())
                    found.add(q, s, [some.column("item_id").take(rows), some.column("item_name").take(rows)])
        if found is not None:
            yield from hits(ids, found)
    return kernel


def _units(asked: dict[int, int], held: dict[int, int], at_once: int) -> list[tuple[int, int, int, int]]:
    """(cell, first, blocks, parts): each cell's units, from the numbers of queries and vectors that meet there.

    The queries of a cell form blocks that fit a task. Its vectors are dealt into parts only if they
    do not fit one, or if the cell has more than its share of all comparisons when ``at_once`` units
    run: queries are copied for each part of the vectors, and vectors for each block of queries.
    """
    cells = sorted(c for c, n in asked.items() if n and held.get(c))
    total = sum(asked[c] * held[c] for c in cells)
    units, first = [], 0
    for cell in cells:
        blocks = -(-asked[cell] // QUERY_BLOCK)
        parts = max(-(-asked[cell] * held[cell] * at_once // (total * blocks)), -(-held[cell] // VECTOR_PART))
        units.append((cell, first, blocks, parts))
        first += blocks * parts
    return units


def _search(vectors: DataFrame, queries: DataFrame, asked: dict[int, int], held: dict[int, int], dim: int) -> DataFrame:
    """Rank the ``k`` best of the vectors that lie in a cell the query looks at.

    Both tables have a ``cell``; ``asked`` and ``held`` count their rows in each.
    """
    spark = vectors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    units = F.broadcast(spark.createDataFrame(_units(asked, held, units_at_once(spark)), "cell int, first long, blocks int, parts int"))

    def each(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def hashed(column: str, n: str):
        return F.pmod(F.xxhash64(column), F.col(n)).cast("int")

    embedding = F.when(F.size("embedding") == dim, F.col("embedding")).otherwise(
        F.raise_error(F.concat(F.lit(f"no {dim} values in the vector of query "), "query_id")))
    copied = (queries.withColumn("embedding", embedding).filter((F.col("k") > 0) & F.exists("embedding", lambda x: x != 0))
              .join(units, "cell").select("first", "parts", hashed("query_id", "blocks").alias("block"), each("parts").alias("part"),
                                          F.lit(False).alias("stored"), F.col("query_id").cast("long").alias("query_id"),
                                          F.col("k").cast("long").alias("k"), "embedding"))
    dealt = vectors.join(units, "cell").select("first", "parts", each("blocks").alias("block"), hashed("item_id", "parts").alias("part"),
                                               F.lit(True).alias("stored"), "item_id", "item_name", "embedding")
    unit = F.col("first") + F.col("block") * F.col("parts") + F.col("part")
    met = (copied.unionByName(dealt, allowMissingColumns=True).withColumn("unit", unit).drop("first", "parts", "block", "part")
           .repartitionById(tasks, F.pmod("unit", F.lit(tasks)).cast("int")).sortWithinPartitions("unit", "stored"))
    return rank_top_k(met.mapInArrow(_score_units(dim), HIT_SCHEMA), F.col("k")).select("query_id", "item_id", "score", "rank", "item_name")


def vector_search(spark: SparkSession, store: DataFrame, queries: DataFrame,
                  namespace: str = SEARCH_NAMESPACE, dim: int = DIM) -> DataFrame:
    """Exact top-k by cosine among the stored vectors of ``namespace``.

    ``queries`` has query_id, embedding and k. A zero query vector scores
    null and gives no rows; ranks follow the score rounded to 6 decimals,
    ties by item_id.
    """
    candidates = store.filter(F.col("namespace") == F.lit(namespace)).withColumn("cell", F.lit(0))
    return _search(candidates, queries.withColumn("cell", F.lit(0)), {0: queries.count()}, {0: candidates.count()}, dim)


def _cell_matrix(cells: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    if row_count_at_most(cells, MAX_CELLS) is None:
        raise ValueError(f"more than {MAX_CELLS} cells")
    rows = cells.select("cell_id", "centroid").orderBy("cell_id").collect()
    ids = np.array([r[0] for r in rows], dtype=np.int64)
    mat = np.array([r[1] for r in rows], dtype=np.float64).reshape(len(rows), dim)
    return ids, mat


def assign_vector_cells(spark: SparkSession, store: DataFrame, cells: DataFrame, dim: int = DIM) -> DataFrame:
    """Each stored vector's nearest cell centre by cosine (ties to the lowest cell_id)."""
    return with_cells(spark, store, cells, dim).select("namespace", "item_id", "cell_id", F.col("cell_score").alias("score"))


def with_cells(spark: SparkSession, store: DataFrame, cells: DataFrame, dim: int = DIM) -> DataFrame:
    """The stored vectors with their nearest cell (``cell_id``, ``cell_score``), in one pass."""
    cell_ids, centroids = _cell_matrix(cells, dim)
    bc = spark.sparkContext.broadcast((cell_ids, centroids))
    cols = ["namespace", "item_id", "embedding", "item_name"]

    def kernel(batches):
        ids, mat = bc.value
        for b in batches:
            if b.num_rows == 0:
                continue
            order, scores = nearest_centroids(list_matrix(b.column("embedding"), dim), mat, 1)
            yield pa.RecordBatch.from_arrays(
                [b.column(c) for c in cols] + [pa.array(ids[order[:, 0]].astype(np.int32), pa.int32()),
                                               pa.array(scores[:, 0], pa.float64())],
                names=cols + ["cell_id", "cell_score"])

    return store.select(*cols).mapInArrow(
        kernel, "namespace string, item_id string, embedding array<float>, item_name string, cell_id int, "
                "cell_score double")


def clustered_by_cell(celled: DataFrame) -> DataFrame:
    """Vectors range-partitioned by (cell_id, item_id) for a write partitioned by cell.

    Each task then holds a contiguous run of one or two cells, so a cell is
    written as a few files, and a cell holding a third of all vectors is
    still split over many tasks.
    """
    return celled.repartitionByRange("cell_id", "item_id")


def probed_cells(queries: DataFrame, cells: DataFrame, n_probe: int, sizes: dict[int, int] | None = None,
                 dim: int = DIM) -> DataFrame:
    """``queries`` (query_id, k, embedding) once for each cell they probe, nearest first.

    With the ``sizes`` of the cells, a query probes on until its cells hold k vectors.
    """
    cell_ids, centroids = _cell_matrix(cells, dim)
    held = np.array([sizes.get(int(c), 0) for c in cell_ids]) if sizes is not None else None
    bc = queries.sparkSession.sparkContext.broadcast((cell_ids, centroids, held))

    def kernel(batches):
        ids, mat, counts = bc.value
        step = max(1, SCORE_BLOCK // max(len(ids), 1))
        for b in batches:
            for start in range(0, b.num_rows, step):
                part = b.slice(start, step)
                order, _ = nearest_centroids(list_matrix(part.column("embedding"), dim), mat, len(ids))
                probes = np.broadcast_to(np.arange(len(ids)) < n_probe, order.shape)
                if counts is not None:
                    before = np.cumsum(counts[order], axis=1) - counts[order]
                    probes = probes | (before < part.column("k").to_numpy()[:, None])
                row, place = np.nonzero(probes)
                picked = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(ids[order[row, place]].astype(np.int32))],
                                                 names=["query_id", "k", "embedding", "cell"])

    return queries.select(F.col("query_id").cast("long"), F.col("k").cast("long"), "embedding").mapInArrow(
        kernel, "query_id long, k long, embedding array<float>, cell int")


def _counts(rows: DataFrame) -> dict[int, int]:
    """The number of rows in each cell, of which there are at most MAX_CELLS."""
    return {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}


def vector_search_bucketed(spark: SparkSession, celled_store: DataFrame, queries: DataFrame,
                           cells: DataFrame, n_probe: int = DEFAULT_PROBES,
                           namespace: str = SEARCH_NAMESPACE, dim: int = DIM,
                           fill: bool = False) -> DataFrame:
    """Top-k that scores only the vectors in each query's ``n_probe`` nearest cells.

    With ``fill``, a query whose cells hold fewer than k vectors probes further cells.

    ``celled_store`` carries each vector's ``cell_id`` (from ``with_cells``).
    Stored partitioned by cell, only the files of cells some query probes are
    read, and a vector meets only the queries that probe its cell. Probing every
    cell gives exactly ``vector_search``.
    """
    candidates = celled_store.filter(F.col("namespace") == F.lit(namespace))
    sizes = _counts(candidates.select(F.col("cell_id").alias("cell")))
    probes = probed_cells(queries, cells, n_probe, sizes if fill else None, dim)
    probed = _counts(probes)
    vectors = candidates.filter(F.col("cell_id").isin(list(probed))).withColumn("cell", F.col("cell_id"))
    return _search(vectors, probes, probed, sizes, dim)


def probe_counts(cells: DataFrame, query_vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """(cell_id, probe, queries): for how many query vectors a cell is the ``probe``-th nearest.

    Zero vectors probe nothing. Cells that no query has at some place have no row for it.
    """
    cell_ids, centroids = _cell_matrix(cells, dim)
    n = len(cell_ids)
    bc = cells.sparkSession.sparkContext.broadcast((cell_ids, centroids))

    def kernel(batches):
        ids, mat = bc.value
        step = max(1, SCORE_BLOCK // max(n, 1))
        for b in batches:
            for start in range(0, b.num_rows, step):
                vectors = list_matrix(b.column("embedding").slice(start, step), dim)
                order, _ = nearest_centroids(vectors[vectors.any(axis=1)], mat, n)
                pair, count = np.unique(order * n + np.arange(n), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[pair // n].astype(np.int32)), pa.array((pair % n + 1).astype(np.int32)),
                     pa.array(count.astype(np.int64))], names=["cell_id", "probe", "queries"])

    return (query_vectors.select("embedding").mapInArrow(kernel, "cell_id int, probe int, queries long")
            .groupBy("cell_id", "probe").agg(F.sum("queries").alias("queries")))


def recall_at_k(exact: DataFrame, approximate: DataFrame) -> DataFrame:
    """Per query with exact hits: how many of its exact item_ids the approximate result holds."""
    found = (exact.select("query_id", "item_id")
             .join(approximate.select("query_id", "item_id").withColumn("_f", F.lit(1)),
                   ["query_id", "item_id"], "left"))
    return (found.groupBy("query_id")
            .agg(F.count(F.lit(1)).alias("exact_hits"), F.count("_f").alias("found"))
            .withColumn("recall", F.col("found") / F.col("exact_hits")))


def vector_records(products: DataFrame, embeddings: DataFrame, namespace: str = SEARCH_NAMESPACE) -> DataFrame:
    """Vector-store records: each product with its embedding (matched by item_id) and name."""
    return (products.select("item_id", "item_name").join(embeddings, "item_id")
            .select(F.lit(namespace).alias("namespace"), "item_id", "embedding",
                    F.struct(F.col("item_name")).alias("metadata")))

