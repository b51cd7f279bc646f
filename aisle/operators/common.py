"""Shared building blocks: size-checked broadcast, ranking, source-order numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aisle.session import checkpoint_dir

# Query-side tables (query terms, query vectors, clauses, candidates) are
# broadcast only when a bounded count proves them small; past this many rows
# joins fall back to a shuffle, where adaptive execution splits skewed keys.
BROADCAST_ROW_LIMIT = 200_000

# Score precision ranks compare at: scores equal to 6 decimals tie.
RANK_DECIMALS = 6


def row_count_at_most(df: DataFrame, limit: int) -> int | None:
    """The row count if it is at most ``limit``, else None (reads at most limit + 1 rows)."""
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Hint a broadcast only when ``df`` is proven to have at most ``limit`` rows."""
    bound = BROADCAST_ROW_LIMIT if limit is None else limit
    return F.broadcast(df) if row_count_at_most(df, bound) is not None else df


def units_at_once(spark: SparkSession) -> int:
    """Units of work that keep every core busy, for tables that are copied for each unit.

    Twice the cores evens out slow tasks. More units, such as one for each shuffle
    partition of a large table, would only add copies.
    """
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)


def rank_column(partition_by: list[str], score: str = "score", tie: str = "item_id",
                descending: bool = True) -> Column:
    """1-based rank by the score rounded to 6 decimals, ties broken by ``tie`` ascending."""
    rounded = F.round(F.col(score), RANK_DECIMALS)
    order = rounded.desc() if descending else rounded.asc()
    w = Window.partitionBy(*partition_by).orderBy(order, F.col(tie).asc())
    return F.row_number().over(w)


def rank_top_k(df: DataFrame, k: int | Column | None = None, partition_by: list[str] | None = None,
               score: str = "score", tie: str = "item_id", rank: str = "rank") -> DataFrame:
    """Rank rows within each partition key and keep ranks 1..k (all when k is None).

    With a literal ``k`` Spark plans a partial ``WindowGroupLimit`` before the
    shuffle, so each task forwards at most k rows per key.
    """
    partition_by = partition_by or ["query_id"]
    ranked = df.withColumn(rank, rank_column(partition_by, score, tie))
    if k is None:
        return ranked
    limit = F.lit(k) if isinstance(k, int) else k
    return ranked.filter(F.col(rank) <= limit)


# Lines are numbered in blocks of this many consecutive line numbers of one
# shard, so that no numbering task holds more than a block, however large a
# shard is.
NUMBERING_BLOCK = 1 << 16


def number_in_source_order(df: DataFrame, shard: str = "shard", line_no: str = "line_no",
                           out: str = "doc_no", block: int = NUMBERING_BLOCK) -> DataFrame:
    """Number rows 1, 2, ... in ``(shard, line_no)`` order, without a global sort.

    A row's number is the count of rows before its block (a running sum over
    a table with one row per block) plus its rank within the block. Block
    windows are bounded by ``block`` rows, and the per-block table has
    ``rows / block`` rows at most, so no task sees a whole shard or table.
    """
    keyed = df.withColumn("_block", F.floor(F.col(line_no) / F.lit(block)))
    counts = keyed.groupBy(shard, "_block").agg(F.count(F.lit(1)).alias("_n"))
    w_all = Window.orderBy(F.col(shard), F.col("_block")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w_all), F.lit(0))).drop("_n")
    w_block = Window.partitionBy(shard, "_block").orderBy(F.col(line_no))
    return (keyed.withColumn("_in_block", F.row_number().over(w_block))
            .join(offsets, [shard, "_block"])
            .withColumn(out, (F.col("_offset") + F.col("_in_block")).cast("long"))
            .drop("_block", "_in_block", "_offset"))


# Number of salts a hot join key is spread over.
JOIN_SALTS = 32


def salted_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                salt_by: str | None = None, salts: int = JOIN_SALTS) -> DataFrame:
    """Equi-join that spreads every key of ``big`` over ``salts`` partitions.

    Each ``big`` row takes a salt from a hash of ``salt_by`` (a column that
    varies within a key, such as a row id); each ``small`` row is repeated
    once per salt. A key that holds a third of ``big`` is then split across
    ``salts`` tasks instead of landing in one, at the price of a ``small``
    side ``salts`` times larger. Inner and left joins only, with ``big`` on
    the left.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    spread = F.pmod(F.xxhash64(F.col(salt_by)) if salt_by else F.xxhash64(*[F.col(c) for c in big.columns]),
                    F.lit(salts))
    left = big.withColumn("_salt", spread.cast("int"))
    right = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return left.join(right, on + ["_salt"], how).drop("_salt")


def rank_all(df: DataFrame, partition_by: list[str] | None = None, score: str = "score", tie: str = "item_id",
             rank: str = "rank") -> DataFrame:
    """Rank every row within its key (score rounded to 6 decimals, descending; ties by ``tie``).

    Unlike one window per key, no task ever holds a whole key: rows are
    range-partitioned by (key, rounded score, tie), ranked within each
    (key, range), and shifted by the row counts of the key's earlier ranges
    (a running sum over at most one row per key and range). The checkpoint
    runs eagerly, so calling this runs the plan of ``df`` once.
    """
    partition_by = partition_by or ["query_id"]
    rounded = F.round(F.col(score), RANK_DECIMALS)
    keyed = df.withColumn("_rounded", rounded)
    # The ranges come from sampling the input; a recomputed input may arrive
    # in another order and sample other bounds, so the ranged rows are
    # checkpointed to the shared folder before the two branches read them.
    checkpoint_dir(df.sparkSession)
    ranged = (keyed.repartitionByRange(*[F.col(c) for c in partition_by], F.col("_rounded").desc(), F.col(tie))
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy(*partition_by, "_range").orderBy(F.col("_rounded").desc(), F.col(tie))))
    counts = ranged.groupBy(*partition_by, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition_by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (local.join(offsets, [*partition_by, "_range"])
            .withColumn(rank, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_rounded", "_range", "_local", "_offset"))
