"""Nearest neighbours of all items of a vector store among themselves.

Items with equal vectors are searched as one: however many copies a vector has, it
is compared once, and only its first few items can appear in anyone's list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aisle.operators.common import RANK_DECIMALS


def distinct_vectors(items: DataFrame, k: int) -> DataFrame:
    """(vector_id, embedding, members): each vector once, with its first ``k + 1`` items by id.

    Write the result before using it twice: the ids follow the order of rows.
    """
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("item_id"))
    first = items.withColumn("place", place).filter(F.col("place") <= k + 1)
    return (first.groupBy("embedding").agg(F.collect_list(F.struct("item_id", "item_name")).alias("members"))
            .select(F.monotonically_increasing_id().alias("vector_id"), "embedding", "members"))


def similar_items(items: DataFrame, distinct: DataFrame, near: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other items of each item, from the ``k + 1`` nearest vectors of each vector.

    ``near`` has query_id and item_id, both vector ids, and the score.
    """
    members = distinct.select(F.col("vector_id").alias("near_id"), "members")
    ranked = F.struct(-F.round("score", RANK_DECIMALS), "member.item_id", "score", "member.item_name")
    candidates = (near.select(F.col("query_id").alias("vector_id"), F.col("item_id").cast("long").alias("near_id"), "score")
                  .join(members, "near_id").withColumn("member", F.explode("members"))
                  .groupBy("vector_id").agg(F.array_sort(F.collect_list(ranked)).alias("candidates")))
    lists = distinct.select("vector_id", "embedding").join(candidates, "vector_id").drop("vector_id")
    others = F.slice(F.filter("candidates", lambda c: c["item_id"] != F.col("id")), 1, k)
    return (items.select(F.col("item_id").alias("id"), "embedding").join(lists, "embedding")
            .select("id", F.posexplode(others).alias("place", "other"))
            .select(F.col("id").alias("item_id"), F.col("other.item_id").alias("similar_id"), "other.score",
                    (F.col("place") + 1).alias("rank"), F.col("other.item_name").alias("similar_name")))
