"""Listing readers.

Listings arrive as JSON-lines shards (``listings_*.json.gz``) or as a table of
those lines that already carries ``shard`` and ``line_no``. Either way each
line becomes one row, duplicates kept, so that later steps can order lines by
``(shard, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aisle.schemas import FULL_LISTING_SCHEMA, LISTING_SCHEMA, TEXT_ATTRIBUTES

LISTING_COLUMNS = ["shard", "line_no", "item_id"] + TEXT_ATTRIBUTES
FULL_LISTING_COLUMNS = LISTING_COLUMNS + ["color", "product_type", "country", "main_image_id"]


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Listing lines with the fixed six-attribute schema, from a Parquet table.

    The explicit schema makes a column of the wrong type fail the whole scan;
    only the six attributes and the line address are read.
    """
    return spark.read.schema(LISTING_SCHEMA).parquet(path).select(*LISTING_COLUMNS)


def read_listings_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Every stored listing attribute, with a column set that never depends on sampling."""
    return spark.read.schema(FULL_LISTING_SCHEMA).parquet(path).select(*FULL_LISTING_COLUMNS)


def read_listing_shards(spark: SparkSession, path: str, full: bool = False,
                        spread: int | None = None) -> DataFrame:
    """Listing lines from JSON-lines shards (gzip or plain) under ``path``.

    The JSON reader runs with an explicit schema in FAILFAST mode, so a line
    that does not fit fails the job. ``shard`` is the file name. ``line_no``
    is the 1-based line within the shard: gzip shards are not splittable, so
    each shard is read by one task, in order, and the id Spark gives each row
    grows with the line; subtracting the first id of the shard gives the line.
    A shard that Spark splits (an uncompressed shard above the split size)
    keeps its lines but they are only numbered in order within each split,
    so plain shards should be read with a large ``maxPartitionBytes``.

    A gzip shard is read by a single task, so a few large shards leave most
    of the cluster idle; ``spread`` redistributes the numbered lines over
    that many partitions before any further work.
    """
    attrs = FULL_LISTING_SCHEMA if full else LISTING_SCHEMA
    json_schema = T.StructType([f for f in attrs.fields if f.name not in ("shard", "line_no")])
    rows = (spark.read.schema(json_schema).option("mode", "FAILFAST").json(path)
            .withColumn("shard", F.col("_metadata.file_name"))
            .withColumn("_row", F.monotonically_increasing_id()))
    # One row per input file: the driver already lists every file, so this
    # side is as small as the file listing and is broadcast, which keeps a
    # large shard's lines from meeting in one task.
    first = rows.groupBy("shard").agg(F.min("_row").alias("_first"))
    numbered = (rows.join(F.broadcast(first), "shard")
                .withColumn("line_no", (F.col("_row") - F.col("_first") + 1).cast("long")))
    cols = FULL_LISTING_COLUMNS if full else LISTING_COLUMNS
    out = numbered.select(*cols)
    return out.repartition(spread, "shard", "line_no") if spread else out

