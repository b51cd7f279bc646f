"""Streaming jobs over the update topic of a catalog folder; each takes (spark, root).

The topic is read as a file stream of its message files; every job keeps a
checkpoint, runs until the available messages are consumed, and returns its
sink read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aisle.plans.catalog import Catalog
from aisle.plans.index_jobs import write_enriched_table
from aisle.session import new_run_dir
from aisle.sources.tables import table_path
from aisle.sources.updates import read_update_stream
from aisle.streaming.updates import deliver_messages, stream_update_products as apply_stream, write_preprocessed


def stream_updates(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every update message delivered once (one row per seq), from the topic as a stream."""
    out = out_dir or new_run_dir(spark, "stream_updates")
    stream = read_update_stream(spark, table_path(root, "listing_updates"))
    deliver_messages(stream, f"{out}/messages", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/messages")


def stream_preprocess(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Decoded update messages with stop-word-free keywords and description, streamed."""
    out = out_dir or new_run_dir(spark, "stream_preprocess")
    cat = Catalog(spark, root)
    stream = read_update_stream(spark, table_path(root, "listing_updates"))
    write_preprocessed(stream, cat.stop_words, f"{out}/preprocessed", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/preprocessed").drop("batch_id")


def stream_update_products(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the enriched listing table, then apply the update stream to it micro-batch by micro-batch."""
    out = out_dir or new_run_dir(spark, "stream_update_products")
    cat = Catalog(spark, root)
    base = write_enriched_table(spark, cat, out)
    stream = read_update_stream(spark, table_path(root, "listing_updates"))
    sink, _ = apply_stream(spark, stream, base, f"{out}/updates", f"{out}/checkpoint")
    return sink.current(cat.stop_words)
