"""Schemas of the catalog tables and of the intermediate tables."""

from __future__ import annotations

from pyspark.sql import types as T

# A localized attribute: a list of (language tag, text) entries.
LOC = T.ArrayType(T.StructType([
    T.StructField("language_tag", T.StringType()),
    T.StructField("value", T.StringType()),
]))

# The five localized text attributes search reads, in their natural order.
TEXT_ATTRIBUTES = ["brand", "item_name", "item_keywords", "bullet_point", "product_description"]

# Listing lines with the fixed schema search uses.
LISTING_SCHEMA = T.StructType(
    [T.StructField("item_id", T.StringType())]
    + [T.StructField(name, LOC) for name in TEXT_ATTRIBUTES]
    + [T.StructField("shard", T.StringType()), T.StructField("line_no", T.LongType())])

# Every stored listing attribute, including those search never reads.
FULL_LISTING_SCHEMA = T.StructType(
    [T.StructField("item_id", T.StringType())]
    + [T.StructField(name, LOC) for name in TEXT_ATTRIBUTES + ["color"]]
    + [T.StructField("product_type", T.ArrayType(T.StructType([T.StructField("value", T.StringType())]))),
       T.StructField("country", T.StringType()),
       T.StructField("main_image_id", T.StringType()),
       T.StructField("shard", T.StringType()),
       T.StructField("line_no", T.LongType())])

# Messages of the update topic as a stream source delivers them.
UPDATE_MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The three fields an update payload carries.
UPDATE_PAYLOAD_FIELDS = ["ASIN", "item_keywords", "product_description"]

VECTOR_UPSERT_SCHEMA = T.StructType([
    T.StructField("write_seq", T.LongType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("metadata", T.StructType([T.StructField("item_name", T.StringType())])),
    T.StructField("sent_at", T.TimestampType()),
])

SEARCH_QUERY_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("topk", T.IntegerType()),
    T.StructField("submitted_at", T.TimestampType()),
])

QUERY_VECTOR_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

QUERY_CLAUSE_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("clause_id", T.IntegerType()),
    T.StructField("occur", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("boost", T.DoubleType()),
])

VECTOR_CELL_SCHEMA = T.StructType([
    T.StructField("cell_id", T.IntegerType()),
    T.StructField("centroid", T.ArrayType(T.FloatType())),
])

STOP_WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

TABLE_SCHEMAS = {
    "listings": FULL_LISTING_SCHEMA,
    "listing_updates": UPDATE_MESSAGE_SCHEMA,
    "vector_upserts": VECTOR_UPSERT_SCHEMA,
    "search_queries": SEARCH_QUERY_SCHEMA,
    "query_vectors": QUERY_VECTOR_SCHEMA,
    "query_clauses": QUERY_CLAUSE_SCHEMA,
    "vector_cells": VECTOR_CELL_SCHEMA,
    "stop_words": STOP_WORD_SCHEMA,
}

POSTINGS_SCHEMA = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("tf", T.LongType()),
    T.StructField("dl", T.LongType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
])
