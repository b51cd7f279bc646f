"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. Stages are written to the
shared work folder, so a failed run repeats only the stage it was in.

All columns of the documents are carried along, whatever their names. Null texts are
empty documents, of repeated rows one is kept, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm import line_dedup, line_quality, packing, simhash, substring_dedup
from aisle.llm.queries import word_tokenizer_file
from aisle.llm.rows import put_back, quoted, set_aside, written
from aisle.sources.tables import read_table


def _restored(result: DataFrame, docs: DataFrame, drop: list[str]) -> DataFrame:
    """An operator's result with the columns of ``docs`` alone; a length column follows the text."""
    result = put_back(result.drop(*drop))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        result = result.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(kind))
    return result.select(*map(quoted, docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line-quality model, learned from the labels table, rejects."""
    model = line_quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored = line_quality.score_documents(set_aside(docs, "doc_id", "text"), model)
    return put_back(scored.filter(F.col("score") >= line_quality.THRESHOLD).drop("score")).select(
        *map(quoted, docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller id already holds."""
    cleaned = line_dedup.drop_repeated_lines(set_aside(docs, "doc_id", "text"))
    return _restored(cleaned.withColumn("text", F.col("kept_text")), docs, ["kept_text", "n_lines", "n_dropped"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop passages that occur more than once; texts without any keep their layout."""
    cleaned = substring_dedup.remove_repeated_passages(set_aside(docs, "doc_id", "text"))
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept_text"))
    return _restored(cleaned.withColumn("text", text), docs, ["kept_text", "n_words", "n_removed"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack_documents(docs, word_tokenizer_file(), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result is the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
