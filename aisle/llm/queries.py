"""The text operators applied to whole tables: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm import (collocations, html_text, language_id, line_dedup, line_quality, packing, simhash,
                       substring_dedup, url_rules)
from aisle.llm import quality_rules as rules
from aisle.llm import sampled_segmentation as segmentation
from aisle.sources.tables import read_table


def word_tokenizer_file() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many lines it has and loses to earlier documents, and a digest of the rest."""
    return line_dedup.drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the packed training sequences."""
    return packing.pack_documents(read_table(spark, root, "documents"), word_tokenizer_file())


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words it has and loses as repeated passages, and a digest of the rest."""
    return substring_dedup.remove_repeated_passages(
        read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id of its near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract_main_text(read_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def _remainder(n: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo n."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fifth."""
    docs, held_out = read_table(spark, root, "documents"), F.coalesce(_remainder(5) == 0, F.lit(False))
    model = line_quality.train_quality_model(docs, read_table(spark, root, "labels").filter(~held_out))
    return line_quality.score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= line_quality.THRESHOLD).cast("int").alias("predicted"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from documents outside the held-out quarter."""
    docs, held_out = read_table(spark, root, "documents"), F.coalesce(_remainder(4) == 2, F.lit(False))
    model = language_id.train_language_model(docs.filter(~held_out))
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether it passes the rules of its language and source."""
    return rules.apply_quality_rules(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def sampled_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct subword encodings of every document, drawn for subword regularisation, and a digest of each one decoded."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    drawn = segmentation.sample_segmentations(docs, ["doc_id"], model_file).drop("text")
    return segmentation.decode_segmentations(drawn, model_file).select(
        "doc_id", "draw", "ids", "log_chance", "inclusion", "log_inclusion", F.sha2("decoded", 256).alias("decoded_sha256"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, judged by its address."""
    return url_rules.judge_addresses(read_table(spark, root, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict")


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.top_phrases(read_table(spark, root, "documents"))
