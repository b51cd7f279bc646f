"""Jobs over the raw listing lines of a catalog folder: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aisle.operators import listings as L
from aisle.plans.catalog import Catalog


def scan_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every listing line with the fixed six-attribute schema, duplicates kept."""
    return Catalog(spark, root).listings


def scan_listings_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Every listing line with every stored attribute."""
    return Catalog(spark, root).listings_all_attributes


def locale_values(spark: SparkSession, root: str) -> DataFrame:
    """The en_US values of the five text attributes of every line."""
    return L.locale_values(Catalog(spark, root).listings)


def first_locale_value(spark: SparkSession, root: str) -> DataFrame:
    """The first en_US product name of every line, else ''."""
    return L.first_locale_value(Catalog(spark, root).listings)


def filter_by_locale(spark: SparkSession, root: str) -> DataFrame:
    """Lines that have an en_US product name."""
    return L.filter_by_locale(Catalog(spark, root).listings)


def flatten_product(spark: SparkSession, root: str) -> DataFrame:
    """One flat English row per line."""
    return Catalog(spark, root).flat


def require_fields(spark: SparkSession, root: str) -> DataFrame:
    """Flat lines with id, brand, name, keywords and bullet points."""
    return Catalog(spark, root).qualified


def take_numbered(spark: SparkSession, root: str) -> DataFrame:
    """The first 19,900 qualifying lines in source order, numbered from 1."""
    cat = Catalog(spark, root)
    return L.take_numbered(cat.qualified, L.DEFAULT_TAKE, cat.listings.select("shard").distinct())


def unsearchable_items(spark: SparkSession, root: str) -> DataFrame:
    """Items left out of the product index, with the English fields they lack, so that listings can be mended."""
    return L.unsearchable_items(Catalog(spark, root).listings)


def dedupe_products(spark: SparkSession, root: str) -> DataFrame:
    """The product table: one product per item_id, its latest qualifying line."""
    return Catalog(spark, root).products


def index_documents(spark: SparkSession, root: str) -> DataFrame:
    """The six indexed text fields of every product, absent as ''."""
    return Catalog(spark, root).documents


def product_card(spark: SparkSession, root: str) -> DataFrame:
    """The product card text of every line with an English name."""
    return L.product_card(Catalog(spark, root).listings)


def rerank_passage(spark: SparkSession, root: str) -> DataFrame:
    """The passage a reranker reads for every product."""
    return L.rerank_passage(Catalog(spark, root).products)


def embedding_text(spark: SparkSession, root: str) -> DataFrame:
    """The text every product is embedded from."""
    return L.embedding_text(Catalog(spark, root).products)


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Stop-word-free keywords and description of every English-named line."""
    cat = Catalog(spark, root)
    english = L.flatten_product(L.filter_by_locale(cat.listings))
    return L.remove_stopwords(english, cat.table("stop_words"))
