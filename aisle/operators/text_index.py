"""The inverted index as tables: postings, corpus statistics, query tokens.

``postings(field, term, item_id, tf, dl, positions)`` has one row per term of
each product field. Building it needs no shuffle: each field text is turned
into its postings within its own row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.functions.text import index_tokens

#: The text fields that searches look at; a product can be found by its id too.
INDEXED_FIELDS = ["item_id", "brand", "item_name", "item_keywords", "bullet_point", "product_description"]
POSTINGS_COLUMNS = ["field", "term", "item_id", "tf", "dl", "positions"]


def field_tokens(products: DataFrame, fields: list[str] = INDEXED_FIELDS) -> DataFrame:
    """One row per (item_id, field) with the field's index tokens; null text reads as ''."""
    stacked = products.select(
        "item_id",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"),
                                     F.coalesce(F.col(f), F.lit("")).alias("text")) for f in fields]))
        .alias("f"))
    return stacked.select("item_id", F.col("f.field").alias("field"),
                          index_tokens(F.col("f.text")).alias("tokens"))


def build_postings(products: DataFrame, fields: list[str] = INDEXED_FIELDS) -> DataFrame:
    """Term postings with frequency, field length and sorted 0-based positions.

    Each field's postings are built inside its own row, with no shuffle: the
    (token, position) pairs are sorted, runs of equal tokens are found by
    comparing neighbours, and each run becomes one posting. The cost is
    n log n per field text, and the only rows that leave the task are the
    postings themselves.
    """
    toks = field_tokens(products, fields)
    n = F.size("tokens")
    pairs = F.array_sort(F.arrays_zip(F.col("tokens").alias("t"), F.sequence(F.lit(0), n - 1).alias("p")))
    runs = toks.filter(n > 0).select("item_id", "field", n.cast("long").alias("dl"), pairs.alias("s"))
    s = F.col("s")
    runs = runs.withColumn(
        "starts", F.filter(F.sequence(F.lit(0), F.col("dl").cast("int") - 1),
                           lambda i: (i == 0) | (s[i]["t"] != s[i - 1]["t"])))
    starts = F.col("starts")
    count = F.size(starts)
    runs = runs.withColumn("ends", F.transform(
        F.sequence(F.lit(1), count),
        lambda j: F.when(j < count, starts[j]).otherwise(F.col("dl").cast("int"))))
    ends = F.col("ends")
    postings = F.transform(F.sequence(F.lit(0), count - 1), lambda j: F.struct(
        s[starts[j]]["t"].alias("term"),
        (ends[j] - starts[j]).cast("long").alias("tf"),
        F.transform(F.slice(s, starts[j] + 1, ends[j] - starts[j]), lambda x: x["p"]).alias("positions")))
    out = runs.select("item_id", "field", "dl", F.explode(postings).alias("x"))
    return out.select("field", F.col("x.term").alias("term"), "item_id", F.col("x.tf").alias("tf"), "dl",
                      F.col("x.positions").alias("positions"))


def field_stats(postings: DataFrame) -> DataFrame:
    """Per field: n_docs (products with a token in it) and avgdl.

    Each (field, item_id) has exactly one posting whose positions start at 0,
    so filtering on it gives one row per document with no shuffle; the
    aggregate then has six groups.
    """
    first = postings.filter(F.element_at("positions", 1) == 0)
    return first.groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"),
                                      F.avg(F.col("dl").cast("double")).alias("avgdl"))


def field_lengths(products: DataFrame, fields: list[str] = INDEXED_FIELDS) -> DataFrame:
    """``field_stats`` straight from the products, without their postings."""
    lengths = field_tokens(products, fields).select("field", F.size("tokens").cast("double").alias("dl")).filter("dl > 0")
    return lengths.groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))


def corpus_stats(postings: DataFrame, fields: DataFrame | None = None) -> DataFrame:
    """Document frequency per (field, term), with n_docs and avgdl of the field.

    Postings of some terms only need the statistics of the ``fields`` beside them.
    """
    df = postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    # One row per indexed field: a fixed, tiny side.
    return (df.join(F.broadcast(field_stats(postings) if fields is None else fields), "field")
            .select("field", "term", "df", "n_docs", "avgdl"))


def refresh_stats(stats: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """``corpus_stats`` after some postings were ``removed`` and others ``added``.

    Only the terms of those postings are counted; the result equals statistics
    computed anew from all postings.
    """
    signed = (removed.select("field", "term", "dl", "positions", F.lit(-1).alias("sign"))
              .unionByName(added.select("field", "term", "dl", "positions", F.lit(1).alias("sign"))))
    terms = signed.groupBy("field", "term").agg(F.sum("sign").alias("more"))
    counts = (stats.select("field", "term", "df").join(terms, ["field", "term"], "full")
              .select("field", "term", (F.coalesce("df", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("df"))
              .filter("df > 0"))
    # A mean times its count is the whole number of tokens it came from.
    before = stats.groupBy("field").agg(F.first("n_docs").alias("n"), F.round(F.first("avgdl") * F.first("n_docs")).alias("length"))
    change = (signed.filter(F.element_at("positions", 1) == 0)
              .select("field", F.col("sign").alias("n"), (F.col("sign") * F.col("dl")).cast("double").alias("length")))
    fields = (before.unionByName(change).groupBy("field").agg(F.sum("n").alias("n_docs"), F.sum("length").alias("length"))
              .select("field", "n_docs", (F.col("length") / F.col("n_docs")).alias("avgdl")))
    return counts.join(F.broadcast(fields), "field").select("field", "term", "df", "n_docs", "avgdl")


def analyze_queries(queries: DataFrame, text: str = "query") -> DataFrame:
    """One row per index token of each query: (query_id, pos, term)."""
    return (queries.select("query_id", F.posexplode(index_tokens(text)).alias("pos", "term"))
            .select("query_id", F.col("pos").cast("int").alias("pos"), "term"))
