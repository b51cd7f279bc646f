"""From raw multilingual listing lines to the English product table.

Every step is a projection or filter over built-in column expressions, except
``dedupe_products`` (one shuffle on ``item_id``, with map-side partial
aggregation so a hot id costs one row per task) and the source-order
numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.functions.text import (
    first_value, flat_value, has_locale, locale_values as locale_values_col,
    remove_stopwords as remove_stopwords_expr, stopword_tokens, strip_ws,
)
from aisle.operators.common import number_in_source_order, row_count_at_most
from aisle.schemas import TEXT_ATTRIBUTES

LINE_KEY = ["shard", "line_no"]
FLAT_COLUMNS = ["shard", "line_no", "item_id"] + TEXT_ATTRIBUTES
REQUIRED_FIELDS = ["item_id", "brand", "item_name", "item_keywords", "bullet_point"]
DEFAULT_LOCALE = "en_US"
# Default cap of the numbered product load.
DEFAULT_TAKE = 19_900


def locale_values(listings: DataFrame, locale: str = DEFAULT_LOCALE,
                  attributes: list[str] = TEXT_ATTRIBUTES) -> DataFrame:
    """Per listing line, the values of each attribute tagged exactly ``locale``."""
    return listings.select(*LINE_KEY, "item_id",
                           *[locale_values_col(a, locale).alias(a) for a in attributes])


def first_locale_value(listings: DataFrame, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Per listing line, its first ``locale`` product name, else ''."""
    return listings.select(*LINE_KEY, "item_id",
                           first_value(locale_values_col("item_name", locale)).alias("item_name"))


def filter_by_locale(listings: DataFrame, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Listing lines whose item_name has an entry tagged exactly ``locale``."""
    return listings.filter(has_locale("item_name", locale))


def flatten_product(listings: DataFrame, locale: str = DEFAULT_LOCALE,
                    attributes: list[str] = TEXT_ATTRIBUTES) -> DataFrame:
    """One flat row per line: the ``locale`` values of each attribute joined by a space, stripped.

    An attribute with no values is null; one whose values strip to nothing is ''.
    """
    values = listings.select(*LINE_KEY, "item_id",
                             *[locale_values_col(a, locale).alias(a) for a in attributes])
    return values.select(*LINE_KEY, "item_id", *[flat_value(F.col(a)).alias(a) for a in attributes])


def require_fields(flat: DataFrame, required: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """Flat rows holding every required field; '' counts as present."""
    return flat.dropna(how="any", subset=required)


def has_required_fields(locale: str = DEFAULT_LOCALE, required: list[str] = REQUIRED_FIELDS):
    """On a raw listing line: true when its flat row will hold every required field.

    A flat attribute is present exactly when the attribute has a value in the
    locale, so this test needs no joining or stripping and can run right
    after the scan.
    """
    cond = F.lit(True)
    for a in required:
        cond = cond & (F.col(a).isNotNull() if a == "item_id" else has_locale(a, locale))
    return cond


def qualified_products(listings: DataFrame, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """require_fields over flatten_product, with the presence test applied before flattening."""
    return flatten_product(listings.filter(has_required_fields(locale)), locale)


def number_products(qualified: DataFrame) -> DataFrame:
    """Qualifying rows numbered 1, 2, ... in (shard, line_no) order as ``doc_no``."""
    return number_in_source_order(qualified, "shard", "line_no", "doc_no")


def last_shard_needed(qualified: DataFrame, shards: DataFrame, n: int) -> str | None:
    """The shard by whose end ``n`` qualifying rows have been seen, or a later one; None if all are needed.

    Looks at the first shards only, four times as many each time, so at most about
    four times the shards needed are read.
    """
    seen = 8
    while True:
        names = shards.orderBy("shard").limit(seen).agg(F.max("shard").alias("last"), F.count("shard").alias("n")).first()
        if names["n"] < seen:
            return None
        if qualified.filter(F.col("shard") <= names["last"]).limit(n).count() == n:
            return names["last"]
        seen *= 4


def take_numbered(qualified: DataFrame, n: int | None = DEFAULT_TAKE, shards: DataFrame | None = None) -> DataFrame:
    """The first ``n`` qualifying rows in source order, numbered from 1 (all when n is None).

    Numbering is distributed, so the cap is a filter on ``doc_no``. Given the distinct
    ``shards`` of the source, those behind the last row wanted are not read.
    """
    if n is not None and shards is not None:
        last = last_shard_needed(qualified, shards, n)
        qualified = qualified if last is None else qualified.filter(F.col("shard") <= last)
    numbered = number_products(qualified)
    if n is not None:
        numbered = numbered.filter(F.col("doc_no") <= F.lit(n))
    return numbered.select("doc_no", *FLAT_COLUMNS)


def unsearchable_items(listings: DataFrame, locale: str = DEFAULT_LOCALE, required: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """Items of which no line has all required fields, with what their last line lacks.

    One row per item and missing field; ``other_tags`` are the languages in which the
    field is there. An item costs one row per task before the shuffle, and no texts.
    """
    fields = [a for a in required if a != "item_id"]
    lacks = F.array(*[F.struct(F.lit(a).alias("field"), has_locale(a, locale).alias("present"), F.array_sort(F.array_distinct(
        F.filter(F.coalesce(F.transform(a, lambda e: e["language_tag"]), F.array().cast("array<string>")),
                 lambda tag: tag.isNotNull() & (tag != locale)))).alias("other_tags")) for a in fields])
    items = (listings.filter(F.col("item_id").isNotNull())
             .select("item_id", *LINE_KEY, has_required_fields(locale, required).alias("complete"), lacks.alias("fields"))
             .groupBy("item_id").agg(F.max("complete").alias("complete"),
                                     F.max_by(F.struct(*LINE_KEY, "fields"), F.struct(*LINE_KEY)).alias("last")))
    return (items.filter(~F.col("complete")).select("item_id", "last.*").withColumn("f", F.explode("fields"))
            .filter(~F.col("f.present")).select("item_id", "f.field", *LINE_KEY, "f.other_tags"))


def dedupe_products(qualified: DataFrame) -> DataFrame:
    """The product table: per item_id, the qualifying line last in (shard, line_no) order.

    ``doc_no`` is that line's position among all qualifying lines. Numbering
    and choosing move line addresses only; the texts then join the chosen lines.
    """
    numbered = number_products(qualified.select(*LINE_KEY, "item_id"))
    latest = numbered.groupBy("item_id").agg(F.max(F.struct("doc_no", *LINE_KEY)).alias("p")).select("p.*")
    return qualified.join(latest, LINE_KEY).select("doc_no", "item_id", *TEXT_ATTRIBUTES)


def index_documents(products: DataFrame) -> DataFrame:
    """The six indexed text fields of each product, absent fields as ''."""
    return products.select("doc_no", "item_id",
                           *[F.coalesce(F.col(a), F.lit("")).alias(a) for a in TEXT_ATTRIBUTES])


def product_card(listings: DataFrame, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Multi-line card text for every line with a non-empty first ``locale`` name.

    ``Product Name: <name>``, then ``- bullet points: a,b`` and
    ``- description: a,b`` when the line has such values, joined with ','.
    """
    name = first_value(locale_values_col("item_name", locale))
    bullets = locale_values_col("bullet_point", locale)
    descriptions = locale_values_col("product_description", locale)
    card = F.concat_ws(
        "\n",
        F.concat(F.lit("Product Name: "), F.col("item_name")),
        F.when(F.size(bullets) > 0, F.concat(F.lit("- bullet points: "), F.array_join(bullets, ","))),
        F.when(F.size(descriptions) > 0,
               F.concat(F.lit("- description: "), F.array_join(descriptions, ","))),
    )
    return (listings.withColumn("item_name", name)
            .filter(F.col("item_name") != "")
            .select(*LINE_KEY, "item_id", "item_name", card.alias("card")))


def _nonempty(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def rerank_passage(products: DataFrame) -> DataFrame:
    """The passage a reranking model reads: name, bullet points, description lines."""
    passage = F.when(
        _nonempty("item_name"),
        F.concat_ws(
            "\n",
            F.concat(F.lit("Product Name: "), F.col("item_name")),
            F.when(_nonempty("bullet_point"), F.concat(F.lit("- bullet points: "), F.col("bullet_point"))),
            F.when(_nonempty("product_description"),
                   F.concat(F.lit("- description: "), F.col("product_description"))),
        )).otherwise(F.lit(""))
    return products.select("item_id", passage.alias("passage"))


def embedding_text_column(description: str = "product_description"):
    """The text a product is embedded from: name, bullet points and description."""
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("item_name", "bullet_point", description)]
    return strip_ws(F.concat_ws(" ", *parts))


def embedding_text(products: DataFrame) -> DataFrame:
    """(item_id, text) of every product, the text being the one it is embedded from."""
    return products.select("item_id", embedding_text_column().alias("text"))


# Stop lists up to this size are inlined as a literal set; longer ones are
# joined as a table.
STOP_LIST_LIMIT = 50_000


def stop_word_list(stop_words: DataFrame, limit: int | None = None) -> list[str] | None:
    """The stop words as a list when the table is proven small, else None."""
    if row_count_at_most(stop_words, STOP_LIST_LIMIT if limit is None else limit) is None:
        return None
    return [r[0] for r in stop_words.select(F.lower("word")).distinct().collect() if r[0] is not None]


def add_stopword_free(df: DataFrame, stop_words: DataFrame | list[str], key: list[str],
                      columns: dict[str, str]) -> DataFrame:
    """Add stop-word-free copies of text columns; ``columns`` maps source to new name.

    A small stop list is inlined as an ``InSet`` literal (no join). A large
    one is handled as a table: tokens are exploded with their positions,
    anti-joined to the stop words and regrouped per row and column, a group
    being one text.
    """
    words = stop_words if isinstance(stop_words, list) else stop_word_list(stop_words)
    if words is not None:
        return df.select("*", *[remove_stopwords_expr(src, words).alias(dst) for src, dst in columns.items()])
    stop = stop_words.select(F.lower("word").alias("_w")).distinct()
    out = df
    for src, dst in columns.items():
        toks = (df.select(*key, F.posexplode(stopword_tokens(src)).alias("_p", "_t"))
                .join(stop, F.lower(F.col("_t")) == F.col("_w"), "left_anti")
                .groupBy(*key).agg(F.array_join(F.transform(
                    F.array_sort(F.collect_list(F.struct("_p", "_t"))), lambda s: s["_t"]), " ").alias(dst)))
        out = (out.join(toks, key, "left")
               .withColumn(dst, F.when(F.col(src).isNotNull(), F.coalesce(F.col(dst), F.lit("")))))
    return out


def remove_stopwords(flat: DataFrame, stop_words: DataFrame | list[str]) -> DataFrame:
    """Stop-word-free copies of item_keywords and product_description per listing line."""
    enriched = add_stopword_free(
        flat.select(*LINE_KEY, "item_id", "item_keywords", "product_description"), stop_words, LINE_KEY,
        {"item_keywords": "preprocessed_keywords", "product_description": "preprocessed_description"})
    return enriched.select(*LINE_KEY, "item_id", "item_keywords", "product_description",
                           "preprocessed_keywords", "preprocessed_description")


def products_from_listings(listings: DataFrame, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """The product table straight from listing lines: flatten, require fields, dedupe."""
    return dedupe_products(qualified_products(listings, locale))
