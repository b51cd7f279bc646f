"""Keyed product updates: decoding, quarantine, compaction into patches, patching.

An update message carries a JSON payload ``{"ASIN", "item_keywords",
"product_description"}``. A field that is absent or JSON null means "no
change"; the end state is, per product and field, the value of the accepted
message with the greatest ``seq`` that holds one. That rule is a maximum, so
it does not depend on batching, arrival order or replay.

To patch, messages are compacted per ASIN before anything is joined to the
product table (``resolve_patches``): a product that receives a tenth of all
messages costs one row per task after partial aggregation, not a skewed
join. To give each message its outcome, messages meet the set of known ids
in a join salted by seq, which spreads a hot id over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aisle.operators.common import salted_join
from aisle.schemas import TEXT_ATTRIBUTES, UPDATE_PAYLOAD_FIELDS

PATCHED_FIELDS = ["item_keywords", "product_description"]
REJECT_REASONS = ["null_value", "malformed", "missing_asin", "unknown_asin"]
OUTCOMES = ["applied"] + REJECT_REASONS


def _json_string(v: Column, name: str) -> Column:
    """The payload field ``name`` when it is a JSON string, else null."""
    field = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def parse_payload(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_payload_ok`` (one well-formed JSON object) and the three payload fields.

    The payload is parsed once into a VARIANT on the JVM. Only JSON strings
    are taken: a number or object in a field gives null, as does anything
    that is not a JSON object.
    """
    text = F.col(value).cast("string")
    # The parser stops after the first value. Put into an array and into an object, text that
    # goes on after its object breaks at least one of the two.
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    v = F.try_variant_get(items, "$[0]", "variant")
    ok = (member.isNotNull() & F.try_variant_get(items, "$[1]", "variant").isNull()
          & F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False)))
    parsed = df.withColumn("_v", v).withColumn("_payload_ok", ok)
    for name in UPDATE_PAYLOAD_FIELDS:
        parsed = parsed.withColumn(name, F.when(F.col("_payload_ok"), _json_string(F.col("_v"), name)))
    return parsed.drop("_v")


def message_key(messages: DataFrame) -> list[str]:
    """The columns that identify a message: partitions of a topic number theirs separately."""
    return [c for c in ("topic", "partition", "seq") if c in messages.columns]


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per message: redelivered copies are identical, so any one stands for all."""
    return messages.dropDuplicates(message_key(messages))


def decode_updates(messages: DataFrame) -> DataFrame:
    """One row per message with ASIN, item_keywords and product_description (null when not strings)."""
    return (parse_payload(unique_messages(messages))
            .select("seq", *UPDATE_PAYLOAD_FIELDS))


def resolve_patches(decoded: DataFrame) -> DataFrame:
    """Per non-null ASIN: the latest non-null value of each field with its seq, and the message count."""
    aggs = [F.count(F.lit(1)).alias("messages")]
    for name, seq_name in (("item_keywords", "keywords_seq"), ("product_description", "description_seq")):
        has = F.col(name).isNotNull()
        aggs += [F.max_by(F.col(name), F.when(has, F.col("seq"))).alias(name),
                 F.max(F.when(has, F.col("seq"))).alias(seq_name)]
    resolved = decoded.filter(F.col("ASIN").isNotNull()).groupBy("ASIN").agg(*aggs)
    return resolved.select(F.col("ASIN").alias("item_id"), "item_keywords", "keywords_seq",
                           "product_description", "description_seq", "messages")


def known_asins(decoded: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct message ASINs that name a product, compared exactly."""
    asins = decoded.filter(F.col("ASIN").isNotNull()).select("ASIN").distinct()
    return asins.join(products.select(F.col("item_id").alias("ASIN")), "ASIN", "left_semi")


def classify_messages(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Every message (one per seq) with its outcome: 'applied' or the first reject reason."""
    parsed = parse_payload(unique_messages(messages))
    known = known_asins(parsed, products).withColumn("_known", F.lit(True))
    outcome = (F.when(F.col("value").isNull(), F.lit("null_value"))
               .when(~F.col("_payload_ok"), F.lit("malformed"))
               .when(F.col("ASIN").isNull(), F.lit("missing_asin"))
               .when(F.col("_known").isNull(), F.lit("unknown_asin"))
               .otherwise(F.lit("applied")))
    # One product can be named by a tenth of all messages: the known-id flags
    # are joined on (ASIN, salt), so that product's messages spread over
    # many tasks.
    return (salted_join(parsed, known, ["ASIN"], "left", salt_by="seq")
            .select("seq", "key", "ASIN", "item_keywords", "product_description", outcome.alias("outcome")))


def update_rejects(classified: DataFrame) -> DataFrame:
    """Rejected messages with the reason; the key is read as UTF-8."""
    return (classified.filter(F.col("outcome") != "applied")
            .select("seq", F.col("key").cast("string").alias("key"), F.col("outcome").alias("reason")))


def update_counts(classified: DataFrame) -> DataFrame:
    """Messages per outcome; every outcome appears, with 0 when none."""
    spark = classified.sparkSession
    outcomes = spark.createDataFrame([(o, i) for i, o in enumerate(OUTCOMES)], "outcome string, _order int")
    counts = classified.groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))
    return (F.broadcast(outcomes).join(counts, "outcome", "left")
            .select("outcome", F.coalesce("messages", F.lit(0)).cast("long").alias("messages")))


def count_outcomes(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Messages per outcome without joining messages one by one.

    Null, malformed and ASIN-less messages are counted where they are read;
    the rest are first counted per ASIN (partial aggregation, so a hot id is
    one row per task) and only those per-ASIN counts meet the known ids.
    """
    parsed = parse_payload(unique_messages(messages))
    local = (F.when(F.col("value").isNull(), F.lit("null_value"))
             .when(~F.col("_payload_ok"), F.lit("malformed"))
             .when(F.col("ASIN").isNull(), F.lit("missing_asin")))
    tagged = parsed.select("ASIN", local.alias("outcome"))
    rejected_here = tagged.filter(F.col("outcome").isNotNull()).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("messages"))
    per_asin = tagged.filter(F.col("outcome").isNull()).groupBy("ASIN").agg(F.count(F.lit(1)).alias("n"))
    known = products.select(F.col("item_id").alias("ASIN")).withColumn("_known", F.lit(True))
    by_key = (per_asin.join(known, "ASIN", "left")
              .groupBy(F.when(F.col("_known").isNull(), F.lit("unknown_asin")).otherwise(F.lit("applied"))
                       .alias("outcome"))
              .agg(F.sum("n").alias("messages")))
    spark = messages.sparkSession
    outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    counts = rejected_here.unionByName(by_key)
    return (F.broadcast(outcomes).join(counts, "outcome", "left")
            .select("outcome", F.coalesce("messages", F.lit(0)).cast("long").alias("messages")))


def apply_patches(products: DataFrame, patches: DataFrame, fields: list[str] = PATCHED_FIELDS) -> DataFrame:
    """Products with each patched field replaced by its patch value; unknown keys are not inserted."""
    p = patches.select("item_id", *[F.col(f).alias(f"_new_{f}") for f in fields])
    joined = products.join(p, "item_id", "left")
    for f in fields:
        joined = joined.withColumn(f, F.coalesce(F.col(f"_new_{f}"), F.col(f)))
    return joined.drop(*[f"_new_{f}" for f in fields])


def apply_updates(products: DataFrame, messages: DataFrame) -> DataFrame:
    """The product table after every keyed update message."""
    patched = apply_patches(products, resolve_patches(decode_updates(messages)))
    return patched.select("doc_no", "item_id", *TEXT_ATTRIBUTES)


def changed_items(before: DataFrame, after: DataFrame, fields: list[str] = PATCHED_FIELDS) -> DataFrame:
    """item_ids whose ``fields`` differ between two versions of a keyed table (null-safe)."""
    a = after.select("item_id", *[F.col(f).alias(f"_a_{f}") for f in fields])
    differs = None
    for f in fields:
        d = ~F.col(f).eqNullSafe(F.col(f"_a_{f}"))
        differs = d if differs is None else differs | d
    return before.select("item_id", *fields).join(a, "item_id").filter(differs).select("item_id")
