"""Quality rules whose cutoffs follow each language's and source's own texts.

Per document a few shares are measured (symbols, repeated lines, repeated
phrases, word length). Mergeable quantile sketches of them are kept per language
and source; a document fails when a share lies far from the median of its language,
by the merged sketches, or of its group. So a source full of junk can tighten its
limits but not widen them. Groups with few documents have those of their language only,
and small languages those of the whole corpus. Two fixed rules come first: too few
words, and mostly repeated phrases.

Everything is built-in expressions; the sketches are a few KB a group and can be
stored and merged with those of later data.

Rows: null text has no words and fails the first rule. Null languages and
sources are groups of their own. Copies of a row all stay; columns that the rules
don't use are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aisle.llm.rows import written
from aisle.operators.common import broadcast_if_small

WHITE = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: Words of a phrase whose repetition counts.
PHRASE_WORDS = 8

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Documents a group needs for cutoffs of its own.
MIN_GROUP = 200

#: A measure may lie so many times the spread away from the median. The spread is the distance
#: to the nearer quartile, which junk on one side leaves alone until it is half of all documents.
FENCE = 5.0

#: Measure -> (expression, least spread). The least spread keeps cutoffs apart from
#: the bulk in groups whose texts are all alike.
MEASURES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", 0.01),
    "dup_line_share": ("n_dup_lines / greatest(n_lines, 1)", 0.06),
    "repeat_share": ("n_repeat_words / greatest(n_words, 1)", 0.04),
    "word_length": ("word_chars / greatest(n_words, 1)", 0.3),
}


def repeated_phrase_words(words: str, size: int = PHRASE_WORDS) -> tuple[dict[str, Column], Column]:
    """Steps and result of counting the words that lie in a phrase found twice or more.

    Each phrase start becomes one long: as much of the phrase's hash as fits above
    its position. Sorted, equal phrases are neighbours.
    """
    steps = {
        "_starts": F.expr(f"IF(size({words}) >= {size}, transform(sequence(1, greatest(size({words}) - {size - 1}, 1)), "
                          f"i -> xxhash64(slice({words}, i, {size}))), CAST(array() AS array<bigint>))"),
        "_bits": F.expr(f"length(bin(size({words})))"),
        "_sorted": F.expr("IF(size(array_distinct(_starts)) < size(_starts), sort_array(transform(_starts, "
                          "(h, i) -> shiftleft(h, _bits) | i)), CAST(array() AS array<bigint>))"),
        "_places": F.expr("sort_array(transform(filter(_sorted, (v, i) -> "
                          "shiftright(v, _bits) = shiftright(get(_sorted, i - 1), _bits) "
                          "OR shiftright(v, _bits) = shiftright(get(_sorted, i + 1), _bits)), "
                          "v -> v & (shiftleft(1L, _bits) - 1)))"),
    }
    covered = F.expr(f"aggregate(transform(_places, (p, i) -> least({size}L, coalesce(get(_places, i + 1) - p, {size}L))), "
                     "0L, (total, n) -> total + n)")
    return steps, covered


def measure_documents(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words (long)."""
    steps, covered = repeated_phrase_words("_words")
    out = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    out = out.withColumns({
        "_words": F.array_remove(F.split("_text", WHITE), ""),
        "_lines": F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD_CHAR)),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"),
    }).drop("_text")
    for name, step in steps.items():
        out = out.withColumn(name, step)
    return out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": covered,
    }).drop("_words", "_lines", *steps)


def sketch_groups(measured: DataFrame) -> DataFrame:
    """One row per language and source: document count and a quantile sketch of each measure."""
    usable = measured.filter("NOT base_failed")
    return usable.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("docs"),
        *[F.kll_sketch_agg_double(F.expr(e).cast("double")).alias(m) for m, (e, _) in MEASURES.items()])


def _limits(sketches: str, measure: str) -> tuple[Column, Column, Column]:
    """Median, and least and greatest value allowed, by the sketch in a struct column."""
    low, middle, high = (F.kll_sketch_get_quantile_double(F.col(f"{sketches}.{measure}"), F.lit(q))
                         for q in (0.25, 0.5, 0.75))
    reach = F.greatest(F.least(high - middle, middle - low), F.lit(MEASURES[measure][1])) * FENCE
    return middle, middle - reach, middle + reach


def cutoffs(sketches: DataFrame) -> DataFrame:
    """(lang, source, low and high of each measure): the narrower of the language's limits and the group's own."""
    merged = [F.sum("docs").alias("docs"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    by_language = sketches.groupBy("lang").agg(*merged).select(
        F.col("lang").alias("_lang"), F.struct("docs", *MEASURES).alias("_language"))
    everything = sketches.agg(*merged).select(F.struct("docs", *MEASURES).alias("_all"))
    group = (sketches.join(broadcast_if_small(by_language), F.col("lang").eqNullSafe(F.col("_lang")))
             .join(F.broadcast(everything))  # one row
             .withColumn("_wide", F.when(F.col("_language.docs") >= MIN_GROUP, F.col("_language")).otherwise(F.col("_all")))
             .withColumn("_own", F.struct("docs", *MEASURES)))
    bounds = []
    for m in MEASURES:
        (_, low, high), (middle, own_low, own_high) = _limits("_wide", m), _limits("_own", m)
        # A group whose median is itself out of bounds is mostly junk and says nothing about its good texts.
        usable = (F.col("docs") >= MIN_GROUP) & middle.between(low, high)
        bounds += [F.when(usable, F.greatest(low, own_low)).otherwise(low).alias(f"{m}_low"),
                   F.when(usable, F.least(high, own_high)).otherwise(high).alias(f"{m}_high")]
    return group.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *bounds)


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, the counts, base_failed, kept) for every row of ``docs``."""
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    measured = written(
        measure_documents(docs.select("doc_id", "text", "lang", "source")).select("doc_id", "lang", "source", *counts)
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))), "measures")
    limits = cutoffs(written(sketch_groups(measured), "sketches"))
    inside = F.lit(True)
    for m, (e, _) in MEASURES.items():
        inside &= F.expr(e).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    return (measured.join(broadcast_if_small(limits), F.col("lang").eqNullSafe(F.col("_lang"))
                          & F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
            .select("doc_id", "lang", "source", *counts, "base_failed", "kept"))
