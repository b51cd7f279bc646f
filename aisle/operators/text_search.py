"""Full-text retrieval over the postings tables: BM25, clauses, phrases, term expansion.

Queries are tables, so one job answers all of them. Query-side tables are
broadcast after a bounded count proves them small, and the postings stream
past them in a hash join with no shuffle; past the bound the join is a
shuffle salted by item, so a frequent term's postings spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aisle.functions.text import index_tokens
from aisle.operators.common import (
    BROADCAST_ROW_LIMIT, broadcast_if_small, rank_all, rank_top_k, row_count_at_most, salted_join,
)
from aisle.operators.text_index import INDEXED_FIELDS, analyze_queries
from aisle.operators.text_units import best_matches, clause_matches, in_fields
from aisle.session import checkpoint_dir

# BM25 parameters (Robertson and Zaragoza's defaults).
K1 = 1.2
B = 0.75
# Results per query of the full-text search.
TEXT_TOP_K = 10
# Matches that a search with a cut-off joins as rows; more are scored in units.
MATCH_ROW_LIMIT = 10_000_000


def _side(df: DataFrame, small: bool | None) -> DataFrame:
    """Broadcast a query-side table when known small, check it when unknown, else leave it."""
    if small is None:
        return broadcast_if_small(df)
    return F.broadcast(df) if small else df


def _with_postings(terms: DataFrame, postings: DataFrame, small: bool | None = None) -> DataFrame:
    """Join query-side ``terms`` (field, term, ...) with their postings.

    Stop words stay in the index, so a term can hold a large share of all
    postings: those of a term are spread by item unless the terms are few
    enough to be sent to the postings.
    """
    if small is None:
        small = row_count_at_most(terms, BROADCAST_ROW_LIMIT) is not None
    if small:
        return F.broadcast(terms).join(postings, ["field", "term"])
    return salted_join(postings, terms, ["field", "term"], salt_by="item_id")


def with_fields(df: DataFrame, field: str = "field", fields: list[str] = INDEXED_FIELDS) -> DataFrame:
    """Replace a nullable field restriction by one row per allowed field (null = every field)."""
    allowed = F.when(F.col(field).isNull(), F.array(*[F.lit(f) for f in fields])).otherwise(F.array(F.col(field)))
    return df.withColumn(field, F.explode(allowed))


def weighted_terms(terms: DataFrame, stats: DataFrame, keys: list[str], small: bool | None = None) -> tuple[DataFrame, bool]:
    """Each query's distinct terms with their count and statistics, and whether they are few."""
    weights = terms.groupBy(*keys, "field", "term").agg(F.count(F.lit(1)).alias("qtf"))
    # Each weight row meets at most one statistics row, so a proven-small
    # weight table bounds the scored terms too.
    if small is None:
        small = row_count_at_most(weights, BROADCAST_ROW_LIMIT) is not None
    if small:
        weights = F.broadcast(weights)
    scored_terms = weights.join(stats, ["field", "term"]).select(
        *keys, "field", "term", "qtf", "avgdl", "df",
        F.log(1.0 + (F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("idf"))
    return scored_terms, small


def bm25_field_scores(terms: DataFrame, postings: DataFrame, stats: DataFrame, keys: list[str],
                      k1: float = K1, b: float = B, small: bool | None = None) -> DataFrame:
    """BM25 score per (keys, item_id, field).

    ``terms`` has ``keys``, ``field`` and ``term``, one row per term
    occurrence in the query, so a repeated term counts each time. The term
    weights are joined to the statistics first (a small table), then to the
    postings, and summed per field.
    """
    scored_terms, small = weighted_terms(terms, stats, keys, small)
    post = postings.select("field", "term", "item_id", "tf", "dl")
    hits = _with_postings(scored_terms, post, small)
    tf = F.col("tf").cast("double")
    norm = tf + k1 * (1.0 - b + b * F.col("dl") / F.col("avgdl"))
    contribution = F.col("qtf") * F.col("idf") * tf / norm
    return hits.groupBy(*keys, "item_id", "field").agg(F.sum(contribution).alias("score"))


def bm25_scores(terms: DataFrame, postings: DataFrame, stats: DataFrame, keys: list[str],
                k1: float = K1, b: float = B, small: bool | None = None) -> DataFrame:
    """BM25 per (keys, item_id): the best field score."""
    per_field = bm25_field_scores(terms, postings, stats, keys, k1, b, small)
    return per_field.groupBy(*keys, "item_id").agg(F.max("score").alias("score"))


def weighted_postings(postings: DataFrame, stats: DataFrame, k1: float = K1, b: float = B) -> DataFrame:
    """Postings (field, term, item_id) with the BM25 ``weight`` of the term in that field of the product."""
    tf = F.col("tf").cast("double")
    idf = F.log(1.0 + (F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    return _with_postings(stats, postings.select("field", "term", "item_id", "tf", "dl")).select(
        "field", "term", "item_id", (idf * tf / (tf + k1 * (1.0 - b + b * F.col("dl") / F.col("avgdl")))).alias("weight"))


def best_text_matches(terms: DataFrame, postings: DataFrame, stats: DataFrame, key: str, k: int,
                      by_field: bool = False) -> DataFrame:
    """The ``k`` best products per ``key`` by BM25: of their best field, or with ``by_field`` of each field.

    Document frequencies tell how many rows a join with the postings gives. Up to
    ``MATCH_ROW_LIMIT`` they are joined and summed; beyond it they never become rows.
    """
    scored_terms, _ = weighted_terms(terms, stats, [key])
    n_terms, matches = scored_terms.agg(F.count(F.lit(1)), F.sum("df")).first()
    if (matches or 0) > MATCH_ROW_LIMIT:
        scores = best_matches(terms, weighted_postings(postings, stats), key, k, by_field, n_terms)
    else:
        scores = (bm25_field_scores if by_field else bm25_scores)(terms, postings, stats, [key])
    return rank_top_k(scores, k, [key]).select(key, "item_id", "score", "rank")


def query_terms(queries: DataFrame, fields: list[str] = INDEXED_FIELDS) -> DataFrame:
    """Query tokens, each allowed in every indexed field."""
    return with_fields(analyze_queries(queries).withColumn("field", F.lit(None).cast("string")),
                       "field", fields).select("query_id", "field", "term")


def rank_text_matches(queries: DataFrame, postings: DataFrame, stats: DataFrame,
                      k: int | None = None) -> DataFrame:
    """Every product holding a query token, ranked by BM25 (ranks 1..k, or all)."""
    if k is not None:
        return best_text_matches(query_terms(queries), postings, stats, "query_id", k)
    # A query of common words can match most of the catalog: rank all
    # matches without gathering a query's matches into one task.
    scores = bm25_scores(query_terms(queries), postings, stats, ["query_id"])
    return rank_all(scores).select("query_id", "item_id", "score", "rank")


def text_search(queries: DataFrame, postings: DataFrame, stats: DataFrame,
                k: int = TEXT_TOP_K) -> DataFrame:
    """The ``k`` best products per query by BM25 over the six text fields."""
    return rank_text_matches(queries, postings, stats, k)


# --- structured clauses -----------------------------------------------------

PATTERN_KINDS = ["prefix", "wildcard", "fuzzy"]
# Edit distance a fuzzy clause allows.
FUZZY_DISTANCE = 2


def _like_pattern(p: Column) -> Column:
    """A wildcard clause ('*' any run, '?' one character) as a SQL LIKE pattern."""
    escaped = F.regexp_replace(p, r"([\\%_])", r"\\$1")
    return F.replace(F.replace(escaped, F.lit("*"), F.lit("%")), F.lit("?"), F.lit("_"))


#: Index terms hold letters and digits only, so these can mark their ends.
_HEAD, _TAIL = "^", "$"
GRAM = 3


def _term_grams(term: Column) -> Column:
    """All runs of up to ``GRAM`` characters of a term with its ends marked."""
    marked = F.concat(F.lit(_HEAD), term, F.lit(_TAIL))
    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.lit(GRAM)), lambda n: F.transform(
        F.sequence(F.lit(1), F.length(marked) - n + 1), lambda i: marked.substr(i, n)))))


def _pattern_gram(kind: Column, p: Column) -> Column:
    """A gram that every match of a prefix or wildcard holds, or null if any term of some length matches."""
    marked = F.concat(F.lit(_HEAD), p, F.when(kind == "wildcard", _TAIL).otherwise("*"))
    runs = F.filter(F.split(marked, "[*?]"), lambda r: ~r.isin("", _HEAD, _TAIL))
    longest = F.array_max(F.transform(runs, lambda r: F.struct(F.length(r).alias("n"), r.alias("run"))))
    return F.substring(longest["run"], 1, GRAM)


def _third(length: Column, i: Column) -> Column:
    return F.floor(length * i / (FUZZY_DISTANCE + 1)).cast("int")


def _piece_key(length: Column, i: Column, piece: Column) -> Column:
    return F.concat_ws("|", length.cast("string"), i.cast("string"), piece)


def _term_pieces(term: Column) -> Column:
    """The term cut into one piece more than the edits allowed, so that one piece survives them."""
    n = F.length(term)
    return F.transform(F.sequence(F.lit(0), F.lit(FUZZY_DISTANCE)), lambda i: _piece_key(
        n, i, term.substr(_third(n, i) + 1, _third(n, i + 1) - _third(n, i))))


def _fuzzy_pieces(p: Column) -> Column:
    """Pieces that a term within the edit distance of ``p`` can share with it, moved by that distance at most."""
    def reach(middle: Column) -> Column:
        return F.sequence(middle - FUZZY_DISTANCE, middle + FUZZY_DISTANCE)

    def pieces(n: Column, i: Column) -> Column:
        size = _third(n, i + 1) - _third(n, i)
        starts = F.filter(reach(_third(n, i)), lambda at: (at >= 0) & (at + size <= F.length(p)))
        return F.transform(starts, lambda at: _piece_key(n, i, p.substr(at + 1, size)))

    lengths = F.filter(reach(F.length(p)), lambda n: n > 0)
    return F.array_distinct(F.flatten(F.transform(lengths, lambda n: F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(FUZZY_DISTANCE)), lambda i: pieces(n, i))))))


def expand_terms(clauses: DataFrame, stats: DataFrame, small: bool | None = None) -> DataFrame:
    """Concrete index terms that prefix, wildcard and fuzzy clauses match, with df.

    Candidate terms are found by an equi-join on a key that every match must
    share. For prefixes and wildcards it is a run of up to three characters
    of the pattern, found anywhere in the term. For fuzzy clauses the term is
    cut into three pieces, of which two edits leave one whole. Only patterns
    without any literal character compare against a field's vocabulary.
    """
    c = (clauses.filter(F.col("kind").isin(PATTERN_KINDS))
         .select("query_id", "clause_id", "kind", "field", F.lower("text").alias("p")))
    c = with_fields(c).withColumn("_like", _like_pattern(F.col("p")))
    vocab = stats.select("field", "term", "df")
    fuzzy = c.filter("kind = 'fuzzy'").withColumn("_key", F.explode(_fuzzy_pieces(F.col("p"))))
    others = c.filter("kind <> 'fuzzy'").withColumn("_key", _pattern_gram(F.col("kind"), F.col("p")))
    match = F.when(F.col("kind") == "prefix", F.col("term").startswith(F.col("p"))).otherwise(F.expr("term LIKE _like"))
    near = F.levenshtein(F.col("term"), F.col("p"), FUZZY_DISTANCE).between(0, FUZZY_DISTANCE)

    def found(patterns: DataFrame, terms: DataFrame, on: list[str], test: Column) -> DataFrame:
        return _side(patterns, small).join(terms, on).filter(test).select("query_id", "clause_id", "field", "term", "df")

    by_piece = found(fuzzy, vocab.withColumn("_key", F.explode(_term_pieces(F.col("term")))), ["field", "_key"], near)
    by_gram = found(others.filter("_key IS NOT NULL"),
                    vocab.withColumn("_key", F.explode(_term_grams(F.col("term")))), ["field", "_key"], match)
    open_ended = found(others.filter("_key IS NULL").drop("_key"), vocab, ["field"], match)
    return by_piece.unionByName(by_gram).unionByName(open_ended).distinct()


def phrase_search(clauses: DataFrame, postings: DataFrame, small: bool | None = None) -> DataFrame:
    """Products whose field holds a phrase clause's tokens adjacent and in order.

    The postings of phrase terms are put back in the order of their text, so that each
    place shows the words that follow it. A phrase looks up its first two words and is
    then compared whole: only places where it may begin meet it.
    """
    phrases = (clauses.filter(F.col("kind") == "phrase").select("query_id", "clause_id", "field", index_tokens("text").alias("words"))
               .filter(F.size("words") > 0).distinct())
    longest = phrases.agg(F.max(F.size("words"))).first()[0] or 1
    terms = phrases.select(F.explode("words").alias("term")).distinct()
    placed = (postings.join(_side(terms, small), "term", "left_semi")
              .select("item_id", "field", F.explode("positions").alias("pos"), "term"))
    texts = placed.groupBy("item_id", "field").agg(F.array_sort(F.collect_list(F.struct("pos", "term"))).alias("text"))
    runs = F.transform(F.sequence(F.lit(1), F.size("text")), lambda i: F.slice("text", i, longest))
    run, words, n = F.col("run"), F.col("words"), F.size("words")
    begun = F.filter(run, lambda x: x["pos"] < run[0]["pos"] + 2)["term"]  # the word and, if it follows at once, the next
    starts = (texts.select("item_id", "field", F.explode(runs).alias("run"))
              .withColumn("_begin", F.explode(F.array_distinct(F.array(F.slice(begun, 1, 1), begun)))))
    asked = with_fields(phrases.withColumn("_begin", F.slice(words, 1, 2)))
    if small or (small is None and row_count_at_most(asked, BROADCAST_ROW_LIMIT) is not None):
        met = F.broadcast(asked).join(starts, ["field", "_begin"])
    else:
        met = salted_join(starts, asked, ["field", "_begin"], salt_by="item_id")
    whole = (F.slice(run, 1, n)["term"] == words) & (F.get(run, n - 1)["pos"] == run[0]["pos"] + n - 1)
    return (met.filter(whole).groupBy("query_id", "clause_id", "item_id", "field")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select("query_id", "clause_id", "item_id", "field", "occurrences"))


def _shared_phrases(clauses: DataFrame) -> DataFrame:
    """Phrase clauses, with the first one (``first``) that asks for the same text in the same field."""
    same = Window.partitionBy("text", "field")
    return (clauses.filter(F.col("kind") == "phrase")
            .withColumn("first", F.min(F.struct("query_id", "clause_id")).over(same)))


def _phrase_name(query_id: str, clause_id: str) -> Column:
    """The term that stands for a phrase; index terms hold no space."""
    return F.concat_ws(" ", query_id, clause_id)


def phrase_postings(clauses: DataFrame, postings: DataFrame) -> DataFrame:
    """Each phrase that clauses ask for as a term of its own, in the products that hold it; written once."""
    checkpoint_dir(clauses.sparkSession)
    first = _shared_phrases(clauses).filter(F.col("first") == F.struct("query_id", "clause_id"))
    return phrase_search(first.select("query_id", "clause_id", "kind", "field", "text"), postings).select(
        F.lit("phrase").alias("field"), _phrase_name("query_id", "clause_id").alias("term"), "item_id", F.lit(1.0).alias("weight")).checkpoint()


def clause_terms(clauses: DataFrame, stats: DataFrame) -> DataFrame:
    """The terms that each clause asks for, with what the clause means to its query; written once."""
    keys = ["query_id", "clause_id"]
    words = clauses.filter(F.col("kind") == "term").select(*keys, "field", F.explode(index_tokens("text")).alias("term"))
    ranked = in_fields(with_fields(words), keys).withColumn("ranked", F.lit(True))
    expanded = in_fields(expand_terms(clauses, stats).select(*keys, "field", "term"), keys)
    phrases = _shared_phrases(clauses).select(*keys, _phrase_name("first.query_id", "first.clause_id").alias("term"),
                                              F.lit(1).cast("long").alias("times"), F.lit("phrase").alias("fields"))
    meta = clauses.select(*keys, "occur", F.coalesce("boost", F.lit(1.0)).cast("double").alias("boost"))
    needed = clauses.groupBy("query_id").agg(F.count_if(F.col("occur") == "must").alias("must_needed"))
    checkpoint_dir(clauses.sparkSession)
    return (ranked.unionByName(expanded.unionByName(phrases).withColumn("ranked", F.lit(False)))
            .join(meta, keys).join(needed, "query_id").checkpoint())


def _asked_postings(asked: DataFrame, postings: DataFrame) -> DataFrame:
    return postings.join(broadcast_if_small(asked.select("term").distinct()), "term", "left_semi")


def boolean_search(clauses: DataFrame, postings: DataFrame, stats: DataFrame,
                   k: int | None = TEXT_TOP_K) -> DataFrame:
    """The ``k`` best products of structured queries with field limits and boosts."""
    return rank_top_k(boolean_matches(clauses, postings, stats, k), k).select("query_id", "item_id", "score", "rank")


def boolean_matches(clauses: DataFrame, postings: DataFrame, stats: DataFrame, k: int | None = None) -> DataFrame:
    """(query_id, item_id, score) of every product that a structured query matches, or of those that can rank within ``k``.

    A product qualifies when it matches every must clause and no must_not
    clause, and at least one should clause when the query has no must
    clause. Its score is the sum of its matching must and should clause
    scores, each times the clause boost.
    """
    asked = clause_terms(clauses, stats)
    held = weighted_postings(_asked_postings(asked, postings), stats).unionByName(phrase_postings(clauses, postings))
    return clause_matches(asked, held, k)


def boolean_changes(clauses: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """(query_id, item_id, change): products that a structured query matches only ``before`` (left) or only ``after`` (entered).

    Both are postings of the same products. Matches in both states never become rows.
    """
    vocabulary = before.select("field", "term").unionByName(after.select("field", "term")).groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    asked = clause_terms(clauses, vocabulary)

    def held(postings: DataFrame, state: int) -> DataFrame:
        words = _asked_postings(asked, postings).select("field", "term", "item_id", F.lit(1.0).alias("weight"))
        return words.unionByName(phrase_postings(clauses, postings)).withColumn("state", F.lit(state))

    found = clause_matches(asked, held(before, 0).unionByName(held(after, 1)), changes=True)
    return found.select("query_id", "item_id", F.when(F.col("score") > 0, "entered").otherwise("left").alias("change"))
