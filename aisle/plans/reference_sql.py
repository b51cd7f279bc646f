"""Reference SQL for the jobs, for DuckDB over views named after the catalog tables.

Each constant states in plain SQL what the job of the same name returns, so
tests can compare the Spark plan with an independent formulation. The SQL
favours clarity over speed (window functions over whole tables, cross joins
for vector scores); it is a specification, not a way to run the jobs.
"""

from __future__ import annotations

# Characters with the Unicode White_Space property, as an RE2 class.
WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
INDEX_TOKEN = r"[\p{L}\p{N}]+"
STOPWORD_TOKEN = r"[\p{L}\p{N}]+(?:'\p{L}+)?|[^\p{L}\p{N}" + WS[1:-1] + "]"
ATTRS = ["brand", "item_name", "item_keywords", "bullet_point", "product_description"]
INDEXED = ["item_id", "brand", "item_name", "item_keywords", "bullet_point", "product_description"]


def _values(a: str) -> str:
    return (f"coalesce(list_transform(list_filter({a}, lambda e: e.language_tag = 'en_US'), "
            f"lambda e: e.value), []::VARCHAR[])")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _flat(a: str) -> str:
    v = _values(a)
    return f"CASE WHEN len({v}) > 0 THEN {_strip(f'array_to_string({v}, chr(32))')} END"


def _no_stopwords(x: str) -> str:
    return (f"CASE WHEN {x} IS NOT NULL THEN array_to_string(list_filter(regexp_extract_all({x}, "
            f"'{STOPWORD_TOKEN.replace(chr(39), chr(39) * 2)}'), lambda t: NOT list_contains(sw.words, lower(t))), chr(32)) END")


LINES = "shard, line_no, item_id, " + ", ".join(ATTRS)

FLAT_CTE = f"""flat AS (
  SELECT shard, line_no, item_id, {", ".join(f"{_flat(a)} AS {a}" for a in ATTRS)}
  FROM listings)"""

PRODUCTS_CTE = FLAT_CTE + """,
qualified AS (
  SELECT * FROM flat
  WHERE item_id IS NOT NULL AND brand IS NOT NULL AND item_name IS NOT NULL
    AND item_keywords IS NOT NULL AND bullet_point IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY shard, line_no) AS doc_no FROM qualified),
products AS (
  SELECT doc_no, item_id, brand, item_name, item_keywords, bullet_point, product_description
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY shard DESC, line_no DESC) AS rn
        FROM numbered)
  WHERE rn = 1)"""


def _postings_cte(products: str = "products", name: str = "postings") -> str:
    fields = " UNION ALL ".join(
        f"SELECT item_id, '{a}' AS field, coalesce({a}, '') AS text FROM {products}" for a in INDEXED)
    return f"""{name}_fields AS ({fields}),
{name}_tokens AS (
  SELECT item_id, field, regexp_extract_all(lower(text), '{INDEX_TOKEN}') AS toks FROM {name}_fields),
{name}_occ AS (
  SELECT item_id, field, len(toks) AS dl, toks, unnest(range(len(toks))) AS pos FROM {name}_tokens),
{name} AS (
  SELECT field, toks[pos + 1] AS term, item_id, count(*)::BIGINT AS tf, any_value(dl)::BIGINT AS dl,
         list_sort(list(pos::INTEGER)) AS positions
  FROM {name}_occ GROUP BY field, toks[pos + 1], item_id),
{name}_stats AS (
  SELECT p.field, p.term, count(*)::BIGINT AS df, f.n_docs, f.avgdl
  FROM {name} p JOIN (
    SELECT field, count(*)::BIGINT AS n_docs, avg(dl)::DOUBLE AS avgdl
    FROM (SELECT DISTINCT field, item_id, dl FROM {name}) GROUP BY field) f USING (field)
  GROUP BY p.field, p.term, f.n_docs, f.avgdl)"""


QUERY_TERMS_CTE = f"""qterms AS (
  SELECT query_id, pos::INTEGER AS pos, toks[pos + 1] AS term
  FROM (SELECT query_id, toks, unnest(range(len(toks))) AS pos
        FROM (SELECT query_id, regexp_extract_all(lower(query), '{INDEX_TOKEN}') AS toks
              FROM search_queries WHERE query IS NOT NULL)))"""


def _bm25_cte(postings: str = "postings", name: str = "text_hits", k: int | None = 10) -> str:
    cut = f"WHERE rank <= {k}" if k is not None else ""
    return f"""{name}_qtf AS (SELECT query_id, term, count(*) AS qtf FROM qterms GROUP BY query_id, term),
{name}_fields AS (
  SELECT q.query_id, p.item_id, p.field,
         sum(q.qtf * ln(1.0 + (s.n_docs - s.df + 0.5)::DOUBLE / (s.df + 0.5)::DOUBLE)
             * p.tf::DOUBLE / (p.tf::DOUBLE + 1.2 * (0.25 + 0.75 * p.dl::DOUBLE / s.avgdl))) AS score
  FROM {name}_qtf q JOIN {postings} p USING (term) JOIN {postings}_stats s USING (field, term)
  GROUP BY q.query_id, p.item_id, p.field),
{name}_best AS (SELECT query_id, item_id, max(score) AS score FROM {name}_fields GROUP BY query_id, item_id),
{name} AS (
  SELECT query_id, item_id, score, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, item_id)::INTEGER AS rank
    FROM {name}_best) {cut})"""


STORE_CTE = """store AS (
  SELECT namespace, id AS item_id, embedding, metadata.item_name AS item_name, write_seq
  FROM (SELECT *, row_number() OVER (PARTITION BY namespace, id ORDER BY write_seq DESC) AS rn
        FROM vector_upserts
        WHERE embedding IS NOT NULL AND len(embedding) = 384
          AND list_max(list_transform(embedding, lambda x: abs(x))) <> 0)
  WHERE rn = 1)"""

QUERY_VECTORS_CTE = """qv AS (
  SELECT v.query_id, v.embedding::DOUBLE[] AS q, coalesce(s.topk, 3) AS k
  FROM query_vectors v LEFT JOIN search_queries s USING (query_id))"""


def _cos(a: str, b: str) -> str:
    return (f"list_dot_product({a}, {b}) / (sqrt(list_dot_product({a}, {a})) * sqrt(list_dot_product({b}, {b})))")


VECTOR_HITS_CTE = STORE_CTE + ",\n" + QUERY_VECTORS_CTE + f""",
vec_scores AS (
  SELECT qv.query_id, s.item_id, s.item_name, qv.k, {_cos("qv.q", "s.embedding::DOUBLE[]")} AS score
  FROM qv, store s WHERE s.namespace = 'ns1'),
vec_hits AS (
  SELECT query_id, item_id, score, rank, item_name FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, item_id)::INTEGER AS rank
    FROM vec_scores WHERE score IS NOT NULL AND NOT isnan(score))
  WHERE rank <= k)"""

SEARCH_CTES = f"""WITH {PRODUCTS_CTE},
{_postings_cte()},
{QUERY_TERMS_CTE},
{_bm25_cte()},
{VECTOR_HITS_CTE}"""

RRF_CTE = """fused AS (
  SELECT query_id, item_id, score, rank FROM (
    SELECT query_id, item_id, score,
           row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, item_id)::INTEGER AS rank
    FROM (SELECT query_id, item_id, sum(1.0 / (rank + 60))::DOUBLE AS score FROM (
            SELECT query_id, item_id, rank FROM vec_hits UNION ALL
            SELECT query_id, item_id, rank FROM text_hits)
          GROUP BY query_id, item_id)))"""

LITERAL_RRF_CTE = """entries AS (
  SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, list_no, item_id)::INTEGER
         AS position, list_no, item_id, score
  FROM (SELECT query_id, 1 AS list_no, item_id, (1.0 / (rank + 60))::DOUBLE AS score FROM vec_hits
        UNION ALL
        SELECT query_id, 2 AS list_no, item_id, (1.0 / (rank + 60))::DOUBLE AS score FROM text_hits))"""

CANDIDATES_CTE = """candidates AS (
  SELECT DISTINCT query_id, item_id FROM (
    SELECT query_id, item_id FROM vec_hits UNION ALL SELECT query_id, item_id FROM text_hits))"""

NAMES = """LEFT JOIN products p USING (item_id)
LEFT JOIN (SELECT item_id, item_name AS vector_name FROM store WHERE namespace = 'ns1') v USING (item_id)"""

# --- decoding and applying updates ----------------------------------------------

MESSAGES_CTE = """messages AS (
  SELECT seq, any_value(key) AS key, any_value(value) AS value FROM listing_updates GROUP BY seq),
valid AS (
  SELECT seq, key, value, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS txt FROM messages),
parsed AS (
  SELECT seq, key, value, CASE WHEN coalesce(json_type(txt) = 'OBJECT', false) THEN txt END AS txt,
         coalesce(json_type(txt) = 'OBJECT', false) AS ok
  FROM valid),
decoded AS (
  SELECT seq, key, value, ok,
    CASE WHEN ok AND json_type(txt, '$.ASIN') = 'VARCHAR' THEN json_extract_string(txt, '$.ASIN') END AS ASIN,
    CASE WHEN ok AND json_type(txt, '$.item_keywords') = 'VARCHAR'
         THEN json_extract_string(txt, '$.item_keywords') END AS item_keywords,
    CASE WHEN ok AND json_type(txt, '$.product_description') = 'VARCHAR'
         THEN json_extract_string(txt, '$.product_description') END AS product_description
  FROM parsed)"""

PATCHES_CTE = """patches AS (
  SELECT ASIN AS item_id,
         arg_max(item_keywords, seq) FILTER (WHERE item_keywords IS NOT NULL) AS item_keywords,
         max(seq) FILTER (WHERE item_keywords IS NOT NULL) AS keywords_seq,
         arg_max(product_description, seq) FILTER (WHERE product_description IS NOT NULL) AS product_description,
         max(seq) FILTER (WHERE product_description IS NOT NULL) AS description_seq,
         count(*)::BIGINT AS messages
  FROM decoded WHERE ASIN IS NOT NULL GROUP BY ASIN)"""

PATCHED_CTE = """patched AS (
  SELECT p.doc_no, p.item_id, p.brand, p.item_name,
         coalesce(x.item_keywords, p.item_keywords) AS item_keywords, p.bullet_point,
         coalesce(x.product_description, p.product_description) AS product_description
  FROM products p LEFT JOIN patches x USING (item_id))"""

OUTCOMES_CTE = """outcomes AS (
  SELECT d.seq, d.key,
    CASE WHEN d.value IS NULL THEN 'null_value'
         WHEN NOT d.ok THEN 'malformed'
         WHEN d.ASIN IS NULL THEN 'missing_asin'
         WHEN p.item_id IS NULL THEN 'unknown_asin'
         ELSE 'applied' END AS outcome
  FROM decoded d LEFT JOIN (SELECT item_id FROM products) p ON d.ASIN = p.item_id)"""

UPDATE_CTES = f"WITH {PRODUCTS_CTE},\n{MESSAGES_CTE},\n{PATCHES_CTE},\n{PATCHED_CTE}"

STOP_CTE = "sw AS (SELECT list(lower(word)) AS words FROM stop_words)"

ENRICHED_CTE = f"""{FLAT_CTE},
{STOP_CTE},
english AS (
  SELECT f.*, {_no_stopwords("f.item_keywords")} AS preprocessed_keywords,
         {_no_stopwords("f.product_description")} AS preprocessed_description
  FROM flat f JOIN listings l USING (shard, line_no), sw
  WHERE len(list_filter(l.item_name, lambda e: e.language_tag = 'en_US')) > 0),
enriched AS (
  SELECT item_id, brand, item_name, item_keywords, bullet_point, product_description,
         preprocessed_keywords, preprocessed_description
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY shard DESC, line_no DESC) AS rn FROM english)
  WHERE rn = 1)"""

CELLS_CTE = """cells AS (SELECT cell_id, centroid::DOUBLE[] AS c FROM vector_cells)"""


BUCKETED_CTE = f"""assigned AS (
  SELECT item_id, cell_id FROM (
    SELECT s.item_id, c.cell_id,
           row_number() OVER (PARTITION BY s.item_id ORDER BY {_cos("s.embedding::DOUBLE[]", "c.c")} DESC,
                              c.cell_id) AS rn
    FROM store s, cells c WHERE s.namespace = 'ns1')
  WHERE rn = 1),
probes AS (
  SELECT query_id, cell_id FROM (
    SELECT qv.query_id, c.cell_id,
           row_number() OVER (PARTITION BY qv.query_id ORDER BY {_cos("qv.q", "c.c")} DESC, c.cell_id) AS rn
    FROM qv, cells c)
  WHERE rn <= 8),
bucketed AS (
  SELECT query_id, item_id, score, rank, item_name FROM (
    SELECT v.*, row_number() OVER (PARTITION BY v.query_id ORDER BY round(v.score, 6) DESC, v.item_id)::INTEGER
           AS rank
    FROM vec_scores v JOIN assigned a USING (item_id) JOIN probes p ON p.query_id = v.query_id
                                                                 AND p.cell_id = a.cell_id
    WHERE v.score IS NOT NULL AND NOT isnan(v.score))
  WHERE rank <= k)"""


def _bucket(token: str) -> str:
    """Bucket of a hashed token: the first 8 hex digits of its MD5 modulo 384."""
    return f"('0x' || substr(md5({token}), 1, 8))::BIGINT % 384"


def _search_from_text(products: str) -> str:
    """Queries answered from their text alone over a product table: hashed token counts and BM25, fused."""
    return f"""{_postings_cte(products)},\n{QUERY_TERMS_CTE},\n{_bm25_cte()},
product_buckets AS (
  SELECT item_id, {_bucket("token")} AS bucket, count(*) AS n FROM (
    SELECT item_id, unnest(regexp_extract_all(lower(concat_ws(chr(32), item_name, bullet_point, product_description)),
                                              '{INDEX_TOKEN}')) AS token FROM {products})
  GROUP BY item_id, bucket),
query_buckets AS (SELECT query_id, {_bucket("term")} AS bucket, count(*) AS n FROM qterms GROUP BY query_id, bucket),
dots AS (SELECT query_id, item_id, sum(q.n * p.n) AS dot
         FROM query_buckets q JOIN product_buckets p USING (bucket) GROUP BY query_id, item_id),
cosines AS (
  SELECT query_id, item_id, coalesce(dot, 0) / (q.norm * p.norm) AS score
  FROM (SELECT query_id, sqrt(sum(n * n)) AS norm FROM query_buckets GROUP BY query_id) q
  CROSS JOIN (SELECT item_id, sqrt(sum(n * n)) AS norm FROM product_buckets GROUP BY item_id) p
  LEFT JOIN dots USING (query_id, item_id)),
vec_hits AS (
  SELECT query_id, item_id, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, item_id) AS rank FROM cosines)
  JOIN search_queries USING (query_id) WHERE rank <= coalesce(topk, 3)),
{RRF_CTE}
SELECT query_id, item_id, score, rank, item_name FROM fused JOIN {products} USING (item_id)"""


QUERIES: dict[str, str] = {
    "scan_listings": f"SELECT {LINES} FROM listings",
    "scan_listings_inferred": f"SELECT {LINES}, color, product_type, country, main_image_id FROM listings",
    "locale_values": "SELECT shard, line_no, item_id, "
                     + ", ".join(f"{_values(a)} AS {a}" for a in ATTRS) + " FROM listings",
    "first_locale_value": f"SELECT shard, line_no, item_id, coalesce({_values('item_name')}[1], '') AS item_name "
                          "FROM listings",
    "filter_by_locale": f"SELECT {LINES} FROM listings "
                        "WHERE len(list_filter(item_name, lambda e: e.language_tag = 'en_US')) > 0",
    "flatten_product": f"WITH {FLAT_CTE} SELECT * FROM flat",
    "require_fields": f"WITH {PRODUCTS_CTE} SELECT * FROM qualified",
    "take_numbered": f"WITH {PRODUCTS_CTE} SELECT doc_no::BIGINT AS doc_no, {LINES} FROM numbered "
                     "WHERE doc_no <= 19900",
    "dedupe_products": f"WITH {PRODUCTS_CTE} SELECT doc_no::BIGINT AS doc_no, item_id, "
                       + ", ".join(ATTRS) + " FROM products",
    "index_documents": f"WITH {PRODUCTS_CTE} SELECT doc_no::BIGINT AS doc_no, item_id, "
                       + ", ".join(f"coalesce({a}, '') AS {a}" for a in ATTRS) + " FROM products",
    "product_card": f"""SELECT shard, line_no, item_id, name AS item_name,
  concat_ws(chr(10), 'Product Name: ' || name,
            CASE WHEN len(b) > 0 THEN '- bullet points: ' || array_to_string(b, ',') END,
            CASE WHEN len(d) > 0 THEN '- description: ' || array_to_string(d, ',') END) AS card
FROM (SELECT *, coalesce({_values('item_name')}[1], '') AS name, {_values('bullet_point')} AS b,
             {_values('product_description')} AS d FROM listings)
WHERE name <> ''""",
    "rerank_passage": f"""WITH {PRODUCTS_CTE}
SELECT item_id, CASE WHEN coalesce(item_name, '') = '' THEN '' ELSE concat_ws(chr(10),
  'Product Name: ' || item_name,
  CASE WHEN coalesce(bullet_point, '') <> '' THEN '- bullet points: ' || bullet_point END,
  CASE WHEN coalesce(product_description, '') <> '' THEN '- description: ' || product_description END) END
  AS passage
FROM products""",
    "embedding_text": f"""WITH {PRODUCTS_CTE}
SELECT item_id, {_strip("concat_ws(chr(32), coalesce(item_name, ''), coalesce(bullet_point, ''), "
                        "coalesce(product_description, ''))")} AS text
FROM products""",
    "remove_stopwords": f"""WITH {ENRICHED_CTE}
SELECT shard, line_no, item_id, item_keywords, product_description, preprocessed_keywords,
       preprocessed_description FROM english""",
    "build_postings": f"WITH {PRODUCTS_CTE},\n{_postings_cte()}\nSELECT * FROM postings",
    "corpus_stats": f"WITH {PRODUCTS_CTE},\n{_postings_cte()}\nSELECT * FROM postings_stats",
    "analyze_queries": f"WITH {QUERY_TERMS_CTE} SELECT * FROM qterms",
    "text_search": f"WITH {PRODUCTS_CTE},\n{_postings_cte()},\n{QUERY_TERMS_CTE},\n{_bm25_cte()}\n"
                   "SELECT * FROM text_hits",
    "rank_top_k": f"WITH {PRODUCTS_CTE},\n{_postings_cte()},\n{QUERY_TERMS_CTE},\n{_bm25_cte(k=None)}\n"
                  "SELECT * FROM text_hits",
    "validate_vectors": """SELECT write_seq, namespace, id, reason IS NULL AS valid, reason FROM (
  SELECT write_seq, any_value(namespace) AS namespace, any_value(id) AS id,
    any_value(CASE WHEN embedding IS NULL THEN 'null_embedding'
                   WHEN len(embedding) <> 384 THEN 'wrong_dimension'
                   WHEN list_max(list_transform(embedding, lambda x: abs(x))) = 0 THEN 'zero_vector' END)
      AS reason
  FROM vector_upserts GROUP BY write_seq)""",
    "upsert_vectors": f"WITH {STORE_CTE} SELECT namespace, item_id, embedding, item_name, write_seq FROM store",
    "vector_search": f"WITH {VECTOR_HITS_CTE} SELECT * FROM vec_hits",
    "assign_vector_cells": f"""WITH {STORE_CTE}, {CELLS_CTE}
SELECT namespace, item_id, cell_id, score FROM (
  SELECT s.namespace, s.item_id, c.cell_id, {_cos("s.embedding::DOUBLE[]", "c.c")} AS score,
         row_number() OVER (PARTITION BY s.namespace, s.item_id
                            ORDER BY {_cos("s.embedding::DOUBLE[]", "c.c")} DESC, c.cell_id) AS rn
  FROM store s, cells c)
WHERE rn = 1""",
    "vector_search_bucketed": f"""WITH {VECTOR_HITS_CTE}, {CELLS_CTE},\n{BUCKETED_CTE}
SELECT * FROM bucketed""",
    "vector_recall_at_k": f"""WITH {VECTOR_HITS_CTE}, {CELLS_CTE},\n{BUCKETED_CTE}
SELECT e.query_id, count(*)::BIGINT AS exact_hits, count(b.item_id)::BIGINT AS found,
       count(b.item_id)::DOUBLE / count(*)::DOUBLE AS recall
FROM vec_hits e LEFT JOIN bucketed b USING (query_id, item_id)
GROUP BY e.query_id""",
    "reciprocal_rank_scores": f"{SEARCH_CTES},\n{LITERAL_RRF_CTE}\nSELECT * FROM entries",
    "rrf_fuse": f"{SEARCH_CTES},\n{RRF_CTE}\nSELECT * FROM fused",
    "candidate_ids": f"{SEARCH_CTES},\n{CANDIDATES_CTE}\nSELECT * FROM candidates",
    "fetch_documents": f"""{SEARCH_CTES},\n{CANDIDATES_CTE}
SELECT c.query_id, p.doc_no::BIGINT AS doc_no, p.item_id, p.brand, p.item_name, p.item_keywords,
       p.bullet_point, p.product_description
FROM candidates c JOIN products p USING (item_id)""",
    "hybrid_search_rrf": f"""{SEARCH_CTES},\n{RRF_CTE}
SELECT f.query_id, f.item_id, f.score, f.rank, coalesce(p.item_name, v.vector_name) AS item_name
FROM fused f {NAMES}""",
    "hybrid_search_rrf_literal": f"""{SEARCH_CTES},\n{LITERAL_RRF_CTE}
SELECT e.query_id, e.position, e.list_no, e.item_id, e.score, coalesce(p.item_name, v.vector_name) AS item_name
FROM entries e {NAMES}""",
    "reconcile_indexes": f"""WITH {PRODUCTS_CTE}, {STORE_CTE},
vectors AS (SELECT item_id, item_name FROM store WHERE namespace = 'ns1')
SELECT item_id, CASE WHEN v.item_id IS NULL THEN 'no_vector' WHEN p.item_id IS NULL THEN 'no_product'
                     ELSE 'other_name' END AS state, p.item_name AS product_name, v.item_name AS vector_name
FROM products p FULL JOIN vectors v USING (item_id)
WHERE p.item_id IS NULL OR v.item_id IS NULL OR v.item_name IS DISTINCT FROM p.item_name""",
    "vector_index_build_report": f"""WITH {VECTOR_HITS_CTE}, {CELLS_CTE},\n{BUCKETED_CTE},
places AS (
  SELECT c.cell_id, row_number() OVER (PARTITION BY qv.query_id ORDER BY {_cos("qv.q", "c.c")} DESC, c.cell_id) AS probe
  FROM qv, cells c WHERE list_dot_product(qv.q, qv.q) > 0),
grid AS (SELECT cell_id, unnest(range(1, (SELECT count(*) + 1 FROM cells))) AS probe FROM cells)
SELECT cell_id, probe::INTEGER AS probe, vectors, queries, vectors * queries AS vectors_scored FROM (
  SELECT g.cell_id, g.probe, (SELECT count(*) FROM assigned a WHERE a.cell_id = g.cell_id) AS vectors,
         (SELECT count(*) FROM places p WHERE p.cell_id = g.cell_id AND p.probe = g.probe) AS queries
  FROM grid g)""",
    "hybrid_search_from_text": f"WITH {PRODUCTS_CTE},\n{_search_from_text('products')}",
    "create_index_tables": f"""WITH {PRODUCTS_CTE}, {STORE_CTE}
SELECT 'products' AS table_name, [{", ".join(f"'{a}'" for a in INDEXED)}] AS text_fields, NULL::INTEGER AS dimension,
       NULL::VARCHAR AS metric, (SELECT count(*) FROM products) AS rows
UNION ALL SELECT 'vectors', NULL, 384, 'cosine', (SELECT count(*) FROM store)""",
    "unsearchable_items": f"""WITH {PRODUCTS_CTE},
last_lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY shard DESC, line_no DESC) AS rn FROM listings)
  WHERE rn = 1 AND item_id NOT IN (SELECT item_id FROM products))
""" + "\nUNION ALL ".join(f"""SELECT item_id, '{a}' AS field, shard, line_no,
  coalesce(list_sort(list_distinct(list_filter(list_transform({a}, lambda e: e.language_tag), lambda t: t <> 'en_US'))), []) AS other_tags
FROM last_lines WHERE len({_values(a)}) = 0""" for a in ATTRS[:-1]),
    "stale_vectors": f"""{UPDATE_CTES}, {STORE_CTE},
sent AS (
  SELECT item_id, any_value(sent_at) AS sent_at FROM store s JOIN vector_upserts u USING (write_seq)
  WHERE s.namespace = 'ns1' GROUP BY item_id),
encoded AS (
  SELECT d.ASIN AS item_id, arg_max(d.product_description, d.seq) AS description
  FROM decoded d JOIN (SELECT seq, any_value(ts) AS ts FROM listing_updates GROUP BY seq) USING (seq)
  JOIN sent ON sent.item_id = d.ASIN AND ts <= sent_at
  WHERE d.product_description IS NOT NULL GROUP BY d.ASIN),
texts AS (
  SELECT p.item_id, sent_at, {_strip("concat_ws(chr(32), coalesce(n.item_name, ''), coalesce(n.bullet_point, ''), "
                                     "coalesce(n.product_description, ''))")} AS text,
         {_strip("concat_ws(chr(32), coalesce(p.item_name, ''), coalesce(p.bullet_point, ''), "
                 "coalesce(e.description, p.product_description, ''))")} AS old_text
  FROM products p JOIN patched n USING (item_id) LEFT JOIN sent USING (item_id) LEFT JOIN encoded e USING (item_id))
SELECT item_id, CASE WHEN sent_at IS NULL THEN 'no_vector' ELSE 'text_changed' END AS reason, text
FROM texts WHERE sent_at IS NULL OR text <> old_text""",
    "ingest_counts": f"""WITH {PRODUCTS_CTE}
SELECT (SELECT count(*) FROM listings WHERE coalesce({_values('item_name')}[1], '') <> '')::BIGINT
         AS documents_created,
       (SELECT count(*) FROM products)::BIGINT AS documents_indexed""",
    "load_products": f"WITH {PRODUCTS_CTE} SELECT count(*)::BIGINT AS rows_written FROM products",
    "build_text_index": f"WITH {PRODUCTS_CTE} SELECT doc_no::BIGINT AS doc_no, item_id, "
                        + ", ".join(f"coalesce({a}, '') AS {a}" for a in ATTRS) + " FROM products",
    "build_indexes": f"""WITH {PRODUCTS_CTE},\n{_postings_cte()}
SELECT 'products' AS table_name, count(*)::BIGINT AS rows FROM products
UNION ALL SELECT 'postings', count(*)::BIGINT FROM postings
UNION ALL SELECT 'corpus_stats', count(*)::BIGINT FROM postings_stats
UNION ALL SELECT 'vectors', count(*)::BIGINT FROM products""",
    "append_keyed": f"WITH {ENRICHED_CTE} SELECT * FROM enriched",
    "load_enriched_listings": f"WITH {ENRICHED_CTE} SELECT * FROM enriched",
    "stream_updates": """SELECT seq, any_value(topic) AS topic, any_value(partition) AS partition,
  any_value(ts) AS ts, any_value(key) AS key, any_value(value) AS value
FROM listing_updates GROUP BY seq""",
    "stream_preprocess": f"""WITH {MESSAGES_CTE}, {STOP_CTE}
SELECT seq, ASIN, item_keywords, product_description, {_no_stopwords("item_keywords")} AS preprocessed_keywords,
       {_no_stopwords("product_description")} AS preprocessed_description
FROM decoded, sw""",
    "stream_update_products": f"""WITH {ENRICHED_CTE},
{MESSAGES_CTE},
known AS (SELECT d.* FROM decoded d JOIN enriched e ON d.ASIN = e.item_id),
epatches AS (
  SELECT ASIN AS item_id,
         arg_max(item_keywords, seq) FILTER (WHERE item_keywords IS NOT NULL) AS kw,
         arg_max(product_description, seq) FILTER (WHERE product_description IS NOT NULL) AS descr
  FROM known GROUP BY ASIN),
after AS (
  SELECT e.item_id, e.brand, e.item_name, coalesce(x.kw, e.item_keywords) AS item_keywords, e.bullet_point,
         coalesce(x.descr, e.product_description) AS product_description
  FROM enriched e LEFT JOIN epatches x USING (item_id))
SELECT after.*, {_no_stopwords("item_keywords")} AS preprocessed_keywords,
       {_no_stopwords("product_description")} AS preprocessed_description
FROM after, sw""",
}
