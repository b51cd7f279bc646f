"""Structured clause search (term expansion, phrases, boolean queries) against brute force.

The brute force re-derives everything in plain Python from the product table:
tokens, vocabulary, document frequencies, BM25 and the clause rules.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
import regex

from aisle.operators import text_search as TS
from aisle.plans import listing_jobs, search_jobs
from conftest import data_dir
from helpers import norm

TOKEN = regex.compile(r"[\p{L}\p{N}]+")

SEARCHED_FIELDS = ["item_id", "brand", "item_name", "item_keywords", "bullet_point", "product_description"]


def tokens(text):
    return TOKEN.findall((text or "").lower())


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def wildcard(p: str):
    parts = ["." if ch == "?" else ".*" if ch == "*" else re.escape(ch) for ch in p]
    return re.compile("^" + "".join(parts) + "$", re.S)


class Corpus:
    def __init__(self, products, clauses):
        self.docs = {r["item_id"]: {f: tokens(r[f]) for f in SEARCHED_FIELDS} for r in products}
        self.df = defaultdict(Counter)
        self.n_docs = Counter()
        self.total = Counter()
        for toks in self.docs.values():
            for f, t in toks.items():
                if t:
                    self.n_docs[f] += 1
                    self.total[f] += len(t)
                    for term in set(t):
                        self.df[f][term] += 1
        self.clauses = clauses

    def fields(self, clause):
        return SEARCHED_FIELDS if clause["field"] is None else [clause["field"]]

    def expand(self, clause):
        p = clause["text"].lower()
        out = set()
        for f in self.fields(clause):
            for term in self.df.get(f, {}):
                if clause["kind"] == "prefix":
                    ok = term.startswith(p)
                elif clause["kind"] == "wildcard":
                    ok = bool(wildcard(p).match(term))
                else:
                    ok = levenshtein(term, p) <= 2
                if ok:
                    out.add((f, term))
        return out

    def phrase(self, clause, item):
        want = tokens(clause["text"])
        hits = {}
        if not want:
            return hits
        for f in self.fields(clause):
            have = self.docs[item].get(f, [])
            n = sum(1 for p in range(len(have) - len(want) + 1) if have[p:p + len(want)] == want)
            if n:
                hits[f] = n
        return hits

    def bm25(self, terms, item, fields):
        best = 0.0
        for f in fields:
            have = self.docs[item].get(f, [])
            if not have:
                continue
            tf = Counter(have)
            avgdl = self.total[f] / self.n_docs[f]
            s = 0.0
            for t in terms:
                if tf[t]:
                    df = self.df[f][t]
                    idf = math.log(1 + (self.n_docs[f] - df + 0.5) / (df + 0.5))
                    s += idf * tf[t] / (tf[t] + 1.2 * (0.25 + 0.75 * len(have) / avgdl))
            best = max(best, s)
        return best

    def clause_score(self, clause, item):
        kind = clause["kind"]
        if kind == "term":
            return self.bm25(tokens(clause["text"]), item, self.fields(clause))
        if kind == "phrase":
            return 1.0 if self.phrase(clause, item) else 0.0
        terms = self.expand(clause)
        return 1.0 if any(t in set(self.docs[item].get(f, [])) for f, t in terms) else 0.0

    def boolean(self, k=10):
        by_query = defaultdict(list)
        for c in self.clauses:
            by_query[c["query_id"]].append(c)
        out = []
        for q, cs in by_query.items():
            musts = [c for c in cs if c["occur"] == "must"]
            scored = []
            for item in self.docs:
                total, ok, should_hit = 0.0, True, False
                for c in cs:
                    s = self.clause_score(c, item)
                    boost = 1.0 if c["boost"] is None else c["boost"]
                    if c["occur"] == "must":
                        ok &= s > 0
                        total += s * boost
                    elif c["occur"] == "must_not":
                        ok &= not s > 0
                    elif s > 0:
                        should_hit = True
                        total += s * boost
                if ok and (musts or should_hit):
                    scored.append((item, total))
            scored.sort(key=lambda x: (-round(x[1], 6), x[0]))
            out += [(q, item, s, r) for r, (item, s) in enumerate(scored[:k], 1)]
        return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request, spark):
    root = data_dir(request.param)
    products = [r.asDict() for r in listing_jobs.dedupe_products(spark, root).collect()]
    clauses = [r.asDict() for r in spark.read.parquet(f"{root}/query_clauses.parquet").collect()]
    return root, Corpus(products, clauses)


def test_expand_terms(spark, corpus):
    root, c = corpus
    got = {(r.query_id, r.clause_id, r.field, r.term, r.df)
           for r in search_jobs.expand_terms(spark, root).collect()}
    want = set()
    for cl in c.clauses:
        if cl["kind"] in ("prefix", "wildcard", "fuzzy"):
            want |= {(cl["query_id"], cl["clause_id"], f, t, c.df[f][t]) for f, t in c.expand(cl)}
    assert got == want


def test_phrase_search(spark, corpus):
    root, c = corpus
    got = {(r.query_id, r.clause_id, r.item_id, r.field, r.occurrences)
           for r in search_jobs.phrase_search(spark, root).collect()}
    want = set()
    for cl in c.clauses:
        if cl["kind"] == "phrase":
            for item in c.docs:
                want |= {(cl["query_id"], cl["clause_id"], item, f, n) for f, n in c.phrase(cl, item).items()}
    assert got == want


def test_boolean_search(spark, corpus):
    root, c = corpus
    got = sorted(tuple(norm(x) for x in r) for r in search_jobs.boolean_search(spark, root).collect())
    want = sorted(tuple(norm(x) for x in r) for r in c.boolean())
    assert got == want


def test_levenshtein_counts_code_points():
    assert levenshtein("ünï", "uni") == 2


def test_expanded_terms_equal_a_scan_of_the_vocabulary(spark):
    pick = random.Random(12)
    terms = sorted({"".join(pick.choices("abcé1", k=pick.choice([1, 1, 2, 3, 4, 5, 6, 9]))) for _ in range(300)})
    texts = ["", "*", "?", "??", "a", "*a", "a*", "?b?", "ab*c", "*bca*", "*é", "no?-stick", "a%_", "ab", "abcabcabc"]
    texts += ["".join(pick.choices("abcé1*?", k=pick.randrange(1, 8))) for _ in range(60)]
    clauses = [(n, k, kind, "brand", text) for n, text in enumerate(texts) for k, kind in enumerate(["prefix", "wildcard", "fuzzy"])]
    stats = spark.createDataFrame([("brand", t, 1) for t in terms], "field string, term string, df long")
    table = spark.createDataFrame(clauses, "query_id long, clause_id int, kind string, field string, text string")

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    def fits(kind: str, text: str, term: str) -> bool:
        if kind == "fuzzy":
            return distance(text, term) <= 2
        pattern = re.escape(text) if kind == "prefix" else re.escape(text).replace(r"\*", ".*").replace(r"\?", ".")
        return re.fullmatch(pattern + (".*" if kind == "prefix" else ""), term) is not None

    expected = {(n, k, t) for n, k, kind, _, text in clauses for t in terms if fits(kind, text, t)}
    found = TS.expand_terms(table, stats).collect()
    assert {(r.query_id, r.clause_id, r.term) for r in found} == expected and len(found) == len(expected)
