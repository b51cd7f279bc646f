"""Mined phrases against a plain count of every word sequence."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from aisle.llm.collocations import count_sequences, score_phrases, top_phrases

SCHEMA = "doc_id long, text string, lang string, `count` string, phrase int"


def plain_phrases(rows: list[tuple], top: int, min_count: int) -> set[tuple]:
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) < 2 or a < min_count or any(
                    len(q) > len(p) and 100 * b >= 80 * a and b >= min_count
                    and any(q[k:k + len(p)] == p for k in range(len(q))) for q, b in f.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, rank, p.decode(), -a, l, r, n[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)}
    return out


def test_phrases_equal_plain_counts(spark):
    pick = random.Random(8)
    words = ["Of", "of", "the", "é", "new", "york", "city", "a\x01", "a", "x y", "b'"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "?!"]
    rows = []
    for k in range(60):
        text = "".join(w + pick.choice(marks) for w in pick.choices(words, k=pick.randrange(80)))
        rows.append((k, text + "new york city hall " * pick.randrange(3), pick.choice(["en", "de", None, "und"]), "x", 1))
    rows += [(1, None, "en", "x", 1), (2, "", None, None, None), (3, " .", "fr", "x", 1), rows[0], rows[0],
             (4, "one long text " * 30_000, "en", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for top, least in ((2000, 5), (7, 2)):
        found = top_phrases(docs, top, min_count=least)
        assert {tuple(r) for r in found.collect()} == plain_phrases(rows, top, least)
    assert found.dtypes == [("lang", "string"), ("rank", "bigint"), ("phrase", "string"), *[(c, "bigint") for c in ("a", "l", "r", "n", "score")]]
    assert top_phrases(docs.limit(0)).count() == 0


def test_marks_without_blanks_end_a_piece(spark):
    docs = spark.createDataFrame([(1, "red car,red car\nred car;new", "en", "x", 1)], SCHEMA)
    found = {(r.phrase, r["count"]) for r in count_sequences(docs, min_count=1).collect()}
    assert found == {("", 7), ("red", 3), ("car", 3), ("new", 1), ("red car", 3)}


def test_scores_of_very_large_counts_are_exact(spark):
    many = 3 * 10**15
    counted = spark.createDataFrame([("en", "", 9 * many), ("en", "a", many + 1), ("en", "b", many), ("en", "a b", many - 1)],
                                    "lang string, phrase string, count long")
    row = score_phrases(counted).first()
    assert (row.score, row.l, row.r) == (2_000_000 * (many - 1) // (2 * many + 1), many + 1, many)
