"""The text operators against brute force and exact round trips, on small and odd rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from pyspark.sql import functions as F

from aisle.llm import (html_text, language_id, line_dedup, line_quality, packing, paragraph_sketch, quality_rules, queries,
                       sampled_segmentation, simhash, substring_dedup)
from aisle.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_lines string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int, vocabulary: int = 5000) -> list[str]:
    chosen = random.Random(seed)
    return [f"w{chosen.randrange(vocabulary)}é" for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    passage = " ".join(prose(1, 60))
    out = [(n, " ".join(prose(n, 40)) + "\n" + (passage if n % 3 == 0 else " ".join(prose(500 + n, 50))) + "\nA shared line here.",
            "en", "a", "x") for n in range(10, 40)]
    long_text = "\n".join(" ".join(prose(900 + n, 30)) for n in range(100))
    return [*out, (1, None, None, None, None), (2, "", "en", None, "x"), (3, " \n\t", "en", "a", "x"),
            (4, long_text, "en", "a", "x"), (5, long_text, "de", "b", None), (6, "Word", "en", "a", "x"),
            (10, out[0][1], "en", "a", "x"), (None, "no id, and a text of its own", "en", "a", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_dedup_keeps_first_holder(docs, rows, empty):
    owners: dict[str, int] = {}
    expected = Counter()
    for doc_id, text, *_ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := x.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})) < 10
                or owners.setdefault(k, doc_id) == doc_id]
        expected[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    found = line_dedup.drop_repeated_lines(docs).collect()
    assert Counter((r.doc_id, r.kept_text, r.n_lines, r.n_dropped) for r in found) == expected
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_line_index_is_reopened_and_compacted(spark):
    path = new_run_dir(spark, "test_index")
    for n in range(4):
        batch = spark.createDataFrame([(n, f"the same old line\nline number {n} is new")], "doc_id long, text string")
        row = line_dedup.drop_repeated_lines(batch, line_dedup.LineIndex(spark, path, fan_out=2), batches=1).first()
        assert row.n_dropped == (n > 0)
    index = line_dedup.LineIndex(spark, path, fan_out=2)
    assert [level for level, _ in index.runs] == [2] and index.entries().count() == 5


@pytest.mark.parametrize("common", [1, substring_dedup.COMMON_ANCHOR])
def test_repeated_passages_match_brute_force(docs, rows, empty, common):
    size, windows = 35, Counter()
    for _, text, *_ in rows:
        words = WORD.findall(text or "")
        windows.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = {j for i in range(len(words) - size + 1) if windows[tuple(words[i:i + size])] > 1 for j in range(i, i + size)}
        expected[doc_id, " ".join(w for j, w in enumerate(words) if j not in gone), len(gone)] += 1
    found = substring_dedup.remove_repeated_passages(docs, common_anchor=common).collect()
    assert Counter((r.doc_id, r.kept_text, r.n_removed) for r in found) == expected
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_simhash_groups_match_brute_force(spark, docs, rows, empty):
    def mark(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42)
                  for i in range(max(len(words) - 2, min(len(words), 1)))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = {(r.doc_id, r.simhash % (1 << 64)) for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {(r[0], mark(r[1])) for r in rows}
    base = [random.Random(7).getrandbits(63) for _ in range(40)]
    marks = sorted({b ^ sum(1 << k for k in random.Random(n).sample(range(63), n % 6)) for b in base for n in range(6)})
    links = simhash.near_links(spark.createDataFrame([(m,) for m in marks], "simhash long"))
    assert {tuple(r) for r in links.collect()} == {(a, b) for a in marks for b in marks
                                                    if a < b and (a ^ b).bit_count() <= 3}
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_packing_keeps_every_id_once(docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, length=256, with_ids=True, group_pieces=20).toPandas()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter((r[0], *tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1) for r in rows if r[0] != 10)
    own = pieces[pieces["doc_id"] != 10].sort_values(["doc_id", "start"])
    assert Counter((None if np.isnan(i) else int(i), *np.concatenate(p["ids"].tolist()).tolist())
                   for i, p in own.groupby("doc_id", dropna=False)) == expected
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert ends.max() <= 256 and sequence["offset"].tolist() == [0, *ends[:-1]]
    assert packing.pack_documents(empty, path).count() == 0


def test_word_ids_equal_the_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, known, pick = Tokenizer.from_file(path), packing.WordIds(path), random.Random(9)
    letters = [c for c in map(chr, range(0x21, 0x3000)) if c.isprintable()]
    words = ["İstanbul", "क़लम", "য়", "don't", "ΟΔΟΣ", "e\u0301t\u00e9", *letters]
    words += ["".join(pick.choices(letters[:600], k=pick.randrange(1, 7))) for _ in range(5000)]
    wrong = [w for w in words if np.frombuffer(known.encode(w.encode()), "<u4").tolist()
             != tokenizer.encode(w, add_special_tokens=False).ids]
    assert not wrong, wrong[:20]


def test_first_fit_decreasing_is_first_fit():
    sizes = np.array(random.Random(3).choices(range(1, 100), k=300))
    free, expected = [], {}
    for item in np.argsort(-sizes, kind="stable").tolist():
        k = next((k for k, room in enumerate(free) if room >= sizes[item]), len(free))
        free[k:k + 1] = [(free[k] if k < len(free) else 100) - sizes[item]]
        expected[item] = k
    assert packing.first_fit_decreasing(sizes, 100)[0].tolist() == [expected[i] for i in range(300)]


def test_page_text_leaves_out_everything_but_the_article():
    story = "It was the best of the times and it was the worst of all the times &amp; more, as we know it is."
    page = (f"<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=x>Home</a></nav>"
            f"<div class='cookie-notice'>{story}</div><article><h1>Short  title</h1><p>{story}<p>Fin.<br>End"
            f"<form>Join us</form><section id=comments><p>{story}</p></section></article><footer>&copy; 1</footer>")
    text = story.replace("&amp;", "&")
    assert html_text.main_text(page) == f"Short title\n{text}\nFin. End"
    assert html_text.main_text(f"<div><p>Title</p><p>{story}</p></div><div><a>One</a> <a>Two</a></div>") == f"Title\n{text}"
    assert [html_text.main_text(x) for x in ("", "<", "<p", "<!--", "<script>x", "</p></p>")] == [""] * 6


def test_page_text_goes_on_after_inline_boilerplate():
    story = "It was the best of the times and it was the worst of all the times, as we know it is now."
    assert html_text.main_text(f"<article><p>{story} <a class=share><b>Share</b> this</a> And more.</p></article>") == (
        f"{story} And more.")
    for start in ('<a class="share">Share</a>', '<span class="ad"><span>Buy</span> now</span>',
                  '<a class="share"><div>Share</div></a>', '<p><a class="share">Share<p>'):
        assert html_text.main_text(f"<article>{start}<p>{story}</p><p>{story}</p></article>") == f"{story}\n{story}"


def test_page_text_survives_names_that_only_mention_boilerplate():
    story = "It was the best of the times and it was the worst of all the times, as we know it is now."
    for start, end in (('<div class="content has-sidebar">', "</div>"), ('<article class="post no-comments">', "</article>"),
                       ('<main id="header">', "</main>"), ('<div class="sidebar"><div class="widget">', "</div></div>")):
        page = (f'{start}<h2 class="section-header">Title</h2><p>{story}</p><p>{story}</p>{end}'
                '<div class="ad-slot-3">Buy</div>')
        assert html_text.main_text(page) == f"Title\n{story}\n{story}", start
    comments = f'<div class="comment-list"><p>{story}</p><p>{story}</p></div>'
    assert html_text.main_text(f"<div><p>{story}</p></div>{comments}") == story


def test_page_text_reads_quotes_only_as_values():
    story = "It was the best of the times and it was the worst of all the times, as we know it is now."
    page = f"<p data-x=it's>{story}</p><p title='a > b' id = \"x>\">{story}</p><p don't>It's {story}</p>"
    assert html_text.main_text(page) == f"{story}\n{story}\nIt's {story}"


def test_page_text_leaves_out_comments_by_the_last_word_of_a_name():
    story = "It was the best of the times and it was the worst of all the times, as we know it is now."
    for name in ("post-comments", "user_comments", "reader-comments", "left-sidebar"):
        assert html_text.main_text(f"<div><p>{story}</p></div><div class='{name}'><p>{story}</p></div>") == story


def test_page_text_in_a_language_without_known_stop_words():
    russian = "Все счастливые семьи похожи друг на друга, каждая несчастливая семья несчастлива по-своему."
    polish = "Wszystkie szczęśliwe rodziny są podobne, każda nieszczęśliwa rodzina jest nieszczęśliwa inaczej."
    for story in (russian, polish):
        menu = "<div>" + "<a href=x>Strona główna i inne strony</a> " * 5 + "</div>"
        assert html_text.main_text(f"{menu}<div><h1>T</h1><p>{story}</p><p>{story}</p></div><footer>{story}</footer>") == (
            f"T\n{story}\n{story}")


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 5000])
def test_long_texts_are_parsed_as_one(size):
    pick = random.Random(size)
    references = {"aa": "".join(pick.choices("abc ", k=900)), "bb": "abcabc" * 50 + "ab d", "cc": "a" * 700}
    model = language_id.build_model(references)
    batch = ["".join(pick.choices("abcdx ", [9, 9, 9, 1, 0.2, 2], k=size)), "a" * size, "abc" * (size // 3), "x"]
    encoded = [model.encode(text) for text in batch]
    for text, bits in zip(encoded, model.costs(encoded) / model.phrase_bits):
        for name, found in zip(model.languages, bits):
            known, phrases, at = model.encode(references[name]).tobytes(), 0, 0
            while at < len(text):
                end = at + 1
                while end < len(text) and any(not k % 2 for k in [known.find(text[at:end + 1].tobytes())] if k >= 0):
                    end += 1
                phrases, at = phrases + 1, end
            assert round(found) == phrases


def test_held_out_documents_are_judged_right(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    crc = {i: zlib.crc32(str(i).encode()) for i in docs}
    found = queries.languages(spark, root).collect()
    assert {r.doc_id: r.held_out for r in found} == {i: c % 4 == 2 for i, c in crc.items()}
    right = [r.lang_pred == docs[r.doc_id].lang for r in found if r.held_out and r.lang_pred != "und"]
    assert np.mean(right) > 0.98 and len(right) > 100
    found = queries.quality_scores(spark, root).collect()
    assert {r.doc_id: r.held_out for r in found} == {i: c % 5 == 0 for i, c in crc.items()}
    assert all(r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in found)
    right = [r.predicted == labels[r.doc_id] for r in found if r.held_out and r.doc_id in labels]
    assert np.mean(right) > 0.95 and len(right) > 40


def test_cross_parsing_counts_longest_phrases():
    model = language_id.build_model({"aa": "abcabcabd", "bb": "xyzzyxyzx"})
    text = "abcabdxyzabc"
    phrases, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in "abcabcabd":
            end += 1
        phrases, at = phrases + 1, end
    assert model.costs([model.encode(text)])[0, 0] == pytest.approx(phrases * np.log2(9))
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0)
    assert model.predict("xyz" * 500)[0] == "bb"


def test_line_quality_tells_noise_from_prose():
    good = ["\n".join(" ".join(prose(n * 9 + k, 12)) + "." for k in range(3)).encode() for n in range(60)]
    noise = [b"\n".join(b"spam$$$ spam*** " * 6 for _ in range(3)) for _ in range(20)]
    model = line_quality.fit_model(good[:40] + noise[:10], np.array([1] * 40 + [0] * 10))
    assert model.score(good[40:]).min() > 0.3 > model.score(noise[10:]).max()
    odd = model.score([b"", b"\n\n", b"x" * 100_000])
    assert ((odd >= 0) & (odd <= 1)).all()


def test_chain_marginals_match_enumeration():
    evidence, ties = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.4, -0.2], [0.1, 0.9]])
    chains = np.array([0, 3, 4])
    weights = {}
    for labels in np.ndindex(2, 2, 2):
        weights[labels] = np.exp(sum(e * y for e, y in zip(evidence, labels))
                                 + sum(ties[a, b] for a, b in zip(labels, labels[1:])))
    expected = [sum(w for y, w in weights.items() if y[k]) / sum(weights.values()) for k in range(3)]
    good, _, _ = line_quality.marginals(evidence, chains, ties)
    assert good == pytest.approx([*expected, 1 / (1 + np.exp(-0.5))])


def test_sampled_segmentations_are_distinct_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["the kitchen table", "", None, "日本 𐍈!", "a"]
    table = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    drawn = sampled_segmentation.sample_segmentations(table, ["n"], path, samples=3)
    found = sampled_segmentation.decode_segmentations(drawn, path).collect()
    assert all(r.decoded == (r.text or "") and 0 < r.inclusion <= 1 for r in found)
    assert len({(r.n, tuple(r.ids)) for r in found}) == len(found)
    assert Counter(r.n for r in found)[0] == 3


def all_segmentations(lattice, text: str) -> dict[tuple, float]:
    """Every way to spell ``text`` in pieces, with its chance."""
    marked, weights = lattice.marked(text), {(): 0.0}
    ways = {0: weights}
    for at in range(len(marked)):
        for ids, weight in ways.get(at, {}).items():
            for end in range(at + 1, len(marked) + 1):
                if piece := lattice.weights.get(marked[at:end]):
                    ways.setdefault(end, {})[*ids, piece[0]] = weight + piece[1]
    chances = {ids: np.exp(weight) for ids, weight in ways[len(marked)].items()}
    return {ids: chance / sum(chances.values()) for ids, chance in chances.items()}


def test_segmentations_are_drawn_by_their_chances():
    lattice = sampled_segmentation.Lattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), sharpness=0.3)
    chances, n = all_segmentations(lattice, "a cat"), 60_000
    drawn = [Counter(), Counter(), Counter()]
    weighted = Counter()
    for draw, (_, ids, log_chance, score) in enumerate(lattice.sample(["a cat"] * n, 3, list(range(n)))):
        for way, chance, weight in zip(map(tuple, ids.to_pylist()), np.exp(log_chance), np.exp(-score)):
            assert chance == pytest.approx(chances[way])
            drawn[draw][way] += 1 / n
            weighted[way] += weight / n
    for way, chance in chances.items():
        second = sum(c * chance / (1 - c) for other, c in chances.items() if other != way)
        third = sum(a * b / (1 - a) * chance / (1 - a - b) for x, a in chances.items() for y, b in chances.items()
                    if len({x, y, way}) == 3)
        assert [d[way] for d in drawn] == pytest.approx([chance, second, third], abs=0.01)
    # Weighted by their inclusion scores, samples count every segmentation once. Rare ones are drawn too seldom to tell.
    assert all(weighted[way] == pytest.approx(1, abs=0.1) for way, chance in chances.items() if chance > 0.01)
    assert sum(chance * weighted[way] for way, chance in chances.items()) == pytest.approx(1, abs=0.01)


def test_short_and_repeated_texts_give_all_their_segmentations():
    lattice = sampled_segmentation.Lattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["cat", "", "\n", "cat"]
    draws = list(lattice.sample(texts, 50, [5, 6, 7, 5]))
    found = [[tuple(ids) for going, rows, *_ in draws for t, ids in zip(going, rows.to_pylist()) if t == n] for n in range(4)]
    assert found[0] == found[3] and len(found[0]) == len(set(found[0]))
    assert set(found[0]) == set(all_segmentations(lattice, "cat"))
    assert found[1] == [()] and all(lattice.processor.decode(list(ids)) == "\n" for ids in found[2])
    assert all((score == 0).all() for *_, score in draws)


def test_sampled_segmentations_of_documents_decode_to_their_texts(spark, tmp_path):
    texts = {1: "the kitchen table", 2: " ".join(prose(2, 3000)), 3: "One line\nand another.", 4: ""}
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.sampled_segmentations(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in found) == {1: 4, 2: 4, 3: 4, 4: 1}
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in found)


def test_paragraph_likeness_is_exact(spark):
    sets = [(n, 0, list(range(n)), list(range(n // 2, n + n // 3))) for n in (0, 1, 2, 7, 50, 700)]
    table = spark.createDataFrame(sets, "row long, pair int, left array<long>, right array<long>")
    found = {r.row: r.likeness for r in paragraph_sketch.likeness(table).collect()}
    assert found == pytest.approx({n: 1 - len(set(a) ^ set(b)) / max(len(a) + len(b), 1) for n, _, a, b in sets})


def test_fingerprints_give_back_the_digests_that_differ(spark):
    pick = random.Random(2)
    pool = [pick.randrange(-(1 << 63), 1 << 63) for _ in range(900)]
    pairs = [(pool[:n], pool[k:n + more]) for n in (0, 3, 40, 600) for k, more in ((0, 0), (1, 0), (0, 2), (2, 1), (n, 250))]
    table = spark.createDataFrame([(i, 0, a, b) for i, (a, b) in enumerate(pairs)],
                                  "row long, pair int, left array<long>, right array<long>")
    for row in paragraph_sketch.likeness(table).collect():
        a, b = map(set, pairs[row.row])
        assert (set(row.only_left), set(row.only_right)) == (a - b, b - a)
        assert len(row.only_left) + len(row.only_right) == len(a ^ b)
    # The stored fingerprints alone are enough for a few differences.
    small = paragraph_sketch.peel(paragraph_sketch.fingerprint_cells(table), 0).filter("solved").collect()
    assert {r.row for r in small} >= {2, 6, 7, 11, 12, 16, 17}
    assert all(set(r.only_left) == set(pairs[r.row][0]) - set(pairs[r.row][1]) for r in small)


def test_versions_are_compared_by_paragraph(spark):
    texts = ["One. Two. Three.", "One. Two. Four.\nFive", "", None, "One. One. Two. Three."]
    table = spark.createDataFrame([(i, a, b, "x") for i, a in enumerate(texts) for b in texts], "n int, text string, other string, near string")
    prints, digest = {}, {p: xxhash.xxh64_intdigest(p.encode(), 42) for p in ("One.", "Two.", "Three.", "Four.", "Five")}
    rows = paragraph_sketch.compare_versions(table.withColumn("b", F.col("other")), {"other": "near"}, with_digests=True).collect()
    assert len(rows) == len(texts) ** 2
    for r in rows:
        a, b = ({x for x in re.split(r"\n|(?<=[.!?]) ", t or "") if x} for t in (texts[r.n], r.b))
        assert r.near == pytest.approx(1 - len(a ^ b) / max(len(a) + len(b), 1))
        assert {x % 2**64 for x in r.near_only_left} == {digest[x] for x in a - b}
        prints.setdefault(frozenset(a), set()).add(r.fingerprint)
        prints.setdefault(frozenset(b), set()).add(r.other_fingerprint)
    assert all(len(x) == 1 for x in prints.values()) and len(set().union(*prints.values())) == len(prints)


@pytest.mark.parametrize("ids", [[1, 5, 2047, 2048, 9000, 9001, 70_000], [-(1 << 40), 3, 1 << 50, 1 << 60],
                                 [k * 1_000_003 for k in range(3000)], [*range(2500), 1 << 62]])
def test_next_text_follows_ids(spark, empty, ids):
    table = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.next_text for r in paragraph_sketch.with_next_text(table).collect()}
    assert found == {a: f"t{b}" for a, b in zip(ids, ids[1:] + ids[:1])}
    assert paragraph_sketch.with_next_text(empty).count() == 0


def test_quality_rules_count_and_handle_odd_rows(docs, rows, empty):
    found = quality_rules.apply_quality_rules(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars) for r in found) == Counter(
        (r[0], len(w := WORD.findall(r[1] or "")), sum(map(len, w))) for r in rows)
    assert all(r.base_failed == (r.n_words < 20) and r.kept == (not r.base_failed) for r in found)
    assert quality_rules.apply_quality_rules(empty).count() == 0


def test_source_full_of_junk_does_not_set_its_own_limits(spark):
    # Junk made up for the test: two of three documents of one source, one of three in the language.
    rows = []
    for n in range(900):
        junk = n < 300
        words = [w + "$#*" * junk for w in prose(n, 40)]
        rows.append((n, " ".join(words), "en", "bad" if n < 450 else "good", None))
    found = quality_rules.apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(300, 900))
