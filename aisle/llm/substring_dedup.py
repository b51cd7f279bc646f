"""Removal of word passages that occur more than once anywhere in a corpus.

A window is ``window`` consecutive words of one text. Every word covered by a
window that also starts somewhere else (same text included) is removed.

How the corpus is cut into index shards: every window has an *anchor*, the
``ANCHOR_WORDS``-word run in it with the smallest hash. Equal windows have equal
anchors, so windows can only repeat among the stretches of text around one
anchor, and an anchor seen once needs no search at all. The stretches of the
other anchors are dealt to shards by anchor; each shard builds a compressed
FM-index of its distinct stretches and streams them through it.

Rows: null text counts as a text without words. Copies of a row (same id and
text) are separate places, so their windows repeat. All columns are kept;
result columns replace those of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.llm.fm_index import FMIndex, repeated_windows
from aisle.llm.rows import ROW_KEY, put_back, schema_with, set_aside, text_slices, texts, with_row_key, written
from aisle.llm.words import Words, run_hashes, split_words

WINDOW_WORDS = 35
ANCHOR_WORDS = 12

#: Words that one shard indexes, about.
SHARD_WORDS = 200_000

#: Distinct stretches around one anchor beyond which it is too common for one shard.
#: Its windows are then counted by hash instead, which spreads them over all tasks.
COMMON_ANCHOR = 2_000


def stretches(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of windows with one anchor: text number, first word, windows, anchor hash."""
    hashes = words.hashes()
    n = len(hashes) - ANCHOR_WORDS + 1
    none = np.zeros(0, dtype=np.int64)
    if n <= 0 or len(hashes) < window:
        return none, none, none, none
    begin = np.arange(n)
    anchors = run_hashes(hashes, begin, begin + ANCHOR_WORDS)
    # Smallest anchor of each window, the leftmost on a tie: the position fills the low bits.
    bits = np.uint64(max(n.bit_length(), 1))
    smallest = (anchors >> bits << bits) | begin.astype(np.uint64)
    span, width = window - ANCHOR_WORDS + 1, 1
    while width < span:
        step = min(width, span - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    chosen = (smallest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    counts = np.diff(words.first)
    row = np.repeat(np.arange(len(counts)), counts)
    inside = row[:len(chosen)] == row[window - 1:]
    starts = np.flatnonzero(inside)
    if not len(starts):
        return none, none, none, none
    chosen, row = chosen[starts], row[starts]
    new = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])]))
    sizes = np.diff(np.append(new, len(starts)))
    return row[new], starts[new], sizes, anchors[chosen[new]].view(np.int64)


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(texts(part))
            row, start, _, anchor = stretches(words, window)
            picked = part.select(ROW_KEY).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*picked.columns, pa.array((start - words.first[row]).astype(np.int32)), pa.array(anchor)],
                [*ROW_KEY, "start", "anchor"])
    return run


def _candidate_stretches(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(texts(part))
            row, start, sizes, anchor = stretches(words, window)
            wanted = part.column("starts").to_pylist()
            local = start - words.first[row]
            seen = {i: set(x) for i, x in enumerate(wanted)}
            keep = [k for k, (r, s) in enumerate(zip(row.tolist(), local.tolist())) if s in seen[r]]
            row, start, sizes, anchor, local = (x[keep] for x in (row, start, sizes, anchor, local))
            data, last = words.data, start + sizes + window - 2
            passage = [b" ".join(data[a:b].split()) for a, b in
                       zip(words.starts[start].tolist(), words.ends[last].tolist())] if len(row) else []
            picked = part.select(ROW_KEY).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*picked.columns, pa.array(local.astype(np.int32)),
                 pa.array((local + sizes + window - 1).astype(np.int32)), pa.array(anchor, pa.int64()),
                 pa.array(passage, pa.binary()).cast(pa.string())],
                [*ROW_KEY, "start", "end", "anchor", "passage"])
    return run


def _merge_spans(starts: np.ndarray, length: int) -> list[list[int]]:
    """Sorted window starts as disjoint ``[first word, end]`` spans."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > length)
    firsts = starts[np.concatenate([[0], gaps + 1])]
    ends = starts[np.append(gaps, len(starts) - 1)] + length
    return np.stack([firsts, ends], axis=1).tolist()


_PLACE = [*ROW_KEY, "start"]


def _search_shard(window: int):
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        lists = [p.split(" ") for p in shard["passage"]]
        numbers: dict[str, int] = {}
        symbols = np.array([numbers.setdefault(w, len(numbers) + 1) if w else 0
                            for words in lists for w in (*words, "")], dtype=np.int64)
        sizes = np.array([len(x) for x in lists])
        begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        single = np.flatnonzero(shard["copies"] == 1)  # copied stretches are removed whole
        windows = sizes[single] - window + 1
        owner = np.repeat(single, windows)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        found = repeated_windows(FMIndex(symbols), symbols, begins[owner] + offset, window)
        owner, offset = owner[found], offset[found]
        spans = [_merge_spans(offset[a:b], window) for a, b in
                 zip(np.searchsorted(owner, single), np.searchsorted(owner, single, side="right"))]
        return shard.iloc[single][_PLACE].assign(spans=spans)
    return run


def _passage_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "passage"):
            words = split_words(texts(part, "passage"))
            hashes, counts = words.hashes(), np.diff(words.first) - window + 1
            row = np.repeat(np.arange(len(counts)), counts)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = words.first[row] + offset
            picked = part.select([*_PLACE, "copies", "anchor"]).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*picked.columns, pa.array(offset.astype(np.int32)),
                 pa.array(run_hashes(hashes, begin, begin + window).view(np.int64))],
                [*_PLACE, "copies", "anchor", "offset", "window_hash"])
    return run


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS,
                   common_anchor: int = COMMON_ANCHOR) -> DataFrame:
    """Word spans to remove: (``ROW_KEY``, spans of ``[first word, end]``), for rows that have any."""
    keyed = with_row_key(docs).select(*ROW_KEY, "text")
    anchors = keyed.mapInArrow(_anchors(window), "_id long, _text_hash long, start int, anchor long")
    # Written, so that both join sides are plain shuffles and a common anchor can be split.
    repeated = written(anchors.groupBy("anchor").count().filter("count > 1").select("anchor"), "repeated_anchors")
    wanted = anchors.join(repeated, "anchor").groupBy(*ROW_KEY).agg(F.collect_set("start").alias("starts"))
    places = written(
        keyed.join(wanted, ROW_KEY)
        .mapInArrow(_candidate_stretches(window),
                    "_id long, _text_hash long, start int, end int, anchor long, passage string")
        .withColumn("passage_hash", F.md5("passage")), "stretches")

    # A stretch found once keeps its place, so spans inside it need no way back to the text.
    distinct = places.groupBy("anchor", "passage_hash").agg(
        F.count(F.lit(1)).alias("copies"), F.first("passage").alias("passage"),
        F.min(F.struct(*_PLACE)).alias("place"))
    per_anchor = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants"))
    distinct = written(distinct.join(per_anchor, "anchor").select("*", "place.*").drop("place"), "distinct_stretches")
    copied = places.join(distinct.filter("copies > 1"), ["anchor", "passage_hash"], "left_semi").select(
        *ROW_KEY, F.array(F.array("start", "end")).alias("spans"))
    rare = distinct.filter((F.col("variants") > 1) & (F.col("variants") <= common_anchor))
    shards = 1 + rare.count() * 2 * window // shard_words
    searched = (rare.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
                .groupBy("shard").applyInPandas(_search_shard(window),
                                                "_id long, _text_hash long, start int, spans array<array<int>>"))
    windows = (distinct.filter(F.col("variants") > common_anchor)
               .mapInArrow(_passage_windows(window), "_id long, _text_hash long, start int, copies long, anchor long, "
                                                     "offset int, window_hash long"))
    shared = windows.groupBy("anchor", "window_hash").count().filter("count > 1")
    counted = (windows.filter("copies = 1").join(shared, ["anchor", "window_hash"], "left_semi").groupBy(*_PLACE)
               .agg(F.transform(F.collect_set("offset"),
                                lambda x: F.array(x, x + F.lit(window))).alias("spans")))
    inside = searched.unionByName(counted).filter(F.size("spans") > 0).select(
        *ROW_KEY, F.transform("spans", lambda s: F.array(s[0] + F.col("start"), s[1] + F.col("start"))).alias("spans"))
    return copied.unionByName(inside).groupBy(*ROW_KEY).agg(F.flatten(F.collect_set("spans")).alias("spans"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        kept, total, removed = [], [], []
        for text, spans in zip(texts(part), part.column("_spans").to_pylist()):
            words = text.split()
            total.append(len(words))
            end, pieces = 0, []
            for a, b in sorted(spans or []):
                if a > end:
                    pieces += words[end:a]
                end = max(end, b)
            pieces += words[end:]
            removed.append(len(words) - len(pieces))
            kept.append(b" ".join(pieces))
        yield pa.RecordBatch.from_arrays(
            [*part.drop_columns(["_spans"]).columns, pa.array(kept, pa.binary()).cast(pa.string()),
             pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            [*[n for n in part.schema.names if n != "_spans"], "_kept", "_n_words", "_n_removed"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, **options: int) -> DataFrame:
    """``docs`` with ``kept_text`` (kept words joined by one space), ``n_words`` and ``n_removed``."""
    keyed = with_row_key(set_aside(docs, "doc_id", "text"))
    joined = (keyed.join(repeated_spans(docs, window, **options).withColumnRenamed("spans", "_spans"),
                         ROW_KEY, "left").drop(*ROW_KEY))
    schema = schema_with(joined.drop("_spans"), _kept="string", _n_words="long", _n_removed="long")
    return put_back(joined.mapInArrow(_remove, schema).withColumnsRenamed(
        {"_kept": "kept_text", "_n_words": "n_words", "_n_removed": "n_removed"}))
