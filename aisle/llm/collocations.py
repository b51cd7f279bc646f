"""Phrases whose words belong together, mined from counts of all word sequences.

Sequences of one to four words are counted level by level. A sequence can be
frequent only if both its parts one word shorter are, so each level first passes its
sequences through a bitmap of the frequent ones of the level before. The bitmap has
a fixed size: false matches cost some counting and change no count.

The frequent sequences then form two sorted streams. In prefix order every phrase
comes after its own beginnings, in suffix order (words reversed) after its own ends,
so one running pass over each stream hands a phrase the counts of all its left or
right parts. A merge join brings both streams and the counts of the phrases one
word longer together.

A phrase scores by its weakest cut: its count over the counts of the two parts. It is
left out if a phrase that contains it is nearly as frequent.

Rows: a null text is empty, a null language is ``und``. Copies count each time. Texts
are read whole, a long one in one piece. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aisle.llm.rows import text_slices, texts, written
from aisle.llm.words import mix, run_hashes

LONGEST = 4
MIN_COUNT = 30
TOP = 2000

#: Bits of the bitmap of frequent sequences (8 MiB).
SLOTS = 1 << 26

_WORD, _BLANK, _BREAK = range(3)
_KIND = np.full(256, _WORD, dtype=np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_BYTE_CODE = np.random.default_rng(411).integers(1, 1 << 63, 256, dtype=np.uint64)


def _word_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and piece number of each word; no phrase crosses from one piece into the next."""
    kind = np.concatenate([[_BREAK], _KIND[np.frombuffer(data, np.uint8)], [_BREAK]])
    edges = np.diff((kind == _WORD).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    # The break in front lies at 1 more in ``kind``: a word that follows its break at once still starts a new piece.
    return starts, ends, np.searchsorted(np.flatnonzero(kind == _BREAK), starts, side="right")


def _count(size: int, frequent: np.ndarray | None):
    """Counts of the sequences of ``size`` words in each slice of the texts, for each language.

    For single words, an empty phrase carries the number of all words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = texts(part)
            data = b"\n".join(rows).lower()  # bytes: only A-Z
            starts, ends, piece = _word_runs(data)
            if len(starts) < size:
                continue
            column = part.column("lang").dictionary_encode()
            names = column.dictionary.cast(pa.binary()).to_pylist()
            offsets = np.cumsum([0] + [len(x) + 1 for x in rows])
            lang = column.indices.to_numpy()[np.searchsorted(offsets, starts, side="right") - 1].astype(np.int64)
            salts = np.array([hash_bytes(name) for name in names], dtype=np.uint64)
            words = run_hashes(_BYTE_CODE[np.frombuffer(data, np.uint8)], starts, ends)

            def slots(first: np.ndarray, n: int) -> np.ndarray:
                return mix(run_hashes(words, first, first + n) ^ salts[lang[first]])

            first = np.arange(len(starts) - size + 1)
            first = first[piece[first] == piece[first + size - 1]]
            if frequent is not None:
                for shift in (0, 1):
                    slot = slots(first + shift, size - 1) % np.uint64(SLOTS)
                    first = first[frequent[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1]
            keys, at, counts = np.unique(slots(first, size), return_index=True, return_counts=True)
            shown = first[at]
            phrases = [b" ".join(data[a:b].split()) if size > 1 else data[a:b]
                       for a, b in zip(starts[shown].tolist(), ends[shown + size - 1].tolist())]
            of, slot = lang[shown], (keys % np.uint64(SLOTS)).astype(np.int64)
            if size == 1:
                total = np.bincount(lang, minlength=len(names))
                phrases += [b""] * len(names)
                counts, of = np.append(counts, total), np.append(of, np.arange(len(names)))
                slot = np.append(slot, np.zeros(len(names), np.int64))
            yield pa.RecordBatch.from_arrays(
                [column.dictionary.take(pa.array(of)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(slot),
                 pa.array(counts.astype(np.int64))], ["lang", "phrase", "slot", "count"])
    return run


def hash_bytes(text: bytes) -> int:
    """A 64-bit hash that is the same in every process."""
    data = np.frombuffer(text, np.uint8)
    return int(run_hashes(_BYTE_CODE[data], np.array([0]), np.array([len(data)]))[0])


def _slot_bitmap(counts: DataFrame) -> np.ndarray:
    """The slots of all counted sequences as one bitmap of ``SLOTS`` bits."""
    slot = F.col("slot") + 1  # Spark numbers the bits of a bitmap from 1
    blocks = (counts.groupBy(F.bitmap_bucket_number(slot).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    bitmap = np.zeros(SLOTS // 8, dtype=np.uint8)
    for row in blocks:  # at most SLOTS / 32,768 rows of 4 KiB
        bitmap[(row.block - 1) * 4096:row.block * 4096] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def count_sequences(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, count) of all sequences of up to ``longest`` words found ``min_count`` times or more.

    The empty phrase counts all words of its language.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    levels, frequent = [], None
    for size in range(1, longest + 1):
        known = None if frequent is None else docs.sparkSession.sparkContext.broadcast(frequent)
        counts = rows.mapInArrow(_counter(size, known), "lang string, phrase string, slot long, count long")
        levels.append(written(counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"), F.first("slot").alias("slot"))
                              .filter(F.col("count") >= min_count), f"sequences_of_{size}"))
        if size < longest:
            frequent = _slot_bitmap(levels[-1])
    counted = levels[0]
    for level in levels[1:]:
        counted = counted.unionByName(level)
    return counted.select("lang", "phrase", "count")


def _counter(size: int, known):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count(size, None if known is None else known.value)(batches)
    return run


def _part_counts(counted: DataFrame, words: Column, name: str, longest: int) -> DataFrame:
    """Each phrase with the counts of its first 1, 2, ... of ``words``, from one running pass in sorted order."""
    stream = counted.withColumn("_words", words)
    so_far = (Window.partitionBy("lang", F.get("_words", F.lit(0))).orderBy("_words")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    passed = [F.last(F.when(F.size("_words") == n, F.col("count")), ignorenulls=True).over(so_far)
              for n in range(1, longest)]
    return stream.select("lang", "phrase", F.size("_words").alias("size"), "count", F.array(*passed).alias(name))


def score_phrases(counted: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Phrases of two words or more with the parts of their weakest cut, without those a longer one covers.

    Takes the result of ``count_sequences``.
    """
    words = F.split("phrase", " ", -1)
    phrases = counted.filter("phrase <> ''")
    left = _part_counts(phrases, words, "lefts", longest).filter("size > 1")
    right = _part_counts(phrases, F.reverse(words), "rights", longest).filter("size > 1").drop("size", "count")
    parts = F.array(F.array_join(F.slice(words, 1, F.size(words) - 1), " "), F.array_join(F.slice(words, 2, F.size(words) - 1), " "))
    longer = (phrases.filter(F.size(words) > 2).select("lang", F.explode(parts).alias("phrase"), "count")
              .groupBy("lang", "phrase").agg(F.max("count").alias("longer")))
    joined = left.join(right.hint("merge"), ["lang", "phrase"]).join(longer.hint("merge"), ["lang", "phrase"], "left")
    cut = F.expr("""transform(sequence(1, size - 1), k -> named_struct(
        'score', (2000000BD * count) div (lefts[k - 1] + rights[size - k - 1]),
        'k', k, 'l', lefts[k - 1], 'r', rights[size - k - 1]))""")
    return (joined.filter("longer is null or 5BD * longer < 4BD * count")
            .withColumn("cut", F.array_min(cut))
            .select("lang", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "cut.score"))


def top_phrases(docs: DataFrame, top: int = TOP, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` best phrases of each language: lang, rank, phrase, counts a, l, r and n, score."""
    counted = count_sequences(docs, longest, min_count)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(counted, longest).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    sizes = counted.filter("phrase = ''").select("lang", F.col("count").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
