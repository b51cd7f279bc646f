"""SimHash fingerprints of word shingles, and groups of documents whose fingerprints nearly agree.

Fingerprints within ``max_distance`` bits are found by the generalised
pigeonhole principle: the 64 bits are cut into partitions, and partition i gets
a threshold T_i with sum(T_i + 1) = max_distance + 1. Two fingerprints within
the distance then differ in at most T_i bits of some partition i. So each
fingerprint looks up, per partition, all values within T_i bits of its own, and
every hit is verified on all 64 bits. Correlated bits share a partition, which
leaves each partition as selective as it can be, and dynamic programming deals
the thresholds so that the estimated lookups and candidates are fewest.

Rows: null text has no words and so fingerprint zero, which links like any
other. Equal texts share a fingerprint. Rows with a null id take part but never
name a component. All columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.llm.components import component_roots
from aisle.llm.rows import (ROW_KEY, put_back, quoted, schema_with, set_aside, text_slices, texts, with_row_key,
                            written)

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

#: Partitions of the fingerprint. Two of 32 bits keep candidates near the true links
#: however many documents there are; lookups then grow in proportion to the documents.
PARTITIONS = 2


def fingerprints(batch: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprint of each text: a bit is set if more than half of the shingle hashes set it."""
    out = np.zeros(len(batch), dtype=np.uint64)
    hashes: list[int] = []
    counts = np.zeros(len(batch), dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for i, text in enumerate(batch):
        words = text.lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        last = ends[shingle_words - 1:].tolist() or [len(joined)]
        first = [0, *(ends + 1)[:len(last) - 1].tolist()]
        hashes += [digest(joined[a:b], HASH_SEED) for a, b in zip(first, last)]
        counts[i] = len(last)
    filled = np.flatnonzero(counts)
    if len(filled):
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        begins = (np.cumsum(counts) - counts)[filled]
        ones = np.add.reduceat(bits, begins, axis=0, dtype=np.int64)
        out[filled] = np.packbits(2 * ones > counts[filled, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``simhash``, the 64-bit fingerprint as a signed long."""
    docs = set_aside(docs, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            marks = fingerprints(texts(part), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(marks)], [*part.schema.names, "simhash"])

    return put_back(docs.mapInArrow(run, schema_with(docs, simhash="long")))


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many fingerprints of this task set both bits i and j."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        marks = np.ascontiguousarray(batch.column("simhash").to_numpy(zero_copy_only=False)).view(np.uint8)
        bits = np.unpackbits(marks.reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        total += bits.T @ bits
    i, j = np.indices(total.shape)
    yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()),
                                      pa.array(total.ravel().astype(np.int64))], ["i", "j", "n"])


def group_bits(both: np.ndarray, n: int, partitions: int) -> list[list[int]]:
    """Deal the bits to equal partitions, each grown by the bit most correlated with it so far."""
    share = both.diagonal() / max(n, 1)
    deviation = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    correlation = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(deviation, deviation)
    free, groups = list(range(BITS)), []
    for k in range(partitions):
        group = [max(free, key=lambda b: correlation[b, free].sum())]
        free.remove(group[0])
        while len(group) < (BITS * (k + 1)) // partitions - (BITS * k) // partitions:
            group.append(max(free, key=lambda b: correlation[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def deal_thresholds(groups: list[list[int]], share: np.ndarray, n: int, max_distance: int) -> list[int]:
    """Threshold per partition (-1: not searched) with the fewest estimated lookups and candidates."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        within = np.zeros(len(group) + 1)
        within[0] = 1.0  # chance that two fingerprints differ in so many bits of the partition
        for differ in 2 * share[group] * (1 - share[group]):
            within[1:] = within[1:] * (1 - differ) + within[:-1] * differ
            within[0] *= 1 - differ
        costs = [0.0] + [sum(comb(len(group), d) for d in range(t + 1)) + n * within[:t + 1].sum()
                         for t in range(max_distance + 1)]
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t, more in enumerate(costs, start=-1):
                total = used + t + 1
                if total <= max_distance + 1 and (total not in step or cost + more < step[total][0]):
                    step[total] = (cost + more, [*chosen, t])
        best = step
    return best[max_distance + 1][1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_links(marks: DataFrame, max_distance: int = MAX_DISTANCE, partitions: int = PARTITIONS) -> DataFrame:
    """(a, b) with a < b: all pairs of the distinct fingerprints ``simhash`` within ``max_distance`` bits."""
    both = np.zeros((BITS, BITS))
    for i, j, n in (marks.select("simhash").mapInArrow(_pair_counts, "i long, j long, n long")
                    .groupBy("i", "j").agg(F.sum("n")).collect()):
        both[i, j] = n
    n = marks.count()
    groups = group_bits(both, n, partitions)
    thresholds = deal_thresholds(groups, both.diagonal() / max(n, 1), n, max_distance)
    lookups, values = [], []
    for k, (group, threshold) in enumerate(zip(groups, thresholds)):
        if threshold < 0:
            continue
        flips = [_signed(c) for d in range(threshold + 1) for c in combinations(group, d)]
        own = F.col("simhash").bitwiseAND(F.lit(_signed(group)))
        values.append(F.struct(F.lit(k).alias("part"), own.alias("value")))
        lookups += [F.struct(F.lit(k).alias("part"), own.bitwiseXOR(F.lit(x)).alias("value")) for x in flips]
    probes = marks.select(F.col("simhash").alias("a"), F.explode(F.array(*lookups)).alias("key"))
    stored = marks.select(F.col("simhash").alias("b"), F.explode(F.array(*values)).alias("key"))
    return (probes.select("a", "key.*").join(stored.select("b", "key.*"), ["part", "value"])
            .filter((F.col("a") < F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
            .select("a", "b"))


def _first_of_group(distinct: DataFrame, max_distance: int, partitions: int) -> DataFrame:
    """(simhash, first): the smallest ``first`` reachable over links from each distinct fingerprint."""
    roots = component_roots(near_links(distinct, max_distance, partitions)).toDF("simhash", "root")
    member = distinct.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    smallest = member.groupBy("root").agg(F.min("first").alias("first"))
    return member.drop("first").join(smallest, "root").select("simhash", "first")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE, partitions: int = PARTITIONS) -> DataFrame:
    """(doc_id, simhash, component_id): the smallest id reachable over links, the document's own included."""
    marked = written(with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text"), "simhash")
    distinct = written(marked.groupBy("simhash").agg(F.min("doc_id").alias("first")), "distinct_simhash")
    return (marked.join(_first_of_group(distinct, max_distance, partitions), "simhash")
            .select("doc_id", "simhash", F.col("first").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE, partitions: int = PARTITIONS) -> DataFrame:
    """Keep one row of each group: that with the smallest id, null ids last.

    Of several texts under that id one stays, and of its copies any one.
    """
    rows = with_row_key(set_aside(docs, "doc_id", "text"))
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), *ROW_KEY)
    marked = with_fingerprint(rows.select("text", own.alias("own")), shingle_words)
    marked = written(marked.groupBy("simhash", "own").agg(F.count(F.lit(1)).alias("copies")), "simhash_rows")
    distinct = written(marked.groupBy("simhash").agg(F.min("own").alias("first")), "distinct_simhash")
    # Most rows are alone in their group; only the others are looked up.
    shared = written(marked.join(_first_of_group(distinct, max_distance, partitions), "simhash")
                     .withColumn("kept", F.col("own") == F.col("first")).filter("copies > 1 OR NOT kept")
                     .select("own.*", "kept").drop("no_id"), "near_duplicates")
    alone = rows.join(shared, ROW_KEY, "left_anti")
    copied = rows.join(shared.filter("kept"), ROW_KEY, "left_semi").dropDuplicates(ROW_KEY)
    return put_back(alone.unionByName(copied).drop(*ROW_KEY)).select(*map(quoted, docs.columns))
