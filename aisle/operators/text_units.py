"""BM25 and structured clauses for large batches of queries, without a row for every match.

Queries of common words match a large share of the catalog, so the matches of a query log
grow with queries times products. Here postings and query terms are dealt into units, each a
part of the products with a block of the queries. A task adds up the scores of a unit in
arrays and forwards only what each query returns: its best products, or those it gained or lost.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.functions.vectors import RANK_MARGIN, cap_ties
from aisle.operators.common import units_at_once

#: Postings and query terms that a unit holds, about.
UNIT_ROWS = 1 << 19
#: Candidates of a unit that wait to be compared.
WAITING_ROWS = 1 << 20


def _codes(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Each value's place among the distinct values, and these."""
    coded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    return coded.indices.to_numpy(), coded.dictionary


def _sorted_codes(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """``_codes`` with the distinct values in ascending order, null first."""
    codes, values = _codes(column)
    order = pc.sort_indices(values, null_placement="at_start").to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return place[codes], values.take(pa.array(order))


class _Found:
    """What the queries of a unit return: places of products with their scores, cut to those that can rank within ``k``."""

    def __init__(self, k: int | None):
        self.k, self.parts, self.size, self.limit = k, [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0, WAITING_ROWS

    def add(self, group: int, places: np.ndarray, scores: np.ndarray) -> None:
        if self.k is not None and len(places) > self.k:
            last = len(scores) - self.k
            near = scores >= np.partition(scores, last)[last] - RANK_MARGIN
            places, scores = places[near], scores[near]
        self.parts.append((np.full(len(places), group), places, scores))
        self.size += len(places)
        if self.k is not None and self.size > self.limit:
            self.parts = [self.result()]
            self.size = len(self.parts[0][0])
            self.limit = max(WAITING_ROWS, 2 * self.size)

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        group, places, scores = (np.concatenate(x) for x in zip(*self.parts))
        if self.k is None or not len(group):
            return group, places, scores
        kept = cap_ties(group, scores, places, np.full(group.max() + 1, self.k))
        return group[kept], places[kept], scores[kept]


class _Unit:
    """The postings that each asked term finds: ``row`` of the term, and the run of postings."""

    def __init__(self, postings: pa.Table, asked: pa.Table):
        term, terms = _codes(postings["term"])
        field, fields = _codes(postings["field"])
        item, self.items = _sorted_codes(postings["item_id"])
        state = postings["state"].to_numpy() if "state" in postings.column_names else np.zeros(len(item), np.int64)
        self.shape = (int(state.max()) + 1, len(fields), len(self.items))
        key = term.astype(np.int64) * len(fields) + field
        order = np.argsort(key, kind="stable")
        self.slot = ((state.astype(np.int64) * len(fields) + field) * len(self.items) + item)[order]
        self.weight = postings["weight"].to_numpy()[order]
        bounds = np.searchsorted(key[order], np.arange(len(terms) * len(fields) + 1))

        listed, lists = _codes(asked["fields"])
        allowed = np.array([[f in names.split(" ") for f in fields.to_pylist()] for names in lists.to_pylist()])
        at = pc.fill_null(pc.index_in(asked["term"], value_set=terms), -1).to_numpy().astype(np.int64)
        row, place = np.nonzero(allowed[listed] & (at >= 0)[:, None])
        place += at[row] * len(fields)
        found = bounds[place] < bounds[place + 1]
        self.row, place = row[found], place[found]
        self.start, self.length = bounds[place], bounds[place + 1] - bounds[place]
        self.times = asked["times"].to_numpy()[self.row]

    def runs(self, group: np.ndarray) -> list[tuple[int, int]]:
        """Bounds of the runs of ``row`` whose asked terms belong to one group."""
        if not len(self.row):
            return []
        cuts = [0, *(np.flatnonzero(np.diff(group[self.row])) + 1).tolist(), len(self.row)]
        return list(zip(cuts, cuts[1:]))

    def scores(self, first: int, end: int) -> np.ndarray:
        """Per state and product, the sum over the terms of a run in the best field."""
        length = self.length[first:end]
        spans = [slice(a, a + n) for a, n in zip(self.start[first:end].tolist(), length.tolist())]
        weight = np.concatenate([self.weight[s] for s in spans]) * np.repeat(self.times[first:end], length)
        sums = np.bincount(np.concatenate([self.slot[s] for s in spans]), weight, self.shape[0] * self.shape[1] * self.shape[2])
        return sums.reshape(self.shape).max(axis=1)


def _rows(names: list[str], queries: pa.Array, items: pa.Array, found: tuple) -> pa.Table:
    query, places, scores = found
    return pa.Table.from_arrays([queries.take(pa.array(query)), items.take(pa.array(places)), pa.array(scores)], names=names)


def _score_unit(k: int, by_field: bool, names: list[str]):
    def score(postings: pa.Table, asked: pa.Table) -> pa.Table:
        query, queries = _codes(asked["key"])
        group = query.astype(np.int64)
        if by_field:
            listed, lists = _codes(asked["fields"])
            group = group * len(lists) + listed
        order = np.argsort(group, kind="stable")
        group, query = group[order], query[order]
        found, owner = _Found(k), []
        if not postings.num_rows or not asked.num_rows:
            return _rows(names, queries, postings["item_id"].combine_chunks(), found.result())
        unit = _Unit(postings, asked.take(pa.array(order)))
        for first, end in unit.runs(group):
            best = unit.scores(first, end)[0]
            places = np.flatnonzero(best)
            found.add(len(owner), places, best[places])
            owner.append(query[unit.row[first]])
        picked, places, scores = found.result()
        return _rows(names, queries, unit.items, (np.array(owner, np.int64)[picked], places, scores))
    return score


def _match_unit(k: int | None, changes: bool, names: list[str]):
    def match(postings: pa.Table, asked: pa.Table) -> pa.Table:
        query, queries = _codes(asked["key"])
        found = _Found(k)
        if not postings.num_rows or not asked.num_rows:
            return _rows(names, queries, postings["item_id"].combine_chunks(), found.result())
        order = np.lexsort((asked["clause_id"].to_numpy(), query))
        asked, query = asked.take(pa.array(order)), query[order]
        clause = asked["clause_id"].to_numpy()
        starts = np.concatenate([[0], (np.diff(query) != 0) | (np.diff(clause) != 0)])
        unit = _Unit(postings, asked)
        shape = (1 + changes, len(unit.items))
        occur, boost = asked["occur"].to_pylist(), asked["boost"].to_numpy()
        needed, ranked = asked["must_needed"].to_numpy(), asked["ranked"].to_numpy(zero_copy_only=False)

        runs = unit.runs(np.cumsum(starts))
        of = [query[unit.row[first]] for first, _ in runs]
        for n, (first, end) in enumerate(runs):
            row = unit.row[first]
            if n == 0 or of[n] != of[n - 1]:
                total, musts = np.zeros(shape), np.zeros(shape, np.int64)
                wanted, barred = np.zeros(shape, bool), np.zeros(shape, bool)
            scores = np.zeros(shape)
            held = unit.scores(first, end)
            scores[:len(held)] = held if ranked[row] else held > 0
            if occur[row] == "must_not":
                barred |= scores > 0
            else:
                total += scores * boost[row]
                if occur[row] == "must":
                    musts += scores > 0
                elif occur[row] == "should":
                    wanted |= scores > 0
            if n + 1 == len(runs) or of[n + 1] != of[n]:
                matched = (musts == needed[row]) & ~barred & (wanted | (needed[row] > 0))
                if changes:
                    places = np.flatnonzero(matched[0] != matched[1])
                    found.add(of[n], places, matched[1][places].astype(float))
                else:
                    places = np.flatnonzero(matched[0])
                    found.add(of[n], places, total[0][places])
        return _rows(names, queries, unit.items, found.result())
    return match


def _in_units(postings: DataFrame, asked: DataFrame, key: str, kernel: Callable, n_asked: int | None) -> DataFrame:
    """(key, item_id, score) that ``kernel`` gives for each part of the products with each block of the queries."""
    tasks = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Query terms are copied for each part, and each part returns candidates. Twice the units that
    # run at once, as hashing gives some tasks two of them.
    parts = max(2 * units_at_once(postings.sparkSession), -(-postings.count() // UNIT_ROWS))
    blocks = -(-(asked.count() if n_asked is None else n_asked) // UNIT_ROWS) or 1

    def unit(part, block):
        return (part * blocks + block).alias("unit")

    def hashed(column: str, n: int):
        return F.pmod(F.xxhash64(column), F.lit(n))

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = (postings.withColumn("_block", each(blocks))
            .select(unit(hashed("item_id", parts), F.col("_block")), *postings.columns))
    # Dealt out before they are copied, as a query table can lie in one partition.
    terms = (asked.repartition(tasks).withColumn("_part", each(parts))
             .select(unit(F.col("_part"), hashed(key, blocks)), F.col(key).alias("key"), *[c for c in asked.columns if c != key]))
    schema = f"`{key}` {asked.schema[key].dataType.simpleString()}, item_id string, score double"
    # A number of partitions that is given is kept: units are small, but take long.
    return (held.repartition(tasks, "unit").groupBy("unit").cogroup(terms.repartition(tasks, "unit").groupBy("unit"))
            .applyInArrow(kernel, schema))


def in_fields(terms: DataFrame, keys: list[str]) -> DataFrame:
    """Query terms (keys, field, term; one row per occurrence) with their count and the fields they are asked in."""
    return (terms.groupBy(*keys, "field", "term").agg(F.count(F.lit(1)).alias("times"))
            .groupBy(*keys, "term", "times").agg(F.concat_ws(" ", F.array_sort(F.collect_list("field"))).alias("fields")))


def best_matches(terms: DataFrame, postings: DataFrame, key: str, k: int, by_field: bool = False,
                 n_terms: int | None = None) -> DataFrame:
    """(key, item_id, score) of all products that can be among the ``k`` best of a query, and few others.

    ``terms`` has ``key``, field and term, a row per occurrence; ``postings`` has field, term,
    item_id and the weight that the term has there. A product scores by its best field, or with
    ``by_field`` once for each field.
    """
    asked = terms.groupBy(key, F.col("field").alias("fields"), "term").agg(F.count(F.lit(1)).alias("times")) if by_field else in_fields(terms, [key])
    return _in_units(postings, asked, key, _score_unit(k, by_field, [key, "item_id", "score"]), n_terms)


def clause_matches(asked: DataFrame, postings: DataFrame, k: int | None = None, changes: bool = False) -> DataFrame:
    """(query_id, item_id, score) of the products that structured queries match.

    ``asked`` has the terms of each clause (query_id, clause_id, term, fields, times), whether it
    is ranked by their weight or only asks for one of them, and its occur, boost and the number of
    must clauses of its query. With ``k``, products that cannot be among a query's best are left out.
    With ``changes``, postings have a state, 0 or 1, and the products that a query matches in one
    state only are returned: with score 1 if it matches them in the latter, else 0.
    """
    return _in_units(postings, asked, "query_id", _match_unit(k, changes, ["query_id", "item_id", "score"]), None)
