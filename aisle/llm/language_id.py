"""Language of a text by cross-parsing against labelled text of each language.

A suffix automaton holds every substring of a language's reference text. A text
is parsed from left to right into the longest phrases the reference holds. Each
phrase costs the bits that point into the reference, and the language whose
phrases cost least wins. Texts are parsed whole. To advance together as NumPy
arrays, blocks of ``BLOCK`` characters are first parsed each on its own; then each
block starts again from where the one before ended, until it falls in step with its
first parse. That is after a few characters, and gives the phrases of one parse of all.

Only letters count: texts are lower-cased and other characters become one space.

Rows: a null text, or one without letters, is ``und`` with score 0. Ties go to
the first language in alphabetical order. With no labelled text at all, every
text is ``und``. All columns are kept; result columns replace those of the same name.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aisle.llm.rows import put_back, schema_with, set_aside, text_slices
from aisle.operators.common import broadcast_if_small

#: The references: so many whole documents a language. Those within these lengths come first.
REFERENCE_DOCS = 12
USUAL_CHARS = (400, 4_000)

#: Letters told apart; rarer ones share one code.
ALPHABET = 46
BLOCK = 256

UNKNOWN = "und"
_PHRASE_START = np.int32(1 << 30)


def suffix_automaton(codes: list[int], width: int) -> np.ndarray:
    """Transitions [state, code] of the automaton of all substrings; -1 where there is none."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            target = moves[at][c]
            if length[target] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(c) == target:
                    moves[at][c] = copy
                    at = link[at]
                link[target] = target = copy
            link[new] = target
        last = new
    table = np.full((len(moves), width), -1, dtype=np.int32)
    for state, known in enumerate(moves):
        table[state, list(known)] = list(known.values())
    return table


@dataclass
class LanguageModel:
    """Automata of all languages in one table, and the code of every character."""

    languages: list[str]
    codes: np.ndarray
    moves: np.ndarray  # [state * width + code] -> next state * width, plus _PHRASE_START where a phrase begins
    roots: np.ndarray
    phrase_bits: np.ndarray

    def encode(self, text: str) -> np.ndarray:
        codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
        keep = codes > 0
        keep[1:] |= codes[:-1] > 0  # of other characters in a row, the first stays as a space
        return codes[keep]

    def costs(self, batch: list[np.ndarray]) -> np.ndarray:
        """Bits [text, language] of the phrases that each encoded text needs."""
        sizes = np.array([-(-len(codes) // BLOCK) for codes in batch])
        blocks = np.full((int(sizes.sum()), BLOCK), -1, dtype=np.int64)
        for codes, end, n in zip(batch, np.cumsum(sizes), sizes):
            blocks[end - n:end].reshape(-1)[:len(codes)] = codes
        lengths = (blocks >= 0).sum(axis=1)
        order = np.argsort(-lengths, kind="stable")
        columns, ordered = np.ascontiguousarray(blocks[order].T), lengths[order]
        phrases = np.zeros((len(self.languages), len(order)), dtype=np.int64)
        state = np.repeat(self.roots[:, None], len(order), axis=1)
        for k in range(BLOCK):
            live = int(np.searchsorted(-ordered, -k, side="left"))  # blocks longer than k come first
            if not live:
                break
            step = self.moves[state[:, :live] + columns[k, :live]]
            phrases[:, :live] += step >= _PHRASE_START
            state[:, :live] = step & (_PHRASE_START - 1)
        place = np.argsort(order)
        phrases, ends = phrases[:, place], state[:, place]
        self._join_blocks(blocks, lengths, np.cumsum(sizes) - sizes, phrases, ends)
        total = np.zeros((len(batch), len(self.languages)))
        np.add.at(total, np.repeat(np.arange(len(batch)), sizes), phrases.T)
        return total * self.phrase_bits

    def _join_blocks(self, blocks: np.ndarray, lengths: np.ndarray, firsts: np.ndarray, phrases: np.ndarray, ends: np.ndarray) -> None:
        """Correct ``phrases`` and ``ends`` of blocks parsed on their own to those of whole texts."""
        begins = np.repeat(self.roots[:, None], len(blocks), axis=1)
        follows = np.ones(len(blocks), dtype=bool)
        follows[firsts[firsts < len(blocks)]] = False
        while True:
            wanted = np.where(follows, np.roll(ends, 1, axis=1), begins)
            language, block = np.nonzero(wanted != begins)
            if not len(block):
                return
            old, new = begins[language, block], wanted[language, block]
            begins[language, block] = new
            for k in range(BLOCK):
                over = lengths[block] <= k  # never in step: the next block has to start anew too
                ends[language[over], block[over]] = new[over]
                apart = ~over & (old != new)
                language, block, old, new = language[apart], block[apart], old[apart], new[apart]
                if not len(block):
                    break
                old, new = (self.moves[x + blocks[block, k]] for x in (old, new))
                phrases[language, block] += (new >= _PHRASE_START).astype(np.int64) - (old >= _PHRASE_START)
                old, new = old & (_PHRASE_START - 1), new & (_PHRASE_START - 1)
            else:
                ends[language, block] = new

    def predict(self, text: str | None) -> tuple[str, float]:
        return self.predict_all([text])[0]

    def predict_all(self, batch: list[str | None]) -> list[tuple[str, float]]:
        """Language and score: its share if each bit saved doubles a language's odds."""
        encoded = [self.encode(text or "") for text in batch]
        costs = self.costs(encoded) if self.languages else np.zeros((len(batch), 1))
        out = []
        for codes, cost in zip(encoded, costs):
            if not self.languages or not codes.any():
                out.append((UNKNOWN, 0.0))
            else:
                best = int(cost.argmin())
                out.append((self.languages[best], float(1 / np.exp2(cost[best] - cost).sum())))
        return out


def build_model(references: dict[str, str]) -> LanguageModel:
    """Automata of ``references``, the labelled text of each language."""
    letters = Counter(c for text in references.values() for c in text.lower() if c.isalpha())
    codes = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), np.int16, sys.maxunicode + 1)
    for k, (letter, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))[:ALPHABET]):
        codes[ord(letter)] = k + 2
    width = ALPHABET + 2
    model = LanguageModel(sorted(references), codes, np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0))
    tables, roots, start = [], [], 0
    for language in model.languages:
        table = suffix_automaton(model.encode(references[language]).tolist(), width)
        # Where no phrase goes on, a new one begins with this character. The last state comes
        # before a text and after a character the reference lacks: there, nothing goes on.
        between = len(table)
        table = np.vstack([table, np.full(width, -1, dtype=np.int32)])
        restart = np.where(table[0] < 0, between, table[0])
        moves = np.where(table < 0, restart, table) * width + start
        tables.append((moves + np.where(table < 0, _PHRASE_START, 0)).astype(np.int32).ravel())
        roots.append(start + between * width)
        start += table.size
    if start >= _PHRASE_START:
        raise ValueError("the references are too large: take fewer documents")
    model.moves = np.concatenate(tables) if tables else model.moves
    model.roots = np.array(roots, dtype=np.int64)
    model.phrase_bits = np.log2([max(len(model.encode(references[x])), 2) for x in model.languages])
    return model


def train_language_model(labelled: DataFrame, docs_per_language: int = REFERENCE_DOCS) -> LanguageModel:
    """Learn from (doc_id, text, lang): a hashed choice of whole documents, as many for each language."""
    usable = labelled.filter("lang is not null and text is not null").select(
        "lang", "doc_id", "text", F.xxhash64("text").alias("hash"))
    order = Window.partitionBy("lang").orderBy(~F.col("chars").between(*USUAL_CHARS), F.xxhash64("doc_id"), "doc_id", "hash")
    chosen = (usable.select("lang", "doc_id", "hash", F.length("text").alias("chars")).withColumn("rank", F.row_number().over(order))
              .filter(F.col("rank") <= docs_per_language).select("lang", "hash").distinct())
    # At most so many short rows a language: the texts need not move to meet them.
    rows = usable.join(broadcast_if_small(chosen), ["lang", "hash"]).select("lang", "text").distinct().collect()
    references: dict[str, list[str]] = {}
    for row in sorted(rows):
        references.setdefault(row["lang"], []).append(row["text"])
    return build_model({lang: " ".join(found) for lang, found in references.items()})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``."""
    docs = set_aside(docs, "text")
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # a few documents a language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(**shared.value)
        for part in text_slices(batches):
            names, scores = zip(*known.predict_all(part.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names), pa.array(scores, pa.float64())],
                                             [*part.schema.names, "lang_pred", "score"])

    return put_back(docs.mapInArrow(run, schema_with(docs, lang_pred="string", score="double")))
