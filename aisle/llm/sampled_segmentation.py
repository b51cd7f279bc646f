"""Several distinct subword encodings of each text, drawn without replacement, and their decoding.

All ways to spell a text in vocabulary pieces form a lattice, in which a
segmentation's chance is in proportion to the product of its pieces' weights.
Adding Gumbel noise to every segmentation's log-chance and taking the k largest
draws k distinct ones. The search finds them without listing the rest. It keeps,
for each partial path, the largest noisy value below it, and always follows the
path where that is largest (A* with exact bounds).

Noisy values G are kept as log-times -G: a segmentation "arrives" after an
exponential time at a rate of its chance, and the k first arrivals are drawn. The
first arrival below a path falls to one continuation in proportion to its chance,
and, as exponential times have no memory, the others start afresh from then on. So
they can wait together until their turn comes.

No piece reaches from one word into the next, so once a path has left an earlier one,
its remaining words draw their pieces independently. They do so side by side, in
NumPy, for all texts of a slice. Of the paths that wait, only as many are kept
as can still be drawn.

Each sample has an inclusion score: the chance that it is among the k drawn, given
the first that was not. Weighting samples by 1 / score gives unbiased sums
over all segmentations. Scores of long texts are too small for a double, so their
logarithm is given too.

Noise depends only on the seed and the row's key, so a rerun or another partitioning
gives the same samples, with scores equal up to rounding. Copies of a row get equal samples.

Rows: null or empty text has one segmentation, the empty one. Texts with fewer than
k segmentations give them all, with score 1. Other columns are kept.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from aisle.llm.rows import put_back, schema_with, set_aside, text_slices
from aisle.llm.words import mix

SAMPLES = 4

#: Power of the piece weights: 0 makes all segmentations alike, more favours frequent pieces.
SHARPNESS = 1.0

#: Log-weight of a character that has to be spelled in bytes.
BYTES_WEIGHT = -12.0

#: Text that is sampled side by side.
SLICE_BYTES = 1 << 17

#: Ids that are decoded at a time.
SLICE_IDS = 1 << 17

_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Moves:
    """Ways on from every position of some words; those of a position stand together, the longest first."""

    first: np.ndarray  # per position, its first move; one more at the end
    log_chance: np.ndarray
    up_to: np.ndarray  # summed chance of a position's moves up to this one, infinite at its last
    log_others: np.ndarray  # log-chance of all other moves of the position
    ids: np.ndarray  # up to four; -1 is none
    length: np.ndarray  # in characters
    last: np.ndarray  # whether the move ends the word

    def choose(self, position: int, gone: tuple[int, ...], point: float) -> tuple[int, float]:
        """One of a position's moves that aren't ``gone``, and the log-chance of those then left."""
        left = {j: math.exp(self.log_chance[j]) or 1e-300
                for j in range(self.first[position], self.first[position + 1]) if j not in gone}
        point *= sum(left.values())
        for chosen, chance in left.items():
            point -= chance
            if point < 0:
                break
        del left[chosen]
        return chosen, math.log(sum(left.values())) if left else -math.inf


class Lattice:
    """Pieces of a SentencePiece model, and the segmentations of texts in them."""

    def __init__(self, model_file: str, sharpness: float = SHARPNESS) -> None:
        from sentencepiece import SentencePieceProcessor

        self.processor = p = SentencePieceProcessor(model_file=model_file)
        size = p.get_piece_size()
        usable = [i for i in range(size) if not (p.is_control(i) or p.is_unknown(i) or p.is_unused(i) or p.is_byte(i))]
        scores = [p.get_score(i) for i in usable]
        # Merge-based models score a piece by its rank, which Zipf's law turns into a frequency.
        ranked = min(scores, default=0) < -1000
        self.weights = {p.id_to_piece(i): (i, sharpness * (-math.log(2 - s) if ranked else s))
                        for i, s in zip(usable, scores)}
        self.bytes = {int(p.id_to_piece(i)[3:5], 16): i for i in range(size) if p.is_byte(i)}
        self.unknown = p.unk_id()
        # Beginnings of pieces, numbered from 1 by length and then spelling. Each is found by the
        # number of the beginning one shorter and its last character; these keys ascend.
        begins = sorted({piece[:n] for piece in self.weights for n in range(1, len(piece) + 1)}, key=lambda b: (len(b), b))
        number = {"": 0} | {b: n for n, b in enumerate(begins, start=1)}
        self.keys = np.array([number[b[:-1]] << 21 | ord(b[-1]) for b in begins] + [1 << 62])
        pieces = [self.weights.get(b, (-1, 0.0)) for b in begins]
        self.piece_ids, self.piece_weights = np.array([i for i, _ in pieces]), np.array([w for _, w in pieces])
        # A word has its leading word marks. Characters that no longer piece holds stand alone.
        letters = "".join(map(re.escape, sorted({c for piece in self.weights if len(piece) > 1 for c in piece} - {"▁"})))
        self.cut = re.compile(f"▁*[{letters}]+|▁+|." if letters else "▁+|.", re.DOTALL).findall

    def spelled(self, char: int) -> list[int]:
        """Ids for a character that is no piece, filled up to four."""
        ids = [self.bytes.get(b, self.unknown) for b in chr(char).encode()] if self.bytes else [self.unknown]
        return [*ids, -1, -1, -1][:4]

    def moves(self, words: list[str]) -> Moves:
        """All moves in ``words``, whose characters are numbered through."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        to_end = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(chars))
        at, begun, found, length = np.arange(len(chars)), np.zeros(len(chars), np.int64), [], 0
        while len(at):
            key = begun << 21 | chars[at + length]
            place = np.searchsorted(self.keys, key)
            there = self.keys[place] == key
            length += 1
            at, place = at[there], place[there]
            piece = self.piece_ids[place] >= 0
            found.append((at[piece], np.full(piece.sum(), length), place[piece]))
            on = to_end[at] > length
            at, begun = at[on], place[on] + 1
        bare = np.ones(len(chars), bool)  # characters that have to be spelled in bytes
        bare[found[0][0] if found else []] = False
        bare = np.flatnonzero(bare)
        found = [(bare, np.ones_like(bare), np.full_like(bare, -1)), *found]
        source, length, place = map(np.concatenate, zip(*reversed(found)))
        order = np.argsort(source, kind="stable")
        source, length, place = source[order], length[order], place[order]
        ids = np.full((len(source), 4), -1, np.int32)
        ids[:, 0] = self.piece_ids[place]
        in_bytes = np.flatnonzero(place < 0)
        if len(in_bytes):
            kinds, kind = np.unique(chars[source[in_bytes]], return_inverse=True)
            ids[in_bytes] = np.array([self.spelled(c) for c in kinds.tolist()])[kind]
        weight = np.where(place < 0, BYTES_WEIGHT, self.piece_weights[place])
        first = np.searchsorted(source, np.arange(len(chars) + 1))

        # Logs of the summed weights of all ways from a position to its word's end, the nearest to the end first.
        total = np.zeros(len(chars) + 1)
        last = length == to_end[source]
        far = to_end[source]
        by_far = np.argsort(far.astype(np.min_scalar_type(int(far.max(initial=0)))), kind="stable")
        for level in np.split(by_far, np.flatnonzero(np.diff(far[by_far])) + 1):
            start = source[level]
            value = weight[level] + np.where(last[level], 0.0, total[start + length[level]])
            heads = np.flatnonzero(np.diff(start, prepend=-1))
            if len(heads):
                top = np.maximum.reduceat(value, heads)
                share = np.exp(value - np.repeat(top, np.diff(heads, append=len(level))))
                total[start[heads]] = top + np.log(np.add.reduceat(share, heads))
        log_chance = weight + np.where(last, 0.0, total[source + length]) - total[source]
        chance = np.exp(log_chance)

        # What is left beside a likely move is summed up, as 1 - chance would round it away.
        likely = chance > 0.5
        rest = np.add.reduceat(np.where(likely, 0.0, chance), first[:-1]) if len(chars) else chance
        final = np.diff(source, append=-1) != 0
        only = final & (np.diff(source, prepend=-1) != 0)
        others = np.maximum(np.where(likely, rest[source], 1 - chance), 1e-300)
        up_to = np.cumsum(chance)
        up_to -= (up_to - chance)[first[source]]
        up_to[final] = np.inf
        return Moves(first, log_chance, up_to, np.where(only, -np.inf, np.log(others)), ids, length, last)

    def sample(self, texts: list[str], k: int,
               seeds: list[int]) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
        """Per draw: the numbers of the texts that have one, its ids, log-chance and log inclusion score."""
        texts = [self.marked(t) for t in texts]
        words = list(chain.from_iterable(map(self.cut, texts)))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word_at = np.cumsum(sizes) - sizes
        # Repeated words share their moves.
        known = dict.fromkeys(words)
        known = dict(zip(known, accumulate(map(len, known), initial=0)))
        position = np.repeat(np.fromiter(map(known.__getitem__, words), np.int64, len(words)) - word_at, sizes)
        position += np.arange(len(position))
        moves = self.moves(list(known))
        first, up_to, length, last = moves.first, moves.up_to, moves.length, moves.last
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        begin = np.cumsum(lengths) - lengths
        text_of = np.repeat(np.arange(len(texts)), lengths)
        # Noise is a hash of the text's seed, the place in the text and the purpose.
        start_code = mix(np.array(seeds, np.uint64))
        code = start_code[text_of] + (np.arange(len(text_of)) - begin[text_of]).astype(np.uint64) * _STEP

        def uniform(codes: np.ndarray, purpose: int) -> np.ndarray:
            salt = mix(np.array([purpose + 1], np.uint64))
            return ((mix(codes ^ salt) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52

        # Per text, the waiting paths: log-time, the draw they leave, where, and the moves gone from there.
        arrivals = np.log(-np.log(uniform(start_code, 0)))
        waiting = [[(time, 0, at, ())] for time, at in zip(arrivals.tolist(), begin.tolist())]
        paths = np.full((k, len(text_of)), -1, np.int32)  # the move taken from each character
        drawn, chances = [], np.zeros((k, len(texts)))
        for draw in range(k):
            going = np.array([t for t, paths_left in enumerate(waiting) if paths_left], np.int64)
            if not len(going):
                break
            drawn.append(going)
            now, source, leaves, gone = zip(*[heappop(waiting[t]) for t in going.tolist()])
            filled = np.flatnonzero(lengths[going] > 0)
            going, leaves = going[filled], np.array(leaves, np.int64)[filled]
            if not len(going):
                continue
            now, source, gone = np.array(now)[filled], np.array(source)[filled], [gone[i] for i in filled.tolist()]
            # Up to the place where it leaves the earlier path, the new one is the same.
            path = paths[draw]
            start = np.full(len(texts), len(text_of), np.int64)
            start[going] = leaves
            for t, earlier, at in zip(going.tolist(), source.tolist(), leaves.tolist()):
                path[begin[t]:at] = paths[earlier, begin[t]:at]
            chosen, left = zip(*map(moves.choose, position[leaves].tolist(), gone,
                                    uniform(code[leaves], 2 * draw + 1).tolist()))
            path[leaves] = chosen
            on = leaves + length[path[leaves]]
            at = np.concatenate([on[~last[path[leaves]]], word_at[word_at > start[text_of[word_at]]]])
            while len(at):
                move = first[position[at]]
                point = uniform(code[at], 2 * draw + 1)
                over = np.flatnonzero(point >= up_to[move])
                while len(over):
                    move[over] += 1
                    over = over[point[over] >= up_to[move[over]]]
                path[at] = move
                at = (at + length[move])[~last[move]]
            # Paths that part from this one at any of its new steps wait for their own time.
            steps = np.flatnonzero(path >= 0)
            taken, of = path[steps], text_of[steps]
            starts = np.searchsorted(steps, begin[going])
            logs = moves.log_chance[taken]
            before = np.cumsum(logs) - logs
            before -= np.repeat(before[starts], np.diff(starts, append=len(steps)))
            chances[draw, going] = np.add.reduceat(logs, starts)
            others = moves.log_others[taken]
            others[np.searchsorted(steps, leaves)] = left
            others[steps < start[of]] = -np.inf
            delay = np.log(-np.log(uniform(code[steps], 2 * draw + 2))) - before - others
            number = np.zeros(len(texts), np.int64)
            number[going] = np.arange(len(going))
            for _ in range(k - draw):
                least = np.minimum.reduceat(delay, starts)
                hits = np.flatnonzero((delay == least[number[of]]) & (delay < np.inf))
                which = number[of[hits]]
                times = np.logaddexp(now[which], delay[hits])
                for i, time, place, move in zip(which.tolist(), times.tolist(), steps[hits].tolist(), taken[hits].tolist()):
                    heappush(waiting[going[i]], (time, draw, place, (*(gone[i] if place == leaves[i] else ()), move)))
                delay[hits] = np.inf
        end = np.array([w[0][0] if w else np.inf for w in waiting])  # first arrival that isn't drawn
        for draw, going in enumerate(drawn):
            steps = np.flatnonzero(paths[draw] >= 0)
            ids = moves.ids[paths[draw, steps]]
            counts = np.bincount(text_of[steps], (ids >= 0).sum(axis=1), len(texts)).astype(np.int64)[going]
            rate = chances[draw, going] + end[going]
            with np.errstate(over="ignore", divide="ignore"):
                score = np.where(rate < -30, rate, np.log(-np.expm1(-np.exp(rate))))
            yield (going, pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(ids[ids >= 0])),
                   chances[draw, going], score)

    def marked(self, text: str) -> str:
        """The text as the model sees it: normalized, with word marks for spaces."""
        text = self.processor.normalize(text) if text else ""
        return text.replace(" ", "▁")


def sample_segmentations(rows: DataFrame, key: list[str], model_file: str, samples: int = SAMPLES,
                         sharpness: float = SHARPNESS, seed: int = 0) -> DataFrame:
    """One row per drawn segmentation: the columns of ``rows``, draw (from 1), ids, log_chance, inclusion, log_inclusion."""
    rows = set_aside(rows, *key, "text")
    schema = schema_with(rows, draw="int", ids="array<int>", log_chance="double", inclusion="double",
                         log_inclusion="double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model_file, sharpness)
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            seeds = [xxhash.xxh64_intdigest(repr(row_key), seed)
                     for row_key in zip(*[part.column(c).to_pylist() for c in key])]
            found = lattice.sample([t or "" for t in part.column("text").to_pylist()], samples, seeds)
            for draw, (source, ids, chance, score) in enumerate(found, start=1):
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(source)).columns, pa.array(np.full(len(source), draw, np.int32)), ids,
                     pa.array(chance), pa.array(np.exp(score)), pa.array(score)], schema.names)

    return put_back(rows.mapInArrow(run, schema))


def _few_ids(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``SLICE_IDS`` ids each, one row at least."""
    sizes = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_IDS)) + 1).tolist(), len(sizes)]
    return (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]) if end > start)


def decode_segmentations(rows: DataFrame, model_file: str) -> DataFrame:
    """``rows`` with ``decoded``, the text that ``ids`` spell; null ids give null."""
    rows = set_aside(rows, "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=model_file)
        for batch in chain.from_iterable(map(_few_ids, batches)):
            ids = batch.column("ids")
            flat, ends = ids.flatten().to_numpy().tolist(), np.cumsum(pc.fill_null(pc.list_value_length(ids), 0)).tolist()
            decoded = processor.decode([flat[start:end] for start, end in zip([0, *ends], ends)], num_threads=1)
            texts = [text if there else None for text, there in zip(decoded, ids.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    return put_back(rows.mapInArrow(run, schema_with(rows, decoded="string")))
