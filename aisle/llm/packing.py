"""Packing of tokenized documents into fixed-length training sequences.

Each document becomes its token ids and an end id, cut into pieces of at most
``length`` ids. Pieces are dealt to groups at random, and each group is packed
by first-fit decreasing: from the longest piece on, each goes into the first
sequence with room for it, found in a tournament tree of free space. Random
groups all hold a like mix of lengths, so each packs as tightly as the whole.

Rows: null or empty text gives a piece with only the end id. Copies of a row are
packed once each.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from struct import pack
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.llm.rows import text_slices, texts, written

LENGTH = 2048
END_ID = 1

#: Pieces that one group packs, about.
GROUP_PIECES = 8192

#: Words whose ids a worker remembers before it starts afresh.
KNOWN_WORDS = 600_000

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


#: Between a letter or digit and a following mark, where the tokenizer always cuts. An
#: apostrophe is left alone, as it can begin a suffix.
_WORD_END = re.compile(rb"(?<=[a-z0-9])(?=[!-&(-/:-@\[-`{-~])")


#: Byte-level vocabularies write a byte that isn't printable in Latin-1 as the next unused
#: character from U+0100 on.
_UNPRINTABLE = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_LETTERS = {b: 256 + n for n, b in enumerate(_UNPRINTABLE)}


class WordIds(dict):
    """Word -> its ids as little-endian unsigned 32-bit numbers; unknown words are encoded when met.

    For tokenizers that lower-case and never join characters across white space:
    a text's ids are then its words' ids one after another.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core per task
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = text if text.isascii() else normalize("NFC", text).lower()
        # Letters stay together, so only the merges are left to do. Some letters turn into a letter and a mark.
        if text.isalpha() and plain.isalpha() and "Σ" not in text:
            if not plain.isascii():
                plain = plain.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = [token.id for token in self._merge(plain)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        encoded = self[word] = pack(f"<{len(ids)}I", *ids)
        return encoded

    def encode(self, text: bytes) -> bytes:
        if b"<|" not in text:  # special tokens are spelled exactly
            text = _WORD_END.sub(b" ", text.lower())
            return b"".join(map(self.__getitem__, text.split()))
        return np.array(self._tokenizer.encode(text.decode(), add_special_tokens=False).ids, dtype="<u4").tobytes()


def _cut(tokenizer_file: str, length: int, with_ids: bool, seed: int):
    end = np.array([END_ID], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        known = WordIds(tokenizer_file)
        task, done = TaskContext.get().partitionId(), 0
        random = np.random.default_rng([seed, task])
        for part in text_slices(batches):
            rows, ids = [], []
            if len(known) > KNOWN_WORDS:
                known.clear()
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts(part)):
                encoded = known.encode(text) + end
                total = len(encoded) // 4
                for start in range(0, total, length):
                    piece = encoded[4 * start:4 * (start + length)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
                    if with_ids:
                        ids.append(piece)
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            columns += [pa.array(random.integers(0, 1 << 62, len(rows))),
                        pa.array((task << 40) + done + np.arange(len(rows)))]
            done += len(rows)
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "lot", "piece"]
            if with_ids:
                ends = np.cumsum([0, *[len(x) // 4 for x in ids]], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4"))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)
    return run


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each size, the longest placed first (ties in the given order)."""
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free = [capacity] * (2 * leaves)  # free[i]: most room in any sequence below node i
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        sequence[item], offset[item] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return sequence, offset


def _pack_group(length: int):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = first_fit_decreasing(pieces["length"].to_numpy(), length)
        return pd.DataFrame({"piece": pieces["piece"], "sequence_id": pieces["group"] * (1 << 32) + sequence, "offset": offset})
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, with_ids: bool = False,
                   group_pieces: int = GROUP_PIECES, seed: int = 0) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    ``with_ids`` adds the piece's token ids; a sequence is its pieces' ids in
    order of ``offset``. Sequence ids are unique, not consecutive.
    """
    pieces = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _cut(tokenizer_file, length, with_ids, seed),
        f"{_PIECES}, lot long, piece long" + ", ids array<int>" * with_ids), "pieces")
    groups = 1 + pieces.count() // group_pieces
    # Only lengths are gathered in groups; the ids meet their places in a join.
    places = (pieces.select("piece", "length", (F.col("lot") % groups).alias("group")).groupBy("group")
              .applyInPandas(_pack_group(length), "piece long, sequence_id long, offset long"))
    return pieces.drop("lot").join(places, "piece").drop("piece")
