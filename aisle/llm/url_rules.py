"""Verdicts on page addresses by wildcard rules, all of them simulated at once over each address.

A rule is a glob over the canonical address: a dot, the host in lower case, the
path and the query, as in ``.www.example.com/en/shop?page=2``. The dot lets
``*.example.com/`` mean the host and its subdomains. In a glob, ``?`` is one
character and ``*`` any run of characters, both within the host or within one
path segment; ``**`` is any run at all; a backslash takes the next character as it is.

All globs together form one bit-parallel automaton: every glob has one bit for
each number of pieces it may have matched so far, packed into 64-bit words. A byte
of the address moves all of them with a shift and two masks, and a batch of
addresses moves in step. The cost is that of one pass over the address bytes,
times the number of mask words.

Of the matching host rules the longest decides. Addresses that no host rule covers
are judged by the longest matching glob of ``JUNK``, and are allowed without one.

Rows: a null address, or one without ``://``, has an empty host and path and is
allowed. Copies are judged alike, very long addresses in full, and an empty table
gives an empty result. All columns are kept; result columns replace those of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aisle.llm.rows import put_back, schema_with, set_aside, text_slices, texts

ALLOW, BLOCK = "allow", "block"

_ALL = np.ones(256, dtype=bool)
_NONE = np.zeros(256, dtype=bool)
_SEGMENT = _ALL.copy()
_SEGMENT[list(b"/?")] = False
_INNER = _NONE.copy()  # bytes after the first of a UTF-8 character
_INNER[0x80:0xC0] = True


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host, its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return "*." + "".join("\\" + c if c in "*?\\" else c for c in self.name) + "**"


HOST_RULES = (HostRule("com", "/", ALLOW), HostRule("example.com", "/en/", BLOCK),
              HostRule("www.example.com", "/en/", ALLOW), HostRule("net", "/es/", BLOCK), HostRule("net", "/fr/", BLOCK))

#: Hosts and paths of gambling, adult, pill, spam and advertising pages, and names that only look like them.
JUNK = {
    "*casino**": BLOCK, "*poker**": BLOCK, "*.bets**": BLOCK, "*-bets.**": BLOCK, "*betting**": BLOCK,
    "*porn**": BLOCK, "*xxx**": BLOCK, "*.adult-**": BLOCK, "*escort**": BLOCK,
    "*.adult-education**": ALLOW, "*.adult-learning**": ALLOW,
    "*-pills.**": BLOCK, "*viagra**": BLOCK, "*spam**": BLOCK, "*antispam**": ALLOW, "*anti-spam**": ALLOW,
    "*.ads.**": BLOCK, "*.ads-**": BLOCK, "*adserver**": BLOCK, "*.doorway-**": BLOCK, "**/wp-login.php**": BLOCK,
}


def _pieces(glob: str) -> Iterator[tuple[np.ndarray | None, np.ndarray]]:
    """The glob as (bytes that move on, or None to stay; bytes that are skipped there)."""
    k = 0
    while k < len(glob):
        c = glob[k]
        if c == "*":
            wide = glob.startswith("**", k)
            k += 1 + wide
            yield None, _ALL if wide else _SEGMENT
            continue
        k += 1
        if c == "?":
            yield _SEGMENT & ~_INNER, _INNER
            continue
        if c == "\\" and k < len(glob):
            c, k = glob[k], k + 1
        for byte in c.encode():
            yield np.arange(256) == byte, _NONE


class GlobAutomaton:
    """Whole-string matching of many globs at once."""

    def __init__(self, globs: Sequence[str]) -> None:
        moves, skips, self.first, self.last = [], [], [], []
        for glob in globs:
            self.first.append(len(moves))
            moves.append(_NONE)
            skips.append(_NONE)
            for move, skip in _pieces(glob):
                if move is None:
                    skips[-1] = skips[-1] | skip
                else:
                    moves.append(move)
                    skips.append(skip)
            self.last.append(len(moves) - 1)
        self.words = max(1, -(-len(moves) // 64))
        self.move, self.skip = self._masks(moves), self._masks(skips)

    def _masks(self, states: list[np.ndarray]) -> np.ndarray:
        """One row of mask words per byte value: bit j says whether state j takes that byte."""
        bits = np.zeros((256, self.words * 64), dtype=np.uint8)
        if states:
            bits[:, :len(states)] = np.array(states).T
        return np.packbits(bits, axis=1, bitorder="little").view("<u8").astype(np.uint64)

    def matches(self, strings: list[bytes]) -> np.ndarray:
        """(strings, globs) booleans."""
        data = np.frombuffer(b"".join(strings), dtype=np.uint8)
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        order = np.argsort(-sizes, kind="stable")  # those still being read come first
        begin = (np.cumsum(sizes) - sizes)[order]
        running = len(strings) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right")
        state = np.zeros((len(strings), self.words), dtype=np.uint64)
        for bit in self.first:
            state[:, bit // 64] |= np.uint64(1 << bit % 64)
        one, top = np.uint64(1), np.uint64(63)
        for step, n in enumerate(running.tolist()):
            byte, now = data[begin[:n] + step], state[:n]
            ahead = now << one
            ahead[:, 1:] |= now[:, :-1] >> top
            state[:n] = ahead & self.move[byte] | now & self.skip[byte]
        found = np.empty((len(strings), len(self.last)), dtype=bool)
        for k, bit in enumerate(self.last):
            found[order, k] = state[:, bit // 64] >> np.uint64(bit % 64) & one
        return found


def _longest_first(rules: list[tuple[str, str, str]]) -> list[tuple[str, str, str]]:
    return sorted(rules, key=lambda r: -len(r[0]))


def _judge(host_rules: Sequence[HostRule], junk: dict[str, str]):
    listed = _longest_first([(r.name, r.verdict, r.glob) for r in host_rules])
    others = _longest_first([(glob, verdict, glob) for glob, verdict in junk.items()])
    # One more column that always matches: what holds without any rule.
    names = pa.array([*[name for name, *_ in listed], None], pa.string())
    verdicts = pa.array([*[r[1] for r in listed + others], ALLOW], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton([glob for *_, glob in listed + others])
        for part in text_slices(batches, "_address"):
            found = automaton.matches(texts(part, "_address"))
            first = np.hstack([found, np.ones((part.num_rows, 1), dtype=bool)]).argmax(axis=1)
            rest = part.drop_columns(["_address"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, names.take(pa.array(np.minimum(first, len(listed)))), verdicts.take(pa.array(first))],
                [*rest.schema.names, "_rule", "_verdict"])
    return run


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def judge_addresses(pages: DataFrame, column: str = "url", host_rules: Sequence[HostRule] = HOST_RULES,
                    junk: dict[str, str] | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, the host ``rule`` that decided (or null) and the ``verdict``."""
    aside = set_aside(pages, column)
    url = F.coalesce(F.col(column), F.lit(""))
    at = F.instr(url, "://")
    after = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    parted = aside.withColumns({
        "_host": _ascii_lower(F.regexp_extract(after, r"^[^/?#]*", 0)),
        "_path": F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)})
    parted = parted.withColumn("_address", F.concat(
        F.lit("."), "_host", "_path", F.regexp_extract(after, r"^[^?#]*(\?[^#]*)", 1)))
    schema = schema_with(parted.drop("_address"), _rule="string", _verdict="string")
    return put_back(parted.mapInArrow(_judge(host_rules, JUNK if junk is None else junk), schema).withColumnsRenamed(
        {"_host": "host", "_path": "path", "_rule": "rule", "_verdict": "verdict"}))
