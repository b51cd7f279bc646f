"""Cheapest repair of chat conversations, with an audit of every edit.

A repaired conversation has an optional system turn, then user and assistant turns
in alternation, ended by the assistant; or no turn at all. Turns are kept (K),
given another role (R), deleted (D) or inserted without text (I). Blank turns and
repeats of an earlier turn must go; a turn that breaks off can stay at a price.

Each turn becomes one letter that says what may be done with it, so a conversation is
a string no longer than its audit. Many conversations are solved in step: first the
least cost from every place and dialogue state to the end, from the last turn on. The
edits that keep to the least cost then form a graph in which an edit leads to one next
node. Its nodes are ranked by the first 1, 2, 4, ... edits of their least audit, the
pointer to the node behind those edits doubling each time. Conversations of equal rank
have equal audits, and one path, followed through the doubled pointers, serves them all.

Texts are not gathered for this. They meet the audit in a second pass that streams
the sorted turns of a conversation, however many there are, in bounded memory.

Rows: nulls in role and text count as one space, so such a text is blank. Turns are
ordered by turn (nulls first), then role, then text. Copies of a turn are repeats. A
null conv_id is a conversation of its own. Other columns are not carried, as inserted
turns have none. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aisle.llm.rows import text_slices, texts

WHITE = " \t\n\x0b\x0c\r"

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: Letters of the audit in the order that settles ties; 0 ends an audit.
EDITS = np.frombuffer(b"\0DIKR", np.uint8)
_END, _D, _I, _K, _R = range(5)

#: Dialogue states: nothing said yet, or the role that spoke last.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_REPLY = np.array([_USER, _USER, _ASSISTANT, _USER])  # who speaks next

#: Turns solved together in a task (one longer conversation goes alone).
SOLVED_TURNS = 1 << 17

_NEVER = 1 << 40


def _least_costs(role: np.ndarray, gone: np.ndarray, extra: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Least cost to the end from each place (a row) and dialogue state (a column).

    A conversation of n turns has the n + 1 places from ``first`` on.
    """
    cost = np.full((len(role), 4), _NEVER, dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    last = (first + sizes)[order]
    cost[last] = [0, 2 * INSERT, INSERT, 0]
    running = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(1, sizes.max(initial=0) + 1))
    for step, n in enumerate(running.tolist(), 1):
        at = last[:n] - step
        after, who = cost[at + 1], role[at]
        best = after + DELETE
        stay = np.where(gone[at], _NEVER, extra[at])[:, None]
        speak = after[:, _REPLY] + stay + REROLE * (who[:, None] != _REPLY)
        best = np.minimum(best, speak)
        best[:, _START] = np.minimum(best[:, _START], np.where(who == _SYSTEM, after[:, _SYSTEM] + stay[:, 0], _NEVER))
        best = np.minimum(best, best[:, _REPLY] + INSERT)
        cost[at] = np.minimum(best, best[:, _REPLY] + INSERT)
    return cost


def cheapest_audits(letters: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Cost and least audit of conversations given as one letter per turn.

    The letter is the initial of the role (``o`` for others), in upper case if the text
    breaks off, or ``x`` for a turn that must go.
    """
    sizes = np.fromiter(map(len, letters), np.int64, len(letters))
    data = np.frombuffer(b"".join(x + b"$" for x in letters), np.uint8)
    first = np.cumsum(sizes + 1) - sizes - 1
    lower = data | 32
    role = np.select([lower == ord("s"), lower == ord("u"), lower == ord("a")], [_SYSTEM, _USER, _ASSISTANT], -1)
    gone, extra, end = data == ord("x"), np.where(data < 96, TRUNCATED, 0), data == ord("$")
    cost = _least_costs(role, gone, extra, sizes, first)

    # Of the edits that keep to the least cost, each node takes the first by letter.
    place, state = np.arange(len(data))[:, None], np.arange(4)[None, :]
    after = np.vstack([cost[1:], np.full((1, 4), _NEVER)])
    after[end] = _NEVER
    stay = np.where(gone, _NEVER, extra)[:, None]
    same = role[:, None] == _REPLY
    opening = (role == _SYSTEM)[:, None] & (state == _START) & (cost == after[:, [_SYSTEM]] + stay)
    reply = after[:, _REPLY] + stay
    choices = [(end[:, None] & (cost == 0), _END, place, state),
               (cost == after + DELETE, _D, place + 1, state),
               (cost == cost[:, _REPLY] + INSERT, _I, place, _REPLY[None, :]),
               (opening, _K, place + 1, _SYSTEM),
               (same & (cost == reply), _K, place + 1, _REPLY[None, :]),
               (~same & (cost == reply + REROLE), _R, place + 1, _REPLY[None, :])]
    taken = [c[0] for c in choices]
    edit = np.select(taken, [c[1] for c in choices], _END).ravel()
    following = np.select(taken, [c[2] * 4 + c[3] for c in choices], place * 4 + state).ravel()

    rank, length, ahead = edit.astype(np.int64), (edit != _END).astype(np.int64), following
    while edit[ahead].any():
        rank = np.unique(rank * (rank.max() + 1) + rank[ahead], return_inverse=True)[1]
        length, ahead = length + length[ahead], ahead[ahead]
    start = first * 4 + _START
    _, chosen, audit_of = np.unique(rank[start], return_index=True, return_inverse=True)

    size = length[start[chosen]]
    begin = np.cumsum(size) - size
    step = np.arange(size.sum()) - np.repeat(begin, size)
    node, ahead = np.repeat(start[chosen], size), following
    for bit in range(int(size.max(initial=0)).bit_length()):
        moved = step >> bit & 1 == 1
        node[moved] = ahead[node[moved]]
        ahead = ahead[ahead]
    path = EDITS[edit[node]].tobytes()
    audits = [path[a:a + n] for a, n in zip(begin.tolist(), size.tolist())]
    return cost.ravel()[start], [audits[k] for k in audit_of.tolist()]


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "letters", SOLVED_TURNS):
        cost, audits = cheapest_audits(texts(part, "letters"))
        rest = part.drop_columns(["letters"])
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(cost), pa.array(audits, pa.binary()).cast(pa.string())],
                                         [*rest.schema.names, "cost", "audit"])


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns without nulls in role and text, and short columns that order turns of one number by text."""
    filled = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return filled.withColumns({"head": F.substring("text", 1, 64), "digest": F.md5("text")})


_ORDER = ["turn", "role", "head", "digest"]


def repair_reports(conversations: DataFrame) -> DataFrame:
    """Faults, least repair cost and audit of each conversation.

    Columns: conv_id, gaps (missing turn numbers), blank, duplicate, truncated (turns by
    their first fault), illegal (neighbours whose roles don't follow), cost, audit.
    """
    last = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    turns = _turns(conversations).select(
        "conv_id", *_ORDER, (last == "").alias("blank"), (~last.isin(*".!?")).alias("open"), F.substring("role", 1, 1).alias("initial"))
    said = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    turns = turns.withColumn("repeat", F.row_number().over(said) > 1)
    told = Window.partitionBy("conv_id").orderBy(*_ORDER, "repeat")
    letter = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("o")
    turns = turns.withColumns({
        "place": F.row_number().over(told),
        "letter": F.when(F.col("blank") | F.col("repeat"), "x").when(F.col("open"), F.upper(letter)).otherwise(letter),
        "new_number": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(told)),
        "follows": F.concat(F.lag("initial").over(told), "initial").isin("su", "ua", "au")})
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x["letter"])
    reports = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_number"), F.lit(0)).cast("long").alias("gaps"),
        F.count_if("blank").alias("blank"),
        F.count_if(~F.col("blank") & F.col("repeat")).alias("duplicate"),
        F.count_if(~F.col("blank") & ~F.col("repeat") & F.col("open")).alias("truncated"),
        F.count_if(~F.col("follows")).alias("illegal"),
        F.array_join(in_order, "").alias("letters"))
    schema = reports.drop("letters").schema.add("cost", "long").add("audit", "string")
    return reports.mapInArrow(_solve, schema)


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply audits to sorted turns; a conversation's audit comes before its turns."""
    audit, at, place, reply = "", 0, 0, "user"
    for batch in batches:
        out = []
        for conv_id, new_audit, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")]):
            said = []
            if new_audit is not None:
                audit, at, place, reply = new_audit, 0, 0, "user"
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    said.append((role if edit == "K" else reply, text))
                    reply = "assistant" if said[0][0].startswith("u") else "user"
            while audit.startswith("I", at):
                said.append((reply, ""))
                at, reply = at + 1, "assistant" if reply == "user" else "user"
            out += [(conv_id, place + k, *turn) for k, turn in enumerate(said)]
            place += len(said)
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[k] for row in out], kind)
             for k, kind in enumerate([batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()])],
            ["conv_id", "place", "role", "text"])


def repaired_turns(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns after the edits of ``repair_reports``: conv_id, place (from 0), role, text.

    The turns of a conversation lie together and in order within a partition.
    """
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    both = reports.select("conv_id", "audit").unionByName(turns, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER)
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(
        _edit, f"conv_id {kind}, place long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_id, digest = None, None
    for batch in batches:
        done = []
        for of, place, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if place == 0:
                if digest:
                    done.append((conv_id, digest.hexdigest()))
                conv_id, digest = of, hashlib.sha256()
            digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
        kind = batch.schema.field("conv_id").type
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], kind), pa.array([x[1] for x in done], pa.string())],
                                         ["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv_id], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from ``repaired_turns`` as it returns them.

    A conversation without turns has no row.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digest, f"conv_id {kind}, sha256 string")
