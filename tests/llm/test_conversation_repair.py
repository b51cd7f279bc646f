"""Conversation repair against a search over every edit sequence."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re
from collections import defaultdict

from aisle.llm.conversation_repair import cheapest_audits, conversation_digests, repair_reports, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string, audit int"


def plain_repair(letters: str) -> tuple[int, str]:
    """Cheapest edits, then the least audit, by best-first search over whole audits."""
    queue = [(0, "", 0, "")]  # cost, audit, turns read, roles said
    while queue:
        cost, audit, at, said = heapq.heappop(queue)
        if at == len(letters) and re.fullmatch("(s?(ua)+)?", said):
            return cost, audit
        reply = "a" if said.endswith("u") else "u"
        if audit.count("I") < 4:
            heapq.heappush(queue, (cost + 5, audit + "I", at, said + reply))
        if at < len(letters):
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, said))
            role, extra = letters[at].lower(), 5 * letters[at].isupper()
            if role != "x":
                if role == reply or role == "s" and not said:
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, said + role))
                if role != reply:
                    heapq.heappush(queue, (cost + 1 + extra, audit + "R", at + 1, said + reply))


def test_audits_equal_search():
    pick = random.Random(3)
    strings = ["".join(x) for n in range(4) for x in itertools.product("suaoxSUAO", repeat=n)]
    strings += ["".join(pick.choices("suuaaoxUA", k=pick.randrange(4, 9))) for _ in range(300)]
    costs, audits = cheapest_audits([s.encode() for s in strings])
    assert [(c, a.decode()) for c, a in zip(costs.tolist(), audits)] == [plain_repair(s) for s in strings]


def plain_report(turns: list[tuple]) -> tuple:
    rows = sorted([(t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns])
    seen, letters, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for *_, role, text in rows:
        solid = text.rstrip(" \t\n\v\f\r")
        fault = ("blank" if not solid else "duplicate" if (role, text) in seen
                 else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
        if fault:
            faults[fault] += 1
    numbers = {t for t, *_ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = plain_repair(letters)
    said, left = [], iter(rows)
    for edit in audit:
        reply = "assistant" if said and said[-1][0][:1] == "u" else "user"
        row = next(left) if edit != "I" else None
        if edit != "D":
            said.append((reply if edit != "K" else row[2], row[3] if row else ""))
    return gaps, *faults.values(), illegal, cost, audit, said


def test_reports_and_turns_equal_plain_repair(spark):
    # Chat turns made up for this test.
    pick = random.Random(4)
    texts = ["Hi.", "Why?", "Well", "Well \n", "", None, " ", "\t\v", "So it is!", "No. ", "é", "same start " * 8 + "a.", "same start " * 8 + "b."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool", "User"]
    turns = [(conv, pick.choice([None, *range(8)]), pick.choice(roles), pick.choice(texts), "x", 1)
             for conv in [*range(60), None] for _ in range(pick.randrange(1, 8))]
    turns += [(100, k, "user" if k % 2 else "assistant", "Long. " * 20_000 + f"{k}.", "x", 1) for k in range(1, 7)]
    table = spark.createDataFrame(turns, SCHEMA).repartition(5)
    expected = defaultdict(list)
    for conv, *turn, _, _ in turns:
        expected[conv].append(turn)
    expected = {conv: plain_report(rows) for conv, rows in expected.items()}
    reports = repair_reports(table)
    assert {r.conv_id: tuple(r)[1:] for r in reports.collect()} == {c: x[:-1] for c, x in expected.items()}
    repaired = repaired_turns(table, reports)
    found = defaultdict(dict)
    for r in repaired.collect():
        found[r.conv_id][r.place] = (r.role, r.text)
    assert {c: [x[k] for k in range(len(x))] for c, x in found.items()} == {c: x[-1] for c, x in expected.items() if x[-1]}
    assert {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()} == {
        c: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in x[-1]).encode()).hexdigest() for c, x in expected.items() if x[-1]}


def test_long_conversation_and_empty_table(spark):
    said = ["user", "assistant"] * 40_000
    table = spark.createDataFrame([(1, k, r, f"Turn {k}.", None, 1) for k, r in enumerate(said[:-1])], SCHEMA)
    report = repair_reports(table).first()
    assert (report.cost, len(report.audit), report.duplicate) == (2, len(said) - 1, 0) and report.audit.count("D") == 1
    empty = table.limit(0)
    assert conversation_digests(repaired_turns(empty, repair_reports(empty))).count() == 0
