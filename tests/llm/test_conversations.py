"""Conversation repair against a search over all edits, on small made-up conversations."""

import hashlib
import heapq
import random

from sensorflow.llm import jobs
from sensorflow.llm.conversations import cheapest_repair, repair_conversations

MOVES = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def searched(kinds):
    """The cheapest edits, then the first in alphabetical order, by a shortest-path search over whole edit lists."""
    queue, done = [(0, "", "", 0)], set()
    while queue:
        cost, audit, last, at = heapq.heappop(queue)
        if at == len(kinds) and last in ("", "a"):
            return cost, audit
        if (last, at) in done:
            continue
        done.add((last, at))
        for role in "ua":
            if (last, role) in MOVES:
                heapq.heappush(queue, (cost + 3, audit + "I", role, at))
        if at == len(kinds):
            continue
        heapq.heappush(queue, (cost + 4, audit + "D", last, at + 1))
        kind = kinds[at]
        if kind != "x":
            cut = 3 * (kind in "SUA_")
            for role in "sua":
                if (last, role) in MOVES and (role == kind.lower() or role != "s"):
                    same = role == kind.lower()
                    heapq.heappush(queue, (cost + cut + 3 * (not same), audit + ("K" if same else "R"), role, at + 1))


def test_cells_hold_the_cheapest_edits():
    rng = random.Random(1)
    for size in [0, 1, 2, 3, 5, 8, 13, 40]:
        for _ in range(60):
            kinds = "".join(rng.choices("suaSUA-_x", [2, 8, 8, 1, 3, 3, 1, 1, 2], k=size))
            assert (cheapest_repair(kinds)[:2] if kinds else (0, "")) == searched(kinds)


# Made-up chat turns with every fault, ties, missing values, a repeated row and a conversation without id.
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello. How are"), (1, 3, "user", "Fine."),
         (1, 6, "user", "Fine."), (2, None, "user", "Hi!"), (2, 4, "assistant", None), (2, 4, "assistant", " \t"),
         (3, 7, None, "What?"), (3, 8, "", "No."), (4, 1, "assistant", "Yes."), (None, 2, "user", "Well."), (None, 3, "assistant", "Good. ")]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_repaired_conversations(spark):
    turns = spark.createDataFrame([(*t, 0, "x") for t in TURNS], SCHEMA + ", n int, key string")
    report, repaired = repair_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {1: (2, 0, 1, 1, 1, 10, "KKKKDI"), 2: (0, 2, 0, 0, 1, 11, "KDDI"),
                     3: (0, 0, 0, 0, 1, 6, "RR"), 4: (0, 0, 0, 0, 0, 3, "IK"), None: (0, 0, 0, 0, 0, 0, "KK")}
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[3] == ["user:What?", "assistant:No."] and lines[4] == ["user:", "assistant:Yes."]
    ids = turns.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    rows = {r.conv_id: r for r in jobs.conversation_repairs(turns, ids).collect()}
    assert {i: r.repaired_sha256 for i, r in rows.items()} == {
        i: hashlib.sha256("\n".join(lines.get(i, [])).encode()).hexdigest() for i in (1, 2, 3, 4, 9, None)}
    assert tuple(rows[9])[1:8] == (0, 0, 0, 0, 0, 0, "")


def test_empty_table(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.collect() == [] and repaired.collect() == []
