"""Conversation repair against a shortest-path search. All dialogues are made up."""

import heapq
import random
from hashlib import sha256

from marquee.llm import dialogue_repair

NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
TURNS = "conv_id long, turn long, role string, text string, audit string"


def shortest(signs):
    """The cheapest edits, and of these the first in ASCII order, by Dijkstra's search."""
    waiting, done = [(0, "", 0, 0)], set()
    while True:
        cost, edits, row, state = heapq.heappop(waiting)
        if row == len(signs) and state in (0, 3):
            return cost, edits
        if (row, state) in done:
            continue
        done.add((row, state))
        ways = [(5, "I", 0, NEXT[state][r]) for r in "ua" if r in NEXT[state]]
        if row < len(signs):
            fault, role = divmod(signs[row], 4)
            ways.append((2, "D", 1, state))
            if fault < 2:
                ways += [(5 * fault, "K", 1, NEXT[state][r]) for r in "sua?"[role] if r in NEXT[state]]
                ways += [(5 * fault + 1, "R", 1, NEXT[state][r]) for r in "ua" if r in NEXT[state]]
        for price, edit, step, to in ways:
            heapq.heappush(waiting, (cost + price, edits + edit, row + step, to))


def test_lookup_by_blocks_equals_shortest_path():
    random.seed(3)
    for _ in range(4000):
        signs = bytes(random.choices(range(12), [3, 5, 5, 1, 1, 1, 1, 1, 1, 1, 1, 1], k=random.randint(0, 11)))
        assert dialogue_repair.cheapest(signs) == shortest(signs)


def test_long_conversation():
    cost, edits = dialogue_repair.cheapest(bytes([1, 2] * 50_001 + [3]))
    assert (cost, edits) == (2, "K" * 100_002 + "D")


def test_report_and_repaired_rows(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi!", "x"), (1, 3, "assistant", "Hello.", "x"),
        (2, 0, "user", "Why?", None), (2, 1, "user", "Why?", None), (2, 2, "user", " \t", None), (2, 4, "tool", "Because.", None),
        (3, 0, "user", "What is", None),
        (4, None, None, None, None), (4, None, "user", "No number.", None),
        (None, 0, "user", "No conversation.", None),
    ]
    given = spark.createDataFrame(rows, TURNS)
    audits = dialogue_repair.audit(given).cache()
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in audits.collect()}
    assert got == {1: (1, 0, 0, 0, 0, 0, "KKK"), 2: (1, 1, 1, 0, 3, 5, "KDDR"), 3: (0, 0, 0, 1, 0, 2, "D"), 4: (0, 1, 0, 0, 1, 4, "DD")}
    repaired = dialogue_repair.repair(given, audits)
    assert sorted(map(tuple, repaired.collect())) == [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 3, "assistant", "Hello."),
        (2, 1, "user", "Why?"), (2, 2, "assistant", "Because.")]
    lines = "system:Be kind.\nuser:Hi!\nassistant:Hello.", "user:Why?\nassistant:Because."
    assert sorted(map(tuple, dialogue_repair.digests(repaired).collect())) == [
        (k + 1, sha256(text.encode()).hexdigest()) for k, text in enumerate(lines)]


def test_inserted_turns(spark):
    turns = [("system", "S."), ("assistant", "A."), ("system", "T."), ("assistant", "B."), ("user", "C."), ("user", "D.")]
    given = spark.createDataFrame([(1, k, role, text, "") for k, (role, text) in enumerate(turns)], TURNS)
    audits = dialogue_repair.audit(given).cache()
    report = audits.first()
    repaired = sorted(map(tuple, dialogue_repair.repair(given, audits).collect()))
    assert (report.cost, report.audit) == shortest(bytes([0, 2, 0, 2, 1, 1]))
    assert [place for _, place, _, _ in repaired] == list(range(1, len(repaired) + 1))
    assert "".join(role[0] for _, _, role, _ in repaired) in ("sua", "ua", "uaua", "suaua", "uauaua")


def test_empty_table(spark):
    given = spark.createDataFrame([], TURNS)
    audits = dialogue_repair.audit(given)
    assert audits.count() == 0 and dialogue_repair.digests(dialogue_repair.repair(given, audits)).count() == 0
