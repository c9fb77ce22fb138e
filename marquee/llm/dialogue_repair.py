"""Cheapest repair of the turn structure of conversations.

A conversation should be empty, or an optional system turn followed by pairs of a user and
an assistant turn. Rows may be kept (cost 0), given the role of user or assistant (1),
deleted (2), and turns without text inserted (5); a truncated row that stays costs 5 more.
Blank rows and repeated ones must go.

For each state of the conversation so far there is a least cost to repair the rest. One
row turns these costs into those of the row before. Up to a constant they take few
different values, so the change made by every possible block of BLOCK rows is worked out
once (the method of the Four Russians). A conversation is then a walk from its end by one
lookup per block. To name the edits, each block is expanded backward from the costs at
its end, and edits are chosen forward, the alphabetically first among the cheapest.

Scale: two passes over rows sorted by conversation, both as streams. The first sees one
short row per turn and holds one byte of it; the second puts texts out as they come. So a
conversation of any length passes through a task without being held there.

Defined results: null roles and texts read as one space; turns without a number come
first; rows of one turn are taken by role, then text. Other roles than system, user and
assistant are told by their initial, like these.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WHITE = " \t\n\x0b\f\r"
BLOCK = 4
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
FINE, CUT, GONE = 0, 1, 2  # what is wrong with a row: nothing, truncated, must be deleted
ROLES = "sua"  # the initials that count; a row's sign is 4 * fault + role, with 3 for other roles
SIGNS = 13  # the last stands for no row, to fill up blocks
NAMES = {"u": "user", "a": "assistant"}
# What may follow nothing, a system turn, a user turn and an assistant turn, as role -> state.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
INSERTED = (2, 2, 3, 2)
AT_END = (0, 2 * INSERT, INSERT, 0)
LAST_EDITS = ("", "II", "I", "")


def _moves(sign: int, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of everything that uses up a row, by edit."""
    fault, role = divmod(sign, 4)
    yield "D", DELETE, state
    if fault != GONE:
        extra = TRUNCATED if fault == CUT else 0
        kept = FOLLOWS[state].get(ROLES[role:role + 1])
        if kept is not None:
            yield "K", extra, kept
        yield "R", RELABEL + extra, INSERTED[state]


def _before(after: tuple[int, ...], sign: int) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Costs before a row from those after it, and for each state the edits and the next state."""
    if sign == SIGNS - 1:
        return after, tuple(("", state) for state in range(4))
    costs = [min(cost + after[to] for _, cost, to in _moves(sign, state)) for state in range(4)]
    for _ in range(3):  # insertions may follow each other
        costs = [min(c, INSERT + costs[INSERTED[state]]) for state, c in enumerate(costs)]
    chosen = []
    for state in range(4):
        edits = ""
        while True:
            options = [(edit, to) for edit, cost, to in _moves(sign, state) if cost + after[to] == costs[state]]
            if INSERT + costs[INSERTED[state]] == costs[state]:
                options.append(("I", -1))
            edit, to = min(options)
            edits += edit
            if edit != "I":
                break
            state = INSERTED[state]
        chosen.append((edits, to))
    return tuple(costs), tuple(chosen)


@cache
def _tables():
    """Per normalised cost vector: (edits of each sign), (next vector, cost) of each sign and each block."""
    found, waiting = {AT_END: 0}, deque([AT_END])
    steps, edits = [], []
    while waiting:
        after = waiting.popleft()
        row, chosen = [], []
        for sign in range(SIGNS):
            costs, choice = _before(after, sign)
            vector = tuple(c - min(costs) for c in costs)
            if vector not in found:
                found[vector] = len(found)
                waiting.append(vector)
            row.append((found[vector], min(costs)))
            chosen.append(choice)
        steps.append(row)
        edits.append(chosen)
    vectors = list(found)
    step = np.array(steps)  # (vector, sign, [next, cost])
    after, cost = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), int)
    for _ in range(BLOCK):  # one more row in front of all blocks so far
        cost = (cost[:, None, :] + step[after, :, 1].transpose(0, 2, 1)).reshape(len(vectors), -1)
        after = step[after, :, 0].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, edits, steps, after.tolist(), cost.tolist()


def cheapest(signs: bytes) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair of one conversation."""
    vectors, edits, steps, jump, cost = _tables()
    codes = np.full(-(-len(signs) // BLOCK) * BLOCK, SIGNS - 1)
    codes[:len(signs)] = np.frombuffer(signs, np.uint8)
    blocks = codes.reshape(-1, BLOCK) @ SIGNS ** np.arange(BLOCK)[::-1]
    at, total, ends = 0, 0, bytearray(len(blocks)) if len(vectors) < 256 else [0] * len(blocks)
    for k in range(len(blocks) - 1, -1, -1):
        ends[k] = at
        block = blocks[k]
        total += cost[at][block]
        at = jump[at][block]
    total += vectors[at][0]
    state, out = 0, []
    for k, end in enumerate(ends):
        rows = codes[k * BLOCK:(k + 1) * BLOCK].tolist()
        after = [end]
        for sign in rows[:0:-1]:
            after.append(steps[after[-1]][sign][0])
        for sign, vector in zip(rows, reversed(after)):
            letters, state = edits[vector][sign][state]
            out.append(letters)
    return total, "".join(out) + LAST_EDITS[state]


def _order(*first: str) -> list[Column]:
    return [F.asc(c) for c in first] + [F.asc_nulls_first("turn"), F.asc("role"), F.asc("head"), F.asc("digest")]


def _readable(conversations: DataFrame) -> DataFrame:
    """The rows with `head` and `digest`, which stand for their text where rows are compared."""
    full = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                F.coalesce("text", F.lit(" ")).alias("text"))
    return full.withColumn("head", F.substring("text", 1, 64)).withColumn(
        "digest", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))


def _judged(rows: DataFrame) -> DataFrame:
    """One short row per turn: its place, its fault and its sign."""
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    role = F.coalesce(*[F.when(F.startswith("role", F.lit(r)), k) for k, r in enumerate(ROLES)], F.lit(3))
    short = rows.select("conv_id", "turn", "role", "head", "digest", (last == "").alias("blank"),
                        (~last.isin(*".!?")).alias("cut"), role.alias("initial"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("blank"), "blank").when(earlier, "duplicate").when(F.col("cut"), "truncated")
    judged = short.withColumn("fault", fault)
    code = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", CUT).otherwise(FINE)
    return judged.withColumn("sign", (4 * code + F.col("initial")).cast("byte"))


def _by_conversation(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions(*_order("conv_id", *first))


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations with their edits, from signs that come conversation by conversation."""
    legal = {b"su", b"ua", b"au"}
    letters = (ROLES + "?") * 3

    def report(conv_id: int, signs: bytes) -> tuple:
        cost, audit = cheapest(signs)
        roles = signs.translate(bytes(letters.encode() + bytes(256 - len(letters))))
        pairs = len(signs) - 1 - sum(roles.count(p) for p in legal)  # no such pair overlaps itself
        return conv_id, pairs, cost, audit

    last, held = None, bytearray()
    for batch in batches:
        ids = batch.column("conv_id").to_numpy(zero_copy_only=False)
        signs = batch.column("sign").to_numpy().astype(np.uint8)
        if not len(ids):
            continue
        cuts = np.append(0, np.flatnonzero(ids[1:] != ids[:-1]) + 1)
        out = []
        for begin, end in zip(cuts.tolist(), np.append(cuts[1:], len(ids)).tolist()):
            if held and ids[begin] != last:
                out.append(report(last, bytes(held)))
                held = bytearray()
            last = ids[begin]
            held += signs[begin:end].tobytes()
        if out:
            yield _report_batch(out)
    if held:
        yield _report_batch([report(last, bytes(held))])


def _report_batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, illegal, cost, audit = zip(*rows)
    return pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, pa.int64()), "illegal": pa.array(illegal, pa.int64()),
                                       "cost": pa.array(cost, pa.int64()), "audit": pa.array(audit, pa.string())})


def audit(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how it is repaired at the least cost.

    conversations: (conv_id, turn, role, text). Returns conv_id; gaps, the numbers missing
    between its turns; blank, duplicate and truncated, its rows by their first fault;
    illegal, its pairs of neighbours that may not follow each other; cost; audit, one
    letter per edit (Keep, Relabel, Delete, Insert).
    """
    rows = _judged(_readable(conversations.where("conv_id IS NOT NULL")))
    edits = _by_conversation(rows.select("conv_id", "turn", "role", "head", "digest", "sign")).select(
        F.col("conv_id").cast("long").alias("conv_id"), "sign").mapInArrow(
        _audited, "conv_id long, illegal long, cost long, audit string")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    counts = rows.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *faults)
    return counts.join(edits, "conv_id")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies each conversation's edits, which come before its rows."""
    edits, at, state, place = "", 0, 0, 0
    for batch in batches:
        out: list[tuple] = []

        def put(role: str, text: str) -> None:
            nonlocal state, place
            state, place = FOLLOWS[state][role[0]], place + 1
            out.append((conv_id, place, role, text))

        def insert() -> None:
            nonlocal at
            while edits[at:at + 1] == "I":
                put(NAMES["a" if state == 2 else "u"], "")
                at += 1

        for conv_id, letters, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if letters is not None:
                edits, at, state, place = letters, 0, 0, 0
                continue
            insert()
            edit = edits[at]
            at += 1
            if edit != "D":
                put(role if edit == "K" else NAMES["a" if state == 2 else "u"], text)
            if edits[at:at + 1] == "I" and not edits[at:].strip("I"):
                insert()  # nothing but insertions is left
        if out:
            yield pa.RecordBatch.from_pydict(dict(zip(("conv_id", "place", "role", "text"), map(list, zip(*out)))))


def repair(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the repaired conversations, each in order in one partition.

    audits: what `audit` returns for the same conversations.
    """
    rows = _readable(conversations.where("conv_id IS NOT NULL")).withColumn("audit", F.lit(None).cast("string"))
    both = audits.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True).withColumn(
        "is_row", F.col("audit").isNull())
    return _by_conversation(both, "is_row").select(F.col("conv_id").cast("long").alias("conv_id"), "audit", "role", "text").mapInArrow(
        _repaired, "conv_id long, place long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the hash of each conversation's lines `role:text`.

    repaired: straight from `repair`, so that lines are hashed as they pass.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, sha256()
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != last:
                    if last is not None:
                        out.append((last, state.hexdigest()))
                    last, state = conv_id, sha256(f"{role}:{text}".encode())
                else:
                    state.update(f"\n{role}:{text}".encode())
            if out:
                yield pa.RecordBatch.from_pydict({"conv_id": [c for c, _ in out], "repaired_sha256": [d for _, d in out]})
        if last is not None:
            yield pa.RecordBatch.from_pydict({"conv_id": [last], "repaired_sha256": [state.hexdigest()]})
    return repaired.mapInArrow(run, "conv_id long, repaired_sha256 string")
