"""Repair of broken conversations by the cheapest edits, with block tables.

A sound conversation is empty, or has an optional system turn and then user and assistant turns
in alternation, ending with the assistant. Damaged ones are repaired by keeping, deleting and
inserting turns and by changing roles, each at a cost.

What the rest of a conversation costs depends only on where in this pattern it is entered: four
costs, a vector. Up to a common summand there are few such vectors, and a turn has one of nine
kinds. So the step over every block of four turns, from every vector, is computed once (the
method of the Four Russians), and a conversation is read from its end by one look-up per block.
The edits are then traced from its start: each block is expanded backward from the vector behind
it, and the alphabetically first edit that keeps the least cost is taken.

Only a few bytes of each turn are held for a conversation, never its texts; these stream past in
order, so a conversation may be of any length.

Defined cases: a null role or text is empty, which makes an empty turn ``blank``; null turn
numbers come first; turns with equal numbers follow the order of role and text; repeated turns
after the first are duplicates; turns without a conversation id form one conversation; an empty
table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.worker_store import release

REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
#: Turns of a block.
BLOCK = 4
#: Where a conversation can stand: at its start, behind a system, a user or an assistant turn.
#: A turn that is given a role or inserted continues the pattern from there.
WANTED, BEHIND = ("user", "user", "assistant", "user"), (2, 2, 3, 2)
#: Where a kept turn leads, by its role's initial.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "": {}}
#: Kinds of turns: the initial and whether the text breaks off; the last kind has to be deleted.
KINDS = [(initial, cut) for initial in KEPT for cut in (False, True)] + [None]
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)


def with_inserts(costs: list[float]) -> list[float]:
    """Costs from each place if turns may be inserted first."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[BEHIND[s]]) for s, c in enumerate(costs)]
    return costs


def edits(kind: int, after: tuple, place: int) -> Iterator[tuple[str, float, int]]:
    """The edits of a turn at a place, in alphabetical order: initial, cost with all that follows, next place."""
    yield "D", DELETE + after[place], place
    if KINDS[kind]:
        initial, cut = KINDS[kind]
        if place in KEPT[initial]:
            yield "K", UNFINISHED * cut + after[KEPT[initial][place]], KEPT[initial][place]
        yield "R", REROLE + UNFINISHED * cut + after[BEHIND[place]], BEHIND[place]


class BlockTables:
    """Cost vectors and the steps between them, over single turns and over blocks."""

    def __init__(self) -> None:
        end = with_inserts([0, np.inf, np.inf, 0])
        self.vectors, number = [tuple(end)], {tuple(end): 0}
        step, added = [], []
        for vector in self.vectors:  # grows while new vectors are found
            for kind in range(len(KINDS)):
                before = self.before(kind, vector)
                least = min(before)
                known = tuple(c - least for c in before)
                if known not in number:
                    number[known] = len(self.vectors)
                    self.vectors.append(known)
                step.append(number[known])
                added.append(int(least))
        self.step, self.added = (np.array(x, np.int32).reshape(-1, len(KINDS)) for x in (step, added))
        block, cost = self.step, self.added
        for _ in range(BLOCK - 1):  # one more turn before each block
            cost = (cost[:, :, None] + self.added[block]).transpose(0, 2, 1).reshape(len(block), -1)
            block = self.step[block].transpose(0, 2, 1).reshape(len(block), -1)
        self.block, self.cost = block, cost
        self.expanded: dict[tuple, tuple[str, int]] = {}

    @staticmethod
    def before(kind: int, after: tuple) -> list[float]:
        """Costs from each place before a turn, given those behind it."""
        return with_inserts([min(cost for _, cost, _ in edits(kind, after, place)) for place in range(4)])

    def expand(self, after: int, kinds: tuple, place: int) -> tuple[str, int]:
        """The edits of some turns entered at a place, and the place behind them."""
        if (after, kinds, place) not in self.expanded:
            vectors = [after]
            for kind in reversed(kinds):
                vectors.append(int(self.step[vectors[-1], kind]))
            audit, now = "", place
            for kind, number in zip(kinds, reversed(vectors[:-1])):
                behind = self.vectors[number]
                costs = self.before(kind, behind)
                while True:
                    found = next((e for e in edits(kind, behind, now) if e[1] == costs[now]), None)
                    if costs[now] == INSERT + costs[BEHIND[now]] and (not found or found[0] > "I"):
                        audit, now = audit + "I", BEHIND[now]
                        continue
                    audit, now = audit + found[0], found[2]
                    break
            self.expanded[after, kinds, place] = audit, now
        return self.expanded[after, kinds, place]

    def repair(self, kinds: np.ndarray) -> tuple[int, str]:
        """The least cost of a conversation's edits, and the edits' initials."""
        whole = len(kinds) - len(kinds) % BLOCK
        blocks, rest = kinds[:whole].reshape(-1, BLOCK), tuple(kinds[whole:].tolist())
        vector, total = 0, 0
        for kind in reversed(rest):
            total, vector = total + int(self.added[vector, kind]), int(self.step[vector, kind])
        behind = []
        for code in reversed((blocks @ len(KINDS) ** np.arange(BLOCK)[::-1]).tolist()):
            behind.append(vector)
            total, vector = total + int(self.cost[vector, code]), int(self.block[vector, code])
        audit, place = [], 0
        for own, after in [*zip(map(tuple, blocks.tolist()), reversed(behind)), (rest, 0)]:
            part, place = self.expand(after, own, place)
            audit.append(part)
        while self.vectors[0][place]:
            audit.append("I")
            place = BEHIND[place]
        return total + int(self.vectors[vector][0]), "".join(audit)


@lru_cache(1)
def block_tables() -> BlockTables:
    """This process's tables."""
    return BlockTables()


def plain(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns with plain names and types, without null roles and texts."""
    return turns.select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))))


def conversations_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, list[np.ndarray]]]:
    """Each conversation's id and its other columns, which hold no nulls; rows of one id follow one another."""
    key, parts = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        missing = np.array(batch.column(0).is_null())
        ids = np.array(batch.column(0).fill_null(0))
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]]
        starts = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1])]))
        for first, last in zip(starts, [*starts[1:], len(ids)]):
            own = None if missing[first] else int(ids[first])
            if parts and own != key:
                yield key, [np.concatenate(c) for c in zip(*parts)]
                parts = []
            key = own
            parts.append([c[first:last] for c in columns])
    if parts:
        yield key, [np.concatenate(c) for c in zip(*parts)]


AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def audit_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend it.

    Returns ``conv_col``, ``gaps`` (missing turn numbers), the counts of ``blank``, ``duplicate`` and
    ``truncated`` turns (the first fault of each counts) and of ``illegal`` neighbours, the edits' ``cost``,
    and ``audit``: their initials (Delete, Insert, Keep, Rerole) in order.
    """
    names = ["conv", *(column.split()[0] for column in AUDIT.split(", "))]

    def audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        tables, done = block_tables(), []

        def result() -> pa.RecordBatch:
            columns = [pa.array(c, pa.string() if name == "audit" else pa.int64()) for name, c in zip(names, zip(*done))]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for conv, (turn, known, initial, blank, cut, a, b) in conversations_of(batches):
            fault = np.where(blank, BLANK, np.where(cut, TRUNCATED, NO_FAULT))
            order = np.lexsort((b, a))  # stable: the earliest of equal turns comes first
            again = order[1:][(a[order][1:] == a[order][:-1]) & (b[order][1:] == b[order][:-1])]
            fault[again[fault[again] != BLANK]] = DUPLICATE
            kinds = np.where((fault == BLANK) | (fault == DUPLICATE), len(KINDS) - 1, 2 * initial + (fault == TRUNCATED))
            cost, edit = tables.repair(kinds)
            turn = turn[known]
            gaps = int(turn[-1] - turn[0]) + 1 - len(np.unique(turn)) if len(turn) else 0
            follows = initial[:-1] * 4 + initial[1:]
            legal = np.isin(follows, (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1))
            done.append((conv, gaps, *(int((fault == f).sum()) for f in (BLANK, DUPLICATE, TRUNCATED)), int((~legal).sum()), cost, edit))
            if len(done) == 1000:
                yield result()
        if done:
            yield result()

    initial = F.substring("role", 1, 1)
    rows = plain(turns, conv_col, turn_col, role_col, text_col).repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    return rows.select(
        "conv", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("known"),
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("initial"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"),
        F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"),
    ).mapInArrow(audit, f"conv long, {AUDIT}").withColumnRenamed("conv", conv_col)


def repair_conversations(turns: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Carry out the edits of ``audit_conversations`` on the same turns.

    Returns ``conv_col``, ``place`` (from 0), ``role`` and ``text`` of every turn that is left or inserted.
    """
    # a conversation's edits come just before its first turn
    edits_first = audits.select(F.col(conv_col).alias("conv"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                                F.col("audit").alias("text"), F.lit(0).alias("is_turn"))
    both = plain(turns, conv_col, turn_col, role_col, text_col).withColumn("is_turn", F.lit(1)).unionByName(edits_first)
    names = ["conv", "place", "role", "text"]

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        conv, audit, at, place, number, out = None, "", 0, 0, 0, []

        def put(role: str, text: str) -> None:
            nonlocal number
            out.append((conv, number, role, text))
            number += 1

        def inserts() -> None:
            nonlocal at, place
            while at < len(audit) and audit[at] == "I":
                put(WANTED[place], "")
                at, place = at + 1, BEHIND[place]

        for batch in batches:
            for own, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "is_turn", "role", "text"))):
                if not is_turn:
                    conv, audit, at, place, number = own, text, 0, 0, 0
                    inserts()
                    continue
                edit, at = audit[at], at + 1
                if edit == "K":
                    put(role, text)
                    place = KEPT[role[0]][place]
                elif edit == "R":
                    put(WANTED[place], text)
                    place = BEHIND[place]
                inserts()
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string()))], names)
                out.clear()

    return (both.repartition("conv").sortWithinPartitions("conv", "is_turn", "turn", "role", "text").drop("turn")
            .mapInArrow(repair, "conv long, place long, role string, text string").withColumnRenamed("conv", conv_col))


def digest_conversations(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's turns, written ``role:text`` and joined by line breaks, as ``repaired_sha256``."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, own, done = None, None, []

        def result() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), pa.string()))]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, ["conv", "repaired_sha256"])

        for batch in batches:
            for key, line in zip(batch.column("conv").to_pylist(), batch.column("line").to_pylist()):
                if own is None or key != conv:
                    if own:
                        done.append((conv, own.hexdigest()))
                    conv, own = key, hashlib.sha256(line.encode())
                else:
                    own.update(f"\n{line}".encode())
            if done:
                yield result()
        if own:
            done.append((conv, own.hexdigest()))
            yield result()

    return (repaired.select(F.col(conv_col).alias("conv"), "place", F.concat("role", F.lit(":"), "text").alias("line"))
            .repartition("conv").sortWithinPartitions("conv", "place").drop("place")
            .mapInArrow(digest, "conv long, repaired_sha256 string").withColumnRenamed("conv", conv_col))
