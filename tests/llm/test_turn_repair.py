"""Conversation repair against a search through all edits. All turns here are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

import numpy as np

from ledgerline.llm import turn_repair as tr

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(kinds: list[int]) -> tuple[int, str]:
    """The first sound result in order of cost, then of the edits' initials."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(kinds) and SOUND.fullmatch(roles):
            return cost, audit
        for role in "ua":
            if len(audit) < len(kinds) + 4 and re.fullmatch(r"s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + 5, audit + "I", at, roles + role))
        if at < len(kinds):
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles))
            if tr.KINDS[kinds[at]]:
                initial, cut = tr.KINDS[kinds[at]]
                for edit, role, price in (("K", initial, 0), ("R", "u", 1), ("R", "a", 1)):
                    if role and re.fullmatch(r"s?(ua)*u?", roles + role):
                        heapq.heappush(queue, (cost + price + 5 * cut, audit + edit, at + 1, roles + role))
    raise AssertionError


def test_edits_are_the_cheapest():
    rng, tables = random.Random(2), tr.block_tables()
    for n in [*range(8)] * 60:
        kinds = [rng.randrange(9) for _ in range(n)]
        assert tables.repair(np.array(kinds, np.int64)) == cheapest(kinds), kinds


def test_repaired_conversations_are_sound(spark):
    rng, rows = random.Random(3), []
    for conv in range(300):
        for turn in range(rng.choice([1, 2, 5, 9, 40])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            rows.append((conv if conv else None, rng.choice([turn, turn, turn + 1, None]), role, rng.choice([None, "", " \n", "Yes.", "No! ", "and then", f"Turn {turn}.", "why?\n"]), 7))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int").repartition(6)
    audits = tr.audit_conversations(turns)
    fixed = tr.repair_conversations(turns, audits)
    result, left = {r.conv_id: r for r in audits.collect()}, {}
    for r in sorted(fixed.collect(), key=lambda r: r.place):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    by_conv = {}
    for conv, turn, role, text, _ in rows:
        by_conv.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    assert set(result) == set(by_conv)
    for conv, own in by_conv.items():
        own.sort()
        seen, faults, kinds = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
        for *_, role, text in own:
            end = text.rstrip(" \t\n\v\f\r")
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else ""
            seen.add((role, text))
            if fault:
                faults[fault] += 1
            initial = role[:1] if role[:1] in ("s", "u", "a") else ""
            kinds.append(8 if fault in ("blank", "duplicate") else 2 * ["s", "u", "a", ""].index(initial) + (fault == "truncated"))
        numbers = [t for known, t, *_ in own if known]
        initials = [role[:1] for *_, role, _ in own]
        r = result[conv]
        assert {k: r[k] for k in faults} == faults
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert r.illegal == sum(x + y not in ("su", "ua", "au") for x, y in zip(initials, initials[1:]))
        assert (r.cost, r.audit) == tr.block_tables().repair(np.array(kinds))
        assert SOUND.fullmatch("".join(role[0] for role, _ in left.get(conv, [])))
        kept = iter(left.get(conv, []))
        place = iter(own)
        for edit in r.audit:
            if edit == "I":
                assert next(kept)[1] == ""
                continue
            *_, role, text = next(place)
            if edit != "D":
                assert next(kept) in ([(role, text)] if edit == "K" else [("user", text), ("assistant", text)])
        assert next(kept, None) is None
    assert tr.digest_conversations(fixed).count() == len(left)
    assert tr.audit_conversations(turns.limit(0)).collect() == []
