"""Status periods of documents against a plain replay, and snapshot merges that write changes only."""

from __future__ import annotations

import datetime as dt
import os
import random

from ledgerline.operators.changes import document_status_periods

from .compare import shuffled

EVENT = "table_name string, name string, seq long, status string, event_time timestamp"


def replay(rows):
    """One document's periods, event by event."""
    periods, latest = [], None
    for seq, status, moment in sorted(rows, key=lambda r: r[0]):
        latest = max((m for m in (latest, moment) if m), default=None)
        if not periods or periods[-1][0] != status:
            periods.append([status, seq, 0, None])
        periods[-1][2] += 1
        periods[-1][3] = periods[-1][3] or latest
    ends = [p[3] for p in periods[1:]] + [None]
    return [(i + 1, *p, end) for i, (p, end) in enumerate(zip(periods, ends))]


def test_status_periods_equal_a_replay_across_blocks(spark):
    draw = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    documents = {}
    for seq in range(600):
        # one document has most events; some names, statuses and times are missing
        name = draw.choice(["hot"] * 6 + ["b", None])
        moment = None if draw.random() < 0.1 else start + dt.timedelta(minutes=seq + draw.randint(-9, 9))
        documents.setdefault(name, []).append((seq, draw.choice(["Open", "Open", "Closed", None]), moment))
    rows = [("task", name, *event) for name, events in documents.items() for event in events]
    table = spark.createDataFrame(rows + rows[::3], EVENT)
    for block in (7, 1 << 20):
        got = {}
        for r in document_status_periods(table, block).orderBy("period").collect():
            got.setdefault(r["name"], []).append(tuple(r)[2:])
        assert got == {name: replay(events) for name, events in documents.items()}
    assert document_status_periods(table.limit(0)).count() == 0


def test_only_long_histories_are_cut_and_events_are_shuffled_once(spark):
    draw = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    documents = {}
    for seq in range(3000):
        # a fifth of the events belong to one document, whose first ones have no time
        name = "hot" if seq % 5 == 0 else draw.choice([None, *map(str, range(500))])
        moment = None if name == "hot" and seq < 700 else start + dt.timedelta(minutes=seq + draw.randint(-90, 90))
        status = draw.choice(["Open", "Closed", None]) if seq % 1000 < 300 else "Open"
        documents.setdefault(name, []).append((seq, status, moment))
    rows = [("task", name, *event) for name, events in documents.items() for event in events]
    periods = document_status_periods(spark.createDataFrame(rows + rows[::9] + [("task", "hot", None, "Lost", start)], EVENT), 250)
    got = {}
    for r in periods.orderBy("period").collect():
        got.setdefault(r["name"], []).append(tuple(r)[2:])
    assert got == {name: replay(events) for name, events in documents.items()}
    short = spark.createDataFrame([row for row in rows if row[1] != "hot"], EVENT).coalesce(1)
    # each event, and a count for each document
    assert shuffled(document_status_periods(short), "shuffleRecordsWritten") <= short.count() + len(documents)
