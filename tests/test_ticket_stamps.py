"""Resolution stamps with one ticket holding most events, against a step-by-step replay."""

import datetime as dt
import os
import random

import pytest

from ledgerline.operators.helpdesk import resolution_stamps, ticket_resolution_stamps

from .conftest import data_root

STATUSES = ["Open", "Replied", "Hold", "Closed", "Closed", "Overdue"]


def _replay(events):
    out, state = {}, {}
    for seq, name, status, at in sorted(events):
        prev, stamp = state.get(name, (None, None))
        if status == "Closed" and prev != "Closed":
            stamp = at
        elif status == "Open":
            stamp = None
        state[name] = (status, stamp)
        out[seq] = (seq, name, status, stamp)
    return sorted(out.values())


def test_long_ticket_history_split_into_seq_blocks(spark):
    schema = spark.read.parquet(os.path.join(data_root(), "sf0.001", "doc_change.parquet")).schema
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    events = []
    # Made-up ticket events: HR-HOT carries most of them; seqs are shuffled and some are redelivered.
    seqs = list(range(1, 3001))
    rng.shuffle(seqs)
    for seq in seqs:
        name = "HR-HOT" if seq % 5 else f"HR-{seq % 11}"
        events.append((seq, name, rng.choice(STATUSES), start + dt.timedelta(minutes=seq)))
    rows = []
    for seq, name, status, at in events + events[:200]:
        row = {f.name: None for f in schema.fields}
        row.update(seq=seq, event_time=at, table_name="hr_issue" if seq % 3 else "admin_issue", name=name,
                   action="save", actor="agent@example.com", docstatus=0, status=status)
        rows.append(row)
    df = spark.createDataFrame(rows, schema)
    # Small seq blocks: the long ticket spans about fifty of them.
    got = sorted(tuple(r) for r in ticket_resolution_stamps(df, block=64).collect())
    want = [(s, n, st, None if at is None else at.replace(tzinfo=None)) for s, n, st, at in _replay(events)]
    got = [(s, n, st, None if at is None else at.replace(tzinfo=None)) for s, n, st, at in got]
    assert got == want


@pytest.mark.parametrize("cut, block", [(200, 16), (37, 1), (250, 3), (399, 64)])
def test_seeded_replay_equals_full_replay(spark, cut, block):
    """Replaying later events from a stored state gives what replaying all events gives."""
    rng = random.Random(11)
    start = dt.datetime(2024, 1, 1)
    # Made-up events of a few tickets; the cut leaves some tickets Replied or Hold with a stamp kept.
    events = [(seq, f"HR-{rng.randrange(4)}", rng.choice(STATUSES), start + dt.timedelta(minutes=seq))
              for seq in range(1, 401)]
    before = _replay([e for e in events if e[0] <= cut])
    stored = {}
    for seq, name, status, stamp in before:
        stored[name] = (name, status, stamp, seq)
    later = [e for e in events if e[0] > cut]
    ev = spark.createDataFrame(later, "seq long, name string, status string, event_time timestamp")
    seed = spark.createDataFrame(list(stored.values()),
                                 "ticket string, status string, resolution_date timestamp, last_seq long")
    got = sorted(tuple(r) for r in resolution_stamps(ev, block=block, seed=seed).collect())
    want = [r for r in _replay(events) if r[0] > cut]
    assert got == want
