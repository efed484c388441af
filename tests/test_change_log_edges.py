"""Change-log rules on hand-made edge rows: orders without lines, unset links, repeats."""

import datetime as dt
import os

from ledgerline.operators.changes import document_snapshot
from ledgerline.operators.procurement import request_order_dates

from .compare import shuffled
from .conftest import data_root


def _doc_change_schema(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.001", "doc_change.parquet")).schema


def _event(schema, seq, name, doc_date, lines, action="submit"):
    row = {f.name: None for f in schema.fields}
    row.update(seq=seq, event_time=dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), table_name="purchase_order",
               name=name, action=action, actor="a@example.com", docstatus=1, status="To Receive",
               doc_date=doc_date)
    line_fields = schema["lines"].dataType.elementType.fieldNames()
    row["lines"] = None if lines is None else [
        {**{f: None for f in line_fields}, "idx": idx, "link_name": link} for idx, link in lines
    ]
    return row


def test_request_order_dates_tolerates_orders_without_lines(spark):
    schema = _doc_change_schema(spark)
    rows = [
        _event(schema, 1, "PO-1", dt.date(2024, 3, 9), [(2, "MR-B"), (1, "MR-A")]),
        _event(schema, 2, "PO-2", dt.date(2024, 3, 5), [(1, "MR-A")]),
        _event(schema, 2, "PO-2", dt.date(2024, 3, 5), [(1, "MR-A")]),  # redelivered
        _event(schema, 3, "PO-3", dt.date(2024, 3, 7), []),
        _event(schema, 4, "PO-4", dt.date(2024, 3, 8), None),
        _event(schema, 5, "PO-5", dt.date(2024, 3, 6), [(1, None), (2, "MR-C")]),
        _event(schema, 6, "PO-6", dt.date(2024, 3, 4), [(1, "MR-D")], action="save"),
    ]
    events = spark.createDataFrame(rows, schema)
    got = request_order_dates(events)
    assert sorted(tuple(r) for r in got.collect()) == [("MR-A", dt.date(2024, 3, 9), dt.date(2024, 3, 5))]
    # A narrower projection re-plans the same rule; it must not fail on the empty line lists.
    assert got.select("material_request").distinct().count() == 1


def test_snapshot_shuffles_the_columns_of_latest_events_only(spark):
    """Documents made up for the test: repeats, missing names, parties and seqs, and a long history with long texts."""
    rows = [("task", "long", seq, "Open", f"{seq:01000}") for seq in range(1, 501)]
    rows += [("task", None, 7001, "Open", "A"), ("task", None, 7002, None, None), ("lead", "L", 7003, "Lost", "B"), ("lead", "M", None, "New", "C")]
    events = spark.createDataFrame(rows + rows[::2] + rows[-2:-1] * 3, "table_name string, name string, seq long, status string, party string").coalesce(2)
    got = document_snapshot(events, ["status", "party"])
    assert {tuple(r) for r in got.collect()} == {
        ("task", "long", 500, 500, "Open", f"{500:01000}"), ("task", None, 7002, 2, None, None),
        ("lead", "L", 7003, 1, "Lost", "B"), ("lead", "M", None, 1, None, None)}
    assert document_snapshot(events.limit(0), ["status"]).isEmpty()
    assert shuffled(got, "dataSize") < 100_000
